"""Chat transcripts rebuilt from event logs and rendered for training.

A log holds what happened to each message: streamed deltas, edits that replace
its text, and regenerations that start it anew and discard all later messages.
Events are partitioned by conversation once; everything after that (sorting,
folding, rendering, loss spans) uses the same partitioning.

Control strings inside a text are broken up by an escape that can be undone, so
no message can pass for a turn mark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.llm.common import landed

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"
LEARNED_ROLE = "assistant"

# Control strings of common chat templates, by what their first character is escaped to.
ESCAPES = {
    "\\l": ("<", ("<|", "</s>", "<s>", "<<SYS>>", "<</SYS>>")),
    "\\b": ("[", ("[INST]", "[/INST]")),
}


def escape(text: Column) -> Column:
    """Text in which no control string can be read any more."""
    text = F.replace(text, F.lit("\\"), F.lit("\\e"))
    for code, (_, controls) in ESCAPES.items():
        for control in controls:
            text = F.replace(text, F.lit(control), F.lit(code + control[1:]))
    return text


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    for code, (character, _) in ESCAPES.items():
        text = F.replace(text, F.lit(code), F.lit(character))
    return F.replace(text, F.lit("\\e"), F.lit("\\"))


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages (conv_id, message, role, text) of event logs.

    Events have conv_id, seq, message (its number in the conversation), kind
    (``delta``, ``edit`` or ``regenerate``), role and text.  Null texts are empty,
    null roles too.  A message takes the role of its last event that has one.
    """
    later = Window.partitionBy("conv_id").orderBy(F.desc("seq")).rangeBetween(Window.unboundedPreceding, -1)
    regenerated = F.min(F.when(F.col("kind") == "regenerate", F.col("message"))).over(later)
    events = events.select("conv_id", F.col("seq").cast("long"), "message", "kind", "role", "text")
    valid = events.withColumn("regenerated", regenerated).where("regenerated is null or regenerated >= message")
    event = F.struct("seq", F.coalesce("text", F.lit("")).alias("text"), F.col("kind") != "delta", "role")
    ordered = valid.groupBy("conv_id", "message").agg(F.array_sort(F.collect_list(event)).alias("log"))
    # What was said before the last replacement no longer counts.
    replaced = F.array_max(F.transform("log", lambda e, i: F.when(e["col3"], i).otherwise(0)))
    said = F.slice("log", replaced + 1, F.size("log"))
    roles = F.filter(F.col("log.role"), lambda r: r.isNotNull())
    return ordered.select(
        "conv_id",
        "message",
        F.coalesce(F.try_element_at(roles, F.lit(-1)), F.lit("")).alias("role"),
        F.array_join(F.transform(said, lambda e: e["text"]), "").alias("text"),
    )


def render(messages: DataFrame) -> DataFrame:
    """One row per conversation: its formatted text, and the spans (start, length) that are learned from.

    Spans count characters of the formatted text and cover the assistant's texts
    without their turn marks.
    """
    role = F.replace(escape(F.col("role")), F.lit("\n"), F.lit("\\n"))
    head = F.concat(F.lit(TURN_START), role, F.lit("\n"))
    earlier = Window.partitionBy("conv_id").orderBy("message").rowsBetween(Window.unboundedPreceding, -1)
    turns = messages.select(
        "conv_id", "message", "role", head.alias("head"), escape(F.col("text")).alias("body")
    ).withColumn("turn", F.concat("head", "body", F.lit(TURN_END)))
    placed = turns.withColumn("start", F.coalesce(F.sum(F.length("turn")).over(earlier), F.lit(0)) + F.length("head"))
    span = F.when(
        F.col("role") == LEARNED_ROLE,
        F.struct(F.col("start").cast("int").alias("start"), F.length("body").alias("length")),
    )
    gathered = placed.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("message", "turn"))).alias("turns"), F.array_sort(F.collect_list(span)).alias("loss_spans"))
    return gathered.select("conv_id", F.array_join(F.col("turns.turn"), "").alias("formatted"), "loss_spans")


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation, unescaped."""
    turns = F.slice(F.split(formatted, r"<\|im_start\|>"), 2, 1_000_000_000)

    def parts(turn: Column) -> Column:
        role = F.substring_index(turn, "\n", 1)
        start = F.length(role) + 2
        text = F.substring(turn, start, F.length(turn) - start + 1 - len(TURN_END))
        return F.struct(
            unescape(F.replace(role, F.lit("\\n"), F.lit("\n"))).alias("role"), unescape(text).alias("text")
        )

    return F.transform(turns, parts)


def learned_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss spans, unescaped, with nothing between."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["length"]))), "")


def events_of(conversations: DataFrame) -> DataFrame:
    """The event log of a table with one finished message per row (conv_id, turn, role, text).

    Rows are numbered by turn; rows that repeat a turn are messages of their own,
    and rows without one come first.
    """
    number = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    rows = conversations.select("conv_id", "role", "text", number.alias("message"))
    return rows.select("conv_id", F.col("message").alias("seq"), "message", F.lit("delta").alias("kind"), "role", "text")


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Format conversations, store them, and return what reads back from the stored text.

    Columns: conv_id, n_turns, a digest of all roles and texts, size and digest of
    the text that is learned from, and the size of the formatted text.  An empty
    table gives no rows.
    """
    stored = landed(render(fold_events(events_of(conversations))), "formatted-chats")
    turns = F.transform(read_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    read = stored.select(
        "conv_id",
        turns.alias("turns"),
        learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join("turns", "").cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars",
    )
