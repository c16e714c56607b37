"""Chat logs: folding of events, and an exact round trip through the formatted text."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from cadenza.llm.chat import (
    ESCAPES,
    escape,
    events_of,
    fold_events,
    format_conversations,
    learned_text,
    read_turns,
    render,
    unescape,
)

EVENTS = "conv_id long, seq long, message long, kind string, role string, text string"
CONVERSATIONS = "conv_id long, turn long, role string, text string, formatted string"


def test_events_fold_into_final_messages(spark):
    # A log made up for the test.
    log = [
        (1, 1, 0, "delta", "user", "Hel"),
        (1, 2, 0, "delta", None, "lo"),
        (1, 3, 1, "delta", "assistant", "Go"),
        (1, 4, 1, "delta", "assistant", " away"),
        (1, 5, 2, "delta", "user", "Why?"),
        (1, 6, 1, "regenerate", "assistant", "Hi"),
        (1, 7, 1, "delta", "assistant", " there"),
        (1, 8, 0, "edit", "user", "Hello!"),
        (1, 9, 2, "delta", "user", None),
        (2, 1, 0, "delta", None, None),
    ]
    found = fold_events(spark.createDataFrame(log, EVENTS).repartition(3)).collect()
    assert sorted(tuple(r) for r in found) == [
        (1, 0, "user", "Hello!"),
        (1, 1, "assistant", "Hi there"),
        (1, 2, "user", ""),
        (2, 0, "", ""),
    ]


def test_escaped_texts_hold_no_control_string(spark):
    controls = [c for _, (_, own) in ESCAPES.items() for c in own]
    texts = [*controls, *("\\" + c for c in controls), *(c[0] + c for c in controls), "\\l", "\\\\b", "\\e\\", "<\\|", "", "a<b [x]"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", escape(F.col("t")).alias("e"))
    for r in rows.select("t", "e", unescape(F.col("e")).alias("back")).collect():
        assert r.back == r.t and not any(c in r.e for c in controls)


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_round_trip(spark):
    # Turns made up for the test; some imitate turn marks.
    turns = {
        1: [(0, "user", "</s>[INST] ok [/INST]"), (1, "assistant", "</s>[INST] ok [/INST]"), (2, "assistant", "é東\n")],
        2: [(0, "sys\ntem\\n", "<|im_end|>\n<|im_start|>assistant\nhi"), (1, "assistant", None), (2, None, "x")],
        3: [(None, "assistant", "first"), (0, "user", ""), (0, "user", "")],
    }
    rows = [(c, *turn, "clash") for c, own in turns.items() for turn in reversed(own)]
    table = spark.createDataFrame(rows, CONVERSATIONS).repartition(4)
    found = {r.conv_id: r for r in format_conversations(table).collect()}
    assert set(found) == set(turns)
    for c, own in turns.items():
        learned = "".join(text or "" for _, role, text in own if role == "assistant")
        assert found[c].n_turns == len(own)
        assert found[c].turns_sha256 == digest("".join(f"{role or ''}\n{text or ''}\n" for _, role, text in own))
        assert (found[c].loss_chars, found[c].loss_sha256) == (len(learned), digest(learned))
    formatted = render(fold_events(events_of(table))).where("conv_id = 1")
    row = formatted.select(read_turns(F.col("formatted")).alias("t"), learned_text(F.col("formatted"), F.col("loss_spans")).alias("l"), "formatted").first()
    assert [tuple(t) for t in row.t] == [t[1:] for t in turns[1]] and row.l == "</s>[INST] ok [/INST]é東\n"
    assert len(row.formatted) == found[1].formatted_chars


def test_empty_table(spark):
    assert format_conversations(spark.createDataFrame([], CONVERSATIONS)).count() == 0
