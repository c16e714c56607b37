"""Mixing the sources of a corpus to target weights by Pareto order sampling.

Every source gets a share of the mix, measured in words.  A source whose target is
above its own size is repeated: each document first gets the whole copies that
are certain, and a sample of the documents gets one more.  For that sample the
documents are ranked by the odds of a random draw over the odds of inclusion, and
taken in this order until the wanted words are reached.  Long documents are drawn
first, so that shorter ones make up for what a long one adds or lacks.

The order is one distributed sort with running totals, so that a source that holds
a third of the corpus is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.functions.draws import expand_copies, keyed_draw
from cadenza.llm.common import ID_KEY, ROW, TEXT_KEY, documents_of, keyed_rows, landed
from cadenza.operators.joins import bounded
from cadenza.operators.ordering import global_positions, running_totals

WORD = r"[^\x20\x09-\x0D]+"
# Weights of the sources in the order of their names, repeating; most copies of a document.
WEIGHTS, MOST_COPIES = (5, 2, 1), 3
# Documents are sampled in tiers, longest first, cut at these multiples of their source's mean size.
TIER_BOUNDS = (4, 1, 0.25)


def source_targets(sources: DataFrame, weights: Sequence[int] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Add ``place`` (from 0, by name) and ``target`` (words that the mix takes) to ``source, source_size``.

    Together the targets are as large as the sources.  None is above ``most`` times
    its source's size; what a full source leaves is shared among the others by
    weight.  Sources are weighted in the order of their names, null last.
    """
    placed = global_positions(sources, [F.col("source").asc_nulls_last()], "place")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int"))
    weighted = landed(placed.withColumn("weight", weight), "source-weights")
    cap = F.col("source_size") * most
    level = 0.0  # words for each unit of weight; it rises with every source that is full
    while True:
        full = F.col("weight") * F.lit(level) > cap
        row = weighted.agg(
            F.sum("source_size").alias("words"),
            F.sum(F.when(full, cap).otherwise(0)).alias("full"),
            F.sum(F.when(~full, F.col("weight"))).alias("weight"),
        ).first()
        risen = (row.words - row.full) / row.weight if row.weight else level
        if risen <= level:
            return weighted.withColumn("target", F.least(F.col("weight") * F.lit(level), cap.cast("double"))).drop("weight")
        level = risen


def pareto_rank(draw: Column, chance: Column) -> Column:
    """Odds of a draw in [0, 1) over the odds of inclusion: the smallest ranks are taken (null without a chance)."""
    return F.try_divide(draw * (1 - chance), (1 - draw) * chance)


def mixing_plan(
    documents: DataFrame, weights: Sequence[int] = WEIGHTS, most: int = MOST_COPIES, seed: int = 42
) -> DataFrame:
    """How often the mix takes each document.

    Columns: doc_id, source, size (words), source_size, target, copies, and the keys
    that name the row.  One row per input row; rows that repeat an id are drawn
    alike, and the ties are broken by their text.  Null and empty texts have
    no words and do not count towards a target.  An empty table gives no rows.
    """
    sized = landed(
        keyed_rows(documents).select(
            F.col(f"{ROW}.doc_id").alias("doc_id"),
            F.col(f"{ROW}.source").alias("source"),
            F.coalesce(F.regexp_count(F.col(f"{ROW}.text"), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            ID_KEY,
            TEXT_KEY,
        ),
        "document-sizes",
    )
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("source_rows"))
    wanted = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = source_targets(sources, weights, most).select(
        "place",
        F.col("source").alias("of"),
        "source_size",
        "target",
        F.floor(wanted).alias("certain"),
        (wanted - F.floor(wanted)).alias("chance"),
        (F.col("source_size") / F.col("source_rows")).alias("mean_size"),
    )
    tier = sum((F.col("size") <= F.col("mean_size") * bound).cast("int") for bound in TIER_BOUNDS)
    drawn = (
        sized.join(bounded(targets), F.col("source").eqNullSafe(F.col("of")))
        .withColumn("tier", tier)
        .withColumn("rank", pareto_rank(keyed_draw(F.col(ID_KEY), seed, "mixing"), F.col("chance")))
        .drop("of", "mean_size")
    )
    order = [F.col(name) for name in ("place", "tier", "rank", ID_KEY, TEXT_KEY)]
    ranked = landed(running_totals(drawn, order, ["size"]), "ranked-documents")
    quotas = tier_quotas(ranked)
    extra = (F.col("chance") > 0) & still_wanted(F.col("tier"))
    return ranked.join(bounded(quotas), "place").select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        (F.col("certain") + extra.cast("int")).cast("int").alias("copies"),
        ID_KEY,
        TEXT_KEY,
    )


def still_wanted(tier: Column | int) -> Column:
    """Whether more than half of a document fits into what its tier still wants when its turn comes."""
    reached = F.col("before_size") - F.get("starts", tier) + F.col("size") / 2
    return reached <= F.get("quotas", tier)


def tier_quotas(ranked: DataFrame) -> DataFrame:
    """Words to sample from each tier of each source: ``place``, ``starts`` (running totals there) and ``quotas``.

    What a tier takes too much or too little is settled by the next one.
    """
    of_tier = [F.col("tier") == t for t in range(len(TIER_BOUNDS) + 1)]
    sources = landed(
        ranked.groupBy("place").agg(
            F.first("chance").alias("share"),
            F.array(*[F.min(F.when(own, F.col("before_size"))) for own in of_tier]).alias("starts"),
            F.array(*[F.sum(F.when(own, F.col("size")).otherwise(0)) for own in of_tier]).alias("words"),
            F.array().cast("array<double>").alias("quotas"),
            F.lit(0.0).alias("over"),
        ),
        "source-tiers",
    )
    for t, own in enumerate(of_tier):
        quota = F.get("words", F.lit(t)) * F.col("share") - F.col("over")
        sources = sources.withColumn("quotas", F.array_append("quotas", quota))
        size = F.when(still_wanted(F.lit(t)), F.col("size")).otherwise(0)
        taken = ranked.where(own).drop("share").join(bounded(sources), "place").groupBy("place").agg(F.sum(size).alias("taken"))
        over = F.coalesce("taken", F.lit(0)) - F.get("quotas", F.lit(t))
        sources = landed(sources.join(taken, "place", "left").withColumn("over", over).drop("taken"), "source-tiers")
    return sources.select("place", "starts", "quotas")


def mixed(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """``documents`` as the plan mixes them: each row as often as it is taken, all columns kept."""
    copies = plan.groupBy(ID_KEY, TEXT_KEY).agg(F.sum("copies").alias("copies")).where("copies > 0")
    distinct = keyed_rows(documents).dropDuplicates([ID_KEY, TEXT_KEY])
    return expand_copies(distinct.join(copies, [ID_KEY, TEXT_KEY]), "copies", "copy").select(f"{ROW}.*")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how many of its words the mix takes, repeats counted."""
    plan = mixing_plan(documents_of(spark, data_dir))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
