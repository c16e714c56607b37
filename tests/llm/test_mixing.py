"""Mixing to target weights: targets against exact arithmetic, and the laws of the sample."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import functions as F

from cadenza.llm.mixing import mixed, mixing_plan, source_targets


def plain_targets(sizes, weights=(5, 2, 1), most=3):
    """Share all words by weight; a source above its limit keeps the limit and leaves the rest to the others."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    free, left, target = set(names), Fraction(sum(sizes.values())), {}
    while free:
        level = left / sum(weight[s] for s in free)
        full = {s for s in free if level * weight[s] > most * sizes[s]}
        if not full:
            target |= {s: level * weight[s] for s in free}
            break
        target |= {s: Fraction(most * sizes[s]) for s in full}
        left -= sum(most * sizes[s] for s in full)
        free -= full
    return target


def test_targets_match_exact_arithmetic(spark):
    sizes = {"a": 10, "b": 5000, "B": 1, "é": 700, "z": 0, None: 90, "c": 40}
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.source: r.target for r in source_targets(table).collect()}
    want = plain_targets(sizes)
    assert got.keys() == want.keys()
    assert all(abs(got[s] - float(want[s])) < 1e-6 for s in want)
    assert abs(sum(got.values()) - sum(sizes.values())) < 1e-6


def test_sources_come_near_their_targets(spark):
    """Half of all rows share one source, and a few documents are a thousand times longer than most."""
    size = F.when(F.col("id") % 500 == 0, 5000).otherwise(F.col("id") % 13 + 1)
    source = F.when(F.col("id") % 2 == 0, "hot").otherwise(F.concat(F.lit("s"), F.col("id") % 5))
    documents = spark.range(6000).select(
        F.col("id").alias("doc_id"), F.repeat(F.lit("word "), size.cast("int")).alias("text"), source.alias("source")
    )
    plan = mixing_plan(documents).persist()
    assert plan.count() == 6000 and plan.where("copies not between 0 and 3").count() == 0
    sources = plan.groupBy("source").agg(
        F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target"), F.sum("size").alias("size"),
        F.first("source_size").alias("source_size"),
    )
    for row in sources.collect():
        assert row.size == row.source_size
        assert abs(row.taken - row.target) <= 13, row
    again = mixing_plan(documents.repartition(7))
    assert plan.select("doc_id", "copies").exceptAll(again.select("doc_id", "copies")).count() == 0


def test_inclusion_does_not_depend_on_length(spark):
    """Within a source, short and long documents are taken equally often."""
    documents = spark.range(4000).select(
        F.col("id").alias("doc_id"),
        F.repeat(F.lit("w "), F.when(F.col("id") % 2 == 0, 40).otherwise(10)).alias("text"),
        F.when(F.col("id") < 2000, "a").otherwise("b").alias("source"),
    )
    shares = mixing_plan(documents).groupBy("source", "size").agg(F.avg("copies").alias("copies")).collect()
    for source in "ab":
        short, long = (r.copies for r in sorted(shares) if r.source == source)
        assert abs(short - long) < 0.05


def test_odd_rows(documents, odd_rows):
    table = documents(odd_rows).withColumn("source", F.when(F.col("doc_id") % 2 == 0, "even"))
    plan = mixing_plan(table)
    rows = plan.collect()
    assert len(rows) == len(odd_rows)
    assert sum(r.size for r in rows if r.doc_id in (7, 8, 9)) == 0
    assert mixed(table, plan).count() == sum(r.copies for r in rows)
    assert mixed(table, plan).columns == table.columns
    assert mixing_plan(documents([])).count() == 0
    assert mixing_plan(documents([(1, None), (2, "")])).where("copies = 0 and target = 0").count() == 2
