"""Ranked search against scoring every document for every query."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from cadenza.llm.ranked_search import search

TERM = re.compile(r"[0-9A-Za-z\u0080-\U0010FFFF]+")


def terms(text):
    return [re.sub("[A-Z]", lambda c: c[0].lower(), word) for word in TERM.findall(text or "")]


def score_all(documents, queries, k=10):
    """(item_id, rank, doc_id, score) of the first ``k`` documents, by scoring all of them."""
    counted = [(doc_id, Counter(terms(text)), len(terms(text))) for doc_id, text in documents]
    total, words = sum(n > 0 for *_, n in counted), sum(n for *_, n in counted)
    holders = Counter(word for _, counts, _ in counted for word in counts)
    texts = {}
    for item, text in queries:
        texts[item] = texts.get(item, []) + terms(text)
    out = []
    for item, query in texts.items():
        scores = []
        for doc_id, counts, n in counted:
            score = 0
            for word in query:
                if counts[word]:
                    weight = math.floor(1000 * math.log((2 * total + 2) / (2 * holders[word] + 1)))
                    scaled = 25 + 75 * n * total // words
                    score += weight * (1_000_000_000 * counts[word] // (1000 * counts[word] + 8 * scaled))
            if score:
                scores.append((-score, doc_id is None, doc_id))
        out += [(item, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scores, key=str_last)[:k], 1)]
    return sorted(out, key=str)


def str_last(entry):
    score, missing, doc_id = entry
    return score, missing, doc_id or 0


def same(documents, doc_rows, queries, query_rows, **settings):
    got = sorted(map(tuple, search(documents(doc_rows), queries, **settings).collect()), key=str)
    assert got == score_all(doc_rows, query_rows)
    return got


def test_matches_scoring_every_document(spark, documents):
    """Many segments (a segment holds at most 4,096 documents), frequent words, ties and repeated query words."""
    draw = random.Random(5)
    vocabulary = [f"w{i}" for i in range(300)]
    weights = [1 / (i + 1) for i in range(300)]
    docs = [(i, " ".join(draw.choices(vocabulary, weights, k=draw.randint(0, 12)))) for i in range(9000)]
    asked = [(i, " ".join(draw.choices(vocabulary, weights if i % 2 else None, k=draw.randint(1, 9)))) for i in range(40)]
    queries = spark.createDataFrame(asked, "item_id long, text string")
    assert len(same(documents, docs, queries, asked)) == 400
    same(documents, docs, queries, asked, block_words=60)


def test_odd_rows(spark, documents, odd_rows):
    asked = [(1, "The RIVER, the mill"), (2, None), (3, "!?"), (4, "東京 ünï"), (4, "one"), (None, "two spaces"), (5, "absent")]
    queries = spark.createDataFrame(asked, "item_id long, text string")
    got = same(documents, odd_rows, queries, asked)
    assert {item for item, *_ in got} == {1, 4, None}


def test_empty_tables(spark, documents):
    none = spark.createDataFrame([], "item_id long, text string")
    assert search(documents([(1, "some words")]), none).count() == 0
    some = none.unionByName(spark.range(1).select(F.col("id").alias("item_id"), F.lit("words").alias("text")))
    assert search(documents([]), some).count() == 0
    assert search(documents([(1, None)]), some).count() == 0
