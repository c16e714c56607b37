"""Ranked lexical search: the best documents for each query text, term at a time with few accumulators.

The documents are indexed once for each block of queries, in segments that never leave
their partition.  A query takes its terms rarest first.  Each posting adds to the
accumulator of its document; once the terms that are left could not lift a new
document to the k-th best score so far, no more accumulators are created, and the
rest of the terms only complete those at hand.  The best documents of a task's earlier
segments count as scores so far, so most queries touch few documents of later ones.

Scores are whole numbers, and the result is that of scoring every document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.llm.common import documents_of, landed
from cadenza.llm.decontaminate import words_of
from cadenza.llm.encoding import slices

TOP = 10
# Words of queries that are searched at once: they, and figures of their terms, reach every task.
BLOCK_WORDS = 2_000_000
# Stands for a missing id, which comes last among equal scores.
NO_ID = np.iinfo(np.int64).max

SEGMENT_SCHEMA = (
    "doc_ids array<long>, lengths array<long>, terms array<int>, holders array<int>, docs array<int>, times array<int>"
)
FOUND_SCHEMA = "query int, doc_id long, score long"


def query_terms(queries: DataFrame) -> DataFrame:
    """Words of each query (item_id, words); rows that repeat an id are one query."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", max_bytes=1 << 20):
            words, counts = words_of(batch["text"])
            ends = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
            yield pa.RecordBatch.from_arrays([batch["item_id"], pa.ListArray.from_arrays(ends, words)], ["item_id", "words"])

    texts = queries.select(F.col("item_id").cast("long"), "text")
    lists = texts.mapInArrow(cut, "item_id long, words array<string>")
    return lists.groupBy("item_id").agg(F.flatten(F.collect_list("words")).alias("words")).where(F.size("words") > 0)


def index_segments(documents: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """Postings of the vocabulary's terms, one row per segment of documents.

    ``docs`` (places in the segment) and ``times`` (occurrences) hold the postings of
    ``terms`` one term after another, as many for each as ``holders`` says.
    ``lengths`` counts all terms of each document.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words, lengths = words_of(batch["text"])
            term = pc.fill_null(pc.index_in(words, value_set=vocabulary), -1).to_numpy(zero_copy_only=False).astype(np.int64)
            doc = np.repeat(np.arange(len(lengths)), lengths)
            known = term >= 0
            posting, times = np.unique(term[known] * len(lengths) + doc[known], return_counts=True)
            terms, holders = np.unique(posting // len(lengths), return_counts=True)
            columns = {
                "doc_ids": pc.fill_null(batch["doc_id"], int(NO_ID)),
                "lengths": pa.array(lengths, pa.int64()),
                "terms": pa.array(terms, pa.int32()),
                "holders": pa.array(holders, pa.int32()),
                "docs": pa.array(posting % len(lengths), pa.int32()),
                "times": pa.array(times, pa.int32()),
            }
            lists = [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in columns.values()]
            yield pa.RecordBatch.from_arrays(lists, list(columns))

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(index, SEGMENT_SCHEMA)


@dataclass(frozen=True)
class Corpus:
    """Documents that hold a term, all terms of all documents, and the weight of each term of the vocabulary."""

    documents: int
    words: int
    weights: np.ndarray

    def impacts(self, lengths: np.ndarray, times: np.ndarray) -> np.ndarray:
        """What a posting adds to a score for each unit of its term's weight: more with ``times``, less in long documents."""
        scaled = 100 - 75 + (75 * lengths * self.documents) // max(self.words, 1)
        return (1_000_000_000 * times) // (1000 * times + 8 * scaled)


def corpus_figures(segments: DataFrame, terms: int) -> Corpus:
    """Count documents and words over all segments; what reaches the driver is one number per term of the vocabulary."""
    with_terms = F.size(F.filter("lengths", lambda n: n > 0))
    words = F.aggregate("lengths", F.lit(0).cast("long"), lambda total, n: total + n)
    counted = segments.agg(F.sum(with_terms).alias("documents"), F.sum(words).alias("words")).first()
    holders = np.zeros(terms, np.int64)
    pairs = segments.select(F.explode(F.arrays_zip("terms", "holders")).alias("t"))
    held = pairs.groupBy("t.terms").agg(F.sum("t.holders").alias("holders")).toArrow()
    holders[held["terms"].to_numpy()] = held["holders"].to_numpy()
    documents = counted.documents or 0
    weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holders.tolist()]
    return Corpus(documents, counted.words or 0, np.array(weights, np.int64))


@dataclass(frozen=True)
class Queries:
    """Distinct terms of all queries one query after another, rarest first, with their repeats; ``ends`` closes each query."""

    terms: np.ndarray
    repeats: np.ndarray
    ends: np.ndarray

    @staticmethod
    def of(words: pa.ListArray, vocabulary: pa.Array, weights: np.ndarray) -> Queries:
        numbers = pc.index_in(words.flatten(), value_set=vocabulary).to_numpy(zero_copy_only=False).astype(np.int64)
        query = np.repeat(np.arange(len(words)), pc.list_value_length(words).to_numpy(zero_copy_only=False))
        pairs, repeats = np.unique(query * len(vocabulary) + numbers, return_counts=True)
        query, terms = np.divmod(pairs, len(vocabulary))
        order = np.lexsort((terms, -weights[terms], query))
        return Queries(terms[order], repeats[order], np.searchsorted(query, np.arange(len(words)), side="right"))


def best_first(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, equal ones by ascending id."""
    if len(scores) > 4 * k:
        likely = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
        return likely[np.lexsort((ids[likely], -scores[likely]))][:k]
    return np.lexsort((ids, -scores))[:k]


def score_segment(
    postings: list[tuple[np.ndarray, np.ndarray]], documents: int, k: int, beaten: int
) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of all documents that may be among the first ``k`` of one query.

    ``postings`` holds the documents and added scores of each term, rarest term
    first.  ``beaten`` is the k-th best score known from elsewhere.
    """
    left = np.cumsum([added.max() for _, added in postings][::-1])[::-1]
    scores = np.zeros(documents, np.int64)
    nth = 0
    for nth, (docs, added) in enumerate(postings):
        if left[nth] < beaten:
            break
        scores[docs] += added
        if documents > k:
            beaten = max(beaten, int(np.partition(scores, -k)[-k]))
    else:
        nth = len(postings)
    held = np.flatnonzero(scores)
    for rest, (docs, added) in zip(left[nth:], postings[nth:], strict=True):
        held = held[scores[held] + rest >= beaten]
        if not len(held):
            break
        at = np.minimum(np.searchsorted(docs, held), len(docs) - 1)
        hit = docs[at] == held
        scores[held[hit]] += added[at[hit]]
    held = held[scores[held] >= beaten]
    return held, scores[held]


def search_segments(segments: DataFrame, queries: Queries, corpus: Corpus, k: int) -> DataFrame:
    """The ``k`` best documents of each task for each query: query (its number), doc_id, score."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {}  # query: scores and ids of its first k so far
        starts = np.concatenate([[0], queries.ends[:-1]])
        for batch in batches:
            for i in range(len(batch)):
                part = {name: batch[name][i].values.to_numpy() for name in batch.schema.names}
                if not len(part["terms"]):
                    continue
                weights = np.repeat(corpus.weights[part["terms"]], part["holders"])
                times = part["times"].astype(np.int64)
                added = weights * corpus.impacts(part["lengths"][part["docs"]], times)
                ends = np.cumsum(part["holders"])
                row = np.minimum(np.searchsorted(part["terms"], queries.terms), len(ends) - 1)
                held = part["terms"][row] == queries.terms
                for query, (start, end) in enumerate(zip(starts.tolist(), queries.ends.tolist(), strict=True)):
                    lists = []
                    for r, repeats in zip(row[start:end][held[start:end]], queries.repeats[start:end][held[start:end]], strict=True):
                        own = slice(ends[r] - part["holders"][r], ends[r])
                        lists.append((part["docs"][own], added[own] * repeats))
                    if not lists:
                        continue
                    scores, ids = best.get(query, (np.zeros(0, np.int64),) * 2)
                    beaten = int(scores[-1]) if len(scores) == k else 1
                    docs, new = score_segment(lists, len(part["doc_ids"]), k, beaten)
                    if len(docs):
                        scores, ids = np.concatenate([scores, new]), np.concatenate([ids, part["doc_ids"][docs]])
                        first = best_first(scores, ids, k)
                        best[query] = scores[first], ids[first]
        for query, (scores, ids) in best.items():
            yield pa.RecordBatch.from_pydict(
                {
                    "query": pa.array(np.full(len(ids), query), pa.int32()),
                    "doc_id": pa.array(ids, pa.int64(), mask=ids == NO_ID),
                    "score": pa.array(scores, pa.int64()),
                }
            )

    return segments.mapInArrow(search, FOUND_SCHEMA)


def search(documents: DataFrame, queries: DataFrame, k: int = TOP, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The ``k`` highest-scoring documents of each query: item_id, rank (from 1), doc_id, score (above 0).

    Equal scores come by ascending id, missing ids last.  Rows that repeat an id are
    documents of their own; queries that repeat one are searched as one text.  Null
    and wordless texts find nothing and are not found, and an empty table gives no rows.
    """
    asked = landed(query_terms(queries), "query-terms")
    size = asked.agg(F.sum(F.size("words"))).first()[0] or 0
    blocks = max(1, -(-size // block_words))
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = []
    for block in range(blocks):
        own = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toArrow()
        words = own["words"].combine_chunks() if len(own) else pa.array([], pa.list_(pa.string()))
        vocabulary = pc.unique(words.flatten())
        segments = landed(index_segments(documents, vocabulary), "term-index")
        corpus = corpus_figures(segments, len(vocabulary))
        found = search_segments(segments, Queries.of(words, vocabulary, corpus.weights), corpus, k)
        names = documents.sparkSession.createDataFrame(
            pa.table({"query": pa.array(range(len(own)), pa.int32()), "item_id": own["item_id"]})
        )
        named = landed(found, "found-documents").join(F.broadcast(names), "query")
        ranked.append(named.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k))
    result = ranked[0]
    for more in ranked[1:]:
        result = result.unionByName(more)
    return result.select("item_id", "rank", "doc_id", "score")


def best_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search(documents_of(spark, data_dir), spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet"))
