"""Finding benchmark passages in training text with a distributed positional inverted index.

The training text is indexed once, in segments of bounded size that never leave
their partition: for each term of the benchmark, the sorted positions where it
occurs.  A passage is searched like a phrase in a search engine.  Starting from
its rarest term, the position lists are shifted by each term's offset and
intersected, so that common terms are only looked up where the rare ones agree.
With a slop above zero the same search finds passages whose words are near
their places (proximity) instead of exactly there.

The benchmark is the query side.  It reaches the tasks in blocks of bounded
size, however large it is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.common import ID_KEY, ROW, TEXT_KEY, documents_of, keyed_rows, landed
from cadenza.llm.encoding import slices

# Consecutive words that count as contamination.
WINDOW = 10
# Places that each word may be off in a passage that is reported as near.
NEAR_SLOP = 2
# Benchmark windows sent to the tasks at once, and candidates held in memory at once.
BLOCK_WINDOWS, CANDIDATES = 200_000, 2_000_000

# Lower-cases A-Z and turns every byte that is not part of a word into a space.
_WORD_BYTE = np.full(256, ord(" "), np.uint8)
for _first, _last in (("0", "9"), ("a", "z")):
    _WORD_BYTE[ord(_first) : ord(_last) + 1] = np.arange(ord(_first), ord(_last) + 1)
_WORD_BYTE[ord("A") : ord("Z") + 1] = _WORD_BYTE[ord("a") : ord("z") + 1]
_WORD_BYTE[128:] = np.arange(128, 256)

SEGMENT_SCHEMA = (
    "doc_ids array<long>, text_keys array<long>, n_words array<int>, "
    "terms array<int>, counts array<int>, positions array<int>"
)


def words_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Words of all texts one after another, and the number of words of each text (null: none)."""
    texts = pc.fill_null(texts.cast(pa.string()), "")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1]
    text = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]]
    plain = pa.StringArray.from_buffers(len(texts), pa.py_buffer(bounds - bounds[0]), pa.py_buffer(_WORD_BYTE[text]))
    pieces = pc.split_pattern(plain, " ")
    words = pieces.flatten()
    full = pc.greater(pc.binary_length(words), 0)
    before = np.concatenate([[0], np.cumsum(full.to_numpy(zero_copy_only=False))])
    edges = pieces.offsets.to_numpy()
    return words.filter(full), np.diff(before[edges - edges[0]])


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Distinct runs of ``window`` words of each item (item_id, words); a shorter item is one run."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", max_bytes=1 << 20):
            words, counts = words_of(batch["text"])
            words, first = words.to_pylist(), np.cumsum(counts) - counts
            items, runs = [], []
            for item, a, n in zip(batch["item_id"].to_pylist(), first.tolist(), counts.tolist(), strict=True):
                own = [words[i : min(i + window, a + n)] for i in range(a, a + max(n - window, 0) + 1)] if n else []
                items += [item] * len(own)
                runs += own
            yield pa.RecordBatch.from_pydict(
                {"item_id": pa.array(items, pa.int64()), "words": pa.array(runs, pa.list_(pa.string()))}
            )

    items = benchmark.select(F.col("item_id").cast("long"), "text")
    return items.mapInArrow(cut, "item_id long, words array<string>").distinct()


def index_segments(documents: DataFrame, vocabulary: pa.Array, gap: int) -> DataFrame:
    """Positional postings of the vocabulary's terms: one row per segment of documents.

    A document's positions start ``gap`` after the last of the one before it, so
    that no phrase reaches across.  ``positions`` holds the lists of ``terms`` one
    after another, each as long as ``counts`` says.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words, n_words = words_of(batch["text"])
            term = pc.fill_null(pc.index_in(words, value_set=vocabulary), -1).to_numpy(zero_copy_only=False)
            place = np.arange(len(term)) + np.repeat(np.arange(len(n_words)) * gap, n_words)
            known = np.flatnonzero(term >= 0)
            known = known[np.argsort(term[known], kind="stable")]
            terms, counts = np.unique(term[known], return_counts=True)
            columns = {
                "doc_ids": batch["doc_id"].to_pylist(),
                "text_keys": batch[TEXT_KEY].to_numpy(),
                "n_words": n_words.astype(np.int32),
                "terms": terms.astype(np.int32),
                "counts": counts.astype(np.int32),
                "positions": place[known].astype(np.int32),
            }
            kinds = {"doc_ids": pa.int64(), "text_keys": pa.int64()}
            yield pa.RecordBatch.from_pydict(
                {
                    name: pa.ListArray.from_arrays(pa.array([0, len(column)], pa.int32()), pa.array(column, kinds.get(name, pa.int32())))
                    for name, column in columns.items()
                }
            )

    text_key = F.xxhash64(F.coalesce("text", F.lit(""))).alias(TEXT_KEY)
    return documents.select(F.col("doc_id").cast("long"), text_key, "text").mapInArrow(index, SEGMENT_SCHEMA)


@dataclass(frozen=True)
class Phrases:
    """A block of benchmark windows: their items and their term numbers, filled up with -1."""

    items: np.ndarray
    terms: np.ndarray

    def find(
        self, terms: np.ndarray, counts: np.ndarray, positions: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Windows that occur in a segment: window, start, and the position of its rarest term."""
        none = np.zeros(0, np.int64)
        if not len(terms) or not len(self.items):
            return none, none, none
        counts, used = counts.astype(np.int64), self.terms >= 0
        row = np.minimum(np.searchsorted(terms, self.terms), len(terms) - 1)
        sizes = np.where(used, np.where(terms[row] == self.terms, counts[row], 0), np.iinfo(np.int64).max)
        alive = np.flatnonzero(sizes.min(axis=1) > 0)
        order = np.argsort(sizes[alive], axis=1, kind="stable")  # rarest term first, filling last
        row, used = np.take_along_axis(row[alive], order, 1), np.take_along_axis(used[alive], order, 1)
        span = int(positions.max()) + 2 * (self.terms.shape[1] + slop) + 2
        begins = np.cumsum(counts) - counts
        postings = np.repeat(np.arange(len(terms), dtype=np.int64), counts) * span + positions

        found = []
        many = np.cumsum(counts[row[:, 0]], dtype=np.int64)
        start = 0
        while start < len(alive):  # windows in portions whose first lists fit in memory
            before = many[start - 1] if start else 0
            end = max(int(np.searchsorted(many, before + CANDIDATES, side="right")), start + 1)
            size = counts[row[start:end, 0]]
            window = np.repeat(np.arange(start, end), size)
            nth = np.arange(len(window)) - np.repeat(np.cumsum(size) - size, size)
            rarest = positions[begins[row[window, 0]] + nth].astype(np.int64)
            first = rarest - order[window, 0]
            for k in range(1, self.terms.shape[1]):
                wanted = row[window, k] * span + first + order[window, k]
                at = np.minimum(np.searchsorted(postings, wanted - slop), len(postings) - 1)
                hit = (np.abs(postings[at] - wanted) <= slop) | ~used[window, k]
                window, first, rarest = window[hit], first[hit], rarest[hit]
            found.append(np.stack([alive[window], first, rarest]))
            start = end
        return tuple(np.concatenate(found, axis=1)) if found else (none, none, none)


def merge_spans(owner: np.ndarray, item: np.ndarray, start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, ...]:
    """Join overlapping and touching spans of the same document and item (whose spans are equally long)."""
    order = np.lexsort((start, item, owner))
    owner, item, start, end = owner[order], item[order], start[order], (start + length)[order]
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (item[1:] != item[:-1]) | (start[1:] > end[:-1])
    last = np.flatnonzero(np.append(new[1:], True)) if len(new) else np.zeros(0, int)
    return owner[new], item[new], start[new], end[last] - start[new]


def search_segments(segments: DataFrame, phrases: Phrases, gap: int, slop: int) -> DataFrame:
    """Passages found: the keys of the document's row, item_id, start and length in words."""
    lengths = (phrases.terms >= 0).sum(axis=1)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                part = {name: batch[name][i].values for name in batch.schema.names}
                lists = (part[name].to_numpy() for name in ("terms", "counts", "positions"))
                window, first, rarest = phrases.find(*lists, slop)
                n_words = part["n_words"].to_numpy().astype(np.int64)
                bases = np.cumsum(n_words + gap) - n_words - gap
                owner = np.searchsorted(bases, rarest, side="right") - 1
                spans = merge_spans(owner, phrases.items[window], first - bases[owner], lengths[window])
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": part["doc_ids"].take(pa.array(spans[0])),
                        TEXT_KEY: part["text_keys"].take(pa.array(spans[0])),
                        "item_id": pa.array(spans[1], pa.int64()),
                        "start": pa.array(spans[2], pa.int64()),
                        "length": pa.array(spans[3], pa.int64()),
                    }
                )

    return segments.mapInArrow(search, f"doc_id long, {TEXT_KEY} long, item_id long, start long, length long")


def find_passages(
    documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, slop: int = 0, near_slop: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Search all documents for every run of ``window`` words of every benchmark item.

    Each word may be up to ``slop`` places off.  With ``near_slop``, the same index is
    searched again with that slop; column ``near`` marks what the second search finds.

    Returns the documents (doc_id, text key, n_words), one row for each input
    row, and the passages found (doc_id, text key, item_id, start, length).  Null
    and wordless texts hold and match nothing; rows that repeat id and text share
    their passages.  Items without an id are not searched.
    """
    gap = window + 2 * max(slop, near_slop or 0) + 1
    windows = landed(benchmark_windows(benchmark.where("item_id is not null"), window), "benchmark-windows")
    blocks = max(1, -(-windows.count() // BLOCK_WINDOWS))
    rows, passages = None, []
    for block in range(blocks):
        own = windows.where(F.pmod(F.xxhash64("words"), F.lit(blocks)) == block).toArrow()
        lists = own["words"].combine_chunks() if len(own) else pa.array([], pa.list_(pa.string()))
        words = lists.flatten()
        vocabulary = pc.unique(words)
        terms = np.full((len(own), window), -1, np.int64)
        sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
        nth = np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        terms[np.repeat(np.arange(len(own)), sizes), nth] = pc.index_in(words, value_set=vocabulary).to_numpy()
        phrases = Phrases(own["item_id"].to_numpy().astype(np.int64), terms)
        segments = landed(index_segments(documents, vocabulary, gap), "text-index")
        rows = segments if rows is None else rows
        for near, places in ((False, slop), (True, near_slop)):
            if places is not None:
                found = search_segments(segments, phrases, gap, places).withColumn("near", F.lit(near))
                passages.append(landed(found, "passages"))
    listed = rows.select(F.explode(F.arrays_zip("doc_ids", "text_keys", "n_words")).alias("d")).select(
        F.col("d.doc_ids").alias("doc_id"), F.col("d.text_keys").alias(TEXT_KEY), F.col("d.n_words").alias("n_words")
    )
    found = passages[0]
    for more in passages[1:]:
        found = found.unionByName(more)
    return listed, found


def id_key(column: str = "doc_id"):
    """The id as the key that names a row."""
    return F.coalesce(F.col(column).cast("string"), F.lit("null")).alias(ID_KEY)


def contamination(
    documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, slop: int = 0, near_slop: int | None = None
) -> DataFrame:
    """For every row: doc_id, n_words, n_hit (words inside any passage found) and the items found, sorted as text.

    With ``near_slop``, ``near_items`` lists the items with passages whose words are up to that many places off.
    """
    rows, passages = find_passages(documents, benchmark, window, slop, near_slop)
    own = ~F.col("near")
    covered = F.flatten(F.transform("spans", lambda s: F.sequence(s.start, s.start + s.length - 1)))
    hits = (
        passages.groupBy(id_key(), TEXT_KEY)
        .agg(
            F.collect_set(F.when(own, F.col("item_id").cast("string"))).alias("items"),
            F.collect_set(F.when(own, F.struct("start", "length"))).alias("spans"),
            F.collect_set(F.when(F.col("near"), F.col("item_id").cast("string"))).alias("near_items"),
        )
        .select(
            ID_KEY,
            TEXT_KEY,
            F.array_sort("items").alias("items"),
            F.size(F.array_distinct(covered)).alias("n_hit"),
            F.array_sort("near_items").alias("near_items"),
        )
    )
    return rows.select("doc_id", id_key(), TEXT_KEY, "n_words").join(hits, [ID_KEY, TEXT_KEY], "left").select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        F.coalesce(F.col("n_hit").cast("long"), F.lit(0).cast("long")).alias("n_hit"),
        *[F.coalesce(name, F.array().cast("array<string>")).alias(name) for name in ("items", "near_items")[: 1 + (near_slop is not None)]],
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, slop: int = 0) -> DataFrame:
    """``documents`` in which no benchmark passage was found, all columns kept."""
    _, passages = find_passages(documents, benchmark, window, slop)
    found = passages.select(id_key(), TEXT_KEY).distinct()
    return keyed_rows(documents).join(found, [ID_KEY, TEXT_KEY], "left_anti").select(f"{ROW}.*")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document lies in passages of the benchmark, and of which items.

    ``near_items`` also names items whose words stand up to ``NEAR_SLOP`` places off.
    """
    benchmark = spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")
    found = contamination(documents_of(spark, data_dir), benchmark, near_slop=NEAR_SLOP)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "near_items",
    )
