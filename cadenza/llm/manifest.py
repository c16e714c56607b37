"""A Merkle manifest of the documents: proofs of membership from a content-addressed graph.

Every document is a leaf.  Per language, leaves in id order are bound eight at a
time into parents until one node remains; the nodes of all languages are bound
the same way into the root.  A parent's digest covers its children's digests, so
the root fixes every document.

The graph is stored as records from a digest to its children, packed by subtrees of
two levels.  A request for a leaf starts at the root and descends by the digits of the
leaf's rank: each digit selects one child, and the children not selected are
collected.  Reversed, they are the proof.  Requests for leaves below the same node
travel as one, so a level moves no more rows than it has packs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, StructType

from cadenza.llm.common import landed
from cadenza.operators.joins import bounded
from cadenza.operators.ordering import global_positions

# Children of a node, levels in a pack, and so the leaves of a pack.
FAN_OUT, PACK_LEVELS = 8, 2
PACK = FAN_OUT**PACK_LEVELS
DIGEST_BYTES = 32
# Packs of requests answered at once.
PACKS_AT_ONCE = 128

RECORDS = "array<struct<digest: binary, children: array<binary>>>"
PATH = "array<struct<position: int, siblings: binary>>"


def digest_of(digests: bytes) -> bytes:
    """Digest of digests given one after another; they are hashed as hexadecimal text."""
    return sha256(digests.hex().encode()).digest()


def leaf_digest(text: Column) -> Column:
    """Digest of a document's row: each field with its length in bytes, or a dash for null."""
    fields = [F.col(name).cast("string") for name in ("doc_id", "source", "lang", "n_chars")] + [text]
    parts = [F.coalesce(F.concat(F.octet_length(f).cast("string"), F.lit(":"), f), F.lit("-")) for f in fields]
    return F.unhex(F.sha2(F.concat(*parts).cast("binary"), 256))


def levels_above(size: int) -> int:
    """Levels that a pack binds over ``size`` nodes of its tree: all that remain, or a full pack's."""
    levels, nodes = 0, size
    while nodes > 1 and levels < PACK_LEVELS:
        levels, nodes = levels + 1, -(-nodes // FAN_OUT)
    return levels


def bind(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bind the nodes of each pack: the digest on top, and the record of every node made."""
    for batch in batches:
        tops, packs = [], []
        for size, nodes in zip(batch["size"].to_pylist(), batch["nodes"].to_pylist(), strict=True):
            level, records = [node["digest"] for node in nodes], []
            for _ in range(levels_above(size)):
                runs = [level[i : i + FAN_OUT] for i in range(0, len(level), FAN_OUT)]
                level = [digest_of(b"".join(run)) for run in runs]
                records += [{"digest": digest, "children": run} for digest, run in zip(level, runs, strict=True)]
            tops.append(level[0])
            packs.append(records)
        kind = pa.list_(pa.struct({"digest": pa.binary(), "children": pa.list_(pa.binary())}))
        kept = [batch[name] for name in ("tree", "size", "block")]
        yield pa.RecordBatch.from_arrays(
            [*kept, pa.array(tops, pa.binary()), pa.array(packs, kind)], ["tree", "size", "block", "digest", "records"]
        )


def grow(nodes: DataFrame, largest: int) -> list[DataFrame]:
    """Bind ``tree, size, rank, digest`` rows until every tree has one node.

    ``size`` is the number of nodes of the tree, ``largest`` the largest of them.
    Returns the stored packs (``tree, size, block, digest, records``), leaves first.
    """
    tiers = []
    while True:
        packs = nodes.groupBy("tree", "size", F.floor(F.col("rank") / PACK).alias("block")).agg(
            F.array_sort(F.collect_list(F.struct("rank", "digest"))).alias("nodes")
        )
        bound = packs.mapInArrow(bind, f"tree long, size long, block long, digest binary, records {RECORDS}")
        tiers.append(landed(bound, "manifest"))
        if largest <= PACK:
            return tiers
        largest = -(-largest // PACK)
        nodes = tiers[-1].select("tree", F.ceil(F.col("size") / PACK).alias("size"), F.col("block").alias("rank"), "digest")


def descend(tiers: list[DataFrame], roots: DataFrame, requests: DataFrame) -> DataFrame:
    """Answer requests for leaves: ``tree, rank, request, node`` and the ``path`` to the leaf from the root.

    ``roots`` holds for each tree its top ``digest`` and the ``path`` that leads there;
    ``requests`` the tree and rank of each leaf wanted and a struct that is handed through.
    """
    block = F.floor(F.col("rank") / PACK).alias("block")
    asked = []
    for _ in tiers:
        asked.append(requests.groupBy("tree", block).agg(F.collect_list(F.struct("rank", "request")).alias("asked")))
        if len(asked) == 1:
            asked[0] = landed(asked[0], "manifest-requests")
        requests = asked[-1].select("tree", F.col("block").alias("rank"), F.struct(F.lit(0)).alias("request"))

    reached = roots.select("tree", F.lit(0).cast("long").alias("block"), "digest", "path")
    for tier, wanted in zip(reversed(tiers), reversed(asked), strict=True):
        # Subtrees with equal leaves have equal digests and need one record.
        packs = tier.select("digest", "size", "records").dropDuplicates(["digest", "size"])
        found = reached.join(wanted, ["tree", "block"]).join(packs, "digest")
        kind = StructType().add("tree", "long").add("rank", "long")
        kind = kind.add("request", wanted.schema["asked"].dataType.elementType["request"].dataType)
        kind = StructType(kind.fields + StructType.fromDDL(f"node binary, path {PATH}").fields)
        answers = found.mapInArrow(_follow(to_arrow_schema(kind)), kind)
        reached = answers.select("tree", F.col("rank").alias("block"), F.col("node").alias("digest"), "path")
    return answers


def _follow(schema: pa.Schema):
    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Descend from the top of each pack to the nodes asked for, one digit of the rank at a time."""
        for batch in batches:
            for start in range(0, len(batch), PACKS_AT_ONCE):
                answers = []
                for pack in batch.slice(start, PACKS_AT_ONCE).to_pylist():
                    children = {record["digest"]: record["children"] for record in pack["records"]}
                    for ask in pack["asked"]:
                        node, path = pack["digest"], list(pack["path"])
                        for level in reversed(range(levels_above(pack["size"]))):
                            digit = ask["rank"] // FAN_OUT**level % FAN_OUT
                            run = children[node]
                            path.append({"position": digit, "siblings": b"".join(run[:digit] + run[digit + 1 :])})
                            node = run[digit]
                        answers.append({"tree": pack["tree"], **ask, "node": node, "path": path})
                yield pa.RecordBatch.from_pylist(answers, schema)

    return follow


@F.udf(BinaryType(), useArrow=True)
def folded(leaf: bytes, proof: list) -> bytes:
    """The root that a leaf and its proof lead to."""
    for step in proof:
        cut = step["position"] * DIGEST_BYTES
        leaf = digest_of(step["siblings"][:cut] + leaf + step["siblings"][cut:])
    return leaf


@dataclass(frozen=True)
class Manifest:
    """The stored graph: its root, the packs of each language's tree and of the tree above, and the ranked leaves."""

    root: bytes
    top: list[DataFrame]
    languages: list[DataFrame]
    leaves: DataFrame


def build_manifest(documents: DataFrame, found_text: str = "text") -> Manifest | None:
    """Store the manifest of ``documents``; None for an empty table.

    Rows without an id come first in their language, and rows that repeat an id are
    ordered by their digest.  Each leaf also keeps ``found``, the digest that its row has
    with the text of column ``found_text``.
    """
    leaves = documents.select(
        "doc_id", "lang", leaf_digest(F.col("text")).alias("leaf"), leaf_digest(F.col(found_text)).alias("found")
    )
    order = [F.col("lang").asc_nulls_first(), F.col("doc_id").asc_nulls_first(), F.col("leaf")]
    placed = landed(global_positions(leaves, order, "place"), "manifest-leaves")
    sizes = placed.groupBy("lang").agg(F.min("place").alias("start"), F.count(F.lit(1)).alias("size"))
    trees = landed(global_positions(sizes, [F.col("start")], "tree").withColumnRenamed("lang", "of"), "manifest-trees")
    many = trees.agg(F.count(F.lit(1)).alias("trees"), F.max("size").alias("largest")).first()
    if not many.trees:
        return None
    ranked = placed.join(bounded(trees), F.col("lang").eqNullSafe(F.col("of"))).withColumn("rank", F.col("place") - F.col("start"))
    languages = grow(ranked.select("tree", "size", "rank", F.col("leaf").alias("digest")), many.largest)
    subroots = languages[-1].select(
        F.lit(0).cast("long").alias("tree"), F.lit(many.trees).cast("long").alias("size"), F.col("tree").alias("rank"), "digest"
    )
    top = grow(subroots, many.trees)
    return Manifest(bytes(top[-1].first().digest), top, languages, ranked.select("tree", "rank", "doc_id", "leaf", "found"))


def proofs(manifest: Manifest, leaves: DataFrame) -> DataFrame:
    """Proof of each of the manifest's ``leaves`` given: all columns of the leaf, ``subroot`` and ``proof``.

    A proof lists, from the leaf to the root, the leaf's position among its run and the digests of the others.
    """
    spark = leaves.sparkSession
    root = spark.createDataFrame([(0, manifest.root, [])], f"tree long, digest binary, path {PATH}")
    trees = leaves.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("rank")).distinct()
    above = descend(manifest.top, root, trees.withColumn("request", F.struct(F.lit(0))))
    subroots = landed(above.select(F.col("rank").alias("tree"), F.col("node").alias("digest"), "path"), "manifest-subroots")
    rest = F.struct(*[name for name in leaves.columns if name not in ("tree", "rank")])
    answers = descend(manifest.languages, subroots, leaves.select("tree", "rank", rest.alias("request")))
    tops = bounded(subroots.select("tree", F.col("digest").alias("subroot")))
    return answers.join(tops, "tree").select("request.*", "subroot", F.reverse("path").alias("proof"))


def verified_proofs(documents: DataFrame, found_text: str = "text") -> DataFrame:
    """Prove every document by the manifest, and check it as it is found now.

    The manifest covers ``text``; column ``found_text`` holds the text found at the
    time of the check.  Columns: doc_id, leaf, subroot, root, proof_sha256 (digest of
    all digests in the proof), folded_root (what the row found leads to), verified.
    One row per input row; an empty table gives none.
    """
    manifest = build_manifest(documents, found_text)
    if manifest is None:
        return documents.sparkSession.createDataFrame(
            [],
            f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, leaf string, subroot string, root string, "
            "proof_sha256 string, folded_root string, verified boolean",
        )
    proven = proofs(manifest, manifest.leaves).withColumn("folded", folded("found", "proof"))

    def shown(digest: str) -> Column:
        return F.lower(F.hex(digest))

    siblings = F.array_join(F.transform("proof", lambda step: F.lower(F.hex(step.siblings))), "")
    root = F.lit(manifest.root)
    return proven.select(
        "doc_id",
        shown("leaf").alias("leaf"),
        shown("subroot").alias("subroot"),
        F.lit(manifest.root.hex()).alias("root"),
        F.sha2(siblings.cast("binary"), 256).alias("proof_sha256"),
        shown("folded").alias("folded_root"),
        (F.col("folded") == root).alias("verified"),
    )
