"""Helpers shared by the text operators: landed tables, folds, labelled samples, row keys.

Documents are rows with an id and a text.  Any other column rides along
untouched, whatever its name: operators pack the row into one struct while they
work and unpack it at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.session import run_folder

# Names used for the packed row and its keys; they never meet the caller's own columns.
ROW, ID_KEY, TEXT_KEY = "row", "id_key", "text_key"


def landed(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared run folder and read it back.

    This cuts the lineage like a checkpoint, but stays compact and lets later
    steps read single columns.  The files outlive lost executors.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold(id_col: str, folds: int) -> Column:
    """Fold number of a row: the CRC-32 of its id written as text, modulo ``folds``."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def in_fold(id_col: str, folds: int, held_out: int) -> Column:
    """Whether a row belongs to the held-out fold; a row without an id does not."""
    return F.coalesce(fold(id_col, folds) == held_out, F.lit(False))


def learning_labels(labels: DataFrame, label_col: str, folds: int, held_out: int) -> DataFrame:
    """Every label outside the held-out fold: doc_id, label.

    Rows without an id or a label are left out; a document labelled more than
    once takes its largest label.
    """
    return (
        labels.where(F.col("doc_id").isNotNull() & F.col(label_col).isNotNull())
        .where(~in_fold("doc_id", folds, held_out))
        .groupBy("doc_id")
        .agg(F.max(F.col(label_col)).cast("int").alias("label"))
    )


def labelled_sample(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str,
    folds: int,
    held_out: int,
    max_rows: int,
) -> DataFrame:
    """At most ``max_rows`` labelled documents outside the held-out fold: doc_id, text, label.

    The sample takes the labels whose hashed ids are smallest, so it is the same
    on every run and spread over the whole table.  Because the sample is bounded,
    its ids can be broadcast to the documents.
    """
    every = learning_labels(labels, label_col, folds, held_out)
    chosen = every.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.join(F.broadcast(chosen), "doc_id")


def keyed_rows(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row packed in one struct beside the two keys that name it: its id and a hash of its text.

    Rows with the same keys repeat each other's id and text.
    """
    return documents.select(
        F.struct("*").alias(ROW),
        F.coalesce(F.col(id_col).cast("string"), F.lit("null")).alias(ID_KEY),
        F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))).alias(TEXT_KEY),
    )


def keep_one_each(documents: DataFrame, keepers: DataFrame) -> DataFrame:
    """Rows of ``documents`` named by the keys in ``keepers``, one row for each name.

    The texts cross the network once: the join and the removal of repeats share
    the same keys.
    """
    kept = keyed_rows(documents).join(keepers.select(ID_KEY, TEXT_KEY), [ID_KEY, TEXT_KEY], "left_semi")
    return kept.dropDuplicates([ID_KEY, TEXT_KEY]).select(f"{ROW}.*")


def documents_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
