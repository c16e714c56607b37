"""Language identification by compression.

Each language has a raw-content dictionary: a bounded sample of its own texts.
A text is compressed with the dictionary of every language, and the language
whose dictionary saves most wins.  Whole texts are compressed in short pieces,
so that a long text leans on the dictionaries all the way and not on itself.
When the best two are too close, the answer is rejected.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.llm.common import documents_of, in_fold

UNDETERMINED = "und"
# Documents with crc32(doc_id) mod FOLDS equal to HELD_OUT never reach a dictionary.
FOLDS, HELD_OUT = 5, 0
# Bytes of a dictionary, of a piece, and of what one document adds to a dictionary.
DICTIONARY_BYTES, PIECE_BYTES, SHARE_BYTES = 96_000, 1024, 1500
LEVEL = 9
# Relative saving of the best language over the second below which an answer is rejected.
MIN_MARGIN = 0.01
# How fast the score rises with the margin.
STEEPNESS = 60.0


def language_samples(
    documents: DataFrame, folds: int = FOLDS, held_out: int = HELD_OUT, dictionary_bytes: int = DICTIONARY_BYTES
) -> dict[str, bytes]:
    """A bounded sample of training text for each language: the dictionaries.

    Takes the documents with the smallest hashed ids of each language outside the
    held-out fold, and the middle of each, where a text is most its own.
    """
    share = F.least(F.length("text"), F.lit(SHARE_BYTES))
    known = documents.where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}") & F.col("doc_id").isNotNull()
    ).where(~in_fold("doc_id", folds, held_out))
    order = Window.partitionBy("lang").orderBy("draw", "doc_id")
    chosen = (
        known.select("lang", "doc_id", F.xxhash64("doc_id").alias("draw"))
        .withColumn("n", F.row_number().over(order))
        .where(F.col("n") <= 4 * dictionary_bytes // SHARE_BYTES)
        .select("lang", "doc_id", "n")
    )
    middle = F.substring("text", F.floor((F.length("text") - share) / 2 + 1).cast("int"), share.cast("int"))
    pieces = (
        documents.select("doc_id", "lang", middle.alias("piece"))
        .join(F.broadcast(chosen), ["doc_id", "lang"])
        .select("lang", "n", "piece")
        .orderBy("lang", "n", "piece")
        .toPandas()
    )
    samples = {}
    for lang, own in pieces.groupby("lang"):
        samples[str(lang)] = "\n".join(dict.fromkeys(own["piece"])).lower().encode()[-dictionary_bytes:]
    return samples


class LanguageClassifier:
    """Compares how well each language's dictionary compresses a text."""

    def __init__(self, samples: dict[str, bytes]):
        self.languages = sorted(samples)
        self.compressors = []
        for lang in self.languages:
            content = zstandard.ZstdCompressionDict(samples[lang], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(level=LEVEL)
            self.compressors.append(
                zstandard.ZstdCompressor(level=LEVEL, dict_data=content, write_content_size=False, write_dict_id=False)
            )

    def sizes(self, text: str) -> list[int]:
        """Compressed bytes of the whole text, in lower case, with each dictionary."""
        data = text.lower().encode()
        pieces = [data[i : i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]
        return [sum(len(c.compress(p)) for p in pieces) for c in self.compressors]

    def classify(self, text: str | None) -> tuple[str, float, float]:
        """Best language, score between 0 and 1, and relative margin over the second best."""
        if not self.languages or text is None or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, 0.0
        ranked = sorted(zip(self.sizes(text), self.languages, strict=True))
        if len(ranked) == 1:
            return ranked[0][1], 1.0, 1.0
        best, second = ranked[0][0], ranked[1][0]
        margin = (second - best) / second
        return ranked[0][1], 1 / (1 + math.exp(-STEEPNESS * margin)), margin


def identify_language(documents: DataFrame, samples: dict[str, bytes], min_margin: float = MIN_MARGIN) -> DataFrame:
    """Add a struct ``language`` (best, score, margin, rejected) to every row, from its whole text.

    ``best`` is ``und`` with score 0 if the text is null or has no letter, or if
    there are no dictionaries; ``rejected`` marks these and answers whose margin
    is under ``min_margin``.  Equal sizes go to the language first in the alphabet.
    """

    @F.pandas_udf("best string, score double, margin double")
    def classify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        classifier = LanguageClassifier(samples)
        for texts in batches:
            yield pd.DataFrame([classifier.classify(t) for t in texts], columns=["best", "score", "margin"])

    found = documents.select("*", classify("text").alias("language"))
    rejected = (F.col("language.best") == UNDETERMINED) | (F.col("language.margin") < min_margin)
    return found.withColumn("language", F.col("language").withField("rejected", rejected))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the rows outside the held-out fold."""
    documents = documents_of(spark, data_dir)
    found = identify_language(documents.select("doc_id", "text"), language_samples(documents))
    return found.select(
        "doc_id",
        in_fold("doc_id", FOLDS, HELD_OUT).alias("held_out"),
        F.col("language.best").alias("lang_pred"),
        F.col("language.score").alias("score"),
        F.col("language.rejected").alias("rejected"),
    )
