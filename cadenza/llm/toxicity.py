"""Toxicity of texts: boosted trees over dense features, with calibrated scores.

The features count words of a lexicon, how near they stand to a second-person
word, capitals, punctuation and obfuscated spellings.  The lexicon is learned
from labelled texts: words and word beginnings that toxic texts use far more
often than chance allows.  Isotonic regression on texts that the trees have not
seen turns their output into calibrated scores.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Set
from dataclasses import dataclass
from string import ascii_uppercase

import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.common import documents_of, in_fold, labelled_sample, landed

# Documents with crc32(doc_id) mod FOLDS equal to HELD_OUT are never learned from.
FOLDS, HELD_OUT = 3, 1
# Labelled documents that lexicon, trees and calibration are learned from at most.
MAX_SAMPLE = 9_000
# A text counts as toxic at or above this score.
TOXIC = 0.7
# Letters of the word beginnings in the lexicon, and the evidence each term needs.
BEGINNINGS, MIN_EVIDENCE = (4, 5), 8.0
# First letters, which a word shares with every term that it matches.
HEAD = min(BEGINNINGS)
# Words on each side within which a second-person word counts as near.
NEAR = 5

SECOND_PERSON = frozenset(
    # English, French, German, Spanish
    "you your yours yourself u ur "
    "tu te toi ton ta tes vous votre vos "
    "du dich dir dein deine deinen deiner ihr euch euer sie "
    "tú ti tus usted ustedes vosotros vuestro".split()
)
# Signs that stand for letters in disguised words.
DISGUISES = str.maketrans("013457@$!", "oieastasi")
EDGES = ".,;:!?'\"()[]{}<>-_*#%&|/\\…«»“”‘’¡¿"
PLAIN = re.compile(r"[^\W\d_]*")


def plain_words(text: str) -> tuple[list[str], int]:
    """Words in lower case without punctuation around them, disguised letters restored; and how many were disguised."""
    words, disguised = text.lower().split(), 0
    for i, raw in enumerate(words):
        if raw.isalpha():
            continue
        word = raw.strip(EDGES)
        if not word.isalpha() and word:
            letters = sum(map(str.isalpha, word))
            if 2 <= letters < len(word):
                word = "".join(filter(str.isalpha, word.translate(DISGUISES)))
                disguised += 1
        words[i] = word
    return words, disguised


def terms_of(word: str) -> list[str]:
    """Lexicon entries a word can match: itself, and its beginnings (with a hyphen)."""
    return [word, *(word[:n] + "-" for n in BEGINNINGS if len(word) >= n)] if word else []


def evidence(toxic: int, clean: int, share: float) -> float:
    """Log-likelihood ratio for a term's lean towards toxic texts, 0 if most of its texts are clean."""
    n = toxic + clean
    if toxic < 2 or 2 * toxic < n:
        return 0.0
    return toxic * math.log(toxic / (n * share)) + (clean * math.log(clean / (n * (1 - share))) if clean else 0.0)


@dataclass(frozen=True)
class Lexicon:
    """Texts of each class in which a term occurs, and the share of toxic texts."""

    counts: dict[str, tuple[int, int]]
    share: float

    def weights(self, own_label: int | None = None) -> dict[str, float]:
        """Evidence of each term; with ``own_label``, without the text it is looked up for."""
        toxic, clean = int(own_label == 1), int(own_label == 0)
        found = {t: evidence(max(a - toxic, 0), max(b - clean, 0), self.share) for t, (a, b) in self.counts.items()}
        return {t: w for t, w in found.items() if w >= MIN_EVIDENCE}


def learn_lexicon(sample: DataFrame) -> Lexicon:
    """Count terms in a bounded sample of labelled texts (text, label), which also bounds the lexicon.

    Texts are counted by the word before a term: copies of one text repeat it and
    so count once, however many there are.
    """

    def contexts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, label in zip(batch["text"], batch["label"], strict=True):
                words, _ = plain_words(text)
                first = {t: before for before, word in zip(["", *words], words, strict=False) for t in terms_of(word)}
                rows += [(term, before, label) for term, before in first.items()]
            yield pd.DataFrame(rows, columns=["term", "before", "label"])

    share = sample.agg(F.avg("label")).first()[0]
    counted = (
        sample.select("text", "label")
        .mapInPandas(contexts, "term string, before string, label int")
        .distinct()
        .groupBy("term")
        .agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
        .where("toxic >= 2 and toxic >= clean")
        .collect()
    )
    return Lexicon({row.term: (row.toxic, row.clean) for row in counted}, share)


FEATURES = 8


def capitals(text: str) -> int:
    """Number of capital letters, in any script."""
    return sum(map(text.count, ascii_uppercase if text.isascii() else filter(str.isupper, set(text))))


def toxicity_features(text: str, weights: dict[str, float], heads: Set[str]) -> list[float]:
    """Lexicon words (number, density, strongest, distinct), those near a second-person word, and style rates.

    ``heads`` are the first letters of the terms in ``weights``.  Few words of a text
    begin like a term, and only these are looked up.
    """
    words, disguised = plain_words(text)
    n = len(words)
    if not n:
        return [0.0] * FEATURES
    likely = [word for word in set(words) if word[:HEAD] in heads]
    found = {word: w for word in likely if (w := max(map(weights.get, terms_of(word), (0.0,) * 3), default=0))}
    hits = [(i, found[word]) for i, word in enumerate(words) if word in found] if found else []
    near = sum(1 for i, _ in hits if not SECOND_PERSON.isdisjoint(words[max(i - NEAR, 0) : i + NEAR + 1]))
    return [
        math.log1p(len(hits)),
        len(hits) / n,
        max((w for _, w in hits), default=0.0),
        math.log1p(len({words[i] for i, _ in hits})),
        math.log1p(near),
        capitals(text) / len(text),
        (text.count("!") + text.count("?")) / n,
        disguised / n,
    ]


def with_features(texts: DataFrame, lexicon: Lexicon, own_labels: bool = False) -> DataFrame:
    """Add the feature vector of the whole text; with ``own_labels``, a text is no evidence for itself."""

    @F.pandas_udf("array<double>")
    def features(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        weights = {label: lexicon.weights(label) for label in ((0, 1) if own_labels else (None,))}
        heads = {label: {term[:HEAD] for term in terms} for label, terms in weights.items()}
        for text, label in batches:
            labels = label if own_labels else [None] * len(text)
            yield pd.Series([toxicity_features(t or "", weights[k], heads[k]) for t, k in zip(text, labels, strict=True)])

    label = F.col("label") if own_labels else F.lit(0)
    return texts.withColumn("features", array_to_vector(features("text", label)))


@dataclass(frozen=True)
class ToxicityModel:
    """Lexicon, trees and calibration; without ``trees`` every text gets the score ``constant``."""

    lexicon: Lexicon | None = None
    trees: PipelineModel | None = None
    calibration: PipelineModel | None = None
    constant: float = 0.0


def learn_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    folds: int = FOLDS,
    held_out: int = HELD_OUT,
    max_sample: int = MAX_SAMPLE,
) -> ToxicityModel:
    """Learn from at most ``max_sample`` labelled documents (``toxic`` 1 or 0).

    A quarter of them calibrates the scores, the rest grows the trees.  Without
    toxic examples every score is 0; with nothing else, it is 1.
    """
    sample = landed(labelled_sample(documents, labels, "toxic", folds, held_out, max_sample), "toxicity-sample")
    classes = {row.label for row in sample.select("label").distinct().collect()}
    if not {0, 1} <= classes:
        return ToxicityModel(constant=float(1 in classes))
    lexicon = learn_lexicon(sample)
    rows = landed(with_features(sample, lexicon, own_labels=True).select("doc_id", "label", "features"), "toxicity-features")
    calibrating = F.pmod(F.xxhash64("doc_id", F.lit("calibration")), F.lit(4)) == 0
    grown = rows.where(~calibrating)
    if grown.select("label").distinct().count() < 2:
        grown = rows
    trees = GBTClassifier(maxIter=15, maxDepth=3, stepSize=0.3, seed=7, labelCol="label").fit(grown.coalesce(1))
    judged = trees.transform(rows.where(calibrating)).select("label", toxic_probability().alias("raw"))
    if judged.select("label").distinct().count() < 2:
        judged = trees.transform(rows).select("label", toxic_probability().alias("raw"))
    calibration = IsotonicRegression(featuresCol="raw", labelCol="label", predictionCol="score").fit(judged)
    return ToxicityModel(lexicon, trees, calibration)


def toxic_probability():
    """The trees' output for the toxic class."""
    return vector_to_array("probability")[1]


def toxicity_scores(texts: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and score (0 to 1) of every row, from its whole text; null counts as empty."""
    texts = texts.select("doc_id", "text")
    if model.trees is None:
        return texts.select("doc_id", F.lit(model.constant).alias("score"))
    judged = model.trees.transform(with_features(texts, model.lexicon).select("doc_id", "features"))
    scored = model.calibration.transform(judged.select("doc_id", toxic_probability().alias("raw")))
    return scored.select("doc_id", F.least(F.greatest("score", F.lit(0.0)), F.lit(1.0)).alias("score"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labelled rows outside the held-out fold."""
    documents = documents_of(spark, data_dir)
    model = learn_toxicity(documents, spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet"))
    return toxicity_scores(documents, model).select(
        "doc_id",
        in_fold("doc_id", FOLDS, HELD_OUT).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC).cast("int").alias("predicted"),
    )
