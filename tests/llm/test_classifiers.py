"""Learned operators: accuracy on rows they never learned from, and odd inputs."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from cadenza.llm import toxicity
from cadenza.llm.language import document_languages, identify_language, language_samples
from cadenza.llm.licences import document_licences, find_licences, learn_licences
from cadenza.llm.quality import document_quality, drop_poor, learn_quality, quality_features
from cadenza.llm.toxicity import document_toxicity, evidence, learn_toxicity, plain_words, toxicity_features, toxicity_scores

LABELS = "doc_id long, quality int, toxic int"


def held_out_accuracy(spark, scored, data_dir, label):
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").dropna()
    judged = scored.where("held_out").join(labels, "doc_id")
    return judged.agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0]


def test_quality_of_unseen_documents(spark, mid_dir):
    scored = document_quality(spark, mid_dir)
    assert scored.count() == spark.read.parquet(f"{mid_dir}/documents.parquet").count()
    assert held_out_accuracy(spark, scored, mid_dir, "quality") > 0.95


def test_toxicity_of_unseen_documents(spark, mid_dir):
    scored = document_toxicity(spark, mid_dir)
    assert scored.where("score between 0 and 1").count() == spark.read.parquet(f"{mid_dir}/documents.parquet").count()
    assert held_out_accuracy(spark, scored, mid_dir, "toxic") > 0.93


def test_language_of_unseen_documents(spark, mid_dir):
    truth = spark.read.parquet(f"{mid_dir}/documents.parquet").select("doc_id", "lang")
    judged = document_languages(spark, mid_dir).where("held_out").join(truth, "doc_id")
    assert judged.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95


@pytest.fixture(scope="module")
def labelled(spark, documents):
    # Texts and labels made up for the test: every fourth text shouts, every third insults.
    rows, labels = [], []
    for i in range(240):
        words = [f"word{(i * 7 + k * k) % 113}" for k in range(40)]
        if i % 3 == 0:
            words[5 + i % 20] = ("gronk", "gronker", "Gr0nk")[i % 9 // 3]
            words[30] = "gronk"
        rows.append((i, " ".join(words).upper() if i % 4 == 0 else " ".join(words)))
        labels.append((i, int(i % 4 != 0), int(i % 3 == 0)))
    labels += [(None, 1, 1), (3, None, None), (9999, 0, 0), (8, 0, 0)]
    return documents(rows), spark.createDataFrame(labels, LABELS)


def test_poor_texts_are_dropped(documents, labelled, odd_rows):
    table, labels = labelled
    model = learn_quality(table, labels)
    assert {r.doc_id for r in drop_poor(table, model).collect()} == {i for i in range(240) if i % 4}
    kept = drop_poor(documents(odd_rows), model)
    assert kept.columns == documents(odd_rows).columns and kept.count() > 0


def test_acceptance_threshold_counts_every_labelled_text(labelled):
    table, labels = labelled
    model = learn_quality(table, labels, max_sample=24)
    features = {r.doc_id: quality_features(r.text) for r in table.collect()}
    known = {r.doc_id: r.quality for r in labels.dropna().collect() if r.doc_id in features and zlib.crc32(str(r.doc_id).encode()) % 4 != 2}
    known |= {8: 0} if 8 in known else {}
    scores = np.sort([np.dot(features[i], model.weights) for i in known])
    poor = sum(q != 1 for q in known.values())
    assert model.threshold == pytest.approx((scores[poor - 1] + scores[poor]) / 2)


def test_insults_are_found(documents, labelled, odd_rows):
    table, labels = labelled
    model = learn_toxicity(table, labels)
    found = {r.doc_id for r in toxicity_scores(table, model).where("score >= 0.7").collect()}
    assert found == {i for i in range(240) if i % 3 == 0}
    odd = toxicity_scores(documents(odd_rows), model).collect()
    assert len(odd) == len(odd_rows) and all(r.score < 0.7 for r in odd)


def test_only_words_that_begin_like_a_term_are_looked_up(monkeypatch):
    looked_up, terms_of = [], toxicity.terms_of
    monkeypatch.setattr(toxicity, "terms_of", lambda word: looked_up.append(word) or terms_of(word))
    weights = {"gronk": 9.0, "gron-": 8.5, "zog": 10.0}
    # Made up for the test: capitals of two scripts, one disguised word, repeats and signs without letters.
    text = "You GRONKER, you gr0nk! Éé Ωω zog zoggy -- " + "calm words " * 50
    found = toxicity_features(text, weights, {"gron", "zog"})
    assert sorted(looked_up) == ["gronk", "gronker", "zog"]
    n = len(text.split())
    assert found == pytest.approx([np.log1p(3), 3 / n, 10.0, np.log1p(3), np.log1p(3), 10 / len(text), 1 / n, 1 / n])
    assert toxicity_features(" \n", weights, {"gron", "zog"}) == [0.0] * toxicity.FEATURES


def test_one_class_or_no_labels(spark, labelled, documents):
    table, labels = labelled
    none = labels.where("false")
    assert drop_poor(table, learn_quality(table, none)).count() == 240
    assert drop_poor(table, learn_quality(table, labels.where("quality = 0"))).count() == 0
    assert drop_poor(documents([]), learn_quality(documents([]), labels)).count() == 0
    assert toxicity_scores(table, learn_toxicity(table, none)).where("score = 0").count() == 240
    assert toxicity_scores(table, learn_toxicity(table, labels.where("toxic = 1"))).where("score = 1").count() == 240


def test_features():
    assert quality_features("") == [0.0] * 6 and quality_features("a") == [0.0] * 6
    assert plain_words("You st*p1d, 1d10t! 2024 a-b") == (["you", "stpid", "idiot", "2024", "ab"], 3)
    assert evidence(10, 0, 0.1) > evidence(5, 0, 0.1) > evidence(5, 4, 0.1) > 0 == evidence(4, 5, 0.1) == evidence(1, 0, 0.1)


def test_language_of_odd_texts(spark, documents, odd_rows):
    samples = {"de": ("und der die das nicht ist " * 50).encode(), "en": ("and the of that not is with river mill " * 50).encode()}
    table = documents(odd_rows)
    found = identify_language(table, samples)
    assert found.columns == [*table.columns, "language"]
    best = {(r.doc_id, r.text): r.language for r in found.collect()}
    assert best[5, dict(odd_rows[:1])[5]].best == "en"
    assert best[7, None].best == best[8, ""].best == best[9, " \n "].best == "und" and best[7, None].rejected
    assert {r.language.best for r in identify_language(table, {}).collect()} == {"und"}
    assert language_samples(documents([])) == {}


def test_licence_notices(spark, documents, small_dir, mid_dir):
    table = spark.read.parquet(f"{mid_dir}/documents.parquet")
    notice = r"(?m)^(Licensed under|Released under|This work is licensed|All rights reserved)"
    want = {r.doc_id for r in table.where(F.col("text").rlike(notice)).collect()}
    found = document_licences(spark, mid_dir).where("confirmed").collect()
    assert {r.doc_id for r in found} == want
    model = learn_licences(table)
    # Notices made up for the test from public licence names and invented holders.
    rows = [
        (1, "intro\n\nReleased under the MIT License.\nmore"),
        (2, "This file is licensed under the Apache License, Version 2.0"),
        (3, "He lost his driving license on the way to the apache village."),
        (4, None),
        (5, ""),
        (6, "All rights reserved."),
        (7, "Copyright (c) 2019 Example Press"),
        (8, "© 2021 Jo Sample and others"),
        (9, "All seats were reserved, and all of them had the right to stay."),
    ]
    confirmed = find_licences(documents(rows), model).where("confirmed").collect()
    assert {(r.doc_id, r.paragraph, r.family) for r in confirmed} == {
        (1, 2, "MIT"),
        (2, 0, "Apache"),
        (6, 0, "Copyright"),
        (7, 0, "Copyright"),
        (8, 0, "Copyright"),
    }
    assert find_licences(documents([]), model).count() == 0


def test_one_odd_line_does_not_raise_the_bar_for_notices(spark, documents):
    # Texts made up for the test: one line of licence names among 6,000 ordinary ones.
    lines = [" ".join(f"word{(i * 7 + k * k) % 113}" for k in range(12)) for i in range(30)]
    untrained = spark.range(1000, 1100).where("pmod(xxhash64(id, 'training'), 2) = 1").first().id
    rows = [(i, "\n".join(lines)) for i in range(200)] + [(untrained, "Apache Mozilla GNU BSD SPDX identifier")]
    assert learn_licences(documents(rows)).believed == 0.5
