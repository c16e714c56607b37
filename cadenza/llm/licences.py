"""Licence notices in documents, found by a trained paragraph classifier.

A multinomial logistic regression with sparse weights over words and word pairs
tells licence families apart.  It is trained on excerpts of well-known notices
and on ordinary paragraphs of the documents themselves, which form the unknown
class; the probability a notice needs is calibrated on all ordinary paragraphs
that the training has not seen.  Each prediction is then compared with the notices of
its family.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.common import documents_of, landed

# Sentences of public licence notices, by family.
NOTICES = {
    "Apache": (
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Licensed under the BSD 3-Clause License.",
        "SPDX-License-Identifier: BSD-3-Clause",
    ),
    "Copyright": (
        "All rights reserved.",
        "Copyright (c) 2020 The Authors. All rights reserved.",
        "Copyright 2020 by the contributors",
        "Copyright (c) the original authors and contributors",
        "No part of this publication may be reproduced without the prior written permission of the publisher.",
    ),
    "Creative Commons": (
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "This work is licensed under the Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
        "Licensed under CC BY-NC 4.0.",
        "Licensed under CC BY-SA 4.0.",
        "Text is available under the Creative Commons Attribution-ShareAlike License",
        "SPDX-License-Identifier: CC-BY-4.0",
    ),
    "GPL": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
        "You should have received a copy of the GNU General Public License along with this program.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ),
    "MIT": (
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction',
        "SPDX-License-Identifier: MIT",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
        "SPDX-License-Identifier: MPL-2.0",
    ),
}
UNKNOWN = "unknown"
FAMILIES = (UNKNOWN, *NOTICES)

# Ordinary paragraphs learned from, at most.
MAX_ORDINARY = 4_000
# Shortest excerpt of a notice, in words; share of ordinary paragraphs that may pass for a notice.
EXCERPT_WORDS, FALSE_ALARMS = 4, 0.0005
# Share of a paragraph's words that one notice of the family must hold, or the other way round.
MIN_SIMILARITY = 0.7

# A copyright mark and its year, in the words of a paragraph; the holder's name may be anything.
DATED_COPYRIGHT = r"(^| )copyright( c| copyright)* (19|20)\d\d( |$)"

# Slots that words and word pairs are hashed to.
SLOTS = 1 << 14


def words_of(text: Column) -> Column:
    """Words of a paragraph in lower case; the copyright sign counts as the word."""
    plain = F.replace(F.lower(text), F.lit("©"), F.lit(" copyright "))
    return F.filter(F.split(plain, r"[^\p{L}\p{N}]+"), lambda w: w != "")


def with_features(paragraphs: DataFrame) -> DataFrame:
    """Add the sparse vector of words and word pairs of ``words``."""
    pairs = F.zip_with(
        "words", F.slice("words", 2, F.greatest(F.size("words"), F.lit(1))), lambda a, b: F.concat_ws(" ", a, b)
    )
    hashing = HashingTF(numFeatures=SLOTS, binary=True, inputCol="grams", outputCol="features")
    return hashing.transform(paragraphs.withColumn("grams", F.concat("words", pairs))).drop("grams")


def paragraphs_of(documents: DataFrame) -> DataFrame:
    """Every line with text: doc_id, paragraph (its number), text, words."""
    lines = documents.select("doc_id", F.posexplode(F.split("text", "\n")).alias("paragraph", "text"))
    return lines.withColumn("words", words_of(F.col("text"))).where(F.size("words") > 0)


def _excerpts(spark: SparkSession) -> DataFrame:
    """Whole notices, every beginning and end of them, and dated copyright marks."""
    rows = []
    for label, family in enumerate(FAMILIES[1:], 1):
        for notice in NOTICES[family]:
            words = notice.split()
            cuts = range(EXCERPT_WORDS, len(words))
            rows += [(float(label), notice)] * (1 + len(words))
            rows += [(float(label), " ".join(words[:n])) for n in cuts] + [(float(label), " ".join(words[-n:])) for n in cuts]
    # The holder's name tells nothing, so dated marks are learned without one.
    label = float(FAMILIES.index("Copyright"))
    rows += [(label, f"{mark} {year}") for year in range(1970, 2040) for mark in ("Copyright", "Copyright (c)", "Copyright ©") * 2]
    return spark.createDataFrame(rows, "label double, text string").select("label", words_of(F.col("text")).alias("words"))


@dataclass(frozen=True)
class LicenceModel:
    """The fitted classifier, the probability from which a notice is believed without confirmation, and what it was set on."""

    classifier: LogisticRegressionModel
    believed: float
    judged: DataFrame


def similarity(words: Column, family: Column) -> Column:
    """Largest share of words in common between a paragraph and a notice of the family, over the shorter of both.

    A dated copyright mark is a whole notice, whoever holds the right.
    """
    per_family = []
    for name in NOTICES:
        shares = []
        for notice in NOTICES[name]:
            own = F.array_distinct(words_of(F.lit(notice)))
            shorter = F.least(F.size(own), F.size(F.array_distinct(words)))
            shares.append(F.size(F.array_intersect(words, own)) / F.greatest(shorter, F.lit(EXCERPT_WORDS)))
        if name == "Copyright":
            shares.append(F.concat_ws(" ", words).rlike(DATED_COPYRIGHT).cast("double"))
        per_family.append((name, F.greatest(*shares)))
    chosen = F.lit(0.0)
    for name, share in per_family:
        chosen = F.when(family == name, share).otherwise(chosen)
    return chosen


def nearest_notice() -> Column:
    """Similarity of ``words`` to the nearest notice of any family."""
    return F.greatest(*[similarity(F.col("words"), F.lit(name)) for name in NOTICES])


def judge(documents: DataFrame, classifier: LogisticRegressionModel) -> DataFrame:
    """Every paragraph: doc_id, paragraph, and for those more likely a notice than not, what is known of them.

    That is ``probability`` (of any notice), ``family``, ``similarity`` to the family's notices,
    ``nearest`` (similarity to any notice) and ``text``; they are null for ordinary paragraphs.
    """
    classified = classifier.transform(with_features(paragraphs_of(documents.select("doc_id", "text"))))
    scored = classified.select("doc_id", "paragraph", "text", "words", vector_to_array("probability").alias("chances"))
    scores = F.slice("chances", 2, len(NOTICES))
    family = F.element_at(F.array(*map(F.lit, NOTICES)), F.array_position(scores, F.array_max(scores)).cast("int"))
    notice = 1 - F.get("chances", F.lit(0))
    likely = F.col("probability").isNotNull()
    named = scored.withColumn("probability", F.when(notice > 0.5, notice)).withColumn("family", F.when(likely, family))
    return named.select(
        "doc_id",
        "paragraph",
        "probability",
        "family",
        F.when(likely, similarity(F.col("words"), F.col("family"))).alias("similarity"),
        F.when(likely, nearest_notice()).alias("nearest"),
        F.when(likely, F.col("text")).alias("text"),
    )


def needed_probability(judged: DataFrame) -> float:
    """Probability, at least one half, that no more than ``FALSE_ALARMS`` of the ordinary paragraphs exceed.

    Ordinary are all paragraphs but those that both the classifier and the
    comparison take for a notice.
    """
    # Values up to one half count as one, so the exact percentile keeps few of them in memory.
    ordinary = F.when(F.col("probability").isNull(), 0.5).when(F.col("nearest") < MIN_SIMILARITY, F.col("probability"))
    return judged.agg(F.percentile(ordinary, 1 - FALSE_ALARMS)).first()[0] or 0.5


def learn_licences(documents: DataFrame) -> LicenceModel:
    """Train on notice excerpts and on a bounded sample of the documents' own paragraphs.

    The sample takes one paragraph each of the documents with the smallest hashed
    ids.  Paragraphs that share most words with a notice are left out of it.  All
    other paragraphs calibrate the probability that a notice needs.
    """
    spark = documents.sparkSession
    some = documents.where(F.length("text") > 0).orderBy(F.xxhash64("doc_id"), "doc_id").select("doc_id").limit(2 * MAX_ORDINARY)
    first = documents.join(F.broadcast(some), "doc_id").select("doc_id", F.split("text", "\n").alias("lines"))
    training = F.pmod(F.xxhash64("doc_id", F.lit("training")), F.lit(2)) == 0
    chosen = first.where(training).withColumn("paragraph", F.pmod(F.xxhash64("doc_id"), F.size("lines")).cast("int"))
    line = F.element_at("lines", F.col("paragraph") + 1)
    ordinary = chosen.select("doc_id", "paragraph", words_of(line).alias("words")).where(F.size("words") > 0)
    seen = landed(ordinary.where(nearest_notice() < MIN_SIMILARITY), "ordinary-paragraphs")
    rows = with_features(_excerpts(spark).unionByName(seen.select(F.lit(0.0).alias("label"), "words")))
    classifier = LogisticRegression(
        family="multinomial", regParam=1e-4, elasticNetParam=0.5, maxIter=60, standardization=False
    ).fit(rows.coalesce(2))
    judged = landed(judge(documents, classifier), "judged-paragraphs")
    place = ["doc_id", "paragraph"]
    unseen = judged.join(F.broadcast(seen.select(place)), place, "left_anti")
    return LicenceModel(classifier, needed_probability(unseen), judged)


def notices(judged: DataFrame, believed: float) -> DataFrame:
    """The judged paragraphs that are confirmed, or likelier than what is ``believed``."""
    confirmed = F.col("similarity") >= MIN_SIMILARITY
    return judged.where(confirmed | (F.col("probability") > believed)).select(
        "doc_id", "paragraph", "family", "probability", "similarity", confirmed.alias("confirmed"), "text"
    )


def find_licences(documents: DataFrame, model: LicenceModel) -> DataFrame:
    """Paragraphs that read like a licence notice.

    Columns: doc_id, paragraph, family, probability, similarity, confirmed (the
    comparison with the family's notices agrees), text.  A confirmed notice needs
    no more than a probability above one half; of equally likely families the first by
    name is taken.  Texts are read whole, however long.  Null and empty texts
    have no paragraphs, an empty table gives no rows, and rows that repeat an id are searched one by one.
    """
    return notices(judge(documents, model.classifier), model.believed)


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence notice in every document; the paragraphs are judged once, for the calibration and the result."""
    model = learn_licences(documents_of(spark, data_dir))
    return notices(model.judged, model.believed)
