"""The random split of the recommender rows depends on the rows alone, not on how they are stored."""

from __future__ import annotations

import math
import os
from collections import Counter

import pytest

from cadenza.plans import recommender
from cadenza.session import read_table

TABLES = ("song_mismatches", "accepted_matches")


def split_rows(spark, data_dir) -> Counter:
    return Counter(map(tuple, recommender.random_split_listens(spark, data_dir).collect()))


@pytest.fixture(scope="module")
def assigned(spark, data_root):
    return split_rows(spark, os.path.join(data_root, "sf0.01"))


def test_share_of_training_rows(assigned):
    n = sum(assigned.values())
    train = sum(count for row, count in assigned.items() if row[3] == "train")
    assert abs(train - 0.7 * n) <= 5 * math.sqrt(0.21 * n) + 1


@pytest.mark.parametrize("files", [1, 4])
def test_storage_does_not_change_the_split(spark, data_root, scratch_dir, assigned, files):
    source = os.path.join(data_root, "sf0.01")
    for table in TABLES:
        read_table(spark, source, table).write.parquet(f"{scratch_dir}/{table}.parquet")
    read_table(spark, source, "listens").repartition(files).write.parquet(f"{scratch_dir}/listens.parquet")
    assert split_rows(spark, scratch_dir) == assigned


def test_exact_repeats_draw_independently(spark, data_root):
    rows = split_rows(spark, os.path.join(data_root, "odd"))
    both = [row for row in rows if row[3] == "train" and (*row[:3], "test") in rows]
    assert both, "some exact repeats should land on both sides"
