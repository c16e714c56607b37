"""The physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import os

from cadenza.operators.activity import song_popularity
from cadenza.operators.limits import limit_listens
from cadenza.plans.common import load_clean_listens


def plan_of(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_limits_stream_listens_through_broadcast_joins(spark, data_root, capsys):
    clean = load_clean_listens(spark, os.path.join(data_root, "sf0.001"))
    plan = plan_of(limit_listens(clean), capsys)
    assert "BroadcastHashJoin" in plan
    # The listening scan feeds the joins directly: no hash shuffle of its rows.
    assert "hashpartitioning(user_id" not in plan and "hashpartitioning(song_id" not in plan


def test_popularity_reads_only_needed_columns(spark, data_root, capsys):
    clean = load_clean_listens(spark, os.path.join(data_root, "sf0.001"))
    plan = plan_of(song_popularity(clean), capsys)
    assert "ReadSchema: struct<song_id:string,plays:int>" in plan
    assert "partial_count" in plan
