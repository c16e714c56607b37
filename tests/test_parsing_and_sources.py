"""Log parsing, attribute catalogue and raw-format readers on small built inputs."""

from __future__ import annotations

import gzip
import os
from collections import Counter

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from cadenza.sources.attributes import attribute_catalog, attribute_types, family_schema
from cadenza.sources.features import load_feature_family
from cadenza.sources.inventory import dataset_inventory
from cadenza.sources.logs import parse_accepted_log, parse_mismatch_log
from cadenza.sources.raw import read_interactions, read_labels, read_metadata_csv
from cadenza.sources.schemas import SONG_METADATA
from cadenza.sources.sinks import parquet_roundtrip, write_csv

SONG = "SO0000000000000020"
TRACK = "TR0000000000000020"


def lines(spark, *texts):
    return spark.createDataFrame([(i + 1, t) for i, t in enumerate(texts)], "line_no bigint, line string")


def test_mismatch_lines_parse_verbatim(spark):
    # Made-up log lines for the test.
    df = lines(
        spark,
        f"ERROR: <{SONG} {TRACK}>   -  Low Tide  !=  Grey Owl  -  Far - Away",
        f"ERROR: <{SONG} {TRACK}> Amber Fox  -  Low Tide  !=  Grey Owl  -  Far - Away",
        f"error: <{SONG} {TRACK}> lower-case prefix is not a log entry",
        f" ERROR: <{SONG} {TRACK}> leading space is not a log entry",
        f"ERROR: <{SONG} {TRACK}> A  -  B  -  C  !=  D  -  E",
    )
    rows = {r.line_no: r for r in parse_mismatch_log(df).collect()}
    assert set(rows) == {1, 2, 5}
    assert (rows[1].song_artist, rows[1].song_title) == ("", "Low Tide")
    assert (rows[2].song_artist, rows[2].track_title) == ("Amber Fox", "Far - Away")
    assert rows[2].song_id == SONG and rows[2].track_id == TRACK
    ambiguous = rows[5]
    assert ambiguous.song_id == SONG and ambiguous.track_id == TRACK
    assert ambiguous.song_artist is None and ambiguous.track_title is None


def test_blank_artist_and_no_trailing_cut(spark):
    df = lines(spark, f"ERROR: <{SONG} {TRACK}>   -  T  !=    -  U")
    row = parse_mismatch_log(df).first()
    assert (row.song_artist, row.song_title, row.track_artist, row.track_title) == ("", "T", "", "U")


def test_accepted_listing_skips_other_lines(spark):
    # Made-up diff listing for the test.
    df = lines(
        spark,
        f"< ERROR: <{SONG} {TRACK}> Río Sur  -  Uno  !=  Sur, Río  -  Uno (Live)",
        "---",
        "12c12",
        "",
        f"> ERROR: <{SONG} {TRACK}> a  -  b  ==  a  -  b",
    )
    rows = parse_accepted_log(df).collect()
    assert len(rows) == 1
    assert rows[0].song_artist == "Río Sur" and rows[0].track_artist == "Sur, Río"


def attribute_lines(spark, *entries):
    return spark.createDataFrame(
        [(fam, i + 1, line) for i, (fam, line) in enumerate(entries)], "family string, line_no int, line string"
    )


def test_catalogue_unquotes_names_and_trims_types(spark):
    df = attribute_lines(spark, ("f", '"c_1",NUMERIC '), ("f", "c,2,real"), ("f", '"ref",STRING'))
    rows = attribute_catalog(df).orderBy("position").collect()
    assert [(r.name, r.declared_type, r.spark_type) for r in rows] == [
        ("c_1", "NUMERIC", "double"),
        ("c,2", "real", "double"),
        ("ref", "STRING", "string"),
    ]
    types = {r.declared_type: (r.lines, r.families) for r in attribute_types(df).collect()}
    assert types == {"NUMERIC": (1, 1), "real": (1, 1), "STRING": (1, 1)}


def test_catalogue_fails_on_unknown_type(spark):
    df = attribute_lines(spark, ("f", "c_1,integer"))
    with pytest.raises((Py4JJavaError, PySparkException)):
        attribute_catalog(df).collect()


def test_feature_family_rejects_columns_that_disagree(spark):
    catalog = attribute_catalog(attribute_lines(spark, ("f", "a,real"), ("f", "ref,string")))
    good = spark.createDataFrame([(1.0, "'TR0000000000000007'")], "a double, ref string")
    row = load_feature_family(good, catalog, "f").first()
    assert row.track_id == "TR0000000000000007" and row.a == 1.0
    bad = spark.createDataFrame([("x", "'TR0000000000000007'")], "a string, ref string")
    with pytest.raises(ValueError):
        load_feature_family(bad, catalog, "f")
    assert [f.name for f in family_schema(catalog, "f").fields] == ["a", "ref"]


def test_raw_readers_round_trip(spark, scratch_dir):
    listens = os.path.join(scratch_dir, "listens")
    os.makedirs(listens)
    with gzip.open(os.path.join(listens, "part-0.tsv.gz"), "wt") as out:
        out.write("u1\tSO1\t3\nu2\tSO2\t\n")
    rows = sorted(tuple(r) for r in read_interactions(spark, listens).collect())
    assert rows == [("u1", "SO1", 3), ("u2", "SO2", None)]

    labels = os.path.join(scratch_dir, "labels.tsv")
    with open(labels, "w") as out:
        out.write("TR1\tShowtune \nTR2\tSpoken Word\n")
    assert sorted(r.genre for r in read_labels(spark, labels).collect()) == ["Showtune ", "Spoken Word"]

    meta = os.path.join(scratch_dir, "meta.csv")
    header = ",".join(f.name for f in SONG_METADATA.fields)
    values = [""] * 20
    values[18] = '"x ""q"", y"'
    values[17] = "SO1"
    with open(meta, "w") as out:
        out.write(header + "\n" + ",".join(values) + "\n")
    row = read_metadata_csv(spark, meta).first()
    assert row.title == 'x "q", y' and row.song_id == "SO1" and row.track_7digitalid is None


def test_csv_report_and_parquet_round_trip(spark, scratch_dir):
    df = spark.createDataFrame([("SO1", 2, 5), ("SO2", 1, None)], "song_id string, user_count bigint, play_count bigint")
    path = os.path.join(scratch_dir, "report")
    back = write_csv(df, path, single_file=True)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    parts = [p for p in os.listdir(path) if p.startswith("part-")]
    assert len(parts) == 1
    with open(os.path.join(path, parts[0])) as f:
        assert f.readline().strip() == "song_id,user_count,play_count"
    write_csv(df.limit(1), path, single_file=True)
    assert write_csv(df, path).count() == 2

    lists = spark.createDataFrame([("u", 5, ["a", "b"], ["b"])], "user_id string, k int, predicted array<string>, actual array<string>")
    back = parquet_roundtrip(lists, os.path.join(scratch_dir, "lists"))
    assert back.first().predicted == ["a", "b"]


def test_inventory_counts_files_bytes_rows(spark, scratch_dir):
    path = os.path.join(scratch_dir, "t")
    spark.range(10).repartition(2).write.parquet(path)
    row = dataset_inventory(spark, {"t": path}).first()
    files = [p for p in os.listdir(path) if not p.startswith((".", "_"))]
    assert row.files == len(files) == 2
    assert row.bytes == sum(os.path.getsize(os.path.join(path, p)) for p in files)
    assert row.rows == 10


# --- round trips of the real tables through their raw formats ----------------------------


def _rows(df):
    def norm(v):
        if isinstance(v, float) and v != v:
            return "NaN"
        return v

    return Counter(tuple(norm(v) for v in r) for r in df.collect())


def test_listens_round_trip_through_gzip_tsv(spark, mid_dir, scratch_dir):
    from cadenza.plans.common import load_listens

    listens = load_listens(spark, mid_dir)
    path = os.path.join(scratch_dir, "listens_tsv")
    listens.write.option("sep", "\t").option("compression", "gzip").csv(path)
    assert _rows(read_interactions(spark, path)) == _rows(listens)


def test_feature_family_round_trip_through_headerless_csv(spark, mid_dir, scratch_dir):
    from cadenza.plans.catalog import load_feature_family
    from cadenza.plans.common import load_attribute_lines
    from cadenza.session import read_table
    from cadenza.sources.features import read_feature_csv

    stored = read_table(spark, mid_dir, "track_features")
    path = os.path.join(scratch_dir, "moments_csv")
    stored.write.option("compression", "gzip").csv(path)
    catalog = attribute_catalog(load_attribute_lines(spark, mid_dir))
    assert _rows(read_feature_csv(spark, path, catalog, "moments")) == _rows(load_feature_family(spark, mid_dir))


def test_metadata_round_trip_through_quoted_csv(spark, mid_dir, scratch_dir):
    from cadenza.session import read_table

    meta = read_table(spark, mid_dir, "song_meta")
    path = os.path.join(scratch_dir, "meta_csv")
    (
        meta.write.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("compression", "gzip")
        .csv(path)
    )
    assert _rows(read_metadata_csv(spark, path)) == _rows(meta)
