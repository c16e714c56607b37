"""Readers, parsers and writers for the music tables."""

from cadenza.sources.attributes import attribute_catalog, attribute_types, family_schema
from cadenza.sources.features import load_feature_family, read_feature_csv
from cadenza.sources.inventory import dataset_inventory
from cadenza.sources.logs import parse_accepted_log, parse_mismatch_log, parse_pairing_lines
from cadenza.sources.raw import read_interactions, read_labels, read_metadata_csv
from cadenza.sources.sinks import parquet_roundtrip, write_csv, write_parquet

__all__ = [
    "attribute_catalog",
    "attribute_types",
    "dataset_inventory",
    "family_schema",
    "load_feature_family",
    "parquet_roundtrip",
    "parse_accepted_log",
    "parse_mismatch_log",
    "parse_pairing_lines",
    "read_feature_csv",
    "read_interactions",
    "read_labels",
    "read_metadata_csv",
    "write_csv",
    "write_parquet",
]
