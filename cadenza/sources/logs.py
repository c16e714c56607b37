"""Parsers for the song/track mismatch log and the list of accepted pairings.

A log line is ``PREFIX<SONG_ID TRACK_ID> artist  -  title  !=  artist  -  title``
with 18-character ids and exactly two spaces around each separator.  The
mismatch log uses the prefix ``ERROR: ``; the accepted list is a diff-style
listing in which only lines starting ``< ERROR: `` are acceptances.

Parsing is a projection over the lines: fixed-offset substrings for the ids
and a split of the text.  Text fields are kept verbatim (no trimming and no
character cut).  When the text does not split into exactly two halves of
exactly two parts, the four text fields are null but the ids are kept, so an
ambiguous line still excludes its song.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MISMATCH_PREFIX = "ERROR: "
ACCEPTED_PREFIX = "< ERROR: "

# Separators between the two sides, and between artist and title.
SIDE_SEPARATOR = "  !=  "
FIELD_SEPARATOR = "  -  "

ID_LENGTH = 18


def _regex_literal(text: str) -> str:
    return "".join("\\" + ch if ch in r"\.^$|?*+()[]{}" else ch for ch in text)


def parse_pairing_lines(lines: DataFrame, prefix: str) -> DataFrame:
    """Parse ``(line_no, line)`` rows that start with ``prefix``; skip all others."""
    size = len(prefix)
    line = F.col("line")
    text = F.substring(line, size + 2 * ID_LENGTH + 5, 1 << 30)
    halves = F.split(text, _regex_literal(SIDE_SEPARATOR), -1)
    song_side = F.split(halves.getItem(0), _regex_literal(FIELD_SEPARATOR), -1)
    track_side = F.split(F.get(halves, 1), _regex_literal(FIELD_SEPARATOR), -1)
    well_formed = (
        (F.size(halves) == 2) & (F.size(song_side) == 2) & (F.size(track_side) == 2)
    )

    def field(parts, i):
        return F.when(well_formed, F.get(parts, i))

    return lines.where(line.startswith(prefix)).select(
        F.col("line_no").cast("long").alias("line_no"),
        F.substring(line, size + 2, ID_LENGTH).alias("song_id"),
        F.substring(line, size + ID_LENGTH + 3, ID_LENGTH).alias("track_id"),
        field(song_side, 0).alias("song_artist"),
        field(song_side, 1).alias("song_title"),
        field(track_side, 0).alias("track_artist"),
        field(track_side, 1).alias("track_title"),
    )


def parse_mismatch_log(lines: DataFrame) -> DataFrame:
    """Entries of the mismatch log: lines starting ``ERROR: `` (case-sensitive)."""
    return parse_pairing_lines(lines, MISMATCH_PREFIX)


def parse_accepted_log(lines: DataFrame) -> DataFrame:
    """Acceptances in a diff-style listing: lines starting ``< ERROR: ``."""
    return parse_pairing_lines(lines, ACCEPTED_PREFIX)

