"""Songs whose listeners overlap, for "listeners also played" lists.

Overlap is counted from the pairs of songs that each listener has heard.  An
account shared by many people would give the square of a large part of the
catalogue, so the few largest listeners never make pairs: each song carries a bit
for each of them, and the common bits of two songs are added to their count.
Songs that only those listeners join are found through the same bits.

While pairs are counted, a song is one number: its listeners, its bits and its
place in the order of ids.  So no table is joined to the pairs.  Listeners send one
row for each of their songs, with all their songs of higher number: the pairs
themselves arise, are counted and are thinned out where these rows arrive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.operators.joins import bounded
from cadenza.operators.ordering import global_positions
from cadenza.session import cut_lineage

# Largest listeners whose songs are compared by bits.
LARGEST_LISTENERS = 4
# Binary digits of a song's place in the order of ids.
PLACE_BITS = 31
# Pairs, repeats included, that one task counts, about.
PAIRS_PER_TASK = 2_000_000


def by_listener(listens: DataFrame, size: int) -> DataFrame:
    """Distinct ``user_id, song_id``, with a ``bit`` for each of the ``size`` listeners with most rows and 0 for others.

    All songs of a listener are laid out together, so that later counts and lists per
    listener have little to send.  Those with a bit are dealt out by song instead: one of
    them may own a large share of all rows.
    """
    leaders = listens.where("user_id is not null").groupBy("user_id").count().orderBy(F.desc("count"), "user_id").limit(size)
    bits = [(row.user_id, 1 << i) for i, row in enumerate(leaders.collect())]
    largest = F.broadcast(listens.sparkSession.createDataFrame(bits, "user_id string, bit int"))
    rows = listens.select("user_id", "song_id").join(largest, "user_id", "left").na.fill(0, ["bit"])
    apart = F.when((F.col("bit") > 0) | F.col("user_id").isNull(), F.col("song_id"))
    return rows.withColumn("apart", apart).repartition("user_id", "apart").distinct().drop("apart")


def song_numbers(heard: DataFrame, size: int) -> DataFrame:
    """``song_id, song`` of distinct ``user_id, song_id`` rows with the ``bit`` of each of ``size`` listeners.

    ``song`` holds, from its highest digits down, the number of listeners, the bits
    of the largest listeners among them, and the place of the id among all ids.
    """
    profiles = heard.groupBy("song_id").agg(F.count(F.lit(1)).alias("listeners"), F.bit_or("bit").cast("long").alias("bits"))
    number = F.shiftleft("listeners", PLACE_BITS + size) + F.shiftleft("bits", PLACE_BITS) + F.col("place")
    return global_positions(profiles, [F.col("song_id")], "place").select("song_id", number.alias("song"))


def place_of(song: str) -> Column:
    return F.col(song).bitwiseAND(F.lit((1 << PLACE_BITS) - 1))


def bits_of(song: str, size: int) -> Column:
    return F.shiftright(song, PLACE_BITS).bitwiseAND(F.lit((1 << size) - 1))


def listeners_of(song: str, size: int) -> Column:
    return F.shiftright(song, PLACE_BITS + size)


def joined_by_largest(songs: DataFrame, n: int, min_shared: int, size: int) -> DataFrame:
    """Pairs ``a < b`` of songs that may be among each other's first ``n`` through the largest listeners alone.

    Of all songs with the same bits, those with fewest listeners come first in
    every list, so the first ``n + 1`` of each bit pattern are enough.
    """
    known = songs.select("song", bits_of("song", size).alias("bits"))
    first = known.withColumn("_nth", F.row_number().over(Window.partitionBy("bits").orderBy("song"))).where(F.col("_nth") <= n + 1)
    patterns = F.filter(
        F.sequence(F.lit(0).cast("long"), F.lit((1 << size) - 1).cast("long")),
        lambda p: F.bit_count(p.bitwiseAND(F.col("bits"))) >= min_shared,
    )
    wanted = known.select("song", F.explode(patterns).alias("pattern"))
    partners = first.select(F.col("bits").alias("pattern"), F.col("song").alias("other"))
    return (
        wanted.join(F.broadcast(partners), "pattern")
        .where("song <> other")
        .select(F.least("song", "other").alias("a"), F.greatest("song", "other").alias("b"))
    )


def joined_by_listener(heard: DataFrame) -> DataFrame:
    """``a, others`` for each ``user_id, song`` row: the listener's songs of higher number, if any.

    A song with few listeners has a low number, so the songs that everybody knows
    gather few rows.
    """
    own = heard.groupBy("user_id").agg(F.sort_array(F.collect_list("song")).alias("songs"))
    return (
        own.select("songs", F.posexplode("songs").alias("nth", "a"))
        .where(F.col("nth") + 1 < F.size("songs"))
        .select("a", F.slice("songs", F.col("nth") + 2, F.size("songs")).alias("others"))
    )


def similar_songs(listens: DataFrame, n: int = 10, min_shared: int = 2, largest: int = LARGEST_LISTENERS) -> DataFrame:
    """The ``n`` songs most similar to each song: ``song_id, position, other_song_id, shared_users, similarity``.

    Similarity is the number of listeners of both songs over the number of
    listeners of either; ties go to the smaller id.  Repeated rows and plays do not
    matter.  Songs with fewer than ``min_shared`` common listeners are not similar.
    """
    heard = cut_lineage(by_listener(listens, largest))
    songs = bounded(song_numbers(heard, largest))

    ordinary = heard.where("bit = 0 and user_id is not null")
    sizes = ordinary.groupBy("user_id").count()
    pairs = sizes.agg(F.sum(F.col("count") * (F.col("count") - 1) / 2)).first()[0] or 0
    together = joined_by_listener(ordinary.join(songs, "song_id").select("user_id", "song")).withColumn("both", F.lit(1))
    through = joined_by_largest(songs, n, min_shared, largest).select("a", F.array("b").alias("others"), F.lit(0).alias("both"))
    counted = (
        together.unionByName(through)
        .repartition(1 + int(pairs) // PAIRS_PER_TASK, "a")
        .select("a", F.explode("others").alias("b"), "both")
        .groupBy("a", "b")
        .agg(F.sum("both").alias("both"))
    )

    shared = F.col("both") + F.bit_count(bits_of("a", largest).bitwiseAND(bits_of("b", largest)))
    either = listeners_of("a", largest) + listeners_of("b", largest) - F.col("shared_users")
    scored = (
        counted.select("a", "b", shared.alias("shared_users"))
        .where(F.col("shared_users") >= min_shared)
        .withColumn("similarity", F.col("shared_users") / either)
    )
    # From here on a song is its place alone, which orders ties and is less to send than the whole number.
    a, b = place_of("a"), place_of("b")
    directions = F.array(F.struct(a.alias("place"), b.alias("other")), F.struct(b.alias("place"), a.alias("other")))
    best = (
        scored.select(F.inline(directions), "shared_users", "similarity")
        .withColumn("position", F.row_number().over(Window.partitionBy("place").orderBy(F.desc("similarity"), "other")))
        .where(F.col("position") <= n)
    )
    ids = songs.select(place_of("song").alias("place"), "song_id")
    return (
        best.join(ids, "place")
        .join(ids.select(F.col("place").alias("other"), F.col("song_id").alias("other_song_id")), "other")
        .select("song_id", "position", "other_song_id", "shared_users", "similarity")
    )
