"""The activity core: the largest subset in which every user and every song is above its limit.

Rows are stored once by user and once by song and never written again.  What
changes from pass to pass are counts, kept as a ledger for each side: an entry adds
or takes away rows of a key.  When a user falls under the limit, only that user's rows
are looked up, and the songs in them are charged; only charged songs can fall next, and
the other way round.  Late passes thus read few keys and few of the stored buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.operators.joins import exclude_keys
from cadenza.session import run_folder
from cadenza.sources.sinks import write_parquet

# Rows of a stored bucket, about, and the most buckets.
BUCKET_ROWS, MOST_BUCKETS = 2_000_000, 4096
# Largest entry that is broadcast.  Every pass makes up to four, and all of them go through the driver.
BROADCAST_ENTRIES = 100_000


class Side:
    """One side of the table: its rows by bucket of ``key``, and a ledger of the rows that each key has left."""

    def __init__(self, rows: DataFrame, folder: str, key: str, other: str, more_than: int, buckets: int):
        self.spark, self.folder, self.key, self.other = rows.sparkSession, folder, key, other
        self.more_than, self.buckets, self.entries = more_than, buckets, []
        # Rebalancing splits the bucket of a very common key.
        pairs = rows.select(key, other, self.bucket()).hint("rebalance", F.col("bucket"))
        pairs.write.partitionBy("bucket").parquet(f"{folder}/pairs")
        self.post(rows.groupBy(key).agg(F.count(F.lit(1)).alias("rows")))

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int").alias("bucket")

    def read(self, *paths: str) -> DataFrame:
        return self.spark.read.schema(f"{self.key} string, rows long, removed boolean").parquet(*paths)

    def post(self, changes: DataFrame, removed: bool = False) -> DataFrame | None:
        """Enter rows added to keys, or taken away where ``rows`` is negative.

        Returns the entry, marked for broadcast if it is small, or None if it is empty.
        """
        path = f"{self.folder}/ledger-{len(self.entries)}"
        changes.select(self.key, "rows", F.lit(removed).alias("removed")).write.parquet(path)
        self.entries.append(path)
        entry = self.read(path)
        size = entry.count()
        if not size:
            return None
        return F.broadcast(entry) if size <= BROADCAST_ENTRIES else entry

    def remove_fallen(self, charged: DataFrame | None) -> DataFrame | None:
        """Strike off the keys that have rows left, but no more than the limit: all such keys, or the ``charged`` ones."""
        ledger = self.read(*self.entries)
        if charged is not None:
            ledger = ledger.join(charged, self.key, "left_semi")
        left = ledger.groupBy(self.key).agg(F.sum("rows").alias("left")).where(F.col("left").between(1, self.more_than))
        return self.post(left.withColumn("rows", -F.col("left")), removed=True)

    def losses(self, fallen: DataFrame) -> DataFrame:
        """Rows that the other side's keys lose with the ``fallen`` ones, looked up in the buckets of those."""
        schema = f"{self.key} string, {self.other} string, bucket int"
        pairs = self.spark.read.schema(schema).parquet(f"{self.folder}/pairs")
        if self.buckets > 1:
            pairs = pairs.where(F.col("bucket").isin([row.bucket for row in fallen.select(self.bucket()).distinct().collect()]))
        return pairs.join(fallen, self.key, "left_semi").groupBy(self.other).agg((-F.count(F.lit(1))).alias("rows"))

    def remaining(self, rows: DataFrame) -> DataFrame:
        """``rows`` without those of keys struck off."""
        return exclude_keys(rows, self.read(*self.entries).where("removed"), self.key, BROADCAST_ENTRIES)


def activity_core(df: DataFrame, users_more_than: int = 20, songs_more_than: int = 5) -> DataFrame:
    """The largest subset where every user and every song is above its limit.

    It equals repeating ``limit_listens`` until a pass removes nothing.  Rows
    without a user or a song are left out.  Adds ``rounds``: passes made, the last
    one included.
    """
    base = run_folder(df.sparkSession, "activity_core")
    rows = write_parquet(df.dropna(subset=["user_id", "song_id"]), f"{base}/rows")
    buckets = min(MOST_BUCKETS, 1 + rows.count() // BUCKET_ROWS)
    users = Side(rows, f"{base}/users", "user_id", "song_id", users_more_than, buckets)
    songs = Side(rows, f"{base}/songs", "song_id", "user_id", songs_more_than, buckets)

    rounds, changed = 0, True
    charged = {}
    while changed:
        rounds, changed = rounds + 1, False
        for side, other in ((users, songs), (songs, users)):
            if rounds > 1 and side not in charged:
                continue  # no key of this side has lost a row since its last turn
            # In the first pass every key may be under its limit.
            fallen = side.remove_fallen(charged.pop(side, None) if rounds > 1 else None)
            if fallen is not None:
                changed = True
                charged[other] = other.post(side.losses(fallen))
    return songs.remaining(users.remaining(rows)).withColumn("rounds", F.lit(rounds).cast("int"))
