"""Incremental reads: id and time cursors, start seeking, and shards.

Cursors are small saved values; reading one and saving the next are the only
results brought to the driver.  A cursor is saved only after the rows it
covers were written, so a stopped run resumes from the last saved cursor and
may deliver rows twice but never loses one.
"""

from __future__ import annotations

import json
import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.session import list_dir, read_text_file, write_text_file
from tidemark.spec import utc


class CursorStore:
    """A per-table cursor kept as numbered JSON files in a folder.

    Each save writes a new file; the newest one wins.  Old files are kept as
    history and never rewritten, so a crash mid-save leaves the previous
    cursor intact.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def load(self, default=None):
        names = sorted(n for n in list_dir(self.spark, self.folder) if n.startswith("cursor-") and n.endswith(".json"))
        if not names:
            return default
        return json.loads(read_text_file(self.spark, f"{self.folder}/{names[-1]}"))["value"]

    def save(self, value) -> None:
        stamp = f"{time.time_ns():020d}"
        write_text_file(self.spark, f"{self.folder}/cursor-{stamp}.json", json.dumps({"value": value}))


def incremental_by_id(df: DataFrame, cursor, column: str = "id") -> DataFrame:
    """Rows whose id is strictly above the cursor (all rows without one)."""
    if cursor is None:
        return df
    return df.where(F.col(column) > F.lit(cursor))


def next_id_cursor(rows: DataFrame, cursor, column: str = "id"):
    """The largest id taken, or the old cursor when no row qualified."""
    top = rows.agg(F.max(column)).first()[0]
    return cursor if top is None else max(top, cursor) if cursor is not None else top


def incremental_by_time(df: DataFrame, cursors: DataFrame, time_col: str, by: str, default_cursor=None) -> DataFrame:
    """Rows at or after their parent's saved time cursor (inclusive).

    ``cursors`` holds ``(by, cursor)``; a parent without one uses
    ``default_cursor`` (everything when that is None).  Rows with a NULL time
    are never selected.  The cursor table has one row per parent.
    """
    c = cursors.select(F.col(by).alias("__by"), F.col("cursor").alias("__cursor"))
    joined = df.join(c, df[by] == c["__by"], "left")
    start = F.col("__cursor")
    if default_cursor is not None:
        start = F.coalesce(start, F.lit(utc(default_cursor)).cast(T.TimestampType()))
    keep = F.col(time_col).isNotNull() & (start.isNull() | (F.col(time_col) >= start))
    return joined.where(keep).drop("__by", "__cursor")


def next_time_cursors(selected: DataFrame, cursors: DataFrame, time_col: str, by: str) -> DataFrame:
    """New per-parent cursors: the newest selected time, else the old cursor."""
    newest = selected.groupBy(by).agg(F.max(time_col).alias("__new"))
    merged = cursors.join(newest, by, "full_outer")
    return merged.select(by, F.coalesce(F.greatest("cursor", "__new"), F.col("cursor"), F.col("__new")).alias("cursor"))


def seek_start(df: DataFrame, id_col: str, time_col: str, start_seconds: int) -> DataFrame:
    """The first id strictly after a start time, and the cursor just before it.

    A one-row global aggregate (min over a filter pushed into the scan)
    replaces the binary search over a remote API.
    """
    first = df.where(F.col(time_col) > F.lit(start_seconds)).agg(F.min(id_col).alias("first_id"))
    return first.select("first_id", (F.col("first_id") - 1).alias("new_cursor"))


def shard_of(keys, total: int) -> Column:
    """Shard number 1..total from a hash of the key columns alone."""
    return (F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(total)) + 1).cast("int")


def shard(df: DataFrame, keys, num: int, total: int) -> DataFrame:
    """The rows of one shard of a sync; shards are disjoint and cover the table."""
    if not 1 <= num <= total:
        raise ValueError(f"shard {num} outside 1..{total}")
    return df.where(shard_of(keys, total) == num)
