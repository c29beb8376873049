"""Table versions: every next state is written aside, then published by one commit.

Plain Parquet cannot be updated in place, and a path must never be overwritten
while it is being read.  So data files never change, and the tables of one folder
share a log: each entry names the current files of all of them.  An entry is
created only if none has its number yet, which makes commits

* atomic: all tables that one commit changes become visible together, or none;
* safe for writers at the same time: a commit fails with ``Conflict`` if another
  writer changed one of its tables since it was read; its plan is then made anew;
* repeatable: a retried micro-batch publishes its version again, from the state before it.

A keyed table can be kept in buckets.  A merge then rewrites only the buckets that
hold keys of its batch, and the new state takes over the files of all others.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.session import list_dir, read_text_file, write_text_file

#: Buckets of a keyed table; more keep merges into very large tables small.
BUCKETS = 16
_BUCKET = "_bucket"
#: How Spark names the folder of a NULL partition value.
_NULL = "__HIVE_DEFAULT_PARTITION__"
#: Local file systems don't refuse to rename onto an existing file, so writers in one process take turns.
_PUBLISHING = threading.Lock()


class Conflict(RuntimeError):
    """Another writer has changed a table since it was read."""


@dataclass
class Staged:
    """A table's next state, written but not yet visible."""

    table: VersionedTable
    state: dict

    def read(self) -> DataFrame:
        return self.table._rows(self.state)


class VersionedTable:
    """A table ``<folder>/<name>``, whose versions are listed in ``<folder>/_commits``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.folder, self.name = self.root.rsplit("/", 1)
        self._read, self._seen = False, None

    def _entries(self) -> list[str]:
        return sorted(n for n in list_dir(self.spark, f"{self.folder}/_commits") if n.endswith(".json") and not n.startswith("."))

    def _tables(self, entry: str) -> dict:
        return json.loads(read_text_file(self.spark, f"{self.folder}/_commits/{entry}"))

    def _state(self, before: int | None = None) -> dict | None:
        """The newest state, or the newest one with a version below ``before``."""
        for entry in reversed(self._entries()):
            state = self._tables(entry).get(self.name)
            if state is None or before is None or state["version"] < before:
                return state
        return None

    def _rows(self, state: dict, buckets: list[int] | None = None) -> DataFrame | None:
        """A state's rows, or those of some of its buckets."""
        schema = T.StructType.fromJson(state["schema"])
        if "buckets" not in state:
            return self.spark.read.schema(schema).parquet(state["path"])
        paths = [path for b, path in state["buckets"].items() if buckets is None or int(b) in buckets]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def latest_version(self, before: int | None = None) -> int | None:
        state = self._state(before)
        return state and state["version"]

    def read(self, before: int | None = None) -> DataFrame | None:
        """The current rows, or those before a version; None if there are none yet.

        After reading the current rows, a commit fails if another writer has changed them since.
        """
        state = self._state(before)
        if before is None:
            self._read, self._seen = True, state and state["id"]
        return None if state is None else self._rows(state)

    def _new_state(self, schema: T.StructType, version: int | None) -> dict:
        if version is None:
            latest = self.latest_version()
            version = 0 if latest is None else latest + 1
        return {"id": uuid.uuid4().hex, "version": version, "schema": schema.jsonValue()}

    def stage(self, df: DataFrame, version: int | None = None) -> Staged:
        """Write ``df`` as the next version without making it visible."""
        state = self._new_state(df.schema, version)
        state["path"] = f"{self.root}/v{state['version']:012d}-{state['id']}"
        df.write.parquet(state["path"])
        return Staged(self, state)

    def stage_merge(
        self,
        batch: DataFrame,
        keys: list[str],
        merge: Callable[[DataFrame | None, DataFrame], DataFrame],
        version: int | None = None,
        before: int | None = None,
        buckets: int = BUCKETS,
    ) -> Staged:
        """Merge ``batch`` into the buckets that hold its keys, without making the result visible.

        ``merge`` gets these buckets' rows (None for a new table) and the batch, and
        returns their next rows; it must leave the keys as they are.  A table that was
        not in buckets over the same keys so far is rewritten once.
        """
        old = self._state(before)
        if before is None:
            self._read, self._seen = True, old and old["id"]
        if old and old.get("keys") == keys:
            buckets = old["count"]
        bucket = F.pmod(F.xxhash64(*[F.col(f"`{k}`") for k in keys]), F.lit(buckets)).cast("int")
        touched, others = None, {}
        if old and old.get("keys") == keys:
            touched = [r[0] for r in batch.select(bucket).distinct().collect()]
            others = {b: path for b, path in old["buckets"].items() if int(b) not in touched}
        merged = merge(old and self._rows(old, touched), batch)
        state = self._new_state(merged.schema, version)
        folder = f"{self.root}/v{state['version']:012d}-{state['id']}"
        merged.withColumn(_BUCKET, bucket).hint("rebalance", _BUCKET).write.partitionBy(_BUCKET).parquet(folder)
        written = {n.split("=")[1]: f"{folder}/{n}" for n in list_dir(self.spark, folder) if n.startswith(f"{_BUCKET}=")}
        return Staged(self, state | {"keys": keys, "count": buckets, "buckets": others | written})

    def stage_partitions(self, df: DataFrame, column: str, version: int | None = None) -> Staged:
        """Write ``df`` as the next version, with files of their own for each value of ``column``."""
        state = self._new_state(df.schema, version)
        folder = f"{self.root}/v{state['version']:012d}-{state['id']}"
        df.withColumn(_BUCKET, F.col(column)).hint("rebalance", _BUCKET).write.partitionBy(_BUCKET).parquet(folder)
        written = {n.split("=", 1)[1]: f"{folder}/{n}" for n in list_dir(self.spark, folder) if n.startswith(f"{_BUCKET}=")}
        return Staged(self, state | {"buckets": written})

    def stage_expiry(self, expired: Callable[[str | None], bool]) -> Staged:
        """Leave out the partitions whose value, as text, is ``expired``; no row is read or written."""
        old = self._state()
        self._read, self._seen = True, old["id"]
        kept = {v: path for v, path in old["buckets"].items() if not expired(None if v == _NULL else unquote(v))}
        return Staged(self, old | {"id": uuid.uuid4().hex, "version": old["version"] + 1, "buckets": kept})

    def commit(self, df: DataFrame, version: int | None = None) -> None:
        """Write ``df`` as the next version and publish it."""
        publish(self.stage(df, version))


def publish(*staged: Staged) -> None:
    """Make new states of tables in one folder visible, all at once.

    Raises ``Conflict``, and changes nothing, if one of the tables has been changed since its current rows were read.
    """
    first = staged[0].table
    if any(s.table.folder != first.folder for s in staged):
        raise ValueError("only tables in one folder can be published together")
    while True:
        entries = first._entries()
        tables = first._tables(entries[-1]) if entries else {}
        for s in staged:
            if s.table._read and (tables.get(s.table.name) or {}).get("id") != s.table._seen:
                raise Conflict(f"{s.table.root} has been changed since it was read")
        number = int(entries[-1].split(".")[0]) + 1 if entries else 0
        try:
            with _PUBLISHING:
                write_text_file(first.spark, f"{first.folder}/_commits/{number:012d}.json", json.dumps(tables | {s.table.name: s.state for s in staged}))
        except FileExistsError:
            continue  # Another commit was faster; look at what it changed.
        for s in staged:
            if s.table._read:
                s.table._seen = s.state["id"]
        return
