"""Table and run descriptions shared by all operators.

Spark schemas carry column names and types but lose custom flags whenever a
column is recomputed, and Parquet reads make every column nullable.  Keys,
NOT NULL and UNIQUE flags, JSON columns and sensitive marks therefore live in a
small frozen ``TableSpec`` next to the DataFrame.
"""

from __future__ import annotations

import datetime as _dt
import uuid as _uuid
from dataclasses import dataclass, field, replace

# Lineage columns that every synced row carries.
SYNC_TIME = "_sync_time"
SOURCE_NAME = "_source_name"
SYNC_GROUP_ID = "_sync_group_id"
ROW_ID = "_row_id"
PARENT_ID = "_parent_id"
LINEAGE_COLUMNS = (SYNC_TIME, SOURCE_NAME, SYNC_GROUP_ID, ROW_ID, PARENT_ID)

UTC = _dt.timezone.utc


def utc(value: str | _dt.datetime) -> _dt.datetime:
    """Parse ISO text (or take a datetime) as an aware UTC datetime."""
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=UTC)
    return value.astimezone(UTC)


@dataclass(frozen=True)
class TableSpec:
    """Declared shape of a table beyond its Spark schema."""

    name: str
    keys: tuple[str, ...] = ()
    not_null: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    json_columns: tuple[str, ...] = ()
    sensitive_columns: tuple[str, ...] = ()
    sensitive_paths: tuple[str, ...] = ()
    incremental: bool = False
    parent: str | None = None

    def with_keys(self, keys) -> "TableSpec":
        return replace(self, keys=tuple(keys))

    def renamed(self, name: str) -> "TableSpec":
        return replace(self, name=name)

    def rename_column(self, old: str, new: str) -> "TableSpec":
        def swap(cols):
            return tuple(new if c == old else c for c in cols)

        return replace(
            self,
            keys=swap(self.keys),
            not_null=swap(self.not_null),
            unique=swap(self.unique),
            json_columns=swap(self.json_columns),
            sensitive_columns=swap(self.sensitive_columns),
        )


@dataclass(frozen=True)
class SyncContext:
    """One run of a sync: a single UTC start time, the source, and its id."""

    sync_time: _dt.datetime
    source_name: str
    sync_id: str = field(default_factory=lambda: str(_uuid.uuid4()))
    group_id: str | None = None
    shard: tuple[int, int] | None = None

    def __post_init__(self):
        object.__setattr__(self, "sync_time", utc(self.sync_time))

    @property
    def owner(self) -> str:
        """Source name that owns the rows; shards own ``name_num_total``."""
        if self.shard is None:
            return self.source_name
        num, total = self.shard
        return f"{self.source_name}_{num}_{total}"

    def for_shard(self, num: int, total: int) -> "SyncContext":
        if not 1 <= num <= total:
            raise ValueError(f"shard {num} outside 1..{total}")
        return replace(self, shard=(num, total))
