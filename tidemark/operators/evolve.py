"""Schema evolution between runs: safe changes, refusals and forced rebuilds.

The plan is computed from schemas and specs alone, before any row moves, so
an unsafe change is refused with no table touched.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.spec import TableSpec


class UnsafeMigration(Exception):
    """Raised when a schema change needs forced mode."""


@dataclass(frozen=True)
class ColumnChange:
    kind: str  # create_table, add_column, keep_removed_column, drop_unique, change_type, change_key, add_not_null, remove_not_null
    column: str
    detail: str = ""

    @property
    def safe(self) -> bool:
        return self.kind in ("create_table", "add_column", "keep_removed_column", "drop_unique")


def plan_migration(old_schema: T.StructType, old_spec: TableSpec, new_schema: T.StructType, new_spec: TableSpec) -> list[ColumnChange]:
    """List the column changes from the stored table to the new one."""
    old = {f.name: f.dataType for f in old_schema.fields}
    new = {f.name: f.dataType for f in new_schema.fields}
    changes = []
    for name, dt in new.items():
        if name not in old:
            if name in new_spec.not_null or name in new_spec.keys:
                changes.append(ColumnChange("add_not_null", name, "a new NOT NULL or key column"))
            else:
                changes.append(ColumnChange("add_column", name, dt.simpleString()))
        elif old[name] != dt:
            changes.append(ColumnChange("change_type", name, f"{old[name].simpleString()} -> {dt.simpleString()}"))
    for name in old:
        if name not in new:
            if name in old_spec.not_null or name in old_spec.keys:
                changes.append(ColumnChange("remove_not_null", name, "a removed NOT NULL or key column"))
            else:
                changes.append(ColumnChange("keep_removed_column", name))
    if tuple(old_spec.keys) != tuple(new_spec.keys):
        changes.append(ColumnChange("change_key", ",".join(new_spec.keys), f"{list(old_spec.keys)} -> {list(new_spec.keys)}"))
    for name in set(old_spec.not_null) - set(new_spec.not_null):
        if name in new and name in old:
            changes.append(ColumnChange("remove_not_null", name, "NOT NULL dropped"))
    for name in set(new_spec.not_null) - set(old_spec.not_null):
        if name in old and name in new:
            changes.append(ColumnChange("add_not_null", name, "NOT NULL added"))
    for name in set(old_spec.unique) - set(new_spec.unique):
        changes.append(ColumnChange("drop_unique", name))
    return changes


def evolve_safe(target: DataFrame, old_spec: TableSpec, new_schema: T.StructType, new_spec: TableSpec):
    """Add new nullable columns and keep removed nullable ones.

    Returns ``(table, changes)``; raises ``UnsafeMigration`` for a type or key
    change or an added or removed NOT NULL column.
    """
    changes = plan_migration(target.schema, old_spec, new_schema, new_spec)
    unsafe = [c for c in changes if not c.safe]
    if unsafe:
        raise UnsafeMigration("; ".join(f"{c.kind} {c.column} {c.detail}".strip() for c in unsafe))
    added = [F.lit(None).cast(f.dataType).alias(f.name) for f in new_schema.fields if f.name not in target.columns]
    return target.select(*[F.col(f"`{c}`") for c in target.columns], *added), changes


def evolve_forced(target: DataFrame, old_spec: TableSpec, new_schema: T.StructType, new_spec: TableSpec, replacement: DataFrame):
    """Apply a change in forced mode: safe changes evolve, unsafe ones rebuild.

    On an unsafe change the table is dropped and recreated from
    ``replacement`` (the new batch); nothing of the old table survives.
    """
    changes = plan_migration(target.schema, old_spec, new_schema, new_spec)
    if all(c.safe for c in changes):
        table, _ = evolve_safe(target, old_spec, new_schema, new_spec)
        return table, changes, False
    return replacement, changes, True


def changes_frame(spark, changes: list[ColumnChange]) -> DataFrame:
    """The applied changes as a small table, for the run's record."""
    schema = "kind string, column string, detail string, safe boolean"
    return spark.createDataFrame([(c.kind, c.column, c.detail, c.safe) for c in changes], schema)
