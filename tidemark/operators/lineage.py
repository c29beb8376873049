"""Lineage columns, sync groups, row ids and key modes.

All of these are literal or per-row expressions: they fuse into the scan's
stage and add no shuffle.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.hashing import deterministic_id, random_id
from tidemark.spec import ROW_ID, SOURCE_NAME, SYNC_GROUP_ID, SYNC_TIME, SyncContext, TableSpec


def stamp_lineage(df: DataFrame, ctx: SyncContext, replace_existing: bool = False) -> DataFrame:
    """Prepend the sync time, then the owning source name.

    Lineage columns already present are kept as they are (replaced only with
    ``replace_existing``), so a table that carries both comes out unchanged.
    """
    stamps = [(SYNC_TIME, F.lit(ctx.sync_time).cast(T.TimestampType())), (SOURCE_NAME, F.lit(ctx.owner))]
    if replace_existing:
        rest = [F.col(f"`{c}`") for c in df.columns if c not in (SYNC_TIME, SOURCE_NAME)]
        return df.select(*[v.alias(n) for n, v in stamps], *rest)
    new = [v.alias(n) for n, v in stamps if n not in df.columns]
    return df.select(*new, *[F.col(f"`{c}`") for c in df.columns]) if new else df


def render_group_id(template: str, ctx: SyncContext) -> str:
    """Render ``{YEAR}``, ``{MONTH}``, ``{DAY}``, ``{HOUR}``, ``{MINUTE}``, ``{SYNC_ID}``."""
    t = ctx.sync_time
    values = {
        "YEAR": f"{t.year:04d}",
        "MONTH": f"{t.month:02d}",
        "DAY": f"{t.day:02d}",
        "HOUR": f"{t.hour:02d}",
        "MINUTE": f"{t.minute:02d}",
        "SYNC_ID": ctx.sync_id,
    }
    out = template
    for name, value in values.items():
        out = out.replace("{" + name + "}", value)
    return out


def stamp_sync_group(df: DataFrame, ctx: SyncContext, template: str, spec: TableSpec | None = None):
    """Add the snapshot group column; it joins the key so snapshots coexist.

    Returns the stamped DataFrame and the widened spec.
    """
    group = render_group_id(template, ctx)
    out = df.withColumn(SYNC_GROUP_ID, F.lit(group))
    if spec is None:
        return out, None
    keys = tuple(spec.keys) + ((SYNC_GROUP_ID,) if SYNC_GROUP_ID not in spec.keys else ())
    return out, replace(spec, keys=keys)


def assign_row_ids(df: DataFrame, keys=(), deterministic: bool = True, column: str = ROW_ID) -> DataFrame:
    """Put a UUID-shaped row id first.

    Deterministic ids hash the key (the whole row when there is none), so they
    survive task retries and reruns.  Random ids must be written before other
    rows link to them.
    """
    if deterministic:
        basis = list(keys) or [c for c in df.columns if c != column]
        value = deterministic_id(basis)
    else:
        value = random_id()
    return df.select(value.alias(column), *[F.col(f"`{c}`") for c in df.columns if c != column])


def apply_pk_mode(spec: TableSpec, write_mode: str, pk_mode: str = "default") -> TableSpec:
    """Key in effect for a write: none for append, the row id in row-id-only mode."""
    if write_mode not in ("overwrite-delete-stale", "overwrite", "append"):
        raise ValueError(f"unknown write mode {write_mode!r}")
    if pk_mode not in ("default", "row-id-only"):
        raise ValueError(f"unknown primary key mode {pk_mode!r}")
    if write_mode == "append":
        return replace(spec, keys=(), unique=())
    if pk_mode != "default":
        return replace(spec, keys=(ROW_ID,), unique=())
    return spec
