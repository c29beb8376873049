"""Merge, delete and expiry: each returns the table's next state as a DataFrame.

Plain Parquet tables cannot be updated in place, so the next state is a new
DataFrame that the caller writes to a new location (``plans.versions``).
Keys are not enforced by Spark: batches are reduced to one row per key and
NULL keys are rejected here.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.hashing import row_hash
from tidemark.session import saved
from tidemark.spec import SOURCE_NAME, SYNC_TIME, utc

_BATCH = "__batch_"
_IN_BATCH = "__in_batch"
_ROW = "__row"


def _q(c: str) -> str:
    return f"`{c}`"


def append(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Add every batch row; columns missing on either side are NULL."""
    return target.unionByName(batch, allowMissingColumns=True)


def reject_null_keys(df: DataFrame, keys) -> DataFrame:
    """Fail the job when a key column holds NULL (checked as rows stream by)."""
    checks = {
        k: F.when(F.col(_q(k)).isNull(), F.raise_error(F.lit(f"NULL in key column {k}"))).otherwise(F.col(_q(k)))
        for k in keys
    }
    return df.withColumns(checks)


def latest_per_key(df: DataFrame, keys, order_by=(), reject_nulls: bool = True) -> DataFrame:
    """One whole row per key: the greatest by ``order_by``, ties broken by a row hash.

    This is a grouped ``max_by`` rather than a window, so rows are combined
    map-side before the shuffle and a hot key cannot pile up in one task.
    """
    keys = list(keys)
    cols = df.columns
    src = reject_null_keys(df, keys) if reject_nulls else df
    ordering = F.struct(*[F.col(_q(c)) for c in order_by], row_hash(cols).alias("__tie"))
    values = [c for c in cols if c not in keys]
    picked = src.groupBy(*[F.col(_q(k)) for k in keys]).agg(F.max_by(F.struct(*[F.col(_q(c)) for c in values]), ordering).alias("__row"))
    # Keys come from the grouping columns so the result keeps its hash
    # partitioning on the key, and a later join on it needs no new shuffle.
    return picked.select(*[F.col(_q(c)) if c in keys else F.col("__row")[c].alias(c) for c in cols])


def collapse_copies(df: DataFrame, keys) -> DataFrame:
    """One row per key from rows that should be copies of each other.

    Identical copies come out unchanged.  Where copies disagree, each column
    takes its largest non-NULL value, so a copy missing a field never wipes
    it out; the choice is the same on every run and at any partitioning.
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys]
    merged = df.groupBy(*[F.col(_q(k)) for k in keys]).agg(*[F.max(F.col(_q(c))).alias(c) for c in others])
    return merged.select(*[F.col(_q(c)) for c in df.columns])


def _key_condition(left: DataFrame, right: DataFrame, keys, right_prefix: str) -> Column:
    # Batch keys are never NULL (rejected upstream), so plain equality is exact:
    # a target row with a NULL key part never matches.  Plain equality also
    # lets the join reuse the batch's hash partitioning on the key.
    conds = [left[_q(k)] == right[_q(right_prefix + k)] for k in keys]
    return reduce(lambda a, b: a & b, conds)


def upsert(target: DataFrame, batch: DataFrame, keys, keep_from_target=None) -> DataFrame:
    """Insert new keys; on a match take every batch column (NULLs included).

    Columns only the target has keep the target's values on matched rows (or
    only ``keep_from_target`` when given).  Batch columns new to the target
    are NULL on unmatched target rows.  The batch must hold one row per key
    (see ``latest_per_key``).

    This is one full outer join on the key: each side is shuffled once, and
    keys are unique on both sides, so no key is hot.
    """
    keys = list(keys)
    batch_cols = batch.columns
    target_only = [c for c in target.columns if c not in batch_cols]
    if keep_from_target is not None:
        target_only = [c for c in target_only if c in keep_from_target]
    b = batch.select(*[F.col(_q(c)).alias(_BATCH + c) for c in batch_cols], F.lit(True).alias(_IN_BATCH))
    target_types = dict((f.name, f.dataType) for f in target.schema.fields)
    in_batch = F.col(_IN_BATCH).isNotNull()

    out_cols = []
    for c in target.columns:
        if c in batch_cols:
            out_cols.append(F.when(in_batch, F.col(_q(_BATCH + c))).otherwise(F.col(_q(c)).cast(batch.schema[c].dataType)).alias(c))
        elif c in target_only:
            out_cols.append(F.col(_q(c)).alias(c))
        else:
            out_cols.append(F.when(in_batch, F.lit(None)).otherwise(F.col(_q(c))).cast(target_types[c]).alias(c))
    out_cols += [F.col(_q(_BATCH + c)).alias(c) for c in batch_cols if c not in target.columns]
    return target.join(b, _key_condition(target, b, keys, _BATCH), "full_outer").select(*out_cols)


def _stale_predicate(source_name: str, sync_time) -> Column:
    return (F.col(SOURCE_NAME) == F.lit(source_name)) & (F.col(SYNC_TIME) < F.lit(utc(sync_time)).cast(T.TimestampType()))


def delete_stale(target: DataFrame, source_name: str, sync_time, errored: bool = False, group_id: str | None = None) -> DataFrame:
    """Remove this source's rows written by syncs strictly older than ``sync_time``.

    Rows of other sources (shards included) and rows with NULL lineage stay.
    A table whose sync reported errors keeps everything, and stale deletion
    is refused together with sync groups, whose snapshots must coexist.
    """
    if group_id is not None:
        raise ValueError("stale deletion cannot be combined with a sync group")
    if errored:
        return target
    return target.where(~F.coalesce(_stale_predicate(source_name, sync_time), F.lit(False)))


def stale_rows(target: DataFrame, source_name: str, sync_time) -> DataFrame:
    """The rows ``delete_stale`` would remove."""
    return target.where(F.coalesce(_stale_predicate(source_name, sync_time), F.lit(False)))


def record_predicate(df: DataFrame, groups) -> Column:
    """A delete predicate from groups of ``{operator, predicates: [{column, value}]}``.

    Predicates combine by the group's operator (``and`` or ``or``); groups
    combine with AND; no groups at all matches every row.  Each value is cast
    to its column's type; NULL equals nothing.
    """
    if not groups:
        return F.lit(True)
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    parts = []
    for group in groups:
        op = (group.get("operator") or "and").lower()
        preds = []
        for p in group.get("predicates", []):
            col = p["column"]
            if col not in types:
                preds.append(F.lit(False))
                continue
            value = p.get("value")
            lit = F.lit(None) if value is None else F.lit(str(value)).try_cast(types[col])
            preds.append(F.coalesce(F.col(_q(col)) == lit, F.lit(False)))
        if not preds:
            parts.append(F.lit(True))
            continue
        parts.append(reduce((lambda a, b: a | b) if op == "or" else (lambda a, b: a & b), preds))
    return reduce(lambda a, b: a & b, parts)


def delete_records(target: DataFrame, groups) -> DataFrame:
    """Remove rows matching the delete groups (see ``record_predicate``)."""
    return target.where(~record_predicate(target, groups))


def delete_by_keys(target: DataFrame, keys_df: DataFrame, keys) -> DataFrame:
    """Remove rows whose key appears in a (possibly large) key set: an anti join."""
    return target.join(keys_df.select(*keys).distinct(), list(keys), "left_anti")


def cascade_delete(tables: dict[str, DataFrame], root: str, predicate: Column, relations: list[tuple[str, str, str, str]]):
    """Delete matching rows of ``root`` and every row that hangs on them in any table.

    ``relations`` lists ``(parent_table, parent_column, child_table,
    child_column)`` links (row id to parent id, or any key).  They may lead back
    to a table, and rows may hang on each other in circles: each round looks
    only for children of the rows that the round before found, and counts none
    twice.  Returns ``(survivors, deleted)``: dicts of DataFrames by table.
    Within one table with very long chains, ``graph.cascade_delete_within`` needs fewer rounds.
    """
    reached = {root}
    for _ in relations:
        reached |= {c for p, _, c, _ in relations if p in reached}
    rows = {t: saved(tables[t].withColumn(_ROW, F.monotonically_increasing_id()), f"cascade-{t}") for t in reached}
    newest = {root: saved(rows[root].where(F.coalesce(predicate, F.lit(False))), "cascade-deleted")}
    deleted = dict(newest)
    while newest:
        found: dict[str, DataFrame] = {}
        for parent, parent_column, child, child_column in relations:
            if parent in newest:
                ids = newest[parent].select(F.col(_q(parent_column)).alias("__id"))
                hit = rows[child].join(ids, F.col(_q(child_column)) == F.col("__id"), "left_semi")
                found[child] = hit if child not in found else found[child].unionByName(hit)
        newest = {}
        for table, hit in found.items():
            fresh = hit.dropDuplicates([_ROW])
            if table in deleted:
                fresh = fresh.join(deleted[table].select(_ROW), _ROW, "left_anti").select(*fresh.columns)
            fresh = saved(fresh, "cascade-deleted")
            deleted[table] = fresh if table not in deleted else deleted[table].unionByName(fresh)
            if fresh.head(1):
                newest[table] = fresh
    survivors = {t: rows[t].join(deleted[t].select(_ROW), _ROW, "left_anti").drop(_ROW) if t in deleted else df for t, df in tables.items()}
    return survivors, {t: df.drop(_ROW) for t, df in deleted.items()}


def row_id_check(target: DataFrame, column: str = "_row_id") -> DataFrame:
    """One row saying whether ``column`` can become the key: present and unique."""
    per_id = target.groupBy(F.col(_q(column)).alias("__id")).agg(F.count(F.lit(1)).alias("n"))
    return per_id.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
        F.count("__id").alias("distinct_row_ids"),
        F.coalesce(F.sum(F.when(F.col("__id").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_row_ids"),
        F.count(F.when(F.col("__id").isNotNull() & (F.col("n") > 1), F.lit(1))).alias("duplicate_row_ids"),
    ).withColumn("ok", (F.col("null_row_ids") == 0) & (F.col("duplicate_row_ids") == 0))


def _micros(value) -> int:
    t = utc(value)
    return int((t - _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)) / _dt.timedelta(microseconds=1))


def expire_rows(target: DataFrame, ttl: _dt.timedelta, now, column: str = SYNC_TIME) -> DataFrame:
    """Keep rows whose time plus ``ttl`` is strictly after ``now``; NULL counts as 1970."""
    ttl_us = int(ttl / _dt.timedelta(microseconds=1))
    t = F.coalesce(F.unix_micros(F.col(column)), F.lit(0))
    return target.where(t + F.lit(ttl_us) > F.lit(_micros(now)))


GRAINS = ("hour", "day", "month", "year")


def utc_day(col: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(86_400_000_000)).cast("int"))


def time_partition(col: Column, grain: str) -> Column:
    """Partition value of a timestamp at a grain: an hour start, day, month or year."""
    if grain == "day":
        return utc_day(col)
    if grain == "hour":
        us = F.unix_micros(col)
        return F.timestamp_micros(us - F.pmod(us, F.lit(3_600_000_000)))
    if grain == "month":
        return F.trunc(utc_day(col), "month")
    if grain == "year":
        return F.trunc(utc_day(col), "year")
    raise ValueError(f"unknown grain {grain!r}; use one of {GRAINS}")


def expire_partitions(target: DataFrame, grain: str, ttl: _dt.timedelta, now, column: str = SYNC_TIME, partition_column: str = "sync_day") -> DataFrame:
    """Add the partition column and keep partitions not yet expired.

    A partition expires when its start plus ``ttl`` is at or before ``now``;
    rows with a NULL time form their own partition, which never expires.
    """
    part = time_partition(F.col(column), grain)
    out = target.withColumn(partition_column, part)
    if grain == "hour":
        start_us = F.unix_micros(F.col(partition_column))
    else:
        start_us = F.unix_date(F.col(partition_column)).cast("bigint") * F.lit(86_400_000_000)
    ttl_us = int(ttl / _dt.timedelta(microseconds=1))
    alive = F.col(partition_column).isNull() | (start_us + F.lit(ttl_us) > F.lit(_micros(now)))
    return out.where(alive)
