"""Run records and audits: sync summaries, table metrics, freshness, message logs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.spec import SOURCE_NAME, SYNC_TIME, SyncContext


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, rows)`` for every table, 0 for an empty one.

    Each count is a global aggregate (one row per table, partial counts per
    task), and the per-table rows are stacked: the work never passes rows
    through one task.
    """
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows") for name, df in tables.items()]
    return reduce(lambda a, b: a.unionByName(b), parts)


def sync_summary(counts: DataFrame, ctx: SyncContext, destination: str, errors: dict[str, int] | None = None, duration_ms: int | None = None) -> DataFrame:
    """One summary row for a run from per-table counts taken before transformation."""
    errors = errors or {}
    error_of = F.coalesce(
        F.element_at(F.create_map(*[x for k, v in errors.items() for x in (F.lit(k), F.lit(int(v)))]) if errors else F.create_map().cast("map<string,bigint>"), F.col("table_name")),
        F.lit(0),
    ).cast("bigint")
    entries = counts.select("table_name", F.col("rows").cast("bigint").alias("rows"), error_of.alias("errors"))
    return entries.agg(
        F.sum("rows").cast("bigint").alias("resources"),
        F.sort_array(F.collect_list("table_name")).alias("source_tables"),
        F.map_from_entries(F.collect_list(F.struct("table_name", "rows"))).alias("resources_per_table"),
        F.map_from_entries(F.collect_list(F.struct("table_name", "errors"))).alias("errors_per_table"),
    ).select(
        F.lit(ctx.sync_id).alias("sync_id"),
        F.lit(ctx.source_name).alias("source_name"),
        F.lit(destination).alias("destination_name"),
        F.lit(ctx.sync_time).cast(T.TimestampType()).alias("sync_time"),
        "resources",
        "source_tables",
        "resources_per_table",
        "errors_per_table",
        F.lit(duration_ms).cast("bigint").alias("sync_duration_ms"),
    )


METRICS = {
    "start": "sync.table.start_time",
    "end": "sync.table.end_time",
    "duration": "sync.table.duration",
    "resources": "sync.table.resources",
    "errors": "sync.table.errors",
    "panics": "sync.table.panics",
}
METRIC_GROUP = ("sync_id", "table_name", "client_id")


def latest_metric_values(points: DataFrame) -> DataFrame:
    """Per group and metric, the value with the latest ``recorded_at`` (ties: largest)."""
    client = F.coalesce(F.col("client_id"), F.lit(""))
    return points.withColumn("client_id", client).groupBy(*METRIC_GROUP, "metric").agg(
        F.max_by("value", F.struct("recorded_at", "value")).alias("value"),
        F.max("recorded_at").alias("recorded_at"),
    )


def table_metrics(points: DataFrame) -> DataFrame:
    """Start, end, duration, rows, errors and panics per run, table and client.

    A NULL client id reads as ''.  Every metric's latest value comes from one
    grouped ``max_by`` with map-side partial aggregation, so repeated and
    re-reported points cost nothing extra and no group is collected.
    """
    client = F.coalesce(F.col("client_id"), F.lit(""))

    def latest(metric):
        return F.max_by("value", F.when(F.col("metric") == metric, F.struct("recorded_at", "value")))

    g = points.withColumn("client_id", client).groupBy(*METRIC_GROUP).agg(
        *[latest(m).alias(k) for k, m in METRICS.items()]
    )
    return _metrics_columns(g)


def _metrics_columns(g: DataFrame) -> DataFrame:
    start_ns, end_ns = F.col("start"), F.col("end")
    return g.select(
        *METRIC_GROUP,
        F.timestamp_micros(F.expr("start div 1000")).alias("start_time"),
        F.timestamp_micros(F.expr("`end` div 1000")).alias("end_time"),
        F.coalesce(F.col("duration"), F.expr("(`end` - start) div 1000000")).cast("bigint").alias("duration_ms"),
        F.coalesce(F.col("resources"), F.lit(0)).cast("bigint").alias("resources"),
        F.coalesce(F.col("errors"), F.lit(0)).cast("bigint").alias("errors"),
        F.coalesce(F.col("panics"), F.lit(0)).cast("bigint").alias("panics"),
    )


def pivot_latest_metrics(latest: DataFrame) -> DataFrame:
    """``table_metrics`` from per-metric latest values (as a stream keeps them)."""
    g = latest.groupBy(*METRIC_GROUP).agg(
        *[F.max_by("value", F.when(F.col("metric") == m, F.struct("recorded_at", "value"))).alias(k) for k, m in METRICS.items()]
    )
    return _metrics_columns(g)


def source_freshness(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and source: rows, oldest and newest sync, stale and NULL-lineage rows.

    Stale rows are older than the newest sync of their own group.  Rows are
    first counted per (source, sync time), which leaves one row per sync run
    and source; the rows at the newest sync are then ``max_by(count, time)``.
    Two partially aggregated passes and no join, so a source holding most
    rows costs nothing extra.
    """
    parts = []
    for name in sorted(tables):
        df = tables[name].select(F.col(SOURCE_NAME).alias("source_name"), F.col(SYNC_TIME).alias("t"))
        per_run = df.groupBy("source_name", "t").agg(F.count(F.lit(1)).alias("n"))
        parts.append(
            per_run.groupBy("source_name").agg(
                F.sum("n").alias("rows"),
                F.min("t").alias("oldest_sync"),
                F.max("t").alias("newest_sync"),
                (F.coalesce(F.sum(F.when(F.col("t").isNotNull(), F.col("n"))), F.lit(0)) - F.coalesce(F.max_by("n", "t"), F.lit(0))).alias("stale_rows"),
                F.coalesce(F.sum(F.when(F.col("t").isNull(), F.col("n"))), F.lit(0)).alias("null_lineage_rows"),
            ).select(
                F.lit(name).alias("table_name"),
                "source_name",
                F.col("rows").cast("bigint").alias("rows"),
                "oldest_sync",
                "newest_sync",
                F.col("stale_rows").cast("bigint").alias("stale_rows"),
                F.col("null_lineage_rows").cast("bigint").alias("null_lineage_rows"),
            )
        )
    return reduce(lambda a, b: a.unionByName(b), parts)


def run_message_summary(messages: DataFrame) -> DataFrame:
    """Per run and table: inserts, record deletes, migrations, errors, first and last emission.

    A message delivered twice (same run and position) counts once.
    """
    once = messages.dropDuplicates(["sync_id", "seq"])

    def n(kind):
        return F.count(F.when(F.col("kind") == kind, F.lit(1)))

    return once.groupBy("sync_id", "table_name").agg(
        n("insert").alias("inserts"),
        n("delete_record").alias("deletes"),
        n("migrate_table").alias("migrations"),
        n("error").alias("errors"),
        F.min("emitted_at").alias("first_emitted"),
        F.max("emitted_at").alias("last_emitted"),
    )
