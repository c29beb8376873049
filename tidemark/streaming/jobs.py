"""Streaming jobs over the run logs and responses, as ``(spark, data_dir)`` functions.

Each job streams a table's files through its sink until caught up (an
``availableNow`` trigger), with its checkpoint in a fresh folder under the
shared checkpoint folder, and returns the sink's committed contents.
Running the same stream again with the same folders resumes from the
checkpoint and adds nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidemark.operators import audit
from tidemark.plans.versions import VersionedTable
from tidemark.session import read_table, work_dir
from tidemark.sources.files import TIMESTAMP_FORMAT
from tidemark.spec import SyncContext
from tidemark.streaming import sync

SYNC_TIME_JULY = "2025-07-01T00:00:00Z"


def _source(spark: SparkSession, data_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    schema = read_table(spark, data_dir, name).schema
    return sync.stream_source(spark, f"{data_dir}/{name}.parquet", schema, max_files_per_trigger=max_files)


def message_archive(spark: SparkSession, stream: DataFrame, root: str) -> DataFrame:
    """Archive a message stream by emission day and read back the committed files."""
    sync.archive_stream(stream, f"{root}/archive", f"{root}/_checkpoint")
    schema = T.StructType(list(stream.schema.fields) + [T.StructField("emitted_day", T.DateType())])
    return spark.read.schema(schema).option("timestampFormat", TIMESTAMP_FORMAT).json(f"{root}/archive")


def message_archive_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the sync message log as JSON lines, one folder per emission day."""
    return message_archive(spark, _source(spark, data_dir, "sync_messages"), work_dir(spark, "message_archive_stream"))


def metrics_rollup(spark: SparkSession, stream: DataFrame, root: str) -> DataFrame:
    table = VersionedTable(spark, f"{root}/latest_metrics")
    sync.rollup_metrics(stream, table, f"{root}/_checkpoint")
    return audit.pivot_latest_metrics(table.read())


def metrics_stream_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-run table metrics maintained from a stream of progress points."""
    return metrics_rollup(spark, _source(spark, data_dir, "sync_metrics"), work_dir(spark, "metrics_stream_rollup"))


def response_ingest(spark: SparkSession, stream: DataFrame, root: str) -> DataFrame:
    table = VersionedTable(spark, f"{root}/form_responses")
    sync.ingest_keyed(stream, table, ["form_id", "response_id"], SyncContext(SYNC_TIME_JULY, "forms"), f"{root}/_checkpoint")
    return table.read()


def response_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest responses from a stream into a keyed table, collapsing redeliveries."""
    return response_ingest(spark, _source(spark, data_dir, "form_responses"), work_dir(spark, "response_stream_ingest"))


def change_stream(spark: SparkSession, stream: DataFrame, root: str) -> DataFrame:
    sync.stream_change_log(stream, root, f"{root}/_checkpoint")
    return VersionedTable(spark, f"{root}/tickets").read()


def change_stream_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the sync message log, read as a stream, to the keyed ticket tables."""
    return change_stream(spark, _source(spark, data_dir, "sync_messages"), work_dir(spark, "change_stream_sync"))
