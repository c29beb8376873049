"""Jobs over forum items fetched by id: incremental syncs, threads, text.

Items arrive at least once, so copies of an id are common; they agree, and
jobs keyed on the id collapse them.  Times are Unix seconds until resolved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import HashingEmbedder
from tidemark.operators import graph, json_ops, lineage, merge, text, transforms
from tidemark.plans.versions import VersionedTable
from tidemark.session import read_table, work_dir
from tidemark.sinks import messages as message_sink
from tidemark.sources import children
from tidemark.sources.incremental import CursorStore, incremental_by_id, next_id_cursor, seek_start
from tidemark.sources.resolve import resolve_columns
from tidemark.spec import SyncContext, TableSpec

SYNC_TIME_JULY = "2025-07-01T00:00:00Z"
ITEMS = TableSpec("news_items", keys=("id",), not_null=("id", "time", "type"), incremental=True)
CHUNK_SIZE, CHUNK_OVERLAP, DIMENSIONS = 1000, 100, 64


def items(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "news_items")


def distinct_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per item id; copies collapse (see ``merge.collapse_copies``)."""
    return merge.collapse_copies(items(spark, data_dir), ["id"])


def item_payload_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type raw item records: Unix-second times become UTC timestamps."""
    return resolve_columns(items(spark, data_dir), seconds_columns=["time"])


def item_reply_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """One edge per reply id in each item's kids list, with its position."""
    return children.expand_array(distinct_items(spark, data_dir), "kids", "id", "child_id", "parent_id", "position")


def item_thread_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each item's thread root and depth, following parent links to any depth."""
    return graph.thread_roots(items(spark, data_dir))


def cascade_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete dead items and all their replies at any depth; report the total deleted."""
    survivors, deleted = graph.cascade_delete_within(items(spark, data_dir), "dead")
    total = deleted.agg(F.count(F.lit(1))).scalar()
    return survivors.withColumn("deleted_total", total)


def item_seek_start(spark: SparkSession, data_dir: str, start_seconds: int = 1740787200) -> DataFrame:
    """The first item after 2025-03-01 and the cursor that makes it sync next."""
    return seek_start(items(spark, data_dir), "id", "time", start_seconds)


def item_incremental_sync(spark: SparkSession, data_dir: str, cursor: int = 40000000025600, state_dir: str | None = None) -> DataFrame:
    """Take items above the saved id cursor, resolve and stamp them, upsert, save the cursor.

    The cursor is saved only after the items table was written; a restart
    with the same ``state_dir`` resumes from the last saved cursor.
    """
    root = state_dir or work_dir(spark, "item_incremental_sync")
    store = CursorStore(spark, f"{root}/_cursor")
    current = store.load(default=cursor)
    ctx = SyncContext(SYNC_TIME_JULY, "news")
    picked = merge.collapse_copies(incremental_by_id(items(spark, data_dir), current, "id"), ["id"])
    batch = lineage.stamp_lineage(resolve_columns(picked, seconds_columns=["time"]), ctx, replace_existing=True)
    table = VersionedTable(spark, f"{root}/news_items")
    existing = table.read()
    next_state = batch if existing is None else merge.upsert(existing, batch, ["id"])
    table.commit(next_state)
    written = table.read()
    store.save(next_id_cursor(written, current, "id"))
    return written.where(F.col("id") > F.lit(cursor)).select(*batch.columns)


def column_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename ``by`` to ``author`` in place; the unknown ``ghost`` changes nothing."""
    return transforms.rename_column(transforms.rename_column(items(spark, data_dir), "by", "author"), "ghost", "phantom")


def nul_strip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove NUL characters from every text column."""
    return json_ops.strip_nul(items(spark, data_dir))


def sink_type_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower list columns to JSON text for a sink without list types."""
    return json_ops.conform_types(items(spark, data_dir), max_name_length=63)


def envelope_batches(spark: SparkSession, data_dir: str, max_bytes: int = 4000) -> DataFrame:
    """Each item as a delivery-stream record; records over 4,000 bytes are flagged."""
    return message_sink.to_envelopes(items(spark, data_dir), "news_items", max_bytes, key="id")


def item_content(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.build_content(distinct_items(spark, data_dir), ["title", "text"], "skip")


def embedding_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title and text joined by a newline per distinct item, NULL parts left out."""
    return item_content(spark, data_dir).select("id", "content")


def fixed_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """1,000-character windows every 900 characters of each item's content."""
    return text.chunk_fixed(item_content(spark, data_dir), "content", CHUNK_SIZE, CHUNK_OVERLAP, ["id"])


def recursive_chunks(spark: SparkSession, data_dir: str, size: int = 1000, overlap: int = 200) -> DataFrame:
    """Chunks of at most 1,000 characters split on paragraphs, lines, words, characters."""
    return text.chunk_recursive(item_content(spark, data_dir), "content", size, overlap, ["id"])


def item_embedding_index(spark: SparkSession, data_dir: str, embedder=None) -> DataFrame:
    """Content, fixed chunks and one vector per chunk, written to a side table."""
    model = embedder or HashingEmbedder(DIMENSIONS)
    chunks = fixed_chunks(spark, data_dir)
    index = text.embed_chunks(chunks, model, DIMENSIONS, tasks=int(spark.conf.get("spark.sql.shuffle.partitions")))
    table = VersionedTable(spark, f"{work_dir(spark, 'item_embedding_index')}/chunks")
    table.commit(index)
    return table.read()


def orphan_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items replying to a parent that is missing from the table (copies collapsed)."""
    distinct = distinct_items(spark, data_dir).select("id", "parent", "type", "by", "time")
    present = distinct.select(F.col("id").alias("__pid"))
    return distinct.where(F.col("parent").isNotNull()).join(present, F.col("parent") == present["__pid"], "left_anti")
