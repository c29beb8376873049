"""Streaming syncs: archive, keyed ingest, metric rollups and change-log replay."""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators import audit, merge
from tidemark.operators.clauses import matching_clauses
from tidemark.operators.lineage import stamp_lineage
from tidemark.plans.versions import VersionedTable, publish
from tidemark.session import hadoop_fs
from tidemark.sources.files import TIMESTAMP_FORMAT
from tidemark.spec import SyncContext


def stream_source(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over a folder, a glob, or a single file (matched by a one-file glob)."""
    fs, p = hadoop_fs(spark, path)
    if fs.exists(p) and fs.isFile(p):
        path = path[:-1] + "[" + path[-1] + "]"
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def run_until_caught_up(writer, checkpoint: str):
    """Start a query that processes everything available, then stops."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def archive_stream(stream: DataFrame, path: str, checkpoint: str, time_col: str = "emitted_at", day_col: str = "emitted_day") -> None:
    """Write a stream as JSON-lines files, one folder per UTC day, exactly once."""
    staged = stream.withColumn(day_col, merge.utc_day(F.col(time_col)))
    writer = staged.writeStream.format("json").option("path", path).option("timestampFormat", TIMESTAMP_FORMAT).partitionBy(day_col)
    run_until_caught_up(writer, checkpoint)


def merge_batches(stream: DataFrame, table: VersionedTable, keys, prepare: Callable[[DataFrame], DataFrame], checkpoint: str, output_mode: str = "append") -> None:
    """Upsert each micro-batch, once prepared, into a keyed table; version = batch id.

    Only the buckets that hold the batch's keys are rewritten.  A replayed batch
    starts from the version before it and publishes its own number again, so
    replays never apply a batch twice.
    """
    keys = list(keys)

    def upsert(previous: DataFrame | None, rows: DataFrame) -> DataFrame:
        return rows if previous is None else merge.upsert(previous, rows, keys)

    def each(batch: DataFrame, batch_id: int) -> None:
        publish(table.stage_merge(prepare(batch), keys, upsert, version=batch_id, before=batch_id))

    run_until_caught_up(stream.writeStream.outputMode(output_mode).foreachBatch(each), checkpoint)


def ingest_keyed(stream: DataFrame, table: VersionedTable, keys, ctx: SyncContext, checkpoint: str, steps=(), order_by=()) -> None:
    """Run transformation steps on each micro-batch, stamp lineage, upsert by key.

    Redeliveries collapse: a batch is reduced to one row per key (the latest
    by ``order_by`` when given) before the upsert, and an upsert of rows
    already present changes nothing.  Stale rows are never deleted here.
    """
    keys = list(keys)

    def prepare(batch):
        for step in steps:
            batch = step(batch)
        batch = merge.latest_per_key(batch, keys, order_by) if order_by else batch.dropDuplicates(keys)
        return stamp_lineage(batch, ctx, replace_existing=True)

    merge_batches(stream, table, keys, prepare, checkpoint)


stream_sync = ingest_keyed


def rollup_metrics(stream: DataFrame, table: VersionedTable, checkpoint: str) -> None:
    """Keep the latest value per run, table, client and metric in streaming state.

    The aggregation state lives in the checkpoint; each trigger emits the
    groups it changed, which replace their rows in the versioned table.
    """
    latest = audit.latest_metric_values(stream)
    merge_batches(latest, table, [*audit.METRIC_GROUP, "metric"], lambda batch: batch, checkpoint, output_mode="update")


# --- change log replay -------------------------------------------------

TICKET_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("priority", T.LongType()),
        T.StructField("subject", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("updated_at", T.StringType()),
        T.StructField("requester", T.StructType([T.StructField("email", T.StringType()), T.StructField("name", T.StringType())])),
    ]
)
WHERE_SCHEMA = T.ArrayType(
    T.StructType(
        [
            T.StructField("operator", T.StringType()),
            T.StructField("predicates", T.ArrayType(T.StructType([T.StructField("column", T.StringType()), T.StructField("value", T.StringType())]))),
        ]
    )
)
_ORDER = ("emitted_at", "sync_id", "seq")


def latest_inserts(messages: DataFrame) -> DataFrame:
    """The last insert per (table_name, record id) in message order.

    An insert whose record carries no id addresses no row and is left out.
    """
    inserts = messages.where(F.col("kind") == "insert").select(
        "table_name",
        F.get_json_object("record", "$.id").try_cast("bigint").alias("id"),
        "record",
        *_ORDER,
    )
    keyed = inserts.where(F.col("id").isNotNull() & F.col("table_name").isNotNull())
    return merge.latest_per_key(keyed, ["table_name", "id"], list(_ORDER), reject_nulls=False)


def record_fields(record: Column) -> Column:
    """A JSON record as a map from field to text."""
    return F.from_json(record, T.MapType(T.StringType(), T.StringType()))


def clause_groups(clause: Column) -> Column:
    """The groups of a delete's clause; a missing clause has none, and so holds for every row."""
    return F.coalesce(F.from_json(clause, WHERE_SCHEMA), F.array().cast(WHERE_SCHEMA))


def _unreadable() -> Column:
    return F.col("where_clause").isNotNull() & F.from_json("where_clause", WHERE_SCHEMA).isNull()


def delete_messages(messages: DataFrame) -> DataFrame:
    """Record deletes whose clause can be read; a missing clause or an empty list means the whole table."""
    return messages.where((F.col("kind") == "delete_record") & ~_unreadable()).select("table_name", "where_clause", *_ORDER)


def unreadable_deletes(messages: DataFrame) -> DataFrame:
    """Record deletes that can't be applied because their clause can't be read."""
    return messages.where((F.col("kind") == "delete_record") & _unreadable()).select("table_name", "where_clause", *_ORDER)


def error_messages(messages: DataFrame) -> DataFrame:
    """Reported errors, and record deletes that were not applied because their clause can't be read."""
    unread = (F.col("kind") == "delete_record") & _unreadable()
    return messages.where((F.col("kind") == "error") | unread).select("table_name", "sync_id", "seq")


def apply_change_log(inserts: DataFrame, deletes: DataFrame) -> DataFrame:
    """Rows alive after replaying inserts and record deletes in message order.

    A row is the last insert of its key; a later delete whose clause holds for it
    removes it.  Repeated deletes with the same clause collapse to the latest
    one first: it removes every row any of them would.  A delete whose clause
    can't be read must not come here (see ``delete_messages``).
    """
    order = F.struct(*[F.col(c) for c in _ORDER])
    key = F.struct("table_name", "id").alias("row")
    rows = inserts.select(key, "table_name", "id", "record", order.alias("row_order"))
    clauses = deletes.select("table_name", clause_groups(F.col("where_clause")).alias("groups"), order.alias("sent"))
    clauses = clauses.withColumn("clause", F.sha2(F.to_json(F.struct("table_name", "groups")), 256))
    clauses = clauses.groupBy("clause", "table_name").agg(F.first("groups").alias("groups"), F.max("sent").alias("sent"))
    pairs = matching_clauses(rows.select("row", "table_name", record_fields(F.col("record")).alias("fields")), clauses)
    last = pairs.join(clauses.select("clause", "sent"), "clause").groupBy("row").agg(F.max("sent").alias("sent"))
    alive = rows.join(last, "row", "left").where("sent is null or row_order > sent")
    return alive.select("table_name", "id", "record", F.col("row_order.sync_id").alias("sync_id"))


def ticket_rows(alive: DataFrame) -> DataFrame:
    """Typed ticket columns from the surviving records."""
    from tidemark.functions.timestamps import parse_timestamp_text

    r = F.from_json("record", TICKET_SCHEMA)
    return alive.select(
        "table_name",
        "id",
        r["status"].alias("status"),
        r["priority"].alias("priority"),
        r["subject"].alias("subject"),
        r["body"].alias("body"),
        parse_timestamp_text(r["updated_at"]).alias("updated_at"),
        r["requester"]["email"].alias("requester_email"),
        r["requester"]["name"].alias("requester_name"),
        "sync_id",
    )


def replay_change_log(messages: DataFrame) -> DataFrame:
    """The batch form: apply a whole message log at once."""
    once = messages.dropDuplicates(["sync_id", "seq"])
    return ticket_rows(apply_change_log(latest_inserts(once), delete_messages(once)))


def stream_change_log(stream: DataFrame, root: str, checkpoint: str) -> None:
    """Replay a message log as it streams in, whatever the arrival order.

    State is the last insert per key, of which a batch rewrites only the buckets it
    has keys of, and the last delete per table and clause (a clause sent again
    removes a superset of what its earlier copies removed).  The state, the ticket
    tables and the errors of a batch become visible in one commit.
    """
    spark = stream.sparkSession
    inserts_t, deletes_t, errors_t, tickets_t = (VersionedTable(spark, f"{root}/{n}") for n in ("last_inserts", "last_deletes", "errors", "tickets"))
    key = ["table_name", "id"]

    def last_inserts(previous: DataFrame | None, new: DataFrame) -> DataFrame:
        return new if previous is None else merge.latest_per_key(previous.unionByName(new), key, list(_ORDER))

    def each(batch: DataFrame, batch_id: int) -> None:
        batch = batch.dropDuplicates(["sync_id", "seq"])
        prev_del = deletes_t.read(before=batch_id)
        prev_err = errors_t.read(before=batch_id)
        new_del = delete_messages(batch)
        seen_del = new_del if prev_del is None else prev_del.unionByName(new_del)
        dels = merge.latest_per_key(seen_del, ["table_name", "where_clause"], list(_ORDER), reject_nulls=False)
        errs = error_messages(batch)
        errs = errs if prev_err is None else prev_err.unionByName(errs).dropDuplicates(["sync_id", "seq"])
        inserts = inserts_t.stage_merge(latest_inserts(batch), key, last_inserts, version=batch_id, before=batch_id)
        deletes = deletes_t.stage(dels, version=batch_id)
        tickets = tickets_t.stage(ticket_rows(apply_change_log(inserts.read(), deletes.read())), version=batch_id)
        publish(inserts, deletes, errors_t.stage(errs, version=batch_id), tickets)

    run_until_caught_up(stream.writeStream.foreachBatch(each), checkpoint)


def error_counts(errors: DataFrame) -> DataFrame:
    """Error messages per table of a replayed log."""
    return errors.groupBy("table_name").agg(F.count(F.lit(1)).alias("errors"))
