"""Streams equal their batch results, across a restart and out-of-order arrival."""

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tidemark.operators import audit
from tidemark.session import read_table, work_dir
from tidemark.streaming import jobs, sync


def _two_phase(spark, name, run):
    """Feed a table as a stream in two arrivals, in hash order, not time order."""
    table = read_table(spark, data_dir("sf0.01"), name)
    src = work_dir(spark, f"t-src-{name}")
    root = work_dir(spark, f"t-sink-{name}")
    bucket = F.pmod(F.xxhash64(*table.columns), F.lit(2))
    table.where(bucket == 1).repartition(3).write.parquet(f"{src}/phase1")
    run(sync.stream_source(spark, f"{src}/*", table.schema, max_files_per_trigger=1), root)
    table.where(bucket == 0).repartition(3).write.parquet(f"{src}/phase2")
    out = run(sync.stream_source(spark, f"{src}/*", table.schema, max_files_per_trigger=1), root)
    return table, out


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_archive_is_exactly_once(spark):
    table, out = _two_phase(spark, "sync_messages", lambda s, root: jobs.message_archive(spark, s, root))
    assert rows(out.drop("emitted_day")) == rows(table)


def test_change_stream_equals_batch_replay(spark):
    table, out = _two_phase(spark, "sync_messages", lambda s, root: jobs.change_stream(spark, s, root))
    assert rows(out) == rows(sync.replay_change_log(table))


def test_metrics_rollup_equals_batch(spark):
    table, out = _two_phase(spark, "sync_metrics", lambda s, root: jobs.metrics_rollup(spark, s, root))
    assert rows(out) == rows(audit.table_metrics(table))


def test_response_ingest_collapses_redeliveries(spark):
    table, out = _two_phase(spark, "form_responses", lambda s, root: jobs.response_ingest(spark, s, root))
    assert out.count() == table.dropDuplicates(["form_id", "response_id"]).count()
    assert out.groupBy("form_id", "response_id").count().where("count > 1").count() == 0


def test_replay_change_log_semantics(spark):
    # made-up message log: insert, update, delete by id, re-insert, and a status delete
    log = [
        ("s1", 0, "insert", "t", '{"id":1,"status":"open"}', None, "2025-01-01 00:00:00"),
        ("s1", 1, "insert", "t", '{"id":1,"status":"closed"}', None, "2025-01-01 00:00:01"),
        ("s1", 2, "insert", "t", '{"id":2,"status":"open"}', None, "2025-01-01 00:00:02"),
        ("s1", 3, "delete_record", "t", None, '[{"operator":"or","predicates":[{"column":"id","value":1}]}]', "2025-01-01 00:00:03"),
        ("s1", 3, "delete_record", "t", None, '[{"operator":"or","predicates":[{"column":"id","value":1}]}]', "2025-01-01 00:00:03"),
        ("s2", 0, "insert", "t", '{"id":1,"status":"new"}', None, "2025-01-02 00:00:00"),
        ("s2", 1, "insert", "u", '{"id":2,"status":"open"}', None, "2025-01-02 00:00:01"),
        ("s2", 2, "delete_record", "u", None, '[{"operator":"and","predicates":[{"column":"status","value":"open"}]}]', "2025-01-02 00:00:02"),
        ("s2", 3, "error", "t", None, None, "2025-01-02 00:00:03"),
    ]
    df = spark.createDataFrame(log, "sync_id string, seq bigint, kind string, table_name string, record string, where_clause string, emitted_at string")
    df = df.withColumn("emitted_at", F.to_timestamp("emitted_at")).withColumn("error", F.lit(None).cast("string"))
    out = {(r.table_name, r.id): (r.status, r.sync_id) for r in sync.replay_change_log(df).collect()}
    assert out == {("t", 1): ("new", "s2"), ("t", 2): ("open", "s1")}


def test_repeated_delete_clauses_act_as_their_latest(spark):
    # made-up message log: the same delete sent three times, with inserts between the copies
    by_id = '[{"operator":"or","predicates":[{"column":"id","value":7}]}]'
    by_status = '[{"operator":"and","predicates":[{"column":"status","value":"stale"}]}]'
    log = [
        ("s1", 0, "insert", "t", '{"id":7,"status":"a"}', None, "2025-01-01 00:00:00"),
        ("s1", 1, "delete_record", "t", None, by_id, "2025-01-01 00:00:01"),
        ("s1", 2, "insert", "t", '{"id":7,"status":"b"}', None, "2025-01-01 00:00:02"),
        ("s1", 3, "delete_record", "t", None, by_id, "2025-01-01 00:00:03"),
        ("s1", 4, "insert", "t", '{"id":8,"status":"stale"}', None, "2025-01-01 00:00:04"),
        ("s1", 5, "delete_record", "t", None, by_status, "2025-01-01 00:00:05"),
        ("s1", 6, "insert", "t", '{"id":9,"status":"stale"}', None, "2025-01-01 00:00:06"),
        ("s1", 7, "delete_record", "t", None, by_status, "2025-01-01 00:00:07"),
        ("s1", 8, "insert", "t", '{"id":10,"status":"stale"}', None, "2025-01-01 00:00:08"),
        ("s2", 0, "delete_record", "u", None, by_id, "2025-01-01 00:00:09"),
        ("s2", 1, "insert", "t", '{"id":7,"status":"c"}', None, "2025-01-02 00:00:00"),
    ]
    df = spark.createDataFrame(log, "sync_id string, seq bigint, kind string, table_name string, record string, where_clause string, emitted_at string")
    df = df.withColumn("emitted_at", F.to_timestamp("emitted_at")).withColumn("error", F.lit(None).cast("string"))
    out = {(r.table_name, r.id): r.status for r in sync.replay_change_log(df).collect()}
    assert out == {("t", 7): "c", ("t", 10): "stale"}
