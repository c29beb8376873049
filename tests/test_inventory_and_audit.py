"""Inventory, findings and run records on small made-up tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.operators import audit, evolve
from tidemark.plans import cloud
from tidemark.spec import SyncContext, TableSpec


def test_rekey_refused_with_duplicate_ids(spark):
    ok = spark.createDataFrame([("a",), ("b",)], "_row_id string")
    bad = spark.createDataFrame([("a",), ("a",)], "_row_id string")
    spec = TableSpec("t", keys=("arn",))
    assert cloud.rekey_to_row_id(ok, spec).keys == ("_row_id",)
    with pytest.raises(evolve.UnsafeMigration):
        cloud.rekey_to_row_id(bad, spec)


def test_sync_summary_counts_empty_tables(spark):
    full = spark.createDataFrame([(1,), (2,)], "x int")
    empty = full.where(F.lit(False))
    ctx = SyncContext("2025-07-01T00:00:00Z", "src", sync_id="run-1")
    row = audit.sync_summary(audit.table_row_counts({"b": full, "a": empty}), ctx, "dest", {"b": 2}, 5).first()
    assert (row.resources, row.source_tables, row.sync_duration_ms) == (2, ["a", "b"], 5)
    assert row.resources_per_table == {"a": 0, "b": 2} and row.errors_per_table == {"a": 0, "b": 2}


def test_table_metrics_latest_value_and_fallbacks(spark):
    t = dt.datetime
    points = [
        ("s", "tbl", None, "sync.table.start_time", 1_000_000_000_000, t(2025, 1, 1, 0, 0, 1)),
        ("s", "tbl", "", "sync.table.end_time", 1_000_003_500_999, t(2025, 1, 1, 0, 0, 2)),
        ("s", "tbl", None, "sync.table.resources", 5, t(2025, 1, 1, 0, 0, 3)),
        ("s", "tbl", None, "sync.table.resources", 9, t(2025, 1, 1, 0, 0, 4)),
        ("s", "tbl", None, "sync.table.resources", 7, t(2025, 1, 1, 0, 0, 4)),
        ("s", "tbl", None, "sync.table.resources", 7, t(2025, 1, 1, 0, 0, 4)),
    ]
    df = spark.createDataFrame(points, "sync_id string, table_name string, client_id string, metric string, value bigint, recorded_at timestamp")
    r = audit.table_metrics(df).first()
    assert (r.client_id, r.resources, r.errors, r.panics, r.duration_ms) == ("", 9, 0, 0, 3)
    assert r.start_time == t(1970, 1, 1, 0, 16, 40) and r.end_time == t(1970, 1, 1, 0, 16, 40, 3500)
