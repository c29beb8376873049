"""Merge, delete, expiry and evolution semantics on small made-up tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators import evolve, merge
from tidemark.spec import TableSpec

EARLIER = dt.datetime(2025, 6, 29)
LATER = dt.datetime(2025, 6, 30)


def test_latest_per_key_keeps_whole_latest_rows(spark):
    df = spark.createDataFrame(
        [(1, "foo", 20, EARLIER), (1, "foo", 21, LATER), (2, "bar", 5, EARLIER), (2, "bar", 6, EARLIER)],
        "id bigint, name string, age bigint, at timestamp",
    )
    out = {(r.id, r.age) for r in merge.latest_per_key(df, ["id", "name"], ["at"]).collect()}
    assert (1, 21) in out and len(out) == 2
    assert {a for i, a in out if i == 2} <= {5, 6}


def test_latest_per_key_is_stable_and_partition_independent(spark):
    rows = [(k % 7, k, EARLIER if k % 3 else LATER) for k in range(200)]
    df = spark.createDataFrame(rows, "k int, v int, at timestamp")
    a = sorted(merge.latest_per_key(df.repartition(1), ["k"], ["at"]).collect())
    b = sorted(merge.latest_per_key(df.repartition(13), ["k"], ["at"]).collect())
    assert a == b


def test_latest_per_key_rejects_null_keys(spark):
    df = spark.createDataFrame([(None, 1)], "k string, v int")
    with pytest.raises(Exception):
        merge.latest_per_key(df, ["k"]).collect()


def test_upsert_inserts_replaces_and_keeps_target_only_columns(spark):
    target = spark.createDataFrame([(1, "a", "keep1"), (2, "b", "keep2")], "id bigint, v string, extra string")
    batch = spark.createDataFrame([(2, None, True), (3, "c", False)], "id bigint, v string, new_col boolean")
    out = {r.id: r for r in merge.upsert(target, batch, ["id"]).collect()}
    assert merge.upsert(target, batch, ["id"]).columns == ["id", "v", "extra", "new_col"]
    assert (out[1].v, out[1].extra, out[1].new_col) == ("a", "keep1", None)
    assert (out[2].v, out[2].extra, out[2].new_col) == (None, "keep2", True)
    assert (out[3].v, out[3].extra) == ("c", None)


def test_upsert_twice_changes_nothing(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, v string")
    batch = spark.createDataFrame([(2, "B"), (3, "c")], "id bigint, v string")
    once = merge.upsert(target, batch, ["id"])
    assert sorted(merge.upsert(once, batch, ["id"]).collect()) == sorted(once.collect())


def test_delete_stale_spares_other_sources_and_null_lineage(spark):
    rows = [("main", EARLIER), ("main", LATER), ("main_1_2", EARLIER), (None, EARLIER), ("main", None), ("other", EARLIER)]
    df = spark.createDataFrame(rows, "_source_name string, _sync_time timestamp")
    left = merge.delete_stale(df, "main", LATER).collect()
    assert sorted((r[0] or "", r[1] or EARLIER) for r in left) == sorted(
        [("main", LATER), ("main_1_2", EARLIER), ("", EARLIER), ("main", EARLIER), ("other", EARLIER)]
    )
    assert merge.delete_stale(df, "main", LATER, errored=True).count() == 6
    with pytest.raises(ValueError):
        merge.delete_stale(df, "main", LATER, group_id="2025-07-01")


def test_record_delete_groups(spark):
    df = spark.createDataFrame([("foo",), ("bar",)], "id string")
    one = [{"operator": "or", "predicates": [{"column": "id", "value": "foo"}]}]
    assert [r.id for r in merge.delete_records(df, one).collect()] == ["bar"]
    assert merge.delete_records(df, []).count() == 0
    miss = [{"operator": "or", "predicates": [{"column": "id", "value": "baz"}]}]
    assert merge.delete_records(df, miss).count() == 2
    df2 = spark.createDataFrame([(1, 1), (1, 2), (2, 2), (None, 2)], "id1 int, id2 int")
    groups = [
        {"operator": "or", "predicates": [{"column": "id1", "value": 1}, {"column": "id1", "value": 3}]},
        {"operator": "and", "predicates": [{"column": "id2", "value": 2}]},
    ]
    assert sorted((tuple(r) for r in merge.delete_records(df2, groups).collect()), key=repr) == sorted([(1, 1), (2, 2), (None, 2)], key=repr)


def test_cascade_delete_across_tables_leaves_no_orphans(spark):
    parent = spark.createDataFrame([("p1", "x"), ("p2", "y")], "_row_id string, kind string")
    child = spark.createDataFrame([("c1", "p1"), ("c2", "p2"), ("c3", "p1")], "_row_id string, _parent_id string")
    grand = spark.createDataFrame([("g1", "c1"), ("g2", "c2")], "_row_id string, _parent_id string")
    tables = {"parent": parent, "child": child, "grand": grand}
    rel = [("parent", "_row_id", "child", "_parent_id"), ("child", "_row_id", "grand", "_parent_id")]
    survivors, deleted = merge.cascade_delete(tables, "parent", F.col("kind") == "x", rel)
    assert [r._row_id for r in survivors["child"].collect()] == ["c2"]
    assert [r._row_id for r in survivors["grand"].collect()] == ["g2"]
    assert deleted["grand"].count() == 1


def test_row_id_check(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "_row_id string")
    r = merge.row_id_check(df).first()
    assert (r.rows, r.distinct_row_ids, r.null_row_ids, r.duplicate_row_ids, r.ok) == (4, 2, 1, 1, False)


def test_expire_rows_and_partitions(spark):
    now = "2025-07-01T00:00:00Z"
    df = spark.createDataFrame([(dt.datetime(2025, 6, 29, 22, 30),), (dt.datetime(2025, 6, 29, 22, 29, 44),), (None,)], "_sync_time timestamp")
    kept = merge.expire_rows(df, dt.timedelta(days=1, seconds=5415), now).collect()
    assert kept == [(dt.datetime(2025, 6, 29, 22, 30),)]
    days = spark.createDataFrame([(dt.datetime(2025, 6, 28, 23, 59),), (dt.datetime(2025, 6, 29, 0, 0),), (None,)], "_sync_time timestamp")
    left = merge.expire_partitions(days, "day", dt.timedelta(days=3), now).collect()
    assert sorted((r.sync_day or dt.date(1970, 1, 1)) for r in left) == [dt.date(1970, 1, 1), dt.date(2025, 6, 29)]


def test_evolve_safe_and_refusals(spark):
    target = spark.createDataFrame([(1, "a")], "id bigint, old string")
    spec = TableSpec("t", keys=("id",), not_null=("id",))
    new = T.StructType([T.StructField("id", T.LongType()), T.StructField("added", T.BooleanType())])
    table, changes = evolve.evolve_safe(target, spec, new, spec)
    assert table.columns == ["id", "old", "added"]
    assert {c.kind for c in changes} == {"add_column", "keep_removed_column"}
    retyped = T.StructType([T.StructField("id", T.StringType())])
    with pytest.raises(evolve.UnsafeMigration):
        evolve.evolve_safe(target, spec, retyped, spec)
    with pytest.raises(evolve.UnsafeMigration):
        evolve.evolve_safe(target, spec, new, TableSpec("t", keys=("added",)))
    with pytest.raises(evolve.UnsafeMigration):
        evolve.evolve_safe(target, spec, new, TableSpec("t", keys=("id",), not_null=("id", "added")))
    replacement = spark.createDataFrame([(9,)], "id string")
    rebuilt, _, recreated = evolve.evolve_forced(target, spec, retyped, spec, replacement)
    assert recreated and rebuilt.collect() == [("9",)]
