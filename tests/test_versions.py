"""Commits of versioned tables: never by halves, never over another writer's, never more than the batch touches."""

import threading

import pytest
from pyspark.sql import functions as F

from tidemark.operators.merge import upsert
from tidemark.plans.versions import Conflict, VersionedTable, publish
from tidemark.session import work_dir
from tidemark.spec import SyncContext


def ids(rows):
    return sorted(r["id"] for r in rows.collect())


def context(day, **more):
    return SyncContext(sync_time=f"2025-07-{day:02d}T00:00:00Z", source_name="main", sync_id=f"run-{day}", **more)


def test_a_commit_over_another_writers_fails(spark):
    root = f"{work_dir(spark, 'two-writers')}/t"
    VersionedTable(spark, root).commit(spark.range(1))
    first, second = VersionedTable(spark, root), VersionedTable(spark, root)
    a, b = first.read(), second.read()
    first.commit(a.union(spark.range(1, 2)))
    with pytest.raises(Conflict):
        second.commit(b.union(spark.range(2, 3)))
    second.commit(second.read().union(spark.range(2, 3)))
    assert ids(VersionedTable(spark, root).read()) == [0, 1, 2]


def test_a_batch_of_one_key_writes_one_bucket(spark):
    table = VersionedTable(spark, f"{work_dir(spark, 'buckets')}/t")

    def merge(old, new):
        return new if old is None else upsert(old, new, ["id"])

    publish(table.stage_merge(spark.range(200).withColumn("v", F.lit("old")), ["id"], merge))
    before = table._state()["buckets"]
    publish(table.stage_merge(spark.createDataFrame([(7, "new", 1)], "id long, v string, w int"), ["id"], merge))
    after = table._state()["buckets"]
    assert len(before) == 16 and set(before) == set(after)
    assert sum(before[b] != after[b] for b in before) == 1
    rows = {r["id"]: (r["v"], r["w"]) for r in table.read().collect()}
    assert len(rows) == 200 and rows[7] == ("new", 1) and rows[8] == ("old", None)


def test_expired_partitions_go_and_other_files_stay(spark):
    table = VersionedTable(spark, f"{work_dir(spark, 'expiry')}/t")
    rows = spark.createDataFrame([(1, "2025-01-01"), (2, "2025-01-02"), (3, None)], "id long, day string").withColumn("day", F.to_date("day"))
    publish(table.stage_partitions(rows, "day"))
    before = set(table.read().inputFiles())
    publish(table.stage_expiry(lambda day: day == "2025-01-01"))
    after = set(table.read().inputFiles())
    assert ids(table.read()) == [2, 3] and len(before) == 3 and len(after) == 2 and after < before


def test_tables_in_different_folders_are_not_published_together(spark):
    tables = [VersionedTable(spark, f"{work_dir(spark, 'apart')}/t").stage(spark.range(1)) for _ in range(2)]
    with pytest.raises(ValueError):
        publish(*tables)
