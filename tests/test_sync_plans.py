"""Laws of the sync jobs on the real tables: keys, lineage, stale rows, replays."""

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tidemark.plans import cloud
from tidemark.session import read_table

SYNC = "2025-07-01 00:00:00"


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


def _is_stale(col_src="_source_name", col_t="_sync_time"):
    return F.coalesce((F.col(col_src) == "cloud-main") & (F.col(col_t) < F.lit(SYNC).cast("timestamp")), F.lit(False))


def test_latest_per_key_picks_a_whole_latest_row(spark, folder):
    fetch = read_table(spark, folder, "instance_fetch")
    out = cloud.latest_per_key(spark, folder)
    assert out.count() == fetch.select("arn").distinct().count()
    assert out.exceptAll(fetch.select(*out.columns)).count() == 0
    newest = fetch.groupBy("arn").agg(F.max("fetched_at").alias("m"))
    assert out.join(newest, "arn").where(F.col("fetched_at") != F.col("m")).count() == 0


def test_instance_snapshot_sync_laws(spark, folder):
    target = read_table(spark, folder, "cloud_instances")
    fetch = read_table(spark, folder, "instance_fetch")
    out = cloud.instance_snapshot_sync(spark, folder)
    assert out.count() == out.select("arn").distinct().count()
    assert out.select("_row_id").distinct().count() == out.count()
    batch_arns = fetch.select("arn").distinct()
    synced = out.join(batch_arns, "arn", "left_semi")
    assert synced.count() == batch_arns.count()
    assert synced.where((F.col("_source_name") != "cloud-main") | (F.col("_sync_time") != F.lit(SYNC).cast("timestamp"))).count() == 0
    untouched = target.join(batch_arns, "arn", "left_anti")
    assert out.join(batch_arns, "arn", "left_anti").count() == untouched.where(~_is_stale()).count()
    kept = out.join(batch_arns, "arn", "left_anti").drop("ebs_optimized", "fetched_at")
    assert kept.exceptAll(untouched.select(*kept.columns)).count() == 0
    matched_old = target.join(batch_arns, "arn", "left_semi").select("arn", F.col("kernel_id").alias("old_kernel"))
    assert synced.join(matched_old, "arn").where(~F.col("kernel_id").eqNullSafe(F.col("old_kernel"))).count() == 0


def test_shard_sources_never_delete_each_other(spark, folder):
    out = cloud.shard_assignment(spark, folder)
    assert out.count() == read_table(spark, folder, "instance_fetch").select("arn").distinct().count()
    assert {r[0] for r in out.select("_source_name").distinct().collect()} <= {"cloud-main_1_2", "cloud-main_2_2"}
    assert out.groupBy("arn").agg(F.countDistinct("shard_num").alias("n")).where("n > 1").count() == 0


def test_keyless_append_and_row_id_mode_counts(spark, folder):
    target = read_table(spark, folder, "cloud_instances")
    fetch = read_table(spark, folder, "instance_fetch")
    appended = cloud.keyless_append(spark, folder)
    assert appended.count() == target.count() + fetch.count()
    assert appended.select("_row_id").distinct().count() == appended.count()
    rid = cloud.row_id_key_snapshot_sync(spark, folder)
    assert rid.count() == target.where(~_is_stale()).count() + fetch.count()
    assert rid.select("_row_id").distinct().count() == rid.count()


def test_grouped_sync_keeps_snapshots(spark, folder):
    target = read_table(spark, folder, "cloud_instances")
    out = cloud.grouped_snapshot_sync(spark, folder)
    new = out.where(F.col("_sync_group_id") == "2025-07-01")
    assert new.count() == read_table(spark, folder, "instance_fetch").select("arn").distinct().count()
    old = out.where(F.col("_sync_group_id").isNull() | (F.col("_sync_group_id") != "2025-07-01")).drop("ebs_optimized", "fetched_at")
    assert old.exceptAll(target.select(*old.columns)).count() == 0 and old.count() == target.where(
        F.col("_sync_group_id").isNull() | (F.col("_sync_group_id") != "2025-07-01")
    ).count()


def test_widened_key_upsert_keeps_each_sources_copy(spark, folder):
    out = cloud.widened_key_upsert(spark, folder)
    assert out.groupBy("arn", "_source_name").count().where("count > 1").count() == 0
    target = read_table(spark, folder, "cloud_instances")
    others = target.where(F.col("_source_name").isNull() | (F.col("_source_name") != "cloud-main"))
    kept = out.where(F.col("_source_name").isNull() | (F.col("_source_name") != "cloud-main")).drop("ebs_optimized", "fetched_at")
    assert kept.exceptAll(others).count() == 0 and kept.count() == others.count()


def test_incremental_syncs_resume_from_saved_cursors(spark, folder):
    from tidemark.plans import forms, items
    from tidemark.session import work_dir

    state = work_dir(spark, "t-items")
    first = items.item_incremental_sync(spark, folder, state_dir=state)
    again = items.item_incremental_sync(spark, folder, state_dir=state)
    assert first.count() > 0 and again.count() == first.count()
    assert again.select("id").distinct().count() == again.count()
    rstate = work_dir(spark, "t-responses")
    r1 = forms.response_incremental_sync(spark, folder, state_dir=rstate)
    r2 = forms.response_incremental_sync(spark, folder, state_dir=rstate)
    assert r2.count() == r1.count()
    assert r2.groupBy("form_id", "response_id").count().where("count > 1").count() == 0
