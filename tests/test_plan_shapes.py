"""Physical plans keep the shape that makes the jobs scale."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tidemark.plans import cloud, items


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def shuffles(text: str) -> int:
    return sum(1 for line in text.splitlines() if line.strip().startswith("(") and " Exchange" in line and "Broadcast" not in line)


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


def test_upsert_shuffles_target_once_and_reuses_batch_partitioning(spark, folder):
    text = plan(cloud.keyed_upsert(spark, folder))
    assert shuffles(text) == 2
    assert "SortMergeJoin" in text or "ShuffledHashJoin" in text


def test_dedup_is_partially_aggregated(spark, folder):
    text = plan(cloud.latest_per_key(spark, folder))
    assert text.count("SortAggregate") + text.count("HashAggregate") >= 2
    assert "Window" not in text


def test_freshness_audit_has_no_join(spark, folder):
    text = plan(cloud.source_freshness_audit(spark, folder))
    assert "Join" not in text


def test_scans_prune_columns_and_push_filters(spark, folder):
    text = plan(cloud.unused_public_ips(spark, folder))
    assert "PushedFilters: [IsNull(instance_id)]" in text
    assert "ReadSchema: struct<public_ip:string,instance_id:string>" in text
    chunks = plan(items.fixed_chunks(spark, folder))
    assert "ReadSchema: struct<id:bigint,text:string,title:string>" in chunks


def test_column_steps_stay_in_one_stage(spark, folder):
    text = plan(cloud.row_drop_by_value(spark, folder).transform(lambda d: d.withColumn("x", F.lit(1))))
    assert shuffles(text) == 0 and "* Filter" in text and "* Project" in text
