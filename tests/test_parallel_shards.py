"""The sync in parallel shards leaves what one shard after the other would."""

import datetime as dt

import pytest

from tests.conftest import data_dir
from tidemark.plans import cloud
from tidemark.session import read_table

NOW = dt.datetime(2025, 7, 1)
SHARDS = {"cloud-main_1_2", "cloud-main_2_2"}


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_shards_keep_each_others_rows(spark, sf):
    folder = data_dir(sf)
    got = {r["arn"]: r for r in cloud.parallel_shard_sync(spark, folder).collect()}
    fetched = {}
    for r in read_table(spark, folder, "instance_fetch").collect():
        fetched.setdefault(r["arn"], []).append(r)
    old = {r["arn"]: r for r in read_table(spark, folder, "cloud_instances").collect()}
    stale = {a for a, r in old.items() if r["_source_name"] in SHARDS and r["_sync_time"] and r["_sync_time"] < NOW}
    assert set(got) == set(fetched) | (set(old) - stale)
    for arn, row in got.items():
        if arn in fetched:
            latest = max(r["fetched_at"] for r in fetched[arn])
            assert row["_source_name"] in SHARDS and row["_sync_time"] == NOW and row["fetched_at"] == latest
            assert any(all(row[c] == r[c] for c in ("account_id", "region", "instance_type", "state", "tags")) for r in fetched[arn] if r["fetched_at"] == latest)
        else:
            assert row["fetched_at"] is None and all(row[c] == old[arn][c] for c in ("_source_name", "_sync_time", "state"))
