"""Exports read back exactly; sources, cursors, shards and fetches."""

import datetime as dt
import json
import os
import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.session import work_dir
from tidemark.sources import fetch, incremental

SCHEMA = T.StructType(
    [
        T.StructField("k", T.StringType()),
        T.StructField("t", T.StringType()),
        T.StructField("n", T.LongType()),
        T.StructField("b", T.BooleanType()),
        T.StructField("ts", T.TimestampType()),
    ]
)
# made-up values that stress CSV quoting: delimiters, quotes, newlines, NULL vs empty
ODD = [
    ("a", 'comma, "quoted"\nnewline', 1, True, dt.datetime(2025, 1, 2, 3, 4, 5, 123456)),
    ("b", "", None, False, None),
    ("c", None, -7, None, dt.datetime(1970, 1, 1)),
    ("d", "Straße ☃ \\ backslash \\\"", 0, True, dt.datetime(2025, 6, 30, 23, 59, 59, 999999)),
]


@pytest.fixture
def odd(spark):
    return spark.createDataFrame(ODD, SCHEMA)


def test_cursor_store_and_incremental(spark):
    store = incremental.CursorStore(spark, work_dir(spark, "t-cursor"))
    assert store.load(default=0) == 0
    df = spark.createDataFrame([(i,) for i in range(1, 11)], "id bigint")
    first = incremental.incremental_by_id(df.where("id <= 5"), store.load(0))
    store.save(incremental.next_id_cursor(first, 0))
    assert store.load() == 5
    second = incremental.incremental_by_id(df, store.load())
    assert second.count() == 5
    store.save(incremental.next_id_cursor(second, 5))
    assert store.load() == 10


def test_time_cursors_per_parent(spark):
    t = dt.datetime
    rows = spark.createDataFrame([("f1", t(2025, 1, 1)), ("f1", t(2025, 2, 1)), ("f2", t(2025, 1, 15)), ("f3", None)], "form_id string, at timestamp")
    cursors = spark.createDataFrame([("f1", t(2025, 1, 1))], "form_id string, cursor timestamp")
    picked = incremental.incremental_by_time(rows, cursors, "at", "form_id", default_cursor="2025-01-10T00:00:00Z")
    assert sorted((r.form_id, r.at) for r in picked.collect()) == [("f1", t(2025, 1, 1)), ("f1", t(2025, 2, 1)), ("f2", t(2025, 1, 15))]
    nxt = {r.form_id: r.cursor for r in incremental.next_time_cursors(picked, cursors, "at", "form_id").collect()}
    assert nxt == {"f1": t(2025, 2, 1), "f2": t(2025, 1, 15)}


def test_shards_cover_exactly_and_ignore_partitioning(spark):
    df = spark.createDataFrame([(f"arn:{i}",) for i in range(500)], "arn string")
    parts = [incremental.shard(df.repartition(p), ["arn"], n, 3) for n in (1, 2, 3) for p in (1,)]
    ids = [set(r.arn for r in s.collect()) for s in parts]
    assert sum(len(s) for s in ids) == 500 and set().union(*ids) == {f"arn:{i}" for i in range(500)}
    again = set(r.arn for r in incremental.shard(df.repartition(7), ["arn"], 1, 3).collect())
    assert again == ids[0]


def test_seek_start(spark):
    df = spark.createDataFrame([(1, 100), (2, 200), (3, 300)], "id bigint, time bigint")
    r = incremental.seek_start(df, "id", "time", 150).first()
    assert (r.first_id, r.new_cursor) == (2, 1)
    assert incremental.seek_start(df, "id", "time", 999).first().first_id is None


def test_fetch_range_skips_missing_and_retries(spark):
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("title", T.StringType())])

    def flaky_fetch(i):
        # stand-in API: ids divisible by 4 are missing, every third call of an id overloads once
        if i % 4 == 0:
            raise fetch.NotFound()
        key = f"/tmp/tidemark-fetch-{os.getpid()}-{i}"
        if i % 3 == 0 and not os.path.exists(key):
            open(key, "w").close()
            raise fetch.Retryable()
        return {"id": i, "title": f"item {i}"}

    out = fetch.fetch_range(spark, 1, 20, flaky_fetch, schema, partitions=3, backoff=0.0)
    assert sorted(r.id for r in out.collect()) == [i for i in range(1, 21) if i % 4]


def test_fetch_pages_follows_tokens(spark):
    schema = T.StructType([T.StructField("client_id", T.StringType()), T.StructField("n", T.LongType())])
    seeds = spark.createDataFrame([("c1",), ("c2",)], "client_id string")

    def page(seed, token):
        # stand-in API: three pages per client, then no next token
        token = token or 0
        return [{"n": token * 10 + j} for j in range(2)], (token + 1 if token < 2 else None)

    out = fetch.fetch_pages(seeds, page, schema, partitions=2).collect()
    assert len(out) == 12 and {r.client_id for r in out} == {"c1", "c2"}


def test_fetch_pages_streams_a_long_seed_in_bounded_batches(spark):
    schema = T.StructType([T.StructField("client_id", T.StringType()), T.StructField("n", T.LongType())])
    seeds = spark.createDataFrame([("big",), ("small",)], "client_id string")

    def page(seed, token):
        # stand-in API: "big" has 40 pages of 25 rows, "small" one page of 3
        token = token or 0
        size, last = (25, 39) if seed["client_id"] == "big" else (3, 0)
        return [{"n": token * 100 + j} for j in range(size)], (token + 1 if token < last else None)

    out = fetch.fetch_pages(seeds, page, schema, partitions=1, batch_rows=7)
    rows = out.collect()
    assert len(rows) == 40 * 25 + 3
    assert len({(r.client_id, r.n) for r in rows}) == len(rows)


def test_fetch_requests_passes_request_columns(spark):
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("label", T.StringType())])
    requests = spark.createDataFrame([(1, "a"), (2, None), (3, "c")], "id bigint, hint string")

    def answer(request):
        # stand-in API: a request without a hint is missing
        if request["hint"] is None:
            raise fetch.NotFound()
        return {"id": request["id"], "label": request["hint"].upper()}

    out = fetch.fetch_requests(requests, answer, schema, batch_rows=1).collect()
    assert sorted((r.id, r.label) for r in out) == [(1, "A"), (3, "C")]


def test_fetch_numbered_pages_spreads_a_big_client(spark):
    from pyspark.sql import functions as F

    schema = T.StructType([T.StructField("client_id", T.StringType()), T.StructField("n", T.LongType())])
    seeds = spark.createDataFrame([("big",), ("small",), ("none",)], "client_id string")
    sizes = {"big": 40, "small": 1, "none": 0}

    def count(seed):
        # stand-in API: the page count each client reports
        return sizes[seed["client_id"]]

    def page(seed, number):
        # stand-in API: page 13 of "big" has gone missing; other pages hold 5 rows
        if seed["client_id"] == "big" and number == 13:
            raise fetch.NotFound()
        return [{"n": number * 10 + j} for j in range(5)]

    out = fetch.fetch_numbered_pages(seeds, count, page, schema, pages_per_task=4).withColumn("task", F.spark_partition_id())
    rows = out.collect()
    want = {("big", p * 10 + j) for p in range(40) if p != 13 for j in range(5)} | {("small", j) for j in range(5)}
    assert sorted((r.client_id, r.n) for r in rows) == sorted(want)
    assert len({r.task for r in rows if r.client_id == "big"}) > 1


def test_fetch_pages_spreads_a_small_seed_list(spark):
    from pyspark.sql import functions as F

    schema = T.StructType([T.StructField("client_id", T.StringType()), T.StructField("n", T.LongType())])
    seeds = spark.createDataFrame([(f"c{i % 16}",) for i in range(64)], "client_id string").distinct()

    def page(seed, token):
        # stand-in API: one page of one row per client
        return [{"n": 1}], None

    out = fetch.fetch_pages(seeds, page, schema).withColumn("task", F.spark_partition_id()).collect()
    assert len(out) == 16 and len({r.task for r in out}) > 1


def test_fetch_requests_deals_requests_over_tasks(spark):
    from pyspark.sql import functions as F

    schema = T.StructType([T.StructField("id", T.LongType())])
    requests = spark.range(0, 200).select((F.col("id") % 50).alias("id")).distinct()

    def answer(request):
        # stand-in API: every id exists
        return {"id": request["id"]}

    out = fetch.fetch_requests(requests, answer, schema, tasks=5).withColumn("task", F.spark_partition_id()).collect()
    assert sorted(r.id for r in out) == list(range(50)) and len({r.task for r in out}) == 5
