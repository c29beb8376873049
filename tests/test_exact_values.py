"""Ids, dates and names come through exactly."""

import datetime as dt
import json

from pyspark.sql import functions as F
from tidemark.operators.json_ops import conform_types
from tidemark.sources.fetch import fetch_requests

LARGE = 9007199254740993


def test_large_ids_reach_the_fetch_function_beside_nulls(spark):
    def fetch(request):
        return {"id": request["id"], "kind": type(request["id"]).__name__}

    requests = spark.createDataFrame([(LARGE,), (None,)], "id long").coalesce(1)
    got = fetch_requests(requests, fetch, spark.createDataFrame([], "id long, kind string").schema).collect()
    assert [tuple(r) for r in got] == [(LARGE, "int"), (None, "NoneType")]


def test_cut_names_stay_distinct(spark):
    long = "x" * 70
    table = spark.range(1).select(*[F.lit(i).alias(n) for i, n in enumerate([long + "a", long + "b", "x" * 61 + "_2", "id"])])
    names = conform_types(table).columns
    assert names == ["x" * 63, "x" * 61 + "_3", "x" * 61 + "_2", "id"]
