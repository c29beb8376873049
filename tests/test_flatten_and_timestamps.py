"""JSON flattening without coercion, and timestamp text in every accepted layout."""

import datetime as dt

import pytest
from tidemark.operators import json_ops


def flatten(spark, docs, types):
    df = spark.createDataFrame([(d,) for d in docs], "col1 string")
    return json_ops.flatten_json(df, {"col1": types}).collect()


def test_declared_types(spark):
    rows = flatten(spark, ['{"key_a":"value","key_b":2,"key_c":true}'], {"key_a": "utf8", "key_b": "int64", "key_c": "bool"})
    assert (rows[0]["col1__key_a"], rows[0]["col1__key_b"], rows[0]["col1__key_c"]) == ("value", 2, True)


def test_no_coercion_and_truncation(spark):
    docs = ['{"a":"5","b":"true","c":5}', '{"a":2.7,"b":null}', '{"a":-2.7}', "not json", None]
    rows = flatten(spark, docs, {"a": "int64", "b": "bool", "c": "utf8"})
    assert [r["col1__a"] for r in rows] == [None, 2, -2, None, None]
    assert [r["col1__b"] for r in rows] == [None] * 5
    assert rows[0]["col1__c"] is None


def test_uuid_timestamp_nested_and_skipped_keys(spark):
    good = "0f8fad5b-d9cb-469f-a165-70867728950e"
    doc = '{"u1":"%s","u2":"test","ts":"2024-01-02T03:04:05.006Z","nested":{"x":[1,2]},"utf8":"skip"}' % good
    rows = flatten(spark, [doc], {"u1": "uuid", "u2": "uuid", "ts": "timestamp", "nested": "json", "utf8": "utf8"})
    r = rows[0].asDict()
    assert r["col1__u1"] == good and r["col1__u2"] is None
    assert r["col1__ts"] == dt.datetime(2024, 1, 2, 3, 4, 5, 6000)
    assert r["col1__nested"] == '{"x":[1,2]}'
    assert "col1__utf8" not in r


def test_keys_match_after_snake_casing(spark):
    rows = flatten(spark, ['{"isPublic":true}', '{"is_public":false}'], {"is_public": "bool"})
    assert [r["col1__is_public"] for r in rows] == [True, False]


def test_column_order_and_names(spark):
    df = spark.createDataFrame([("{}",)], "col1 string")
    out = json_ops.flatten_json(df, {"col1": {"zeta": "utf8", "Alpha": "utf8"}})
    assert out.columns == ["col1", "col1__alpha", "col1__zeta"]


CASES = {
    "2024-01-02T03:04:05.006Z": dt.datetime(2024, 1, 2, 3, 4, 5, 6000),
    "2024-01-02T03:04:05Z": dt.datetime(2024, 1, 2, 3, 4, 5),
    "2024-01-02T03:04:05+02:00": dt.datetime(2024, 1, 2, 1, 4, 5),
    "2024-01-02T03:04:05.123456789-01:00": dt.datetime(2024, 1, 2, 4, 4, 5, 123456),
    "2024-01-02 03:04:05": dt.datetime(2024, 1, 2, 3, 4, 5),
    "2024-01-02 03:04:05.5": dt.datetime(2024, 1, 2, 3, 4, 5, 500000),
    "2024-01-02": dt.datetime(2024, 1, 2),
    "02 Jan 24 03:04 UTC": dt.datetime(2024, 1, 2, 3, 4),
    "02 Jan 24 03:04 -0700": dt.datetime(2024, 1, 2, 10, 4),
    "Tuesday, 02-Jan-24 03:04:05 UTC": dt.datetime(2024, 1, 2, 3, 4, 5),
    "Tue, 02 Jan 2024 03:04:05 GMT": dt.datetime(2024, 1, 2, 3, 4, 5),
    "Tue, 02 Jan 2024 03:04:05 +0100": dt.datetime(2024, 1, 2, 2, 4, 5),
    "Tue Jan  2 03:04:05 UTC 2024": dt.datetime(2024, 1, 2, 3, 4, 5),
    "Tue Jan 02 03:04:05 -0700 2024": dt.datetime(2024, 1, 2, 10, 4, 5),
    "Tue Jan  2 03:04:05 2024": dt.datetime(2024, 1, 2, 3, 4, 5),
    " 2024-01-02": None,
    "2024-02-30": None,
    "yesterday": None,
    None: None,
}
