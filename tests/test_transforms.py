"""Column and row transformations on small made-up tables, odd rows included."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.operators import json_ops, lineage, transforms
from tidemark.spec import SyncContext, TableSpec

ROWS = [
    ("val1", "val3", '{"foo":{"bar":["a","b","c"]},"hello":"world"}'),
    ("val2", "val4", '{"foo":{"bar":["d","e","f"]}}'),
    (None, "", None),
]


@pytest.fixture
def df(spark):
    return spark.createDataFrame(ROWS, "col1 string, col2 string, col3 string")


def test_remove_columns_and_paths(df):
    out = transforms.remove_columns(df, ["col1", "col3.foo.bar.0", "col3.hello", "nope"])
    assert out.columns == ["col2", "col3"]
    assert out.collect()[0]["col3"] == '{"foo":{"bar":["b","c"]}}'
    with pytest.raises(ValueError):
        transforms.remove_columns(df, ["col1", "col2", "col3"])


def test_obfuscate_columns_digest_and_null(df):
    out = transforms.obfuscate_columns(df, ["col1"], "Redacted |").collect()
    assert out[0]["col1"] == "Redacted | cc1d9c865e8380c2d566dc724c66369051acfaa3e9e8f36ad6c67d7d9b8461a5"
    assert out[2]["col1"] is None


def test_obfuscate_json_column_whole(df):
    out = transforms.obfuscate_columns(df, ["col3"], json_columns=("col3",)).collect()
    assert out[0]["col3"] == '{"redacted":"81f2a9ddc7ae49a6b585358c6ff54bbd26613c4a46a988b614e42bc5729eda36"}'
    assert out[2]["col3"] is None


def test_obfuscate_rejects_other_types(spark):
    df = spark.createDataFrame([(1,)], "n bigint")
    with pytest.raises(TypeError):
        transforms.obfuscate_columns(df, ["n"])


def test_change_case_full_unicode_and_idempotent(spark):
    df = spark.createDataFrame([("Straße",), ("Alex.12",), (None,)], "s string")
    up = transforms.change_case(df, ["s"], "upper")
    assert [r.s for r in up.collect()] == ["STRASSE", "ALEX.12", None]
    twice = transforms.change_case(up, ["s"], "upper")
    assert [r.s for r in twice.collect()] == [r.s for r in up.collect()]
    low = transforms.change_case(df, ["s"], "lower")
    assert [r.s for r in low.collect()] == ["straße", "alex.12", None]


def test_drop_rows_by_value_and_null(df):
    assert [r.col1 for r in transforms.drop_rows(df, ["col1"], "val1").collect()] == ["val2", None]
    assert [r.col1 for r in transforms.drop_rows(df, ["col1", "col3"]).collect()] == ["val1", "val2"]
    assert transforms.drop_rows(df, ["col2"], "").count() == 2


def test_drop_rows_casts_the_value(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "n bigint")
    assert [r.n for r in transforms.drop_rows(df, ["n"], "2").collect()] == [1, None]
    assert transforms.drop_rows(df, ["n"], "not a number").count() == 3


def test_add_rename_and_timestamp(df):
    out = transforms.add_column(df, "origin", "api")
    assert out.columns[-1] == "origin" and {r.origin for r in out.collect()} == {"api"}
    assert transforms.rename_column(df, "col2", "second").columns == ["col1", "second", "col3"]
    assert transforms.rename_column(df, "ghost", "x").columns == df.columns
    stamped = transforms.add_current_timestamp_column(df, "loaded_at", "2025-07-01T00:00:00Z")
    assert {r.loaded_at for r in stamped.collect()} == {dt.datetime(2025, 7, 1)}
    assert stamped.select("loaded_at").distinct().count() == 1
    assert transforms.add_current_timestamp_column(df, "now").select("now").distinct().count() == 1


def test_add_primary_keys_clears_unique(df):
    spec = TableSpec("t", keys=("col1",), unique=("col2",))
    widened = transforms.add_primary_keys(spec, ["col2"], df)
    assert widened.keys == ("col1", "col2") and widened.unique == ()
    with pytest.raises(ValueError):
        transforms.add_primary_keys(spec, ["ghost"], df)


def test_transform_tables_applies_steps_by_glob(spark, df):
    tables = {"cloud_a": df, "other": df}
    steps = [
        transforms.Step(lambda d: transforms.remove_columns(d, ["col1"]), ("cloud_*",)),
        transforms.Step(lambda d: transforms.add_column(d, "x", "1")),
    ]
    out = transforms.transform_tables(tables, steps)
    assert out["cloud_a"].columns == ["col2", "col3", "x"]
    assert out["other"].columns == ["col1", "col2", "col3", "x"]


def test_change_table_names():
    out = transforms.change_table_names({"a": 1, "b": 2}, "raw_{{.OldName}}")
    assert out == {"raw_a": 1, "raw_b": 2}


def test_lineage_prepends_and_keeps_existing(df):
    ctx = SyncContext("2025-07-01T00:00:00Z", "api")
    out = lineage.stamp_lineage(df, ctx)
    assert out.columns[:2] == ["_sync_time", "_source_name"]
    again = lineage.stamp_lineage(out.withColumn("_source_name", F.lit("kept")), ctx)
    assert {r._source_name for r in again.collect()} == {"kept"}


def test_sync_group_template():
    ctx = SyncContext("2025-07-01T05:06:00Z", "s", sync_id="abc")
    assert lineage.render_group_id("{YEAR}-{MONTH}-{DAY}T{HOUR}:{MINUTE}/{SYNC_ID}", ctx) == "2025-07-01T05:06/abc"


def test_row_ids_deterministic_and_distinct(spark):
    df = spark.createDataFrame([("a-b", "c"), ("a", "b-c"), ("a-b", "c")], "x string, y string")
    ids = [r._row_id for r in lineage.assign_row_ids(df, ["x", "y"]).collect()]
    assert ids[0] == ids[2] and ids[0] != ids[1]
    assert all(len(i) == 36 and i.count("-") == 4 for i in ids)


def test_conform_types(spark):
    df = spark.createDataFrame([([1, None, 2], {"a": 1}), (None, None)], "l array<bigint>, m map<string,int>")
    out = json_ops.conform_types(df).collect()
    assert out[0]["l"] == "[1,2]" and out[0]["m"] == '{"a":1}'
    assert out[1]["l"] is None


def test_strip_nul_text_columns(spark):
    # made-up text with NUL characters
    df = spark.createDataFrame([("a\u0000b", 1), (None, 2), ("é\u0000", 3)], "t string, n int")
    assert [r.t for r in json_ops.strip_nul(df).collect()] == ["ab", None, "é"]
