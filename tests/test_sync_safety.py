"""Syncs never lose earlier rows of incremental tables, nor apply by halves."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions import json_text
from tidemark.functions.text import split_recursive
from tidemark.operators.json_ops import flatten_json
from tidemark.operators.merge import cascade_delete
from tidemark.sources.fetch import fetch_range
from tidemark.spec import SyncContext
from tidemark.streaming.sync import error_messages, replay_change_log


def context(day):
    return SyncContext(sync_time=f"2025-07-{day:02d}T00:00:00Z", source_name="main", sync_id=f"run-{day}")


def test_unreadable_delete_clause_deletes_nothing_and_is_reported(spark):
    # Messages made up for this test; the second clause is cut off.
    at = dt.datetime(2025, 1, 1)
    rows = [
        ("s", 1, at, "insert", "tickets", '{"id":1,"status":"open"}', None),
        ("s", 2, at, "delete_record", "tickets", None, '[{"operator":"and","predicates":[{"column":"id","va'),
        ("s", 3, at, "insert", "users", '{"id":1,"status":"open"}', None),
        ("s", 4, at, "delete_record", "users", None, "[]"),
    ]
    log = spark.createDataFrame(rows, "sync_id string, seq bigint, emitted_at timestamp, kind string, table_name string, record string, where_clause string")
    assert [r["table_name"] for r in replay_change_log(log).collect()] == ["tickets"]
    assert [(r["table_name"], r["seq"]) for r in error_messages(log).collect()] == [("tickets", 2)]


def test_redaction_never_leaves_a_value_in_clear():
    doc = '{"email":"a@example.org","n":' + "9" * 5000 + "}"
    assert [(path, "a@example.org" in text) for text, path in json_text.cut(doc, [["email"]])] == [(None, False), (0, True), (None, False)]
    deep = '{"email":"a@example.org","n":' + "[" * 200_000 + "]" * 200_000 + "}"
    with pytest.raises(json_text.JsonDepthError):
        json_text.cut(deep, [["email"]])


def test_keys_alike_in_snake_case_and_values_that_are_no_object(spark):
    docs = ['{"isPublic":true,"is_public":false,"meta":"abc"}', '{"meta":{"a":1}}', '{"meta":[1]}']
    df = spark.createDataFrame([(d,) for d in docs], "s string")
    rows = flatten_json(df, {"s": {"isPublic": "bool", "other": "utf8", "meta": "object"}}).collect()
    assert [(r["s__is_public"], r["s__meta"]) for r in rows] == [(True, None), (None, '{"a":1}'), (None, None)]


def test_cascades_follow_relations_round_in_circles(spark):
    """Teams have people and people have teams; some hang on each other, some on two parents."""
    rng = random.Random(5)
    teams = [(i, rng.choice([None, *range(40)])) for i in range(40)] + [(1, 2), (1, 2)]
    people = [(i, rng.randrange(60), rng.randrange(40)) for i in range(40)]
    gone = {"teams": {r for r in teams if r[0] == 3}, "people": set()}
    size = 0
    while size != (size := sum(map(len, gone.values()))):
        ids = {r[0] for r in gone["teams"]}
        gone["people"] |= {r for r in people if r[1] in ids or r[2] in ids}
        gone["teams"] |= {r for r in teams if r[1] in {p[0] for p in gone["people"]} or r[1] in ids}
    tables = {"teams": spark.createDataFrame(teams, "id int, lead int"), "people": spark.createDataFrame(people, "id int, team int, other int"), "rest": spark.range(2)}
    relations = [("teams", "id", "people", "team"), ("teams", "id", "people", "other"), ("people", "id", "teams", "lead"), ("teams", "id", "teams", "lead")]
    left, deleted = cascade_delete(tables, "teams", F.col("id") == 3, relations)
    assert len(gone["people"]) > 3 and set(deleted) == {"teams", "people"}
    for name, rows in (("teams", teams), ("people", people)):
        assert sorted(map(repr, map(tuple, left[name].collect()))) == sorted(repr(r) for r in rows if r not in gone[name])
        assert {tuple(r) for r in deleted[name].collect()} == gone[name]
    assert left["rest"].count() == 2


def test_split_covers_every_character():
    doc = "".join(f"w{i}" + ("\n\n" if i % 7 == 0 else "\n" if i % 5 == 0 else " ") for i in range(200)) + "z" * 90
    spans, reached = split_recursive(doc, 60, 15), 0
    for span in spans:
        start = doc.find(span, max(0, reached - 15))
        assert 0 <= start <= reached and len(span) <= 60
        reached = start + len(span)
    assert reached == len(doc)
