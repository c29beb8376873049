"""Ticket histories and record deletes against a replay message by message; the messages are made up for the tests."""

import datetime as dt
import json
import random

from tests.conftest import data_dir
from tidemark.plans.tickets import version_intervals
from tidemark.session import read_table
from tidemark.streaming.sync import replay_change_log

COLUMNS = "sync_id string, seq long, kind string, table_name string, record string, where_clause string, error string, emitted_at timestamp"


def text(value):
    return value if isinstance(value, str) or value is None else json.dumps(value)


def holds(groups, record):
    def met(p):
        return p.get("value") is not None and text(record.get(p["column"])) == text(p["value"])

    return all(not g.get("predicates") or (any if (g.get("operator") or "and").lower() == "or" else all)(map(met, g["predicates"])) for g in groups)


def replayed(messages):
    """One message after the other."""
    once = {(m["sync_id"], m["seq"]): m for m in messages}
    open_versions, counts, out = {}, {}, []
    for m in sorted(once.values(), key=lambda m: (m["emitted_at"], m["sync_id"], m["seq"])):
        if m["kind"] == "insert":
            record = json.loads(m["record"] or "{}")
            key = m["table_name"], record.get("id")
            if not isinstance(key[1], int):
                continue
            if key in open_versions:
                open_versions.pop(key)[0][-2:] = [m["emitted_at"], "insert"]
            counts[key] = counts.get(key, 0) + 1
            row = [*key, counts[key], record.get("status"), record.get("priority"), m["emitted_at"], None, None]
            out.append(row)
            open_versions[key] = row, record
        elif m["kind"] == "delete_record":
            try:
                groups = json.loads(m["where_clause"] or "[]")
            except ValueError:
                continue
            for key, (row, record) in list(open_versions.items()):
                if key[0] == m["table_name"] and holds(groups, record):
                    row[-2:] = [m["emitted_at"], "delete_record"]
                    del open_versions[key]
    return sorted(map(repr, map(tuple, out))), sorted(open_versions)


def made_up_messages():
    rng, start = random.Random(9), dt.datetime(2025, 5, 1)
    predicate = lambda: rng.choice([{"column": "status", "value": rng.choice(["open", "done"])}, {"column": "priority", "value": str(rng.randint(1, 3))}, {"column": "id", "value": str(rng.randint(1, 9))}, {"column": "nope", "value": "1"}, {"column": "status", "value": None}])
    rows = []
    for n in range(600):
        row = dict(sync_id=f"s{n % 3}", seq=n, kind="insert", table_name=rng.choice(["a", "b"]), record=None, where_clause=None, error=None, emitted_at=start + dt.timedelta(hours=rng.randint(0, 200)))
        if rng.random() < 0.7:
            row["record"] = json.dumps({"id": rng.choice([*range(1, 10), None]), "status": rng.choice(["open", "done", None]), "priority": rng.choice([1, 2, 3, None])})
        else:
            groups = [{"operator": rng.choice(["or", "and", None]), "predicates": [predicate() for _ in range(rng.choice([0, 1, 2, 2]))]} for _ in range(rng.choice([1, 1, 2]))]
            row |= {"kind": "delete_record", "where_clause": rng.choice([json.dumps(groups)] * 9 + ["{oops"])}
            if rng.random() < 0.02:
                row["where_clause"] = rng.choice([None, "[]"])
        rows += [row] * rng.choice([1, 1, 1, 2])
    return rows


def check(table, messages):
    versions, alive = replayed(messages)
    assert sorted(repr(tuple(r)) for r in version_intervals(table).collect()) == versions
    assert sorted((r["table_name"], r["id"]) for r in replay_change_log(table).collect()) == alive


def test_history_and_deletes_equal_a_replay(spark):
    rows = made_up_messages()
    check(spark.createDataFrame([tuple(r.values()) for r in rows], COLUMNS), rows)


def test_whole_logs_equal_a_replay(spark):
    for sf in ("sf0.01", "odd"):
        table = read_table(spark, data_dir(sf), "sync_messages")
        check(table, [r.asDict() for r in table.collect()])
