"""The trie of conversation beginnings against a plain walk over rebuilt conversations; all turns are made up for the tests."""

import hashlib
import random
import zlib

import pytest
from pyspark.sql import functions as F

from tidemark.llm import prefix_trie

COLUMNS = "conv_id long, turn long, role string, text string, depth string"


def made_up_turns():
    """Short conversations over few texts, so that many begin alike; NULLs, repeated rows, gaps and one long conversation."""
    rng = random.Random(7)
    rows = [
        (c, t, rng.choice(["user", "bot"]), rng.choice(["a b", "a", "", None, "c  d e"]), "x")
        for c in range(3, 90)
        for t in range(rng.randint(1, 5))
    ]
    rows += [(100, t, "user", f"turn {t % 7}", "x") for t in range(3000)] + [(140, t, "user", f"turn {t % 7}", "x") for t in range(2500)]
    rows += [(150, None, None, None, "x"), (150, 1, "user", "a", "x"), (150, 1, "user", "a", "x"), (None, 1, "user", "a", "x")]
    rng.shuffle(rows)
    return rows


def walked(rows, source, taken):
    own = {}
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            own.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(turns)] for c, turns in own.items()}
    members = {}
    for c, turns in own.items():
        full = tuple(own.get(source(c), [])[: taken(c)] + turns[taken(c) :])
        for d in range(len(full) + 1):
            members.setdefault((d, hash(full[:d])), ([], [], full[d - 1] if d else None, (d - 1, hash(full[: d - 1])) if d else None))[0].append(c)
        members[len(full), hash(full)][1].append(c)
    below, children = {}, {}
    for key in sorted(members, reverse=True):
        convs, _, last, up = members[key]
        saving, leaves = below.setdefault(key, [0, 0])
        saving += (len(convs) - 1) * len(last[1].split()) if last else 0
        leaves += not children.get(key)
        below[key] = [saving, leaves]
        if up:
            children[up] = children.get(up, 0) + 1
            total = below.setdefault(up, [0, 0])
            total[0] += saving
            total[1] += leaves
    return sorted(
        (min(c), key[0], -1 if up is None else min(members[up][0]), len(c), children.get(key, 0), below[key][1], below[key][0], hashlib.sha256(",".join(map(str, sorted(e))).encode()).hexdigest())
        for key, (c, e, _, up) in members.items()
    )


def listed(trie):
    return sorted(tuple(-1 if v is None else v for v in r) for r in trie.collect())


@pytest.mark.parametrize("branched", [True, False])
def test_trie_equals_a_walk(spark, branched, monkeypatch):
    monkeypatch.setattr(prefix_trie, "SPAN", 64)
    monkeypatch.setattr(prefix_trie, "PACK", 100)
    rows = made_up_turns()
    table = spark.createDataFrame(rows, COLUMNS)
    if branched:
        got = prefix_trie.prefix_trie(table, F.col("conv") - F.col("conv") % 20, F.crc32(F.col("conv").cast("string")) % 4)
        want = walked(rows, lambda c: c - c % 20, lambda c: zlib.crc32(str(c).encode()) % 4)
    else:
        got, want = prefix_trie.prefix_trie(table), walked(rows, lambda c: c, lambda c: 0)
    assert listed(got) == want


def test_shared_fingerprints_are_noticed(spark):
    """With very few possible fingerprints, different beginnings meet on many bases; the result stays right."""
    rows = [(c, t, "user", f"{c % 3} {t}", "x") for c in range(6) for t in range(2)]
    got = prefix_trie.prefix_trie(spark.createDataFrame(rows, COLUMNS), prime=101)
    assert listed(got) == walked(rows, lambda c: c, lambda c: 0)


def test_empty_table(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], COLUMNS)).collect() == []
