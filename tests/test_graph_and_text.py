"""Parent-link closures, chunking and embedding on small made-up tables."""

import pytest

from tidemark.functions.text import split_recursive
from tidemark.operators import graph


def items(spark):
    rows = [(1, None, False), (2, 1, None), (3, 2, True), (4, 3, None), (5, 99, None), (6, 4, None), (2, 1, None), (7, None, True)]
    return spark.createDataFrame(rows, "id bigint, parent bigint, dead boolean")


def brute_roots(rows):
    parent = {i: p for i, p, _ in rows}
    out = {}
    for i in parent:
        cur, depth = i, 0
        while parent.get(cur) in parent:
            cur, depth = parent[cur], depth + 1
        out[i] = (cur, depth)
    return out


def test_thread_roots_match_brute_force(spark):
    df = items(spark)
    got = {r.id: (r.root_id, r.depth) for r in graph.thread_roots(df).collect()}
    assert got == brute_roots(df.collect())


def test_deep_chain_resolves(spark):
    n = 300
    df = spark.createDataFrame([(i, i - 1 if i else None) for i in range(n)], "id bigint, parent bigint")
    got = {r.id: (r.root_id, r.depth) for r in graph.thread_roots(df).collect()}
    assert got[n - 1] == (0, n - 1) and got[0] == (0, 0)


def test_cascade_within_removes_descendants(spark):
    survivors, deleted = graph.cascade_delete_within(items(spark), "dead")
    assert sorted(r.id for r in deleted.collect()) == [3, 4, 6, 7]
    kept = survivors.collect()
    assert sorted(r.id for r in kept) == [1, 2, 5]
    assert all(r.parent not in (3, 4, 6, 7) for r in kept)


def test_cycles_are_reported(spark):
    df = spark.createDataFrame([(1, 2), (2, 1)], "id bigint, parent bigint")
    with pytest.raises(ValueError):
        graph.ancestor_closure(df)


def brute_chunks(s, size, overlap):
    step = size - overlap
    return [s[i : i + size] for i in range(0, len(s), step)]


def test_recursive_split_bounds_and_coverage():
    doc = "\n\n".join(" ".join(f"w{i}_{j}" for j in range(80)) for i in range(12))
    chunks = split_recursive(doc, 200, 50)
    assert all(len(c) <= 200 for c in chunks)
    words = set(doc.split())
    assert words == set(" ".join(chunks).split())
    assert split_recursive("", 10, 2) == [] and split_recursive(None, 10, 2) == []
    # character-level windows overlap by the requested 2 characters
    assert split_recursive("x" * 25, 10, 2) == ["x" * 10, "x" * 10, "x" * 9]
