"""Near vectors against a comparison of all pairs; the vectors are made up for the tests."""

import math

import numpy as np
import pytest

from tidemark.llm import vector_links

COLUMNS = "vec_id long, embedding array<double>, label int, size string"


def made_up_vectors(size=6):
    """Groups of near vectors around random ones, copies, longer vectors of equal direction, and odd rows."""
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(40, size))
    near = centres[rng.integers(0, 12, 300)] + rng.normal(scale=0.12, size=(300, size))
    vectors = [*centres.tolist(), *near.tolist(), *(3 * near[:5]).tolist(), *[near[0].tolist()] * 6]
    rows = [(i, v, int(rng.integers(0, 2)), "x") for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * size, [1.0, None], [math.nan] + [1.0] * (size - 1), [math.inf] + [1.0] * (size - 1), [1.0, 0.0], [1e300] * size, [1e-300] * size]
    rows += [(1000 + i, v, 0, "x") for i, v in enumerate(odd)]
    return rows + [(2000, near[0].tolist(), None, "x"), (2001, near[0].tolist(), None, "x"), (7, near[1].tolist(), 1, "x")]


def compared(rows):
    """Every pair, one by one."""
    good = [v is not None and len(v) > 0 and None not in v and all(map(math.isfinite, v)) and any(v) for _, v, *_ in rows]
    unit = [np.array(v) / np.abs(v).max() if g else None for g, (_, v, *_) in zip(good, rows)]
    links = [set() for _ in rows]
    for a, (_, _, group, _) in enumerate(rows):
        for b in range(a):
            if good[a] and good[b] and group is not None and group == rows[b][2] and len(unit[a]) == len(unit[b]):
                if unit[a] @ unit[b] / math.sqrt(unit[a] @ unit[a]) / math.sqrt(unit[b] @ unit[b]) >= 0.98:
                    links[a].add(b)
                    links[b].add(a)
    label = [r[0] for r in rows]
    changed = True
    while changed:
        changed = False
        for a, near in enumerate(links):
            least = min([label[a], *(label[b] for b in near)])
            changed |= least != label[a]
            label[a] = least
    return sorted((r[0], len(near), own, r[0] == own) for r, near, own in zip(rows, links, label))


@pytest.mark.parametrize("block", [1024, 7])
def test_links_equal_all_pairs(spark, block, monkeypatch):
    monkeypatch.setattr(vector_links, "BLOCK", block)
    monkeypatch.setattr(vector_links, "FAN_OUT", 3)
    rows = made_up_vectors()
    got = vector_links.near_vectors(spark.createDataFrame(rows, COLUMNS))
    assert sorted(map(tuple, got.collect())) == compared(rows)


def test_distant_blocks_are_skipped(spark, monkeypatch):
    """Two far clusters never meet: only pairs of blocks inside each of them are left."""
    monkeypatch.setattr(vector_links, "BLOCK", 10)
    rng = np.random.default_rng(1)
    rows = [(i, (np.eye(4)[i % 2] + rng.normal(scale=0.005, size=4)).tolist(), 0, "x") for i in range(200)]
    vectors = spark.createDataFrame(rows, COLUMNS).selectExpr("vec_id node", "1L copies", "cast(label as string) as `group`", "embedding _vector")
    blocks = vector_links.grid_blocks(vector_links.unit_vectors(vectors), 0.2)
    n = blocks.count()
    assert n >= 20
    assert vector_links.near_intervals(blocks, 0.2).count() < 0.7 * n * (n + 1) / 2


def test_empty_table(spark):
    assert vector_links.near_vectors(spark.createDataFrame([], COLUMNS)).collect() == []
