"""SimHash near-dedup with pigeonring filtering.

A text's fingerprint has a bit set where more than half of its word shingles'
hashes have it set.  Texts whose fingerprints differ in at most ``MAX_BITS``
bits are near copies, and near copies of near copies form one component.

Candidates come from the pigeonring principle.  Lay the fingerprint's four
16-bit segments in a ring: if two fingerprints differ in at most three bits,
there is a segment from which every chain of 1, 2, 3 or 4 consecutive segments
has at most its proportional share, 0, 1, 2 or 3 differing bits.  So the first
segment is equal, and of the four half-segments after it two given ones are
equal as well.  Fingerprints are grouped by these 32 equal bits, pairs in a
group whose chains overrun a budget are pruned, and the rest get the full bit
count.  Work is done on distinct fingerprints, so exact copies cost nothing.

A group of many different but near fingerprints never becomes a list of pairs:
it is cut into blocks, each pair of blocks is compared inside one task, and
only a spanning forest of the links comes out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import read_documents
from tidemark.operators.components import connected_components
from tidemark.session import saved

SHINGLE_WORDS = 3
MAX_BITS = 3
SEGMENTS, SEGMENT_BITS = 4, 16
#: Pairs of half-segments, counted from the segment after the equal one, of which one pair must be equal:
#: the first two hold at most one difference, all four at most two.
EQUAL_HALVES = ((0, 1), (0, 2), (0, 3), (1, 2), (1, 3))
#: Fingerprints of one group that are compared at a time.
BLOCK = 512
_SEED = 42
_SLICE = 1 << 16


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of a text's lower-cased (A-Z) words; 0 if it has none."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line, n = b" ".join(words), max(1, len(words) - shingle_words + 1)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[: n - 1] + 1).tolist()]
    stops = ends[len(words) - n :].tolist()
    counts = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for i in range(0, n, _SLICE):
        hashes = np.array([digest(line[a:b], _SEED) for a, b in zip(starts[i : i + _SLICE], stops[i : i + _SLICE], strict=True)], ">u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > n).tobytes(), "big")


def with_fingerprint(docs: DataFrame, text: str, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add ``_print``, the fingerprint as a signed long."""

    @F.arrow_udf("long")
    def signed(texts: pa.Array) -> pa.Array:
        prints = np.fromiter((simhash(t, shingle_words) for t in texts.to_pylist()), np.uint64, len(texts))
        return pa.array(prints.view(np.int64))

    return docs.withColumn("_print", signed(F.col(text)))


def _candidate_keys(prints: DataFrame) -> DataFrame:
    """Each fingerprint under the twenty groups in which a near one could meet it."""
    keys = []
    for ring in range(SEGMENTS):
        turned = f"(shiftleft(_print, {SEGMENT_BITS * ring}) | shiftrightunsigned(_print, {64 - SEGMENT_BITS * ring}))" if ring else "_print"
        for number, halves in enumerate(EQUAL_HALVES):
            first = f"shiftrightunsigned({turned}, 48)"
            parts = [f"(shiftrightunsigned({turned}, {40 - 8 * h}) & 255L)" for h in halves]
            kind = ring * len(EQUAL_HALVES) + number
            keys.append(f"({kind}L * 4294967296L + {first} * 65536L + {parts[0]} * 256L + {parts[1]})")
    return prints.select("_print", F.explode(F.expr(f"array({', '.join(keys)})")).alias("key"))


def _near(left: np.ndarray, right: np.ndarray, ring: int) -> np.ndarray:
    """Which pairs keep every chain from segment ``ring`` in its budget, the whole ring last."""
    differing = left[:, None] ^ right[None, :]
    near, total = np.ones(differing.shape, bool), np.zeros(differing.shape, np.uint8)
    for step in range(SEGMENTS):
        shift = np.uint64(64 - SEGMENT_BITS * ((ring + step) % SEGMENTS + 1))
        total += np.bitwise_count((differing >> shift) & np.uint64(0xFFFF))
        near &= total * SEGMENTS <= MAX_BITS * (step + 1)
    return near


def _forest(left: np.ndarray, right: np.ndarray, ring: int) -> list[tuple[int, int]]:
    """Links that connect whatever near pairs connect, at most one fewer than there are fingerprints."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.get(x, x)) != x:
            parent[x] = parent.get(up, up)
            x = up
        return x

    links = []
    i, j = np.nonzero(_near(left, right, ring))
    for a, b in zip(left[i].tolist(), right[j].tolist(), strict=True):
        if (x := root(a)) != (y := root(b)):
            parent[max(x, y)] = min(x, y)
            links.append((a, b))
    return links


def _links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compare the fingerprints of each row's two blocks."""
    for batch in batches:
        found = []
        for key, left, right in zip(batch["key"], batch["left"], batch["right"], strict=True):
            ring = int(key) >> 32
            found += _forest(left.astype(np.int64).view(np.uint64), right.astype(np.int64).view(np.uint64), ring // len(EQUAL_HALVES))
        links = np.array(found, np.uint64).reshape(-1, 2).view(np.int64)
        yield pd.DataFrame({"a": links[:, 0], "b": links[:, 1]})


def near_links(prints: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` among distinct ``_print`` that connect all within ``MAX_BITS`` of each other."""
    keyed = _candidate_keys(prints)
    sizes = saved(keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "group-sizes")
    dealt = keyed.join(sizes, "key").withColumn("blocks", F.expr(f"cast((n + {BLOCK - 1}) div {BLOCK} as int)"))
    blocks = (
        dealt.withColumn("block", F.expr("cast(pmod(xxhash64(_print), blocks) as int)"))
        .groupBy("key", "blocks", "block")
        .agg(F.collect_list("_print").alias("members"))
    )
    blocks = saved(blocks, "fingerprint-blocks")
    whole = blocks.where("blocks = 1").select("key", F.col("members").alias("left"), F.col("members").alias("right"))
    large = blocks.where("blocks > 1")
    other = large.select("key", F.col("block").alias("other"), F.col("members").alias("right"))
    crossed = large.join(other, "key").where("block <= other").select("key", F.col("members").alias("left"), "right")
    return whole.unionByName(crossed).mapInPandas(_links, "a long, b long")


def print_components(rows: DataFrame) -> DataFrame:
    """Each distinct ``_print`` of ``rows`` as ``_p``, and its ``component``, one of the fingerprints it hangs together with."""
    prints = saved(rows.select("_print").distinct(), "distinct-fingerprints")
    components = connected_components(near_links(prints))
    labelled = prints.join(components, F.col("_print") == F.col("node"), "left")
    return saved(labelled.select(F.col("_print").alias("_p"), F.coalesce("component", "_print").alias("component")), "components")


def near_copies(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: ``id_column``, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest id reachable over near fingerprints.  Texts
    without words (NULL, empty, blank) have fingerprint 0 and are linked like any
    other.  NULL ids never become a component's id unless all its ids are NULL.
    """
    rows = saved(with_fingerprint(docs.select(F.col(id_column).alias("_id"), F.col(text).alias("_text")), "_text").drop("_text"), "fingerprints")
    components = print_components(rows)
    least = rows.groupBy("_print").agg(F.min("_id").alias("_least")).join(components, F.col("_print") == F.col("_p"))
    least = least.groupBy("component").agg(F.min("_least").alias("component_id"))
    named = saved(components.join(least, "component").select("_p", "component_id"), "named-components")
    return rows.join(named, F.col("_print") == F.col("_p")).select(
        F.col("_id").alias(id_column), F.lower(F.lpad(F.hex("_print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_copies(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Keep one row of each component, that with the smallest id, all columns unchanged.

    Of rows that share the smallest id, or have none, one stays as well.
    """
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(id_column).alias("_id"), F.col(text).alias("_text"))
    rows = saved(with_fingerprint(packed, "_text").drop("_text").withColumn("_row", F.monotonically_increasing_id()), "fingerprinted-rows")
    prints = rows.select("_id", "_row", "_print")
    placed = prints.join(print_components(prints), F.col("_print") == F.col("_p")).withColumn("_rank", F.struct(F.col("_id").isNull().alias("none"), "_id", "_row"))
    stays = saved(placed.groupBy("component").agg(F.min("_rank")["_row"].alias("_stays"), F.count("*").alias("n")).where("n > 1"), "rows-that-stay")
    gone = saved(placed.join(stays, "component").where("_row <> _stays").select(F.col("_row").alias("_gone")), "near-copies")
    return rows.join(gone, F.col("_row") == F.col("_gone"), "left_anti").select("row.*")


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the component of near copies it belongs to."""
    return near_copies(read_documents(spark, data_dir, "doc_id", "text"))
