"""Near-copies among embedding vectors, found with an epsilon grid order join.

Vectors of unit length with a cosine of at least ``c`` lie at most
``sqrt(2 - 2 c)`` apart, and no farther than that along any direction.  So space
is cut into a grid with cells that wide, along the directions in which the
vectors vary most.  Vectors are sorted by their cells, and the sorted sequence is
cut into blocks.

The sequence is joined with itself recursively: long intervals of blocks first,
then the shorter ones inside each pair of intervals that may hold near vectors.
Pairs whose bounding boxes lie too far apart are skipped with all that is in them.
Blocks that remain are compared vector by vector.

Equal vectors are compared once, and a pair of blocks gives no list of pairs but the
number of links of each vector and a spanning forest.  So large groups of copies cost little.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.common import drawn
from tidemark.operators.components import connected_components
from tidemark.session import saved

#: Least cosine of near vectors.
COSINE = 0.98
#: Directions along which the grid is laid.
DIRECTIONS = 8
#: Vectors from which the directions are learnt. They decide how much is skipped, never what is found.
SAMPLE = 10_000
#: Vectors that are compared with as many others at a time.
BLOCK = 1024
#: Intervals into which a longer one is cut.
FAN_OUT = 8
#: Room for rounding where distances are compared; cosines are compared exactly.
_SLACK = 1e-6


def unit_vector(values: list | None) -> np.ndarray | None:
    """The vector at length 1 in double precision; None if it is missing, empty, zero or not finite throughout."""
    if not values or None in values:
        return None
    vector = np.array(values, float)
    largest = np.abs(vector).max()
    if not 0 < largest < math.inf:
        return None
    vector /= largest
    return vector / math.sqrt(vector @ vector)


def unit_vectors(vectors: DataFrame) -> DataFrame:
    """Turn ``_vector`` into ``unit``, packed doubles, its length ``size`` and its content's ``digest``."""
    kept = [c for c in vectors.columns if c != "_vector"]

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = [None if v is None else v.tobytes() for v in map(unit_vector, batch["_vector"].to_pylist())]
            digests = [None if u is None else hashlib.blake2b(u, digest_size=16).digest() for u in units]
            sizes = [None if u is None else len(u) // 8 for u in units]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), pa.array(units, pa.binary()), pa.array(sizes, pa.int32()), pa.array(digests, pa.binary())], [*kept, "unit", "size", "digest"])

    schema = vectors.select(*kept).schema.add("unit", "binary").add("size", "integer").add("digest", "binary")
    return vectors.mapInArrow(convert, schema)


def principal_directions(distinct: DataFrame) -> dict[int, np.ndarray]:
    """For each size of vectors, the directions along which a sample of them varies most."""
    sample = drawn(distinct.select(F.xxhash64("digest").alias("_order"), "size", "unit"), "_order", SAMPLE).toArrow().to_pydict()
    found: dict[int, list[np.ndarray]] = {}
    for size, unit in zip(sample["size"], sample["unit"]):
        found.setdefault(size, []).append(np.frombuffer(unit))
    return {size: np.linalg.eigh(np.cov(np.array(rows), rowvar=False, bias=True).reshape(size, size))[1][:, ::-1][:, :DIRECTIONS] for size, rows in found.items()}


def grid_blocks(distinct: DataFrame, reach: float) -> DataFrame:
    """The vectors of each ``group`` and ``size`` in grid order, in blocks of at most ``BLOCK``.

    Columns: ``group``, ``size``, ``place`` (consecutive within a group), ``low`` and ``high`` (the
    bounding box along the main directions), ``nodes``, ``copies`` and ``units`` of the vectors.
    """
    directions = principal_directions(distinct)
    sent = distinct.sparkSession.sparkContext.broadcast(directions)

    def project(units: list[bytes], size: int) -> np.ndarray:
        rows = np.frombuffer(b"".join(units)).reshape(-1, size)
        # Vectors of a size that the sample lacks are laid out along their first coordinates.
        return rows @ sent.value[size] if size in sent.value else rows[:, :DIRECTIONS]

    @F.arrow_udf("array<int>")
    def cells(units: pa.Array, sizes: pa.Array) -> pa.Array:
        return pa.array([np.floor(project([u], s)[0] / reach).astype(int).tolist() for u, s in zip(units.to_pylist(), sizes.to_pylist())], pa.list_(pa.int32()))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, key, held = TaskContext.get().partitionId() << 33, 0, None, []

        def block() -> pa.RecordBatch:
            nodes, copies, units = zip(*held)
            box = project(units, key[1])
            row = {"group": key[0], "size": key[1], "number": part + number, "low": box.min(0).tolist(), "high": box.max(0).tolist()}
            return pa.RecordBatch.from_pylist([row | {"nodes": nodes, "copies": copies, "units": b"".join(units)}], kinds)

        kinds = pa.schema(
            [("group", pa.string()), ("size", pa.int32()), ("number", pa.int64()), ("low", pa.list_(pa.float64())), ("high", pa.list_(pa.float64()))]
            + [("nodes", pa.list_(pa.int64())), ("copies", pa.list_(pa.int64())), ("units", pa.binary())]
        )
        for batch in batches:
            for *own, node, copies, unit in zip(*(batch[c].to_pylist() for c in ("group", "size", "node", "copies", "unit"))):
                if own != key or len(held) == BLOCK:
                    if held:
                        yield block()
                    key, held, number = own, [], number + 1
                held.append((node, copies, unit))
        if held:
            yield block()

    order = ["group", "size", "cells", "node"]
    placed = saved(distinct.select("group", "size", cells("unit", "size").alias("cells"), "node", "copies", "unit"), "grid-cells")
    dealt = placed.repartitionByRange(*order).sortWithinPartitions(*order)
    schema = "group string, size int, number long, low array<double>, high array<double>, nodes array<long>, copies array<long>, units binary"
    blocks = saved(dealt.mapInArrow(cut, schema), "vector-blocks")
    places = blocks.select("number", (F.row_number().over(Window.partitionBy("group", "size").orderBy("number")) - 1).alias("place"))
    return saved(blocks.join(places, "number").drop("number"), "placed-blocks")


def near_intervals(blocks: DataFrame, reach: float) -> DataFrame:
    """Pairs of blocks (``left`` <= ``right``, their places) of one group that may hold near vectors."""
    boxes = saved(blocks.select("group", "size", "place", "low", "high"), "boxes")
    most = boxes.agg(F.coalesce(F.max("place"), F.lit(0))).first()[0]
    level = 0
    while FAN_OUT**level <= most:
        level += 1
    group = ["group", "size"]
    pairs = boxes.select(*group).distinct().select(*group, F.lit(0).alias("left"), F.lit(0).alias("right"))
    while level:
        level -= 1
        width = FAN_OUT**level
        # The box of an interval holds those of its blocks.
        spots = boxes.select(*group, F.expr(f"cast(place div {width} as int)").alias("at"), F.posexplode(F.arrays_zip("low", "high")).alias("axis", "side"))
        sides = spots.groupBy(*group, "at", "axis").agg(F.min("side.low").alias("low"), F.max("side.high").alias("high"))
        box = saved(sides.groupBy(*group, "at").agg(F.array_sort(F.collect_list(F.struct("axis", "low", "high"))).alias("box")), "interval-boxes")
        parts = F.sequence(F.lit(0), F.lit(FAN_OUT - 1))
        cut = pairs.withColumn("i", F.explode(parts)).withColumn("j", F.explode(parts))
        cut = cut.select(*group, (F.col("left") * FAN_OUT + F.col("i")).alias("left"), (F.col("right") * FAN_OUT + F.col("j")).alias("right")).where("left <= right")
        joined = cut.join(box.withColumnsRenamed({"at": "left", "box": "a"}), [*group, "left"]).join(box.withColumnsRenamed({"at": "right", "box": "b"}), [*group, "right"])
        gaps = "zip_with(a, b, (x, y) -> greatest(x.low - y.high, y.low - x.high, 0D))"
        distance = F.expr(f"sqrt(aggregate({gaps}, 0D, (sum, gap) -> sum + gap * gap))")
        pairs = saved(joined.where(distance <= reach).select(*group, "left", "right"), "near-intervals")
    return pairs


def _links(cosine: float):
    """Compare the vectors of each row's two blocks.

    Gives a row ``a``, ``b`` for each link of a spanning forest, and one with ``n`` for each
    vector ``a`` that has links: how many vectors, copies included, it is linked with.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                (nodes, copies, left), (others, other_copies, right) = (
                    (np.array(row[s]["nodes"]), np.array(row[s]["copies"]), np.frombuffer(row[s]["units"]).reshape(-1, row["size"])) for s in ("a", "b")
                )
                near = left @ right.T >= cosine
                same = row["left"] == row["right"]
                if same:
                    np.fill_diagonal(near, False)
                i, j = np.nonzero(np.triu(near) if same else near)
                a, b = nodes[i], others[j]
                counts = [(nodes, near @ other_copies)] + ([] if same else [(others, copies @ near)])
                forest = _forest(a.tolist(), b.tolist())
                ids = np.concatenate([n[c > 0] for n, c in counts])
                n = np.concatenate([c[c > 0] for _, c in counts])
                columns = [
                    pa.array([*(x for x, _ in forest), *ids.tolist()], pa.int64()),
                    pa.array([*(y for _, y in forest), *[None] * len(ids)], pa.int64()),
                    pa.array([*[None] * len(forest), *n.tolist()], pa.int64()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["a", "b", "n"])

    return compare


def _forest(left: list[int], right: list[int]) -> list[tuple[int, int]]:
    """Those of the links that connect what wasn't connected before."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.get(x, x)) != x:
            parent[x] = parent.get(up, up)
            x = up
        return x

    out = []
    for a, b in zip(left, right):
        if (x := root(a)) != (y := root(b)):
            parent[x] = y
            out.append((a, b))
    return out


def near_vectors(vectors: DataFrame, id_column: str = "vec_id", vector: str = "embedding", group: str = "label", cosine: float = COSINE) -> DataFrame:
    """Link all vectors of one ``group`` whose cosine is at least ``cosine``, which is above 0.

    Returns one row per input row: ``id_column``, ``n_links`` (other rows linked directly),
    ``component_id`` (the smallest id reachable) and ``kept`` (whether that is the row's own id).

    Rows without a group, and vectors that are NULL, empty, zero or hold NULL or non-finite
    values link with nothing, nor do vectors of different length.  Rows that repeat an id
    count as rows of their own; a NULL id names a component only if it has no other.
    """
    reach = math.sqrt(2 - 2 * cosine) + _SLACK
    rows = saved(unit_vectors(vectors.select(F.col(id_column).alias("_id"), F.col(group).cast("string").alias("group"), F.col(vector).alias("_vector"))), "unit-vectors")
    content = ["group", "size", "digest"]
    usable = rows.where("group is not null and digest is not null")
    distinct = usable.groupBy(*content).agg(F.min("_id").alias("least"), F.count("*").alias("copies"), F.first("unit").alias("unit"))
    distinct = saved(distinct.withColumn("node", F.monotonically_increasing_id()), "distinct-vectors")

    blocks = grid_blocks(distinct, reach)
    content_of = blocks.select("group", "size", "place", F.struct("nodes", "copies", "units").alias("block"))
    pairs = near_intervals(blocks, reach).repartition("group", "size", "left", "right")
    pairs = pairs.join(content_of.withColumnsRenamed({"place": "left", "block": "a"}), ["group", "size", "left"])
    pairs = pairs.join(content_of.withColumnsRenamed({"place": "right", "block": "b"}), ["group", "size", "right"])
    links = saved(pairs.select("size", "left", "right", "a", "b").mapInArrow(_links(cosine), "a long, b long, n long"), "vector-links")

    counts = links.where("n is not null").groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("others"))
    components = connected_components(links.where("b is not null").select("a", "b"))
    named = distinct.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    linked = named.join(least, "component").join(counts, "node", "left")
    linked = saved(linked.select(*content, (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), "component_id"), "linked-vectors")
    found = rows.drop("unit").join(linked, content, "left")
    component = F.when(F.col("n_links").isNull(), F.col("_id")).otherwise(F.col("component_id"))
    return found.select(F.col("_id").alias(id_column), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.col("_id").eqNullSafe(component).alias("kept"))


def embedding_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-copies among all embeddings with equal labels."""
    return near_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
