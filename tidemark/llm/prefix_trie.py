"""The trie of all conversations' beginnings, for sharing what is computed on common prefixes.

A conversation may be a branch of another one: it takes that one's first turns
and goes on with its own.  Such a conversation is never put together as text.
Sequences of turns have fingerprints that form a monoid: those of two parts give
that of the whole.  So the fingerprint of every rebuilt beginning comes from that
of the other conversation's head and that of the own turns after it.

Each turn keeps a reference to its content, its SHA-256.  Beginnings with one
fingerprint are one node only if their last turns' references and their parents
agree; then, from the root on, the whole sequences are equal.  Should two different
ones ever meet, the fingerprints are built anew on another base.

Running products over a conversation are computed like a carry: rows are sorted
over all tasks, each task multiplies what it has, and one product per task is
carried on to the next.  So a conversation of any length is spread over many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.common import WORD
from tidemark.session import saved

#: Fingerprints are numbers below this prime; a turn multiplies by the base and adds the turn's own number.
PRIME = 2**127 - 1
#: Powers of this number are the bases that are tried.
GENERATOR = 0x5851F42D4C957F2D14057B7EF767814F
#: Depths whose sums are taken together before they are carried on.
SPAN = 4096
#: Characters of ids that travel as one row to be hashed.
PACK = 1 << 16


def _number(packed: bytes) -> int:
    return int.from_bytes(packed[:16], "big")


def _packed(number: int) -> bytes:
    return number.to_bytes(16, "big")


def sorted_turns(conversations: DataFrame) -> DataFrame:
    """Every turn with its conversation ``conv``, ``turn`` (the SHA-256 of role and text) and ``words``.

    Turns without a number come first, and turns with equal numbers are ordered
    by role and reference.  The rows are sorted over all partitions.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turns = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv"),
        F.col("turn").alias("at"),
        role.alias("role"),
        F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)).alias("turn"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"),
    )
    order = ["conv", F.asc_nulls_first("at"), "role", "turn"]
    return saved(turns, "turns").repartitionByRange(*order).sortWithinPartitions(*order).select("conv", "turn", "words")


def running_products(turns: DataFrame, base: int, prime: int) -> DataFrame:
    """Add to sorted turns their ``position`` in the conversation, from 1, and the ``product`` of all turns so far."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, conv, count, product = TaskContext.get().partitionId(), None, 0, 0
        for batch in batches:
            counts, products = [], []
            for own, turn in zip(batch["conv"].to_pylist(), batch["turn"].to_pylist()):
                if own != conv:
                    conv, count, product = own, 0, 0
                count, product = count + 1, (product * base + _number(turn)) % prime
                counts.append(count)
                products.append(_packed(product))
            columns = [pa.array([part] * len(batch), pa.int32()), *batch.columns, pa.array(counts, pa.int64()), pa.array(products, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["part", "conv", "turn", "words", "position", "product"])

    schema = "part int, conv long, turn binary, words long, position long, product binary"
    local = saved(turns.mapInArrow(multiply, schema), "turns-by-part")

    # One row for each task: where its last conversation stands. The next task may go on with it.
    last = local.groupBy("part").agg(F.max_by(F.struct("conv", "position", "product"), F.struct("conv", "position")).alias("last"))
    carried, state = {}, (None, 0, 0)
    for part, (conv, count, product) in sorted((r["part"], r["last"]) for r in last.collect()):
        carried[part] = state
        before = state if state[0] == conv else (conv, 0, 0)
        state = conv, before[1] + count, (before[2] * pow(base, count, prime) + _number(product)) % prime

    def carry(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, products = batch["position"].to_pylist(), batch["product"].to_pylist()
            for i, (part, own) in enumerate(zip(batch["part"].to_pylist(), batch["conv"].to_pylist())):
                conv, count, product = carried[part]
                if own == conv:
                    products[i] = _packed((product * pow(base, counts[i], prime) + _number(products[i])) % prime)
                    counts[i] += count
            columns = [batch["conv"], batch["turn"], batch["words"], pa.array(counts, pa.int64()), pa.array(products, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["conv", "turn", "words", "position", "product"])

    return saved(local.mapInArrow(carry, schema.removeprefix("part int, ")), "placed-turns")


def rebuilt_beginnings(turns: DataFrame, source: Column, taken: Column, base: int, prime: int) -> DataFrame:
    """Every beginning of every rebuilt conversation, from the empty one on.

    ``source`` and ``taken`` are columns over ``conv``: the conversation whose
    first turns are taken, and how many.  Columns: ``conv``, ``depth``, ``node``
    (the fingerprint), ``parent`` (that without the last turn), ``turn`` and
    ``words`` of the last turn, and ``last``, set where the conversation ends.
    """
    lengths = turns.groupBy("conv").agg(F.max("position").alias("length"), F.max(F.when(F.col("position") == taken, F.col("product"))).alias("own_head"))
    lengths = saved(lengths.withColumn("source", source).withColumn("taken", taken), "conversation-lengths")
    others = lengths.select(F.col("conv").alias("source"), F.col("length").alias("source_length"))
    convs = lengths.join(others, "source", "left").withColumn("head", F.least("taken", F.coalesce("source_length", F.lit(0))).cast("long"))
    convs = convs.withColumn("total", F.col("head") + F.greatest(F.col("length") - F.col("taken"), F.lit(0)))

    places = convs.where("head > 0").select("conv", "source", "head", "total", F.explode(F.sequence(F.lit(1), "head")).alias("position"))
    heads = saved(places.join(turns.withColumnRenamed("conv", "source"), ["source", "position"]), "taken-turns")
    joints = heads.where("position = head").select("conv", F.col("product").alias("head_product"))
    going_on = saved(convs.where("length > taken").join(joints, "conv", "left").select("conv", "taken", "head", "total", "own_head", "head_product"), "joints")

    nothing = F.lit(None).cast("binary")
    own = turns.where(F.col("position") > taken).join(going_on, "conv")
    after = F.col("position") - F.col("taken")
    rows = own.select("conv", (F.col("head") + after).alias("depth"), "total", "product", "own_head", "head_product", after.alias("after"), "turn", "words")
    rows = rows.unionByName(heads.select("conv", F.col("position").alias("depth"), "total", "product", nothing.alias("own_head"), nothing.alias("head_product"), F.lit(0).cast("long").alias("after"), "turn", "words"))
    back = pow(base, -1, prime)

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, parents = [], []
            for product, own, head, after, turn in zip(*(batch[c].to_pylist() for c in ("product", "own_head", "head_product", "after", "turn"))):
                node = _number(product)
                if own != head:
                    # The own head's share of the product is replaced by that of the head taken.
                    node = (node + (_number(head or b"") - _number(own or b"")) * pow(base, after, prime)) % prime
                nodes.append(_packed(node))
                parents.append(_packed((node - _number(turn)) * back % prime))
            ends = pa.array([d == t for d, t in zip(batch["depth"].to_pylist(), batch["total"].to_pylist())])
            columns = [batch["conv"], batch["depth"], pa.array(nodes, pa.binary()), pa.array(parents, pa.binary()), batch["turn"], batch["words"], ends]
            yield pa.RecordBatch.from_arrays(columns, ["conv", "depth", "node", "parent", "turn", "words", "last"])

    deeper = rows.mapInArrow(combine, "conv long, depth long, node binary, parent binary, turn binary, words long, last boolean")
    zero = F.lit(bytearray(16))
    top = convs.select("conv", F.lit(0).cast("long").alias("depth"), zero.alias("node"), nothing.alias("parent"), nothing.alias("turn"), F.lit(0).cast("long").alias("words"), (F.col("total") == 0).alias("last"))
    return saved(deeper.unionByName(top), "beginnings")


def _hash_ids(ends: DataFrame) -> DataFrame:
    """The SHA-256 of each node's sorted, comma-joined ``conv``.

    Ids are joined to packs in sorted partitions first, so that a node at which
    very many conversations end is hashed from few rows, one after the other.
    """
    node = ["depth", "node"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, ids, held = None, [], 0

        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([{"depth": key[0], "node": key[1], "first": ids[0], "ids": ",".join(map(str, ids))}], schema)

        schema = pa.schema([("depth", pa.int64()), ("node", pa.binary()), ("first", pa.int64()), ("ids", pa.string())])
        for batch in batches:
            done = []
            for *own, conv in zip(*(batch[c].to_pylist() for c in (*node, "conv"))):
                if own != key or held > PACK:
                    if ids:
                        done.append(row())
                    key, ids, held = own, [], 0
                ids.append(conv)
                held += 8
            if done:
                yield pa.Table.from_batches(done).combine_chunks().to_batches()[0]
        if ids:
            yield row()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, sha = None, None
        for batch in batches:
            out = []
            for *own, ids in zip(*(batch[c].to_pylist() for c in (*node, "ids"))):
                if own == key:
                    sha.update(b",")
                else:
                    if sha:
                        out.append((*key, sha.hexdigest()))
                    key, sha = own, hashlib.sha256()
                sha.update(ids.encode())
            yield _digests(out)
        if sha:
            yield _digests([(*key, sha.hexdigest())])

    order = [*node, "conv"]
    packs = ends.select(*order).repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(pack, "depth long, node binary, first long, ids string")
    return packs.repartition(*node).sortWithinPartitions(*node, "first").mapInArrow(digest, "depth long, node binary, ends_sha256 string")


def _digests(rows: list[tuple]) -> pa.RecordBatch:
    depths, nodes, shas = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(depths, pa.int64()), pa.array(nodes, pa.binary()), pa.array(shas, pa.string())], ["depth", "node", "ends_sha256"])


def _sums_above(nodes: DataFrame) -> DataFrame:
    """Add ``above``: the sum of ``saving`` over the same ``conv_id``'s nodes of lesser depth."""
    spans = nodes.withColumn("span", F.expr(f"depth div {SPAN}"))
    earlier = Window.partitionBy("conv_id").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    totals = spans.groupBy("conv_id", "span").agg(F.sum("saving").alias("total")).withColumn("carried", F.sum("total").over(earlier)).drop("total")
    within = Window.partitionBy("conv_id", "span").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    joined = spans.withColumn("within", F.sum("saving").over(within)).join(totals.where("carried > 0"), ["conv_id", "span"], "left")
    return joined.withColumn("above", F.coalesce("within", F.lit(0)) + F.coalesce("carried", F.lit(0))).drop("span", "within", "carried")


def prefix_trie(conversations: DataFrame, source: Column | None = None, taken: Column | None = None, prime: int = PRIME) -> DataFrame:
    """One row for each distinct beginning of the rebuilt conversations (``conv_id``, ``turn``, ``role``, ``text``).

    ``source`` and ``taken`` are columns over ``conv``, a conversation's id: whose
    first turns it takes in place of as many of its own.  A source that is shorter
    gives all its turns, and one that doesn't exist none.  Without them, conversations
    stay as they are.

    Columns: ``conv_id`` (the smallest member, that is, conversation that begins so),
    ``depth`` (turns), ``parent_conv_id``, ``n_convs`` (members), ``n_children``,
    ``n_leaves`` (nodes without children from here on), ``saved_tokens`` (words that
    needn't be processed again if each beginning from here on is processed once) and
    ``ends_sha256`` (of the sorted, comma-joined ids of the members that end here).

    NULL roles and texts count as empty, and repeated rows as turns of their own.
    Rows without a conversation are left out; an empty table has no nodes.
    """
    source, taken = F.col("conv") if source is None else source, F.lit(0).cast("long") if taken is None else taken
    turns, key, power = sorted_turns(conversations), ["depth", "node"], 0
    while True:
        power += 1
        base = pow(GENERATOR, power, prime)
        members = rebuilt_beginnings(running_products(turns, base, prime), source, taken, base, prime)
        # Grouped by parent and turn as well: if that gives a node twice, different beginnings share a fingerprint.
        nodes = members.groupBy(*key, "parent", "turn").agg(F.min("conv").alias("conv_id"), F.count("*").alias("n_convs"), F.max("words").alias("words"))
        nodes = saved(nodes.withColumn("saving", (F.col("n_convs") - 1) * F.col("words")), "trie-nodes")
        if not nodes.groupBy(*key).count().where("count > 1").head(1):
            break

    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = _sums_above(nodes.join(children, key, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))))
    nodes = saved(nodes.drop("turn", "words"), "trie-nodes-with-children")

    # A node is represented by its smallest member, and so are all deeper nodes that this member passes. Each member thus
    # stands for a run of nodes at its end, and what lies below a node is what its members stand for, less what is above it.
    stands_for = nodes.groupBy(F.col("conv_id").alias("conv")).agg(F.sum("saving").alias("saving"), F.sum(F.when(F.col("n_children") == 0, 1).otherwise(0)).alias("leaves"))
    below = members.select("conv", *key).join(saved(stands_for, "represented-nodes"), "conv").groupBy(*key).agg(F.sum("saving").alias("below"), F.sum("leaves").alias("n_leaves"))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    named = nodes.join(parents, ["depth", "parent"], "left")
    found = named.join(below, key).join(_hash_ids(members.where("last")), key, "left")
    return found.select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        (F.col("below") - F.col("above")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )


def branched_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trie of all conversations, where each takes up to three first turns of the one whose id is the next lower multiple of 20."""
    turns = spark.read.parquet(f"{data_dir}/conversations.parquet")
    return prefix_trie(turns, source=F.col("conv") - F.col("conv") % 20, taken=F.crc32(F.col("conv").cast("string")) % 4)
