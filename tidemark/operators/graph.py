"""Closures over parent links inside one table: thread roots and cascades.

Parent chains can be arbitrarily deep.  Pointer doubling resolves them in
about log2(depth) rounds: each round joins every row with the row its
pointer names and jumps twice as far, carrying the link count and an OR of
flags along the path.  Every round is a shuffle join on the pointer; the side
joined to is unique per id, so a popular parent only enlarges one streamed
partition, which adaptive skew-join splitting handles.  Rounds are
checkpointed to the shared checkpoint folder to keep plans short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.merge import collapse_copies
from tidemark.session import ensure_checkpoint_dir


def ancestor_closure(nodes: DataFrame, id_col: str = "id", parent_col: str = "parent", flag_col: str | None = None) -> DataFrame:
    """For every distinct id: its topmost ancestor, the links followed, and a path flag.

    Copies of an id collapse: the largest non-NULL parent wins and the flag
    holds when any copy has it.  A parent that is NULL or absent from the
    table ends the chain.  The flag is true when the row or any ancestor on
    its chain has ``flag_col`` true.  Returns ``(id, root_id, depth,
    flagged)``.  Cycles raise an error once a path has more links than there are ids.

    Only unresolved rows take part in a round: rows whose pointer reached a
    root are set aside (checkpointed once) and serve only as lookup targets,
    so later rounds write just the deep chains.
    """
    spark = nodes.sparkSession
    ensure_checkpoint_dir(spark)
    flag = F.coalesce(F.col(flag_col), F.lit(False)) if flag_col else F.lit(False)
    base = nodes.select(F.col(id_col).alias("id"), F.col(parent_col).alias("parent"), flag.alias("flag")).where(F.col("id").isNotNull())
    base = base.groupBy("id").agg(F.max("parent").alias("parent"), F.max("flag").alias("flag"))
    present = base.select(F.col("id").alias("pid"))
    # ptr: the row reached so far; hops: links followed; done: ptr has no parent in the table
    start = base.join(present, base["parent"] == present["pid"], "left")
    state = start.select(
        "id",
        F.when(F.col("pid").isNotNull(), F.col("parent")).otherwise(F.col("id")).alias("ptr"),
        F.when(F.col("pid").isNotNull(), F.lit(1)).otherwise(F.lit(0)).alias("hops"),
        "flag",
        F.col("pid").isNull().alias("done"),
    ).checkpoint()
    resolved = [state.where("done")]
    active = state.where(~F.col("done"))
    ids = state.count()
    while (longest := active.agg(F.max("hops")).first()[0]) is not None:
        if longest >= ids:
            raise ValueError("parent links form a cycle")
        everything = resolved[0]
        for part in resolved[1:] + [active]:
            everything = everything.unionByName(part)
        lookup = everything.select(
            F.col("id").alias("n_id"), F.col("ptr").alias("n_ptr"), F.col("hops").alias("n_hops"), F.col("flag").alias("n_flag"), F.col("done").alias("n_done")
        )
        jumped = active.join(lookup, active["ptr"] == lookup["n_id"], "inner").select(
            "id",
            F.col("n_ptr").alias("ptr"),
            (F.col("hops") + F.col("n_hops")).alias("hops"),
            (F.col("flag") | F.col("n_flag")).alias("flag"),
            F.col("n_done").alias("done"),
        ).checkpoint()
        resolved.append(jumped.where("done"))
        active = jumped.where(~F.col("done"))
    out = resolved[0]
    for part in resolved[1:]:
        out = out.unionByName(part)
    return out.select("id", F.col("ptr").alias("root_id"), F.col("hops").cast("int").alias("depth"), F.col("flag").alias("flagged"))


def thread_roots(items: DataFrame, id_col: str = "id", parent_col: str = "parent") -> DataFrame:
    """Each item's thread root and depth, following parent links to any depth."""
    return ancestor_closure(items, id_col, parent_col).select("id", "root_id", "depth")


def cascade_delete_within(items: DataFrame, root_flag: str, id_col: str = "id", parent_col: str = "parent"):
    """Delete flagged rows and every descendant at any depth within one table.

    Returns ``(survivors, deleted_ids)``; copies of an id collapse to one row
    in the survivors.
    """
    closure = ancestor_closure(items, id_col, parent_col, root_flag)
    deleted = closure.where("flagged").select(F.col("id").alias(id_col))
    kept_ids = closure.where(~F.col("flagged")).select(F.col("id").alias("__keep"))
    distinct_items = collapse_copies(items, [id_col])
    survivors = distinct_items.join(kept_ids, distinct_items[id_col] == kept_ids["__keep"], "left_semi")
    return survivors, deleted
