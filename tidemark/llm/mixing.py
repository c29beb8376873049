"""Mix document sources to target weights by capped water-filling.

A budget of words is shared among sources by weight.  A source whose share
exceeds ``max_epochs`` times its size is clamped there and the excess goes to
the others by weight, until no share is above its cap.  Each source then takes
whole repetitions of all its documents and, for the fraction left over, further
documents in a seeded random order.  The last of them is taken whole as well,
unless it is so large that the source would overshoot its target by more than
``EXCESS``; then it is taken in part.

Everything is built from DataFrame functions.  Documents are never sorted or
gathered per source: the seeded order is cut into ``BINS`` bins whose sizes are
summed before the shuffle, and only the one bin per source in which the target
falls is ordered exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.common import SPACES, WORD, read_documents
from tidemark.session import saved

#: Bins of the seeded order; a source's edge bin holds about one document in so many.
BINS = 4096
#: Share of its target by which a source may overshoot it, so that documents stay whole.
EXCESS = 0.01


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame, source: str, weights: tuple[float, ...]) -> DataFrame:
    """Give the sources, in code-point order with NULL last, the weights in turn as column ``weight``."""
    place = F.row_number().over(Window.orderBy(F.col(source).asc_nulls_last())) - 1
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    return sources.withColumn("weight", F.element_at(cycle, (place % len(weights) + 1).cast("int")))


def water_fill(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Add ``target``, each source's part of ``share`` times all ``source_size``.

    ``sources`` has one row per source with ``source_size`` and ``weight``.  In
    ascending order of cap over weight the clamped sources come first, so one
    running sum finds the level at which the others stand.  Sources of no size
    or no positive weight get 0; when every source is clamped the budget stays
    partly unspent.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    weight = F.when((F.col("weight") > 0) & (F.col("source_size") > 0), F.col("weight"))
    everything = Window.partitionBy(F.lit(0))
    fill_order = everything.orderBy(F.col("_fill").asc_nulls_first(), F.col("_weight"), F.col("source_size"))
    before = fill_order.rowsBetween(Window.unboundedPreceding, -1)
    budget = F.sum("source_size").over(everything) * F.lit(float(share))
    level = (budget - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))) / (
        F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0))
    )
    return (
        sources.withColumn("_weight", weight)
        .withColumn("_cap", F.when(weight.isNotNull(), cap))
        .withColumn("_fill", F.col("_cap") / F.col("_weight"))
        .withColumn("_level", F.when(F.col("_weight").isNotNull(), level))
        .withColumn("_common", F.max(F.when(F.col("_fill") > F.col("_level"), F.col("_level"))).over(everything))
        .withColumn(
            "target",
            F.when(F.col("_weight").isNull(), F.lit(0.0))
            .when(F.col("_fill") > F.col("_level"), F.col("_common") * F.col("_weight"))
            .otherwise(F.col("_cap")),
        )
        .drop("_weight", "_cap", "_fill", "_level", "_common")
    )


def mix(
    docs: DataFrame,
    weights: tuple[float, ...],
    share: float,
    max_epochs: float,
    seed: int = 42,
    id_column: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Decide how much of each document the mix takes.

    Returns one row per input row: ``row`` (the input row as a struct, so no
    column name can clash), ``size`` in words (NULL text: 0), ``source_size``,
    ``target``, ``copies`` (whole repetitions), ``part`` (words of one further,
    partial repetition, at most one document per source and only if it is too large
    to be taken whole) and ``taken`` (words in all).  NULL is a source of its own.  Documents of no words follow their
    source's repetitions and take 0.  Repeated rows count as further documents.
    The same rows and seed give the same mix.
    """
    sized = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
        F.col(source).alias("_source"),
        word_count(F.col(text)).alias("size"),
        F.xxhash64(F.lit(seed), F.col(id_column), F.col(text)).alias("_order"),
    ).withColumn("_bin", F.shiftrightunsigned("_order", 52).cast("int"))

    bins = saved(sized.groupBy("_source", "_bin").agg(F.sum("size").alias("_bin_size")), "mix-bins")
    targets = water_fill(
        cyclic_weights(bins.groupBy("_source").agg(F.sum("_bin_size").alias("source_size")), "_source", weights),
        share,
        max_epochs,
    )
    whole = F.when(F.col("source_size") > 0, F.floor(F.round("target") / F.col("source_size"))).otherwise(0)
    targets = targets.withColumn("_whole", whole.cast("long")).withColumn(
        "_extra", F.round("target").cast("long") - F.col("_whole") * F.col("source_size")
    )
    # The edge bin is the first whose running size exceeds the words still to take after whole repetitions.
    running = Window.partitionBy("_source").orderBy("_bin").rowsBetween(Window.unboundedPreceding, 0)
    through = bins.withColumn("_through", F.sum("_bin_size").over(running)).withColumnRenamed("_source", "_s")
    plan = (
        targets.join(through, F.col("_source").eqNullSafe(F.col("_s")))
        .groupBy("_source", "source_size", "target", "_whole", "_extra")
        .agg(
            F.min(F.when(F.col("_through") > F.col("_extra"), F.col("_bin"))).alias("_edge"),
            F.max(F.when(F.col("_through") <= F.col("_extra"), F.col("_through"))).alias("_before"),
        )
        .withColumn("_before", F.coalesce("_before", F.lit(0)))
        .withColumnRenamed("_source", "_s")
    )
    planned = sized.join(saved(plan, "mix-plan"), F.col("_source").eqNullSafe(F.col("_s")), "left").drop("_s")
    at_edge = (F.col("_bin") == F.col("_edge")) & (F.col("_extra") > 0)
    inside = (F.col("_extra") > 0) & (F.col("_bin") < F.coalesce("_edge", F.lit(BINS)))
    clear = planned.where(~F.coalesce(at_edge, F.lit(False))).withColumn("_left", F.when(inside, F.col("size")).otherwise(0))
    earlier = Window.partitionBy("_source").orderBy("_order", "size").rowsBetween(Window.unboundedPreceding, -1)
    edge = planned.where(at_edge).withColumn(
        "_left", F.col("_extra") - F.col("_before") - F.coalesce(F.sum("size").over(earlier), F.lit(0))
    )
    # The document at the edge is taken whole, unless that takes its source too far beyond the target.
    slight = (F.col("_left") > 0) & (F.col("size") - F.col("_left") <= EXCESS * F.col("target"))
    extra_whole = ((F.col("_left") >= F.col("size")) | slight) & (inside | at_edge)
    return (
        clear.unionByName(edge)
        .withColumn("copies", F.col("_whole") + F.coalesce(extra_whole, F.lit(False)).cast("long"))
        .withColumn("part", F.when((F.col("_left") > 0) & (F.col("_left") < F.col("size")) & ~slight, F.col("_left")).otherwise(0))
        .withColumn("taken", F.col("copies") * F.col("size") + F.col("part"))
        .select("row", "size", "source_size", "target", "copies", "part", "taken")
    )


def repeat_documents(mixed: DataFrame, text: str = "text") -> DataFrame:
    """The mixed table itself: each input row as often as the mix takes it.

    The partial repetition keeps the document up to its word number ``part``, with
    the white space between words.
    """
    spaced_words = F.regexp_extract_all(F.col("_text"), F.lit(f"{WORD}(?:{SPACES})?"), F.lit(0))
    first_words = F.regexp_replace(F.array_join(F.slice(spaced_words, 1, F.col("part")), ""), f"{SPACES}$", "")
    texts = F.concat(
        F.array_repeat(F.col("_text"), F.col("copies").cast("int")),
        F.when(F.col("part") > 0, F.array(first_words)).otherwise(F.array().cast("array<string>")),
    )
    columns = mixed.schema["row"].dataType.names
    return (
        mixed.withColumn("_text", F.col("row").getField(text))
        .withColumn("_text", F.explode(texts))
        .select(*[F.col("_text").alias(c) if c == text else F.col("row").getField(c).alias(c) for c in columns])
    )


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of one and a half times the corpus takes.

    Sources weigh 3, 1 and 2 in turn and are read at most twice.
    """
    docs = read_documents(spark, data_dir, "doc_id", "text", "source")
    return mix(docs, weights=(3, 1, 2), share=1.5, max_epochs=2).select(
        F.col("row.doc_id").alias("doc_id"), "size", "source_size", "target", "taken"
    )
