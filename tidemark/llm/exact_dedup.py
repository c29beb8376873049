"""Exact dedup with two-pass Bloom filtering.

The first pass hashes every text to two cells of a fixed-size filter and keeps
the cells that were hit more than once.  The second pass looks each text's two
cells up: a text with a cell hit only once cannot have a copy and passes
straight through; only the rest, the true copies and a few false alarms, are
shuffled and grouped by their SHA-256.  The filter's size is fixed, so the
broadcast of its repeated cells is bounded at every input size; a filter too
small for its input only sends more rows through the exact grouping.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import SPACES, read_documents
from tidemark.session import saved

#: Cells of the filter.  Its broadcast is at most 2 * CELLS / 64 rows of two longs (32 MB).
CELLS = 1 << 26


def normalized_sha256(text: Column) -> Column:
    """SHA-256 of the text with each run of white space as one space; NULL counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), SPACES, " "), 256)


def _cell(sha: Column, hash_number: int) -> Column:
    return F.pmod(F.xxhash64(sha, F.lit(hash_number)), F.lit(CELLS)) + F.lit(hash_number * CELLS)


def possibly_repeated(hashes: DataFrame, rows: DataFrame, sha: str) -> DataFrame:
    """Add boolean ``_repeated`` to ``rows``: false only where no other row of ``hashes`` has the same ``sha``."""
    cells = hashes.select(F.explode(F.array(_cell(F.col(sha), 0), _cell(F.col(sha), 1))).alias("cell"))
    repeated = cells.groupBy("cell").agg(F.count("*").alias("n")).where("n > 1")
    bits = F.bit_or(F.expr("shiftleft(1L, cast(cell % 64 as int))"))
    words = saved(repeated.groupBy(F.expr("cell div 64").alias("_word")).agg(bits.alias("_bits")), "repeated-cells")
    for number in (0, 1):
        cell = _cell(F.col(sha), number)
        found = words.withColumnsRenamed({"_word": f"_word{number}", "_bits": f"_bits{number}"})
        rows = rows.withColumn(f"_cell{number}", cell)
        rows = rows.join(F.broadcast(found), F.expr(f"_cell{number} div 64 = _word{number}"), "left")
    hit = [F.expr(f"coalesce(shiftright(_bits{n}, cast(_cell{n} % 64 as int)) & 1L, 0L) = 1L") for n in (0, 1)]
    return rows.withColumn("_repeated", hit[0] & hit[1]).drop(*[f"_{x}{n}" for x in ("cell", "word", "bits") for n in (0, 1)])


def _by_id(id_column: Column, tie: Column) -> Column:
    """Order of preference among copies: smallest id, NULL ids last, then ``tie``."""
    return F.struct(id_column.isNull().alias("no_id"), id_column.alias("id"), tie.alias("tie"))


def copy_groups(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: ``id_column``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Texts are equal when identical after each run of white space becomes one
    space; NULL counts as empty.  Of equal texts the row with the smallest id
    stays; of rows that repeat that id exactly one does.  Rows without an id
    stay only if no copy has one.
    """
    hashed = saved(
        docs.select(
            F.col(id_column).alias("_id"),
            normalized_sha256(F.col(text)).alias("_sha"),
            F.monotonically_increasing_id().alias("_row"),
        ),
        "text-hashes",
    )
    marked = possibly_repeated(hashed, hashed, "_sha")
    shuffled = marked.where("_repeated")
    groups = shuffled.groupBy(F.col("_sha").alias("_group")).agg(
        F.count("*").alias("group_size"), F.min(_by_id(F.col("_id"), F.col("_row"))).alias("_keep")
    )
    grouped = shuffled.join(saved(groups, "copy-groups"), F.col("_sha") == F.col("_group")).select(
        F.col("_id").alias(id_column),
        F.col("_keep.id").alias("keep_id"),
        "group_size",
        (F.col("_row") == F.col("_keep.tie")).alias("kept"),
        F.col("_sha").alias("text_sha256"),
    )
    single = marked.where("not _repeated").select(
        F.col("_id").alias(id_column),
        F.col("_id").alias("keep_id"),
        F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"),
        F.col("_sha").alias("text_sha256"),
    )
    return single.unionByName(grouped)


def drop_exact_copies(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """The input without the copies that :func:`copy_groups` marks as not kept, all columns unchanged.

    Rows that cannot have a copy are never shuffled.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    wrapped = docs.select(row.alias("row"), normalized_sha256(F.col(text)).alias("_sha"))
    hashes = saved(wrapped.select("_sha"), "text-hashes")
    marked = possibly_repeated(hashes, wrapped, "_sha")
    preference = _by_id(F.col("row").getField(id_column), F.xxhash64(F.col("row").getField(text)))
    kept = marked.where("_repeated").groupBy("_sha").agg(F.min_by("row", preference).alias("row")).select("row")
    return marked.where("not _repeated").select("row").unionByName(kept).select("row.*")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy that stands for it, compared by whole text up to white space."""
    return copy_groups(read_documents(spark, data_dir, "doc_id", "text"))
