"""What the text operators share: the word pattern and table readers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: White space is the ASCII space and the control characters tab to carriage return; words are what lies between.
SPACES = "[\\x20\\x09-\\x0D]+"
WORD = "[^\\x20\\x09-\\x0D]+"
SPACE_CHARS = " \t\n\x0b\x0c\r"


def read_documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet").select(*columns)


def id_remainder(id_column: str, modulus: int) -> Column:
    """crc32 of the id written as text, modulo ``modulus``: the fold a document belongs to."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")), F.lit(0)) % modulus


def drawn(rows: DataFrame, order: str, count: int) -> DataFrame:
    """At most ``count`` rows, those first by the random hash in column ``order``.

    All but about twice as many are filtered out before the sort, so the sort
    doesn't grow with the table.
    """
    share = min(1.0, 2 * count / max(1, rows.count()))
    return rows.where(F.pmod(order, F.lit(1 << 30)) <= F.lit(int(share * (1 << 30)))).orderBy(*sorted(rows.columns, key=lambda c: c != order)).limit(count)
