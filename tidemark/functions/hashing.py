"""Digests and ids built from column values, all JVM-side expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_PREFIX = "Redacted |"


def redact(col: Column, prefix: str = DEFAULT_PREFIX) -> Column:
    """``prefix``, one space, and the unsalted SHA-256 hex of the value.

    Strings hash their UTF-8 bytes and binary values their raw bytes; NULL
    stays NULL.  Unsalted digests of short values can be guessed by brute
    force, so this hides values from casual readers, not from attackers.
    """
    return F.concat(F.lit(prefix + " "), F.sha2(col, 256))


def canonical_json(cols: list[str]) -> Column:
    """An unambiguous text rendering of some columns (NULLs written as null)."""
    return F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"})


def uuid_shape(hex_digest: Column) -> Column:
    """Format the first 32 hex digits of a digest as 8-4-4-4-12."""
    parts = [(1, 8), (9, 4), (13, 4), (17, 4), (21, 12)]
    return F.concat_ws("-", *[F.substring(hex_digest, start, length) for start, length in parts])


def deterministic_id(cols: list[str]) -> Column:
    """UUID-shaped id from the SHA-256 of the listed columns.

    Equal values give equal ids in every run; the JSON rendering keeps the
    parts apart, so ``("a-b", "c")`` and ``("a", "b-c")`` differ.
    """
    return uuid_shape(F.sha2(canonical_json(cols), 256))


def random_id() -> Column:
    """A random UUID per row.  Materialize it before other rows link to it."""
    return F.expr("uuid()")


def row_hash(cols: list[str]) -> Column:
    """A 64-bit hash of whole rows, used to break ties deterministically."""
    return F.xxhash64(*[F.col(c) for c in cols])
