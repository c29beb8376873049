"""Row shapes for message, delivery-stream, search and graph sinks.

Services without a Spark connector here get the DataFrame their connector
consumes: topic and value for a Kafka-style sink, an envelope per record for
a delivery stream, a document per key for search, a vertex per key for graphs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.hashing import deterministic_id
from tidemark.operators.merge import latest_per_key
from tidemark.sources.files import TIMESTAMP_FORMAT

_JSON_OPTS = {"timestampFormat": TIMESTAMP_FORMAT, "timeZone": "UTC", "ignoreNullFields": "false"}


def row_json(df: DataFrame, extra=None) -> F.Column:
    cols = list(extra or []) + [F.col(f"`{c}`") for c in df.columns]
    return F.to_json(F.struct(*cols), _JSON_OPTS)


def row_csv(df: DataFrame) -> F.Column:
    """The row as one CSV record: every value in double quotes, NULL as an empty field without them."""
    quoted = [F.concat(F.lit('"'), F.replace(_as_text(f), F.lit('"'), F.lit('""')), F.lit('"')) for f in df.schema.fields]
    return F.concat_ws(",", *[F.coalesce(q, F.lit("")) for q in quoted])


def to_messages(df: DataFrame, table: str, fmt: str = "json") -> DataFrame:
    """One message per row for the table's own topic, with no message key, as JSON or CSV."""
    if fmt not in ("json", "csv"):
        raise ValueError(f"unknown message format {fmt!r}")
    value = row_json(df) if fmt == "json" else row_csv(df)
    return df.select(F.lit(table).alias("topic"), F.lit(None).cast("string").alias("key"), value.alias("value"))


def to_envelopes(df: DataFrame, table: str, max_bytes: int = 1_024_000, key: str = "id") -> DataFrame:
    """A compact JSON record per row with the table name; flags rows over the limit."""
    payload = row_json(df, [F.lit(table).alias("_table")])
    out = df.select(F.col(key), payload.alias("payload"))
    out = out.withColumn("bytes", F.octet_length("payload").cast("bigint"))
    return out.select(key, "payload", "bytes", (F.col("bytes") > F.lit(max_bytes)).alias("rejected"))


def split_envelopes(envelopes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(deliverable, rejected)``: oversize records are reported, never delivered."""
    return envelopes.where(~F.col("rejected")), envelopes.where(F.col("rejected"))


def to_documents(df: DataFrame, keys, order_by=()) -> DataFrame:
    """One search document per key: an id hashed from the key and a JSON body.

    Rewriting a row yields the same id, so the new document replaces the old.
    Repeated keys keep the latest row by ``order_by``.
    """
    keys = list(keys)
    docs = df.select(deterministic_id(keys).alias("doc_id"), *[F.col(k) for k in keys], row_json(df).alias("body"), *[F.col(c).alias("__o_" + c) for c in order_by])
    latest = latest_per_key(docs, ["doc_id"], ["__o_" + c for c in order_by])
    return latest.select("doc_id", *keys, "body")


def _as_text(field: T.StructField) -> F.Column:
    c = F.col(f"`{field.name}`")
    if isinstance(field.dataType, T.TimestampType):
        return F.date_format(F.to_utc_timestamp(c, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
    if isinstance(field.dataType, (T.ArrayType, T.StructType, T.MapType)):
        return F.to_json(c)
    return c.cast("string")


def to_vertices(df: DataFrame, table: str, keys=(), order_by=()) -> DataFrame:
    """One vertex per key labelled with the table, columns as text properties.

    NULL values are left out of the property map.  Without a key, rows equal
    in every column merge into one vertex.  No edges are produced.
    """
    keys = list(keys)
    props = [f for f in df.schema.fields if f.name not in keys]
    entries = F.array(*[F.struct(F.lit(f.name).alias("k"), _as_text(f).alias("v")) for f in props])
    properties = F.map_from_entries(F.filter(entries, lambda e: e["v"].isNotNull()))
    if keys:
        base = latest_per_key(df, keys, order_by)
    else:
        base = df.dropDuplicates()
    return base.select(F.lit(table).alias("label"), *[F.col(k) for k in keys], properties.alias("properties"))
