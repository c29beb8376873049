"""Column and row transformations applied to each synced table.

Each step is a plain ``DataFrame -> DataFrame`` function, so a chain of steps
fuses into one stage of projections and filters.  In the column steps a
dotted name addresses a path inside a JSON column; an unknown column is
ignored unless ``strict`` is set; naming a whole column wins over paths
inside it.
"""

from __future__ import annotations

import datetime as _dt
import fnmatch
from dataclasses import dataclass, replace
from functools import reduce
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.hashing import DEFAULT_PREFIX, redact
from tidemark.operators import json_ops
from tidemark.spec import TableSpec, utc


def _split_targets(df: DataFrame, columns, strict: bool = False):
    whole = [c for c in columns if c in df.columns]
    paths = [c for c in columns if c not in df.columns and "." in c and c.split(".")[0] in df.columns]
    paths = [p for p in paths if p.split(".")[0] not in whole]
    if strict:
        missing = [c for c in columns if c not in whole and c not in paths]
        if missing:
            raise ValueError(f"unknown columns {missing}")
    return whole, paths


def remove_columns(df: DataFrame, columns, strict: bool = False) -> DataFrame:
    """Drop columns and delete JSON paths; dropping every column is an error."""
    whole, paths = _split_targets(df, columns, strict)
    if whole and len(set(whole)) == len(df.columns):
        raise ValueError("cannot remove every column of a table")
    out = df.drop(*whole)
    return json_ops.remove_json_paths(out, paths) if paths else out


def add_column(df: DataFrame, name: str, value: str) -> DataFrame:
    """Append a constant, non-NULL text column."""
    if value is None:
        raise ValueError("the value of an added column cannot be NULL")
    return df.withColumn(name, F.lit(str(value)))


def add_current_timestamp_column(df: DataFrame, name: str, now: _dt.datetime | str | None = None) -> DataFrame:
    """Append the run's UTC time; read once, so every row gets the same value."""
    value = F.lit(utc(now)) if now is not None else F.current_timestamp()
    return df.withColumn(name, value.cast(T.TimestampType()))


def rename_column(df: DataFrame, name: str, new_name: str) -> DataFrame:
    """Rename in place, keeping the position; an unknown name changes nothing."""
    return df.withColumnRenamed(name, new_name) if name in df.columns else df


def obfuscate_columns(
    df: DataFrame,
    columns,
    prefix: str = DEFAULT_PREFIX,
    json_columns=(),
    json_key: str = "redacted",
    strict: bool = False,
) -> DataFrame:
    """Replace text or binary columns with the prefix and an unsalted SHA-256.

    JSON columns named whole become a one-key object holding their digest;
    paths inside JSON columns are redacted in place.  NULL stays NULL.  Any
    other column type is an error.
    """
    whole, paths = _split_targets(df, columns, strict)
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    edits = {}
    for c in whole:
        if c in json_columns:
            continue
        if isinstance(types[c], T.StringType):
            edits[c] = redact(F.col(c), prefix)
        elif isinstance(types[c], T.BinaryType):
            edits[c] = redact(F.col(c), prefix).cast("binary")
        else:
            raise TypeError(f"cannot obfuscate column {c} of type {types[c].simpleString()}")
    out = df.withColumns(edits) if edits else df
    for c in whole:
        if c in json_columns:
            out = json_ops.obfuscate_json(out, c, json_key)
    return json_ops.obfuscate_json_paths(out, paths, prefix) if paths else out


def obfuscate_sensitive_columns(df: DataFrame, spec: TableSpec, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Redact the columns and JSON paths a table marks sensitive."""
    targets = list(spec.sensitive_columns) + list(spec.sensitive_paths)
    if not targets:
        return df
    return obfuscate_columns(df, targets, prefix, json_columns=spec.json_columns)


def change_case(df: DataFrame, columns, case: str, json_columns=(), strict: bool = False) -> DataFrame:
    """Upper- or lower-case text columns (full Unicode rules); NULL stays NULL.

    JSON columns named whole change keys and strings; paths change only
    string values.  Other column types are an error.
    """
    upper = json_ops._check_case(case)
    whole, paths = _split_targets(df, columns, strict)
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    edits = {}
    for c in whole:
        if c in json_columns:
            continue
        if not isinstance(types[c], T.StringType):
            raise TypeError(f"cannot change the case of column {c} of type {types[c].simpleString()}")
        edits[c] = F.upper(F.col(c)) if upper else F.lower(F.col(c))
    out = df.withColumns(edits) if edits else df
    for c in whole:
        if c in json_columns:
            out = json_ops.change_case_json(out, c, case)
    return json_ops.change_case_json_paths(out, paths, case) if paths else out


def drop_rows(df: DataFrame, columns, value=None) -> DataFrame:
    """Drop rows where any listed column equals ``value``, or is NULL without one.

    The value is cast to each column's type; a value that does not cast
    matches nothing there.  A NULL never equals a value.
    """
    cols = [c for c in columns if c in df.columns]
    if not cols:
        return df
    if value is None:
        hit = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])
    else:
        types = dict((f.name, f.dataType) for f in df.schema.fields)
        hits = [F.coalesce(F.col(c) == F.lit(str(value)).try_cast(types[c]), F.lit(False)) for c in cols]
        hit = reduce(lambda a, b: a | b, hits)
    return df.where(~hit)


def add_primary_keys(spec: TableSpec, columns, df: DataFrame | None = None) -> TableSpec:
    """Add columns to the key and clear every UNIQUE flag."""
    if df is not None:
        missing = [c for c in columns if c not in df.columns]
        if missing:
            raise ValueError(f"cannot add unknown columns {missing} to the key")
    keys = list(spec.keys) + [c for c in columns if c not in spec.keys]
    return replace(spec, keys=tuple(keys), unique=())


def render_table_name(template: str, old_name: str) -> str:
    """Render ``{{.OldName}}`` in a table name template."""
    return template.replace("{{.OldName}}", old_name).replace("{{ .OldName }}", old_name)


def change_table_names(tables: dict[str, DataFrame], template: str) -> dict[str, DataFrame]:
    """Route each table to the name a template gives; names must stay distinct."""
    out = {}
    for name, df in tables.items():
        new = render_table_name(template, name)
        if new in out:
            raise ValueError(f"two tables route to {new}")
        out[new] = df
    return out


def matches(name: str, patterns) -> bool:
    """Glob match of a table name against any pattern (``*`` by default)."""
    patterns = list(patterns) or ["*"]
    return any(fnmatch.fnmatchcase(name, p) for p in patterns)


@dataclass(frozen=True)
class Step:
    """One transformation, applied to the tables whose names match ``tables``."""

    fn: Callable[[DataFrame], DataFrame]
    tables: tuple[str, ...] = ("*",)
    name: str = ""


def transform_tables(tables: dict[str, DataFrame], steps: list[Step]) -> dict[str, DataFrame]:
    """Apply the steps in order, each only to tables matching its globs."""
    out = dict(tables)
    for step in steps:
        for name in list(out):
            if matches(name, step.tables):
                out[name] = out[name].transform(step.fn)
    return out


def custom_step(df: DataFrame, fn: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Run a caller-supplied batch-to-batch transformer as a chain step.

    The returned DataFrame's schema is the transformed schema, so the schema
    mapping comes for free from Spark's analysis.
    """
    out = fn(df)
    if not isinstance(out, DataFrame):
        raise TypeError("a custom step must return a DataFrame")
    return out


def custom_column(df: DataFrame, name: str, fn: Callable[[Column], Column] | None = None, udf=None, inputs=()) -> DataFrame:
    """Add a column computed by a caller-supplied resolver.

    Pass ``fn`` mapping input columns to a Column expression (stays in the
    JVM), or ``udf``, a vectorized ``pandas_udf`` applied to ``inputs``.
    """
    cols = [F.col(c) for c in inputs]
    if fn is not None:
        return df.withColumn(name, fn(*cols))
    if udf is not None:
        return df.withColumn(name, udf(*cols))
    raise ValueError("give fn or udf")
