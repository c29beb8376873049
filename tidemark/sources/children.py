"""Child tables: rows fetched per parent row, linked back to their parent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def expand_array(parent: DataFrame, array_col: str, parent_key: str, child_col: str, parent_alias: str = "parent_id", position: str = "position") -> DataFrame:
    """One child row per element of a parent's array, with its position from 0.

    A NULL array gives no rows.  ``posexplode`` runs inside the scan's stage.
    """
    return parent.select(
        F.col(parent_key).alias(parent_alias),
        F.posexplode(F.col(array_col)).alias(position, child_col),
    ).withColumn(position, F.col(position).cast("int"))


def json_array(column: str, element_schema: T.DataType) -> Column:
    """The elements of a JSON array; NULL for any other JSON value and for unreadable text."""
    text = F.col(column)
    return F.when(text.rlike(r"^\s*\["), F.from_json(text, T.ArrayType(element_schema)))


def expand_json_array(parent: DataFrame, json_col: str, element_schema: T.DataType, keep=(), position: str = "index") -> DataFrame:
    """One child row per element of a JSON array column, with its index from 0.

    NULL or empty arrays give no rows; elements are parsed under a declared
    schema.
    """
    return parent.select(
        *[F.col(k) for k in keep],
        F.posexplode(json_array(json_col, element_schema)).alias(position, "__element"),
    ).withColumn(position, F.col(position).cast("int"))


def with_parent_columns(children: DataFrame, parent: DataFrame, child_key: str, parent_key: str, copy: dict[str, str]) -> DataFrame:
    """Children of present parents only, carrying columns copied from the parent.

    ``copy`` maps parent column to child column name.  An inner join: a
    child whose parent is absent is left out, as a per-parent fetch would.
    """
    p = parent.select(F.col(parent_key).alias("__pk"), *[F.col(src).alias(dst) for src, dst in copy.items()])
    return children.join(p, children[child_key] == p["__pk"], "inner").drop("__pk")
