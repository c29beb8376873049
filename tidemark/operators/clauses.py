"""Match many record-delete clauses with many rows.

A clause is a list of groups ``{operator, predicates: [{column, value}]}``: groups
combine with AND, the predicates of one by its operator, and a group without
predicates holds for every row.  Of each clause, only the rarest predicates
that a matching row can't do without are looked up among the rows' values; the whole
clause is then checked on the rows found.  So clauses that share a common value
don't multiply with all rows that have it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: True where a clause holds for the map ``fields``; no value equals NULL.
_HOLDS = """
forall(groups, g -> coalesce(size(g.predicates), 0) <= 0
    or (lower(coalesce(g.operator, 'and')) = 'or' and exists(g.predicates, p -> coalesce(try_element_at(fields, p.column) = p.value, false)))
    or (lower(coalesce(g.operator, 'and')) <> 'or' and forall(g.predicates, p -> coalesce(try_element_at(fields, p.column) = p.value, false))))
"""


def matching_clauses(rows: DataFrame, clauses: DataFrame) -> DataFrame:
    """All pairs ``row``, ``clause`` where the clause holds for the row.

    ``rows`` has a unique ``row``, ``table_name`` and ``fields``, a map from column to text;
    ``clauses`` a unique ``clause``, ``table_name`` and ``groups``.
    """
    place = ["table_name", "column", "value"]
    values = rows.select("row", "table_name", F.explode("fields").alias("column", "value")).where("value is not null")
    checked = "exists(groups, g -> coalesce(size(g.predicates), 0) > 0)"
    groups = clauses.where(checked).select("clause", "table_name", F.posexplode("groups").alias("at", "g"))
    either = (F.lower(F.coalesce("g.operator", F.lit("and"))) == "or").alias("either")
    predicates = groups.select("clause", "table_name", "at", either, F.explode("g.predicates").alias("p")).select("clause", "table_name", "at", "either", "p.column", "p.value")
    counts = values.join(predicates.select(*place).distinct(), place, "left_semi").groupBy(*place).agg(F.count("*").alias("n"))
    rated = predicates.join(counts, place, "left").withColumn("n", F.coalesce("n", F.lit(0)))
    # A row must meet one of an OR group's predicates, but every single one of an AND group.
    needed = F.struct("column", "value")
    per_group = rated.groupBy("clause", "table_name", "at", "either").agg(F.sum("n").alias("all"), F.min("n").alias("least"), F.collect_set(needed).alias("any"), F.min_by(needed, "n").alias("rarest"))
    per_group = per_group.select("clause", "table_name", F.when(F.col("either"), F.col("all")).otherwise(F.col("least")).alias("rows"), F.when(F.col("either"), F.col("any")).otherwise(F.array("rarest")).alias("sought"))
    sought = per_group.groupBy("clause", "table_name").agg(F.min_by("sought", "rows").alias("sought")).select("clause", "table_name", F.explode("sought").alias("s"))
    found = sought.select("clause", "table_name", "s.column", "s.value").join(values, place).select("row", "clause").distinct()
    held = found.join(rows.select("row", "fields"), "row").join(clauses.select("clause", "groups"), "clause").where(_HOLDS).select("row", "clause")
    unconditional = clauses.where(f"not coalesce({checked}, false)").select("clause", "table_name")
    return held.unionByName(rows.join(unconditional, "table_name").select("row", "clause"))
