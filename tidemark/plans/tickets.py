"""Jobs over the message log of syncs into a ticketing destination."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators.clauses import matching_clauses
from tidemark.plans.versions import VersionedTable
from tidemark.session import read_table, saved, work_dir
from tidemark.streaming.sync import clause_groups, delete_messages, record_fields, unreadable_deletes


def _first_delete_after(pairs: DataFrame, deletes: DataFrame) -> DataFrame:
    """For each ``row``, the first of ``deletes`` (``clause``, ``sent``) after the row's ``sent`` among its clauses.

    Messages are compared day by day, and with the first delete of each later day,
    so that a clause which holds for very many rows isn't one task's work.
    """
    day = F.to_date("sent.emitted_at").alias("day")
    events = pairs.select("clause", day, "sent", "row").unionByName(deletes.select("clause", day, "sent", F.lit(None).cast("long").alias("row")))
    deleted = F.when(F.col("row").isNull(), F.col("sent"))
    later_today = Window.partitionBy("clause", "day").orderBy(F.desc("sent")).rowsBetween(Window.unboundedPreceding, -1)
    later_days = Window.partitionBy("clause").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    days = events.groupBy("clause", "day").agg(F.min(deleted).alias("first")).select("clause", "day", F.min("first").over(later_days).alias("another_day"))
    found = events.withColumn("today", F.min(deleted).over(later_today)).where("row is not null").join(days, ["clause", "day"])
    return found.groupBy("row").agg(F.min(F.coalesce("today", "another_day")).alias("deleted"))


def version_intervals(messages: DataFrame) -> DataFrame:
    """Every version of every ticket, with the time it held and the kind of message that ended it.

    Messages take effect in the order of ``emitted_at``, ``sync_id`` and ``seq``; redelivered ones
    count once.  An insert ends its ticket's open version, and a record delete all open
    versions that its clause holds for, or all of the table's if it has none.
    """
    once = messages.dropDuplicates(["sync_id", "seq"])
    sent = F.struct("emitted_at", "sync_id", "seq")
    fields = record_fields(F.col("record"))
    inserts = once.where("kind = 'insert'").select("table_name", F.try_element_at(fields, F.lit("id")).try_cast("bigint").alias("id"), fields.alias("fields"), sent.alias("sent"))
    ticket = Window.partitionBy("table_name", "id").orderBy("sent")
    versions = inserts.where("id is not null").select("*", F.row_number().over(ticket).cast("long").alias("version"), F.lead("sent").over(ticket).alias("replaced"))
    versions = saved(versions.withColumn("row", F.monotonically_increasing_id()), "ticket-versions")

    deletes = delete_messages(once).select("table_name", clause_groups(F.col("where_clause")).alias("groups"), sent.alias("sent"))
    deletes = saved(deletes.withColumn("clause", F.sha2(F.to_json(F.struct("table_name", "groups")), 256)), "record-deletes")
    pairs = matching_clauses(versions.select("row", "table_name", "fields"), deletes.select("clause", "table_name", "groups").dropDuplicates(["clause"]))
    ended = _first_delete_after(pairs.join(versions.select("row", "sent"), "row"), deletes)
    until = F.least("replaced", "deleted")
    return versions.join(ended, "row", "left").select(
        "table_name",
        "id",
        "version",
        F.try_element_at("fields", F.lit("status")).alias("status"),
        F.try_element_at("fields", F.lit("priority")).try_cast("bigint").alias("priority"),
        F.col("sent.emitted_at").alias("valid_from"),
        until["emitted_at"].alias("valid_to"),
        F.when(until == F.col("replaced"), "insert").when(until == F.col("deleted"), "delete_record").alias("ended_by"),
    )


def ticket_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild every ticket's history from the sync message log.

    Record deletes whose clause can't be read end nothing; they are reported in the
    table ``unreadable_deletes`` beside the history.
    """
    messages, root = read_table(spark, data_dir, "sync_messages"), work_dir(spark, "ticket_history")
    VersionedTable(spark, f"{root}/unreadable_deletes").commit(unreadable_deletes(messages.dropDuplicates(["sync_id", "seq"])))
    history = VersionedTable(spark, f"{root}/ticket_history")
    history.commit(version_intervals(messages))
    return history.read()
