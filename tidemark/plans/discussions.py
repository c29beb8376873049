"""Forum items as an API answers them, and the discussions they form."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.versions import VersionedTable
from tidemark.session import read_table, saved, work_dir
from tidemark.sources.incremental import CursorStore

FOUND, MISSING = 200, 404
_BODY = "type string, by string, time bigint, parent bigint, title string, text string, score bigint, deleted boolean"


def item_backfill_load(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Load items from recorded API answers; the last answer that settled an id counts.

    An answer settles an id if it brings the item or says that there is none;
    refusals settle nothing.  Ids without a settled answer are written to the
    table ``unanswered`` for another fetch, and the saved id cursor stays
    below the lowest of them.
    """
    root = state_dir or work_dir(spark, "item_backfill_load")
    settled = F.col("status").isin(FOUND, MISSING)
    attempts = read_table(spark, data_dir, "item_answers").groupBy("item_id", "attempt").agg(
        F.max(F.when(settled, F.struct("attempt", "status", "body"))).alias("answer")
    )
    decided = saved(attempts.groupBy("item_id").agg(F.count("*").alias("attempts"), F.max("answer").alias("answer")), "decided-items")
    open_ids = VersionedTable(spark, f"{root}/unanswered")
    open_ids.commit(decided.where("answer IS NULL").select("item_id"))
    lowest_open = open_ids.read().agg(F.min("item_id")).first()[0]
    cursor = lowest_open - 1 if lowest_open is not None else decided.agg(F.max("item_id")).first()[0]
    if cursor is not None:
        CursorStore(spark, f"{root}/cursor").save(cursor)
    items = decided.where(F.col("answer.status") == FOUND).withColumn("item", F.from_json("answer.body", _BODY))
    return items.select("item_id", "attempts", "item.*").withColumn("time", F.timestamp_seconds("time"))


def discussion_members(items: DataFrame) -> DataFrame:
    """Every comment of every story's discussion, as ``story_id`` and ``id``.

    ``items`` has one row per id with ``is_story``, ``is_comment`` and
    ``parents``, as copies of an item may name several.  Each round jumps
    twice as far up, so their number grows with the logarithm of the deepest
    reply.  Paths that only lead round a cycle are given up once they are
    longer than there are comments.
    """
    replies = items.where("is_comment").select("id", F.explode("parents").alias("up"))
    stories = items.where("is_story").select(F.col("id").alias("up"))
    comments = items.where("is_comment").select(F.col("id").alias("up"))
    members = saved(replies.join(stories, "up").select("id", F.col("up").alias("story_id")), "discussion-members")
    jumps = saved(replies.join(comments, "up").select("id", "up"), "discussion-jumps")
    reach, longest = 1, jumps.count()
    while reach <= longest and not jumps.isEmpty():
        found = jumps.join(members.select(F.col("id").alias("up"), "story_id"), "up").select("id", "story_id")
        further = jumps.join(jumps.select(F.col("id").alias("up"), F.col("up").alias("top")), "up").select("id", F.col("top").alias("up"))
        members = saved(members.unionByName(found).distinct(), "discussion-members")
        jumps = saved(further.distinct(), "discussion-jumps")
        reach *= 2
    return members


def story_discussion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each story's comments at any depth, its participants, first and last comment and replies not fetched yet."""
    items = read_table(spark, data_dir, "news_items").groupBy("id").agg(
        F.bool_or(F.col("type") == "story").alias("is_story"),
        F.bool_or(F.col("type") == "comment").alias("is_comment"),
        F.collect_set("parent").alias("parents"),
        F.collect_set("by").alias("authors"),
        F.min("time").alias("first"),
        F.max("time").alias("last"),
        F.array_distinct(F.flatten(F.collect_set("kids"))).alias("kids"),
    )
    items = saved(items, "discussion-items")
    members = discussion_members(items)
    stories = items.where("is_story").select(F.col("id").alias("story_id"))

    talk = members.join(items.select("id", "authors", "first", "last"), "id")
    talk = talk.select("story_id", "id", "first", "last", F.explode_outer("authors").alias("author")).groupBy("story_id").agg(
        F.count_distinct("id").alias("comments"),
        F.count_distinct("author").alias("participants"),
        F.timestamp_seconds(F.min("first")).alias("first_comment_at"),
        F.timestamp_seconds(F.max("last")).alias("last_comment_at"),
    )
    unfetched = items.select(F.col("id").alias("owner"), F.explode("kids").alias("id")).join(items.select("id"), "id", "left_anti")
    owners = members.select("story_id", F.col("id").alias("owner")).union(stories.select("story_id", "story_id"))
    missing = unfetched.join(owners, "owner").groupBy("story_id").agg(F.count_distinct("id").alias("missing_replies"))
    report = stories.join(talk, "story_id", "left").join(missing, "story_id", "left").fillna(0, ["comments", "participants", "missing_replies"])
    return report.select("story_id", "comments", "participants", "first_comment_at", "last_comment_at", "missing_replies")
