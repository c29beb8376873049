"""Jobs over questionnaire forms and their responses (a parent table and its child).

Responses are keyed on (form_id, response_id) and arrive with exact repeats;
JSON columns hold metadata, answers, hidden fields (personal data),
calculated scores, variables and tags.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators import json_ops, lineage, merge, transforms
from tidemark.plans.sync import Destination, sync_tables
from tidemark.plans.versions import VersionedTable
from tidemark.session import read_table, work_dir
from tidemark.sinks import files as file_sink
from tidemark.sinks import messages as message_sink
from tidemark.sources import children
from tidemark.sources.incremental import incremental_by_time, next_time_cursors
from tidemark.spec import SyncContext, TableSpec

SYNC_TIME_JULY = "2025-07-01T00:00:00Z"
RESPONSE_KEY = ("form_id", "response_id")
RESPONSE_JSON = ("metadata", "answers", "hidden", "calculated", "variables", "tags")
FORMS = TableSpec("forms", keys=("id",), not_null=("id", "created_at"), json_columns=("self", "settings", "theme", "_links"))
RESPONSES = TableSpec(
    "form_responses",
    keys=RESPONSE_KEY,
    json_columns=RESPONSE_JSON,
    sensitive_columns=("token",),
    sensitive_paths=("hidden.email", "hidden.phone"),
    parent="forms",
)
SETTINGS_TYPES = {
    "language": "utf8",
    "progress_bar": "utf8",
    "is_public": "bool",
    "is_trial": "bool",
    "show_progress_bar": "bool",
    "meta": "object",
}


def responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "form_responses")


def distinct_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (form_id, response_id); repeats of a response are exact copies."""
    return responses(spark, data_dir).dropDuplicates(list(RESPONSE_KEY))


def column_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the fetch token and metadata.network_id; unknown names are ignored."""
    return transforms.remove_columns(responses(spark, data_dir), ["token", "metadata.network_id", "nope"])


def json_path_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every answer's field.ref and hidden.utm_source."""
    return json_ops.remove_json_paths(responses(spark, data_dir), ["answers.#.field.ref", "hidden.utm_source"])


def json_path_obfuscation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redact metadata.referer and metadata.network_id in place."""
    return json_ops.obfuscate_json_paths(responses(spark, data_dir), ["metadata.referer", "metadata.network_id"], "Redacted |")


def json_obfuscation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each variables document with its digest."""
    return json_ops.obfuscate_json(responses(spark, data_dir), "variables", "redacted")


def sensitive_obfuscation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redact what the responses table marks sensitive: token, hidden.email, hidden.phone."""
    return transforms.obfuscate_sensitive_columns(responses(spark, data_dir), RESPONSES, "Redacted |")


def redact_for_export(df: DataFrame) -> DataFrame:
    """Drop the token, redact personal hidden fields, drop the network id."""
    out = transforms.remove_columns(df, ["token"])
    out = json_ops.obfuscate_json_paths(out, ["hidden.email", "hidden.phone"], "Redacted |")
    return json_ops.remove_json_paths(out, ["metadata.network_id"])


def redacted_response_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export responses as Parquet with personal data redacted before anything is written."""
    out = redact_for_export(responses(spark, data_dir)).dropDuplicates()
    path = work_dir(spark, "redacted_response_export")
    file_sink.write_files(out, path, "parquet")
    return spark.read.schema(out.schema).parquet(path)


def response_metadata_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed columns for declared metadata keys and the calculated score."""
    declared = {
        "metadata": {k: "utf8" for k in ("browser", "network_id", "platform", "referer", "user_agent")},
        "calculated": {"score": "int64"},
    }
    flat = json_ops.flatten_json(responses(spark, data_dir), declared)
    return flat.select(
        "form_id",
        "response_id",
        *[f"metadata__{k}" for k in ("browser", "network_id", "platform", "referer", "user_agent")],
        "calculated__score",
    )


def responses_with_form_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses of present forms, carrying the form's title and type."""
    kids = distinct_responses(spark, data_dir).select("form_id", "response_id", "submitted_at", "answers")
    forms = read_table(spark, data_dir, "forms")
    return children.with_parent_columns(kids, forms, "form_id", "id", {"title": "form_title", "type": "form_type"})


ANSWER_SCHEMA = T.StructType(
    [
        T.StructField("field", T.StructType([T.StructField("id", T.StringType()), T.StructField("type", T.StringType())])),
        T.StructField("type", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("number", T.StringType()),
        T.StructField("boolean", T.StringType()),
        T.StructField("choice", T.StructType([T.StructField("label", T.StringType())])),
    ]
)


def response_answers_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    """One child row per answer of each response, with its value as text."""
    rows = children.expand_json_array(distinct_responses(spark, data_dir), "answers", ANSWER_SCHEMA, keep=RESPONSE_KEY, position="answer_index")
    e = F.col("__element")
    kind = e["type"]
    value = (
        F.when(kind == "text", e["text"])
        .when(kind == "email", e["email"])
        .when(kind == "choice", e["choice"]["label"])
        .when(kind == "number", e["number"])
        .when(kind == "boolean", e["boolean"])
    )
    return rows.select(
        *RESPONSE_KEY,
        "answer_index",
        e["field"]["id"].alias("field_id"),
        e["field"]["type"].alias("field_type"),
        kind.alias("answer_type"),
        value.alias("value"),
    )


def response_incremental_sync(spark: SparkSession, data_dir: str, cursor: str = "2025-04-01T00:00:00Z", state_dir: str | None = None) -> DataFrame:
    """Fetch responses submitted at or after each form's cursor; save cursors after the write.

    Cursors live in a versioned ``(form_id, cursor)`` table, one row per
    form.  Selected rows are upserted into the responses table first; only
    then are the advanced cursors committed, so a stop before that point
    repeats the fetch instead of losing rows.  A rerun with the same
    ``state_dir`` resumes from the saved cursors.
    """
    ctx = SyncContext(SYNC_TIME_JULY, "forms")
    root = state_dir or work_dir(spark, "response_incremental_sync")
    cursors = VersionedTable(spark, f"{root}/_cursors")
    saved = cursors.read()
    if saved is None:
        saved = spark.createDataFrame([], "form_id string, cursor timestamp")
    picked = incremental_by_time(responses(spark, data_dir), saved, "submitted_at", "form_id", default_cursor=cursor)
    batch = lineage.stamp_lineage(picked.dropDuplicates(list(RESPONSE_KEY)), ctx, replace_existing=True)
    table = VersionedTable(spark, f"{root}/form_responses")
    current = table.read()
    next_state = batch if current is None else merge.upsert(current, batch, RESPONSE_KEY)
    table.commit(next_state)
    cursors.commit(next_time_cursors(batch, saved, "submitted_at", "form_id"))
    written = table.read()
    return written.select(*batch.columns)


def lineage_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepend sync time and source name 'forms-api' to every form."""
    return lineage.stamp_lineage(read_table(spark, data_dir, "forms"), SyncContext(SYNC_TIME_JULY, "forms-api"))


def row_id_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give every form a deterministic UUID-shaped row id from its key."""
    return lineage.assign_row_ids(read_table(spark, data_dir, "forms"), ["id"], deterministic=True)


def json_case_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upper-case every key and string of the settings documents."""
    return json_ops.change_case_json(read_table(spark, data_dir, "forms"), "settings", "upper")


def json_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed columns for the declared keys of settings."""
    return json_ops.flatten_json(read_table(spark, data_dir, "forms"), {"settings": SETTINGS_TYPES})


def json_path_case_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upper-case settings.language and settings.meta.title (is_public is no string)."""
    return json_ops.change_case_json_paths(
        read_table(spark, data_dir, "forms"), ["settings.language", "settings.meta.title", "settings.is_public"], "upper"
    )


def topic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forms as messages for the 'forms' topic, one JSON row per message."""
    return message_sink.to_messages(read_table(spark, data_dir, "forms"), "forms")


def orphan_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses whose form is missing, counted per form id."""
    forms = read_table(spark, data_dir, "forms").select(F.col("id"))
    orphans = responses(spark, data_dir).join(forms, F.col("form_id") == forms["id"], "left_anti")
    return orphans.groupBy("form_id").agg(F.count_distinct("response_id").alias("responses"))


def form_cascade_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete quiz forms and all their responses in one run; report per table."""
    tables = {"forms": read_table(spark, data_dir, "forms"), "form_responses": responses(spark, data_dir)}
    survivors, deleted = merge.cascade_delete(tables, "forms", F.col("type") == "quiz", [("forms", "id", "form_responses", "form_id")])
    root = work_dir(spark, "form_cascade_delete")
    parts = []
    for name in ("forms", "form_responses"):
        table = VersionedTable(spark, f"{root}/{name}")
        table.commit(survivors[name])
        remaining = table.read().agg(F.count(F.lit(1)).alias("remaining"))
        gone = tables[name].count() - table.read().count()
        parts.append(remaining.select(F.lit(name).alias("table_name"), F.lit(gone).cast("bigint").alias("deleted"), "remaining"))
    return parts[0].unionByName(parts[1])


def templated_file_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write responses as JSON lines under '{TABLE}/{YEAR}/{MONTH}/{DAY}', 10,000 rows per file."""
    rows = responses(spark, data_dir)
    root = work_dir(spark, "templated_file_export")
    ctx = SyncContext(SYNC_TIME_JULY, "forms")
    folder = file_sink.write_templated(rows, root, "{TABLE}/{YEAR}/{MONTH}/{DAY}/{UUID}.{FORMAT}", "form_responses", ctx, "json", 10_000)
    back = spark.read.schema(rows.schema).json(f"{root}/{folder}")
    return file_sink.file_row_counts(back, root).select("folder", "rows")


ANSWERS = TableSpec("response_answers", keys=(*RESPONSE_KEY, "answer_index"), parent="form_responses")
SURVEY_TABLES = {"forms": FORMS, "form_responses": replace(RESPONSES, incremental=True), "response_answers": ANSWERS}


def sync_surveys(spark: SparkSession, forms: DataFrame, responses: DataFrame, ctx: SyncContext, root: str, since: str | None = None) -> DataFrame:
    """Sync surveys, their responses and answers into tables named ``raw_`` plus the old name.

    Forms are a snapshot, so those left by older syncs go.  Responses are incremental:
    taken are those submitted at or after their form's saved cursor, or after ``since``
    while there is none; they and their answers keep older rows, whatever becomes of the form.
    The three tables become visible together, and only then the cursors are saved.
    Without ``since``, all given responses are taken and no cursor is read or saved.

    Returns one row per row of the three tables: ``table_name``, ``form_id``,
    ``response_id``, ``answer_index`` and ``_sync_time``.
    """
    cursors = VersionedTable(spark, f"{root}/_cursors/submitted")
    saved = cursors.read()
    if saved is None:
        saved = spark.createDataFrame([], "form_id string, cursor timestamp")
    if since is not None:
        responses = incremental_by_time(responses, saved, "submitted_at", "form_id", default_cursor=since)
    taken = responses.dropDuplicates(list(RESPONSE_KEY))
    answers = children.expand_json_array(taken, "answers", ANSWER_SCHEMA, keep=RESPONSE_KEY, position="answer_index")
    answers = answers.select(*RESPONSE_KEY, F.col("answer_index").cast("long").alias("answer_index"), F.to_json("__element").alias("answer"))
    sources = {"forms": forms, "form_responses": taken, "response_answers": answers}
    tables = sync_tables(sources, SURVEY_TABLES, [Destination("raw", root, table_name="raw_{{.OldName}}")], ctx, skip_dependent=False)["raw"]
    if since is not None:
        cursors.commit(next_time_cursors(taken, saved, "submitted_at", "form_id"))

    nothing = F.lit(None)
    parts = [
        tables["forms"].select(F.lit("raw_forms").alias("table_name"), F.col("id").alias("form_id"), nothing.cast("string").alias("response_id"), nothing.cast("long").alias("answer_index"), "_sync_time"),
        tables["form_responses"].select(F.lit("raw_form_responses").alias("table_name"), *RESPONSE_KEY, nothing.cast("long").alias("answer_index"), "_sync_time"),
        tables["response_answers"].select(F.lit("raw_response_answers").alias("table_name"), *RESPONSE_KEY, "answer_index", "_sync_time"),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def public_forms(forms: DataFrame) -> DataFrame:
    """Forms whose settings say that they are public."""
    return forms.where(F.coalesce(_typed_value("settings", "is_public", ("BOOLEAN",), "boolean"), F.lit(False)))


def table_name_routing(spark: SparkSession, data_dir: str, template: str = "raw_{{.OldName}}") -> DataFrame:
    """Route forms and responses to tables named by a template, delete what older syncs left there, and report rows per table."""
    ctx = SyncContext(SYNC_TIME_JULY, "forms")
    tables = {"forms": read_table(spark, data_dir, "forms"), "form_responses": responses(spark, data_dir)}
    root = work_dir(spark, "table_name_routing")
    parts = []
    for old, df in tables.items():
        new = transforms.render_table_name(template, old)
        VersionedTable(spark, f"{root}/{new}").commit(lineage.stamp_lineage(df, ctx))
        written = delete_routed(spark, root, old, template, stale_for=ctx)
        parts.append(written.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(old).alias("old_name"), F.lit(new).alias("new_name"), "rows"))
    return parts[0].unionByName(parts[1])


def delete_routed(spark: SparkSession, root: str, table: str, template: str, groups=None, stale_for: SyncContext | None = None) -> DataFrame:
    """Apply a delete that names a table by its old name to the table its rows were routed to.

    Give ``groups`` for a record delete, or ``stale_for`` to remove what the
    source's syncs before that one left.  Returns the table's new state.
    """
    if (groups is None) == (stale_for is None):
        raise ValueError("give either groups or stale_for")
    routed = VersionedTable(spark, f"{root}/{transforms.render_table_name(template, table)}")
    rows = routed.read()
    if rows is None:
        raise LookupError(f"{table} has not been routed to {routed.root}")
    left = merge.delete_records(rows, groups) if stale_for is None else merge.delete_stale(rows, stale_for.owner, stale_for.sync_time)
    routed.commit(left)
    return routed.read()


def csv_topic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses as messages for the 'form_responses' topic, one CSV record per message."""
    return message_sink.to_messages(responses(spark, data_dir), "form_responses", "csv")


def _typed_value(column: str, key: str, kinds: tuple[str, ...], target: str):
    """A key's value in a JSON document where it has one of the JSON types named, else NULL."""
    value = F.try_variant_get(F.try_parse_json(F.col(column)), f"$.{key}", "variant")
    kind = F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)
    return F.when(kind.isin(*kinds), F.try_variant_get(value, "$", target))


def survey_campaign_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the channels that bring people to each form: responses, share, time to complete, score.

    The channel is the response's utm_source, whatever its case and edge white
    space, or 'unknown'.  Responses without a valid time or score are left out
    of that figure only.
    """
    source = F.lower(F.regexp_replace(_typed_value("hidden", "utm_source", ("STRING",), "string"), r"(?U)^\s+|\s+$", ""))
    taken = (F.unix_micros("submitted_at") - F.unix_micros("landed_at")) / 1e6
    rows = distinct_responses(spark, data_dir).select(
        "form_id",
        F.coalesce(F.nullif(source, F.lit("")), F.lit("unknown")).alias("source"),
        F.when(taken >= 0, taken).alias("seconds"),
        _typed_value("calculated", "score", ("BIGINT", "DECIMAL", "DOUBLE", "FLOAT"), "double").alias("score"),
    )
    per_source = rows.groupBy("form_id", "source").agg(
        F.count(F.lit(1)).alias("responses"), F.median("seconds").alias("median_seconds"), F.avg("score").alias("mean_score")
    )
    share = F.col("responses") / F.sum("responses").over(Window.partitionBy("form_id"))
    titles = read_table(spark, data_dir, "forms").select(F.col("id").alias("form_id"), "title")
    report = per_source.withColumn("form_share", share).join(titles, "form_id", "left")
    return report.select("form_id", "source", "title", "responses", "form_share", "median_seconds", "mean_score")
