"""Jobs over cloud resource tables: syncs, merges, deletes, findings, exports.

The instance table is keyed on ``arn`` and is written by several sources:
``cloud-main``, its shards ``cloud-main_<n>_<total>`` and ``cloud-audit``.
A fetch is the next raw batch of one source, possibly holding an instance
twice; the latest ``fetched_at`` wins.
"""

from __future__ import annotations

import datetime as _dt
import time
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators import audit, evolve, inventory, json_ops, merge, transforms
from tidemark.plans.sync import Destination, plan_sync, prepare_batch, run_summary, sync_tables
from tidemark.plans.versions import VersionedTable, publish
from tidemark.session import read_table, work_dir
from tidemark.sinks import files as file_sink
from tidemark.sinks import messages as message_sink
from tidemark.sources.files import scan_files
from tidemark.sources.incremental import shard_of
from tidemark.spec import LINEAGE_COLUMNS, SOURCE_NAME, SYNC_TIME, SyncContext, TableSpec, utc

SYNC_TIME_JULY = "2025-07-01T00:00:00Z"
MAIN_SOURCE = "cloud-main"

INSTANCES = TableSpec("cloud_instances", keys=("arn",), not_null=("_row_id", "account_id", "arn", "instance_id", "region"), json_columns=("state", "tags"))
VOLUMES = TableSpec("cloud_volumes", keys=("arn",), json_columns=("attachments", "tags"))
IAM_USERS = TableSpec("iam_users", keys=("arn",), json_columns=("tags",))
MFA_DEVICES = TableSpec("mfa_devices", keys=("serial_number",))
ELASTIC_IPS = TableSpec("elastic_ips", keys=("allocation_id",), json_columns=("tags",))
NAT_GATEWAYS = TableSpec("nat_gateways", keys=("arn",), json_columns=("nat_gateway_addresses",))
DESTINATION_TABLES = ("cloud_instances", "cloud_volumes", "iam_users", "mfa_devices", "elastic_ips", "nat_gateways")


def _ctx(source: str = MAIN_SOURCE, sync_time: str = SYNC_TIME_JULY, **kw) -> SyncContext:
    return SyncContext(sync_time, source, **kw)


def latest_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fetched instances reduced to one row per arn, latest ``fetched_at`` first."""
    return merge.latest_per_key(read_table(spark, data_dir, "instance_fetch"), ["arn"], ["fetched_at"])


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per arn from a fetch with repeated instances: the latest fetched."""
    return latest_fetch(spark, data_dir)


def _stamped_batch(spark, data_dir, ctx, row_ids="deterministic"):
    batch, _ = prepare_batch(read_table(spark, data_dir, "instance_fetch"), ctx, INSTANCES, ["fetched_at"], row_ids)
    return batch


def keyed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the stamped, deduplicated fetch into the instance table by arn."""
    target = read_table(spark, data_dir, "cloud_instances")
    batch = _stamped_batch(spark, data_dir, _ctx())
    return merge.upsert(target, batch, ["arn"])


def keyless_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every fetched row, repeats included, each with a fresh random row id."""
    target = read_table(spark, data_dir, "cloud_instances")
    ctx = _ctx()
    plan = plan_sync(target, read_table(spark, data_dir, "instance_fetch"), ctx, INSTANCES, write_mode="append", row_ids="random")
    return _materialize(spark, plan.table, "keyless_append")


def widened_key_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert by (arn, source name), so each source keeps its own copy of an instance."""
    target = read_table(spark, data_dir, "cloud_instances")
    spec = transforms.add_primary_keys(INSTANCES, [SOURCE_NAME], target)
    batch = _stamped_batch(spark, data_dir, _ctx())
    return merge.upsert(target, batch, spec.keys)


def _materialize(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write a next state (random ids and all) once and read it back."""
    table = VersionedTable(spark, f"{work_dir(spark, name)}/{name}")
    table.commit(df)
    return table.read()


def snapshot_sync(
    spark: SparkSession,
    target: DataFrame,
    batch: DataFrame,
    ctx: SyncContext,
    destination_root: str,
    spec: TableSpec = INSTANCES,
    errored: bool = False,
    **plan_args,
) -> DataFrame:
    """Full sync of one source's batch into a table, written as a new version.

    Evolves the schema (unsafe changes refused before any write), upserts by
    key, deletes this source's stale rows, writes the next state and appends
    a run summary row under ``destination_root``.
    """
    started = time.time()
    plan = plan_sync(target, batch, ctx, spec, errored=errored, order_by=plan_args.pop("order_by", ["fetched_at"]), **plan_args)
    table = VersionedTable(spark, f"{destination_root}/{spec.name}")
    table.commit(plan.table)
    if plan.changes:
        evolve.changes_frame(spark, plan.changes).write.mode("append").parquet(f"{destination_root}/_migrations/{spec.name}")
    errors = {spec.name: 1} if errored else {}
    run_summary({spec.name: batch}, ctx, "warehouse", f"{destination_root}/_summaries", errors, started)
    return table.read()


def instance_snapshot_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync source cloud-main's fetch into the instance table: lineage, evolve, upsert, stale delete."""
    target = read_table(spark, data_dir, "cloud_instances")
    batch = read_table(spark, data_dir, "instance_fetch")
    return snapshot_sync(spark, target, batch, _ctx(), work_dir(spark, "instance_snapshot_sync"))


def row_id_key_snapshot_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot sync keyed only on random row ids: every fetched row is new, stale rows go."""
    target = read_table(spark, data_dir, "cloud_instances")
    batch = read_table(spark, data_dir, "instance_fetch")
    return snapshot_sync(spark, target, batch, _ctx(), work_dir(spark, "row_id_key_snapshot_sync"), pk_mode="row-id-only")


def grouped_snapshot_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the fetch as the dated snapshot group '{YEAR}-{MONTH}-{DAY}', keeping older snapshots."""
    target = read_table(spark, data_dir, "cloud_instances")
    batch = read_table(spark, data_dir, "instance_fetch")
    return snapshot_sync(
        spark, target, batch, _ctx(), work_dir(spark, "grouped_snapshot_sync"), write_mode="overwrite", group_template="{YEAR}-{MONTH}-{DAY}"
    )


def forced_resync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-key the instance table on (account_id, instance_id) in forced mode: drop and refill."""
    target = read_table(spark, data_dir, "cloud_instances")
    batch = read_table(spark, data_dir, "instance_fetch")
    new_spec = TableSpec("cloud_instances", keys=("account_id", "instance_id"), not_null=("account_id", "instance_id"))
    return snapshot_sync(spark, target, batch, _ctx(), work_dir(spark, "forced_resync"), new_spec=new_spec, forced=True, row_ids=None)


def table_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evolve the instance table to the fetch's schema without moving rows."""
    target = read_table(spark, data_dir, "cloud_instances")
    fetch = read_table(spark, data_dir, "instance_fetch")
    new_schema = T.StructType(
        [T.StructField(f.name, f.dataType) for f in target.schema.fields if f.name in LINEAGE_COLUMNS] + list(fetch.schema.fields)
    )
    migrated, changes = evolve.evolve_safe(target, INSTANCES, new_schema, INSTANCES)
    root = work_dir(spark, "table_migration")
    evolve.changes_frame(spark, changes).write.parquet(f"{root}/_migrations")
    return migrated


def fanout_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed one fetch to a keyed warehouse table and an append-only archive.

    The fetch is read once and checkpointed; the warehouse upserts it into
    the instance table and deletes stale rows, the archive drops the tags
    column and appends every fetched row.
    """
    from tidemark.plans.sync import Destination, sync_tables

    root = work_dir(spark, "fanout_sync")
    destinations = [
        Destination("warehouse", f"{root}/warehouse", "overwrite-delete-stale"),
        Destination("archive", f"{root}/archive", "append", [transforms.Step(lambda d: transforms.remove_columns(d, ["tags"]))]),
    ]
    result = sync_tables(
        {"cloud_instances": read_table(spark, data_dir, "instance_fetch")},
        {"cloud_instances": INSTANCES},
        destinations,
        _ctx(),
        order_by={"cloud_instances": ["fetched_at"]},
        targets={"warehouse": {"cloud_instances": read_table(spark, data_dir, "cloud_instances")}},
    )
    rows = [
        (d.name, d.write_mode, result.written[d.name]["cloud_instances"].count(), result[d.name]["cloud_instances"].count())
        for d in destinations
    ]
    return spark.createDataFrame(rows, "destination string, write_mode string, rows_written bigint, rows_after bigint")


def shard_assignment(spark: SparkSession, data_dir: str, total: int = 2) -> DataFrame:
    """Split the deduplicated fetch into shards by a hash of arn, each its own source name."""
    batch = latest_fetch(spark, data_dir)
    num = shard_of(["arn"], total)
    return batch.select(
        num.alias("shard_num"),
        F.concat(F.lit(MAIN_SOURCE + "_"), num.cast("string"), F.lit(f"_{total}")).alias(SOURCE_NAME),
        *batch.columns,
    )


def parallel_shard_sync(spark: SparkSession, data_dir: str, total: int = 2) -> DataFrame:
    """Sync the fetch in shards that write to the instance table at the same time.

    A shard that finds the table changed by another when it commits plans again
    on the new rows, so whichever finishes first, none loses the other's.
    """
    root, batch = work_dir(spark, "parallel_shard_sync"), latest_fetch(spark, data_dir)
    VersionedTable(spark, f"{root}/{INSTANCES.name}").commit(read_table(spark, data_dir, "cloud_instances"))

    def sync(num: int) -> None:
        rows = batch.where(shard_of(["arn"], total) == num)
        sync_tables({INSTANCES.name: rows}, {INSTANCES.name: INSTANCES}, [Destination("warehouse", root)], _ctx().for_shard(num, total))

    with ThreadPoolExecutor(total) as pool:
        list(pool.map(sync, range(1, total + 1)))
    columns = ["arn", SOURCE_NAME, SYNC_TIME, "account_id", "region", "instance_id", "instance_type", "state", "tags", "fetched_at"]
    return VersionedTable(spark, f"{root}/{INSTANCES.name}").read().select(*columns)


def stale_row_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete cloud-main's volume rows left by syncs before 2025-06-30."""
    return merge.delete_stale(read_table(spark, data_dir, "cloud_volumes"), MAIN_SOURCE, "2025-06-30T00:00:00Z")


RECORD_DELETE_GROUPS = [
    {"operator": "or", "predicates": [{"column": "domain", "value": "standard"}, {"column": "region", "value": "us-east-1"}]},
    {"operator": "and", "predicates": [{"column": "account_id", "value": "401122334455"}]},
]


def record_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete elastic IPs matching two predicate groups (OR inside the first, AND between)."""
    return merge.delete_records(read_table(spark, data_dir, "elastic_ips"), RECORD_DELETE_GROUPS)


def row_id_rekey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that instance row ids are present and unique before keying on them."""
    return merge.row_id_check(read_table(spark, data_dir, "cloud_instances"))


def rekey_to_row_id(target: DataFrame, spec: TableSpec) -> TableSpec:
    """Move a table's key to the row id, refusing when ids are missing or repeated."""
    check = merge.row_id_check(target).first()
    if not check["ok"]:
        raise evolve.UnsafeMigration(f"cannot key on _row_id: {check['null_row_ids']} NULL, {check['duplicate_row_ids']} repeated")
    return spec.with_keys(["_row_id"])


def ttl_row_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop volumes whose sync time plus 1 day and 5,415 s is not after 2025-07-01."""
    ttl = _dt.timedelta(days=1, seconds=5415)
    return merge.expire_rows(read_table(spark, data_dir, "cloud_volumes"), ttl, SYNC_TIME_JULY)


def partition_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the daily sync-time partitions older than 3 days; files of the others stay as they are."""
    rows = read_table(spark, data_dir, "cloud_instances").withColumn("sync_day", merge.utc_day(F.col(SYNC_TIME)))
    table = VersionedTable(spark, f"{work_dir(spark, 'partition_expiry')}/cloud_instances")
    publish(table.stage_partitions(rows, "sync_day"))
    last = (utc(SYNC_TIME_JULY) - _dt.timedelta(days=3)).date()
    publish(table.stage_expiry(lambda day: day is not None and _dt.date.fromisoformat(day) <= last))
    return table.read()


def column_case_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-case user names and upper-case paths of IAM users."""
    users = read_table(spark, data_dir, "iam_users")
    return transforms.change_case(transforms.change_case(users, ["user_name"], "lower"), ["path"], "upper")


def column_obfuscation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redact IAM user names and arns with an unsalted SHA-256 digest."""
    return transforms.obfuscate_columns(read_table(spark, data_dir, "iam_users"), ["user_name", "arn"], "Redacted |")


def row_drop_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop instances whose platform or type is exactly 'Windows'."""
    return transforms.drop_rows(read_table(spark, data_dir, "cloud_instances"), ["platform_details", "instance_type"], "Windows")


def row_drop_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop instances lacking a public address or tags."""
    return transforms.drop_rows(read_table(spark, data_dir, "cloud_instances"), ["public_ip_address", "tags"])


def literal_column_add(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag every volume row with environment = 'production'."""
    return transforms.add_column(read_table(spark, data_dir, "cloud_volumes"), "environment", "production")


def sync_timestamp_add(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stamp elastic IPs with the run's load time, read once."""
    return transforms.add_current_timestamp_column(read_table(spark, data_dir, "elastic_ips"), "loaded_at", SYNC_TIME_JULY)


def json_key_sanitize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Make NAT gateway address keys safe for file sinks."""
    return json_ops.sanitize_json_keys(read_table(spark, data_dir, "nat_gateways"), ["nat_gateway_addresses"])


def destination_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in DESTINATION_TABLES}


def resource_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stack every table with account_id and arn into one inventory view."""
    inv = inventory.unified_inventory(destination_tables(spark, data_dir))
    return inv.select("_row_id", "_source_name", "_sync_time", "_table", "account_id", "region", "arn", "tags")


def inventory_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resources and untagged resources per account, region and table."""
    return inventory.inventory_counts(resource_inventory(spark, data_dir))


def oldest_instances(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten oldest instances by launch time."""
    return inventory.oldest_n(
        read_table(spark, data_dir, "cloud_instances"), "launch_time", 10, ["instance_id", "account_id"], ["account_id", "instance_id", "region", "launch_time"]
    )


def unattached_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volumes whose attachments JSON array is empty."""
    return inventory.empty_json_array(read_table(spark, data_dir, "cloud_volumes"), "attachments")


def users_without_mfa(spark: SparkSession, data_dir: str) -> DataFrame:
    """IAM users whose name appears on no MFA device (a NULL device name is ignored)."""
    users = read_table(spark, data_dir, "iam_users")
    devices = read_table(spark, data_dir, "mfa_devices")
    return inventory.missing_related(users, devices, "user_name").select("user_name", "arn", "create_date", "user_id", "tags")


def unused_public_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unassociated elastic IPs that no NAT gateway address uses."""
    ips = read_table(spark, data_dir, "elastic_ips").where(F.col("instance_id").isNull())
    nats = read_table(spark, data_dir, "nat_gateways")
    return inventory.unreferenced(ips, nats, "nat_gateway_addresses", "PublicIp", "public_ip").select("public_ip", "instance_id")


def source_freshness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, sync-time range and stale rows per destination table and source."""
    return audit.source_freshness(destination_tables(spark, data_dir))


def search_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """IAM users as search documents keyed by a hash of arn; later rows replace earlier."""
    return message_sink.to_documents(read_table(spark, data_dir, "iam_users"), ["arn"], [SYNC_TIME])


def graph_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """NAT gateways as graph vertices, one per arn, with text properties."""
    return message_sink.to_vertices(read_table(spark, data_dir, "nat_gateways"), "nat_gateways", ["arn"], [SYNC_TIME])


def file_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export volumes as gzip CSV with a header, then read them back under the schema."""
    volumes = read_table(spark, data_dir, "cloud_volumes")
    path = work_dir(spark, "file_export")
    file_sink.write_files(volumes, path, "csv", delimiter=",", header=True, gzip=True)
    return scan_files(spark, path, "csv", volumes.schema, delimiter=",", header=True)


CLUSTER_RULES = {"cloud_*": {"partition_by": ["region"], "order_by": None}}


def clustered_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export instances in one folder per region, sorted by arn then row id in each file."""
    instances = read_table(spark, data_dir, "cloud_instances")
    rule = file_sink.choose_rule("cloud_instances", CLUSTER_RULES)
    order = rule["order_by"] or file_sink.default_sort(TableSpec("cloud_instances", keys=("arn",)), instances)
    path = work_dir(spark, "clustered_export")
    file_sink.write_clustered(instances, path, rule["partition_by"], order)
    return file_sink.read_clustered(spark, path, instances.schema)


def time_partitioned_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export volumes partitioned by the UTC day of their sync time."""
    volumes = read_table(spark, data_dir, "cloud_volumes")
    path = work_dir(spark, "time_partitioned_export")
    column = file_sink.write_time_partitioned(volumes, path, "day", order_by=["arn"])
    schema = T.StructType(list(volumes.schema.fields) + [T.StructField(column, T.DateType())])
    return spark.read.schema(schema).parquet(path).select(*volumes.columns, column)


def custom_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a caller's transformer inside a sync: normalize the env tag of instances.

    Tag values arrive as ``prod``, ``Prod`` or `` prod``; the step adds a
    trimmed, lower-cased ``environment`` column before the upsert.
    """

    def normalize_env(df: DataFrame) -> DataFrame:
        env = F.lower(F.trim(F.get_json_object(F.col("tags"), "$.env")))
        return df.withColumn("environment", env)

    target = read_table(spark, data_dir, "cloud_instances").transform(normalize_env)
    batch = transforms.custom_step(read_table(spark, data_dir, "instance_fetch"), normalize_env)
    plan = plan_sync(target, batch, _ctx(), INSTANCES, order_by=["fetched_at"])
    return plan.table


def custom_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve an extra column with a caller's resolver: the instance family of each type."""
    instances = read_table(spark, data_dir, "cloud_instances")
    return transforms.custom_column(instances, "instance_family", fn=lambda t: F.split(t, r"\.").getItem(0), inputs=["instance_type"])


def transform_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply four glob-scoped steps to three tables; report columns and rows per table."""
    tables = {n: read_table(spark, data_dir, n) for n in ("cloud_volumes", "elastic_ips", "forms")}
    steps = [
        transforms.Step(lambda df: transforms.remove_columns(df, ["tags"]), ("cloud_*",)),
        transforms.Step(lambda df: transforms.remove_columns(df, ["account_id"]), ("*",)),
        transforms.Step(lambda df: transforms.drop_rows(df, ["instance_id"]), ("elastic_*",)),
        transforms.Step(lambda df: transforms.add_column(df, "origin", "api"), ("forms",)),
    ]
    out = transforms.transform_tables(tables, steps)
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), F.array(*[F.lit(c) for c in df.columns]).alias("columns"), "rows")
        for name, df in out.items()
    ]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def fetch_duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Instances fetched more than once: rows, distinct versions, and ties at the latest fetch.

    Three partially aggregated passes and no join: versions per (arn, row),
    then per (arn, fetched_at), then per arn.  ``latest_versions`` above 1
    means distinct rows share the newest ``fetched_at``, where a sync's
    choice of row is arbitrary.
    """
    fetch = read_table(spark, data_dir, "instance_fetch")
    others = [c for c in fetch.columns if c not in ("arn", "fetched_at")]
    versions = fetch.groupBy("arn", "fetched_at", F.struct(*others).alias("__row")).agg(F.count(F.lit(1)).alias("n"))
    per_time = versions.groupBy("arn", "fetched_at").agg(F.count(F.lit(1)).alias("v"), F.sum("n").alias("n"))
    per_arn = per_time.groupBy("arn").agg(
        F.sum("n").cast("bigint").alias("fetches"),
        F.sum("v").cast("bigint").alias("versions"),
        F.max("fetched_at").alias("latest_fetched_at"),
        F.max_by("v", "fetched_at").cast("bigint").alias("latest_versions"),
    )
    return per_arn.where(F.col("fetches") > 1)


def tag_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spellings of the env tag that normalize (trim, lower case) to the same value.

    The variant list per value is bounded by the number of distinct
    spellings, not by rows: rows are first counted per spelling.
    """
    env = F.get_json_object(F.col("tags"), "$.env")
    raw = read_table(spark, data_dir, "cloud_instances").select(env.alias("raw")).where(F.col("raw").isNotNull())
    spellings = raw.groupBy("raw").agg(F.count(F.lit(1)).alias("n"))
    return spellings.groupBy(F.lower(F.trim(F.col("raw"))).alias("env")).agg(
        F.sort_array(F.collect_list("raw")).alias("variants"), F.sum("n").cast("bigint").alias("rows")
    )
