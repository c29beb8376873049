"""Reports on cloud resources that span several tables: exposure, drift and links."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.components import connected_components, links_by_value
from tidemark.session import read_table, saved
from tidemark.sources.children import expand_json_array, json_array

MAIN_SOURCE = "cloud-main"
#: The column that names a resource in each table.
RESOURCE_KEYS = {
    "cloud_instances": "arn",
    "cloud_volumes": "arn",
    "elastic_ips": "allocation_id",
    "nat_gateways": "arn",
    "iam_users": "arn",
    "mfa_devices": "serial_number",
}


def _text(column: str) -> Column:
    """A text column with NULL for empty text, which names nothing."""
    return F.nullif(F.col(column), F.lit(""))


def exposed_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unencrypted volumes attached to instances that the internet can reach, with the addresses.

    An instance is reachable by its own public address or by an elastic IP
    that names it.  Only current attachments count.
    """
    elastic = read_table(spark, data_dir, "elastic_ips").where(F.col("instance_id").isNotNull())
    elastic = elastic.groupBy("instance_id").agg(F.collect_set(_text("public_ip")).alias("elastic"))
    instances = read_table(spark, data_dir, "cloud_instances").select(
        "instance_id", F.col("arn").alias("instance_arn"), _text("public_ip_address").alias("own")
    )
    reachable = instances.join(elastic, "instance_id", "left").where("own IS NOT NULL OR elastic IS NOT NULL")
    addresses = F.array_compact(F.concat(F.array("own"), F.coalesce("elastic", F.array().cast("array<string>"))))
    reachable = reachable.select("instance_id", "instance_arn", addresses.alias("addresses"))

    volumes = read_table(spark, data_dir, "cloud_volumes").where(~F.col("encrypted"))
    attached = expand_json_array(volumes, "attachments", _element("InstanceId", "State"), keep=("arn", "account_id", "region", "size"))
    attached = attached.where("__element.State = 'attached'").withColumn("instance_id", F.col("__element.InstanceId"))
    found = attached.join(reachable, "instance_id").groupBy(F.col("arn").alias("volume_arn"), "instance_arn")
    return found.agg(
        F.max("account_id").alias("account_id"),
        F.max("region").alias("region"),
        F.max("size").alias("size"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("addresses")))).alias("public_ips"),
    )


def idle_resource_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each account and team pays for but doesn't use: volumes and addresses that serve no running instance.

    An instance is stopped if all its rows say so.  A volume is idle if it is attached to
    stopped instances only, or to none; an address if its instance is stopped, or if it
    names none and no gateway uses it.  What can't be read makes nothing idle.
    """
    halted = F.coalesce(F.get_json_object("state", "$.Name") == "stopped", F.lit(False))
    stopped = read_table(spark, data_dir, "cloud_instances").groupBy("instance_id").agg(F.bool_and(halted).alias("stopped")).where("stopped")
    team = F.lower(F.regexp_replace(F.try_variant_get(F.try_parse_json("tags"), "$.team", "variant").cast("string"), r"(?U)^\s+|\s+$", ""))
    is_text = F.schema_of_variant(F.try_variant_get(F.try_parse_json("tags"), "$.team", "variant")) == "STRING"
    team = F.coalesce(F.nullif(F.when(is_text, team), F.lit("")), F.lit("unknown")).alias("team")

    volumes = read_table(spark, data_dir, "cloud_volumes").withColumn("row", F.monotonically_increasing_id())
    volumes = saved(volumes.select("row", "account_id", team, F.coalesce("size", F.lit(0)).alias("gib"), json_array("attachments", _element("InstanceId")).alias("attached")), "volumes")
    users = volumes.select("row", F.explode("attached").alias("a")).select("row", F.col("a.InstanceId").alias("instance_id"))
    used = users.join(stopped, "instance_id", "left").where("stopped is null").select("row").distinct().withColumn("used", F.lit(True))
    idle = F.col("attached").isNotNull() & F.col("used").isNull()
    volumes = volumes.join(used, "row", "left").select("account_id", "team", "gib", idle.alias("idle"), F.lit(1).alias("volume"), F.lit(0).alias("address"))

    gateways = expand_json_array(read_table(spark, data_dir, "nat_gateways"), "nat_gateway_addresses", _element("PublicIp"))
    used = gateways.select(F.col("__element.PublicIp").alias("public_ip")).distinct().withColumn("used", F.lit(True))
    addresses = read_table(spark, data_dir, "elastic_ips").join(stopped, "instance_id", "left").join(used, "public_ip", "left")
    idle = F.coalesce("stopped", F.col("instance_id").isNull() & F.col("used").isNull())
    addresses = addresses.select("account_id", team, F.lit(0).cast("long").alias("gib"), idle.alias("idle"), F.lit(0).alias("volume"), F.lit(1).alias("address"))

    once = F.col("idle").cast("int")
    return volumes.unionByName(addresses).groupBy("account_id", "team").agg(
        F.sum("volume").alias("volumes"),
        F.sum("gib").alias("gib"),
        F.sum(F.col("volume") * once).alias("idle_volumes"),
        F.sum(F.col("gib") * once).alias("idle_gib"),
        F.sum("address").alias("addresses"),
        F.sum(F.col("address") * once).alias("idle_addresses"),
    )


def _element(*names: str):
    from pyspark.sql import types as T

    return T.StructType([T.StructField(n, T.StringType()) for n in names])


def instance_drift_report(spark: SparkSession, data_dir: str, source: str = MAIN_SOURCE) -> DataFrame:
    """What the next sync will change: instances created, deleted or changed, and the columns that differ.

    Only an instance's latest fetch counts.  Where several rows share that
    time, a column differs if none of them holds the stored value.  Instances
    that other sources own are never reported as deleted.
    """
    stored = read_table(spark, data_dir, "cloud_instances")
    fetched = read_table(spark, data_dir, "instance_fetch")
    compared = sorted(set(stored.columns) & set(fetched.columns) - {"arn"})
    latest = fetched.groupBy("arn").agg(F.max("fetched_at").alias("fetched_at"))
    new = fetched.join(latest, ["arn", "fetched_at"]).select("arn", F.struct(*compared).alias("new"))
    old = stored.select("arn", F.struct(*compared).alias("old"), F.coalesce(F.col("_source_name") == source, F.lit(False)).alias("owned"))
    per_arn = old.join(new, "arn", "full").groupBy("arn").agg(
        F.bool_or(F.col("old").isNotNull()).alias("is_stored"),
        F.bool_or(F.col("new").isNotNull()).alias("is_fetched"),
        F.bool_or("owned").alias("owned"),
        *[F.bool_or(F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}"))).alias(f"same_{c}") for c in compared],
    )
    both = F.col("is_stored") & F.col("is_fetched")
    differing = F.array_compact(F.array(*[F.when(both & ~F.col(f"same_{c}"), F.lit(c)) for c in compared]))
    change = (
        F.when(~F.col("is_stored"), "created")
        .when(~F.col("is_fetched") & F.col("owned"), "deleted")
        .when(F.size(differing) > 0, "changed")
    )
    return per_arn.select("arn", change.alias("change"), differing.alias("changed_columns")).where("change IS NOT NULL")


def resource_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """The links between resources as pairs of names ``table/key``.

    Volumes link to the instances they are attached to, elastic IPs to their
    instance, NAT gateways to the elastic IPs they use, and MFA devices to
    their user.  NULL and empty text link nothing.
    """
    tables = {name: read_table(spark, data_dir, name).withColumn("node", resource_name(name)) for name in RESOURCE_KEYS}

    def by(table: str, *columns: str) -> DataFrame:
        df = reduce(lambda d, c: d.where(_text(c).isNotNull()), columns, tables[table])
        return df.select(F.struct(*[F.col(c).alias(f"v{i}") for i, c in enumerate(columns)]).alias("value"), "node")

    def listed(table: str, json_column: str, key: str) -> DataFrame:
        elements = expand_json_array(tables[table], json_column, _element(key), keep=("node",))
        value = F.col(f"__element.{key}")
        return elements.where(value != "").select(F.struct(value.alias("v0")).alias("value"), "node")

    pairs = [
        (listed("cloud_volumes", "attachments", "InstanceId"), by("cloud_instances", "instance_id")),
        (by("elastic_ips", "instance_id"), by("cloud_instances", "instance_id")),
        (listed("nat_gateways", "nat_gateway_addresses", "PublicIp"), by("elastic_ips", "public_ip")),
        (by("mfa_devices", "account_id", "user_name"), by("iam_users", "account_id", "user_name")),
    ]
    return reduce(DataFrame.union, [links_by_value(a, b) for a, b in pairs])


def resource_name(table: str) -> Column:
    return F.concat(F.lit(f"{table}/"), F.col(RESOURCE_KEYS[table]))


def linked_resource_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group resources that hang together through any chain of links.

    Shows what is affected when one of them is retired.  A group is named
    after its least resource; a resource without links is its own group.
    """
    links = saved(resource_links(spark, data_dir), "resource-links")
    groups = connected_components(links)
    resources = [
        read_table(spark, data_dir, table).select(F.lit(table).alias("table_name"), F.col(key).alias("resource_key"), resource_name(table).alias("node"))
        for table, key in RESOURCE_KEYS.items()
    ]
    every = reduce(DataFrame.union, resources).distinct().join(groups, "node", "left")
    named = saved(every.select("table_name", "resource_key", F.coalesce("component", "node").alias("group_id")), "resource-groups")
    sizes = named.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return named.join(sizes, "group_id").select("table_name", "resource_key", "group_id", "group_size")
