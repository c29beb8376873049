"""Jobs over recorded pages of a payment API, read per merchant with the newest change first."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.merge import time_partition
from tidemark.session import read_table, saved

_RECORD = "array<struct<id string, status string, created_at string, updated_at string, payment_id string, amount_money struct<amount bigint, currency string>>>"


def latest_records(pages: DataFrame) -> DataFrame:
    """One row per payment and refund on the pages: its latest copy.

    A record that changed while its merchant was read is met on several pages.
    Copies updated at the same time are settled by the later place.
    """
    body = F.from_json("body", f"payments {_RECORD}, refunds {_RECORD}")
    listed = F.when(F.col("resource") == "payments", body["payments"]).when(F.col("resource") == "refunds", body["refunds"])
    records = pages.select("merchant_id", "resource", "page", F.posexplode(listed).alias("place", "record"))
    order = F.struct(F.col("record.updated_at").try_cast("timestamp"), "page", "place")
    latest = records.groupBy("merchant_id", "resource", F.col("record.id").alias("id")).agg(F.max_by("record", order).alias("record"))
    return latest.select(
        "merchant_id",
        "resource",
        "id",
        "record.status",
        "record.payment_id",
        time_partition(F.col("record.created_at").try_cast("timestamp"), "month").alias("month"),
        "record.amount_money.currency",
        "record.amount_money.amount",
    )


def merchant_settlement_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each merchant's completed payments and refunds per month and currency, and what is left.

    A refund counts in its own month.  ``unmatched_refunds`` are those whose
    payment was on no page.
    """
    records = saved(latest_records(read_table(spark, data_dir, "payment_pages")), "payment-records")
    known = records.where("resource = 'payments'").select("merchant_id", F.col("id").alias("payment_id"), F.lit(True).alias("known"))
    done = records.where("status = 'COMPLETED'")
    refunds = done.where("resource = 'refunds'").join(known, ["merchant_id", "payment_id"], "left")
    both = done.where("resource = 'payments'").withColumn("known", F.lit(True)).unionByName(refunds)
    paid, refunded = F.col("resource") == "payments", F.col("resource") == "refunds"

    def total(which) -> F.Column:
        return F.coalesce(F.sum(F.when(which, F.col("amount"))), F.lit(0))

    report = both.groupBy("merchant_id", "month", "currency").agg(
        F.count_if(paid).alias("payments"),
        total(paid).alias("gross"),
        F.count_if(refunded).alias("refunds"),
        total(refunded).alias("refunded"),
        F.count_if(F.col("known").isNull()).alias("unmatched_refunds"),
    )
    return report.withColumn("net", F.col("gross") - F.col("refunded"))
