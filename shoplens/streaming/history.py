"""Every version of every order with the time it held, kept from the change feed in successive loads.

A load appends its own versions, and again each stored version whose next
change it brings.  The next change of a version can only move closer, so
readers take the closest one: loads may bring entries in any order, and a load
run again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.operators import changefeed as C
from shoplens.streaming.append import read_appended, replace_batch
from shoplens.streaming.mirror import IMAGE_SCHEMA, QUARANTINE_SCHEMA, order_changes

NEXT = "next struct<entry_id: long, row_pos: int, logged_at: timestamp>"
VERSION_SCHEMA = f"{IMAGE_SCHEMA}, logged_at timestamp, {NEXT}"
PLACE = ["entry_id", "row_pos"]
HISTORY_COLUMNS = ["id", "entry_id", "row_pos", "valid_from", "next_entry_id", "valid_to", "user_id", "consignee", "consignee_tel",
                   "order_status", "payment_way", "delivery_address", "province_id", "total_amount", "create_time", "operate_time"]


def _closest(versions: DataFrame) -> DataFrame:
    """Each version once, with the closest of its next changes."""
    others = [c for c in versions.columns if c not in [*PLACE, "next"]]
    return versions.groupBy(*PLACE).agg(F.first(F.struct(*others)).alias("image"), F.min("next").alias("next")).select(
        *PLACE, "image.*", "next")


def history_writer(root: str):
    """A ``foreachBatch`` function that adds a batch of feed entries to the history under ``root``.

    Only the orders that the batch changes are compared with their stored versions.
    """
    def write(entries: DataFrame, batch_id: int) -> None:
        spark = entries.sparkSession
        changes = order_changes(entries, ["logged_at"]).persist()
        try:
            has_id = F.coalesce(F.length("id") > 0, F.lit(False))
            replace_batch(changes.where(~has_id).select("entry_id", "row_pos", "event_type").distinct(), f"{root}/quarantine", batch_id)
            new = changes.where(has_id)
            stored = read_appended(spark, f"{root}/versions", VERSION_SCHEMA).where(F.col("batch_id") < batch_id).drop("batch_id")
            touched = stored.join(new.select("id").distinct(), "id", "left_semi").withColumn("is_stored", F.lit(True))
            both = touched.unionByName(new, allowMissingColumns=True)
            known = _closest(both.drop("is_stored")).join(
                touched.groupBy(*PLACE).agg(F.min("next").alias("stored_next"), F.lit(True).alias("is_stored")), PLACE, "left")
            following = F.lead(F.struct(*PLACE, "logged_at")).over(Window.partitionBy("id").orderBy(*PLACE))
            linked = known.withColumn("next", following)
            changed = F.col("is_stored").isNull() | ~F.col("next").eqNullSafe(F.col("stored_next"))
            replace_batch(linked.where(changed).drop("stored_next", "is_stored"), f"{root}/versions", batch_id)
        finally:
            changes.unpersist()

    return write


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """All versions; a deletion ends the version before it and is none itself."""
    versions = _closest(read_appended(spark, f"{root}/versions", VERSION_SCHEMA).drop("batch_id"))
    return versions.where(F.col("event_type") != C.DELETE).select(
        "*", F.col("logged_at").alias("valid_from"), F.col("next.entry_id").alias("next_entry_id"),
        F.col("next.logged_at").alias("valid_to"), F.col("amount").cast("double").alias("total_amount")).select(*HISTORY_COLUMNS)


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Changes without an order id."""
    return read_appended(spark, f"{root}/quarantine", QUARANTINE_SCHEMA).drop("batch_id").distinct()
