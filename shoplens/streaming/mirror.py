"""A current copy of the order table, and hourly amounts that follow it, kept from the change feed.

Every micro-batch appends the latest image of each order it changes, deletes
included.  Readers take each order's latest image over all batches, so an old
entry that is delivered again undoes nothing.  ``merge_changes`` folds the
batches so far into one, which later readers start from.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions import timecols as T
from shoplens.functions import values as V
from shoplens.operators import changefeed as C
from shoplens.streaming.append import read_appended, replace_batch

AS_GIVEN = ["user_id", "consignee", "order_status", "payment_way", "delivery_address", "province_id", "create_time", "operate_time"]
MIRROR_COLUMNS = ["id", "entry_id", "user_id", "consignee", "consignee_tel", "order_status", "payment_way", "delivery_address",
                  "province_id", "total_amount", "create_time", "operate_time"]
IMAGE_SCHEMA = ("id string, entry_id long, row_pos int, event_type string, consignee_tel string, amount " + V.AMOUNT_TYPE + ", "
                + ", ".join(f"{c} string" for c in AS_GIVEN))
QUARANTINE_SCHEMA = "entry_id long, row_pos int, event_type string"
HOURLY_SCHEMA = f"window_start timestamp, orders long, amount {V.AMOUNT_TYPE}"


def latest_images(images: DataFrame) -> DataFrame:
    """Each order's image with the largest entry_id, then the last position in it."""
    others = [c for c in images.columns if c != "id"]
    newest = F.max_by(F.struct(*others), F.struct("entry_id", "row_pos")).alias("newest")
    return images.groupBy("id").agg(newest).select("id", "newest.*")


def order_changes(entries: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Every inserted, updated or deleted order image, phones masked; ``keep`` names columns of its entry to keep."""
    images = C.changed_images(entries, C.ORDER_TABLE, [C.INSERT, C.UPDATE, C.DELETE], keep)
    return images.select("entry_id", "row_pos", "event_type", *keep, *C.image_columns(["id", *AS_GIVEN]),
                         V.mask_prefix(C.image_value("consignee_tel")).alias("consignee_tel"),
                         V.parse_amount(C.image_value("total_amount")).alias("amount"))


def images_before(spark: SparkSession, root: str, batch_id: int | None = None) -> DataFrame:
    """The latest image of every order, deletes included, over the batches before one, or over all."""
    merged, changes = (read_appended(spark, f"{root}/{name}", IMAGE_SCHEMA) for name in ("merged", "changes"))
    if batch_id is not None:
        merged, changes = (table.where(F.col("batch_id") < batch_id) for table in (merged, changes))
    start = merged.agg(F.max("batch_id")).first()[0]
    if start is not None:
        changes = changes.where(F.col("batch_id") > start).unionByName(merged.where(F.col("batch_id") == start))
    return latest_images(changes.drop("batch_id"))


def merge_changes(spark: SparkSession, root: str) -> None:
    """Fold all batches so far into one table of latest images.  Run it between runs of the stream."""
    last = read_appended(spark, f"{root}/changes", IMAGE_SCHEMA).agg(F.max("batch_id")).first()[0]
    if last is not None:
        replace_batch(images_before(spark, root), f"{root}/merged", last)


def hourly_amounts(images: DataFrame, sign: int = 1) -> DataFrame:
    """Orders and exact amount per creation hour; deleted orders and those without a full creation time don't count."""
    counted = images.where((F.col("event_type") != C.DELETE) & T.is_full_datetime(F.col("create_time")))
    hour = F.date_trunc("hour", T.text_instant_utc(F.col("create_time")))
    return counted.groupBy(hour.alias("window_start")).agg((F.count("*") * sign).alias("orders"), (F.sum("amount") * sign).alias("amount"))


def mirror_writer(root: str, with_hourly: bool = False):
    """A ``foreachBatch`` function that keeps the mirror, its quarantine, and the hourly corrections if wanted.

    A correction takes the old images of the changed orders out of their hours
    and puts the new ones in.  It reads five columns of the mirror.
    """
    def write(entries: DataFrame, batch_id: int) -> None:
        spark = entries.sparkSession
        changes = order_changes(entries).persist()
        try:
            has_id = F.coalesce(F.length("id") > 0, F.lit(False))
            replace_batch(changes.where(~has_id).select("entry_id", "row_pos", "event_type"), f"{root}/quarantine", batch_id)
            replace_batch(latest_images(changes.where(has_id)), f"{root}/changes", batch_id)
        finally:
            changes.unpersist()
        if with_hourly:
            counted = ["id", "entry_id", "row_pos", "event_type", "create_time", "amount"]
            new = read_appended(spark, f"{root}/changes", IMAGE_SCHEMA).where(F.col("batch_id") == batch_id).select(*counted)
            old = images_before(spark, root, batch_id).select(*counted).join(new.select("id"), "id", "left_semi").persist()
            moved = hourly_amounts(latest_images(old.union(new))).union(hourly_amounts(old, -1))
            replace_batch(_summed(moved), f"{root}/hourly", batch_id)
            old.unpersist()

    return write


def _summed(hours: DataFrame) -> DataFrame:
    return hours.groupBy("window_start").agg(F.sum("orders").alias("orders"), F.sum("amount").cast(V.AMOUNT_TYPE).alias("amount"))


def current_orders(spark: SparkSession, root: str) -> DataFrame:
    """The orders that exist now."""
    images = images_before(spark, root).where(F.col("event_type") != C.DELETE)
    return images.withColumn("total_amount", F.col("amount").cast("double")).select(*MIRROR_COLUMNS)


def current_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Orders and amount per creation hour of the orders that exist now."""
    hours = _summed(read_appended(spark, f"{root}/hourly", HOURLY_SCHEMA)).where("orders > 0")
    return hours.select("window_start", "orders", F.coalesce(V.cents(F.col("amount")), F.lit(0.0)).alias("order_amount"))
