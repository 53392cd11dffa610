"""Streaming orders from the database change feed.

Entries are delivered at least once.  A copy is equal in every column, so it
is found among the stored rows of its own day, however late it comes; see
``append``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions import timecols as T
from shoplens.functions import values as V
from shoplens.operators import changefeed as C
from shoplens.streaming.append import append_new, appended_by, read_appended, replace_batch

ORDER_COLUMNS = ["entry_id", "row_pos", "id", "user_id", "consignee", "consignee_tel", "order_status",
                 "payment_way", "delivery_address", "province_id", "total_amount", "create_time", "create_date",
                 "create_hour", "create_hour_minute"]
ORDER_TABLE_SCHEMA = (
    "entry_id long, row_pos int, id string, user_id string, consignee string, consignee_tel string, "
    "order_status string, payment_way string, delivery_address string, province_id string, total_amount double, "
    "create_time string, create_hour string, create_hour_minute string, amount " + V.AMOUNT_TYPE + ", create_date date"
)
REJECT_COLUMNS = ["entry_id", "row_pos", "id", "create_time"]
REJECT_SCHEMA = "entry_id long, row_pos int, id string, create_time string, logged_date date"
MESSAGE_SCHEMA = "entry_id long, row_pos int, value string, logged_date date"
HOURLY_SCHEMA = "window_start timestamp, orders long, amount " + V.AMOUNT_TYPE
IMAGE_KEYS = ["entry_id", "row_pos"]


def order_images(entries: DataFrame) -> DataFrame:
    """(entry_id, row_pos, logged_date, image) of inserted order rows, each entry once."""
    inserts = C.order_insert_entries(entries).groupBy("entry_id").agg(F.first(F.struct("logged_at", "rows")).alias("e"))
    return inserts.select("entry_id", F.to_date("e.logged_at").alias("logged_date"), F.posexplode("e.rows").alias("row_pos", "image"))


def accepted_orders(images: DataFrame) -> DataFrame:
    """Accepted orders, phone masked, with the exact ``amount``."""
    names = ["id", "create_time", "total_amount", *C.ORDER_COLUMNS]
    vals = images.select("entry_id", "row_pos", *C.image_columns(names))
    ok = vals.where(C.is_accepted(F.col("id"), F.col("create_time")))
    amount = V.parse_amount(F.col("total_amount"))
    return ok.select(
        "entry_id", "row_pos", "id", "user_id", "consignee",
        V.mask_prefix(F.col("consignee_tel")).alias("consignee_tel"),
        "order_status", "payment_way", "delivery_address", "province_id",
        amount.cast("double").alias("total_amount"),
        "create_time",
        T.text_hour(F.col("create_time")).alias("create_hour"),
        T.text_hour_minute(F.col("create_time")).alias("create_hour_minute"),
        amount.alias("amount"),
        T.text_date(F.col("create_time")).alias("create_date"),
    )


def rejected_orders(images: DataFrame) -> DataFrame:
    vals = images.select("entry_id", "row_pos", *C.image_columns(["id", "create_time"]), "logged_date")
    return vals.where(~C.is_accepted(F.col("id"), F.col("create_time")))


def order_writer(root: str, with_hourly: bool = False):
    """A ``foreachBatch`` function that keeps the order table, its quarantine, and the hourly amounts if wanted."""
    def write(entries: DataFrame, batch_id: int) -> None:
        images = order_images(entries).persist()
        try:
            append_new(accepted_orders(images), f"{root}/orders", ORDER_TABLE_SCHEMA, IMAGE_KEYS, "create_date", batch_id)
            append_new(rejected_orders(images), f"{root}/rejects", REJECT_SCHEMA, IMAGE_KEYS, "logged_date", batch_id)
        finally:
            images.unpersist()
        if with_hourly:
            added = appended_by(entries.sparkSession, f"{root}/orders", ORDER_TABLE_SCHEMA, batch_id)
            replace_batch(hourly_amounts(added), f"{root}/hourly", batch_id)

    return write


def hourly_amounts(orders: DataFrame) -> DataFrame:
    """Order count and exact amount per hour of creation."""
    hour = F.date_trunc("hour", T.text_instant_utc(F.col("create_time")))
    return orders.groupBy(hour.alias("window_start")).agg(F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("amount"))


def read_orders(spark: SparkSession, root: str) -> DataFrame:
    return read_appended(spark, f"{root}/orders", ORDER_TABLE_SCHEMA).select(*ORDER_COLUMNS)


def read_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Orders and amount per creation hour over all batches so far."""
    hours = read_appended(spark, f"{root}/hourly", HOURLY_SCHEMA).groupBy("window_start").agg(
        F.sum("orders").alias("orders"), F.sum("amount").alias("amount"))
    return hours.select("window_start", "orders", F.coalesce(V.cents(F.col("amount")), F.lit(0.0)).alias("order_amount"))


def relay_messages(images: DataFrame) -> DataFrame:
    """(entry_id, row_pos, value, logged_date): order images as camelCase JSON for the order topic."""
    pairs = F.filter(F.col("image"), lambda p: p["value"].isNotNull())
    camel = F.transform(pairs, lambda p: F.struct(V.snake_to_camel(p["name"]).alias("key"), p["value"].alias("value")))
    return images.select("entry_id", "row_pos", F.to_json(F.map_from_entries(camel)).alias("value"), "logged_date")


def relay_writer(path: str, topic_options: dict | None = None):
    """A ``foreachBatch`` function that publishes each order image once.

    The folder at ``path`` holds the messages by day.  With ``topic_options``,
    those that a batch added are then sent to Kafka; a replayed batch sends its own again.
    """
    def write(entries: DataFrame, batch_id: int) -> None:
        append_new(relay_messages(order_images(entries)), path, MESSAGE_SCHEMA, IMAGE_KEYS, "logged_date", batch_id)
        if topic_options:
            added = appended_by(entries.sparkSession, path, MESSAGE_SCHEMA, batch_id)
            added.select(F.lit("order").alias("topic"), "value").write.format("kafka").options(**topic_options).save()

    return write
