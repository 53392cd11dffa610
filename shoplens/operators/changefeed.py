"""Order database change feed.

An entry carries a list of row images; each image is a list of (name, value)
text pairs.  Only inserted ``order_info`` rows are orders.  The feed delivers
entries at least once, so an ``entry_id`` seen again is the same entry and is
counted once.

An order image is accepted when its ``id`` is non-empty and its
``create_time`` is a real 'yyyy-MM-dd HH:mm:ss' time; every other order image
is a reject.  Day and hour labels are read from the text, with no zone shift.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions import timecols as T
from shoplens.functions import values as V

ROW_DATA = "ROWDATA"
ORDER_TABLE = "order_info"
INSERT = "INSERT"
UPDATE = "UPDATE"
DELETE = "DELETE"


def order_insert_entries(entries: DataFrame) -> DataFrame:
    """Inserted order_info entries (markers, other tables, updates and deletes skipped)."""
    return entries.where(
        (F.col("entry_type") == F.lit(ROW_DATA))
        & (F.col("table_name") == F.lit(ORDER_TABLE))
        & (F.col("event_type") == F.lit(INSERT))
    )


def explode_images(entries: DataFrame) -> DataFrame:
    """(entry_id, row_pos, image) for every row image, row_pos from 0."""
    return entries.select("entry_id", F.posexplode("rows").alias("row_pos", "image")).withColumn(
        "row_pos", F.col("row_pos").cast("int")
    )


def changed_images(entries: DataFrame, table: str, events: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """(entry_id, row_pos, image, event_type) for every row image of a table's changes of the given kinds.

    ``keep`` names more columns of the entry to keep.
    """
    wanted = entries.where((F.col("entry_type") == F.lit(ROW_DATA)) & (F.col("table_name") == F.lit(table))
                           & F.col("event_type").isin(list(events)))
    return wanted.select("entry_id", F.posexplode("rows").alias("row_pos", "image"), "event_type", *keep)


def image_value(name: str, image: Column | None = None) -> Column:
    """Text value of the (first) pair called ``name`` in an image; null when absent."""
    image = F.col("image") if image is None else image
    hit = F.filter(image, lambda p: p["name"] == F.lit(name))
    return F.get(hit, 0)["value"]


def image_columns(names: Sequence[str]) -> list[Column]:
    """Pull named values out of the image as columns; a repeated name keeps its first value."""
    return [image_value(n).alias(n) for n in names]


def order_images(entries: DataFrame, names: Sequence[str]) -> DataFrame:
    """Distinct order images (entry_id counted once) with the named values as columns.

    Filters come first so only order inserts are exploded; the dedup shuffle
    carries the narrow (entry_id, row_pos, values) rows, not whole entries.
    Copies of an entry are equal in every column, so a filter on the values
    (a day, for example) is applied before that shuffle.
    """
    wanted = list(dict.fromkeys(["id", "create_time", *names]))
    images = explode_images(order_insert_entries(entries).select("entry_id", "rows"))
    return images.select("entry_id", "row_pos", *image_columns(wanted)).distinct()


def is_accepted(id_col: Column, create_time: Column) -> Column:
    return F.coalesce(F.length(id_col) > 0, F.lit(False)) & T.is_full_datetime(create_time)


def accepted_orders(entries: DataFrame, names: Sequence[str] = ()) -> DataFrame:
    """Accepted order images with create_date, create_hour and amount (exact decimal) added."""
    images = order_images(entries, ["total_amount", *names])
    return images.where(is_accepted(F.col("id"), F.col("create_time"))).select(
        "*",
        T.text_date(F.col("create_time")).alias("create_date"),
        T.text_hour(F.col("create_time")).alias("create_hour"),
        V.parse_amount(F.col("total_amount")).alias("amount"),
    )


def rejected_orders(entries: DataFrame) -> DataFrame:
    """Order images without a non-empty id or a full creation time: entry_id, row_pos, id, create_time."""
    images = order_images(entries, [])
    return images.where(~is_accepted(F.col("id"), F.col("create_time"))).select(
        "entry_id", "row_pos", "id", "create_time"
    )


ORDER_COLUMNS = ["user_id", "consignee", "consignee_tel", "order_status", "payment_way", "delivery_address",
                 "province_id"]


def amount_by(orders: DataFrame, *keys: str | Column) -> DataFrame:
    """Exact decimal sum of amounts per key, rounded to cents, as double (0.0 when all are null)."""
    return orders.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(V.cents(F.sum("amount")), F.lit(0.0)).alias("order_amount"),
    )
