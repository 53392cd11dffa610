"""The warehouse's daily sale details, built from the order database's change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions import timecols as T
from shoplens.functions import values as V
from shoplens.operators import changefeed as C
from shoplens.session import run_dir
from shoplens.sources import tables

ORDER_DETAIL, USER = "order_detail", "user_info"
SALE_SCHEMA = ("user_id string, sku_id string, user_gender string, user_age int, user_level string, sku_num long, "
               "order_count long, order_amount double, dt string")
SALE_COLUMNS = ["dt", "user_id", "sku_id", "user_gender", "user_age", "user_level", "sku_num", "order_count", "order_amount"]

# Price times units must fit 38 digits to stay exact.
_PRICE, _UNITS = "decimal(25,12)", "decimal(12,0)"


def _one_image(entries: DataFrame, table: str, events: list[str], names: list[str], pick) -> DataFrame:
    """Per id, the named values of its first (``F.min_by``) or latest (``F.max_by``) image."""
    images = C.changed_images(entries, table, events).select("entry_id", "row_pos", *C.image_columns(["id", *names]))
    return images.where("id is not null").groupBy("id").agg(
        pick(F.struct(*names), F.struct("entry_id", "row_pos")).alias("image")).select("id", "image.*")


def checked_details(entries: DataFrame) -> DataFrame:
    """Every inserted order detail once, with its order's buyer and day, and whether it is a sale."""
    orders = _one_image(entries, C.ORDER_TABLE, [C.INSERT], ["user_id", "create_time"], F.min_by)
    known = orders.where((F.length("user_id") > 0) & T.is_full_datetime(F.col("create_time"))).select(
        F.col("id").alias("order_id"), "user_id", F.substring("create_time", 1, 10).alias("dt"))
    details = C.changed_images(entries, ORDER_DETAIL, [C.INSERT]).select(
        "entry_id", "row_pos", *C.image_columns(["id", "order_id", "sku_id", "sku_num", "order_price"])).distinct()
    units = F.when(F.col("sku_num").rlike(r"^\s*[+-]?[0-9]+\s*$"), F.col("sku_num").try_cast(_UNITS))
    priced = details.withColumns({"units": units, "price": F.col("order_price").try_cast(_PRICE)})
    is_sale = F.col("dt").isNotNull() & (F.length("sku_id") > 0) & F.col("units").isNotNull() & F.col("price").isNotNull()
    return priced.join(known, "order_id", "left").withColumn("is_sale", F.coalesce(is_sale, F.lit(False)))


def sale_details(details: DataFrame, entries: DataFrame) -> DataFrame:
    """Units, orders and amount per day, buyer and product, with the buyer's latest profile."""
    sales = details.where("is_sale").groupBy("dt", "user_id", "sku_id").agg(
        F.sum("units").cast("bigint").alias("sku_num"), F.count_distinct("order_id").alias("order_count"),
        V.cents(F.sum(F.col("price") * F.col("units"))).alias("order_amount"))
    users = _one_image(entries, USER, [C.INSERT, C.UPDATE], ["gender", "user_level", "birthday"], F.max_by)
    day, born = F.to_date("dt"), F.when(F.col("birthday").rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date("birthday", "yyyy-MM-dd"))
    before_birthday = F.date_format(day, "MMdd") < F.date_format(born, "MMdd")
    return sales.join(users.withColumnRenamed("id", "user_id"), "user_id", "left").select(
        "user_id", "sku_id", F.col("gender").alias("user_gender"),
        (F.year(day) - F.year(born) - before_birthday.cast("int")).alias("user_age"),
        "user_level", "sku_num", "order_count", "order_amount", "dt")


def sale_detail_from_orders(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Write the sale-detail table by day, and beside it the order details that are no sale; returns the table.

    An order counts as it was first inserted; later updates, deletes and its
    status don't matter.  A detail is a sale if its order has a buyer and a
    full creation time, and it names a product, a whole number of units and a
    price.  A rerun writes the same table.
    """
    path = path or run_dir(spark, "sale_details")
    entries = tables.binlog_entries(spark, base)
    details = checked_details(entries).persist()
    try:
        (sale_details(details, entries).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("dt").parquet(f"{path}/sales"))
        details.where("not is_sale").select("entry_id", "row_pos", "id", "order_id", "sku_id", "sku_num", "order_price").write.mode(
            "overwrite").parquet(f"{path}/rejects")
    finally:
        details.unpersist()
    return spark.read.schema(SALE_SCHEMA).parquet(f"{path}/sales").select(*SALE_COLUMNS)


SALE_DETAIL_FROM_ORDERS_SQL = r"""
WITH images AS (
  SELECT entry_id, table_name, event_type, generate_subscripts(rows, 1) AS row_pos,
         map_from_entries(list_transform(unnest(rows), lambda p: {'k': p.name, 'v': p.value})) AS v
  FROM (SELECT DISTINCT ON (entry_id) * FROM binlog_entries WHERE entry_type = 'ROWDATA')
),
orders AS (
  SELECT v['id'] AS order_id, v['user_id'] AS user_id, v['create_time'] AS create_time FROM images
  WHERE table_name = 'order_info' AND event_type = 'INSERT'
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY entry_id, row_pos) = 1
),
users AS (
  SELECT v['id'] AS user_id, v['gender'] AS gender, v['user_level'] AS user_level, TRY_CAST(v['birthday'] AS DATE) AS born FROM images
  WHERE table_name = 'user_info' AND event_type IN ('INSERT', 'UPDATE')
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY entry_id DESC, row_pos DESC) = 1
),
sales AS (
  SELECT substr(create_time, 1, 10) AS dt, user_id, v['sku_id'] AS sku_id, order_id, CAST(v['sku_num'] AS BIGINT) AS units,
         CAST(v['order_price'] AS DECIMAL(18, 6)) AS price
  FROM images JOIN orders ON v['order_id'] = order_id
  WHERE table_name = 'order_detail' AND event_type = 'INSERT' AND length(user_id) > 0 AND length(v['sku_id']) > 0
    AND regexp_full_match(create_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AND try_strptime(create_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
    AND regexp_full_match(v['sku_num'], '[+-]?\d+') AND TRY_CAST(v['order_price'] AS DECIMAL(18, 6)) IS NOT NULL
)
SELECT dt, user_id, sku_id, any_value(gender) AS user_gender, CAST(date_sub('year', any_value(born), CAST(dt AS DATE)) AS INTEGER) AS user_age,
       any_value(user_level) AS user_level, CAST(sum(units) AS BIGINT) AS sku_num, count(DISTINCT order_id) AS order_count,
       CAST(round(sum(price * units), 2) AS DOUBLE) AS order_amount
FROM sales LEFT JOIN users USING (user_id) GROUP BY dt, user_id, sku_id
"""
