"""Jobs over the order change feed: totals, hourly series, masking, rejects and the relay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import changefeed as C
from shoplens.operators import devices as D
from shoplens.functions import values as V
from shoplens.plans import DEMO_DAY
from shoplens.sources import tables
from shoplens.streaming import orders as SO

# Order images of inserted order_info rows (each entry once), as DuckDB SQL.
ORDER_IMAGES_SQL = r"""
entries AS (
  SELECT DISTINCT ON (entry_id) entry_id, rows FROM binlog_entries
  WHERE entry_type = 'ROWDATA' AND table_name = 'order_info' AND event_type = 'INSERT'
),
images AS (
  SELECT entry_id, CAST(generate_subscripts(rows, 1) - 1 AS INTEGER) AS row_pos, unnest(rows) AS img FROM entries
),
vals AS (
  SELECT entry_id, row_pos, img,
    (list_filter(img, lambda p: p.name = 'id'))[1].value AS id,
    (list_filter(img, lambda p: p.name = 'create_time'))[1].value AS create_time,
    (list_filter(img, lambda p: p.name = 'total_amount'))[1].value AS total_amount,
    (list_filter(img, lambda p: p.name = 'consignee_tel'))[1].value AS consignee_tel
  FROM images
),
checked AS (
  SELECT *, coalesce(length(id) > 0, false)
        AND coalesce(regexp_full_match(create_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}'), false)
        AND try_strptime(create_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL AS accepted
  FROM vals
),
accepted AS (
  SELECT *, CAST(substr(create_time, 1, 10) AS DATE) AS create_date, substr(create_time, 12, 2) AS create_hour,
         TRY_CAST(total_amount AS DECIMAL(38, 6)) AS amount
  FROM checked WHERE accepted
)
"""

ORDER_AMOUNT_TOTAL_SQL = "WITH" + ORDER_IMAGES_SQL + """
SELECT DATE '__DAY__' AS order_date,
       CAST(coalesce(round(sum(amount) FILTER (WHERE create_date = DATE '__DAY__'), 2), 0) AS DOUBLE) AS order_amount
FROM accepted
"""

ORDER_AMOUNT_BY_HOUR_SQL = "WITH" + ORDER_IMAGES_SQL + """
SELECT create_hour, CAST(coalesce(round(sum(amount), 2), 0) AS DOUBLE) AS order_amount
FROM accepted WHERE create_date = DATE '__DAY__' GROUP BY create_hour
"""

REALTIME_HOUR_ORDER_AMOUNT_SQL = "WITH" + ORDER_IMAGES_SQL + """
, hours AS (SELECT lpad(CAST(h AS VARCHAR), 2, '0') AS hour FROM range(24) t(h))
SELECT hour,
  CAST(coalesce((SELECT round(sum(amount), 2) FROM accepted a WHERE a.create_date = DATE '__DAY__' AND a.create_hour = hours.hour), 0) AS DOUBLE) AS today,
  CAST(coalesce((SELECT round(sum(amount), 2) FROM accepted a WHERE a.create_date = DATE '__DAY__' - 1 AND a.create_hour = hours.hour), 0) AS DOUBLE) AS yesterday
FROM hours
"""

MASK_PHONE_COLUMN_SQL = "WITH" + ORDER_IMAGES_SQL + """
SELECT entry_id, row_pos, id,
  substr((list_filter(img, lambda p: p.name = '__COLUMN__'))[1].value, 1, 3) || '********' AS masked
FROM accepted
"""

ORDER_REJECTS_SQL = "WITH" + ORDER_IMAGES_SQL + """
SELECT entry_id, row_pos, id, create_time FROM checked WHERE NOT accepted
"""

CHANGE_FEED_TO_ORDER_TOPIC_SQL = "WITH" + ORDER_IMAGES_SQL + r"""
, pairs AS (
  SELECT entry_id, row_pos,
    list_transform(list_filter(img, lambda p: p.value IS NOT NULL),
      lambda p: {'k': split_part(p.name, '_', 1) || coalesce(list_aggr(list_transform(string_split(p.name, '_')[2:],
                       lambda w: upper(substr(w, 1, 1)) || substr(w, 2)), 'string_agg', ''), ''),
                 'v': p.value}) AS kv
  FROM images
)
SELECT entry_id, row_pos, CAST(to_json(map_from_entries(list_transform(kv, lambda x: {'key': x.k, 'value': x.v}))) AS VARCHAR) AS value
FROM pairs
"""


def _entries(spark: SparkSession, base: str) -> DataFrame:
    return tables.binlog_entries(spark, base)


def accepted(spark: SparkSession, base: str, orders: DataFrame | None = None) -> DataFrame:
    """Accepted orders from the stored order table, or else from the change feed."""
    return C.accepted_orders(_entries(spark, base)) if orders is None else orders


def order_amount_total(spark: SparkSession, base: str, day: str = DEMO_DAY,
                       orders: DataFrame | None = None) -> DataFrame:
    """Amount of the day's accepted new orders, exact in decimals, rounded to cents.

    Here and in the other figures, ``orders`` is the order table that the
    order stream keeps; with it, the change feed is not read.
    """
    orders = accepted(spark, base, orders).where(F.col("create_date") == F.to_date(F.lit(day)))
    total = orders.agg(F.sum("amount").alias("s"))
    return total.select(
        F.to_date(F.lit(day)).alias("order_date"), F.coalesce(V.cents(F.col("s")), F.lit(0.0)).alias("order_amount")
    )


def order_amount_by_hour(spark: SparkSession, base: str, day: str = DEMO_DAY,
                         orders: DataFrame | None = None) -> DataFrame:
    """Amount of the day's accepted new orders per creation hour."""
    orders = accepted(spark, base, orders).where(F.col("create_date") == F.to_date(F.lit(day)))
    return C.amount_by(orders, "create_hour").select("create_hour", "order_amount")


def realtime_hour_order_amount(spark: SparkSession, base: str, day: str = DEMO_DAY,
                               orders: DataFrame | None = None) -> DataFrame:
    """Hourly order amount for ``day`` and the day before, on all 24 hours."""
    orders = accepted(spark, base, orders)
    d = F.to_date(F.lit(day))
    two_days = orders.where(F.col("create_date").isin(d, F.date_sub(d, 1)))
    per_hour = C.amount_by(two_days, "create_date", "create_hour")
    series = D.hourly_today_vs_yesterday(per_hour, day, "create_date", "create_hour", F.col("order_amount"), 0.0)
    return series.select("hour", F.col("today").cast("double"), F.col("yesterday").cast("double"))


def mask_phone_column(spark: SparkSession, base: str, column: str = "consignee_tel") -> DataFrame:
    """Accepted orders with one text column masked like a phone number (3 characters, then 8 '*')."""
    orders = C.accepted_orders(_entries(spark, base), [column])
    return orders.select("entry_id", "row_pos", "id", V.mask_prefix(F.col(column)).alias("masked"))


def order_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Inserted order images that lack an id or a full creation time."""
    return C.rejected_orders(_entries(spark, base))


def order_topic_messages(spark: SparkSession, base: str) -> DataFrame:
    """Each inserted order image as one camelCase JSON message (the order topic's payload)."""
    return SO.relay_messages(SO.order_images(_entries(spark, base))).drop("logged_date")


def first_order_flags(spark: SparkSession, base: str) -> DataFrame:
    """Every accepted order with 1 if it is its user's first by creation time, else 0.

    The flags join back on the order's own key, so a user with very many orders loads no single task.
    """
    orders = C.accepted_orders(_entries(spark, base), ["user_id"]).select("entry_id", "row_pos", "id", "user_id", "create_time")
    first = F.min(F.struct("create_time", "entry_id", "row_pos")).alias("first")
    firsts = orders.where(F.length("user_id") > 0).groupBy("user_id").agg(first).select(
        "first.entry_id", "first.row_pos", F.lit(1).alias("is_first"))
    return orders.join(firsts, ["entry_id", "row_pos"], "left").select(
        "entry_id", "row_pos", "id", "user_id", "create_time", F.coalesce("is_first", F.lit(0)).alias("is_first_order"))


FIRST_ORDER_FLAGS_SQL = "WITH" + ORDER_IMAGES_SQL + """
, users AS (SELECT *, (list_filter(img, lambda p: p.name = 'user_id'))[1].value AS user_id FROM accepted)
SELECT entry_id, row_pos, id, user_id, create_time,
  CAST(length(user_id) > 0 AND row_number() OVER (PARTITION BY user_id ORDER BY create_time, entry_id, row_pos) = 1 AS INTEGER) AS is_first_order
FROM users
"""
