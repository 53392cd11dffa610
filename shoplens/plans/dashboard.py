"""Dashboard figures that combine devices and orders: headline totals and hourly history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions import values as V
from shoplens.operators import changefeed as C
from shoplens.operators import devices as D
from shoplens.operators import logs as LG
from shoplens.plans import DEMO_DAY
from shoplens.plans.activity import LOG_OBJECTS_SQL
from shoplens.plans.orders import ORDER_IMAGES_SQL, accepted
from shoplens.sources import tables

REALTIME_TOTAL_SQL = "WITH" + LOG_OBJECTS_SQL + "," + ORDER_IMAGES_SQL + """
, first_days AS (SELECT mid, min(log_date) AS first_day FROM startups GROUP BY mid)
SELECT * FROM (VALUES
  (1, 'dau', 'active_devices',
     CAST((SELECT count(DISTINCT mid) FROM startups WHERE log_date = DATE '__DAY__') AS DOUBLE)),
  (2, 'mid', 'new_devices',
     CAST((SELECT count(*) FROM first_days WHERE first_day = DATE '__DAY__') AS DOUBLE)),
  (3, 'orderAmount', 'order_amount',
     CAST(coalesce((SELECT round(sum(amount), 2) FROM accepted WHERE create_date = DATE '__DAY__'), 0) AS DOUBLE))
) t(pos, id, name, value)
"""

DAILY_TOTALS_ALL_DAYS_SQL = "WITH" + LOG_OBJECTS_SQL + "," + ORDER_IMAGES_SQL + """
, first_days AS (SELECT mid, min(log_date) AS first_day FROM startups GROUP BY mid),
dau AS (SELECT log_date AS day, count(DISTINCT mid) AS dau FROM startups GROUP BY 1),
new AS (SELECT first_day AS day, count(*) AS new_devices FROM first_days GROUP BY 1),
ord AS (SELECT create_date AS day, count(*) AS orders, round(sum(amount), 2) AS amt FROM accepted GROUP BY 1),
days AS (SELECT day FROM dau UNION SELECT day FROM ord)
SELECT days.day, coalesce(dau.dau, 0) AS dau, coalesce(new.new_devices, 0) AS new_devices,
       coalesce(ord.orders, 0) AS orders, CAST(coalesce(ord.amt, 0) AS DOUBLE) AS order_amount
FROM days LEFT JOIN dau USING (day) LEFT JOIN new USING (day) LEFT JOIN ord USING (day)
"""

HOURLY_HISTORY_ALL_DAYS_SQL = "WITH" + LOG_OBJECTS_SQL + "," + ORDER_IMAGES_SQL + """
, dev AS (SELECT log_date AS day, log_hour AS hour, count(*) AS devices FROM firsts GROUP BY 1, 2),
ord AS (SELECT create_date AS day, create_hour AS hour, round(sum(amount), 2) AS amt FROM accepted GROUP BY 1, 2),
days AS (SELECT DISTINCT log_date AS day FROM startups UNION SELECT DISTINCT create_date FROM accepted),
grid AS (SELECT day, lpad(CAST(h AS VARCHAR), 2, '0') AS hour FROM days, range(24) t(h))
SELECT grid.day, grid.hour, coalesce(dev.devices, 0) AS devices, CAST(coalesce(ord.amt, 0) AS DOUBLE) AS order_amount
FROM grid LEFT JOIN dev USING (day, hour) LEFT JOIN ord USING (day, hour)
"""


def _device_days(spark: SparkSession, base: str, devices: DataFrame | None) -> DataFrame:
    """(mid, first_day, days): one parse and one shuffle that both device figures derive from."""
    return D.device_days(LG.startup_keys(tables.app_log_lines(spark, base)) if devices is None else devices)


def _labelled(pos: int, id_: str, name: str, value: str) -> Column:
    return F.struct(F.lit(pos).alias("pos"), F.lit(id_).alias("id"), F.lit(name).alias("name"),
                    F.col(value).cast("double").alias("value"))


def realtime_total(spark: SparkSession, base: str, day: str = DEMO_DAY, devices: DataFrame | None = None,
                   orders: DataFrame | None = None) -> DataFrame:
    """Headline figures for ``day``: active devices, new devices and order amount, in the dashboard's order.

    Both device figures come from one pass over the per-device summary.  Given
    the stored tables of daily ``devices`` and ``orders``, this and the two
    histories read those instead of the raw lines and the change feed.
    """
    d = F.to_date(F.lit(day))
    devices = _device_days(spark, base, devices).agg(
        F.count_if(F.array_contains("days", d)).alias("dau"),
        F.count_if(F.col("first_day") == d).alias("new_devices"),
    )
    device_rows = devices.select(F.explode(F.array(
        _labelled(1, "dau", "active_devices", "dau"),
        _labelled(2, "mid", "new_devices", "new_devices"),
    )).alias("r")).select("r.*")
    orders = accepted(spark, base, orders).where(F.col("create_date") == d)
    amount = orders.agg(F.coalesce(V.cents(F.sum("amount")), F.lit(0.0)).alias("value")).select(
        F.lit(3).alias("pos"), F.lit("orderAmount").alias("id"), F.lit("order_amount").alias("name"), "value")
    return device_rows.unionByName(amount)


def daily_totals_all_days(spark: SparkSession, base: str, devices: DataFrame | None = None,
                          orders: DataFrame | None = None) -> DataFrame:
    """The three headline figures (plus the order count) for every day in the data."""
    per_device_day = _device_days(spark, base, devices).select(F.explode("days").alias("day"), "first_day")
    devices = per_device_day.groupBy("day").agg(
        F.count(F.lit(1)).alias("dau"), F.count_if(F.col("day") == F.col("first_day")).alias("new_devices"))
    orders = accepted(spark, base, orders)
    per_day = C.amount_by(orders, F.col("create_date").alias("day"))
    # Both inputs hold one row per day, so this join is small.
    joined = devices.join(per_day, "day", "full")
    return joined.select(
        "day",
        F.coalesce("dau", F.lit(0)).cast("bigint").alias("dau"),
        F.coalesce("new_devices", F.lit(0)).cast("bigint").alias("new_devices"),
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("order_amount", F.lit(0.0)).alias("order_amount"),
    )


def hourly_history_all_days(spark: SparkSession, base: str, devices: DataFrame | None = None,
                            orders: DataFrame | None = None) -> DataFrame:
    """Devices first active and order amount per UTC hour, all 24 hours of every day in the data."""
    if devices is None:
        devices = D.first_hour_per_device(LG.startup_keys(tables.app_log_lines(spark, base)))
    devices = (
        devices.groupBy(F.col("log_date").alias("day"), F.col("log_hour").alias("hour"))
        .agg(F.count(F.lit(1)).alias("devices"))
    )
    orders = accepted(spark, base, orders)
    amounts = C.amount_by(orders, F.col("create_date").alias("day"), F.col("create_hour").alias("hour"))
    days = devices.select("day").unionByName(amounts.select("day")).distinct()
    grid = days.select("day", F.explode(F.array(*[F.lit(h) for h in D.hours_of_day()])).alias("hour"))
    return grid.join(devices, ["day", "hour"], "left").join(amounts, ["day", "hour"], "left").select(
        "day", "hour",
        F.coalesce("devices", F.lit(0)).cast("bigint").alias("devices"),
        F.coalesce("order_amount", F.lit(0.0)).alias("order_amount"),
    )


def realtime_hour(spark: SparkSession, base: str, metric: str, day: str = DEMO_DAY) -> DataFrame:
    """The dashboard's hourly chart by metric id: ``dau`` or ``orderAmount``; other ids are an error."""
    from shoplens.plans.activity import realtime_hour_dau
    from shoplens.plans.orders import realtime_hour_order_amount

    charts = {"dau": realtime_hour_dau, "orderAmount": realtime_hour_order_amount}
    if metric not in charts:
        raise ValueError(f"unknown hourly metric {metric!r}; expected one of {sorted(charts)}")
    return charts[metric](spark, base, day)
