"""A dashboard refresh answered from stored tables: devices and orders by day, and their hourly summaries."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions import values as V
from shoplens.operators import changefeed as C
from shoplens.operators import devices as D
from shoplens.operators import logs as LG
from shoplens.plans import DEMO_DAY
from shoplens.plans.activity import LOG_OBJECTS_SQL
from shoplens.plans.orders import ORDER_IMAGES_SQL
from shoplens.session import run_dir
from shoplens.sources import tables

DEVICES_SCHEMA = "mid string, log_hour string, log_date date"
ORDERS_SCHEMA = f"entry_id long, row_pos int, create_hour string, amount {V.AMOUNT_TYPE}, create_date date"
HOURS_SCHEMA = f"metric string, hour string, value {V.AMOUNT_TYPE}, day date"


def _replace_days(rows: DataFrame, path: str, day: str) -> None:
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(day).parquet(path)


def store_days(spark: SparkSession, base: str, root: str) -> None:
    """Store devices and orders by day from the raw tables, and summarise every stored day."""
    firsts = D.first_hour_per_device(LG.startup_keys(tables.app_log_lines(spark, base)))
    _replace_days(firsts.select("mid", "log_hour", "log_date"), f"{root}/devices", "log_date")
    orders = C.accepted_orders(tables.binlog_entries(spark, base))
    _replace_days(orders.select("entry_id", "row_pos", "create_hour", "amount", "create_date"), f"{root}/orders", "create_date")
    summarise(spark, root)


def summarise(spark: SparkSession, root: str, days: Sequence[str] | None = None) -> None:
    """Recompute the hourly summaries of the given days, or of all, from the stored tables.

    Run it for the days that a load has changed; other days keep their summaries.
    """
    devices = spark.read.schema(DEVICES_SCHEMA).parquet(f"{root}/devices").select(
        F.lit("dau").alias("metric"), F.col("log_hour").alias("hour"), F.lit(1).cast(V.AMOUNT_TYPE).alias("value"), F.col("log_date").alias("day"))
    orders = spark.read.schema(ORDERS_SCHEMA).parquet(f"{root}/orders").select(
        F.lit("orderAmount").alias("metric"), F.col("create_hour").alias("hour"), F.col("amount").alias("value"), F.col("create_date").alias("day"))
    rows = devices.union(orders)
    if days is not None:
        rows = rows.where(F.col("day").isin([dt.date.fromisoformat(d) for d in days]))
    hours = rows.groupBy("metric", "hour", "day").agg(F.sum("value").cast(V.AMOUNT_TYPE).alias("value"))
    _replace_days(hours.select("metric", "hour", "value", "day"), f"{root}/hours", "day")


def refresh(spark: SparkSession, root: str, day: str) -> DataFrame:
    """The dashboard's three figures for a day, with the hourly series of that day and the day before.

    Hours come from the summaries.  New devices are those of the day that no
    earlier stored day holds; this reads only the device table's names and days.
    """
    today = dt.date.fromisoformat(day)
    series = {"today": today, "yesterday": today - dt.timedelta(days=1)}
    hours = spark.read.schema(HOURS_SCHEMA).parquet(f"{root}/hours").where(F.col("day").isin(list(series.values())))

    def value(hour: str, on: dt.date) -> Column:
        return F.coalesce(F.round(F.sum(F.when((F.col("hour") == hour) & (F.col("day") == on), F.col("value"))), 2), F.lit(0)).cast("double")

    metrics = spark.createDataFrame([(1, "dau"), (3, "orderAmount")], "pos int, id string")
    total = F.coalesce(V.cents(F.sum(F.when(F.col("day") == today, F.col("value")))), F.lit(0.0))
    figures = metrics.join(hours, F.col("id") == F.col("metric"), "left").groupBy("pos", "id").agg(
        total.alias("value"), *[F.array(*[value(h, on) for h in D.hours_of_day()]).alias(name) for name, on in series.items()])
    devices = spark.read.schema(DEVICES_SCHEMA).parquet(f"{root}/devices").select("mid", "log_date")
    new = devices.where(F.col("log_date") == today).join(devices.where(F.col("log_date") < today), "mid", "left_anti")
    nothing = F.lit(None).cast("array<double>")
    return figures.union(new.agg(F.count("*").cast("double").alias("value")).select(
        F.lit(2), F.lit("mid"), "value", nothing, nothing))


def dashboard_refresh(spark: SparkSession, base: str, day: str = DEMO_DAY) -> DataFrame:
    """Store the day tables of a base folder and answer one dashboard refresh from them."""
    root = run_dir(spark, "dashboard")
    store_days(spark, base, root)
    return refresh(spark, root, day)


DASHBOARD_REFRESH_SQL = "WITH" + LOG_OBJECTS_SQL + "," + ORDER_IMAGES_SQL + """
, hours AS (SELECT lpad(CAST(h AS VARCHAR), 2, '0') AS hour FROM range(24) t(h)),
days AS (SELECT DATE '__DAY__' AS day UNION ALL SELECT DATE '__DAY__' - 1),
series AS (
  SELECT day,
    list(CAST((SELECT count(*) FROM firsts WHERE log_date = day AND log_hour = hour) AS DOUBLE) ORDER BY hour) AS devices,
    list(CAST(coalesce((SELECT round(sum(amount), 2) FROM accepted WHERE create_date = day AND create_hour = hour), 0) AS DOUBLE) ORDER BY hour) AS amounts
  FROM days, hours GROUP BY day
),
today AS (SELECT * FROM series WHERE day = DATE '__DAY__'),
yesterday AS (SELECT * FROM series WHERE day < DATE '__DAY__')
SELECT 1 AS pos, 'dau' AS id, CAST(list_sum(today.devices) AS DOUBLE) AS value, today.devices AS today, yesterday.devices AS yesterday FROM today, yesterday
UNION ALL SELECT 2, 'mid', (SELECT count(*) FROM (SELECT mid FROM startups GROUP BY mid HAVING min(log_date) = DATE '__DAY__')), NULL, NULL
UNION ALL SELECT 3, 'orderAmount', CAST(round(list_sum(today.amounts), 2) AS DOUBLE), today.amounts, yesterday.amounts FROM today, yesterday
"""
