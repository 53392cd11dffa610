"""How devices come back: retention by first day, and active devices over ranges of days from stored sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions import values as V
from shoplens.operators import devices as D
from shoplens.operators import logs as LG
from shoplens.plans.activity import LOG_OBJECTS_SQL
from shoplens.session import run_dir
from shoplens.sources import tables

# 2**14 registers: a standard error of 0.8%.
SKETCH_SIZE = 14
SKETCH_SCHEMA = "sketch binary, log_date date"


def device_retention(spark: SparkSession, base: str) -> DataFrame:
    """For each day's new devices, how many start the app again on each later day.

    One shuffle by device gives its days; all else works on counts per pair of days.
    """
    devices = D.device_days(LG.startup_keys(tables.app_log_lines(spark, base)))
    pairs = devices.select("first_day", F.explode("days").alias("day")).groupBy(
        "first_day", F.date_diff("day", "first_day").alias("days_since")).agg(F.count("*").alias("devices"))
    new = pairs.where("days_since = 0").select("first_day", F.col("devices").alias("new_devices"))
    return pairs.join(new, "first_day").select("first_day", "days_since", "new_devices", "devices",
                                               V.share_pct(F.col("devices"), F.col("new_devices")).alias("pct"))


def store_sketches(startups: DataFrame, path: str) -> None:
    """Write one sketch of active devices per day; the days of ``startups`` replace their stored sketches."""
    (startups.groupBy("log_date").agg(F.hll_sketch_agg("mid", F.lit(SKETCH_SIZE)).alias("sketch")).select("sketch", "log_date")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("log_date").parquet(path))


def active_over(spark: SparkSession, path: str, days: Sequence[int]) -> DataFrame:
    """Estimated devices active in the given numbers of days up to each day, from the stored sketches alone."""
    sketches = spark.read.schema(SKETCH_SCHEMA).parquet(path)
    spans = F.explode(F.array(*[F.lit(n) for n in days])).alias("days")
    span = sketches.agg(F.min("log_date").alias("first"), F.max("log_date").alias("last")).where("first is not null")
    axis = span.select(F.explode(F.sequence("first", "last")).alias("last_day")).select("last_day", spans)
    # A day's sketch counts for the ranges that end on it or soon after it.
    reach = sketches.select("log_date", "sketch", spans).select(
        "days", "sketch", F.explode(F.sequence(F.col("log_date"), F.date_add("log_date", F.col("days") - 1))).alias("last_day"))
    united = reach.groupBy("last_day", "days").agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("est_devices"))
    return axis.join(united, ["last_day", "days"], "left").select("last_day", "days", F.coalesce("est_devices", F.lit(0.0)).alias("est_devices"))


def active_devices_rolling(spark: SparkSession, base: str, days: Sequence[int] = (7, 30), path: str | None = None) -> DataFrame:
    """Devices active in the 7 and 30 days up to each day, from one stored sketch a day."""
    path = path or f"{run_dir(spark, 'device_sketches')}/days"
    store_sketches(LG.startup_keys(tables.app_log_lines(spark, base)), path)
    return active_over(spark, path, days)


DEVICE_RETENTION_SQL = "WITH" + LOG_OBJECTS_SQL + """
, active AS (SELECT DISTINCT mid, log_date, min(log_date) OVER (PARTITION BY mid) AS first_day FROM startups),
sizes AS (SELECT first_day, count(DISTINCT mid) AS new_devices FROM active GROUP BY 1)
SELECT first_day, CAST(log_date - first_day AS INTEGER) AS days_since, any_value(new_devices) AS new_devices, count(*) AS devices,
       floor(1000.0 * count(*) / any_value(new_devices) + 0.5) / 10 AS pct
FROM active JOIN sizes USING (first_day) GROUP BY first_day, log_date
"""
