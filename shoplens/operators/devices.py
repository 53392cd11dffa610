"""Daily active devices.

A device (``mid``) is active on a UTC day when it has a startup line that
day.  Its first startup of the day is the earliest by ``received_at``, ties
by the smallest ``line_id``.

Dedup is an aggregate keyed by (log_date, mid) whose value is the minimum of
a struct that starts with the ordering fields.  Unlike a window over the
group, the aggregate combines rows map-side before the shuffle, so a device
that posts a third of all lines costs one row per map task.  (A struct
buffer makes it a sort-based aggregate; counting jobs that need only the
first time use a plain min, a hash aggregate.)
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions import timecols as T

DAY_KEYS = ["log_date", "mid"]


def first_startup_per_device(startups: DataFrame, payload: Sequence[str] = ()) -> DataFrame:
    """One row per (log_date, mid): the earliest startup, with line_id, ts, hour labels and ``payload``."""
    first = F.min(F.struct("received_at", "line_id", "ts", *payload)).alias("first")
    return (
        startups.groupBy(*DAY_KEYS)
        .agg(first)
        .select(
            *DAY_KEYS,
            F.col("first.line_id").alias("line_id"),
            *[F.col(f"first.{c}").alias(c) for c in payload],
            F.col("first.ts").alias("ts"),
            T.utc_hour(F.col("first.ts")).alias("log_hour"),
            T.utc_hour_minute(F.col("first.ts")).alias("log_hour_minute"),
        )
    )


def first_hour_per_device(startups: DataFrame) -> DataFrame:
    """Narrow dedup for hourly counts: (log_date, mid, log_hour) of the first startup.

    Only the earliest time matters here, so the aggregate is a plain min of a
    timestamp: a hash aggregate with a fixed-width buffer.
    """
    first = F.min("received_at").alias("first")
    return startups.groupBy(*DAY_KEYS).agg(first).select(
        *DAY_KEYS, T.utc_hour(T.epoch_ms(F.col("first"))).alias("log_hour")
    )


def devices_per_day(startups: DataFrame) -> DataFrame:
    """(log_date, dau): distinct devices per day, pre-aggregated on (log_date, mid)."""
    return startups.select(*DAY_KEYS).distinct().groupBy("log_date").agg(F.count(F.lit(1)).alias("dau"))


def first_day_per_device(startups: DataFrame) -> DataFrame:
    """(mid, first_day): the earliest day each device was ever active."""
    return startups.groupBy("mid").agg(F.min("log_date").alias("first_day"))


def device_days(startups: DataFrame) -> DataFrame:
    """(mid, first_day, days): each device's first active day and the set of days it was active.

    One shuffle by device serves both daily active counts and new-device
    counts.  A device's day set is bounded by the calendar span of the data.
    """
    return startups.groupBy("mid").agg(
        F.min("log_date").alias("first_day"), F.collect_set("log_date").alias("days")
    )


def new_devices_per_day(startups: DataFrame) -> DataFrame:
    """(log_date, new_devices): devices whose first ever startup day is that day."""
    return (
        first_day_per_device(startups)
        .groupBy(F.col("first_day").alias("log_date"))
        .agg(F.count(F.lit(1)).alias("new_devices"))
    )


def on_day(spark: SparkSession, day: str, value: DataFrame, col: str) -> DataFrame:
    """One row (log_date = day, col): the value for that day, 0 when the day has none."""
    d = F.to_date(F.lit(day))
    one = spark.range(1).select(d.alias("log_date"))
    return one.join(value.where(F.col("log_date") == d), "log_date", "left").select(
        "log_date", F.coalesce(F.col(col), F.lit(0)).cast("bigint").alias(col)
    )


def hours_of_day() -> list[str]:
    return [f"{h:02d}" for h in range(24)]


def hourly_today_vs_yesterday(first_hours: DataFrame, day: str, day_col: str, hour_col: str,
                              value: Column, zero) -> DataFrame:
    """24 rows (hour, today, yesterday) from rows labelled with a day and an hour.

    One scan of the two days, one conditional aggregate per hour, then a
    left join onto the fixed 24-hour axis so empty hours appear with ``zero``.
    """
    d = F.to_date(F.lit(day))
    prev = F.date_sub(d, 1)
    two_days = first_hours.where(F.col(day_col).isin(d, prev))
    per_hour = two_days.groupBy(F.col(hour_col).alias("hour")).agg(
        F.sum(F.when(F.col(day_col) == d, value)).alias("today"),
        F.sum(F.when(F.col(day_col) == prev, value)).alias("yesterday"),
    )
    spark = first_hours.sparkSession
    axis = spark.range(24).select(F.lpad(F.col("id").cast("string"), 2, "0").alias("hour"))
    return axis.join(F.broadcast(per_hour), "hour", "left").select(
        "hour",
        F.coalesce(F.col("today"), F.lit(zero)).alias("today"),
        F.coalesce(F.col("yesterday"), F.lit(zero)).alias("yesterday"),
    )


def drop_seen_devices(batch: DataFrame, seen: DataFrame) -> DataFrame:
    """Rows whose (log_date, mid) is not in the seen set (a left anti join; AQE picks the strategy)."""
    return batch.join(seen.select(*DAY_KEYS), DAY_KEYS, "left_anti")
