"""Streaming daily active devices and their live hourly counts.

A device is emitted once for each UTC day, from the earliest startup line of
the micro-batch that first brings it.  Lines may come in any order and however
late; see ``append`` for how closed days are remembered without stream state.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions import logs as L
from shoplens.operators import devices as D
from shoplens.operators import logs as LG
from shoplens.streaming.append import append_new, appended_by, read_appended, replace_batch

DEVICE_COLUMNS = ["log_date", "mid", "uid", "os", "area", "ch", "vs", "app_id", "ts", "log_hour", "log_hour_minute"]
DEVICE_TABLE_SCHEMA = (
    "mid string, uid string, os string, area string, ch string, vs string, app_id string, ts long, "
    "log_hour string, log_hour_minute string, log_date date"
)
HOURLY_SCHEMA = "window_start timestamp, devices long"
UNUSABLE_SCHEMA = "value string"


def device_writer(root: str, with_hourly: bool = False, on_counts: Callable[[int, int, int], None] | None = None):
    """A ``foreachBatch`` function that keeps the daily-device table, and the hourly counts if wanted.

    ``on_counts`` is told the batch id, the startup lines taken in and the devices emitted.
    """
    def write(lines: DataFrame, batch_id: int) -> None:
        startups = LG.startup_rows(lines)
        if on_counts:
            startups = startups.persist()
            rows_in = startups.count()
        firsts = D.first_startup_per_device(startups, ["uid", "os", "area", "ch", "vs", "app_id"]).select(*DEVICE_COLUMNS)
        rows_out = append_new(firsts, f"{root}/devices", DEVICE_TABLE_SCHEMA, D.DAY_KEYS, "log_date", batch_id)
        if on_counts:
            startups.unpersist()
            on_counts(batch_id, rows_in, rows_out)
        if with_hourly:
            replace_batch(hourly_new_devices(appended_by(lines.sparkSession, f"{root}/devices", DEVICE_TABLE_SCHEMA, batch_id)),
                          f"{root}/hourly", batch_id)

    return write


def topic_device_writer(root: str):
    """The same from the collector's startup messages; those without a usable ``mid`` go to quarantine."""
    write_devices = device_writer(root)

    def write(messages: DataFrame, batch_id: int) -> None:
        unusable = LG.parse_lines(lines_from_messages(messages).withColumn("value", F.col("body"))).where(~L.is_startup(F.col("obj")))
        replace_batch(unusable.select("value"), f"{root}/quarantine", batch_id)
        write_devices(lines_from_messages(messages), batch_id)

    return write


def lines_from_messages(messages: DataFrame) -> DataFrame:
    """Topic messages as log lines (line_id, received_at, body).

    The collector has replaced ``ts`` with the server time, so that is the
    line's time.  Messages carry no line id.
    """
    ts = F.get_json_object("value", "$.ts").cast("long")
    return messages.select(F.lit(None).cast("long").alias("line_id"), F.timestamp_millis(ts).alias("received_at"),
                           F.col("value").alias("body"))


def hourly_new_devices(devices: DataFrame) -> DataFrame:
    """Per UTC hour: devices whose emitted row falls in it."""
    hour = F.timestamp_millis(F.floor(F.col("ts") / 3_600_000) * 3_600_000)
    return devices.groupBy(hour.alias("window_start")).agg(F.count(F.lit(1)).alias("devices"))


def read_device_table(spark: SparkSession, root: str) -> DataFrame:
    return read_appended(spark, f"{root}/devices", DEVICE_TABLE_SCHEMA).select(*DEVICE_COLUMNS)


def read_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Newly active devices per hour over all batches so far."""
    return read_appended(spark, f"{root}/hourly", HOURLY_SCHEMA).groupBy("window_start").agg(F.sum("devices").alias("devices"))
