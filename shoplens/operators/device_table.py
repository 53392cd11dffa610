"""The day-partitioned daily-device table: incremental loads and day backfills.

The table's own (log_date, mid) pairs are the seen set.  A load appends only
pairs the table does not hold yet, so rerunning a load adds nothing.  A
backfill replaces whole day partitions and touches no other day.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions import timecols as TC
from shoplens.operators import devices as D
from shoplens.operators import logs as LG
from shoplens.session import path_exists

LOAD_SCHEMA = T.StructType([
    T.StructField("load_no", T.IntegerType()), T.StructField("mid", T.StringType()),
    T.StructField("line_id", T.LongType()), T.StructField("ts", T.LongType()),
    T.StructField("log_hour", T.StringType()), T.StructField("log_date", T.DateType()),
])
LOAD_COLUMNS = ["load_no", "log_date", "mid", "line_id", "ts", "log_hour"]

DEVICE_SCHEMA = T.StructType([
    T.StructField("mid", T.StringType()), T.StructField("line_id", T.LongType()),
    T.StructField("ts", T.LongType()), T.StructField("log_hour", T.StringType()),
    T.StructField("log_hour_minute", T.StringType()), T.StructField("log_date", T.DateType()),
])
ARCHIVED_SCHEMA = T.StructType([
    T.StructField("mid", T.StringType()), *[T.StructField(name, T.StringType()) for name, _ in LG.STARTUP_FIELDS],
    T.StructField("ts", T.LongType()), T.StructField("log_hour", T.StringType()),
    T.StructField("log_hour_minute", T.StringType()), T.StructField("log_date", T.DateType()),
])
DEVICE_COLUMNS = ["log_date", "mid", "line_id", "ts", "log_hour", "log_hour_minute"]


def read_loads(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LOAD_SCHEMA).parquet(path).select(*LOAD_COLUMNS)


def load_increment(startups: DataFrame, path: str, load_no: int) -> int:
    """Append the load's new (log_date, mid) pairs, each with its earliest line in this load.

    Only the table's days that the load touches are read.  Returns the number of pairs added.
    """
    spark = startups.sparkSession
    firsts = D.first_startup_per_device(startups).select(
        F.lit(load_no).alias("load_no"), "mid", "line_id", "ts", "log_hour", "log_date")
    firsts = firsts.persist()
    try:
        fresh = firsts
        if path_exists(spark, path):
            days = [r.log_date for r in firsts.select("log_date").distinct().collect()]
            fresh = D.drop_seen_devices(firsts, read_loads(spark, path).where(F.col("log_date").isin(days)))
        added = Observation(f"load_{load_no}")
        fresh.observe(added, F.count(F.lit(1)).alias("n")).write.mode("append").partitionBy("log_date").parquet(path)
        return int(added.get["n"])
    finally:
        firsts.unpersist()


def read_devices(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(DEVICE_SCHEMA).parquet(path).select(*DEVICE_COLUMNS)


def backfill_days(startups: DataFrame, days: Sequence[str], path: str) -> None:
    """Replace the given day partitions with the exact earliest-startup rows of those days."""
    rows = D.first_startup_per_device(startups.where(F.col("log_date").isin(*_dates(days))))
    replace_days(rows, DEVICE_SCHEMA, days, path)


def backfill_from_archive(spark: SparkSession, archive: str, days: Sequence[str], path: str) -> None:
    """Replace the given day partitions with the first startups that the collector's text archive holds for them."""
    lines = spark.read.schema("value string, log_date date").text(archive)
    startups = LG.archived_startups(lines.where(F.col("log_date").isin(*_dates(days))))
    first = startups.groupBy("log_date", "mid").agg(F.min(F.struct("ts", *[name for name, _ in LG.STARTUP_FIELDS])).alias("first"))
    rows = first.select("log_date", "mid", "first.*").withColumns({"log_hour": TC.utc_hour(F.col("ts")),
                                                                   "log_hour_minute": TC.utc_hour_minute(F.col("ts"))})
    replace_days(rows, ARCHIVED_SCHEMA, days, path)


def read_archived_devices(spark: SparkSession, path: str, days: Sequence[str]) -> DataFrame:
    rows = spark.read.schema(ARCHIVED_SCHEMA).parquet(path).where(F.col("log_date").isin(*_dates(days)))
    return rows.select("log_date", *[c for c in ARCHIVED_SCHEMA.names if c != "log_date"])


def _dates(days: Sequence[str]) -> list[Column]:
    return [F.to_date(F.lit(d)) for d in days]


def replace_days(rows: DataFrame, schema: T.StructType, days: Sequence[str], path: str) -> None:
    """Replace the given partitions of a table by ``log_date``; all ``rows`` are on those days.

    Days with rows are replaced by a dynamic partition overwrite.  A given day
    with no rows must end up empty, which a dynamic overwrite cannot express,
    so it gets a static-partition overwrite with no rows.
    """
    spark = rows.sparkSession
    # The days the rows fill are observed during the write, so the rows are computed once.
    filled = Observation("backfilled_days")
    (rows.select(*schema.names).observe(filled, F.collect_set(F.date_format("log_date", "yyyy-MM-dd")).alias("days"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("log_date").parquet(path))
    refilled = set(filled.get["days"] or [])
    present = {r.log_date.isoformat() for r in spark.read.schema(schema).parquet(path)
               .where(F.col("log_date").isin(*_dates(days))).select("log_date").distinct().collect()}
    stale = sorted(present - refilled)
    if not stale:
        return
    name = f"device_days_{uuid.uuid4().hex}"
    spark.sql(f"CREATE TABLE {name} ({', '.join(f'{f.name} {f.dataType.simpleString()}' for f in schema)}) "
              f"USING parquet PARTITIONED BY (log_date) LOCATION '{path}'")
    nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()})" for f in schema if f.name != "log_date")
    try:
        for day in stale:
            spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION (log_date = DATE '{day}') SELECT {nothing} WHERE false")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
