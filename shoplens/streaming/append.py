"""Appending what a stream brings to a table by day, each key once and however late.

The stored table is the only memory of what was seen.  A micro-batch is
compared with the stored partitions of its own days, so a closed day costs
nothing until a late row arrives for it, and no row is dropped for being late.
Each batch writes partitions of its own, which a replay after a failure
replaces: the table is exactly-once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shoplens.session import path_exists


def read_appended(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table with its batch_id column; empty where nothing was written yet."""
    schema = f"{schema}, batch_id long"
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def replace_batch(rows: DataFrame, path: str, batch_id: int, partitions: Sequence[str] = ()) -> None:
    """Write a batch's rows to partitions of its own, in place of what the same batch wrote before."""
    (rows.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*partitions, "batch_id").parquet(path))


def append_new(rows: DataFrame, path: str, schema: str, keys: Sequence[str], day: str, batch_id: int) -> int:
    """Append the rows whose key the table does not hold on their day; returns how many there are.

    ``rows`` holds each key once.  Copies of a row must agree on ``day``.
    """
    spark = rows.sparkSession
    rows = rows.persist()
    try:
        days = [r[0] for r in rows.select(day).distinct().collect()]
        seen = read_appended(spark, path, schema).where(F.col(day).isin(days) & (F.col("batch_id") < batch_id))
        added = Observation()
        replace_batch(rows.join(seen.select(*keys), list(keys), "left_anti").observe(added, F.count(F.lit(1)).alias("n")),
                      path, batch_id, [day])
        return int(added.get["n"] or 0)
    finally:
        rows.unpersist()


def appended_by(spark: SparkSession, path: str, schema: str, batch_id: int) -> DataFrame:
    """The rows that one batch appended."""
    return read_appended(spark, path, schema).where(F.col("batch_id") == batch_id)
