"""Distributed ranking, over a whole frame or within groups of any size.

A rank over every row must not gather the rows into one task.  The rows are
range-partitioned and sorted on the rank order, numbered inside each
partition, and shifted by the sizes of the partitions before them.  The
partition-size table has one row per partition, so broadcasting it is safe.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.session import shared_dir

_LOW_BITS = (1 << 33) - 1


def global_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """Adds a 1-based row number over the whole frame in ``order``; ties get consecutive numbers."""
    spark = df.sparkSession
    shared_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    numbered = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_row_id", F.monotonically_increasing_id())
    )
    # Both the sizes and the rows must see the same numbering: fix it once.
    stable = numbered.checkpoint(eager=True)
    part = F.shiftright(F.col("_row_id"), 33)
    local = F.col("_row_id").bitwiseAND(F.lit(_LOW_BITS))
    sizes = stable.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (
        stable.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part")
        .withColumn(rank_col, (F.col("_offset") + local + F.lit(1)).cast("bigint"))
        .drop("_part", "_offset", "_row_id")
    )


def rank_within(df: DataFrame, keys: Sequence[str], order: Sequence[Column], rank_col: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """Adds a 1-based row number in ``order`` within each group of equal ``keys`` (nulls are equal).

    The rows are range-partitioned on keys and order together, so a large group
    spreads over many tasks.  A group's share of each partition is one row of
    the offset table, which has at most one row per group and per partition.
    """
    spark = df.sparkSession
    shared_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort = [*[F.col(k).asc_nulls_first() for k in keys], *order]
    stable = (df.repartitionByRange(n, *sort).sortWithinPartitions(*sort)
              .withColumn("_row_id", F.monotonically_increasing_id()).checkpoint(eager=True))
    stable = stable.withColumn("_part", F.shiftright(F.col("_row_id"), 33))
    shares = stable.groupBy(*keys, "_part").agg(F.min("_row_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = shares.select(F.col("_part").alias("_of_part"), *[F.col(k).alias(f"_of_{k}") for k in keys],
                            (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    same = F.col("_part") == F.col("_of_part")
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_of_{k}"))
    return stable.join(offsets, same).withColumn(rank_col, (F.col("_row_id") + F.col("_shift")).cast("bigint")).drop(
        "_row_id", "_part", "_of_part", "_shift", *[f"_of_{k}" for k in keys])
