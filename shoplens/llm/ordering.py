"""Running sums over sorted groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.tables import stored


def running_sums(df: DataFrame, group: str, order: list[str], value: str) -> DataFrame:
    """Add ``before``: the sum of ``value`` over the rows that sort earlier in the same group.

    The rows are range-sorted by group and order, so a large group spans many
    partitions.  Each partition sums its own rows and adds what the group's
    earlier partitions hold.  A null group is a group.
    """
    parts = stored(df.repartitionByRange(group, *order).withColumn("part", F.spark_partition_id()), "sorted")
    inner = Window.partitionBy("part", group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (parts.groupBy(group, "part").agg(F.sum(value).alias("held"))
               .select(F.col(group).alias("of_group"), F.col("part").alias("of_part"),
                       F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("offset")))
    return (parts.withColumn("within", F.coalesce(F.sum(value).over(inner), F.lit(0)))
            .join(offsets, (F.col("part") == F.col("of_part")) & F.col(group).eqNullSafe(F.col("of_group")))
            .withColumn("before", F.col("within") + F.col("offset"))
            .drop("part", "within", "of_group", "of_part", "offset"))
