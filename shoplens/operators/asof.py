"""The last value known at each row's time, for keys of any size.

A window over a whole key would bring all rows of a busy device or user to one
task.  Here each hour of a key is a group of its own, and only one row an hour
is looked at to carry the last value over from earlier hours.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.session import shared_dir


def with_last_known(rows: DataFrame, key: str, time: str, ties: Sequence[str], value: Column, name: str) -> DataFrame:
    """Adds ``name``: the last non-null ``value`` of the same key up to and including the row.

    Rows are ordered by ``time``, then ``ties``.  Keys and times must not be null.
    """
    hour, order = F.date_trunc("hour", F.col(time)), F.struct(time, *ties)
    shared_dir(rows.sparkSession)
    # The rows are read twice, and what they come from (raw log lines, say) only once.
    rows = rows.withColumn("_hour", hour).withColumn("_value", value).checkpoint()
    so_far = Window.partitionBy(key, "_hour").orderBy(time, *ties).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(key).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = rows.groupBy(key, "_hour").agg(F.max_by("_value", F.when(F.col("_value").isNotNull(), order)).alias("_end"))
    # One row per key and hour grows with the input, but Spark takes rows from parsed logs for few and would broadcast them.
    carried = hours.select(key, "_hour", F.last("_end", ignorenulls=True).over(earlier).alias("_carried")).hint("merge")
    return (rows.withColumn(name, F.last("_value", ignorenulls=True).over(so_far)).join(carried, [key, "_hour"])
            .withColumn(name, F.coalesce(name, "_carried")).drop("_hour", "_value", "_carried"))
