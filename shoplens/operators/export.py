"""Typed export of the warehouse sale-detail table to the day-partitioned search table."""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions import text as X
from shoplens.functions import values as V

SEARCH_TABLE_SCHEMA = T.StructType(
    [T.StructField("user_id", T.StringType()), T.StructField("sku_id", T.StringType()),
     T.StructField("user_gender", T.StringType()), T.StructField("user_age", T.IntegerType()),
     T.StructField("user_level", T.StringType()), T.StructField("order_price", T.DoubleType()),
     T.StructField("sku_name", T.StringType()), T.StructField("sku_tm_id", T.StringType())]
    + [T.StructField(f"sku_category{i}_id", T.StringType()) for i in (1, 2, 3)]
    + [T.StructField(f"sku_category{i}_name", T.StringType()) for i in (1, 2, 3)]
    + [T.StructField("spu_id", T.StringType()), T.StructField("sku_num", T.LongType()),
       T.StructField("order_count", T.LongType()), T.StructField("order_amount", T.DoubleType()),
       T.StructField("dt", T.StringType())]
)
SEARCH_COLUMNS = [f.name for f in SEARCH_TABLE_SCHEMA.fields]


def project_sale_detail(sales: DataFrame) -> DataFrame:
    """The 19 search-table columns, typed; text columns pass through unchanged."""
    typed = {
        "user_age": V.parse_age(F.col("user_age")),
        "order_price": F.col("order_price").cast("double"),
        "order_amount": F.col("order_amount").cast("double"),
        "sku_num": F.col("sku_num").cast("bigint"),
        "order_count": F.col("order_count").cast("bigint"),
    }
    return sales.select(*[typed.get(c, F.col(c)).alias(c) for c in SEARCH_COLUMNS])


def write_search_days(rows: DataFrame, path: str) -> int:
    """Replace the ``dt`` partitions present in ``rows``; other days stay.  Returns the rows written.

    Each row is stored with its title's search ``tokens`` beside the 19
    columns, so searches over the table do not tokenize again.
    """
    seen = Observation("export")
    (
        rows.withColumn("tokens", X.tokens(F.col("sku_name")))
        .observe(seen, F.count(F.lit(1)).alias("rows"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("dt")
        .parquet(path)
    )
    return int(seen.get["rows"])


def empty_day(rows: DataFrame, day: str, path: str) -> None:
    """Replace one day's partition with no rows, which a dynamic overwrite cannot express."""
    none = rows.where("false").withColumn("tokens", X.tokens(F.col("sku_name"))).drop("dt")
    none.write.mode("overwrite").parquet(f"{path}/dt={day}")


def export_day(sales: DataFrame, day: str, path: str) -> int:
    """Export one day.  A source day with no rows is reported and leaves that day of the table empty."""
    rows = project_sale_detail(sales.where(F.col("dt") == F.lit(day)))
    written = write_search_days(rows, path)
    if written == 0:
        warnings.warn(f"sale-detail day {day} has no rows; it is now empty in the search table", stacklevel=2)
        empty_day(rows, day, path)
    return written


def export_all_days(sales: DataFrame, path: str) -> int:
    """Export every day in one job; days that the source no longer has become empty.

    Rows are range-partitioned by (dt, user_id, sku_id) first, so each write
    task covers a contiguous slice of one or two days and writes one or two
    files, instead of every task writing a small file into every day.
    """
    rows = project_sale_detail(sales).repartitionByRange("dt", "user_id", "sku_id")
    written = write_search_days(rows, path)
    exported = read_search_table(sales.sparkSession, path).select("dt").distinct()
    for row in exported.join(sales.select("dt").distinct(), "dt", "left_anti").collect():
        empty_day(rows, row["dt"], path)
    return written


def read_search_table(spark: SparkSession, path: str, tokens: bool = False) -> DataFrame:
    """The search table with its declared schema (``dt`` stays text, not an inferred date).

    With ``tokens`` the stored title tokens come along as a ``tokens`` column.
    """
    schema = SEARCH_TABLE_SCHEMA
    if tokens:
        schema = T.StructType(schema.fields + [T.StructField("tokens", T.ArrayType(T.StringType()))])
    df = spark.read.schema(schema).parquet(path)
    return df.select(*SEARCH_COLUMNS, *(["tokens"] if tokens else []))
