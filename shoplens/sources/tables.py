"""Batch readers for the raw tables.

Each table is one Parquet dataset under a base folder.  Readers return the
raw columns; jobs select what they need so that column pruning and filter
pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

APP_LOG_LINES = "app_log_lines"
BINLOG_ENTRIES = "binlog_entries"
SALE_DETAIL = "sale_detail_daycount"
SEARCH_REQUESTS = "search_requests"
SEARCH_DICTIONARY = "search_dictionary"


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def stream_table(spark: SparkSession, base: str, name: str, files_per_batch: int = 1000) -> DataFrame:
    """A stored table as a stream, some files at a time; files added later are read by the next run.

    The path is a pattern, which a stream accepts for a table held in one file as well as for a folder.
    """
    path = table_path(base, name)
    schema = read_table(spark, base, name).schema
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(f"{path[:-1]}[{path[-1]}]")


def app_log_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, APP_LOG_LINES)


def binlog_entries(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, BINLOG_ENTRIES)


def sale_detail(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, SALE_DETAIL)


def search_requests(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, SEARCH_REQUESTS)


def search_dictionary(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, SEARCH_DICTIONARY)
