"""Reading the corpus tables and writing intermediate results where all executors see them."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from shoplens.session import remove_run_dir, run_dir
from shoplens.sources.tables import read_table

DOCUMENTS = "documents"
BENCHMARK = "benchmark"
LABELS = "labels"


def documents(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, DOCUMENTS)


def free_name(df: DataFrame, name: str) -> str:
    """The name, with as many underscores as tell it from the columns of a frame."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


# Folders written within each open ``passing_tables`` block.
_PASSING: list[list[str]] = []


def stored(df: DataFrame, name: str, keep: bool = False) -> DataFrame:
    """Write a frame under the cluster's checkpoint folder and read it back.

    Cuts the lineage and lets several later steps share one computation; the
    files outlive lost executors.  Within ``passing_tables``, only a table to
    ``keep`` outlives the block.
    """
    spark = df.sparkSession
    folder = run_dir(spark, "llm")
    if _PASSING and not keep:
        _PASSING[-1].append(folder)
    df.write.parquet(f"{folder}/{name}")
    return spark.read.schema(df.schema).parquet(f"{folder}/{name}")


_CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables stored within the block when it ends, and shuffle files as soon as each is written."""
    before = spark.conf.get(_CLEAN_SHUFFLES, "false")
    spark.conf.set(_CLEAN_SHUFFLES, "true")
    _PASSING.append([])
    try:
        yield
    finally:
        for folder in _PASSING.pop():
            remove_run_dir(spark, folder)
        spark.conf.set(_CLEAN_SHUFFLES, before)
