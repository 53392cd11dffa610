"""The log collector as one stream: validate, stamp server time, route, archive and quarantine.

Each micro-batch is parsed once, into a passing table of files: Spark splits
files into parts of bounded size, while a cached partition is as large as what
one task has parsed.  Its three outputs are written from there with the
batch id as the innermost partition and dynamic partition overwrite, so a
batch replayed after a failure replaces exactly what it wrote before: the
outputs stay exactly-once without three separate queries parsing the lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions import logs as L
from shoplens.functions import timecols as T
from shoplens.operators import logs as LG
from shoplens.session import remove_run_dir, run_dir

PUBLISHED_SCHEMA = "line_id long, ts long, log_date date, value string, topic string, batch_id long"
QUARANTINE_SCHEMA = "line_id long, received_at timestamp, body string, batch_id long"
ARCHIVE_SCHEMA = "value string, log_date date, batch_id long"


def stamped(lines: DataFrame) -> DataFrame:
    """Every line with its validity, topic, server ts, UTC day and stamped JSON (null when invalid)."""
    parsed = LG.parse_lines(lines.select("line_id", "received_at", "body", F.col("body").alias("raw")))
    obj = F.col("obj")
    return parsed.select(
        "line_id", "received_at", F.col("raw").alias("body"),
        obj.isNotNull().alias("valid"),
        F.when(L.is_startup_topic(obj), F.lit(LG.STARTUP_TOPIC)).otherwise(F.lit(LG.EVENT_TOPIC)).alias("topic"),
        "ts",
        T.utc_date(F.col("ts")).alias("log_date"),
        L.stamp_time(obj, F.col("raw"), F.col("ts")).alias("value"),
    )


def _replace(df: DataFrame, path: str, partitions: list[str], fmt: str = "parquet") -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partitions).format(fmt).save(path))


def batch_writer(topics: str, archive: str, quarantine: str, topic_format: str = "parquet",
                 topic_options: dict | None = None):
    """A ``foreachBatch`` function writing the published lines, the text archive and the quarantine."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, posted = batch.sparkSession, ["received_at", "body"]
        # Only rejected lines are kept as they were posted.
        lines = stamped(batch).withColumns({c: F.when(~F.col("valid"), F.col(c)) for c in posted})
        folder = run_dir(spark, "collector_batch")
        try:
            lines.write.partitionBy("valid").parquet(f"{folder}/lines")
            rows = spark.read.schema(lines.schema).parquet(f"{folder}/lines").withColumn("batch_id", F.lit(batch_id).cast("long"))
            valid = rows.where(F.col("valid"))
            if topic_format == "kafka":
                valid.select("topic", "value").write.format("kafka").options(**(topic_options or {})).save()
            else:
                _replace(valid.select("line_id", "ts", "log_date", "value", "topic", "batch_id"), topics,
                         ["topic", "batch_id"], topic_format)
            _replace(valid.select("value", "log_date", "batch_id"), archive, ["log_date", "batch_id"], "text")
            _replace(rows.where(~F.col("valid")).select("line_id", "received_at", "body", "batch_id"), quarantine,
                     ["batch_id"])
        finally:
            remove_run_dir(spark, folder)

    return write
