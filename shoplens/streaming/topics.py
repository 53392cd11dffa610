"""Topics as sources of streams.

With ``format="kafka"`` a topic is a Kafka topic (the Spark Kafka connector
must be on the classpath).  Any file format stands in for topics with a
folder, partitioned by topic name and then by the batch that published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_topic(spark: SparkSession, topic: str, format: str = "kafka", options: dict | None = None,
               path: str | None = None) -> DataFrame:
    """A stream of the topic's messages, from the first one, as a ``value`` string column."""
    reader = spark.readStream.format(format).options(**(options or {}))
    if format == "kafka":
        return reader.option("subscribe", topic).option("startingOffsets", "earliest").load().selectExpr("CAST(value AS STRING) AS value")
    return reader.schema("value string").load(f"{path}/topic={topic}/*")
