"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.tables import passing_tables, stored


def components(links: DataFrame) -> DataFrame:
    """Label every node that has a link with its component's smallest node.

    ``links`` has columns a and b.  Each round takes the smallest label among
    the neighbours and then follows the label once, so long chains shorten by
    half or more; it ends when no label moves.  Returns node, component.
    """
    with passing_tables(links.sparkSession):
        both = stored(links.select("a", "b").union(links.select("b", "a")).where("a != b").distinct(), "links")
        labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("m"))
                        .select("node", F.least("node", "m").alias("component")), "labels")
        while True:
            near = (both.join(labels.withColumnRenamed("node", "b"), "b")
                    .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near")))
            lower = labels.join(near, "node").select("node", F.col("component").alias("old"),
                                                     F.least("component", "near").alias("component"))
            jump = labels.select(F.col("node").alias("component"), F.col("component").alias("next"))
            moved = stored(lower.join(jump, "component", "left")
                           .select("node", "old", F.least("component", "next").alias("component")), "labels")
            labels = moved.select("node", "component")
            if moved.where("old != component").isEmpty():
                return stored(labels, "components", keep=True)
