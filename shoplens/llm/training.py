"""Labelled rows to fit a classifier on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """The remainder that decides whether a document is held out; null for a null id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, held_out: Column, per_class: int) -> DataFrame:
    """At most ``per_class`` documents of each label 0 and 1 that are not held out, as (text, label).

    The choice follows a hash of doc_id, so it repeats.  Rows without an id or
    label are never chosen.
    """
    usable = (labels.where(F.col("doc_id").isNotNull() & ~held_out & F.col(label).isin(0, 1))
              .groupBy("doc_id").agg(F.max(label).cast("int").alias("label")))
    chosen = [usable.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for value in (0, 1)]
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).join(
        chosen[0].union(chosen[1]), "doc_id").select("text", "label")
