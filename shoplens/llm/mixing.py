"""Mixing sources to target weights: an exact cut through each source's hash-random order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.ordering import running_sums
from shoplens.llm.tables import documents, free_name, stored

# Weights of the sources in order of their names, repeating.
WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3

_WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("bigint")


def _order_key() -> Column:
    """A random but repeatable place of a document in its source."""
    return F.xxhash64(F.lit("mix"), "doc_id", "text")


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, epochs: int = MAX_EPOCHS) -> DataFrame:
    """Words wanted of each source, from rows (source, source_size).

    Targets share the total of all sizes by weight.  None exceeds ``epochs``
    times its source; the excess goes to the others by weight.  This is one
    common level of words per unit of weight: with the sources sorted by the
    level at which each is exhausted, it is the first that its own source can bear.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(by_name) - 1) % len(weights)
    weighed = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place + 1).cast("int")))
    limit = F.lit(float(epochs)) * F.col("source_size")
    everything = Window.partitionBy()
    before = Window.orderBy("bears", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    spent, passed = (F.coalesce(F.sum(c).over(before), F.lit(0.0)) for c in ("limit", "weight"))
    level = (F.sum("source_size").over(everything) - spent) / (F.sum("weight").over(everything) - passed)
    fits = F.min(F.when(F.col("level") <= F.col("bears"), F.struct("bears", "level"))).over(everything)["level"]
    return (weighed.withColumn("limit", limit).withColumn("bears", F.col("limit") / F.col("weight"))
            .withColumn("level", level)
            .withColumn("target", F.least("limit", F.col("weight") * F.coalesce(fits, F.max("bears").over(everything))))
            .select("source", "source_size", "target"))


def mixing_plan(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, epochs: int = MAX_EPOCHS) -> DataFrame:
    """Per source: its size, target, whole repeats and the order key at which one more repeat ends."""
    sized = docs.select("source", word_count(F.col("text")).alias("size"), _order_key().alias("key"))
    totals = stored(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, epochs), "totals")
    repeats = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    budgets = totals.withColumn("repeats", repeats.cast("bigint")).withColumn(
        "rest", F.col("target") - F.col("repeats") * F.col("source_size"))
    ordered = running_sums(sized, "source", ["key", "size"], "size")
    past = (ordered.alias("o").join(budgets.alias("b"), F.col("o.source").eqNullSafe(F.col("b.source")))
            .where(F.col("before") + F.col("size") / 2 >= F.col("rest"))
            .groupBy(F.col("b.source").alias("of_source")).agg(F.min("key").alias("cut")))
    return (budgets.join(past, F.col("source").eqNullSafe(F.col("of_source")), "left")
            .select("source", "source_size", "target", "repeats", "cut"))


def with_copies(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, epochs: int = MAX_EPOCHS) -> DataFrame:
    """Add to each document how often the mix takes it.

    A document's size is its number of words between white space.  Each source
    is ordered by a hash of its documents; whole repeats are followed by the
    documents before the place where the running sum of sizes reaches the
    source's target.  Reruns choose the same documents.

    Adds source_size, target and copies (0 to ``epochs``).  Documents without
    a source form a source of their own, last in order.  Empty texts count no
    words; repeated rows are taken or left together.  Columns of the added
    names are replaced.
    """
    plan = stored(mixing_plan(docs.select("doc_id", "text", "source"), weights, epochs), "plan")
    of_plan = {c: free_name(docs, f"plan_{c}") for c in plan.columns}
    source, source_size, target, repeats, cut = map(F.col, of_plan.values())
    once_more = F.coalesce(_order_key() < cut, F.lit(True)) & (target > repeats * source_size)
    return (docs.drop("source_size", "target", "copies")
            .join(plan.withColumnsRenamed(of_plan), F.col("source").eqNullSafe(source))
            .withColumns({"source_size": source_size, "target": target, "copies": repeats + once_more.cast("bigint")})
            .drop(*of_plan.values()))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """Documents as often as the mix takes them, with all their columns unchanged."""
    added = ("source_size", "target", "copies")
    own = {c: free_name(docs, c) for c in docs.columns if c.lower() in added}
    return (with_copies(docs.withColumnsRenamed(own)).where("copies > 0")
            .withColumn("copies", F.explode(F.sequence(F.lit(1).cast("bigint"), "copies"))).drop(*added)
            .withColumnsRenamed({aside: c for c, aside in own.items()}).select(docs.columns))


def mixed_words(spark: SparkSession, base: str) -> DataFrame:
    """Words that the mix takes of every document."""
    size = word_count(F.col("text"))
    return (with_copies(documents(spark, base))
            .select("doc_id", size.alias("size"), "source_size", "target", "copies")
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")))
