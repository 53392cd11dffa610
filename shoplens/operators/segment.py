"""Dictionary segmentation of titles as a Spark job.

A text is lower-cased and scanned left to right: where one or more
dictionary words start, the longest is a token; otherwise a Han character
is a token; otherwise a maximal run of non-Han letters or digits is a
token; any other character is skipped.

The dictionary stays a table.  Every piece of a text that could be a word
(each start position, each length up to the longest word) is joined to the
dictionary on equality, which gives the longest word starting at each
position; the scan itself is one ``aggregate`` over the positions of each
distinct text.  Nothing about the dictionary passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_RUN = r"^[\p{L}\p{N}&&[^\p{IsHan}]]+"
_HAN = r"^\p{IsHan}$"


def dictionary_words(dictionary: DataFrame) -> DataFrame:
    return dictionary.select(F.lower("word").alias("word")).where(
        F.col("word").isNotNull() & (F.length("word") > 0)).distinct()


def segment(texts: DataFrame, column: str, dictionary: DataFrame) -> DataFrame:
    """(column, tokens) for each distinct non-null value of ``column``."""
    words = dictionary_words(dictionary)
    longest = words.agg(F.max(F.length("word"))).scalar()
    distinct = texts.select(column).where(F.col(column).isNotNull()).distinct()
    low = F.lower(F.col(column))
    pieces = (
        distinct.select(column, F.explode(F.sequence(F.lit(1), F.greatest(F.length(low), F.lit(1)))).alias("i"))
        .select(column, "i", F.explode(F.sequence(F.lit(1), F.coalesce(longest, F.lit(1)))).alias("n"))
        .select(column, "i", "n", F.substring(low, F.col("i"), F.col("n")).alias("piece"))
        .where(F.length("piece") == F.col("n"))
    )
    starts = (
        pieces.join(words, pieces["piece"] == words["word"])
        .groupBy(column, "i").agg(F.max("n").alias("n"))
        .groupBy(column).agg(F.map_from_entries(F.collect_list(F.struct("i", "n"))).alias("starts"))
    )
    with_starts = distinct.join(starts, column, "left")
    return with_starts.select(column, _scan(F.lower(F.col(column)), F.col("starts")).alias("tokens"))


def _scan(low: Column, starts: Column) -> Column:
    """Tokens of one lower-cased text given the longest word length starting at each position."""
    empty = F.array().cast("array<string>")
    init = F.struct(F.lit(1).alias("next"), empty.alias("toks"))

    def step(acc, i):
        word = F.coalesce(F.element_at(starts, i), F.lit(0))
        ch = F.substring(low, i, 1)
        run = F.regexp_extract(F.substring(low, i, F.length(low)), _RUN, 0)
        take = (
            F.when(word > 0, F.struct((i + word).alias("next"), F.array_append(acc["toks"], F.substring(low, i, word)).alias("toks")))
            .when(ch.rlike(_HAN), F.struct((i + 1).alias("next"), F.array_append(acc["toks"], ch).alias("toks")))
            .when(F.length(run) > 0, F.struct((i + F.length(run)).alias("next"), F.array_append(acc["toks"], run).alias("toks")))
            .otherwise(F.struct((i + 1).alias("next"), acc["toks"].alias("toks")))
        )
        return F.when(i < acc["next"], acc).otherwise(take)

    positions = F.sequence(F.lit(1), F.greatest(F.length(low), F.lit(1)))
    scanned = F.aggregate(positions, init, step)
    return F.when(F.length(low) > 0, scanned["toks"]).otherwise(empty)



def search_segmented(sales: DataFrame, day: str, keyword: str | None, dictionary: DataFrame) -> DataFrame:
    """Rows of ``day`` whose title tokens, with dictionary words kept whole, hold every keyword token.

    The day's distinct titles are segmented once; rows take their title's
    tokens by a join on the title (AQE splits a title that sells far more).
    """
    from shoplens.operators import search as S

    spark = sales.sparkSession
    day_rows = S.day_rows(sales, day)
    titles = segment(day_rows, "sku_name", dictionary)
    rows = day_rows.join(titles, "sku_name", "left").withColumn(
        "tokens", F.coalesce(F.col("tokens"), F.array().cast("array<string>")))
    q: list[str] = []
    if keyword is not None:
        found = segment(spark.createDataFrame([(keyword,)], "sku_name string"), "sku_name", dictionary).first()
        q = list(found["tokens"]) if found is not None else []
    return rows.where(S.match_condition(keyword, q))
