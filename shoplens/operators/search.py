"""Keyword search over the daily sale-detail table.

A row matches a keyword when it is on the requested day and every keyword
token is a token of its ``sku_name``.  A null or blank keyword matches the
whole day; a non-blank keyword without tokens matches nothing.

Relevance is BM25 (k1 = 1.2, b = 0.75) with statistics taken from all rows
of the day.  The keyword is a literal, so its tokens are known when the plan
is built: the day's statistics are one conditional aggregate read through
scalar subqueries, and paging is a top-k.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions import text as X
from shoplens.functions import values as V
from shoplens.operators.ranking import rank_within
from shoplens.session import shared_dir

K1 = 1.2
B = 0.75
# Age bands of the report: (name, lowest age included, first age excluded).
AGE_BANDS = [("under_20", None, 20), ("20_to_29", 20, 30), ("30_and_over", 30, None)]
# Rows with equal rounded scores are ordered by these columns.
TIE_BREAK = ["user_id", "sku_id"]


# White space as the column rule ``functions.text.is_blank`` reads it: ASCII white space or any Unicode space.
_ASCII_SPACE = set(" \t\n\x0b\f\r")


def is_blank_keyword(keyword: str | None) -> bool:
    return keyword is None or all(ch in _ASCII_SPACE or unicodedata.category(ch).startswith("Z") for ch in keyword)


def keyword_token_list(spark: SparkSession, keyword: str | None, pattern: str = X.TOKEN_PATTERN) -> list[str]:
    """Tokens of one keyword, computed by the same Spark expression as the titles (one literal row)."""
    if keyword is None:
        return []
    row = spark.range(1).select(X.tokens_with_pattern(F.lit(keyword), pattern).alias("t")).first()
    return list(row["t"])


def with_tokens(df: DataFrame, pattern: str = X.TOKEN_PATTERN) -> DataFrame:
    """Adds title ``tokens``; rows that already carry plain tokens (the search table) keep them."""
    if pattern == X.TOKEN_PATTERN and "tokens" in df.columns:
        return df.withColumn("tokens", F.coalesce(F.col("tokens"), X.tokens(F.col("sku_name"))))
    return df.withColumn("tokens", X.tokens_with_pattern(F.col("sku_name"), pattern))


def match_condition(keyword: str | None, query_tokens: Sequence[str]) -> Column:
    """Predicate over a ``tokens`` column."""
    if is_blank_keyword(keyword):
        return F.lit(True)
    if not query_tokens:
        return F.lit(False)
    q = F.array(*[F.lit(t) for t in dict.fromkeys(query_tokens)])
    return X.contains_all(F.col("tokens"), q)


def day_rows(sales: DataFrame, day: str) -> DataFrame:
    """Rows of one day; the equality on ``dt`` reaches the Parquet scan."""
    return sales.where(F.col("dt") == F.lit(day))


def search(sales: DataFrame, day: str, keyword: str | None, pattern: str = X.TOKEN_PATTERN) -> DataFrame:
    """Matching rows of the day, with their ``tokens``."""
    q = keyword_token_list(sales.sparkSession, keyword, pattern)
    return with_tokens(day_rows(sales, day), pattern).where(match_condition(keyword, q))


def term_count(tokens: Column, token: str) -> Column:
    """Occurrences of ``token`` in the array, without a lambda."""
    return (F.size(tokens) - F.size(F.array_remove(tokens, F.lit(token)))).cast("double")


def scored_search(sales: DataFrame, day: str, keyword: str | None, pattern: str = X.TOKEN_PATTERN) -> DataFrame:
    """Matching rows with a BM25 ``score``; N, mean length and document frequencies use the whole day."""
    spark = sales.sparkSession
    day_df = with_tokens(day_rows(sales, day), pattern)
    q = keyword_token_list(spark, keyword, pattern)
    hits = day_df.where(match_condition(keyword, q))
    if is_blank_keyword(keyword) or not q:
        return hits.withColumn("score", F.lit(0.0))
    terms = list(dict.fromkeys(q))
    stats = day_df.agg(
        F.count(F.lit(1)).cast("double").alias("n"),
        F.avg(F.size("tokens").cast("double")).alias("avg"),
        *[F.sum(F.array_contains("tokens", F.lit(t)).cast("long")).cast("double").alias(f"df{i}")
          for i, t in enumerate(terms)],
    )
    # Day statistics enter as scalar subqueries over one aggregate (Spark merges them into one).
    n_docs = stats.select("n").scalar()
    avg_len = stats.select("avg").scalar()
    length = F.size("tokens").cast("double")
    norm = F.lit(K1) * (F.lit(1 - B) + F.lit(B) * length / avg_len)
    score = F.lit(0.0)
    for i, t in enumerate(terms):
        dfv = stats.select(f"df{i}").scalar()
        idf = F.log(F.lit(1.0) + (n_docs - dfv + F.lit(0.5)) / (dfv + F.lit(0.5)))
        tf = term_count(F.col("tokens"), t)
        score = score + idf * tf * F.lit(K1 + 1) / (tf + norm)
    return hits.withColumn("score", score)


def rank_order(extra: Sequence[str] = ()) -> list[Column]:
    """Score rounded to 6 places, descending, then user and SKU; ``extra`` columns fix remaining ties."""
    return [F.round(F.col("score"), 6).desc(), *[F.col(c).asc_nulls_first() for c in [*TIE_BREAK, *extra]]]


def page(ranked: DataFrame, page_no: int, size: int, extra: Sequence[str] = ()) -> DataFrame:
    """Ranks (page_no-1)*size+1 .. page_no*size.  Plans as a top-k (TakeOrderedAndProject)."""
    if page_no < 1 or size < 1:
        raise ValueError("page numbers start at 1 and sizes at 1")
    first = (page_no - 1) * size
    top = ranked.orderBy(*rank_order(extra)).limit(first + size)
    # At most page_no * size rows reach this window.
    w = Window.orderBy(*rank_order(extra))
    return top.withColumn("rank", F.row_number().over(w).cast("bigint")).where(F.col("rank") > F.lit(first))


def band_counts(hits: DataFrame) -> DataFrame:
    """One row: total and the age-band and gender hit counts."""
    age = V.parse_age(F.col("user_age"))
    bands = []
    for name, lo, hi in AGE_BANDS:
        cond = age.isNotNull()
        if lo is not None:
            cond = cond & (age >= F.lit(lo))
        if hi is not None:
            cond = cond & (age < F.lit(hi))
        bands.append(F.count_if(cond).alias(name))
    g = F.col("user_gender")
    return hits.agg(
        F.count(F.lit(1)).alias("total"),
        *bands,
        F.count_if(g == F.lit("M")).alias("male"),
        F.count_if(g.isNotNull() & (g != F.lit("M"))).alias("female"),
    )


def facet(hits: DataFrame, column: str, size: int = 100) -> DataFrame:
    """(value, hits) for the ``size`` largest non-null values of ``column``; ties by value text."""
    value = F.col(column).cast("string")
    counts = hits.where(F.col(column).isNotNull()).groupBy(value.alias("value")).agg(F.count(F.lit(1)).alias("hits"))
    return counts.orderBy(F.col("hits").desc(), F.col("value").asc()).limit(size)


def approx_facet(hits: DataFrame, column: str, size: int = 100, tracked: int = 10_000) -> DataFrame:
    """Approximate top buckets from one frequent-items sketch of fixed size.

    The sketch tracks ``tracked`` values, so a count is off by a small share
    of all hits at most, however many distinct values there are.
    """
    values = hits.where(F.col(column).isNotNull()).select(F.col(column).cast("string").alias("value"))
    top = values.agg(F.expr(f"approx_top_k(value, {int(size)}, {int(tracked)})").alias("top"))
    return top.select(F.explode("top").alias("t")).select(
        F.col("t.item").alias("value"), F.col("t.count").cast("double").alias("est_hits"))


def title_band_counts(sales: DataFrame) -> DataFrame:
    """Per (dt, sku_name): row count and age-band and gender counts.

    Matching depends on the title only, so many requests can be answered from
    these per-title counts.  The aggregate is partial before the shuffle, so
    one title that sells far more than the rest costs one row per map task.
    """
    age = V.parse_age(F.col("user_age"))
    g = F.col("user_gender")
    bands = []
    for name, lo, hi in AGE_BANDS:
        cond = age.isNotNull()
        if lo is not None:
            cond = cond & (age >= F.lit(lo))
        if hi is not None:
            cond = cond & (age < F.lit(hi))
        bands.append(F.count_if(cond).alias(name))
    return sales.groupBy("dt", "sku_name").agg(
        F.count(F.lit(1)).alias("total"), *bands,
        F.count_if(g == F.lit("M")).alias("male"),
        F.count_if(g.isNotNull() & (g != F.lit("M"))).alias("female"),
    )


def join_titles(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join on (dt, sku_name) where a null title equals a null title (a blank keyword matches those rows too)."""
    r = right.withColumnRenamed("dt", "_dt").withColumnRenamed("sku_name", "_sku_name")
    cond = (left["dt"] == r["_dt"]) & left["sku_name"].eqNullSafe(r["_sku_name"])
    return left.join(r, cond).drop("_dt", "_sku_name")


BAND_COLUMNS = ["total", "under_20", "20_to_29", "30_and_over", "male", "female"]


def request_terms(requests: DataFrame, pattern: str = X.TOKEN_PATTERN) -> DataFrame:
    """Requests with ``q`` (distinct keyword tokens) and ``blank``."""
    return requests.select(
        "*",
        F.array_distinct(X.tokens_with_pattern(F.col("keyword"), pattern)).alias("q"),
        X.is_blank(F.col("keyword")).alias("blank"),
    )


def matched_titles(requests: DataFrame, titles: DataFrame, pattern: str = X.TOKEN_PATTERN) -> DataFrame:
    """(request_id, dt, sku_name) for every title of the request's day holding all its keyword tokens.

    An inverted-index join: request tokens meet title tokens on (dt, token),
    and a title matches when it met every distinct token.  Only requests with
    tokens take part; blank keywords are answered from day totals instead.
    """
    req = request_terms(requests, pattern)
    title_tokens = titles.select("dt", "sku_name", F.explode(F.array_distinct(
        X.tokens_with_pattern(F.col("sku_name"), pattern))).alias("token"))
    keyed = req.where(~F.col("blank") & (F.size("q") > 0)).select(
        "request_id", "dt", F.size("q").alias("n_q"), F.explode("q").alias("token"))
    return (
        keyed.join(title_tokens, ["dt", "token"])
        .groupBy("request_id", "dt", "sku_name", "n_q")
        .agg(F.count(F.lit(1)).alias("m"))
        .where(F.col("m") == F.col("n_q"))
        .select("request_id", "dt", "sku_name")
    )


def answer_requests(requests: DataFrame, sales: DataFrame, pattern: str = X.TOKEN_PATTERN) -> DataFrame:
    """Per request: total hits and the five share percentages (age bands, then gender)."""
    days = requests.select("dt").distinct()
    titles = title_band_counts(sales.join(days, "dt", "left_semi"))
    matched = matched_titles(requests, titles, pattern)
    by_keyword = join_titles(matched, titles).groupBy("request_id").agg(
        *[F.sum(c).alias(c) for c in BAND_COLUMNS]
    )
    # A blank keyword matches its whole day: one row of day totals per request.
    day_totals = titles.groupBy("dt").agg(*[F.sum(c).alias(c) for c in BAND_COLUMNS])
    blank = request_terms(requests, pattern).where(F.col("blank")).select("request_id", "dt")
    by_day = blank.join(day_totals, "dt").drop("dt")
    answered = requests.select("request_id").join(by_keyword.unionByName(by_day), "request_id", "left")
    total = F.coalesce(F.col("total"), F.lit(0)).cast("bigint")
    return answered.select(
        "request_id",
        total.alias("total"),
        V.share_pct(F.coalesce(F.col("under_20"), F.lit(0)), total).alias("under_20"),
        V.share_pct(F.coalesce(F.col("20_to_29"), F.lit(0)), total).alias("age_20_to_29"),
        V.share_pct(F.coalesce(F.col("30_and_over"), F.lit(0)), total).alias("age_30_and_over"),
        V.share_pct(F.coalesce(F.col("male"), F.lit(0)), total).alias("male"),
        V.share_pct(F.coalesce(F.col("female"), F.lit(0)), total).alias("female"),
    )


def scored_titles(requests: DataFrame, sales: DataFrame, pattern: str = X.TOKEN_PATTERN) -> DataFrame:
    """(request_id, dt, sku_name, score): BM25 of each matching title for each keyword request.

    Every quantity BM25 needs is per title or per (day, token), so scores are
    computed once per distinct title, not once per sale row.
    """
    days = requests.select("dt").distinct()
    day_sales = sales.join(days, "dt", "left_semi")
    titles = day_sales.groupBy("dt", "sku_name").agg(F.count(F.lit(1)).alias("rows"))
    titles = titles.withColumn("tokens", X.tokens_with_pattern(F.col("sku_name"), pattern))
    day_stats = titles.groupBy("dt").agg(
        F.sum("rows").cast("double").alias("n_docs"),
        (F.sum(F.col("rows") * F.size("tokens")) / F.sum("rows")).alias("avg_len"),
    )
    doc_freq = (
        titles.select("dt", "rows", F.explode(F.array_distinct("tokens")).alias("token"))
        .groupBy("dt", "token").agg(F.sum("rows").cast("double").alias("df"))
    )
    term_freq = titles.select("dt", "sku_name", F.size("tokens").cast("double").alias("len"),
                              F.explode("tokens").alias("token")).groupBy("dt", "sku_name", "len", "token").agg(
        F.count(F.lit(1)).cast("double").alias("f"))
    req = request_terms(requests, pattern)
    keyed = req.where(~F.col("blank") & (F.size("q") > 0)).select(
        "request_id", "dt", F.size("q").alias("n_q"), F.explode("q").alias("token"))
    idf = F.log(F.lit(1.0) + (F.col("n_docs") - F.col("df") + F.lit(0.5)) / (F.col("df") + F.lit(0.5)))
    norm = F.lit(K1) * (F.lit(1 - B) + F.lit(B) * F.col("len") / F.col("avg_len"))
    term_score = idf * F.col("f") * F.lit(K1 + 1) / (F.col("f") + norm)
    by_tokens = (
        keyed.join(term_freq, ["dt", "token"])
        .join(doc_freq, ["dt", "token"])
        .join(day_stats, "dt")
        .groupBy("request_id", "dt", "sku_name", "n_q")
        .agg(F.count(F.lit(1)).alias("m"), F.sum(term_score).alias("score"))
        .where(F.col("m") == F.col("n_q"))
        .select("request_id", "dt", "sku_name", "score")
    )
    return by_tokens


def page_levels(requests: DataFrame, scores: DataFrame, sales: DataFrame) -> DataFrame:
    """The titles of ``scores`` whose hits can stand on their request's page, with ``above``, the hits ranked before them all.

    Hits of equal score form a level.  A score depends only on a title's length
    and term counts, so a request has few levels however many hits it has.
    """
    rows = sales.groupBy("dt", "sku_name").agg(F.count(F.lit(1)).alias("rows"))
    level = F.round("score", 6)
    levels = join_titles(scores, rows).groupBy("request_id", level.alias("level")).agg(F.sum("rows").alias("rows"))
    down = Window.partitionBy("request_id").orderBy(F.col("level").desc())
    spans = levels.withColumn("end", F.sum("rows").over(down)).join(requests, "request_id").where(
        (F.col("end") > (F.col("start_page") - 1) * F.col("page_size"))
        & (F.col("end") - F.col("rows") < F.col("start_page") * F.col("page_size")))
    wanted = spans.groupBy("request_id").agg(F.min("level").alias("lowest"), F.max("level").alias("highest"),
                                             F.min(F.col("end") - F.col("rows")).alias("above"),
                                             F.first(F.col("start_page").cast("bigint") * F.col("page_size")).alias("last"))
    return scores.join(wanted, "request_id").where(level.between(F.col("lowest"), F.col("highest"))).drop("lowest", "highest")


def leading_hits(scores: DataFrame, sales: DataFrame, tie_break: Sequence[str] = ()) -> DataFrame:
    """The rows of each title in ``scores`` that can stand on or before their request's page.

    All rows of a title have the same score, so they keep one order in every
    request, and a title's n-th row has n - 1 hits before it.  Rows beyond the
    page's last rank are never joined to the request.
    """
    order = [F.col(c).asc_nulls_first() for c in [*TIE_BREAK, *tie_break]]
    # Places 1, 2-3, 4-7 and so on form groups, so that a request meets only groups that its page reaches.
    group = F.floor(F.log2(F.col("place"))).cast("int")
    placed = rank_within(sales.join(scores.select("dt").distinct(), "dt", "left_semi"), ["dt", "sku_name"], order, "place")
    placed = placed.withColumn("_group", group)
    reach = scores.withColumn("place", F.col("last") - F.col("above")).withColumn("_of_group", F.explode(F.sequence(F.lit(0), group)))
    rows = placed.withColumnsRenamed({"dt": "_dt", "sku_name": "_sku_name", "place": "_place"})
    same = ((F.col("dt") == F.col("_dt")) & F.col("sku_name").eqNullSafe(F.col("_sku_name"))
            & (F.col("_of_group") == F.col("_group")) & (F.col("_place") <= F.col("place")))
    return reach.join(rows, same).drop("_dt", "_sku_name", "_place", "_group", "_of_group", "place", "last")


def request_pages(requests: DataFrame, sales: DataFrame, tie_break: Sequence[str] = (),
                  pattern: str = X.TOKEN_PATTERN) -> DataFrame:
    """Each request's requested page of ranked hits (requests need start_page >= 1).

    Counts per score level tell which titles can be on the page, and each
    title's own order tells which of its rows; only those are ranked, by a range
    sort in which no task holds all hits of a request.
    Blank keywords all rank a day the same way (every score is 0), so each day
    that such a request asks for is ranked once and shared.
    """
    bounds = requests.select("request_id", "start_page", "page_size")
    day_sales = sales.join(requests.select("dt").distinct(), "dt", "left_semi")
    shared_dir(sales.sparkSession)
    # The range sort reads its input twice; the scores are not worked out again for that.
    scores = page_levels(bounds, scored_titles(requests, sales, pattern).checkpoint(), day_sales).checkpoint()
    by_keyword = leading_hits(scores, day_sales, tie_break)
    blank = request_terms(requests, pattern).where(F.col("blank")).select("request_id", "dt")
    by_day = (day_sales.join(blank.select("dt").distinct(), "dt", "left_semi").withColumn("score", F.lit(0.0))
              .withColumn("above", F.lit(0).cast("bigint"))
              .withColumn("request_id", F.lit(None).cast(requests.schema["request_id"].dataType)))
    ranked = rank_within(by_keyword.unionByName(by_day), ["request_id", "dt"], rank_order(tie_break))
    ranked = ranked.withColumn("rank", F.col("rank") + F.col("above")).drop("above")
    # Each request asks for certain ranks, so rows meet requests on the rank itself.
    last = F.col("start_page").cast("bigint") * F.col("page_size")
    asked = bounds.where("page_size >= 1").select("request_id", F.explode(F.sequence(last - F.col("page_size") + 1, last)).alias("rank"))
    shared = blank.join(asked, "request_id").join(ranked.where(F.col("request_id").isNull()).drop("request_id"), ["dt", "rank"])
    return ranked.where(F.col("request_id").isNotNull()).join(asked, ["request_id", "rank"]).unionByName(shared)
