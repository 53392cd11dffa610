"""Batch answers to logged dashboard searches, dictionary search and approximate facets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import search as S
from shoplens.operators import segment as SG
from shoplens.plans import DEMO_DAY, DEMO_KEYWORD
from shoplens.plans.sales import PAGE_TIE_BREAK, SQL_TOKEN_PATTERN
from shoplens.sources import tables

SEARCH_WITH_DICTIONARY_SQL = r"""
WITH words AS (
  SELECT DISTINCT lower(word) AS w FROM search_dictionary WHERE word IS NOT NULL AND word <> ''
),
pat AS (
  SELECT coalesce(string_agg(regexp_replace(w, '([\\.\[\]\{\}\(\)\*\+\?\^\$\|\-&])', '\\\1', 'g'), '|'
                             ORDER BY length(w) DESC, w) || '|', '') || '__PATTERN__' AS p FROM words
),
day_rows AS (
  SELECT s.*, regexp_extract_all(lower(coalesce(sku_name, '')), pat.p) AS tokens
  FROM sale_detail_daycount s, pat WHERE dt = '__DAY__'
),
q AS (
  SELECT list_distinct(regexp_extract_all(lower('__KEYWORD__'), pat.p)) AS qt,
         regexp_replace('__KEYWORD__', '[\s\p{Z}]+', '', 'g') = '' AS blank FROM pat
)
SELECT user_id, sku_id, sku_name, dt FROM day_rows d, q
WHERE q.blank OR (len(q.qt) > 0 AND list_has_all(d.tokens, q.qt))
""".replace("__PATTERN__", SQL_TOKEN_PATTERN)

SERVE_SEARCH_REQUESTS_SQL = r"""
WITH reqs AS (
  SELECT request_id, dt, keyword,
         list_distinct(regexp_extract_all(lower(coalesce(keyword, '')), '__PATTERN__')) AS qt,
         coalesce(regexp_replace(keyword, '[\s\p{Z}]+', '', 'g') = '', true) AS blank
  FROM search_requests WHERE start_page >= 1
),
rows AS (
  SELECT dt, regexp_extract_all(lower(coalesce(sku_name, '')), '__PATTERN__') AS tokens, user_gender,
         CASE WHEN regexp_full_match(regexp_replace(user_age, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
              THEN TRY_CAST(regexp_replace(user_age, '^\s+|\s+$', '', 'g') AS INTEGER) END AS age
  FROM sale_detail_daycount
),
hits AS (
  SELECT r.request_id, s.age, s.user_gender FROM reqs r JOIN rows s ON s.dt = r.dt
  WHERE r.blank OR (len(r.qt) > 0 AND list_has_all(s.tokens, r.qt))
),
c AS (
  SELECT r.request_id, count(h.request_id) AS total,
    count(*) FILTER (WHERE h.age < 20) AS a1, count(*) FILTER (WHERE h.age >= 20 AND h.age < 30) AS a2,
    count(*) FILTER (WHERE h.age >= 30) AS a3, count(*) FILTER (WHERE h.user_gender = 'M') AS m,
    count(*) FILTER (WHERE h.user_gender <> 'M') AS f
  FROM reqs r LEFT JOIN hits h USING (request_id) GROUP BY r.request_id
)
SELECT request_id, total,
  CASE WHEN total = 0 THEN 0.0 ELSE floor(1000::DOUBLE * a1 / total + 0.5) / 10 END AS under_20,
  CASE WHEN total = 0 THEN 0.0 ELSE floor(1000::DOUBLE * a2 / total + 0.5) / 10 END AS age_20_to_29,
  CASE WHEN total = 0 THEN 0.0 ELSE floor(1000::DOUBLE * a3 / total + 0.5) / 10 END AS age_30_and_over,
  CASE WHEN total = 0 THEN 0.0 ELSE floor(1000::DOUBLE * m / total + 0.5) / 10 END AS male,
  CASE WHEN total = 0 THEN 0.0 ELSE floor(1000::DOUBLE * f / total + 0.5) / 10 END AS female
FROM c
""".replace("__PATTERN__", SQL_TOKEN_PATTERN)


SERVE_SEARCH_REQUEST_PAGES_SQL = r"""
WITH reqs AS (
  SELECT request_id, dt, start_page, page_size,
         list_distinct(regexp_extract_all(lower(coalesce(keyword, '')), '__PATTERN__')) AS qt,
         coalesce(regexp_replace(keyword, '[\s\p{Z}]+', '', 'g') = '', true) AS blank
  FROM search_requests WHERE start_page >= 1
),
rows AS (
  SELECT *, regexp_extract_all(lower(coalesce(sku_name, '')), '__PATTERN__') AS tokens
  FROM sale_detail_daycount WHERE dt IN (SELECT dt FROM reqs)
),
stats AS (SELECT dt, count(*) AS n, avg(len(tokens)) AS avgdl FROM rows GROUP BY dt),
hits AS (
  SELECT row_number() OVER () AS rid, r.request_id, r.start_page, r.page_size, s.*
  FROM reqs r JOIN rows s ON s.dt = r.dt
  WHERE r.blank OR (len(r.qt) > 0 AND list_has_all(s.tokens, r.qt))
),
terms AS (SELECT request_id, dt, unnest(qt) AS t FROM reqs WHERE NOT blank),
dfs AS (
  SELECT t.request_id, t.t, (SELECT count(*) FROM rows s WHERE s.dt = t.dt AND list_contains(s.tokens, t.t)) AS df
  FROM terms t
),
term_scores AS (
  SELECT h.rid,
         ln(1 + (st.n - d.df + 0.5) / (d.df + 0.5))
         * len(list_filter(h.tokens, lambda x: x = d.t)) * 2.2
         / (len(list_filter(h.tokens, lambda x: x = d.t)) + 1.2 * (0.25 + 0.75 * len(h.tokens) / st.avgdl)) AS ts
  FROM hits h JOIN dfs d ON d.request_id = h.request_id JOIN stats st ON st.dt = h.dt
),
scored AS (
  SELECT h.*, coalesce((SELECT sum(ts) FROM term_scores x WHERE x.rid = h.rid), 0.0) AS score FROM hits h
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY round(score, 6) DESC, user_id NULLS FIRST,
    sku_id NULLS FIRST, sku_name NULLS FIRST, order_amount NULLS FIRST, user_age NULLS FIRST,
    user_gender NULLS FIRST) AS rank
  FROM scored
)
SELECT request_id, rank, score, user_id, sku_id, sku_name, user_gender, user_age,
       CAST(order_amount AS DOUBLE) AS order_amount, dt
FROM ranked WHERE rank > (start_page - 1) * page_size AND rank <= start_page * page_size
""".replace("__PATTERN__", SQL_TOKEN_PATTERN)

REJECTED_SEARCH_REQUESTS_SQL = """
SELECT request_id, 'start_page must be at least 1' AS reason FROM search_requests WHERE NOT (start_page >= 1)
"""


def _sales(spark: SparkSession, base: str) -> DataFrame:
    return tables.sale_detail(spark, base)


def search_with_dictionary(spark: SparkSession, base: str, day: str = DEMO_DAY,
                           keyword: str | None = DEMO_KEYWORD) -> DataFrame:
    """Keyword hits of ``day`` when dictionary words are kept whole as tokens."""
    hits = SG.search_segmented(_sales(spark, base), day, keyword, tables.search_dictionary(spark, base))
    return hits.select("user_id", "sku_id", "sku_name", "dt")


def approx_facet_counts(spark: SparkSession, base: str, day: str = DEMO_DAY, keyword: str | None = DEMO_KEYWORD,
                        column: str = "user_id", size: int = 100) -> DataFrame:
    """Approximate top buckets of the day's hits over ``column``, counted shard by shard."""
    hits = S.search(_sales(spark, base), day, keyword)
    return S.approx_facet(hits, column, size)


def _answerable(requests: DataFrame) -> DataFrame:
    return requests.where(F.col("start_page") >= F.lit(1))


def rejected_search_requests(spark: SparkSession, base: str) -> DataFrame:
    """Logged requests that cannot be answered (start_page below 1), with the reason."""
    reqs = tables.search_requests(spark, base)
    return reqs.where(~(F.col("start_page") >= F.lit(1))).select(
        "request_id", F.lit("start_page must be at least 1").alias("reason"))


def serve_search_requests(spark: SparkSession, base: str) -> DataFrame:
    """Totals and age and gender shares for every answerable logged request, in one job."""
    reqs = _answerable(tables.search_requests(spark, base)).select("request_id", "dt", "keyword")
    return S.answer_requests(reqs, _sales(spark, base))


def serve_search_request_pages(spark: SparkSession, base: str) -> DataFrame:
    """Each answerable logged request's requested page of ranked hits."""
    reqs = _answerable(tables.search_requests(spark, base)).select(
        "request_id", "dt", "keyword", "start_page", "page_size")
    pages = S.request_pages(reqs, _sales(spark, base), PAGE_TIE_BREAK)
    return pages.select(
        "request_id", "rank", "score", "user_id", "sku_id", "sku_name", "user_gender", "user_age",
        F.col("order_amount").cast("double").alias("order_amount"), "dt",
    )


def sale_detail_search_service(spark: SparkSession, base: str, day: str = DEMO_DAY,
                               keyword: str | None = DEMO_KEYWORD, page_no: int = 1, size: int = 10,
                               facet_column: str | None = "user_gender") -> DataFrame:
    """One response row: total hits, a facet (up to 100 buckets) and the ranked page of rows.

    Each part is bounded (one row, 100 buckets, ``size`` rows), so gathering
    them into arrays of one row is safe.
    """
    sales = _sales(spark, base)
    hits = S.search(sales, day, keyword)
    total = hits.agg(F.count(F.lit(1)).alias("total"))
    if facet_column is None:
        facet = spark.range(1).select(F.array().cast("array<struct<value:string,hits:bigint>>").alias("facet"))
    else:
        facet = S.facet(hits, facet_column).agg(
            F.array_sort(F.collect_list(F.struct(F.negative("hits").alias("_o"), "value", "hits"))).alias("f")
        ).select(F.transform("f", lambda x: F.struct(x["value"].alias("value"), x["hits"].alias("hits"))).alias("facet"))
    page = S.page(S.scored_search(sales, day, keyword), page_no, size, PAGE_TIE_BREAK)
    detail = page.agg(F.array_sort(F.collect_list(F.struct(
        "rank", "score", "user_id", "sku_id", "sku_name", "user_gender", "user_age",
        F.col("order_amount").cast("double").alias("order_amount"), "dt"))).alias("detail"))
    return spark.range(1).select(
        F.lit(day).alias("dt"), F.lit(keyword).cast("string").alias("keyword"),
        total.select("total").scalar().alias("total"),
        F.coalesce(facet.select("facet").scalar(), F.array().cast("array<struct<value:string,hits:bigint>>"))
        .alias("facet"),
        detail.select("detail").scalar().alias("detail"),
    )
