"""Sale-detail export and keyword search jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions import text as X
from shoplens.functions import values as V
from shoplens.operators import export as E
from shoplens.operators import ranking as R
from shoplens.operators import search as S
from shoplens.plans import DEMO_DAY, DEMO_KEYWORD
from shoplens.session import run_dir
from shoplens.sources import tables

# Title tokens in DuckDB's regular-expression dialect (same rule as the Spark pattern).
SQL_TOKEN_PATTERN = r"\p{Han}|(?:[^\P{L}\p{Han}]|[^\P{N}\p{Han}])+"

SEARCH_HITS_SQL = r"""
day_rows AS (
  SELECT *, regexp_extract_all(lower(coalesce(sku_name, '')), '__PATTERN__') AS tokens
  FROM sale_detail_daycount WHERE dt = '__DAY__'
),
q AS (
  SELECT list_distinct(regexp_extract_all(lower('__KEYWORD__'), '__PATTERN__')) AS qt,
         regexp_replace('__KEYWORD__', '[\s\p{Z}]+', '', 'g') = '' AS blank
),
hits AS (
  SELECT row_number() OVER () AS rid, d.* FROM day_rows d, q
  WHERE q.blank OR (len(q.qt) > 0 AND list_has_all(d.tokens, q.qt))
)
""".replace("__PATTERN__", SQL_TOKEN_PATTERN)

SCORED_HITS_SQL = SEARCH_HITS_SQL + r""",
stats AS (SELECT count(*) AS n, avg(len(tokens)) AS avgdl FROM day_rows),
terms AS (SELECT unnest(qt) AS t FROM q WHERE NOT blank),
dfs AS (SELECT t, (SELECT count(*) FROM day_rows WHERE list_contains(tokens, t)) AS df FROM terms),
term_scores AS (
  SELECT h.rid,
         ln(1 + (s.n - dfs.df + 0.5) / (dfs.df + 0.5))
         * len(list_filter(h.tokens, lambda x: x = dfs.t)) * 2.2
         / (len(list_filter(h.tokens, lambda x: x = dfs.t)) + 1.2 * (0.25 + 0.75 * len(h.tokens) / s.avgdl)) AS ts
  FROM hits h, dfs, stats s
),
scored AS (
  SELECT h.*, coalesce((SELECT sum(ts) FROM term_scores x WHERE x.rid = h.rid), 0.0) AS score FROM hits h
),
ranked AS (
  SELECT *, row_number() OVER (ORDER BY round(score, 6) DESC, user_id NULLS FIRST, sku_id NULLS FIRST,
    sku_name NULLS FIRST, order_amount NULLS FIRST, user_age NULLS FIRST, user_gender NULLS FIRST) AS rank FROM scored
)
"""

EXPORT_COLUMNS_SQL = """
user_id, sku_id, user_gender,
CASE WHEN regexp_full_match(regexp_replace(user_age, '^\\s+|\\s+$', '', 'g'), '[+-]?[0-9]+')
     THEN TRY_CAST(regexp_replace(user_age, '^\\s+|\\s+$', '', 'g') AS INTEGER) END AS user_age,
user_level, CAST(order_price AS DOUBLE) AS order_price, sku_name, sku_tm_id,
sku_category1_id, sku_category2_id, sku_category3_id, sku_category1_name, sku_category2_name, sku_category3_name,
spu_id, CAST(sku_num AS BIGINT) AS sku_num, CAST(order_count AS BIGINT) AS order_count,
CAST(order_amount AS DOUBLE) AS order_amount, dt
"""

EXPORT_SALE_DAY_SQL = "SELECT" + EXPORT_COLUMNS_SQL + "FROM sale_detail_daycount WHERE dt = '__DAY__'"
EXPORT_SALE_ALL_DAYS_SQL = "SELECT" + EXPORT_COLUMNS_SQL + "FROM sale_detail_daycount"

SEARCH_SALES_SQL = "WITH" + SEARCH_HITS_SQL + """
SELECT user_id, sku_id, sku_name, user_age, user_gender, dt FROM hits
"""

SKU_NAME_TOKENS_SQL = f"""
SELECT sku_name, regexp_extract_all(lower(sku_name), '{SQL_TOKEN_PATTERN}') AS tokens,
       CAST(len(regexp_extract_all(lower(sku_name), '{SQL_TOKEN_PATTERN}')) AS INTEGER) AS n_tokens
FROM (SELECT DISTINCT sku_name FROM sale_detail_daycount WHERE sku_name IS NOT NULL)
"""

SEARCH_TERM_STATS_SQL = f"""
WITH rows AS (
  SELECT dt, regexp_extract_all(lower(coalesce(sku_name, '')), '{SQL_TOKEN_PATTERN}') AS tokens
  FROM sale_detail_daycount
),
days AS (SELECT dt, count(*) AS docs, avg(len(tokens)) AS avg_len FROM rows GROUP BY dt),
dfs AS (SELECT dt, token, count(*) AS df FROM (SELECT dt, unnest(list_distinct(tokens)) AS token FROM rows) GROUP BY dt, token)
SELECT dfs.dt, token, docs, df, avg_len FROM dfs JOIN days USING (dt)
"""

FACET_COUNTS_SQL = "WITH" + SEARCH_HITS_SQL + """
SELECT value, hits FROM (
  SELECT CAST(__COLUMN__ AS VARCHAR) AS value, count(*) AS hits FROM hits WHERE __COLUMN__ IS NOT NULL GROUP BY 1
) ORDER BY hits DESC, value LIMIT __SIZE__
"""

RANK_BY_RELEVANCE_SQL = "WITH" + SCORED_HITS_SQL + """
SELECT rank, score, user_id, sku_id, sku_name FROM ranked
"""

SALE_DETAIL_PAGE_SQL = "WITH" + SCORED_HITS_SQL + """
SELECT rank, score, user_id, sku_id, sku_name, user_gender, user_age, CAST(order_amount AS DOUBLE) AS order_amount, dt
FROM ranked WHERE rank > (__PAGE__ - 1) * __SIZE__ AND rank <= __PAGE__ * __SIZE__
"""

SALE_DETAIL_REPORT_SQL = "WITH" + SEARCH_HITS_SQL + """
, aged AS (
  SELECT CASE WHEN regexp_full_match(regexp_replace(user_age, '^\\s+|\\s+$', '', 'g'), '[+-]?[0-9]+')
              THEN TRY_CAST(regexp_replace(user_age, '^\\s+|\\s+$', '', 'g') AS INTEGER) END AS age, user_gender
  FROM hits
),
c AS (
  SELECT count(*) AS total,
    count(*) FILTER (WHERE age < 20) AS a1, count(*) FILTER (WHERE age >= 20 AND age < 30) AS a2,
    count(*) FILTER (WHERE age >= 30) AS a3, count(*) FILTER (WHERE user_gender = 'M') AS m,
    count(*) FILTER (WHERE user_gender <> 'M') AS f
  FROM aged
),
bands AS (
  SELECT 1 AS pos, 'age' AS grp, 'under_20' AS name, a1 AS hits, total FROM c UNION ALL
  SELECT 2, 'age', '20_to_29', a2, total FROM c UNION ALL
  SELECT 3, 'age', '30_and_over', a3, total FROM c UNION ALL
  SELECT 4, 'gender', 'male', m, total FROM c UNION ALL
  SELECT 5, 'gender', 'female', f, total FROM c
)
SELECT pos, grp, name, hits, total,
       CASE WHEN total = 0 THEN 0.0 ELSE floor(1000::DOUBLE * hits / total + 0.5) / 10 END AS pct
FROM bands
"""


# Columns that order otherwise tied rows, so a page is the same on every run.
PAGE_TIE_BREAK = ["sku_name", "order_amount", "user_age", "user_gender"]


def _sales(spark: SparkSession, base: str) -> DataFrame:
    return tables.sale_detail(spark, base)


def export_sale_day(spark: SparkSession, base: str, day: str = DEMO_DAY, path: str | None = None) -> DataFrame:
    """Export one day of the sale-detail table, typed, into the search table; returns that day read back."""
    path = path or run_dir(spark, "search_table")
    E.export_day(_sales(spark, base), day, path)
    return E.read_search_table(spark, path).where(F.col("dt") == F.lit(day))


def export_sale_all_days(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Export every day of the sale-detail table in one run; returns the search table read back."""
    path = path or run_dir(spark, "search_table")
    E.export_all_days(_sales(spark, base), path)
    return E.read_search_table(spark, path)


def search_sales(spark: SparkSession, base: str, day: str = DEMO_DAY, keyword: str | None = DEMO_KEYWORD) -> DataFrame:
    """Every sale-detail row of ``day`` whose title holds every keyword token."""
    hits = S.search(_sales(spark, base), day, keyword)
    return hits.select("user_id", "sku_id", "sku_name", "user_age", "user_gender", "dt")


def sku_name_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Search tokens of every distinct product title."""
    titles = _sales(spark, base).select("sku_name").where(F.col("sku_name").isNotNull()).distinct()
    return titles.select("sku_name", X.tokens(F.col("sku_name")).alias("tokens")).withColumn(
        "n_tokens", F.size("tokens").cast("int")
    )


def search_term_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per day: document frequency of each title token, the day's row count and mean token count."""
    rows = S.with_tokens(_sales(spark, base).select("dt", "sku_name"))
    days = rows.groupBy("dt").agg(
        F.count(F.lit(1)).alias("docs"), F.avg(F.size("tokens").cast("double")).alias("avg_len")
    )
    dfs = (
        rows.select("dt", F.explode(F.array_distinct("tokens")).alias("token"))
        .groupBy("dt", "token")
        .agg(F.count(F.lit(1)).alias("df"))
    )
    # ``days`` has one row per day; AQE broadcasts it after measuring it.
    return dfs.join(days, "dt").select("dt", "token", "docs", "df", "avg_len")


def facet_counts(spark: SparkSession, base: str, day: str = DEMO_DAY, keyword: str | None = DEMO_KEYWORD,
                 column: str | None = "user_gender", size: int = 100) -> DataFrame:
    """Hits of ``day`` per value of ``column``, the ``size`` largest buckets."""
    hits = S.search(_sales(spark, base), day, keyword)
    if column is None:
        return spark.createDataFrame([], "value string, hits bigint")
    return S.facet(hits, column, size)


def rank_by_relevance(spark: SparkSession, base: str, day: str = DEMO_DAY,
                      keyword: str | None = DEMO_KEYWORD) -> DataFrame:
    """Every hit of ``day`` with its BM25 score and its rank (a distributed global sort)."""
    hits = S.scored_search(_sales(spark, base), day, keyword).select("score", "user_id", "sku_id", "sku_name")
    return R.global_rank(hits, S.rank_order(["sku_name"])).select("rank", "score", "user_id", "sku_id", "sku_name")


def sale_detail_page(spark: SparkSession, base: str, day: str = DEMO_DAY, keyword: str | None = DEMO_KEYWORD,
                     page_no: int = 2, size: int = 10) -> DataFrame:
    """One page of the day's hits, best matches first (a top-k, not a full sort)."""
    hits = S.scored_search(_sales(spark, base), day, keyword)
    return S.page(hits, page_no, size, PAGE_TIE_BREAK).select(
        "rank", "score", "user_id", "sku_id", "sku_name", "user_gender", "user_age",
        F.col("order_amount").cast("double").alias("order_amount"), "dt",
    )


def _report_rows(counts: DataFrame) -> DataFrame:
    """Five rows (pos, grp, name, hits, total, pct) from the one-row band counts, age first."""
    labels = [(1, "age", "under_20"), (2, "age", "20_to_29"), (3, "age", "30_and_over"),
              (4, "gender", "male"), (5, "gender", "female")]
    stacked = F.explode(F.array(*[
        F.struct(F.lit(pos).alias("pos"), F.lit(grp).alias("grp"), F.lit(name).alias("name"),
                 F.col(name).alias("hits"))
        for pos, grp, name in labels
    ])).alias("b")
    return counts.select("total", stacked).select(
        "b.pos", "b.grp", "b.name", "b.hits", "total", V.share_pct(F.col("b.hits"), F.col("total")).alias("pct")
    )


def sale_detail_report(spark: SparkSession, base: str, day: str = DEMO_DAY, keyword: str | None = DEMO_KEYWORD,
                       search_table: str | None = None) -> DataFrame:
    """Total hits with age-band and gender shares, answered from the exported search table for ``day``."""
    if search_table is None:
        search_table = run_dir(spark, "search_table")
        E.export_day(_sales(spark, base), day, search_table)
    day_rows = E.read_search_table(spark, search_table, tokens=True).withColumn(
        "user_age", F.col("user_age").cast("string"))
    hits = S.search(day_rows, day, keyword)
    return _report_rows(S.band_counts(hits))


def sale_detail_response(spark: SparkSession, base: str, day: str = DEMO_DAY, keyword: str | None = DEMO_KEYWORD,
                         page_no: int = 1, size: int = 10, search_table: str | None = None) -> DataFrame:
    """The dashboard's whole answer as one row: total, share groups (age first, gender second) and the page.

    Answers from an exported search table and writes nothing when one is given.

    Every part is bounded (one aggregate row, five shares, ``size`` rows), so
    it is gathered with scalar subqueries into a single row.
    """
    if search_table is None:
        search_table = run_dir(spark, "search_table")
        E.export_day(_sales(spark, base), day, search_table)
    shares = sale_detail_report(spark, base, day, keyword, search_table)
    option = F.struct(F.col("name"), F.col("pct").alias("value"))
    groups = shares.groupBy("grp").agg(F.min("pos").alias("pos"), F.array_sort(F.collect_list(
        F.struct("pos", option.alias("option")))).alias("opts"))
    stat = groups.agg(F.array_sort(F.collect_list(F.struct(
        "pos", F.col("grp").alias("title"), F.transform("opts", lambda o: o["option"]).alias("options")))).alias("s"))
    stat = stat.select(F.transform("s", lambda g: F.struct(g["title"].alias("title"), g["options"].alias("options")))
                       .alias("stat"))
    rows = E.read_search_table(spark, search_table, tokens=True).withColumn(
        "user_age", F.col("user_age").cast("string"))
    page = S.page(S.scored_search(rows, day, keyword), page_no, size, PAGE_TIE_BREAK)
    detail = page.agg(F.array_sort(F.collect_list(F.struct(
        "rank", "score", "user_id", "sku_id", "sku_name", "user_gender", "user_age",
        F.col("order_amount").cast("double").alias("order_amount"), "dt"))).alias("detail"))
    return spark.range(1).select(
        shares.agg(F.max("total")).scalar().alias("total"),
        stat.select("stat").scalar().alias("stat"),
        F.coalesce(detail.select("detail").scalar(), F.array()).alias("detail"),
    )
