"""Export and keyword search jobs against their SQL statements."""

import os

import pytest

from shoplens.plans import render
from shoplens.plans import sales as SA
from tests.conftest import assert_same_rows, data_root, duck, sf_dir

D = "2025-06-10"
K = "手机"

CASES = [
    ("export_sale_day", lambda s, b: SA.export_sale_day(s, b, D), render(SA.EXPORT_SALE_DAY_SQL, day=D)),
    ("export_sale_all_days", lambda s, b: SA.export_sale_all_days(s, b), SA.EXPORT_SALE_ALL_DAYS_SQL),
    ("search_sales", lambda s, b: SA.search_sales(s, b, D, K), render(SA.SEARCH_SALES_SQL, day=D, keyword=K)),
    ("search_sales_latin", lambda s, b: SA.search_sales(s, b, D, "AIR purifier"),
     render(SA.SEARCH_SALES_SQL, day=D, keyword="AIR purifier")),
    ("search_sales_blank", lambda s, b: SA.search_sales(s, b, D, " 　 "),
     render(SA.SEARCH_SALES_SQL, day=D, keyword=" 　 ")),
    ("search_sales_punctuation", lambda s, b: SA.search_sales(s, b, D, "!!"),
     render(SA.SEARCH_SALES_SQL, day=D, keyword="!!")),
    ("sku_name_tokens", lambda s, b: SA.sku_name_tokens(s, b), SA.SKU_NAME_TOKENS_SQL),
    ("search_term_stats", lambda s, b: SA.search_term_stats(s, b), SA.SEARCH_TERM_STATS_SQL),
    ("facet_counts", lambda s, b: SA.facet_counts(s, b, D, K, "user_gender"),
     render(SA.FACET_COUNTS_SQL, day=D, keyword=K, column="user_gender", size=100)),
    ("facet_counts_price", lambda s, b: SA.facet_counts(s, b, D, "", "order_price", 5),
     render(SA.FACET_COUNTS_SQL, day=D, keyword="", column="order_price", size=5)),
    ("rank_by_relevance", lambda s, b: SA.rank_by_relevance(s, b, D, K),
     render(SA.RANK_BY_RELEVANCE_SQL, day=D, keyword=K)),
    ("rank_by_relevance_two_terms", lambda s, b: SA.rank_by_relevance(s, b, D, "双卡 手机"),
     render(SA.RANK_BY_RELEVANCE_SQL, day=D, keyword="双卡 手机")),
    ("sale_detail_page", lambda s, b: SA.sale_detail_page(s, b, D, K, 2, 10),
     render(SA.SALE_DETAIL_PAGE_SQL, day=D, keyword=K, page=2, size=10)),
    ("sale_detail_page_blank", lambda s, b: SA.sale_detail_page(s, b, D, "", 1, 7),
     render(SA.SALE_DETAIL_PAGE_SQL, day=D, keyword="", page=1, size=7)),
    ("sale_detail_report", lambda s, b: SA.sale_detail_report(s, b, D, K),
     render(SA.SALE_DETAIL_REPORT_SQL, day=D, keyword=K)),
    ("sale_detail_report_no_day", lambda s, b: SA.sale_detail_report(s, b, "2024-01-01", K),
     render(SA.SALE_DETAIL_REPORT_SQL, day="2024-01-01", keyword=K)),
]


@pytest.mark.parametrize("base", [sf_dir("0.001"), sf_dir("0.01"), os.path.join(data_root(), "odd")],
                         ids=["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, base, name, job, sql):
    assert_same_rows(job(spark, base), duck(base), sql)


def test_pages_are_disjoint_and_cover_all_hits(spark):
    base = sf_dir("0.01")
    everything = SA.rank_by_relevance(spark, base, D, K).collect()
    seen = []
    for p in range(1, len(everything) // 10 + 2):
        seen += [r["rank"] for r in SA.sale_detail_page(spark, base, D, K, p, 10).collect()]
    assert sorted(seen) == list(range(1, len(everything) + 1))


def test_more_terms_never_add_hits(spark):
    base = sf_dir("0.01")
    one = SA.search_sales(spark, base, D, "手").count()
    two = SA.search_sales(spark, base, D, "手 机").count()
    assert two <= one
    assert SA.search_sales(spark, base, D, "机 手").count() == two
    assert SA.search_sales(spark, base, D, "AIR").count() == SA.search_sales(spark, base, D, "air").count()


def test_share_rounding_is_half_up():
    from pyspark.sql import functions as F

    from shoplens.functions.values import share_pct
    from shoplens.session import build_session

    spark = build_session("local[2]")
    row = spark.range(1).select(share_pct(F.lit(23), F.lit(80)).alias("p"), share_pct(F.lit(0), F.lit(0)).alias("z")).first()
    assert row.p == 28.8 and row.z == 0.0


def test_export_rerun_and_empty_day(spark, tmp_path):
    import warnings

    from shoplens.operators import export as E
    from shoplens.sources import tables

    base = sf_dir("0.001")
    path = str(tmp_path / "search")
    sales = tables.sale_detail(spark, base)
    E.export_day(sales, D, path)
    E.export_day(sales, "2025-06-11", path)
    first = sorted(map(tuple, E.read_search_table(spark, path).collect()), key=repr)
    E.export_day(sales, D, path)
    with warnings.catch_warnings(record=True) as caught:
        warnings.simplefilter("always")
        assert E.export_day(sales, "2024-01-01", path) == 0
    assert caught
    assert sorted(map(tuple, E.read_search_table(spark, path).collect()), key=repr) == first


def test_sale_detail_response_holds_report_and_page(spark):
    base = sf_dir("0.01")
    row = SA.sale_detail_response(spark, base, D, K, 1, 5).first()
    report = {r.name: r.pct for r in SA.sale_detail_report(spark, base, D, K).collect()}
    assert row.total == SA.search_sales(spark, base, D, K).count()
    assert [g.title for g in row.stat] == ["age", "gender"]
    assert [o.name for o in row.stat[0].options] == ["under_20", "20_to_29", "30_and_over"]
    assert {o.name: o.value for g in row.stat for o in g.options} == report
    page = SA.sale_detail_page(spark, base, D, K, 1, 5).collect()
    assert [(d["rank"], d.user_id, d.sku_id) for d in row.detail] == [(p["rank"], p.user_id, p.sku_id) for p in page]


def test_exports_leave_no_old_rows(spark, tmp_path):
    from shoplens.operators import export as E

    path = str(tmp_path / "search")
    sales = spark.read.parquet(sf_dir("0.001") + "/sale_detail_daycount.parquet")
    E.export_all_days(sales, path)
    day = sales.agg({"dt": "max"}).first()[0]
    rest = sales.where(sales.dt != day)
    with pytest.warns(UserWarning):
        assert E.export_day(rest, day, path) == 0
    assert E.read_search_table(spark, path).count() == rest.count()
    E.export_day(sales, day, path)
    E.export_all_days(rest, path)
    assert E.read_search_table(spark, path).count() == rest.count()
