"""Batch request serving, dictionary search and approximate counts."""

import os

import pytest

from shoplens.plans import activity as A
from shoplens.plans import render
from shoplens.plans import requests as RQ
from shoplens.plans import sales as SA
from tests.conftest import assert_same_rows, data_root, duck, sf_dir

D = "2025-06-10"

BASES = [sf_dir("0.001"), sf_dir("0.01"), os.path.join(data_root(), "odd")]
IDS = ["sf0.001", "sf0.01", "odd"]


@pytest.mark.parametrize("base", BASES, ids=IDS)
@pytest.mark.parametrize("keyword", ["手机", "双卡手机", "咖啡机", "ovalis kettle", ""])
def test_dictionary_search_matches_sql(spark, base, keyword):
    sql = render(RQ.SEARCH_WITH_DICTIONARY_SQL, day=D, keyword=keyword)
    assert_same_rows(RQ.search_with_dictionary(spark, base, D, keyword), duck(base), sql)


def test_dictionary_keeps_words_whole(spark):
    from shoplens.operators.segment import segment

    words = spark.createDataFrame([("手机",), ("手机壳",), ("咖啡",), ("",)], "word string")
    texts = spark.createDataFrame([("Oskri 双卡手机壳 咖啡机",), ("",), ("手机!!壳",)], "t string")
    got = {r.t: list(r.tokens) for r in segment(texts, "t", words).collect()}
    assert got == {"Oskri 双卡手机壳 咖啡机": ["oskri", "双", "卡", "手机壳", "咖啡", "机"], "": [],
                   "手机!!壳": ["手机", "壳"]}


def test_empty_dictionary_equals_plain_search(spark):
    from shoplens.operators import search as S
    from shoplens.operators.segment import search_segmented
    from shoplens.sources import tables

    sales = tables.sale_detail(spark, sf_dir("0.01"))
    none = spark.createDataFrame([], "word string")
    for kw in ["手机", "Air Purifier", "", "!!"]:
        plain = sorted(map(tuple, S.search(sales, D, kw).select("user_id", "sku_id").collect()))
        assert sorted(map(tuple, search_segmented(sales, D, kw, none).select("user_id", "sku_id").collect())) == plain


@pytest.mark.parametrize("base", BASES, ids=IDS)
def test_serve_search_requests_matches_sql(spark, base):
    assert_same_rows(RQ.serve_search_requests(spark, base), duck(base), RQ.SERVE_SEARCH_REQUESTS_SQL)


def test_request_pages_equal_single_searches(spark):
    base = sf_dir("0.01")
    pages = RQ.serve_search_request_pages(spark, base).collect()
    got = {}
    for r in pages:
        got.setdefault(r.request_id, []).append((r["rank"], r.user_id, r.sku_id, round(r.score, 6)))
    for req in duck(base).sql("SELECT request_id, dt, keyword, start_page, page_size FROM search_requests "
                              "WHERE start_page >= 1").fetchall():
        rid, dt, kw, p, s = req
        want = [(r["rank"], r.user_id, r.sku_id, round(r.score, 6))
                for r in SA.sale_detail_page(spark, base, dt, kw, p, s).collect()]
        assert sorted(got.get(rid, [])) == sorted(want), rid


def test_rejected_requests_are_listed(spark):
    base = sf_dir("0.01")
    rejected = {r.request_id for r in RQ.rejected_search_requests(spark, base).collect()}
    answered = {r.request_id for r in RQ.serve_search_requests(spark, base).collect()}
    everything = {r[0] for r in duck(base).sql("SELECT request_id FROM search_requests").fetchall()}
    assert rejected.isdisjoint(answered) and rejected | answered == everything


@pytest.mark.parametrize("column", ["user_id", "sku_id", "user_gender"])
def test_approx_facets_within_bounds(spark, column):
    base = sf_dir("0.1")
    exact = {r.value: r.hits for r in SA.facet_counts(spark, base, D, "", column, 1_000_000).collect()}
    total = sum(exact.values())
    approx = {r.value: r.est_hits for r in RQ.approx_facet_counts(spark, base, D, "", column).collect()}
    assert len(approx) <= 100
    for value, n in exact.items():
        if n > 0.01 * total:
            assert value in approx
    for value, est in approx.items():
        assert abs(est - exact[value]) <= 0.01 * total


def test_approx_dau_within_five_percent(spark):
    base = sf_dir("0.1")
    from shoplens.operators import devices as Dv
    from shoplens.operators import logs as LG
    from shoplens.sources import tables

    exact = {r.log_date: r.dau for r in Dv.devices_per_day(LG.startup_keys(tables.app_log_lines(spark, base))).collect()}
    approx = {r.log_date: r.est_devices for r in A.approx_dau_by_day(spark, base).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_search_service_response(spark):
    base = sf_dir("0.01")
    row = RQ.sale_detail_search_service(spark, base, D, "手机", 1, 5).first()
    assert row.total == SA.search_sales(spark, base, D, "手机").count()
    assert [d["rank"] for d in row.detail] == list(range(1, min(5, row.total) + 1))
    hits = [f.hits for f in row.facet]
    assert hits == sorted(hits, reverse=True)


@pytest.mark.parametrize("base", BASES, ids=IDS)
def test_request_pages_match_sql(spark, base):
    assert_same_rows(RQ.serve_search_request_pages(spark, base), duck(base), RQ.SERVE_SEARCH_REQUEST_PAGES_SQL)


def test_requests_meet_only_rows_that_their_page_can_reach(spark):
    """Made-up sales of one title: a request for its third page of 2 needs 6 of 1,000 rows, not all of them."""
    from shoplens.operators import search as S

    sales = spark.range(1000).selectExpr("'d' AS dt", "'phone' AS sku_name", "string(999 - id) AS user_id", "'s' AS sku_id")
    scores = spark.sql("SELECT 'r' AS request_id, 'd' AS dt, 'phone' AS sku_name, 1.5D AS score, 0L AS above, 6L AS last")
    got = [r.user_id for r in S.leading_hits(scores, sales).collect()]
    assert sorted(got) == sorted(map(str, range(1000)))[:6]
