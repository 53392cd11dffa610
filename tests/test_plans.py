"""Plan shape: filters reach the scan, columns are pruned, no Python runs where built-ins suffice."""

import pytest

from shoplens.plans import activity as A
from shoplens.plans import dashboard as DB
from shoplens.plans import orders as O
from shoplens.plans import requests as RQ
from shoplens.plans import sales as SA
from tests.conftest import sf_dir

D = "2025-06-10"


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = {
    "dau_total": lambda s, b: A.dau_total(s, b, D),
    "realtime_hour_dau": lambda s, b: A.realtime_hour_dau(s, b, D),
    "dau_daily_first_start": lambda s, b: A.dau_daily_first_start(s, b),
    "daily_totals_all_days": lambda s, b: DB.daily_totals_all_days(s, b),
    "order_amount_total": lambda s, b: O.order_amount_total(s, b, D),
    "search_sales": lambda s, b: SA.search_sales(s, b, D, "手机"),
    "sale_detail_page": lambda s, b: SA.sale_detail_page(s, b, D, "手机", 1, 10),
    "serve_search_requests": lambda s, b: RQ.serve_search_requests(s, b),
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_python_evaluation(spark, name):
    text = plan_text(JOBS[name](spark, sf_dir("0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in text


def test_day_filters_reach_the_scan(spark):
    text = plan_text(A.dau_total(spark, sf_dir("0.001"), D))
    assert "PushedFilters: [IsNotNull(received_at), GreaterThanOrEqual(received_at" in text
    text = plan_text(SA.search_sales(spark, sf_dir("0.001"), D, "手机"))
    assert "EqualTo(dt,2025-06-10)" in text


def test_log_scans_read_only_needed_columns(spark):
    text = plan_text(A.dau_total(spark, sf_dir("0.001"), D))
    assert "collector" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_device_dedup_aggregates_before_the_shuffle(spark):
    text = plan_text(A.dau_daily_first_start(spark, sf_dir("0.001")))
    assert "partial_min" in text
    assert "Window" not in text


@pytest.mark.parametrize("job", [O.order_amount_total, O.order_amount_by_hour, O.realtime_hour_order_amount])
def test_order_day_is_chosen_before_the_shuffle(spark, job):
    text = plan_text(job(spark, sf_dir("0.001"), D))
    below = text[text.rindex("Exchange hashpartitioning(entry_id"):]
    assert "2025-06-10" in below or "20249" in below
