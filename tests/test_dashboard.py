"""Combined dashboard figures against their SQL statements."""

import os

import pytest

from shoplens.operators import device_table as DT
from shoplens.plans import activity as A
from shoplens.plans import dashboard as DB
from shoplens.plans import orders as O
from shoplens.plans import render
from shoplens.plans import streams as ST
from shoplens.streaming import orders as SO
from tests.conftest import assert_same_rows, data_root, duck, sf_dir

CASES = [
    ("realtime_total", lambda s, b: DB.realtime_total(s, b, "2025-06-10"), render(DB.REALTIME_TOTAL_SQL, day="2025-06-10")),
    ("realtime_total_first_day", lambda s, b: DB.realtime_total(s, b, "2025-06-01"),
     render(DB.REALTIME_TOTAL_SQL, day="2025-06-01")),
    ("daily_totals_all_days", lambda s, b: DB.daily_totals_all_days(s, b), DB.DAILY_TOTALS_ALL_DAYS_SQL),
    ("hourly_history_all_days", lambda s, b: DB.hourly_history_all_days(s, b), DB.HOURLY_HISTORY_ALL_DAYS_SQL),
]


@pytest.mark.parametrize("base", [sf_dir("0.001"), sf_dir("0.01"), os.path.join(data_root(), "odd")],
                         ids=["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, base, name, job, sql):
    assert_same_rows(job(spark, base), duck(base), sql)


def test_history_hours_sum_to_daily_devices(spark):
    base = sf_dir("0.01")
    hist = DB.hourly_history_all_days(spark, base).groupBy("day").sum("devices").collect()
    totals = {r.day: r.dau for r in DB.daily_totals_all_days(spark, base).collect()}
    assert {r.day: r["sum(devices)"] for r in hist} == totals


def test_hourly_chart_by_metric_id(spark):
    base = sf_dir("0.001")
    assert DB.realtime_hour(spark, base, "dau").count() == 24
    assert DB.realtime_hour(spark, base, "orderAmount").count() == 24
    with pytest.raises(ValueError):
        DB.realtime_hour(spark, base, "mid")


def test_figures_from_the_stored_tables(spark, tmp_path):
    """The stored device and order tables give the same figures as the raw tables, without reading those."""
    base, day, root = sf_dir("0.01"), "2025-06-10", str(tmp_path)
    A.dau_backfill(spark, base, ("2025-05-31", *(f"2025-06-{d:02d}" for d in range(1, 15))), f"{root}/devices")
    devices = DT.read_devices(spark, f"{root}/devices")
    ST.run_orders(spark, base, root)
    orders = spark.read.schema(SO.ORDER_TABLE_SCHEMA).parquet(f"{root}/orders")

    def rows(df):
        return sorted(map(repr, df.collect()))

    for job in (A.dau_total, A.dau_by_hour, A.new_devices, A.realtime_hour_dau):
        assert rows(job(spark, "no such folder", day, devices=devices)) == rows(job(spark, base, day))
    for job in (O.order_amount_total, O.order_amount_by_hour, O.realtime_hour_order_amount):
        assert rows(job(spark, "no such folder", day, orders=orders)) == rows(job(spark, base, day))
    stored = {"devices": devices, "orders": orders}
    for job in (DB.realtime_total, DB.daily_totals_all_days, DB.hourly_history_all_days):
        assert rows(job(spark, "no such folder", **stored)) == rows(job(spark, base))
