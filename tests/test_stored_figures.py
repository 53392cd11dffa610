"""Jobs that keep tables of their own and answer from them."""

import pytest
from pyspark.sql import functions as F

from shoplens.operators import logs as LG
from shoplens.plans import orders as O
from shoplens.plans import refresh as R
from shoplens.plans import render
from shoplens.plans import retention as RT
from shoplens.plans import warehouse as W
from shoplens.sources import tables
from tests.conftest import assert_same_rows, duck, sf_dir

DAY = "2025-06-10"


@pytest.mark.parametrize("job,sql", [
    (W.sale_detail_from_orders, W.SALE_DETAIL_FROM_ORDERS_SQL),
    (R.dashboard_refresh, render(R.DASHBOARD_REFRESH_SQL, day=DAY)),
    (RT.device_retention, RT.DEVICE_RETENTION_SQL),
    (O.first_order_flags, O.FIRST_ORDER_FLAGS_SQL),
])
def test_job_matches_sql(spark, job, sql):
    base = sf_dir("0.01")
    assert_same_rows(job(spark, base), duck(base), sql)


def test_refresh_reads_stored_tables_and_only_changed_days_are_summarised(spark, tmp_path):
    root = str(tmp_path)
    R.store_days(spark, sf_dir("0.001"), root)
    before = {r.id: r for r in R.refresh(spark, root, DAY).collect()}
    figures = R.refresh(spark, root, DAY)
    plan = figures._jdf.queryExecution().executedPlan().toString()
    assert "body" not in plan and "rows" not in plan.split("ReadSchema", 1)[1]
    assert any(f"{root}/hours/" in path for path in figures.inputFiles())
    # Two late devices: one was active the day before, the other is made up.
    devices = spark.read.parquet(f"{root}/devices")
    known = devices.where("log_date = date'2025-06-09'").join(devices.where(F.col("log_date") == DAY), "mid", "left_anti").first().mid
    late = spark.createDataFrame([("late device", "03"), (known, "03")], "mid string, log_hour string")
    late.withColumn("log_date", F.to_date(F.lit(DAY))).write.mode("append").partitionBy("log_date").parquet(f"{root}/devices")
    R.summarise(spark, root, [DAY])
    after = {r.id: r for r in R.refresh(spark, root, DAY).collect()}
    assert after["dau"].value == before["dau"].value + 2 == sum(after["dau"].today)
    assert after["dau"].today[3] == before["dau"].today[3] + 2 and after["dau"].yesterday == before["dau"].yesterday
    assert after["mid"].value == before["mid"].value + 1 and after["orderAmount"] == before["orderAmount"]


def test_sale_details_of_a_rerun_and_rejects(spark, tmp_path):
    """Made-up orders: one without a buyer, one known only by an update, and details with odd units and prices."""
    from tests.test_golden import ENTRY_SCHEMA

    def entry(n, table, event, *images):
        rows = [[{"name": k, "value": v} for k, v in image.items()] for image in images]
        return (n, None, "ROWDATA", "db", table, event, rows)

    when = "2020-03-01 10:00:00"
    entries = [
        entry(1, "order_info", "INSERT", {"id": "1", "user_id": "u", "create_time": when}, {"id": "2", "user_id": "", "create_time": when}),
        entry(2, "order_info", "UPDATE", {"id": "3", "user_id": "u", "create_time": when}),
        entry(3, "order_info", "INSERT", {"id": "1", "user_id": "other", "create_time": when}),
        entry(4, "order_detail", "INSERT", *[{"id": str(i), "order_id": o, "sku_id": s, "sku_num": n, "order_price": p} for i, (o, s, n, p) in enumerate([
            ("1", "s", "2", "0.005"), ("1", "s", "1", "1"), ("2", "s", "1", "1"), ("3", "s", "1", "1"), ("1", "", "1", "1"),
            ("1", "s", "1.5", "1"), ("1", "s", "1", "free")])]),
        entry(5, "user_info", "INSERT", {"id": "u", "gender": "F", "user_level": "1", "birthday": "2000-03-02"}),
        entry(6, "user_info", "UPDATE", {"id": "u", "gender": "F", "user_level": "2", "birthday": "2000-03-02"}),
    ]
    spark.createDataFrame(entries + entries[3:4], ENTRY_SCHEMA).write.parquet(f"{tmp_path}/binlog_entries.parquet")
    for _ in range(2):
        rows = W.sale_detail_from_orders(spark, str(tmp_path), f"{tmp_path}/out").collect()
        assert [tuple(r) for r in rows] == [("2020-03-01", "u", "s", "F", 19, "2", 3, 1, 1.01)]
        assert sorted(r.id for r in spark.read.parquet(f"{tmp_path}/out/rejects").collect()) == ["2", "3", "4", "5", "6"]


def test_any_range_of_days_is_estimated_from_sketches(spark, tmp_path):
    base, path = sf_dir("0.01"), f"{tmp_path}/days"
    RT.active_devices_rolling(spark, base, path=path)
    active = LG.startup_keys(tables.app_log_lines(spark, base)).select("mid", "log_date").distinct().toPandas()
    estimates = RT.active_over(spark, path, [3, 7, 30]).collect()
    assert len(estimates) == 3 * ((active.log_date.max() - active.log_date.min()).days + 1)
    for r in estimates:
        age = active.log_date.map(lambda day: (r.last_day - day).days)
        exact = active.mid[(age >= 0) & (age < r.days)].nunique()
        assert abs(r.est_devices - exact) <= 0.05 * exact
