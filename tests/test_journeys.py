"""Order history, visits, attribution, backfill from the archive, and ranking within large groups."""

import os

import pytest
from pyspark.sql import functions as F

from shoplens.operators.asof import with_last_known
from shoplens.operators.ranking import rank_within
from shoplens.plans import activity as A
from shoplens.plans import journeys as J
from shoplens.plans import requests as RQ
from shoplens.plans import streams as ST
from shoplens.operators import device_table as DT
from shoplens.streaming import history as SH
from tests.conftest import assert_same_rows, data_root, duck, sf_dir
from tests.test_golden import ENTRY_SCHEMA

BASES = [sf_dir("0.01"), os.path.join(data_root(), "odd")]


@pytest.mark.parametrize("base", BASES, ids=["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (J.app_visits, J.APP_VISITS_SQL),
    (J.order_attribution, J.ORDER_ATTRIBUTION_SQL),
    (ST.order_history, ST.ORDER_HISTORY_SQL),
])
def test_job_matches_sql(spark, base, job, sql):
    assert_same_rows(job(spark, base), duck(base), sql)


def test_backfill_from_the_archive_equals_the_raw_lines(spark, tmp_path):
    base, days = sf_dir("0.01"), list(A.BACKFILL_DAYS)
    keys = ["log_date", "mid", "ts", "log_hour", "log_hour_minute"]
    got = ST.archive_dau_backfill(spark, base)
    assert sorted(map(tuple, got.select(*keys).collect())) == sorted(map(tuple, A.dau_backfill(spark, base).select(*keys).collect()))
    # Another day stays, and a given day without startups ends up empty.
    path = f"{tmp_path}/devices"
    got.limit(2).withColumn("log_date", F.explode(F.array(*[F.to_date(F.lit(d)) for d in ["2001-01-01", "2001-01-02"]]))).write.partitionBy(
        "log_date").parquet(path)
    ST.run_collector(spark, base, str(tmp_path))
    for _ in range(2):
        DT.backfill_from_archive(spark, f"{tmp_path}/archive", ["2001-01-01", *days], path)
        table = spark.read.schema(DT.ARCHIVED_SCHEMA).parquet(path)
        assert table.where("log_date = date'2001-01-01'").isEmpty() and table.where("log_date = date'2001-01-02'").count() == 2
        assert table.count() == got.count() + 2


def test_history_of_late_and_repeated_loads(spark, tmp_path):
    """Made-up changes of one order that arrive last first, one load at a time."""
    import datetime as dt

    def entry(n, event, status, order="1"):
        image = [{"name": k, "value": v} for k, v in {"id": order, "order_status": status, "consignee_tel": "13912345678"}.items()]
        return (n, dt.datetime(2020, 3, 1, n), "ROWDATA", "db", "order_info", event, [image])

    write, root = SH.history_writer(str(tmp_path)), str(tmp_path)
    loads = [[entry(5, "UPDATE", "new again")], [entry(1, "INSERT", "new"), entry(1, "INSERT", "new")], [entry(4, "DELETE", "paid")],
             [entry(3, "UPDATE", "paid"), entry(2, "INSERT", "x", "")], [entry(1, "INSERT", "new")]]
    for batch_id, load in enumerate(loads):
        for _ in range(2):
            write(spark.createDataFrame(load, ENTRY_SCHEMA), batch_id)
    rows = SH.read_history(spark, root).orderBy("entry_id").collect()
    assert [(r.entry_id, r.next_entry_id, r.order_status, r.valid_to and r.valid_to.hour) for r in rows] == [
        (1, 3, "new", 3), (3, 4, "paid", 4), (5, None, "new again", None)]
    assert {r.consignee_tel for r in rows} == {"139********"}
    assert [r.entry_id for r in SH.read_quarantine(spark, root).collect()] == [2]


def test_a_large_group_is_ranked_over_many_tasks(spark):
    rows = spark.range(20_000).select(F.when(F.col("id") % 10 < 8, "hot").when(F.col("id") % 10 == 8, "b").alias("k"),
                                      F.hash("id").alias("v"), "id")
    ranked = rank_within(rows, ["k"], [F.col("v").desc(), F.col("id")], partitions=16)
    got = ranked.select("*", F.spark_partition_id().alias("part")).toPandas()
    want = got.sort_values(["v", "id"], ascending=[False, True]).groupby("k", dropna=False).cumcount() + 1
    assert (got["rank"] == want.reindex(got.index)).all() and len(got) == 20_000


@pytest.mark.parametrize("page", [1, 30])
def test_deep_pages_match_sql(spark, tmp_path, page):
    """Made-up requests for pages beyond row 1,000, with and without a keyword."""
    base = sf_dir("0.1")
    os.symlink(f"{base}/sale_detail_daycount.parquet", f"{tmp_path}/sale_detail_daycount.parquet")
    asked = [("k", "2025-06-10", "手机", page, 50), ("blank", "2025-06-10", " ", page, 50), ("none", "2025-06-10", "!!", page, 50)]
    spark.createDataFrame(asked, "request_id string, dt string, keyword string, start_page int, page_size int").write.parquet(
        f"{tmp_path}/search_requests.parquet")
    con = duck(sf_dir("0.1"))
    con.sql(f"CREATE OR REPLACE VIEW search_requests AS SELECT * FROM read_parquet('{tmp_path}/search_requests.parquet/*.parquet')")
    pages = RQ.serve_search_request_pages(spark, str(tmp_path))
    assert pages.where("request_id = 'blank'").count() == 50
    assert_same_rows(pages, con, RQ.SERVE_SEARCH_REQUEST_PAGES_SQL)


def test_values_carried_over_are_not_broadcast(spark):
    """There is one for every hour of every device, far more than fit the driver, however small the plan takes them to be."""
    rows = spark.sql("""VALUES ('a', timestamp'2020-01-01 10:05:00', 1, 7), ('a', timestamp'2020-01-01 12:00:00', 2, NULL),
                        ('b', timestamp'2020-01-01 12:00:00', 3, NULL) AS rows(k, t, n, v)""")
    got = with_last_known(rows, "k", "t", ["n"], F.col("v"), "last")
    assert "Broadcast" not in got._jdf.queryExecution().executedPlan().toString()
    assert {r.n: r["last"] for r in got.collect()} == {1: 7, 2: 7, 3: None}
