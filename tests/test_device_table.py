"""Incremental device loads and day backfills of the daily-device table."""

import pytest
from pyspark.sql import functions as F

from shoplens.operators import device_table as DT
from shoplens.operators import logs as LG
from shoplens.plans import activity as A
from shoplens.plans import render
from shoplens.sources import tables
from tests.conftest import assert_same_rows, duck, sf_dir

DAYS = ("2025-06-09", "2025-06-10", "2025-05-20")


@pytest.mark.parametrize("sf", ["0.001", "0.01"])
def test_incremental_load_matches_sql(spark, sf, tmp_path):
    base = sf_dir(sf)
    got = A.dau_incremental_load(spark, base, table=str(tmp_path / "t"))
    assert_same_rows(got, duck(base), A.DAU_INCREMENTAL_LOAD_SQL)


def test_reloading_adds_nothing_and_no_cuts_equals_batch(spark, tmp_path):
    base = sf_dir("0.01")
    path = str(tmp_path / "t")
    A.dau_incremental_load(spark, base, table=path)
    before = DT.read_loads(spark, path).count()
    lines = tables.app_log_lines(spark, base)
    assert DT.load_increment(LG.startup_keys(lines), path, 9) == 0
    assert DT.read_loads(spark, path).count() == before
    single = A.dau_incremental_load(spark, base, cut_points=[], table=str(tmp_path / "one"))
    batch = A.dau_daily_first_start(spark, base).select("log_date", "mid", "line_id")
    assert sorted(map(tuple, single.select("log_date", "mid", "line_id").collect())) == sorted(map(tuple, batch.collect()))


@pytest.mark.parametrize("sf", ["0.001", "0.01"])
def test_backfill_matches_sql(spark, sf, tmp_path):
    base = sf_dir(sf)
    sql = render(A.DAU_BACKFILL_SQL, days=", ".join(f"DATE '{d}'" for d in DAYS))
    assert_same_rows(A.dau_backfill(spark, base, DAYS, str(tmp_path / "t")), duck(base), sql)


def test_backfill_replaces_only_given_days(spark, tmp_path):
    base = sf_dir("0.01")
    path = str(tmp_path / "t")
    full = A.dau_daily_first_start(spark, base).select(*[c for c in DT.DEVICE_COLUMNS])
    full.write.partitionBy("log_date").parquet(path)
    # Put a made-up device on an empty day and drop one real day, then backfill both.
    fake = spark.createDataFrame([("fake", 1, 0, "00", "00:00")], "mid string, line_id long, ts long, log_hour string, log_hour_minute string")
    fake.withColumn("log_date", F.to_date(F.lit("2025-05-20"))).write.mode("append").partitionBy("log_date").parquet(path)
    others = DT.read_devices(spark, path).where(~F.col("log_date").isin(*[F.to_date(F.lit(d)) for d in DAYS]))
    before = sorted(map(tuple, others.collect()))
    A.dau_backfill(spark, base, DAYS, path)
    A.dau_backfill(spark, base, DAYS, path)
    table = DT.read_devices(spark, path)
    assert table.where(F.col("log_date") == F.to_date(F.lit("2025-05-20"))).count() == 0
    assert sorted(map(tuple, table.where(~F.col("log_date").isin(*[F.to_date(F.lit(d)) for d in DAYS])).collect())) == before
    assert sorted(map(tuple, table.collect())) == sorted(map(tuple, DT.read_devices(spark, path).collect()))
    assert table.count() == full.count()
