"""Streaming jobs: results against batch equivalents, restarts and state bounds."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from shoplens.plans import activity as A
from shoplens.plans import orders as O
from shoplens.plans import streams as ST
from shoplens.streaming import collector as SC
from shoplens.streaming import devices as SD
from shoplens.streaming import mirror as SM
from tests.conftest import assert_same_rows, duck, sf_dir


@pytest.fixture(scope="module")
def base():
    return sf_dir("0.01")


def test_dau_stream_emits_each_pair_once_from_a_real_line(spark, base):
    got = ST.dau_stream(spark, base)
    rows = got.collect()
    keys = [(r.log_date, r.mid) for r in rows]
    assert len(keys) == len(set(keys))
    batch = {(r.log_date, r.mid) for r in A.dau_daily_first_start(spark, base).collect()}
    assert set(keys) == batch
    lines = A.decode_startup_logs(spark, base).select("mid", "ts", "log_date", "log_hour", "log_hour_minute")
    joined = got.join(lines, ["mid", "ts", "log_date", "log_hour", "log_hour_minute"], "left_semi").count()
    assert joined == len(rows)


def test_dedup_batch_counts_match_sql(spark, base):
    assert_same_rows(ST.dedup_batch_counts(spark, base), duck(base), ST.DEDUP_BATCH_COUNTS_SQL)


def test_live_hourly_dau_sums_to_daily_devices(spark, base):
    hourly = ST.live_hourly_dau(spark, base)
    per_day = hourly.groupBy(F.to_date("window_start").alias("log_date")).agg(F.sum("devices").alias("n"))
    daily = {r.log_date: r.n for r in per_day.collect()}
    exact = {r.day: r.dau for r in __import__("shoplens.plans.dashboard", fromlist=["x"]).daily_totals_all_days(
        spark, base).collect() if r.dau}
    assert daily == exact


def test_order_stream_matches_sql(spark, base):
    assert_same_rows(ST.order_stream(spark, base), duck(base), ST.ORDER_STREAM_SQL)


def test_order_stream_rejects_match_batch(spark, base):
    got = ST.order_stream_rejects(spark, base)
    assert_same_rows(got, duck(base), O.ORDER_REJECTS_SQL)


def test_live_hourly_order_amount_matches_sql(spark, base):
    assert_same_rows(ST.live_hourly_order_amount(spark, base), duck(base), ST.LIVE_HOURLY_ORDER_AMOUNT_SQL)


def test_streams_lose_nothing_of_a_table_whose_files_are_in_no_time_order(spark, tmp_path, monkeypatch):
    from functools import partial

    from shoplens.sources import tables

    small, mixed = sf_dir("0.001"), str(tmp_path)
    for name in (tables.APP_LOG_LINES, tables.BINLOG_ENTRIES):
        tables.read_table(spark, small, name).repartition(4).write.parquet(tables.table_path(mixed, name))
    monkeypatch.setattr(tables, "stream_table", partial(tables.stream_table, files_per_batch=1))
    assert_same_rows(ST.order_stream(spark, mixed), duck(small), ST.ORDER_STREAM_SQL)
    assert_same_rows(ST.order_stream_rejects(spark, mixed), duck(small), O.ORDER_REJECTS_SQL)
    assert_same_rows(ST.live_hourly_order_amount(spark, mixed), duck(small), ST.LIVE_HOURLY_ORDER_AMOUNT_SQL)
    assert_same_rows(ST.dedup_batch_counts(spark, mixed), duck(small), ST.DEDUP_BATCH_COUNTS_SQL)
    assert ST.change_feed_to_order_topic(spark, mixed).count() == O.order_topic_messages(spark, small).count()
    devices = A.dau_daily_first_start(spark, small).count()
    assert ST.dau_stream(spark, mixed).count() == devices
    assert ST.live_hourly_dau(spark, mixed).agg(F.sum("devices")).first()[0] == devices


def test_relay_publishes_each_image_once(spark, base):
    got = ST.change_feed_to_order_topic(spark, base)
    batch = O.order_topic_messages(spark, base)
    a = sorted((r.entry_id, r.row_pos, json.dumps(json.loads(r.value), sort_keys=True)) for r in got.collect())
    b = sorted((r.entry_id, r.row_pos, json.dumps(json.loads(r.value), sort_keys=True)) for r in batch.collect())
    assert a == b


def test_collector_stamps_and_routes(spark, base):
    got = {r.line_id: r for r in ST.collect_app_logs(spark, base).collect()}
    rejected = {r.line_id for r in A.reject_bad_log_lines(spark, base).collect()}
    lines = duck(base).sql("SELECT line_id, body, epoch_us(received_at) // 1000 FROM app_log_lines").fetchall()
    assert len(got) + len(rejected) == len(lines)
    for line_id, body, ts in lines:
        if line_id in rejected:
            continue
        r = got[line_id]
        obj = json.loads(body.lstrip().lstrip("﻿"))
        value = json.loads(r.value)
        assert r.ts == ts and value["ts"] == ts
        obj["ts"] = ts
        assert value == obj
        assert r.topic == ("startup" if obj.get("type") == "startup" else "event")


def test_collector_archive_and_quarantine(spark, base, tmp_path):
    from shoplens.streaming import collector as SC
    from shoplens.streaming.replay import replay, run_available
    from shoplens.sources import tables

    root = str(tmp_path)
    lines = tables.read_table(spark, base, tables.APP_LOG_LINES)

    def run_once():
        feed = spark.readStream.schema(lines.schema).parquet(f"{root}/feed")
        w = SC.batch_writer(f"{root}/topics", f"{root}/archive", f"{root}/quarantine")
        run_available(feed.writeStream.foreachBatch(w).option("checkpointLocation", f"{root}/ckpt"))

    replay(lines, "line_id", f"{root}/feed", 2, run_once)
    # A rerun with nothing new changes nothing.
    run_once()
    archive = spark.read.text(f"{root}/archive")
    quarantine = spark.read.schema(SC.QUARANTINE_SCHEMA).parquet(f"{root}/quarantine")
    rejected = A.reject_bad_log_lines(spark, base)
    assert sorted(r.line_id for r in quarantine.collect()) == sorted(r.line_id for r in rejected.collect())
    assert archive.count() == lines.count() - rejected.count()
    per_day = {r.log_date: r["count"] for r in archive.groupBy("log_date").count().collect()}
    assert sum(per_day.values()) == archive.count()


def test_topic_devices_survive_restarts_and_repeated_messages(spark, base, tmp_path):
    """The topic grows between runs, once by messages that were delivered before and one without a device."""
    published = f"{tmp_path}/collected"
    ST.run_collector(spark, base, published)
    messages = spark.read.parquet(f"{published}/topics").where("topic = 'startup'").select("value").persist()
    topics, root = f"{tmp_path}/topics", f"{tmp_path}/job"
    halves = messages.randomSplit([0.5, 0.5], seed=1)
    for n, part in enumerate([*halves, halves[0].limit(100).union(spark.createDataFrame([('{"type":"startup","mid":7}',)], "value string"))]):
        part.write.parquet(f"{topics}/topic=startup/batch_id={n}")
        ST.run_topic_devices(spark, topics, root)
    rows = SD.read_device_table(spark, root).collect()
    keys = [(r.log_date, r.mid) for r in rows]
    assert len(keys) == len(set(keys))
    assert set(keys) == {(r.log_date, r.mid) for r in A.dau_daily_first_start(spark, base).collect()}
    unusable = {r.value for r in messages.collect() if not json.loads(r.value).get("mid")} | {'{"type":"startup","mid":7}'}
    assert {r.value for r in spark.read.parquet(f"{root}/quarantine").collect()} == unusable


def test_order_mirror_matches_sql(spark, base):
    assert_same_rows(ST.order_table_mirror(spark, base), duck(base), ST.ORDER_TABLE_MIRROR_SQL)


def test_mirror_and_amounts_follow_changes_in_any_order(spark, tmp_path):
    """Made-up changes: an update, a move to another hour, a delete, and old entries delivered late and again."""
    from tests.test_golden import ENTRY_SCHEMA, _image

    def entry(n, event, id_, amount, hour):
        row = [_image(id_, amount, f"2020-06-05 {hour}:05:00", "13800000000")]
        return (n, dt.datetime(2020, 6, 5, 10, tzinfo=dt.timezone.utc), "ROWDATA", "db", "order_info", event, row)

    batches = [
        ([entry(1, "INSERT", "a", "1.001", "09"), entry(2, "INSERT", "b", "2", "09"), entry(3, "INSERT", None, "5", "09")],
         {9: (2, 3.0)}, {"a", "b"}),
        ([entry(7, "DELETE", "b", "2", "09"), entry(5, "UPDATE", "a", "4.00", "10")], {10: (1, 4.0)}, {"a"}),
        ([entry(2, "INSERT", "b", "2", "09"), entry(4, "UPDATE", "a", "9", "11"), entry(6, "INSERT", "c", None, "09")],
         {9: (1, 0.0), 10: (1, 4.0)}, {"a", "c"}),
    ]
    folder, root = f"{tmp_path}/binlog_entries.parquet", f"{tmp_path}/job"
    for n, (rows, hours, ids) in enumerate(batches):
        spark.createDataFrame(rows, ENTRY_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
        ST.run_mirror(spark, str(tmp_path), root, with_hourly=True)
        if n == 1:
            SM.merge_changes(spark, root)
        assert {r.window_start.hour: (r.orders, r.order_amount) for r in SM.current_amounts(spark, root).collect()} == hours
        table = SM.current_orders(spark, root).collect()
        assert {r.id for r in table} == ids and {r.consignee_tel for r in table} == {"138********"}
    assert spark.read.parquet(f"{root}/quarantine").count() == 1


def test_live_current_amounts_match_sql(spark, base):
    assert_same_rows(ST.live_current_order_amount(spark, base), duck(base), ST.LIVE_CURRENT_ORDER_AMOUNT_SQL)


def test_amounts_survive_an_order_dated_far_ahead(spark, tmp_path):
    """Made-up feed in three files: one order has a creation time in 2099, and one entry comes again in a later file."""
    from tests.test_golden import ENTRY_SCHEMA, _image

    folder = f"{tmp_path}/binlog_entries.parquet"
    times = ["2020-06-05 09:05:00", "2099-01-01 00:00:00", "2020-06-05 09:30:00"]
    for i in range(len(times) + 1):
        n = i % len(times)
        row = [_image(str(n), "2.50", times[n], None)]
        entry = (n, dt.datetime(2020, 6, 5, 10 + n, tzinfo=dt.timezone.utc), "ROWDATA", "db", "order_info", "INSERT", row)
        spark.createDataFrame([entry], ENTRY_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    root = f"{tmp_path}/job"
    ST.run_orders(spark, str(tmp_path), root, with_hourly=True)
    ST.run_orders(spark, str(tmp_path), root, with_hourly=True)
    assert spark.read.parquet(f"{root}/orders").count() == 3
    got = {r.window_start.year: (r.orders, r.order_amount) for r in ST.live_hourly_order_amount(spark, str(tmp_path)).collect()}
    assert got == {2020: (2, 5.0), 2099: (1, 2.5)}


def test_collector_keeps_no_batch_in_memory(spark, tmp_path, monkeypatch):
    """A cached partition is as large as what one task has parsed; files are read in parts.  The lines are made up."""
    lines = spark.sql("""VALUES (1L, timestamp'2020-01-01 10:00:00', '{"type":"startup","mid":"a"}'), (2L, timestamp'2020-01-01 11:00:00', '{}'),
                         (3L, timestamp'2020-01-02 10:00:00', 'no object') AS lines(line_id, received_at, body)""")
    monkeypatch.setattr(type(lines), "persist", None)
    monkeypatch.setattr(type(lines), "cache", None)
    folders = [f"{tmp_path}/{name}" for name in ["topics", "archive", "quarantine"]]
    write = SC.batch_writer(*folders)
    for _ in range(2):
        write(lines, 0)
    topics, archive, quarantine = (spark.read.format(f).load(path) for f, path in zip(["parquet", "text", "parquet"], folders))
    assert {(r.line_id, r.topic) for r in topics.collect()} == {(1, "startup"), (2, "event")}
    assert topics.count() == archive.count() == 2
    assert [(r.line_id, r.received_at.hour, r.body) for r in quarantine.collect()] == [(3, 10, "no object")]
