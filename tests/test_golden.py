"""Hand-made edge cases with values worked out by hand.

All rows here are made up for the tests.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from shoplens.operators import changefeed as C
from shoplens.operators import logs as LG
from shoplens.operators import search as S
from shoplens.plans.streams import run_batches
from shoplens.streaming import devices as SD
from shoplens.streaming import orders as SO
from shoplens.streaming.collector import stamped

UTC = dt.timezone.utc
LINES_SCHEMA = "line_id long, received_at timestamp, collector string, body string"


def at(ms: int) -> dt.datetime:
    return dt.datetime.fromtimestamp(ms / 1000, tz=UTC)


def startup(mid: str) -> str:
    return json.dumps({"type": "startup", "mid": mid, "os": "ios", "ts": 0})


# Micro-batches of startups: (mid, epoch ms of arrival at the collector).
DEDUP_BATCHES = [
    [("a", 1591315800000), ("b", 1591351200000)],
    [("c", 1591358400000), ("b", 1591349400000)],
    [("c", 1591362000000)],
    [("a", 1591401000000), ("l", 1591318800000)],
    [("a", 1591401900000)],
    [("z", 1591617600000)],
    [("z", 1591621200000)],
    [("late", 1591326000000)],
]


def test_stream_dedup_across_batches_midnight_and_late_rows(spark, tmp_path):
    feed, root = str(tmp_path / "feed"), str(tmp_path / "out")
    line_id = 0
    last = None
    for batch in DEDUP_BATCHES:
        rows = []
        for mid, ms in batch:
            line_id += 1
            rows.append((line_id, at(ms), "c1", startup(mid)))
        spark.createDataFrame(rows, LINES_SCHEMA).write.mode("append").parquet(feed)
        stream = spark.readStream.schema(LINES_SCHEMA).parquet(feed)
        progress = run_batches(stream, SD.device_writer(root), f"{root}/ckpt")
        last = progress[-1] if progress else last
    per_day = {}
    for r in SD.read_device_table(spark, root).collect():
        per_day.setdefault(r.log_date.isoformat(), []).append((r.mid, r.log_hour))
    assert sorted(per_day["2020-06-05"]) == [("a", "00"), ("b", "10"), ("c", "12"), ("l", "01"), ("late", "03")]
    assert per_day["2020-06-06"] == [("a", "00")]
    assert per_day["2020-06-08"] == [("z", "12")]
    # No device of a closed day remains in state.
    assert sum(op.numRowsTotal for op in last.stateOperators) <= 1


def test_batch_dedup_keeps_the_earliest_line(spark):
    from shoplens.operators import devices as D

    rows, line_id = [], 0
    for batch in DEDUP_BATCHES:
        for mid, ms in batch:
            line_id += 1
            rows.append((line_id, at(ms), "c1", startup(mid)))
    lines = spark.createDataFrame(rows, LINES_SCHEMA)
    firsts = D.first_startup_per_device(LG.startup_rows(lines)).where(F.col("log_date") == F.to_date(F.lit("2020-06-05")))
    assert sorted((r.mid, r.log_hour) for r in firsts.collect()) == [
        ("a", "00"), ("b", "09"), ("c", "12"), ("l", "01"), ("late", "03")]


def test_collector_stamps_routes_and_rejects(spark):
    now = dt.datetime(2020, 6, 5, 12, 0, tzinfo=UTC)
    bodies = [
        '{"type":"startup","mid":"a","ts":1}',
        '{"type":"event","pgid":3,"x":{"y":1}}',
        '{"type":"Startup"}',
        '{"mid":"a"}',
        '﻿{"type":" event","mid":""}\n',
        '{bad',
        '[1,2]',
        '{"a":1} trailing',
        '{"a":1}{"b":2}',
        '\f{"type":"startup","mid":"b"}\r\n',
        '{"type":"startup","mid":"x"}] garbage',
        '{"type":"startup","mid":"x"}],[{"b":2}',
        '{"price":1.0,"n":1,"n":2,"a \\"b\\"":"x\\n1.0","none":null,\n"list":[100.00,\n true]}',
    ]
    lines = spark.createDataFrame([(i, now, "c1", b) for i, b in enumerate(bodies)], LINES_SCHEMA)
    routed = {r.line_id: r for r in stamped(lines).where("valid").collect()}
    stamp = int(now.timestamp() * 1000)
    assert routed[0].topic == "startup" and json.loads(routed[0].value) == {"type": "startup", "mid": "a", "ts": stamp}
    assert routed[1].topic == "event"
    assert json.loads(routed[1].value) == {"type": "event", "pgid": 3, "x": {"y": 1}, "ts": stamp}
    assert routed[2].topic == "event" and routed[3].topic == "event" and routed[4].topic == "event"
    assert json.loads(routed[12].value, parse_float=str) == {
        "price": "1.0", "n": 2, 'a "b"': "x\n1.0", "none": None, "list": ["100.0", True], "ts": stamp}
    assert "\n" not in routed[12].value
    assert sorted(r.line_id for r in LG.reject_bad_lines(lines).collect()) == [5, 6, 7, 8, 10, 11]
    events = {r.line_id: r for r in LG.event_rows(lines).collect()}
    assert events[1].pgid == 3 and events[4].type == " event" and events[4].mid == ""
    assert LG.startup_rows(lines).count() == 2


def _image(id_, amount, create_time, tel):
    pairs = [("id", id_), ("total_amount", amount), ("create_time", create_time), ("consignee_tel", tel)]
    return [{"name": n, "value": v} for n, v in pairs]


ENTRY_SCHEMA = ("entry_id long, logged_at timestamp, entry_type string, schema_name string, table_name string, "
                "event_type string, rows array<array<struct<name: string, value: string>>>")


def change_feed(spark):
    t = dt.datetime(2020, 6, 5, 10, 0, tzinfo=UTC)
    entries = [
        (1, t, "TRANSACTIONBEGIN", "db", None, None, []),
        (2, t, "ROWDATA", "db", "order_info", "INSERT", [
            _image("1", "100.10", "2020-06-05 09:05:00", "13800000000"),
            _image("2", "0.20", "2020-06-05 09:59:59", "12")]),
        (3, t, "ROWDATA", "db", "order_info", "INSERT", [_image("3", "50.00", "2020-06-05 23:59:59", None)]),
        (4, t, "ROWDATA", "db", "order_info", "INSERT", [_image("4", "7.00", "2020-06-04 09:00:00", "13900000000")]),
        (5, t, "ROWDATA", "db", "order_info", "INSERT", [_image("5", "9.00", "2020-06-05", "13700000000")]),
        (6, t, "ROWDATA", "db", "order_info", "UPDATE", [_image("1", "999.00", "2020-06-05 09:05:00", "1")]),
        (7, t, "ROWDATA", "db", "user_info", "INSERT", [_image("9", "1.00", "2020-06-05 09:05:00", "1")]),
        (8, t, "TRANSACTIONEND", "db", None, None, []),
        (3, t, "ROWDATA", "db", "order_info", "INSERT", [_image("3", "50.00", "2020-06-05 23:59:59", None)]),
    ]
    return spark.createDataFrame(entries, ENTRY_SCHEMA)


def test_change_feed_orders(spark):
    entries = change_feed(spark)
    orders = {r.id: r for r in SO.accepted_orders(SO.order_images(entries)).collect()}
    assert sorted(orders) == ["1", "2", "3", "4"]
    assert orders["1"].consignee_tel == "138********" and orders["2"].consignee_tel == "12********"
    assert orders["3"].consignee_tel is None
    rejects = C.rejected_orders(entries).collect()
    assert [(r.entry_id, r.id) for r in rejects] == [(5, "5")]
    hours = C.amount_by(C.accepted_orders(entries).where(F.col("create_date") == F.to_date(F.lit("2020-06-05"))),
                        "create_hour")
    assert {r.create_hour: r.order_amount for r in hours.collect()} == {"09": 100.30, "23": 50.00}
    messages = [json.loads(r.value) for r in SO.relay_messages(SO.order_images(entries)).collect()]
    assert {"id": "3", "totalAmount": "50.00", "createTime": "2020-06-05 23:59:59"} in messages
    assert len(messages) == 5


SALES = [
    ("1", "2020-06-13", "手机", "19", "M"),
    ("2", "2020-06-13", "双卡手机", "20", "F"),
    ("3", "2020-06-13", "双卡手机 64GB", "29", "M"),
    ("4", "2020-06-13", "智能手机 64GB", "30", "U"),
    ("5", "2020-06-13", "老人手机", "65", None),
    ("6", "2020-06-13", "手动咖啡机", None, "F"),
    ("7", "2020-06-13", "Red Widget", "40", "M"),
    ("8", "2020-06-12", "手机", "25", "M"),
]


@pytest.fixture()
def sales(spark):
    return spark.createDataFrame(SALES, "user_id string, dt string, sku_name string, user_age string, user_gender string") \
        .withColumn("sku_id", F.concat(F.lit("s"), F.col("user_id")))


def shares(hits):
    row = S.band_counts(hits).first()

    def pct(n):
        return 0.0 if row.total == 0 else int(1000 * n / row.total + 0.5) / 10

    return [pct(row[c]) for c in ["under_20", "20_to_29", "30_and_over"]], [pct(row.male), pct(row.female)]


@pytest.mark.parametrize("keyword,users,ages,genders", [
    ("手机", ["1", "2", "3", "4", "5", "6"], [16.7, 33.3, 33.3], [33.3, 50.0]),
    ("64gb 双卡", ["3"], [0.0, 100.0, 0.0], [100.0, 0.0]),
    ("", ["1", "2", "3", "4", "5", "6", "7"], [14.3, 28.6, 42.9], [42.9, 42.9]),
    ("widg", [], [0.0, 0.0, 0.0], [0.0, 0.0]),
    ("!!", [], [0.0, 0.0, 0.0], [0.0, 0.0]),
])
def test_search_cases(spark, sales, keyword, users, ages, genders):
    hits = S.search(sales, "2020-06-13", keyword)
    assert sorted(r.user_id for r in hits.collect()) == users
    assert shares(hits) == (ages, genders)


def test_dictionary_keeps_a_word_whole(spark, sales):
    from shoplens.operators.segment import search_segmented

    words = spark.createDataFrame([("手机",)], "word string")
    hits = search_segmented(sales, "2020-06-13", "手机", words)
    assert sorted(r.user_id for r in hits.collect()) == ["1", "2", "3", "4", "5"]
    assert shares(hits) == ([20.0, 40.0, 40.0], [40.0, 40.0])


def test_shorter_titles_rank_first(spark, sales):
    scored = S.scored_search(sales, "2020-06-13", "手机")
    pages = [[r.user_id for r in S.page(scored, p, 2).orderBy("rank").collect()] for p in (1, 2, 3)]
    assert pages == [["1", "2"], ["5", "3"], ["4", "6"]]
