"""Log decoding and daily-active-device jobs against their SQL statements."""

import pytest

from shoplens.plans import activity as A
from shoplens.plans import render
from tests.conftest import assert_same_rows, duck, sf_dir

DAY = "2025-06-10"

CASES = [
    ("decode_startup_logs", lambda s, b: A.decode_startup_logs(s, b), A.DECODE_STARTUP_LOGS_SQL),
    ("decode_event_logs", lambda s, b: A.decode_event_logs(s, b), A.DECODE_EVENT_LOGS_SQL),
    ("reject_bad_log_lines", lambda s, b: A.reject_bad_log_lines(s, b), A.REJECT_BAD_LOG_LINES_SQL),
    ("dau_daily_first_start", lambda s, b: A.dau_daily_first_start(s, b), A.DAU_DAILY_FIRST_START_SQL),
    ("dau_total", lambda s, b: A.dau_total(s, b, DAY), render(A.DAU_TOTAL_SQL, day=DAY)),
    ("dau_total_empty_day", lambda s, b: A.dau_total(s, b, "2024-01-01"), render(A.DAU_TOTAL_SQL, day="2024-01-01")),
    ("dau_by_hour", lambda s, b: A.dau_by_hour(s, b, DAY), render(A.DAU_BY_HOUR_SQL, day=DAY)),
    ("new_devices", lambda s, b: A.new_devices(s, b, "2025-06-01"), render(A.NEW_DEVICES_SQL, day="2025-06-01")),
    ("realtime_hour_dau", lambda s, b: A.realtime_hour_dau(s, b, DAY), render(A.REALTIME_HOUR_DAU_SQL, day=DAY)),
]


@pytest.mark.parametrize("sf", ["0.001", "0.01"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf, name, job, sql):
    base = sf_dir(sf)
    assert_same_rows(job(spark, base), duck(base), sql)


def test_odd_tables(spark):
    import os

    from tests.conftest import data_root

    base = os.path.join(data_root(), "odd")
    for name, job, sql in CASES:
        assert_same_rows(job(spark, base), duck(base), sql)


def test_hours_add_up_to_day(spark):
    base = sf_dir("0.01")
    total = A.dau_total(spark, base, DAY).first()["dau"]
    hours = A.dau_by_hour(spark, base, DAY).groupBy().sum("dau").first()[0]
    assert total == hours
    series = A.realtime_hour_dau(spark, base, DAY).collect()
    assert len(series) == 24 and sum(r["today"] for r in series) == total


def test_new_devices_sum_to_all_devices(spark):
    from shoplens.operators import devices as D
    from shoplens.operators import logs as LG
    from shoplens.sources import tables

    keys = LG.startup_keys(tables.app_log_lines(spark, sf_dir("0.01")))
    per_day = D.new_devices_per_day(keys).groupBy().sum("new_devices").first()[0]
    assert per_day == keys.select("mid").distinct().count()


def test_stamped_lines_keep_their_numbers_and_any_shape(spark):
    """Made-up bodies: long numbers, missing, nested, repeated, escaped and odd times, and a body over several lines."""
    import json

    from shoplens.streaming.collector import stamped

    exact = {
        '{"a":12345678901234567890.123456789,"ts":5,"b":100.00}': '{"a":12345678901234567890.123456789,"ts":0,"b":100.00}',
        ' {"a":1e400} ': '{"ts":0,"a":1e400}',
        "{}": '{"ts":0}',
        '{"ts" : "x, }","a":"b"}': '{"ts":0,"a":"b"}',
    }
    same = ['{"a":{"ts":1},"ts":2}', '{"a":{"ts":1}}', '{"ts":{"b":1},"a":[1,"2"]}', '{"ts":[1],"a":null}', '{"a":1,"a":2,"ts":1,"ts":2}',
            '{"t\\u0073":7,"a":"\\"ts\\":1"}', '{\n"a": 1,\n"ts": 2}', '{":k":1,"b":"x",":ts":2}', '{"a":"$1","b":"ts"}']
    rows = spark.createDataFrame([(i, b) for i, b in enumerate([*exact, *same])], "line_id long, body string").selectExpr(
        "line_id", "timestamp_millis(0) AS received_at", "body")
    got = {r.body: r.value for r in stamped(rows).collect()}
    assert {b: got[b] for b in exact} == exact
    for body in same:
        assert json.loads(got[body]) == json.loads(body) | {"ts": 0} and "\n" not in got[body], body
