"""Order change-feed jobs against their SQL statements."""

import json
import os

import pytest

from shoplens.plans import orders as O
from shoplens.plans import render
from tests.conftest import assert_same_rows, data_root, duck, sf_dir

DAY = "2025-06-10"

CASES = [
    ("order_amount_total", lambda s, b: O.order_amount_total(s, b, DAY), render(O.ORDER_AMOUNT_TOTAL_SQL, day=DAY)),
    ("order_amount_total_empty", lambda s, b: O.order_amount_total(s, b, "2024-01-01"),
     render(O.ORDER_AMOUNT_TOTAL_SQL, day="2024-01-01")),
    ("order_amount_by_hour", lambda s, b: O.order_amount_by_hour(s, b, DAY), render(O.ORDER_AMOUNT_BY_HOUR_SQL, day=DAY)),
    ("realtime_hour_order_amount", lambda s, b: O.realtime_hour_order_amount(s, b, DAY),
     render(O.REALTIME_HOUR_ORDER_AMOUNT_SQL, day=DAY)),
    ("mask_phone_column", lambda s, b: O.mask_phone_column(s, b), render(O.MASK_PHONE_COLUMN_SQL, column="consignee_tel")),
    ("mask_address", lambda s, b: O.mask_phone_column(s, b, "delivery_address"),
     render(O.MASK_PHONE_COLUMN_SQL, column="delivery_address")),
    ("order_rejects", lambda s, b: O.order_rejects(s, b), O.ORDER_REJECTS_SQL),
]


@pytest.mark.parametrize("base", [sf_dir("0.001"), sf_dir("0.01"), os.path.join(data_root(), "odd")],
                         ids=["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, base, name, job, sql):
    assert_same_rows(job(spark, base), duck(base), sql)


def test_relay_messages_parse_to_the_same_objects(spark):
    base = sf_dir("0.01")
    got = {(r.entry_id, r.row_pos): json.loads(r.value) for r in O.order_topic_messages(spark, base).collect()}
    want = {(e, p): json.loads(v) for e, p, v in duck(base).sql(O.CHANGE_FEED_TO_ORDER_TOPIC_SQL).fetchall()}
    assert got == want
    assert all(isinstance(v, str) for obj in got.values() for v in obj.values())
    assert all("_" not in k for obj in got.values() for k in obj)


def test_masked_values_never_exceed_eleven_characters(spark):
    rows = O.mask_phone_column(spark, sf_dir("0.01")).collect()
    assert rows and all(r.masked is None or (len(r.masked) <= 11 and r.masked.endswith("*" * 8)) for r in rows)


def test_rejects_and_accepted_partition_the_images(spark):
    from shoplens.operators import changefeed as C
    from shoplens.sources import tables

    entries = tables.binlog_entries(spark, sf_dir("0.01"))
    images = C.order_images(entries, []).count()
    assert C.accepted_orders(entries).count() + C.rejected_orders(entries).count() == images
