"""What app starts lead to: the actions of each visit, and the orders that follow a start."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions import timecols as T
from shoplens.operators import changefeed as C
from shoplens.operators import logs as LG
from shoplens.operators.asof import with_last_known
from shoplens.plans.activity import LOG_OBJECTS_SQL
from shoplens.plans.orders import ORDER_IMAGES_SQL
from shoplens.sources import tables

ITEM_CLICK, CART_ADD = "clickItem", "addCart"


def app_visits(spark: SparkSession, base: str) -> DataFrame:
    """One row per app start: the device's actions up to its next start, with item clicks and cart additions.

    Lines count by their own time, so late ones join the visit they belong to.
    Actions before a device's first start belong to no visit.
    """
    lines = LG.device_lines(tables.app_log_lines(spark, base))
    is_start = F.coalesce(F.col("type") == LG.STARTUP_TOPIC, F.lit(False))
    start = F.when(is_start, F.struct("line_id", "log_date", "mid", "ch", "ts"))
    visits = with_last_known(lines, "mid", "received_at", ["line_id"], start, "start").where(F.col("start").isNotNull())
    return visits.groupBy("start").agg(
        F.count_if(~is_start).alias("actions"),
        F.count_if(~is_start & (F.col("evid") == ITEM_CLICK)).alias("item_clicks"),
        F.count_if(~is_start & (F.col("evid") == CART_ADD)).alias("cart_adds"),
        F.max("ts").alias("last_ts")).select("start.*", "actions", "item_clicks", "cart_adds", "last_ts")


def order_attribution(spark: SparkSession, base: str) -> DataFrame:
    """Every accepted order with its buyer's last app start at or before it; nulls where there is none."""
    found = ["line_id", "mid", "ch", "vs", "os", "area"]
    order = ["entry_id", "row_pos", "id", "user_id", "create_time", "amount"]
    orders = C.accepted_orders(tables.binlog_entries(spark, base), ["user_id"]).select(*order)
    has_user = F.coalesce(F.length("user_id") > 0, F.lit(False))
    starts = LG.startup_rows(tables.app_log_lines(spark, base)).where(F.length("uid") > 0).select(
        F.col("uid").alias("user_id"), F.col("received_at").alias("time"), F.lit(0).alias("is_order"),
        F.col("line_id").alias("tie"), F.struct(*found).alias("started"))
    # A start at the very time of an order comes before it.
    asked = orders.where(has_user).select("*", T.text_instant_utc(F.col("create_time")).alias("time"),
                                          F.lit(1).alias("is_order"), F.col("entry_id").alias("tie"))
    both = asked.unionByName(starts, allowMissingColumns=True)
    answered = with_last_known(both, "user_id", "time", ["is_order", "tie"], F.col("started"), "last_start").where("is_order = 1")
    rows = answered.select(*order, "last_start").unionByName(orders.where(~has_user), allowMissingColumns=True)
    return rows.select("entry_id", "row_pos", "id", "user_id", "create_time", F.col("amount").cast("double").alias("total_amount"),
                       "last_start.*")


APP_VISITS_SQL = "WITH" + LOG_OBJECTS_SQL + """
, named AS (
  SELECT line_id, received_at, ts, log_date, j->>'$.mid' AS mid,
         coalesce(json_type(j, '$.type') = 'VARCHAR' AND j->>'$.type' = 'startup', false) AS is_start,
         CASE WHEN json_type(j, '$.ch') = 'VARCHAR' THEN j->>'$.ch' END AS ch,
         CASE WHEN json_type(j, '$.evid') = 'VARCHAR' THEN j->>'$.evid' END AS evid
  FROM objs WHERE json_type(j, '$.mid') = 'VARCHAR' AND length(j->>'$.mid') > 0
),
numbered AS (
  SELECT *, count(*) FILTER (WHERE is_start) OVER (PARTITION BY mid ORDER BY received_at, line_id ROWS UNBOUNDED PRECEDING) AS visit FROM named
)
SELECT any_value(line_id) FILTER (WHERE is_start) AS line_id, any_value(log_date) FILTER (WHERE is_start) AS log_date, mid,
       any_value(ch) FILTER (WHERE is_start) AS ch, any_value(ts) FILTER (WHERE is_start) AS ts,
       count(*) FILTER (WHERE NOT is_start) AS actions, count(*) FILTER (WHERE NOT is_start AND evid = 'clickItem') AS item_clicks,
       count(*) FILTER (WHERE NOT is_start AND evid = 'addCart') AS cart_adds, max(ts) AS last_ts
FROM numbered WHERE visit > 0 GROUP BY mid, visit
"""

ORDER_ATTRIBUTION_SQL = "WITH" + LOG_OBJECTS_SQL + "," + ORDER_IMAGES_SQL + """
, bought AS (
  SELECT entry_id, row_pos, id, (list_filter(img, lambda p: p.name = 'user_id'))[1].value AS user_id, create_time,
         CAST(amount AS DOUBLE) AS total_amount, epoch_us(strptime(create_time, '%Y-%m-%d %H:%M:%S')) AS at FROM accepted
),
starts AS (SELECT * FROM startups WHERE length(uid) > 0),
latest AS (
  SELECT b.entry_id, b.row_pos, max_by(s.line_id, (epoch_us(s.received_at), s.line_id)) AS line_id
  FROM bought b JOIN starts s ON s.uid = b.user_id AND epoch_us(s.received_at) <= b.at GROUP BY 1, 2
)
SELECT b.entry_id, b.row_pos, b.id, b.user_id, b.create_time, b.total_amount, s.line_id, s.mid, s.ch, s.vs, s.os, s.area
FROM bought b LEFT JOIN latest l USING (entry_id, row_pos) LEFT JOIN starts s ON s.line_id = l.line_id
"""
