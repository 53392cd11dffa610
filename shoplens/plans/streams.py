"""Streaming jobs run over the stored tables.

Each job reads its source table as a stream, some files at a time, until
nothing new is there; run again on the same folders, it goes on from its
checkpoints with the files added since.  All folders live under the shared
work folder.  The result is the job's output table read back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import device_table as DT
from shoplens.operators import logs as LG
from shoplens.plans.activity import BACKFILL_DAYS, LOG_OBJECTS_SQL
from shoplens.plans.orders import ORDER_IMAGES_SQL
from shoplens.session import run_dir
from shoplens.sources import tables
from shoplens.streaming import collector as SC
from shoplens.streaming import devices as SD
from shoplens.streaming import history as SH
from shoplens.streaming import mirror as SM
from shoplens.streaming import orders as SO
from shoplens.streaming.append import read_appended
from shoplens.streaming.replay import run_available
from shoplens.streaming.topics import read_topic


def run_batches(feed: DataFrame, write, checkpoint: str) -> list:
    """Process everything available with a ``foreachBatch`` function; returns the progress reports."""
    return run_available(feed.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint))


def run_daily_devices(spark: SparkSession, base: str, root: str, **kept) -> None:
    """Run the daily-device stream over the log lines; ``kept`` is what else it keeps, see ``device_writer``."""
    run_batches(tables.stream_table(spark, base, tables.APP_LOG_LINES), SD.device_writer(root, **kept), f"{root}/ckpt/devices")


def dau_stream(spark: SparkSession, base: str) -> DataFrame:
    """Each (UTC day, device) once, written by the streaming job to a day-partitioned table."""
    root = run_dir(spark, "dau_stream")
    run_daily_devices(spark, base, root)
    return SD.read_device_table(spark, root)


def dedup_batch_counts(spark: SparkSession, base: str) -> DataFrame:
    """Startup rows taken in and device rows emitted by the daily-device stream, summed over micro-batches."""
    per_batch = {}
    run_daily_devices(spark, base, run_dir(spark, "dau_stream_counts"),
                      on_counts=lambda batch_id, rows_in, rows_out: per_batch.update({batch_id: (rows_in, rows_out)}))
    counts = spark.createDataFrame(list(per_batch.values()) or [(0, 0)], "rows_in long, rows_out long")
    return counts.agg(F.sum("rows_in").alias("rows_in"), F.sum("rows_out").alias("rows_out"))


def live_hourly_dau(spark: SparkSession, base: str) -> DataFrame:
    """Newly active devices per UTC hour, kept beside the daily-device table."""
    root = run_dir(spark, "live_hourly_dau")
    run_daily_devices(spark, base, root, with_hourly=True)
    return SD.read_hourly(spark, root)


def startup_topic_devices(spark: SparkSession, base: str) -> DataFrame:
    """The daily-device table kept from the collector's startup topic alone.

    The collector publishes the log lines first; the device job then reads only its messages.
    """
    root = run_dir(spark, "startup_topic_devices")
    run_collector(spark, base, f"{root}/collector")
    run_topic_devices(spark, f"{root}/collector/topics", root)
    return SD.read_device_table(spark, root)


def run_topic_devices(spark: SparkSession, topics: str, root: str) -> None:
    """Take in the startup messages published since the last run."""
    messages = read_topic(spark, LG.STARTUP_TOPIC, "parquet", path=topics)
    run_batches(messages, SD.topic_device_writer(root), f"{root}/ckpt/devices")


def run_orders(spark: SparkSession, base: str, root: str, with_hourly: bool = False) -> None:
    """Run the order stream: order table, quarantine and optionally live hourly amounts."""
    feed = tables.stream_table(spark, base, tables.BINLOG_ENTRIES)
    run_batches(feed, SO.order_writer(root, with_hourly), f"{root}/ckpt/orders")


def order_stream(spark: SparkSession, base: str) -> DataFrame:
    """Accepted orders with masked phones and time labels, as written by the streaming order job."""
    root = run_dir(spark, "order_stream")
    run_orders(spark, base, root)
    return SO.read_orders(spark, root)


def order_stream_rejects(spark: SparkSession, base: str) -> DataFrame:
    """The order job's quarantine: images without an id or a full creation time."""
    root = run_dir(spark, "order_stream")
    run_orders(spark, base, root)
    return read_appended(spark, f"{root}/rejects", SO.REJECT_SCHEMA).select(*SO.REJECT_COLUMNS)


def live_hourly_order_amount(spark: SparkSession, base: str) -> DataFrame:
    """Order count and exact amount per UTC creation hour, kept beside the order table."""
    root = run_dir(spark, "live_hourly_orders")
    run_orders(spark, base, root, with_hourly=True)
    return SO.read_hourly(spark, root)


def run_mirror(spark: SparkSession, base: str, root: str, with_hourly: bool = False) -> None:
    """Apply the changes since the last run to the mirror of the order table."""
    feed = tables.stream_table(spark, base, tables.BINLOG_ENTRIES)
    run_batches(feed, SM.mirror_writer(root, with_hourly), f"{root}/ckpt/mirror")


def order_table_mirror(spark: SparkSession, base: str) -> DataFrame:
    """The order table as it is now, with updates and deletes applied."""
    root = run_dir(spark, "order_mirror")
    run_mirror(spark, base, root)
    return SM.current_orders(spark, root)


def live_current_order_amount(spark: SparkSession, base: str) -> DataFrame:
    """Order count and amount per UTC creation hour of the orders that exist now."""
    root = run_dir(spark, "live_current_orders")
    run_mirror(spark, base, root, with_hourly=True)
    return SM.current_amounts(spark, root)


def order_history(spark: SparkSession, base: str) -> DataFrame:
    """Every version of every order, with the change that ended it."""
    root = run_dir(spark, "order_history")
    run_batches(tables.stream_table(spark, base, tables.BINLOG_ENTRIES), SH.history_writer(root), f"{root}/ckpt/history")
    return SH.read_history(spark, root)


def archive_dau_backfill(spark: SparkSession, base: str, days: Sequence[str] = BACKFILL_DAYS) -> DataFrame:
    """Closed days of the daily-device table rebuilt from the collector's text archive."""
    root = run_dir(spark, "archive_backfill")
    run_collector(spark, base, root)
    DT.backfill_from_archive(spark, f"{root}/archive", days, f"{root}/devices")
    return DT.read_archived_devices(spark, f"{root}/devices", days)


def run_collector(spark: SparkSession, base: str, root: str, topic_format: str = "parquet",
                  topic_options: dict | None = None) -> None:
    """Validate, stamp, publish and archive the log lines since the last run."""
    write = SC.batch_writer(f"{root}/topics", f"{root}/archive", f"{root}/quarantine", topic_format, topic_options)
    run_batches(tables.stream_table(spark, base, tables.APP_LOG_LINES), write, f"{root}/ckpt/collector")


def collect_app_logs(spark: SparkSession, base: str, topic_format: str = "parquet",
                     topic_options: dict | None = None) -> DataFrame:
    """The collector: stamped lines published by topic, a daily text archive and a quarantine.

    ``topic_format`` is a file format; to publish to Kafka, run the stream
    with ``collector.batch_writer`` and read the topics from there.
    """
    root = run_dir(spark, "collector")
    run_collector(spark, base, root, topic_format, topic_options)
    topics = spark.read.schema(SC.PUBLISHED_SCHEMA).format(topic_format).load(f"{root}/topics")
    return topics.select("line_id", "topic", "ts", "log_date", "value")


def change_feed_to_order_topic(spark: SparkSession, base: str, topic_options: dict | None = None) -> DataFrame:
    """The change-feed relay: each inserted order image published once to the order topic.

    With ``topic_options`` (Kafka's), the messages also go to the Kafka topic ``order``.
    """
    root = run_dir(spark, "order_relay")
    run_batches(tables.stream_table(spark, base, tables.BINLOG_ENTRIES), SO.relay_writer(f"{root}/order", topic_options),
                f"{root}/ckpt/relay")
    return read_appended(spark, f"{root}/order", SO.MESSAGE_SCHEMA).select("entry_id", "row_pos", "value")


DEDUP_BATCH_COUNTS_SQL = "WITH" + LOG_OBJECTS_SQL + """
SELECT count(*) AS rows_in, count(DISTINCT (log_date, mid)) AS rows_out FROM startups
"""

ORDER_STREAM_SQL = "WITH" + ORDER_IMAGES_SQL + """
SELECT entry_id, row_pos, id,
  (list_filter(img, lambda p: p.name = 'user_id'))[1].value AS user_id,
  (list_filter(img, lambda p: p.name = 'consignee'))[1].value AS consignee,
  substr(consignee_tel, 1, 3) || '********' AS consignee_tel,
  (list_filter(img, lambda p: p.name = 'order_status'))[1].value AS order_status,
  (list_filter(img, lambda p: p.name = 'payment_way'))[1].value AS payment_way,
  (list_filter(img, lambda p: p.name = 'delivery_address'))[1].value AS delivery_address,
  (list_filter(img, lambda p: p.name = 'province_id'))[1].value AS province_id,
  CAST(amount AS DOUBLE) AS total_amount, create_time, create_date, create_hour,
  substr(create_time, 12, 5) AS create_hour_minute
FROM accepted
"""

LIVE_HOURLY_ORDER_AMOUNT_SQL = "WITH" + ORDER_IMAGES_SQL + """
SELECT CAST(strptime(substr(create_time, 1, 13), '%Y-%m-%d %H') AS TIMESTAMP) AS window_start, count(*) AS orders,
       CAST(coalesce(round(sum(amount), 2), 0) AS DOUBLE) AS order_amount
FROM accepted GROUP BY 1
"""

ORDER_CHANGES_SQL = r"""
changes AS (
  SELECT entry_id, event_type, generate_subscripts(rows, 1) - 1 AS row_pos, unnest(rows) AS img FROM binlog_entries
  WHERE entry_type = 'ROWDATA' AND table_name = 'order_info' AND event_type IN ('INSERT', 'UPDATE', 'DELETE')
),
current_orders AS (
  SELECT *, (list_filter(img, lambda p: p.name = 'create_time'))[1].value AS create_time,
         TRY_CAST((list_filter(img, lambda p: p.name = 'total_amount'))[1].value AS DECIMAL(38, 18)) AS amount
  FROM (SELECT *, (list_filter(img, lambda p: p.name = 'id'))[1].value AS id FROM changes)
  WHERE length(id) > 0
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY entry_id DESC, row_pos DESC) = 1 AND event_type <> 'DELETE'
)
"""

ORDER_TABLE_MIRROR_SQL = "WITH" + ORDER_CHANGES_SQL + """
SELECT id, entry_id,
  (list_filter(img, lambda p: p.name = 'user_id'))[1].value AS user_id,
  (list_filter(img, lambda p: p.name = 'consignee'))[1].value AS consignee,
  substr((list_filter(img, lambda p: p.name = 'consignee_tel'))[1].value, 1, 3) || '********' AS consignee_tel,
  (list_filter(img, lambda p: p.name = 'order_status'))[1].value AS order_status,
  (list_filter(img, lambda p: p.name = 'payment_way'))[1].value AS payment_way,
  (list_filter(img, lambda p: p.name = 'delivery_address'))[1].value AS delivery_address,
  (list_filter(img, lambda p: p.name = 'province_id'))[1].value AS province_id,
  CAST(amount AS DOUBLE) AS total_amount, create_time,
  (list_filter(img, lambda p: p.name = 'operate_time'))[1].value AS operate_time
FROM current_orders
"""

LIVE_CURRENT_ORDER_AMOUNT_SQL = "WITH" + ORDER_CHANGES_SQL + r"""
SELECT date_trunc('hour', strptime(create_time, '%Y-%m-%d %H:%M:%S')) AS window_start, count(*) AS orders,
       CAST(coalesce(round(sum(amount), 2), 0) AS DOUBLE) AS order_amount
FROM current_orders
WHERE regexp_full_match(create_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AND try_strptime(create_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
GROUP BY 1
"""

ORDER_HISTORY_SQL = r"""
WITH changes AS (
  SELECT entry_id, logged_at, event_type, CAST(generate_subscripts(rows, 1) - 1 AS INTEGER) AS row_pos, unnest(rows) AS img
  FROM (SELECT DISTINCT ON (entry_id) * FROM binlog_entries
        WHERE entry_type = 'ROWDATA' AND table_name = 'order_info' AND event_type IN ('INSERT', 'UPDATE', 'DELETE'))
),
named AS (SELECT *, (list_filter(img, lambda p: p.name = 'id'))[1].value AS id FROM changes),
linked AS (
  SELECT *, lead(entry_id) OVER w AS next_entry_id, lead(logged_at) OVER w AS valid_to
  FROM named WHERE length(id) > 0 WINDOW w AS (PARTITION BY id ORDER BY entry_id, row_pos)
)
SELECT id, entry_id, row_pos, logged_at AS valid_from, next_entry_id, valid_to,
  (list_filter(img, lambda p: p.name = 'user_id'))[1].value AS user_id,
  (list_filter(img, lambda p: p.name = 'consignee'))[1].value AS consignee,
  substr((list_filter(img, lambda p: p.name = 'consignee_tel'))[1].value, 1, 3) || '********' AS consignee_tel,
  (list_filter(img, lambda p: p.name = 'order_status'))[1].value AS order_status,
  (list_filter(img, lambda p: p.name = 'payment_way'))[1].value AS payment_way,
  (list_filter(img, lambda p: p.name = 'delivery_address'))[1].value AS delivery_address,
  (list_filter(img, lambda p: p.name = 'province_id'))[1].value AS province_id,
  CAST(TRY_CAST((list_filter(img, lambda p: p.name = 'total_amount'))[1].value AS DECIMAL(38, 18)) AS DOUBLE) AS total_amount,
  (list_filter(img, lambda p: p.name = 'create_time'))[1].value AS create_time,
  (list_filter(img, lambda p: p.name = 'operate_time'))[1].value AS operate_time
FROM linked WHERE event_type <> 'DELETE'
"""
