"""Jobs over app log lines: decoding, rejects and daily active devices."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import devices as D
from shoplens.operators import logs as LG
from shoplens.plans import DEMO_DAY
from shoplens.sources import tables

# Valid lines and startup lines, as DuckDB SQL over app_log_lines.
LOG_OBJECTS_SQL = r"""
lines AS (
  SELECT line_id, received_at, body, epoch_us(received_at) // 1000 AS ts,
         regexp_replace(body, '^\s*\x{FEFF}', '') AS b
  FROM app_log_lines
),
objs AS (
  SELECT line_id, received_at, ts, CAST(b AS JSON) AS j,
         DATE '1970-01-01' + CAST(ts // 86400000 AS INTEGER) AS log_date,
         lpad(CAST((ts % 86400000) // 3600000 AS VARCHAR), 2, '0') AS log_hour,
         lpad(CAST((ts % 86400000) // 3600000 AS VARCHAR), 2, '0') || ':' ||
         lpad(CAST((ts % 3600000) // 60000 AS VARCHAR), 2, '0') AS log_hour_minute
  FROM lines WHERE json_valid(b) AND json_type(b) = 'OBJECT'
),
startups AS (
  SELECT line_id, received_at, ts, log_date, log_hour, log_hour_minute, j->>'$.mid' AS mid,
         CASE WHEN json_type(j, '$.uid') = 'VARCHAR' THEN j->>'$.uid' END AS uid,
         CASE WHEN json_type(j, '$.os') = 'VARCHAR' THEN j->>'$.os' END AS os,
         CASE WHEN json_type(j, '$.area') = 'VARCHAR' THEN j->>'$.area' END AS area,
         CASE WHEN json_type(j, '$.ch') = 'VARCHAR' THEN j->>'$.ch' END AS ch,
         CASE WHEN json_type(j, '$.vs') = 'VARCHAR' THEN j->>'$.vs' END AS vs,
         CASE WHEN json_type(j, '$.appId') = 'VARCHAR' THEN j->>'$.appId' END AS app_id
  FROM objs
  WHERE json_type(j, '$.type') = 'VARCHAR' AND j->>'$.type' = 'startup'
    AND json_type(j, '$.mid') = 'VARCHAR' AND length(j->>'$.mid') > 0
),
firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY log_date, mid ORDER BY received_at, line_id) AS rn FROM startups
  ) WHERE rn = 1
)
"""

DECODE_STARTUP_LOGS_SQL = "WITH" + LOG_OBJECTS_SQL + """
SELECT line_id, mid, uid, os, area, ch, vs, app_id, ts, log_date, log_hour, log_hour_minute FROM startups
"""

DECODE_EVENT_LOGS_SQL = "WITH" + LOG_OBJECTS_SQL + """
SELECT line_id,
  CASE WHEN json_type(j, '$.type') = 'VARCHAR' THEN j->>'$.type' END AS type,
  CASE WHEN json_type(j, '$.mid') = 'VARCHAR' THEN j->>'$.mid' END AS mid,
  CASE WHEN json_type(j, '$.uid') = 'VARCHAR' THEN j->>'$.uid' END AS uid,
  CASE WHEN json_type(j, '$.os') = 'VARCHAR' THEN j->>'$.os' END AS os,
  CASE WHEN json_type(j, '$.area') = 'VARCHAR' THEN j->>'$.area' END AS area,
  CASE WHEN json_type(j, '$.appId') = 'VARCHAR' THEN j->>'$.appId' END AS app_id,
  CASE WHEN json_type(j, '$.evid') = 'VARCHAR' THEN j->>'$.evid' END AS evid,
  CASE WHEN json_type(j, '$.pgid') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j->>'$.pgid' AS INTEGER) END AS pgid,
  CASE WHEN json_type(j, '$.npgid') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j->>'$.npgid' AS INTEGER) END AS npgid,
  CASE WHEN json_type(j, '$.itemid') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j->>'$.itemid' AS INTEGER) END AS itemid,
  ts, log_date
FROM objs
WHERE NOT (json_type(j, '$.type') = 'VARCHAR' AND j->>'$.type' = 'startup') OR json_type(j, '$.type') IS NULL
   OR json_type(j, '$.type') <> 'VARCHAR'
"""

REJECT_BAD_LOG_LINES_SQL = "WITH" + LOG_OBJECTS_SQL + """
SELECT line_id, received_at, body FROM app_log_lines
WHERE line_id NOT IN (SELECT line_id FROM objs)
"""

DAU_DAILY_FIRST_START_SQL = "WITH" + LOG_OBJECTS_SQL + """
SELECT log_date, mid, line_id, uid, os, area, ch, vs, app_id, ts, log_hour, log_hour_minute FROM firsts
"""

DAU_TOTAL_SQL = "WITH" + LOG_OBJECTS_SQL + """
SELECT DATE '__DAY__' AS log_date, count(DISTINCT mid) AS dau FROM startups WHERE log_date = DATE '__DAY__'
"""

DAU_BY_HOUR_SQL = "WITH" + LOG_OBJECTS_SQL + """
SELECT log_hour, count(*) AS dau FROM firsts WHERE log_date = DATE '__DAY__' GROUP BY log_hour
"""

NEW_DEVICES_SQL = "WITH" + LOG_OBJECTS_SQL + """
, first_days AS (SELECT mid, min(log_date) AS first_day FROM startups GROUP BY mid)
SELECT DATE '__DAY__' AS log_date, count(*) FILTER (WHERE first_day = DATE '__DAY__') AS new_devices FROM first_days
"""

REALTIME_HOUR_DAU_SQL = "WITH" + LOG_OBJECTS_SQL + """
, hours AS (SELECT lpad(CAST(h AS VARCHAR), 2, '0') AS hour FROM range(24) t(h))
SELECT hour,
  (SELECT count(*) FROM firsts f WHERE f.log_date = DATE '__DAY__' AND f.log_hour = hours.hour) AS today,
  (SELECT count(*) FROM firsts f WHERE f.log_date = DATE '__DAY__' - 1 AND f.log_hour = hours.hour) AS yesterday
FROM hours
"""

BACKFILL_DAYS = ("2025-06-09", "2025-06-10", "2025-05-20")

DAU_BACKFILL_SQL = "WITH" + LOG_OBJECTS_SQL + """
SELECT log_date, mid, line_id, ts, log_hour, log_hour_minute FROM firsts
WHERE log_date IN (__DAYS__)
"""

DAU_INCREMENTAL_LOAD_SQL = "WITH" + LOG_OBJECTS_SQL + """
, bounds AS (SELECT min(line_id) AS lo, max(line_id) AS hi FROM app_log_lines),
cuts AS (SELECT CAST(floor(lo + (hi - lo) / 3.0) AS BIGINT) AS c1, CAST(floor(lo + 2 * (hi - lo) / 3.0) AS BIGINT) AS c2 FROM bounds),
tagged AS (
  SELECT s.*, CASE WHEN line_id <= c1 THEN 1 WHEN line_id <= c2 THEN 2 ELSE 3 END AS load_no FROM startups s, cuts
)
SELECT load_no, log_date, mid, line_id, ts, log_hour FROM (
  SELECT *, row_number() OVER (PARTITION BY log_date, mid ORDER BY load_no, received_at, line_id) AS rn FROM tagged
) WHERE rn = 1
"""


def _lines(spark: SparkSession, base: str) -> DataFrame:
    return tables.app_log_lines(spark, base)


def decode_startup_logs(spark: SparkSession, base: str) -> DataFrame:
    """Every startup line as a typed row with server time and UTC day, hour and minute labels."""
    rows = LG.startup_rows(_lines(spark, base))
    return rows.select("line_id", "mid", "uid", "os", "area", "ch", "vs", "app_id", "ts", "log_date", "log_hour",
                       "log_hour_minute")


def decode_event_logs(spark: SparkSession, base: str) -> DataFrame:
    """Every valid line routed to the event topic as a typed in-app action row."""
    return LG.event_rows(_lines(spark, base))


def reject_bad_log_lines(spark: SparkSession, base: str) -> DataFrame:
    """Posted lines that are not JSON objects, as posted."""
    return LG.reject_bad_lines(_lines(spark, base))


def dau_daily_first_start(spark: SparkSession, base: str) -> DataFrame:
    """Each device's earliest startup of each UTC day, with its hour labels."""
    rows = LG.startup_rows(_lines(spark, base))
    return D.first_startup_per_device(rows, ["uid", "os", "area", "ch", "vs", "app_id"]).select(
        "log_date", "mid", "line_id", "uid", "os", "area", "ch", "vs", "app_id", "ts", "log_hour", "log_hour_minute"
    )


def _active(spark: SparkSession, base: str, days: list[str], devices: DataFrame | None) -> DataFrame:
    """First hour of each device on each of the ``days``, from the stored device table or else from the log lines."""
    if devices is None:
        return D.first_hour_per_device(LG.startup_keys(_received_on(_lines(spark, base), days)))
    return devices.where(F.col("log_date").isin(*[F.to_date(F.lit(d)) for d in days])).select(*D.DAY_KEYS, "log_hour")


def dau_total(spark: SparkSession, base: str, day: str = DEMO_DAY, devices: DataFrame | None = None) -> DataFrame:
    """Distinct devices with a startup on ``day``; 0 when there are none.

    Here and in the other figures, ``devices`` is the daily-device table that
    the loads and streams keep; with it, no log line is read.
    """
    keys = _active(spark, base, [day], devices)
    return D.on_day(spark, day, D.devices_per_day(keys), "dau")


def dau_by_hour(spark: SparkSession, base: str, day: str = DEMO_DAY, devices: DataFrame | None = None) -> DataFrame:
    """Devices first active in each UTC hour of ``day``; hours add up to the day's devices."""
    firsts = _active(spark, base, [day], devices).where(F.col("log_date") == F.to_date(F.lit(day)))
    return firsts.groupBy("log_hour").agg(F.count(F.lit(1)).alias("dau"))


def new_devices(spark: SparkSession, base: str, day: str = DEMO_DAY, devices: DataFrame | None = None) -> DataFrame:
    """Devices whose first ever startup day in the data is ``day``."""
    keys = LG.startup_keys(_lines(spark, base)) if devices is None else devices
    return D.on_day(spark, day, D.new_devices_per_day(keys), "new_devices")


def realtime_hour_dau(spark: SparkSession, base: str, day: str = DEMO_DAY,
                      devices: DataFrame | None = None) -> DataFrame:
    """Newly active devices per hour for ``day`` and the day before, on all 24 hours."""
    firsts = _active(spark, base, [day, _shift(day, -1)], devices)
    return D.hourly_today_vs_yesterday(firsts, day, "log_date", "log_hour", F.lit(1).cast("bigint"), 0).select(
        "hour", F.col("today").cast("bigint").alias("today"), F.col("yesterday").cast("bigint").alias("yesterday")
    )


def _shift(day: str, days: int) -> str:
    return (dt.date.fromisoformat(day) + dt.timedelta(days=days)).isoformat()


def _received_on(lines: DataFrame, days) -> DataFrame:
    """Lines received on any of the UTC ``days``, as a range predicate on ``received_at``.

    A range on the raw timestamp column is pushed to the Parquet reader and
    skips row groups; a predicate on a derived date would not be.
    """
    cond = F.lit(False)
    for day in days:
        start = F.lit(f"{day}T00:00:00Z").cast("timestamp")
        end = F.lit(f"{_shift(day, 1)}T00:00:00Z").cast("timestamp")
        cond = cond | ((F.col("received_at") >= start) & (F.col("received_at") < end))
    return lines.where(cond)


def approx_dau_by_day(spark: SparkSession, base: str, relative_error: float = 0.01) -> DataFrame:
    """Daily active devices estimated with HyperLogLog++ (partial sketches merge before the shuffle)."""
    keys = LG.startup_keys(_lines(spark, base))
    return keys.groupBy("log_date").agg(
        F.approx_count_distinct("mid", rsd=relative_error).cast("double").alias("est_devices")
    )


def thirds(lines: DataFrame) -> list[int]:
    """Two line_id cut points splitting the id range into three loads (one small aggregate)."""
    lo, hi = lines.agg(F.min("line_id"), F.max("line_id")).first()
    if lo is None:
        return []
    return [lo + (hi - lo) // 3, lo + 2 * (hi - lo) // 3]


def dau_incremental_load(spark: SparkSession, base: str, cut_points: list[int] | None = None,
                         table: str | None = None) -> DataFrame:
    """Load startups in successive line_id ranges, appending only devices not yet seen that day."""
    from shoplens.operators import device_table as DT
    from shoplens.session import run_dir

    lines = tables.read_table(spark, base, tables.APP_LOG_LINES)
    cuts = thirds(lines) if cut_points is None else sorted(cut_points)
    table = table or run_dir(spark, "daily_devices_loaded")
    bounds = [None, *cuts, None]
    for k in range(1, len(bounds)):
        lo, hi = bounds[k - 1], bounds[k]
        part = lines
        if lo is not None:
            part = part.where(F.col("line_id") > F.lit(lo))
        if hi is not None:
            part = part.where(F.col("line_id") <= F.lit(hi))
        DT.load_increment(LG.startup_keys(part), table, k)
    return DT.read_loads(spark, table)


def dau_backfill(spark: SparkSession, base: str, days: tuple[str, ...] = BACKFILL_DAYS,
                 table: str | None = None) -> DataFrame:
    """Recompute exact daily-device rows for ``days`` and replace those partitions; returns those days."""
    from shoplens.operators import device_table as DT
    from shoplens.session import run_dir

    table = table or run_dir(spark, "daily_devices")
    startups = LG.startup_keys(_received_on(_lines(spark, base), list(days)))
    DT.backfill_days(startups, list(days), table)
    return DT.read_devices(spark, table).where(F.col("log_date").isin(*[F.to_date(F.lit(d)) for d in days]))
