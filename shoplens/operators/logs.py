"""App log lines: validation, stamping, routing and decoding.

A posted line is valid when its body (less one leading byte-order mark and
surrounding white space) parses as one JSON object.  The server time
``received_at`` is the only clock used: the client's ``ts`` is replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions import logs as L
from shoplens.functions import timecols as T

STARTUP_TOPIC = "startup"
EVENT_TOPIC = "event"

# Startup fields kept as JSON strings: (output column, JSON key).
STARTUP_FIELDS = [("uid", "uid"), ("os", "os"), ("area", "area"), ("ch", "ch"), ("vs", "vs"), ("app_id", "appId")]
# Event fields kept as JSON strings, then JSON ints.
EVENT_STRING_FIELDS = [("type", "type"), ("mid", "mid"), ("uid", "uid"), ("os", "os"), ("area", "area"),
                       ("app_id", "appId"), ("evid", "evid")]
EVENT_INT_FIELDS = ["pgid", "npgid", "itemid"]


def parse_lines(lines: DataFrame) -> DataFrame:
    """Replaces ``body`` with ``obj`` (the body as a VARIANT object, null when invalid) and adds ``ts``.

    Each step sits inside a one-element generator.  Without it the optimizer
    copies the step into every expression that uses its result, and each body
    is cleaned, hashed and parsed several times.
    """
    others = [c for c in lines.columns if c != "body"]
    clean, mark = F.col("clean"), F.col("mark")
    rows = lines.select(*others, _once(L.clean_body(F.col("body"))).alias("clean"))
    rows = rows.select("*", _once(F.sha1(clean)).alias("mark"))
    rows = rows.select("*", _once(L.parse_marked(clean, mark)).alias("parsed"))
    return rows.select(*others, _once(L.only_object(F.col("parsed"), clean, mark)).alias("obj")).withColumn(
        "ts", T.epoch_ms(F.col("received_at"))
    )


def _once(value: Column) -> Column:
    return F.explode(F.array(value))


def reject_bad_lines(lines: DataFrame) -> DataFrame:
    """Lines whose body is not one JSON object, exactly as posted."""
    rows = parse_lines(lines.select("line_id", "received_at", "body", F.col("body").alias("posted")))
    return rows.where(F.col("obj").isNull()).select("line_id", "received_at", F.col("posted").alias("body"))


def may_be_startup(body: Column) -> Column:
    """Cheap text test every startup body passes: the word appears literally, or the body has escapes.

    Dropping the other lines before the JSON parse skips most of the parsing.
    """
    return body.contains("startup") | body.contains("\\")


def _with_fields(parsed: DataFrame, string_keys: list[str], int_keys: list[str]) -> DataFrame:
    """Adds ``f``, the typed fields of ``obj``, behind a one-element generator so they are read once."""
    fields = L.typed_fields(F.col("obj"), string_keys, int_keys)
    others = [c for c in parsed.columns if c != "obj"]
    return parsed.select(*others, F.explode(F.array(fields)).alias("f"))


def startup_rows(lines: DataFrame) -> DataFrame:
    """Typed startup rows: line_id, mid, uid, os, area, ch, vs, app_id, ts, log_date, log_hour,
    log_hour_minute, plus received_at (full precision, for ordering)."""
    candidates = lines.select("line_id", "received_at", "body").where(may_be_startup(F.col("body")))
    parsed = parse_lines(candidates).where(L.is_startup(F.col("obj")))
    rows = _with_fields(parsed, ["mid", *[key for _, key in STARTUP_FIELDS]], [])
    f = F.col("f")
    return rows.select(
        "line_id",
        "received_at",
        L.typed_string(f, "mid").alias("mid"),
        *[L.typed_string(f, key).alias(name) for name, key in STARTUP_FIELDS],
        "ts",
        T.utc_date(F.col("ts")).alias("log_date"),
        T.utc_hour(F.col("ts")).alias("log_hour"),
        T.utc_hour_minute(F.col("ts")).alias("log_hour_minute"),
    )


def startup_keys(lines: DataFrame) -> DataFrame:
    """The narrow form of startup rows that counting jobs need: line_id, received_at, mid, ts, log_date."""
    candidates = lines.select("line_id", "received_at", "body").where(may_be_startup(F.col("body")))
    parsed = parse_lines(candidates)
    obj = F.col("obj")
    return parsed.where(L.is_startup(obj)).select(
        "line_id",
        "received_at",
        L.json_string(obj, "mid").alias("mid"),
        "ts",
        T.utc_date(F.col("ts")).alias("log_date"),
    )


def event_rows(lines: DataFrame) -> DataFrame:
    """Typed rows of every valid line routed to the event topic."""
    parsed = parse_lines(lines.select("line_id", "received_at", "body"))
    obj = F.col("obj")
    events = parsed.where(obj.isNotNull() & ~L.is_startup_topic(obj))
    rows = _with_fields(events, [key for _, key in EVENT_STRING_FIELDS], EVENT_INT_FIELDS)
    f = F.col("f")
    return rows.select(
        "line_id",
        *[L.typed_string(f, key).alias(name) for name, key in EVENT_STRING_FIELDS],
        *[L.typed_int(f, key).alias(key) for key in EVENT_INT_FIELDS],
        "ts",
        T.utc_date(F.col("ts")).alias("log_date"),
    )


def device_lines(lines: DataFrame) -> DataFrame:
    """Every valid line that names its device: line_id, received_at, ts, log_date, mid, type, ch and evid."""
    parsed = parse_lines(lines.select("line_id", "received_at", "body")).where(F.col("obj").isNotNull())
    rows = _with_fields(parsed, ["mid", "type", "ch", "evid"], [])
    named = rows.select("line_id", "received_at", "ts", T.utc_date(F.col("ts")).alias("log_date"),
                        *[L.typed_string(F.col("f"), key).alias(key) for key in ["mid", "type", "ch", "evid"]])
    return named.where(F.length("mid") > 0)


def archived_startups(archive: DataFrame) -> DataFrame:
    """Startup rows from the collector's text archive (value, log_date), timed by the stamp in each line."""
    parsed = archive.where(may_be_startup(F.col("value"))).select(
        "log_date", F.explode(F.array(F.try_parse_json("value"))).alias("obj"))
    return parsed.where(L.is_startup(F.col("obj"))).select(
        "log_date", L.json_string(F.col("obj"), "mid").alias("mid"),
        *[L.json_string(F.col("obj"), key).alias(name) for name, key in STARTUP_FIELDS],
        F.try_variant_get("obj", "$.ts", "bigint").alias("ts"))
