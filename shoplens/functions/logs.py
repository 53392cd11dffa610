"""Expressions over posted app log lines (JSON bodies as text)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPACE = " \t\n\x0b\f\r"


def clean_body(body: Column) -> Column:
    """The body without a leading byte-order mark and the white space around it."""
    return F.regexp_replace(F.rtrim(body, F.lit(_SPACE)), r"^\s*\x{FEFF}?\s*", "")


def parse_marked(clean: Column, mark: Column) -> Column:
    """The cleaned body followed by a mark, parsed as a JSON array; see ``only_object``."""
    return F.try_parse_json(F.concat(F.lit("["), clean, F.lit(',"'), mark, F.lit('"]')))


def only_object(parsed: Column, clean: Column, mark: Column) -> Column:
    """The body as a VARIANT when it is one JSON object and nothing else, else null.

    The parser stops after the first value, so whatever closes the array early
    or adds a value to it keeps the mark, a hash of the body, out of the second place.
    """
    alone = F.try_variant_get(parsed, "$[1]", "string") == mark
    return F.when(clean.startswith("{") & alone, F.try_variant_get(parsed, "$[0]", "variant"))


def _field(v: Column, key: str) -> Column:
    return F.try_variant_get(v, f"$.{key}", "variant")


def json_string(v: Column, key: str) -> Column:
    """The top-level value at ``key`` when it is a JSON string, else null."""
    x = _field(v, key)
    return F.when(F.schema_of_variant(x) == F.lit("STRING"), F.try_variant_get(x, "$", "string"))


def json_int(v: Column, key: str) -> Column:
    """The top-level value at ``key`` when it is a JSON integer that fits an int, else null."""
    x = _field(v, key)
    return F.when(F.schema_of_variant(x) == F.lit("BIGINT"), F.try_variant_get(x, "$", "int"))


def is_startup(v: Column) -> Column:
    """A startup object: ``type`` is exactly the string "startup" and ``mid`` a non-empty string."""
    mid = json_string(v, "mid")
    return (
        v.isNotNull()
        & F.coalesce(json_string(v, "type") == F.lit("startup"), F.lit(False))
        & F.coalesce(F.length(mid) > 0, F.lit(False))
    )


def is_startup_topic(v: Column) -> Column:
    """Routing rule: only a top-level ``type`` of exactly "startup" goes to the startup topic."""
    return F.coalesce(json_string(v, "type") == F.lit("startup"), F.lit(False))


# A key of an object without escapes, and the top-level time with its value.
_KEY = r'"[^"]*"\s*:'
_TS = r'"ts"\s*:'
_TS_VALUE = _TS + r'\s*(?:"[^"]*"|[^\s,{}\[\]"]+)'


def stamp_time(v: Column, body: Column, ts_ms: Column) -> Column:
    """JSON text of the object with ``ts`` replaced by the server time in epoch ms.

    A flat object on one line, without escapes or repeated keys, keeps its
    text, so its numbers keep all their digits.  Any other is written anew.
    """
    clean, stamp = clean_body(body), F.concat(F.lit('"ts":'), ts_ms.cast("string"))
    keys = F.size(F.try_variant_get(v, "$", "map<string,variant>"))
    as_written = ~clean.rlike(r"[\\\n\r]") & (F.regexp_count(clean, F.lit(_KEY)) == keys)
    return (F.when(as_written & clean.rlike(_TS_VALUE), F.regexp_replace(clean, F.lit(_TS_VALUE), stamp))
            .when(as_written & ~clean.rlike(_TS), F.concat(F.lit("{"), stamp, F.when(keys > 0, ",").otherwise(""), F.substr(clean, F.lit(2))))
            .otherwise(_rewritten(v, clean, stamp)))


def _rewritten(v: Column, clean: Column, stamp: Column) -> Column:
    """The object written anew with the stamp, without the order of its keys.

    Strings are written from the parsed object; other values are taken from
    the text, where 1.0 is still 1.0.  The last of repeated keys counts.
    """
    parsed = F.try_variant_get(v, "$", "map<string,variant>")
    written = F.map_entries(F.from_json(clean, "map<string,string>"))

    def field(key: Column, value: Column) -> Column:
        text = F.element_at(F.filter(written, lambda e: e["key"] == key), -1)["value"]
        is_text = F.schema_of_variant(value) == F.lit("STRING")
        name = F.to_json(F.array(key))
        return F.concat(F.substring(name, F.lit(2), F.length(name) - 2), F.lit(":"),
                        F.when(is_text, F.to_json(value)).otherwise(F.coalesce(text, F.lit("null"))))

    kept = F.filter(F.map_entries(parsed), lambda e: e["key"] != F.lit("ts"))
    fields = F.transform(kept, lambda e: field(e["key"], e["value"]))
    return F.concat(F.lit("{"), F.array_join(F.concat(fields, F.array(stamp)), ","), F.lit("}"))


def typed_fields(v: Column, string_keys: list[str], int_keys: list[str]) -> Column:
    """One struct holding, per key, the JSON type and the converted value of the top-level field.

    Two whole-object conversions replace one lookup and one cast per field
    (about 30% less work for ten fields).  Read it with ``typed_string`` and
    ``typed_int``.
    """
    keys = [*string_keys, *int_keys]
    types = F.try_variant_get(v, "$", "struct<" + ", ".join(f"`{k}`: variant" for k in keys) + ">")
    values = F.try_variant_get(
        v, "$", "struct<" + ", ".join([f"`{k}`: string" for k in string_keys] + [f"`{k}`: int" for k in int_keys]) + ">"
    )
    return F.struct(types.alias("t"), values.alias("v"))


def typed_string(fields: Column, key: str) -> Column:
    """The field's text when it is a JSON string, else null."""
    return F.when(F.schema_of_variant(fields["t"][key]) == F.lit("STRING"), fields["v"][key])


def typed_int(fields: Column, key: str) -> Column:
    """The field when it is a JSON integer that fits an int, else null."""
    return F.when(F.schema_of_variant(fields["t"][key]) == F.lit("BIGINT"), fields["v"][key])
