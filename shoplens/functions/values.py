"""Scalar rules for order and sale values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Amount arithmetic is exact in decimals; results are rounded to cents and
# turned into doubles only at the end.  20 digits before the point and 18 behind it.
AMOUNT_TYPE = "decimal(38,18)"
MASK = "********"


def parse_amount(text: Column) -> Column:
    """The decimal number in the text, or null when it is null, empty or not a number."""
    return text.try_cast(AMOUNT_TYPE)


def cents(total: Column) -> Column:
    """A decimal total rounded half-up to cents, as a double."""
    return F.round(total, 2).cast("double")


def mask_prefix(value: Column) -> Column:
    """First three characters followed by exactly eight asterisks; null stays null."""
    return F.concat(F.substring(value, 1, 3), F.lit(MASK))


def parse_age(text: Column) -> Column:
    """The integer in the text after trimming white space, else null ('', 'unknown', '4.5' give null)."""
    trimmed = F.regexp_replace(text, r"^\s+|\s+$", "")
    return F.when(trimmed.rlike(r"^[+-]?[0-9]+$"), trimmed.try_cast("int"))


def share_pct(hits: Column, total: Column) -> Column:
    """Share in percent with one decimal, rounded half up: floor(1000*hits/total + 0.5)/10; 0 when total is 0."""
    ratio = F.try_divide(F.lit(1000.0) * hits.cast("double"), total.cast("double"))
    return F.coalesce(F.floor(ratio + F.lit(0.5)) / F.lit(10.0), F.lit(0.0))


def snake_to_camel(name: Column) -> Column:
    """consignee_tel -> consigneeTel: first part kept, later parts capitalised."""
    parts = F.split(name, "_")
    head = F.get(parts, 0)
    rest = F.slice(parts, F.lit(2), F.size(parts))
    cap = F.transform(rest, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, F.lit(2), F.length(p))))
    return F.concat(head, F.array_join(cap, ""))
