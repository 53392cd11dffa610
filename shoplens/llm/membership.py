"""Telling by id which rows of a wide table take part in a join, so that the others are not moved."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Ids are hashed to so many marks: 8 MB at most, however many ids there are.
MARKS = 1 << 26


def _mark(key: Column) -> Column:
    return F.pmod(F.xxhash64(key.cast("bigint")), F.lit(MARKS)) + 1


def split_by_ids(rows: DataFrame, key: str, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose key may be among the ids, and those whose key certainly is not.

    ``ids`` has one column of whole numbers.  Its marks are sent to all
    executors as bitmaps; the first part holds every row with one of the ids
    and few others, while marks are plenty.  Rows without a key are in the second part.
    """
    mark = _mark(F.col(ids.columns[0]))
    bitmaps = F.broadcast(ids.where(F.col(ids.columns[0]).isNotNull()).groupBy(F.bitmap_bucket_number(mark).alias("bucket"))
                          .agg(F.bitmap_construct_agg(F.bitmap_bit_position(mark)).alias("bits")))
    own = _mark(rows[key])
    place = F.bitmap_bit_position(own)
    byte = F.conv(F.hex(F.substr(bitmaps["bits"], (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    marked = (rows[key].isNotNull() & (F.bitmap_bucket_number(own) == bitmaps["bucket"])
              & (F.getbit(byte, (place % 8).cast("int")) == 1))
    return rows.join(bitmaps, marked, "left_semi"), rows.join(bitmaps, marked, "left_anti")
