"""Shards of near-equal bytes: a k-d tree over document metadata, built with distributed weighted medians."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.ordering import running_sums
from shoplens.llm.tables import documents, free_name, stored

SHARDS = 40
ROW_BYTES = 16

DIMENSIONS = ("source", "lang", "length")

# A place on a dimension has five digits of 12 bits: one of the metadata
# value, two of the text's hash and two of the row's hash.  Copies of a text
# therefore lie together, and only a cut through a heavy text reads the last two.
DIGIT_BITS, DIGITS, TEXT_DIGITS = 12, 5, 3

# A cut may miss its byte target by half of this share of a shard; for copies kept whole, of the second.
CUT_SHARE, GROUP_SHARE = 0.002, 0.02


@dataclass
class Cell:
    """A region of the tree with shards first to first + shards - 1, and its cut as far as it is known."""

    first: int
    shards: int
    dimension: str = DIMENSIONS[0]
    prefix: int = 0
    wanted: float = 0.0
    cut: int | None = None


def _bits(hashed: Column, count: int) -> Column:
    return F.shiftrightunsigned(hashed, 64 - count)


def _places(docs: DataFrame) -> DataFrame:
    """Each document's size and its place on every dimension; copies of a text share source and language."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select("doc_id", "source", "lang", (F.octet_length(text) + ROW_BYTES).cast("bigint").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_hash"))
    first = (rows.groupBy("text_hash").agg(F.min(F.struct("doc_id", "source", "lang")).alias("first"))
             .select(F.col("text_hash").alias("first_hash"), "first"))
    low = _bits(F.col("text_hash"), 24) * (1 << 24) + _bits(F.xxhash64("doc_id", F.lit("row")), 24)
    value = {name: _bits(F.xxhash64(f"first.{name}"), DIGIT_BITS) for name in DIMENSIONS[:2]}
    value["length"] = F.least(F.floor(F.log2("size") * 100), F.lit((1 << DIGIT_BITS) - 1)).cast("bigint")
    return (rows.join(first, F.col("text_hash") == F.col("first_hash"))
            .select("doc_id", "size", "text_crc32", "text_hash", F.lit(0).alias("shard"),
                    *[(value[name] * (1 << 48) + low).alias(f"at_{name}") for name in DIMENSIONS]))


def _of_cell(cells: list[Cell], value: Callable[[Cell], Column], otherwise: Column | None = None) -> Column:
    """A value that depends on the cell in which a row lies."""
    chosen = F.lit(None) if otherwise is None else otherwise
    for cell in cells:
        chosen = F.when(F.col("shard") == cell.first, value(cell)).otherwise(chosen)
    return chosen


def _widest(rows: DataFrame, cells: list[Cell]) -> None:
    """Set each cell's widest dimension and the bytes wanted on the left of its cut."""
    spread = [(F.max(_bits(F.col(f"at_{d}"), 16)) - F.min(_bits(F.col(f"at_{d}"), 16))).alias(d) for d in DIMENSIONS]
    found = {r["shard"]: r for r in rows.groupBy("shard").agg(F.sum("size").alias("bytes"), *spread).collect()}
    for cell in cells:
        if held := found.get(cell.first):
            cell.dimension = max(DIMENSIONS, key=lambda d: held[d])
            cell.wanted = held["bytes"] * (cell.shards // 2) / cell.shards


def _medians(rows: DataFrame, cells: list[Cell], shard_bytes: float) -> None:
    """Set each cell's cut: the place that leaves the wanted bytes on its left.

    Reads the weighted median digit by digit: each pass sums bytes by the next
    digit of the places that share the digits found so far, so a pass returns
    at most 4,096 sums a cell.
    """
    for digit in range(DIGITS):
        going = [cell for cell in cells if cell.cut is None]
        shift = DIGIT_BITS * (DIGITS - 1 - digit)
        place = F.shiftright(_of_cell(going, lambda cell: F.col(f"at_{cell.dimension}")), shift)
        sums = (rows.withColumn("place", place)
                .where(F.shiftright("place", DIGIT_BITS) == _of_cell(going, lambda cell: F.lit(cell.prefix)))
                .groupBy("shard", "place").agg(F.sum("size").alias("bytes")).collect()) if going else []
        for cell in going:
            bins = sorted((r["place"], r["bytes"]) for r in sums if r["shard"] == cell.first)
            before, at, held = 0, 0, 0
            for at, held in bins:
                if before + held >= cell.wanted:
                    break
                before += held
            share = GROUP_SHARE if digit + 1 >= TEXT_DIGITS else CUT_SHARE
            if held <= share * shard_bytes or digit == DIGITS - 1:
                cell.cut = (at + (cell.wanted - before > held / 2)) << shift
            cell.prefix, cell.wanted = at, cell.wanted - before


def split_places(rows: DataFrame, shards: int) -> DataFrame:
    """Move rows, all in shard 0 at first, down the tree until each cell is one shard."""
    total = rows.agg(F.sum("size")).first()[0] or 0
    cells = [Cell(0, shards)]
    while wide := [cell for cell in cells if cell.shards > 1]:
        _widest(rows, wide)
        _medians(rows, wide, total / shards)
        right = _of_cell(wide, lambda cell: F.when(F.col(f"at_{cell.dimension}") >= cell.cut,
                                                   cell.first + cell.shards // 2).otherwise(cell.first), F.col("shard"))
        rows = stored(rows.withColumn("shard", right), "cells")
        cells = [half for cell in cells for half in (
            [cell] if cell.shards == 1 else
            [Cell(cell.first, cell.shards // 2), Cell(cell.first + cell.shards // 2, cell.shards - cell.shards // 2)])]
    return rows


def shard_rows(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """The shard of each document, without its text.

    Starts from one cell with all documents.  Each level splits every cell
    that still holds several shards: along its widest metadata dimension
    (source, language or length), at the weighted median that gives each side
    bytes for its shards.  A leaf holds 1/``shards`` of all bytes.  Copies of a
    text stay in one shard unless keeping them whole would miss a cut's target
    by more than a hundredth of a shard.

    Returns doc_id, size (UTF-8 bytes and 16 for the row), text_crc32,
    text_hash and shard (0 to shards - 1) for every row.  Null and empty texts
    have size 16, null metadata is a value of its own, and repeated rows share
    a shard.
    """
    rows = split_places(stored(_places(docs.select("doc_id", "text", "source", "lang")), "places"), shards)
    return rows.select("doc_id", "size", "text_crc32", "text_hash", "shard")


def with_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Add the column shard to whole documents, in place of one of that name; see ``shard_rows``."""
    docs = docs.drop("shard")
    of_doc, of_text = free_name(docs, "of_doc"), free_name(docs, "of_text")
    placed = (shard_rows(docs, shards).groupBy("doc_id", "text_hash").agg(F.min("shard").alias("shard"))
              .select(F.col("doc_id").alias(of_doc), F.col("text_hash").alias(of_text), "shard"))
    text_hash = F.xxhash64(F.coalesce(F.col("text").cast("string"), F.lit("")))
    return (docs.join(placed, F.col("doc_id").eqNullSafe(F.col(of_doc)) & (text_hash == F.col(of_text)))
            .drop(of_doc, of_text))


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """Shard of every document and its place (slot) there, in order of doc_id."""
    rows = shard_rows(documents(spark, base)).withColumn("one", F.lit(1))
    return running_sums(rows, "shard", ["doc_id", "text_hash"], "one").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        F.col("before").cast("bigint").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
