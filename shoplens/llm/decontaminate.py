"""Benchmark decontamination: a prefix-filtered containment join of item windows against documents."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.tables import BENCHMARK, documents, free_name, stored
from shoplens.llm.words import ALPHANUMERIC, Words, pieces, shingle_hashes, words_of
from shoplens.sources.tables import read_table

WINDOW_WORDS = 10
SHINGLE_WORDS = 3

# The filter that documents are read against has a fixed size whatever the benchmark's.
FILTER_BITS = 1 << 22

_WINDOWS = "item_id string, words array<string>, at int, shingle bigint"
_SEEN = "n_words bigint, row bigint, near array<struct<shingle: bigint, at: bigint, first: bigint, words: array<string>>>"


def _item_windows(size: int) -> Callable:
    """One row for each shingle of each window of each item; short items are one window."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in pieces(batch.column(1), 1 << 18):
                words = words_of(batch.column(1).slice(a, b - a), ALPHANUMERIC)
                rows = []
                for item, first, last in zip(batch.column(0).slice(a, b - a).to_pylist(), words.ranges, words.ranges[1:]):
                    spelled, hashes = words.spelled(first, last), words.hashes[first:last]
                    length = min(size, len(spelled))
                    for start in range(len(spelled) - length + 1 if length else 0):
                        found = shingle_hashes(hashes[start:start + length], min(SHINGLE_WORDS, length)).view(np.int64)
                        rows += [(item, spelled[start:start + length], at, int(x)) for at, x in enumerate(found)]
                columns = list(zip(*rows)) or [[]] * 4
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[0], pa.string()), pa.array(columns[1], pa.list_(pa.string())),
                     pa.array(columns[2], pa.int32()), pa.array(columns[3], pa.int64())],
                    names=["item_id", "words", "at", "shingle"])
    return run


def _slots(shingles: np.ndarray) -> np.ndarray:
    return (shingles & np.uint64(FILTER_BITS - 1)).astype(np.int64)


def _slot(shingle: Column) -> Column:
    return shingle.bitwiseAND(F.lit(FILTER_BITS - 1))


def _slot_filter(shingles: DataFrame) -> np.ndarray:
    """One flag for each slot that a shingle falls in; at most FILTER_BITS slots reach the driver."""
    held = shingles.select(_slot(F.col("shingle")).alias("slot")).distinct().toArrow()
    flags = np.zeros(FILTER_BITS, dtype=bool)
    flags[held.column("slot").to_numpy()] = True
    return np.packbits(flags)


def _passing(words: Words, sizes: list[int], flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of shingles within one text that the filter lets through."""
    at, found = [], []
    text_end = np.repeat(words.ranges[1:], np.diff(words.ranges))
    for size in sizes:
        hashes = shingle_hashes(words.hashes, size)
        inside = np.arange(len(hashes)) + size <= text_end[:len(hashes)]
        slots = _slots(hashes)
        keep = np.flatnonzero(inside & ((flags[slots >> 3] >> (7 - (slots & 7)).astype(np.uint8)) & 1).astype(bool))
        at.append(keep)
        found.append(hashes[keep])
    return np.concatenate(at), np.concatenate(found)


def _count_shingles(sizes: list[int], packed) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in pieces(batch.column(0)):
                _, found = _passing(words_of(batch.column(0).slice(a, b - a), ALPHANUMERIC), sizes, packed.value)
                shingles, counts = np.unique(found, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(shingles.view(np.int64)), pa.array(counts)],
                                                 names=["shingle", "n"])
    return run


def _near_shingles(sizes: list[int], size: int, packed) -> Callable:
    """Each document's word count, and the surroundings of its shingles that may be an item's."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in pieces(batch.column(0)):
                words = words_of(batch.column(0).slice(a, b - a), ALPHANUMERIC)
                at, found = _passing(words, sizes, packed.value)
                text = np.searchsorted(words.ranges, at, side="right") - 1
                near: list[list] = [[] for _ in range(b - a)]
                for i, row, shingle in zip(at.tolist(), text.tolist(), found.view(np.int64).tolist()):
                    begin, end = int(words.ranges[row]), int(words.ranges[row + 1])
                    first = max(begin, i - size + 1)
                    near[row].append({"shingle": shingle, "at": i - begin, "first": first - begin,
                                      "words": words.spelled(first, min(end, i + size))})
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.diff(words.ranges)), batch.column(1).slice(a, b - a),
                     pa.array(near, pa.list_(pa.struct([("shingle", pa.int64()), ("at", pa.int64()), ("first", pa.int64()),
                                                        ("words", pa.list_(pa.string()))])))],
                    names=["n_words", "row", "near"])
    return run


def benchmark_hits(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Words of each document that lie in a window of a benchmark item.

    Words are runs of letters and digits, with A-Z lower-cased.  An item gives
    a window of ``window`` words from each of its words on; a shorter item is
    one window.  A window can only occur where all its three-word shingles do,
    so it is looked up by the one that is rarest over all documents (its
    necessary prefix).  The window must then fit between the document's first
    and last word, and is compared word by word.

    Returns one row per document: row (its number in this result), doc_id,
    n_words, n_hit (words inside any occurrence), item_ids (sorted items with
    occurring windows) and contaminated.  Null and empty texts have no words;
    rows that repeat a doc_id stay apart; items with no words or id match nothing.
    """
    spark = docs.sparkSession
    windows = stored(items.where("item_id is not null and text is not null")
                     .select(F.col("item_id").cast("string"), F.col("text").cast("string"))
                     .mapInArrow(_item_windows(window), _WINDOWS), "windows")
    lengths = windows.select(F.least(F.size("words"), F.lit(SHINGLE_WORDS)).alias("n")).distinct().collect()
    sizes = sorted(r["n"] for r in lengths)
    texts = docs.select(F.col("text").cast("string").alias("text"), F.col("doc_id"))
    if not sizes:
        return (texts.mapInArrow(_word_counts, f"n_words bigint, doc_id {dict(texts.dtypes)['doc_id']}")
                .select(F.monotonically_increasing_id().alias("row"), "doc_id", "n_words", F.lit(0).cast("bigint").alias("n_hit"),
                        F.array().cast("array<string>").alias("item_ids"), F.lit(False).alias("contaminated")))

    known = spark.sparkContext.broadcast(_slot_filter(windows))
    counts = (texts.select("text").mapInArrow(_count_shingles(sizes, known), "shingle bigint, n bigint")
              .groupBy("shingle").agg(F.sum("n").alias("n")))
    rarest = F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "shingle", "at")).alias("prefix")
    prefixes = stored(windows.join(counts, "shingle", "left").groupBy("item_id", "words").agg(rarest)
                      .select("item_id", "words", "prefix.shingle", "prefix.at"), "prefixes")

    known = spark.sparkContext.broadcast(_slot_filter(prefixes))
    kind = dict(texts.dtypes)["doc_id"]
    seen = stored(texts.mapInArrow(_near_shingles(sizes, window, known), _SEEN.replace("row bigint", f"doc_id {kind}"))
                  .withColumn("row", F.monotonically_increasing_id()), "seen")
    spots = seen.select("row", "n_words", F.explode("near").alias("spot")).select("row", "n_words", "spot.*")
    start = F.col("d.at") - F.col("p.at")
    length = F.size("p.words")
    found = (spots.alias("d").join(prefixes.alias("p"), F.col("d.shingle") == F.col("p.shingle"))
             .where((start >= F.col("first")) & (start + length <= F.col("n_words")))
             .where(F.slice("d.words", (start - F.col("first") + 1).cast("int"), length) == F.col("p.words"))
             .select("row", start.alias("start"), (start + length).alias("end"), "item_id"))
    hits = found.groupBy("row").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"),
                                    F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    return (seen.select("row", "doc_id", "n_words").join(hits, "row", "left")
            .select("row", "doc_id", "n_words", F.coalesce(_covered("spans"), F.lit(0)).cast("bigint").alias("n_hit"),
                    F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))
            .withColumn("contaminated", F.col("n_hit") > 0))


def clean_documents(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Documents without any window of a benchmark item, unchanged.

    Each row is judged by its own text, also where rows share a doc_id.
    """
    of_doc, of_text = free_name(docs, "of_doc"), free_name(docs, "of_text")
    row = F.struct(F.col("doc_id").alias(of_doc), F.xxhash64("text").alias(of_text))
    hits = benchmark_hits(docs.select(row.alias("doc_id"), "text"), items)
    found = stored(hits.where("contaminated").select("doc_id.*").distinct(), "contaminated")
    return docs.join(found, F.col("doc_id").eqNullSafe(F.col(of_doc)) & (F.xxhash64("text") == F.col(of_text)), "left_anti")


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, b in pieces(batch.column(0)):
            words = words_of(batch.column(0).slice(a, b - a), ALPHANUMERIC)
            yield pa.RecordBatch.from_arrays([pa.array(np.diff(words.ranges)), batch.column(1).slice(a, b - a)],
                                             names=["n_words", "doc_id"])


def _covered(spans: str) -> Column:
    """Positions inside any of the sorted (start, end) spans."""
    zero = F.struct(F.lit(0).cast("bigint").alias("end"), F.lit(0).cast("bigint").alias("n"))
    return F.aggregate(spans, zero, lambda acc, s: F.struct(
        F.greatest(acc["end"], s["end"]).alias("end"),
        (acc["n"] + F.greatest(s["end"] - F.greatest(acc["end"], s["start"]), F.lit(0))).alias("n")))["n"]


def contaminated_documents(spark: SparkSession, base: str) -> DataFrame:
    """Benchmark words in each document, with a digest of the items found."""
    hits = benchmark_hits(documents(spark, base), read_table(spark, base, BENCHMARK))
    return hits.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"),
                       F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"), "contaminated")
