"""What five document filters remove in every order, and which of them make others redundant."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.tables import LABELS, documents
from shoplens.llm.words import PIECE_BYTES, mix, pieces, text_bytes
from shoplens.sources.tables import read_table

MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITAL_PERCENT = 3
SYMBOLS = b"#$%&*|"
SPACES = b" \t\n\v\f\r"

# A bit for each filter that a document fails: too short, repetitive, shouted, with symbols, copied.
FILTERS = "ABCDE"
SHORT, REPETITIVE, SHOUTED, SYMBOLIC, COPIED = (1 << i for i in range(5))

# What reading a byte tells: its class decides, with the state, what is counted.
SPACE, CAPITAL, SYMBOL, LETTER, CONTINUATION = range(5)
BYTE_CLASS = np.full(256, LETTER, dtype=np.uint8)
BYTE_CLASS[list(SPACES)] = SPACE
BYTE_CLASS[ord("A"):ord("Z") + 1] = CAPITAL
BYTE_CLASS[list(SYMBOLS)] = SYMBOL
BYTE_CLASS[0x80:0xC0] = CONTINUATION

# The transducer has two states, and each byte alone decides the next one.
BETWEEN, WITHIN = range(2)
NEXT_STATE = np.array([BETWEEN, WITHIN, WITHIN, WITHIN, WITHIN], dtype=np.uint8)

# Its outputs, one bit each, by state and class of the byte read.
WORD_STARTS, WORD_ENDED, A_CAPITAL, A_SYMBOL, A_CHARACTER = (1 << i for i in range(5))
OUTPUT = np.array([
    [A_CHARACTER, WORD_STARTS | A_CAPITAL | A_CHARACTER, WORD_STARTS | A_SYMBOL | A_CHARACTER, WORD_STARTS | A_CHARACTER, WORD_STARTS],
    [WORD_ENDED | A_CHARACTER, A_CAPITAL | A_CHARACTER, A_SYMBOL | A_CHARACTER, A_CHARACTER, 0],
], dtype=np.uint8)


def read_texts(data: np.ndarray, offsets: np.ndarray) -> tuple[dict[int, np.ndarray], np.ndarray, np.ndarray]:
    """One pass of the transducer over several texts, each begun between words.

    Returns how often each text gives each output, and where words start and end.
    """
    classes = BYTE_CLASS[data]
    state = np.zeros(len(data), dtype=np.uint8)
    state[1:] = NEXT_STATE[classes[:-1]]
    begins = offsets[:-1][offsets[:-1] < offsets[1:]]
    ended = begins[state[begins] == WITHIN]
    state[begins] = BETWEEN
    given = OUTPUT[state, classes]
    counts = {}
    for output in (WORD_STARTS, A_CAPITAL, A_SYMBOL, A_CHARACTER):
        counts[output] = np.diff(np.searchsorted(np.flatnonzero(given & output), offsets))
    starts = np.flatnonzero(given & WORD_STARTS)
    # A text that stops within a word ends it.
    last = [len(data)] if len(data) and NEXT_STATE[classes[-1]] == WITHIN else []
    ends = np.sort(np.concatenate((np.flatnonzero(given & WORD_ENDED), ended, last)).astype(np.int64))
    return counts, starts, ends


def equal_spans(data: np.ndarray, a: np.ndarray, b: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Whether the bytes from ``a`` on equal those from ``b`` on, for spans of the given lengths."""
    equal = np.ones(len(a), dtype=bool)
    for first in range(0, len(a), 1 << 16):
        size = lengths[first:first + (1 << 16)]
        begin = np.cumsum(size) - size
        place = np.arange(size.sum()) - np.repeat(begin, size)
        same = data[np.repeat(a[first:first + (1 << 16)], size) + place] == data[np.repeat(b[first:first + (1 << 16)], size) + place]
        equal[first:first + (1 << 16)] = np.logical_and.reduceat(same, begin)
    return equal


def distinct_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Which words are the first of their kind in their text.

    All words go into one open-addressing hash table.  A word that finds its
    slot taken is compared byte by byte with the holder; if they differ, or
    belong to different texts, it tries the next slot.
    """
    lengths = ends - starts
    hashes = np.zeros(len(starts), dtype=np.uint64)
    if len(starts):
        place = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        codes = mix((place.astype(np.uint64) << np.uint64(8)) | data[np.repeat(starts, lengths) + place])
        hashes = mix(np.add.reduceat(codes, np.cumsum(lengths) - lengths) + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    size = 1 << (2 * len(starts) + 1).bit_length()
    slots = np.full(size, -1, dtype=np.int64)
    slot = (hashes & np.uint64(size - 1)).astype(np.int64)
    new = np.zeros(len(starts), dtype=bool)
    waiting = np.arange(len(starts))
    while len(waiting):
        free = waiting[slots[slot[waiting]] < 0][::-1]
        slots[slot[free]] = free
        holder = slots[slot[waiting]]
        new[waiting[holder == waiting]] = True
        waiting, holder = waiting[holder != waiting], holder[holder != waiting]
        same = (hashes[waiting] == hashes[holder]) & (lengths[waiting] == lengths[holder]) & (text[waiting] == text[holder])
        checked = np.flatnonzero(same)
        same[checked] = equal_spans(data, starts[waiting[checked]], starts[holder[checked]], lengths[waiting[checked]])
        waiting = waiting[~same]
        slot[waiting] = (slot[waiting] + 1) & (size - 1)
    return new


def failed_filters(column: pa.Array) -> np.ndarray:
    """For each text, the bits of the filters that it fails by itself; null is empty."""
    data, offsets = text_bytes(column)
    counts, starts, ends = read_texts(data, offsets)
    words = counts[WORD_STARTS]
    text = np.repeat(np.arange(len(column)), words)
    distinct = np.bincount(text[distinct_words(data, starts, ends, text)], minlength=len(column))
    return ((words < MIN_WORDS) * SHORT | (100 * distinct < MIN_DISTINCT_PERCENT * words) * REPETITIVE
            | (100 * counts[A_CAPITAL] > MAX_CAPITAL_PERCENT * counts[A_CHARACTER]) * SHOUTED
            | (counts[A_SYMBOL] > 0) * SYMBOLIC)


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, b in pieces(batch.column(2), PIECE_BYTES):
            part = batch.slice(a, b - a)
            yield pa.RecordBatch.from_arrays([*part.columns[:2], pa.array(failed_filters(part.column(2))), part.column(3)],
                                             names=["doc_id", "part", "failed", "text_key"])


def failures(docs: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """Number of documents by part and set of failed filters: part, failed, docs, good, toxic.

    Whole texts are judged, of any length; a null text is empty and a null part
    is the empty string.  A copy fails if an equal text has a smaller doc_id.
    Rows that share text and smallest doc_id all pass; so do rows without a
    doc_id.  A document with several labels is good, or toxic, if one says so.
    """
    texts = F.coalesce(F.col("text").cast("string"), F.lit(""))
    judged = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
                         texts.alias("text"), F.unhex(F.sha2(texts, 256)).alias("text_key")).mapInArrow(
        _judge, "doc_id bigint, part string, failed bigint, text_key binary")
    marks = labels.where("doc_id is not null").groupBy(F.col("doc_id").cast("bigint").alias("doc_id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    kind = ["text_key", "part", "failed", "good", "toxic"]
    rows = judged.join(marks, "doc_id", "left").fillna(0, ["good", "toxic"]).groupBy("doc_id", *kind).agg(F.count("*").alias("docs"))
    # Equal rows are added up before copies meet, so a text with many copies is a few rows here.
    groups = rows.groupBy(*kind, F.col("doc_id").isNull().alias("no_id")).agg(
        F.sum("docs").alias("docs"), F.min(F.struct("doc_id", "docs")).alias("first"))
    smallest = groups.groupBy("text_key").agg(F.min("first.doc_id").alias("smallest"))
    passing = F.when(F.col("no_id"), F.col("docs")).when(F.col("first.doc_id") == F.col("smallest"), F.col("first.docs")).otherwise(0)
    split = groups.join(smallest, "text_key").withColumn("passing", passing).select(
        "part", "good", "toxic", F.explode(F.array(
            F.struct(F.col("failed"), F.col("passing").alias("docs")),
            F.struct(F.col("failed").bitwiseOR(F.lit(COPIED)).alias("failed"), (F.col("docs") - F.col("passing")).alias("docs")))).alias("row"))
    return split.groupBy("part", "row.failed").agg(F.sum("row.docs").alias("docs"), F.sum(F.col("row.docs") * F.col("good")).alias("good"),
                                                   F.sum(F.col("row.docs") * F.col("toxic")).alias("toxic"))


def audit(found: DataFrame) -> DataFrame:
    """Effect of each filter at each step of every order, from the rows of ``failures``.

    Returns part, filter_order, step, and numbers of documents: kept after the
    step, removed by it, redundant (failing its filter but removed earlier),
    unique_fails (failing no other filter), good_lost and toxic_lost (removed
    here), and shapley, what its filter removes summed over all orders.
    """
    steps = [("".join(FILTERS[bit] for bit in order), step + 1, 1 << order[step], sum(1 << bit for bit in order[:step]))
             for order in permutations(range(len(FILTERS))) for step in range(len(FILTERS))]
    outcomes = found.sparkSession.createDataFrame(steps, "filter_order string, step int, own long, earlier long").withColumn(
        "failed", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit((1 << len(FILTERS)) - 1).cast("bigint"))))
    failed, own, earlier = F.col("failed"), F.col("own"), F.col("earlier")
    fails = failed.bitwiseAND(own) != 0
    gone = failed.bitwiseAND(earlier) != 0
    # Of the filters that a document fails, each comes first in an equal share of all orders.
    share = F.expr(f"docs * {len(steps) // len(FILTERS)} div bit_count(failed)")

    def total(column: str | Column, where: Column) -> Column:
        return F.sum(F.when(where, F.col(column) if isinstance(column, str) else column).otherwise(0))

    return found.join(outcomes, "failed").groupBy("part", "filter_order", "step").agg(
        total("docs", ~fails & ~gone).alias("kept"), total("docs", fails & ~gone).alias("removed"),
        total("docs", fails & gone).alias("redundant"), total("docs", failed == own).alias("unique_fails"),
        total("good", fails & ~gone).alias("good_lost"), total("toxic", fails & ~gone).alias("toxic_lost"),
        total(share, fails).alias("shapley"))


def filter_interactions(spark: SparkSession, base: str) -> DataFrame:
    """Effect of each document filter in every order, for each language."""
    return audit(failures(documents(spark, base), read_table(spark, base, LABELS)))
