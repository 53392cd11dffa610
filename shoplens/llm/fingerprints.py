"""Document fingerprints: Bloom filters of each text's least probable byte windows."""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.tables import documents
from shoplens.llm.words import mix, pieces, text_bytes

WINDOW = 32
RIVALS = 64
MIN_WINS = 16
FILTER_BITS, FILTER_FEATURES, HASHES = 2048, 160, 5

# Texts are processed in groups small enough for the processor's cache.
GROUP_BYTES = 1 << 18

_LEVELS = WINDOW * (WINDOW - 1) // 2 + 1
_FACTORS = np.random.default_rng(5).integers(1, 2**63, WINDOW, dtype=np.uint64) | np.uint64(1)
_ONES = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).sum(axis=1).astype(np.int64)


def _spread(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts in one buffer, RIVALS bytes apart, with each text's start and end."""
    data, offsets = text_bytes(column)
    sizes = np.diff(offsets)
    starts = offsets[:-1] + RIVALS * np.arange(1, len(sizes) + 1)
    buffer = np.zeros(len(data) + RIVALS * (len(sizes) + 1) + WINDOW, dtype=np.uint8)
    buffer[np.arange(len(data)) + np.repeat(starts - offsets[:-1], sizes)] = data
    return buffer, starts, starts + sizes


def _levels(buffer: np.ndarray) -> np.ndarray:
    """Equal byte pairs in each window, a measure of its (collision) entropy.

    From one window to the next, the pairs of the byte that leaves go and
    those of the byte that enters come.
    """
    ahead = np.zeros(len(buffer), dtype=np.uint8)
    behind = np.zeros(len(buffer), dtype=np.uint8)
    for gap in range(1, WINDOW):
        same = (buffer[:-gap] == buffer[gap:]).view(np.uint8)
        ahead[:-gap] += same
        behind[gap:] += same
    pairs = np.empty(len(buffer) - WINDOW + 1, dtype=np.int32)
    pairs[0] = sum(int((buffer[:WINDOW - gap] == buffer[gap:WINDOW]).sum()) for gap in range(1, WINDOW))
    pairs[1:] = behind[WINDOW:].astype(np.int32) - ahead[:len(pairs) - 1]
    return np.cumsum(pairs, dtype=np.int32)


def _whole_windows(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Flags the positions whose window lies within one text."""
    edges = np.zeros(size + 1, dtype=np.int32)
    long = ends - starts >= WINDOW
    edges[starts[long]] += 1
    edges[ends[long] - WINDOW + 1] -= 1
    return np.cumsum(edges[:-1]).astype(bool)


def _count_levels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(_LEVELS, dtype=np.int64)
    for batch in batches:
        for a, b in pieces(batch.column(0), GROUP_BYTES):
            buffer, starts, ends = _spread(batch.column(0).slice(a, b - a))
            levels = _levels(buffer)
            total += np.bincount(levels[_whole_windows(len(levels), starts, ends)], minlength=_LEVELS)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(_LEVELS)), pa.array(total)], names=["level", "n"])


def rarity_ranks(docs: DataFrame) -> np.ndarray:
    """Rank of each entropy level, 0 for the one that windows of all documents have least often."""
    counted = (docs.select(F.col("text").cast("string")).mapInArrow(_count_levels, "level bigint, n bigint")
               .groupBy("level").agg(F.sum("n").alias("n")).collect())
    counts = np.zeros(_LEVELS, dtype=np.int64)
    for row in counted:
        counts[row["level"]] = row["n"]
    ranks = np.empty(_LEVELS, dtype=np.int64)
    ranks[np.lexsort((np.arange(_LEVELS), counts))] = np.arange(_LEVELS)
    return ranks


def fingerprints(column: pa.Array, ranks: np.ndarray) -> list[np.ndarray]:
    """Chained Bloom filters of each text, one row of FILTER_BITS / 8 bytes for every 160 features.

    A window becomes a feature when it is the rarest in at least MIN_WINS of
    the stretches of RIVALS positions around it.  A text shorter than a window
    is one feature; an empty text has no filter.
    """
    buffer, starts, ends = _spread(column)
    levels = _levels(buffer)
    size = len(levels)
    place = np.arange(size, dtype=np.int64)
    least = np.where(_whole_windows(size, starts, ends), ranks[levels] * size + place, _LEVELS * size)
    step = 1
    while step < RIVALS:
        least = np.minimum(least[:-step], least[step:]) if len(least) > step else least[:1]
        step *= 2
    wins = np.bincount(least[least < _LEVELS * size] % size, minlength=size)
    at = np.flatnonzero(wins >= MIN_WINS)
    hashes = np.zeros(len(at), dtype=np.uint64)
    for i in range(WINDOW):
        hashes += buffer[at + i] * _FACTORS[i]
    text = np.searchsorted(starts, at, side="right") - 1
    short = np.flatnonzero((ends > starts) & (ends - starts < WINDOW))
    whole = np.array([(buffer[starts[i]:ends[i]] * _FACTORS[:ends[i] - starts[i]]).sum() for i in short], dtype=np.uint64)
    text, hashes = np.concatenate((text, short)), mix(np.concatenate((hashes, whole)))
    order = np.argsort(text, kind="stable")
    text, hashes = text[order], hashes[order]
    found = []
    for first, last in zip(*(np.searchsorted(text, np.arange(len(column)), side=s) for s in ("left", "right"))):
        own, seen = np.unique(hashes[first:last], return_index=True)
        own = own[np.argsort(seen)]
        bits = np.zeros((-(-len(own) // FILTER_FEATURES), FILTER_BITS), dtype=bool)
        row = np.arange(len(own)) // FILTER_FEATURES
        for i in range(HASHES):
            bits[row, (own >> np.uint64(11 * i)) & np.uint64(FILTER_BITS - 1)] = True
        found.append(np.packbits(bits, axis=1))
    return found


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Shared bits of two fingerprints beyond chance, from 0 to 1.

    Each filter of the shorter chain takes its best match in the longer one;
    matches count by the filters' bits.  Two empty fingerprints are alike.
    """
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    if len(a) > len(b):
        a, b = b, a
    in_a, in_b = _ONES[a].sum(axis=1), _ONES[b].sum(axis=1)
    best = np.zeros(len(a))
    for i, own in enumerate(a):
        chance = in_a[i] * in_b / FILTER_BITS
        room = np.maximum(np.minimum(in_a[i], in_b) - chance, 1)
        best[i] = np.clip((_ONES[own & b].sum(axis=1) - chance) / room, 0, 1).max()
    return float((best * in_a).sum() / in_a.sum())


def _printed(filters: np.ndarray) -> str:
    return base64.b64encode(filters.tobytes()).decode()


_RESULT = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()),
                     ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()),
                     ("near_next", pa.float64())])


def _comparer(ranks) -> Callable:
    """Compare each row with an edited version and with the row after it; a part's last row only follows."""
    def compared(ids: list, texts: list[str]) -> pa.RecordBatch:
        edited = []
        for text, after in zip(texts, texts[1:]):
            moved = len(text) // 4
            edited.append(text[:len(text) - moved] + after[:moved])
        own, other = [], []
        for column, filters in ((pa.array(texts, pa.large_string()), own), (pa.array(edited, pa.large_string()), other)):
            for a, b in pieces(column, GROUP_BYTES):
                filters += fingerprints(column.slice(a, b - a), ranks.value)
        return pa.RecordBatch.from_arrays([
            pa.array(ids[:-1], pa.int64()), pa.array([len(t) for t in texts[:-1]], pa.int64()),
            pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
            pa.array(map(_printed, own[:-1]), pa.string()), pa.array(map(_printed, other), pa.string()),
            pa.array(map(likeness, own[:-1], other), pa.float64()), pa.array(map(likeness, own[:-1], own[1:]), pa.float64())],
            schema=_RESULT)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, part, closed = [], [], None, False
        for batch in batches:
            for a, b in pieces(batch.column(2), 4 * GROUP_BYTES):
                for of, doc_id, text, follows in zip(*(c.slice(a, b - a).to_pylist() for c in batch.columns[:4])):
                    if of != part:
                        if len(ids) > 1:
                            yield compared(ids, texts)
                        ids, texts, part, closed = [], [], of, False
                    if closed:
                        continue
                    closed = follows
                    ids.append(doc_id)
                    texts.append(text)
                if len(ids) > 1:
                    yield compared(ids, texts)
                    ids, texts = ids[-1:], texts[-1:]
    return run


def _part(position: Column, bounds: list[int], first: int = 0) -> Column:
    """Number of bounds at or below a position, found by halving."""
    if not bounds:
        return F.lit(first)
    half = len(bounds) // 2
    return F.when(position < bounds[half], _part(position, bounds[:half], first)).otherwise(
        _part(position, bounds[half + 1:], first + half + 1))


def compare_neighbours(docs: DataFrame) -> DataFrame:
    """Fingerprint each text and an edited version of it, and compare both with the text.

    The edited version replaces the last quarter of a text's characters by as
    many from the start of the next document in order of doc_id; the first
    document follows the last.  Documents are dealt into parts at quantiles of
    doc_id, and the first of each part is also sent to the end of the part before.

    Returns doc_id, n_chars, edited_sha256, fingerprint and edited_fingerprint
    (base64), near_edited and near_next (0 to 1).  Equal texts have equal
    fingerprints.  A null text counts as empty; rows without a doc_id come
    first; rows that repeat a doc_id follow each other in order of a text hash.
    """
    spark = docs.sparkSession
    ranks = spark.sparkContext.broadcast(rarity_ranks(docs))
    position = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-(1 << 62)))
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text.alias("text"), position.alias("position"))
    parts = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = rows.agg(F.percentile_approx("position", [i / parts for i in range(1, parts)], 100 * parts).alias("cuts"),
                    F.min("position").alias("first")).first()
    bounds = sorted({c for c in cuts["cuts"] or [] if c > cuts["first"]})
    part = _part(F.col("position"), bounds)
    before = F.when(F.col("position") == cuts["first"], F.lit(len(bounds))).when(
        F.col("position").isin(bounds), part - 1)
    own = F.struct(part.alias("part"), F.lit(False).alias("follows"))
    also = F.struct(before.alias("part"), F.lit(True).alias("follows"))
    dealt = rows.withColumn("place", F.explode(F.when(before.isNull(), F.array(own)).otherwise(F.array(own, also))))
    return (dealt.select("place.part", "doc_id", "text", "place.follows", "position", F.xxhash64("text").alias("tie"))
            .repartition("part").sortWithinPartitions("part", "follows", "position", "tie")
            .mapInArrow(_comparer(ranks), "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, "
                                          "edited_fingerprint string, near_edited double, near_next double"))


def document_fingerprints(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprints of all documents and their likeness to edited and neighbouring texts."""
    return compare_neighbours(documents(spark, base))
