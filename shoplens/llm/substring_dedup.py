"""Removing passages that an earlier document already has, found on Burrows-Wheeler transforms."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.membership import split_by_ids
from shoplens.llm.tables import documents, passing_tables, stored
from shoplens.llm.words import mix, pieces, text_bytes

PASSAGE_BYTES = 50

# Every passage holds PASSAGE_BYTES - GRAM_BYTES + 1 grams; the one with the smallest hash is its anchor.
GRAM_BYTES = 20
GRAMS = PASSAGE_BYTES - GRAM_BYTES + 1

# Segments are sorted together up to about this many distinct bytes.
SORTED_BYTES = 1_500_000

_CODES = np.random.default_rng(3).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the GRAM_BYTES bytes from each position on, by doubling."""
    power, span, hashes = np.uint64(0x9E3779B97F4A7C15), 1, _CODES[data]
    quarter = None
    while span < 16:
        hashes = hashes[:-span] + power * hashes[span:]
        power, span = np.uint64(int(power) ** 2 % 2**64), span * 2
        quarter = hashes if span == 4 else quarter
    return mix(hashes[:len(data) - GRAM_BYTES + 1] + power * quarter[16:16 + len(data) - GRAM_BYTES + 1])


def anchors(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of passages that share an anchor: text number, first and last passage start in it, and anchor hash."""
    data, offsets = text_bytes(column)
    if len(data) < PASSAGE_BYTES:
        return (np.empty(0, np.int64),) * 3 + (np.empty(0, np.uint64),)
    hashes = _gram_hashes(data)
    place = np.arange(len(hashes), dtype=np.uint64)
    bits = np.uint64(len(hashes).bit_length())
    least = (hashes >> bits << bits) | place
    span = 1
    while span * 2 <= GRAMS:
        least, span = np.minimum(least[:-span], least[span:]), span * 2
    least = np.minimum(least[:len(least) - (GRAMS - span)], least[GRAMS - span:])
    text = np.repeat(np.arange(len(column)), np.diff(offsets))[:len(least)]
    start = np.arange(len(least))
    whole = start + PASSAGE_BYTES <= offsets[text + 1]
    start, text = start[whole], text[whole]
    at = (least[whole] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    new = np.ones(len(start), dtype=bool)
    new[1:] = (at[1:] != at[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(start)) - 1
    return text[first], start[first] - offsets[text[first]], start[last] - offsets[text[first]], hashes[at[first]] >> np.uint64(16)


_ANCHORS = "anchor bigint, doc_id bigint, at bigint"


def _find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        batch = batch.filter(batch.column(2))
        for a, b in pieces(batch.column(1)):
            text, first, _, hashes = anchors(batch.column(1).slice(a, b - a))
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), batch.column(0).take(pa.array(text + a)),
                                              pa.array(first)], names=["anchor", "doc_id", "at"])


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by anchor and document, those whose anchor is in several documents.

    Rows of an anchor's first document wait until a second document shows up.
    """
    waiting, anchor, first, shared = [], None, None, False
    for batch in batches:
        if not len(batch):
            continue
        keys, docs = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        runs = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
        ends = np.append(runs[1:], len(keys))
        firsts = docs[runs]
        if keys[0] == anchor:
            firsts[0] = first
        several = docs[ends - 1] != firsts
        if keys[0] == anchor:
            several[0] |= shared
            if several[0]:
                yield from waiting
        if keys[0] != anchor or several[0] or len(runs) > 1:
            waiting = []
        rows = batch.select([1, 2])
        yield rows.filter(pa.array(np.repeat(several, ends - runs)))
        anchor, first, shared = keys[-1], firsts[-1], several[-1]
        if not shared:
            waiting.append(rows.slice(runs[-1]))


_SEGMENTS = "anchor bigint, doc_id bigint, text_hash bigint, at bigint, segment binary"


def _cut_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of each run of passages whose anchor other documents have too."""
    for batch in batches:
        batch = batch.filter(batch.column(3).is_valid())
        for a, b in pieces(batch.column(2)):
            part = batch.slice(a, b - a)
            text, first, last, hashes = anchors(part.column(2))
            data, offsets = text_bytes(part.column(2))
            wanted = part.column(3)
            owner = np.repeat(np.arange(len(part)), np.diff(wanted.offsets.to_numpy()))
            size = int(np.diff(offsets).max(initial=0)) + 1
            found = np.flatnonzero(np.isin(text * size + first, owner * size + wanted.flatten().to_numpy()))
            begin = offsets[text[found]] + first[found]
            end = offsets[text[found]] + last[found] + PASSAGE_BYTES
            whole = data.tobytes()
            rows = pa.array(text[found])
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes[found].view(np.int64)), part.column(0).take(rows), part.column(1).take(rows),
                 pa.array(first[found]), pa.array([whole[i:j] for i, j in zip(begin.tolist(), end.tolist())], pa.binary())],
                names=["anchor", "doc_id", "text_hash", "at", "segment"])


def _sorted_places(keys: np.ndarray, limit: int) -> np.ndarray:
    """Stable order of keys below ``limit``; packed with the places when both fit 63 bits."""
    bits = len(keys).bit_length()
    if limit << bits < 1 << 63:
        return np.sort(keys << bits | np.arange(len(keys))) & ((1 << bits) - 1)
    return np.argsort(keys, kind="stable")


def _suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Places sorted by the PASSAGE_BYTES symbols that follow, by doubling ranks."""
    rank, span = symbols.astype(np.int64), 1
    while True:
        size = int(rank.max()) + 2
        keys = rank * size
        keys[:-span] += rank[span:] + 1
        order = _sorted_places(keys, size * size)
        ordered = keys[order]
        span *= 2
        if span >= PASSAGE_BYTES:
            return order
        rank[order] = np.cumsum(np.concatenate(([0], ordered[1:] != ordered[:-1])))


def passage_classes(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted suffixes of a text with separators (symbol 0), and their classes of equal PASSAGE_BYTES bytes.

    Works on the text's Burrows-Wheeler transform.  The interval of a string w
    holds all suffixes that start with it.  Extending w to the left by each
    symbol before its suffixes gives the intervals of the next length, and the
    right end of a new interval is where the common prefix is as long as w.
    Breadth first, these common prefixes come in order of length.  An interval
    whose end was known already adds nothing.  The search stops at
    PASSAGE_BYTES, so ends still unknown join suffixes with longer common prefixes.
    """
    order = _suffix_order(symbols)
    size = len(symbols)
    before = symbols[order - 1].astype(np.int64)
    step = np.empty(size, dtype=np.int64)
    step[_sorted_places(before, 257)] = np.arange(size)
    ends = np.zeros(size + 1, dtype=bool)
    ends[[0, size]] = True
    low, high = np.array([0]), np.array([size])
    for _ in range(PASSAGE_BYTES):
        single = high - low == 1
        one = low[single][before[low[single]] > 0]
        low, counts = low[~single], (high - low)[~single]
        if len(low):
            skipped = np.cumsum(counts) - counts
            place = np.arange(counts.sum()) + np.repeat(low - skipped, counts)
            interval = np.repeat(np.arange(len(low)), counts)
            keys = interval * 257 + before[place]
            sort = _sorted_places(keys, len(low) * 257)
            keys, place = keys[sort], place[sort]
            new = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
            count = np.diff(np.append(new, len(keys)))
            extended = keys[new] % 257 > 0
            low, count = step[place[new[extended]]], count[extended]
        else:
            count = counts
        low, high = np.concatenate((low, step[one])), np.concatenate((low + count, step[one] + 1))
        fresh = ~ends[high]
        low, high = low[fresh], high[fresh]
        ends[high] = True
        if not len(low):
            break
    return order, np.cumsum(ends[:-1])


def first_owners(segments: list[bytes], owners: np.ndarray) -> np.ndarray:
    """For each position of the segments, each followed by one separator: the smallest owner of the passage there.

    Positions too near a segment's end to start a passage have the largest integer.
    """
    lengths = np.array([len(s) for s in segments])
    starts = np.cumsum(lengths + 1) - lengths - 1
    symbols = np.zeros(int((lengths + 1).sum()), dtype=np.int16)
    inside = np.ones(len(symbols), dtype=bool)
    inside[starts + lengths] = False
    symbols[inside] = np.frombuffer(b"".join(segments), dtype=np.uint8).astype(np.int16) + 1
    order, classes = passage_classes(symbols)
    segment = np.repeat(np.arange(len(segments)), lengths + 1)
    starting = np.arange(len(symbols)) + PASSAGE_BYTES <= (starts + lengths)[segment]
    least = np.full(int(classes[-1]) + 1, np.iinfo(np.int64).max)
    order, classes = order[starting[order]], classes[starting[order]]
    np.minimum.at(least, classes, owners[segment[order]])
    result = np.full(len(symbols), np.iinfo(np.int64).max)
    result[order] = least[classes]
    return result


_REMOVED = "doc_id bigint, text_hash bigint, first bigint, last bigint"


def _find_removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Byte ranges whose passages an earlier document has, from segments sorted by anchor and document.

    Equal passages have equal anchors, so only segments of one anchor can
    overlap.  Anchors with several distinct segments are taken together until
    they fill a sort.  An anchor with more than that is sorted in turns;
    segments with a passage that was new come along to the next turn.
    """
    # Each distinct segment, with its first document and that document's places of it.
    group: dict[bytes, tuple[int, list]] = {}
    known: dict[bytes, tuple[int, list]] = {}
    held, grown, turn, anchor = 0, 0, SORTED_BYTES, None

    def sort() -> tuple[list, dict]:
        """Removed ranges of the known segments, and the segments that have a passage of their own."""
        segments, owners = list(known), np.array([owner for owner, _ in known.values()])
        steps = np.array([len(segment) + 1 for segment in segments])
        least = first_owners(segments, owners)
        gone = least < np.repeat(owners, steps)
        starts = np.cumsum(steps) - steps
        own = np.bincount(np.repeat(np.arange(len(steps)), steps)[~gone & (least < np.iinfo(np.int64).max)], minlength=len(steps))
        fresh = {segments[i]: (int(owners[i]), []) for i in np.flatnonzero(own)}
        edges = np.flatnonzero(np.diff(np.concatenate(([False], gone))))
        segment = np.searchsorted(starts, edges[::2], side="right") - 1
        rows = []
        for i, first, last in zip(segment.tolist(), (edges[::2] - starts[segment]).tolist(),
                                  (edges[1::2] - starts[segment]).tolist()):
            rows += [(doc_id, text_hash, at + first, at + last - 1 + PASSAGE_BYTES)
                     for doc_id, text_hash, at in known[segments[i]][1]]
        return rows, fresh

    def ranges(rows: list) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [[]] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                          names=["doc_id", "text_hash", "first", "last"])

    def close() -> int:
        """Move an anchor's segments to the next sort, if there are several; a single one overlaps no other."""
        several = group if len(group) > 1 else {}
        known.update(several)
        return sum(map(len, several))

    for batch in batches:
        rows = []
        for key, doc_id, text_hash, at, segment in zip(*(c.to_pylist() for c in batch.columns)):
            if key != anchor:
                held += close()
                group, grown, turn = {}, 0, SORTED_BYTES
                if held > SORTED_BYTES:
                    rows += sort()[0]
                    known, held = {}, 0
            elif grown > turn:
                held += close()
                found, fresh = sort()
                rows += found
                group = {text: fresh[text] for text in group if text in fresh}
                known, held, grown = {}, 0, 0
                turn = SORTED_BYTES + sum(map(len, group))
            anchor = key
            owner, places = group.setdefault(segment, (doc_id, []))
            if owner == doc_id:
                grown += 0 if places else len(segment)
                places.append((doc_id, text_hash, at))
            else:
                rows.append((doc_id, text_hash, at, at + len(segment)))
        yield ranges(rows)
    close()
    if known:
        yield ranges(sort()[0])


_CLEANED = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary"


def _clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, b in pieces(batch.column(2)):
            rows = []
            for doc_id, text_hash, text, spans in zip(*(c.slice(a, b - a).to_pylist() for c in batch.columns)):
                data = text.encode()
                kept, done, removed, runs = [], 0, 0, 0
                for first, last in sorted((s["first"], s["last"]) for s in spans or () if s["text_hash"] == text_hash):
                    if first > done or not runs:
                        kept.append(data[done:first])
                        runs += 1
                    removed += max(0, last - max(first, done))
                    done = max(done, last)
                kept.append(data[done:])
                left = b"".join(kept)
                rows.append((doc_id, len(data), removed, runs, hashlib.sha256(left).hexdigest(), left))
            types = (pa.int64(),) * 4 + (pa.string(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                             names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """Remove from each text every 50-byte passage that also starts in a document with a smaller doc_id.

    Passages are compared as UTF-8 bytes and within one document only;
    overlapping ones all count, as they stand in the input.  Equal passages
    share an anchor, so the surroundings of anchors found in several documents
    are brought together by anchor and sorted there.  Of copies of a whole
    text only the first takes part; nothing is left of the others.

    Returns doc_id, n_bytes, n_removed, n_spans (removed runs), kept_sha256 and
    kept (the remaining bytes, which may cut a character).  A null text is
    empty.  Rows without a doc_id stay whole, and rows that share one do not
    shorten each other.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64(text).alias("text_hash"), text.alias("text"))
    with passing_tables(docs.sparkSession):
        sizes = docs.where("doc_id is not null").select("doc_id", "text_hash", F.octet_length("text").cast("bigint").alias("size"))
        originals = sizes.groupBy("text_hash").agg(F.min("doc_id").alias("original"))
        copies = stored(sizes.join(originals, "text_hash").where("doc_id > original").distinct(), "copies", keep=True)
        copied = copies.groupBy("doc_id").agg(F.collect_set("text_hash").alias("copied"))

        # Only texts that may be copies are moved to find out.  The anchors are
        # by far the most rows and are gone from disk once the shared ones are known.
        doubtful, single = split_by_ids(docs, "doc_id", copies.select("doc_id"))
        new = ~F.coalesce(F.array_contains("copied", F.col("text_hash")), F.lit(False))
        first = (doubtful.join(copied, "doc_id", "left").select("doc_id", "text", new.alias("new"))
                 .union(single.select("doc_id", "text", F.col("doc_id").isNotNull())))
        found = (first.mapInArrow(_find_anchors, _ANCHORS)
                 .repartition("anchor").sortWithinPartitions("anchor", "doc_id")
                 .mapInArrow(_repeated, "doc_id bigint, at bigint"))
        wanted = stored(found.groupBy("doc_id").agg(F.collect_set("at").alias("wanted")), "wanted", keep=True)

    # Both joins have all documents on their left and the same key, so their texts are shuffled once.
    segments = (docs.join(wanted, "doc_id", "left").select("doc_id", "text_hash", "text", "wanted")
                .mapInArrow(_cut_segments, _SEGMENTS).repartition("anchor").sortWithinPartitions("anchor", "doc_id"))
    whole = copies.where(F.col("size") >= PASSAGE_BYTES).select(
        "doc_id", "text_hash", F.lit(0).cast("bigint").alias("first"), F.col("size").alias("last"))
    spans = (segments.mapInArrow(_find_removed, _REMOVED).union(whole)
             .groupBy("doc_id").agg(F.collect_set(F.struct("text_hash", "first", "last")).alias("spans")))
    return (docs.join(spans, "doc_id", "left").select("doc_id", "text_hash", "text", "spans")
            .mapInArrow(_clean, _CLEANED))


def removed_passages(spark: SparkSession, base: str) -> DataFrame:
    """What is left of every document without the passages of earlier ones."""
    return without_repeated_passages(documents(spark, base)).drop("kept")
