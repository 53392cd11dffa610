"""Near-duplicate documents: a byte-position inverted index over 64-bit SimHash fingerprints.

Two fingerprints that differ in at most 3 bits differ in at most 3 of their 8
bytes, so they share at least 5 bytes at the same positions.  The index posts
each distinct fingerprint under 14 choices of 4 positional bytes; whichever 5
bytes two fingerprints share, some choice lies within them.  Shared bytes are
tallied for each pair in a posting list, pairs that reach 5 are kept, and
their differing bits are counted.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.components import components
from shoplens.llm.tables import documents, stored
from shoplens.llm.words import SPACED, mix, pieces, spans_of

SHINGLE_WORDS = 3
HASH_SEED = 42
MAX_BITS = 3
BYTES = 8
SHARED_BYTES = BYTES - MAX_BITS

# Numbers 0 to 7 whose binary digits cancel out: any three positions lie in
# exactly one such choice of four, so the four others hold no difference.
CHOICES = [c for c in combinations(range(BYTES), 4) if c[0] ^ c[1] ^ c[2] ^ c[3] == 0]

# Longer posting lists are split by a fifth shared byte.
LIST_SIZE = 64

_HASHED_AT_ONCE = 1 << 17


def fingerprint(text: bytes, starts: np.ndarray, ends: np.ndarray) -> int:
    """SimHash of one text whose words, at the given spans, stand one space apart."""
    if not len(starts):
        return 0
    size = min(SHINGLE_WORDS, len(starts))
    first, last = starts[:len(starts) - size + 1], ends[size - 1:]
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(first), _HASHED_AT_ONCE):
        hashes = np.array([xxhash.xxh64_intdigest(text[a:b], HASH_SEED)
                           for a, b in zip(first[i:i + _HASHED_AT_ONCE].tolist(), last[i:i + _HASHED_AT_ONCE].tolist())],
                          dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(first)).tobytes(), "big")


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, b in pieces(batch.column(1)):
            data, starts, ends, ranges = spans_of(batch.column(1).slice(a, b - a), SPACED)
            # Keep the words and one space behind each.
            kept = SPACED[data]
            kept[ends[ends < len(data)]] = True
            place = np.concatenate(([0], np.cumsum(kept)))
            spaced = np.where(SPACED[data], data, ord(" "))[kept].tobytes()
            starts, ends = place[starts], place[ends]
            found = [fingerprint(spaced, starts[i:j], ends[i:j]) for i, j in zip(ranges, ranges[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(a, b - a), pa.array(np.array(found, dtype=np.uint64).view(np.int64))],
                names=["doc_id", "simhash"])


def _post(choices: list[tuple[int, ...]]):
    """Make (posting, simhash) rows: one for each choice of positional bytes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, len(batch), 4096):
                values = batch.column(0).slice(a, 4096).to_numpy()
                places = values.view(np.uint8).reshape(-1, BYTES).astype(np.uint64)
                lists = np.empty((len(values), len(choices)), dtype=np.uint64)
                for n, choice in enumerate(choices):
                    lists[:, n] = n
                    for position in choice:
                        lists[:, n] = (lists[:, n] << np.uint64(8)) | places[:, position]
                yield pa.RecordBatch.from_arrays([pa.array(lists.ravel().view(np.int64)),
                                                  pa.array(np.repeat(values, len(choices)))], names=["posting", "simhash"])
    return run


def near_bits(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether fingerprints share enough positional bytes, and then differ in few enough bits."""
    changed = a ^ b
    near = (changed.view(np.uint8).reshape(-1, BYTES) == 0).sum(axis=1) >= SHARED_BYTES
    near[near] = np.bitwise_count(changed[near].view(np.uint64)) <= MAX_BITS
    return near


def _rows(a: np.ndarray, b: np.ndarray, is_link: bool) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(np.full(len(a), is_link))],
                                      names=["a", "b", "is_link"])


def _link_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the members of each posting list; pass on the members of long lists, which have no b."""
    lists, values, long = np.empty(0, np.int64), np.empty(0, np.int64), None
    for batch in batches:
        lists = np.concatenate((lists, batch.column(0).to_numpy()))
        values = np.concatenate((values, batch.column(1).to_numpy()))
        if not len(lists):
            continue
        starts = np.flatnonzero(np.concatenate(([True], lists[1:] != lists[:-1])))
        sizes = np.diff(np.append(starts, len(lists)))
        in_long = np.repeat((sizes > LIST_SIZE) | (lists[starts] == long), sizes)
        # The last list may go on in the next batch.
        end = len(lists) if in_long[-1] else starts[-1]
        long = lists[-1] if in_long[-1] else None
        passed = values[:end][in_long[:end]]
        yield _rows(passed, passed, False)
        yield from _compared(lists[:end][~in_long[:end]], values[:end][~in_long[:end]])
        lists, values = lists[end:], values[end:]
    yield from _compared(lists, values)


def _compared(lists: np.ndarray, values: np.ndarray) -> Iterator[pa.RecordBatch]:
    for apart in range(1, LIST_SIZE):
        together = np.flatnonzero(lists[apart:] == lists[:-apart])
        if not len(together):
            return
        a, b = values[together], values[together + apart]
        near = near_bits(a, b)
        yield _rows(a[near], b[near], True)


def _flips(bits: list[int]) -> list[int]:
    """Every change of 1 to MAX_BITS of the given bits."""
    return [sum(1 << bit for bit in chosen) for n in range(1, MAX_BITS + 1) for chosen in combinations(bits, n)]


def join_near(values: np.ndarray) -> np.ndarray:
    """For sorted distinct fingerprints that share 5 bytes: the place of the first one that each is linked with.

    Links may pass through other fingerprints.  Small groups compare all
    members; in larger ones each member looks up all values within the
    distance, some 2,300, so that work grows with the group and not its square.
    """
    first = np.arange(len(values))

    def join(a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            x, y = first[a], first[b]
            apart = x != y
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(first, np.maximum(x, y), np.minimum(x, y))
            while (first[first] != first).any():
                first[:] = first[first]

    varied = int(np.bitwise_or.reduce(values ^ values[0]))
    flips = _flips([bit for bit in range(64) if varied >> bit & 1])
    if len(values) <= len(flips):
        for i in range(len(values) - 1):
            near = np.flatnonzero(near_bits(values[i + 1:], np.full(len(values) - i - 1, values[i]))) + i + 1
            join(np.full(len(near), i), near)
    else:
        for flip in flips:
            wanted = values ^ np.uint64(flip)
            place = np.minimum(np.searchsorted(values, wanted), len(values) - 1)
            found = np.flatnonzero((values[place] == wanted) & (place > np.arange(len(values))))
            join(found, place[found])
    return first


def _link_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link each member of a group that shares 5 bytes with the first one it is connected to.

    A group has at most 2**24 distinct fingerprints, the values of the other 3 bytes.
    """
    def linked(parts: list[np.ndarray]) -> pa.RecordBatch:
        values = np.unique(np.concatenate(parts)).view(np.uint64)
        first = join_near(values)
        moved = first != np.arange(len(values))
        return _rows(values[first[moved]].view(np.int64), values[moved].view(np.int64), True)

    group, parts = None, []
    for batch in batches:
        groups, values = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        if not len(groups):
            continue
        starts = np.flatnonzero(np.concatenate(([True], groups[1:] != groups[:-1])))
        for a, b in zip(starts, [*starts[1:], len(groups)]):
            if groups[a] != group and parts:
                yield linked(parts)
                parts = []
            group = groups[a]
            parts.append(values[a:b].astype(np.int64))
    if parts:
        yield linked(parts)


def fingerprint_links(nodes: DataFrame) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints ``simhash`` that differ in at most 3 bits."""
    post, rows = "posting bigint, simhash bigint", "a bigint, b bigint, is_link boolean"
    lists = nodes.select("simhash").mapInArrow(_post(CHOICES), post)
    compared = stored(lists.repartition("posting").sortWithinPartitions("posting").mapInArrow(_link_lists, rows), "compared")
    crowded = compared.where("not is_link").select(F.col("a").alias("simhash")).distinct()
    groups = crowded.mapInArrow(_post(list(combinations(range(BYTES), SHARED_BYTES))), post)
    more = groups.repartition("posting").sortWithinPartitions("posting").mapInArrow(_link_groups, rows)
    return compared.where("is_link").union(more).select("a", "b")


def with_simhash_components(docs: DataFrame) -> DataFrame:
    """Component of each document under 'SimHash fingerprints differ in at most 3 of 64 bits'.

    Words are runs between white space, A-Z lower-cased; each run of three
    words, repeats included, is hashed with XXH64.  A fingerprint bit is set
    where it is in over half of the hashes.  Texts of any length are hashed in
    parts.  Null and empty texts have fingerprint zero and are linked like any
    other.

    Returns doc_id, fingerprint (16 hex digits) and component_id (the smallest
    doc_id reachable).  Rows that repeat a doc_id are judged each by its own
    text.  A row without a doc_id gets the component of its fingerprint, null
    where no row with a doc_id is linked.  Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = stored(docs.mapInArrow(_fingerprints, "doc_id bigint, simhash bigint"), "fingerprints")
    nodes = stored(signed.groupBy("simhash").agg(F.min("doc_id").alias("first_id")), "nodes")
    linked = components(fingerprint_links(nodes)).withColumnRenamed("node", "simhash")
    joined = linked.join(nodes, "simhash")
    smallest = joined.groupBy("component").agg(F.min("first_id").alias("component_id"))
    found = joined.join(smallest, "component").select("simhash", "component_id")
    labelled = nodes.join(found, "simhash", "left").select("simhash", F.coalesce("component_id", "first_id").alias("component_id"))
    return signed.join(labelled, "simhash").select(
        "doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def document_simhashes(spark: SparkSession, base: str) -> DataFrame:
    """SimHash fingerprints and near-duplicate components of all documents."""
    return with_simhash_components(documents(spark, base))
