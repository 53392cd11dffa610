"""Compression of vectors to four-byte codes: product quantization with Orchard's search for the nearest entry."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.llm.tables import stored
from shoplens.sources.tables import read_table

EMBEDDINGS = "embeddings"
PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024

# Components beyond this have squared distances that may not fit 64 bits.
LARGEST = 1 << 26

_ROWS_AT_ONCE = 8192


def neighbour_lists(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each entry of a codebook, all entries by squared distance from it, and those distances."""
    apart = ((entries[:, None, :] - entries[None, :, :]) ** 2).sum(axis=2)
    order = np.argsort(apart, axis=1, kind="stable")
    return order, np.take_along_axis(apart, order, axis=1)


def nearest_entries(points: np.ndarray, entries: np.ndarray, lists: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest entry of each point, ties to the lower index, and the squared distance.

    Orchard's search, for all points at once.  A point walks its best entry's
    list of neighbours.  A nearer entry takes over with its own list, and
    entries that were measured before are skipped.  The walk ends where the
    list passes twice the current distance, since by the triangle inequality
    no later entry can be as near.
    """
    order, apart = lists
    rows = np.arange(len(points))
    best = np.zeros(len(points), dtype=np.int64)
    distance = ((points - entries[0]) ** 2).sum(axis=1)
    seen = np.zeros((len(points), len(entries)), dtype=bool)
    seen[:, 0] = True
    walked, answer = best.copy(), best.copy()
    step = np.zeros(len(points), dtype=np.int64)
    while len(rows):
        rows = rows[step[rows] < len(entries)]
        at = walked[rows], step[rows]
        near = apart[at] <= 4 * distance[rows]
        rows, found = rows[near], order[at][near]
        step[rows] += 1
        new = ~seen[rows, found]
        measured, entry = rows[new], found[new]
        seen[measured, entry] = True
        length = ((points[measured] - entries[entry]) ** 2).sum(axis=1)
        tied = (length == distance[measured]) & (entry < answer[measured])
        answer[measured[tied]] = entry[tied]
        nearer = length < distance[measured]
        measured, entry = measured[nearer], entry[nearer]
        distance[measured], answer[measured], walked[measured], step[measured] = length[nearer], entry, entry, 0
    return answer, distance


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _assigned(column: pa.Array, codebooks: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For blocks of rows: the first row, the points by part, their entries by part and squared distances."""
    parts, _, width = codebooks.shape
    lists = [neighbour_lists(book) for book in codebooks]
    for a in range(0, len(column), _ROWS_AT_ONCE):
        points = _matrix(column.slice(a, _ROWS_AT_ONCE), parts * width).reshape(-1, parts, width)
        found = [nearest_entries(points[:, p], codebooks[p], lists[p]) for p in range(parts)]
        yield a, points, np.stack([f[0] for f in found], axis=1), np.stack([f[1] for f in found], axis=1)


def _sums(codebooks: np.ndarray):
    """Per task: the sum and number of the points assigned to each entry."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros_like(codebooks), np.zeros(codebooks.shape[:2], dtype=np.int64)
        for batch in batches:
            for _, points, entries, _ in _assigned(batch.column(0), codebooks):
                for p in range(len(codebooks)):
                    np.add.at(total[p], entries[:, p], points[:, p])
                    count[p] += np.bincount(entries[:, p], minlength=count.shape[1])
        part, entry = np.nonzero(count)
        yield pa.RecordBatch.from_arrays(
            [pa.array(part), pa.array(entry), pa.array(count[part, entry]), pa.array(list(total[part, entry]), pa.list_(pa.int64()))],
            names=["part", "entry", "points", "sums"])
    return run


def _codes(codebooks: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, _, entries, distances in _assigned(batch.column(2), codebooks):
                codes = [bytes(row).hex() for row in entries.astype(np.uint8)]
                yield pa.RecordBatch.from_arrays([*batch.slice(a, len(codes)).columns[:2], pa.array(codes), pa.array(distances.sum(axis=1))],
                                                 names=["vec_id", "label", "code", "error"])
    return run


def whole_vectors(vectors: DataFrame, vec_id: str, column: str, label: str) -> DataFrame:
    """Rows vec_id, label and vector, whose finite components are kept to 1/1024 as integers."""
    value = F.col(column).cast("array<double>")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(value.isNotNull() & finite).select(
        F.col(vec_id).alias("vec_id"), F.col(label).alias("label"),
        F.transform(value, lambda x: F.floor(x * SCALE).cast("bigint")).alias("vector"))


def fit_codebooks(whole: DataFrame, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks (part, entry, component) that start as the first vectors by id and move ``rounds`` times.

    The driver holds one codebook of at most 256 vectors; points are summed in the tasks.
    """
    first = whole.orderBy(F.col("vec_id").asc_nulls_last(), "vector").select("vector").limit(ENTRIES).collect()
    books = np.array([r.vector for r in first], dtype=np.int64)
    books = np.ascontiguousarray(books.reshape(len(first), PARTS, -1).transpose(1, 0, 2))
    for _ in range(rounds):
        sums = whole.select("vector").mapInArrow(_sums(books), "part bigint, entry bigint, points bigint, sums array<bigint>")
        moved = (sums.select("part", "entry", "points", F.posexplode("sums").alias("place", "held"))
                 .groupBy("part", "entry", "place").agg(F.sum("held").alias("held"), F.sum("points").alias("points")))
        books = books.copy()
        for r in moved.collect():
            books[r.part, r.entry, r.place] = r.held // r.points
    return books


def vector_codes(vectors: DataFrame, vec_id: str = "vec_id", column: str = "embedding",
                 label: str = "label") -> tuple[DataFrame, np.ndarray]:
    """Vectors as codes of one byte for each quarter, and the codebooks that decode them.

    Returns vec_id, label, code (8 hex digits) and error, the squared distance
    between vector and code in units of 1/1024 squared.  Other columns are
    ignored.  Left out are vectors that are null or hold null, infinite or NaN
    components, and vectors of another length than the one with the smallest
    id.  Ties go to the entry with the lower index.  Repeated rows are coded
    each; of rows that share an id, the smaller vector comes first.  A length
    that 4 doesn't divide, or a component of 65,536 or more, raises an error.
    """
    whole = stored(whole_vectors(vectors, vec_id, column, label), "vectors")
    first = whole.orderBy(F.col("vec_id").asc_nulls_last(), "vector").select(F.size("vector").alias("length")).first()
    schema = T.StructType([*whole.schema[:2], T.StructField("code", T.StringType()), T.StructField("error", T.LongType())])
    if first is None:
        return vectors.sparkSession.createDataFrame([], schema), np.empty((PARTS, 0, 0), dtype=np.int64)
    whole = whole.where(F.size("vector") == first.length)
    largest = whole.agg(F.max(F.greatest(F.abs(F.array_max("vector")), F.abs(F.array_min("vector"))))).first()[0]
    if not first.length or first.length % PARTS or largest >= LARGEST:
        raise ValueError(f"vectors need a length that {PARTS} divides and components below {LARGEST // SCALE}")
    books = fit_codebooks(whole)
    return whole.mapInArrow(_codes(books), schema), books


def codebooks_digest(books: np.ndarray) -> str:
    """SHA-256 of all entries' components as decimal numbers, joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def embedding_codes(spark: SparkSession, base: str) -> DataFrame:
    """Code and error of every usable embedding, with the error summed over its label; null is a label."""
    codes, books = vector_codes(read_table(spark, base, EMBEDDINGS))
    codes = stored(codes, "codes")
    errors = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(errors, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(codebooks_digest(books)).alias("codebooks_sha256"))
