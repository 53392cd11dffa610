"""Document quality by nearest-neighbour voting among labelled latent-semantic vectors."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.tables import LABELS, documents, free_name
from shoplens.llm.training import fold, labelled_sample
from shoplens.llm.words import ALPHANUMERIC, LOWER, SPACED, mix, pieces, text_bytes, words_of
from shoplens.sources.tables import read_table

# The model is fitted on at most this many labelled documents of each class.
SAMPLE_PER_CLASS = 3000

FOLDS = 5
ACCEPTED_SCORE = 0.3
LAYOUT_TERMS = 512
LETTER_TERMS = 512
TERMS = LAYOUT_TERMS + LETTER_TERMS
LAYOUT_WEIGHT = 2.0
TOPICS = 64
STRANGERS = 500
NEIGHBOURS = 25
BLOCK_ROWS = 512

# Character kinds: lower-case letters and other scripts, capitals, digits, blanks and line ends; other marks stand alone.
_KIND = np.arange(256, dtype=np.uint64)
_KIND[[*range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = ord("a")
_KIND[ord("A"):ord("Z") + 1] = ord("A")
_KIND[ord("0"):ord("9") + 1] = ord("0")
_BLANK = ord(" ")


def term_counts(column: pa.Array) -> np.ndarray:
    """Terms of each text, layout first, then vocabulary.

    Layout: runs of three character kinds in a row, and words that repeat the
    one before or not.  Vocabulary: three letters in a row with the letter in
    the middle, so that each word counts with its ends, in any script.
    """
    data, offsets = text_bytes(column)
    rows = len(column)
    of_byte = np.repeat(np.arange(rows), np.diff(offsets))
    kinds = _KIND[data]
    new = np.ones(len(kinds), dtype=bool)
    new[1:] = (kinds[1:] != kinds[:-1]) | (of_byte[1:] != of_byte[:-1])
    layout = _count_triples(kinds[new], of_byte[new], rows, LAYOUT_TERMS - 2)
    words = words_of(column, SPACED)
    of_word = np.repeat(np.arange(rows), np.diff(words.ranges))
    same = np.zeros(len(of_word), dtype=bool)
    same[1:] = (words.hashes[1:] == words.hashes[:-1]) & (of_word[1:] == of_word[:-1])
    repeats = np.bincount(of_word * 2 + 1 - same, minlength=rows * 2).reshape(rows, 2)
    letters = np.where(ALPHANUMERIC[data], LOWER[data], _BLANK).astype(np.uint64)
    return np.hstack([layout, repeats, _count_triples(letters, of_byte, rows, LETTER_TERMS, skipped=_BLANK)])


def _count_triples(marks: np.ndarray, text: np.ndarray, rows: int, terms: int, skipped: int | None = None) -> np.ndarray:
    """Count each text's hashed triples of neighbouring marks, without those around a ``skipped`` mark."""
    if len(marks) < 3:
        return np.zeros((rows, terms), dtype=np.int64)
    used = text[2:] == text[:-2]
    if skipped is not None:
        used &= marks[1:-1] != skipped
    triples = ((marks[:-2] << np.uint64(16)) | (marks[1:-1] << np.uint64(8)) | marks[2:])[used]
    term = (mix(triples) % np.uint64(terms)).astype(np.int64)
    return np.bincount(text[2:][used] * terms + term, minlength=rows * terms).reshape(rows, terms)


@dataclass
class Neighbours:
    """Latent vectors of labelled texts, and how to place other texts among them."""

    weights: np.ndarray
    topics: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def place(self, counts: np.ndarray) -> np.ndarray:
        vectors = _scaled(counts, self.weights) @ self.topics
        return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)).astype(np.float32)

    def score(self, counts: np.ndarray) -> np.ndarray:
        """Share of label 1 among the nearest labelled texts of each class-balanced vote, weighted by cosine."""
        if not len(self.labels):
            return np.full(len(counts), 0.5)
        cosines = self.place(counts) @ self.vectors.T
        k = min(NEIGHBOURS, len(self.labels))
        nearest = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(cosines, nearest, axis=1), 0) ** 8 + 1e-6
        return (weight * self.labels[nearest]).sum(axis=1) / weight.sum(axis=1)


def _scaled(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Weighted roots of each term's share of its text's layout or vocabulary."""
    halves = np.split(counts, [LAYOUT_TERMS], axis=1)
    return np.sqrt(np.hstack([half / np.maximum(half.sum(axis=1, keepdims=True), 1) for half in halves])) * weights


def term_weights(frequencies: np.ndarray, documents: int) -> np.ndarray:
    """Weigh terms by rarity among all documents, and layout above vocabulary."""
    weights = np.log((1 + documents) / (1 + frequencies)) + 1
    weights[:LAYOUT_TERMS] *= LAYOUT_WEIGHT
    return weights


def strangers(counts: np.ndarray) -> np.ndarray:
    """The same layouts filled with letters at random: what no language looks like."""
    random = np.random.default_rng(5)
    letters = counts[:, LAYOUT_TERMS:].sum(axis=1).astype(np.int64)
    drawn = random.multinomial(letters, np.full(LETTER_TERMS, 1 / LETTER_TERMS))
    return np.hstack([counts[:, :LAYOUT_TERMS], drawn.reshape(-1, LETTER_TERMS)])[letters > 0]


def fit_neighbours(counts: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> Neighbours:
    """Keep the strongest latent directions of the labelled texts, and place them there.

    Random letters in the layouts of good texts join them with label 0, since
    labelled texts seldom hold any.
    """
    blocks = [counts[a:a + BLOCK_ROWS] for a in range(0, len(counts), BLOCK_ROWS)]
    products = np.zeros((TERMS, TERMS))
    for block in blocks:
        scaled = _scaled(block, weights)
        products += scaled.T @ scaled
    _, directions = np.linalg.eigh(products)
    nothing = np.empty((0, TOPICS), np.float32)
    model = Neighbours(weights, directions[:, ::-1][:, :TOPICS].copy(), nothing, labels)
    good = counts[labels == 1][:STRANGERS]
    strange = [strangers(good[a:a + BLOCK_ROWS]) for a in range(0, len(good), BLOCK_ROWS)]
    model.vectors = np.concatenate([nothing, *map(model.place, blocks), *map(model.place, strange)])
    model.labels = np.append(labels, np.zeros(len(model.vectors) - len(labels)))
    return model


def _documents_with_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of texts with each term, and under TERMS the number of all texts."""
    found = np.zeros(TERMS + 1, dtype=np.int64)
    for batch in batches:
        for a, b in pieces(batch.column(0)):
            for first in range(a, b, BLOCK_ROWS):
                counts = term_counts(batch.column(0).slice(first, min(BLOCK_ROWS, b - first)))
                found += np.append((counts > 0).sum(axis=0), len(counts))
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(TERMS + 1)), pa.array(found)], names=["term", "found"])


def document_frequencies(docs: DataFrame) -> tuple[np.ndarray, int]:
    """Number of documents with each term, and of all documents."""
    sums = (docs.select(F.col("text").cast("string")).mapInArrow(_documents_with_terms, "term long, found long")
            .groupBy("term").agg(F.sum("found").alias("found")).toArrow())
    found = np.zeros(TERMS + 1, dtype=np.int64)
    found[sums.column("term").to_numpy()] = sums.column("found").to_numpy()
    return found[:TERMS], int(found[TERMS])


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, b in pieces(batch.column(0)):
            counts = term_counts(batch.column(0).slice(a, b - a)).astype(np.float32)
            yield pa.RecordBatch.from_arrays([pa.array([row.tobytes() for row in counts], pa.binary()),
                                              batch.column(1).slice(a, b - a)], names=["counts", "label"])


def _scorer(model, into: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in pieces(batch.column(0)):
                for first in range(a, b, BLOCK_ROWS):
                    part = batch.slice(first, min(BLOCK_ROWS, b - first))
                    scores = model.value.score(term_counts(part.column(0)))
                    yield pa.RecordBatch.from_arrays([pa.array(scores.astype(np.float64)), *part.columns[1:]],
                                                     names=[into, *part.schema.names[1:]])
    return run


def with_quality(docs: DataFrame, labels: DataFrame, held_out: Column | None = None, into: str = "score") -> DataFrame:
    """Add ``into``: how likely a text is of good quality (label 1), from 0 to 1.

    Each whole text, however long, becomes a latent-semantic vector of its
    layout and its vocabulary, and votes are taken among its nearest labelled
    texts by exact cosine similarity.  Terms are weighed by how many of all
    documents hold them.  Only the text is read.  The labelled vectors are
    broadcast; their number is bounded by SAMPLE_PER_CLASS and STRANGERS.
    Labels of rows where ``held_out`` holds are not used.

    Equal texts score alike; among neighbours at the same distance, the order
    of their terms decides.  Null and empty texts share one score; without any
    usable label every score is 0.5.  Text in a script that no labelled text
    uses can look like random letters and score low.  A column of the name
    ``into`` is replaced.
    """
    held_out = F.lit(False) if held_out is None else held_out
    sample = labelled_sample(docs, labels, "quality", held_out, SAMPLE_PER_CLASS).mapInArrow(
        _count_terms, "counts binary, label int").orderBy("label", "counts").toArrow().combine_chunks()
    counts = np.frombuffer(b"".join(v.as_buffer() for v in sample.column("counts").chunk(0)), dtype=np.float32).reshape(-1, TERMS) \
        if len(sample) else np.empty((0, TERMS), dtype=np.float32)
    model = fit_neighbours(counts, sample.column("label").to_numpy().astype(np.float64), term_weights(*document_frequencies(docs)))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop(into)
    schema = ", ".join([f"`{into}` double", *(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)])
    text = F.col("text").cast("string").alias(free_name(docs, "scored_text"))
    return docs.select(text, *docs.columns).mapInArrow(_scorer(shared, into), schema)


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents whose quality score is accepted, unchanged."""
    score = free_name(docs, "score")
    return with_quality(docs, labels, into=score).where(F.col(score) >= ACCEPTED_SCORE).select(docs.columns)


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality score of every document, learned without the held-out fold's labels."""
    held_out = fold(F.col("doc_id"), FOLDS) == 0
    return (with_quality(documents(spark, base).select("doc_id", "text"), read_table(spark, base, LABELS), held_out)
            .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= ACCEPTED_SCORE).cast("int").alias("predicted")))
