"""Toxic documents and their offending sentences, by multiple-instance learning from document labels."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.tables import LABELS, documents, free_name
from shoplens.llm.training import fold, labelled_sample
from shoplens.llm.words import ALPHANUMERIC, Words, mix, pieces, text_bytes, words_of
from shoplens.sources.tables import read_table

# The model is fitted on at most this many labelled documents of each class.
SAMPLE_PER_CLASS = 1500

FOLDS, HELD_OUT_FOLD = 3, 1
TOXIC_SCORE = 0.7
TRAITS = 1 << 20
STEM_BYTES = (4, 5, 6, 7)
EPOCHS = 250
MIN_DEVIATIONS = 3.0

# Bytes that end a sentence.
_ENDS = np.zeros(256, dtype=bool)
_ENDS[[ord(c) for c in ".!?\n"]] = True


@dataclass
class Sentences:
    """Traits of the sentences of several texts: each (sentence, trait) pair once."""

    text: np.ndarray
    first: np.ndarray
    sentence: np.ndarray
    trait: np.ndarray


def _traits(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Word index and trait of every word and of its first 4 to 7 bytes."""
    index, found = [np.arange(len(words.hashes))], [words.hashes]
    lengths = words.ends - words.starts
    for size in STEM_BYTES:
        long = np.flatnonzero(lengths > size)
        stem = np.full(len(long), size, dtype=np.uint64)
        for i in range(size):
            stem = stem * np.uint64(257) + words.data[words.starts[long] + i]
        index.append(long)
        found.append(mix(stem))
    return np.concatenate(index), (np.concatenate(found) % np.uint64(TRAITS)).astype(np.int64)


def sentences_of(column: pa.Array, used: np.ndarray | None = None) -> Sentences:
    """Split texts into sentences and each sentence into distinct traits; sentences without words are left out.

    ``used`` flags the traits that matter; others are left out.
    """
    data, _ = text_bytes(column)
    words = words_of(column, ALPHANUMERIC)
    ends = np.cumsum(_ENDS[data])
    text = np.repeat(np.arange(len(column)), np.diff(words.ranges))
    place = ends[words.starts] if len(words.starts) else np.empty(0, dtype=np.int64)
    new = np.ones(len(text), dtype=bool)
    new[1:] = (text[1:] != text[:-1]) | (place[1:] != place[:-1])
    of_word = np.cumsum(new) - 1
    index, trait = _traits(words)
    if used is not None:
        index, trait = index[used[trait]], trait[used[trait]]
    pairs = np.unique(of_word[index] * TRAITS + trait) if len(index) else np.empty(0, dtype=np.int64)
    return Sentences(text[new], words.starts[new], pairs // TRAITS, pairs % TRAITS)


def sample_sentences(column: pa.Array) -> Sentences:
    """The sentences of many texts, split a piece at a time to hold little besides the result."""
    parts, texts, sentences = [], 0, 0
    for a, b in pieces(column, 1 << 20):
        found = sentences_of(column.slice(a, b - a))
        parts.append([c.astype(np.int32) for c in (found.text + texts, found.first, found.sentence + sentences, found.trait)])
        texts, sentences = b, sentences + len(found.text)
    return Sentences(*map(np.concatenate, zip(*parts))) if parts else sentences_of(column)


@dataclass
class SentenceModel:
    """Logistic weights of sentence traits."""

    bias: float
    weights: np.ndarray

    def sentence_scores(self, found: Sentences) -> np.ndarray:
        logits = self.bias + np.bincount(found.sentence, self.weights[found.trait], minlength=len(found.text))
        return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))

    def text_scores(self, found: Sentences, texts: int) -> np.ndarray:
        """Noisy-or: a text is toxic unless every one of its sentences is clean."""
        clean = np.log1p(-np.minimum(self.sentence_scores(found), 1 - 1e-12))
        return 1 - np.exp(np.bincount(found.text, clean, minlength=texts))


def _telling(found: Sentences, labels: np.ndarray) -> np.ndarray:
    """Traits that toxic documents of the sample have clearly more often than clean ones."""
    pairs = np.unique(found.text[found.sentence].astype(np.int64) * TRAITS + found.trait)
    toxic = np.bincount(pairs % TRAITS, labels[pairs // TRAITS], minlength=TRAITS)
    clean = np.bincount(pairs % TRAITS, minlength=TRAITS) - toxic
    ratio = np.log((toxic + 0.5) / (labels.sum() + 1)) - np.log((clean + 0.5) / ((1 - labels).sum() + 1))
    return ratio > MIN_DEVIATIONS * np.sqrt(1 / (toxic + 0.5) + 1 / (clean + 0.5))


def fit_sentences(found: Sentences, labels: np.ndarray) -> SentenceModel:
    """Maximise the likelihood of the document labels under noisy-or by gradient steps on all sentences.

    A toxic document's gradient goes to its sentences in proportion to the
    blame they already carry; a clean document's lowers all its sentences.
    Both classes weigh the same, however many documents they have.
    """
    model = SentenceModel(-6.0, np.zeros(TRAITS))
    if not len(found.trait) or labels.min() == labels.max():
        share = labels.mean() if len(labels) else 0.0
        return SentenceModel(-8.0 if share < 0.5 else 2.0, model.weights)
    kept = _telling(found, labels)[found.trait]
    used, trait = np.unique(found.trait[kept], return_inverse=True)
    sentence = found.sentence[kept]
    weights, bias = np.zeros(len(used)), model.bias
    share = 1 / (2 * np.bincount(labels, minlength=2))
    fast, slow = np.zeros(len(used) + 1), np.zeros(len(used) + 1)
    for step in range(1, EPOCHS + 1):
        logits = bias + np.bincount(sentence, weights[trait], minlength=len(found.text))
        p = 1 / (1 + np.exp(-np.clip(logits, -30, 30)))
        toxic = 1 - np.exp(np.bincount(found.text, np.log1p(-np.minimum(p, 1 - 1e-12)), minlength=len(labels)))
        blame = np.where(labels == 1, (1 - toxic) / np.maximum(toxic, 1e-9), -1.0) * share[labels]
        pull = p * blame[found.text]
        gradient = np.append(np.bincount(trait, pull[sentence], minlength=len(used)) - 1e-5 * weights, pull.sum())
        fast = 0.9 * fast + 0.1 * gradient
        slow = 0.99 * slow + 0.01 * gradient**2
        move = 0.15 * (fast / (1 - 0.9**step)) / (np.sqrt(slow / (1 - 0.99**step)) + 1e-7)
        weights, bias = weights + move[:-1], bias + move[-1]
    model.weights[used] = weights
    return SentenceModel(bias, model.weights.astype(np.float32))


_FOUND = pa.list_(pa.struct([("text", pa.string()), ("score", pa.float64())]))


def _scorer(model) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used = model.value.weights != 0
        for batch in batches:
            for a, b in pieces(batch.column(0)):
                part = batch.slice(a, b - a)
                found = sentences_of(part.column(0), used)
                scores = model.value.sentence_scores(found)
                data, offsets = text_bytes(part.column(0))
                offending: list[list] = [[] for _ in range(len(part))]
                for i in np.flatnonzero(scores >= 0.5).tolist():
                    row = int(found.text[i])
                    stop = np.flatnonzero(_ENDS[data[found.first[i]:offsets[row + 1]]])
                    end = found.first[i] + stop[0] + 1 if len(stop) else offsets[row + 1]
                    offending[row].append({"text": data[found.first[i]:end].tobytes().decode("utf-8", "replace"),
                                           "score": float(scores[i])})
                yield pa.RecordBatch.from_arrays(
                    [pa.array(model.value.text_scores(found, len(part)).astype(np.float64)), pa.array(offending, _FOUND),
                     *part.columns[1:]], names=["score", "offending", *part.schema.names[1:]])
    return run


def with_toxicity(docs: DataFrame, labels: DataFrame, held_out: Column | None = None) -> DataFrame:
    """Add ``score``, how likely a text is toxic (0 to 1), and ``offending``, its toxic sentences.

    Only documents are labelled, so the model learns sentence scores whose
    noisy-or explains the labels: one toxic sentence makes a toxic document.
    A sentence is judged by its words and their stems; only the text is read.
    ``offending`` lists (text, score) of the sentences scored 0.5 or more.
    Labels of rows where ``held_out`` holds are not used.  Null and empty texts
    have no sentences and score 0; without labels of both classes all
    sentences score alike.
    """
    held_out = F.lit(False) if held_out is None else held_out
    sample = labelled_sample(docs, labels, "toxic", held_out, SAMPLE_PER_CLASS).toArrow().sort_by([("text", "ascending")])
    found = sample_sentences(sample.column("text").combine_chunks())
    model = fit_sentences(found, sample.column("label").to_numpy())
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("score", "offending")
    schema = ", ".join(["score double", "offending array<struct<text: string, score: double>>",
                        *(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)])
    text = F.col("text").cast("string").alias(free_name(docs, "scored_text"))
    return docs.select(text, *docs.columns).mapInArrow(_scorer(shared), schema)


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity score of every document, learned without the held-out fold's labels."""
    held_out = fold(F.col("doc_id"), FOLDS) == HELD_OUT_FOLD
    return (with_toxicity(documents(spark, base).select("doc_id", "text"), read_table(spark, base, LABELS), held_out)
            .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted")))
