"""Byte-level BPE token counts by merging whole batches of pre-tokens rank by rank."""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.tables import documents
from shoplens.llm.words import pieces

CONTEXT_TOKENS = 512

# Pre-tokens whose counts a Python worker remembers; beyond it the memory starts anew.
REMEMBERED = 1_000_000

# The pre-token pattern that belongs to byte-level vocabularies of this kind.
PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+" \
            r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"

_NONE = np.iinfo(np.int64).max


@dataclass
class Merges:
    """Merge rules as arrays: sorted pair keys with each pair's rank and merged symbol."""

    symbols: int
    of_byte: np.ndarray
    keys: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray
    whole: list[str]


def read_merges(path: str) -> Merges:
    """Merge rules and in-text special tokens of a byte-level BPE tokenizer file."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    vocab, rules = spec["model"]["vocab"], spec["model"]["merges"]
    # Bytes with a visible Latin-1 character stand for themselves; the others follow from U+0100 on.
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    of_byte = np.array([vocab[chr(b if b in visible else 256 + hidden.index(b))] for b in range(256)], dtype=np.int64)
    pairs = [rule.split(" ") if isinstance(rule, str) else rule for rule in rules]
    size = max(vocab.values()) + 1
    keys = np.array([vocab[a] * size + vocab[b] for a, b in pairs], dtype=np.int64)
    order = np.argsort(keys)
    merged = np.array([vocab[a + b] for a, b in pairs], dtype=np.int64)
    return Merges(size, of_byte, keys[order], order, merged[order], [t["content"] for t in spec["added_tokens"]])


def count_symbols(words: list[bytes], merges: Merges) -> np.ndarray:
    """Symbols left of each word once every merge rule has been applied in rank order.

    All words lie in one ragged array.  Each round merges, in every word at
    once, all places of that word's lowest-ranked pair; a word without a pair
    is finished and leaves the array.
    """
    lengths = np.array([len(w) for w in words], dtype=np.int64)
    left = lengths.copy()
    symbols = merges.of_byte[np.frombuffer(b"".join(words), dtype=np.uint8)]
    word = np.repeat(np.arange(len(words)), lengths)
    while len(symbols) > 1:
        keys = symbols[:-1] * merges.symbols + symbols[1:]
        rule = np.minimum(np.searchsorted(merges.keys, keys), len(merges.keys) - 1)
        ranks = np.full(len(symbols), _NONE)
        known = (merges.keys[rule] == keys) & (word[:-1] == word[1:])
        ranks[:-1][known] = merges.ranks[rule[known]]
        first = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
        sizes = np.diff(np.append(first, len(word)))
        lowest = np.repeat(np.minimum.reduceat(ranks, first), sizes)
        hit = (ranks == lowest) & (lowest != _NONE)
        # In a run of overlapping places (a a a), every second one merges, from the left.
        places = np.arange(len(hit))
        hit &= (places - np.maximum.accumulate(np.where(hit, -1, places))) % 2 == 1
        at = np.flatnonzero(hit)
        symbols[at] = merges.merged[rule[at]]
        keep = lowest != _NONE
        keep[at + 1] = False
        left -= np.bincount(word[at], minlength=len(words))
        symbols, word = symbols[keep], word[keep]
    return left


def _counter(merges) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rules = merges.value
        pattern = regex.compile(PRE_TOKEN)
        special = regex.compile("|".join(map(regex.escape, sorted(rules.whole, key=len, reverse=True))) or r"(?!)")
        known: dict[str, int] = {}
        for batch in batches:
            for a, b in pieces(batch.column(0)):
                part = batch.slice(a, b - a)
                totals, split = [], []
                for text in part.column(0).to_pylist():
                    plain = special.split(text or "")
                    totals.append(len(plain) - 1)
                    split.append([word for span in plain for word in pattern.findall(span)])
                new = list(set().union(*split).difference(known))
                known.update(zip(new, count_symbols([w.encode() for w in new], rules).tolist()))
                totals = [n + sum(map(known.__getitem__, found)) for n, found in zip(totals, split)]
                if len(known) > REMEMBERED:
                    known.clear()
                yield pa.RecordBatch.from_arrays([pa.array(totals, pa.int64()), *part.columns[1:]],
                                                 names=["n_tokens", *part.schema.names[1:]])
    return run


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = CONTEXT_TOKENS) -> DataFrame:
    """Tokens of each whole text under a byte-level BPE vocabulary.

    ``tokenizer`` is the vocabulary's JSON file.  No begin or end tokens are
    added; a special token's string inside a text counts as that one token.
    Returns doc_id, n_bytes (UTF-8), n_tokens and over_limit (more than
    ``limit`` tokens) for every row.  A null or empty text has no tokens.
    """
    merges = docs.sparkSession.sparkContext.broadcast(read_merges(tokenizer))
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    plain = docs.select(text.alias("text"), "doc_id", F.octet_length(text).cast("bigint").alias("n_bytes"))
    kind = dict(plain.dtypes)["doc_id"]
    return (plain.mapInArrow(_counter(merges), f"n_tokens bigint, doc_id {kind}, n_bytes bigint")
            .select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")))


def document_tokens(spark: SparkSession, base: str, tokenizer: str | None = None) -> DataFrame:
    """Token counts of all documents; the vocabulary defaults to byte_bpe_50k.json in TOKENIZER_DIR."""
    return count_tokens(documents(spark, base), tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
