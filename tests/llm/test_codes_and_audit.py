"""SimHash components, vector codes and the filter audit against plain versions, with odd rows."""

import hashlib
import itertools
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from shoplens.llm import filter_audit, simhash, vector_codes

SPACED = re.compile("[^\x20\x09-\x0D]+")


def simhash_of(text):
    words = SPACED.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_simhash_components(spark):
    rng = random.Random(3)
    long = [rng.choice("ab cé dé x Yz q1".split()) + str(rng.randint(0, 30)) for _ in range(3000)]
    texts = [None, "", " \t\n", "One", "one\v", "two words", "Two\r\nWords", " ".join(long), "a " * 40_000]
    for i in range(30):
        edited = list(long)
        edited[rng.randrange(3000)] = "edit"
        texts.append(" ".join(edited[:3000 - i]))
    rows = [(i + 10, text, "own") for i, text in enumerate(texts)] + [(None, "one", "own"), (10, "one", "own"), (10, "one", "own")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string").repartition(3)
    values = [simhash_of(r[1]) for r in rows]
    label = list(range(len(rows)))
    for _ in rows:
        for a, b in itertools.combinations(range(len(rows)), 2):
            if (values[a] ^ values[b]).bit_count() <= 3:
                label[a] = label[b] = min(label[a], label[b])
    smallest = {}
    for r, at in zip(rows, label):
        smallest[at] = min(smallest.get(at, 1 << 40), 1 << 40 if r[0] is None else r[0])
    want = sorted((str(r[0]), f"{v:016x}", smallest[at]) for r, v, at in zip(rows, values, label))
    got = simhash.with_simhash_components(docs).collect()
    assert sorted((str(r.doc_id), r.fingerprint, r.component_id) for r in got) == want
    assert len(set(label)) < len(set(values))
    assert simhash.with_simhash_components(docs.limit(0)).count() == 0


@pytest.mark.parametrize("list_size", [simhash.LIST_SIZE, 3])
def test_crowded_lists_lose_no_link(spark, monkeypatch, list_size):
    """Fingerprints within a few bits of each other, so that most posting lists are long."""
    rng = random.Random(9)
    values = {0x0123456789ABCDEF}
    while len(values) < 300:
        values.add(rng.choice(sorted(values)) ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(20)) ^ (1 << rng.randrange(20)))
    values |= {rng.getrandbits(64) for _ in range(50)}
    signed = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    batches = [pa.RecordBatch.from_arrays([pa.array(signed, pa.int64())], names=["simhash"])]
    monkeypatch.setattr(simhash, "LIST_SIZE", list_size)

    def lists(values, choices):
        table = pa.Table.from_batches(simhash._post(choices)(iter(values))).sort_by("posting")
        return iter(table.to_batches(max_chunksize=40))

    found = [r for b in simhash._link_lists(lists(batches, simhash.CHOICES)) for r in b.to_pylist()]
    crowded = sorted({r["a"] for r in found if not r["is_link"]})
    assert crowded or list_size > 3
    links = [(r["a"], r["b"]) for r in found if r["is_link"]]
    five = list(itertools.combinations(range(8), 5))
    again = [pa.RecordBatch.from_arrays([pa.array(crowded, pa.int64())], names=["simhash"])]
    if crowded:
        links += [(r["a"], r["b"]) for b in simhash._link_groups(lists(again, five)) for r in b.to_pylist()]

    def groups(pairs):
        label = {v: v for v in signed}
        moved = True
        while moved:
            moved = False
            for a, b in pairs:
                low = min(label[a], label[b])
                moved |= label[a] != label[b]
                label[a] = label[b] = low
        return label

    near = [(a, b) for a, b in itertools.combinations(signed, 2) if ((a ^ b) & (1 << 64) - 1).bit_count() <= 3]
    assert groups(links) == groups(near)


def test_large_groups_are_joined_by_lookup():
    rng = np.random.default_rng(4)
    values = np.unique(rng.integers(0, 1 << 14, 6000).astype(np.uint64))
    few = values[values < 1 << 9]
    near = np.bitwise_count(few[:, None] ^ few[None, :]) <= 3
    reach = np.arange(len(few))
    while (lower := np.where(near, reach[None, :], len(few)).min(axis=1)).tolist() != reach.tolist():
        reach = lower
    assert simhash.join_near(few).tolist() == reach.tolist()
    assert not simhash.join_near(values).any()


def test_nearest_entries_equal_a_full_search():
    rng = np.random.default_rng(5)
    entries = rng.integers(-4, 5, (60, 3))
    points = rng.integers(-6, 7, (500, 3))
    entry, distance = vector_codes.nearest_entries(points, entries, vector_codes.neighbour_lists(entries))
    apart = ((points[:, None] - entries[None]) ** 2).sum(axis=2)
    assert entry.tolist() == apart.argmin(axis=1).tolist() and distance.tolist() == apart.min(axis=1).tolist()


def test_vector_codes(spark):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(700, 8)).round(2)
    vectors[40:60] = vectors[0]
    rows = [(i, v.tolist(), None if i % 3 else i % 2, "own") for i, v in enumerate(vectors)]
    odd = [(900, None, 1, "own"), (901, [None] * 8, 1, "own"), (902, [float("nan")] * 8, 1, "own"), (903, [float("-inf")] * 8, 1, "own"),
           (904, [1.0], 1, "own"), (None, [0.5] * 8, 1, "own")]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int, code string").repartition(3)
    codes, books = vector_codes.vector_codes(frame)
    whole = np.floor(np.vstack([vectors, np.full((1, 8), 0.5)]) * 1024).astype(np.int64).reshape(-1, 4, 2)
    want = whole[:256].transpose(1, 0, 2).copy()
    for rounds in range(5):
        apart = ((whole.transpose(1, 0, 2)[:, :, None] - want[:, None]) ** 2).sum(axis=3)
        nearest = apart.argmin(axis=2)
        for part, entry in np.ndindex(4, 256):
            if rounds < 4 and (nearest[part] == entry).any():
                want[part, entry] = whole[nearest[part] == entry, part].sum(axis=0) // (nearest[part] == entry).sum()
    assert books.tolist() == want.tolist()
    got = {r.vec_id: (r.code, r.error) for r in codes.collect()}
    assert got == {i: (bytes(nearest[:, n].tolist()).hex(), int(apart.min(axis=2)[:, n].sum())) for n, i in enumerate([*range(700), None])}
    none, books = vector_codes.vector_codes(frame.limit(0))
    assert none.count() == 0 and books.size == 0
    assert vector_codes.codebooks_digest(want) == hashlib.sha256(",".join(str(x) for x in want.ravel()).encode()).hexdigest()


def test_filter_audit(spark):
    rng = random.Random(7)
    words = [f"{a}{b}" for a in "abcdé" for b in range(60)]
    texts = [None, "", " ", "\ufeff", "Ab#", "AB", "x " * 300, "word " * 199 + "wor", "é" * 5000, " ".join(rng.choices(words, k=60_000))]
    for _ in range(60):
        text = " ".join(rng.choices(words, k=rng.choice([150, 199, 200, 260])))
        texts.append(text + rng.choice(["", "", " #", " " + "SHOUT" * 12]))
    texts += rng.choices(texts, k=60)
    rows = [(i, t, rng.choice(["en", "fr", "", None]), "own") for i, t in enumerate(texts)]
    rows += [(None, "x " * 300, "en", "own"), (5, "AB", "en", "own"), (5, "AB", "en", "own")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, failed string").repartition(4)
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in range(0, len(texts), 2)]
    of = {i: (q == 1, t == 1) for i, q, t in labels}
    first = {}
    for i, text, *_ in rows:
        if i is not None:
            first[text or ""] = min(i, first.get(text or "", i))
    kinds = {}
    for i, text, lang, _ in rows:
        text = text or ""
        found = SPACED.findall(text)
        failed = ("A" * (len(found) < 200) + "B" * (100 * len(set(found)) < 50 * len(found))
                  + "C" * (100 * len(re.findall("[A-Z]", text)) > 3 * len(text)) + "D" * bool(re.search("[#$%&*|]", text))
                  + "E" * (i is not None and i > first[text]))
        kinds.setdefault(lang or "", Counter())[failed, *of.get(i, (False, False))] += 1
    got = {}
    found = filter_audit.failures(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    for r in filter_audit.audit(found).collect():
        got[r.part, r.filter_order, r.step] = (r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost, r.shapley)
    orders = ["".join(o) for o in itertools.permutations("ABCDE")]
    want, shares = {}, Counter()
    for part, counts in kinds.items():
        for order in orders:
            for step, own in enumerate(order, 1):
                here = {k: n for k, n in counts.items() if own in k[0] and not set(order[:step - 1]) & set(k[0])}
                shares[part, own] += sum(here.values())
                want[part, order, step] = (
                    sum(n for k, n in counts.items() if not set(order[:step]) & set(k[0])), sum(here.values()),
                    sum(n for k, n in counts.items() if own in k[0]) - sum(here.values()), sum(n for k, n in counts.items() if k[0] == own),
                    sum(n for k, n in here.items() if k[1]), sum(n for k, n in here.items() if k[2]))
    assert got == {k: (*v, shares[k[0], k[1][k[2] - 1]]) for k, v in want.items()}
    assert filter_audit.audit(filter_audit.failures(docs.limit(0), docs.select("doc_id", F.lit(1).alias("quality"), F.lit(1).alias("toxic")))).count() == 0


def test_words_with_one_hash_stay_apart(monkeypatch):
    """All words get the same hash, so only their bytes tell them apart."""
    monkeypatch.setattr(filter_audit, "mix", lambda x: x * np.uint64(0))
    assert filter_audit.failed_filters(pa.array(["a b c a b", "ab ba ab ba ab ba"])).tolist() == [1, 3]
