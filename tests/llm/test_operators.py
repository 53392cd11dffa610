"""Text operators against plain versions on small made-up corpora with odd rows."""

import hashlib
import itertools
import json
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shoplens.llm import (components, decontaminate, fingerprints, membership, mixing, near_dedup, quality, sharding,
                          substring_dedup, surrogates, token_counts, toxicity)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
VOCABULARY = [a + b for a, b in itertools.product(["ka", "lo", "mé", "ri", "Tu"], ["ba", "den", "go", "ß", "7"])]


def sentence(rng, words):
    return " ".join(rng.choice(VOCABULARY) for _ in range(words))


@pytest.fixture(scope="module")
def corpus():
    """Distinct texts, exact and near copies, shared passages, and null, empty, short and very long texts."""
    rng = random.Random(1)
    texts = [sentence(rng, rng.randint(1, 80)) for _ in range(40)]
    shared = sentence(rng, 30)
    texts += [f"{sentence(rng, 20)}\n{shared}\t{sentence(rng, 15)}" for _ in range(8)]
    base = sentence(rng, 120).split()
    for i in range(8):
        words = list(base)
        words[i * 10] = "changed"
        texts.append(" ".join(words))
    texts += [texts[3], texts[3], None, "", " ", "x", "a a a a a a a a", sentence(rng, 20_000)]
    return [(i, t, rng.choice(["en", None]), rng.choice(["s1", "s2", "s3", None]), None) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, corpus):
    return spark.createDataFrame(corpus, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def odd(spark):
    """A null id, a repeated row, one id with two texts, and columns named like the operators' own."""
    rows = [(None, "no id", "en", "s", 1), (1, "same row twice " * 9, None, None, None), (1, "same row twice " * 9, None, None, None),
            (2, "one id " * 12, "en", "s", 1), (2, "another text " * 12, "en", "s", 1), (3, None, None, "s", 0)]
    extra = {c: F.lit("own") for c in ("score", "size", "shard", "copies", "key", "node", "row", "part", "label", "n_replaced")}
    return spark.createDataFrame(rows, SCHEMA).withColumns(extra)


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_near_duplicates(docs, corpus):
    sets = {}
    for i, text, *_ in corpus:
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        sets[i] = {tuple(words[j:j + 5]) for j in range(max(1, len(words) - 4))} if words else set()
    label = {i: i for i in sets}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            if sets[a] & sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                label[a] = label[b] = min(label[a], label[b])
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_dedup.near_duplicates(docs).collect()}
    assert got == {i: (len(s), label[i], label[i] == i) for i, s in sets.items()}


def test_texts_under_one_id_are_judged_apart(spark):
    rng = random.Random(5)
    first, second, third, item = (sentence(rng, 40) for _ in range(4))
    rows = [(1, first), (2, first + " more"), (2, second), (2, second), (3, third), (3, f"{third[::-1]} {item}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(near_dedup.one_of_each(docs).collect()) == sorted({rows[0], rows[2], rows[4], rows[5]})
    items = spark.createDataFrame([("i", item)], "item_id string, text string")
    assert sorted(decontaminate.clean_documents(docs, items).collect()) == sorted(rows[:5])


def test_rows_are_split_by_ids_before_they_move(spark):
    rows = spark.range(-5000, 20_000).select(F.when(F.col("id") != 7, F.col("id")).alias("doc_id"), F.lit("own").alias("bits"))
    ids = spark.range(0, 20_000, 10).union(spark.range(5)).union(spark.sql("SELECT CAST(NULL AS BIGINT)")).toDF("node")
    wanted = set(range(0, 20_000, 10)) | set(range(5))
    near, rest = ([r.doc_id for r in part.collect()] for part in membership.split_by_ids(rows, "doc_id", ids))
    assert len(near) + len(rest) == 25_000 and None in rest and not wanted & set(rest)
    assert wanted <= set(near) and len(near) < len(wanted) + 50


def test_texts_without_a_near_copy_are_not_shuffled(spark):
    rng = random.Random(8)
    rows = [(i, sentence(rng, 30)) for i in range(300)]
    docs = spark.createDataFrame([*rows, (300, rows[0][1]), (None, rows[1][1])], "doc_id long, text string")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = near_dedup.one_of_each(docs)
        assert sorted(kept.collect(), key=str) == sorted([*rows, (None, rows[1][1])], key=str)
        plan = kept._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "strategy=broadcast" in plan


def test_long_chains_form_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(30)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in components.components(links).collect()}
    assert found == {i: 0 for i in range(31)} | {100: 100, 101: 100}


def test_benchmark_hits(spark, docs, corpus):
    long = re.findall(r"\w+", corpus[41][1])
    items = [("a", " ".join(long[5:30])), ("b", "X"), ("c", None), ("d", "!?"), ("e", " ".join(long[50:54])), ("a2", " ".join(long[5:30]))]
    pattern = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    want = {}
    for i, text, *_ in corpus:
        words, hit, found = pattern.findall(lower(text)), set(), set()
        for item, item_text in items:
            wanted = pattern.findall(lower(item_text))
            size = min(10, len(wanted))
            windows = {tuple(wanted[j:j + size]) for j in range(len(wanted) - size + 1)} if size else set()
            for j in range(len(words) - size + 1):
                if size and tuple(words[j:j + size]) in windows:
                    hit |= set(range(j, j + size))
                    found.add(item)
        want[i] = (len(words), len(hit), sorted(found))
    got = decontaminate.benchmark_hits(docs, spark.createDataFrame(items, "item_id string, text string")).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in got} == want
    none = decontaminate.benchmark_hits(docs, spark.createDataFrame([], "item_id string, text string"))
    assert none.where("contaminated or n_hit > 0").count() == 0 and none.count() == len(corpus)


def passages_removed(corpus):
    seen, want = set(), {}
    for i, text, *_ in corpus:
        data = (text or "").encode()
        passages = [data[j:j + 50] for j in range(len(data) - 49)]
        gone = np.zeros(len(data) + 2, dtype=bool)
        for j, passage in enumerate(passages):
            if passage in seen:
                gone[j + 1:j + 51] = True
        seen.update(passages)
        kept = bytes(b for b, g in zip(data, gone[1:]) if not g)
        want[i] = (len(data), int(gone.sum()), int((gone[1:] & ~gone[:-1]).sum()), hashlib.sha256(kept).hexdigest())
    return want


def test_repeated_passages(docs, corpus):
    got = substring_dedup.without_repeated_passages(docs).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got} == passages_removed(corpus)


def test_anchors_are_off_the_disk_before_passages_are_cut(docs):
    plan = substring_dedup.without_repeated_passages(docs)._jdf.queryExecution().optimizedPlan().toString()
    assert "_cut_segments" in plan and "_find_anchors" not in plan


@pytest.mark.parametrize("limit", [substring_dedup.SORTED_BYTES, 150])
def test_an_anchor_is_sorted_in_turns(limit, monkeypatch):
    """One line stands between different words in many documents, so its anchors have more segments than fit a sort."""
    monkeypatch.setattr(substring_dedup, "SORTED_BYTES", limit)
    rng = random.Random(6)
    line = sentence(rng, 25)
    texts = [f"{sentence(rng, 3 + i % 3)} {line} {sentence(rng, 3)}" for i in range(12)]
    texts += [texts[i][4:] for i in range(12)]
    whole = pa.table({"doc_id": range(24), "text_hash": range(24), "text": texts}).to_batches()
    found = pa.Table.from_batches(substring_dedup._find_anchors(iter(pa.table({
        "doc_id": range(24), "text": texts, "new": [True] * 24}).to_batches())))
    wanted = [[a for d, a in zip(found["doc_id"].to_pylist(), found["at"].to_pylist()) if d == i] for i in range(24)]
    segments = pa.Table.from_batches(substring_dedup._cut_segments(iter([
        pa.RecordBatch.from_arrays([*whole[0].columns, pa.array(wanted)], names=["doc_id", "text_hash", "text", "wanted"])])))
    ordered = segments.sort_by([("anchor", "ascending"), ("doc_id", "ascending")]).to_batches(max_chunksize=5)
    gone = [set() for _ in texts]
    for row in pa.Table.from_batches(substring_dedup._find_removed(iter(ordered))).to_pylist():
        gone[row["doc_id"]] |= set(range(row["first"], row["last"]))
    want = passages_removed([(i, t) for i, t in enumerate(texts)])
    assert [len(g) for g in gone] == [want[i][1] for i in range(24)]


def test_passage_classes_join_equal_passages():
    rng = np.random.default_rng(2)
    data = np.concatenate([np.tile(rng.integers(1, 4, 70), 2), [0], rng.integers(1, 4, 90), [0], np.full(80, 2), [0]]).astype(np.int16)
    order, classes = substring_dedup.passage_classes(data)
    group = {}
    for place, found in zip(order.tolist(), classes.tolist()):
        passage = data[place:place + 50].tobytes()
        if place + 50 <= len(data) and 0 not in data[place:place + 50]:
            assert group.setdefault(passage, found) == found
    assert len(set(group.values())) == len(group)


def test_token_counts(spark, tmp_path):
    """A small made-up vocabulary, merged one pair at a time for comparison."""
    characters = [chr(b) for b in [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]]
    characters += [chr(256 + i) for i in range(256 - len(characters))]
    merges = [("a", "a"), ("a", "b"), ("aa", "b"), ("aa", "aa"), ("Ġ", "a"), ("b", "b")]
    vocab = {t: i for i, t in enumerate([*characters, *(a + b for a, b in merges), "<|end|>"])}
    path = tmp_path / "small.json"
    path.write_text(json.dumps({"model": {"vocab": vocab, "merges": merges}, "added_tokens": [{"content": "<|end|>"}]}))

    def count(word):
        symbols = ["Ġ" if c == " " else c for c in word]
        while pairs := [(merges.index(p), i) for i, p in enumerate(zip(symbols, symbols[1:])) if p in merges]:
            i = min(pairs)[1]
            symbols[i:i + 2] = [symbols[i] + symbols[i + 1]]
        return len(symbols)

    rng = random.Random(4)
    words = ["".join(rng.choices("aab", k=rng.randint(1, 12))) for _ in range(60)]
    rows = [(i, " ".join(words[i:i + 3])) for i in range(57)] + [(90, None), (91, ""), (92, "a<|end|>a")]
    want = {i: sum(count(w) for w in re.findall(r" ?\w+", t)) for i, t in rows[:57]} | {90: 0, 91: 0, 92: 3}
    got = token_counts.count_tokens(spark.createDataFrame(rows, "doc_id long, text string"), str(path), limit=5).collect()
    assert {r.doc_id: r.n_tokens for r in got} == want
    assert all(r.over_limit == (r.n_tokens > 5) for r in got)


def test_mix_meets_its_targets(docs, spark):
    rows = mixing.with_copies(docs).withColumn("words", mixing.word_count(F.col("text"))).collect()
    total = sum(r.words for r in rows)
    sources = {r.source: (r.source_size, r.target) for r in rows}
    assert sum(t for _, t in sources.values()) == pytest.approx(total)
    assert all(t <= 3 * s + 1e-6 for s, t in sources.values()) and all(0 <= r.copies <= 3 for r in rows)
    again = mixing.with_copies(docs.repartition(5)).select("doc_id", "copies").collect()
    assert {r.doc_id: r.copies for r in again} == {r.doc_id: r.copies for r in rows}
    even = spark.range(3000).selectExpr("id doc_id", "concat('w ', id) text", "if(id % 3 = 0, 'a', if(id % 3 = 1, 'b', null)) source")
    mixed = mixing.with_copies(even).groupBy("source").agg(F.sum(F.col("copies") * 2).alias("taken"), F.max("target").alias("target"))
    assert all(abs(r.taken - r.target) <= 2 for r in mixed.collect())


def test_shards_have_near_equal_bytes(spark):
    docs = spark.range(4000).selectExpr("id doc_id", "if(id % 3 = 0, 'copied text', repeat('ab ', int(id % 50))) text",
                                        "'en' lang", "if(id % 2 = 0, 'hot', concat('s', id % 9)) source")
    held = sharding.shard_rows(docs, 10).groupBy("shard").agg(F.sum("size").alias("bytes")).collect()
    sizes = [r.bytes for r in held]
    assert len(sizes) == 10 and max(sizes) - min(sizes) < 0.1 * sum(sizes) / 10
    assert sharding.with_shards(docs, 10).count() == 4000
    assert sharding.with_shards(docs.limit(0), 10).count() == 0


def test_surrogates_keep_type_identity_and_the_rest(spark):
    """Made-up addresses, numbers and names."""
    rows = [(1, "Mail Bob@x-site.org or bob@x-site.org, not rob@x-site.org."), (2, "Call +1 (555) 010-7788, or +1-555-010-7788."),
            (3, "Card 4111 1111 1111 1111 from 10.20.30.40"), (4, "Mrs. Anna Smith met Mr Smith."), (5, "nothing here 12"), (6, None)]
    got = {r.doc_id: r for r in surrogates.with_surrogates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    a, b, c = re.findall(r"\S+@\S+\.org", got[1].text)
    assert a == b != c and "x-site" not in got[1].text and got[1].text.startswith("Mail ")
    first, second = re.findall(r"\+1[-0-9() ]+", got[2].text)
    assert re.sub(r"\D", "", first) == re.sub(r"\D", "", second) != "15550107788"
    card = [int(d) for d in re.sub(r"\D", "", got[3].text[:24])]
    assert (sum(card[1::2]) + sum(sum(divmod(2 * d, 10)) for d in card[::2])) % 10 == 0 and "10.20.30.40" not in got[3].text
    assert got[4].text.startswith("Mrs. ") and "Smith" not in got[4].text and " met Mr " in got[4].text
    assert (got[5].text, got[5].n_replaced, got[6].text) == ("nothing here 12", 0, None)


PRIVATE = ["(555) 123-4567", "555-123-4567", "555.123.4567", "020 7946 0958", "07700 900123", "01 23 45 67 89", "138 0013 8000",
           "+44 (0)20 7946 0958", "2001:db8:85a3:0:0:8a2e:370:7334", "fe80::1ff:fe23:4567:890a", "DE89 3704 0044 0532 0130 00",
           "GB82WEST12345698765432", "123-45-6789", "AB 12 34 56 C", "11010519491231002X"]
SECRETS = ['token="{}"', "token = '{}'", "password: {}", 'password="{}"', "PASSWORD = {}", 'api_key = "{}"', '"apiKey": "{}"',
           "secret_key={}", "passwd={}"]
PUBLIC = ["on 2024-01-02 10:30:45", "on 01-02-2024 10:30", "std::vector<a::b>", "1,234,567.89 of 100 200 300", "version 1.2.3-4",
          "token = tokenizer.encode(text)", "AB12 CDEF 1234 5678", "password: ******", "row 1234567890 at 1591344000000"]


def test_surrogates_cover_common_layouts(spark):
    """Made-up numbers, addresses and credentials."""
    texts = [f"Use {p} now" for p in PRIVATE] + [s.format("hunter2Xy9kQ4") for s in SECRETS] + PUBLIC
    rows = surrogates.with_surrogates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    got = [r.text for r in sorted(rows, key=lambda r: r.doc_id)]
    for private, text in zip(PRIVATE, got):
        assert text.startswith("Use ") and text.endswith(" now") and text[4:-4] != private
        assert re.sub(r"\w", "x", text[4:-4]) == re.sub(r"\w", "x", private)
    assert not [t for t in got[len(PRIVATE):-len(PUBLIC)] if "hunter2" in t]
    assert got[-len(PUBLIC):] == PUBLIC


def test_surrogates_of_names_agree_in_all_mentions(spark):
    """Made-up people."""
    rows = [(1, "Mr John Smith came. Mr Smith's dog and John Smith left; Smith smiled. Green tea."), (2, "Dr. J. Smith met Smithson, Li and Mr Li.")]
    got = {r.doc_id: r for r in surrogates.with_surrogates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    first, last = re.match(r"Mr (\w+) (\w+) came", got[1].text).groups()
    assert first != "John" and last != "Smith"
    assert got[1].text == f"Mr {first} {last} came. Mr {last}'s dog and {first} {last} left; {last} smiled. Green tea."
    li = re.search(r"Mr (\w+)", got[2].text)[1]
    assert li != "Li" and got[2].text == f"Dr. J. {last} met Smithson, {li} and Mr {li}."
    assert (got[1].n_replaced, got[2].n_replaced) == (5, 3)


def test_surrogates_stay_distinct(spark):
    addresses = [f"1.{i}.{j}.9" for i in range(1, 10) for j in range(1, 10)]
    found = surrogates.entity_surrogates(spark.createDataFrame([(a,) for a in addresses], "mention string")).collect()
    assert len({r.surrogate for r in found}) == len(addresses) and not {r.surrogate for r in found} & set(addresses)


def test_fingerprints(docs, corpus):
    got = {r.doc_id: r for r in fingerprints.compare_neighbours(docs).collect()}
    texts = [t or "" for _, t, *_ in corpus]
    for i, (text, after) in enumerate(zip(texts, texts[1:] + texts[:1])):
        moved = len(text) // 4
        edited = text[:len(text) - moved] + after[:moved]
        assert (got[i].n_chars, got[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
    assert got[3].fingerprint == got[56].fingerprint == got[57].fingerprint and got[56].near_next == 1
    long = [got[i] for i, t in enumerate(texts) if len(t) > 300 and not 48 <= i < 56]
    assert np.mean([r.near_edited for r in long]) > 0.6 > 0.3 > np.mean([r.near_next for r in long])


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up texts: shouted ones are poor, and those with one of two invented words are toxic."""
    rng = random.Random(8)
    rows, labels = [], []
    for i in range(900):
        lines = [sentence(rng, 12).lower() for _ in range(5)]
        poor, toxic = i % 5 == 0, i % 4 == 0
        if toxic:
            lines[2] += rng.choice([" grobble", " snarfy"])
        text = ". ".join(lines)
        rows.append((i, text.upper().replace(" ", "!! ") if poor else text))
        labels.append((i, int(not poor), int(toxic)))
    return spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


@pytest.mark.parametrize("score,label", [(quality.with_quality, "quality"), (toxicity.with_toxicity, "toxic")])
def test_classifiers_on_held_out_documents(labelled, score, label):
    docs, labels = labelled
    held_out = F.col("doc_id") % 7 < 2
    rows = score(docs, labels, held_out).join(labels, "doc_id").where(held_out).collect()
    assert np.mean([(r.score >= 0.5) == (r[label] == 1) for r in rows]) > 0.97
    if label == "toxic":
        assert all(re.search("grobble|snarfy", s.text.lower()) for r in rows for s in r.offending)


def test_random_letters_are_no_good_text(labelled, spark):
    """Good texts score high, and the same texts with made-up consonants for all small letters score low."""
    docs, labels = labelled
    rng = random.Random(2)
    good = [r.text for r in docs.where("doc_id % 5 = 1").limit(40).collect()]
    salad = [re.sub("[a-zà-ÿ]", lambda _: rng.choice("bcdfghjklmnpqrstvwxz"), text) for text in good]
    rows = spark.createDataFrame([(1000 + i, text) for i, text in enumerate(good + salad)], "doc_id long, text string")
    scores = {r.doc_id - 1000: r.score for r in quality.with_quality(docs.union(rows), labels).where("doc_id >= 1000").collect()}
    assert min(scores[i] for i in range(40)) > quality.ACCEPTED_SCORE > max(scores[i] for i in range(40, 80))


def test_columns_of_the_caller_stay_as_they_are(corpus, labelled, spark):
    """Columns named like those that the operators use pass through unchanged."""
    own = ("score", "scored_text", "source_size", "target", "copies", "plan_target", "of_doc", "of_text", "near_key", "bucket")
    docs = spark.createDataFrame([r for r in corpus if len(r[1] or "") < 5000], SCHEMA).withColumns(
        {c: F.concat(F.lit(f"{c} of "), "doc_id") for c in own})
    items = spark.createDataFrame([("i", corpus[0][1])], "item_id string, text string")
    before = {r.doc_id: r for r in docs.collect()}
    runs = {
        "quality": lambda: quality.good_documents(docs, labelled[1]), "near": lambda: near_dedup.one_of_each(docs),
        "clean": lambda: decontaminate.clean_documents(docs, items), "mix": lambda: mixing.mixed_documents(docs),
        "shards": lambda: sharding.with_shards(docs).drop("shard"),
    }
    for name, run in runs.items():
        after = run()
        assert (name, after.columns) == (name, docs.columns)
        rows = after.collect()
        assert rows and all(r == before[r.doc_id] for r in rows), name


def test_odd_rows_and_empty_tables(odd, labelled, spark):
    items = spark.createDataFrame([("i", "same row twice same row twice")], "item_id string, text string")
    labels = labelled[1]
    runs = {
        "near": (near_dedup.near_duplicates, 6), "one": (near_dedup.one_of_each, 5), "passages": (substring_dedup.without_repeated_passages, 6),
        "hits": (lambda d: decontaminate.benchmark_hits(d, items), 6), "clean": (lambda d: decontaminate.clean_documents(d, items), 4),
        "copies": (mixing.with_copies, 6), "shards": (sharding.with_shards, 6), "surrogates": (surrogates.with_surrogates, 6),
        "fingerprints": (fingerprints.compare_neighbours, 6), "quality": (lambda d: quality.with_quality(d, labels), 6),
        "toxicity": (lambda d: toxicity.with_toxicity(d, labels), 6),
    }
    for name, (run, count) in runs.items():
        assert (name, run(odd).count()) == (name, count)
        assert (name, run(odd.limit(0)).count()) == (name, 0)


def test_no_real_character_of_an_entity_stays_in_any_script(spark):
    """Made-up addresses, names and passwords: letters of every script change, and a password may look like a card number."""
    from shoplens.llm.surrogates import with_surrogates

    texts = ["Write to 张三@例子.com now", "Mr Արամ called", "password=1234567890123", "order 1234567890123 shipped", "mail דנה@דואר.com"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [r.text for r in with_surrogates(docs).orderBy("doc_id").collect()]
    assert not set("张三例子") & set(got[0]) and got[0].startswith("Write to ") and got[0].endswith(".com now")
    assert "Արա" not in got[1] and got[1].startswith("Mr ") and got[1].endswith(" called")
    assert "1234567890123" not in got[2] and got[2].startswith("password=")
    assert got[3] == texts[3] and "דנה" not in got[4]
