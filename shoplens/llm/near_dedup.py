"""Near-duplicate documents: a multi-index Hamming join over b-bit MinHash signatures."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.components import components
from shoplens.llm.membership import split_by_ids
from shoplens.llm.tables import documents, free_name, passing_tables, stored
from shoplens.llm.words import SPACED, mix, pieces, shingle_set, words_of

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75

# A signature half has 6 chunks of 5 values of 16 bits.  Two signatures that
# differ in at most 17 of the 30 values agree in 3 values of some chunk, so
# indexing every choice of 3 values per chunk finds them all.  At a
# similarity of 0.75, more than 17 values differ once in 20,000 pairs.
CHUNKS, CHUNK_VALUES, CHUNK_ERRORS = 6, 5, 2
HALF_VALUES = CHUNKS * CHUNK_VALUES

# Pairs whose whole signatures differ in more of the 60 values are not compared
# further; at a similarity of 0.75 that happens once in a million pairs.
MAX_DISTANCE = 32

_CHOICES = np.array([[c * CHUNK_VALUES + i for i in kept]
                     for c in range(CHUNKS) for kept in combinations(range(CHUNK_VALUES), CHUNK_VALUES - CHUNK_ERRORS)])
_FACTORS = np.random.default_rng(11).integers(1, 2**63, 2 * HALF_VALUES, dtype=np.uint64) | np.uint64(1)

_SIGNED = "doc_id bigint, n_shingles bigint, set_sum bigint, set_mix bigint, signature binary"


def signature(shingles: np.ndarray) -> np.ndarray:
    """Both halves of a b-bit MinHash signature: 16 bits of the smallest hash under each factor."""
    smallest = np.array([(shingles * factor).min() for factor in _FACTORS])
    return (mix(smallest) & np.uint64(0xFFFF)).astype(np.uint16)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, b in pieces(batch.column(1)):
            words = words_of(batch.column(1).slice(a, b - a), SPACED)
            counts, sums, mixes, signatures = [], [], [], []
            for first, last in zip(words.ranges, words.ranges[1:]):
                found = shingle_set(words.hashes[first:last], SHINGLE_WORDS)
                counts.append(len(found))
                sums.append(found.sum(dtype=np.uint64))
                mixes.append(mix(found).sum(dtype=np.uint64))
                signatures.append(signature(found).tobytes() if len(found) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(a, b - a), pa.array(counts, pa.int64()),
                 pa.array(np.array(sums, dtype=np.uint64).view(np.int64)),
                 pa.array(np.array(mixes, dtype=np.uint64).view(np.int64)), pa.array(signatures, pa.binary())],
                names=["doc_id", "n_shingles", "set_sum", "set_mix", "signature"])


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Make (bucket, node) rows: one bucket for each choice of values in each chunk of the first half."""
    salt = np.arange(1, len(_CHOICES) + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for batch in batches:
        for a in range(0, len(batch), 2048):
            part = batch.slice(a, 2048)
            values = np.frombuffer(b"".join(part.column(1).to_pylist()), dtype=np.uint16).reshape(-1, 2 * HALF_VALUES)
            packed = np.zeros((len(values), len(_CHOICES)), dtype=np.uint64)
            for i in range(_CHOICES.shape[1]):
                packed = (packed << np.uint64(16)) | values[:, _CHOICES[:, i]]
            yield pa.RecordBatch.from_arrays([pa.array(mix(packed + salt).ravel().view(np.int64)),
                                              pa.array(np.repeat(part.column(0).to_numpy(), len(_CHOICES)))], names=["bucket", "node"])


def _near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep pairs whose whole signatures are within the distance."""
    for batch in batches:
        if not len(batch):
            continue
        a, b = (np.frombuffer(b"".join(batch.column(i).to_pylist()), dtype=np.uint16).reshape(-1, 2 * HALF_VALUES)
                for i in (2, 3))
        keep = (a != b).sum(axis=1) <= MAX_DISTANCE
        yield batch.select([0, 1]).filter(pa.array(keep))


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep pairs whose full shingle sets are similar enough."""
    def sets(column: pa.Array) -> list[np.ndarray]:
        words = words_of(column, SPACED)
        return [shingle_set(words.hashes[i:j], SHINGLE_WORDS) for i, j in zip(words.ranges, words.ranges[1:])]

    for batch in batches:
        for a, b in pieces(batch.column(2)):
            part = batch.slice(a, b - a)
            keep = []
            for x, y in zip(sets(part.column(2)), sets(part.column(3))):
                shared = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(shared > 0 and 100 * shared >= SIMILAR_PERCENT * (len(x) + len(y) - shared))
            yield part.select([0, 1]).filter(pa.array(keep, pa.bool_()))


def _spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Make (node, shingle) rows of whole texts."""
    for batch in batches:
        for a, b in pieces(batch.column(1)):
            words = words_of(batch.column(1).slice(a, b - a), SPACED)
            sets = [shingle_set(words.hashes[i:j], SHINGLE_WORDS) for i, j in zip(words.ranges, words.ranges[1:])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(batch.column(0).slice(a, b - a).to_numpy(), [len(s) for s in sets])),
                 pa.array(np.concatenate(sets).view(np.int64))], names=["node", "shingle"])


def _texts(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """One text of each wanted node, as (node, text)."""
    ids = wanted.select(F.col("node").alias("doc_id")).distinct()
    near, _ = split_by_ids(docs, "doc_id", ids)
    return near.join(ids, "doc_id", "left_semi").select(F.col("doc_id").alias("node"), "text")


def _links(pairs: DataFrame, nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """Of candidate pairs (a, b), those that are near by signature and then confirmed on whole texts."""
    sides = [nodes.select(F.col("node").alias(x), F.col("signature").alias(f"sig_{x}")) for x in "ab"]
    near = stored(pairs.distinct().join(sides[0], "a").join(sides[1], "b").select("a", "b", "sig_a", "sig_b")
                  .mapInArrow(_near, "a bigint, b bigint"), "near")
    wanted = stored(_texts(docs, near.select(F.col("a").alias("node")).union(near.select("b"))), "texts")
    texts = [wanted.select(F.col("node").alias(x), F.col("text").alias(f"text_{x}")) for x in "ab"]
    return stored(near.join(texts[0], "a").join(texts[1], "b").select("a", "b", "text_a", "text_b")
                  .mapInArrow(_confirm, "a bigint, b bigint"), "confirmed")


def pairs_by_rare_shingles(sets: DataFrame, labels: DataFrame) -> DataFrame:
    """All pairs (a, b) from different components that can be similar enough, judged by their rarest shingles.

    ``sets`` has rows (node, shingle), ``labels`` the component of each node
    and its number of shingles.  Each set is sorted by how many sets hold a
    shingle.  Similar sets share most of their shingles, so the first one they
    share stands near the front of both.  A document with many shingles of its
    own therefore meets nobody, however many documents hold the rest of it.
    """
    common = sets.groupBy("shingle").agg(F.count("*").alias("holders")).where("holders > 1")
    shared = sets.join(common, "shingle")
    by_rarity = Window.partitionBy("node").orderBy("holders", "shingle")
    placed = shared.select("node", "shingle", F.row_number().over(by_rarity).alias("rank"),
                           F.count("*").over(Window.partitionBy("node")).alias("n_shared"))
    # Shingles that nobody shares come first.
    front = placed.join(labels, "node").withColumn("at", F.col("n_shingles") - F.col("n_shared") + F.col("rank") - 1).where(
        F.col("n_shingles") - F.col("at") >= F.ceil(F.col("n_shingles") * SIMILAR_PERCENT / 100))
    front = stored(front.select("shingle", "node", "component", "n_shingles", "at"), "rare")
    # Most holders of a shingle may be in one component; only the others look for partners.
    main = front.groupBy("shingle").agg(F.mode("component").alias("main"), F.min("component").alias("low"),
                                        F.max("component").alias("high")).where("low != high")
    seekers = front.join(main.select("shingle", "main"), "shingle").where("component != main")
    a, b = seekers.alias("a"), front.alias("b")
    size_a, size_b = F.col("a.n_shingles"), F.col("b.n_shingles")
    overlap = (size_a + size_b) * SIMILAR_PERCENT / (100 + SIMILAR_PERCENT) - 1e-6
    return a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.component") != F.col("b.component"))
                  & (size_a - F.col("a.at") >= overlap) & (size_b - F.col("b.at") >= overlap)
                  ).select(F.least("a.node", "b.node").alias("a"), F.greatest("a.node", "b.node").alias("b")).distinct()


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Component of each document under 'five-word shingle sets are at least 75% alike'.

    Words are lower-cased runs between white space.  Documents with the same
    shingle set form one node.  Nodes meet in buckets of the multi-index; each
    bucket compares its members with its smallest one, which joins large
    groups of near copies without pairing them all.  Members left in different
    components are then compared where they share one of their rarest
    shingles.  Pairs are confirmed on their full sets.  A pair at a similarity
    of exactly 0.75 is missed about once in 20,000, where its signatures are
    too far apart; above that, far less often.

    Returns doc_id, n_shingles, component_id (the smallest doc_id reachable)
    and kept (doc_id = component_id).  A null or empty text has no shingles
    and is its own component.  Rows that repeat a doc_id share its component.
    A row without a doc_id is linked with nothing, has a null component and is kept.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    with passing_tables(docs.sparkSession):
        signed = stored(docs.mapInArrow(_sign, _SIGNED), "signed")
        same_set = ["n_shingles", "set_sum", "set_mix"]
        filled = signed.where("doc_id is not null and n_shingles > 0")
        nodes = stored(filled.groupBy(*same_set).agg(F.min("doc_id").alias("node"), F.first("signature").alias("signature")),
                       "nodes")
        texts = docs.where("doc_id is not null")

        index = stored(_shared(nodes.select("node", "signature").mapInArrow(_index, "bucket bigint, node bigint")), "index")
        links = _links(_stars(index), nodes, texts)
        unsettled = stored(_mixed(_labelled(index, components(links))).select("node", "component").distinct(), "unsettled")
        sizes = unsettled.join(nodes.select("node", "n_shingles"), "node")
        sets = stored(_texts(texts, unsettled).mapInArrow(_spread, "node bigint, shingle bigint"), "sets")
        more = _links(pairs_by_rare_shingles(sets, sizes), nodes, texts)

        members = stored(signed.drop("signature").join(nodes.drop("signature"), same_set, "left")
                         .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.col("node")).alias("node")), "members", keep=True)
        # An id on rows with different texts links their nodes.
        several = members.where("node is not null").groupBy("doc_id").agg(F.min("node").alias("a"), F.max("node").alias("b"),
                                                                         F.collect_set("node").alias("nodes")).where("a != b")
        repeated = several.select("a", F.explode("nodes").alias("b")).where("a != b")
        found = components(links.union(more).union(repeated))
    return (members.join(found, "node", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "node", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def one_of_each(docs: DataFrame) -> DataFrame:
    """Documents without their near duplicates: of each component, the one with the smallest doc_id.

    Different texts under one doc_id are documents of their own.  Of rows that
    repeat both one stays; rows without a doc_id all stay.
    """
    near_text, near_key = free_name(docs, "near_text"), free_name(docs, "near_key")
    keyed = docs.withColumn(near_text, F.xxhash64("text"))
    copies = stored(keyed.where("doc_id is not null").groupBy("doc_id", near_text).count(), "copies")
    if copies.groupBy("doc_id").count().where("count > 1").isEmpty():
        keyed = keyed.withColumn(near_key, F.col("doc_id").cast("bigint"))
    else:
        # Numbers in order of doc_id tell the texts apart.
        keys = stored(copies.select("doc_id", near_text).orderBy(F.col("doc_id").cast("bigint"), near_text)
                      .withColumn(near_key, F.monotonically_increasing_id()), "keys")
        keyed = stored(keyed.join(keys, ["doc_id", near_text], "left"), "keyed")
    found = stored(near_duplicates(keyed.select(F.col(near_key).alias("doc_id"), "text")), "components")
    copied = found.where(~F.col("kept")).select(F.col("doc_id").alias(near_key)).distinct()
    doubtful, single = split_by_ids(keyed, near_key, copied)
    kept = single.unionByName(doubtful.join(copied, near_key, "left_anti"))
    repeated = copies.where("count > 1").select("doc_id", near_text)
    if repeated.isEmpty():
        return kept.select(docs.columns)
    same = ["doc_id", near_text]
    one = kept.join(repeated, same, "left_semi").dropDuplicates(same)
    return kept.join(repeated, same, "left_anti").select(docs.columns).unionByName(one.select(docs.columns))


def _shared(index: DataFrame) -> DataFrame:
    """Rows of buckets that hold more than one node."""
    full = index.groupBy("bucket").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low != high")
    return index.join(full.select("bucket", "low"), "bucket")


def _stars(index: DataFrame) -> DataFrame:
    return index.where("node != low").select(F.col("low").alias("a"), F.col("node").alias("b"))


def _labelled(index: DataFrame, labels: DataFrame) -> DataFrame:
    return (index.select("bucket", "node").join(labels, "node", "left")
            .select("bucket", "node", F.coalesce("component", "node").alias("component")))


def _mixed(labelled: DataFrame) -> DataFrame:
    """Rows of buckets whose members are not all in one component yet."""
    open_buckets = (labelled.groupBy("bucket").agg(F.min("component").alias("x"), F.max("component").alias("y"))
                    .where("x != y").select("bucket"))
    return labelled.join(open_buckets, "bucket", "left_semi")


def document_components(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate components of all documents."""
    return near_duplicates(documents(spark, base))
