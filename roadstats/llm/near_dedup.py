"""Near-duplicate texts by order-preserving MinHash, verified by alignment.

A text is a set of four-word shingles, the n-th occurrence of a shingle being
its own element.  Each sketch takes the two elements with the smallest
hashes and keeps them in text order, so equal sketches speak for a small edit
distance, not only for shared words.  Two texts at the least similarity, their
edits scattered, share about 7 % of their sketches, and so at least one of 88
in 99 of 100 cases.  In a short text a few edits touch most shingles, so its
elements are single words, and a sketch takes four of them.  Texts near the
limit between short and long have both kinds of sketches.  Texts that share a
sketch are candidates; a candidate is a near copy when a banded alignment finds
a similarity (1 - edits / words of the longer text) of at least 0.8.

Groups of copies stay cheap: equal texts count once, and the texts of a bucket
are first compared with one of them only.  Links become classes as connected
components.  Then texts that share a bucket but not a class are all compared
with each other, so texts that merely share a passage with the bucket's first
text still meet their own near copies, while pairs within a class, most of all
in large groups, need no comparison.  An edit changes few word counts, so pairs
whose counts are too far apart are ruled out without an alignment.  Pairs are
formed and aligned where their texts meet, each in one bucket only, and never
become rows: tables hold texts and the links found, so they grow with the texts
of a bucket, not with its pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstats.llm.alignment import edit_distance
from roadstats.llm.tables import read, written
from roadstats.llm.words import _BASE, document_of_word, mix, shingles, slices
from roadstats.operators.components import connected_components

SHINGLE, PICKED = 4, 2
#: Texts under ``SHORT`` words are sketched by single words.
SHORT, PICKED_WORDS = 32, 4
SKETCHES = 88
SIMILARITY = 0.8
#: Words are counted in ``BINS`` classes.  Large buckets are compared in blocks of about ``COUNTED`` texts by these
#: counts, and the texts that remain in blocks of about ``ALIGNED`` by their words.
BINS, COUNTED, ALIGNED = 256, 2048, 128
#: What is known of a text in a bucket: its class, all its buckets that hold several classes, and its word counts.
MEMBER = ["key", "id", "label", "keys", "words", "counts"]

_ODD = np.random.default_rng(11).integers(0, 1 << 32, SKETCHES).astype(np.uint32) | np.uint32(1)
_LAST = np.uint32(0xFFFFFFFF)


def numbered(elements: np.ndarray) -> np.ndarray:
    """Elements in which the second, third ... occurrence of a value has become a value of its own."""
    order = np.argsort(elements, kind="stable")
    ranked = elements[order]
    new = np.ones(len(ranked), bool)
    new[1:] = ranked[1:] != ranked[:-1]
    if new.all():
        return elements
    first = np.maximum.accumulate(np.where(new, np.arange(len(ranked)), 0))
    out = elements.copy()
    out[order] = ranked + (np.arange(len(ranked)) - first).astype(np.uint64) * _BASE
    return out


def sketches(words: np.ndarray) -> np.ndarray:
    """Bucket keys of one text: its sketches.

    A text of fewer words than a sketch takes has one key, made of all of them.
    """
    if len(words) < PICKED_WORDS:
        return shingles(np.concatenate([words, np.array([len(words)], np.uint64)]), len(words) + 1)
    keys = []
    if len(words) * SIMILARITY < SHORT:
        keys.append(sketches_of(numbered(words), PICKED_WORDS))
    if len(words) >= SHORT * SIMILARITY:
        keys.append(sketches_of(numbered(shingles(words, SHINGLE)), PICKED))
    return np.concatenate(keys)


def sketches_of(elements: np.ndarray, picked: int) -> np.ndarray:
    """Hashes of the ``picked`` smallest elements, in text order, under different hash functions."""
    values = mix(elements)
    short = (values >> np.uint64(32)).astype(np.uint32)
    at = np.empty((SKETCHES, picked), np.int64)
    for i, odd in enumerate(_ODD):
        ranks = short * odd
        for j in range(picked):
            at[i, j] = ranks.argmin()
            ranks[at[i, j]] = _LAST
    found = values[np.sort(at, axis=1)]
    keys = np.arange(SKETCHES, dtype=np.uint64) + np.uint64(picked << 32)
    for i in range(picked):
        keys = mix(keys * _BASE + found[:, i])
    return keys


def near_copy(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two texts, given by the hashes of their words, are near copies."""
    longer, n = max(len(a), len(b)), min(len(a), len(b))
    differ = np.flatnonzero(a[:n] != b[:n])
    head = int(differ[0]) if len(differ) else n
    a, b = a[head:], b[head:]
    n -= head
    differ = np.flatnonzero(a[len(a) - n:][::-1] != b[len(b) - n:][::-1])
    tail = int(differ[0]) if len(differ) else n
    return edit_distance(a[:len(a) - tail].tolist(), b[:len(b) - tail].tolist(), int((1 - SIMILARITY) * longer + 1e-9)) is not None


def words_of(texts: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    """The hashes of each text's words."""
    return [w.hashes[w.first[i]:w.first[i + 1]] for _, _, w in slices(texts, "loose") for i in range(len(w.first) - 1)]


def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose texts are near copies, out of ``(a, b, text_a, text_b)``."""
    for batch in batches:
        keep = [near_copy(a, b) for a, b in zip(words_of(batch.column(2)), words_of(batch.column(3)))]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(keep, pa.bool_()))


def near_copies(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of the pairs ``(a, b)`` whose texts, looked up in ``texts(id, text)``, are near copies."""
    sides = (pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
             .join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b"))
    return written(sides.select("a", "b", "text_a", "text_b").mapInArrow(similar, "a long, b long").distinct(), "links")


def linked_classes(links: DataFrame) -> DataFrame:
    """``(id, label)`` for every end of a link ``(a, b)``: the smallest id of its component."""
    return connected_components(links.select("a", "b").union(links.select("b", "b")), "a", "b").withColumnRenamed("a", "id")


def word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(id, words, counts)``: how many words a text has, and how many of each of ``BINS`` classes, up to 255."""
    for batch in batches:
        for a, b, w in slices(batch.column(1), "loose"):
            bins = document_of_word(w) * BINS + (w.hashes % np.uint64(BINS)).astype(np.int64)
            counts = np.minimum(np.bincount(bins, minlength=(b - a) * BINS), 255).astype(np.uint8).reshape(-1, BINS)
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), pa.array(np.diff(w.first), pa.int64()),
                                              pa.array([x.tobytes() for x in counts], pa.binary())], ["id", "words", "counts"])


def earlier_buckets(block: pa.Table) -> np.ndarray:
    """A row for each text with numbers, from 1, of its buckets whose keys are smaller than the block's; filled up with 0."""
    lists = block.column("keys").combine_chunks()
    row, keys = pc.list_parent_indices(lists).to_numpy(), pc.list_flatten(lists).to_numpy()
    earlier = keys < block.column("key")[0].as_py()
    row, keys = row[earlier], keys[earlier]
    at = np.arange(len(row)) - np.searchsorted(row, row)
    out = np.zeros((block.num_rows, at.max(initial=0) + 1), np.int64)
    out[row, at] = np.unique(keys, return_inverse=True)[1] + 1
    return out


def comparable(block: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
    """Pairs of different classes in a block, or in two blocks, whose word counts allow the least similarity.

    They come as a row and the rows of its partners.  Pairs that also share a
    bucket with a smaller key are left to that one.
    """
    ids, labels, words, own = (block.column(c).to_numpy() for c in ("id", "label", "words", "block"))
    counts = np.frombuffer(b"".join(block.column("counts").to_pylist()), np.uint8).reshape(-1, BINS).astype(np.int16)
    two, earlier = own.min() != own.max(), None
    for i in range(len(ids)):
        most = ((1 - SIMILARITY) * np.maximum(words, words[i]) + 1e-9).astype(np.int64)
        others = np.flatnonzero((ids < ids[i]) & (labels != labels[i]) & (np.abs(words - words[i]) <= most) & ((own != own[i]) | (not two)))
        change = counts[others] - counts[i]
        others = others[np.maximum(np.maximum(change, 0).sum(1), np.maximum(-change, 0).sum(1)) <= most[others]]
        if len(others):
            if earlier is None:
                earlier = earlier_buckets(block)
                shared = np.zeros(earlier.max() + 1, bool)
            shared[earlier[i]] = True
            shared[0] = False
            others = others[~shared[earlier[others]].any(1)]
            shared[earlier[i]] = False
            yield i, others


def with_partners(block: pa.Table) -> pa.Table:
    """The texts of a block that are in a comparable pair."""
    keep = np.zeros(block.num_rows, bool)
    for i, others in comparable(block):
        keep[others] = True
        keep[i] |= len(others) > 0
    return block.select(MEMBER).filter(pa.array(keep))


def links_across(block: pa.Table) -> pa.Table:
    """Links ``(a, b)`` that join the classes of a block; classes that are joined already need no further link."""
    ids, labels, texts = block.column("id").to_numpy(), block.column("label").to_numpy().copy(), words_of(block.column("text"))
    links = []
    for i, others in comparable(block):
        for j in others:
            if labels[i] != labels[j] and near_copy(texts[i], texts[j]):
                links.append((ids[i], ids[j]))
                labels[labels == labels[j]] = labels[i]
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def in_blocks(members: DataFrame, size: int) -> DataFrame:
    """The texts of each bucket dealt to blocks of about ``size``, once for each pair ``(low, high)`` of blocks that a block is in."""
    blocks = members.groupBy("key").agg(F.ceil(F.count("*") / size).alias("blocks"))
    return (members.join(blocks, "key").withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
            .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")).drop("blocks", "other"))


def near_copies_across(buckets: DataFrame, labels: DataFrame, texts: DataFrame) -> DataFrame:
    """Links ``(a, b)`` that join all classes with near copies in a common bucket of ``buckets(key, id)``."""
    members = buckets.join(labels, "id", "left").select("key", "id", F.coalesce("label", "id").alias("label"))
    mixed = members.groupBy("key").agg(F.min("label").alias("least"), F.max("label").alias("most")).where("least != most").select("key")
    members = written(members.join(mixed, "key"), "mixed-buckets")
    profiles = (texts.mapInArrow(word_counts, "id long, words long, counts binary")
                .join(members.groupBy("id").agg(F.collect_set("key").alias("keys")), "id"))
    blocks = in_blocks(members, COUNTED).join(profiles, "id")
    near = written(blocks.groupBy("key", "low", "high").applyInArrow(with_partners, blocks.select(MEMBER).schema).distinct(), "partners")
    return written(in_blocks(near, ALIGNED).join(texts, "id").groupBy("key", "low", "high").applyInArrow(links_across, "a long, b long").distinct(), "links")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, class_id, links)`` for every id: the smallest id of its class, and how many other texts its class links it to.

    Links count directly or through other texts.  Case, white space and
    punctuation after words do not count; texts without words, null ones
    included, are all equal.  Rows that repeat an id are one document.  Rows
    with a null id are left out.
    """
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, w in slices(batch.column(1), "loose"):
                own = [w.hashes[w.first[i]:w.first[i + 1]] for i in range(b - a)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), pa.array([hashlib.blake2b(x.tobytes(), digest_size=16).digest() for x in own], pa.binary()),
                     pa.array([sketches(x).view(np.int64) for x in own], pa.list_(pa.int64()))], ["id", "content", "keys"])

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    rows = written(texts.mapInArrow(sketch, "id long, content binary, keys array<long>"), "sketches")
    firsts = written(rows.groupBy("content").agg(F.min("id").alias("first")), "texts")
    distinct = rows.join(firsts, (rows["content"] == firsts["content"]) & (rows["id"] == firsts["first"]), "left_semi")
    keys = distinct.select("id", F.explode("keys").alias("key")).repartition("key")
    hubs = keys.groupBy("key").agg(F.min("id").alias("hub"), F.max("id").alias("last")).where("hub != last").select("key", "hub")
    buckets = written(keys.join(hubs, "key").select("key", "id", "hub"), "buckets")
    found = written(texts.join(buckets.select("id").distinct().hint("merge"), "id"), "candidate-texts")

    with_hub = written(buckets.where("id != hub").select(F.col("id").alias("a"), F.col("hub").alias("b")).distinct(), "candidates")
    labels = written(linked_classes(near_copies(with_hub, found)), "classes")
    links = near_copies_across(buckets, labels, found)
    for end in ("a", "b"):
        links = (links.join(labels.withColumnRenamed("id", end), end, "left")
                 .withColumn(end, F.coalesce("label", end)).drop("label"))
    merged = linked_classes(links).select(F.col("id").alias("label"), F.col("label").alias("merged"))

    classes = written(firsts.join(labels.withColumnRenamed("id", "first"), "first", "left").withColumn("label", F.coalesce("label", "first"))
                      .join(merged, "label", "left").select("content", F.coalesce("merged", "label").alias("label")), "classes")
    sizes = classes.groupBy("label").agg((F.count("*") - 1).alias("links"))
    return (rows.select("id", "content").distinct().join(classes.join(sizes, "label"), "content")
            .groupBy("id").agg(F.min("label").alias("class_id"), F.sum("links").alias("links"))
            .withColumnRenamed("id", id_col))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document; a class is named by its smallest document."""
    return near_duplicates(read(spark, folder, "documents"))
