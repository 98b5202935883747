"""Benchmark passages in documents, found through a random-walk embedding.

A walk reads a word sequence from some start and, at every step, writes down
the word it stands on; a random bit that depends on the step and that word
says whether it moves on.  Two sequences at a small edit distance soon walk
in step again after an edit, so their outputs differ in few places: edit
distance has become Hamming distance.  A few steps of the output make a key,
and equal keys make a document's window and a benchmark item candidates.
This is repeated with other random bits, other steps and other parts of the
item until edited passages are found with the wanted recall.  The edit
distance of every candidate is then computed exactly.

Items under ``WALKED`` words leave a walk too few starts and steps.  Such an
item is cut into one piece more than it may have edits, so that any similar
passage holds at least one piece unchanged, and the pieces are looked up.

Documents are read once per block of items and nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstats.llm.alignment import find
from roadstats.llm.tables import read
from roadstats.llm.words import _BASE, Words, document_of_word, mix, shingles, slices

SIMILARITY = 0.8
WALKED = 24
REPEATS = 16
#: Each key takes one step of the walk from each of these ranges.
STEPS = ((0, 2), (2, 4), (4, 6), (6, 9), (9, 12), (12, 16))
ITEMS_PER_BLOCK = 20_000

#: For each repeat: the steps whose output makes the key, and the part of the item at which the walk starts.
_random = np.random.default_rng(5)
_KEYS = [(np.array([_random.integers(a, b) for a, b in STEPS]), (r % 4) / 4) for r in range(REPEATS)]
_BITS = _random.integers(0, 64, (REPEATS, STEPS[-1][1])).astype(np.uint64)


def edits_allowed(n: int) -> int:
    """Most edits of a passage that still counts as an item of ``n`` words; under five words there can be none."""
    return int((1 - SIMILARITY) * n + 1e-9)


def matches(key: np.ndarray, at: np.ndarray, keys: np.ndarray, items: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """``(item, position where the item would start)`` for every key at ``at`` that is among the sorted ``keys``."""
    low, high = np.searchsorted(keys, key), np.searchsorted(keys, key, side="right")
    n = high - low
    which = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
    return np.stack([items[which], np.repeat(at, n) - starts[which]], axis=1)


class Items:
    """A block of benchmark items with the keys of their walks, or of their pieces if they are short."""

    def __init__(self, ids: list[int], texts: list[str]):
        self.ids, self.words = [], []
        at = 0
        for _, to, w in slices(pa.array(texts, pa.string()), "loose"):
            for i in range(at, to):
                own = w.hashes[w.first[i - at]:w.first[i - at + 1]]
                if len(own):
                    self.ids.append(ids[i])
                    self.words.append(own)
            at = to
        self.walks = []
        for (steps, part), bits in zip(_KEYS, _BITS):
            keys, items, starts = [], [], []
            seen = [np.zeros(1 << 16, bool) for _ in steps]
            for i, own in enumerate(self.words):
                if len(own) < WALKED:
                    continue
                start = at = int(part * len(own))
                path = []
                for bit in bits[:steps[-1] + 1]:
                    if at == len(own):
                        break
                    path.append(own[at])
                    at += int(own[at] >> bit) & 1
                if len(path) > steps[-1]:
                    key, path = None, np.array(path)
                    for level, s in enumerate(steps):
                        seen[level][int(path[s]) & 0xFFFF] = True
                        key = path[s:s + 1] if key is None else mix(key * _BASE + path[s:s + 1])
                    keys.append(key[0])
                    items.append(i)
                    starts.append(start)
            order = np.argsort(np.array(keys, np.uint64), kind="stable")
            self.walks.append((steps, bits, seen, np.array(keys, np.uint64)[order], np.array(items, np.int64)[order], np.array(starts, np.int64)[order]))
        pieces: dict[int, list[tuple[int, int, int]]] = {}
        for i, own in enumerate(self.words):
            if len(own) < WALKED:
                n = edits_allowed(len(own)) + 1
                size = len(own) // n
                keys = shingles(own, size)
                pieces.setdefault(size, []).extend((int(keys[at]), i, at) for at in range(0, n * size, size))
        self.pieces = []
        for size, found in pieces.items():
            keys, items, starts = zip(*sorted(found))
            seen = np.zeros(1 << 20, bool)
            seen[np.array(keys, np.uint64) & np.uint64(0xFFFFF)] = True
            self.pieces.append((size, seen, np.array(keys, np.uint64), np.array(items), np.array(starts)))

    def candidates(self, words: np.ndarray) -> np.ndarray:
        """Distinct ``(item, position where the item would start)`` among all windows of a word sequence."""
        found = [np.zeros((0, 2), np.int64)]
        padded = np.concatenate([words, np.zeros(STEPS[-1][1], np.uint64)])
        for steps, bits, seen, keys, items, starts in self.walks:
            if not len(keys):
                continue
            start = at = np.arange(len(words))
            key = None
            for step in range(steps[-1] + 1):
                word = padded[at]
                for level in np.flatnonzero(steps == step):
                    stay = np.flatnonzero(seen[level][(word & np.uint64(0xFFFF)).astype(np.int64)])
                    start, at, word = start[stay], at[stay], word[stay]
                    key = word if key is None else mix(key[stay] * _BASE + word)
                at = at + ((word >> bits[step]) & np.uint64(1)).astype(np.int64)
            found.append(matches(key, start, keys, items, starts))
        for size, seen, keys, items, starts in self.pieces:
            key = shingles(words, size)
            start = np.flatnonzero(seen[key & np.uint64(0xFFFFF)])
            found.append(matches(key[start], start, keys, items, starts))
        return np.unique(np.concatenate(found), axis=0)


    def leaks(self, w: Words) -> Iterator[tuple[int, dict[str, int]]]:
        """``(document, leak)`` for every item that a slice of documents contains, best passage only."""
        best: dict[tuple[int, int], tuple[int, int]] = {}
        doc = document_of_word(w)
        for item, start in self.candidates(w.hashes).tolist():
            own = self.words[item]
            most = edits_allowed(len(own))
            for d in {int(doc[min(max(at, 0), len(doc) - 1)]) for at in (start, start + len(own) // 2)}:
                low, high = max(start - most, int(w.first[d])), min(start + len(own) + most, int(w.first[d + 1]))
                edits, end = find(own.tolist(), w.hashes[low:high].tolist())
                if edits <= most:
                    best[d, item] = min(best.get((d, item), (edits, 1 << 62)), (edits, low + end - int(w.first[d])))
        for (d, item), (edits, end) in sorted(best.items()):
            yield d, {"item_id": self.ids[item], "edits": edits, "item_words": len(self.words[item]), "end_word": end}


LEAK = pa.struct([("item_id", pa.int64()), ("edits", pa.int32()), ("item_words", pa.int32()), ("end_word", pa.int64())])


def _searcher(known: Items, text: int, kept: list[int], names: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds the leaks of a block of items to the last column."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaks = batch.column(batch.num_columns - 1).to_pylist()
            for row, _, w in slices(batch.column(text), "loose"):
                for d, leak in known.leaks(w):
                    leaks[row + d].append(leak)
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in kept), pa.array(leaks, pa.list_(LEAK))], names)
    return search


def mark(docs: DataFrame, items: DataFrame, item_id: str = "item_id", text_col: str = "text", keep_text: bool = True) -> DataFrame:
    """``docs`` with ``leaks``: the items that the text contains with a similarity of at least 0.8.

    Each leak has the item's id, its edits (in words), its number of words and
    the word at which the passage ends.  Case and punctuation after words do
    not count.  Of items under five words only exact copies count; items without
    words are in no text, and null texts contain nothing.  A column named ``leaks`` is
    replaced.
    """
    docs = docs.drop("leaks")
    columns = docs.columns
    place = columns.index(text_col)
    texts = items.select(F.col(item_id).cast("long").alias("i"), F.col("text").alias("t")).where("t is not null")
    blocks = -(-texts.count() // ITEMS_PER_BLOCK) or 1
    marked = docs.withColumn("leaks", F.array().cast("array<struct<item_id:long,edits:int,item_words:int,end_word:long>>"))
    for block in range(blocks):
        rows = texts.where(F.pmod(F.xxhash64("i", "t"), F.lit(blocks)) == block).orderBy("i", "t").collect()
        kept = [i for i in range(len(columns)) if i != place or keep_text or block < blocks - 1]
        names = [*(columns[i] for i in kept), "leaks"]
        marked = marked.mapInArrow(_searcher(Items([r.i for r in rows], [r.t for r in rows]), place, kept, names), marked.select(*names).schema)
    return marked


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain benchmark items, one row per document and item."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    marked = mark(docs, read(spark, folder, "benchmark"), keep_text=False)
    return marked.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")
