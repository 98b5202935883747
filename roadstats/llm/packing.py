"""Documents packed into training sequences whose work is balanced.

A sequence costs its tokens plus, for attention, the square of each piece in
it.  Documents are taken from the longest to the shortest, and each goes to the
cheapest sequence that has room for it, so long documents end up beside short
ones.  One that fits nowhere whole is cut, and documents longer than a
sequence are cut from the start.

A task packs the documents it reads in groups of about ``GROUP_TOKENS``, so
nothing is shuffled and memory stays flat.  A group fills its sequences to the
last token; what is over goes into shorter sequences whose lengths are powers
of two, at most one of each length, so nothing is padded.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstats.llm.tables import read
from roadstats.llm.token_files import WordEncoder, encoder_for

LENGTH = 2048
GROUP_TOKENS = 1 << 20
#: Tokens a piece must have for its attention to cost as much as all the rest of the model.
EVEN_COST = 6144


def pack(lengths: np.ndarray, length: int = LENGTH, even_cost: int = EVEN_COST) -> np.ndarray:
    """``(document, start, tokens, sequence, offset)`` of every piece, ordered by sequence and offset."""
    whole, rest = np.divmod(lengths, length)
    n_whole = int(whole.sum())
    document = np.repeat(np.arange(len(lengths)), whole)
    place = np.arange(n_whole) - np.repeat(np.cumsum(whole) - whole, whole)
    full = np.stack([document, place * length, np.full(n_whole, length), np.arange(n_whole), np.zeros(n_whole, np.int64)], axis=1)

    full_sequences, over = divmod(int(rest.sum()), length)
    room = np.array([length] * full_sequences + [1 << b for b in reversed(range(length.bit_length())) if over >> b & 1], np.int64)
    used, cost = np.zeros(len(room), np.int64), np.zeros(len(room))
    waiting = [(-int(n), i, int(w) * length) for i, (n, w) in enumerate(zip(rest, whole)) if n]
    heapq.heapify(waiting)
    pieces = []
    while waiting:
        n, i, start = heapq.heappop(waiting)
        n = -n
        s = int(np.where(room >= n, cost, np.inf).argmin())
        if room[s] < n:
            s = int(room.argmax())
            heapq.heappush(waiting, (int(room[s]) - n, i, start + int(room[s])))
            n = int(room[s])
        pieces.append((i, start, n, n_whole + s, int(used[s])))
        used[s] += n
        room[s] -= n
        cost[s] += n + n * n / even_cost
    packed = np.concatenate([full, np.array(pieces, np.int64).reshape(-1, 5)])
    return packed[np.lexsort((packed[:, 4], packed[:, 3]))]


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """Encode every text and return its pieces, each with its place in a sequence of at most ``length`` tokens.

    One row per piece: the document's id, the piece's ``start`` and ``length``
    in the document's tokens, ``doc_tokens`` (all of them), ``sequence_id``,
    ``offset`` in the sequence and ``ids``, unsigned little-endian 32-bit
    integers.  ``tokenizer`` is the content of a tokenizer's JSON file and
    ``end_id`` follows each document.  A null or empty text is a lone end id.
    Rows that repeat an id are documents of their own, and a null id is kept.
    ``length`` must be a power of two.
    """
    if length < 1 or length & (length - 1):
        raise ValueError("length must be a power of two")
    names = ["id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, sequences = encoder_for(tokenizer, end_id), TaskContext.get().partitionId() << 32
        for docs_ids, ids, n in groups(batches, encoder):
            document, start, size, sequence, offset = pack(n, length).T
            first = (np.cumsum(n) - n)[document] + start
            bounds = np.concatenate(([0], np.cumsum(size)))
            data = ids[np.repeat(first - bounds[:-1], size) + np.arange(bounds[-1])].astype("<u4")
            pieces = pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer((4 * bounds).astype(np.int32)), pa.py_buffer(data)])
            yield pa.RecordBatch.from_arrays([docs_ids.take(pa.array(document)), *map(pa.array, (start, size, n[document], sequences + sequence, offset)), pieces], names)
            sequences += int(sequence.max()) + 1

    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(packed, "id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")
            .withColumnRenamed("id", id_col))


def groups(batches: Iterator[pa.RecordBatch], encoder: WordEncoder) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Document ids, token ids and tokens per document, for groups of at least ``GROUP_TOKENS`` tokens and what is left."""
    held: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []
    for batch in batches:
        at = 0
        for ids, n in encoder.encode(batch.column(1)):
            held.append((batch.column(0).slice(at, len(n)), ids, n))
            at += len(n)
            if sum(len(ids) for _, ids, _ in held) >= GROUP_TOKENS:
                yield joined(held)
                held = []
    if held:
        yield joined(held)


def joined(held: list[tuple[pa.Array, np.ndarray, np.ndarray]]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    documents, ids, n = zip(*held)
    return pa.concat_arrays(documents), np.concatenate(ids), np.concatenate(n)


def packed_sequences(spark: SparkSession, folder: str, tokenizer_path: str | None = None, end_id: int = 1) -> DataFrame:
    """Every piece of every document with its place in a training sequence and the checksum of its ids."""
    with open(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        pieces = pack_documents(read(spark, folder, "documents"), f.read(), end_id)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
