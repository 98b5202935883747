"""Repeated passages removed from a corpus, the first occurrence kept.

A word goes when it lies in a window of ``WINDOW`` consecutive words that also
starts earlier in the corpus: in a document with a smaller id, or before in
the same one.

Documents are cut into batches by ranges of their id and by their bytes, each
one file with one row group, which a single task reads.  A batch sends the
sorted 64-bit hashes of its distinct windows, split by ranges of the hash; for
each range one task sees which hashes an earlier batch has as well and returns
one bit per hash.  The batch then marks its words.  So a passage found in
any number of documents is sent once per batch, and only hashes are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstats.llm.tables import read, text_or_empty
from roadstats.llm.words import Words, document_of_word, shingles, slices
from roadstats.session import new_run_dir

WINDOW = 20
BATCH_BYTES = 16 << 20
ROW_GROUP_BYTES = 128 << 20


def batches_in(rows: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.Table]]:
    """Rows of each batch of documents; a batch's rows follow each other."""
    held: list[pa.RecordBatch] = []
    for more in rows:
        number = more.column(0).to_numpy()
        cuts = np.concatenate(([0], np.flatnonzero(np.diff(number)) + 1, [len(number)]))
        for a, b in zip(cuts[:-1], cuts[1:]):
            if b > a:
                if held and held[0].column(0)[0].as_py() != number[a]:
                    yield held[0].column(0)[0].as_py(), pa.Table.from_batches(held)
                    held = []
                held.append(more.slice(a, b - a))
    if held:
        yield held[0].column(0)[0].as_py(), pa.Table.from_batches(held)


def numbered(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(range, id, text)`` with the range replaced by the number of a batch.

    A batch ends with the text that fills it, so only its last text can be
    large.  Later ranges and later batches have larger numbers.
    """
    before = 0
    for batch in rows:
        total = before + np.cumsum(pc.fill_null(pc.binary_length(batch.column(2)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        starts = np.concatenate(([before], total))[:-1]
        before = int(total[-1]) if len(total) else before
        number = (batch.column(0).to_numpy().astype(np.int64) << 32) + starts // (2 * BATCH_BYTES)
        yield pa.RecordBatch.from_arrays([pa.array(number), batch.column(1), batch.column(2)], ["batch", "id", "text"])


def windows(w: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows within a document, and the word at which each starts."""
    found, doc = shingles(w.hashes, size), document_of_word(w)
    inside = np.flatnonzero(doc[:len(found)] == doc[len(doc) - len(found):])
    return found[inside], inside


def kept_text(w: Words, keep: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of the kept words of each document, joined by one space, and where each document starts."""
    start, n = w.start[keep], w.end[keep] - w.start[keep] + 1
    total = np.concatenate(([0], np.cumsum(n)))
    data = np.append(w.data, np.uint8(32))[np.repeat(start - total[:-1], n) + np.arange(total[-1])]
    data[total[1:] - 1] = 32
    first = total[np.concatenate(([0], np.cumsum(keep)))[w.first]]
    last_space = np.zeros(len(data), bool)
    last_space[first[1:][np.diff(first) > 0] - 1] = True
    return data[~last_space], first - np.concatenate(([0], np.cumsum(np.diff(first) > 0)))


def strip_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = WINDOW) -> DataFrame:
    """``(id, n_words, n_removed, kept_text)`` for every row.

    Words are compared as they are.  Windows are judged on the given texts,
    not on what is left.  Rows with equal ids are ordered by a hash of
    their text, a null id comes first, and null texts have no words.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    bytes_in_all = rows.agg(F.sum(F.octet_length(text_or_empty("text")))).first()[0] or 0
    parts = 1 + bytes_in_all // BATCH_BYTES
    work = new_run_dir(spark, "repeats")
    order = ["id", F.xxhash64("text")]
    (rows.repartitionByRange(parts, *order).sortWithinPartitions(*order, "text")
     .select(F.spark_partition_id().alias("range"), "id", "text").mapInArrow(numbered, "batch long, id long, text string")
     .sortWithinPartitions("batch", *order, "text")
     .write.option("compression", "zstd").option("parquet.block.size", ROW_GROUP_BYTES).partitionBy("batch").parquet(f"{work}/texts"))
    texts = spark.read.schema("id long, text string, batch long").parquet(f"{work}/texts").select("batch", "id", "text")
    edges = (np.arange(1, parts, dtype=object) * (1 << 64) // parts).astype(np.uint64)

    def send(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, table in batches_in(rows):
            found = np.unique(np.concatenate([windows(w, size)[0] for _, _, w in slices(table.column(2))]))
            cuts = np.concatenate(([0], np.searchsorted(found, edges), [len(found)]))
            yield pa.RecordBatch.from_pydict({"part": pa.array(range(parts), pa.int32()), "batch": pa.array([number] * parts, pa.int64()),
                                              "hashes": pa.array([found[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())})

    def compare(sent: pa.Table) -> pa.Table:
        sent = sent.sort_by("batch")
        if len(sent.column("batch").unique()) < len(sent):
            raise ValueError("several tasks read parts of one batch")
        hashes = [np.frombuffer(h.as_buffer(), np.uint64) for h in sent.column("hashes")]
        every = np.concatenate(hashes)
        order = np.argsort(every, kind="stable")
        ranked = every[order]
        earlier = np.zeros(len(every), bool)
        earlier[order[1:]] = ranked[1:] == ranked[:-1]
        bits = [np.packbits(x).tobytes() for x in np.split(earlier, np.cumsum([len(h) for h in hashes])[:-1])]
        return pa.table({"part": sent.column("part"), "batch": sent.column("batch"), "n": pa.array([len(h) for h in hashes], pa.int64()), "seen": pa.array(bits, pa.binary())})

    (texts.mapInArrow(send, "part int, batch long, hashes binary").groupBy("part")
     .applyInArrow(compare, "part int, batch long, n long, seen binary").withColumn("own", F.col("batch"))
     .repartition(parts, "own").write.partitionBy("own").parquet(f"{work}/seen"))
    seen_path = f"{work}/seen" if ":" in work else f"file://{work}/seen"

    def strip(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(seen_path)
        for number, table in batches_in(rows):
            files = [f for f in store.get_file_info(fs.FileSelector(f"{path}/own={number}")) if f.path.endswith(".parquet")]
            bits = pa.concat_tables([pq.ParquetFile(store.open_input_file(f.path)).read() for f in files]).sort_by("part")
            seen = np.concatenate([np.unpackbits(np.frombuffer(b.as_buffer(), np.uint8), count=n.as_py()) for b, n in zip(bits.column("seen"), bits.column("n"))])
            pieces = list(slices(table.column(2)))
            found = [windows(w, size) for _, _, w in pieces]
            _, first, which = np.unique(np.concatenate([h for h, _ in found]), return_index=True, return_inverse=True)
            again = seen.astype(bool)[which] | (first[which] != np.arange(len(which)))
            at = 0
            for (a, b, w), (h, start) in zip(pieces, found):
                start = start[again[at:at + len(h)]]
                at += len(h)
                cover = np.zeros(len(w.hashes) + 1, np.int64)
                cover[start] += 1
                cover[start + size] -= 1
                keep = np.cumsum(cover)[:-1] == 0
                data, bounds = kept_text(w, keep)
                removed = np.diff(np.concatenate(([0], np.cumsum(~keep)))[w.first])
                text = pa.StringArray.from_buffers(b - a, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data))
                yield pa.RecordBatch.from_arrays([table.column(1).slice(a, b - a).combine_chunks(), pa.array(np.diff(w.first)), pa.array(removed), text],
                                                 ["id", "n_words", "n_removed", "kept_text"])

    return texts.mapInArrow(strip, "id long, n_words long, n_removed long, kept_text string").withColumnRenamed("id", id_col)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document repeat earlier text, and the digest of what is left."""
    return strip_repeats(read(spark, folder, "documents")).select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
