"""Token ids as flat binary files that a training job can map into memory.

Every part of the data set is three files: ``.ids`` holds the token ids of
its documents one after the other (unsigned 16-bit integers where the
vocabulary fits, else 32-bit), ``.offsets`` the 64-bit position at which each
document starts plus the end, and ``.docs`` the 64-bit document ids.  Parts
are ranges of the document id, so a part's base, the number of ids before it,
is the running total over the parts before it.

A task writes under a name of its own and renames at the end, so a repeated
attempt replaces whole files with equal ones.  The folder can be any address
that Arrow opens; on a local or mounted disk the reader maps the files.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstats.llm.tables import read
from roadstats.llm.words import slices
from roadstats.session import new_run_dir

NO_ID = np.iinfo(np.int64).min
CACHED_WORDS = 4_000_000
MARK, WORDS_AT_ONCE = "|", 256


class WordEncoder:
    """Token ids of texts, encoding each distinct word once.

    Fits tokenizers that never join text across white space.  Those that also
    always part punctuation from a letter before it need to learn a word only
    once, whatever follows it.  Words are known by a 64-bit hash; beyond
    ``CACHED_WORDS`` the memory starts afresh.
    """

    def __init__(self, tokenizer: str, end_id: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer, self.end_id = Tokenizer.from_str(tokenizer), end_id
        #: Where the tokenizer ignores case, so may the memory, except next to text that could be a special token.
        self.ignores_case = self.tokenizer.normalizer is not None and self.tokenizer.normalizer.normalize_str("AZ") == "az"
        self.parts_punctuation = self.tokenizer.pre_tokenizer is not None and all(
            len(self.tokenizer.pre_tokenizer.pre_tokenize_str(a + b)) == 2 for a in ("a", "9", "\u00e9") for b in map(chr, range(33, 127)) if not b.isalnum())
        self.special = re.compile("|".join(re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()) or r"(?!)", re.I)
        self.dtype = np.uint16 if max(self.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else np.uint32
        mark = self.tokenizer.encode(MARK, add_special_tokens=False).ids
        self.mark = mark[0] if len(mark) == 1 else -1
        self.forget()

    def forget(self) -> None:
        self.known, self.at, self.n = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.pool = np.array([self.end_id], self.dtype)

    def ids_of(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, and how many each has.

        Many words go to the tokenizer as one text with a mark between them.
        Where words hold the mark themselves, their group is encoded word by word.
        """
        groups = [words[i:i + WORDS_AT_ONCE] for i in range(0, len(words), WORDS_AT_ONCE)]
        ids, sizes = [], []
        for group, found in zip(groups, self.tokenizer.encode_batch_fast([f" {MARK} ".join(g) for g in groups], add_special_tokens=False)):
            all_ids = np.array(found.ids, np.int64)
            marks = np.flatnonzero(all_ids == self.mark)
            if len(marks) == len(group) - 1:
                ids.append(np.delete(all_ids, marks))
                sizes.append(np.diff(np.concatenate(([-1], marks, [len(all_ids)]))) - 1)
            else:
                single = [e.ids for e in self.tokenizer.encode_batch_fast(group, add_special_tokens=False)]
                ids.append(np.array([i for word in single for i in word], np.int64))
                sizes.append(np.array([len(word) for word in single], np.int64))
        return np.concatenate(ids).astype(self.dtype), np.concatenate(sizes)

    def learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """Add words that are not known yet; ``hashes`` are sorted."""
        ids, n = self.ids_of(words)
        at = len(self.pool) + np.cumsum(n) - n
        self.pool = np.concatenate([self.pool, ids])
        place = np.searchsorted(self.known, hashes)
        self.known, self.at, self.n = (np.insert(a, place, b) for a, b in ((self.known, hashes), (self.at, at), (self.n, n)))

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """``(ids, ids per document)`` of slices of a text column, an end id after each document."""
        plain = not any(self.special.search(t) for t in texts.to_pylist() if t)
        for _, _, w in slices(texts, "lower" if self.ignores_case and plain else "exact", self.parts_punctuation and plain):
            hashes, example, which = np.unique(w.hashes, return_index=True, return_inverse=True)
            if len(self.known) > CACHED_WORDS:
                self.forget()
            place = np.searchsorted(self.known, hashes)
            new = np.ones(len(hashes), bool)
            inside = place < len(self.known)
            new[inside] = self.known[place[inside]] != hashes[inside]
            if new.any():
                self.learn(hashes[new], [w.data[w.start[i]:w.end[i]].tobytes().decode() for i in example[new]])
                place = np.searchsorted(self.known, hashes)
            at = np.insert(self.at[place][which], w.first[1:], 0)
            n = np.insert(self.n[place][which], w.first[1:], 1)
            total = np.concatenate(([0], np.cumsum(n)))
            ids = self.pool[np.repeat(at - total[:-1], n) + np.arange(total[-1])]
            yield ids, np.diff(total[np.concatenate(([0], w.first[1:] + np.arange(1, len(w.first))))])


_encoders: dict[tuple[str, int], WordEncoder] = {}


def encoder_for(tokenizer: str, end_id: int) -> WordEncoder:
    """The encoder of a Python worker, which keeps its words from task to task."""
    return _encoders.get((tokenizer, end_id)) or _encoders.setdefault((tokenizer, end_id), WordEncoder(tokenizer, end_id))


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Encode every text, write the files in ascending id order and return one row per part.

    ``tokenizer`` is the content of a tokenizer's JSON file.  Null and empty
    texts become a lone end id; a null id comes first and reads back as null.
    Rows with equal ids stay next to each other, ordered by text.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(tokenizer, end_id)
        store, path = fs.FileSystem.from_uri(folder)
        part, own = TaskContext.get().partitionId(), uuid.uuid4().hex
        name = f"{path}/{part:06d}"
        docs_seen, counts = [], []
        out = None
        for batch in batches:
            if not batch.num_rows:
                continue
            if out is None:
                store.create_dir(path, recursive=True)
                out = store.open_output_stream(f"{name}.{own}.ids")
            for ids, n in encoder.encode(batch.column(1)):
                out.write(ids.tobytes())
                counts.append(n)
            docs_seen.append(batch.column(0).cast(pa.int64()).fill_null(NO_ID).to_numpy(zero_copy_only=False))
        if out is None:
            return
        out.close()
        offsets = np.concatenate([[0], np.cumsum(np.concatenate(counts))]).astype(np.int64)
        for kind, data in (("offsets", offsets), ("docs", np.concatenate(docs_seen))):
            with store.open_output_stream(f"{name}.{own}.{kind}") as f:
                f.write(data.tobytes())
        for kind in ("ids", "offsets", "docs"):
            store.move(f"{name}.{own}.{kind}", f"{name}.{kind}")
        yield pa.RecordBatch.from_pydict({"part": [part], "n_docs": [len(offsets) - 1], "n_tokens": [int(offsets[-1])],
                                          "id_bytes": [encoder.dtype().itemsize]})

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return (rows.repartitionByRange("id").sortWithinPartitions("id", "text")
            .mapInArrow(write, "part long, n_docs long, n_tokens long, id_bytes long"))


def read_token_files(spark: SparkSession, folder: str, parts: DataFrame) -> DataFrame:
    """Every document of the files: id, first token's place in the data set, number of tokens, checksum of its ids."""
    base, rows = 0, []
    for r in sorted(parts.collect()):
        rows.append((r.part, base, r.n_tokens, r.id_bytes))
        base += r.n_tokens

    def load(store: fs.FileSystem, path: str, dtype: type) -> np.ndarray:
        if isinstance(store, fs.LocalFileSystem):
            return np.memmap(path, dtype, "r")
        with store.open_input_file(path) as f:
            return np.frombuffer(f.read(), dtype)

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for r in batch.itertuples():
                ids = load(store, f"{path}/{r.part:06d}.ids", np.uint16 if r.id_bytes == 2 else np.uint32)
                at = load(store, f"{path}/{r.part:06d}.offsets", np.int64)
                docs = pd.Series(load(store, f"{path}/{r.part:06d}.docs", np.int64)).astype("Int64")
                yield pd.DataFrame({
                    "doc_id": docs.mask(docs == NO_ID), "start": r.base + at[:-1], "n_tokens": np.diff(at),
                    "ids_crc32": [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(at[:-1], at[1:])]})

    known = spark.createDataFrame(rows, "part long, base long, n_tokens long, id_bytes long")
    return known.repartition(max(1, len(rows))).mapInPandas(documents, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_index(spark: SparkSession, folder: str, tokenizer_path: str | None = None, end_id: int = 2) -> DataFrame:
    """Encode all documents into token files and list what the files hold."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as f:
        tokenizer = f.read()
    out = new_run_dir(spark, "tokens")
    out = out if ":" in out else f"file://{out}"
    parts = write_token_files(read(spark, folder, "documents"), out, tokenizer, end_id)
    return read_token_files(spark, out, parts)
