"""Token ids of a corpus as binary files with Elias-Fano coded document boundaries.

A dataset is a folder of Parquet files whose rows are blocks of about a million ids: one
concatenated array of unsigned integers of the smallest width that holds the vocabulary, the
coded end of every document in it, and the documents' ids.  ``part`` and ``first`` place a
block: files hold ascending ranges of ``doc_id``, and ``first`` counts the ids before the
block within its range.  Spark's writer commits whole files, so lost executors leave no halves.

Defined results for odd input: a null or empty text has only the end id; null ids of documents
come first; rows that repeat a ``doc_id`` are ordered by text; an empty table gives no blocks;
other columns are ignored.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vitrine.llm import elias_fano
from vitrine.llm.elias_fano import EliasFano
from vitrine.llm.memo import Memo
from vitrine.llm.text import texts

BLOCK_IDS = 1 << 20
BLOCKS = "part int, first long, n_ids long, width int, doc_ids array<long>, ends binary, ids binary"

#: Places where byte-level BPE splits every text before any merge: a word takes one space before
#: it along, letters and digits end before a sign, and the rest of a run of white space (as
#: Unicode defines it) stands alone.
_WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORDS = re.compile(rf" ?[^\W_]+| ?[^{_WHITE}]+|[{_WHITE}]+(?![^{_WHITE}])|[{_WHITE}]+")


class WordEncoder:
    """Encodes texts with a tokenizer (its JSON) to ids as bytes.

    Texts go word by word, except those that hold one of the tokenizer's added tokens, such as an
    end mark: the tokenizer finds these before it splits words, so it gets such texts whole."""

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.words = Memo(self.encode_word, limit=1 << 20)
        self.line_end = self.tokenizer.encode("\n", add_special_tokens=False).ids

    def encode_word(self, word: str) -> bytes:
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, self.kind).tobytes()

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of words that hold no line end, all in one call with each on a line of its own."""
        ids = np.array(self.tokenizer.encode("\n".join(words), add_special_tokens=False).ids, self.kind)
        ends = np.flatnonzero(ids == self.line_end[0]) * self.kind.itemsize
        data, gap = ids.tobytes(), self.kind.itemsize
        starts = [0, *(ends + gap).tolist()]
        return [data[a:b] for a, b in zip(starts, [*ends.tolist(), len(data)])]

    def encode(self, text: str) -> bytes:
        if any(token in text for token in self.added):
            return self.encode_word(text)
        words = WORDS.findall(text)
        new = [word for word in set(words) if word not in self.words and not word.isspace()]
        if new and len(self.line_end) == 1:
            self.words.update(zip(new, self.encode_words(new), strict=True))
        ids = b"".join(map(self.words.__getitem__, words))
        self.words.trim()
        return ids


@lru_cache(1)
def word_encoder(tokenizer: str) -> WordEncoder:
    """A tokenizer's encoder, built once per Python process."""
    return WordEncoder(tokenizer)


def _block(part: int, first: int, kind: np.dtype, doc_ids: list, ids: list[bytes]) -> pa.RecordBatch:
    ends = np.cumsum([len(x) // kind.itemsize for x in ids])
    row = {"part": part, "first": first, "n_ids": int(ends[-1]), "width": kind.itemsize,
           "doc_ids": doc_ids, "ends": elias_fano.encode(ends), "ids": b"".join(ids)}
    schema = pa.schema([("part", pa.int32()), ("first", pa.int64()), ("n_ids", pa.int64()),
                        ("width", pa.int32()), ("doc_ids", pa.list_(pa.int64())),
                        ("ends", pa.binary()), ("ids", pa.binary())])
    return pa.RecordBatch.from_pylist([row], schema)


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode every text with the tokenizer (its JSON), add ``end_id`` and write the ids to a new
    folder ``path`` in ascending order of ``doc_id``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = word_encoder(tokenizer)
        kind = own.kind
        end = np.array([end_id], kind).tobytes()
        part, first, size = TaskContext.get().partitionId(), 0, 0
        doc_ids: list = []
        ids: list[bytes] = []
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                doc_ids.append(doc_id)
                ids.append(own.encode(text.as_py()) + end)
                size += len(ids[-1]) // kind.itemsize
                if size >= BLOCK_IDS:
                    yield _block(part, first, kind, doc_ids, ids)
                    first, size, doc_ids, ids = first + size, 0, [], []
        if ids:
            yield _block(part, first, kind, doc_ids, ids)

    ordered = texts(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(run, BLOCKS).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, ids)`` of every document in the folder: ``start`` counts the ids of all
    documents before it, ``ids`` holds unsigned 32-bit little-endian integers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block = batch.slice(row, 1).to_pylist()[0]
                ids = np.frombuffer(block["ids"], f"<u{block['width']}").astype("<u4")
                coded, start = EliasFano(block["ends"]), 0
                for k in range(0, len(coded), 1024):
                    ends = coded.select(np.arange(k, min(k + 1024, len(coded))))
                    starts = np.concatenate([[start], ends[:-1]])
                    start = ends[-1]
                    yield pa.RecordBatch.from_arrays([
                        pa.array(block["doc_ids"][k:k + 1024], pa.int64()),
                        pa.array(starts + block["start"], pa.int64()),
                        pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
                    ], ["doc_id", "start", "ids"])

    blocks = spark.read.schema(BLOCKS).parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("own")).select(
        "part", F.coalesce(F.sum("own").over(before), F.lit(0)).alias("before"))
    return blocks.join(F.broadcast(parts), "part").select(
        (F.col("before") + F.col("first")).alias("start"), "width", "doc_ids", "ends", "ids",
    ).mapInArrow(run, "doc_id long, start long, ids binary")
