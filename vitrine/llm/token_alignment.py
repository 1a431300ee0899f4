"""How the tokens of two tokenizers correspond, over a whole corpus.

Both tokenizers cut the same bytes.  Wherever a token of each ends, a group ends; the tokens of
the two that share a group are linked.  A pair of ids counts for every document that holds it
linked, so the counts tell which token of one vocabulary stands for which of the other.

Texts are grouped by their full text first: each distinct text is tokenized and aligned once,
weighs as many documents as have it, and its measures are joined back to all of them.  Pair counts
are combined in every task before they are shuffled, so the most frequent words are no hot spot,
and are sent to the texts in blocks of bounded size.

Defined results for odd input: null and empty texts, and texts that one of the tokenizers
changes (such as those with U+2581, which stands for a space), have no tokens: their measures
are 0 and their groups ''; very long texts are aligned whole; repeated rows have equal
measures; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache, reduce
from hashlib import sha256

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from vitrine.llm.pieces import SPACE
from vitrine.llm.text import texts
from vitrine.session import work_dir

#: Pairs of token ids whose counts are sent to all tasks at once.
BLOCK_PAIRS = 1 << 21

#: Where byte-level BPE splits a text before any merge.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space of this length is beyond what the splitting of the faster encoder can take.
_LONG_SPACE = re.compile(r"\s{5000}")
_MEASURES = pa.schema([
    ("key", pa.binary()), ("copies", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()),
    ("n_groups", pa.int64()), ("n_links", pa.int64()), ("groups_sha256", pa.string()),
    ("a", pa.list_(pa.int32())), ("b", pa.list_(pa.int32())), ("times", pa.list_(pa.int64()))])


def byte_ranks(tokenizer: str) -> dict[bytes, int]:
    """Bytes and id of every entry of a byte-level BPE tokenizer (its JSON), whose ids rank merges.

    Its alphabet has printable Latin-1 characters for their own bytes, and the characters from
    U+0100 on for the other bytes in order."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    alphabet = {chr(b): b for b in printable} | {chr(0x100 + k): b for k, b in enumerate(others)}
    model = json.loads(tokenizer)
    special = {token["content"] for token in model["added_tokens"]}
    return {bytes(map(alphabet.__getitem__, entry)): i
            for entry, i in model["model"]["vocab"].items() if entry not in special}


def _positions(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of all ranges, one range after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1]) + np.repeat(starts - ends + lengths, lengths)


class Aligner:
    """Aligns a byte-level BPE tokenizer (A, its JSON) with a SentencePiece model (B)."""

    def __init__(self, tokenizer: str, model: bytes):
        ranks = byte_ranks(tokenizer)
        self.a = tiktoken.Encoding("a", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.slow_a = Tokenizer.from_str(tokenizer)
        self.slow_a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=model)
        self.a_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.a_bytes[list(ranks.values())] = list(map(len, ranks))
        self.b_bytes = np.array([
            1 if self.b.is_byte(i) else len(self.b.id_to_piece(i).replace(SPACE, " ").encode())
            for i in range(self.b.get_piece_size())])
        # Decimal ids with each of the signs that may follow them.
        self.size = max(len(self.a_bytes), len(self.b_bytes))
        self.written = [f"{i}{sign}" for sign in ",|;" for i in range(self.size)]

    def encode_a(self, text: str) -> list[int]:
        if _LONG_SPACE.search(text):
            return self.slow_a.encode(text, add_special_tokens=False).ids
        return self.a.encode_ordinary(text)

    def align(self, text: str) -> dict:
        """The measures of one text and its distinct linked pairs, each with its number of links."""
        if not text or SPACE in text or self.b.normalize(text) != f"{SPACE}{text.replace(' ', SPACE)}":
            none = np.empty(0, np.int64)
            return {"n_a": 0, "n_b": 0, "n_groups": 0, "n_links": 0, "groups_sha256": "",
                    "a": none, "b": none, "times": none}
        a = np.array(self.encode_a(f" {text}"), np.int64)
        b = np.array(self.b.encode(text), np.int64)
        a_ends, b_ends = np.cumsum(self.a_bytes[a]), np.cumsum(self.b_bytes[b])
        ends = np.intersect1d(a_ends, b_ends, assume_unique=True)
        of_a, of_b = np.searchsorted(ends, a_ends), np.searchsorted(ends, b_ends)

        # Distinct ids of each group with their numbers, so that a long group doesn't give all its pairs.
        a_ids, a_times = np.unique(of_a << 32 | a, return_counts=True)
        b_ids, b_times = np.unique(of_b << 32 | b, return_counts=True)
        first = np.searchsorted(b_ids, np.arange(len(ends) + 1) << 32)
        group = a_ids >> 32
        partners = first[group + 1] - first[group]
        other = _positions(first[group], partners)
        pairs = np.repeat(a_ids & 0xFFFFFFFF, partners) << 32 | b_ids[other] & 0xFFFFFFFF
        times = np.repeat(a_times, partners) * b_times[other]
        order = np.argsort(pairs)
        pairs, times = pairs[order], times[order]
        starts = np.flatnonzero(np.diff(pairs, prepend=-1))

        # The groups as text: A's ids end with "|", B's with ";", ids before them with ",".
        last_a, last_b = np.isin(a_ends, ends), np.isin(b_ends, ends)
        signs = np.concatenate([a + self.size * last_a, b + 2 * self.size * last_b])
        signs = signs[np.argsort(np.concatenate([2 * of_a, 2 * of_b + 1]), kind="stable")]
        groups = "".join(map(self.written.__getitem__, signs.tolist()))[:-1]
        return {"n_a": len(a), "n_b": len(b), "n_groups": len(ends), "n_links": int(times.sum()),
                "groups_sha256": sha256(groups.encode()).hexdigest(),
                "a": pairs[starts] >> 32, "b": pairs[starts] & 0xFFFFFFFF, "times": np.add.reduceat(times, starts)}


@lru_cache(1)
def aligner(tokenizer: str, model: bytes) -> Aligner:
    """The aligner of two tokenizers, built once per Python process."""
    return Aligner(tokenizer, model)


def _key(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _align_texts(docs: DataFrame, tokenizer: str, model: bytes) -> DataFrame:
    """One row per distinct text: its key, its number of documents, its measures and its pairs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = aligner(tokenizer, model)
        for batch in batches:
            for k in range(0, batch.num_rows, 256):
                part = batch.slice(k, 256)
                found = [own.align(text.as_py()) for text in part.column(2)]
                columns = {name: pa.array([row[name] for row in found]).cast(_MEASURES.field(name).type)
                           for name in _MEASURES.names[2:]}
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), *columns.values()],
                                                 schema=_MEASURES)

    distinct = texts(docs).groupBy("text").agg(F.count("*").alias("copies"))
    return distinct.select(_key(F.col("text")).alias("key"), "copies", "text").mapInArrow(
        run, from_arrow_schema(_MEASURES))


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def align_tokens(docs: DataFrame, tokenizer: str, model: bytes) -> DataFrame:
    """One row per document: ``doc_id``, its numbers of tokens of A and B, groups and links
    (``n_a, n_b, n_groups, n_links``), ``n_best`` (links to the B id that most documents link
    with the A id), ``count_sum`` (the documents of each link's pair, summed) and
    ``groups_sha256``."""
    spark: SparkSession = docs.sparkSession
    out = work_dir(spark, "token-alignment")
    aligned = _stored(_align_texts(docs, tokenizer, model).withColumn(
        "n", F.monotonically_increasing_id()), f"{out}/texts")
    pair = (F.shiftleft(F.col("a").cast("long"), 32) + F.col("b")).alias("pair")
    counts = aligned.select("copies", F.inline(F.arrays_zip("a", "b"))).groupBy(pair).agg(
        F.sum("copies").alias("documents"))
    a = F.shiftright("pair", 32)
    most = counts.groupBy(a.alias("a")).agg(F.max("documents").alias("most"))
    counts = _stored(counts.join(most, a == most["a"]).select(
        "pair", "documents", (F.col("documents") == F.col("most")).alias("best")), f"{out}/pairs")

    links = aligned.select("n", F.inline(F.arrays_zip("a", "b", "times"))).select("n", pair, "times")
    blocks = counts.count() // BLOCK_PAIRS + 1
    found = reduce(DataFrame.unionAll, [
        links.join(F.broadcast(counts.filter(F.pmod(F.hash("pair"), F.lit(blocks)) == block)), "pair").groupBy("n").agg(
            F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
            F.sum(F.col("times") * F.col("documents")).alias("count_sum"))
        for block in range(blocks)])
    sums = found.groupBy("n").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    measures = aligned.drop("a", "b", "times").join(sums, "n", "left").select(
        "key", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256")
    keyed = docs.select("doc_id", _key(F.coalesce(docs["text"], F.lit(""))).alias("key"))
    return keyed.join(measures, "key").drop("key")
