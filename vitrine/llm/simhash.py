"""Near-duplicate documents by SimHash fingerprints and anchor points.

A fingerprint has a bit set if over half of the text's shingle hashes have it.  To find all
fingerprints that differ in at most two bits, each is copied to every anchor point within two
bits of it and compared with the others there.  The anchors are a Hamming code on 63 bits with the
last bit free: every 64-bit word has an anchor within one bit.  Take the word between two
fingerprints, at most one bit from both; its anchor is within two bits of both, so they meet there.
A fingerprint has 33 copies at most, and fingerprints at an anchor are linked in stars, so
neither groups of copies nor dense groups of near copies give rise to all their pairs.

Defined results for odd input: a null, empty or blank text has fingerprint 0 and is linked
like any other; repeated rows and ties share a component; an empty table gives an empty
result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from vitrine.llm.components import components
from vitrine.llm.text import saved, texts

HASH_SEED = 42
_CHUNK = 1 << 16
_BIT = np.uint64(1) << np.arange(64, dtype=np.uint64)


def shingle_hashes(text: bytes, size: int) -> np.ndarray:
    """Hashes of the text's shingles: ``size`` words each, A-Z in lower case, joined by spaces.

    A text of fewer words is one shingle; one without words has none.
    """
    words = text.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    runs = zip(*(words[k:] for k in range(size))) if len(words) > size else (words,)
    return np.fromiter((xxh64_intdigest(b" ".join(run), HASH_SEED) for run in runs), np.uint64)


def fingerprint(text: bytes, size: int) -> int:
    """The majority of every bit over the shingle hashes (a tie gives 0), as a signed integer."""
    hashes = shingle_hashes(text, size)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _CHUNK):
        part = np.ascontiguousarray(hashes[start:start + _CHUNK]).view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, size: int = 3) -> DataFrame:
    """``(doc_id, fingerprint)`` of every document, the fingerprint as a long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text.as_buffer().to_pybytes(), size) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found, pa.int64())], ["doc_id", "fingerprint"])

    return texts(docs).mapInArrow(run, "doc_id long, fingerprint long")


def _anchor_checks(words: np.ndarray) -> np.ndarray:
    """The places of each word's set bits, combined by XOR: 0 for anchors, and otherwise the place of the
    bit that makes the word an anchor."""
    found = np.zeros(len(words), np.int64)
    for k in range(6):
        mask = np.uint64(sum(1 << place for place in range(64) if place >> k & 1))
        found |= (np.bitwise_count(words & mask).astype(np.int64) & 1) << k
    return found


def anchor_copies(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(anchor, word)`` for all anchors within two bits of each word."""
    check = _anchor_checks(words)
    own, place = np.nonzero(np.arange(64) < (np.arange(64) ^ check[:, None]))
    two = words[own] ^ _BIT[place] ^ _BIT[place ^ check[own]]
    is_anchor = words[check == 0]
    return np.concatenate([is_anchor, words ^ _BIT[check], two]), np.concatenate([is_anchor, words, words[own]])


def links_at_anchors(anchors: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links ``(a, b)`` between the words at each anchor that differ in at most two bits.

    Rows come in order of their anchor.  Two words at an anchor are that close if they differ from it in
    a shared bit, or both in one bit at most, or if one of them is the anchor.  So every word is
    linked to the first one with the same differing bit, and to the anchor where that is a word."""
    if not len(words):
        return words, words
    starts = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]]))
    sizes = np.diff(np.append(starts, len(anchors)))
    shared = np.repeat(sizes > 1, sizes)
    anchors, words = anchors[shared], words[shared]
    if not len(words):
        return words, words
    differing = anchors ^ words
    lowest = differing & (~differing + np.uint64(1))
    at, bit, word = np.tile(anchors, 2), np.concatenate([lowest, differing ^ lowest]), np.tile(words, 2)
    order = np.lexsort((word, bit, at))
    at, bit, word = at[order], bit[order], word[order]
    first = np.flatnonzero(np.concatenate([[True], (at[1:] != at[:-1]) | (bit[1:] != bit[:-1])]))
    leader = np.repeat(word[first], np.diff(np.append(first, len(word))))
    centre = np.isin(anchors, words[differing == 0])
    a, b = np.concatenate([leader, anchors[centre]]), np.concatenate([word, words[centre]])
    return a[a != b], b[a != b]


def _words(column: pa.Array) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False).view(np.uint64)


def _batch(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])


def close_fingerprints(distinct: DataFrame) -> DataFrame:
    """Links ``(a, b)`` that join all fingerprints within two bits, directly or by way of others."""

    def copy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _batch(*anchor_copies(_words(batch.column(0))))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last anchor of a batch may go on in the next one; it has 2,081 words at most.
        anchors = words = np.empty(0, np.uint64)
        for batch in batches:
            anchors = np.concatenate([anchors, _words(batch.column(0))])
            words = np.concatenate([words, _words(batch.column(1))])
            if len(anchors):
                done = int(np.argmax(anchors == anchors[-1]))
                yield _batch(*links_at_anchors(anchors[:done], words[:done]))
                anchors, words = anchors[done:], words[done:]
        yield _batch(*links_at_anchors(anchors, words))

    # The copies take many times the room of the fingerprints, so these are spread over all tasks first.
    tasks = int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    copies = distinct.select("fingerprint").repartition(tasks).mapInArrow(copy, "a long, b long")
    return copies.repartition("a").sortWithinPartitions("a").mapInArrow(compare, "a long, b long")


def _rooted(first: DataFrame) -> DataFrame:
    """``(fingerprint, first, root)``: distinct fingerprints with the root of their component."""
    members = components(close_fingerprints(first.select("fingerprint"))).withColumnRenamed(
        "vertex", "fingerprint")
    return first.join(members, "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))


def near_duplicates(docs: DataFrame, size: int = 3) -> DataFrame:
    """One row per document: ``doc_id, fingerprint, component_id``.

    ``component_id`` is the smallest ``doc_id`` that links of at most two differing bits lead to.
    """
    prints = saved(fingerprints(docs, size))
    groups = saved(_rooted(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))))
    smallest = groups.groupBy("root").agg(F.min("first").alias("component_id"))
    return prints.join(groups.join(smallest, "root").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame, size: int = 3) -> DataFrame:
    """One row of every component, with all its columns: the one with the smallest ``doc_id``.

    Rows are judged by their texts alone, so one of fully repeated rows stays, and a row without
    a ``doc_id`` stays if no row of its component has one."""
    @F.pandas_udf("long")
    def printed(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(text, size) for text in texts], dtype="int64")

    # Saved with the rows, their numbers are the same whenever they are read.
    rows = saved(docs.select(
        F.struct(*(docs[f"`{name}`"] for name in docs.columns)).alias("row"),
        printed(F.coalesce(docs["text"], F.lit("")).cast("binary")).alias("fingerprint"),
        F.monotonically_increasing_id().alias("n")))
    order = F.struct(F.col("row.doc_id").isNull(), F.col("row.doc_id"), F.col("fingerprint"), F.col("n").alias("n"))
    first = saved(rows.groupBy("fingerprint").agg(F.min(order).alias("first")))
    kept = _rooted(first).groupBy("root").agg(F.min("first").alias("first")).select(F.col("first.n").alias("n"))
    return rows.join(kept, "n", "left_semi").select("row.*")
