"""Removal of repeated runs of lines across a corpus, by winnowing.

Every line goes that belongs to a run of at least ``min_words`` words that occurred before.

A window is a line with as many lines after it, or as many before it, as it takes to reach
``min_words`` words.  The windows that begin at the lines of a repeated run cover it from its
first line, those that end at its lines cover it to its last, so together they cover all of it.
The line with the smallest hash in each window is a fingerprint.  Equal windows choose equal
lines, so every run that repeats has fingerprints that repeat, and only the windows around
those are compared further.  The lines of all windows that occurred earlier are deleted.

Order is that of ``doc_id`` and then of lines.  A window that overlaps its first occurrence in
the same text isn't a later one, so the first of many equal lines stays.  Lines are compared
exactly, by 64-bit hashes.  Blank lines count for nothing; they go if the lines on both sides
go, where the ends of the text count as gone, so a later copy of a whole text ends up empty.

Defined results for odd input: a null text stays null; rows that repeat both ``doc_id`` and
text count as one document; rows without a ``doc_id`` stay as they are; an empty table gives
an empty result; all columns of the documents are kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType
from xxhash import xxh64_intdigest

from vitrine.llm.text import SPACES, saved

MIN_WORDS = 10
FINGERPRINTS = "doc_id long, digest long, line_hash long, windows array<struct<h:long,start:int,stop:int>>"


def windows(text: bytes, min_words: int) -> list[tuple[int, list[dict]]]:
    """The text's fingerprints: a line's hash with the windows that chose it.

    A window has the hash ``h`` of its lines and spans lines ``start`` to ``stop``, counted
    from 0 with blank lines included.
    """
    at, hashes, ends, total = [], [], [0], 0
    for k, line in enumerate(text.split(b"\n")):
        if words := len(line.split()):
            at.append(k)
            hashes.append(xxh64_intdigest(line))
            total += words
            ends.append(total)
    packed, before = np.array(hashes, np.uint64), np.array(ends)
    stops = np.searchsorted(before[1:], before[:-1] + min_words).tolist()
    starts = (np.searchsorted(before, before[1:] - min_words, "right") - 1).tolist()
    spans = [(first, last) for first, last in enumerate(stops) if last < len(at)]
    spans += [(first, last) for last, first in enumerate(starts) if first >= 0 and stops[first] != last]
    chosen: dict[int, list[dict]] = {}
    for first, last in spans:
        if first == last:
            own, h = first, hashes[first]
        else:
            own = last - int(np.argmin(packed[first:last + 1][::-1]))
            h = xxh64_intdigest(packed[first:last + 1].tobytes())
        chosen.setdefault(own, []).append(
            {"h": h - (1 << 63), "start": at[first], "stop": at[last]})
    return [(hashes[own] - (1 << 63), found) for own, found in chosen.items()]


def fingerprints(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """One row for each fingerprint of each text, with the windows that chose it."""
    schema = pa.schema([
        ("doc_id", pa.int64()), ("digest", pa.int64()), ("line_hash", pa.int64()),
        ("windows", pa.list_(pa.struct([("h", pa.int64()), ("start", pa.int32()), ("stop", pa.int32())])))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 256):
                part = batch.slice(k, 256)
                rows = [(doc_id, digest, *found)
                        for doc_id, digest, text in zip(*(c.to_pylist() for c in part.columns))
                        for found in windows(text, min_words)]
                columns = zip(*rows) if rows else [()] * 4
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    own = docs.filter("doc_id is not null and text is not null").select(
        "doc_id", F.xxhash64("text").alias("digest"), F.col("text").cast("binary").alias("text"))
    return own.mapInArrow(run, FINGERPRINTS)


def repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The later windows, ``(doc_id, digest, start, stop)``: runs of lines that occurred before."""
    found = saved(fingerprints(docs, min_words))
    often = saved(found.groupBy("line_hash").agg(F.count("*").alias("n")).filter("n > 1").select("line_hash"))
    positions = found.join(often, "line_hash").select("doc_id", "digest", F.inline("windows"))
    single = positions.groupBy("h").agg(
        F.min(F.struct("doc_id", "digest", "start", "stop")).alias("first"),
        F.max(F.struct("doc_id", "digest", "start", "stop")).alias("last"))
    first = saved(single.filter("first != last").select("h", "first"))
    other = (F.col("doc_id") != F.col("first.doc_id")) | (F.col("digest") != F.col("first.digest"))
    return positions.join(first, "h").filter(other | (F.col("start") > F.col("first.stop"))).select(
        "doc_id", "digest", "start", "stop")


@F.pandas_udf(StringType())
def _without_lines(texts: pd.Series, runs: pd.Series) -> pd.Series:
    def cut(text: str, spans: np.ndarray | None) -> str:
        if spans is None:
            return text
        lines = text.split("\n")
        steps = np.zeros(len(lines) + 1, np.int64)
        for span in spans:
            steps[span["start"]] += 1
            steps[span["stop"] + 1] -= 1
        gone = (np.cumsum(steps[:-1]) > 0).tolist()
        kept, blank, after_gone = [], [], True
        for line, own in zip(lines, gone):
            if own:
                kept += [] if after_gone else blank
                blank, after_gone = [], True
            elif line.strip(SPACES):
                kept += [*blank, line]
                blank, after_gone = [], False
            else:
                blank.append(line)
        return "\n".join(kept if after_gone else kept + blank)

    return pd.Series([cut(text, spans) for text, spans in zip(texts, runs)], dtype=object)


def without_repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The documents with all later repeats of runs of lines deleted from their texts."""
    runs = repeated_runs(docs, min_words).groupBy("doc_id", "digest").agg(
        F.collect_set(F.struct("start", "stop")).alias("runs"))
    runs = runs.select(F.struct("doc_id", "digest").alias("own"), "runs")
    both = docs.alias("d").join(
        runs.alias("r"), F.struct(F.col("d.doc_id").alias("doc_id"), F.xxhash64("d.text").alias("digest"))
        == F.col("r.own"), "left")
    return both.select(*(
        F.when(F.col("r.runs").isNull(), F.col("d.text")).otherwise(
            _without_lines("d.text", "r.runs")).alias("text") if name == "text" else F.col(f"d.`{name}`")
        for name in docs.columns))
