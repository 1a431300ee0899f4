"""Ranked lexical search: the best documents for every item of a query table.

A document's score sums, over the query's distinct terms, the term's weight times its impact:
how often the document holds the term (``tf``), damped by the document's relative length.  That
length enters as a whole number ``m``, so many documents share it.  They form a stratum, with
its postings ordered by ``tf``.  All postings of a stratum with equal ``tf`` have one impact,
computed once, and the first posting of each term bounds what the term can add there.  A query
visits strata by falling bound and stops when no other stratum can reach its best documents.

Only terms that queries use are indexed: a bitmap of fixed size, made from the query table,
sorts out nearly all others while documents are read, and a join by term the rest.  Queries are
sent to the index in blocks of bounded size, so neither table has to fit anywhere as a whole.

Defined results for odd input: null, empty and blank texts have no terms, so such queries find
nothing and such documents aren't found; very long texts count whole; rows that repeat an
``item_id`` are one query with the terms of all of them; repeated documents are each counted
and ranked; equal scores go by ascending ``doc_id``, null first; an empty table gives an empty
result; other columns are ignored.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.text import saved, texts

BEST = 50
#: Bits of the bitmap of query terms, and terms of all queries in a block.
FILTER_BITS = 1 << 22
BLOCK_TERMS = 1 << 20
#: Postings that are indexed together in a task.
SEGMENT_POSTINGS = 1 << 21

#: ASCII letters (in lower case), ASCII digits and everything beyond ASCII belong to terms.
_TO_TERMS = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def terms(text: bytes) -> list[bytes]:
    """The terms of a text in UTF-8, repeats included."""
    return text.translate(_TO_TERMS).split()


def _query_terms(items: DataFrame) -> DataFrame:
    """Distinct ``(item_id, term)``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item_id, text in zip(batch.column(0), batch.column(1)):
                found = pa.array(sorted(set(terms(text.as_buffer().to_pybytes()))), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([item_id.as_py()] * len(found), pa.int64()), found.cast(pa.string())],
                    ["item_id", "term"])

    rows = items.select("item_id", F.coalesce(items["text"], F.lit("")).alias("text"))
    return rows.mapInArrow(run, "item_id long, term string").distinct()


def _term_filter(queries: DataFrame) -> np.ndarray:
    """A bitmap that has every query term's bit, and few others."""
    bits = queries.select((F.crc32(F.col("term").cast("binary")) % FILTER_BITS).alias("bit")).distinct()
    marks = np.zeros(FILTER_BITS, np.uint8)
    marks[bits.toArrow()["bit"].to_numpy()] = 1
    return np.packbits(marks)


def _term_counts(docs: DataFrame, wanted: np.ndarray) -> DataFrame:
    """``(doc_id, n, terms, tfs)``: each document's number of terms and its counts of wanted ones."""
    shared = docs.sparkSession.sparkContext.broadcast(wanted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = np.unpackbits(shared.value).tobytes()
        for batch in batches:
            sizes, names, counts = [], [], []
            for text in batch.column(1):
                found = Counter(terms(text.as_buffer().to_pybytes()))
                sizes.append(found.total())
                own = {term: tf for term, tf in found.items() if marks[crc32(term) % FILTER_BITS]}
                names.append(list(own))
                counts.append(list(own.values()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()),
                 pa.array(names, pa.list_(pa.binary())).cast(pa.list_(pa.string())),
                 pa.array(counts, pa.list_(pa.int64()))], ["doc_id", "n", "terms", "tfs"])

    return texts(docs).mapInArrow(run, "doc_id long, n long, terms array<string>, tfs array<long>")


def _spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of all ranges, one range after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


class Queries:
    """A block of queries: their terms as positions in one sorted vocabulary, and the weights."""

    def __init__(self, rows: pa.Table):
        rows = rows.sort_by("item_id")
        self.vocabulary = pa.array(sorted(set(rows["term"].to_pylist())), pa.string())
        term = pc.index_in(rows["term"], value_set=self.vocabulary).to_numpy()
        weight = rows["weight"].to_numpy()
        ids = rows["item_id"].to_pylist()
        starts = [k for k in range(len(ids)) if not k or ids[k] != ids[k - 1]]
        self.items = [(ids[a], term[a:b], weight[a:b]) for a, b in zip(starts, [*starts[1:], len(ids)])]


class Segment:
    """An index of some documents: strata of equal ``m``, postings by falling ``tf`` in each."""

    def __init__(self, rows: pa.Table, vocabulary: pa.Array, n_docs: int, n_terms: int):
        self.doc_ids = rows["doc_id"].combine_chunks()
        lengths = rows["n"].to_numpy()
        m = 50 + 50 * lengths * n_docs // n_terms
        strata, stratum_of = np.unique(m, return_inverse=True)
        self.n_strata = len(strata)
        names = rows["terms"].combine_chunks()
        doc = np.repeat(np.arange(len(names)), pc.list_value_length(names).to_numpy())
        term = pc.fill_null(pc.index_in(names.flatten(), value_set=vocabulary), -1).to_numpy()
        tf = rows["tfs"].combine_chunks().flatten().to_numpy()
        used = np.flatnonzero(term >= 0)
        used = used[np.lexsort((-tf[used], stratum_of[doc[used]], term[used]))]
        self.doc, term, tf = doc[used], term[used], tf[used]
        stratum = stratum_of[self.doc]
        # One impact for each pair of stratum and tf.
        pairs, which = np.unique(np.stack([stratum, tf]), axis=1, return_inverse=True)
        self.impact = (1_000_000_000 * pairs[1] // (1000 * pairs[1] + 20 * strata[pairs[0]]))[which.ravel()]
        # A run holds the postings of one term in one stratum; the first has the largest impact.
        new = np.ones(len(used), bool)
        new[1:] = (term[1:] != term[:-1]) | (stratum[1:] != stratum[:-1])
        self.start = np.flatnonzero(new)
        self.length = np.diff(self.start, append=len(used))
        self.stratum, self.top = stratum[self.start], self.impact[self.start]
        self.runs = np.searchsorted(term[self.start], np.arange(len(vocabulary) + 1))

    def best(self, term: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions and scores of the query's best documents, in no order, ties at the end included.

        Sums are below 2 ** 53, so floating-point numbers hold them exactly."""
        count = self.runs[term + 1] - self.runs[term]
        runs, weight = _spread(self.runs[term], count), np.repeat(weight, count)
        bound = np.bincount(self.stratum[runs], weight * self.top[runs], self.n_strata)
        order = np.argsort(-bound, kind="stable")
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        found, scores, seen, step = np.empty(0, np.int64), np.empty(0), 0, 16
        while seen < len(order) and bound[order[seen]] > 0:
            if len(found) >= BEST:
                least = -np.partition(-scores, BEST - 1)[BEST - 1]
                found, scores = found[scores >= least], scores[scores >= least]
                if bound[order[seen]] < least:
                    break
            now = (place[self.stratum[runs]] >= seen) & (place[self.stratum[runs]] < seen + step)
            postings = _spread(self.start[runs[now]], self.length[runs[now]])
            score = np.bincount(
                self.doc[postings], np.repeat(weight[now], self.length[runs[now]]) * self.impact[postings])
            hits = np.flatnonzero(score)
            found, scores = np.concatenate([found, hits]), np.concatenate([scores, score[hits]])
            seen, step = seen + step, 2 * step
        return found, scores


def _search(counted: DataFrame, queries: Broadcast, n_docs: int, n_terms: int) -> DataFrame:
    """``(item_id, doc_id, score)``: candidates of every segment for every query of a block."""

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += len(batch.column("tfs").flatten())
            if size >= SEGMENT_POSTINGS:
                yield pa.Table.from_batches(held)
                held, size = [], 0
        if held:
            yield pa.Table.from_batches(held)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in segments(batches):
            segment = Segment(rows, queries.value.vocabulary, n_docs, n_terms)
            ids = pc.fill_null(segment.doc_ids, -1 << 63).to_numpy()
            for item_id, term, weight in queries.value.items:
                found, scores = segment.best(term, weight)
                first = np.lexsort((ids[found], -scores))[:BEST]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([item_id] * len(first), pa.int64()), segment.doc_ids.take(pa.array(found[first])),
                     pa.array(scores[first].astype(np.int64))], ["item_id", "doc_id", "score"])

    return counted.mapInArrow(run, "item_id long, doc_id long, score long")


def best_documents(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``BEST`` documents with a score above 0 for the
    text of every item, rank 1 first."""
    queries = saved(_query_terms(items))
    counted = saved(_term_counts(docs, _term_filter(queries)).filter("n > 0"))
    n_docs, n_terms = counted.agg(F.count("*"), F.sum("n")).first()
    holding = counted.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("df"))
    weighted = saved(queries.join(holding, "term").select("item_id", "term", F.floor(
        1000 * F.ln(F.lit(2.0 * n_docs + 2) / (2 * F.col("df") + 1))).alias("weight")))
    blocks = weighted.count() // BLOCK_TERMS + 1
    found = []
    for block in range(blocks):
        rows = weighted.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toArrow()
        shared = docs.sparkSession.sparkContext.broadcast(Queries(rows))
        found.append(_search(counted, shared, n_docs, n_terms))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return reduce(DataFrame.unionAll, found).withColumn("rank", F.row_number().over(order)).filter(
        F.col("rank") <= BEST).select("item_id", "rank", "doc_id", "score")
