"""Benchmark decontamination: which documents hold which test items.

The test items form BM25 inverted indexes, each small enough to send to every task (see
``MAX_INDEX_CHARS``).  Weights and passages depend on all items together, so the results don't
depend on how many indexes there are.  Every passage of every document is a query.  An item's scores are
divided by its score for its own text, so 1 means that a passage has all its terms.  As in
block-max WAND, sums of the largest weights, first of each term over all items and then over
blocks of items, rule out nearly all passages and blocks before any item is scored, and lose
none above the threshold.  What is found is verified: the item's question (all but its last
sentence) and its answer (the last) must each share four fifths of their word pairs with the
passage, so most copies with a changed word are found too.

Items are grouped by length, each group within a factor of two.  A group's passages are twice as
long as its longest item and overlap by half, so each copy of an item lies whole in one of them,
and a long item doesn't change how short ones are found.

Defined results for odd input: null, empty and blank texts hold nothing, and such items are
found nowhere; rows are judged by their own text, whether their ids are null or repeated; very long
texts are read whole, passage by passage; repeated items are reported each; an empty
table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.text import texts

K1, B = 1.2, 0.75
BLOCK = 16
MAX_BLOCKS = 64
MIN_SCORE = 0.6
SHINGLE = 2
MIN_OVERLAP = 0.8
MAX_INDEX_CHARS = 5_000_000
WORDS = re.compile(r"\w+")
SENTENCE_END = re.compile(r"(?<=[.!?])\s+")


def words(text: str) -> list[str]:
    return WORDS.findall(text.lower())


def shingles(found: list[str]) -> set[tuple[str, ...]]:
    """Pairs of words; the whole of a shorter text."""
    size = min(SHINGLE, len(found))
    return set(zip(*(found[k:] for k in range(size)))) if size else set()


def overlap(part: list[str], passage: list[str]) -> float:
    """The share of a part's shingles that a passage has; 1 for a part without words."""
    wanted = shingles(part)
    size = min(SHINGLE, len(part))
    return len(wanted.intersection(zip(*(passage[k:] for k in range(size))))) / len(wanted) if wanted else 1.0


def question_and_answer(text: str | None) -> tuple[list[str], list[str]]:
    """The words of an item's question and of its answer."""
    sentences = SENTENCE_END.split((text or "").strip())
    return words(" ".join(sentences[:-1])), words(sentences[-1])


class ItemStatistics:
    """What the weights of any item depend on: number and lengths of all items that have words,
    and how many of them have each term."""

    def __init__(self, texts: Iterable[str | None]):
        self.n = self.total = 0
        self.spread: Counter[str] = Counter()
        for text in texts:
            question, answer = question_and_answer(text)
            if length := len(question) + len(answer):
                self.n += 1
                self.total += length
                self.spread.update({*question, *answer})


class LengthGroup:
    """The inverted index of items of similar length, with term bounds for all of them and for blocks."""

    def __init__(self, parts: list[tuple], terms: dict[str, int], whole: ItemStatistics):
        self.items = sorted(parts, key=lambda p: len(p[1]) + len(p[2]))
        counts = [Counter(question + answer) for _, question, answer in self.items]
        mean, spread = whole.total / max(1, whole.n), whole.spread
        self.postings: dict[int, tuple] = {}
        for item, count in enumerate(counts):
            weights = {
                term: np.log1p((whole.n - spread[term] + 0.5) / (spread[term] + 0.5))
                * n * (K1 + 1) / (n + K1 * (1 - B + B * count.total() / mean)) for term, n in count.items()}
            own = sum(weights.values())
            for term, weight in weights.items():
                self.postings.setdefault(terms[term], []).append((item, float(weight / own)))
        self.postings = {term: tuple(map(np.array, zip(*own))) for term, own in self.postings.items()}
        self.block = max(BLOCK, -(-len(parts) // MAX_BLOCKS))
        self.best = np.zeros(len(terms) + 1)
        #: Bounds by term and block; each term of the group has a row.
        self.row = np.zeros(len(terms) + 1, np.int64)
        self.bounds = np.zeros((len(self.postings), -(-len(parts) // self.block)), np.float32)
        for row, (term, (own, weights)) in enumerate(self.postings.items()):
            self.row[term], self.best[term] = row, weights.max()
            np.maximum.at(self.bounds[row], own // self.block, weights)
        self.stride = max(c.total() for c in counts)

    def candidates(self, terms: np.ndarray, least: float) -> dict[int, float]:
        """All items whose score for distinct terms, each of which the group has, is at least ``least``."""
        alive = self.bounds[self.row[terms]].sum(axis=0) >= least - 1e-5
        if not alive.any():
            return {}
        own = [self.postings[term] for term in terms.tolist()]
        items = np.concatenate([posting[0] for posting in own])
        weights = np.concatenate([posting[1] for posting in own])
        near = alive[items // self.block]
        scores = np.bincount(items[near], weights[near])
        return {int(item): float(scores[item]) for item in np.flatnonzero(scores >= least)}

    def matches(self, found: list[str], ids: np.ndarray) -> Iterator[tuple[int | None, int, tuple]]:
        """``(item_id, item, (score, question overlap, answer overlap))`` for every match of a passage."""
        # A passage is two stretches of words; bounds add up over the distinct terms of each.
        known = np.flatnonzero(self.best[ids])
        if not len(known):
            return
        keys = np.unique(known // self.stride * len(self.best) + ids[known])
        stretch, terms = np.divmod(keys, len(self.best))
        first = np.flatnonzero(np.diff(stretch, prepend=-1))
        sums = np.zeros((len(found) // self.stride + 2, self.bounds.shape[1]), np.float32)
        sums[stretch[first]] = np.add.reduceat(self.bounds[self.row[terms]], first)
        least = MIN_SCORE - 1e-9
        for k in np.flatnonzero((sums[:-1] + sums[1:]).max(axis=1) >= least - 1e-5).tolist():  # they are rounded
            start, stop = k * self.stride, (k + 2) * self.stride
            own = np.unique(terms[slice(*np.searchsorted(stretch, (k, k + 2)))])
            for item, score in self.candidates(own, least).items():
                item_id, question, answer = self.items[item]
                shares = overlap(question, found[start:stop]), overlap(answer, found[start:stop])
                if min(shares) >= MIN_OVERLAP:
                    yield item_id, item, (score, *shares)


class ItemIndex:
    """Test items in groups of similar length, so that a long item doesn't widen the passages in which
    short ones are looked for.

    ``whole`` has the statistics of all items if these are only a part of them."""

    def __init__(self, items: list[tuple[int, str]], whole: ItemStatistics | None = None):
        whole = whole or ItemStatistics(text for _, text in items)
        groups: dict[int, list[tuple]] = {}
        for item_id, text in items:
            question, answer = question_and_answer(text)
            if length := len(question) + len(answer):
                groups.setdefault(length.bit_length(), []).append((item_id, question, answer))
        parts = [part for group in groups.values() for part in group]
        self.terms = {term: i for i, term in enumerate(
            dict.fromkeys(term for _, question, answer in parts for term in question + answer))}
        self.groups = [LengthGroup(group, self.terms, whole) for group in groups.values()]

    def matches(self, text: str) -> list[tuple]:
        """``(item_id, score, question overlap, answer overlap)`` of every item that the text holds, from
        the passage that matches it best."""
        found = words(text)
        ids = np.fromiter(map(self.terms.get, found, repeat(-1)), np.int64, len(found))
        hits: dict[tuple[int, int], tuple] = {}
        for k, group in enumerate(self.groups):
            for item_id, item, shares in group.matches(found, ids):
                hits[k, item] = max(hits.get((k, item), (item_id, 0.0)), (item_id, *shares), key=lambda h: h[1:])
        return list(hits.values())


def item_indexes(benchmark: DataFrame, max_chars: int = MAX_INDEX_CHARS) -> Iterator[ItemIndex]:
    """Indexes that together hold all items of a table ``(item_id, text)``, one after the other.

    Each has at most ``max_chars`` characters of items, or a single longer item."""
    items = benchmark.select("item_id", "text")
    whole = ItemStatistics(r.text for r in items.toLocalIterator())
    part: list[tuple[int, str]] = []
    size = 0
    for item_id, text in items.toLocalIterator():
        if part and size + len(text or "") > max_chars:
            yield ItemIndex(part, whole)
            part, size = [], 0
        part.append((item_id, text))
        size += len(text or "")
    yield ItemIndex(part, whole)


def leaked_items(docs: DataFrame, benchmark: DataFrame, max_chars: int = MAX_INDEX_CHARS) -> DataFrame:
    """``(doc_id, item_id, score, question_overlap, answer_overlap)`` for every test item that a
    document holds, from the passage that matches it best.

    The documents are read once for every ``max_chars`` characters of test items."""
    context = docs.sparkSession.sparkContext
    return reduce(DataFrame.unionAll, (
        _matches(docs, context.broadcast(index)) for index in item_indexes(benchmark, max_chars)))


def _matches(docs: DataFrame, index: Broadcast[ItemIndex]) -> DataFrame:
    """The items of one index that documents hold."""
    names = ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = index.value
        for batch in batches:
            rows = [(doc_id, *match) for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1))
                    for match in own.matches(text.as_py())]
            columns = list(zip(*rows)) if rows else [()] * 5
            kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names)

    return texts(docs).mapInArrow(
        run, "doc_id long, item_id long, score double, question_overlap double, answer_overlap double")


def without_leaks(docs: DataFrame, benchmark: DataFrame, max_chars: int = MAX_INDEX_CHARS) -> DataFrame:
    """The documents that hold no test item, with all their columns.

    Each row is judged where it is read, by its own text alone."""
    def clean(index: Broadcast[ItemIndex]) -> Column:
        @F.pandas_udf("boolean")
        def judged(found: pd.Series) -> pd.Series:
            return pd.Series([not index.value.matches(text) for text in found], dtype="bool")
        return judged(F.coalesce(docs["text"], F.lit("")))

    context = docs.sparkSession.sparkContext
    return reduce(DataFrame.filter, (
        clean(context.broadcast(index)) for index in item_indexes(benchmark, max_chars)), docs)
