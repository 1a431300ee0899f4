"""Quality scores by votes of similar labelled texts in a latent semantic space.

A text's terms are its pairs of neighbouring bytes, hashed, and words that repeat the word
before them.  Their shares, weighted by rarity, are projected on the main directions of a
labelled sample (a truncated singular value decomposition).  Every document is compared with
all labelled vectors, in blocks, by exact cosines; the nearest vote with their similarity.

The labelled vectors (at most ``PER_CLASS`` a label, below 1 MB) are sent to every task.

Defined results for odd input: a null or empty text is like no other and scores 0.5, as all
texts do without labels; repeated rows score alike; an empty table gives an empty result;
other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from vitrine.llm.text import texts

BUCKETS = 2048
REPEAT_WEIGHT = 16
DIMENSIONS = 48
PER_CLASS = 1500
NEIGHBOURS = 15
SHARPNESS = 8
_BLOCK = 256


def term_counts(text: str) -> np.ndarray:
    """Counts of hashed byte pairs; the last term weighs words equal to the word before."""
    data = np.frombuffer(text.encode(), np.uint8).astype(np.int32)
    counts = np.zeros(BUCKETS + 1, np.float32)
    if len(data) > 1:
        pairs = (data[:-1] * 257 + data[1:]) * 40503 >> 5 & BUCKETS - 1
        counts[:-1] = np.bincount(pairs, minlength=BUCKETS)
    found = text.split()
    counts[-1] = REPEAT_WEIGHT * sum(map(eq, found, found[1:]))
    return counts


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


class NeighbourVotes:
    """Labelled texts as latent vectors."""

    def __init__(self, sample: list[tuple[str, int]]):
        counts = np.array([term_counts(text) for text, _ in sample], np.float32).reshape(-1, BUCKETS + 1)
        self.labels = np.array([label for _, label in sample], np.float32)
        spread = (counts > 0).sum(axis=0)
        self.rarity = np.log((2 + len(sample)) / (1 + spread)).astype(np.float32)
        weighted = self.weighted(counts)
        rng = np.random.default_rng(0)
        basis = rng.standard_normal((BUCKETS + 1, DIMENSIONS + 16)).astype(np.float32)
        for _ in range(4):  # power iterations towards the main directions
            basis = np.linalg.qr(weighted.T @ (weighted @ basis))[0]
        _, _, turn = np.linalg.svd(weighted @ basis, full_matrices=False)
        self.directions = (basis @ turn.T)[:, :DIMENSIONS].astype(np.float32)
        self.vectors = _unit(weighted @ self.directions)

    def weighted(self, counts: np.ndarray) -> np.ndarray:
        shares = np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))
        return _unit(shares * self.rarity)

    def scores(self, block: list[str]) -> np.ndarray:
        """How likely label 1 is for each text, between 0 and 1."""
        vectors = _unit(self.weighted(np.array([term_counts(t) for t in block])) @ self.directions)
        near = vectors @ self.vectors.T
        k = min(NEIGHBOURS, near.shape[1])
        if not k:
            return np.full(len(block), 0.5)
        best = np.argpartition(-near, k - 1, axis=1)[:, :k]
        votes = np.maximum(np.take_along_axis(near, best, axis=1), 0) ** SHARPNESS + 1e-9
        empty = np.abs(vectors).sum(axis=1) == 0
        return np.where(empty, 0.5, (votes * self.labels[best]).sum(axis=1) / votes.sum(axis=1))


def score_quality(docs: DataFrame, sample: list[tuple[str, int]]) -> DataFrame:
    """``(doc_id, score)`` of every document, learned from texts with labels 0 and 1."""
    model = docs.sparkSession.sparkContext.broadcast(NeighbourVotes(sample))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, _BLOCK):
                part = batch.slice(k, _BLOCK)
                found = model.value.scores(part.column(1).to_pylist()).astype(np.float64)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found)], ["doc_id", "score"])

    return texts(docs).mapInArrow(run, "doc_id long, score double")
