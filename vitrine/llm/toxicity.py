"""Toxicity scores by a small convolutional network over hashed word embeddings.

A word's embedding is the sum of those of its whole form and its beginnings, hashed, so
unseen endings of a known stem are recognised.  Filters over one, two and three words are
pooled by their maximum over the whole text.  The network is trained in numpy on a bounded
labelled sample.  A part of the sample sets a threshold for each language, told from the
text's own function words; scores are shifted so that every threshold becomes ``CUT``.

Defined results for odd input: a null or empty text, or one without words, scores 0, as all
texts do without labels of both kinds; repeated rows score alike; an empty table gives an
empty result; other columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from vitrine.llm.text import FUNCTION_WORDS, texts

WORDS = re.compile(r"\w+")
BUCKETS = 1 << 15
STEMS = (3, 4, 5, 6)
DIMENSIONS = 12
FILTERS = 12
WIDTHS = (1, 2, 3)
BATCH = 32
STEPS = 650
RATE = 0.02
PER_CLASS = 2500
CUT = 0.3
FALSE_ALARM_COST = 4.0
LANGUAGES = tuple(FUNCTION_WORDS)
REMEMBERED_WORDS = 1 << 18


def word_features(word: str) -> list[int]:
    """Buckets of a word's whole form and of its beginnings."""
    return [crc32(f"{word}$".encode()) % BUCKETS, *(crc32(word[:n].encode()) % BUCKETS for n in STEMS)]


class WordTable:
    """Numbers the words of texts and holds each word's embedding and languages."""

    def __init__(self):
        self.rows: dict[str, int] = {}
        self.new: list[str] = []
        self.vectors = np.zeros((0, DIMENSIONS), np.float32)
        self.votes = np.zeros((0, len(LANGUAGES)), np.uint8)

    def numbers(self, text: str) -> np.ndarray:
        found = WORDS.findall(text.lower())
        for word in set(found):
            if word not in self.rows:
                self.rows[word] = len(self.rows)
                self.new.append(word)
        return np.fromiter(map(self.rows.__getitem__, found), np.int64, len(found))

    def new_features(self) -> np.ndarray:
        return np.array([word_features(w) for w in self.new], np.int64).reshape(-1, 1 + len(STEMS))

    def settle(self, embeddings: np.ndarray) -> None:
        """Fills in the words that are new since the last call."""
        votes = [[w in own for own in FUNCTION_WORDS.values()] for w in self.new]
        self.vectors = np.vstack([self.vectors, embeddings[self.new_features()].sum(axis=1)])
        self.votes = np.vstack([self.votes, np.array(votes, np.uint8).reshape(-1, len(LANGUAGES))])
        self.new = []

    def language(self, numbers: np.ndarray) -> int:
        """The language with most function words in a text."""
        return int(self.votes[numbers].sum(axis=0, dtype=np.int64).argmax())


class ConvolutionalScorer:
    def __init__(self, sample: list[tuple[str, int]]):
        rng = np.random.default_rng(0)
        draw = lambda *shape: rng.standard_normal(shape).astype(np.float32)
        self.embeddings = 0.01 * draw(BUCKETS, DIMENSIONS)
        self.filters = {w: draw(w, DIMENSIONS, FILTERS) / np.sqrt(w * DIMENSIONS) for w in WIDTHS}
        self.offsets = {w: np.zeros(FILTERS, np.float32) for w in WIDTHS}
        self.output = 0.3 * draw(len(WIDTHS), FILTERS)
        self.bias = np.zeros(1, np.float32)
        self.shifts = np.zeros(len(LANGUAGES))
        self.trained = len({label for _, label in sample}) == 2
        if self.trained:
            table = WordTable()
            rows = [(table.numbers(text), label) for text, label in sample]
            rows = [r for r in rows if len(r[0])]
            order = rng.permutation(len(rows))
            kept = len(rows) // 5
            self._train([rows[i] for i in order[kept:]], table.new_features(), rng)
            table.settle(self.embeddings)
            self._calibrate([rows[i] for i in order[:kept]], table)

    def _pooled(self, words: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The largest response of each filter of a width, and where it is."""
        if len(words) < width:
            words = np.vstack([words, np.zeros((width - len(words), DIMENSIONS), np.float32)])
        n = len(words) - width + 1
        found = sum(words[k:n + k] @ self.filters[width][k] for k in range(width))
        at = found.argmax(axis=0)
        return np.maximum(found[at, np.arange(FILTERS)] + self.offsets[width], 0), at

    def logit(self, words: np.ndarray) -> float:
        """The network's output for a text's word embeddings."""
        return float(self.bias[0] + sum(
            self._pooled(words, w)[0] @ self.output[i] for i, w in enumerate(WIDTHS)))

    def _train(self, rows: list, features: np.ndarray, rng: np.random.Generator) -> None:
        """Descends on the log loss, with steps that shrink by each weight's past gradients."""
        past: dict[int, np.ndarray] = {}

        def step(weights: np.ndarray, gradient: np.ndarray, at: object = slice(None)) -> None:
            seen = past.setdefault(id(weights), np.full(weights.shape, 1e-4, np.float32))
            seen[at] += gradient ** 2
            weights[at] -= RATE * gradient / np.sqrt(seen[at])

        for _ in range(-(-STEPS * BATCH // len(rows))):
            order = rng.permutation(len(rows))
            for start in range(0, len(order), BATCH):
                batch = order[start:start + BATCH]
                filters = {w: np.zeros_like(f) for w, f in self.filters.items()}
                offsets = {w: np.zeros_like(f) for w, f in self.offsets.items()}
                output, bias = np.zeros_like(self.output), np.zeros_like(self.bias)
                touched, changes = [], []
                for i in batch:
                    numbers, label = rows[i]
                    own = features[numbers]
                    words = self.embeddings[own].sum(axis=1)
                    pooled = [self._pooled(words, w) for w in WIDTHS]
                    logit = self.bias[0] + sum(p @ self.output[k] for k, (p, _) in enumerate(pooled))
                    error = (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - label) / len(batch)
                    bias += error
                    for k, (w, (value, at)) in enumerate(zip(WIDTHS, pooled)):
                        output[k] += error * value
                        back = error * self.output[k] * (value > 0)
                        offsets[w] += back
                        for j in range(w):
                            inside = at + j < len(words)
                            spots = np.where(inside, at + j, 0)
                            filters[w][j] += (words[spots] * (back * inside)[:, None]).T
                            touched.append(own[spots])
                            changes.append(self.filters[w][j].T * (back * inside)[:, None])
                spots = np.concatenate(touched)
                rows_hit, place = np.unique(spots, return_inverse=True)
                gradient = np.zeros((len(rows_hit), DIMENSIONS), np.float32)
                np.add.at(gradient, place.reshape(spots.shape), np.concatenate(changes)[:, None, :])
                step(self.embeddings, gradient, rows_hit)
                for w in WIDTHS:
                    step(self.filters[w], filters[w])
                    step(self.offsets[w], offsets[w])
                step(self.output, output)
                step(self.bias, bias)

    def _calibrate(self, rows: list, table: WordTable) -> None:
        """Sets each language's threshold between the logits of its calm and its toxic texts."""
        found = np.array([(self.logit(table.vectors[n]), label, table.language(n)) for n, label in rows])
        for k in range(len(LANGUAGES)):
            own = found[found[:, 2] == k]
            if len(set(own[:, 1])) < 2:
                own = found
            if len(set(own[:, 1])) < 2:
                continue
            own = own[own[:, 0].argsort()]
            missed = np.concatenate([[0], np.cumsum(own[:, 1])])
            alarms = np.concatenate([[0], np.cumsum(1 - own[:, 1])])
            cost = missed / missed[-1] + FALSE_ALARM_COST * (1 - alarms / alarms[-1])
            best = np.flatnonzero(cost <= cost.min() + 1e-9)
            edges = np.concatenate([[own[0, 0] - 1], own[:, 0], [own[-1, 0] + 1]])
            self.shifts[k] = np.median([(edges[i] + edges[i + 1]) / 2 for i in best])

    def scores(self, block: list[str], table: WordTable) -> list[float]:
        """How likely each text is toxic, between 0 and 1; ``CUT`` is the threshold."""
        if not self.trained:
            return [0.0] * len(block)
        numbers = [table.numbers(text) for text in block]
        table.settle(self.embeddings)
        found = []
        for own in numbers:
            if len(own):
                logit = self.logit(table.vectors[own]) - self.shifts[table.language(own)] + np.log(CUT / (1 - CUT))
                found.append(float(1 / (1 + np.exp(-np.clip(logit, -500, 500)))))
            else:
                found.append(0.0)
        return found


def score_toxicity(docs: DataFrame, sample: list[tuple[str, int]]) -> DataFrame:
    """``(doc_id, score)`` of every document, learned from texts with labels 0 and 1 (toxic)."""
    model = docs.sparkSession.sparkContext.broadcast(ConvolutionalScorer(sample))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordTable()
        for batch in batches:
            for k in range(0, batch.num_rows, 256):
                part = batch.slice(k, 256)
                found = model.value.scores(part.column(1).to_pylist(), table)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(found, pa.float64())], ["doc_id", "score"])
                if len(table.rows) > REMEMBERED_WORDS:
                    table = WordTable()

    return texts(docs).mapInArrow(run, "doc_id long, score double")
