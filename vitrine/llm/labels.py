"""Labelled texts for training: a bounded sample that never holds the rows set aside for tests."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """The remainder that puts a document in one of ``folds`` parts, from its id's checksum."""
    return F.crc32(doc_id.cast("string")) % folds


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, learn_from: Column,
                   per_class: int, max_chars: int = 20_000) -> list[tuple[str, int]]:
    """At most ``per_class`` texts of label 0 and of label 1, the first by a hash of ``doc_id``.

    ``learn_from`` is the condition on ``doc_id`` for rows that may be learned from.  Longer
    texts than ``max_chars`` are left out, which bounds what is gathered in all.
    """
    usable = labels.filter(learn_from).select("doc_id", F.col(label).cast("int").alias("label"))
    chosen = reduce(DataFrame.union, (
        usable.filter(F.col("label") == value).distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
        for value in (0, 1)))
    texts = docs.filter(F.char_length("text").between(1, max_chars)).select("doc_id", "text")
    rows = texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label").collect()
    return [(r.text, r.label) for r in sorted(rows)]
