import random

import pytest
from pyspark.sql import functions as F

from vitrine.llm.labels import fold, labelled_texts
from vitrine.llm.quality_classifier import score_quality
from vitrine.llm.toxicity import score_toxicity


def prose(rng, n=80):
    return " ".join(rng.choices([a + b + c for a in "bdfg" for b in "aeiou" for c in ("n", "rt", "l")], k=n))


def held_out(score, docs_of, label_one, label_zero, label_of_odd):
    """Accuracy on texts that weren't learned from, and the scores of odd texts."""
    rng = random.Random(4)
    make = lambda n: [(label_one(rng), 1) for _ in range(n)] + [(label_zero(rng), 0) for _ in range(n)]
    sample, test = make(150), make(60)
    odd = [None, "", " \n", "x" * 50000, test[0][0]]
    rows = {r.doc_id: r.score for r in score(docs_of([t for t, _ in test] + odd), sample).collect()}
    assert len(rows) == len(test) + len(odd) and all(0 <= s <= 1 for s in rows.values())
    assert rows[len(test)] == rows[len(test) + 1] == label_of_odd
    assert rows[len(test) + 4] == pytest.approx(rows[0])
    assert score(docs_of(["a"]).limit(0), sample).count() == 0
    assert [r.score for r in score(docs_of(["a b"]), []).collect()] == [label_of_odd]
    return sum((rows[i] >= 0.3) == label for i, (_, label) in enumerate(test)) / len(test)


def test_quality_on_held_out_texts(docs_of):
    junk = lambda rng: rng.choice([
        lambda: prose(rng).replace(" ", "### "), lambda: prose(rng).upper().replace(" ", "!! "),
        lambda: " ".join(w for w in prose(rng, 9).split() for _ in range(9))])()
    assert held_out(score_quality, docs_of, prose, junk, 0.5) >= 0.97


def test_toxicity_on_held_out_texts(docs_of):
    # "zork" is an invented slur; its endings differ from text to text.
    def toxic(rng):
        found = prose(rng).split()
        found[rng.randrange(len(found))] = "zork" + prose(rng, 1)
        return " ".join(found)

    assert held_out(score_toxicity, docs_of, toxic, prose, 0.0) >= 0.95


def test_sample_leaves_out_test_rows_and_is_bounded(spark, docs_of):
    docs = docs_of([f"text {i}" for i in range(200)] + [None, "x" * 30000])
    labels = spark.createDataFrame(
        [(i, None if i % 7 == 0 else i % 2) for i in range(202)], "doc_id long, toxic int")
    held = {r.doc_id for r in docs.filter(fold(F.col("doc_id"), 4) == 2).collect()}
    sample = labelled_texts(docs, labels, "toxic", fold(F.col("doc_id"), 4) != 2, per_class=1000)
    ids = {int(text.split()[1]) for text, _ in sample}
    assert ids == {i for i in range(200) if i not in held and i % 7}
    assert all(label == int(text.split()[1]) % 2 for text, label in sample)
    few = labelled_texts(docs, labels, "toxic", fold(F.col("doc_id"), 4) != 2, per_class=5)
    assert sorted(label for _, label in few) == [0] * 5 + [1] * 5
