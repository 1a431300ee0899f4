import math
import random
import re
from collections import Counter

from vitrine.llm import lexical_search
from vitrine.llm.lexical_search import best_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, best):
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    counts = [(doc_id, c) for doc_id, c in counts if c]
    n_docs, n_terms = len(counts), sum(c.total() for _, c in counts)
    df = Counter(term for _, c in counts for term in c)
    found = {}
    for item_id in {i for i, _ in items}:
        scores = []
        for doc_id, c in counts:
            m = 100 - 50 + 50 * c.total() * n_docs // n_terms
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (
                    1000000000 * c[t] // (1000 * c[t] + 20 * m))
                for t in {t for i, text in items if i == item_id for t in terms(text)} if t in c)
            if score > 0:
                scores.append((-score, doc_id))
        scores.sort(key=lambda x: (x[0], x[1] is not None, x[1] or 0))
        for rank, (score, doc_id) in enumerate(scores[:best], 1):
            found[item_id, rank] = (doc_id, -score)
    return found


def test_ranks_equal_brute_force(spark, docs_of, monkeypatch):
    rng = random.Random(4)
    vocabulary = [f"w{int(rng.paretovariate(0.7))}" for _ in range(4000)] + ["Éa", "éA", "x_y", "日本", "ÄB"]
    texts = [" ".join(rng.choices(vocabulary, k=int(rng.paretovariate(0.8)) + 3)[:3000]) for _ in range(700)]
    odd = [None, "", " \n.,", "W1 w1", "W1 w1", "a\x00b\x7fc", "ÉA éa", texts[5], texts[5]]
    docs = [(3 * i % 1013, text) for i, text in enumerate(texts + odd)] + [(None, texts[5]), (7, texts[5])]
    items = [(k, " ".join(rng.choices(vocabulary, k=12))) for k in range(40)] + [
        (90, None), (91, "..."), (92, texts[5]), (93, "nowhere"), (94, "w1"), (94, "w2 w1"), (None, "w3 Éa"),
        (95, texts[7]), (95, texts[7])]
    table = spark.createDataFrame(
        [(i, text, 1, 2) for i, text in items], "item_id long, text string, score int, term int")
    want = brute_force(docs, items, 50)
    for segment, block in ((lexical_search.SEGMENT_POSTINGS, lexical_search.BLOCK_TERMS), (3000, 100)):
        monkeypatch.setattr(lexical_search, "SEGMENT_POSTINGS", segment)
        monkeypatch.setattr(lexical_search, "BLOCK_TERMS", block)
        got = best_documents(docs_of(docs), table).collect()
        assert {(r.item_id, r["rank"]): (r.doc_id, r.score) for r in got} == want
        assert len(got) == len(want)
    assert best_documents(docs_of(docs).limit(0), table).count() == 0
    assert best_documents(docs_of(docs), table.limit(0)).count() == 0


def test_strata_out_of_reach_are_skipped(spark, docs_of, monkeypatch):
    """One long text of the rare term is far better than all others, so their strata stay closed."""
    seen = []
    spread = lexical_search._spread
    monkeypatch.setattr(lexical_search, "BEST", 1)
    monkeypatch.setattr(lexical_search, "_spread", lambda a, b: seen.append(int(b.sum())) or spread(a, b))
    import numpy as np
    import pyarrow as pa
    n = 5000
    rows = pa.table({
        "doc_id": pa.array(range(n), pa.int64()), "n": pa.array([10 + k for k in range(n)], pa.int64()),
        "terms": pa.array([["b"]] * (n - 1) + [["a", "b"]]), "tfs": pa.array([[1]] * (n - 1) + [[9, 9]])})
    segment = lexical_search.Segment(rows, pa.array(["a", "b"]), n, n * 100)
    found, scores = segment.best(np.array([0, 1]), np.array([9000, 1]))
    assert found[np.argmax(scores)] == n - 1
    assert sum(seen[1:]) < 100
