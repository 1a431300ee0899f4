import random

import numpy as np

from vitrine.llm.decontamination import ItemIndex, leaked_items, without_leaks

#: Invented test items.
ITEMS = [
    (1, "Which river runs past the old mill near the harbour of the town? The narrow Elsbach does so."),
    (2, "Name the metal that melts in a warm hand on a summer day. Gallium melts there."),
    (3, "Short one"), (4, None), (5, " "), (6, "Short one"),
    (7, "How many moons does the red planet have in all, as seen from here? Two."),
]
FILL = "on a day the old town had a warm river and two moons in the hand of a planet ".split()


def test_candidates_equal_scoring_every_item():
    rng = random.Random(1)
    vocabulary = [f"w{i}" for i in range(60)]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(3, 12)))) for i in range(90)]
    index = ItemIndex(items)
    assert sum(len(group.items) for group in index.groups) == 90 and len(index.groups) > 1
    for _ in range(100):
        terms = set(rng.sample(range(-1, len(index.terms)), 15))
        for group in index.groups:
            scores = {}
            own = sorted(terms & group.postings.keys())
            for term in own:
                for item, weight in zip(*group.postings[term]):
                    scores[item] = scores.get(item, 0) + weight
            want = {i for i, s in scores.items() if s >= 0.5}
            assert set(group.candidates(np.array(own, int), 0.5)) == want


def test_a_long_item_changes_no_other_match():
    rng = random.Random(3)
    question, answer = ITEMS[0][1].split("?")
    apart = f"{question}? {' '.join(rng.choices(FILL, k=5000))} {answer}"
    long_item = (9, " ".join(f"v{rng.randrange(3000)}" for _ in range(20000)))
    for items in (ITEMS, [*ITEMS, long_item]):
        index = ItemIndex(items)
        assert index.matches(apart) == []
        assert [match[0] for match in index.matches(f"{apart} {ITEMS[0][1]}")] == [1]


def test_most_items_with_a_changed_word_are_found(spark, tables):
    items = [tuple(r) for r in spark.read.parquet(f"{tables}/benchmark.parquet").select("item_id", "text").collect()]
    index, rng, hits, cases = ItemIndex(items), random.Random(4), 0, 0
    for item_id, text in items:
        for _ in range(10):
            changed = text.split(" ")
            k = rng.randrange(len(changed))
            changed[k] = "other" + "".join(c for c in changed[k] if c in ".?!\n")
            noise = " ".join(rng.choices(FILL, k=60))
            hits += any(match[0] == item_id for match in index.matches(f"{noise}. {' '.join(changed)} {noise}"))
            cases += 1
    assert hits / cases >= 0.9


def test_finds_whole_items_only(spark, docs_of):
    rng = random.Random(2)
    noise = lambda n: " ".join(rng.choices(FILL, k=n))
    items = dict(ITEMS)
    texts = [
        None, "", f"{noise(333)} {items[1]} {noise(40)}", items[2].upper().replace(" ", "\n"), noise(5000),
        items[1].split("?")[0], f"{noise(19)} {items[7]} {noise(3000)} {items[2]}", "a short one here",
        "The narrow Elsbach does so. Gallium melts there.", items[2],
    ]
    docs = docs_of(texts)
    benchmark = spark.createDataFrame([(i, t, 0.5) for i, t in ITEMS], "item_id long, text string, score double")
    found = {(r.doc_id, r.item_id) for r in leaked_items(docs, benchmark).collect()}
    assert found == {(2, 1), (3, 2), (6, 7), (6, 2), (7, 3), (7, 6), (9, 2)}
    assert sorted(leaked_items(docs, benchmark, max_chars=90).collect()) == sorted(
        leaked_items(docs, benchmark).collect())
    clean = without_leaks(docs, benchmark)
    assert clean.columns == docs.columns and {r.doc_id for r in clean.collect()} == {0, 1, 4, 5, 8}
    # Rows are judged by their own text: null and repeated ids.
    rows = [(None, items[2]), (None, "clean"), (5, items[7]), (5, "clean too")]
    left = without_leaks(docs_of(rows), benchmark, max_chars=90).collect()
    assert {(r.doc_id, r.text) for r in left} == {(None, "clean"), (5, "clean too")}
    # More characters of items than one index takes: a made-up item of 6 million that no text holds.
    large = benchmark.unionByName(benchmark.limit(1).selectExpr(
        "8L as item_id", "repeat('zz ', 2000000) as text", "score"))
    assert {(r.doc_id, r.item_id) for r in leaked_items(docs, large).collect()} == found
    assert leaked_items(docs, benchmark.limit(0)).count() == leaked_items(docs.limit(0), benchmark).count() == 0
