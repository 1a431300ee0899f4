import functools
import operator
import random

import numpy as np
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from vitrine.llm.components import components
from vitrine.llm.simhash import (
    anchor_copies, close_fingerprints, fingerprint, near_duplicates, without_near_duplicates)


def groups(values, linked):
    """The smallest member that each value can reach, by comparing all pairs."""
    root = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if linked(a, b) and root[b] < root[a]:
                    root[a], changed = root[b], True
    return root


def test_fingerprint_is_the_majority_of_each_bit():
    words = "the cat Sat on É mat\x0b the cat sat".split()
    lower = ["the", "cat", "sat", "on", "É", "mat", "the", "cat", "sat"]
    hashes = [xxh64_intdigest(" ".join(lower[i:i + 3]), 42) for i in range(len(words) - 2)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert fingerprint("\tthe cat Sat on É mat\x0b the cat sat\n".encode(), 3) % (1 << 64) == want
    assert fingerprint(b"One  two", 3) % (1 << 64) == xxh64_intdigest("one two", 42)
    assert fingerprint(b" \n", 3) == 0


def test_links_reach_exactly_the_fingerprints_within_two_bits(spark):
    rng = random.Random(5)
    values = {0, -1, 1, 3, 7, -(1 << 63), 1 << 62}
    for _ in range(12):
        centre = rng.getrandbits(64) - (1 << 63)
        for _ in range(9):
            x = centre % (1 << 64)
            for bit in rng.sample(range(64), rng.randint(0, 4)):
                x ^= 1 << bit
            values.add(x - (1 << 64) if x >> 63 else x)
    near = lambda a, b: ((a ^ b) % (1 << 64)).bit_count() <= 2
    links = close_fingerprints(spark.createDataFrame([(v,) for v in values], "fingerprint long"))
    assert all(near(r.a, r.b) for r in links.collect())
    found = {r.vertex: r.root for r in components(links).collect()}
    assert {v: found.get(v, v) for v in values} == groups(values, near)


def test_anchors_are_all_code_words_within_two_bits():
    rng = random.Random(8)
    words = [0, 1, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(200))]
    anchors, own = anchor_copies(np.array(words, np.uint64))
    copies = {(int(w), int(a)) for a, w in zip(anchors, own)}
    assert len(copies) == len(own) <= 33 * len(words)

    def check(word):
        """XOR of the places of the set bits, which is 0 for code words."""
        return functools.reduce(operator.xor, (place for place in range(64) if word >> place & 1), 0)

    for word in words:
        near = [word, *(word ^ 1 << i for i in range(64)), *(word ^ 1 << i ^ 1 << j for i in range(64) for j in range(i))]
        assert {a for w, a in copies if w == word} == {a for a in near if check(a) == 0}


def test_components_of_long_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 180)] + [(5, 5), (300, 300)]
    found = {r.vertex: r.root for r in components(
        spark.createDataFrame(edges + edges[::-3], "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(61), 0), **dict.fromkeys(range(100, 180), 100)}


def test_near_duplicates_of_odd_texts(docs_of):
    long = " ".join(f"w{i}" for i in range(400))
    texts = [None, long, "", long, " \n", long.upper(), "other words here now", "x" * 9000, long + " w9"]
    rows = {r.doc_id: r for r in near_duplicates(docs_of(texts)).collect()}
    prints = {i: fingerprint((t or "").encode(), 3) for i, t in enumerate(texts)}
    assert {i: r.fingerprint for i, r in rows.items()} == prints
    near = lambda a, b: ((prints[a] ^ prints[b]) % (1 << 64)).bit_count() <= 2
    want = groups(list(range(len(texts))), near)
    assert {i: r.component_id for i, r in rows.items()} == want
    kept = without_near_duplicates(docs_of(texts))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want.values()))
    assert kept.columns == docs_of(texts).columns
    # Texts count, not ids: a repeated id with a text of its own stays, a copy without an id goes.
    odd = docs_of(["same words here", "same words here"]).unionByName(
        docs_of(["", "a text of its own"]).filter("doc_id = 1")).unionByName(
        docs_of(["same words here"]).withColumn("doc_id", F.lit(None).cast("long")))
    assert sorted((r.doc_id, r.text) for r in without_near_duplicates(odd).collect()) == [
        (0, "same words here"), (1, "a text of its own")]
    twice = docs_of([(3, long), (3, long), (None, "no id"), (None, "no id"), (None, long)])
    assert sorted((r.doc_id or 0, r.text) for r in without_near_duplicates(twice).collect()) == [
        (0, "no id"), (3, long)]
    assert near_duplicates(docs_of(texts).limit(0)).count() == 0
