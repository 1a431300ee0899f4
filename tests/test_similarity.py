import numpy as np
from pyspark.sql import functions as F

from vitrine.operators import similarity as SIM
from vitrine.session import configure
from vitrine.sources.tables import read_table


def _brute(vectors, k=5):
    ids = np.array([v[0] for v in vectors])
    m = np.array([v[1] for v in vectors], dtype=np.float64)
    sims = m @ m.T
    out = {}
    for i, a in enumerate(ids):
        cand = [(-sims[i, j], ids[j]) for j in range(len(ids)) if ids[j] != a]
        cand.sort()
        out[a] = [(int(b), -s) for s, b in cand[:k]]
    return out


def test_exact_and_approximate_neighbours(spark, tables):
    configure(spark)
    vecs = SIM.unit_vectors(read_table(spark, tables, "item_embeddings")).checkpoint()
    expected = _brute([(r.id, r.vec) for r in vecs.collect()])
    exact = {}
    for r in SIM.exact_neighbours(vecs, k=5, tile=64).collect():
        exact.setdefault(r.id, []).append((r.rank, r.neighbor_id, r.similarity))
    for a, want in expected.items():
        got = sorted(exact[a])
        assert [g[1] for g in got] == [w[0] for w in want]
        assert np.allclose([g[2] for g in got], [w[1] for w in want])
    approx = SIM.approximate_neighbours(vecs, k=5, tile=64).collect()
    pairs = {(r.id, r.neighbor_id) for r in approx}
    want_pairs = {(a, b) for a, lst in expected.items() for b, _ in lst}
    assert len(pairs & want_pairs) >= 0.9 * len(want_pairs)
    per_id = {}
    for r in approx:
        per_id[r.id] = per_id.get(r.id, 0) + 1
    assert all(n == 5 for n in per_id.values()) and len(per_id) == len(expected)


def test_mean_of_repeated_vectors(spark):
    configure(spark)
    df = spark.createDataFrame([(1, [1.0, 0.0]), (1, [0.0, 1.0]), (2, None), (3, [0.0, 0.0])],
                               "id long, embedding array<float>")
    rows = {r.id: r.vec for r in SIM.unit_vectors(df).collect()}
    assert list(rows) == [1]
    assert np.allclose(rows[1], [2 ** -0.5, 2 ** -0.5])


def _spread(spark, n, dims=8):
    rng = np.random.default_rng(5)
    m = rng.standard_normal((n, dims))
    m /= np.linalg.norm(m, axis=1, keepdims=True)
    # Made up for the test: some vectors repeat, so that similarities tie.
    m[n // 2:n // 2 + 40] = m[:40]
    m[n - 30:] = m[0]
    return spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(m)], "id long, vec array<double>"), m


def test_large_tables_are_cut_into_few_blocks():
    assert 2_000_000 / SIM.tile_size(2_000_000) < 32
    assert SIM.tile_size(100_000_000) == SIM.tile_size(2_000_000)


def test_default_tiles_rank_ties_by_id(spark):
    configure(spark)
    vecs, m = _spread(spark, 9000)
    got = {}
    for r in SIM.exact_neighbours(vecs, k=5).orderBy("id", "rank").collect():
        got.setdefault(r.id, []).append(r.neighbor_id)
    assert len(got) == 9000
    for a in [0, 1, 39, 4500, 4539, 8970, 8999, *range(100, 9000, 97)]:
        sims = np.round(m @ m[a], 12)
        sims[a] = -2
        assert got[a] == np.lexsort((np.arange(9000), -sims))[:5].tolist()


def test_default_search_probes_a_bounded_number_of_clusters(spark, monkeypatch):
    configure(spark)
    vecs, _ = _spread(spark, 9000)
    seen = []
    assign = SIM._assign_clusters

    def watch(vectors, centres, homes, probes):
        seen.append((len(centres), probes))
        return assign(vectors, centres, homes, probes)

    monkeypatch.setattr(SIM, "_assign_clusters", watch)
    approx = {(r.id, r.neighbor_id) for r in SIM.approximate_neighbours(vecs).collect()}
    exact = {(r.id, r.neighbor_id) for r in SIM.exact_neighbours(vecs).collect()}
    assert seen[0][0] <= 50 and seen[0][1] <= 22
    assert len(approx & exact) >= 0.9 * len(exact)
