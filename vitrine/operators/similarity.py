"""Nearest products by cosine similarity of their embeddings.

The similarity of every query to every candidate is computed tile by tile: rows are cut into
groups holding at most ``tile`` queries and ``tile`` candidates, each group computes dense
matrix products with NumPy (``applyInPandas``, Arrow batches) and emits only its best ``k``
neighbours per query.  A final window keeps the best ``k`` over all tiles.  No group holds more
than two tiles of vectors, whatever the data, and no pair list is ever materialised.

* ``exact_neighbours`` compares every pair of tiles once; a tile answers both of its sides.
* ``approximate_neighbours`` first clusters the vectors (Spark ML k-means); a query is compared
  only with the candidates of its ``probes`` nearest clusters.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark import cloudpickle
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

NEIGHBOUR_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("neighbor_id", T.LongType()),
    T.StructField("similarity", T.DoubleType()),
])

# Most queries, and most candidates, of a tile: some 20 MB of vectors with 32 dimensions.
LARGEST_TILE = 65_536
# Clusters of the approximate search, unless asked for otherwise.
MOST_CLUSTERS = 50
# Rows and columns of the similarity matrix computed at once, which fit a processor's cache, and the
# pairs measured exactly at once.
PIECE = (512, 2048)
# Similarities of a row whose maximum is looked at before they are looked at one by one.
STRETCH = 128
PAIRS_AT_ONCE = 100_000

# The tile kernel runs in Python workers; ship it with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def unit_vectors(embeddings: DataFrame, id_col: str = "id", vec_col: str = "embedding") -> DataFrame:
    """One unit-length vector per id: the element-wise mean of its vectors, then normalised.

    The mean is an aggregate per (id, position), so an id with many vectors is combined on the
    map side.  Ids whose mean is the zero vector (no direction) are dropped.
    """
    elems = embeddings.filter(F.col(vec_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.posexplode(vec_col).alias("pos", "x"))
    means = elems.groupBy("id", "pos").agg(F.avg(F.col("x").cast("double")).alias("x"))
    vecs = means.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("pos", "x"))).alias("p"))
    vec = F.transform("p", lambda e: e["x"])
    norm = F.sqrt(F.aggregate(vec, F.lit(0.0), lambda acc, x: acc + x * x))
    out = vecs.select("id", vec.alias("v"), norm.alias("n")).filter(F.col("n") > 0)
    return out.select("id", F.transform("v", lambda x: x / F.col("n")).alias("vec"))


class _Best:
    """The best ``k`` neighbours found so far for each vector of a block."""

    def __init__(self, vecs: np.ndarray, ids: np.ndarray, k: int):
        self.vecs, self.ids, self.k = vecs, ids, k
        self.sims = np.full((len(ids), k), -np.inf)
        self.near = np.full((len(ids), k), np.iinfo(np.int64).max)
        # Below this a similarity in single precision is surely too low; rounding is allowed for.
        self.bar = np.full(len(ids), -np.inf, dtype=np.float32)
        self.slack = (vecs.shape[1] + 8) * 2.0 ** -22

    def look(self, start: int, rough: np.ndarray, other: _Best, other_start: int) -> None:
        """Take what is good enough from ``rough``: similarities of own rows to other rows, from both starts."""
        bar = self.bar[start:start + len(rough)]
        if rough.shape[1] > self.k and np.isneginf(bar).any():
            kth = np.partition(rough, -self.k, axis=1)[:, -self.k]
            bar = np.maximum(bar, kth - np.float32(2 * self.slack))
        bar = np.maximum(bar, np.float32(-2))
        width = STRETCH if rough.shape[1] % STRETCH == 0 else rough.shape[1]
        stretches = rough.reshape(len(rough), -1, width)
        row, stretch = np.nonzero(stretches.max(axis=2) >= bar[:, None])
        hit, place = np.nonzero(stretches[row, stretch] >= bar[row, None])
        r, c = row[hit] + start, stretch[hit] * width + place + other_start
        for i in range(0, len(r), PAIRS_AT_ONCE):
            self._take(r[i:i + PAIRS_AT_ONCE], c[i:i + PAIRS_AT_ONCE], other)

    def _take(self, r: np.ndarray, c: np.ndarray, other: _Best) -> None:
        """Measure pairs in double precision and merge them in; of equal similarities the smaller id wins."""
        sims = np.einsum("ij,ij->i", self.vecs[r], other.vecs[c])
        rows, place = np.unique(r, return_inverse=True)
        place = np.concatenate([place, np.repeat(np.arange(len(rows)), self.k)])
        sims = np.concatenate([sims, self.sims[rows].ravel()])
        near = np.concatenate([other.ids[c], self.near[rows].ravel()])
        order = np.lexsort((near, -sims, place))
        first = np.searchsorted(place[order], np.arange(len(rows)))
        best = order[first[:, None] + np.arange(self.k)]
        self.sims[rows], self.near[rows] = sims[best], near[best]
        self.bar[rows] = self.sims[rows, -1] - self.slack

    def frame(self) -> pd.DataFrame:
        row, rank = np.nonzero(np.isfinite(self.sims))
        return pd.DataFrame({
            "id": self.ids[row], "neighbor_id": self.near[row, rank], "similarity": self.sims[row, rank]})


def _kernel(k: int, both: bool):
    """Compare the queries of a tile with its candidates, a piece of the similarity matrix at a time.

    The pieces are computed in single precision, which only rules pairs out.  With ``both``, a tile of
    two different blocks answers the candidates' side as well: (a, b) covers (b, a).
    """
    def run(key, pdf):
        sides = []
        for side in (0, 1):
            part = pdf[pdf["_side"] == side].sort_values("id")
            if part.empty:
                return pd.DataFrame(columns=["id", "neighbor_id", "similarity"])
            sides.append(_Best(np.stack(part["vec"].to_numpy()).astype(np.float64),
                               part["id"].to_numpy(dtype=np.int64), k))
        q, c = sides
        mutual = both and key[0] != key[1]
        rough_q, rough_c = q.vecs.astype(np.float32), c.vecs.astype(np.float32)
        own = np.minimum(np.searchsorted(c.ids, q.ids), len(c.ids) - 1)
        own[c.ids[own] != q.ids] = -1
        for i in range(0, len(q.ids), PIECE[0]):
            for j in range(0, len(c.ids), PIECE[1]):
                rough = rough_q[i:i + PIECE[0]] @ rough_c[j:j + PIECE[1]].T
                at = own[i:i + PIECE[0]] - j
                same = np.flatnonzero((at >= 0) & (at < rough.shape[1]) & (own[i:i + PIECE[0]] >= 0))
                rough[same, at[same]] = -np.inf
                q.look(i, rough, c, j)
                if mutual:
                    c.look(j, rough.T, q, i)
        return pd.concat([q.frame(), c.frame()]) if mutual else q.frame()

    return run


def _best(candidates: DataFrame, k: int) -> DataFrame:
    w = Window.partitionBy("id").orderBy(F.desc("similarity"), F.asc("neighbor_id"))
    ranked = candidates.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.filter(F.col("rank") <= k).select("id", "rank", "neighbor_id", "similarity")


def tile_size(n: int) -> int:
    """Tiles as large as memory allows, but some for the cores to share where the table is small."""
    return min(LARGEST_TILE, max(1024, math.ceil(n / 8)))


def exact_neighbours(vectors: DataFrame, k: int = 5, tile: int | None = None) -> DataFrame:
    """The ``k`` most similar other ids of every id (ties: smaller neighbour id first).

    Each vector is copied once per block of ``tile`` vectors, ``tile_size`` unless given.
    """
    n = vectors.count()
    tile = tile or tile_size(n)
    blocks = max(1, math.ceil(n / tile))
    b = F.pmod(F.xxhash64("id"), F.lit(blocks))
    # Only tiles (qb <= cb) are computed; each answers both of its sides.
    queries = vectors.select("id", "vec", b.alias("qb"),
                             F.explode(F.sequence(b, F.lit(blocks - 1))).alias("cb"),
                             F.lit(0).alias("_side"))
    cands = vectors.select("id", "vec", F.explode(F.sequence(F.lit(0), b)).alias("qb"),
                           b.alias("cb"), F.lit(1).alias("_side"))
    dealt = queries.unionByName(cands).repartition(blocks * (blocks + 1) // 2, "qb", "cb")
    return _best(dealt.groupBy("qb", "cb").applyInPandas(_kernel(k, both=True), NEIGHBOUR_SCHEMA), k)


def _assign_clusters(vectors: DataFrame, centres: np.ndarray, homes: int,
                     probes: int) -> DataFrame:
    """Per vector: its ``homes`` and ``probes`` nearest clusters by dot product.

    The centre matrix (clusters x dimensions, a few MB at most) travels with the task; each
    Arrow batch of vectors is scored against it with one matrix product.
    """
    schema = T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("vec", T.ArrayType(T.DoubleType())),
        T.StructField("home", T.ArrayType(T.IntegerType())),
        T.StructField("probe", T.ArrayType(T.IntegerType())),
    ])

    def run(batches):
        for pdf in batches:
            if pdf.empty:
                yield pd.DataFrame({"id": [], "vec": [], "home": [], "probe": []})
                continue
            m = np.stack(pdf["vec"].to_numpy()).astype(np.float64)
            order = np.argsort(-(m @ centres.T), axis=1, kind="stable")
            yield pd.DataFrame({
                "id": pdf["id"].to_numpy(),
                "vec": list(m),
                "home": [row[:homes].astype(np.int32) for row in order],
                "probe": [row[:probes].astype(np.int32) for row in order],
            })

    return vectors.select("id", "vec").mapInPandas(run, schema)


def approximate_neighbours(vectors: DataFrame, k: int = 5, clusters: int | None = None,
                           probes: int | None = None, homes: int = 1, tile: int = LARGEST_TILE,
                           seed: int = 7) -> DataFrame:
    """Approximately the ``k`` most similar ids, searching the ``probes`` nearest clusters.

    Each candidate is stored in its ``homes`` nearest clusters and each query probes its
    ``probes`` nearest ones.  Similarities are exact for the pairs returned.  By default there
    are ``c = sqrt(n)`` clusters, but at most 50, and ``3 * sqrt(c)`` are probed.  A query is copied
    to each cluster it probes, so with that limit the rows moved grow no faster than the table, and
    the share of the table searched does not shrink until near vectors are missed.
    """
    spark = vectors.sparkSession
    n = vectors.count()
    c = clusters or min(MOST_CLUSTERS, max(1, math.isqrt(n)))
    p = min(c, probes or math.ceil(3 * math.sqrt(c)))
    hcount = min(c, homes)
    data = vectors.withColumn("features", array_to_vector("vec"))
    model = KMeans(k=c, seed=seed, featuresCol="features", predictionCol="cluster",
                   distanceMeasure="cosine", maxIter=5).fit(data)
    centres = np.array([np.asarray(v, dtype=np.float64) for v in model.clusterCenters()])
    centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-12)
    placed = _assign_clusters(vectors, centres, hcount, p)
    placed = placed.checkpoint()
    sizes = {r["c"]: r["count"] for r in
             placed.select(F.explode("home").alias("c")).groupBy("c").count().collect()}
    probes_n = {r["c"]: r["count"] for r in
                placed.select(F.explode("probe").alias("c")).groupBy("c").count().collect()}
    ctiles = {cl: max(1, math.ceil(sizes.get(cl, 0) / tile)) for cl in range(c)}
    qtiles = {cl: max(1, math.ceil(probes_n.get(cl, 0) / tile)) for cl in range(c)}
    tiles_df = spark.createDataFrame(
        [(cl, ctiles[cl], qtiles[cl]) for cl in range(c)], "c int, ct int, qt int")
    tiles_df = F.broadcast(tiles_df)
    h = F.xxhash64("id")
    q = placed.select("id", "vec", F.explode("probe").alias("c")).join(tiles_df, "c")
    q = q.select("id", "vec", "c", F.pmod(h, F.col("qt")).alias("qtile"),
                 F.explode(F.sequence(F.lit(0), F.col("ct") - 1)).alias("ctile"),
                 F.lit(0).alias("_side"))
    d = placed.select("id", "vec", F.explode("home").alias("c")).join(tiles_df, "c")
    d = d.select("id", "vec", "c", F.explode(F.sequence(F.lit(0), F.col("qt") - 1)).alias("qtile"),
                 F.pmod(h, F.col("ct")).alias("ctile"), F.lit(1).alias("_side"))
    dealt = q.unionByName(d).repartition(sum(ctiles[cl] * qtiles[cl] for cl in range(c)), "c", "qtile", "ctile")
    found = dealt.groupBy("c", "qtile", "ctile").applyInPandas(_kernel(k, both=False), NEIGHBOUR_SCHEMA)
    if hcount > 1:
        # A candidate stored in several clusters can be found in each of them.
        found = found.dropDuplicates(["id", "neighbor_id"])
    return _best(found, k)
