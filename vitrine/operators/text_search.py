"""Full-text search of many search texts at once, ranked by BM25.

Documents are reduced to the terms that some search text has before anything is counted per
term, and search texts with the same terms are scored once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SATURATION = 1.2
LENGTH_WEIGHT = 0.75


def terms(text: Column) -> Column:
    """Runs of letters and decimal digits, in lower case."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0)), F.lower)


def search(documents: DataFrame, searches: DataFrame, key: str, text: str, k: int = 10) -> DataFrame:
    """``(key, rank, id, score)``: the ``k`` best documents for every row of ``searches``.

    ``documents`` has ``id`` and ``text_index``.  Scores are rounded to 6 decimals; equal ones
    are ranked by the smaller id.  Documents without any of the terms are never listed.
    """
    docs = documents.select("id", terms(F.col("text_index")).alias("terms")).withColumn(
        "length", F.size("terms")).checkpoint()
    count, mean = docs.agg(F.count("*"), F.avg("length")).first()
    wanted = searches.filter(F.col(text).isNotNull()).select(
        key, F.array_sort(F.array_distinct(terms(F.col(text)))).alias("query")).checkpoint()
    queries = wanted.select("query").distinct().select("query", F.explode("query").alias("term"))

    found = docs.select("id", "length", F.explode("terms").alias("term")).join(
        queries.select("term").distinct(), "term", "left_semi").groupBy("term", "id", "length").agg(
        F.count("*").alias("n")).checkpoint()
    spread = found.groupBy("term").agg(F.count("*").alias("spread"))
    rarity = F.log1p((F.lit(count) - F.col("spread") + 0.5) / (F.col("spread") + 0.5))
    damping = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / F.lit(mean or 1.0))
    weights = found.join(spread, "term").select(
        "term", "id", (rarity * F.col("n") * (SATURATION + 1) / (F.col("n") + damping)).alias("weight"))

    scores = queries.join(weights, "term").groupBy("query", "id").agg(F.round(F.sum("weight"), 6).alias("score"))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    top = scores.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    return wanted.join(top, "query").select(key, "rank", "id", "score")
