"""Products that the marketplace no longer lists, and a loaded dataset without them.

A card response answers for its product if it succeeded and holds a list of products: one with any
product says that it is listed, an empty one that it is gone.  A product is delisted if its latest
answers all say so.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions import json as J
from vitrine.plans.refresh import VersionedDataset
from vitrine.session import configure, work_dir
from vitrine.sources.tables import read_table


def card_answers(responses: DataFrame) -> DataFrame:
    """``(id, fetched_at, listed)`` of every card response that answers for its product."""
    products = J.as_array(J.strict_json("body"), "$.data.products")
    listed = F.when(F.col("status").between(200, 299), F.exists(products, J.is_object))
    return responses.filter(F.col("source") == "card_api").select(
        F.col("requested_id").alias("id"), "fetched_at", J.evaluated_once(listed).alias("listed")).filter(
        "listed is not null")


def delisted_products(loaded: DataFrame, responses: DataFrame) -> DataFrame:
    """``(id, load_id, last_listed, gone_since)`` of the loaded products that are gone.

    Every product's answers are combined before they are shuffled, by id and time, so neither repeated
    responses nor a product with many of them gather in one task."""
    answers = card_answers(responses).groupBy("id", "fetched_at").agg(F.max("listed").alias("listed")).checkpoint()
    last = answers.groupBy("id").agg(
        F.max("fetched_at").alias("last"), F.max(F.when(F.col("listed"), F.col("fetched_at"))).alias("last_listed"))
    gone = last.filter("last_listed is null or last_listed < last").drop("last")
    since = answers.join(gone, "id").filter("last_listed is null or fetched_at > last_listed").groupBy("id").agg(
        F.first("last_listed").alias("last_listed"), F.min("fetched_at").alias("gone_since"))
    products = loaded.groupBy("id").agg(F.max("load_id").alias("load_id"))
    return products.join(since, "id").select("id", "load_id", "last_listed", "gone_since")


def retire_delisted(loaded: DataFrame, responses: DataFrame, dataset: VersionedDataset) -> DataFrame:
    """The delisted products; ``dataset`` gets a new version, with its own ledger, that lacks them."""
    delisted = delisted_products(loaded, responses).checkpoint()
    dataset.replace(loaded.join(delisted, "id", "left_anti").withColumn("change", F.lit("kept")))
    return delisted


def retire_delisted_products(spark: SparkSession, tables: str) -> DataFrame:
    """Takes the products that are no longer listed out of the loaded products; returns them."""
    configure(spark)
    return retire_delisted(read_table(spark, tables, "loaded_products"), read_table(spark, tables, "fetch_responses"),
                           VersionedDataset(spark, work_dir(spark, "retire")))


DELISTED_SQL = """
WITH a AS (
  SELECT requested_id AS id, fetched_at AT TIME ZONE 'UTC' AS seen,
         len(list_filter(json_extract(body, '$.data.products[*]'), lambda x: json_type(x) = 'OBJECT')) > 0 AS listed
  FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS j FROM fetch_responses)
  WHERE source = 'card_api' AND status BETWEEN 200 AND 299 AND json_type(j, '$.data.products') = 'ARRAY'),
l AS (SELECT id, max(seen) AS last, max(seen) FILTER (WHERE listed) AS last_listed FROM a GROUP BY id)
SELECT p.id, load_id, last_listed, min(seen) AS gone_since
FROM (SELECT id, max(load_id) AS load_id FROM loaded_products GROUP BY id) p
JOIN l ON l.id = p.id JOIN a ON a.id = p.id
WHERE last_listed IS NULL OR last_listed < last AND seen > last_listed
GROUP BY ALL
"""
