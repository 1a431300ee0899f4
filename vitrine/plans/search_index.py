"""Search-index jobs: index documents, text embeddings and similar-product neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.operators import catalog as K
from vitrine.operators import records as R
from vitrine.operators import similarity as SIM
from vitrine.operators.embedding import embed_text
from vitrine.operators.staging import keep_last
from vitrine.operators.text_search import search
from vitrine.session import configure, work_dir
from vitrine.sources.tables import read_table

INDEX_DOC_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("text_index", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("feedbacks", T.LongType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
])


def index_text():
    """Name, brand, supplier and description joined by newlines; '' when all are null."""
    return F.concat_ws("\n", "name", "brand", "supplier", "description")


def latest_records(spark: SparkSession, tables: str) -> DataFrame:
    """The record with the greatest line position per distinct product id."""
    configure(spark)
    records = R.assemble_products(read_table(spark, tables, "ref_lines"),
                                  read_table(spark, tables, "fetch_responses"))
    cols = ["id", "seq", "name", "brand", "supplier", "description", "price", "rating",
            "feedbacks", "category_id"]
    return keep_last(records.filter(F.col("id").isNotNull()).select(*cols), keys=("id",),
                     order_col="seq")


def index_documents(spark: SparkSession, tables: str) -> DataFrame:
    latest = latest_records(spark, tables)
    cats = K.categories_from_entries(read_table(spark, tables, "category_list"))
    names = cats.groupBy("id").agg(F.min_by("name", "pos").alias("category"))
    emb = read_table(spark, tables, "item_embeddings").filter(F.col("embedding").isNotNull())
    one = emb.groupBy("id").agg(F.max("embedding").alias("embedding"))
    docs = latest.join(names, latest["category_id"] == names["id"], "left").drop(names["id"])
    docs = docs.join(one, "id", "left")
    return docs.select(
        "id", index_text().alias("text_index"), "brand", "category",
        F.col("price").cast("double").alias("price"), "rating", "feedbacks", "embedding")


def build_index_docs(spark: SparkSession, tables: str) -> DataFrame:
    """Search documents per product, written as a Parquet table for the indexer."""
    path = work_dir(spark, "index-docs") + "/documents"
    index_documents(spark, tables).write.mode("overwrite").parquet(path)
    return spark.read.schema(INDEX_DOC_SCHEMA).parquet(path)


def embed_index_text(spark: SparkSession, tables: str) -> DataFrame:
    """A hashed TF-IDF embedding (unit length) of each search document's text."""
    latest = latest_records(spark, tables).select("id", index_text().alias("text_index"))
    return embed_text(latest).select("id", "embedding")


def search_products_by_text(spark: SparkSession, tables: str) -> DataFrame:
    """The ten best products for the name of every category lookup, by full-text search."""
    docs = latest_records(spark, tables).select("id", index_text().alias("text_index"))
    return search(docs, read_table(spark, tables, "category_lookups"), "lookup_id", "name")


def nearest_index_docs(spark: SparkSession, tables: str) -> DataFrame:
    """The five most similar other products of each embedded product (exact cosine)."""
    configure(spark)
    vecs = SIM.unit_vectors(read_table(spark, tables, "item_embeddings")).checkpoint()
    return SIM.exact_neighbours(vecs, k=5)


def approx_nearest_index_docs(spark: SparkSession, tables: str) -> DataFrame:
    """Approximately the five most similar products, searching nearby clusters only."""
    configure(spark)
    vecs = SIM.unit_vectors(read_table(spark, tables, "item_embeddings")).checkpoint()
    return SIM.approximate_neighbours(vecs, k=5)


def _index_docs_sql() -> str:
    from vitrine.plans.discovery import CATEGORIES_SQL
    from vitrine.plans.fetching import ASSEMBLED_SQL

    return f"""
WITH a AS ({ASSEMBLED_SQL}),
l AS (SELECT id, arg_max(struct_pack(name := name, brand := brand, supplier := supplier,
                                     description := description, price := price, rating := rating,
                                     feedbacks := feedbacks, category_id := category_id), seq) AS r
      FROM a WHERE id IS NOT NULL GROUP BY id),
c AS (SELECT id, arg_min(name, pos) AS category FROM ({CATEGORIES_SQL}) GROUP BY id),
e AS (SELECT id, max(embedding) AS embedding FROM item_embeddings WHERE embedding IS NOT NULL
      GROUP BY id)
SELECT l.id, concat_ws(chr(10), r.name, r.brand, r.supplier, r.description) AS text_index,
       r.brand, c.category, CAST(r.price AS DOUBLE) AS price, r.rating, r.feedbacks, e.embedding
FROM l LEFT JOIN c ON c.id = r.category_id LEFT JOIN e ON e.id = l.id
"""


INDEX_DOCS_SQL = _index_docs_sql()

TEXT_SEARCH_SQL = rf"""
WITH d AS (SELECT id, list_transform(regexp_extract_all(text_index, '[\p{{L}}\p{{Nd}}]+'), lambda t: lower(t)) AS t
           FROM ({INDEX_DOCS_SQL})),
s AS (SELECT count(*) AS docs, avg(len(t)) AS mean FROM d),
f AS (SELECT id, len(t) AS length, unnest(t) AS term FROM d),
g AS (SELECT id, length, term, count(*) AS f FROM f GROUP BY ALL),
w AS (SELECT id, term, ln(1 + (docs - n + 0.5) / (n + 0.5)) * f * 2.2
                       / (f + 1.2 * (0.25 + 0.75 * length / mean)) AS weight
      FROM g JOIN (SELECT term, count(*) AS n FROM g GROUP BY term) USING (term), s),
q AS (SELECT DISTINCT lookup_id, lower(unnest(regexp_extract_all(name, '[\p{{L}}\p{{Nd}}]+'))) AS term
      FROM category_lookups WHERE name IS NOT NULL),
r AS (SELECT lookup_id, id, round(sum(weight), 6) AS score FROM q JOIN w USING (term) GROUP BY ALL)
SELECT lookup_id, CAST(row_number() OVER b AS INTEGER) AS rank, id, score FROM r
WINDOW b AS (PARTITION BY lookup_id ORDER BY score DESC, id) QUALIFY rank <= 10
"""
