"""Explicit schemas of the catalog's landed tables and a reader for a folder of them.

Every table is read with its declared schema, so a scan never infers types and column
pruning and filter pushdown reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from vitrine.sources import storage

REF_LINES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("list_name", T.StringType()),
    T.StructField("line", T.StringType()),
])

FETCH_RESPONSES = T.StructType([
    T.StructField("request_seq", T.LongType()),
    T.StructField("requested_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

STAGED_RECORDS = T.StructType([
    T.StructField("line_seq", T.LongType()),
    T.StructField("batch", T.IntegerType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line", T.StringType()),
])

LOADED_IDS = T.StructType([T.StructField("id", T.StringType())])

CATEGORY_LIST = T.StructType([
    T.StructField("pos", T.IntegerType()),
    T.StructField("entry", T.StringType()),
])

CATALOG_PAGES = T.StructType([
    T.StructField("category_id", T.LongType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("region_rank", T.IntegerType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

CATEGORY_LOOKUPS = T.StructType([
    T.StructField("lookup_id", T.LongType()),
    T.StructField("category_id", T.LongType()),
    T.StructField("name", T.StringType()),
])

ITEM_EMBEDDINGS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
])

LOADED_PRODUCTS = T.StructType([
    T.StructField("load_id", T.LongType()),
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("supplier", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("price", T.LongType()),
    T.StructField("sale_price", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("feedbacks", T.LongType()),
    T.StructField("category_id", T.LongType()),
    T.StructField("category_parent_id", T.LongType()),
    T.StructField("shard", T.IntegerType()),
])

ID_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("cnt", T.IntegerType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "ref_lines": REF_LINES,
    "fetch_responses": FETCH_RESPONSES,
    "staged_records": STAGED_RECORDS,
    "loaded_ids": LOADED_IDS,
    "category_list": CATEGORY_LIST,
    "catalog_pages": CATALOG_PAGES,
    "category_lookups": CATEGORY_LOOKUPS,
    "item_embeddings": ITEM_EMBEDDINGS,
    "loaded_products": LOADED_PRODUCTS,
    "id_requests": ID_REQUESTS,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landed table (a file or a folder of files) with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_stream_table(spark: SparkSession, folder: str, name: str, **options: str) -> DataFrame:
    """Read one landed table as a stream of new files, with its declared schema.

    A table that is a folder is watched itself, and all its files belong to the table.  Else
    ``folder`` is watched for files named like the table, so that one landing folder can feed
    several streams.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    own = table_path(folder, name)
    if storage.is_dir(spark, own):
        folder = own
    else:
        reader = reader.option("pathGlobFilter", f"{name}.parquet")
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.parquet(folder)
