"""Maintain the discovered product-id set while catalog pages land as a stream.

Page results are an aggregate per (category_id, page) over its region rows, kept as streaming
state, so a fallback row that arrives after its empty primary row still decides the page.
Each micro-batch upserts the changed page results and then the ids those pages list (or used
to list), each id with the earliest fetch time of a deciding row that lists it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.operators.catalog import page_outcomes, resolve_pages
from vitrine.session import configure, work_dir
from vitrine.sources.tables import read_stream_table
from vitrine.sources.upsert import UpsertTable

PAGE_SCHEMA = T.StructType([
    T.StructField("category_id", T.LongType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("ids", T.ArrayType(T.LongType())),
    T.StructField("success", T.BooleanType()),
    T.StructField("region_rank", T.IntegerType()),
    T.StructField("decided_at", T.TimestampType()),
])
ID_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("first_seen", T.TimestampType()),
    T.StructField("listed", T.BooleanType()),
])


def run_stream_discovery(spark: SparkSession, tables: str, folder: str,
                         **source_options: str) -> UpsertTable:
    configure(spark)
    pages = UpsertTable(spark, f"{folder}/pages", ["category_id", "page"], PAGE_SCHEMA)
    ids = UpsertTable(spark, f"{folder}/ids", ["id"], ID_SCHEMA)

    def apply(changed: DataFrame, epoch: int) -> None:
        pages.write(changed, epoch)
        new = pages.written(epoch)
        before = pages.read(before=epoch).join(new.select("category_id", "page"),
                                               ["category_id", "page"], "left_semi")
        touched = before.select(F.explode("ids").alias("id")).unionByName(
            new.select(F.explode("ids").alias("id"))).distinct()
        current = pages.read().select("decided_at", F.explode("ids").alias("id"))
        seen = current.join(touched, "id", "left_semi").groupBy("id").agg(
            F.min("decided_at").alias("first_seen"))
        update = touched.join(seen, "id", "left").select(
            "id", "first_seen", F.col("first_seen").isNotNull().alias("listed"))
        ids.write(update, epoch)

    stream = resolve_pages(page_outcomes(read_stream_table(spark, tables, "catalog_pages", **source_options)))
    query = (stream.writeStream.outputMode("update").foreachBatch(apply)
             .option("checkpointLocation", f"{folder}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return ids


def stream_discover_ids(spark: SparkSession, tables: str) -> DataFrame:
    """The discovered id set with first-seen times after streaming every landed page."""
    table = run_stream_discovery(spark, tables, work_dir(spark, "stream-discovery"))
    return table.read().filter(F.col("listed")).select("id", "first_seen")
