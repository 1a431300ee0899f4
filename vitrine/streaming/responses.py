"""Resolve fetch winners continuously while responses land.

The winner of a (request_seq, source) group is an aggregate (smallest succeeding attempt,
then earliest fetch, then smallest body), so Structured Streaming keeps it as aggregation
state: a late row with a smaller attempt replaces the stored winner, repeats change nothing.
Each micro-batch upserts the changed groups into a winners table keyed by request and source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.operators.responses import EMPTY_OBJECT, object_text, succeeded
from vitrine.session import configure, work_dir
from vitrine.sources.tables import read_stream_table
from vitrine.sources.upsert import UpsertTable

WINNER_SCHEMA = T.StructType([
    T.StructField("request_seq", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("requested_id", T.LongType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("body", T.StringType()),
])


def winners_stream(responses: DataFrame) -> DataFrame:
    flagged = responses.withColumn("_ok", succeeded())
    win = F.min(F.when(F.col("_ok"), F.struct("attempt", "fetched_at", "body")))
    agg = flagged.groupBy("request_seq", "source").agg(
        F.min("requested_id").alias("requested_id"), win.alias("_w"))
    return agg.select(
        "request_seq", "source", "requested_id", F.col("_w.attempt").alias("attempt"),
        F.coalesce(object_text(F.col("_w.body")), F.lit(EMPTY_OBJECT)).alias("body"))


def run_stream_resolution(spark: SparkSession, tables: str, folder: str,
                          **source_options: str) -> UpsertTable:
    """Resolve the responses available now into ``folder``; restartable from its checkpoint."""
    configure(spark)
    table = UpsertTable(spark, f"{folder}/winners", ["request_seq", "source"], WINNER_SCHEMA)
    stream = winners_stream(read_stream_table(spark, tables, "fetch_responses", **source_options))
    query = (stream.writeStream.outputMode("update")
             .foreachBatch(lambda df, epoch: table.write(df, epoch))
             .option("checkpointLocation", f"{folder}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return table


def stream_resolve_responses(spark: SparkSession, tables: str) -> DataFrame:
    """Winners table after streaming every landed response."""
    return run_stream_resolution(spark, tables, work_dir(spark, "stream-responses")).read()
