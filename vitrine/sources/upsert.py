"""Keyed upsert tables on plain Parquet, for streaming sinks.

Each micro-batch writes the new values of the keys it changed into its own ``epoch=<n>``
folder (replacing that folder on replay, so a restarted batch writes the same rows once).
Readers take, per key, the row of the latest epoch.  Writes touch only changed keys; reads are
one grouped aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.sources import storage


class UpsertTable:
    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], schema: T.StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.schema = schema

    def write(self, changes: DataFrame, epoch: int) -> None:
        changes.select(*self.schema.names).write.mode("overwrite").parquet(
            f"{self.path}/epoch={epoch}")

    def written(self, epoch: int) -> DataFrame:
        """The rows one epoch wrote."""
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/epoch={epoch}")

    def read(self, before: int | None = None) -> DataFrame:
        """Current rows: the latest written value of every key (only epochs < ``before``)."""
        if not storage.has_data(self.spark, self.path):
            return self.spark.createDataFrame([], self.schema)
        log_schema = T.StructType(self.schema.fields + [T.StructField("epoch", T.LongType())])
        log = self.spark.read.schema(log_schema).parquet(self.path)
        if before is not None:
            log = log.filter(F.col("epoch") < before)
        rest = [c for c in self.schema.names if c not in self.keys]
        latest = log.groupBy(*self.keys).agg(
            F.max_by(F.struct(*rest), "epoch").alias("_v"))
        return latest.select(*self.keys, *[F.col(f"_v.{c}").alias(c) for c in rest])
