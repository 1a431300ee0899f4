"""Export a set of product ids, ascending, as one JSON array or one decimal per line.

Both forms are written by many tasks: rows are range-partitioned by id and each task writes
its slice, so part files in name order hold the ids in order.  The JSON form puts ``[`` before
the first id, ``,`` after every id but the last and ``]`` after the last; the concatenated
files are one JSON array.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.operators.positions import ordered_positions


@dataclass
class SortedIds:
    ids: DataFrame          # pos, id
    lines_path: str         # one decimal per line
    json_path: str          # one JSON array across the part files
    count: int


def write_sorted_ids(ids: DataFrame, folder: str, id_col: str = "id") -> SortedIds:
    spark = ids.sparkSession
    distinct = ids.select(F.col(id_col).cast("bigint").alias("id")).filter(F.col("id").isNotNull()) \
        .distinct().checkpoint()
    ranked = ordered_positions(distinct, "id", out="pos").select(
        F.col("pos").cast("bigint").alias("pos"), "id").checkpoint()
    n = ranked.count()
    base = folder.rstrip("/")
    lines_path, json_path = f"{base}/ids.txt", f"{base}/ids.json"
    ordered = ranked.repartitionByRange("pos").sortWithinPartitions("pos")
    ordered.select(F.col("id").cast("string").alias("value")).write.mode("overwrite").text(lines_path)
    if n == 0:
        spark.createDataFrame([("[]",)], "value string").coalesce(1).write.mode("overwrite").text(json_path)
    else:
        text = F.concat(
            F.when(F.col("pos") == 0, F.lit("[")).otherwise(F.lit("")),
            F.col("id").cast("string"),
            F.when(F.col("pos") == F.lit(n - 1), F.lit("]")).otherwise(F.lit(",")),
        )
        ordered.select(text.alias("value")).write.mode("overwrite").text(json_path)
    return SortedIds(ranked, lines_path, json_path, n)
