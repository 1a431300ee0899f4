"""Dense, ordered row positions without a single-task global sort.

A window ``row_number()`` over the whole table runs in one task.  Here rows are dealt out by
ranges of the ordering column and sorted within them, so each part is numbered on its own; a
running sum over the parts' row counts, a table of one row per part and group, gives the
position at which each part starts.  The dealt rows are saved first, so the numbering is the same
every time a task is computed again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.session import checkpoint_root


def numbered_parts(rows: DataFrame, part: Column, by: Sequence[str] = (), out: str = "pos") -> DataFrame:
    """Add ``out``: the 0-based position of each row within its ``by`` group.

    ``part`` orders the parts of a group; the rows of a part lie in order in one partition, though
    not all in a row: rows of other groups may come between parts, never within one.
    """
    by = list(by)
    checkpoint_root(rows.sparkSession)
    saved = rows.withColumns({"_part": part, "_row": F.monotonically_increasing_id()}).checkpoint()
    counts = saved.groupBy(*by, "_part").agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
    before = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(
        *[F.col(c).alias(f"_by_{c}") for c in by], F.col("_part").alias("_of"),
        (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"))
    same = F.col("_part") == F.col("_of")
    for c in by:
        same = same & F.col(c).eqNullSafe(F.col(f"_by_{c}"))
    return saved.join(starts, same).withColumn(out, F.col("_row") + F.col("_shift")).select(*rows.columns, out)


def ordered_positions(df: DataFrame, order_col: str, by: Sequence[str] = (), out: str = "pos") -> DataFrame:
    """Add ``out``: the 0-based position of each row within its ``by`` group, by ``order_col``.

    ``order_col`` should be unique within a group (ties are numbered in any order).  All columns
    of ``df`` are dealt out and saved, so pass only those that are needed.
    """
    dealt = df.repartitionByRange(*by, order_col).sortWithinPartitions(*by, order_col)
    return numbered_parts(dealt, F.spark_partition_id(), by, out)
