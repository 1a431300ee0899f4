"""Refresh of a loaded product dataset with the latest staged version of every product.

A refresh writes a whole new version of the dataset beside the old one, with its own ledger and
change report.  The version counts only once its marker exists, which is written last, so
readers always find either the old version or the new one whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators import staging as S
from vitrine.plans.loading import FIRST_LITE_LOAD_SQL, first_lite_rows
from vitrine.session import configure, work_dir
from vitrine.sources import storage
from vitrine.sources.dataset import ProductDataset, write_dataset
from vitrine.sources.tables import read_table

#: A difference in one of these columns makes a staged row a new version of its product.
COMPARED_COLUMNS = tuple(c for c in S.LITE_COLUMNS if c not in ("id", "shard"))


def refreshed_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """One lite row per id of either side, with ``change``: inserted, updated, unchanged or kept.

    Both sides have at most one row per id.  An updated id gets the whole new row, nulls
    included; an id that is only in ``old`` or whose values are equal keeps its old row.
    """
    sides = [df.select("id", F.struct(*S.LITE_COLUMNS).alias(name)) for df, name in ((old, "o"), (new, "n"))]
    equal = F.lit(True)
    for c in COMPARED_COLUMNS:
        equal = equal & F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}"))
    change = (F.when(F.col("o").isNull(), "inserted").when(F.col("n").isNull(), "kept")
              .when(equal, "unchanged").otherwise("updated"))
    both = sides[0].join(sides[1], "id", "full").select("o", "n", change.alias("change"))
    taken = F.when(F.col("change").isin("inserted", "updated"), F.col("n")).otherwise(F.col("o"))
    return both.select(taken.alias("row"), "change").select("row.*", "change")


class VersionedDataset:
    """A folder of dataset versions, of which the last finished one is current."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _last(self, folder: str) -> int | None:
        return max(map(int, storage.list_names(self.spark, f"{self.root}/{folder}")), default=None)

    def current(self) -> ProductDataset | None:
        number = self._last("finished")
        return None if number is None else ProductDataset(self.spark, f"{self.root}/versions/{number}")

    def replace(self, rows: DataFrame) -> ProductDataset:
        """Write ``rows`` (with ``change``) as the next version and make it current.

        What an earlier, interrupted refresh wrote is left alone."""
        last = self._last("versions")
        number = 0 if last is None else last + 1
        version = ProductDataset(self.spark, f"{self.root}/versions/{number}")
        write_dataset(rows.drop("change"), version.path)
        version.write_ledger(rows.select("id"))
        rows.groupBy("change").agg(F.count("*").alias("ids")).write.parquet(f"{version.state}/changes")
        storage.touch(self.spark, f"{self.root}/finished/{number}")
        return version


def refresh_loaded_products(spark: SparkSession, tables: str) -> DataFrame:
    """The loaded products after a refresh with all staged lines, and what changed for each."""
    configure(spark)
    loaded = read_table(spark, tables, "loaded_products").select("load_id", *S.LITE_COLUMNS)
    old = S.keep_last(loaded, keys=("id",), order_col="load_id")
    rows = refreshed_rows(old, first_lite_rows(spark, tables)).checkpoint()
    VersionedDataset(spark, work_dir(spark, "refresh")).replace(rows)
    return rows


_COLUMNS = ", ".join(S.LITE_COLUMNS)
_VALUES = ", ".join(COMPARED_COLUMNS)

REFRESHED_PRODUCTS_SQL = f"""
WITH n AS (SELECT {_COLUMNS} FROM ({FIRST_LITE_LOAD_SQL})),
o AS (SELECT DISTINCT {_COLUMNS} FROM loaded_products l
      WHERE load_id = (SELECT max(load_id) FROM loaded_products m WHERE m.id = l.id)),
same AS (SELECT o.id FROM o JOIN n ON o.id = n.id
         WHERE (SELECT count(*) FROM (SELECT o.id, {', '.join(f'o.{c}' for c in COMPARED_COLUMNS)}
                INTERSECT SELECT n.id, {', '.join(f'n.{c}' for c in COMPARED_COLUMNS)})) = 1)
SELECT *, CASE WHEN id IN (SELECT id FROM o) THEN 'updated' ELSE 'inserted' END AS change
FROM n WHERE id NOT IN (SELECT id FROM same)
UNION ALL
SELECT *, CASE WHEN id IN (SELECT id FROM same) THEN 'unchanged' ELSE 'kept' END
FROM o WHERE id IN (SELECT id FROM same) OR id NOT IN (SELECT id FROM n)
"""
