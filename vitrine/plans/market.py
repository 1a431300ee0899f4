"""Market report over the loaded catalogue: sizes, prices, discounts and leading sellers by category."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators.positions import ordered_positions
from vitrine.operators.staging import keep_last
from vitrine.session import configure
from vitrine.sources.tables import read_table


def _groups() -> Column:
    """The three groups a product counts in: its category, its parent category and everything."""
    none = F.lit(None).cast("long")

    def group(level: str, parent: Column, category: Column) -> Column:
        return F.struct(F.lit(level).alias("level"), parent.alias("category_parent_id"), category.alias("category_id"))

    parent = F.col("category_parent_id")
    return F.array(group("category", parent, F.col("category_id")), group("parent", parent, none),
                   group("all", none, none))


def medians(values: DataFrame) -> DataFrame:
    """``(group, measure, median)`` of ``(group, measure, value)`` rows.

    Values are numbered in order over many tasks and only the middle ones are read, so a group with
    most of the rows is no burden for one task."""
    keys = ("group", "measure")
    placed = ordered_positions(values, "value", by=keys, out="place")
    sizes = placed.groupBy(*keys).agg(F.count("*").alias("n"))
    middle = F.col("place").isin(F.expr("(n - 1) div 2"), F.expr("n div 2"))
    return placed.join(sizes, list(keys)).filter(middle).groupBy(*keys).agg(F.avg("value").alias("median"))


def market_report(products: DataFrame) -> DataFrame:
    """One row per category, parent category and for everything, from one row per product.

    Products without a category form a group of their own.  The leading seller has the most products, of
    several such the one first in the alphabet; groups without a seller have none."""
    sellers = products.groupBy("category_parent_id", "category_id", "supplier").agg(F.count("*").alias("n"))
    sellers = sellers.select(F.explode(_groups()).alias("group"), "supplier", "n").groupBy("group", "supplier").agg(
        F.sum("n").alias("n"))
    first = F.min(F.when(F.col("supplier").isNotNull(), F.struct((-F.col("n")).alias("n"), "supplier")))
    sizes = sellers.groupBy("group").agg(
        F.sum("n").alias("products"), F.count("supplier").alias("suppliers"), first.alias("first"))

    price, sale = F.col("price"), F.col("sale_price")
    measures = F.array(
        F.struct(F.lit("price").alias("measure"), F.when(price > 0, price.cast("double")).alias("value")),
        F.struct(F.lit("discount").alias("measure"), F.when((price > 0) & (sale > 0), 1 - sale / price).alias("value")))
    values = products.select(_groups().alias("groups"), F.inline(measures)).filter("value is not null").select(
        F.explode("groups").alias("group"), "measure", "value")
    found = medians(values).groupBy("group").agg(*(
        F.max(F.when(F.col("measure") == name, F.col("median"))).alias(f"median_{name}")
        for name in ("price", "discount")))
    return sizes.join(found, "group", "left").select(
        "group.*", "products", "suppliers", "median_price", "median_discount", F.col("first.supplier").alias("leader"),
        (-F.col("first.n") / F.col("products")).alias("leader_share"))


def category_market_report(spark: SparkSession, tables: str) -> DataFrame:
    """The market report over the latest loaded row of every product."""
    configure(spark)
    loaded = read_table(spark, tables, "loaded_products").select(
        "id", "load_id", "category_parent_id", "category_id", "supplier", "price", "sale_price")
    return market_report(keep_last(loaded, keys=("id",), order_col="load_id"))


MARKET_REPORT_SQL = """
WITH p AS (SELECT DISTINCT ON (id) * FROM loaded_products ORDER BY id, load_id DESC),
g AS (
  SELECT 'category' AS level, category_parent_id AS parent, category_id AS category, supplier, price, sale_price FROM p
  UNION ALL SELECT 'parent', category_parent_id, NULL, supplier, price, sale_price FROM p
  UNION ALL SELECT 'all', NULL, NULL, supplier, price, sale_price FROM p),
s AS (SELECT level, parent, category, supplier, count(*) AS n FROM g WHERE supplier IS NOT NULL
      GROUP BY level, parent, category, supplier
      QUALIFY row_number() OVER (PARTITION BY level, parent, category ORDER BY n DESC, supplier) = 1),
m AS (SELECT level, parent, category, count(*) AS products, count(DISTINCT supplier) AS suppliers,
             CAST(median(price) FILTER (WHERE price > 0) AS DOUBLE) AS median_price,
             median(1 - sale_price / price) FILTER (WHERE price > 0 AND sale_price > 0) AS median_discount
      FROM g GROUP BY ALL)
SELECT m.level, m.parent AS category_parent_id, m.category AS category_id, products, suppliers, median_price,
       median_discount, s.supplier AS leader, s.n / products AS leader_share
FROM m LEFT JOIN s ON s.level = m.level AND s.parent IS NOT DISTINCT FROM m.parent
                  AND s.category IS NOT DISTINCT FROM m.category
"""
