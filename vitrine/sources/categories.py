"""Category file reader.

The category file is one JSON array of ``{"id", "name", "parent", "shard"}`` objects.  Its
entries arrive either as rows of an entries table (``pos``, ``entry``) or as the file itself;
both go through the same entry rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions import json as J
from vitrine.operators.catalog import categories_from_entries
from vitrine.session import configure
from vitrine.sources import storage


class CategoryFileError(ValueError):
    """The category file is missing, unreadable or holds no usable entry."""


def require_entries(categories: DataFrame) -> DataFrame:
    """Fail when no well-formed entry exists; returns the categories unchanged."""
    if categories.limit(1).count() == 0:
        raise CategoryFileError("the category list holds no valid entry")
    return categories


def scan_category_entries(entries: DataFrame) -> DataFrame:
    """Well-formed categories of an entries table, in ``pos`` order; none at all is an error."""
    return require_entries(categories_from_entries(entries)).orderBy("pos")


def read_category_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a category JSON file (one array) into categories.

    Errors: a missing file, text that is not one JSON value, a value that is not an array, and
    an array without a single valid entry each raise ``CategoryFileError`` with its own message.
    """
    configure(spark)
    if not storage.exists(spark, path):
        raise CategoryFileError(f"category file not found: {path}")
    doc = spark.read.text(path, wholetext=True).select(F.col("value").alias("text"))
    verdict = doc.select(J.kind(J.strict_json(F.col("text"))).alias("k")).first()
    if verdict is None or verdict["k"] is None:
        raise CategoryFileError(f"category file is not valid JSON: {path}")
    if verdict["k"] != J.ARRAY:
        raise CategoryFileError(f"category file is not a JSON list: {path}")
    # from_json renders string elements without their quotes, so the element kinds come from
    # the parsed document and only objects keep their text.
    texts = F.from_json("text", "array<string>")
    kinds = F.transform(J.as_array(J.strict_json(F.col("text"))), lambda x: J.kind(x))
    entries = doc.select(F.posexplode(F.arrays_zip(texts.alias("t"), kinds.alias("k"))).alias("pos", "e"))
    entries = entries.select(
        F.col("pos").cast("int").alias("pos"),
        F.when(F.col("e.k") == J.OBJECT, F.col("e.t")).otherwise(F.lit("null")).alias("entry"),
    )
    return scan_category_entries(entries)
