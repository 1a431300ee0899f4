"""Staged product records rebuilt from the payloads saved in them, without fetching anything again.

After a change of the parsing rules, records staged earlier still hold values read by the old ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions import json as J
from vitrine.operators import cards as C
from vitrine.operators import records as R
from vitrine.operators.descriptions import with_descriptions
from vitrine.operators.responses import EMPTY_OBJECT, SOURCES
from vitrine.operators.staging import RECORD_COLUMNS
from vitrine.plans.loading import scan_lines
from vitrine.session import configure, work_dir
from vitrine.sources.tables import read_table


def saved_payloads(scanned: DataFrame) -> DataFrame:
    """``(request_seq, <source>_body...)`` per scanned row; what is missing or no object is ``{}``."""
    saved = F.when(J.opens_object("sources"), J.members_as_written("sources"))
    rows = scanned.select(F.col("line_seq").alias("request_seq"), J.evaluated_once(saved).alias("saved"))
    return rows.select("request_seq", *(
        F.when(J.opens_object(F.col("saved")[s]), F.col("saved")[s]).otherwise(EMPTY_OBJECT).alias(f"{s}_body")
        for s in SOURCES))


def reparse(scanned: DataFrame) -> DataFrame:
    """The rows with their typed columns read anew from their payloads, and ``changed``: the names of
    the columns that differ.  Rows without any saved payload stay as they are."""
    bodies = saved_payloads(scanned).filter(" or ".join(f"{s}_body != '{EMPTY_OBJECT}'" for s in SOURCES))
    payloads = C.with_product(with_descriptions(bodies), "card_api_body")
    own_ids = scanned.select(F.col("line_seq").alias("seq"), "id")
    built = R.record_columns(payloads.join(own_ids, F.col("seq") == F.col("request_seq"))).select(
        F.col("seq").alias("line_seq"), F.struct(*RECORD_COLUMNS).alias("new"))
    both = scanned.withColumn("old", F.struct(*RECORD_COLUMNS)).join(built, "line_seq", "left").withColumn(
        "new", F.coalesce("new", "old"))
    changed = F.array_compact(F.array(*(
        F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in RECORD_COLUMNS)))
    return both.select("line_seq", "batch", "new.*", "sources", "extra", changed.alias("changed"))


def staged_line() -> Column:
    """A row as the JSON line a load reads: typed columns, then payloads and other keys as they were."""
    typed = F.to_json(F.struct(*RECORD_COLUMNS), {"ignoreNullFields": "false"})
    others = F.map_concat(F.when(F.col("sources").isNotNull(), F.create_map(F.lit("sources"), "sources")).otherwise(
        F.from_json(F.lit("{}"), "map<string,string>")), "extra")
    members = F.transform(F.map_entries(others), lambda e: F.concat(
        F.lit(","), F.regexp_extract(F.to_json(F.array(e["key"])), r"(?s)^\[(.*)\]$", 1), F.lit(":"), e["value"]))
    return F.concat(F.rtrim(typed, F.lit("}")), F.array_join(members, ""), F.lit("}"))


def reparse_staged_payloads(spark: SparkSession, tables: str) -> DataFrame:
    """Writes the rebuilt records as JSON lines to a fresh folder and returns them."""
    configure(spark)
    rebuilt = reparse(scan_lines(read_table(spark, tables, "staged_records")).checkpoint()).checkpoint()
    rebuilt.select(staged_line().alias("value")).write.text(work_dir(spark, "reparse") + "/lines")
    return rebuilt.drop("sources", "extra")
