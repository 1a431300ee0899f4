"""Extract run: id list lines to one product record per integer line, written as JSON lines.

The run reads the id lines in order, quarantines lines that are not integers, builds each
record from the landed responses of its line, writes the records as UTF-8 JSON lines (every
key present, payloads nested as objects) and reports its counts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions import json as J
from vitrine.functions.text import is_blank, parse_ascii_int, trim_ws
from vitrine.operators import records as R
from vitrine.session import configure, work_dir
from vitrine.sources.tables import read_table

REPORT_COLUMNS = ("lines", "rejected", "written", "invalid_ids", "no_product", "no_description")


def jsonl_line(records: DataFrame) -> Column:
    """One JSON object per record: nulls written out, payload texts nested as objects."""
    fields = []
    for name in R.RECORD_COLUMNS:
        if name == "sources":
            payloads = [F.try_parse_json(F.col(f"sources.{s}")).alias(s) for s in R.SOURCES_TYPE.names]
            fields.append(F.struct(*payloads).alias("sources"))
        else:
            fields.append(F.col(name))
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def write_jsonl(records: DataFrame, path: str) -> None:
    """Write records as JSON lines, replacing any earlier output in ``path``."""
    records.select(jsonl_line(records).alias("value")).write.mode("overwrite").text(path)


def id_lines(ref_lines: DataFrame) -> DataFrame:
    """Non-blank id-list lines with the integer they hold (null when not an integer)."""
    return ref_lines.filter(~is_blank("line")).select(
        "seq", "line", parse_ascii_int(trim_ws("line")).alias("value"))


def extract_details(ref_lines: DataFrame, responses: DataFrame) -> DataFrame:
    """Record columns for every integer line, plus the flags the run report counts."""
    lines = id_lines(ref_lines).filter(F.col("value").isNotNull())
    positive = lines.filter(F.col("value") > 0).select("seq", F.col("value").alias("id"))
    joined = positive.join(R.payload_table(responses), positive["seq"] == F.col("request_seq"),
                           "left")
    built = R.record_columns(joined)
    card = J.strict_json(F.col("sources.card_api"))
    nonempty_card = J.is_object(card) & (F.to_json(card) != F.lit("{}"))
    good = built.select(
        *R.RECORD_COLUMNS,
        F.lit(False).alias("invalid_id"),
        (nonempty_card & ~F.col("has_product")).alias("no_product"),
        F.col("description").isNull().alias("no_description"),
    )
    bad = lines.filter(F.col("value") <= 0).select(
        *R.empty_record(), F.lit(True).alias("invalid_id"), F.lit(False).alias("no_product"),
        F.lit(False).alias("no_description"))
    return good.unionByName(bad)


def report(ref_lines: DataFrame, details: DataFrame) -> DataFrame:
    """One row of run counts, from one aggregation over lines and records together."""
    no, yes = F.lit(False), F.lit(True)
    from_lines = id_lines(ref_lines).select(
        yes.alias("is_line"), F.col("value").isNull().alias("is_rejected"), no.alias("is_record"),
        no.alias("invalid_id"), no.alias("no_product"), no.alias("no_description"))
    from_records = details.select(
        no.alias("is_line"), no.alias("is_rejected"), yes.alias("is_record"),
        "invalid_id", "no_product", "no_description")
    both = from_lines.unionByName(from_records)
    return both.agg(
        F.count_if("is_line").alias("lines"),
        F.count_if("is_rejected").alias("rejected"),
        F.count_if("is_record").alias("written"),
        F.count_if("invalid_id").alias("invalid_ids"),
        F.count_if("no_product").alias("no_product"),
        F.count_if("no_description").alias("no_description"),
    )


@dataclass
class ExtractRun:
    records: DataFrame
    report: dict
    output: str
    rejects: str


def run_extract(ref_lines: DataFrame, responses: DataFrame, folder: str) -> ExtractRun:
    """The whole extract run into ``folder``: records JSONL, quarantine and report."""
    details = extract_details(ref_lines, responses).checkpoint()
    records = details.select(*R.RECORD_COLUMNS)
    base = folder.rstrip("/")
    write_jsonl(records, f"{base}/records")
    rejects = id_lines(ref_lines).filter(F.col("value").isNull()).select(
        "seq", F.col("line").alias("text"), F.lit("not_integer").alias("reason"))
    rejects.write.mode("overwrite").parquet(f"{base}/rejects")
    counts = report(ref_lines, details)
    counts.write.mode("overwrite").json(f"{base}/report")
    return ExtractRun(records, counts.first().asDict(), f"{base}/records", f"{base}/rejects")


def extract_products_to_jsonl(spark: SparkSession, tables: str) -> DataFrame:
    """Run the extract into a fresh folder and return the records it wrote."""
    configure(spark)
    run = run_extract(read_table(spark, tables, "ref_lines"),
                      read_table(spark, tables, "fetch_responses"), work_dir(spark, "extract"))
    return run.records


def extraction_report(spark: SparkSession, tables: str) -> DataFrame:
    """Counts closing an extract run: lines, rejected, written, invalid ids, gaps."""
    configure(spark)
    lines = read_table(spark, tables, "ref_lines")
    return report(lines, extract_details(lines, read_table(spark, tables, "fetch_responses")))


def write_jsonl_query(spark: SparkSession, tables: str) -> DataFrame:
    """Write the assembled records as JSON lines and read the lines back with their seq."""
    configure(spark)
    records = R.assemble_products(read_table(spark, tables, "ref_lines"),
                                  read_table(spark, tables, "fetch_responses"))
    path = work_dir(spark, "jsonl") + "/records"
    write_jsonl(records, path)
    back = spark.read.text(path)
    return back.select(F.get_json_object("value", "$.seq").cast("bigint").alias("seq"),
                       F.col("value").alias("line"))
