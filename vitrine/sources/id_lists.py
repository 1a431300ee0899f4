"""Id list files: reading them line by line and generating candidate ids.

An id list is a text file with one product id per line (blank lines allowed).  Reading keeps
every line with its file and position; ``operators``-level parsing decides which lines are
integers.
"""

from __future__ import annotations

import codecs

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators.positions import numbered_parts, ordered_positions
from vitrine.plans.fetching import id_list_rows
from vitrine.session import configure
from vitrine.sources import storage

# Candidate id space: the smallest and largest id the generator draws (inclusive).
CANDIDATE_MIN_ID = 800_000
CANDIDATE_MAX_ID = 500_000_000
DRAWS_PER_BLOCK = 1 << 16
DRAWS_PER_TASK = 1 << 22


class IdListError(ValueError):
    """The id list folder is missing or holds no lines."""


def _file_rows(spark: SparkSession, folder: str, text: Column, **options: str) -> DataFrame:
    """``text`` of every record in the folder's files, with the file's name and the split it is in."""
    if not storage.exists(spark, folder):
        raise IdListError(f"id list folder not found: {folder}")
    rows = spark.read.options(**options).text(folder).select(
        text.alias("line"), F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1).alias("list_name"),
        F.col("_metadata.file_block_start").alias("_split"))
    if rows.limit(1).count() == 0:
        raise IdListError(f"id list folder holds no lines: {folder}")
    return rows


def read_id_list_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of the text files in ``folder``: ``seq`` (position within its file, from 0),
    ``list_name`` (file name) and ``line``.

    Each split of a file is numbered where it is read, and starts where the splits before it end.
    """
    rows = _file_rows(spark, folder, F.col("value"))
    return numbered_parts(rows, F.col("_split"), by=("list_name",), out="seq").select("seq", "list_name", "line")


def _byte_order(spark: SparkSession, folder: str, encoding: str) -> str:
    """``encoding``, with the byte order that the first file's mark gives if it leaves that open."""
    if encoding.upper() not in ("UTF-16", "UTF-32") or not storage.exists(spark, folder):
        return encoding
    first = spark.read.format("binaryFile").load(folder).select("path").first()
    start = storage.first_bytes(spark, first["path"], 2) if first else b""
    return f"{encoding}LE" if start == codecs.BOM_UTF16_LE else f"{encoding}BE"


def read_encoded_lines(spark: SparkSession, folder: str, encoding: str = "UTF-8") -> DataFrame:
    """Lines of text files in any encoding that Java knows by name: ``list_name``, ``line_no`` (from
    1, blank lines counted) and ``line``.

    A line ends at a line feed, a carriage return (or both together), a vertical tab, a form feed,
    U+001C to U+001E, U+0085, U+2028 or U+2029.  Files are split at encoded line feeds, so large
    ones are read by many tasks.  For UTF-16 and UTF-32 the byte order mark of the first file holds
    for the whole folder.  Bytes that don't fit the encoding end the job with an error that names it.
    """
    found = _byte_order(spark, folder, encoding)
    rows = _file_rows(configure(spark), folder, F.decode(F.col("value").cast("binary"), found),
                      encoding=found, lineSep="\n")
    # The line feed at a record's end is gone; a carriage return before it belonged to it.
    parts = F.split(F.regexp_replace("line", r"\r\z", ""), r"\r|[\x0B\x0C\x1C-\x1E\x{85}\x{2028}\x{2029}]")
    lines = rows.select("list_name", "_split", F.explode(parts).alias("line"))
    numbered = numbered_parts(lines, F.col("_split"), by=("list_name",), out="seq")
    mark = F.col("line").substr(1, 1)
    unmarked = F.when((F.col("seq") == 0) & (mark == "\ufeff"), F.expr("substring(line, 2)")).when(
        (F.col("seq") == 0) & (mark == "\ufffe"),
        F.raise_error(F.concat(F.lit(f"not in {found}: "), "list_name"))).otherwise(F.col("line"))
    return numbered.select("list_name", (F.col("seq") + 1).alias("line_no"), unmarked.alias("line"))


def scan_encoded_id_lists(spark: SparkSession, folder: str, encoding: str = "UTF-8") -> DataFrame:
    """Non-blank lines of id list files in any encoding: ``list_name``, ``line_no``, and the
    integer read or the status ``not_integer``."""
    lines = read_encoded_lines(spark, folder, encoding).withColumnRenamed("line_no", "seq")
    return id_list_rows(lines).select("list_name", F.col("seq").alias("line_no"), "id", "status")


def scan_id_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Non-blank lines of the id list files, with the integer read or ``not_integer``."""
    return id_list_rows(read_id_list_lines(spark, folder))


def candidate_ids(requests: DataFrame, seed: int = 0, low: int = CANDIDATE_MIN_ID,
                  high: int = CANDIDATE_MAX_ID) -> DataFrame:
    """``(request_id, draw, id)``: ``cnt`` ids for every request ``(request_id, cnt)``, drawn
    uniformly with replacement from ``low..high``.

    Each id is a hash of seed, request and draw, so neither the order of the requests nor the
    partitioning changes it.  Requests are cut into blocks of draws, which are dealt out evenly,
    so a large one is the work of many tasks.  A null, zero or negative ``cnt`` gives no rows.
    """
    wanted = requests.filter("cnt > 0")
    total = wanted.agg(F.coalesce(F.sum("cnt"), F.lit(0))).first()[0]
    blocks = wanted.select("request_id", "cnt", F.explode(
        F.expr(f"sequence(0, (cnt - 1) div {DRAWS_PER_BLOCK})")).alias("block"))
    dealt = blocks.repartition(total // DRAWS_PER_TASK + 1, "request_id", "block")
    first = F.col("block") * DRAWS_PER_BLOCK + 1
    draws = dealt.select("request_id", F.explode(F.sequence(
        first, F.least(first + DRAWS_PER_BLOCK - 1, F.col("cnt")))).alias("draw"))
    drawn = F.pmod(F.xxhash64(F.lit(seed), "request_id", "draw"), F.lit(high - low + 1)) + low
    return draws.select("request_id", F.col("draw").cast("int").alias("draw"), drawn.alias("id"))


def write_id_list(ids: DataFrame, path: str) -> None:
    """Write ids one per line, replacing earlier output."""
    ids.select(F.col("id").cast("string").alias("value")).write.mode("overwrite").text(path)


def read_jsonl_lines(spark: SparkSession, folder: str, batch: int = 1) -> DataFrame:
    """Staged JSONL files as ``(line_seq, batch, file_name, line)`` rows, in file order.

    ``line_seq`` orders lines by file name, then position within the file, so the rows feed
    ``operators.staging.parse_staged`` and the load runs directly.
    """
    lines = read_id_list_lines(spark, folder)
    files = ordered_positions(lines.select("list_name").distinct(), "list_name", out="_file")
    return lines.join(files, "list_name").select(
        (F.col("_file") * F.lit(1 << 40) + F.col("seq")).alias("line_seq"),
        F.lit(batch).cast("int").alias("batch"),
        F.col("list_name").alias("file_name"),
        "line",
    )
