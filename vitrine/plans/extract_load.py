"""One run from id lists to the product dataset.

The extract run builds a record for every id line from the landed responses, writes the records as
JSON lines and keeps the lines that name no id.  Its records are then the staged rows of one load
run, typed as they are: the load checks them, keeps the broken ones with the rule they break, and
appends the products that the ledger has not seen.  A run that stopped anywhere can be run again,
and one that has finished does nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators import staging as S
from vitrine.operators.ledger import ledger_ids
from vitrine.plans.extract import jsonl_line, run_extract
from vitrine.plans.fetching import EXTRACTED_RECORDS_SQL
from vitrine.plans.loading import RunReport, done_runs, load_parsed
from vitrine.session import configure, work_dir
from vitrine.sources.dataset import ProductDataset, read_dataset
from vitrine.sources.tables import read_table


def staged_rows(records: DataFrame, file_name: str) -> DataFrame:
    """Extracted records as the rows of a load run, in ``seq`` order."""
    return records.select(
        F.col("seq").alias("line_seq"), F.lit(None).cast("int").alias("batch"), F.lit(file_name).alias("file_name"),
        jsonl_line(records).alias("line"), *S.RECORD_COLUMNS, S.record_outcome().alias("outcome"))


def extract_and_load(ref_lines: DataFrame, responses: DataFrame, dataset: ProductDataset, folder: str, run: str,
                     seed_ledger: DataFrame | None = None, stop_before: str | None = None) -> RunReport | None:
    """Extract into ``folder`` and append to ``dataset`` as ``run``; None if that run has finished.

    ``seed_ledger`` and ``stop_before`` are those of ``plans.loading.ingest_run``."""
    if run in done_runs(dataset):
        return None
    extracted = run_extract(ref_lines, responses, folder)
    return load_parsed(staged_rows(extracted.records, extracted.output), dataset, run, append=True,
                       seed_ledger=seed_ledger, stop_before=stop_before)


def extract_and_load_products(spark: SparkSession, tables: str) -> DataFrame:
    """Products that one run over all id lines appends to a dataset with the given ledger."""
    configure(spark)
    base = work_dir(spark, "extract-and-load")
    dataset = ProductDataset(spark, f"{base}/dataset")
    extract_and_load(read_table(spark, tables, "ref_lines"), read_table(spark, tables, "fetch_responses"),
                     dataset, f"{base}/extract", "first", ledger_ids(read_table(spark, tables, "loaded_ids")))
    return read_dataset(spark, dataset.path, S.LITE_SCHEMA)


EXTRACTED_LOAD_SQL = f"""
WITH kept AS (
  SELECT *, ((row_number() OVER (ORDER BY seq) - 1) % 10)::INTEGER AS shard FROM ({EXTRACTED_RECORDS_SQL})
  WHERE id <> 0 AND price <> 0 AND length(name) >= 3 AND length(description) >= 10)
SELECT {', '.join(S.LITE_COLUMNS)} FROM kept
WHERE id::VARCHAR NOT IN (SELECT id FROM loaded_ids WHERE id IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
"""
