"""Candidate product ids for requests that ask for so many."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.session import configure, work_dir
from vitrine.sources.id_lists import candidate_ids, write_id_list
from vitrine.sources.tables import read_table


def generate_candidate_ids(spark: SparkSession, tables: str, seed: int = 0) -> DataFrame:
    """The ids drawn for every request, also written as an id list that a fetch run can read."""
    configure(spark)
    ids = candidate_ids(read_table(spark, tables, "id_requests"), seed)
    write_id_list(ids, f"{work_dir(spark, 'candidate-ids')}/ids")
    return ids
