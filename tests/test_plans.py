"""Physical plans stay JVM-side and avoid single-task steps over whole tables."""

import pytest
from pyspark.sql import functions as F

from vitrine.functions import json as J
from vitrine.operators import cards, descriptions
from vitrine.plans import fetching, loading, search_index

QUERIES = [
    fetching.assemble_products, fetching.resolve_responses, fetching.project_card_fields,
    fetching.requests_per_host, fetching.duplicate_refs, loading.filter_valid,
    loading.dedup_keep_last, loading.first_lite_load, loading.stale_loaded_products,
    
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_row_udfs_and_no_single_partition_window(spark, tables, query):
    plan = _plan(query(spark, tables))
    assert "BatchEvalPython" not in plan
    assert "ArrowEvalPython" not in plan
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Window [" in line:
            below = "\n".join(lines[i:i + 4])
            # Row numbering sums up one row per part of a table, which is no step over the table itself.
            assert "SinglePartition" not in below or "HashAggregate(keys=[_part#" in below


HOT_KEY_QUERIES = [
    (loading.dedup_keep_last, "partial_max"),
    (fetching.resolve_responses, "partial_min"),
    (fetching.duplicate_refs, "partial_count"),
]


@pytest.mark.parametrize("query,partial", HOT_KEY_QUERIES, ids=[q[0].__name__ for q in HOT_KEY_QUERIES])
def test_per_key_rules_combine_before_the_shuffle(spark, tables, query, partial):
    """A product id holding a large share of rows is reduced on the map side."""
    assert partial in _plan(query(spark, tables))


def test_hot_id_keep_last_is_exact(spark):
    from vitrine.operators.staging import keep_last

    # Made-up rows: one id holds most of them.
    rows = [(1, 100, i, f"v{i}") for i in range(3000)] + [(1, i, 5000 + i, "x") for i in range(20)]
    df = spark.createDataFrame(rows, "batch int, id long, line_seq long, v string").repartition(8)
    got = {(r.id, r.line_seq, r.v) for r in keep_last(df).collect()}
    assert got == {(100, 2999, "v2999")} | {(i, 5000 + i, "x") for i in range(20)}


@pytest.mark.parametrize("query", [fetching.records_from_refs, search_index.embed_index_text],
                         ids=["records_from_refs", "embed_index_text"])
def test_records_read_twice_are_saved_first(spark, tables, query):
    """Sorting and fitting read their input twice; it must not be built from the payloads each time."""
    plan = _plan(query(spark, tables))
    assert "FileScan" not in plan and "ExistingRDD" in plan


@pytest.mark.parametrize("read", [
    J.strict_json, descriptions.top_description, lambda body: cards.photo_count(body, J.strict_json(F.lit(None)))],
    ids=["value", "description", "photo count"])
def test_a_payload_is_parsed_once(spark, read):
    rows = spark.range(3).select(F.concat(F.lit('{"a":'), F.col("id").cast("string"), F.lit("}")).alias("body"))
    plan = rows.select(read(F.col("body")).alias("v"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.replace("_", "").lower().count("parsejson(") == 1
