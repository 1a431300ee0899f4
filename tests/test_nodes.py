"""The JSON node table agrees with DuckDB's json_tree on node order, depth and type."""

import duckdb

from vitrine.functions.nodes import explode_nodes
from vitrine.plans import fetching, search_index
from vitrine.plans.fetching import RESPONSE_WINNERS_SQL
from vitrine.session import configure
from vitrine.sources.tables import table_path

TYPES = {"OBJECT": "object", "ARRAY": "array", "VARCHAR": "string", "BOOLEAN": "boolean",
         "NULL": "null", "UBIGINT": "number", "BIGINT": "number", "DOUBLE": "number"}


def test_nodes_match_json_tree(spark, tables):
    configure(spark)
    got = {(r.request_seq, r.source, r.node_pos): (r.depth, r.json_type)
           for r in fetching.flatten_payload_nodes(spark, tables).collect()}
    con = duckdb.connect()
    con.execute(f"CREATE VIEW fetch_responses AS SELECT * FROM read_parquet('{table_path(tables, 'fetch_responses')}')")
    rows = con.execute(f"""
        WITH w AS ({RESPONSE_WINNERS_SQL})
        SELECT w.request_seq, w.source, t.id, t.type, t.path FROM w, json_tree(w.body) t""").fetchall()
    # json_tree numbers nodes in pre-order but leaves gaps; rank them densely per document.
    by_doc = {}
    for seq, source, node, jtype, path in rows:
        by_doc.setdefault((seq, source), []).append((node, jtype, path))
    want = {}
    for (seq, source), nodes in by_doc.items():
        for pos, (node, jtype, path) in enumerate(sorted(nodes)):
            depth = 0 if node == 0 else 1 + path.count(".") + path.count("[")
            want[(seq, source, pos)] = (depth, TYPES[jtype])
    assert got == want


def test_text_embeddings_are_unit_or_zero(spark, tables):
    configure(spark)
    rows = search_index.embed_index_text(spark, tables).collect()
    ids = [r.id for r in rows]
    assert len(ids) == len(set(ids))
    for r in rows:
        norm = sum(x * x for x in r.embedding) ** 0.5
        assert abs(norm - 1.0) < 1e-4 or norm == 0.0


def test_only_wanted_node_fields_are_passed_on(spark):
    docs = spark.createDataFrame([("a", '{"x": [1, 2, "y"]}')], "k string, body string")
    found = explode_nodes(docs, ["k"], distinct_paths=True, fields=("path", "json_type"))
    assert found.columns == ["k", "path", "json_type"]
    assert {tuple(r) for r in found.collect()} == {
        ("a", "$", "object"), ("a", "$.x", "array"), ("a", "$.x[]", "number"), ("a", "$.x[]", "string")}
