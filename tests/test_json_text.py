"""JSON of any depth and numbers as written, on small made-up documents."""

import json

import pytest
from pyspark.sql import functions as F

from vitrine.functions import json as J
from vitrine.functions.nodes import explode_nodes, load_deep, load_json
from vitrine.operators import cards as C
from vitrine.operators import staging as S
from vitrine.operators.responses import resolve_responses
from vitrine.session import configure


def nested(levels, value='[7.50, "]"]'):
    return '{"a":' * levels + value + "}" * levels


def test_deep_text_counts_only_as_one_value(spark):
    deep = nested(1200)
    texts = {deep: True, f" {deep}\n": True, "[" * 1500 + "]" * 1500: True, nested(100_000): True,
             deep + "x": False, deep + ",2": False, deep + ',"x":2': False, deep + "}": False, deep[:-1]: False,
             deep + '],"z":[2': False, "": False, nested(1200, "7.5.0"): False}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r.t: r.ok for r in df.select("t", J.deep_json("t").alias("ok")).collect()} == texts


@pytest.mark.parametrize("levels", [3, 1200, 12_000])
def test_winning_payloads_keep_all_their_nodes(spark, levels):
    configure(spark)
    rows = [(1, "card_api", 5, 1, 200, nested(levels) + "}", 0), (1, "card_api", 5, 2, 200, nested(levels), 0),
            (1, "card_api", 5, 3, 200, "{}", 0), (2, "card_api", 6, 1, 200, "[" * 1100 + "]" * 1100, 0)]
    landed = spark.createDataFrame(
        rows, "request_seq long, source string, requested_id long, attempt int, status int, body string, fetched_at int")
    winners = resolve_responses(landed)
    assert {r.request_seq: (r.attempt, r.body) for r in winners.collect()} == {1: (2, nested(levels)), 2: (1, "{}")}
    nodes = explode_nodes(winners.filter("request_seq = 1"), ["request_seq"])
    last = nodes.select("node_pos", "depth", "scalar", F.length("pointer").alias("n")).orderBy("node_pos").collect()
    assert [r.node_pos for r in last] == list(range(levels + 3))
    assert [(r.depth, r.scalar, r.n) for r in last[-2:]] == [
        (levels + 1, "7.50", 2 * levels + 2), (levels + 1, "]", 2 * levels + 2)]


def test_deep_reader_agrees_with_the_plain_one():
    for text in ('{"a" : [1, -2.50e3, true, null, {}, []], "b\\"{": {"a": "x, y: []", "": "\\u00e9"}, "a": [[], 0]}',
                 "[]", ' "only" ', "7", "[[1],[2,[3]]]"):
        assert load_deep(text) == load_json(text)
        assert json.dumps(load_deep(text)) == json.dumps(load_json(text))


def test_numbers_in_text_fields_keep_their_spelling(spark):
    configure(spark)
    body = ('{"data":{"products":[{"name":12.50,"brand" : 1e3,"supplier":"say \\"name\\":1.0","id":4.0,'
            '"colors":[{"name":4},{"name":"moss"}]}]}}')
    df = C.with_product(spark.createDataFrame([(body,)], "body string"), "body")
    fields = C.card_fields(F.col("_product"), F.col("_product_texts"))
    r = df.select(*(c.alias(n) for n, c in fields.items()), C.color_names(F.col("_product")).alias("colors")).first()
    assert (r.name, r.brand, r.supplier, r.id, r.colors) == ("12.50", "1e3", 'say "name":1.0', 4, ["moss"])
    line = '{"name":12.50,"brand":-0.0,"supplier":{"name":1.0},"description":true,"rating":4.50,"id":7}'
    r = S.parse_staged(spark.createDataFrame([(line,)], "line string")).first()
    assert (r["name"], r.brand, r.supplier, r.description, r.rating, r.id) == ("12.50", "-0.0", None, "true", 4.5, 7)


def test_members_as_written(spark):
    configure(spark)
    text = ('{"n": 12.50, "o": {"z": [1e3, "2.0", -1, "\\\\"], "a": 3.10}, "s": "5.0", "q": "say \\"1.0\\"", "t": true,'
            ' "z": null, "k 1.0": [], "n": 1.00}')
    long = json.dumps({"x": ["word 1.5 \\ "] * 20_000 + [2.5] * 20_000})
    df = spark.createDataFrame([(text,), (long,)], "t string")
    got = [r.m for r in df.select(J.members_as_written("t").alias("m")).collect()]
    assert got[0] == {"n": "1.00", "o": '{"z":[1e3,"2.0",-1,"\\\\"],"a":3.10}', "s": '"5.0"', "q": '"say \\"1.0\\""',
                      "t": "true", "z": "null", "k 1.0": "[]"}
    assert json.loads(got[1]["x"]) == json.loads(long)["x"]
