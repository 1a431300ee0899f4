import json

from pyspark.sql import functions as F

from vitrine.operators import staging as S
from vitrine.plans.loading import ingest_run
from vitrine.session import configure

TEXT = {"name": "Item name", "description": "A long enough description"}


def _lines(spark, rows, batch=1, start=0):
    data = [(start + i, batch, "f.jsonl", r) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, "line_seq long, batch int, file_name string, line string")


def _rec(id_, price, **extra):
    return json.dumps({"id": id_, "price": price, **TEXT, **extra}, ensure_ascii=False)


def test_outcomes_follow_rule_order(spark):
    configure(spark)
    # Made-up staged lines for the test, including deliberately broken JSON.
    rows = [
        "   ", '{"id": 1, "price":', "[1, 2, 3]", "42", "null", '{"id": 1} trailing',
        _rec(0, 10), _rec(1, 0), _rec(1, None), json.dumps({"id": 1, "price": 5, "name": "ab",
                                                               "description": TEXT["description"]}),
        json.dumps({"id": 1, "price": 5, "name": "abc", "description": "123456789"}),
        _rec(1, -5), json.dumps({"id": "7", "price": "12", "name": "   ",
                                  "description": TEXT["description"]}),
        _rec(9.5, 10), _rec("9.0", 10), _rec(9.0, 10),
        '{"id": 3, "id": 4, "price": 1, "name": "abc", "description": "0123456789"}',
    ]
    got = [r["outcome"] for r in S.parse_staged(_lines(spark, rows)).orderBy("line_seq").collect()]
    assert got == ["blank", "bad_json", "not_object", "not_object", "not_object", "bad_json",
                   "bad_id", "bad_price", "bad_price", "short_name", "short_description",
                   "valid", "valid", "bad_id", "bad_id", "bad_id", "valid"]


def test_typing_rules(spark):
    configure(spark)
    rows = [json.dumps({"id": " 12 ", "price": 100, "name": 123, "brand": True, "supplier": {"a": 1},
                        "description": "0123456789", "rating": "4.5", "feedbacks": 7.5,
                        "promo_label": "sale", "shard": 99}),
            '{"id": 3, "id": 4, "price": 1, "name": "abc", "description": "0123456789"}']
    out = S.parse_staged(_lines(spark, rows)).orderBy("line_seq").collect()
    a, b = out
    assert (a["id"], a["name"], a["brand"], a["supplier"], a["rating"], a["feedbacks"]) == \
        (12, "123", "true", None, 4.5, None)
    assert b["id"] == 4
    parsed = S.parse_staged(_lines(spark, rows))
    assert S.discover_extra_keys(S.valid_rows(parsed)) == ["promo_label"]


def _load(spark, ds, rows, run, append, start):
    lines = _lines(spark, [_rec(i, p) for i, p in rows], start=start)
    return ingest_run(lines, ds, run, append=append)


def test_positions_do_not_depend_on_partitioning(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7).alias("line_seq"),
                                     (F.col("id") % 3).cast("int").alias("batch"))
    from vitrine.operators.positions import ordered_positions
    a = {(r.line_seq, r.pos) for r in ordered_positions(df.repartition(3), "line_seq", by=["batch"]).collect()}
    b = {(r.line_seq, r.pos) for r in ordered_positions(df.repartition(11), "line_seq", by=["batch"]).collect()}
    assert a == b
    rows = df.collect()
    for bt in range(3):
        seqs = sorted(r.line_seq for r in rows if r.batch == bt)
        assert {s: i for i, s in enumerate(seqs)} == {s: p for s, p in a if s in set(seqs)}
