"""Staged records rebuilt from their saved payloads; the lines are made up for the test."""

import json

from vitrine.plans.reparsing import reparse, staged_line
from vitrine.plans.loading import scan_lines
from vitrine.session import configure


def scanned(spark, lines):
    return scan_lines(spark.createDataFrame(
        [(k, 1, line) for k, line in enumerate(lines)], "line_seq long, batch int, line string")).checkpoint()


def test_records_follow_their_payloads(spark):
    configure(spark)
    card = {"data": {"products": [{"id": 8, "name": "oak shelf", "priceU": 50, "salePriceU": 40}]}}
    rows = [
        {"id": 8, "name": "oak", "brand": "old", "price": 50, "sale_price": 40, "description": "a solid shelf",
         "sources": {"card_api": card, "info_card_json": {"description": "a solid shelf"}}, "k\"1": [1.5, "x"]},
        {"id": 9, "name": "kept", "sources": {"card_api": {}, "content_v2": "{}"}},
        {"id": 10, "name": "kept too", "sources": "none"},
        {"id": 11, "name": "no product", "sources": {"content_v2": {"description": "from the content source"}}},
        {"id": None, "name": None, "rating": 4.5, "price": 3},
    ]
    first = reparse(scanned(spark, map(json.dumps, rows))).checkpoint()
    got = {r.line_seq: r for r in first.collect()}
    assert [got[k].changed for k in range(5)] == [["name", "brand"], [], [], ["name", "description"], []]
    assert (got[0]["name"], got[0].brand, got[0].id, got[0].price, got[1]["name"]) == ("oak shelf", None, 8, 50, "kept")
    assert (got[3].id, got[3]["name"], got[3].description) == (11, None, "from the content source")

    lines = [r.value for r in first.orderBy("line_seq").select(staged_line().alias("value")).collect()]
    assert json.loads(lines[0])["sources"] == rows[0]["sources"]
    assert '"k\\"1":[1.5,"x"]' in lines[0] and json.loads(lines[2])["sources"] == "none"
    again = {r.line_seq: r for r in reparse(scanned(spark, lines)).collect()}
    assert all(r.changed == [] for r in again.values())
    assert all(again[k][:15] == got[k][:15] for k in got)
