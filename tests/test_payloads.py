"""Card fields, ids and hosts on small inputs, with expected values worked out by hand."""

import json

from pyspark.sql import functions as F

from vitrine.operators import cards as C
from vitrine.operators import refs
from vitrine.plans import fetching
from vitrine.session import configure

LARGEST = 2**63 - 1


def products(spark, *found):
    """Card payloads whose first listed object is each product."""
    configure(spark)
    bodies = [(k, json.dumps({"data": {"products": ["noise", p]}})) for k, p in enumerate(found)]
    return C.with_product(spark.createDataFrame(bodies, "k int, body string"), "body")


def test_first_object_is_the_product(spark):
    configure(spark)
    bodies = ['{"data":{"products":[null,[],{"id":31,"name":"lamp"},{"id":32}]}}',
              '{"data":{"products":{"id":33}}}', '{"products":[{"id":34}]}', "[]"]
    found = C.with_product(spark.createDataFrame(list(enumerate(bodies)), "k int, body string"), "body")
    assert [r.p for r in found.select("k", F.to_json("_product").alias("p")).orderBy("k").collect()] == [
        '{"id":31,"name":"lamp"}', None, None, None]


def test_typed_fields(spark):
    df = products(spark, {"id": " 77 ", "name": "\toak shelf ", "brand": "  ", "supplier": False,
                          "priceU": 1999.99, "salePriceU": "1e3", "feedbacks": "-4", "reviewRating": " 3.25",
                          "rating": [5]})
    fields = C.card_fields(F.col("_product"))
    r = df.select(*(c.alias(n) for n, c in fields.items())).first()
    assert (r.id, r.name, r.brand, r.supplier) == (77, "oak shelf", None, "false")
    assert (r.price_u, r.sale_price_u, r.feedbacks) == (1999, None, -4)
    assert (r.review_rating, r.rating) == (3.25, None)


def test_prices_from_the_first_priced_size(spark):
    priced = lambda **price: {"price": price}
    cases = [
        ({"priceU": 500, "salePriceU": 0, "sizes": [priced(basic=9, product=8)]}, (500, 0)),
        ({"priceU": 500, "sizes": [priced(), priced(basic="70.8", total=60), priced(basic=1)]}, (500, 60)),
        ({"salePriceU": 0, "sizes": [priced(basic=44, product="", total="41.2")]}, (44, 41)),
        ({"priceU": 0, "sizes": [7, priced(product="none", total=3), priced(product=12)]}, (None, 12)),
        ({"priceU": 0}, (None, None)),
    ]
    df = products(spark, *(p for p, _ in cases))
    fields = C.card_fields(F.col("_product"))
    price, sale = C.resolved_prices(fields["price_u"], fields["sale_price_u"], C.size_prices(F.col("_product")))
    assert [(r.p, r.s) for r in df.select("k", price.alias("p"), sale.alias("s")).orderBy("k").collect()] == [
        want for _, want in cases]


def test_variants_and_image_urls(spark):
    df = products(spark, {"colors": ["grey", {"name": "moss"}, {"name": 4}, {"name": "sand"}],
                          "sizes": [{"origName": "40 cm"}, {"name": "tall", "origName": "180"}, {}], "pics": 9})
    count = C.photo_count(F.lit('{"media":{"photo_count":"2"}}'), F.col("_product"))
    urls = lambda i, n: C.image_urls(F.lit(i).cast("bigint"), n, "https://pics.example.test/")
    r = df.select(C.color_names(F.col("_product")).alias("c"),
                  C.size_labels(F.col("_product")).alias("s"), urls(4512345, count).alias("u"),
                  urls(LARGEST, F.lit(1)).alias("last"), urls(1, F.lit(2**40)).alias("none")).first()
    assert (r.c, r.s) == (["moss", "sand"], ["40 cm", "tall"])
    assert r.u == [f"https://pics.example.test/45/4512/4512345-{k}.jpg" for k in (1, 2)]
    assert r.last == [f"https://pics.example.test/{LARGEST // 100_000}/{LARGEST // 1000}/{LARGEST}-1.jpg"]
    assert r.none == []


def test_ids_of_reference_lines(spark):
    lines = {"81234": 81234, "\t81234\r": 81234, "shop.example.test/catalog/5501/item?size=12": 5501,
             "sku": None, "00": None, "+17": 17, "": None, str(LARGEST): LARGEST, str(LARGEST + 1): None, "٣": None}
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    assert {r.line: r.id for r in df.select("line", refs.resolve_id("line").alias("id")).collect()} == lines


def test_every_64_bit_id_routes_and_plans(spark):
    ids = [-LARGEST - 1, -100_001, -1, 1, 99_999, 10**17, LARGEST - 7, LARGEST]
    df = spark.createDataFrame(list(enumerate(ids)), "seq long, id long")
    rows = {r.id: r for r in refs.route_hosts(df).collect()}
    assert {i: (r.vol, r.part) for i, r in rows.items()} == {i: (i // 100_000, i // 1000) for i in ids}
    assert rows[1].hosts[0] == rows[1].primary_host == 1
    assert all(1 <= h <= 32 for r in rows.values() for h in r.hosts)
    planned = refs.plan_requests(df.union(spark.createDataFrame([(99, None)], df.schema))).groupBy("requested_id")
    counts = {r.requested_id: r["count"] for r in planned.count().collect()}
    assert counts == {i: 4 + min(4, len(rows[i].hosts)) + 8 for i in ids}


def test_extended_records(spark, tables):
    records = {r.seq: r for r in fetching.enrich_records_with_variants(spark, tables).collect()}
    plain = {r.seq: r for r in fetching.assemble_products(spark, tables).collect()}
    variants = {r.request_seq: r for r in fetching.extract_variants(spark, tables).collect()}
    urls = {r.seq: r.image_urls for r in fetching.build_image_urls(spark, tables).collect()}
    assert records.keys() == plain.keys()
    for seq, r in records.items():
        assert r[:len(plain[seq])] == tuple(plain[seq])
        own = variants.get(seq)
        assert (r.colors, r.sizes) == ((own.colors, own.sizes) if own else ([], []))
        assert r.image_urls == urls.get(seq, [])
        assert r.text_index == "\n".join(x for x in (r.name, r.brand, r.supplier, r.description) if x is not None)
