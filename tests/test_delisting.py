import datetime
import json

from vitrine.plans.delisting import retire_delisted
from vitrine.plans.refresh import VersionedDataset
from vitrine.session import configure, work_dir
from vitrine.sources.tables import SCHEMAS


def day(n):
    return datetime.datetime(2026, 1, n, tzinfo=datetime.timezone.utc)


def test_only_products_whose_latest_answers_say_gone_are_retired(spark):
    configure(spark)
    # Made-up card responses: (id, day, status, products in the answer or the whole body).
    listed, gone = [{"id": 1}], []
    answers = [
        (1, 1, 200, listed), (1, 2, 200, gone), (1, 2, 200, gone), (1, 3, 200, gone), (1, 4, 500, listed),
        (2, 1, 200, gone), (2, 2, 200, listed),
        (3, 2, 200, gone), (3, 2, 200, listed),
        (4, 1, 200, gone), (4, 3, 200, "[1]"), (4, 4, 200, "{\"data\":{}}"), (4, 2, 200, ["text"]),
        (5, 1, 404, gone), (6, 1, 200, gone),
    ]
    responses = spark.createDataFrame([
        (k, i, "card_api", 1, status, p if isinstance(p, str) else json.dumps({"data": {"products": p}}), day(d))
        for k, (i, d, status, p) in enumerate(answers)], SCHEMAS["fetch_responses"])
    loaded = spark.createDataFrame(
        [(load, i, *[None] * 11) for load, i in ((1, 1), (2, 1), (1, 2), (1, 3), (3, 4), (1, 5))], SCHEMAS["loaded_products"])
    dataset = VersionedDataset(spark, work_dir(spark, "test-retire"))
    found = {r.id: (r.load_id, r.last_listed, r.gone_since) for r in retire_delisted(loaded, responses, dataset).collect()}
    local = lambda n: day(n).replace(tzinfo=None)
    assert {k: (a, b and b.day, c.day) for k, (a, b, c) in found.items()} == {1: (2, 1, 2), 4: (3, None, 1)}
    assert found[1][1] in (day(1), local(1))
    current = dataset.current()
    left = spark.read.schema(SCHEMAS["loaded_products"]).parquet(current.path)
    assert sorted(r.id for r in left.collect()) == [2, 3, 5]
    assert sorted(r.id for r in current.ledger().collect()) == ["2", "3", "5"]
    assert retire_delisted(left, responses, dataset).count() == 0
