from pyspark.sql import functions as F

from vitrine.operators import staging as S
from vitrine.operators.price_history import price_periods
from vitrine.operators.text_search import search
from vitrine.session import configure


def _products(spark, *rows):
    df = spark.createDataFrame(rows, "id long, name string, price long, shard int")
    missing = [F.lit(None).cast(S.RECORD_TYPES[c]).alias(c) for c in S.LITE_COLUMNS if c not in df.columns]
    return df.select("*", *missing).select(*S.LITE_COLUMNS)


def test_price_periods_across_days(spark):
    configure(spark)
    seen = spark.sql("""SELECT * FROM VALUES
        (1L, timestamp'2026-01-01 08:00', 1L, 10L, null), (1L, timestamp'2026-01-01 09:00', 2L, 10L, null),
        (1L, timestamp'2026-01-02 08:00', 3L, 10L, null), (1L, timestamp'2026-01-02 08:00', 4L, 10L, 9L),
        (1L, timestamp'2026-01-05 08:00', 5L, 10L, null), (2L, timestamp'2026-01-05 08:00', 6L, null, 3L)
        AS t(id, seen_at, request_seq, price, sale_price)""")
    rows = sorted(price_periods(seen).collect())
    assert [(r.id, r.period, r.price, r.sale_price, r.observations) for r in rows] == [
        (1, 1, 10, None, 3), (1, 2, 10, 9, 1), (1, 3, 10, None, 1), (2, 1, None, 3, 1)]
    assert [r.valid_to for r in rows] == [rows[1].valid_from, rows[2].valid_from, None, None]
    assert price_periods(seen.limit(0)).count() == 0


def test_search_ignores_case_and_repeated_terms(spark):
    configure(spark)
    docs = spark.createDataFrame(
        [(1, "Red lamp"), (2, "RED red shoes"), (3, "blue<b>lamp</b>"), (4, "")], "id long, text_index string")
    asked = spark.createDataFrame(
        [(1, "red"), (2, "Red, red!"), (3, "tent"), (4, None), (5, "...")], "key long, name string")
    found = sorted(search(docs, asked, "key", "name").collect())
    assert [(r.key, r.rank, r.id) for r in found] == [(1, 1, 2), (1, 2, 1), (2, 1, 2), (2, 2, 1)]
    assert found[0].score == found[2].score > found[1].score
    assert search(docs.limit(0), asked, "key", "name").count() == 0
