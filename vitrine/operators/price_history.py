"""Price periods from single observations, also for products that are observed very often.

Neighbouring observations are compared within one product and day, so a product that is fetched
all the time is spread over as many tasks as there are days.  Only one summary row per product
and day is needed to join the days up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def price_periods(seen: DataFrame) -> DataFrame:
    """One row per period of equal prices of an id, numbered from 1 in order of time.

    ``seen`` has ``id, seen_at, request_seq, price, sale_price``; equal times are ordered by
    ``request_seq`` and null prices equal each other.
    """
    at = F.struct("seen_at", "request_seq")
    in_day = Window.partitionBy("id", "day").orderBy("seen_at", "request_seq")
    rows = seen.select(
        "id", F.to_date("seen_at").alias("day"), "seen_at", "request_seq",
        F.struct("price", "sale_price").alias("prices"))
    rows = rows.withColumn("before", F.lag("prices").over(in_day)).withColumn(
        "changed", (F.col("before").isNotNull() & ~F.col("prices").eqNullSafe(F.col("before"))).cast("int"))
    rows = rows.drop("before").checkpoint()

    by_day = Window.partitionBy("id").orderBy("day")
    days = rows.groupBy("id", "day").agg(
        F.min_by("prices", at).alias("opening"), F.max_by("prices", at).alias("closing"),
        F.sum("changed").alias("changes"))
    days = days.withColumn("new", (~F.col("opening").eqNullSafe(F.lag("closing").over(by_day))).cast("int"))
    first = F.sum(F.col("new") + F.col("changes")).over(by_day) - F.col("changes")
    days = days.select("id", "day", first.alias("first"))

    period = (F.col("first") + F.sum("changed").over(in_day)).cast("int")
    periods = rows.join(days, ["id", "day"]).withColumn("period", period).groupBy("id", "period").agg(
        F.first("prices").alias("prices"), F.min("seen_at").alias("valid_from"),
        F.count("*").alias("observations")).checkpoint()
    following = periods.select("id", (F.col("period") - 1).alias("period"), F.col("valid_from").alias("valid_to"))
    return periods.join(following, ["id", "period"], "left").select(
        "id", "period", "prices.*", "valid_from", "valid_to", "observations")
