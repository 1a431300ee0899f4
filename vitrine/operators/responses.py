"""Landed fetch attempts: success test, one winner per request and source, attempt statistics.

An attempt succeeds when its status is 2xx and its body is exactly one JSON value other than
``null``.  Per (request_seq, source) the winner is the succeeding attempt with the smallest
attempt number (then earliest ``fetched_at``, then smallest body).  Winners are reduced to a
JSON object: a non-object winner, or no winner, becomes ``'{}'``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions import json as J

SOURCES = ("card_api", "info_card_json", "content_v2")
EMPTY_OBJECT = "{}"


def succeeded(status: Column | str = "status", body: Column | str = "body") -> Column:
    status = F.col(status) if isinstance(status, str) else status
    body = F.col(body) if isinstance(body, str) else body
    given = J.with_value(J.strict_json(body), lambda parsed: F.when(parsed.isNotNull(), ~F.is_variant_null(parsed)))
    valid = F.coalesce(given, F.when(J.nests_deeply(body), J.deep_json(body)))
    return F.coalesce(status.between(200, 299) & valid, F.lit(False))


def object_text(body: Column) -> Column:
    """The body itself when it is a JSON object, else ``'{}'`` (bodies are valid JSON here)."""
    return F.when(J.opens_object(body), body).otherwise(F.lit(EMPTY_OBJECT))


def resolve_responses(responses: DataFrame) -> DataFrame:
    """One row per (request_seq, source): requested_id, winning attempt and object body.

    A grouped min over a struct ordered (attempt, fetched_at, body); partial aggregation keeps
    the shuffle to one row per group and map task.  Repeated rows and arrival order do not
    change the result.
    """
    return timed_winners(responses).drop("fetched_at")


def timed_winners(responses: DataFrame) -> DataFrame:
    """``resolve_responses`` with the time of each winning attempt, ``fetched_at``."""
    flagged = responses.withColumn("_ok", J.evaluated_once(succeeded()))
    win = F.min(F.when(F.col("_ok"), F.struct("attempt", "fetched_at", "body")))
    resolved = flagged.groupBy("request_seq", "source").agg(
        F.min("requested_id").alias("requested_id"), win.alias("_w")
    )
    return resolved.select(
        "request_seq",
        "source",
        "requested_id",
        F.col("_w.attempt").alias("attempt"),
        F.coalesce(object_text(F.col("_w.body")), F.lit(EMPTY_OBJECT)).alias("body"),
        F.col("_w.fetched_at").alias("fetched_at"),
    )


def winners_by_request(responses: DataFrame) -> DataFrame:
    """One row per request_seq with each source's winning body, in a single aggregation.

    A source with landed rows but no success gets ``'{}'``; a source without rows gets null.
    Gives the same bodies as ``resolve_responses`` with one shuffle keyed by request instead
    of one per (request, source) followed by another per request.
    """
    # No evaluated_once here: nothing filters on the flag, and a deterministic plan lets
    # Spark reuse this shuffle wherever the winners are read more than once.
    flagged = responses.withColumn("_ok", succeeded())
    aggs = []
    for s in SOURCES:
        mine = F.col("source") == s
        aggs.append(F.min(F.when(mine & F.col("_ok"), F.struct("attempt", "fetched_at", "body")))
                    .alias(f"_w_{s}"))
        aggs.append(F.max(mine).alias(f"_has_{s}"))
    agg = flagged.groupBy("request_seq").agg(*aggs)
    return agg.select("request_seq", *[
        F.when(F.col(f"_has_{s}"), F.coalesce(object_text(F.col(f"_w_{s}.body")),
                                               F.lit(EMPTY_OBJECT))).alias(f"{s}_body")
        for s in SOURCES])


def stacked_bodies(wide: DataFrame, sources=SOURCES) -> DataFrame:
    """(request_seq, source, body) rows of a ``winners_by_request`` table (no shuffle)."""
    bodies = F.array(*(F.struct(F.lit(s).alias("source"), F.col(f"{s}_body").alias("body")) for s in sources))
    return wide.select("request_seq", F.inline(bodies)).filter("body is not null")


def distinct_attempts(responses: DataFrame) -> DataFrame:
    """Landed rows with exact repeats removed, and ``ok`` for success in place of the body.

    Success is worked out first, so the shuffle carries a SHA-256 digest and the length of each
    body instead of its text.
    """
    light = responses.select(
        *(c for c in responses.columns if c != "body"), J.evaluated_once(succeeded()).alias("ok"),
        F.sha2(F.col("body"), 256).alias("_digest"), F.length("body").alias("_len"))
    return light.dropDuplicates().drop("_digest", "_len")


def next_requests(planned: DataFrame, responses: DataFrame, described: DataFrame) -> DataFrame:
    """The planned attempt to send next for every request and source that is still open.

    A source is settled once an attempt succeeded or the last planned one has landed.  The
    content source is asked only after the info source is settled without a description;
    ``described`` holds the ``request_seq`` of the payloads that have one.
    """
    landed = responses.select("request_seq", "source", "attempt", succeeded().alias("ok")).groupBy(
        "request_seq", "source").agg(F.max("attempt").alias("last"), F.max("ok").alias("ok"))
    later = F.col("attempt") > F.coalesce("last", F.lit(0))
    sources = planned.join(landed, ["request_seq", "source"], "left").groupBy(
        "request_seq", "requested_id", "source").agg(
        F.min(F.when(later & ~F.coalesce("ok", F.lit(False)), F.struct("attempt", "host", "endpoint")))
        .alias("next"))
    requests = sources.groupBy("request_seq", "requested_id").agg(
        *(F.max(F.when(F.col("source") == s, F.col("next"))).alias(s) for s in SOURCES))
    has_text = described.select("request_seq", F.lit(True).alias("described"))
    card, info, content = (F.struct(F.lit(s).alias("source"), F.col(s).alias("next")) for s in SOURCES)
    wanted = F.col("info_card_json").isNull() & F.col("described").isNull()
    opened = requests.join(has_text, "request_seq", "left").select(
        "request_seq", "requested_id", F.inline(F.array_compact(F.array(card, info, F.when(wanted, content)))))
    return opened.filter("next is not null").select("request_seq", "requested_id", "source", "next.*")


def success_by_attempt(responses: DataFrame) -> DataFrame:
    """Per (source, attempt): attempts, successes, success rate and transport errors."""
    rows = distinct_attempts(responses.select(
        "request_seq", "requested_id", "source", "attempt", "status", "body", "fetched_at"))
    agg = rows.groupBy("source", "attempt").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("ok")).alias("successes"),
        F.count_if(F.col("status").isNull()).alias("transport_errors"),
    )
    return agg.select(
        "source", "attempt", "attempts", "successes",
        (F.col("successes") / F.col("attempts")).cast("double").alias("success_rate"),
        "transport_errors",
    )


def scan_landed(responses: DataFrame) -> DataFrame:
    """Distinct landed rows with ``usable``: a known source and an attempt of at least 1."""
    return responses.dropDuplicates().withColumn(
        "usable",
        F.coalesce(F.col("source").isin(*SOURCES) & (F.col("attempt") >= 1), F.lit(False)),
    )
