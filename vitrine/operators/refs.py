"""Reference lines to product ids, storage hosts and planned fetch attempts.

All of these are per-row column expressions (no joins): the host lookup is a comparison tree
over a fixed list of volume bounds, evaluated in generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.text import trim_ws

# Inclusive upper volume limits of storage hosts 1..31; larger volumes go to host 32.
HOST_VOLUME_BOUNDS = (
    143, 287, 431, 719, 1007, 1061, 1115, 1169,
    1313, 1601, 1655, 1919, 2045, 2189, 2405, 2621,
    2837, 3053, 3269, 3485, 3701, 3917, 4133, 4349,
    4565, 4877, 5189, 5501, 5813, 6125, 6437,
)
MAX_HOST = 32
# Hosts tried for a negative volume.
NEGATIVE_VOLUME_HOSTS = (9, 1, 2)
# Volumes per host when guessing neighbours, and the neighbour offsets in the order tried.
VOLUMES_PER_HOST_GUESS = 160
NEIGHBOUR_OFFSETS = (0, -1, 1, -2, 2)

# Attempts planned per source.
CARD_ATTEMPTS = 4
INFO_MAX_HOSTS = 4
CONTENT_ROUNDS = 4
CONTENT_ENDPOINTS = 2


def resolve_id(line: Column | str) -> Column:
    """Product id named by a reference line: a bare positive id or the first digit run.

    All-digit text must be positive and fit 64 bits.  Other text yields its first run of
    ASCII digits, with no sign or zero check.  Anything else is null.
    """
    t = trim_ws(F.col(line) if isinstance(line, str) else line)
    all_digits = F.coalesce(t.rlike(r"^[0-9]+$"), F.lit(False))
    whole = t.try_cast("bigint")
    run = F.regexp_extract(t, r"[0-9]+", 0)
    return (
        F.when(all_digits, F.when(whole > 0, whole))
        .otherwise(F.when(run != F.lit(""), run.try_cast("bigint")))
    )


def floor_div(x: Column, d: int) -> Column:
    """Integer division rounding toward negative infinity, exact for all 64-bit values."""
    whole = F.call_function("div", x, F.lit(d))
    return F.when(x % F.lit(d) < 0, whole - 1).otherwise(whole)


def volume(id_col: Column) -> Column:
    return floor_div(id_col, 100_000).cast("bigint")


def part(id_col: Column) -> Column:
    return floor_div(id_col, 1_000).cast("bigint")


def _count_bounds_below(vol: Column) -> Column:
    bounds = HOST_VOLUME_BOUNDS

    def build(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(vol > F.lit(bounds[mid]), build(mid + 1, hi)).otherwise(build(lo, mid))

    return build(0, len(bounds))


def primary_host(vol: Column) -> Column:
    """1 plus the number of bounds strictly below the volume."""
    return (_count_bounds_below(vol) + F.lit(1)).cast("int")


def host_list(vol: Column) -> Column:
    """Ordered storage hosts for a volume: the primary host, then nearby guesses in 1..32."""
    base = F.greatest(F.lit(1), floor_div(vol + F.lit(VOLUMES_PER_HOST_GUESS - 1), VOLUMES_PER_HOST_GUESS))
    guesses = F.array(*[base + F.lit(o) for o in NEIGHBOUR_OFFSETS])
    in_range = F.filter(guesses, lambda h: (h >= 1) & (h <= MAX_HOST)).cast("array<int>")
    hosts = F.array_distinct(F.concat(F.array(primary_host(vol)), in_range))
    return F.when(vol < 0, F.array(*[F.lit(h) for h in NEGATIVE_VOLUME_HOSTS])).otherwise(hosts)


def route_hosts(ids: DataFrame, id_col: str = "id") -> DataFrame:
    """Per id: volume, part, primary host and the ordered host list."""
    vol = volume(F.col(id_col))
    return ids.select(
        F.col(id_col).alias("id"),
        vol.alias("vol"),
        part(F.col(id_col)).alias("part"),
        F.when(vol < 0, F.lit(NEGATIVE_VOLUME_HOSTS[0])).otherwise(primary_host(vol))
        .cast("int").alias("primary_host"),
        host_list(vol).alias("hosts"),
    )


def plan_requests(lines: DataFrame, seq_col: str = "seq", id_col: str = "id") -> DataFrame:
    """Every possible fetch attempt per resolved line, in order, for the three sources.

    card_api: attempts 1..4 on one endpoint.  info_card_json: one attempt per routed host, at
    most four.  content_v2: eight attempts alternating between two endpoints.
    """
    hosts = F.slice(host_list(volume(F.col(id_col))), 1, INFO_MAX_HOSTS)
    null_host = F.lit(None).cast("int")
    card = F.transform(
        F.sequence(F.lit(1), F.lit(CARD_ATTEMPTS)),
        lambda a: F.struct(F.lit("card_api").alias("source"), a.alias("attempt"),
                           null_host.alias("host"), F.lit(1).alias("endpoint")),
    )
    info = F.transform(
        hosts,
        lambda h, i: F.struct(F.lit("info_card_json").alias("source"), (i + 1).alias("attempt"),
                              h.alias("host"), F.lit(1).alias("endpoint")),
    )
    content = F.transform(
        F.sequence(F.lit(1), F.lit(CONTENT_ROUNDS * CONTENT_ENDPOINTS)),
        lambda a: F.struct(F.lit("content_v2").alias("source"), a.alias("attempt"),
                           null_host.alias("host"),
                           (F.pmod(a - 1, F.lit(CONTENT_ENDPOINTS)) + 1).alias("endpoint")),
    )
    planned = lines.filter(F.col(id_col).isNotNull()).select(
        F.col(seq_col).alias("request_seq"),
        F.col(id_col).alias("requested_id"),
        F.inline(F.concat(card, info, content)),
    )
    return planned.select(
        "request_seq", "requested_id", "source",
        F.col("attempt").cast("int"), F.col("host").cast("int"), F.col("endpoint").cast("int"),
    )
