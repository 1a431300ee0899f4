"""Which storage host serves which volumes, learned from the responses that have landed.

New hosts take over ranges of volumes.  Product info that was found at its second or third host shows
where a volume lies by now, so the next fetch run can ask the right host first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators import refs
from vitrine.operators.positions import ordered_positions
from vitrine.operators.responses import resolve_responses
from vitrine.plans.fetching import HOSTS_SQL, RESPONSE_WINNERS_SQL
from vitrine.session import configure, work_dir
from vitrine.sources.tables import read_table


def answering_hosts(responses: DataFrame) -> DataFrame:
    """``(vol, host)`` of every product info that landed: its volume and the host that had it."""
    found = resolve_responses(responses.filter(F.col("source") == "info_card_json")).filter(
        F.col("attempt").between(1, refs.INFO_MAX_HOSTS) & F.col("requested_id").isNotNull())
    vol = refs.volume(F.col("requested_id"))
    return found.select(vol.alias("vol"), F.get(refs.host_list(vol), F.col("attempt") - 1).alias("host")).filter(
        "host is not null")


def host_ranges(answers: DataFrame) -> DataFrame:
    """Ranges of volumes that one host serves, from ``(vol, host)`` rows.

    A volume belongs to the host that answered for it most often, the smaller one in a tie.  Volumes
    in a row with the same host have the same distance between their position among all volumes and
    that among the volumes of their host; both are counted part by part, not in one task.
    """
    counts = answers.groupBy("vol", "host").agg(F.count("*").alias("n"))
    volumes = counts.groupBy("vol").agg(
        F.max(F.struct("n", (-F.col("host")).alias("host"))).alias("most"), F.sum("n").alias("responses")).select(
        "vol", (-F.col("most.host")).alias("host"), "responses", F.col("most.n").alias("agreeing"))
    placed = ordered_positions(ordered_positions(volumes, "vol", out="place"), "vol", by=("host",), out="own_place")
    return placed.groupBy("host", F.col("place") - F.col("own_place")).agg(
        F.min("vol").alias("from_vol"), F.max("vol").alias("to_vol"), F.count("*").alias("volumes"),
        F.sum("responses").alias("responses"), F.sum("agreeing").alias("agreeing")).select(
        "from_vol", "to_vol", "host", "volumes", "responses", "agreeing")


def learn_host_ranges(spark: SparkSession, tables: str) -> DataFrame:
    """Writes the learned ranges as a routing table in a fresh folder and returns its rows."""
    configure(spark)
    path = work_dir(spark, "routing") + "/host-ranges"
    ranges = host_ranges(answering_hosts(read_table(spark, tables, "fetch_responses")))
    ranges.write.parquet(path)
    return spark.read.schema(ranges.schema).parquet(path)


# Every product with a response is on a reference line, where its hosts are listed.
HOST_RANGES_SQL = f"""
WITH e AS (
  SELECT h.vol, h.hosts[w.attempt] AS host FROM ({RESPONSE_WINNERS_SQL}) w JOIN ({HOSTS_SQL}) h ON h.id = w.requested_id
  WHERE w.source = 'info_card_json' AND w.attempt BETWEEN 1 AND least(4, len(h.hosts))),
c AS (SELECT vol, host, count(*) AS n, sum(count(*)) OVER (PARTITION BY vol) AS responses FROM e GROUP BY vol, host),
v AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY vol ORDER BY n DESC, host) = 1),
s AS (SELECT *, coalesce(host <> lag(host) OVER (ORDER BY vol), true) AS starts FROM v),
r AS (SELECT *, count(*) FILTER (WHERE starts) OVER (ORDER BY vol) AS part FROM s)
SELECT min(vol) AS from_vol, max(vol) AS to_vol, host, count(*) AS volumes,
       CAST(sum(responses) AS BIGINT) AS responses, CAST(sum(n) AS BIGINT) AS agreeing
FROM r GROUP BY part, host
"""
