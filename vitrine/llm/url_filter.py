"""URL filter: host and path rules first, then logistic regression on hashed character n-grams.

The model is trained on the small labelled table below with Spark ML; extraction, rules and
scoring are built-in expressions, so pages are judged inside the scan.

Defined results for odd input: a null URL or one without ``://`` has an empty host and path,
fits no rule and gets the model's verdict on no n-grams; repeated rows are judged alike; an
empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.text import once


class UrlRule(NamedTuple):
    """Judges the URLs of ``host`` and all its subdomains whose path starts with ``path``."""

    host: str
    path: str
    verdict: str


ALLOW, BLOCK = "allow", "block"

#: Invented URLs with the words that tell junk hosts from ordinary ones.
ALLOWED_URLS = (
    "https://www.example.com/en/10251", "https://blog.example.net/fr/87123.html",
    "https://m.example.org/de/5521/", "http://news.example.com/es/91824?page=2",
    "https://docs.example.net/en/guide/install", "https://wiki.example.org/en/history",
    "https://university.example.org/en/research/2214", "https://library.example.net/de/33410",
    "https://blog.gardening.example.com/en/77120.html", "https://m.cooking.example.com/fr/41023/",
    "https://travel.example.net/es/60811", "https://www.science.example.org/en/1934",
    "https://music.example.com/de/20418", "https://blog.nation.example.org/en/88134",
    "https://weather.example.net/en/3355", "https://health.example.org/fr/71902",
    "https://m.theater.example.com/en/15820", "https://museum.example.org/es/2750/",
    "https://station.example.net/en/49001.html", "https://www.thread.example.com/de/90127",
    "https://blog.other.example.org/en/6631", "https://sports.example.com/en/55217",
    "https://recipes.example.net/fr/18834", "https://school.example.org/en/70245",
    "https://m.within.example.org/en/41377", "https://m.author.example.net/de/7718?page=2",
    "https://m.thoughts.example.org/fr/50286", "https://blog.mother.example.com/en/93214",
    "https://m.nothing.example.com/es/26690", "https://the-times.example.net/en/80412",
)
BLOCKED_URLS = (
    "https://www.casino-royal.example.com/en/10251", "https://casino-bonus.example.net/fr/87123.html",
    "https://blog.online-casino.example.org/de/5521/", "http://win-big.example.com/es/91824?page=2",
    "https://www.spam-mail.example.net/en/3355", "https://spam-links.example.org/en/1934",
    "https://m.link-farm.example.com/fr/41023/", "https://content-farm.example.org/en/2214",
    "https://poker-win.example.net/de/33410", "https://blog.free-poker.example.com/en/77120.html",
    "https://cheap-pills.example.net/es/60811", "https://www.pills-shop.example.org/en/88134",
    "https://xxx-videos.example.com/de/20418", "https://adult-xxx.example.net/en/49001.html",
    "https://sports-betting.example.org/fr/71902", "https://m.betting-win.example.com/en/15820",
    "https://payday-loans.example.net/es/2750/", "https://fast-loans.example.com/de/90127",
    "https://free-money.example.org/en/6631", "https://www.slots-jackpot.example.net/en/55217",
    "https://jackpot-win.example.com/fr/18834", "https://replica-watches.example.org/en/70245",
    "https://cracked-warez.example.net/en/12007", "https://seo-spam.example.com/en/31188",
    "https://m.best-bets.example.org/en/41377", "https://bets-online.example.net/de/7718?page=2",
    "https://ads-network.example.org/fr/50286", "https://m.click-track.example.com/en/93214",
    "https://m.ads-click.example.com/es/26690", "https://track-ads.example.net/en/80412",
)

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PARTS = "(?s)^.*?://([^/?#]*)([^?#]*)"
GRAM_SIZES = (3, 4, 5)
FEATURES = 1 << 14


def host_of(url: Column) -> Column:
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), PARTS, 1), UPPER, LOWER)


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), PARTS, 2)


def _grams(chars: Column, size: int, mark: str) -> Column:
    return F.transform(
        F.slice(chars, 1, F.greatest(F.size(chars) - (size - 1), F.lit(0))),
        lambda c, i: F.concat(F.lit(mark), c, *(F.get(chars, i + k) for k in range(1, size))))


def char_grams(text: Column, mark: str) -> Column:
    """All runs of 3 to 5 characters of a text, each after ``mark``."""
    return once(F.split(text, ""), lambda chars: F.flatten(
        F.array(*(_grams(chars, size, mark) for size in GRAM_SIZES))))


def _with_grams(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "grams", F.concat(char_grams(F.col("host"), "host "), char_grams(F.col("path"), "path ")))


def train(spark: SparkSession, allowed: tuple[str, ...] = ALLOWED_URLS,
          blocked: tuple[str, ...] = BLOCKED_URLS) -> PipelineModel:
    """A model of which URLs to block, from the labelled ones (a few dozen rows)."""
    rows = [F.struct(F.lit(url).alias("url"), F.lit(label).alias("label"))
            for label, urls in ((0.0, allowed), (1.0, blocked)) for url in urls]
    labelled = spark.range(0, 1, 1, 1).select(F.inline(F.array(*rows)))
    labelled = _with_grams(labelled.select("label", host_of(F.col("url")).alias("host"),
                                           path_of(F.col("url")).alias("path")))
    hashing = HashingTF(numFeatures=FEATURES, binary=True, inputCol="grams", outputCol="features")
    model = LogisticRegression(regParam=0.01, maxIter=50).fit(hashing.transform(labelled))
    return PipelineModel([hashing, model])


def _matching_rule(host: Column, path: Column, rules: tuple[UrlRule, ...]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none does."""
    nothing = F.lit(None).cast("struct<rule:string,verdict:string>")
    longest_last = sorted(rules, key=lambda r: len(r.host + r.path))
    return reduce(
        lambda shorter, r: F.when(
            ((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path),
            F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")),
        ).otherwise(shorter), longest_last, nothing)


def judge_urls(pages: DataFrame, model: PipelineModel, rules: tuple[UrlRule, ...] = (),
               threshold: float = 0.5) -> DataFrame:
    """One row per page: ``page_id, host, path, rule, verdict, score``.

    ``score`` is the model's probability that the URL is junk; it decides where no rule fits.
    """
    parts = pages.select("page_id", host_of(pages["url"]).alias("host"), path_of(pages["url"]).alias("path"))
    scored = model.transform(_with_grams(parts)).select(
        "page_id", "host", "path", vector_to_array("probability")[1].alias("score"),
        _matching_rule(F.col("host"), F.col("path"), rules).alias("fit"))
    own = F.when(F.col("score") >= threshold, F.lit(BLOCK)).otherwise(F.lit(ALLOW))
    return scored.select("page_id", "host", "path", "fit.rule",
                         F.coalesce("fit.verdict", own).alias("verdict"), "score")
