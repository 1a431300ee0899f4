"""Description search over info and content payloads, in document order.

``search(x, keys)``: at an object, the first wanted key (in priority order) whose value is a
string with a non-whitespace character wins; otherwise members are searched in document
order, arrays in index order.  On the node table this is the candidate with the smallest
(parent pre-order position, key priority): an object's own key beats anything nested in it,
and an earlier sibling's subtree beats a later one.

Description cascade, first hit wins:

1. info payload: search for ``description``;
2. content payload: top-level ``description``;
3. content ``data.products``, then ``data.cards``, then ``data.list``: search each object entry;
4. content ``data`` (an object): search;
5. the whole content payload: search.

Most info payloads have a top-level description, which wins any search.  It is read with
built-in functions, and only the payloads of the other requests are walked node by node.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions import json as J
from vitrine.functions.nodes import explode_nodes
from vitrine.functions.text import has_text
from vitrine.operators.responses import stacked_bodies

CONTENT_KEYS = ("description", "descriptionText", "description_html", "text")
INFO_KEYS = ("description",)
ENTRY_LISTS = ("products", "cards", "list")


def _rank(member: Column, keys: Sequence[str]) -> Column:
    return F.array_position(F.array(*[F.lit(k) for k in keys]), member)


def candidates(docs: DataFrame, keys_cols: Sequence[str], keys: Sequence[str],
               body: str = "body") -> DataFrame:
    """String members named in ``keys`` with non-blank text, one row each, in document order."""
    nodes = explode_nodes(docs, keys_cols, body=body, members=keys)
    return nodes.filter(has_text(F.col("scalar"))).withColumn("key_rank", _rank(F.col("member"), keys))


def search_first(docs: DataFrame, key: str, keys: Sequence[str], body: str = "body") -> DataFrame:
    """Per document key: the first hit of ``search(body, keys)`` as ``text`` (null if none)."""
    found = candidates(docs, [key], keys, body).groupBy(key).agg(
        F.min_by("scalar", F.struct("parent_pos", "key_rank")).alias("text")
    )
    return docs.select(key).join(found, key, "left")


def top_description(body: Column) -> Column:
    """An object's own ``description`` if it is text that isn't blank, else null."""
    text = J.with_value(J.get(J.strict_json(body), "$.description"), J.as_string)
    return J.evaluated_once(J.with_value(text, lambda t: F.when(has_text(t), t)))


def info_description(resolved: DataFrame) -> DataFrame:
    """The tier-1 description of every request_seq whose info winner has one."""
    info = resolved.filter(F.col("source") == "info_card_json").select(
        "request_seq", "body", top_description(F.col("body")).alias("description"))
    nested = candidates(info.filter("description is null"), ["request_seq"], INFO_KEYS).groupBy(
        "request_seq").agg(F.min_by("scalar", F.struct("parent_pos", "key_rank")).alias("description"))
    return info.filter("description is not null").select("request_seq", "description").unionByName(nested)


def _walked_tiers(docs: DataFrame) -> DataFrame:
    """Per request_seq with any description in ``docs``: description, tier and tier-1 result."""
    cand = candidates(docs, ["request_seq", "source"], CONTENT_KEYS)
    seg = F.split(F.col("pointer"), "/")
    is_info = F.col("source") == "info_card_json"
    is_content = F.col("source") == "content_v2"
    order = F.struct("parent_pos", "key_rank")
    in_entry = (
        is_content & (F.col("depth") >= 4) & (F.substring("ancestry", 1, 4) == F.lit("ooao"))
        & (seg.getItem(1) == "data") & seg.getItem(2).isin(*ENTRY_LISTS)
    )
    list_rank = _rank(seg.getItem(2), ENTRY_LISTS)
    in_data = (is_content & (F.col("depth") >= 2) & (F.substring("ancestry", 1, 2) == F.lit("oo"))
               & (seg.getItem(1) == "data"))
    tiers = cand.groupBy("request_seq").agg(
        F.min_by("scalar", F.when(is_info & (F.col("member") == "description"), order)).alias("t1"),
        F.min_by("scalar", F.when(is_content & (F.col("depth") == 1)
                                  & (F.col("member") == "description"), order)).alias("t2"),
        F.min_by("scalar", F.when(in_entry, F.struct(list_rank.alias("l"), "parent_pos",
                                                     "key_rank"))).alias("t3"),
        F.min_by("scalar", F.when(in_data, order)).alias("t4"),
        F.min_by("scalar", F.when(is_content, order)).alias("t5"),
    )
    tier_cols = ["t1", "t2", "t3", "t4", "t5"]
    tier = F.coalesce(*[F.when(F.col(t).isNotNull(), F.lit(i + 1)) for i, t in enumerate(tier_cols)])
    found = tiers.select(
        "request_seq",
        F.coalesce(*[F.col(t) for t in tier_cols]).alias("description"),
        tier.cast("int").alias("tier"),
        F.col("t1").alias("info_description"),
    )
    return found


def with_descriptions(winners: DataFrame) -> DataFrame:
    """A ``winners_by_request`` table with ``description`` and the ``tier`` that supplied it.

    ``info_description`` is the tier-1 result alone (null when the info payload has none).
    """
    own = winners.withColumn("_top", top_description(F.col("info_card_json_body")))
    docs = stacked_bodies(own.filter("_top is null"), ("info_card_json", "content_v2"))
    walked = _walked_tiers(docs.filter(F.col("body") != F.lit("{}"))).select(
        "request_seq", F.struct("description", "tier", "info_description").alias("_walked"))
    top = F.when(F.col("_top").isNotNull(), F.struct(
        F.col("_top").alias("description"), F.lit(1).alias("tier"), F.col("_top").alias("info_description")))
    return own.join(walked, "request_seq", "left").withColumn("_found", F.coalesce(top, "_walked")).select(
        *winners.columns, "_found.*")
