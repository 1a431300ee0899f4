"""Staged product lines: parsing, validation, shard numbering, keep-last dedup and projection.

A staged line is one raw JSONL line.  ``parse_staged`` turns lines into typed product rows
with an ``outcome`` column; every later step of a load works on those rows:

    lines -> parse_staged -> valid rows -> shard by position -> keep last per id -> project

The typing rules: integer fields accept JSON integers or strings that trim to a sign and ASCII
digits (fractions give null); text fields keep strings unchanged and render other scalars as
JSON text (containers give null); ``rating`` accepts JSON numbers or numeric strings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.functions import json as J
from vitrine.functions.text import parse_ascii_int, parse_decimal, trim_ws
from vitrine.operators.positions import ordered_positions

INT_FIELDS = ("id", "price", "sale_price", "feedbacks", "category_id",
              "category_parent_id", "root", "kind_id")
TEXT_FIELDS = ("name", "brand", "supplier", "description")

# Typed product columns in record order.
RECORD_COLUMNS = ("id", "name", "brand", "supplier", "description", "price", "sale_price",
                  "rating", "feedbacks", "category_id", "category_parent_id", "root", "kind_id")

# Columns of a lite dataset, in this fixed order.
LITE_COLUMNS = ("id", "name", "brand", "supplier", "description", "price", "sale_price",
                "rating", "feedbacks", "category_id", "category_parent_id", "shard")

RECORD_TYPES: dict[str, T.DataType] = {
    **{c: T.LongType() for c in INT_FIELDS},
    **{c: T.StringType() for c in TEXT_FIELDS},
    "rating": T.DoubleType(),
    "shard": T.IntegerType(),
}

LITE_SCHEMA = T.StructType([T.StructField(c, RECORD_TYPES[c]) for c in LITE_COLUMNS])

# Keys a staged object may carry that are not passed through as extra columns.
PAYLOAD_KEY = "sources"
SHARD_KEY = "shard"

N_SHARDS = 10

# Validation outcomes, in the order the rules are checked.
OUTCOMES = ("blank", "bad_json", "not_object", "bad_id", "bad_price", "short_name",
            "short_description", "valid")


FIELD_TEXTS = "struct<" + ", ".join(f"`{name}`: string" for name in RECORD_COLUMNS) + ">"


def record_outcome() -> Column:
    """The first rule that a typed record breaks, or ``valid``."""
    return (
        F.when(F.col("id").isNull() | (F.col("id") == 0), "bad_id")
        .when(F.col("price").isNull() | (F.col("price") == 0), "bad_price")
        .when(F.col("name").isNull() | (F.length("name") < 3), "short_name")
        .when(F.col("description").isNull() | (F.length("description") < 10), "short_description")
        .otherwise("valid")
    )


def parse_staged(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Type every staged line and give it an outcome.

    Adds the typed record columns, ``_object`` (the trimmed object text, null for non-objects)
    and ``outcome``.
    """
    text = trim_ws(F.col(line_col))
    parsed = lines.withColumn("_text", J.evaluated_once(text))
    parsed = parsed.withColumn("_v", J.evaluated_once(J.strict_json(F.col("_text"))))
    is_obj = F.col("_v").isNotNull() & F.col("_text").startswith("{")
    parsed = parsed.withColumn("_object", F.when(is_obj, F.col("_text")))
    parsed = parsed.withColumn(
        "_f", J.evaluated_once(F.from_json(J.numbers_as_text("_object", TEXT_FIELDS), FIELD_TEXTS))
    )
    cols: dict[str, Column] = {}
    for c in INT_FIELDS:
        cols[c] = parse_ascii_int(trim_ws(F.col(f"_f.{c}")))
    for c in TEXT_FIELDS:
        k = J.kind(J.get("_v", f"$.{c}"))
        cols[c] = F.when(~k.isin(J.OBJECT, J.ARRAY), F.col(f"_f.{c}"))
    cols["rating"] = parse_decimal(F.col("_f.rating"))
    parsed = parsed.withColumns(cols)
    outcome = (
        F.when(F.col("_text") == F.lit(""), "blank")
        .when(F.col("_v").isNull(), "bad_json")
        .when(F.col("_object").isNull(), "not_object")
        .otherwise(record_outcome())
    )
    return parsed.withColumn("outcome", outcome).drop("_text", "_v", "_f")


def extra_values(members: Column, known: Sequence[str]) -> Column:
    """The entries of a map whose keys are not in ``known``."""
    return F.map_filter(members, lambda key, value: ~key.isin(*known))


def extra_texts(known: Sequence[str]) -> Column:
    """The keys of ``_object`` outside ``known``, with strings unchanged and other values as JSON text."""
    return extra_values(F.from_json("_object", "map<string,string>"), known)


def discover_extra_keys(parsed_valid: DataFrame) -> list[str]:
    """Names of the keys outside the record schema, sorted.

    Collects only the distinct key names, which are bounded by the payload vocabulary, not by
    the number of rows.
    """
    known = list(RECORD_COLUMNS) + [PAYLOAD_KEY, SHARD_KEY]
    keys = parsed_valid.select(
        F.explode(F.map_keys(extra_texts(known))).alias("k")
    ).distinct().collect()
    return sorted(r["k"] for r in keys)


def raw_column_names(extra_keys: Sequence[str]) -> dict[str, str]:
    """The column of each unknown key: the key itself, or with ``_2``, ``_3`` and so on after it if it
    differs only in case from a column before it, since Parquet readers ignore case by default."""
    used = {c.lower() for c in (*RECORD_COLUMNS, SHARD_KEY, "line_seq")}
    names = {}
    for key in sorted(extra_keys):
        name, n = key, 2
        while name.lower() in used:
            name, n = f"{key}_{n}", n + 1
        used.add(name.lower())
        names[key] = name
    return names


def valid_rows(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("outcome") == "valid")


def shard_numbers(keys: DataFrame, by: Sequence[str] = ("batch",), order_col: str = "line_seq",
                  n_shards: int = N_SHARDS) -> DataFrame:
    """``keys`` with the round-robin ``shard``: position within the run (``by``) by file order, mod n."""
    positioned = ordered_positions(keys, order_col, by=by, out="_pos")
    return positioned.withColumn("shard", (F.col("_pos") % F.lit(n_shards)).cast("int")).drop("_pos")


def assign_shards(valid: DataFrame, by: Sequence[str] = ("batch",), order_col: str = "line_seq",
                  n_shards: int = N_SHARDS) -> DataFrame:
    """Round-robin shard per valid row, replacing any incoming one.

    Only the keys are numbered; ``order_col``, unique per row, brings the shards back to the rows.
    """
    shards = shard_numbers(valid.select(*by, order_col), by, order_col, n_shards)
    return valid.drop(SHARD_KEY).join(shards.select(order_col, "shard"), order_col)


def keep_last(df: DataFrame, keys: Sequence[str] = ("batch", "id"),
              order_col: str = "line_seq") -> DataFrame:
    """The row with the greatest ``order_col`` per key.

    An aggregate rather than a window: partial aggregation collapses a hot key on the map side,
    so no task receives all rows of one id.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c != order_col]
    last = F.max(F.struct(F.col(order_col), *[F.col(c) for c in rest])).alias("_last")
    return df.groupBy(*keys).agg(last).select(*keys, "_last.*")


def project_lite(df: DataFrame, leading: Sequence[str] = ()) -> DataFrame:
    """The lite columns in fixed order; missing columns become typed nulls."""
    cols = []
    for c in list(leading) + list(LITE_COLUMNS):
        if c in df.columns:
            cols.append(F.col(c).cast(RECORD_TYPES[c]).alias(c) if c in RECORD_TYPES else F.col(c))
        else:
            cols.append(F.lit(None).cast(RECORD_TYPES.get(c, T.StringType())).alias(c))
    return df.select(*cols)


def project_raw(df: DataFrame, extra_keys: Sequence[str], leading: Sequence[str] = (),
                trailing: Sequence[str] = ()) -> DataFrame:
    """Every record column except the payloads, extra keys as text columns (see
    ``raw_column_names``), then ``shard``.

    Extra values keep strings unchanged and render other values as JSON text; rows without
    the key get null, and a repeated key gives its last value.
    """
    known = list(RECORD_COLUMNS) + [PAYLOAD_KEY, SHARD_KEY]
    extras = F.map_entries(extra_texts(known))

    def last_value(name: str) -> Column:
        return F.try_element_at(F.filter(extras, lambda e: e["key"] == name), F.lit(-1))["value"]

    cols = [F.col(c) for c in leading] + [F.col(c) for c in RECORD_COLUMNS]
    cols += [last_value(key).alias(name) for key, name in raw_column_names(extra_keys).items()]
    return df.select(*cols, "shard", *trailing)
