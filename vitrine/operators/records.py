"""Product records: one flat record per reference line, built from its three payloads.

Everything is keyed by the line's ``seq`` (the ``request_seq`` of its responses), which is
unique per line, so the joins here never concentrate a popular product on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.operators import cards as C
from vitrine.operators.descriptions import with_descriptions
from vitrine.operators.refs import resolve_id
from vitrine.operators.responses import EMPTY_OBJECT, winners_by_request
from vitrine.session import checkpoint_root

SOURCES_TYPE = T.StructType([
    T.StructField("card_api", T.StringType()),
    T.StructField("info_card_json", T.StringType()),
    T.StructField("content_v2", T.StringType()),
])

RECORD_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("supplier", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("price", T.LongType()),
    T.StructField("sale_price", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("feedbacks", T.LongType()),
    T.StructField("category_id", T.LongType()),
    T.StructField("category_parent_id", T.LongType()),
    T.StructField("root", T.LongType()),
    T.StructField("kind_id", T.LongType()),
    T.StructField("sources", SOURCES_TYPE),
])
RECORD_COLUMNS = [f.name for f in RECORD_SCHEMA.fields]


def resolved_lines(ref_lines: DataFrame) -> DataFrame:
    """Every reference line with the product id it names (null when none)."""
    return ref_lines.select("seq", "list_name", "line", resolve_id("line").alias("id"))


def payload_table(responses: DataFrame) -> DataFrame:
    """Per request_seq: the three winning bodies, the primary product and the description.

    One row per request_seq that has any landed response.
    """
    return C.with_product(with_descriptions(winners_by_request(responses)), "card_api_body")


def record_columns(df: DataFrame, requested: str = "id") -> DataFrame:
    """Record columns from a line joined to its payload table (columns may be null).

    ``requested`` is the line's resolved id, kept as ``requested_id``.
    """
    p = F.col("_product")
    f = C.card_fields(p, F.col("_product_texts"))
    sizes = C.size_prices(p)
    price, sale = C.resolved_prices(f["price_u"], f["sale_price_u"], sizes)
    content = F.when(F.col("info_description").isNotNull(), F.lit(EMPTY_OBJECT)) \
        .otherwise(F.coalesce(F.col("content_v2_body"), F.lit(EMPTY_OBJECT)))
    has = p.isNotNull()
    return df.select(
        F.col("seq"),
        F.coalesce(F.when(has, f["id"]), F.col(requested)).alias("id"),
        F.when(has, f["name"]).alias("name"),
        F.when(has, f["brand"]).alias("brand"),
        F.when(has, f["supplier"]).alias("supplier"),
        F.col("description"),
        F.when(has, price).alias("price"),
        F.when(has, sale).alias("sale_price"),
        F.when(has, C.resolved_rating(f["review_rating"], f["rating"])).alias("rating"),
        F.when(has, f["feedbacks"]).alias("feedbacks"),
        F.when(has, f["category_id"]).alias("category_id"),
        F.when(has, f["category_parent_id"]).alias("category_parent_id"),
        F.when(has, f["root"]).alias("root"),
        F.when(has, f["kind_id"]).alias("kind_id"),
        F.struct(
            F.coalesce(F.col("card_api_body"), F.lit(EMPTY_OBJECT)).alias("card_api"),
            F.coalesce(F.col("info_card_json_body"), F.lit(EMPTY_OBJECT)).alias("info_card_json"),
            content.alias("content_v2"),
        ).alias("sources"),
        F.col(requested).alias("requested_id"),
        F.col("tier"),
        (has & f["id"].isNotNull()).alias("_payload_id"),
        f["id"].alias("product_id"),
        f["price_u"].alias("price_u"),
        f["sale_price_u"].alias("sale_price_u"),
        sizes["b"].alias("size_price"),
        sizes["t"].alias("size_sale"),
        has.alias("has_product"),
        F.col("_product"),
        F.col("info_card_json_body"),
    )


def assemble_details(ref_lines: DataFrame, responses: DataFrame) -> DataFrame:
    """``assemble_products`` rows plus the intermediate columns that reports look at."""
    lines = resolved_lines(ref_lines).filter(F.col("id").isNotNull())
    joined = lines.join(payload_table(responses), lines["seq"] == F.col("request_seq"), "left")
    return record_columns(joined)


def assemble_products(ref_lines: DataFrame, responses: DataFrame) -> DataFrame:
    """Exactly one record per line whose reference names a product id."""
    return assemble_details(ref_lines, responses).select(*RECORD_COLUMNS)


def empty_record(seq_col: str = "seq") -> list:
    """Record columns for a line that names no usable id: all null, payloads ``'{}'``."""
    cols = [F.col(seq_col).alias("seq")]
    for field in RECORD_SCHEMA.fields[1:-1]:
        cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    cols.append(F.struct(*[F.lit(EMPTY_OBJECT).alias(n) for n in SOURCES_TYPE.names]).alias("sources"))
    return cols


def records_from_refs(ref_lines: DataFrame, responses: DataFrame) -> DataFrame:
    """One record per reference line, blank or unresolvable ones included, in ``seq`` order.

    Sorting reads its input twice, first to find the ranges, so the records are saved before it.
    """
    checkpoint_root(ref_lines.sparkSession)
    lines = resolved_lines(ref_lines)
    joined = lines.join(payload_table(responses), lines["seq"] == F.col("request_seq"), "left")
    built = record_columns(joined)
    empty = dict(zip(RECORD_COLUMNS, empty_record()))
    cols = [F.col("seq")] + [
        F.when(F.col("requested_id").isNotNull(), F.col(c)).otherwise(empty[c]).alias(c)
        for c in RECORD_COLUMNS[1:]
    ]
    return built.select(*cols).checkpoint().orderBy("seq")
