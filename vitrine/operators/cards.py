"""Card payloads: primary product, typed card fields, rating, prices, variants and images.

Everything works on a variant holding the primary product, so each card body is parsed once
(see ``with_product``) and all fields are read from it in generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions import json as J
from vitrine.functions.text import has_text
from vitrine.operators.refs import floor_div

# Card key -> output column, integer coercion.
CARD_INT_FIELDS = (
    ("id", "id"),
    ("priceU", "price_u"),
    ("salePriceU", "sale_price_u"),
    ("feedbacks", "feedbacks"),
    ("subjectId", "category_id"),
    ("subjectParentId", "category_parent_id"),
    ("root", "root"),
    ("kindId", "kind_id"),
    ("pics", "pics"),
)
CARD_TEXT_FIELDS = ("name", "brand", "supplier")
CARD_DOUBLE_FIELDS = (("reviewRating", "review_rating"), ("rating", "rating"))

CARD_COLUMNS = ("id", "name", "brand", "supplier", "price_u", "sale_price_u", "feedbacks",
                "category_id", "category_parent_id", "root", "kind_id", "pics",
                "review_rating", "rating")


def primary_product(body: Column) -> Column:
    """First JSON object in ``data.products`` of a card body, as a variant; else null."""
    products = J.as_array(J.strict_json(body), "$.data.products")
    objects = F.filter(products, lambda x: J.is_object(x))
    return F.get(objects, 0)


def with_product(df: DataFrame, body_col: str, out: str = "_product") -> DataFrame:
    """Add the primary product variant of ``body_col``, computed once per row.

    ``<out>_texts`` is the same product with numbers in text fields as strings, which keeps their
    spelling; it is null where there are none."""
    body = F.col(body_col)
    spelled = J.numbers_as_text(body, CARD_TEXT_FIELDS)
    return df.withColumns({
        out: J.evaluated_once(primary_product(body)),
        f"{out}_texts": J.evaluated_once(F.when(spelled != body, primary_product(spelled)))})


def card_fields(product: Column, texts: Column | None = None) -> dict[str, Column]:
    """Typed card columns read from a primary product variant.

    ``texts`` is the product to read text fields from, where it is not null."""
    named = product if texts is None else F.coalesce(texts, product)
    cols: dict[str, Column] = {}
    for key, name in CARD_INT_FIELDS:
        cols[name] = J.loose_int(J.get(product, f"$.{key}"))
    for key in CARD_TEXT_FIELDS:
        cols[key] = J.loose_text(J.get(named, f"$.{key}"))
    for key, name in CARD_DOUBLE_FIELDS:
        cols[name] = J.loose_double(J.get(product, f"$.{key}"))
    return {c: cols[c] for c in CARD_COLUMNS}


def resolved_rating(review_rating: Column, rating: Column) -> Column:
    """The review rating unless it is null or zero, else the plain rating (zero is not null)."""
    return F.when(review_rating.isNotNull() & (review_rating != F.lit(0.0)), review_rating) \
        .otherwise(rating)


def _size_price(entry: Column) -> Column:
    price = J.get(entry, "$.price")
    qualifies = J.is_object(entry) & J.is_object(price)
    product = J.get(price, "$.product")
    basic = J.truncating_number(J.get(price, "$.basic"))
    sale = F.when(J.is_falsy(product), J.truncating_number(J.get(price, "$.total"))) \
        .otherwise(J.truncating_number(product))
    return F.when(qualifies, F.struct(basic.alias("b"), sale.alias("t")))


def size_prices(product: Column) -> Column:
    """``struct<b, t>`` from the first size entry with a usable list or sale price, or null.

    List price comes from ``price.basic``; sale price from ``price.product``, or from
    ``price.total`` when ``product`` is missing, null, zero, false or the empty string.
    """
    entries = F.transform(J.as_array(product, "$.sizes"), _size_price)
    usable = F.filter(entries, lambda e: e.isNotNull() & (e["b"].isNotNull() | e["t"].isNotNull()))
    return F.get(usable, 0)


def resolved_prices(price_u: Column, sale_price_u: Column, sizes: Column) -> tuple[Column, Column]:
    """Final (price, sale_price): top-level values, backfilled from sizes when one is null.

    Once backfill runs, a top-level zero is replaced as well, possibly by null.
    """
    backfill = price_u.isNull() | sale_price_u.isNull()
    price = F.when(backfill & (price_u.isNull() | (price_u == 0)), sizes["b"]).otherwise(price_u)
    sale = F.when(backfill & (sale_price_u.isNull() | (sale_price_u == 0)), sizes["t"]) \
        .otherwise(sale_price_u)
    return price, sale


def color_names(product: Column) -> Column:
    """Names of object entries of ``colors`` with a non-blank string name, in order."""
    entries = F.coalesce(J.as_array(product, "$.colors"), F.array())
    names = F.transform(entries, lambda e: F.when(J.is_object(e),
                                                   J.as_string(J.get(e, "$.name"))))
    return F.filter(names, lambda n: has_text(n))


def size_labels(product: Column) -> Column:
    """Per object entry of ``sizes``: its non-blank ``name``, else its non-blank ``origName``."""
    entries = F.coalesce(J.as_array(product, "$.sizes"), F.array())

    def label(e: Column) -> Column:
        name = J.as_string(J.get(e, "$.name"))
        orig = J.as_string(J.get(e, "$.origName"))
        chosen = F.when(has_text(name), name).when(has_text(orig), orig)
        return F.when(J.is_object(e), chosen)

    return F.filter(F.transform(entries, label), lambda n: n.isNotNull())


def photo_count(info_body: Column, product: Column) -> Column:
    """Image count: the info payload's ``media.photo_count``, else the card's ``pics``, else 0."""
    return F.coalesce(
        J.with_value(J.get(J.strict_json(info_body), "$.media.photo_count"), J.loose_int),
        J.loose_int(J.get(product, "$.pics")),
        F.lit(0),
    )


DEFAULT_IMAGE_BASE = "https://images.example.test"


def image_urls(id_col: Column, n: Column, base: str = DEFAULT_IMAGE_BASE) -> Column:
    """``<base>/<vol>/<part>/<id>-<k>.jpg`` for k = 1..n; an empty list when n <= 0 or beyond 32 bits."""
    vol = floor_div(id_col, 100_000).cast("bigint").cast("string")
    prt = floor_div(id_col, 1_000).cast("bigint").cast("string")
    prefix = F.concat(F.lit(base.rstrip("/")), F.lit("/"), vol, F.lit("/"), prt, F.lit("/"),
                      id_col.cast("string"), F.lit("-"))
    urls = F.transform(F.sequence(F.lit(1).cast("bigint"), F.coalesce(n.try_cast("int"), F.lit(0)).cast("bigint")),
                       lambda k: F.concat(prefix, k.cast("string"), F.lit(".jpg")))
    return F.when(n.try_cast("int") > 0, urls).otherwise(F.array().cast("array<string>"))
