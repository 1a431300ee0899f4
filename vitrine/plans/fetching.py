"""Fetch-side jobs: reference lines, planned requests, landed responses and product records.

Each public function takes a session and the folder holding the landed tables, and returns a
DataFrame.  They compose the operators in ``vitrine.operators``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.nodes import explode_nodes
from vitrine.functions.text import is_blank, parse_ascii_int, trim_ws
from vitrine.operators import cards as C
from vitrine.operators import descriptions as D
from vitrine.operators import records as R
from vitrine.operators import refs
from vitrine.operators import responses as RS
from vitrine.operators.price_history import price_periods
from vitrine.session import configure
from vitrine.sources.tables import read_table


def _tables(spark: SparkSession, tables: str, *names: str) -> list[DataFrame]:
    configure(spark)
    return [read_table(spark, tables, n) for n in names]


# ---------------------------------------------------------------- reference lines

def resolve_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Every reference line keyed by the product id it names (bare id or product URL)."""
    (lines,) = _tables(spark, tables, "ref_lines")
    return R.resolved_lines(lines).select("seq", "line", "id")


class EmptyIdList(ValueError):
    """The id list holds no lines."""


def scan_id_list(spark: SparkSession, tables: str) -> DataFrame:
    """Non-blank id-list lines in file order: the integer read, or status ``not_integer``.

    An id list without any line is an error, as a missing one is.
    """
    (lines,) = _tables(spark, tables, "ref_lines")
    if lines.limit(1).count() == 0:
        raise EmptyIdList(f"the id list in {tables} holds no lines")
    return id_list_rows(lines).orderBy("seq")


def id_list_rows(lines: DataFrame) -> DataFrame:
    value = parse_ascii_int(trim_ws("line"))
    return lines.filter(~is_blank("line")).select(
        "seq", "list_name", value.alias("id"),
        F.when(value.isNull(), "not_integer").otherwise("ok").alias("status"),
    )


def route_hosts(spark: SparkSession, tables: str) -> DataFrame:
    """Storage hosts per distinct requested id, by volume range."""
    (lines,) = _tables(spark, tables, "ref_lines")
    ids = R.resolved_lines(lines).select("id").filter(F.col("id").isNotNull()).distinct()
    return refs.route_hosts(ids)


def plan_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Every possible fetch attempt per resolved line, for the three sources."""
    (lines,) = _tables(spark, tables, "ref_lines")
    return refs.plan_requests(R.resolved_lines(lines))


def requests_per_host(spark: SparkSession, tables: str) -> DataFrame:
    """Planned info-source attempts per storage host: attempts, distinct ids, first attempts."""
    info = plan_requests(spark, tables).filter(F.col("source") == "info_card_json")
    return info.groupBy("host").agg(
        F.count(F.lit(1)).alias("requests"),
        F.countDistinct("requested_id").alias("ids"),
        F.count_if(F.col("attempt") == 1).alias("primary_requests"),
    )


def duplicate_refs(spark: SparkSession, tables: str) -> DataFrame:
    """Product ids named on two or more reference lines, with where they appear."""
    (lines,) = _tables(spark, tables, "ref_lines")
    resolved = R.resolved_lines(lines).filter(F.col("id").isNotNull())
    return resolved.groupBy("id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.countDistinct("list_name").alias("lists"),
    ).filter(F.col("lines") >= 2)


# ---------------------------------------------------------------- landed responses

def scan_landed_responses(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct landed responses with a ``usable`` flag."""
    (responses,) = _tables(spark, tables, "fetch_responses")
    return RS.scan_landed(responses)


def resolve_responses(spark: SparkSession, tables: str) -> DataFrame:
    """First successful attempt per request and source, reduced to one JSON object."""
    (responses,) = _tables(spark, tables, "fetch_responses")
    return RS.resolve_responses(responses)


def response_success_by_attempt(spark: SparkSession, tables: str) -> DataFrame:
    """Success rate of landed attempts per source and attempt number."""
    (responses,) = _tables(spark, tables, "fetch_responses")
    return RS.success_by_attempt(responses)


def _card_winners(spark: SparkSession, tables: str) -> DataFrame:
    (responses,) = _tables(spark, tables, "fetch_responses")
    cards = responses.filter(F.col("source") == "card_api")
    winners = RS.resolve_responses(cards).select("request_seq", "body")
    return C.with_product(winners, "body")


def select_primary_product(spark: SparkSession, tables: str) -> DataFrame:
    """The primary product object of each card winner, as JSON text (null without one)."""
    w = _card_winners(spark, tables)
    return w.select("request_seq", F.to_json(F.col("_product")).alias("product"))


def project_card_fields(spark: SparkSession, tables: str) -> DataFrame:
    """Typed, renamed card columns of each primary product."""
    w = _card_winners(spark, tables).filter(F.col("_product").isNotNull())
    fields = C.card_fields(F.col("_product"), F.col("_product_texts"))
    return w.select("request_seq", *[col.alias(name) for name, col in fields.items()])


def resolve_rating(spark: SparkSession, tables: str) -> DataFrame:
    """Review rating unless null or zero, else the plain rating, per primary product."""
    w = _card_winners(spark, tables).filter(F.col("_product").isNotNull())
    f = C.card_fields(F.col("_product"))
    return w.select("request_seq",
                    C.resolved_rating(f["review_rating"], f["rating"]).alias("rating"))


def resolve_prices(spark: SparkSession, tables: str) -> DataFrame:
    """Final list and sale price per primary product, backfilled from sizes when needed."""
    w = _card_winners(spark, tables).filter(F.col("_product").isNotNull())
    p = F.col("_product")
    f = C.card_fields(p)
    price, sale = C.resolved_prices(f["price_u"], f["sale_price_u"], C.size_prices(p))
    return w.select("request_seq", price.alias("price"), sale.alias("sale_price"))


def extract_variants(spark: SparkSession, tables: str) -> DataFrame:
    """Color names and size labels of each card winner's primary product, in order."""
    w = _card_winners(spark, tables)
    p = F.col("_product")
    empty = F.array().cast("array<string>")
    return w.select(
        "request_seq",
        F.when(p.isNotNull(), C.color_names(p)).otherwise(empty).alias("colors"),
        F.when(p.isNotNull(), C.size_labels(p)).otherwise(empty).alias("sizes"),
    )


def search_nested_text(spark: SparkSession, tables: str) -> DataFrame:
    """First non-blank text under a description key of each content winner, in document order."""
    (responses,) = _tables(spark, tables, "fetch_responses")
    content = RS.resolve_responses(responses.filter(F.col("source") == "content_v2"))
    return D.search_first(content.select("request_seq", "body"), "request_seq", D.CONTENT_KEYS)


def resolve_descriptions(spark: SparkSession, tables: str) -> DataFrame:
    """Description per request by the cascade over info and content payloads, with its tier."""
    (responses,) = _tables(spark, tables, "fetch_responses")
    return D.with_descriptions(RS.winners_by_request(responses)).select(
        "request_seq", "description", "tier")


def plan_fallback_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Resolved lines whose info payload gives no description and so need the content source."""
    lines, responses = _tables(spark, tables, "ref_lines", "fetch_responses")
    resolved = RS.resolve_responses(responses.filter(F.col("source") == "info_card_json"))
    found = D.info_description(resolved)
    wanted = R.resolved_lines(lines).filter(F.col("id").isNotNull())
    return wanted.join(found, wanted["seq"] == found["request_seq"], "left_anti").select(
        F.col("seq").alias("request_seq"), F.col("id").alias("requested_id"))


def plan_next_requests(spark: SparkSession, tables: str) -> DataFrame:
    """What a stopped fetch run sends next: one request per line and source still open."""
    lines, responses = _tables(spark, tables, "ref_lines", "fetch_responses")
    info = RS.resolve_responses(responses.filter(F.col("source") == "info_card_json"))
    planned = refs.plan_requests(R.resolved_lines(lines))
    return RS.next_requests(planned, responses, D.info_description(info))


def product_price_history(spark: SparkSession, tables: str) -> DataFrame:
    """Per product, the periods in which its fetched prices stayed the same."""
    (responses,) = _tables(spark, tables, "fetch_responses")
    winners = RS.timed_winners(responses.filter(F.col("source") == "card_api"))
    cards = C.with_product(winners, "body").filter(F.col("_product").isNotNull())
    fields = C.card_fields(F.col("_product"))
    price, sale = C.resolved_prices(
        fields["price_u"], fields["sale_price_u"], C.size_prices(F.col("_product")))
    seen = cards.select(
        F.coalesce(fields["id"], "requested_id").alias("id"), F.col("fetched_at").alias("seen_at"),
        "request_seq", price.alias("price"), sale.alias("sale_price"))
    return price_periods(seen.filter("price is not null or sale_price is not null"))


def flatten_payload_nodes(spark: SparkSession, tables: str) -> DataFrame:
    """Every JSON node of every winning payload, in document (pre-order) order."""
    (responses,) = _tables(spark, tables, "fetch_responses")
    winners = RS.resolve_responses(responses).select("request_seq", "source", "body")
    nodes = explode_nodes(winners, ["request_seq", "source"])
    return nodes.select("request_seq", "source", "node_pos", "depth", "pointer", "json_type",
                        "scalar")


def infer_payload_schema(spark: SparkSession, tables: str) -> DataFrame:
    """Every key path and JSON type found in each source's winning payloads, with counts."""
    (responses,) = _tables(spark, tables, "fetch_responses")
    winners = RS.resolve_responses(responses).select("source", "body")
    nodes = explode_nodes(winners, ["source"], distinct_paths=True, fields=("path", "json_type"))
    return nodes.groupBy("source", "path", "json_type").agg(
        F.count(F.lit(1)).alias("documents"))


# ---------------------------------------------------------------- product records

def assemble_products(spark: SparkSession, tables: str) -> DataFrame:
    """One flat product record per resolved reference line."""
    lines, responses = _tables(spark, tables, "ref_lines", "fetch_responses")
    return R.assemble_products(lines, responses)


def records_from_refs(spark: SparkSession, tables: str) -> DataFrame:
    """One record per reference line (null record when it names no id), in line order."""
    lines, responses = _tables(spark, tables, "ref_lines", "fetch_responses")
    return R.records_from_refs(lines, responses)


def _details(spark: SparkSession, tables: str) -> DataFrame:
    lines, responses = _tables(spark, tables, "ref_lines", "fetch_responses")
    return R.assemble_details(lines, responses)


def payload_id_mismatch(spark: SparkSession, tables: str) -> DataFrame:
    """Lines whose card payload names a different product id than the one requested."""
    d = _details(spark, tables)
    return d.filter(F.col("has_product") & F.col("product_id").isNotNull()
                    & (F.col("product_id") != F.col("requested_id"))).select(
        "seq", "requested_id", "product_id")


def description_source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Assembled records per description tier (null tier: no description)."""
    return _details(spark, tables).groupBy("tier").agg(F.count(F.lit(1)).alias("records"))


def price_backfill_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Records whose prices were backfilled from sizes, top-level and size values side by side."""
    d = _details(spark, tables)
    return d.filter(F.col("has_product")
                    & (F.col("price_u").isNull() | F.col("sale_price_u").isNull())).select(
        "seq", "price_u", "sale_price_u", "size_price", "size_sale", "price", "sale_price")


def build_image_urls(spark: SparkSession, tables: str, base: str = C.DEFAULT_IMAGE_BASE) -> DataFrame:
    """Numbered image URLs per record, from the info photo count or the card's pics."""
    d = _details(spark, tables).filter(F.col("id").isNotNull())
    n = C.photo_count(F.col("info_card_json_body"), F.col("_product"))
    return d.select(
        "seq", "id", n.try_cast("int").alias("photo_count"),
        C.image_urls(F.col("id"), n, base).alias("image_urls"),
    )


def enrich_records_with_variants(spark: SparkSession, tables: str,
                                 base: str = C.DEFAULT_IMAGE_BASE) -> DataFrame:
    """The extended product record: colors, sizes, image URLs and search text beside each record."""
    product = F.col("_product")
    urls = C.image_urls(F.col("id"), C.photo_count(F.col("info_card_json_body"), product), base)
    return _details(spark, tables).select(
        *R.RECORD_COLUMNS,
        C.color_names(product).alias("colors"),
        C.size_labels(product).alias("sizes"),
        F.coalesce(urls, F.array().cast("array<string>")).alias("image_urls"),
        F.concat_ws("\n", "name", "brand", "supplier", "description").alias("text_index"))


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Independent statements of some results above, over the landed tables registered as views
# under their own names.  Tests run them with DuckDB and compare with the Spark queries.

_WS = r"[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

TRIMMED_LINES_SQL = rf"""
SELECT seq, list_name, line,
       regexp_replace(regexp_replace(line, '^{_WS}+', ''), '{_WS}+$', '') AS s
FROM ref_lines
"""

RESOLVED_IDS_SQL = rf"""
WITH t AS ({TRIMMED_LINES_SQL})
SELECT seq, line,
       CASE WHEN regexp_full_match(s, '[0-9]+')
            THEN CASE WHEN TRY_CAST(s AS BIGINT) > 0 THEN TRY_CAST(s AS BIGINT) END
            ELSE TRY_CAST(NULLIF(regexp_extract(s, '[0-9]+', 0), '') AS BIGINT) END AS id
FROM t
"""

ID_LIST_SQL = rf"""
WITH t AS ({TRIMMED_LINES_SQL})
SELECT seq, list_name,
       CASE WHEN regexp_full_match(s, '[+-]?[0-9]+') THEN TRY_CAST(s AS BIGINT) END AS id,
       CASE WHEN regexp_full_match(s, '[+-]?[0-9]+') AND TRY_CAST(s AS BIGINT) IS NOT NULL
            THEN 'ok' ELSE 'not_integer' END AS status
FROM t WHERE s <> ''
"""

DUPLICATE_REFS_SQL = rf"""
WITH r AS ({RESOLVED_IDS_SQL.replace('SELECT seq, line,', 'SELECT seq, line, list_name,')})
SELECT id, count(*) AS lines, min(seq) AS first_seq, max(seq) AS last_seq,
       count(DISTINCT list_name) AS lists
FROM r WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2
"""

_HOST_BOUNDS = ", ".join(str(b) for b in refs.HOST_VOLUME_BOUNDS)

HOSTS_SQL = rf"""
WITH r AS ({RESOLVED_IDS_SQL}),
v AS (SELECT DISTINCT id, id // 100000 AS vol, id // 1000 AS part FROM r WHERE id IS NOT NULL),
p AS (SELECT id, vol, part,
             CAST(1 + len(list_filter([{_HOST_BOUNDS}], lambda b: b < vol)) AS INTEGER) AS prim,
             CAST(greatest(1, (vol + 159) // 160) AS INTEGER) AS base
      FROM v)
SELECT id, vol, part,
       CASE WHEN vol < 0 THEN 9 ELSE prim END AS primary_host,
       CASE WHEN vol < 0 THEN [9, 1, 2]
            ELSE list_concat([prim], list_filter([base, base - 1, base + 1, base - 2, base + 2],
                                                 lambda h: h BETWEEN 1 AND 32 AND h <> prim))
       END AS hosts
FROM p
"""

REQUESTS_PER_HOST_SQL = rf"""
WITH r AS ({RESOLVED_IDS_SQL}),
h AS (SELECT r.seq, r.id, hp.hosts FROM r JOIN ({HOSTS_SQL}) hp ON hp.id = r.id),
a AS (SELECT seq, id, hosts[i] AS host, i AS attempt
      FROM h, range(1, least(4, len(hosts)) + 1) t(i))
SELECT host, count(*) AS requests, count(DISTINCT id) AS ids,
       count(*) FILTER (WHERE attempt = 1) AS primary_requests
FROM a GROUP BY host
"""

REQUEST_PLAN_SQL = rf"""
WITH r AS ({RESOLVED_IDS_SQL}),
h AS (SELECT r.seq, r.id, hp.hosts FROM r JOIN ({HOSTS_SQL}) hp ON hp.id = r.id)
SELECT seq AS request_seq, id AS requested_id, 'card_api' AS source, CAST(a AS INTEGER) AS attempt,
       CAST(NULL AS INTEGER) AS host, 1 AS endpoint
FROM h, range(1, 5) t(a)
UNION ALL
SELECT seq, id, 'info_card_json', CAST(a AS INTEGER), hosts[a], 1
FROM h, range(1, least(4, len(hosts)) + 1) t(a)
UNION ALL
SELECT seq, id, 'content_v2', CAST(a AS INTEGER), CAST(NULL AS INTEGER),
       CASE WHEN a % 2 = 1 THEN 1 ELSE 2 END
FROM h, range(1, 9) t(a)
"""

SUCCESS_BY_ATTEMPT_SQL = r"""
WITH d AS (SELECT DISTINCT * FROM fetch_responses),
f AS (SELECT source, attempt, status,
             coalesce(status BETWEEN 200 AND 299
                      AND json_type(CASE WHEN json_valid(body) THEN body END) <> 'NULL',
                      false) AS ok
      FROM d)
SELECT source, attempt, count(*) AS attempts, count(*) FILTER (WHERE ok) AS successes,
       count(*) FILTER (WHERE ok) / count(*) AS success_rate,
       count(*) FILTER (WHERE status IS NULL) AS transport_errors
FROM f GROUP BY source, attempt
"""

RESPONSE_WINNERS_SQL = r"""
WITH f AS (
  SELECT *, coalesce(status BETWEEN 200 AND 299
                     AND json_type(CASE WHEN json_valid(body) THEN body END) <> 'NULL', false) AS ok
  FROM fetch_responses),
g AS (
  SELECT request_seq, source, min(requested_id) AS requested_id,
         arg_min(struct_pack(attempt := attempt, body := body), (attempt, fetched_at, body))
           FILTER (WHERE ok) AS w
  FROM f GROUP BY request_seq, source)
SELECT request_seq, source, requested_id, w.attempt AS attempt,
       CASE WHEN w.body IS NOT NULL AND json_type(w.body) = 'OBJECT' THEN w.body ELSE '{}' END AS body
FROM g
"""

LANDED_RESPONSES_SQL = r"""
SELECT DISTINCT request_seq, requested_id, source, attempt, status, body,
       fetched_at AT TIME ZONE 'UTC' AS fetched_at,
       coalesce(source IN ('card_api', 'info_card_json', 'content_v2') AND attempt >= 1,
                false) AS usable
FROM fetch_responses
"""


def _jint(j: str) -> str:
    s = f"regexp_replace(regexp_replace(({j})->>'$', '^{_WS}+', ''), '{_WS}+$', '')"
    return (f"CASE WHEN json_type({j}) IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(({j})::VARCHAR AS BIGINT) "
            f"WHEN json_type({j}) = 'DOUBLE' THEN TRY_CAST(trunc(({j})::VARCHAR::DOUBLE) AS BIGINT) "
            f"WHEN json_type({j}) = 'VARCHAR' AND regexp_full_match({s}, '[+-]?[0-9]+') "
            f"THEN TRY_CAST({s} AS BIGINT) END")


def _jtext(j: str) -> str:
    s = f"regexp_replace(regexp_replace(({j})->>'$', '^{_WS}+', ''), '{_WS}+$', '')"
    return (f"CASE WHEN json_type({j}) = 'VARCHAR' THEN nullif({s}, '') "
            f"WHEN json_type({j}) IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'BOOLEAN', 'OBJECT', 'ARRAY') "
            f"THEN ({j})::VARCHAR END")


def _jdouble(j: str) -> str:
    s = f"regexp_replace(regexp_replace(({j})->>'$', '^{_WS}+', ''), '{_WS}+$', '')"
    return (f"CASE WHEN json_type({j}) IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN ({j})::VARCHAR::DOUBLE "
            f"WHEN json_type({j}) = 'VARCHAR' AND regexp_full_match({s}, "
            rf"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST({s} AS DOUBLE) END")


PRIMARY_PRODUCTS_SQL = f"""
WITH w AS (SELECT request_seq, body FROM ({RESPONSE_WINNERS_SQL}) WHERE source = 'card_api')
SELECT request_seq,
       CASE WHEN json_type(body, '$.data.products') = 'ARRAY'
            THEN list_filter(json_extract(body, '$.data.products[*]'),
                             lambda x: json_type(x) = 'OBJECT')[1] END AS p
FROM w
"""

CARD_FIELDS_SQL = f"""
SELECT request_seq,
       {_jint("json_extract(p, '$.id')")} AS id,
       {_jtext("json_extract(p, '$.name')")} AS name,
       {_jtext("json_extract(p, '$.brand')")} AS brand,
       {_jtext("json_extract(p, '$.supplier')")} AS supplier,
       {_jint("json_extract(p, '$.priceU')")} AS price_u,
       {_jint("json_extract(p, '$.salePriceU')")} AS sale_price_u,
       {_jint("json_extract(p, '$.feedbacks')")} AS feedbacks,
       {_jint("json_extract(p, '$.subjectId')")} AS category_id,
       {_jint("json_extract(p, '$.subjectParentId')")} AS category_parent_id,
       {_jint("json_extract(p, '$.root')")} AS root,
       {_jint("json_extract(p, '$.kindId')")} AS kind_id,
       {_jint("json_extract(p, '$.pics')")} AS pics,
       {_jdouble("json_extract(p, '$.reviewRating')")} AS review_rating,
       {_jdouble("json_extract(p, '$.rating')")} AS rating
FROM ({PRIMARY_PRODUCTS_SQL}) WHERE p IS NOT NULL
"""

RATING_SQL = f"""
SELECT request_seq,
       CASE WHEN review_rating IS NOT NULL AND review_rating <> 0 THEN review_rating ELSE rating END
         AS rating
FROM ({CARD_FIELDS_SQL})
"""


def _jtrunc(j: str) -> str:
    s = f"regexp_replace(regexp_replace(({j})->>'$', '^{_WS}+', ''), '{_WS}+$', '')"
    return (f"CASE WHEN json_type({j}) IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(({j})::VARCHAR AS BIGINT) "
            f"WHEN json_type({j}) = 'DOUBLE' THEN TRY_CAST(trunc(({j})::VARCHAR::DOUBLE) AS BIGINT) "
            f"WHEN json_type({j}) = 'VARCHAR' AND regexp_full_match({s}, "
            rf"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN TRY_CAST(trunc(TRY_CAST({s} AS DOUBLE)) AS BIGINT) END")


def _jfalsy(j: str) -> str:
    return (f"({j} IS NULL OR json_type({j}) = 'NULL' "
            f"OR (json_type({j}) IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND ({j})::VARCHAR::DOUBLE = 0) "
            f"OR (json_type({j}) = 'BOOLEAN' AND NOT ({j})::VARCHAR::BOOLEAN) "
            f"OR (json_type({j}) = 'VARCHAR' AND ({j})->>'$' = ''))")


PRICES_SQL = f"""
WITH c AS (SELECT * FROM ({CARD_FIELDS_SQL}) f JOIN ({PRIMARY_PRODUCTS_SQL}) pp USING (request_seq)),
s AS (
  SELECT request_seq, price_u, sale_price_u,
         list_filter(
           list_transform(
             CASE WHEN json_type(p, '$.sizes') = 'ARRAY' THEN json_extract(p, '$.sizes[*]') END,
             lambda e: CASE WHEN json_type(e) = 'OBJECT' AND json_type(e, '$.price') = 'OBJECT' THEN
               struct_pack(
                 b := {_jtrunc("json_extract(e, '$.price.basic')")},
                 t := CASE WHEN {_jfalsy("json_extract(e, '$.price.product')")}
                           THEN {_jtrunc("json_extract(e, '$.price.total')")}
                           ELSE {_jtrunc("json_extract(e, '$.price.product')")} END) END),
           lambda x: x IS NOT NULL AND (x.b IS NOT NULL OR x.t IS NOT NULL))[1] AS z
  FROM c)
SELECT request_seq,
       CASE WHEN price_u IS NOT NULL AND sale_price_u IS NOT NULL THEN price_u
            WHEN price_u IS NULL OR price_u = 0 THEN z.b ELSE price_u END AS price,
       CASE WHEN price_u IS NOT NULL AND sale_price_u IS NOT NULL THEN sale_price_u
            WHEN sale_price_u IS NULL OR sale_price_u = 0 THEN z.t ELSE sale_price_u END AS sale_price
FROM s
"""

PAYLOAD_ID_MISMATCH_SQL = f"""
WITH r AS ({RESOLVED_IDS_SQL}), c AS ({CARD_FIELDS_SQL})
SELECT r.seq, r.id AS requested_id, c.id AS product_id
FROM r JOIN c ON c.request_seq = r.seq
WHERE r.id IS NOT NULL AND c.id IS NOT NULL AND c.id <> r.id
"""

VARIANTS_SQL = rf"""
SELECT request_seq,
       coalesce(list_filter(list_transform(
         CASE WHEN json_type(p, '$.colors') = 'ARRAY' THEN json_extract(p, '$.colors[*]') END,
         lambda e: CASE WHEN json_type(e) = 'OBJECT' AND json_type(e, '$.name') = 'VARCHAR'
                             AND regexp_matches(e->>'$.name', '[^{_WS[1:-1]}]')
                        THEN e->>'$.name' END),
         lambda x: x IS NOT NULL), CAST([] AS VARCHAR[])) AS colors,
       coalesce(list_filter(list_transform(
         CASE WHEN json_type(p, '$.sizes') = 'ARRAY' THEN json_extract(p, '$.sizes[*]') END,
         lambda e: CASE WHEN json_type(e) <> 'OBJECT' THEN NULL
                        WHEN json_type(e, '$.name') = 'VARCHAR'
                             AND regexp_matches(e->>'$.name', '[^{_WS[1:-1]}]') THEN e->>'$.name'
                        WHEN json_type(e, '$.origName') = 'VARCHAR'
                             AND regexp_matches(e->>'$.origName', '[^{_WS[1:-1]}]')
                        THEN e->>'$.origName' END),
         lambda x: x IS NOT NULL), CAST([] AS VARCHAR[])) AS sizes
FROM ({PRIMARY_PRODUCTS_SQL})
"""

IMAGE_URLS_SQL = f"""
WITH r AS (SELECT seq, id AS v FROM ({RESOLVED_IDS_SQL}) WHERE id IS NOT NULL),
pp AS ({PRIMARY_PRODUCTS_SQL}),
c AS (SELECT request_seq, id, pics FROM ({CARD_FIELDS_SQL})),
i AS (SELECT request_seq, {_jint("json_extract(body, '$.media.photo_count')")} AS photo
      FROM ({RESPONSE_WINNERS_SQL}) WHERE source = 'info_card_json'),
a AS (SELECT r.seq, coalesce(c.id, r.v) AS id, CAST(coalesce(i.photo, c.pics, 0) AS INTEGER) AS n
      FROM r LEFT JOIN c ON c.request_seq = r.seq LEFT JOIN i ON i.request_seq = r.seq)
SELECT seq, id, n AS photo_count,
       CASE WHEN n > 0 THEN list_transform(range(1, n + 1), lambda k:
         '{C.DEFAULT_IMAGE_BASE}/' || CAST(floor(id / 100000) AS BIGINT) || '/'
         || CAST(floor(id / 1000) AS BIGINT) || '/' || id || '-' || k || '.jpg')
       ELSE CAST([] AS VARCHAR[]) END AS image_urls
FROM a
"""

# Description candidates from DuckDB's json_tree, whose node ids are pre-order positions.
_K_RANK = ("CASE key WHEN 'description' THEN 1 WHEN 'descriptionText' THEN 2 "
           "WHEN 'description_html' THEN 3 WHEN 'text' THEN 4 END")

DESCRIPTIONS_SQL = rf"""
WITH w AS (SELECT request_seq, source, body FROM ({RESPONSE_WINNERS_SQL})
           WHERE source IN ('info_card_json', 'content_v2') AND body <> '{{}}'),
n AS (SELECT w.request_seq, w.source, t.id, t.parent, t.key, t.type, t.fullkey,
             t.value->>'$' AS text
      FROM w, json_tree(w.body) t),
c AS (SELECT *, {_K_RANK} AS kr FROM n
      WHERE type = 'VARCHAR' AND key IN ('description', 'descriptionText', 'description_html', 'text')
        AND regexp_matches(text, '[^{_WS[1:-1]}]')),
e AS (SELECT c.*, regexp_extract(fullkey, '^\$\.data\.(products|cards|list)\[[0-9]+\]', 0) AS entry,
             regexp_extract(fullkey, '^\$\.data\.(products|cards|list)\[', 1) AS list
      FROM c),
ent AS (SELECT request_seq, fullkey, type FROM n WHERE source = 'content_v2'),
t AS (
  SELECT e.request_seq,
    arg_min(text, (parent, kr)) FILTER (WHERE e.source = 'info_card_json' AND key = 'description') AS t1,
    arg_min(text, (parent, kr)) FILTER (WHERE e.source = 'content_v2' AND parent = 0
                                        AND key = 'description') AS t2,
    arg_min(text, (CASE list WHEN 'products' THEN 1 WHEN 'cards' THEN 2 ELSE 3 END, parent, kr))
      FILTER (WHERE source = 'content_v2' AND entry <> '' AND ent.type = 'OBJECT'
              AND length(e.fullkey) > length(entry)) AS t3,
    arg_min(text, (parent, kr)) FILTER (WHERE source = 'content_v2'
                                        AND starts_with(e.fullkey, '$.data.')) AS t4,
    arg_min(text, (parent, kr)) FILTER (WHERE source = 'content_v2') AS t5
  FROM e LEFT JOIN ent ON ent.request_seq = e.request_seq AND ent.fullkey = e.entry
  GROUP BY e.request_seq),
seqs AS (SELECT DISTINCT request_seq FROM fetch_responses)
SELECT s.request_seq, coalesce(t1, t2, t3, t4, t5) AS description,
       CASE WHEN t1 IS NOT NULL THEN 1 WHEN t2 IS NOT NULL THEN 2 WHEN t3 IS NOT NULL THEN 3
            WHEN t4 IS NOT NULL THEN 4 WHEN t5 IS NOT NULL THEN 5 END AS tier
FROM seqs s LEFT JOIN t USING (request_seq)
"""

NESTED_TEXT_SQL = rf"""
WITH w AS (SELECT request_seq, body FROM ({RESPONSE_WINNERS_SQL}) WHERE source = 'content_v2'),
n AS (SELECT w.request_seq, t.parent, t.key, t.type, t.value->>'$' AS text
      FROM w, json_tree(w.body) t),
c AS (SELECT *, {_K_RANK} AS kr FROM n
      WHERE type = 'VARCHAR' AND key IN ('description', 'descriptionText', 'description_html', 'text')
        AND regexp_matches(text, '[^{_WS[1:-1]}]'))
SELECT w.request_seq, arg_min(c.text, (c.parent, c.kr)) AS text
FROM w LEFT JOIN c USING (request_seq) GROUP BY w.request_seq
"""

_RECORD_SELECT = """
  coalesce(f.id, r.v) AS id, f.name, f.brand, f.supplier, d.description, pr.price, pr.sale_price,
  rt.rating, f.feedbacks, f.category_id, f.category_parent_id, f.root, f.kind_id,
  struct_pack(card_api := coalesce(w.card, '{}'), info_card_json := coalesce(w.info, '{}'),
              content_v2 := CASE WHEN d.tier = 1 THEN '{}' ELSE coalesce(w.content, '{}') END)
    AS sources"""

_RECORD_SOURCES = f"""
w AS (SELECT request_seq,
             max(CASE WHEN source = 'card_api' THEN body END) AS card,
             max(CASE WHEN source = 'info_card_json' THEN body END) AS info,
             max(CASE WHEN source = 'content_v2' THEN body END) AS content
      FROM ({RESPONSE_WINNERS_SQL}) GROUP BY request_seq),
f AS ({CARD_FIELDS_SQL}), pr AS ({PRICES_SQL}), rt AS ({RATING_SQL}), d AS ({DESCRIPTIONS_SQL})"""

_RECORD_JOINS = """
  LEFT JOIN w ON w.request_seq = r.seq LEFT JOIN f ON f.request_seq = r.seq
  LEFT JOIN pr ON pr.request_seq = r.seq LEFT JOIN rt ON rt.request_seq = r.seq
  LEFT JOIN d ON d.request_seq = r.seq"""

ASSEMBLED_SQL = f"""
WITH r AS (SELECT seq, id AS v FROM ({RESOLVED_IDS_SQL}) WHERE id IS NOT NULL),{_RECORD_SOURCES}
SELECT r.seq,{_RECORD_SELECT}
FROM r{_RECORD_JOINS}
"""

RECORDS_FROM_REFS_SQL = f"""
WITH a AS ({ASSEMBLED_SQL}), l AS (SELECT seq FROM ref_lines)
SELECT l.seq, a.id, a.name, a.brand, a.supplier, a.description, a.price, a.sale_price, a.rating,
       a.feedbacks, a.category_id, a.category_parent_id, a.root, a.kind_id,
       coalesce(a.sources, struct_pack(card_api := '{{}}', info_card_json := '{{}}',
                                       content_v2 := '{{}}')) AS sources
FROM l LEFT JOIN a USING (seq)
"""

DESCRIPTION_MIX_SQL = f"""
WITH r AS (SELECT seq FROM ({RESOLVED_IDS_SQL}) WHERE id IS NOT NULL),
d AS ({DESCRIPTIONS_SQL})
SELECT d.tier, count(*) AS records FROM r LEFT JOIN d ON d.request_seq = r.seq GROUP BY d.tier
"""

FALLBACK_REQUESTS_SQL = f"""
WITH r AS (SELECT seq, id FROM ({RESOLVED_IDS_SQL}) WHERE id IS NOT NULL),
d AS ({DESCRIPTIONS_SQL})
SELECT r.seq AS request_seq, r.id AS requested_id FROM r LEFT JOIN d ON d.request_seq = r.seq
WHERE d.tier IS DISTINCT FROM 1
"""

NEXT_REQUESTS_SQL = f"""
WITH p AS ({REQUEST_PLAN_SQL}),
l AS (SELECT request_seq, source, max(attempt) AS last,
             bool_or(coalesce(status BETWEEN 200 AND 299 AND
                              json_type(CASE WHEN json_valid(body) THEN body END) <> 'NULL', false)) AS ok
      FROM fetch_responses GROUP BY request_seq, source),
n AS (SELECT p.*, coalesce(l.last, 0) AS last, coalesce(l.ok, false) AS ok,
             max(attempt) OVER (PARTITION BY request_seq, source) AS final
      FROM p LEFT JOIN l USING (request_seq, source)),
o AS (SELECT * FROM n WHERE NOT ok AND last < final
      QUALIFY row_number() OVER (PARTITION BY request_seq, source
                                 ORDER BY attempt > last DESC, attempt) = 1)
SELECT request_seq, requested_id, source, attempt, host, endpoint FROM o
WHERE source <> 'content_v2'
   OR (request_seq IN (SELECT request_seq FROM ({FALLBACK_REQUESTS_SQL}))
       AND request_seq NOT IN (SELECT request_seq FROM o WHERE source = 'info_card_json'))
"""

PRICE_HISTORY_SQL = f"""
WITH w AS (SELECT request_seq, min(requested_id) AS requested_id,
                  arg_min(fetched_at, (attempt, fetched_at, body)) FILTER (
                    WHERE status BETWEEN 200 AND 299
                      AND json_type(CASE WHEN json_valid(body) THEN body END) <> 'NULL') AS seen_at
           FROM fetch_responses WHERE source = 'card_api' GROUP BY request_seq),
o AS (SELECT coalesce(c.id, w.requested_id) AS id, seen_at, request_seq, p.price, p.sale_price
      FROM w JOIN ({CARD_FIELDS_SQL}) c USING (request_seq) JOIN ({PRICES_SQL}) p USING (request_seq)
      WHERE p.price IS NOT NULL OR p.sale_price IS NOT NULL),
c AS (SELECT *, CASE WHEN row_number() OVER t > 1 AND price IS NOT DISTINCT FROM lag(price) OVER t
                      AND sale_price IS NOT DISTINCT FROM lag(sale_price) OVER t THEN 0 ELSE 1 END AS new
      FROM o WINDOW t AS (PARTITION BY id ORDER BY seen_at, request_seq)),
n AS (SELECT *, sum(new) OVER (PARTITION BY id ORDER BY seen_at, request_seq) AS period FROM c)
SELECT id, CAST(period AS INTEGER) AS period, any_value(price) AS price, any_value(sale_price) AS sale_price,
       min(seen_at) AT TIME ZONE 'UTC' AS valid_from,
       lead(min(seen_at)) OVER (PARTITION BY id ORDER BY period) AT TIME ZONE 'UTC' AS valid_to,
       count(*) AS observations
FROM n GROUP BY id, period
"""

_ID_LINES = f"""
SELECT seq, CASE WHEN regexp_full_match(s, '[+-]?[0-9]+') THEN TRY_CAST(s AS BIGINT) END AS value
FROM ({TRIMMED_LINES_SQL}) WHERE s <> ''
"""

EXTRACTED_RECORDS_SQL = f"""
WITH v AS ({_ID_LINES}), a AS ({ASSEMBLED_SQL})
SELECT v.seq,
       CASE WHEN value > 0 THEN a.id END AS id, CASE WHEN value > 0 THEN a.name END AS name,
       CASE WHEN value > 0 THEN a.brand END AS brand, CASE WHEN value > 0 THEN a.supplier END AS supplier,
       CASE WHEN value > 0 THEN a.description END AS description,
       CASE WHEN value > 0 THEN a.price END AS price, CASE WHEN value > 0 THEN a.sale_price END AS sale_price,
       CASE WHEN value > 0 THEN a.rating END AS rating, CASE WHEN value > 0 THEN a.feedbacks END AS feedbacks,
       CASE WHEN value > 0 THEN a.category_id END AS category_id,
       CASE WHEN value > 0 THEN a.category_parent_id END AS category_parent_id,
       CASE WHEN value > 0 THEN a.root END AS root, CASE WHEN value > 0 THEN a.kind_id END AS kind_id,
       CASE WHEN value > 0 THEN a.sources
            ELSE struct_pack(card_api := '{{}}', info_card_json := '{{}}', content_v2 := '{{}}') END
         AS sources
FROM v LEFT JOIN a USING (seq) WHERE value IS NOT NULL
"""

EXTRACTION_REPORT_SQL = f"""
WITH v AS ({_ID_LINES}), a AS ({ASSEMBLED_SQL}), pp AS ({PRIMARY_PRODUCTS_SQL}),
j AS (SELECT v.seq, v.value, a.description, a.sources.card_api AS card, pp.p
      FROM v LEFT JOIN a USING (seq) LEFT JOIN pp ON pp.request_seq = v.seq)
SELECT count(*) AS lines, count(*) FILTER (WHERE value IS NULL) AS rejected,
       count(*) FILTER (WHERE value IS NOT NULL) AS written,
       count(*) FILTER (WHERE value <= 0) AS invalid_ids,
       count(*) FILTER (WHERE value > 0 AND json_type(card) = 'OBJECT' AND len(json_keys(card)) > 0
                        AND p IS NULL) AS no_product,
       count(*) FILTER (WHERE value > 0 AND description IS NULL) AS no_description
FROM j
"""

BACKFILL_AUDIT_SQL = f"""
WITH r AS (SELECT seq FROM ({RESOLVED_IDS_SQL}) WHERE id IS NOT NULL),
pp AS ({PRIMARY_PRODUCTS_SQL}), f AS ({CARD_FIELDS_SQL}), pr AS ({PRICES_SQL}),
z AS (
  SELECT request_seq,
         list_filter(
           list_transform(
             CASE WHEN json_type(p, '$.sizes') = 'ARRAY' THEN json_extract(p, '$.sizes[*]') END,
             lambda e: CASE WHEN json_type(e) = 'OBJECT' AND json_type(e, '$.price') = 'OBJECT' THEN
               struct_pack(
                 b := {_jtrunc("json_extract(e, '$.price.basic')")},
                 t := CASE WHEN {_jfalsy("json_extract(e, '$.price.product')")}
                           THEN {_jtrunc("json_extract(e, '$.price.total')")}
                           ELSE {_jtrunc("json_extract(e, '$.price.product')")} END) END),
           lambda x: x IS NOT NULL AND (x.b IS NOT NULL OR x.t IS NOT NULL))[1] AS z
  FROM pp WHERE p IS NOT NULL)
SELECT r.seq, f.price_u, f.sale_price_u, z.z.b AS size_price, z.z.t AS size_sale,
       pr.price, pr.sale_price
FROM r JOIN f ON f.request_seq = r.seq JOIN z ON z.request_seq = r.seq
JOIN pr ON pr.request_seq = r.seq
WHERE f.price_u IS NULL OR f.sale_price_u IS NULL
"""

_SCHEMA_TYPE = ("CASE type WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' "
                "WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' "
                "ELSE 'number' END")

PAYLOAD_SCHEMA_SQL = f"""
WITH w AS ({RESPONSE_WINNERS_SQL}),
n AS (SELECT w.request_seq, w.source, regexp_replace(t.fullkey, '\\[[0-9]+\\]', '[]', 'g') AS path,
             {_SCHEMA_TYPE} AS json_type
      FROM w, json_tree(w.body) t)
SELECT source, path, json_type, count(DISTINCT request_seq) AS documents
FROM n GROUP BY source, path, json_type
"""
