"""Column expressions for loosely typed JSON payloads.

Payloads are kept as text and parsed with Spark's VARIANT functions, which run in the JVM.
The helpers here give the typing rules used throughout the catalog:

* ``strict_json`` accepts exactly one JSON value with nothing but whitespace after it.
* ``kind`` names the JSON type of a variant value.
* ``loose_int``, ``loose_double`` and ``loose_text`` coerce card fields the way the product
  records expect (numbers truncate toward zero, numeric strings are accepted, blank strings
  become null).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrine.functions.text import parse_ascii_int, parse_decimal, trim_ws

# JSON kinds as ``kind`` reports them (the leading word of ``schema_of_variant``).
OBJECT, ARRAY, STRING, BOOLEAN, NULL = "OBJECT", "ARRAY", "STRING", "BOOLEAN", "VOID"
NUMBER_KINDS = ("BIGINT", "DECIMAL", "DOUBLE", "FLOAT")

# Levels of nesting that the VARIANT parser reads.
VARIANT_DEPTH = 1000

_NUMBER = "-?[0-9][0-9.eE+-]*"
# A code point that Unicode keeps for internal use, so that texts don't hold it.
_MARK = "\ufdd0"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def evaluated_once(c: Column) -> Column:
    """Mark an expensive expression so Catalyst computes it once per row.

    When a filter is pushed below the projection that defines a column, Catalyst substitutes
    the column's whole expression into the filter, once per reference; for a JSON parse that
    multiplies the work by the number of fields read from it.  Guarding the expression with an
    always-true test on ``spark_partition_id()`` makes the projection non-deterministic, so
    filters stay above it and the parse runs once.  Filter on cheap input columns (batch,
    source) before applying this, so those filters still reach the Parquet scan.
    """
    return F.when(F.spark_partition_id() >= F.lit(0), c)


def with_value(c: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a column whose value is computed once, however often ``use`` refers to it.

    Spark shares repeated expressions only where all of them are sure to be needed, so not within
    the branches of a condition.  The one element of an array is a value of its own there.
    """
    return F.get(F.transform(F.array(c), use), 0)


def strict_json(text: Column | str) -> Column:
    """Parse text holding exactly one JSON value; anything else gives SQL null.

    ``try_parse_json`` ignores trailing text, so the value is put in an array before a hash of
    the text.  Only if the text is one value does the hash come second and last: a bracket in
    the text that closes the array early leaves it out, and a second value moves it.  Blank
    text is rejected as well.  A JSON ``null`` is returned as a variant null, not SQL null.
    """
    text = _col(text)
    mark = F.xxhash64(text)
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]")))

    def only_value(parsed: Column) -> Column:
        first = F.try_variant_get(parsed, "$[0]", "variant")
        alone = (F.try_variant_get(parsed, "$[1]", "bigint") == mark) & F.try_variant_get(
            parsed, "$[2]", "variant").isNull()
        return F.when(first.isNotNull() & alone, first)

    return with_value(wrapped, only_value)


def deep_json(text: Column | str) -> Column:
    """Whether text is exactly one JSON value, however deeply nested.

    The VARIANT parser stops at 1,000 levels.  Here ``from_json`` reads past the value at any depth
    to a hash of the text that follows it.  The value stands once as a member and once in an array,
    which together rule out text that closes its place early or holds a second value.
    """
    text = _col(text)
    mark = F.xxhash64(text)

    def followed(before: str, after: str) -> Column:
        whole = F.concat(F.lit('{"v":' + before), text, F.lit(after + ',"mark":'), mark.cast("string"), F.lit("}"))
        return F.from_json(whole, "mark long", {"maxNestingDepth": str(2**31 - 1)})["mark"] == mark

    return F.coalesce(followed("", "") & followed("[", "]"), F.lit(False))


def nests_deeply(text: Column | str) -> Column:
    """Whether text holds enough opening brackets to go beyond the VARIANT parser's depth."""
    text = _col(text)
    return F.length(text) - F.length(F.translate(text, "[{", "")) >= F.lit(VARIANT_DEPTH)


def numbers_as_text(text: Column | str, keys: Sequence[str]) -> Column:
    """JSON text with the numbers under some keys put in quotes, so that parsing keeps their spelling.

    Quotes within JSON strings are escaped, so a quoted key before a colon is always a key.
    """
    return F.regexp_replace(_col(text), rf'("(?:{"|".join(keys)})"\s*:\s*)({_NUMBER})', '$1"$2"')


def members_as_written(text: Column | str) -> Column:
    """Every member of a JSON object with its value as JSON text, numbers spelled as in the source.

    Parsers respell numbers (``12.50`` as ``12.5``), so these are first put in marked quotes, which
    come off again afterwards.  A repeated key has its last value.
    """
    text = _col(text)
    marked = F.regexp_replace(
        text, rf'\G((?:[^"0-9-]|"(?:[^"\\]|\\.)*+")*+)({_NUMBER})', f'$1"{_MARK}$2{_MARK}"')
    written = F.map_entries(F.from_json(marked, "map<string,string>"))
    parsed = F.map_entries(F.from_json(text, "map<string,variant>"))
    return F.map_from_entries(F.zip_with(written, parsed, lambda own, value: F.struct(
        own["key"], F.when(kind(value["value"]).isin(STRING, NULL), F.to_json(value["value"])).otherwise(
            F.regexp_replace(own["value"], f'"?{_MARK}"?', "")).alias("value"))))


def opens_object(text: Column | str) -> Column:
    """Whether valid JSON text is an object: its first character after JSON white space is ``{``."""
    return F.ltrim(_col(text), F.lit(" \t\r\n")).startswith("{")


def get(v: Column | str, path: str) -> Column:
    """The variant at a JSON path, or null when the path does not exist."""
    return F.try_variant_get(_col(v), path, "variant")


def kind(v: Column | str) -> Column:
    """JSON kind of a variant: OBJECT, ARRAY, STRING, BIGINT, DECIMAL, DOUBLE, BOOLEAN or VOID
    (JSON null).  SQL null (a missing value) stays null.
    """
    schema = F.schema_of_variant(_col(v))
    return F.substring_index(F.substring_index(schema, "<", 1), "(", 1)


def is_object(v: Column | str) -> Column:
    """True for a JSON object.

    Reads only the top-level keys (a cast to ``map<string,variant>``), where ``kind`` would
    describe the whole nested value.
    """
    return F.try_variant_get(_col(v), "$", "map<string,variant>").isNotNull()


def as_string(v: Column | str) -> Column:
    """The value of a JSON string; null for any other kind."""
    v = _col(v)
    return F.when(kind(v) == STRING, F.try_variant_get(v, "$", "string"))


def as_array(v: Column | str, path: str = "$") -> Column:
    """Elements of a JSON array as ``array<variant>``; null when the value is no array."""
    return F.try_variant_get(_col(v), path, "array<variant>")


def loose_int(v: Column | str) -> Column:
    """Integer coercion: numbers truncate toward zero, strings must be sign and ASCII digits.

    Booleans, containers, other text and values beyond 64 bits give null.
    """
    v = _col(v)
    k = kind(v)
    return (
        F.when(k.isin(*NUMBER_KINDS), F.try_variant_get(v, "$", "bigint"))
        .when(k == STRING, parse_ascii_int(trim_ws(F.try_variant_get(v, "$", "string"))))
    )


def loose_double(v: Column | str) -> Column:
    """Double coercion: JSON numbers, or strings holding a finite decimal number."""
    v = _col(v)
    k = kind(v)
    return (
        F.when(k.isin(*NUMBER_KINDS), F.try_variant_get(v, "$", "double"))
        .when(k == STRING, parse_decimal(F.try_variant_get(v, "$", "string")))
    )


def loose_text(v: Column | str) -> Column:
    """Text coercion: strings trimmed with empty as null, other values as their JSON text."""
    v = _col(v)
    k = kind(v)
    s = trim_ws(F.try_variant_get(v, "$", "string"))
    return (
        F.when(k == STRING, F.when(s != F.lit(""), s))
        .when(k == NULL, F.lit(None))
        .when(k.isNotNull(), F.to_json(v))
    )


def truncating_number(v: Column | str) -> Column:
    """Number-or-decimal-text coercion that truncates: ``'12.9'`` and ``12.9`` give 12.

    Non-blank strings are read as decimals first; unparseable or non-finite values give null.
    """
    v = _col(v)
    k = kind(v)
    as_double = parse_decimal(F.try_variant_get(v, "$", "string"))
    return (
        F.when(k.isin(*NUMBER_KINDS), F.try_variant_get(v, "$", "bigint"))
        .when(k == STRING, as_double.try_cast("bigint"))
    )


def is_falsy(v: Column | str) -> Column:
    """True for a value that does not count as given in an either-or choice.

    Missing, JSON null, numeric zero, false and the empty string.
    """
    v = _col(v)
    k = kind(v)
    return (
        F.when(v.isNull(), True)
        .when(k == NULL, True)
        .when(k.isin(*NUMBER_KINDS), F.try_variant_get(v, "$", "double") == F.lit(0.0))
        .when(k == BOOLEAN, ~F.try_variant_get(v, "$", "boolean"))
        .when(k == STRING, F.try_variant_get(v, "$", "string") == F.lit(""))
        .otherwise(False)
    )
