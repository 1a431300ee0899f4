"""Column expressions shared by the text operators: words, lines and single evaluation."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.session import checkpoint_root

#: Words are maximal runs of characters other than space, tab, line feed, vertical tab, form
#: feed and carriage return.
SPACES = " \t\n\x0b\x0c\r"
WORD_BREAK = "[ \\t-\\r]+"

#: Frequent function words by language.
FUNCTION_WORDS = {
    "en": ("a", "and", "are", "as", "at", "be", "by", "for", "from", "in", "is", "it", "of", "on",
           "or", "that", "the", "this", "to", "was", "with"),
    "de": ("auf", "das", "dem", "den", "der", "des", "die", "ein", "eine", "für", "ist", "mit",
           "nicht", "sich", "und", "von", "zu"),
    "fr": ("au", "avec", "dans", "de", "du", "elle", "en", "est", "et", "la", "le", "les", "par",
           "pas", "pour", "que", "qui", "sur", "un", "une"),
    "es": ("al", "con", "de", "del", "el", "en", "la", "las", "los", "no", "para", "por", "que",
           "se", "su", "una", "y"),
}


def once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated a single time per row, however often it is used."""
    return F.element_at(F.transform(F.array(value), body), 1)


def words(text: Column) -> Column:
    """The words of a text in order; an empty array for a null, empty or blank text."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, WORD_BREAK))


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def texts(docs: DataFrame) -> DataFrame:
    """Only ``doc_id`` and ``text`` (null: empty), whatever other columns ``docs`` has."""
    return docs.select("doc_id", F.coalesce(docs["text"], F.lit("")).alias("text"))


def saved(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, so that later steps reread it instead of
    computing it again, also after executors are lost."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()
