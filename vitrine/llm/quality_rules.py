"""Rule-based quality filter: a table of thresholds compiled into one Spark projection.

Every measure of a text is a built-in column expression, so documents are judged inside the
scan, without a shuffle and without user functions.

Defined results for odd input: a null, empty or blank text has no words and fails; repeated
rows are judged alike; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.text import FUNCTION_WORDS, once, words

SYMBOLS = "[#*$%&|<>]"

STOP_WORDS = sorted(set().union(*FUNCTION_WORDS.values()))


class Rule(NamedTuple):
    """A text passes if ``low <= measure / per <= high``; ``None`` leaves a side open."""

    name: str
    measure: str
    per: str
    low: float | None
    high: float | None


RULES = (
    Rule("word_length", "word_chars", "n_words", 2.0, 20.0),
    Rule("symbols", "n_symbols", "n_words", None, 0.1),
    Rule("exclamations", "n_exclamations", "n_words", None, 0.3),
    Rule("stop_words", "n_stop_words", "n_words", 0.01, None),
    Rule("repeated_lines", "n_dup_lines", "n_lines", None, 0.5),
)

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


def repeated_window_words(found: Column, size: int = 3) -> Column:
    """How many words lie in windows of ``size`` words that occur at least twice in the text.

    Windows are compared by a 64-bit hash.  ``found`` must be evaluated already (see ``once``).
    """
    windows = F.transform(
        F.slice(found, 1, F.greatest(F.size(found) - (size - 1), F.lit(0))),
        lambda word, i: F.struct(
            F.xxhash64(word, *(F.get(found, i + k) for k in range(1, size))).alias("h"), i.alias("i")))

    def covered(ordered: Column) -> Column:
        same = lambda x, k: F.get(ordered, k)["h"] == x["h"]
        starts = F.sort_array(F.transform(
            F.filter(ordered, lambda x, k: same(x, k - 1) | same(x, k + 1)), lambda x: x["i"]))
        return F.aggregate(
            starts, F.struct(F.lit(-size).alias("last"), F.lit(0).alias("n")),
            lambda seen, i: F.struct(
                i.alias("last"), (seen["n"] + F.least(F.lit(size), i - seen["last"])).alias("n")),
            lambda seen: seen["n"])

    return once(F.sort_array(windows), covered)


def _measures(text: Column, found: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike("[^ \\t-\\r]"))
    return once(lines, lambda own: F.struct(
        F.size(found).cast("long").alias("n_words"),
        F.char_length(F.array_join(found, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size(own) - F.size(F.array_distinct(own))).cast("long").alias("n_dup_lines"),
        repeated_window_words(found).cast("long").alias("n_repeat_words"),
        F.size(own).cast("long").alias("n_lines"),
        F.size(F.filter(found, lambda w: w.isin(*STOP_WORDS))).cast("long").alias("n_stop_words"),
        F.regexp_count(text, F.lit("!")).cast("long").alias("n_exclamations")))


def _broken(measures: Column, rule: Rule) -> Column:
    """The rule's name if the measures break it, else null (as for a text without words)."""
    ratio = F.try_divide(measures[rule.measure], measures[rule.per])
    outside = F.lit(False)
    if rule.low is not None:
        outside = outside | (ratio < rule.low)
    if rule.high is not None:
        outside = outside | (ratio > rule.high)
    return F.when(outside, F.lit(rule.name))


def assessment(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """A struct of all measures of a text, ``base_failed``, ``broken_rules`` and ``kept``.

    ``base_failed``: fewer than 50 words, or over half of the words in repeated three-word
    windows.  ``kept``: neither that nor any broken rule.
    """
    text = F.coalesce(text, F.lit(""))

    def judged(m: Column) -> Column:
        base = (m["n_words"] < MIN_WORDS) | (
            100 * m["n_repeat_words"] > MAX_REPEATED_PERCENT * m["n_words"])
        broken = F.array_compact(F.array(*(_broken(m, rule) for rule in rules))) if rules else (
            F.array().cast("array<string>"))
        return once(broken, lambda names: F.struct(
            m.alias("measures"), base.alias("base_failed"), names.alias("broken_rules"),
            (~base & (F.size(names) == 0)).alias("kept")))

    return once(words(text), lambda found: once(_measures(text, found), judged))


def assess_documents(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per document: ``doc_id``, its measures, ``base_failed``, ``broken_rules``, ``kept``."""
    judged = docs.select("doc_id", assessment(docs["text"], rules).alias("judged"))
    return judged.select(
        "doc_id", "judged.measures.*", "judged.base_failed", "judged.broken_rules", "judged.kept")


def passing_documents(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The documents that pass, with all their columns."""
    return docs.filter(assessment(docs["text"], rules)["kept"])
