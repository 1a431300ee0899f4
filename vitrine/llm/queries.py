"""The corpus operators applied to the tables of a folder, each with its production settings.

Every function takes ``(spark, folder)`` and returns one row per document or page.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import (
    chat_format, decontamination, lexical_search, licences, line_dedup, pieces, simhash, token_alignment,
    token_files, url_filter)
from vitrine.llm import quality_rules as rules
from vitrine.llm import quality_classifier as quality
from vitrine.llm import toxicity as toxic
from vitrine.llm.labels import fold, labelled_texts
from vitrine.llm.text import documents
from vitrine.llm.url_filter import ALLOW, BLOCK, UrlRule
from vitrine.session import work_dir

URL_RULES = (
    UrlRule("org", "/", ALLOW),
    UrlRule("example.org", "/es/", BLOCK),
    UrlRule("example.org", "/en/1", BLOCK),
    UrlRule("com", "/fr/", ALLOW),
    UrlRule("com", "/de/", BLOCK),
)


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts of every document and whether it passes the rules."""
    return rules.assess_documents(documents(spark, folder)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "broken_rules")


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to crawl or skip each page, by host and path rules, else by the URL model."""
    return url_filter.judge_urls(_table(spark, folder, "pages"), url_filter.train(spark), URL_RULES)


def tokenizer_file(name: str) -> bytes:
    """A vocabulary file (a few MB) from the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place and checksum in binary token files, as read back from them."""
    path = work_dir(spark, "token-files")
    token_files.write_tokens(
        documents(spark, folder), path, tokenizer_file("byte_bpe_50k.json").decode(), end_id=2)
    return token_files.read_tokens(spark, path).select(
        "doc_id", "start", F.expr("cast(length(ids) div 4 as long)").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Length and digests of every document's SentencePiece ids and of what they decode to."""
    found = pieces.encode_documents(documents(spark, folder), tokenizer_file("piece_bpe_32k.model"))
    return found.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and its group of near duplicates."""
    return simhash.near_duplicates(documents(spark, folder), size=3).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def leaked_test_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a test item of the benchmark, with the item."""
    return decontamination.leaked_items(documents(spark, folder), _table(spark, folder, "benchmark"))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without runs of lines that occurred before in the corpus."""
    return line_dedup.without_repeated_runs(documents(spark, folder)).select("doc_id", "text")


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that documents name."""
    return licences.licence_notices(documents(spark, folder))


def _predicted(scores: DataFrame, folds: int, held_out: int) -> DataFrame:
    return scores.select(
        "doc_id", (fold(F.col("doc_id"), folds) == held_out).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is of good quality; a fifth of the labels is kept for tests."""
    docs = documents(spark, folder)
    sample = labelled_texts(docs, _table(spark, folder, "labels"), "quality",
                            fold(F.col("doc_id"), 5) != 0, quality.PER_CLASS)
    return _predicted(quality.score_quality(docs, sample), 5, 0)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic; a quarter of the labels is kept for tests."""
    docs = documents(spark, folder)
    sample = labelled_texts(docs, _table(spark, folder, "labels"), "toxic",
                            fold(F.col("doc_id"), 4) != 2, toxic.PER_CLASS)
    return _predicted(toxic.score_toxicity(docs, sample), 4, 2)


def chat_digests(turns: DataFrame) -> DataFrame:
    """Lengths and digests of every conversation, read back from its formatted text."""
    return chat_format.conversation_digests(chat_format.format_conversations(turns))


def token_alignment_measures(spark: SparkSession, folder: str) -> DataFrame:
    """How the byte-level BPE tokens of every document correspond to its SentencePiece tokens."""
    return token_alignment.align_tokens(
        documents(spark, folder), tokenizer_file("byte_bpe_50k.json").decode(),
        tokenizer_file("piece_bpe_32k.model"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that fit each benchmark item best, by their shared terms."""
    return lexical_search.best_documents(documents(spark, folder), _table(spark, folder, "benchmark"))
