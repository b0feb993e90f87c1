"""Jobs over a tables folder: each applies one operator to the whole documents table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope.llm.collocations import collocations
from spendscope.llm.decontamination import find_benchmark_items
from spendscope.llm.language_id import identify_languages, train_language_model
from spendscope.llm.language_model import score_documents
from spendscope.llm.line_dedup import apply_bitmaps, line_bitmaps
from spendscope.llm.mixing import cycled_weights, mix_sources
from spendscope.llm.ngram_join import near_duplicate_groups
from spendscope.llm.packing import pack_documents
from spendscope.llm.personal_data import KINDS, find_personal_data
from spendscope.llm.quality_rules import RULES, Rule, abuse_rule, abusive_beginnings, judge, order_rules
from spendscope.llm.substring_dedup import remove_repeated_passages
from spendscope.llm.token_counts import count_tokens
from spendscope.session import new_work_dir
from spendscope.sources.processed import path_exists
from spendscope.sources.tables import read_table, table_path


def _fold(folds: int) -> Column:
    """A stable fold of each document, by its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document once passages of 35 words found elsewhere are removed."""
    cut = remove_repeated_passages(read_table(spark, tables_dir, "documents"), window=35)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"), "removed")


def corpus_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> tuple[Rule, ...]:
    """The quality rules in the order to apply them, with one learned from the ``labels`` table where the folder has it."""
    rules = RULES
    if path_exists(spark, table_path(tables_dir, "labels")):
        rules = (*RULES, abuse_rule(abusive_beginnings(docs, read_table(spark, tables_dir, "labels"))))
    return order_rules(docs, rules=rules)


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of every document and whether it passes the quality rules."""
    docs = read_table(spark, tables_dir, "documents")
    measures = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    judged = judge(docs, corpus_rules(spark, docs, tables_dir), report=measures)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select("doc_id", *measures, failed.alias("base_failed"), "kept")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix takes whose sources weigh 5, 2 and 1 in turn."""
    docs = read_table(spark, tables_dir, "documents")
    mixed = mix_sources(docs, cycled_weights(docs, "source", (5.0, 2.0, 1.0)), share=1.5, most=2.0)
    return mixed.select("doc.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document once lines that three documents or more share stay in one of them only."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    kept = apply_bitmaps(docs, line_bitmaps(docs, min_chars=20, min_docs=3))
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    return kept.select("doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, edited or not, with the item."""
    return find_benchmark_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates of every document."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"), size=5)


def corpus_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is under a model learnt from nine tenths of them."""
    scores = score_documents(read_table(spark, tables_dir, "documents"), _fold(10) != 0)
    return scores.select("doc_id", (_fold(10) == 0).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def _vocabulary() -> str:
    """The 50k byte-level vocabulary in the folder TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_counts(spark: SparkSession, tables_dir: str, vocabulary: str | None = None, cache: str | None = None) -> DataFrame:
    """Token counts of every document, and whether they exceed a context of 1,024 tokens.

    The vocabulary defaults to the 50k byte-level one in the folder TOKENIZER_DIR;
    without a cache folder, a new one is made for this run.
    """
    vocabulary = vocabulary or _vocabulary()
    counts = count_tokens(read_table(spark, tables_dir, "documents"), vocabulary, cache or new_work_dir(spark, "token-counts"))
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 1024).alias("over_limit"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, predicted by a model learnt from two thirds of them."""
    docs = read_table(spark, tables_dir, "documents")
    found = identify_languages(docs, train_language_model(docs.filter(_fold(3) != 1)))
    return found.select("doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds e-mail addresses, IP addresses, card numbers or phone numbers."""
    found = find_personal_data(read_table(spark, tables_dir, "documents"))
    base = F.filter("spans", lambda s: s["base"])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    kinds = F.transform(base, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def packed_sequences(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """All documents packed into training sequences of 256, 512 and 1,024 tokens; one row for each piece of a document."""
    pieces = pack_documents(read_table(spark, tables_dir, "documents"), vocabulary or _vocabulary(), tiers=(256, 512, 1024))
    place = ("doc_tokens", "sequence_id", "offset", "window", "step")
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), *place)


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of two to four words of each language whose words occur mostly together."""
    return collocations(read_table(spark, tables_dir, "documents"), "lang", top=2000).withColumnRenamed("group", "lang")
