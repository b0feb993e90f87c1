"""From raw documents to a training mix, in five stages.

Low-quality documents go, lines shared by many documents stay in one of them,
one of each group of near-duplicates is kept, documents that hold benchmark
items go, and what is left is mixed by source.  Each stage works on all that
the one before it kept; the result of every stage is written out, so a lost
executor or a stopped run costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope.llm.decontamination import drop_contaminated
from spendscope.llm.line_dedup import apply_bitmaps, line_bitmaps
from spendscope.llm.mixing import cycled_weights, mix_sources
from spendscope.llm.ngram_join import keep_one_of_each_group
from spendscope.llm.quality_rules import keep_good
from spendscope.llm.queries import corpus_rules
from spendscope.session import new_work_dir
from spendscope.sources.tables import read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass every quality rule."""
    return keep_good(docs, corpus_rules(spark, docs, tables_dir))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without lines that another document keeps; ``n_chars`` follows the text."""
    cut = apply_bitmaps(docs, line_bitmaps(docs))
    length = F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return cut.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return keep_one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    return drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents of the training mix, with the number of ``copies`` that each one is used in."""
    mixed = mix_sources(docs, cycled_weights(docs, "source", (5.0, 2.0, 1.0))).filter("copies > 0")
    return mixed.select(*[F.col("doc").getField(c).alias(c) for c in docs.columns if c != "copies"], "copies")


STAGES = [
    ("quality rules", drop_low_quality),
    ("shared lines", drop_shared_lines),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table of a tables folder; returns the training mix."""
    docs, place = read_table(spark, tables_dir, "documents"), new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{place}/{number}")
        docs = spark.read.parquet(f"{place}/{number}")
    return docs
