"""Mixing the sources of a corpus to target weights by Pareto order sampling.

Each document of a source has an expected number of copies of its own.  It falls
slowly with the document's length, so that a few very long texts do not make up
what a source gives, and is such that the source's words meet its target.  The
whole copies in it are allocated first.  For the rest, the documents of the source
are ranked by their random odds divided by their inclusion odds, and those ranked
first are taken until their words reach what is missing.  The outcome for a source
is one number, the rank value of its last document taken, so the mix is a filter
that moves no text, and the same documents are taken every time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendscope.llm.text import WORD
from spendscope.operators.running import running_total
from spendscope.session import shared_dir

#: Most rows of the plan (one for each source and length class) that are sent to all tasks; a larger plan is joined by shuffling.
MAX_BROADCAST_ROWS = 200_000


def n_words(text: str) -> Column:
    """Number of words of a text column; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cycled_weights(docs: DataFrame, source_col: str, cycle: tuple[float, ...]) -> DataFrame:
    """``source`` and ``weight``: the weights of ``cycle`` in turn, sources in code point order and null last."""
    sources = docs.select(F.col(source_col).alias("source")).distinct().withColumn("_one", F.lit(1))
    placed = running_total(sources, [F.col("source").asc_nulls_last()], "_one", "_total", "_place")
    weight = F.element_at(F.array(*map(F.lit, cycle)), (F.pmod(F.col("_place") - 1, F.lit(len(cycle))) + 1).cast("int"))
    return placed.select("source", weight.cast("double").alias("weight"))


def _targets(sources: DataFrame, share: float, most: float) -> DataFrame:
    """Add ``target``: ``share`` of all words by weight, none above ``most`` times its source, excess dealt out again."""
    words, level = sources.agg(F.sum("source_size")).first()[0] or 0, 0.0
    limit = F.col("source_size") * most
    while True:
        full = limit <= F.col("weight") * level
        used, weight = sources.agg(
            F.coalesce(F.sum(F.when(full, limit)), F.lit(0.0)), F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0.0))
        ).first()
        higher = (words * share - used) / weight if weight else level
        if higher <= level:
            return sources.withColumn("target", F.least(limit, F.col("weight") * level))
        level = higher


def _length_class(size: str) -> Column:
    """Documents of about the same length: each class holds texts twice as long as the one before."""
    return F.floor(F.log2(F.col(size) + 1)).cast("int")


def _copies(classes: DataFrame, most: float, length_power: float) -> DataFrame:
    """Add the expected copies of a document of each length class, as ``_whole`` and ``_part``.

    They are ``level / length ** length_power``, but ``most`` at most, with the
    level at which a source gives its ``target``.  Classes reach ``most`` in order
    of length, so the level is the highest of those that follow from taking the
    first none, one, two ... classes as full.  A source has some 40 classes at most.
    """
    source = Window.partitionBy("_source")
    shorter = source.orderBy("_class").rowsBetween(Window.unboundedPreceding, -1)
    others = source.orderBy("_class").rowsBetween(0, Window.unboundedFollowing)
    chance = F.pow(F.lit(2.0), F.col("_class") * -length_power)
    open_words = F.col("target") - most * F.coalesce(F.sum("_words").over(shorter), F.lit(0))
    leveled = classes.withColumn("_level", F.try_divide(open_words, F.sum(F.col("_words") * chance).over(others)))
    copies = F.least(F.lit(most), chance * F.greatest(F.coalesce(F.max("_level").over(source), F.lit(0.0)), F.lit(0.0)))
    return leveled.withColumn("_copies", copies).select(
        *classes.columns, F.floor("_copies").alias("_whole"), (F.col("_copies") - F.floor("_copies")).alias("_part")
    )


def _rank_value(id_col: str, inclusion: Column, seed: int) -> Column:
    """Odds of a random number fixed by the document's id, divided by the odds of its inclusion; null if those are 0."""
    chance = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), id_col), 11) + 0.5) / float(1 << 53)
    return F.try_divide(chance / (1 - chance), inclusion / (1 - inclusion))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    share: float = 1.5,
    most: float = 2.0,
    length_power: float = 0.25,
    seed: int = 17,
) -> DataFrame:
    """Say how many copies of each document the mix takes.

    ``weights`` holds ``source`` and ``weight`` (positive), one row for each
    source; together the sources give ``share`` times the words of ``docs``, but
    none more than ``most`` times its own.  A document is taken ``most`` times at
    most, rounded up; its chance falls with the ``length_power``-th power of its
    length (0: all documents of a source alike).  Returns the columns of ``docs`` in
    a struct ``doc``, with ``size`` (words), ``source_size``, ``target`` (both
    of the source, in words) and ``copies``.  The words taken from a source
    differ from its target by half a document at most.  A null source is a
    source like any other; sources without a weight give nothing; texts that
    are null or have no words have size 0.  Repeated rows are taken or left
    together.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    sized = docs.select(F.struct(*docs.columns).alias("doc"), n_words(text_col).alias("size"))
    narrow = docs.select(F.col(id_col).alias("_id"), F.col(source_col).alias("_source"), n_words(text_col).alias("_size"))
    narrow = narrow.withColumn("_class", _length_class("_size")).checkpoint()

    words = narrow.groupBy("_source", "_class").agg(F.sum("_size").alias("_words"))
    named = weights.select(F.col("source").alias("_named"), "weight")
    sizes = words.groupBy("_source").agg(F.sum("_words").alias("source_size"))
    sources = sizes.join(named, F.col("_source").eqNullSafe(F.col("_named")), "left").drop("_named")
    sources = _targets(sources.fillna({"weight": 0.0}).checkpoint(), share, most).withColumnRenamed("_source", "_s").drop("weight")
    plan = _copies(words.join(sources, F.col("_source").eqNullSafe(F.col("_s"))).drop("_s"), most, length_power).checkpoint()
    sent = F.broadcast if plan.count() <= MAX_BROADCAST_ROWS else lambda df: df

    missing = plan.groupBy(F.col("_source").alias("_s")).agg(F.sum(F.col("_part") * F.col("_words")).alias("_missing"))
    partly = plan.filter("_part > 0").select(F.col("_source").alias("_s"), F.col("_class").alias("_c"), "_part")
    ranked = narrow.join(sent(partly), F.col("_source").eqNullSafe(F.col("_s")) & (F.col("_class") == F.col("_c"))).select(
        "_source", "_id", "_size", _rank_value("_id", F.col("_part"), seed).alias("_rank")
    )
    order = [F.col("_source").asc_nulls_last(), F.col("_rank"), F.col("_id"), F.col("_size")]
    summed = running_total(ranked, order, "_size", "_sum", "_place").withColumn("_before", F.col("_sum") - F.col("_size"))
    starts = summed.groupBy("_source").agg(F.min("_before").alias("_start"))
    limits = starts.join(missing, F.col("_source").eqNullSafe(F.col("_s"))).drop("_source")
    last = (
        summed.join(sent(limits), F.col("_source").eqNullSafe(F.col("_s")))
        .filter(F.col("_before") - F.col("_start") + F.col("_size") / 2 <= F.col("_missing"))
        .groupBy(F.col("_source").alias("_s"))
        .agg(F.max("_rank").alias("_last"))
    )
    plan = plan.join(last, F.col("_source").eqNullSafe(F.col("_s")), "left").drop("_s", "_words").checkpoint()

    taken = F.when(_rank_value("doc." + id_col, F.col("_part"), seed) <= F.col("_last"), 1).otherwise(0)
    same = F.col("doc." + source_col).eqNullSafe(F.col("_source")) & (_length_class("size") == F.col("_class"))
    return sized.join(sent(plan), same, "left").select(
        "doc", "size", "source_size", "target", (F.col("_whole") + taken).cast("int").alias("copies")
    )
