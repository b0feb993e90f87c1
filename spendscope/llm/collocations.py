"""Phrases whose words belong together, ranked for each language."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendscope.llm.phrase_counts import frequent_phrases
from spendscope.session import shared_dir

SCALE = 2_000_000


def _words(phrase: Column, start: Column, size: Column) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), start, size), " ")


def _parts_within(phrases: DataFrame) -> DataFrame:
    """Each phrase of two words or more that lies inside a longer one, with the count of the most frequent such phrase."""
    longer = phrases.filter("size > 2").select("group", "phrase", F.col("size").cast("int").alias("size"), "n")
    longer = longer.withColumn("length", F.explode(F.sequence(F.lit(2), F.col("size") - 1)))
    longer = longer.withColumn("start", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)))
    part = _words(F.col("phrase"), F.col("start"), F.col("length"))
    return longer.groupBy("group", part.alias("phrase")).agg(F.max("n").alias("longer_n"))


def collocations(
    docs: DataFrame,
    group_col: str = "lang",
    id_col: str = "doc_id",
    text_col: str = "text",
    min_count: int = 30,
    max_words: int = 4,
    top: int = 2000,
    inside_percent: int = 80,
) -> DataFrame:
    """The ``top`` phrases of each group whose parts occur mostly together.

    Phrases, words and groups are those of :func:`frequent_phrases`.  A phrase
    of two words or more found ``a`` times is cut after each of its words but the last; with the
    counts ``l`` and ``r`` of the two parts, the cut scores
    ``2000000 * a / (l + r)``, rounded down.  The lowest score counts, of equal
    ones that of the shortest first part.  A phrase is left out if a longer
    one that holds its words in a row has at least ``inside_percent`` % of its
    occurrences.  Returns ``group``, ``rank`` (by score, then ``a``, both
    descending, then phrase), ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of
    the group) and ``score``.  An empty table gives no rows.
    """
    shared_dir(docs.sparkSession)
    phrases, groups = frequent_phrases(docs, group_col, id_col, text_col, min_count, max_words)
    phrases = phrases.checkpoint()
    long = phrases.filter("size > 1")
    cuts = long.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size").cast("int") - 1)))
    cuts = cuts.select(
        "group",
        "phrase",
        F.col("n").alias("a"),
        "k",
        _words(F.col("phrase"), F.lit(1), F.col("k")).alias("left"),
        _words(F.col("phrase"), F.col("k") + 1, F.col("size").cast("int")).alias("right"),
    )
    part = lambda side, count: phrases.select("group", F.col("phrase").alias(side), F.col("n").alias(count))
    cuts = cuts.join(part("left", "l"), ["group", "left"]).join(part("right", "r"), ["group", "right"])
    exact = lambda count: F.col(count).cast("decimal(20,0)")
    cuts = cuts.withColumn("total", exact("l") + exact("r")).withColumn("scaled", exact("a") * F.lit(SCALE).cast("decimal(7,0)"))
    lowest = F.min(F.struct(F.expr("scaled div total").alias("score"), "k", "l", "r")).alias("cut")
    scored = cuts.groupBy("group", "phrase", "a").agg(lowest).select("group", "phrase", "a", "cut.l", "cut.r", "cut.score")

    apart = scored.join(_parts_within(phrases), ["group", "phrase"], "left")
    covered = 100 * exact("longer_n") >= inside_percent * exact("a")
    apart = apart.filter(F.col("longer_n").isNull() | ~covered)
    # One group may hold nearly all phrases: only the best of each of its parts are ranked together.
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    within = Window.partitionBy("group", F.pmod(F.hash("phrase"), F.lit(parts))).orderBy(*best)
    leading = apart.withColumn("rank", F.row_number().over(within)).filter(F.col("rank") <= top)
    ranked = leading.withColumn("rank", F.row_number().over(Window.partitionBy("group").orderBy(*best))).filter(F.col("rank") <= top)
    named = ranked.join(groups.withColumnRenamed("words", "n"), "group")
    return named.select("group", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
