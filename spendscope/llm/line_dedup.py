"""Removal of lines that many documents share, with DataFrame functions only.

Lines are range-partitioned by hash and sorted, within that, by document and
position, largest document first.  Each task then reads its ranges as a stream:
the first document of a line keeps it, those that follow lose it.  The few
lines that make up a good part of the corpus each would be too much for one
task; their documents are counted beforehand and they take no part in the
ranges.  The result is one run-length compressed keep bitmap for each document;
texts are not moved to find it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendscope.session import shared_dir

_BLANK = " \t\n\x0b\x0c\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _with_lines(docs: DataFrame, id_col: str, text_col: str, *more: str) -> DataFrame:
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(*more, F.col(id_col).alias("_id"), F.xxhash64(text).alias("_text"), F.split(text, "\n").alias("_lines"))


def _frequent_keys(lines: DataFrame, share: int) -> DataFrame:
    """``_docs`` and ``_keeper`` (largest id) of keys that hold about one in ``share`` of all lines or more.

    There are fewer than ``share`` such hashes.  A sketch finds them, so one near
    the limit may be missing; what is returned is counted exactly.
    """
    top = lines.agg(F.expr(f"approx_top_k(_hash, {share}, {10 * share})").alias("_top"), F.count("*").alias("_all"))
    hashes = top.select("_all", F.inline("_top")).filter(F.col("count") * share >= F.col("_all")).select(F.col("item").alias("_hash"))
    documents = lines.join(F.broadcast(hashes), "_hash", "left_semi").select("_hash", "_check", "_id").distinct()
    return documents.groupBy("_hash", "_check").agg(F.count("*").alias("_docs"), F.max("_id").alias("_keeper")).checkpoint()


def line_bitmaps(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 20, min_docs: int = 3, share: int = 1_000
) -> DataFrame:
    """Which lines to keep of every document that loses any.

    A line's key is the line without white space at its ends and with A-Z in
    lower case.  A key of at least ``min_chars`` characters found in at least
    ``min_docs`` documents stays in the document with the largest id only,
    there in all its lines; shorter keys always stay.  Returns ``_id``,
    ``_text`` (hash of the text, which tells rows with the same id apart),
    ``n_dropped`` and ``kept_lines``, the keep bitmap as runs (first, length)
    counted from 0.  Rows with the same id count as one document; a null id is
    below all others.  Null and empty texts have one empty line.  Lines that
    make up one in ``share`` of all or more are handled apart, to the same result.
    """
    lines = _with_lines(docs, id_col, text_col).select(
        "_id", "_text", F.size("_lines").alias("_n"), F.posexplode("_lines").alias("_at", "_line")
    )
    key = F.btrim(F.col("_line"), F.lit(_BLANK))
    lines = lines.withColumn("_key", key).filter(F.length("_key") >= min_chars)
    lines = lines.withColumn("_key", F.translate("_key", _UPPER, _LOWER))
    # Two hashes, since 64 bits alone would confuse some lines of a very large corpus.
    lines = lines.select("_id", "_text", "_n", "_at", F.xxhash64("_key").alias("_hash"), F.hash("_key").alias("_check"))
    shared_dir(docs.sparkSession)
    lines = lines.checkpoint()  # texts are split once; their lines are read several times

    frequent = F.broadcast(_frequent_keys(lines, share))
    lost = lines.join(frequent, ["_hash", "_check"]).filter((F.col("_docs") >= min_docs) & ~F.col("_id").eqNullSafe(F.col("_keeper")))

    largest_first = F.col("_id").desc_nulls_last()
    ranged = lines.join(frequent, ["_hash", "_check"], "left_anti").repartitionByRange("_hash", "_check")
    ranged = ranged.sortWithinPartitions("_hash", "_check", largest_first, "_at")
    same_line = Window.partitionBy("_hash", "_check")
    ranked = ranged.withColumn("_rank", F.dense_rank().over(same_line.orderBy(largest_first)))
    repeated = ranked.withColumn("_docs", F.max("_rank").over(same_line)).filter((F.col("_docs") >= min_docs) & (F.col("_rank") > 1))

    places = repeated.select("_id", "_text", "_n", "_at").unionByName(lost.select("_id", "_text", "_n", "_at"))
    by_document = places.groupBy("_id", "_text").agg(F.max("_n").alias("_n"), F.sort_array(F.collect_set("_at")).alias("_gone"))
    edges = by_document.withColumn("_edges", F.concat(F.array(F.lit(-1)), "_gone", F.array("_n")))
    runs = F.transform(
        "_edges", lambda x, i: F.struct((x + 1).alias("first"), (F.get("_edges", i + 1) - x - 1).alias("length"))
    )
    return edges.select(
        "_id", "_text", F.size("_gone").cast("long").alias("n_dropped"), F.filter(runs, lambda r: r["length"] > 0).alias("kept_lines")
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with only their kept lines, plus ``n_lines`` (before) and ``n_dropped``.

    Columns of ``docs`` other than the text pass through unchanged.  Documents
    that lose nothing keep their text as it was, null included.
    """
    rest = [c for c in docs.columns if c != text_col]
    packed = docs.select(F.struct(*rest).alias("_rest"), id_col, text_col)
    joined = _with_lines(packed, id_col, text_col, "_rest", F.col(text_col).isNull().alias("_absent")).alias("d").join(
        bitmaps.alias("b"),
        F.col("d._id").eqNullSafe(F.col("b._id")) & (F.col("d._text") == F.col("b._text")),
        "left",
    )
    kept = F.flatten(F.transform("b.kept_lines", lambda r: F.slice(F.col("d._lines"), r["first"] + 1, r["length"])))
    lines = F.when(F.col("b.kept_lines").isNull(), F.col("d._lines")).otherwise(kept)
    text = F.when(~F.col("_absent"), F.array_join(lines, "\n"))
    return joined.select(
        *[text.alias(c) if c == text_col else F.col("_rest").getField(c).alias(c) for c in docs.columns],
        F.size("d._lines").cast("long").alias("n_lines"),
        F.coalesce("b.n_dropped", F.lit(0)).cast("long").alias("n_dropped"),
    )
