"""Groups of near-duplicate documents by the Jaccard similarity of their word shingles.

Documents with the same shingle set form one class.  A class sorts its
shingles rarest first, by their corpus-wide document counts; two classes can
only be similar enough if they share a shingle among the first few (the
prefix).  Shingles found in one class alone never meet another and are left out, so
most documents send nothing.  Length, position, the number of shingles that
occur elsewhere at all, and a bitmap of the whole set that bounds what lies
behind the prefix rule out further pairs before sets are compared.

A large group of near copies would give a pair for any two members.  Since
only the groups are wanted, members are first compared with the most typical
one that shares a prefix shingle with them; after that, only pairs that are not
yet connected are compared, each once.  Members of those pairs meet only if the size of
one is in reach of what the other has in common with any text, so short texts made from
one template, each with a word of its own, do not meet at all.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendscope.llm.components import connected_components
from spendscope.llm.corpus_counts import (
    BUCKET_BYTES,
    CHUNK_BYTES,
    in_chunks,
    parts_of,
    text_bytes,
    texts_of,
    totals_by_chunk,
    totals_of,
)
from spendscope.llm.text import mix, shingle_hashes
from spendscope.session import new_work_dir

#: Similarity is compared as a fraction of whole numbers.
SHARE, WHOLE = 75, 100
_WORDS = 16
#: Set sizes that differ by less than this factor share a band.
_BAND = 1.1


def least_overlap(n: int, m: int) -> int:
    """Shingles that sets of sizes ``n`` and ``m`` must share to be similar enough."""
    return -(-SHARE * (n + m) // (WHOLE + SHARE))


def _least_overlap(n: Column, m: Column) -> Column:
    return F.ceil(SHARE * (n + m) / F.lit(float(WHOLE + SHARE)) - 1e-9)


def similar(one: np.ndarray, other: np.ndarray) -> bool:
    """Whether two sorted sets of shingle hashes are similar enough."""
    both = np.concatenate([one, other])
    both.sort()
    return int(np.count_nonzero(both[1:] == both[:-1])) >= least_overlap(len(one), len(other))


def parity(items: np.ndarray) -> list[int]:
    """For each of 1,024 hash values, whether the set holds an odd number of such items, as 16 integers of 64 bits.

    Two sets differ in at least as many items as their parities do in bits.
    """
    odd = np.bincount((mix(items) >> np.uint64(54)).astype(np.int64), minlength=64 * _WORDS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64).tolist()


def _described(docs: DataFrame, id_col: str, text_col: str, size: int) -> DataFrame:
    """For each document its shingle count, a digest of its set and, where its prefix has any, its common shingles."""
    total = text_bytes(docs, text_col)
    buckets = parts_of(docs, total, BUCKET_BYTES)
    chunks = in_chunks(docs, [id_col, text_col], text_col, parts_of(docs, total, CHUNK_BYTES))

    def shingles(table: pa.Table) -> tuple[np.ndarray, np.ndarray, None]:
        items = np.concatenate([shingle_hashes(x, size) for x in texts_of(table, text_col)])
        return items, mix(items), None

    def describe(table: pa.Table, answers: pa.Table) -> pa.Table:
        sets = [shingle_hashes(x, size) for x in texts_of(table, text_col)]
        items = np.concatenate(sets)
        totals = totals_of(items, mix(items), answers, buckets)
        rows, at = [], 0
        for own in sets:
            n, count = len(own), totals[at : at + len(own)]
            at += n
            order = np.lexsort((own, count))[: n - least_share(n) + 1]
            common = order[count[order] > 1]
            unique = int(np.count_nonzero(count == 1))
            rows.append(
                {
                    "n": n,
                    "unique": unique,
                    "class": blake2b(own.tobytes(), digest_size=16).digest() if n else None,
                    "prefix": [
                        {"shingle": s, "place": p, "docs": d}
                        for s, p, d in zip(own[common].view(np.int64).tolist(), range(len(order) - len(common), len(order)), count[common].tolist())
                    ],
                    "set": own.tobytes() if len(common) else None,
                    "parity": parity(own) if len(common) else None,
                }
            )
        columns = pa.Table.from_pylist(rows, pa_schema)
        return columns.add_column(0, id_col, table.column(id_col))

    shingle = [("shingle", T.LongType()), ("place", T.LongType()), ("docs", T.LongType())]
    schema = T.StructType(
        [
            T.StructField(id_col, docs.schema[id_col].dataType),
            T.StructField("n", T.LongType()),
            T.StructField("unique", T.LongType()),
            T.StructField("class", T.BinaryType()),
            T.StructField("prefix", T.ArrayType(T.StructType([T.StructField(*x) for x in shingle]))),
            T.StructField("set", T.BinaryType()),
            T.StructField("parity", T.ArrayType(T.LongType())),
        ]
    )
    pa_schema = pa.schema(
        [
            ("n", pa.int64()),
            ("unique", pa.int64()),
            ("class", pa.binary()),
            ("prefix", pa.list_(pa.struct([(name, pa.int64()) for name, _ in shingle]))),
            ("set", pa.binary()),
            ("parity", pa.list_(pa.int64())),
        ]
    )
    answers = totals_by_chunk(chunks, shingles, buckets, width=4)
    return chunks.groupBy("_chunk").cogroup(answers.groupBy("_chunk")).applyInArrow(describe, schema)


def least_share(n: int) -> int:
    """Shingles of a set of size ``n`` that any similar set must contain."""
    return -(-SHARE * n // WHOLE)


def _possible(one: str, other: str) -> Column:
    """Length, position and common-shingle filters for two entries that share a shingle."""
    a, b = ({name: F.col(f"{x}.{name}") for name in ("n", "unique", "place")} for x in (one, other))
    need = _least_overlap(a["n"], b["n"])
    after = F.least(a["n"] - a["place"], b["n"] - b["place"])
    return (
        (SHARE * F.greatest(a["n"], b["n"]) <= WHOLE * F.least(a["n"], b["n"]))
        & (F.least(a["n"] - a["unique"], b["n"] - b["unique"]) >= need)
        & (F.least(a["place"], b["place"]) + after >= need)
    )


def _possible_by_parity(one: str, other: str) -> Column:
    """What two sets share at most, going by the parities of the whole sets, is enough."""
    differ = sum(F.bit_count(F.col(f"{one}.parity")[i].bitwiseXOR(F.col(f"{other}.parity")[i])) for i in range(_WORDS))
    n, m = F.col(f"{one}.n"), F.col(f"{other}.n")
    return n + m - differ >= 2 * _least_overlap(n, m)


def _band(n: Column) -> Column:
    return F.floor(F.log(n.cast("double")) / math.log(_BAND)).cast("int")


def _meeting(entries: DataFrame) -> DataFrame:
    """Pairs of entries ``x`` and ``y`` that share a shingle, ``y`` having the smaller set or one of the same size.

    A set of size n, of whose shingles c occur elsewhere at all, can only be
    similar to sets of sizes that need an overlap of c at most.
    """
    n, common = F.col("n"), F.col("n") - F.col("unique")
    least = F.ceil(SHARE * n / F.lit(float(WHOLE)) - 1e-9)
    most = F.least(n, F.floor((WHOLE + SHARE) * common / F.lit(float(SHARE)) + 1e-9) - n)
    larger = entries.filter(most >= least).withColumn("band", F.explode(F.sequence(_band(least), _band(most))))
    smaller = entries.filter(_least_overlap(n, n) <= common).withColumn("band", _band(n))
    return larger.alias("x").join(smaller.alias("y"), ["shingle", "band"]).filter(F.col("y.n") <= F.col("x.n"))


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those pairs of classes whose sets are similar enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            load = lambda x: np.frombuffer(x.as_py(), dtype=np.uint64)
            good = [similar(load(x), load(y)) for x, y in zip(batch.column(2), batch.column(3))]
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    one = sets.select(F.col("class").alias("a"), F.col("set").alias("set_a"))
    other = sets.select(F.col("class").alias("b"), F.col("set").alias("set_b"))
    return pairs.join(one, "a").join(other, "b").select("a", "b", "set_a", "set_b").mapInArrow(compare, "a binary, b binary")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5) -> DataFrame:
    """The group of near-duplicates that each document belongs to.

    Two documents are linked if their sets of ``size``-word shingles, letter
    case A-Z ignored, have a Jaccard similarity of 0.75 or more; groups are what
    links connect.  Returns the id, ``n_shingles`` and ``component_id``, the
    smallest id of the group.  A text of fewer words is one shingle; null
    texts and texts without words are linked with nothing.  Rows with the
    same id are documents of their own.  Null ids are not a group's smallest id
    unless it has no other.
    """
    spark = docs.sparkSession
    place = new_work_dir(spark, "shingles")
    _described(docs, id_col, text_col, size).write.parquet(place)
    described = spark.read.parquet(place)

    # Shingles that only copies of the same set hold can't lead to another class.
    classes = described.filter(F.col("class").isNotNull()).groupBy("class").agg(F.count("*").alias("copies"), F.min(id_col).alias("first"))
    entries = (
        described.filter(F.col("set").isNotNull())
        .select("class", "n", "unique", F.inline("prefix"))
        .distinct()
        .join(classes.select("class", "copies"), "class")
        .filter(F.col("docs") > F.col("copies"))
        .drop("docs", "copies")
        .checkpoint()
    )
    sets = described.filter(F.col("set").isNotNull()).groupBy("class").agg(F.first("set").alias("set"))

    typical = entries.groupBy("shingle").agg(F.min(F.struct("unique", "class", "n", "place")).alias("t"), F.count("*").alias("met"))
    near = (
        entries.alias("e")
        .join(typical.filter("met > 1").select("shingle", "t.*").alias("t"), "shingle")
        .filter((F.col("e.class") != F.col("t.class")) & _possible("e", "t"))
        .select(F.least("e.class", "t.class").alias("a"), F.greatest("e.class", "t.class").alias("b"))
        .distinct()
        .checkpoint()
    )
    links = _verified(near, sets).checkpoint()
    groups = connected_components(links)

    grouped = entries.join(groups.withColumnRenamed("node", "class"), "class", "left")
    grouped = grouped.withColumn("component", F.coalesce("component", "class"))
    several = grouped.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high")
    parities = described.filter(F.col("set").isNotNull()).groupBy("class").agg(F.first("parity").alias("parity"))
    apart = grouped.join(several.select("shingle"), "shingle").join(parities, "class").checkpoint()
    pairs = (
        _meeting(apart)
        .filter((F.col("x.component") != F.col("y.component")) & _possible("x", "y") & _possible_by_parity("x", "y"))
        .select(F.least("x.class", "y.class").alias("a"), F.greatest("x.class", "y.class").alias("b"))
        .distinct()
    )
    more = _verified(pairs.join(near, ["a", "b"], "left_anti"), sets).checkpoint()
    if not more.isEmpty():
        groups = connected_components(links.unionByName(more))

    named = classes.join(groups.withColumnRenamed("node", "class"), "class", "left")
    named = named.select("class", "first", F.coalesce("component", "class").alias("component"))
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    named = named.join(smallest, "component").select("class", "component_id").checkpoint()
    found = described.select(id_col, F.col("n").alias("n_shingles"), "class").join(named, "class", "left")
    own = F.when(F.col("class").isNull(), F.col(id_col)).otherwise(F.col("component_id"))
    return found.select(id_col, "n_shingles", own.alias("component_id"))


def keep_one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5) -> DataFrame:
    """The documents without near-duplicates of one that stays, with all their columns as they were.

    The document with the smallest id of each group stays; ids should be
    unique.  Rows with the same id stay or go together, and rows without an id
    always stay.
    """
    groups = near_duplicate_groups(docs, id_col, text_col, size)
    copies = groups.filter(F.col(id_col) != F.col("component_id")).select(F.col(id_col).alias("_copy")).distinct()
    return docs.join(copies, docs[id_col] == copies["_copy"], "left_anti")
