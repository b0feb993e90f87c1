"""Token counts of documents, kept in a cache so that no text is tokenised twice.

The cache is a Parquet table of text digest, tokenizer digest and count.  A
run joins the digests of its documents to it, tokenises one copy of each text that is
missing, appends the counts, and reads all of them back.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendscope.sources.processed import path_exists

_SCHEMA = "text binary, tokenizer string, n_tokens long"
_MEMO = 1 << 18
_TEXTS = 256
#: A place where a word ends and plain white space follows.
_GAP = re.compile(r"(?<=\S)(?=[ \t\n\r])")

Counter = Callable[[list[str]], list[int]]


def splits_at_spaces(settings: dict) -> bool:
    """Whether no token of a tokenizer reaches from a word into the white space after it."""
    before = settings.get("pre_tokenizer") or {}
    return (
        settings.get("normalizer") is None
        and before.get("type") == "ByteLevel"
        and before.get("use_regex", True)
        and not before.get("add_prefix_space")
        and not any(t["lstrip"] or t["rstrip"] or re.search(r"\s", t["content"]) for t in settings.get("added_tokens") or [])
    )


def token_counter(name: str, data: bytes) -> Counter:
    """A function that counts the tokens of texts with the vocabulary file ``name`` of content ``data``.

    ``.json`` files are for the library tokenizers, ``.model`` files for
    sentencepiece.  No special tokens are added, nothing is cut or padded.
    """
    if name.endswith(".model"):
        from sentencepiece import SentencePieceProcessor

        pieces = SentencePieceProcessor(model_proto=data)
        return lambda texts: [len(x) for x in pieces.encode(texts, num_threads=1)]

    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(data.decode())
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def whole(texts: list[str]) -> list[int]:
        return [len(x) for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    if not splits_at_spaces(json.loads(data)):
        return whole
    memo: dict[str, int] = {}

    def by_word(texts: list[str]) -> list[int]:
        if len(memo) > _MEMO:
            memo.clear()
        words = [_GAP.split(text) for text in texts]
        new = list({w for text in words for w in text}.difference(memo))
        memo.update(zip(new, whole(new)))
        return [sum(map(memo.__getitem__, text)) for text in words]

    return by_word


def count_tokens(docs: DataFrame, vocabulary: str, cache: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The number of tokens of every text: the id, ``n_bytes`` (UTF-8) and ``n_tokens``.

    ``vocabulary`` is a file that this process can read; ``cache`` is a folder
    that all executors share, which need not exist yet.  Counts of other
    vocabularies in the cache are left alone.  Null texts count as empty.
    Repeated rows and equal texts are tokenised once.
    """
    with open(vocabulary, "rb") as file:
        data = file.read()
    name, version = os.path.basename(vocabulary), hashlib.sha256(data).hexdigest()
    spark = docs.sparkSession
    if not path_exists(spark, cache):
        spark.createDataFrame([], _SCHEMA).write.mode("append").parquet(cache)

    def stored() -> DataFrame:
        counts = spark.read.schema(_SCHEMA).parquet(cache).filter(F.col("tokenizer") == version)
        return counts.groupBy(F.col("text").alias("_digest")).agg(F.min("n_tokens").alias("n_tokens"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = token_counter(name, data)
        for batch in batches:
            for at in range(0, batch.num_rows, _TEXTS):
                part = batch.slice(at, _TEXTS)
                counts = count(part.column(1).to_pylist())
                yield pa.RecordBatch.from_pydict(
                    {"text": part.column(0), "tokenizer": [version] * len(counts), "n_tokens": pa.array(counts, pa.int64())}
                )

    text = F.coalesce(F.col(text_col), F.lit(""))
    digest = F.unhex(F.sha2(text, 256)).alias("_digest")
    missing = docs.select(digest, text.alias("_text")).join(stored(), "_digest", "left_anti")
    missing = missing.groupBy("_digest").agg(F.first("_text").alias("_text"))
    missing.mapInArrow(encode, _SCHEMA).write.mode("append").parquet(cache)
    sized = docs.select(id_col, F.octet_length(text).cast("long").alias("n_bytes"), digest)
    return sized.join(stored(), "_digest").select(id_col, "n_bytes", "n_tokens")
