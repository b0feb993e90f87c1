"""Token counts: the same as the library's for whole texts, and each text tokenised once."""

from __future__ import annotations

import os
import random

import pytest

from spendscope.llm.token_counts import count_tokens, token_counter

ODD = ["", " ", "a", " a  b", "it's  we'll\n\n x", "a\x1c b\x85   c d", "tab\t\ttab \r\n", "<|endoftext|> x<|endoftext|>\ny", "é́ \U0001f600 12 345", "#\x1f#\x0b #", "\x00 \x00"]


def vocabulary(name):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("no vocabulary files")
    return os.path.join(folder, name)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_counts_match_whole_texts(name):
    from tokenizers import Tokenizer

    rng = random.Random(9)
    parts = ["ab", "the", " ", "  ", "\n", "\t", "'s", "12", "é", " ", "\x1c", "\x85", ".", "<|endoftext|>", "　", "\r"]
    texts = ODD + ["".join(rng.choice(parts) for _ in range(rng.randint(0, 40))) for _ in range(3000)]
    path = vocabulary(name)
    with open(path, "rb") as file:
        count = token_counter(name, file.read())
    whole = Tokenizer.from_file(path)
    assert count(texts) == [len(x) for x in whole.encode_batch(texts, add_special_tokens=False)]


def test_cache_is_filled_once_for_each_vocabulary(spark, scratch):
    path, cache = vocabulary("byte_bpe_50k.json"), os.path.join(scratch, "cache")
    docs = spark.createDataFrame([*enumerate(ODD), (20, None), (21, "a"), (21, "a"), (None, "new")], "doc_id long, text string")
    first = count_tokens(docs, path, cache).collect()
    rows = spark.read.parquet(cache).count()
    assert len(first) == len(ODD) + 4 and rows == len(ODD) + 1
    assert {r.n_bytes for r in first if r.doc_id in (0, 20)} == {0} == {r.n_tokens for r in first if r.doc_id in (0, 20)}
    assert sorted(map(str, count_tokens(docs, path, cache).collect())) == sorted(map(str, first))
    assert spark.read.parquet(cache).count() == rows
    other = count_tokens(docs, vocabulary("piece_bpe_32k.model"), cache)
    assert other.count() == len(first) and spark.read.parquet(cache).count() == 2 * rows
    assert count_tokens(docs.limit(0), path, cache).count() == 0
