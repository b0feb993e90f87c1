"""Packing: every token in one piece, sequences without gaps, almost no padding."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from spendscope.llm.packing import balanced_steps, pack_documents, pack_lengths
from spendscope.llm.token_ids import TokenIds

ODD = ["", " ", "a", " a  b", "it's  we'll\n\n x", "a\x1c b\x85   c d", "tab\t\ttab \r\n", "<|endoftext|> x<|endoftext|>\ny", "é́ \U0001f600 12 345", "\x00 \x00"]


def vocabulary(name):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("no vocabulary files")
    return os.path.join(folder, name)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_match_whole_texts(name):
    from tokenizers import Tokenizer

    rng = random.Random(4)
    parts = ["ab", "the", " ", " ", "  ", "\n", "\t", "'s", "12", "é", "\xa0", "\x1c", "\x85", ".", "<|endoftext|>", "　", "\r"]
    plain = [" ".join(rng.choice(["one", "two,", "x\ny", "'s", "ça"]) for _ in range(9)) for _ in range(200)]
    texts = ODD + plain + ["".join(rng.choice(parts) for _ in range(rng.randint(0, 30))) for _ in range(3000)]
    path = vocabulary(name)
    with open(path, "rb") as file:
        encoder = TokenIds(file.read())
    want = [x.ids for x in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    for chosen in (range(len(texts)), range(0), range(len(ODD), len(ODD) + 200)):
        ids, sizes = encoder.encode(pa.array([texts[i] for i in chosen], pa.large_string()))
        assert sizes.tolist() == [len(want[i]) for i in chosen]
        assert ids.tolist() == [x for i in chosen for x in want[i]]


def test_windows_are_full_but_for_the_last():
    rng = random.Random(5)
    for n in (0, 1, 7, 400):
        lengths = [rng.choice([1, 3, 90, 255, 256, 257, 700, 1024, 5000]) + rng.randint(0, 9) for _ in range(n)]
        windows = pack_lengths(lengths, (256, 512, 1024))
        assert all(sum(p[2] for p in pieces) == tier for tier, pieces in windows[:-1])
        covered = sorted((doc, start, size) for _, pieces in windows for doc, start, size in pieces)
        assert sum(size for _, _, size in covered) == sum(lengths)
        for (doc, start, size), after in zip(covered, covered[1:]):
            assert after[:2] == ((doc, start + size) if start + size < lengths[doc] else (doc + 1, 0))


def test_short_documents_get_short_windows_and_steps_are_even():
    windows = pack_lengths([200] * 50 + [900] * 4, (256, 1024))
    assert {tier for tier, _ in windows} == {256, 1024}
    steps = balanced_steps(windows, 2048)
    sizes = defaultdict(list)
    for (tier, _), step in zip(windows, steps):
        sizes[step].append(tier)
    assert all(len(set(x)) == 1 and sum(x) <= 2048 for x in sizes.values())
    assert max(len(x) for x in sizes.values() if x[0] == 256) - min(len(x) for x in sizes.values() if x[0] == 256) <= 1


def test_documents_come_back_whole(spark):
    from tokenizers import Tokenizer

    path = vocabulary("byte_bpe_50k.json")
    rng = random.Random(6)
    words = ["alpha", "beta,", "\n", "gamma", "δ"]
    texts = ODD + [" ".join(rng.choice(words) for _ in range(rng.randint(0, 900))) for _ in range(60)] + ["long text " * 40000]
    rows = [*enumerate(texts), (500, None), (501, "twice"), (501, "twice"), (None, "no id")]
    docs = spark.createDataFrame([(a, b, "x", 1) for a, b in rows], "doc_id long, text string, window string, start int")
    found = pack_documents(docs, path, end_id=7).collect()
    whole = Tokenizer.from_file(path)
    want = {(a, *whole.encode(b or "", add_special_tokens=False).ids, 7) for a, b in rows}
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in found:
        assert len(r.ids) == 4 * r.length and r.length > 0
        if r.doc_id != 501:
            by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    for doc, pieces in by_doc.items():
        pieces.sort(key=lambda r: r.start)
        ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in pieces]).tolist()
        assert (doc, *ids) in want and {r.doc_tokens for r in pieces} == {len(ids)}
        assert [r.start for r in pieces] == np.cumsum([0] + [r.length for r in pieces])[:-1].tolist()
    assert len(by_doc) == len(rows) - 2 and sum(r.length for r in found if r.doc_id == 501) == 2 * len(whole.encode("twice").ids) + 2
    short = 0
    for pieces in by_sequence.values():
        pieces.sort(key=lambda r: r.offset)
        assert [r.offset for r in pieces] == np.cumsum([0] + [r.length for r in pieces])[:-1].tolist()
        assert len({(r.window, r.step) for r in pieces}) == 1
        short += sum(r.length for r in pieces) < pieces[0].window
    assert short <= 1
    assert pack_documents(docs.limit(0), path).count() == 0
