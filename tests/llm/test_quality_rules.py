"""Quality rules: measures against plain statements, and the same verdicts in any order."""

from __future__ import annotations

import random
import re
from collections import Counter

from spendscope.llm.quality_rules import RULES, Measured, Rule, abuse_rule, abusive_beginnings, judge, keep_good, order_rules

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = text.split("\n")
    dup = sum(bool(re.search(r"[^\x20\x09-\x0D]", x)) and x in lines[:i] for i, x in enumerate(lines))
    triples = Counter(zip(words, words[1:], words[2:]))
    inside = {i + j for i, k in enumerate(zip(words, words[1:], words[2:])) if triples[k] > 1 for j in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(inside)


def texts():
    rng = random.Random(2)
    word = lambda: rng.choice(["a", "b", "ça", "dé#", "\U0001f600", "|", "e f", "\x1c"])
    made = ["".join(word() + rng.choice([" ", "\n", "  ", "\t"]) for _ in range(rng.randint(0, 70))) for _ in range(150)]
    return [*made, None, "", "\n \n \n", "x x x x", "one two", "same line\nsame line\nsame line "]


def test_measures_match_plain_statements():
    for text in texts():
        found = Measured(text)
        assert tuple(getattr(found, m) for m in MEASURES) == plain(text), repr(text)


def test_order_changes_no_verdict_and_columns_pass_through(spark):
    rows = [(i if i % 9 else None, t, "x") for i, t in enumerate(texts())]
    good = " ".join(f"word{i} of" for i in range(60))
    rows += [(1000, good, "x"), (1001, good + "\nsame" * 60, "x"), (1002, good.replace(" ", " ## "), "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string")
    ordered = order_rules(docs)
    assert sorted(r.name for r in ordered) == sorted(r.name for r in RULES)
    one = Counter((r.doc_id, r.kept) for r in judge(docs, ordered).collect())
    assert one == Counter((r.doc_id, r.kept) for r in judge(docs, RULES[::-1]).collect())
    kept = keep_good(docs, ordered)
    assert kept.columns == docs.columns
    assert [r.doc_id for r in kept.collect() if (r.doc_id or 0) >= 1000] == [1000]


def test_rules_are_ordered_by_rejections_per_second(spark):
    docs = spark.range(200).selectExpr("id as doc_id", "'some text' as text")
    slow = Rule("slow", lambda t: sum(range(30_000)) > 0)
    never, quick = Rule("never", lambda t: False), Rule("quick", lambda t: True)
    assert [r.name for r in order_rules(docs, rules=(never, slow, quick))] == ["quick", "slow", "never"]


def test_abusive_words_are_learned_from_labels(spark):
    # Invented words stand for abuse; their endings vary.
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(3, 9)))
    text = lambda bad: " ".join([word() for _ in range(60)] + ["Zwuxel" + word() for _ in range(3 * bad)])
    rows = [(i, text(i % 4 == 0), "x") for i in range(400)] + [(None, text(1), "x"), (900, None, "x"), (901, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0), "y") for i in range(0, 200)] + [(900, None, "y"), (None, 1, "y"), (901, 0, "y")], "doc_id long, toxic int, text string")
    rule = abuse_rule(abusive_beginnings(docs, labels))
    held_out = {r.doc_id: r.kept for r in judge(docs, (rule,)).collect() if r.doc_id is not None and r.doc_id >= 200}
    assert {i for i, kept in held_out.items() if not kept} == set(range(200, 400, 4))
    assert abusive_beginnings(docs, labels.limit(0)) == abusive_beginnings(docs.limit(0), labels) == frozenset()
    assert not abuse_rule(frozenset()).fails(Measured("any text"))


def test_abusive_words_of_a_rare_language_are_learned(spark):
    # Invented words stand for abuse; four labelled documents of the rare language have them.
    rng = random.Random(9)
    word = lambda: "".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(3, 9)))
    text = lambda mark: " ".join([word() for _ in range(60)] + [mark + word() for _ in range(3 if mark else 0)])
    rows = [(i, text("zwuxel" if i % 4 == 0 else ""), "common") for i in range(3000)]
    rows += [(i, text("qyrrov" if i % 10 == 0 else ""), "rare") for i in range(3000, 3080)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i % (4 if i < 3000 else 10) == 0)) for i in range(3040)], "doc_id long, toxic int")
    rule = abuse_rule(abusive_beginnings(docs, labels, sample_rows=1000))
    rejected = {r.doc_id for r in judge(docs, (rule,)).collect() if not r.kept}
    assert rejected == {*range(0, 3000, 4), *range(3000, 3080, 10)}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert order_rules(docs) == RULES
    assert judge(docs, RULES, report=MEASURES).count() == keep_good(docs, RULES).count() == 0
