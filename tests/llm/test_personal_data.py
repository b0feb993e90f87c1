"""Personal data: spans whose rule holds against a plain statement, and estimates of what else is real."""

from __future__ import annotations

import random
import re

from spendscope.llm.personal_data import KINDS, estimate, find_personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(sum(divmod(2 * int(d), 10)) if i % 2 else int(d) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain(text):
    out = []
    for kind in KINDS:
        for m in re.finditer(PATTERNS[kind], text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            good = {
                "email": True,
                "ip": all(int(x) <= 255 for x in m[0].split(".")) if kind == "ip" else False,
                "card": 13 <= len(digits) <= 19 and luhn(digits),
                "phone": 9 <= len(digits) <= 15,
            }[kind]
            if good:
                out.append((kind, m.start(), m.end()))
    return out


def test_rules_match_plain_statement(spark):
    # Addresses and numbers are made up for the test.
    rng = random.Random(12)
    parts = ["a", "b.c", "@", ".", "..", "_", "x-y", " ", "é", "\n", "-", "+", "1", "255", "0256", "4111 1111 1111 1111", "4111-1111-1111-1112", "(12)", "7", "\U0001f600", "10.0.0.1", "me@x.org", "+1 (017) 555-7713", "+49", "  "]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 30))) for _ in range(3000)]
    texts += [None, "", "a@b.c_d@e.f", "a@b..c", "1.2.3.4.5.6.7.8", "9" * 50_000, "a" * 100_000 + "@", "1 " * 30_000, "a@" + "b." * 9_000 + "c", "+1" + " " * 20_000]
    texts += [" , ".join(f"10.0.{i % 256}.{i % 200}" for i in range(5_000)), "\n".join(str(i) for i in range(30_000))]
    docs = spark.createDataFrame([(i if i % 5 else None, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    rows = find_personal_data(docs.coalesce(1)).collect()
    assert len(rows) == len(texts)
    for row, text in zip(rows, texts):
        assert [(s.kind, s.start, s.end) for s in row.spans if s.base] == plain(text), repr(text)[:300]


def test_written_out_addresses_and_numbers_without_country_code(spark):
    # Addresses and numbers are made up for the test.
    texts = ["Tel. 030 1234567 or me@x.org", "write to name [at] example.org, or a@b.org", "hotel 030 1234567", "call 12 34 5", "phone: +49 30 1234567", "a@b.c [at] d.org@e.org"]
    rows = find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)).collect()
    found = [[(s.kind, texts[r.doc_id][s.start : s.end], s.base) for s in r.spans] for r in rows]
    assert found == [
        [("email", "me@x.org", True), ("phone", "030 1234567", False)],
        [("email", "name [at] example.org", False), ("email", "a@b.org", True)],
        [],
        [],
        [("phone", "+49 30 1234567", True)],
        [("email", "a@b.c", True), ("email", "d.org@e.org", True)],
    ]


def test_unreliable_labeler_is_found_out():
    # The first two labelers agree with each other, the third votes at random.
    counts = [((a, a, c), 500) for a in (-1, 1) for c in (-1, 0, 1)] + [((1, 0, 0), 5), ((-1, 1, -1), 5)]
    real = estimate(counts)
    assert min(real[1, 1, c] for c in (-1, 0, 1)) > 0.9 and max(real[-1, -1, c] for c in (-1, 0, 1)) < 0.1


def test_empty_table(spark):
    assert find_personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0
