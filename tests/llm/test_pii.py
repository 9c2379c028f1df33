"""All addresses and numbers here are made up for the tests."""

import hashlib
import random
import re
import time

import pytest

from saleslens.llm.pii import find_personal_data, mask_personal_data, mentions, pattern_spans, redact, train
from tests.llm.rows import documents, prose


def test_patterns():
    text = "a.b@mail.example.com x 1.2.3.4 x 1.2.3.400 x 4111 1111 1111 1111 x 4111111111111112 x +1 (555) 010-2000 x +12 3"
    assert [(k, text[s:e]) for k, s, e in pattern_spans(text)] == [
        ("email", "a.b@mail.example.com"), ("ip", "1.2.3.4"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-2000")]


STATED = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
MENTION = r"[^\s@,;<>]+@[^\s@,;<>]+|\+?\(?[0-9][0-9().\x20-]{4,}[0-9]"


def passes(kind, found):
    """The check of each kind, written out digit by digit."""
    if kind == "ip":
        return all(int(part) <= 255 for part in found.split("."))
    digits = [int(c) for c in found if c in "0123456789"]
    if kind == "phone":
        return 9 <= len(digits) <= 15
    doubled = [d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits))]
    return kind == "email" or 13 <= len(digits) <= 19 and sum(doubled) % 10 == 0


@pytest.mark.parametrize("seed", range(30))
def test_matches_are_those_of_the_stated_patterns(seed):
    draw = random.Random(seed)
    parts = ["@", ".", "-", " ", "a", "b9", "é", "+", "(", ")", "0", "12", "255", "256", "4111111111111111", ",", "@b.example", "1.2.3.4", "+1 555"]
    for _ in range(200):
        text = "".join(draw.choices(parts[:draw.randint(2, len(parts))], k=draw.randint(1, 60)))
        assert pattern_spans(text) == [(kind, *m.span()) for kind, pattern in STATED.items()
                                       for m in re.finditer(pattern, text) if passes(kind, m.group())]
        assert [(m.start, m.end) for m in mentions(text, [])] == [m.span() for m in re.finditer(MENTION, text)]


@pytest.mark.parametrize("text", ["中" * 1_000_000, "a" * 1_000_000 + "@", "@" + "a" * 1_000_000, "a" * 1_000_000 + "@b.example", "7" * 1_000_000 + ".",
                                  "1." + "7" * 1_000_000, "a@" * 300_000, "a@b.c " * 50_000, "12 " * 300_000, "1.2.3." * 100_000])
def test_long_texts_take_seconds(text):
    began = time.monotonic()
    mentions(text, pattern_spans(text))
    assert time.monotonic() - began < 10


def test_query_counts_and_digest(spark, sf001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    found = find_personal_data(spark, sf001).collect()
    assert len(found) == len(texts) and sum(r.n_email for r in found) > 5
    for row in found:
        emails = [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", texts[row.doc_id])]
        assert row.n_email == len(emails)
        spans = [s for s in row.spans.split(",") if s]
        assert {f"email:{s}:{e}" for s, e in emails} <= set(spans)
        if row.n_email + row.n_ip + row.n_card + row.n_phone == len(spans):
            assert row.base_sha256 == hashlib.sha256(row.spans.encode()).hexdigest()


def numbers(start):
    """A 16-digit number with a valid check digit and one that lacks it, both with the given first digits."""
    tries = [f"{start}{'0' * (15 - len(start))}{d}" for d in range(10)]
    good = next(t for t in tries if pattern_spans(t))
    return good, next(t for t in tries if t != good)


def test_linked_mentions_agree(spark):
    rows = []
    for i in range(80):  # the words beside a number don't tell whether it is a card; repetition does
        number = numbers(f"4{i:02d}719")[i % 2]
        rows.append((i, f"{prose(i, 9)} number {number} {prose(i, 9)} id 1234567 number {number} then", "en"))
    field = train(documents(spark, rows))
    good, bad = numbers("499999")
    text = f"one number {good} or id 1234567 number {bad} then"
    base, _ = field.spans(text)
    assert [text[s:e] for _, s, e in base] == [good]
    linked = field.marginals(mentions(text, base))[2, 2]
    alone = field.marginals(mentions(text.replace(good, "none"), []))[1, 2]
    assert alone < 0.7 < linked


def test_masking(spark):
    assert redact("to a@b.example, 1.2.3.4!", [("ip", 16, 23), ("email", 3, 14)]) == "to <EMAIL>, <IP>!"
    docs = documents(spark, [(1, "write to a@b.example now", "en"), (1, "write to a@b.example now", "en"), (2, None, None),
                             (None, "", None), (3, "7" * 200_000, None)], extra=True)
    masked = mask_personal_data(spark, docs)
    assert masked.columns == docs.columns
    rows = sorted(((r.doc_id or 0, r.text, r.n_chars) for r in masked.where("coalesce(doc_id, 0) < 3").collect()), key=str)
    assert rows == [(0, "", 0), (1, "write to <EMAIL> now", 20), (1, "write to <EMAIL> now", 20), (2, None, None)]
    assert masked.count() == 5 and mask_personal_data(spark, docs.limit(0)).count() == 0
