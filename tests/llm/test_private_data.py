"""Personal data in texts made up for the test: base spans against plain patterns, and forms that only the trees know."""

from __future__ import annotations

import random
import re
import time

from churnwise.llm.private_data import checked_spans, find_spans, fit_trees, luhn

PATTERNS = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]


def valid(kind: int, found: str) -> bool:
    digits = re.sub("[^0-9]", "", found)
    return [True, all(int(p) <= 255 for p in found.split(".")) if kind == 1 else True, 12 <= len(digits) <= 19 and luhn(digits), 9 <= len(digits) <= 15][kind]


def test_base_spans_equal_plain_patterns():
    rng = random.Random(6)
    pieces = ["a", "b.c", "@", ".", "-", " ", "+", "(", ")", "0", "1", "25", "300", "1.2.3.4", "4111 1111 1111 1111", "+49 30 (123) 45-67", "x@y.z", "é", "\n"]
    for _ in range(20_000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randrange(1, 14)))
        wanted = [(m.start(), kind, m.end()) for kind, p in enumerate(PATTERNS) for m in re.finditer(p, text) if valid(kind, m[0])]
        assert [(s.start, s.kind, s.end) for s in checked_spans(text)[0]] == sorted(wanted), text


def digits(rng: random.Random, low: int, high: int) -> str:
    return "".join(rng.choice("0123456789") for _ in range(rng.randint(low, high)))


def number(rng: random.Random) -> str:
    return f"+{rng.randrange(1, 99)} " + rng.choice(" -").join(digits(rng, 3, 4) for _ in range(3))


def address(rng: random.Random) -> str:
    name, host = ("".join(rng.choice("abcdefghij") for _ in range(rng.randint(3, 12))) for _ in range(2))
    return f"{name}@{host}.example"


def line(rng: random.Random) -> str:
    return f"{rng.choice(['write to', 'mail:', 'ask'])} {address(rng)} or {rng.choice(['call', 'tel.:'])} {number(rng)} about {rng.choice(['order', 'part', 'no.'])} {digits(rng, 7, 11)}"


def test_trees_add_rewritten_forms(spark):
    rng = random.Random(7)
    trees = fit_trees(spark.createDataFrame([(i, line(rng)) for i in range(600)], "doc_id long, text string"))
    text = "ask someone [at] server [dot] example or call (49) 555 010 0199 about order 123456789"
    added = {text[s.start : s.end] for s in find_spans(text, trees)[1]}
    assert added == {"someone [at] server [dot] example", "(49) 555 010 0199"}


def test_trees_learn_from_every_text(spark):
    rng = random.Random(9)
    # Few texts have personal data, and none of those has an id.
    rows = [(i, f"order {digits(rng, 7, 11)}") for i in range(300)] + [(None, line(rng)) for _ in range(300)]
    trees = fit_trees(spark.createDataFrame(rows, "doc_id long, text string"))
    text = "ask someone [at] server [dot] example or call"
    assert {text[s.start : s.end] for s in find_spans(text, trees)[1]} == {"someone [at] server [dot] example"}


def test_long_texts_full_of_personal_data(spark):
    rng = random.Random(8)
    rows = [(i, line(rng)) for i in range(400)]
    trees = fit_trees(spark.createDataFrame(rows, "doc_id long, text string"))
    text = " ".join(t for _, t in rows) * 40
    start = time.perf_counter()
    assert len(find_spans(text, trees)[0]) >= 32_000 and len(text) > 1_000_000
    assert time.perf_counter() - start < 60
