"""Token alignment against a comparison of all byte ranges."""

from __future__ import annotations

from collections import Counter

import pytest

from churnwise.llm.token_alignment import align_tokens, link_counts, read_tokenizer, with_link_strength

A, B = "byte_bpe_50k.json", "piece_bpe_32k.model"
TEXTS = [
    "The cat sat on the mat.", "the  cat\tsat\n\non the mat ", "Straße 日本語 \U0001f600 café", "a ▁ b", "\x00\x01", "<|endoftext|><s></s><0x41>", "x" * 3000, "unbelievably antidisestablishmentarianism " * 40,
    " ", "", None, "The cat sat on the mat.", "1234567890 12,345.67",
]


def byte_ranges(text: str) -> tuple[list[tuple[int, int, int]], ...]:
    """(id, start, end) of the tokens of both tokenizers, by the libraries themselves."""
    import sentencepiece
    import tokenizers

    one = tokenizers.Tokenizer.from_buffer(read_tokenizer(A)[1])
    one.encode_special_tokens = True
    two = sentencepiece.SentencePieceProcessor(model_proto=read_tokenizer(B)[1])
    table = {chr(b): b for b in [*range(33, 127), *range(161, 173), *range(174, 256)]}
    table |= {chr(256 + k): b for k, b in enumerate(b for b in range(256) if chr(b) not in table)}
    pieces = [(i, bytes(table[c] for c in one.id_to_token(i))) for i in one.encode(" " + text, add_special_tokens=False).ids]
    others = [(i, bytes([int(p[1:-1], 16)]) if two.is_byte(i) else p.replace("▁", " ").encode()) for i in two.encode(text) for p in [two.id_to_piece(i)]]
    found = []
    for side in (pieces, others):
        if not text or b"".join(p for _, p in side) != b" " + text.encode():
            return [], []
        at, ranges = 0, []
        for i, p in side:
            ranges.append((i, at, at + len(p)))
            at += len(p)
        found.append(ranges)
    return tuple(found)


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "z") for i, t in enumerate(TEXTS)], "id long, text string, links string").repartition(3)


@pytest.mark.parametrize("by", ["end", "overlap", "group"])
def test_links_equal_all_pairs(docs, by):
    found = {r.id: r for r in align_tokens(docs, A, B, by).collect()}
    for i, text in enumerate(TEXTS):
        a, b = byte_ranges(text or "")
        ends = sorted({e for *_, e in a} & {e for *_, e in b})
        place = {"end": lambda x, y: x[2] == y[2], "overlap": lambda x, y: x[1] < y[2] and y[1] < x[2]}
        group = {t: sum(e < t[2] for e in ends) for t in a + b}
        links = Counter((x[0], y[0]) for x in a for y in b if (place[by](x, y) if by != "group" else group[x] == group[y]))
        assert {(r.a, r.b): r.times for r in found[i].links} == links
        assert (found[i].n_a, found[i].n_b, found[i].n_groups) == (len(a), len(b), len(ends))
        sides = [[",".join(str(t[0]) for t in side if group[t] == k) for side in (a, b)] for k in range(len(ends))]
        assert found[i].groups == ";".join("|".join(s) for s in sides)


def test_common_links(docs):
    aligned = align_tokens(docs, A, B)
    pairs = {i: Counter((x[0], y[0]) for a, b in [byte_ranges(t or "")] for x in a for y in b if x[2] == y[2]) for i, t in enumerate(TEXTS)}
    total = sum(pairs.values(), Counter())
    best = {b: max(n for (_, y), n in total.items() if y == b) for _, b in total}
    assert {(r.a, r.b): (r["count"], r.best) for r in link_counts(aligned).collect()} == {p: (n, n == best[p[1]]) for p, n in total.items()}
    for r in with_link_strength(aligned).collect():
        own = pairs[r.id]
        assert (r.n_links, r.n_best, r.count_sum) == (sum(own.values()), sum(n for p, n in own.items() if total[p] == best[p[1]]), sum(n * total[p] for p, n in own.items()))
    assert with_link_strength(aligned.where("id < 0")).count() == 0
