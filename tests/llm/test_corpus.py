"""Corpus operators against brute force on small texts and vectors made up for the test."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnwise.llm import ngram_join
from churnwise.llm.components import connected_components
from churnwise.llm.decontaminate import drop_contaminated, find_benchmark_text
from churnwise.llm.language import fit_languages, text_language
from churnwise.llm.line_chunks import drop_repeated_lines
from churnwise.llm.mixing import mix_sources
from churnwise.llm.passages import drop_repeats
from churnwise.llm.private_data import checked_spans, fit_trees, private_spans
from churnwise.llm.quality import fit_quality, quality_score
from churnwise.llm.sharding import add_shards, even_cuts
from churnwise.llm.vectors import COSINE, RECALL, _recall, near_duplicates

WORDS = [a + b for a in "bcdfghklmnprst" for b in ("a", "en", "ir", "o", "us")]


def passage(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Random texts with copies, edited copies, shared passages and odd rows."""
    rng = random.Random(3)
    texts = [passage(rng, rng.randrange(5, 200)) for _ in range(40)]
    shared = passage(rng, 50)
    texts += [texts[0]] * 3 + [texts[1].upper(), f"{texts[2]} more", f"{texts[3]} {shared}", f"{shared} {texts[4]}"]
    texts += [None, "", "  \n\t ", "one", "one two", "one TWO", "x " * 300, "y " * 40, "é " + texts[5], passage(rng, 30_000)]
    return [(i, t, "a" if i % 3 else None, i) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    """With extra columns whose names clash with those that operators add."""
    return spark.createDataFrame(rows, "doc_id long, text string, source string, slot long").withColumns({"component": F.lit("x"), "n_words": F.lit("y"), **{f"_{c}": F.lit("z") for c in ("before", "slice", "source", "places", "drop", "found", "own")}, "own": F.lit(1), "kept": F.lit(2)}).repartition(3)


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.where("doc_id < 0")


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_components_of_a_long_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 260)] + [(5, 5), (9, 8), (8, 9)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert {found[i] for i in range(100, 141)} == {100} and {found[i] for i in range(200, 260)} == {7}
    assert found[9] == found[8] == 8 and 5 not in found


@pytest.mark.parametrize("n, similarity, group_rows", [(3, (90, 100), 4000), (5, (80, 100), 4000), (3, (90, 100), 2)])
def test_similar_texts(docs, rows, monkeypatch, n, similarity, group_rows):
    monkeypatch.setattr(ngram_join, "GROUP_ROWS", group_rows)
    monkeypatch.setattr(ngram_join, "PIVOTS", min(32, group_rows // 2))
    sets = {}
    for i, text, *_ in rows:
        words = split(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k : k + n]) for k in range(max(1, len(words) - n + 1))} if words else set()
    part = {i: i for i in sets}
    for i in sets:
        for j in sets:
            if i < j and sets[i] and sets[j] and similarity[1] * len(sets[i] & sets[j]) >= similarity[0] * len(sets[i] | sets[j]):
                low, high = sorted((part[i], part[j]))
                part = {k: low if v == high else v for k, v in part.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_texts(docs, n, similarity).collect()}
    assert found == {i: (len(sets[i]), part[i]) for i in sets}


def test_repeated_passages(docs, rows):
    size, words = 35, {i: split(t) for i, t, *_ in rows}
    seen: dict[tuple, int] = {}
    for own in words.values():
        for k in range(len(own) - size + 1):
            seen[tuple(own[k : k + size])] = seen.get(tuple(own[k : k + size]), 0) + 1
    for r in drop_repeats(docs).collect():
        own = words[r.doc_id]
        gone = {k + j for k in range(len(own) - size + 1) if seen[tuple(own[k : k + size])] > 1 for j in range(size)}
        assert (r.n_words, r.n_removed) == (len(own), len(gone))
        assert r.kept_text == " ".join(w for k, w in enumerate(own) if k not in gone)


def test_repeated_lines_keep_their_first_copy(spark):
    rng = random.Random(8)
    block = [passage(rng, 6) for _ in range(60)]
    texts = ["\n".join(block), "\n".join([passage(rng, 5), *block, passage(rng, 5)]), "\n".join(passage(rng, 6) for _ in range(60)), None, "", "one line"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in drop_repeated_lines(docs).collect()}
    assert found[1].n_removed_lines > 40 and found[1].n_lines == 62
    assert found[1].n_removed_lines + len(found[1].kept_text.split("\n")) == 62
    assert all(found[i].kept_text == texts[i] and found[i].n_removed_lines == 0 for i in (0, 2, 3, 4, 5))


def test_short_blocks_of_lines_are_found_between_any_others(spark):
    rng = random.Random(9)
    blocks = [[passage(rng, 4) for _ in range(n)] for n in (2, 2, 3, 4, 6)]
    texts = [[passage(rng, 4) for _ in range(rng.randrange(4))] + rng.choice(blocks) + [passage(rng, 4) for _ in range(rng.randrange(4))] for _ in range(60)]
    texts += [texts[0], ["alone"], ["alone"], ["alone", "not alone"], ["a", "a", "a"]]
    docs = spark.createDataFrame([(i, "\n".join(t)) for i, t in enumerate(texts)], "doc_id long, text string").repartition(3)
    found = {r.doc_id: (r.n_removed_lines, r.kept_text) for r in drop_repeated_lines(docs).collect()}
    seen = set()
    for i, own in enumerate(texts):
        gone = set()
        for k in range(max(1, len(own) - 1)):
            block = tuple(own[k : k + 2])
            gone |= set(range(k, k + len(block))) if block in seen else set()
            seen.add(block)
        assert found[i] == (len(gone), "\n".join(x for k, x in enumerate(own) if k not in gone))


def test_benchmark_text(spark, docs, rows):
    items = [(1, "Start, " + " ".join(split(rows[6][1])[:12])), (2, "one-two"), (3, None), (4, ""), (None, "x x x")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    one = find_benchmark_text(docs, benchmark)
    many = find_benchmark_text(docs, benchmark, table_bytes=20)
    got = [{r.doc_id: r.benchmark_text for r in x.select("doc_id", "benchmark_text").collect()} for x in (one, many)]
    assert got[0] == got[1]
    hit = {i: (b.n_hit, list(b["items"])) for i, b in got[0].items() if b.n_hit}
    texts = {t: i for i, t, *_ in rows}
    assert hit.pop(texts["x " * 300]) == (300, [])  # an item without an id
    assert hit.pop(texts["one two"]) == (2, ["2"]) and hit.pop(texts["one TWO"]) == (2, ["2"])
    assert hit in ({}, {6: (12, ["1"])}) and bool(hit) == (len(split(rows[6][1])) >= 10)
    assert drop_contaminated(docs, benchmark).columns == docs.columns


def test_every_row_is_sharded_and_mixed(docs, rows):
    dealt = add_shards(docs, 4, F.col("text"), F.coalesce(F.octet_length("text"), F.lit(0)) + 16, F.col("doc_id")).collect()
    for shard in range(4):
        assert sorted(r.slot for r in dealt if r.shard == shard) == list(range(sum(r.shard == shard for r in dealt)))
    assert len(dealt) == len(rows) and len({r.shard for r in dealt if r.text == rows[0][1]}) == 1
    mixed = mix_sources(docs, F.col("source"), F.lit(10), F.col("doc_id"), block_tokens=50).collect()
    times = {i: sum(r.doc_id == i for r in mixed) for i, *_ in rows}
    assert {times[i] for i, _, s, _ in rows if s == "a"} == {1} and set(times.values()) <= {1, 2}
    weight = {r.source: r.source_weight for r in mixed}
    assert sum(weight.values()) == pytest.approx(1)
    assert sum(r.source is None for r in mixed) / len(mixed) == pytest.approx(weight[None], abs=0.03)


def test_a_large_group_leaves_no_shard_empty(spark):
    rows = spark.range(4000).select("id", F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id")).alias("group"))
    sizes = {r.shard: r["count"] for r in add_shards(rows, 40, F.col("group"), F.lit(10), F.col("id")).groupBy("shard").count().collect()}
    assert sorted(sizes) == list(range(40)) and sum(sizes.values()) == 4000
    assert sorted(sizes.values())[-2] < 100 < 1334 <= max(sizes.values())


@pytest.mark.parametrize("seed", range(20))
def test_shards_are_cut_evenly(seed):
    rng = np.random.default_rng(seed)
    sizes = rng.integers(1, 100, rng.integers(1, 3000))
    large = rng.integers(0, len(sizes), rng.integers(0, 12))
    sizes[large] += rng.integers(0, 1 + sizes.sum() // 4, len(large))
    cuts = even_cuts(sizes, 40)
    assert len(cuts) == min(40, len(sizes)) and cuts == sorted(set(cuts))
    assert np.add.reduceat(sizes, cuts).max() <= max(sizes.max(), -(-sizes.sum() // 40)) + sizes.max()


def test_mixing_meets_an_entropy(docs):
    mixed = mix_sources(docs, F.col("source"), F.lit(10), F.col("doc_id"), entropy=0.68)
    p = np.array([r.source_weight for r in mixed.select("source", "source_weight").distinct().collect()])
    assert -(p * np.log(p)).sum() == pytest.approx(0.68, abs=1e-6)


def test_personal_data_rules():
    # All of it is made up for the test.
    text = "call +1 (555) 010-0200, pay 4111 1111 1111 1111, not 4111 1111 1111 1112"
    assert [(text[s.start : s.end], s.kind) for s in checked_spans(text)[0]] == [("+1 (555) 010-0200", 3), ("4111 1111 1111 1111", 2)]
    email = "x@y.example"
    assert [tuple(s) for s in checked_spans(f"é {email}, 10.0.0.1; 300.1.1.1")[0]] == [(2, 13, 0), (15, 23, 1)]
    assert checked_spans("1" * 200_000 + "+ " * 50_000)[0] == []


def test_models_tell_held_out_texts_apart(spark):
    rng = random.Random(4)
    other = [w[::-1] + "ch" for w in WORDS]
    rows = [(i, " ".join(rng.choice(WORDS if i % 2 else other) for _ in range(60)), i % 2) for i in range(400)]
    docs = spark.createDataFrame([*rows, (900, None, None), (901, "", 1), (902, "12 34", 0)], "doc_id long, text string, kind int")
    known = docs.where("doc_id < 300")
    weights = fit_quality(docs, known.select("doc_id", F.col("kind").alias("label")))
    languages, model = fit_languages(docs, known.select("doc_id", F.when(F.col("kind") == 1, "aa").otherwise("bb").alias("label")))
    found = docs.where("doc_id >= 300").select("doc_id", "kind", quality_score(F.col("text"), weights).alias("score"), text_language(F.col("text"), languages, model).alias("found")).collect()
    assert all((r.score >= 0.5) == (r.kind == 1) and r.found.lang == ("aa" if r.kind else "bb") for r in found if r.doc_id < 900)
    assert all(0 <= r.score <= 1 and r.found.lang == "und" and r.found.score == 0 for r in found if r.doc_id >= 900)


def test_near_duplicate_vectors(spark):
    rng = np.random.default_rng(1)
    base = rng.standard_normal((60, 16))
    vectors = [*base, *(base[0] + rng.standard_normal((30, 16)) * 0.12), base[5] * 3, base[6]]
    rows = [(i, [float(x) for x in v], 1) for i, v in enumerate(vectors)]
    rows[-1] = (rows[-1][0], rows[-1][1], 2)
    odd = [(500, None, 1), (501, [], 1), (502, [0.0] * 16, 1), (503, [float("nan")] * 16, 1), (504, [None] * 16, 1), (505, rows[0][1], None), (506, rows[0][1][:3], 1)]
    found = {r.vec_id: r for r in near_duplicates(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()}
    unit = np.stack([v for _, v, _ in rows[:-1]])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    assert [found[i].n_links for i in range(len(unit))] == ((unit @ unit.T >= 0.98).sum(axis=1) - 1).tolist()
    assert found[90].component_id == 5 and not found[90].kept
    assert all(found[i].n_links == 0 and found[i].kept for i in (91, *range(500, 507)))


def test_a_large_group_does_not_hide_missing_links(spark):
    rng = np.random.default_rng(2)
    pairs = np.repeat(rng.standard_normal((4, 32)), 2, axis=0)
    vectors = [*(rng.standard_normal(32) + rng.standard_normal((100, 32)) * 0.01), *(pairs + rng.standard_normal((8, 32)) * 0.01)]
    usable = spark.createDataFrame([(i, 1, [float(x) for x in v]) for i, v in enumerate(vectors)], "vec_id long, space long, v array<double>")
    groups = spark.createDataFrame([(i, 0) for i in range(100)], "node long, component long")
    assert _recall(usable, groups, COSINE) == pytest.approx(100 / 108) and 100 / 108 < RECALL


def test_empty_tables(spark, nothing):
    assert ngram_join.similar_texts(nothing).count() == 0
    assert drop_repeats(nothing).count() == drop_repeated_lines(nothing).count() == 0
    assert add_shards(nothing, 4, F.col("text"), F.lit(1), F.col("doc_id")).count() == 0
    assert mix_sources(nothing, F.col("source"), F.lit(1), F.col("doc_id")).count() == 0
    assert drop_contaminated(nothing, nothing.select(F.col("doc_id").alias("item_id"), "text")).count() == 0
    assert fit_trees(nothing) is None and nothing.select(private_spans(F.col("text"), None)).count() == 0
    assert not fit_quality(nothing, nothing.select("doc_id", F.lit(1).alias("label"))).any()
    languages, weights = fit_languages(nothing, nothing.select("doc_id", F.col("source").alias("label")))
    assert languages == [] and nothing.select(text_language(F.col("text"), languages, weights)).count() == 0
    assert spark.range(1).select(text_language(F.lit("some text"), [], weights).alias("found")).first().found == ("und", 0.0)
    assert near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_similar_sets_share_a_band():
    """Pairs right at the threshold; with orders that bands share, some of these pairs have no equal band."""
    rng = np.random.default_rng(5)
    shape = ngram_join.band_shape(90, 100)
    for _ in range(30):
        grams = rng.integers(0, 2**63, (5000, 20)).astype(np.uint64)
        one, other = (ngram_join.band_hashes(list(x), *shape) for x in (grams[:, :19], grams[:, 1:]))
        assert (one == other).any(axis=1).all()


@pytest.mark.parametrize("seed", range(40))
def test_prefix_tree_joins_like_all_pairs(seed):
    rng = np.random.default_rng(seed)
    base = rng.integers(0, 2**63, rng.choice([1, 3, 12, 150, 900])).astype(np.uint64)
    sets = []
    for _ in range(rng.integers(1, 30)):
        kept = base[rng.random(len(base)) > rng.choice([0, 0.03, 0.1])]
        own = np.concatenate([kept, rng.integers(0, 2**63, rng.integers(0, 1 + len(base) // 12)).astype(np.uint64)])
        sets.append(np.unique(own if len(own) else base))
    ids = rng.permutation(1000)[: len(sets)]
    late = rng.random(len(sets)) < 0.4 if seed % 2 else None
    least = {int(i): int(i) for i in ids}
    for a in range(len(sets)):
        for b in range(a):
            overlap = len(np.intersect1d(sets[a], sets[b]))
            if (late is None or late[a] or late[b]) and 100 * overlap >= 80 * (len(sets[a]) + len(sets[b]) - overlap):
                one, other = least[int(ids[a])], least[int(ids[b])]
                least = {k: min(one, other) if v in (one, other) else v for k, v in least.items()}
    assert dict(ngram_join.join_group(ids, sets, 80, 100, late)) == {k: v for k, v in least.items() if k != v}
