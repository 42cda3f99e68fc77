"""Mixing, sharding, grading, quality rules and language identification."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lockerlake.llm import grading, language, mixing, quality_rules, sharding
from lockerlake.llm.common import word_count


def shared_out(sizes, weights, repeats=3):
    """Targets by resharing the excess until none is above its cap."""
    target, open_, left = {}, set(sizes), sum(sizes.values())
    while open_:
        level = left / sum(weights[s] for s in open_)
        over = {s for s in open_ if weights[s] * level > repeats * sizes[s]}
        for s in over or open_:
            target[s] = repeats * sizes[s] if over else weights[s] * level
            left -= target[s] if over else 0
        open_ -= over or set(open_)
    return target


def mixed(docs):
    return mixing.mix_sources(docs, word_count("text"), mixing.cycled_weights(5, 2, 1), mixing.symbol_quality("text"))


def test_mix_targets_and_budgets(docs):
    rows = mixed(docs).collect()
    assert len(rows) == docs.count()
    sizes = Counter()
    for r in rows:
        sizes[r["source"]] += r["size"]
    order = sorted(sizes, key=lambda s: (s is None, s))
    want = shared_out(sizes, {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)})
    largest = max(r["size"] for r in rows)
    for s in sizes:
        own = [r for r in rows if r["source"] == s]
        assert own[0]["target"] == pytest.approx(want[s])
        assert abs(sum(r["copies"] * r["size"] for r in own) - want[s]) <= largest / 2
        assert max(r["copies"] for r in own) - min(r["copies"] for r in own) <= 1
    assert {(r["doc_id"], r["copies"]) for r in mixed(docs).collect()} == {(r["doc_id"], r["copies"]) for r in rows}


def test_mix_of_poor_documents_keeps_to_the_target(spark):
    """A low quality weight for all documents changes their keys' scale, not the words taken."""
    docs = spark.range(4000).selectExpr("id AS doc_id", "if(id % 3 = 0, 'a', 'b') AS source", "id % 7 AS n")
    for quality in (0.05, 1.0, 40.0):
        rows = mixing.mix_sources(docs, F.col("n"), mixing.cycled_weights(5, 2), F.lit(quality)).collect()
        for s in "ab":
            own = [r for r in rows if r["source"] == s]
            assert abs(sum(r["copies"] * r["size"] for r in own) - own[0]["target"]) <= 3


def test_mix_empty_and_clashing_columns(docs, none):
    assert mixed(none).count() == 0
    clash = docs.withColumns({"copies": F.lit("x"), "Target": F.lit(1), "size": F.lit("y")})
    assert sum(r["copies"] for r in mixed(clash).collect()) == sum(r["copies"] for r in mixed(docs).collect())


def test_shards_are_even_and_gapless(docs, none):
    rows = sharding.shard_by_size(docs.withColumn("shard", F.lit("old")), shards=3).collect()
    assert len(rows) == docs.count()
    by = {s: [r for r in rows if r["shard"] == s] for s in range(3)}
    assert all(sorted(r["slot"] for r in own) == list(range(len(own))) for own in by.values())
    sizes = [sum(len((r["text"] or "").encode()) + 8 for r in own) for own in by.values()]
    assert max(sizes) - min(sizes) <= max(len((r["text"] or "").encode()) + 8 for r in rows)
    assert sharding.shard_by_size(none).count() == 0


def test_equal_texts_share_a_shard_beside_large_ones(spark):
    """Long documents and a text with many copies fill ranges in which small groups lie too."""
    texts = [f"small {i}" for i in range(900) for _ in range(3)] + [f"{i} long " * 2_000 for i in range(40)] + ["many copies " * 9] * 3_000
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = sharding.shard_by_size(docs, shards=3).collect()
    assert len(rows) == len(texts)
    placed = {}
    for r in rows:
        placed.setdefault(r["text"], set()).add(r["shard"])
    assert all(len(shards) == 1 for text, shards in placed.items() if text.startswith("small"))
    assert len(placed["many copies " * 9]) == 2  # they outgrow one shard
    sizes = Counter()
    for r in rows:
        sizes[r["shard"]] += len(r["text"]) + 8
    assert max(sizes.values()) - min(sizes.values()) <= max(map(len, texts)) + 8


def test_groups_up_to_a_shard_stay_together(spark, monkeypatch):
    """Also when a shard is numbered in many pieces."""
    monkeypatch.setattr(sharding, "PIECE_BYTES", 2_000)
    texts = [f"text {g} " * 4 for g in range(12) for _ in range(40 + 20 * g)] + [f"single {i} " * 3 for i in range(4_000)]
    rows = sharding.shard_by_size(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), shards=4).collect()
    placed = {}
    for r in rows:
        placed.setdefault(r["text"], set()).add(r["shard"])
    assert len(rows) == len(texts) and {len(s) for s in placed.values()} == {1}
    sizes, slots = Counter(), {}
    for r in rows:
        sizes[r["shard"]] += len(r["text"]) + 8
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert max(sizes.values()) < 1.02 * min(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_quality_measures_match_plain_counting(docs, none):
    for r in quality_rules.judge(docs).collect():
        text = r["text"] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        runs = Counter(zip(words, words[1:], words[2:]))
        covered = {i + k for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for k in range(3)}
        got = (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"])
        assert got == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert r["base_failed"] == (len(words) < 50 or 2 * len(covered) > len(words))
        assert not (r["base_failed"] and r["kept"])
    assert quality_rules.judge(none).count() == 0
    assert "words" in quality_rules.judge(docs.withColumn("words", F.lit(1))).columns


def test_rule_order_never_changes_the_verdict(docs):
    rules = {name: rule() for name, rule in quality_rules.RULES.items()}
    measured = quality_rules.measured(docs)
    broken = F.lit(False)
    for rule in rules.values():
        broken = broken | F.coalesce(rule, F.lit(False))
    assert measured.filter(quality_rules.passes_all(measured, rules) == broken).count() == 0


def test_grades_separate_held_out_texts(spark, none):
    rng = np.random.default_rng(3)
    plain, poor, rude = ["river", "house", "light", "work", "stone"], ["buy!!", "now!!", "win!!"], ["meanword", "rudeword"]

    def text(grade):
        words = list(rng.choice(plain, 40)) + (list(rng.choice(poor, 30)) if grade == 1 else [])
        return " ".join(words + (list(rng.choice(rude, 2)) if grade == 0 else []))

    grades = [int(g) for g in rng.choice([0, 1, 2, 2, 2], 600)]
    rows = [(i, text(g), g) for i, g in enumerate(grades)] + [(900, None, 2), (901, "", None)]
    rated = spark.createDataFrame(rows, "doc_id int, text string, grade int")
    model = grading.fit_grades(rated.filter("doc_id < 400 or doc_id > 800"))
    assert (np.diff(model.thresholds) >= 0).all()
    found = grading.with_grades(rated, model, grading.GOOD).filter("doc_id between 400 and 800").collect()
    assert np.mean([r["kept"] == (r["grade"] == 2) for r in found]) > 0.97
    assert not grading.with_grades(rated, model, grading.GOOD).filter("doc_id >= 900 and kept").count()
    untrained = grading.fit_grades(none.withColumn("grade", F.lit(None).cast("int")))
    assert grading.with_grades(rated, untrained, grading.GOOD).count() == len(rows)


def test_viterbi_finds_the_best_path():
    from itertools import product

    rng = np.random.default_rng(1)
    for _ in range(50):
        scores = rng.normal(0, 6, (3, 6))

        def value(p):
            return sum(scores[r, i] for i, r in enumerate(p)) - 9 * sum(a != b for a, b in zip(p, p[1:]))

        got = tuple(r for r, n in language.viterbi(scores, 9.0) for _ in range(n))
        assert got == max(product(range(3), repeat=6), key=value)


def test_languages_and_spans(spark, docs, none):
    model = language.learn_languages(docs.filter("doc_id < 60 and doc_id % 5 > 0"))
    found = {r["doc_id"]: r for r in language.identify(docs, model).collect()}
    held_out = [r for i, r in found.items() if i < 60 and i % 5 == 0 and len(r["text"].split()) > 5]
    assert np.mean([r["lang_pred"] == r["lang"] for r in held_out]) >= 0.9
    assert {found[i]["lang_pred"] for i in (300, 301, 302, 303)} == {"und"}
    english, german = found[1]["text"] + " that house " * 20, " und die burg von der zeit " * 20
    both = language.identify(spark.createDataFrame([(1, english + german)], "doc_id int, text string"), model).first()
    assert [s["lang"] for s in both["lang_spans"]] == ["en", "de"]
    blank = language.learn_languages(none)
    assert {r["lang_pred"] for r in language.identify(docs, blank).collect()} == {"und"}


def test_words_by_language(spark, docs, none):
    """A made-up mixed text, with marks, digits and odd white space that must not change the counts."""
    model = language.learn_languages(docs.select("lang", language.letters_of_words("text").alias("text")))
    found = language.words_by_language(docs, model).collect()
    want = {r["doc_id"]: sum(any(c.isalpha() for c in w) for w in (r["text"] or "").split()) for r in docs.collect()}
    totals = Counter()
    for r in found:
        totals[r["doc_id"]] += r["words"]
        assert r["document_words"] == want[r["doc_id"]]
    assert totals == {i: n for i, n in want.items() if n}
    english, german = "of the\u00a0house, that's 12 it - was " * 9, "UND die Burg\u2003von der zeit! " * 8
    mixed = spark.createDataFrame([(1, english + german), (2, (english + german).upper())], "doc_id int, text string")
    counts = {(r["doc_id"], r["language"]): r["words"] for r in language.words_by_language(mixed, model).collect()}
    assert counts[1, "en"] + counts[1, "de"] == 54 + 48 and abs(counts[1, "de"] - 48) <= 2
    assert {k[1]: n for k, n in counts.items() if k[0] == 1} == {k[1]: n for k, n in counts.items() if k[0] == 2}
    assert language.words_by_language(none, model).count() == 0
