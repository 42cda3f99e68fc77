"""Repeated passages of words against a plain search."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from lockerlake.llm import word_repeats


def plainly(rows, length):
    """(words, removed, kept) of each document, by id."""
    texts = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in rows}
    first, out = {}, {}
    for i in sorted(texts):
        for at in range(len(texts[i]) - length + 1):
            first.setdefault(tuple(texts[i][at : at + length]), (i, at))
    for i, words in texts.items():
        gone = set()
        for at in range(len(words) - length + 1):
            if first[tuple(words[at : at + length])] != (i, at):
                gone.update(range(at, at + length))
        out[i] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    return out


@pytest.fixture(scope="module")
def texts(rows):
    """Shared passages in many documents, periodic texts and a long text; all made up."""
    rng = random.Random(9)
    word = lambda: rng.choice(["sun", "Sun", "sea", "über", "中", "a", "of", "-"]) + rng.choice(["", "", "1", "2"])
    passage = [word() for _ in range(60)]
    out = [(r[0], r[1]) for r in rows]
    for i in range(80):
        own = [word() for _ in range(rng.randint(0, 50))]
        a = rng.randint(0, 40)
        out.append((1000 + i, rng.choice([" ", "\n", " \t "]).join(own + passage[a : a + rng.randint(5, 60)] + own[::-1])))
    out += [(2000, "la " * 700), (2001, "la le " * 90 + "x"), (2002, " ".join(word() for _ in range(4000)))]
    return out


@pytest.mark.parametrize(("hot", "piece"), [(word_repeats.HOT_PLACES, 1 << 18), (5, 1 << 18), (30, 200)])
def test_cut_matches_plain_search(spark, texts, hot, piece, monkeypatch):
    monkeypatch.setattr(word_repeats, "PIECE", piece)
    monkeypatch.setattr(word_repeats, "CHUNK", 5000)
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(4)
    found = {r["doc_id"]: r for r in word_repeats.cut_repeated_words(docs, hot_places=hot).collect()}
    want = plainly(texts, 20)
    got = {i: (r["n_words"], r["n_removed"], bytes(r["kept"]).decode()) for i, r in found.items()}
    assert got.keys() == want.keys()
    assert [i for i in want if got[i] != want[i]] == []
    assert all(r["kept_sha256"] == hashlib.sha256(r["kept"]).hexdigest() for r in found.values())


def test_rows_that_share_an_id(spark, none):
    rng = np.random.default_rng(2)
    one, two = (" ".join(map(str, rng.integers(0, 99, 50))) for _ in range(2))
    rows = [(7, one), (7, one), (7, two), (9, one + " " + two), (None, two), (None, None)]
    found = word_repeats.cut_repeated_words(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["n_words"], r["n_removed"]) for r in found) == [
        (0, 0, 0), (0, 50, 50), (7, 50, 0), (7, 50, 0), (7, 50, 0), (9, 100, 100)
    ]
    assert word_repeats.cut_repeated_words(none).count() == 0


def test_texts_that_repeat_themselves_at_short_distance(spark):
    """A text that only just repeats itself has few windows, all around one run of words."""
    texts = [(n * 20 + period, " ".join(f"{n}-{i % period}" for i in range(n))) for n in (20, 21, 25, 36) for period in range(1, 18)]
    found = word_repeats.cut_repeated_words(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    got = {r["doc_id"]: (r["n_words"], r["n_removed"], bytes(r["kept"]).decode()) for r in found}
    assert got == plainly(texts, 20)
