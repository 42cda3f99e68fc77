"""Ranked search against scores added up one by one."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from lockerlake.llm import ranking

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plainly(docs, items, top):
    """Each item's best documents as (item, rank, doc, score)."""
    texts = [(i, Counter(terms(t))) for i, t in docs]
    texts = [(i, t) for i, t in texts if t]
    total, held = sum(t.total() for _, t in texts), Counter(w for _, t in texts for w in t)
    out = []
    for item, text in items.items():
        scores = []
        for i, t in texts:
            m, score = 100 - 25 + (25 * t.total() * len(texts)) // total, 0
            for w in terms(text):
                weight = math.floor(1000 * math.log((2 * len(texts) + 2) / (2 * held[w] + 1)))
                score += weight * (1000000000 * t[w] // (1000 * t[w] + 12 * m))
            if score > 0:
                scores.append((-score, i is None, i))
        out += [(item, rank, i, -s) for rank, (s, _, i) in enumerate(sorted(scores)[:top], 1)]
    return sorted(out, key=repr)


@pytest.fixture(scope="module")
def items(rows):
    """Items that share words, repeat them, match nothing or hold none; all made up."""
    rng = random.Random(4)
    words = terms(" ".join(r[1] or "" for r in rows[:60]))
    made = {i: " ".join(rng.choices(words, k=rng.randint(1, 40))) for i in range(50)}
    return made | {60: "The the THE of", 61: "nowhere", 62: "?!", 63: "", 64: "ümlaut Ümlaut", 65: made[3], 66: made[3] + " " + made[4]}


@pytest.mark.parametrize(("top", "chunk", "cells", "block"), [(20, 4 << 20, 4 << 20, 1 << 19), (3, 50, 900, 1500)])
def test_ranks_match_plain_scores(spark, docs, rows, items, top, chunk, cells, block, monkeypatch):
    for name, value in (("CHUNK", chunk), ("CELLS", cells), ("BLOCK_BYTES", block)):
        monkeypatch.setattr(ranking, name, value)
    queries = spark.createDataFrame([*items.items(), (60, "The the THE of"), (99, None)], "item_id int, text string")
    found = ranking.rank_documents(docs, queries, top).collect()
    assert sorted(map(tuple, found), key=repr) == plainly([(r[0], r[1]) for r in rows], items, top)


def test_empty_tables_and_repeated_rows(spark, none):
    queries = spark.createDataFrame([(1, "one two")], "item_id int, text string")
    assert ranking.rank_documents(none, queries).count() == 0
    same = [(4, "one"), (4, "one"), (None, "one"), (2, "three"), (1, None)]
    docs = spark.createDataFrame(same, "doc_id long, text string")
    assert ranking.rank_documents(docs, queries.limit(0)).count() == 0
    assert [r["doc_id"] for r in ranking.rank_documents(docs, queries).orderBy("rank").collect()] == [4, 4, None]


def test_shared_parts_save_additions():
    rng = random.Random(6)
    queries = [[*range(10), *rng.sample(range(10, 40), 5)] for _ in range(30)]
    sums = ranking.SharedSums(queries, 40)
    assert len(sums.pairs) + sum(len(q) for q in sums.queries) < sum(map(len, queries)) / 2
