"""Near-duplicates, leaks, repeated passages, the token store and tool calls."""

from __future__ import annotations

import os
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from lockerlake.llm import decontaminate, repeats, simhash, token_store
from lockerlake.llm.components import connected_components
from lockerlake.llm.tool_calls import link_calls, steps
from lockerlake.plans.storage import new_run_dir


def components(prints, limit):
    """Smallest id reachable over links within ``limit``, by comparing all pairs."""
    label = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            best = min(label[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= limit)
            changed, label[a] = changed or best < label[a], min(best, label[a])
    return label


def test_fingerprints_and_groups(docs, none):
    found = simhash.near_duplicates(docs).collect()
    prints = {}
    for doc, text in docs.select("doc_id", "text").collect():
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
        k = min(4, len(words))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + k]).encode(), 42) for i in range(len(words) - k + 1)] if k else []
        prints[doc] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert {r["doc_id"]: r["print"] % (1 << 64) for r in found} == prints
    assert {r["doc_id"]: r["component_id"] for r in found} == components(prints, 4)
    assert simhash.near_duplicates(none).count() == 0
    assert simhash.one_of_each(docs).count() == len({r["component_id"] for r in found})


def test_dense_buckets_lose_no_link(spark):
    rng = np.random.default_rng(8)
    prints = {0}
    while len(prints) < 400:  # many fingerprints a few bits around shared centres
        centre = int(rng.choice([0, 0xFF << 20, 0x3FF << 40]))
        prints.add(centre ^ sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 6), replace=False)))
    prints = dict(enumerate(sorted(prints)))
    rows = [(int(np.uint64(p).astype(np.int64)), i) for i, p in prints.items()]
    links = simhash.near_links(spark.createDataFrame(rows, "print long, node long"), 4)
    found = dict(map(tuple, connected_components(links).collect()))
    assert {i: found.get(i, i) for i in prints} == components(prints, 4)


def test_leaks_match_plain_search(spark, docs, rows, none):
    long, short = rows[10][1], "schlagder  Burgdie!"
    items = spark.createDataFrame([(1, long), (2, short), (2, short), (3, None), (4, "?!"), (None, rows[11][1])], "item_id int, text string")
    windows = {}
    split = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    for item, text in [(1, long), (2, short), (None, rows[11][1])]:
        words = split.findall(text.lower())
        for i in range(max(1, len(words) - 9)):
            windows.setdefault(tuple(words[i : i + 10]), set()).add(item)
    for r in decontaminate.find_leaks(docs, items).withColumn("n_hit", decontaminate.covered_words()).collect():
        words, hit, found = split.findall((r["text"] or "").lower()), set(), set()
        for w, owners in windows.items():
            for i in range(len(words) - len(w) + 1):
                if tuple(words[i : i + len(w)]) == w:
                    hit.update(range(i, i + len(w)))
                    found |= owners
        assert (r["n_words"], r["n_hit"]) == (len(words), len(hit))
        assert sorted(r["items"]) == sorted(str(x) for x in found if x is not None)
    clean = decontaminate.without_leaks(docs, items)
    assert clean.columns == docs.columns and not {10, 11} & {r["doc_id"] for r in clean.collect()}
    cut = {r["doc_id"]: r["text"] for r in decontaminate.cut_leaks(docs, items).collect()}
    assert not cut[10].strip() and cut[1] == rows[1][1] and len(cut) == docs.count()
    assert decontaminate.find_leaks(none, items).count() == 0 and decontaminate.without_leaks(docs, items.limit(0)).count() == docs.count()


def test_large_benchmarks_are_scanned_in_blocks(spark, docs, rows, monkeypatch):
    items = spark.createDataFrame([(i, rows[i][1]) for i in range(20)], "item_id int, text string")
    whole = {r["doc_id"]: (sorted(r["items"]), r["n"]) for r in decontaminate.find_leaks(docs, items).withColumn("n", decontaminate.covered_words()).collect()}
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", 3000)
    split = decontaminate.find_leaks(docs, items).withColumn("n", decontaminate.covered_words()).collect()
    assert {r["doc_id"]: (sorted(r["items"]), r["n"]) for r in split} == whole


@pytest.mark.parametrize("hot", [repeats.HOT_STRETCHES, 1])
def test_repeated_passages_match_plain_search(docs, none, monkeypatch, hot):
    monkeypatch.setattr(repeats, "GROUP_BYTES", 9000)
    found = {r["doc_id"]: r for r in repeats.cut_repeats(docs, hot_stretches=hot).collect()}
    seen = set()
    for doc, text in docs.select("doc_id", "text").orderBy("doc_id").collect():
        data = (text or "").encode()
        windows = [data[i : i + 50] for i in range(len(data) - 49)]
        gone = {i + k for i, w in enumerate(windows) if w in seen for k in range(50)}
        seen.update(windows)
        r = found[doc]
        assert bytes(r["kept"]) == bytes(b for i, b in enumerate(data) if i not in gone)
        assert (r["n_bytes"], r["n_removed"], r["n_spans"]) == (len(data), len(gone), sum(i - 1 not in gone for i in gone))
    assert repeats.cut_repeats(none).count() == 0


def test_repeats_in_very_long_texts(spark):
    """A passage of 3 MB is found at another offset of a later text. The letters are made up at random."""
    letters = np.random.default_rng(3).integers(97, 123, 3_500_000, dtype=np.uint8).tobytes().decode()
    later = "x" * 70 + "!" + letters[200_001:3_200_001] + "!" + "short end"
    docs = spark.createDataFrame([(1, letters), (2, later), (3, "x" * 60)], "doc_id long, text string")
    found = {r["doc_id"]: r for r in repeats.cut_repeats(docs).collect()}
    assert [found[i]["n_removed"] for i in (1, 2, 3)] == [0, 3_000_000, 60]
    assert bytes(found[2]["kept"]).decode() == "x" * 70 + "!!short end"


def test_tokens_round_trip(spark, docs, none):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain, at = Tokenizer.from_file(path), 0
    marked = [(900, "<|endoftext|>"), (901, "one <|endoftext|> two<|endoftext|>"), (902, "<|endoftext")]
    docs = docs.unionByName(spark.createDataFrame(marked, "doc_id long, text string"), allowMissingColumns=True)
    store = new_run_dir(spark, "tokens")
    token_store.write_tokens(docs, store, path)
    found = {r["doc_id"]: r for r in token_store.read_tokens(spark, store).collect()}
    for r in docs.orderBy("doc_id").collect():
        ids = [*plain.encode(r["text"] or "", add_special_tokens=False).ids, token_store.END_ID]
        got = found[r["doc_id"]]
        assert (got["start"], np.frombuffer(got["ids"], "<u4").tolist()) == (at, ids)
        at += len(ids)
    some = token_store.read_some(spark, store, [305, 7, 300, 9999]).collect()
    assert sorted(some) == sorted(found[i] for i in (7, 300, 305))
    assert token_store.read_some(spark, store, []).count() == 0
    whole = b"".join(r["ids"] for r in sorted(found.values(), key=lambda r: r["start"]))
    for a, b in ((0, 1), (50, 2_000), (at - 3, at + 9), (5, 5)):
        pieces = token_store.read_range(spark, store, a, b).orderBy("start").collect()
        assert b"".join(r["ids"] for r in pieces) == whole[4 * a : 4 * b]
    store = new_run_dir(spark, "tokens")
    token_store.write_tokens(none, store, path)
    assert token_store.read_tokens(spark, store).count() == 0


def test_token_blocks_decode_any_range():
    ids = np.random.default_rng(1).zipf(1.3, 50_000).clip(0, 300)
    rules, symbols, base = token_store.compress(ids)
    assert len(symbols) < len(ids) and (token_store.expand(symbols, rules, base) == ids).all()
    lengths = token_store.expansion_lengths(rules, base)
    for a, b in ((0, 1), (999, 1001), (777, 40_000), (49_999, 50_000)):
        assert (token_store.decode_range(symbols, rules, lengths, base, a, b) == ids[a:b]).all()


def test_long_repeated_passages_become_few_symbols():
    """No frequent pair is left, however long the passages and wherever they lie."""
    rng = np.random.default_rng(2)
    passage = rng.integers(0, 50_000, 1_000)
    ids = np.concatenate([x for _ in range(20) for x in (passage, rng.integers(50_000, 1 << 30, rng.integers(1, 9)))])
    rules, symbols, base = token_store.compress(ids)
    assert (token_store.expand(symbols, rules, base) == ids).all()
    assert token_store.expansion_lengths(rules, base).max() == len(passage)
    assert max(Counter(zip(symbols.tolist(), symbols[1:].tolist())).values()) < token_store.FREQUENT


def test_tool_calls(spark):
    """The calls are made up; some are broken on purpose."""
    schema = {"add": {"a": ("integer", True), "b": ("number", False)}}
    calls = spark.createDataFrame(
        [
            (1, "x", "add", '{"b": 1.5, "a": 2}', None, 0),
            (1, "y", "add", '{"a": "2"}', ["x", "gone"], 0),
            (1, "y", "add", '{"a": "2"}', ["x", "gone"], 1),
            (1, "z", "add", "no json", ["y", "x"], 0),
            (2, "x", "add", '{"a": 1, "c": 1}', ["x"], 0),
            (2, "w", "other", None, None, 0),
            (None, "x", "add", '{"a": 1}', None, 0),
        ],
        "conv_id int, call_id string, name string, arguments string, after array<string>, step int",
    )
    results = spark.createDataFrame([(1, "x", "3.5"), (1, "x", "3.5"), (3, "x", "1")], "conv_id int, call_id string, content string")
    found = {(r["conv_id"], r["call_id"]): r for r in link_calls(calls, results, schema).collect()}
    assert {k: (r["step"], r["answered"], r["valid"]) for k, r in found.items()} == {
        (1, "x"): (0, True, True),
        (1, "y"): (1, False, False),
        (1, "z"): (2, False, False),
        (2, "x"): (None, False, False),
        (2, "w"): (0, False, False),
    }
    assert found[1, "x"]["json"] == '{"arguments":{"a":2,"b":1.5},"id":"x","name":"add","result":"3.5","step":0}'
    assert steps(calls.limit(0)).count() == 0 and link_calls(calls.limit(0), results, schema).filter(F.lit(True)).count() == 0


def test_rows_without_id(spark, rows):
    """Missing ids lose no row and crash nothing."""
    texts = [rows[1][1], rows[1][1], "quite another text " * 9, None]
    docs = spark.createDataFrame([(5, texts[0]), (None, texts[1]), (None, texts[2]), (None, texts[3])], "doc_id long, text string")
    groups = simhash.near_duplicates(docs).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in groups) == [(0, 0), (0, 0), (0, 5), (5, 5)]
    assert sorted((r["doc_id"] or 0, r["text"] or "") for r in simhash.one_of_each(docs).collect()) == [(0, ""), (0, texts[2]), (5, texts[0])]
    cut = repeats.cut_repeats(docs).collect()
    assert sorted((r["doc_id"] or 0, r["n_removed"]) for r in cut) == [(0, 0), (0, 0), (0, len(texts[1])), (5, 0)]
    store = new_run_dir(spark, "tokens")
    token_store.write_tokens(docs, store, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert [r["doc_id"] for r in token_store.read_tokens(spark, store).orderBy("start").collect()] == [None, None, None, 5]


def test_one_of_each_drops_repeated_rows(spark, rows):
    a, b = rows[1][1], "quite another text " * 9
    docs = spark.createDataFrame([(5, a), (5, a), (6, a), (None, a), (None, b), (None, b), (7, None), (7, None)], "doc_id long, text string")
    found = simhash.one_of_each(docs)
    assert found.columns == docs.columns
    assert sorted((r["doc_id"] or 0, r["text"] or "") for r in found.collect()) == [(0, b), (5, a), (7, "")]


def test_selection_without_ids(spark, rows):
    from lockerlake.llm import grading, language, mixing, quality_rules, sharding
    from lockerlake.llm.common import word_count

    docs = spark.createDataFrame([(None, r[1], None, None) for r in rows[:20]], "doc_id long, text string, lang string, source string")
    mixed = mixing.mix_sources(docs, word_count("text"), mixing.cycled_weights(5, 2, 1))
    model = grading.fit_grades(docs.withColumn("grade", F.lit(1)))
    found = language.identify(docs, language.learn_languages(docs))
    for out in (mixed, sharding.shard_by_size(docs), quality_rules.judge(docs), grading.with_grades(docs, model, 1), found):
        assert out.count() == len(out.collect()) == 20
