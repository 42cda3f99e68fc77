"""Token links against a plain comparison of byte ranges, with the tokenizers' own libraries."""

from __future__ import annotations

import hashlib
import json
import os
import random
from collections import Counter, defaultdict

import pytest

from lockerlake.llm import alignment


def vocabularies():
    """Both encoders with the bytes of every token."""
    import sentencepiece
    from tokenizers import Tokenizer, decoders

    folder = os.environ["TOKENIZER_DIR"]
    paths = [os.path.join(folder, n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    first = Tokenizer.from_file(paths[0])
    first.encode_special_tokens = True
    letters = {}
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = iter(range(256, 512))
    for b in range(256):
        letters[chr(b) if b in printable else chr(next(rest))] = b
    first_bytes = {i: bytes(letters[c] for c in t) for t, i in json.load(open(paths[0]))["model"]["vocab"].items() if i < 50256}
    second = sentencepiece.SentencePieceProcessor(model_file=paths[1])

    def piece(i):
        p = second.id_to_piece(i)
        return bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()

    return paths, lambda t: first.encode(" " + t, add_special_tokens=False).ids, first_bytes.__getitem__, second.encode, piece


def plainly(texts):
    """The expected row of each text, by its place."""
    _, encode_a, bytes_a, encode_b, bytes_b = vocabularies()
    groups, pairs = {}, {}
    for n, text in texts.items():
        a, b = (encode_a(text), encode_b(text)) if text else ([], [])
        whole = b" " + (text or "").encode()
        if b"".join(map(bytes_a, a)) != whole or b"".join(map(bytes_b, b)) != whole:
            a = b = []
        ends = [set(), set()]
        for side, ids, size in ((0, a, bytes_a), (1, b, bytes_b)):
            at = 0
            for i in ids:
                at += len(size(i))
                ends[side].add(at)
        cuts = sorted(ends[0] & ends[1])
        own = [([], []) for _ in cuts]
        for side, ids, size in ((0, a, bytes_a), (1, b, bytes_b)):
            at = group = 0
            for i in ids:
                at += len(size(i))
                own[group][side].append(i)
                group += at == cuts[group]
        groups[n] = own
        pairs[n] = Counter((x, y) for g in own for x in g[0] for y in g[1])
    docs = Counter(p for found in pairs.values() for p in found)
    best = defaultdict(int)
    for (x, _), n in docs.items():
        best[x] = max(best[x], n)
    rows = {}
    for n, own in groups.items():
        written = ";".join("|".join(",".join(map(str, side)) for side in g) for g in own)
        links = pairs[n]
        rows[n] = (
            *(sum(len(g[side]) for g in own) for side in (0, 1)),
            len(own),
            sum(links.values()),
            sum(k for p, k in links.items() if docs[p] == best[p[0]]),
            sum(k * docs[p] for p, k in links.items()),
            hashlib.sha256(written.encode()).hexdigest() if own else "",
        )
    return rows


@pytest.fixture(scope="module")
def texts(rows):
    rng = random.Random(3)
    alphabet = ["a", "B", "z", "é", "ß", "中", "🙂", " ", "  ", "\n", "\t", "7", "'s", "'", "-", " ", "▁", "\x1c", "​", ".", "the", "é"]
    made = ["".join(rng.choice(alphabet) for _ in range(rng.randint(1, 40))) for _ in range(200)]
    made += [" ", "  lead", "trail ", "<|endoftext|> a", "</s> <s> <unk> <0x41>", "x" * 5000, "▁", "ab " * 3000, " " * 700, "\x00 ퟿"]
    return {i: t for i, t in enumerate([r[1] for r in rows] + made)}


@pytest.mark.parametrize("common_pairs", [0, 300, alignment.COMMON_PAIRS])
def test_links_match_plain_comparison(spark, texts, common_pairs, monkeypatch):
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    paths = vocabularies()[0]
    found = alignment.link_tokens(docs, *paths, common_pairs=common_pairs).collect()
    assert len(found) == len(texts)
    got = {r["doc_id"]: tuple(r)[1:] for r in found}
    want = plainly(texts)
    assert {i: (texts[i], got[i], want[i]) for i in want if got[i] != want[i]} == {}


def test_repeated_rows_and_empty_tables(spark, none):
    paths = vocabularies()[0]
    same = [(1, "one two"), (1, "one two"), (None, "one two"), (None, None), (2, "two")]
    found = alignment.link_tokens(spark.createDataFrame(same, "doc_id long, text string"), *paths, common_pairs=0)
    want = plainly(dict(enumerate(t for _, t in same)))
    assert sorted(map(repr, (tuple(r) for r in found.collect()))) == sorted(repr((i, *want[n])) for n, (i, _) in enumerate(same))
    assert alignment.link_tokens(none, *paths).count() == 0


def test_long_texts_are_cut_between_words(spark, monkeypatch):
    rng = random.Random(1)
    text = " ".join(rng.choice(["river", "house,", "12", "light-", "über"]) for _ in range(3000))
    monkeypatch.setattr(alignment, "BATCH_CHARS", 1000)
    monkeypatch.setattr(alignment, "BLOCK_PRODUCTS", 500)
    parts = list(alignment.parts(text))
    assert len(parts) > 5 and " ".join(" ".join(p) for p in parts) == text
    tools = alignment.tokenizers(*vocabularies()[0])
    whole = alignment.Aligned([text], tools)
    assert b";".join(x for p in parts for x in alignment.Aligned(p, tools).written()) == whole.written()[0]
