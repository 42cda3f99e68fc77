"""Linking the tokens that two tokenizers make of the same text.

The first tokenizer is a byte-level BPE and reads a space before the text; the
second is a sentencepiece model, which puts that space there itself. Both then
cover the same bytes. A byte where tokens of both end closes a group, and every
token of the first tokenizer is linked with every token of the second in its
group. A link's count is the number of documents that hold its pair of ids.

Neither tokenizer has a token that runs from a letter into a following blank,
so a text falls apart at each single space between two other characters. Each
distinct part is encoded once per batch and stands for all its occurrences.

For the distinct parts, two products of sparse matrices give the links:

- tokens x bytes times bytes x tokens tells which tokens overlap; groups are
  the runs of tokens that overlap without a gap;
- (part, first id) x groups times groups x second id tells how often each pair
  of ids is linked in a part. Equal ids of a group are counted before the
  product, so a group of thousands of equal tokens stays one entry.

Pairs are counted over the corpus in one pass. A second pass looks the counts
up: those of the commonest pairs in a table of bounded size that every worker
holds, those of all other pairs through a join.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lockerlake.llm.common import Numbering, read_documents, stored

#: Characters of text that are aligned at a time.
BATCH_CHARS = 6 << 20
#: Sparse products held at a time.
BLOCK_PRODUCTS = 4 << 20
#: Pairs whose counts every worker holds: 17 bytes each.
COMMON_PAIRS = 2_000_000
#: Rows written to Arrow at a time.
ROWS = 1 << 16

#: How the byte-level tokenizer splits texts before it merges bytes.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_BREAK = re.compile(r"(?<=\S) (?=\S)")
_BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")


@dataclass
class Csr:
    """A sparse matrix of whole numbers by rows: row ``i`` has ``columns[start[i]:start[i + 1]]``."""

    start: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, rows: np.ndarray, columns: np.ndarray, n_rows: int) -> Csr:
        """The matrix that counts how often each (row, column) is given."""
        width = int(columns.max()) + 1 if len(columns) else 1
        cells, values = np.unique(rows * width + columns, return_counts=True)
        return cls(np.searchsorted(cells, np.arange(n_rows + 1) * width), cells % width, values)

    def rows(self) -> np.ndarray:
        """The row of every entry."""
        return np.repeat(np.arange(len(self.start) - 1), np.diff(self.start))

    def __matmul__(self, other: Csr) -> Csr:
        """The product, row by row: each entry of a row adds a multiple of the other matrix's row."""
        size = np.diff(other.start)[self.columns]
        before = np.concatenate(([0], np.cumsum(size)))
        width = int(other.columns.max()) + 1 if len(other.columns) else 1
        rows, n_rows = self.rows(), len(self.start) - 1
        cells, values = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        row = 0
        while row < n_rows:
            full = before[self.start[row]] + BLOCK_PRODUCTS
            end = max(row + 1, int(np.searchsorted(before[self.start], full, "right")) - 1)
            a, b = self.start[row], self.start[end]
            at = np.repeat(other.start[self.columns[a:b]] - before[a:b] + before[a], size[a:b]) + np.arange(before[b] - before[a])
            cell = np.repeat(rows[a:b] * width, size[a:b]) + other.columns[at]
            value = np.repeat(self.values[a:b], size[a:b]) * other.values[at]
            order = np.argsort(cell, kind="stable")
            cell = cell[order]
            new = np.flatnonzero(np.concatenate(([True], cell[1:] != cell[:-1]))) if len(cell) else np.empty(0, np.int64)
            cells.append(cell[new])
            values.append(np.add.reduceat(value[order], new) if len(new) else new)
            row = end
        cell = np.concatenate(cells)
        return Csr(np.searchsorted(cell, np.arange(n_rows + 1) * width), cell % width, np.concatenate(values))


class Tokenizers:
    """Both tokenizers with the bytes of each of their tokens."""

    def __init__(self, byte_bpe: str, piece_model: str):
        import sentencepiece
        import tiktoken

        with open(byte_bpe, encoding="utf-8") as f:
            stored_form = json.load(f)
        letters, special = _byte_letters(), {t["content"] for t in stored_form["added_tokens"]}
        vocabulary = {t: i for t, i in stored_form["model"]["vocab"].items() if t not in special}
        ranks = {bytes(map(letters.get, token)): i for token, i in vocabulary.items()}
        self._first = tiktoken.Encoding("byte_bpe", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self._second = sentencepiece.SentencePieceProcessor(model_file=piece_model)
        self.first_bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.first_bytes[i] = token
        pieces = map(self._second.id_to_piece, range(self._second.get_piece_size()))
        self.second_bytes = [
            bytes([int(m[1], 16)]) if (m := _BYTE_PIECE.fullmatch(p)) else p.replace("▁", " ").encode() for p in pieces
        ]

    def first(self, text: str) -> list[int]:
        return self._first.encode_ordinary(" " + text)

    def second(self, texts: list[str]) -> list[list[int]]:
        return self._second.encode(texts, num_threads=1)


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    characters from U+0100 on, in order.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


@cache
def tokenizers(byte_bpe: str, piece_model: str) -> Tokenizers:
    """The tokenizers of this worker, read once."""
    return Tokenizers(byte_bpe, piece_model)


def parts(text: str) -> Iterator[list[str]]:
    """The parts of a text between single spaces, in lists that cover a few million characters each."""
    at = 0
    while len(text) - at > BATCH_CHARS and (cut := _BREAK.search(text, at + BATCH_CHARS)):
        yield _BREAK.split(text[at : cut.start()])
        at = cut.end()
    yield _BREAK.split(text[at:] if at else text)


class Aligned:
    """The groups and links of some texts, each by its position.

    ``good`` tells which texts both tokenizers give back byte for byte; the
    others have no tokens. ``links`` has a row for each (text, first id) in
    ``link_text`` and ``link_first``, and a column for each second id.
    """

    def __init__(self, texts: list[str], tools: Tokenizers):
        first, second = [tools.first(t) for t in texts], tools.second(texts)
        a_bytes, b_bytes = tools.first_bytes, tools.second_bytes
        for i, text in enumerate(texts):
            whole = b" " + text.encode()
            if b"".join([b_bytes[x] for x in second[i]]) != whole or b"".join([a_bytes[x] for x in first[i]]) != whole:
                first[i], second[i] = [], []
        self.a, self.a_text = _flat(first)
        self.b, self.b_text = _flat(second)
        self.good = np.bincount(self.a_text, minlength=len(texts)) > 0
        a_size = np.array([len(x) for x in a_bytes])[self.a]
        b_size = np.array([len(x) for x in b_bytes])[self.b]
        n_bytes = int(a_size.sum())
        self.overlaps = Csr(np.concatenate(([0], np.cumsum(a_size))), np.arange(n_bytes), np.ones(n_bytes, np.int64)) @ Csr(
            np.arange(n_bytes + 1), np.repeat(np.arange(len(self.b)), b_size), np.ones(n_bytes, np.int64)
        )
        lowest = self.overlaps.columns[self.overlaps.start[:-1]]
        highest = self.overlaps.columns[self.overlaps.start[1:] - 1]
        new = np.ones(len(self.a), bool)
        new[1:] = lowest[1:] > highest[:-1]
        self.a_group = np.cumsum(new) - 1
        self.n_groups = int(new.sum())
        self.b_group = np.searchsorted(lowest[new], np.arange(len(self.b)), "right") - 1
        self.group_text = self.a_text[new]

        row, rows = np.unique(self.a_text * len(a_bytes) + self.a, return_inverse=True)
        self.link_text, self.link_first = row // len(a_bytes), row % len(a_bytes)
        self.links = Csr.of(rows, self.a_group, len(row)) @ Csr.of(self.b_group, self.b, self.n_groups)

    def pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(text, pair, links) of every pair of ids that a text links, by text."""
        rows = self.links.rows()
        return self.link_text[rows], pair_key(self.link_first[rows], self.links.columns), self.links.values

    def written(self) -> list[bytes]:
        """Each text's groups as ``a1,a2|b1;a3|b2``: decimal ids, first tokenizer first."""
        ids = np.concatenate((self.a, self.b))
        group = np.concatenate((self.a_group, self.b_group))
        side = np.repeat([0, 1], [len(self.a), len(self.b)])
        order = np.lexsort((side, group))
        ids, group, side = ids[order], group[order], side[order]
        mark = np.full(len(ids), ord(","), np.uint8)
        mark[:-1][side[1:] != side[:-1]] = ord("|")
        mark[:-1][group[1:] != group[:-1]] = ord(";")
        width = len(str(ids.max(initial=0)))
        digits = np.zeros((len(ids), width + 1), np.uint8)
        digits[:, width] = mark
        digits[:, width - 1] = ids % 10 + ord("0")
        for column in range(width - 2, -1, -1):
            ids = ids // 10
            digits[:, column] = np.where(ids > 0, ids % 10 + ord("0"), 0)
        size = np.bincount(self.group_text[group], (digits > 0).sum(axis=1), len(self.good)).astype(np.int64)
        flat, end = digits[digits > 0].tobytes(), np.cumsum(size)
        return [flat[e - n : e - 1] if n else b"" for e, n in zip(end.tolist(), size.tolist())]


def _flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.fromiter(map(len, lists), np.int64, len(lists))
    flat = np.fromiter((x for ids in lists for x in ids), np.int64, int(sizes.sum()))
    return flat, np.repeat(np.arange(len(lists)), sizes)


def pair_key(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """One number for a pair of ids."""
    return (first << 32) | second


class Batch:
    """Some documents as numbers of their distinct parts, aligned."""

    def __init__(self, keys: list, codes: list[np.ndarray], distinct: list[str], tools: Tokenizers):
        self.aligned = Aligned(distinct, tools)
        good = self.aligned.good
        self.keys = keys
        self.codes = [c if good[c].all() else c[:0] for c in codes]
        self.doc, self.part, self.times = self._distinct_parts(len(distinct))

    def _distinct_parts(self, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        doc = np.repeat(np.arange(len(self.codes)), [len(c) for c in self.codes])
        cell, times = np.unique(doc * n + np.concatenate(self.codes), return_counts=True)
        return cell // n, cell % n, times

    def pairs_by_doc(self, text: np.ndarray, pair: np.ndarray, links: np.ndarray) -> tuple[np.ndarray, ...]:
        """(document, pair, links) once each, from the pairs of the parts."""
        names, pair = np.unique(pair, return_inverse=True)
        start = np.searchsorted(text, np.arange(len(self.aligned.good) + 1))
        size = np.diff(start)[self.part]
        at = np.repeat(start[self.part] - np.cumsum(size) + size, size) + np.arange(size.sum())
        cell = np.repeat(self.doc, size) * max(1, len(names)) + pair[at]
        order = np.argsort(cell, kind="stable")
        cell, value = cell[order], (links[at] * np.repeat(self.times, size))[order]
        new = np.flatnonzero(np.concatenate(([True], cell[1:] != cell[:-1]))) if len(cell) else np.empty(0, np.int64)
        cell = cell[new]
        return cell // max(1, len(names)), names[cell % max(1, len(names))], np.add.reduceat(value, new) if len(new) else new


def _batches(frames: Iterable[pa.RecordBatch], tools: Tokenizers) -> Iterator[Batch]:
    """The documents of Arrow batches, a few million characters at a time."""
    keys, codes, numbers, size = [], [], Numbering(), 0
    for frame in frames:
        *ids, texts = frame.columns
        for row in range(len(texts)):
            text = texts[row].as_py() or ""
            own = [np.fromiter(map(numbers.__getitem__, p), np.int64, len(p)) for p in parts(text)] if text else []
            keys.append([c[row].as_py() for c in ids])
            codes.append(np.concatenate(own) if own else np.empty(0, np.int64))
            size += len(text)
            if size > BATCH_CHARS or len(keys) >= ROWS:
                yield Batch(keys, codes, list(numbers), tools)
                keys, codes, numbers, size = [], [], Numbering(), 0
    if keys:
        yield Batch(keys, codes, list(numbers), tools)


def _summed(parts_: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, values = (np.concatenate(x) for x in zip(*parts_))
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    new = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.empty(0, np.int64)
    return keys[new], np.add.reduceat(values[order], new) if len(new) else new


def _count(frames: Iterable[pa.RecordBatch], byte_bpe: str, piece_model: str) -> Iterator[pa.RecordBatch]:
    """(pair, docs): documents of this task that link each pair."""
    seen: list[tuple[np.ndarray, np.ndarray]] = []

    def counted() -> Iterator[pa.RecordBatch]:
        pair, docs = _summed(seen)
        for i in range(0, len(pair), ROWS):
            yield pa.record_batch([pa.array(pair[i : i + ROWS]), pa.array(docs[i : i + ROWS])], ["pair", "docs"])

    for batch in _batches(frames, tokenizers(byte_bpe, piece_model)):
        _, pair, _ = batch.pairs_by_doc(*batch.aligned.pairs())
        seen.append(np.unique(pair, return_counts=True))
        if sum(len(p) for p, _ in seen) > 2 * BLOCK_PRODUCTS:
            seen = [_summed(seen)]
            if len(seen[0][0]) > BLOCK_PRODUCTS:
                yield from counted()
                seen = []
    if seen:
        yield from counted()


_LINKED = (
    "doc_id long, text_hash long, n_a long, n_b long, n_groups long, n_links long, "
    "n_best long, count_sum long, groups_sha256 string, rare array<struct<pair:long,links:long>>"
)


def _link(frames: Iterable[pa.RecordBatch], common, byte_bpe: str, piece_model: str) -> Iterator[pa.RecordBatch]:
    """Each document's digest; its links' counts as far as ``common`` has them, the other pairs in ``rare``."""
    known, docs, best = common.value
    for batch in _batches(frames, tokenizers(byte_bpe, piece_model)):
        one, n = batch.aligned, len(batch.aligned.good)
        text, pair, links = one.pairs()
        at = np.minimum(np.searchsorted(known, pair), max(0, len(known) - 1))
        found = known[at] == pair if len(known) else np.zeros(len(pair), bool)
        of_part = np.zeros((6, n), np.int64)
        for row, where, value in (
            (0, one.a_text, 1),
            (1, one.b_text, 1),
            (2, one.group_text, 1),
            (3, text, links),
            (4, text[found], (links * best[at] if len(known) else links)[found]),
            (5, text[found], (links * docs[at] if len(known) else links)[found]),
        ):
            np.add.at(of_part[row], where, value)
        written = one.written()
        doc, rare, rare_links = batch.pairs_by_doc(text[~found], pair[~found], links[~found])
        rare_start = np.searchsorted(doc, np.arange(len(batch.keys) + 1)).astype(np.int32)
        sums = np.array([of_part[:, c].sum(axis=1) for c in batch.codes])
        digest = [
            hashlib.sha256(b";".join(map(written.__getitem__, c.tolist()))).hexdigest() if len(c) else "" for c in batch.codes
        ]
        pairs = pa.StructArray.from_arrays([pa.array(rare), pa.array(rare_links.astype(np.int64))], ["pair", "links"])
        columns = [pa.array(k, pa.int64()) for k in zip(*batch.keys)]
        columns += [pa.array(sums[:, i]) for i in range(6)]
        columns += [pa.array(digest), pa.ListArray.from_arrays(pa.array(rare_start), pairs)]
        names = [c.split()[0] for c in _LINKED.split(", ")]
        whole = pa.record_batch(columns, names)
        yield from (whole.slice(i, 4096) for i in range(0, len(whole), 4096))


def pair_counts(docs: DataFrame, byte_bpe: str, piece_model: str) -> DataFrame:
    """(pair, docs, best) for every linked pair of ids.

    ``docs`` is the number of documents that link the pair and ``best`` tells
    whether no other pair of the same first id has more. ``pair`` holds the
    first id in its upper and the second in its lower 32 bits.
    """
    count = partial(_count, byte_bpe=byte_bpe, piece_model=piece_model)
    counts = docs.select("text").mapInArrow(count, "pair long, docs long").groupBy("pair").agg(F.sum("docs").alias("docs"))
    counts = stored(counts, "pair_counts").withColumn("first", F.shiftright("pair", 32))
    # One row per id of the first tokenizer's vocabulary.
    most = counts.groupBy("first").agg(F.max("docs").alias("most"))
    return counts.join(F.broadcast(most), "first").select("pair", "docs", (F.col("docs") == F.col("most")).alias("best"))


def commonest(counts: DataFrame, limit: int) -> DataFrame:
    """The pairs in most documents: all above the lowest count that leaves no more than ``limit``."""
    level = F.floor(F.log2("docs") * 8)
    sizes = sorted(counts.groupBy(level.alias("level")).count().collect(), reverse=True)
    lowest, total = None, 0
    for row in sizes:
        total += row["count"]
        if total > limit:
            break
        lowest = row["level"]
    return counts.filter(level >= lowest if lowest is not None else F.lit(False))


def link_tokens(docs: DataFrame, byte_bpe: str, piece_model: str, common_pairs: int = COMMON_PAIRS) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``) with its tokens, groups and links.

    ``n_best`` counts the links whose pair is in as many documents as any pair
    of the same first id, ``count_sum`` adds up the links' counts, and
    ``groups_sha256`` is a digest of the groups' ids.

    Null and empty texts, and texts that a tokenizer does not give back byte
    for byte, have no tokens: zeros and an empty digest. Repeated rows each
    count as a document. Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text")
    counts = pair_counts(docs, byte_bpe, piece_model)
    common = commonest(counts, common_pairs).toArrow().sort_by("pair")
    held = spark.sparkContext.broadcast(tuple(common[c].to_numpy() for c in ("pair", "docs", "best")))
    link = partial(_link, common=held, byte_bpe=byte_bpe, piece_model=piece_model)
    linked = stored(docs.mapInArrow(link, _LINKED), "linked")
    key = ["doc_id", "text_hash"]
    rare = linked.select(*key, F.size("rare").alias("size"), F.inline("rare")).join(counts, "pair")
    # Equal rows share a key, so their sums come together and are shared out again.
    copies = F.count("*") / F.first("size")
    rare = rare.groupBy(*key).agg(
        (F.sum(F.col("links") * F.col("best").cast("long")) / copies).cast("long").alias("rare_best"),
        (F.sum(F.col("links") * F.col("docs")) / copies).cast("long").alias("rare_sum"),
    )
    same = [F.col(f"d.{k}").eqNullSafe(F.col(f"r.{k}")) for k in key]
    return linked.drop("rare").alias("d").join(rare.alias("r"), same, "left").select(
        "d.doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        (F.col("n_best") + F.coalesce("rare_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("rare_sum", F.lit(0))).alias("count_sum"),
        "groups_sha256",
    )


def document_links(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Link the tokens that two public tokenizers make of every document.

    The tokenizers' files are looked for in ``tokenizer_dir`` or else in the
    folder that ``TOKENIZER_DIR`` names.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = read_documents(spark, data_dir)
    return link_tokens(docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
