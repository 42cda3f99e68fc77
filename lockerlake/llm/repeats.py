"""Removing passages that already occur in an earlier document.

A byte goes when it lies in a 50-byte string that also starts in a document
with a smaller id. The suffixes of a large corpus are too many to sort whole,
so they are sorted in samples that miss no match: every 50-byte window names
its anchor, the 20-byte string in it with the smallest hash, and equal windows
name equal anchors. Consecutive windows with one anchor form a stretch.

1. Stretches are sorted by anchor and by a polynomial prefix hash of their
   bytes. A stretch that an earlier document has too is repeated as a whole.
2. Where an anchor occurs in different stretches, which is at the ends of
   shared passages, the stretches' bytes are brought together. Their windows
   are sorted by prefix hash, and equal hashes are verified byte by byte. An
   anchor with very many stretches, as at the edge of a very common line, would
   fill one task. Its windows are spread by their own hashes instead.

Documents are dealt to groups of a few megabytes. Each group sends every
distinct string once, with its smallest document id, so a passage that a third
of all documents share arrives once per group and not once per document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lockerlake.llm.common import read_documents

LENGTH = 50
ANCHOR = 20
#: Bytes of text per group of documents, and at most per pass over a group.
GROUP_BYTES = 8 << 20
CHUNK = 1 << 20
#: Different stretches with one anchor from which on their windows travel one by one.
HOT_STRETCHES = 20_000
#: Stands for a missing document id, and comes after all others.
NO_ID = (1 << 63) - 1

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * _MIX[0]
    x = (x ^ (x >> np.uint64(27))) * _MIX[1]
    return x ^ (x >> np.uint64(31))


class Powers:
    """Powers of the hash base and its inverse modulo 2^64, grown as needed."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def to(self, n: int) -> Powers:
        if len(self.up) < n:
            up, down = np.full(n, _BASE, np.uint64), np.full(n, _INVERSE, np.uint64)
            up[0] = down[0] = 1
            self.up, self.down = np.multiply.accumulate(up), np.multiply.accumulate(down)
        return self


class Chunk:
    """Some documents' bytes in one array, with prefix hashes that hash any substring in one step."""

    def __init__(self, texts: list[bytes], powers: Powers):
        self.at = np.frombuffer(b"".join(texts), np.uint8)
        self.doc = np.repeat(np.arange(len(texts), dtype=np.int32), [len(t) for t in texts])
        self.down = powers.to(len(self.at) + 1).down
        terms = (self.at.astype(np.uint64) + np.uint64(1)) * powers.up[: len(self.at)]
        self.prefix = np.concatenate((np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)))

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mixed((self.prefix[end] - self.prefix[start]) * self.down[start])

    def stretches(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(anchor, hash, start, windows) of every stretch; none crosses a document."""
        n = len(self.at) - LENGTH + 1
        if n <= 0:
            return np.empty(0, np.uint64), np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
        k = len(self.at) - ANCHOR + 1
        least = _mixed((self.prefix[ANCHOR:] - self.prefix[:-ANCHOR]) * self.down[:k])
        width = 1
        while 2 * width <= LENGTH - ANCHOR + 1:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        rest = LENGTH - ANCHOR + 1 - width
        least = np.minimum(least[: len(least) - rest], least[rest:]) if rest else least
        inside = self.doc[:n] == self.doc[LENGTH - 1 :]
        new = np.ones(n, bool)
        new[1:] = (least[1:] != least[:-1]) | (self.doc[1:n] != self.doc[: n - 1]) | (inside[1:] != inside[:-1])
        start = np.flatnonzero(new)
        windows = np.diff(np.append(start, n))
        start, windows = start[inside[start]], windows[inside[start]]
        return least[start], self.hashes(start, start + windows + LENGTH - 1), start, windows


def spread(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """All positions of the ranges, one range after the other."""
    before = np.cumsum(length) - length
    return np.repeat(start - before, length) + np.arange(length.sum())


def packed(x: np.ndarray) -> bytes:
    """Integers with equal-ranking bytes side by side, so that small ones compress well."""
    return np.ascontiguousarray(x.astype("<i8").view(np.uint8).reshape(-1, 8).T).tobytes()


def unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<i8").ravel()


def smallest_by(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row the smallest document with its key, and the first row that has it."""
    order = np.lexsort((docs, keys))
    new = np.ones(len(keys), bool)
    new[1:] = keys[order][1:] != keys[order][:-1]
    owner = np.empty(len(keys), np.int64)
    owner[order] = order[np.flatnonzero(new)][np.cumsum(new) - 1]
    return docs[owner], owner


class Group:
    """One group of documents in ascending ``doc_id`` order, with their stretches."""

    def __init__(self, table: pa.Table, groups: int):
        rows = sorted(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()), key=lambda r: (r[0], r[1] or b""))
        self.ids = np.array([r[0] for r in rows], np.int64)
        self.texts = [r[1] or b"" for r in rows]
        self.number = table["group"][0].as_py() if table.num_rows else 0
        self.groups = groups
        found, powers = [], Powers()
        for first, offset, texts in self.chunks():
            chunk = Chunk(texts, powers)
            anchor, hashed, start, windows = chunk.stretches()
            found.append((anchor, hashed, start + offset, windows, self.ids[first + chunk.doc[start]]))
        self.anchor, self.hash, self.start, self.windows, self.docs = map(np.concatenate, zip(*found))
        # Documents ascend, so a stable sort puts each stretch's smallest document first.
        order = np.argsort(self.hash, kind="stable")
        new = np.ones(len(order), bool)
        new[1:] = self.hash[order][1:] != self.hash[order][:-1]
        self.key = np.empty(len(order), np.int64)
        self.key[order] = np.cumsum(new) - 1
        self.first = order[new]
        self.route = self.route_of(self.anchor)

    def route_of(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> np.uint64(32)) % np.uint64(self.groups)).astype(np.int64)

    def chunks(self) -> Iterator[tuple[int, int, list[bytes]]]:
        """(first text, where it starts in the group, texts) of about ``CHUNK`` bytes.

        A longer text comes in pieces that share no window. A stretch cut by
        that has the anchor of its whole copies, so their windows are compared.
        """
        first = start = size = 0
        for i, text in enumerate(self.texts):
            if size and size + len(text) > CHUNK:
                yield first, start, self.texts[first:i]
                first, start, size = i, start + size, 0
            if len(text) > CHUNK:
                for at in range(0, len(text) - LENGTH + 1, CHUNK):
                    yield i, start + at, [text[at : at + CHUNK + LENGTH - 1]]
                first, start = i + 1, start + len(text)
            else:
                size += len(text)
        if first < len(self.texts):
            yield first, start, self.texts[first:]

    def by_route(self, rows: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Stretches by the route they are compared on, in the order that answers come back."""
        rows = rows[np.argsort(self.route[rows], kind="stable")]
        cuts = np.flatnonzero(np.diff(self.route[rows], prepend=-1))
        for own in np.split(rows, cuts[1:]) if len(rows) else []:
            yield int(self.route[own[0]]), own

    def send_stretches(self) -> Iterator[dict]:
        for route, own in self.by_route(self.first):
            anchors = self.anchor[own].astype(np.uint32).tobytes()
            yield self.message(route, self.docs[own]) | {"anchors": anchors, "hashes": self.hash[own].tobytes()}

    def asked(self, data: np.ndarray, mixed: np.ndarray, hot: np.ndarray) -> tuple[np.ndarray, ...]:
        """(route, start, windows, document) of the runs of windows to compare, in the order that answers come back."""
        whole, single = np.flatnonzero(mixed & ~hot), np.flatnonzero(mixed & hot)
        alone = spread(self.start[single], self.windows[single])
        runs = (
            np.concatenate((self.route[whole], self.route_of(window_hashes(data, alone)))),
            np.concatenate((self.start[whole], alone)),
            np.concatenate((self.windows[whole], np.ones(len(alone), np.int64))),
            np.concatenate((self.docs[whole], np.repeat(self.docs[single], self.windows[single]))),
        )
        order = np.argsort(runs[0], kind="stable")
        return tuple(x[order] for x in runs)

    def send_windows(self, mixed: np.ndarray, hot: np.ndarray) -> Iterator[dict]:
        data = np.frombuffer(b"".join(self.texts), np.uint8)
        route, start, windows, docs = self.asked(data, mixed, hot)
        cuts = [*np.flatnonzero(np.diff(route, prepend=-1)).tolist(), len(route)]
        for a, b in zip(cuts, cuts[1:]):
            text = data[spread(start[a:b], windows[a:b] + LENGTH - 1)].tobytes()
            yield self.message(int(route[a]), docs[a:b]) | {"windows": packed(windows[a:b]), "text": text}

    def message(self, route: int, docs: np.ndarray) -> dict:
        return {"route": route, "group": self.number, "docs": packed(docs)}

    def judged(self, replies: list[dict]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Stretches that an earlier document has, those whose windows must be compared, and those with a hot anchor."""
        said = np.zeros(len(self.first), np.uint8)
        order = [self.key[own] for _, own in self.by_route(self.first)]
        if order:
            said[np.concatenate(order)] = joined(replies)
        said = said[self.key]
        repeated = (said & EARLIER > 0) | (self.docs > self.docs[self.first][self.key])
        return repeated, (said & MIXED > 0) & ~repeated, said & HOT > 0

    def cut(self, repeated: np.ndarray, mixed: np.ndarray, hot: np.ndarray, replies: list[dict], text: bool) -> Iterator[dict]:
        data = np.frombuffer(b"".join(self.texts), np.uint8)
        begin, end = self.start[repeated], (self.start + self.windows + LENGTH - 1)[repeated]
        _, start, windows, _ = self.asked(data, mixed, hot)
        if len(start):
            hit = spread(start, windows)[joined(replies) > 0]
            begin, end = np.concatenate((begin, hit)), np.concatenate((end, hit + LENGTH))
        removed = covered(begin, end, len(data))
        last = 0
        for doc, own in zip(self.ids.tolist(), self.texts):
            first, last = last, last + len(own)
            gone = removed[first:last]
            kept = data[first:last][~gone].tobytes()
            yield {
                "doc_id": doc,
                "n_bytes": len(own),
                "n_removed": int(gone.sum()),
                "n_spans": int(np.count_nonzero(gone[1:] & ~gone[:-1]) + gone[:1].sum()),
                "kept_sha256": hashlib.sha256(kept).hexdigest(),
                "kept": kept if text else None,
            }


def covered(begin: np.ndarray, end: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` places lie in any of the ranges."""
    order = np.argsort(begin)
    begin, end = begin[order], np.maximum.accumulate(end[order])
    # Ranges that touch are joined, so that one byte per place is enough.
    new = np.flatnonzero(np.concatenate(([True], begin[1:] > end[:-1]))) if len(begin) else begin
    step = np.zeros(size + 1, np.int8)
    step[begin[new]] = 1
    step[end[np.append(new[1:], len(end)) - 1] if len(end) else end] = -1
    return np.cumsum(step[:-1], dtype=np.int8).view(bool)


def window_hashes(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """A hash of the window at each of the given places."""
    powers, out = Powers().to(LENGTH).up, [np.empty(0, np.uint64)]
    for i in range(0, len(at), 1 << 16):
        windows = np.lib.stride_tricks.sliding_window_view(data, LENGTH)[at[i : i + (1 << 16)]]
        out.append(_mixed(windows.astype(np.uint64) @ powers))
    return np.concatenate(out)


def joined(replies: list[dict]) -> np.ndarray:
    return np.frombuffer(b"".join(r["answer"] for r in sorted(replies, key=lambda r: r["route"])), np.uint8)


#: Answers: an earlier document has the string; its anchor also occurs in other stretches, or in very many.
EARLIER, MIXED, HOT = 1, 2, 4


def _replies(rows: list[dict], sizes: list[int], answer: np.ndarray) -> pa.Table:
    parts = np.split(answer.astype(np.uint8), np.cumsum(sizes)[:-1])
    replies = [{"group": r["group"], "route": r["route"], "answer": a.tobytes()} for r, a in zip(rows, parts)]
    return pa.Table.from_pylist(replies, schema=_REPLY)


def compare_stretches(table: pa.Table, hot_stretches: int = HOT_STRETCHES) -> pa.Table:
    """Compare whole stretches that all groups sent to one route, by hash and anchor."""
    rows = table.to_pylist()
    docs = np.concatenate([unpacked(r["docs"]) for r in rows])
    anchors, hashes = (np.frombuffer(b"".join(r[k] for r in rows), kind) for k, kind in (("anchors", "<u4"), ("hashes", "<u8")))
    smallest, owner = smallest_by(hashes, docs)
    # The anchor is a second, independent hash: a stretch only counts as found where both agree.
    earlier = (docs > smallest) & (anchors == anchors[owner])
    distinct = np.unique(owner)
    _, of, kinds = np.unique(anchors[distinct], return_inverse=True, return_counts=True)
    others = np.zeros(len(docs), np.int64)
    others[distinct] = (kinds[of] > 1) * MIXED + (kinds[of] > hot_stretches) * HOT
    return _replies(rows, [len(r["docs"]) // 8 for r in rows], earlier * EARLIER + others[owner])


def compare_windows(table: pa.Table) -> pa.Table:
    """Compare the windows of the stretches sent to one route, by prefix hash and then by their bytes."""
    rows = table.to_pylist()
    windows = [unpacked(r["windows"]) for r in rows]
    each = np.concatenate(windows)
    docs = np.repeat(np.concatenate([unpacked(r["docs"]) for r in rows]), each)
    chunk = Chunk([b"".join(r["text"] for r in rows)], Powers())
    sizes = each + LENGTH - 1
    at = spread(np.cumsum(sizes) - sizes, each)
    smallest, owner = smallest_by(chunk.hashes(at, at + LENGTH), docs)
    earlier = docs > smallest
    found = np.flatnonzero(earlier)
    views = np.lib.stride_tricks.sliding_window_view(chunk.at, LENGTH)
    for i in range(0, len(found), 1 << 16):
        some = found[i : i + (1 << 16)]
        earlier[some] = (views[at[some]] == views[at[owner[some]]]).all(axis=1)
    return _replies(rows, [int(w.sum()) for w in windows], earlier)


_BINARY = ("docs", "anchors", "hashes"), ("docs", "windows", "text")
_STRETCHES, _WINDOWS = (
    pa.schema([("route", pa.int64()), ("group", pa.int64()), *((name, pa.binary()) for name in names)]) for names in _BINARY
)
_REPLY = pa.schema([("group", pa.int64()), ("route", pa.int64()), ("answer", pa.binary())])
_RESULT = pa.schema(
    [("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64())]
    + [("kept_sha256", pa.string()), ("kept", pa.binary())]
)


def cut_repeats(docs: DataFrame, text: bool = True, hot_stretches: int = HOT_STRETCHES) -> DataFrame:
    """What is left of each text once passages of earlier documents are cut.

    Gives per row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``n_bytes``,
    ``n_removed``, ``n_spans`` (runs removed), ``kept_sha256`` and, with
    ``text``, the remaining bytes as ``kept``. Matches are judged on the input
    texts and never cross documents; repeats within one document stay. Null
    and empty texts, and texts under 50 bytes, lose nothing. Rows that share a
    ``doc_id`` don't count as earlier than each other; those without one come
    after all others. No rows give no rows.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = int(total // GROUP_BYTES) + 1
    dealt = docs.select(
        F.pmod(F.xxhash64(F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text"))), F.lit(groups)).alias("group"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"),
        F.col("text").cast("binary").alias("text"),
    ).repartition("group")

    def send_stretches(table: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(list(Group(table, groups).send_stretches()), schema=_STRETCHES)

    def send_windows(table: pa.Table, replies: pa.Table) -> pa.Table:
        group = Group(table, groups)
        return pa.Table.from_pylist(list(group.send_windows(*group.judged(replies.to_pylist())[1:])), schema=_WINDOWS)

    def finish(table: pa.Table, replies: pa.Table) -> pa.Table:
        group, said = Group(table, groups), replies.to_pylist()
        rows = group.cut(*group.judged([r for r in said if r["step"] == 1]), [r for r in said if r["step"] == 2], text)
        return pa.Table.from_pylist(list(rows), schema=_RESULT)

    message, reply = "route long, group long, {} binary, {} binary, {} binary", "group long, route long, answer binary"
    by_group = dealt.groupBy("group")
    stretches = by_group.applyInArrow(send_stretches, message.format(*_BINARY[0]))
    first = stretches.groupBy("route").applyInArrow(lambda table: compare_stretches(table, hot_stretches), reply)
    windows = by_group.cogroup(first.groupBy("group")).applyInArrow(send_windows, message.format(*_BINARY[1]))
    second = windows.groupBy("route").applyInArrow(compare_windows, reply)
    replies = first.withColumn("step", F.lit(1)).unionByName(second.withColumn("step", F.lit(2)))
    result = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    cut = by_group.cogroup(replies.groupBy("group")).applyInArrow(finish, result)
    return cut.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut every 50-byte passage that an earlier document has from all documents, and digest what is left."""
    return cut_repeats(read_documents(spark, data_dir), text=False).drop("kept")
