"""Benchmark decontamination: find test passages in training documents.

The benchmark's word windows go to every executor as a hash set. Each document
is scanned once: words outside the benchmark's vocabulary rule out most places
at once, the rest are looked up in the set and compared word for word.

The set is built from blocks of bounded size. A benchmark beyond one block is
scanned block by block, so its size never decides whether the job fits.
"""

from __future__ import annotations

import re
import uuid
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lockerlake.llm.common import read_documents, stored
from lockerlake.sources.feeds import read_table

WINDOW = 10
#: Bytes of benchmark text sent to the executors at a time.
BLOCK_BYTES = 16 << 20
#: Words of documents looked up at a time, or one document's if it has more.
SCAN_WORDS = 1 << 18
#: Digits, ASCII letters (lower-cased before) and everything beyond ASCII.
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
#: An odd 64-bit multiplier that spreads the bits of a hash.
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_GAP = np.zeros(1, np.int32)

_FOUND = "n_words long, spans array<struct<start:int,end:int>>, items array<string>"


def words_of(text: bytes | None) -> list[bytes]:
    """Normalised words of a UTF-8 text: A-Z lower-cased, ASCII punctuation and blanks dropped."""
    return _WORD.findall(text.lower()) if text else []


class WindowSet:
    """Word windows of benchmark items as sorted 64-bit hashes, with the place of each in the items' words.

    A window costs 16 bytes beside its item's words, which are kept as numbers.
    """

    def __init__(self, items: list[tuple[str | None, bytes | None]], window: int):
        self.ids: dict[bytes, int] = {}
        self.items = [item for item, _ in items]
        texts = [np.array([self.ids.setdefault(w, len(self.ids) + 1) for w in words_of(text)], np.int32) for _, text in items]
        self.words = np.concatenate([np.empty(0, np.int32), *texts])
        sizes = np.array([len(words) for words in texts], np.int64)
        self.ends = np.cumsum(sizes)
        self.windows: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        lengths = np.minimum(sizes, window)
        for n in np.unique(lengths[lengths > 0]).tolist():
            own = lengths == n
            at = np.concatenate([np.arange(end - size, end - n + 1) for end, size in zip(self.ends[own], sizes[own])])
            hashes = window_hashes(self.words, at, n)
            order = np.argsort(hashes)
            self.windows[n] = hashes[order], at[order]

    def numbered(self, text: bytes | None) -> np.ndarray:
        """The numbers of a text's words; 0 for words that no item has."""
        words = words_of(text)
        return np.fromiter(map(self.ids.get, words, repeat(0)), np.int32, len(words))

    def scan(self, texts: list[np.ndarray]) -> list[tuple[int, list[tuple[int, int]], set]]:
        """Per numbered text its words, the word ranges (start, end) covered by windows, merged, and the items found."""
        # The 0 after each text keeps windows from crossing into the next one.
        known = np.concatenate([part for text in texts for part in (text, _GAP)]) if texts else _GAP
        first_word = np.cumsum([0, *[len(text) + 1 for text in texts]])
        so_far = np.concatenate(([0], np.cumsum(known > 0)))
        hits, items = [[] for _ in texts], [set() for _ in texts]
        for n, (hashes, at) in self.windows.items():
            starts = np.flatnonzero(so_far[n:] - so_far[:-n] == n)
            looked_up = window_hashes(known, starts, n)
            first = np.searchsorted(hashes, looked_up)
            found = np.flatnonzero(hashes[np.minimum(first, len(hashes) - 1)] == looked_up)
            starts, first = starts[found], first[found]
            last = np.searchsorted(hashes, looked_up[found], "right")
            text_of = np.searchsorted(first_word, starts, "right") - 1
            owners: dict[bytes, set] = {}
            for start, low, high, text in zip(starts.tolist(), first.tolist(), last.tolist(), text_of.tolist()):
                own = known[start : start + n]
                if (key := own.tobytes()) not in owners:
                    owners[key] = self.holding(own, at[low:high])
                if owners[key]:
                    begin = start - int(first_word[text])
                    hits[text].append((begin, begin + n))
                    items[text] |= owners[key]
        return [(len(text), merged(spans), own) for text, spans, own in zip(texts, hits, items)]

    def holding(self, words: np.ndarray, at: np.ndarray) -> set:
        """The items that hold ``words`` at one of the places ``at``, compared word for word."""
        same = np.ones(len(at), bool)
        for k, word in enumerate(words):
            same &= self.words[at + k] == word
        return {self.items[i] for i in np.unique(np.searchsorted(self.ends, at[same], "right")).tolist()}


def window_hashes(words: np.ndarray, at: np.ndarray, n: int) -> np.ndarray:
    """Hashes of the ``n`` numbered words from each of the places ``at``."""
    found = np.zeros(len(at), np.uint64)
    for k in range(n):
        found = (found ^ words[at + k].astype(np.uint64)) * _FACTOR
        found ^= found >> np.uint64(32)
    return found


#: The window set that this Python worker built last, by name; it serves all tasks that the worker runs.
_BUILT: dict[str, WindowSet] = {}


def worker_windows(name: str, items, window: int) -> WindowSet:
    """The set called ``name``, built from the broadcast ``items`` once per worker."""
    if name not in _BUILT:
        _BUILT.clear()
        _BUILT[name] = WindowSet(items.value, window)
    return _BUILT[name]


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted ranges with touching and overlapping ones joined."""
    out: list[list[int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return [(a, b) for a, b in out]


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with ``n_words``, ``spans`` (word ranges covered) and ``items`` (benchmark items found).

    ``docs`` needs ``text``; ``benchmark`` needs ``item_id`` and ``text``. An
    item shorter than the window is one window of its own length; an item
    without words matches nothing. Null and empty documents have no words.
    Items without an id still cover words but are not listed. Repeated items
    and documents are harmless. Input columns named like a result column are
    replaced.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("binary").alias("text"))
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + total // BLOCK_BYTES
    none = {"spans": "array<struct<start:int,end:int>>", "items": "array<string>"}
    out = docs.drop("n_words").withColumns({c: F.array().cast(kind) for c, kind in none.items()})
    for b in range(blocks):
        own = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == b)
        windows = spark.sparkContext.broadcast([tuple(r) for r in own.collect()])
        out = _scan(out, windows, window)
        if b + 1 < blocks:
            out = stored(out, "leaks")
    return out


def _scan(docs: DataFrame, items, window: int) -> DataFrame:
    name = uuid.uuid4().hex

    @F.pandas_udf(_FOUND)
    def scan(texts: pd.Series) -> pd.DataFrame:
        windows, found, waiting, size = worker_windows(name, items, window), [], [], 0
        for text in texts:
            waiting.append(windows.numbered(text))
            size += len(waiting[-1])
            if size > SCAN_WORDS:
                found += windows.scan(waiting)
                waiting, size = [], 0
        found += windows.scan(waiting)
        rows = [(n, [{"start": a, "end": b} for a, b in spans], sorted(x for x in own if x is not None)) for n, spans, own in found]
        return pd.DataFrame(rows, columns=["n_words", "spans", "items"])

    found = docs.withColumn("_found", scan(F.col("text").cast("binary")))
    return found.withColumns(
        {
            "n_words": F.col("_found.n_words"),
            "spans": F.array_union("spans", "_found.spans"),
            "items": F.array_union("items", "_found.items"),
        }
    ).drop("_found")


def covered_words(spans: str = "spans"):
    """Words inside any of the ranges, each counted once however the ranges overlap."""
    zero = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n"))

    def add(acc, s):
        return F.struct(
            F.greatest(acc["end"], s["end"]).alias("end"),
            (acc["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(acc["end"], s["start"]))).alias("n"),
        )

    return F.aggregate(F.array_sort(spans), zero, add, lambda acc: acc["n"])


def without_leaks(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents that hold no benchmark window, with their own columns."""
    kept = find_leaks(docs.select(F.struct("*").alias("_row"), "text"), benchmark, window).filter(F.size("spans") == 0)
    return kept.select("_row.*")


def cut_leaks(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents with every covered passage cut from ``text`` and all else kept."""

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        def one(text, ranges):
            if text is None or not len(ranges):
                return None if text is None else text.decode()
            at = [m.span() for m in _WORD.finditer(text.lower())]
            kept, last = [], 0
            for start, end in merged([(r["start"], r["end"]) for r in ranges]):
                kept.append(text[last : at[start][0]])
                last = at[end - 1][1]
            return b"".join([*kept, text[last:]]).decode()

        return pd.Series([one(t, s) for t, s in zip(texts, spans)], dtype=object)

    found = find_leaks(docs.select(F.struct("*").alias("_row"), "text"), benchmark, window)
    text = cut(F.col("text").cast("binary"), "spans")
    return found.withColumn("_row", F.col("_row").withField("text", text)).select("_row.*")


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search every document for ten-word windows of the benchmark.

    Gives per document its words, the words inside any window, the number of
    benchmark items found and a digest of their sorted, comma-joined ids.
    """
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    found = find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        covered_words().alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )
