"""Token ids in compressed binary blocks with random access.

Texts are tokenized and written in ascending ``doc_id`` order. A block holds
the ids of about a million tokens, compressed by pair replacement (Re-Pair):
frequent pairs of neighbouring symbols are replaced by new symbols, round after
round, until none is left. The rules are stored with the block, and each symbol's expansion length
follows from them, so any range of ids can be decoded without the rest.

Blocks are rows of a Parquet table, written and committed by Spark, so the
store lives on any storage the session can write to.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lockerlake.llm.common import read_documents
from lockerlake.plans.storage import new_run_dir

BLOCK_IDS = 1 << 20
#: Places from which a pair gets a rule. Rules for rarer pairs take more room than they save.
FREQUENT = 8
END_ID = 2
#: Characters of text whose ids a worker remembers.
REMEMBERED = 8 << 20
PARTS_PER_RUN = 500

#: A blank before another blank or at the end: such texts aren't cut at every blank.
_LOOSE_BLANK = re.compile(r" (?:\s|\Z)")
_BLANK_BEFORE_WORD = re.compile(r" (?=\S)")
#: An odd factor that spreads pairs over the high bits.
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


class Encoder:
    """Token ids of texts under a byte-level BPE tokenizer.

    The tokenizer starts a new piece at every blank that precedes a non-blank,
    and pieces are encoded on their own. So a text's ids are those of its
    parts between such blanks. Parts not met before are strung together and
    encoded in long runs; the tokens' lengths tell where each part ends.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        vocabulary = self.tokenizer.get_vocab()
        self.length = np.zeros(max(vocabulary.values()) + 1, np.int64)
        # A byte-level token has one character per byte.
        self.length[list(vocabulary.values())] = list(map(len, vocabulary))
        self.known: dict[str, bytes] = {}
        self.held = 0

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers.

        Special tokens written out in a text become their own ids, as in a
        plain call of the tokenizer; such texts are encoded as they stand.
        """
        marked = {i for i, t in enumerate(texts) if self.special.search(t)}
        if marked:
            others = iter(self.encode([t for i, t in enumerate(texts) if i not in marked]))
            return [self._plain(t) if i in marked else next(others) for i, t in enumerate(texts)]
        parts = [(_BLANK_BEFORE_WORD.split(t) if _LOOSE_BLANK.search(t) else t.split(" ")) for t in texts]
        # A text's first part is the only one without a blank before it.
        heads = [own.pop(0) for own in parts]
        first = [np.array(f.ids, "<u4").tobytes() for f in self.tokenizer.encode_batch_fast(heads, add_special_tokens=False)]
        found = [list(map(self.known.get, own)) for own in parts]
        unknown = {p: b"" for own, ids in zip(parts, found) if None in ids for p, x in zip(own, ids) if x is None}
        if unknown:
            unknown = dict(zip(unknown, self._encode_parts(list(unknown))))
            for own, ids in zip(parts, found):
                if None in ids:
                    ids[:] = [unknown[p] if x is None else x for p, x in zip(own, ids)]
            if self.held < REMEMBERED:
                self.known.update(unknown)
                self.held += sum(map(len, unknown))
        return [a + b"".join(ids) for a, ids in zip(first, found)]

    def _plain(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _encode_parts(self, parts: list[str]) -> list[bytes]:
        """Ids of each part with a blank before it."""
        runs = [parts[i : i + PARTS_PER_RUN] for i in range(0, len(parts), PARTS_PER_RUN)]
        out = []
        for run, found in zip(runs, self.tokenizer.encode_batch_fast([" " + " ".join(r) for r in runs], add_special_tokens=False)):
            ids = np.array(found.ids, "<u4")
            part_ends = np.cumsum([len(p.encode()) + 1 for p in run])
            cuts = [0, *(np.searchsorted(np.cumsum(self.length[ids]), part_ends) + 1).tolist()]
            data = ids.tobytes()
            out += [data[4 * a : 4 * b] for a, b in zip(cuts, cuts[1:])]
        return out


@cache
def worker_encoder(path: str) -> Encoder:
    """One encoder per Python worker, so that its memory of parts serves all its tasks."""
    return Encoder(path)


def _every_other(at: np.ndarray) -> np.ndarray:
    """Which of the ascending places are first, third and so on in their run of neighbours."""
    run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, np.arange(len(at)), 0))
    return (np.arange(len(at)) - run) % 2 == 0


def _frequent_places(symbols: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(pairs, rank, at, skipped) of the pairs that begin at ``places``.

    ``pairs`` are the frequent ones, rarest first, and ``rank`` tells which of
    them begins at each place ``at``. A run of equal symbols holds their pair at
    every other place only; ``skipped`` are the places between.
    """
    left, right = symbols[places], symbols[places + 1]
    pairs = left.astype(np.uint64) << np.uint64(32) | right
    same = np.flatnonzero(left == right)
    between = same[~_every_other(places[same])]
    free = np.ones(len(places), bool)
    free[between] = False
    # A pair is at most as frequent as its hash, which spares most rare pairs the sort.
    hashed = (pairs * _SPREAD >> np.uint64(44)).astype(np.int64)
    some = np.flatnonzero(free & (np.bincount(hashed, minlength=1 << 20) >= FREQUENT)[hashed])
    some = some[np.argsort(pairs[some])]
    ordered = pairs[some]
    starts = np.flatnonzero(np.diff(ordered, prepend=~ordered[:1]))
    counts = np.diff(starts, append=len(some))
    often = np.flatnonzero(counts >= FREQUENT)
    often = often[np.argsort(counts[often], kind="stable")]
    rank = np.full(len(starts), -1, np.int32)
    rank[often] = np.arange(len(often))
    rank = np.repeat(rank, counts)
    return ordered[starts[often]], rank[rank >= 0], places[some[rank >= 0]], places[between]


def compress(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """(rules, symbols, base): symbol ``base + i`` stands for the two symbols of ``rules[i]``.

    Where frequent pairs overlap, the most frequent is replaced. So each round
    replaces at least the most frequent pair of all, and the rounds go on until
    no pair is frequent. Replacements never make an older pair more frequent, so
    places of rare pairs are counted again only when a neighbour changes.
    """
    base = int(ids.max(initial=0)) + 1
    symbols, rules = ids.astype(np.uint32), np.empty((0, 2), np.uint32)
    open_ = np.ones(len(symbols), bool)
    open_[-1:] = False
    while len(places := np.flatnonzero(open_)):
        pairs, rank, at, skipped = _frequent_places(symbols, places)
        if not len(pairs):
            break
        open_[:] = False
        open_[at] = open_[skipped] = True
        # One more place on either side, so that all have neighbours.
        placed = np.full(len(symbols) + 1, -1, np.int32)
        placed[at + 1] = rank
        wins = (rank > placed[at]) & (rank > placed[at + 2])
        at, rank = at[wins], rank[wins]
        used = np.bincount(rank, minlength=len(pairs)) >= FREQUENT
        at, rank = at[used[rank]], rank[used[rank]]
        new = np.stack([pairs[used] >> np.uint64(32), pairs[used] & np.uint64(0xFFFFFFFF)], axis=1).astype(np.uint32)
        symbols[at] = (base + len(rules) + np.cumsum(used) - 1)[rank]
        open_[at - 1] = open_[at] = True
        kept = np.ones(len(symbols), bool)
        kept[at + 1] = False
        symbols, open_, rules = symbols[kept], open_[kept], np.concatenate([rules, new])
        open_[-1] = False
    return rules, symbols, base


def expand(symbols: np.ndarray, rules: np.ndarray, base: int) -> np.ndarray:
    """The ids that ``symbols`` stand for."""
    while (big := symbols >= base).any():
        out = np.repeat(symbols, 1 + big)
        at = np.flatnonzero(big) + np.arange(np.count_nonzero(big))
        pair = rules[symbols[big] - base]
        out[at], out[at + 1] = pair[:, 0], pair[:, 1]
        symbols = out
    return symbols


def expansion_lengths(rules: np.ndarray, base: int) -> np.ndarray:
    """How many ids each rule's symbol stands for; rules only use earlier symbols."""
    lengths = np.ones(base + len(rules), np.int64)
    for i, (a, b) in enumerate(rules.tolist()):
        lengths[base + i] = lengths[a] + lengths[b]
    return lengths[base:]


def symbol_ends(symbols: np.ndarray, lengths: np.ndarray, base: int) -> np.ndarray:
    """How many ids a block holds up to the end of each symbol."""
    each = np.ones(len(symbols), np.int64)
    each[symbols >= base] = lengths[symbols[symbols >= base] - base]
    return np.cumsum(each)


def decode_range(
    symbols: np.ndarray, rules: np.ndarray, lengths: np.ndarray, base: int, start: int, stop: int, ends: np.ndarray | None = None
) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a block, expanding only the symbols that hold them.

    ``ends`` are the block's `symbol_ends`, if the caller has them already.
    """
    ends = symbol_ends(symbols, lengths, base) if ends is None else ends
    first, last = np.searchsorted(ends, start, side="right"), np.searchsorted(ends, stop)
    skipped = start - (ends[first - 1] if first else 0)
    return expand(symbols[first : last + 1], rules, base)[skipped : skipped + stop - start]


_BLOCK = pa.schema(
    [("part", pa.int32()), ("before", pa.int64()), ("n_ids", pa.int64()), ("base", pa.int64())]
    + [("doc_ids", pa.list_(pa.int64()))]
    + [(name, pa.binary()) for name in ("doc_sizes", "rules", "rule_lengths", "symbols")]
)


def _block(part: int, before: int, docs: list[int | None], ids: list[bytes]) -> pa.RecordBatch:
    rules, symbols, base = compress(np.frombuffer(b"".join(ids), "<u4"))
    sizes = np.array([len(x) // 4 for x in ids], "<i8")
    row = {
        "part": part,
        "before": before,
        "n_ids": int(sizes.sum()),
        "base": base,
        "doc_ids": docs,
        "doc_sizes": sizes.tobytes(),
        "rules": rules.astype("<u4").tobytes(),
        "rule_lengths": expansion_lengths(rules, base).astype("<i8").tobytes(),
        "symbols": symbols.astype("<u4").tobytes(),
    }
    return pa.RecordBatch.from_pylist([row], schema=_BLOCK)


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Write the ids of ``docs`` (``doc_id``, ``text``) to a new store at ``path``.

    ``tokenizer`` is the file of a byte-level BPE tokenizer that every executor
    can open. Each document ends with ``end_id``. Null and empty texts have
    only that. Repeated rows are written as often as they come. Rows without a
    ``doc_id`` come first. An empty table gives an empty store.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = worker_encoder(tokenizer), TaskContext.get().partitionId()
        end, before, held, docs_held, ids_held = np.array([end_id], "<u4").tobytes(), 0, 0, [], []
        for batch in batches:
            for low in range(0, batch.num_rows, 256):
                some = batch.slice(low, 256)
                for doc, ids in zip(some.column(0).to_pylist(), encoder.encode([t or "" for t in some.column(1).to_pylist()])):
                    docs_held.append(doc)
                    ids_held.append(ids + end)
                    held += len(ids) // 4 + 1
                    if held >= BLOCK_IDS:
                        yield _block(part, before, docs_held, ids_held)
                        before, held, docs_held, ids_held = before + held, 0, [], []
        if held:
            yield _block(part, before, docs_held, ids_held)

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    kinds = {pa.int32(): "int", pa.int64(): "long", pa.binary(): "binary", pa.list_(pa.int64()): "array<long>"}
    ordered.mapInArrow(encode, ", ".join(f"{f.name} {kinds[f.type]}" for f in _BLOCK)).write.parquet(path)


def _placed_blocks(spark: SparkSession, path: str) -> DataFrame:
    """The blocks of a store, with the number of ids in all partitions before theirs as ``first``."""
    blocks = spark.read.parquet(path)
    totals = blocks.groupBy("part").agg(F.sum("n_ids").alias("n")).orderBy("part").collect()
    starts = np.cumsum([0, *(r["n"] for r in totals)]).tolist()
    first = spark.createDataFrame([(r["part"], s) for r, s in zip(totals, starts)], "part int, first long")
    return blocks.join(F.broadcast(first), "part")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, ids) of a store: ids as little-endian unsigned 32-bit integers.

    ``start`` counts the ids of all documents before. Only one total per
    written partition is added up across the store.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                rules = np.frombuffer(row["rules"], "<u4").reshape(-1, 2)
                ids = expand(np.frombuffer(row["symbols"], "<u4"), rules, row["base"]).astype("<u4").tobytes()
                ends = np.cumsum(np.frombuffer(row["doc_sizes"], "<i8"))
                begins = np.concatenate(([0], ends[:-1]))
                cut = [ids[4 * a : 4 * b] for a, b in zip(begins.tolist(), ends.tolist())]
                columns = [
                    pa.array(row["doc_ids"], pa.int64()),
                    pa.array(begins + row["first"] + row["before"]),
                    pa.array(cut, pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "ids"])

    return _placed_blocks(spark, path).mapInArrow(decode, "doc_id long, start long, ids binary")


def _read_pieces(blocks: DataFrame, pieces: Callable[[dict, np.ndarray], Iterable[tuple[int | None, int, int]]]) -> DataFrame:
    """(doc_id, start, ids) of the pieces (doc_id, start, stop) that ``pieces`` names in each block.

    ``pieces`` gets a block and where its documents end.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                symbols, rules = np.frombuffer(row["symbols"], "<u4"), np.frombuffer(row["rules"], "<u4").reshape(-1, 2)
                lengths, base = np.frombuffer(row["rule_lengths"], "<i8"), row["base"]
                ends, at = symbol_ends(symbols, lengths, base), row["first"] + row["before"]
                for doc, a, b in pieces(row, np.cumsum(np.frombuffer(row["doc_sizes"], "<i8"))):
                    ids = decode_range(symbols, rules, lengths, base, a, b, ends).astype("<u4").tobytes()
                    columns = [pa.array([doc], pa.int64()), pa.array([at + a], pa.int64()), pa.array([ids], pa.binary())]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "ids"])

    return blocks.mapInArrow(decode, "doc_id long, start long, ids binary")


def read_some(spark: SparkSession, path: str, doc_ids: Iterable[int]) -> DataFrame:
    """The rows of `read_tokens` for some documents, decoding nothing else."""
    wanted = frozenset(doc_ids)

    def pieces(row: dict, ends: np.ndarray) -> Iterator[tuple[int | None, int, int]]:
        for doc, a, b in zip(row["doc_ids"], [0, *ends.tolist()], ends.tolist()):
            if doc in wanted:
                yield doc, a, b

    held = F.arrays_overlap("doc_ids", F.array(*map(F.lit, sorted(wanted))).cast("array<bigint>"))
    return _read_pieces(_placed_blocks(spark, path).filter(held), pieces)


def read_range(spark: SparkSession, path: str, start: int, stop: int) -> DataFrame:
    """The ids ``start`` to ``stop`` of a store, decoding nothing else.

    Gives (doc_id, start, ids) as `read_tokens` does, with the first and last
    document cut to the range. Ids are counted from 0 over the whole store.
    """

    def pieces(row: dict, ends: np.ndarray) -> Iterator[tuple[int | None, int, int]]:
        at = row["first"] + row["before"]
        for doc, a, b in zip(row["doc_ids"], [0, *ends.tolist()], ends.tolist()):
            a, b = max(a, start - at), min(b, stop - at)
            if a < b:
                yield doc, a, b

    at = F.col("first") + F.col("before")
    return _read_pieces(_placed_blocks(spark, path).filter((at < stop) & (at + F.col("n_ids") > start)), pieces)


def document_tokens(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents' token ids to a new store and describe each document as read back.

    ``tokenizer`` defaults to ``byte_bpe_50k.json`` in the folder named by TOKENIZER_DIR.
    """
    path = new_run_dir(spark, "tokens")
    write_tokens(read_documents(spark, data_dir), path, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return read_tokens(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
