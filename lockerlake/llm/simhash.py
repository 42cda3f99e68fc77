"""SimHash near-duplicates, with pivot distance tables to discard pairs.

Each document gets a 64-bit fingerprint of its word shingles. Fingerprints that
differ in at most four bits agree on at least two of six bit blocks, so only
fingerprints that share two blocks are ever brought together. Within such a
bucket, the Hamming distances to a few reference fingerprints are computed
first. By the triangle inequality, two fingerprints whose distances to any
reference differ by more than the limit cannot be linked; only the survivors
are compared bit by bit.

Copies are grouped by fingerprint before any search, and a bucket yields at
most one link per fingerprint and cluster, not all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lockerlake.llm.common import read_documents, stored
from lockerlake.llm.components import connected_components

SHINGLE = 4
MAX_BITS = 4
SEED = 42
#: Buckets up to this size are compared by sliding the bucket along itself.
SMALL_BUCKET = 24
#: Reference fingerprints whose distances form the pivot table.
PIVOTS = np.random.default_rng(64).integers(0, 1 << 63, 12, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: bytes | None, shingle: int = SHINGLE) -> int:
    """SimHash of a UTF-8 text: bit i is set when it is set in over half the shingle hashes."""
    words = text.lower().split() if text else []
    if not words:
        return 0
    joined, k = b" ".join(words), min(shingle, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    spans = zip(starts[: len(words) - k + 1].tolist(), ends[k - 1 :].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in spans), np.uint64, len(words) - k + 1)
    octets = hashes.view(np.uint8).reshape(-1, 8)
    set_bits = np.concatenate([np.bincount(octets[:, j], minlength=256) @ _BITS for j in range(8)])
    return int(np.packbits(2 * set_bits > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprint_of(text: str | Column, shingle: int = SHINGLE) -> Column:
    """The fingerprint as a bigint with the same bits; 0 for texts without words."""

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))

    return hashed((F.col(text) if isinstance(text, str) else text).cast("binary"))


def block_masks(max_bits: int) -> list[int]:
    """Masks of which at least one keeps equal bits for any two fingerprints within ``max_bits``."""
    edges = np.linspace(0, 64, max_bits + 3).round().astype(int)
    blocks = [((1 << int(b)) - 1) ^ ((1 << int(a)) - 1) for a, b in zip(edges, edges[1:])]
    return [a | b for a, b in combinations(blocks, 2)]


def _pairs(prints: np.ndarray, table: np.ndarray, i: np.ndarray, j: np.ndarray, limit: int) -> np.ndarray:
    """Which of the pairs (i, j) are linked: discarded by the pivot table, then verified."""
    near = np.flatnonzero(np.abs(table[i] - table[j]).max(axis=1, initial=0) <= limit)
    return near[np.bitwise_count(prints[i[near]] ^ prints[j[near]]) <= limit]


def distance_table(prints: np.ndarray) -> np.ndarray:
    return np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int8)


class _Sets:
    """Union-find over cluster leaders."""

    def __init__(self) -> None:
        self.up: dict[int, int] = {}

    def root(self, x: int) -> int:
        self.up.setdefault(x, x)
        while self.up[x] != x:
            self.up[x] = x = self.up[self.up[x]]
        return x

    def join(self, a: int, b: int) -> bool:
        a, b = self.root(a), self.root(b)
        self.up[a] = b
        return a != b


def link_bucket(prints: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (i, j) that connect everything a large bucket's full pair list would connect.

    Leaders are picked until every fingerprint is within ``limit`` of one.
    Members hang on their leader. Clusters still apart are then compared member
    by member, as far as the distances to the leader and the pivot table allow.
    """
    n, table, sets = len(prints), distance_table(prints), _Sets()
    leader = np.full(n, -1)
    left, right, order = [], [], []
    while len(open_ := np.flatnonzero(leader < 0)):
        c = int(open_[0])
        near = np.flatnonzero(np.bitwise_count(prints ^ prints[c]) <= limit)
        joined = np.unique(leader[near][leader[near] >= 0])
        new = near[leader[near] < 0]
        leader[new] = c
        order.append(c)
        left.append(np.full(len(near), c))
        right.append(near)
        for other in joined.tolist():
            sets.join(c, other)
    sizes = np.bincount(leader, minlength=n)
    for c in (c for c in order if sizes[c] > 1):
        members = np.flatnonzero(leader == c)
        reach = np.bitwise_count(prints ^ prints[c]) <= 2 * limit
        apart = np.array([sets.root(x) for x in order])
        apart = np.isin(leader, np.array(order)[apart != sets.root(c)])
        for m in members.tolist() if (others := np.flatnonzero(reach & apart & (sizes[leader] > 1))).size else ():
            hit = others[_pairs(prints, table, np.full(len(others), m), others, limit)]
            for x in hit.tolist():
                if sets.join(c, int(leader[x])):
                    left.append(np.array([m]))
                    right.append(np.array([x]))
    return np.concatenate(left), np.concatenate(right)


def _links(bucket: np.ndarray, prints: np.ndarray, nodes: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between nodes of equal bucket; rows come sorted by bucket."""
    starts = np.flatnonzero(np.concatenate(([True], bucket[1:] != bucket[:-1])))
    sizes = np.diff(np.append(starts, len(bucket)))
    keep = np.repeat((sizes > 1) & (sizes <= SMALL_BUCKET), sizes)
    b, p, v = bucket[keep], prints[keep], nodes[keep]
    table, out = distance_table(p), []
    for step in range(1, SMALL_BUCKET):
        i = np.flatnonzero(b[step:] == b[:-step]) if step < len(b) else np.empty(0, int)
        if not len(i):
            break
        hit = i[_pairs(p, table, i, i + step, limit)]
        out.append((v[hit], v[hit + step]))
    for start, size in zip(starts[sizes > SMALL_BUCKET].tolist(), sizes[sizes > SMALL_BUCKET].tolist()):
        i, j = link_bucket(prints[start : start + size], limit)
        out.append((nodes[start + i], nodes[start + j]))
    a, b = (np.concatenate([x[k] for x in out]) if out else np.empty(0, np.int64) for k in (0, 1))
    return a[a != b], b[a != b]


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) between the nodes of ``prints`` (distinct ``print``, ``node``) within ``max_bits``.

    The links connect exactly the nodes that all pairs within the distance connect.
    """
    keys = [F.xxhash64(F.lit(i), F.col("print").bitwiseAND(F.lit(np.uint64(m).astype(np.int64).item()))) for i, m in enumerate(block_masks(max_bits))]
    placed = prints.select(F.explode(F.array(*keys)).alias("bucket"), "print", "node")
    placed = placed.repartition("bucket").sortWithinPartitions("bucket", "print")
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.empty(0, np.int64)] * 3
        for batch in batches:
            new = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            if not len(new[0]):
                continue
            held = [np.concatenate(x) for x in zip(held, new)]
            # The last bucket may go on in the next batch.
            done = int(np.searchsorted(held[0], held[0][-1]))
            if done:
                a, b = _links(held[0][:done], held[1][:done].view(np.uint64), held[2][:done], max_bits)
                held = [x[done:] for x in held]
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], schema=schema)
        if len(held[0]):
            a, b = _links(held[0], held[1].view(np.uint64), held[2], max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], schema=schema)

    return placed.mapInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, print, component_id) for every row of ``docs`` (``doc_id``, ``text``).

    ``component_id`` is the smallest ``doc_id`` reachable over links of at most
    ``max_bits`` differing bits, the document itself included. Texts without
    words (null, empty, blank) have fingerprint 0 and are linked like any
    other. Repeated rows give repeated results. Rows without a ``doc_id`` link
    nothing; they take the component of documents with their fingerprint, else
    null. An empty table gives no rows.
    """
    hashed = stored(docs.select("doc_id", fingerprint_of("text", shingle).alias("print")), "fingerprints")
    prints = stored(hashed.groupBy("print").agg(F.min("doc_id").alias("node")).filter("node IS NOT NULL"), "prints")
    found = connected_components(near_links(prints, max_bits))
    labels = prints.join(found, "node", "left").select("print", F.coalesce("component", "node").alias("component_id"))
    return hashed.join(labels, "print", "left").select("doc_id", "print", "component_id")


def one_of_each(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with only one row of each group of near-duplicates, that of the smallest ``doc_id``.

    Of rows that repeat this ``doc_id``, the one with the smallest fingerprint
    and text is kept. Rows without a ``doc_id`` are dropped if a document has
    their fingerprint; of the others, one row per fingerprint is kept.
    """
    groups = near_duplicates(docs, shingle, max_bits)
    lone = F.col("doc_id").isNull() & F.col("component_id").isNull()
    chosen = F.min(F.when(lone | (F.col("doc_id") == F.col("component_id")), F.col("print"))).alias("_print")
    rows = groups.groupBy("doc_id", F.when(lone, F.col("print")).alias("_lone")).agg(F.count("*").alias("_rows"), chosen)
    kept = stored(rows.filter("_print IS NOT NULL").select(F.col("doc_id").alias("_kept_id"), "_print", "_rows"), "kept")
    # The ids kept grow with the corpus, so they are never broadcast: each text moves once, at every size.
    single = docs.join(kept.filter("_rows = 1").hint("merge"), F.col("doc_id") == F.col("_kept_id"), "left_semi")
    unclear = kept.filter("_rows > 1 OR _kept_id IS NULL")
    if unclear.isEmpty():
        return single
    # Only rows that their id doesn't tell apart are hashed again.
    same_id = F.col("doc_id").eqNullSafe(F.col("_kept_id"))
    hashed = docs.join(unclear.select("_kept_id").distinct(), same_id, "left_semi").withColumn("_own_print", fingerprint_of("text", shingle))
    found = hashed.join(unclear, same_id & (F.col("_own_print") == F.col("_print")), "left_semi")
    row = F.min_by(F.struct(*docs.columns), F.coalesce("text", F.lit(""))).alias("_row")
    return single.unionByName(found.groupBy("doc_id", "_own_print").agg(row).select("_row.*"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint all documents and group those linked at four or fewer differing bits."""
    found = near_duplicates(read_documents(spark, data_dir))
    return found.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
