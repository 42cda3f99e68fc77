"""Cutting a corpus into shards of near-equal bytes by sampled splitters.

Documents are ordered by a hash of their text, so equal texts lie side by side.
A sample in which a document's chance grows with its size gives the quantile
boundaries of many small ranges. Each range's exact size is then summed. In
ranges that came out overfull, a text whose copies alone exceed a range is set
apart, and the other texts are subdivided by their hash, so equal ones stay
together. The parts are dealt to the shards, largest first. Copies set apart
stay together too, unless even shards would then be out of reach; only then are
they subdivided by document id.

Only the sample, one row per part and the texts larger than a range reach the
driver. All are bounded by the parameters, whatever the corpus holds. Places in
a shard are counted in pieces of a fixed size, so no task sorts more as the
corpus grows.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lockerlake.llm.common import read_documents, stored, uniform

RANGES_PER_SHARD = 64
SAMPLES_PER_RANGE = 16
#: Bytes of records that are numbered in one go.
PIECE_BYTES = 128 << 20
#: Bytes a record takes besides its text.
RECORD_BYTES = 8


def record_size(text: str | Column) -> Column:
    """Bytes of a record: its text in UTF-8 (null: none) plus the record's own eight."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + F.lit(RECORD_BYTES)


def _splitters(docs: DataFrame, ranges: int, seed: int) -> np.ndarray:
    """Boundaries of about ``ranges`` ranges of equal bytes, from a size-weighted sample."""
    total = docs.agg(F.sum("_size")).first()[0]
    if not total:
        return np.empty(0, np.int64)
    wanted = F.col("_size") * F.lit(ranges * SAMPLES_PER_RANGE / total)
    drawn = docs.select("_place", F.floor(wanted + uniform("doc_id", "_place", seed=seed)).alias("n")).filter("n > 0")
    rows = drawn.groupBy("_place").agg(F.sum("n").alias("n")).collect()
    places = np.array([r["_place"] for r in rows], np.int64)
    order = np.argsort(places)
    filled = np.cumsum(np.array([r["n"] for r in rows], np.int64)[order])
    cuts = np.searchsorted(filled, np.arange(1, ranges) * (filled[-1] / ranges)) if len(rows) else []
    return np.unique(places[order][cuts])


def _filled(sizes: list[float], shards: int) -> float:
    """Bytes of the fullest shard once the parts are dealt, largest first."""
    heap = [0.0] * shards
    for size in sorted(sizes, reverse=True):
        heapq.heapreplace(heap, heap[0] + size)
    return max(heap)


def _largest_part(groups: list[int], shard: float, shards: int) -> float:
    """The most bytes that copies of a text may bring to a shard while small parts can still even the shards out."""
    most = shard
    while most > shard / RANGES_PER_SHARD:
        parts = [size / math.ceil(size / most) for size in groups for _ in range(math.ceil(size / most))]
        if _filled(parts, shards) <= shard:
            break
        most /= 2
    return most


def _subdivide(ranged: DataFrame, overfull: dict[int, int], fair: float, shards: int) -> tuple[DataFrame, DataFrame]:
    """How to cut the ``overfull`` ranges (range -> bytes) into parts of about ``fair`` bytes.

    Gives the parts of each range, and for each text larger than a range its
    own parts, which are numbered after those of the other texts.
    """
    large = []
    if overfull:
        texts = ranged.filter(F.col("_range").isin(list(overfull))).groupBy("_range", "_place").agg(F.sum("_size").alias("size"))
        large = sorted(texts.filter(F.col("size") > fair).collect())
    left = dict(overfull)
    for r in large:
        left[r["_range"]] -= r["size"]
    parts = {i: max(1, round(size / fair)) for i, size in left.items()}
    free, apart = dict(parts), []
    most = _largest_part([r["size"] for r in large], fair * RANGES_PER_SHARD, shards)
    for r in large:
        own = math.ceil(r["size"] / most)
        apart.append((r["_place"], free[r["_range"]], own))
        free[r["_range"]] += own
    spark = ranged.sparkSession
    return (
        spark.createDataFrame(list(parts.items()), "_range int, _parts int"),
        spark.createDataFrame(apart, "_place long, _first long, _own_parts long"),
    )


def _deal(cells: list, shards: int) -> list[tuple[int, int, int, int, int]]:
    """(range, part, shard, rows placed before it in its shard, pieces), largest cells first."""
    heap = [(0, s) for s in range(shards)]
    rows = [0] * shards
    dealt = []
    for c in sorted(cells, key=lambda c: (-c["size"], c["_range"], c["_part"])):
        filled, s = heapq.heappop(heap)
        dealt.append((c["_range"], c["_part"], s, rows[s], -(-c["size"] // PIECE_BYTES)))
        rows[s] += c["n"]
        heapq.heappush(heap, (filled + c["size"], s))
    return dealt


def shard_by_size(docs: DataFrame, shards: int = 24, seed: int = 9) -> DataFrame:
    """``docs`` with ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard).

    ``docs`` needs ``doc_id`` and ``text``. Equal texts share a shard unless
    their group is so large that shards would be uneven. Null and empty texts count as
    equal and take only the record's own bytes. Repeated rows each get a slot.
    An empty table gives an empty result; input columns named ``shard`` or
    ``slot`` are replaced. Reruns put every document in the same shard.
    """
    ranges = shards * RANGES_PER_SHARD
    keyed = docs.withColumn("_size", record_size("text")).withColumn("_place", F.xxhash64(F.coalesce("text", F.lit(""))))
    bounds = _splitters(keyed, ranges, seed)

    @F.pandas_udf("int")
    def range_of(place: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, place.to_numpy(), side="left").astype(np.int32))

    ranged = keyed.withColumn("_range", range_of("_place"))
    sizes = {r["_range"]: r["size"] for r in ranged.groupBy("_range").agg(F.sum("_size").alias("size")).collect()}
    fair = max(1.0, sum(sizes.values()) / ranges)
    split, apart = _subdivide(ranged, {i: size for i, size in sizes.items() if size > 2 * fair}, fair, shards)
    by_text = F.pmod(F.xxhash64(F.lit(seed), "_place"), F.coalesce("_parts", F.lit(1)).cast("long"))
    by_id = F.col("_first") + F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.col("_own_parts"))
    celled = ranged.join(F.broadcast(split), "_range", "left").join(F.broadcast(apart), "_place", "left")
    celled = celled.withColumn("_part", F.coalesce(by_id, by_text)).drop("_parts", "_first", "_own_parts")
    cells = celled.groupBy("_range", "_part").agg(F.sum("_size").alias("size"), F.count("*").alias("n")).collect()
    plan = docs.sparkSession.createDataFrame(_deal(cells, shards), "_range int, _part long, shard int, _before long, _pieces long")
    dealt = celled.drop("shard", "slot").join(F.broadcast(plan), ["_range", "_part"])
    dealt = dealt.withColumn("_piece", F.pmod(F.xxhash64(F.lit(seed + 1), "_place", "doc_id"), F.col("_pieces")))
    piece = ["_range", "_part", "_piece"]
    counts = dealt.groupBy(*piece).agg(F.count("*").alias("_n"))
    earlier = Window.partitionBy("_range", "_part").orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(*piece, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_earlier"))
    # The merge join takes the rows as the window has dealt and sorted them.
    return (
        dealt.withColumn("_row", F.row_number().over(Window.partitionBy(*piece).orderBy("_place", "doc_id")))
        .join(counts.hint("merge"), piece)
        .withColumn("slot", F.col("_before") + F.col("_earlier") + F.col("_row") - 1)
        .drop(*piece, "_place", "_size", "_row", "_before", "_pieces", "_earlier")
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put all documents into 24 shards of near-equal bytes.

    Gives per document its size, the CRC-32 of its text, its shard and its slot
    there. ``grown_shard`` is null: under this law a further shard changes the
    place of many documents.
    """
    docs = read_documents(spark, data_dir).select(
        "doc_id",
        "text",
        record_size("text").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
    )
    return shard_by_size(docs).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
