"""Ranked search: the best documents for each of many queries, in one pass.

A document's score for a query is the sum of what its words are worth in that
document. Queries share words, so the sums share parts:

- words that the same queries hold equally often are added up once, for all;
- of the parts left, the pair that most queries share becomes a part of its own,
  until no two queries share a pair. Each part is a node that adds up two others.

Every batch of documents gets the parts' sums once, in the nodes' order, and
each query adds up the few that it is left with.

Queries are taken in blocks of bounded size. Each task keeps the best documents
that it has seen for each query, so only those are sent on.
"""

from __future__ import annotations

import heapq
import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lockerlake.llm.common import Numbering, read_documents, stored
from lockerlake.llm.decontaminate import words_of
from lockerlake.llm.repeats import NO_ID
from lockerlake.sources.feeds import read_table

TOP = 20
#: Bytes of query text searched for in one pass over the documents.
BLOCK_BYTES = 512 << 10
#: Bytes of text split into words at a time.
CHUNK = 4 << 20
#: Partial sums held at a time.
CELLS = 4 << 20

_GAP = re.compile(rb"[^0-9A-Za-z\x80-\xff]")


class SharedSums:
    """How to add up the words of many queries with shared parts.

    ``group`` has the part that each word belongs to. Node ``first_node + i``
    is the sum of the two nodes ``pairs[i]``; the nodes before are groups times
    a factor, ``scaled``. ``queries`` lists the nodes that each query adds up.
    """

    def __init__(self, queries: list[list[int]], n_words: int):
        holders = defaultdict(list)
        for q, words in enumerate(queries):
            for word, times in Counter(words).items():
                holders[word].append((q, times))
        groups, scaled, left = Numbering(), Numbering(), [set() for _ in queries]
        self.group = np.zeros(n_words, np.int64)
        for word, held_by in holders.items():
            own = self.group[word] = groups[tuple(held_by)]
            for q, times in held_by:
                left[q].add(scaled[own, times])
        self.n_groups, self.scaled = len(groups), np.array(list(scaled), np.int64).reshape(-1, 2)
        self.first_node = len(scaled)
        self.pairs = self._shared_pairs(left)
        self.queries = [np.array(sorted(nodes), np.int64) for nodes in left]

    def _shared_pairs(self, left: list[set[int]]) -> list[tuple[int, int]]:
        """Replaces the pair that most queries have by a new node, again and again."""
        having = defaultdict(set)
        for q, nodes in enumerate(left):
            for pair in combinations(sorted(nodes), 2):
                having[pair].add(q)
        queue = [(-len(found), pair) for pair, found in having.items() if len(found) > 1]
        heapq.heapify(queue)
        pairs = []
        while queue:
            count, pair = heapq.heappop(queue)
            found = having[pair]
            if len(found) != -count:  # some queries have lost the pair since
                if len(found) > 1:
                    heapq.heappush(queue, (-len(found), pair))
                continue
            new, changed = self.first_node + len(pairs), set()
            pairs.append(pair)
            for q in list(found):
                left[q] -= set(pair)
                for node in left[q]:
                    for old in pair:
                        having[min(old, node), max(old, node)].discard(q)
                    having[node, new].add(q)
                    changed.add((node, new))
                left[q].add(new)
            del having[pair]
            for other in changed:
                if len(having[other]) > 1:
                    heapq.heappush(queue, (-len(having[other]), other))
        return pairs

    def scores(self, word: np.ndarray, doc: np.ndarray, worth: np.ndarray, n_docs: int) -> np.ndarray:
        """queries x documents, from what each (word, document) is worth."""
        # Whole numbers far below 2^53, so sums of doubles are exact.
        cells = np.bincount(self.group[word] * n_docs + doc, worth, self.n_groups * n_docs).astype(np.int64)
        nodes = np.empty((self.first_node + len(self.pairs), n_docs), np.int64)
        np.multiply(cells.reshape(-1, n_docs)[self.scaled[:, 0]], self.scaled[:, 1:], out=nodes[: self.first_node])
        for at, (a, b) in enumerate(self.pairs, self.first_node):
            np.add(nodes[a], nodes[b], out=nodes[at])
        return np.array([nodes[own].sum(axis=0) for own in self.queries])


def _pieces(text: bytes) -> Iterator[bytes]:
    """A text in pieces of bounded size that cut no word, but for a longer word."""
    at = 0
    while at < len(text):
        gap = _GAP.search(text, at + CHUNK)
        end = gap.start() if gap else len(text)
        yield text[at:end]
        at = end


def _postings(frames: Iterable[pa.RecordBatch], vocabulary) -> Iterator[pa.RecordBatch]:
    """(doc, n, words, times): the words of the vocabulary that each document holds."""
    number = vocabulary.value.get
    for frame in frames:
        sizes, words, times = [], [], []
        for text in frame.column("text"):
            n, found = 0, np.zeros(0, np.int64)
            for piece in _pieces(text.as_py() or b""):
                own = words_of(piece)
                n += len(own)
                own = np.fromiter(map(number, own, repeat(-1)), np.int64, len(own))
                found = np.concatenate((found, own[own >= 0]))
            distinct, counts = np.unique(found, return_counts=True)
            sizes.append(n)
            words.append(distinct)
            times.append(counts)
        start = pa.array(np.concatenate(([0], np.cumsum([len(w) for w in words]))).astype(np.int32))
        lists = [pa.ListArray.from_arrays(start, pa.array(np.concatenate(x or [found]).astype(np.int32))) for x in (words, times)]
        yield pa.record_batch([frame.column("doc"), pa.array(sizes, pa.int64()), *lists], ["doc", "n", "words", "times"])


def _best(query: np.ndarray, doc: np.ndarray, score: np.ndarray, top: int) -> np.ndarray:
    """The rows with each query's highest scores, smaller documents first among equals."""
    order = np.lexsort((doc, -score, query))
    start = np.searchsorted(query[order], query[order])
    return order[np.arange(len(order)) - start < top]


def _search(frames: Iterable[pa.RecordBatch], plan, top: int) -> Iterator[pa.RecordBatch]:
    """(query, doc, score): the best documents of this task for each query."""
    sums, weights, n_docs, n_words = plan.value
    step = max(1, CELLS // (sums.first_node + len(sums.pairs) + sums.n_groups + 1))
    best = [np.empty(0, np.int64)] * 3
    enough = np.ones(len(sums.queries), np.int64)
    for frame in frames:
        for part in (frame.slice(i, step) for i in range(0, len(frame), step)):
            docs, n, words, times = part.columns
            size = words.value_lengths().to_numpy()
            word, tf = (x.flatten().to_numpy().astype(np.int64) for x in (words, times))
            doc = np.repeat(np.arange(len(part)), size)
            length = 75 + 25 * n.to_numpy() * n_docs // n_words
            worth = weights[word] * (1_000_000_000 * tf // (1000 * tf + 12 * length[doc]))
            scores = sums.scores(word, doc, worth, len(part))
            query, at = np.nonzero(scores >= enough[:, None])
            found = query, docs.to_numpy()[at], scores[query, at]
            best = [np.concatenate(x) for x in zip(best, found)]
            kept = _best(*best, top)
            best = [x[kept] for x in best]
            count = np.bincount(best[0], minlength=len(enough))
            last = np.cumsum(count) - 1
            enough = np.where(count == top, best[2][np.maximum(last, 0)] if len(best[2]) else 1, 1)
    if len(best[0]):
        yield pa.record_batch([pa.array(x) for x in best], ["query", "doc", "score"])


def rank_documents(docs: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """(item_id, rank, doc_id, score) of each query's ``top`` documents with a score above 0.

    ``docs`` needs ``doc_id`` and ``text``, ``queries`` needs ``item_id`` and
    ``text``. Rare words are worth more, and so are words that a document
    repeats, the more so the shorter it is; a word repeated in the query counts
    each time. Equal scores are ranked by ascending ``doc_id``, null last.

    Equal queries are searched once. Different texts with the same ``item_id``
    are one query with the words of all. Null and empty texts have no words:
    such a query has no result. Repeated documents each take a rank. Other
    columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc"), F.col("text").cast("binary").alias("text"))
    texts = queries.select("item_id", F.col("text").cast("binary").alias("text")).filter("text IS NOT NULL").distinct()
    size = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks, found = 1 + size // BLOCK_BYTES, None
    for b in range(blocks):
        own = texts.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == b)
        ranked = _rank_block(spark, docs, own, top)
        found = ranked if found is None else found.unionByName(ranked)
    return found


def _rank_block(spark: SparkSession, docs: DataFrame, texts: DataFrame, top: int) -> DataFrame:
    by_item = defaultdict(list)
    for item, text in texts.collect():
        by_item[item] += words_of(text)
    number = Numbering()
    queries = [[number[w] for w in words] for words in by_item.values()]
    vocabulary = spark.sparkContext.broadcast(dict(number))
    postings = docs.mapInArrow(partial(_postings, vocabulary=vocabulary), "doc long, n long, words array<int>, times array<int>")
    postings = stored(postings, "postings")
    n_docs, n_words = postings.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    # One row per word of the queries.
    held = np.zeros(len(number), np.int64)
    for word, count in postings.select(F.explode("words").alias("word")).groupBy("word").count().collect():
        held[word] = count
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in held.tolist()], np.int64)
    plan = spark.sparkContext.broadcast((SharedSums(queries, len(number)), weights, n_docs, max(1, n_words or 0)))
    best = postings.filter("size(words) > 0").mapInArrow(partial(_search, plan=plan, top=top), "query long, doc long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc")
    best = best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    names = spark.createDataFrame(
        [(q, item) for q, item in enumerate(by_item)], f"query long, item_id {texts.schema['item_id'].dataType.simpleString()}"
    )
    return best.join(F.broadcast(names), "query").select("item_id", "rank", F.nullif("doc", F.lit(NO_ID)).alias("doc_id"), "score")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 documents that match each benchmark item best."""
    return rank_documents(read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))
