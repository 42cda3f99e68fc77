"""Removing passages of words that already occur earlier in the corpus.

A word goes when a window of 20 consecutive words covers it whose words also
start earlier: in a document with a smaller id, or further up in the same one.

Windows are compared in buckets. A window's bucket is its minimiser, the run of
four words in it with the smallest hash, so equal windows meet in one bucket,
and consecutive windows with the same minimiser travel there as one string.

1. Minimisers are counted. Text whose minimisers occur once in the corpus has
   no repeated window and never travels.
2. The strings of all other windows are grouped, so that copies of a passage
   are combined before they are sent. Only a string's first place matters: all
   its windows at later places are repeats.
3. The distinct strings of a bucket are cut into windows again, which are
   sorted, word by word, to find each window's first place.

A minimiser that a very large number of places share would fill one bucket. Its
windows travel one by one instead, each as a bucket of its own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lockerlake.llm.common import read_documents, stored
from lockerlake.llm.repeats import NO_ID, Chunk, Powers, _mixed, spread

LENGTH = 20
#: Words of a minimiser.
RUN = 4
#: Places that share a minimiser from which on its windows travel one by one.
HOT_PLACES = 20_000
#: Bytes of text handled at a time; longer texts are cut into so many words.
CHUNK = 2 << 20
PIECE = 1 << 18

_BLANK = np.zeros(256, bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True


class Words:
    """Some texts as one array of bytes, in which one blank follows each word.

    Word ``i`` starts at ``start[i]`` and text ``t`` has the words from ``first[t]`` to ``first[t + 1]``.
    """

    def __init__(self, texts: list[bytes]):
        raw = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
        blank = _BLANK[raw]
        last = np.flatnonzero(~blank[:-1] & blank[1:])
        keep = ~blank
        keep[last + 1] = True
        self.data = np.where(blank, np.uint8(0x20), raw)[keep]
        self.start = np.concatenate(([0], np.flatnonzero(self.data == 0x20) + 1))
        text_end = np.cumsum([len(t) + 1 for t in texts])
        self.first = np.concatenate(([0], np.searchsorted(last, text_end)))

    def __len__(self) -> int:
        return len(self.start) - 1

    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1, dtype=np.int32), np.diff(self.first))

    def strings(self, word: np.ndarray, n_words: np.ndarray) -> pa.Array:
        """The given runs of words as binary values, joined by blanks."""
        begin, size = self.start[word], self.start[word + n_words] - self.start[word] - 1
        offsets = np.concatenate(([0], np.cumsum(size))).astype(np.int32)
        data = self.data[spread(begin, size)]
        return pa.Array.from_buffers(pa.binary(), len(word), [None, pa.py_buffer(offsets), pa.py_buffer(data)])

    def shared_runs(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(minimiser, first word, windows, places) of each run of windows that share a minimiser.

        In a text that repeats itself at short distance, a run holds its minimiser at several places.
        """
        text, powers, found = self.text_of(), Powers(), []
        # Only a text that is alone here can have more than a piece's words, so every text is always cut alike.
        step = PIECE if len(self.first) == 2 else max(1, len(self))
        for at in range(0, max(1, len(self) - length + 1), step):
            end = min(len(self), at + step + length - 1)
            n = end - at - length + 1
            if n <= 0:
                continue
            chunk = Chunk([self.data[self.start[at] : self.start[end]].tobytes()], powers)
            own = self.start[at : end + 1] - self.start[at]
            word = chunk.hashes(own[:-1], own[1:])
            runs = word[: len(word) - RUN + 1]
            for k in range(1, RUN):
                runs = _mixed(runs + word[k : len(word) - RUN + 1 + k] * np.uint64(2 * k + 1))
            least, width, wanted = runs, 1, length - RUN + 1
            while 2 * width <= wanted:
                least, width = np.minimum(least[:-width], least[width:]), 2 * width
            least = np.minimum(least[:n], least[wanted - width :][:n])
            inside = text[at : at + n] == text[at + length - 1 : end]
            new = np.ones(n, bool)
            new[1:] = (least[1:] != least[:-1]) | (text[at + 1 : at + n] != text[at : at + n - 1]) | (inside[1:] != inside[:-1])
            first = np.flatnonzero(new)
            windows = np.diff(np.append(first, n))[inside[first]]
            first = first[inside[first]]
            reach = windows + wanted - 1
            same = runs[spread(first, reach)] == np.repeat(least[first], reach)
            places = np.add.reduceat(same, np.cumsum(reach) - reach, dtype=np.int64) if len(first) else first
            found.append((least[first].view(np.int64), first + at, windows, places))
        none = np.empty(0, np.int64)
        return tuple(map(np.concatenate, zip(*found))) if found else (none, none, none, none)

    def travelling(self, repeated: np.ndarray, hot: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(bucket, first word, windows) of the runs with a minimiser in ``repeated``, those in ``hot`` window by window."""
        key, first, windows, _ = self.shared_runs(length)
        single, whole = np.isin(key, hot), np.isin(key, repeated)
        alone = spread(first[single], windows[single])
        words = np.concatenate((first[whole], alone))
        # A window that travels alone needs no bucket: its whole string tells it apart.
        return np.concatenate((key[whole], np.zeros(len(alone), np.int64))), words, np.concatenate((windows[whole], np.ones(len(alone), np.int64)))


def _texts(frames: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Words]]:
    """Rows with their words, about ``CHUNK`` bytes of text at a time; a longer text comes alone."""
    for frame in frames:
        texts = frame.column("text")
        sizes = np.diff(np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1])
        first = total = 0
        for i, size in enumerate(sizes.tolist()):
            if total and total + size > CHUNK:
                yield frame.slice(first, i - first), Words([t or b"" for t in texts[first:i].to_pylist()])
                first, total = i, 0
            total += size
        if len(frame):
            yield frame.slice(first), Words([t or b"" for t in texts[first:].to_pylist()])


def _minimisers(frames: Iterable[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """(minimiser, doc, places) of each text."""
    for rows, words in _texts(frames):
        key, first, _, times = words.shared_runs(length)
        text = np.searchsorted(words.first, first, "right") - 1
        order = np.lexsort((key, text))
        key, text, times = key[order], text[order], times[order]
        new = np.flatnonzero(np.concatenate(([True], (key[1:] != key[:-1]) | (text[1:] != text[:-1])))) if len(key) else first
        docs = rows.column("doc").to_numpy()[text[new]]
        places = np.add.reduceat(times, new).astype(np.int32) if len(new) else new.astype(np.int32)
        yield pa.record_batch([pa.array(key[new]), pa.array(docs), pa.array(places)], ["minimiser", "doc", "places"])


def _flat(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False)


def _send(frames: Iterable[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """(bucket, string, doc, at) of every run of windows that may occur elsewhere."""
    for rows, words in _texts(frames):
        bucket, first, windows = words.travelling(_flat(rows.column("repeated")), _flat(rows.column("hot")), length)
        text = np.searchsorted(words.first, first, "right") - 1
        docs, at = rows.column("doc").to_numpy()[text], (first - words.first[text]).astype(np.int32)
        strings = words.strings(first, windows + length - 1)
        yield pa.record_batch([pa.array(bucket), strings, pa.array(docs), pa.array(at)], ["bucket", "string", "doc", "at"])


def window_numbers(words: Words, length: int) -> np.ndarray:
    """A number for the window at each word that equals another's just when all their words are equal."""
    offsets = pa.py_buffer(words.start.astype(np.int32))
    each = pa.Array.from_buffers(pa.binary(), len(words), [None, offsets, pa.py_buffer(words.data)])
    number, width = each.dictionary_encode().indices.to_numpy().astype(np.int64), 1
    while width < length:
        step = min(width, length - width)
        both = number[:-step] * (number.max(initial=0) + 1) + number[step:]
        number, width = np.unique(both, return_inverse=True)[1], width + step
    return number


def _compare(rows: pa.Table, length: int) -> pa.RecordBatch:
    """The strings' first places with the windows that occur earlier, from whole buckets of distinct strings."""
    strings = rows["string"].combine_chunks()
    words = Words(strings.to_pylist())
    docs, at = rows["doc"].to_numpy(), rows["at"].to_numpy().astype(np.int64)
    windows = np.diff(words.first) - length + 1
    place = spread(words.first[:-1], windows)
    number = window_numbers(words, length)[place]
    doc, at_word = np.repeat(docs, windows), spread(at, windows)
    order = np.lexsort((at_word, doc, number))
    new = np.concatenate(([True], number[order][1:] != number[order][:-1]))
    first = np.empty(len(order), np.int64)
    first[order] = order[np.flatnonzero(new)][np.cumsum(new) - 1]
    earlier = ((doc != doc[first]) | (at_word != at_word[first])).astype(np.uint8)
    offsets = pa.py_buffer(np.concatenate(([0], np.cumsum(windows))).astype(np.int32))
    hits = pa.Array.from_buffers(pa.binary(), len(rows), [None, offsets, pa.py_buffer(earlier)])
    return pa.record_batch([rows["doc"].combine_chunks(), rows["at"].combine_chunks(), strings_hash(words), hits], _FIRST)


_FIRST = ["doc", "at", "print", "hits"]


def strings_hash(words: Words) -> pa.Array:
    """A hash of each text of ``words``."""
    chunk = Chunk([words.data.tobytes()], Powers())
    return pa.array(chunk.hashes(words.start[words.first[:-1]], words.start[words.first[1:]]).view(np.int64))


def _first_places(frames: Iterable[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Compares bucket by bucket; rows come sorted by bucket."""
    held: list[pa.RecordBatch] = []
    for frame in frames:
        if not len(frame):
            continue
        bucket = frame.column("bucket").to_numpy()
        # The last bucket may go on in the next batch. Windows that travel alone are distinct already.
        done = int(np.searchsorted(bucket, bucket[-1])) if bucket[-1] else len(frame)
        if done:
            yield _compare(pa.Table.from_batches([*held, frame.slice(0, done)]), length)
            held = []
        if done < len(frame):
            held.append(frame.slice(done))
    if held:
        yield _compare(pa.Table.from_batches(held), length)


def _cut(frames: Iterable[pa.RecordBatch], length: int, text: bool) -> Iterator[pa.RecordBatch]:
    """What is left of each text."""
    for rows, words in _texts(frames):
        bucket, first, windows = words.travelling(_flat(rows.column("repeated")), _flat(rows.column("hot")), length)
        row = np.searchsorted(words.first, first, "right") - 1
        chunk = Chunk([words.data.tobytes()], Powers()) if len(first) else None
        prints = chunk.hashes(words.start[first], words.start[first + windows + length - 1]).view(np.int64) if chunk else first
        known = {
            (i, r["at"], r["print"]): r["hits"] for i, found in enumerate(rows.column("firsts").to_pylist()) for r in found or ()
        }
        ranges = []
        places = zip(row.tolist(), (first - words.first[row]).tolist(), prints.tolist())
        for place, begin, n in zip(places, first.tolist(), windows.tolist()):
            hits = known.get(place)
            if hits is None:
                ranges.append((begin, begin + n + length - 1))
            elif 1 in hits:
                ranges += [(begin + i, begin + i + length) for i, hit in enumerate(hits) if hit]
        begin, end = np.array(ranges, np.int64).reshape(-1, 2).T
        step = np.bincount(begin, minlength=len(words) + 1) - np.bincount(end, minlength=len(words) + 1)
        gone = np.cumsum(step)[:-1] > 0
        kept = words.data[~np.repeat(gone, np.diff(words.start))].tobytes()
        size = np.where(gone, 0, np.diff(words.start))
        size_to = np.concatenate(([0], np.cumsum(size)))[words.first]
        gone_to = np.concatenate(([0], np.cumsum(gone)))[words.first]
        left = [kept[a : max(a, b - 1)] for a, b in zip(size_to[:-1].tolist(), size_to[1:].tolist())]
        yield pa.record_batch(
            [
                rows.column("doc"),
                pa.array(np.diff(words.first), pa.int64()),
                pa.array(np.diff(gone_to), pa.int64()),
                pa.array([hashlib.sha256(x).hexdigest() for x in left]),
                pa.array(left if text else [None] * len(left), pa.binary()),
            ],
            ["doc", "n_words", "n_removed", "kept_sha256", "kept"],
        )


def cut_repeated_words(docs: DataFrame, length: int = LENGTH, text: bool = True, hot_places: int = HOT_PLACES) -> DataFrame:
    """What is left of each text once windows of ``length`` words that occur earlier are cut.

    Gives per row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``n_words``,
    ``n_removed``, ``kept_sha256`` and, with ``text``, the words left, joined by
    one blank, as ``kept``. Windows are judged on the input texts. Null and
    empty texts, and texts under ``length`` words, lose nothing.

    Rows that share a ``doc_id`` are ordered by where in their text a window
    starts; equal windows at the same place all stay, so repeated rows keep the
    same words. Rows without a ``doc_id`` count as one document after all
    others. Other columns are ignored. No rows give no rows.
    """
    if length <= RUN:
        raise ValueError(f"a window must have more than {RUN} words")
    doc = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc")
    docs = docs.select(doc, F.col("text").cast("binary").alias("text"))
    found = stored(docs.mapInArrow(partial(_minimisers, length=length), "minimiser long, doc long, places int"), "minimisers")
    counts = found.groupBy("minimiser").agg(F.sum("places").alias("total")).filter("total > 1")
    shared = found.join(stored(counts, "shared-minimisers"), "minimiser").groupBy("doc")
    is_hot = F.col("total") > hot_places
    shared = shared.agg(
        F.collect_list(F.when(~is_hot, F.col("minimiser"))).alias("repeated"),
        F.collect_list(F.when(is_hot, F.col("minimiser"))).alias("hot"),
    )
    strings = docs.join(shared, "doc").mapInArrow(partial(_send, length=length), "bucket long, string binary, doc long, at int")
    distinct = strings.groupBy("bucket", "string").agg(F.min(F.struct("doc", "at")).alias("first")).select("bucket", "string", "first.*")
    # Windows that travel alone share bucket 0 but need not meet.
    by_bucket = distinct.repartition(F.when(F.col("bucket") == 0, F.xxhash64("string")).otherwise(F.col("bucket")))
    first_places = by_bucket.sortWithinPartitions("bucket").mapInArrow(
        partial(_first_places, length=length), "doc long, at int, print long, hits binary"
    )
    firsts = first_places.groupBy("doc").agg(F.collect_list(F.struct("at", "print", "hits")).alias("firsts"))
    cut = docs.join(shared, "doc", "left").join(firsts, "doc", "left").mapInArrow(
        partial(_cut, length=length, text=text), "doc long, n_words long, n_removed long, kept_sha256 string, kept binary"
    )
    return cut.select(F.nullif("doc", F.lit(NO_ID)).alias("doc_id"), "n_words", "n_removed", "kept_sha256", "kept")


def document_word_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut every 20-word passage that occurs earlier in the corpus from all documents, and digest what is left."""
    return cut_repeated_words(read_documents(spark, data_dir), text=False).drop("kept")
