"""Language identification of whole texts, with spans for mixed-language ones.

Training counts byte trigrams and scripts per language over every labelled
text. A word's script first narrows the candidate languages; its trigrams then
score each of them. Viterbi over the words, with a penalty for every switch,
labels the spans. Where no run of words gains enough by switching, the best
single language is already the optimum, and the word-by-word search is skipped.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lockerlake.llm.common import read_documents

BUCKETS = 1 << 16
#: Log-likelihood a run of words must gain for a change of language to pay.
SWITCH = 20.0
#: Share of a language's words from which a script counts as its own.
SCRIPT_SHARE = 0.01
#: Log-likelihood taken from languages that don't use a word's script.
FOREIGN = 50.0
#: Bytes of text worked on at a time.
CHUNK = 1 << 20
UNKNOWN = "und"

#: Scripts by the first byte of their UTF-8 characters; Latin is 1, digits and marks are 0.
_SCRIPT_STARTS = [
    (0xC3, 0xCA, 1),  # Latin with marks
    (0xCD, 0xCF, 2),  # Greek
    (0xD0, 0xD4, 3),  # Cyrillic
    (0xD5, 0xD6, 4),  # Armenian, Hebrew
    (0xD7, 0xD7, 4),  # Hebrew
    (0xD8, 0xDD, 5),  # Arabic, Syriac
    (0xE0, 0xE0, 6),  # Indic scripts, Thai
    (0xE1, 0xE1, 7),  # Georgian, Ethiopic, Khmer, Latin additions
    (0xE3, 0xE9, 8),  # Kana, Han
    (0xEA, 0xED, 9),  # Hangul
    (0xF0, 0xF4, 10),  # beyond the basic plane
]
SCRIPTS = 11


def _tables() -> tuple[bytes, np.ndarray]:
    """Bytes with capitals lowered and all but letters blank; the script of each byte."""
    plain, script = bytearray(b" " * 128 + bytes(range(128, 256))), np.zeros(256, np.int8)
    for b in range(ord("a"), ord("z") + 1):
        plain[b] = plain[b - 32] = b
        script[b] = 1
    for first, last, kind in _SCRIPT_STARTS:
        script[first : last + 1] = kind
    return bytes(plain), script


_PLAIN, _SCRIPT = _tables()


@dataclass
class Words:
    """Words of several texts in one array: bytes, word bounds, scripts, and the text of each word."""

    at: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    scripts: np.ndarray
    text: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes]) -> Words:
        at = np.frombuffer(b" " + b" ".join(texts).translate(_PLAIN) + b"  ", np.uint8)
        letter = (at != 32).astype(np.int8)
        edges = np.diff(letter)
        starts, ends = np.flatnonzero(edges == 1) + 1, np.flatnonzero(edges == -1) + 1
        scripts = np.maximum.reduceat(_SCRIPT[at], starts) if len(starts) else np.empty(0, np.int8)
        begins = np.cumsum([1, *(len(t) + 1 for t in texts[:-1])])
        return cls(at, starts, ends, scripts, np.searchsorted(begins, starts, side="right") - 1)

    def trigrams(self) -> np.ndarray:
        """Hash bucket of the three bytes from each position on."""
        a = self.at.astype(np.uint32)
        return ((a[:-2] + (a[1:-1] << 8) + (a[2:] << 16)) * np.uint32(2654435761) >> np.uint32(16)).astype(np.int32)


def chunks(texts: list[bytes]) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive texts of about ``CHUNK`` bytes together, with the index of the first."""
    first, held, size = 0, [], 0
    for i, t in enumerate(texts):
        if held and size + len(t) > CHUNK:
            yield first, held
            first, held, size = i, [], 0
        held.append(t)
        size += len(t)
    if held:
        yield first, held


@dataclass
class LanguageModel:
    languages: list[str]
    trigram: np.ndarray  # log-probability by language and bucket
    foreign: np.ndarray  # what each language loses by script

    @classmethod
    def of_counts(cls, counts: dict[str, np.ndarray]) -> LanguageModel:
        languages = sorted(counts)
        both = np.array([counts[x] for x in languages], np.float64).reshape(len(languages), BUCKETS + SCRIPTS)
        grams, scripts = both[:, :BUCKETS] + 0.1, both[:, BUCKETS:]
        used = scripts >= SCRIPT_SHARE * np.maximum(1, scripts.sum(axis=1, keepdims=True))
        used |= ~used.any(axis=0)  # a script that no language uses excludes none
        used[:, 0] = True
        trigram = np.log(grams / grams.sum(axis=1, keepdims=True)).astype(np.float32)
        return cls(languages, trigram, np.where(used, 0.0, -FOREIGN))

    def word_scores(self, words: Words) -> np.ndarray:
        grams, out = words.trigrams(), np.empty((len(self.languages), len(words.starts)))
        for k, table in enumerate(self.trigram):
            total = np.concatenate(([0.0], np.cumsum(table[grams], dtype=np.float64)))
            out[k] = total[words.ends - 1] - total[words.starts - 1] + self.foreign[k][words.scripts]
        return out

    def label(self, texts: list[bytes]) -> list[list[tuple[int, int]]]:
        """For each text its spans (language index, words), in order."""
        out: list[list[tuple[int, int]]] = [[] for _ in texts]
        words = Words.of(texts)
        if not len(words.starts):
            return out
        scores = self.word_scores(words)
        firsts = np.flatnonzero(np.diff(words.text, prepend=-1))
        bounds = np.append(firsts, len(words.text))
        best = np.add.reduceat(scores, firsts, axis=1).argmax(axis=0)
        own = np.repeat(best, np.diff(bounds))
        base = scores[own, np.arange(len(own))]
        # Runs are summed per text: a step down at each text's start makes the running minimum begin anew.
        step = np.repeat(np.arange(len(firsts)), np.diff(bounds)) * -1e9
        gain = np.zeros(len(firsts))
        for row in scores:
            after = np.cumsum(row - base)
            before = np.concatenate(([0.0], after[:-1]))
            gain = np.maximum(gain, np.maximum.reduceat(after - (np.minimum.accumulate(before + step) - step), firsts))
        for k, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
            # With no run gaining over half the penalty, any path with switches loses to the single language.
            single = gain[k] <= SWITCH / 2
            out[words.text[a]] = [(int(best[k]), b - a)] if single else viterbi(scores[:, a:b])
        return out


def viterbi(scores: np.ndarray, switch: float = SWITCH) -> list[tuple[int, int]]:
    """Spans (row, length) of the best path through the columns, where each change of row costs ``switch``."""
    total, came = scores[:, 0].copy(), np.zeros(scores.shape, np.int16)
    stay = np.arange(len(scores))
    for i in range(1, scores.shape[1]):
        top = int(total.argmax())
        moved = total[top] - switch > total
        came[:, i] = np.where(moved, top, stay)
        total = np.where(moved, total[top] - switch, total) + scores[:, i]
    row, spans = int(total.argmax()), []
    for i in range(scores.shape[1] - 1, -1, -1):
        if spans and spans[-1][0] == row:
            spans[-1][1] += 1
        else:
            spans.append([row, 1])
        row = int(came[row, i])
    return [(a, n) for a, n in reversed(spans)]


_COUNTS = "lang string, part int, counts binary"
_COUNTS_ARROW = pa.schema([("lang", pa.string()), ("part", pa.int32()), ("counts", pa.binary())])


def _summed(counts: DataFrame, *keys: str) -> DataFrame:
    """Count vectors added up by key, one at a time as they stream in."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[tuple, np.ndarray] = {}
        for batch in batches:
            for lang, part, found in zip(*(c.to_pylist() for c in batch.columns)):
                total = totals.setdefault((lang, part if "part" in keys else 0), np.zeros(BUCKETS + SCRIPTS, np.int64))
                total += np.frombuffer(found, np.int64)
        yield pa.RecordBatch.from_pylist(
            [{"lang": a, "part": b, "counts": t.tobytes()} for (a, b), t in totals.items()], schema=_COUNTS_ARROW
        )

    return counts.repartition(*keys).mapInArrow(add, _COUNTS)


def learn_languages(labelled: DataFrame) -> LanguageModel:
    """Learn from every row of ``labelled`` (``text``, ``lang``); rows with a null in either are ignored.

    Each task adds up its own texts, so one vector per task and language is
    shuffled, and one per language reaches the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        part = 0
        for batch in batches:
            frame = batch.to_pandas()
            part = int(frame["part"].iloc[0]) if len(frame) else part
            for lang, own in frame.groupby("lang")["text"]:
                total = totals.setdefault(lang, np.zeros(BUCKETS + SCRIPTS, np.int64))
                for _, texts in chunks(list(own)):
                    words = Words.of(texts)
                    total[:BUCKETS] += np.bincount(words.trigrams(), minlength=BUCKETS)
                    total[BUCKETS:] += np.bincount(words.scripts, minlength=SCRIPTS)
        yield pa.RecordBatch.from_pylist(
            [{"lang": a, "part": part, "counts": t.tobytes()} for a, t in totals.items()], schema=_COUNTS_ARROW
        )

    rows = labelled.filter("text is not null and lang is not null").select(
        "lang", F.col("text").cast("binary").alias("text"), (F.spark_partition_id() % 64).alias("part")
    )
    found = _summed(_summed(rows.mapInArrow(count, _COUNTS), "lang", "part"), "lang").collect()
    return LanguageModel.of_counts({r["lang"]: np.frombuffer(r["counts"], np.int64) for r in found})


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``lang_spans`` (runs of words and their language).

    ``lang_pred`` is the language of most words and ``score`` its share of
    them. Texts that are null or hold no letter, and all texts under a model
    without languages, are ``und`` with score 0. Repeated rows are labelled
    alike; an empty table gives an empty result. Input columns named like a
    result column are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double, spans array<struct<lang:string,words:int>>")
    def labelled(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for _, some in chunks([t or b"" for t in texts]):
            names = shared.value.languages
            for spans in shared.value.label(some) if names else [[] for _ in some]:
                votes = np.bincount([a for a, _ in spans], [n for _, n in spans], len(names)) if spans else np.zeros(1)
                top = int(votes.argmax())
                named = [{"lang": names[a], "words": n} for a, n in spans]
                rows.append((names[top] if spans else UNKNOWN, votes[top] / max(1.0, votes.sum()), named))
        return pd.DataFrame(rows, columns=["lang", "score", "spans"])

    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    found = docs.withColumn("_found", labelled(F.when(has_letter, F.col("text")).cast("binary")))
    return found.withColumns(
        {"lang_pred": F.col("_found.lang"), "score": F.col("_found.score"), "lang_spans": F.col("_found.spans")}
    ).drop("_found")


#: One document in this many is held out of training.
FOLDS = 5


def is_held_out(doc_id: str | Column = "doc_id") -> Column:
    return F.crc32((F.col(doc_id) if isinstance(doc_id, str) else doc_id).cast("string").cast("binary")) % FOLDS == 0


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model learned from four fifths of them."""
    docs = read_documents(spark, data_dir).select("doc_id", "text", "lang").withColumn("held_out", is_held_out())
    model = learn_languages(docs.filter(~F.col("held_out")))
    return identify(docs.select("doc_id", "held_out", "text"), model).select("doc_id", "held_out", "lang_pred", "score", "lang_spans")


def letters_of_words(text: str | Column) -> Column:
    """The text in lower case with one blank between words and nothing in a word but its letters.

    Words end at Unicode white space, so those with a letter are exactly the
    words that the model sees; the others vanish.
    """
    spaced = F.regexp_replace(F.lower(text), r"\p{IsWhite_Space}+", " ")
    return F.regexp_replace(spaced, r"[^\p{L} ]+", "")


def words_by_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, language, words, document_words``: each document's words by the language of their passage.

    A word is a run of characters other than white space that holds a letter.
    Documents without words give no row. ``model`` must have learned from
    ``letters_of_words``.
    """
    spans = F.col("lang_spans")

    def total(of: Column) -> Column:
        return F.aggregate(of, F.lit(0).cast("long"), lambda n, span: n + span["words"])

    def counted(language: Column) -> Column:
        own = F.filter(spans, lambda span: span["lang"] == language)
        return F.struct(language.alias("language"), total(own).alias("words"))

    found = identify(docs.select("doc_id", letters_of_words("text").alias("text")), model)
    languages = F.array_distinct(F.transform(spans, lambda span: span["lang"]))
    return found.select("doc_id", total(spans).alias("document_words"), F.inline(F.transform(languages, counted))).select(
        "doc_id", "language", "words", "document_words"
    )


def document_words_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document are in each language, learned from the documents' main languages."""
    docs = read_documents(spark, data_dir)
    return words_by_language(docs, learn_languages(docs.select("lang", letters_of_words("text").alias("text"))))
