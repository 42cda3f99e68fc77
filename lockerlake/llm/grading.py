"""Quality grades by ordinal (cumulative-link) regression on hashed text features.

Rated documents teach one weight per hashed feature, shared by all grades, and
ordered thresholds between the grades:

    P(grade > k) = sigmoid(score - threshold_k)

A document's score then gives both its expected grade and the probability of
reaching a wanted grade, by which documents are selected.

The model is fitted on at most ``MAX_RATED`` rated documents, chosen by a hash
of their id. Every document is scored, over its whole text.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lockerlake.llm.common import WORD, read_documents, uniform
from lockerlake.sources.feeds import read_table

#: Rated documents used for the fit.
MAX_RATED = 10_000
BUCKETS = 1 << 18
STEPS = 200
#: Bytes of a word that stand for all its endings.
STEM = 5
#: Penalty on each weight's size, per rated document: rare, uninformative words keep weight 0.
L1 = 4e-4
#: Step size of the fit.
RATE = 0.2
#: Chance of a good grade from which a document is kept.
KEEP_FROM = 0.6

_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_MARKS = re.compile(rb"[!?#*$%&|<>~^=_+]+")
_UPPER = re.compile(rb"[A-Z]")


def _share(name: bytes, part: int, whole: int) -> bytes:
    """A feature for a share, in steps that are finer near zero."""
    return b"\0%s%d" % (name, min(12, int(4 * (12 * part / max(1, whole)) ** 0.5)))


def features(text: bytes | None) -> np.ndarray:
    """Distinct hash buckets of a text's words, their stems and the shares of marks, capitals and repeats.

    Stems are the first ``STEM`` bytes of longer words: they carry a word's
    weight over to its other endings.
    """
    text = text or b""
    words = _WORD.findall(text.lower())
    distinct = set(words)
    n = len(words)
    shape = [
        _share(b"marks", len(_MARKS.findall(text)), n),
        _share(b"upper", len(_UPPER.findall(text)), len(text)),
        _share(b"again", sum(map(bytes.__eq__, words, words[1:])), n),
        _share(b"distinct", len(distinct), n) if n > 200 else b"\0short",
    ]
    crc = zlib.crc32
    stems = {b"\1" + w[:STEM] for w in distinct if len(w) > STEM}
    found = np.fromiter((crc(w) for w in [*distinct, *stems, *shape]), np.int64)
    return np.unique(found & (BUCKETS - 1)).astype(np.int32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


@dataclass
class OrdinalModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def score(self, found: np.ndarray) -> float:
        return float(self.weights[found].sum())

    def tails(self, scores: np.ndarray) -> np.ndarray:
        """P(grade > k) for every score and threshold k."""
        return _sigmoid(np.asarray(scores)[:, None] - self.thresholds)


def fit_ordinal(rows: list[np.ndarray], grades: np.ndarray, steps: int = STEPS, l1: float = L1) -> OrdinalModel:
    """Fit weights and thresholds by proximal AdaGrad on the whole sample.

    Grades run from 0 without gaps in meaning; fewer than two distinct grades
    give a model without weights that always predicts the grade seen.
    """
    top = int(grades.max(initial=0))
    n = len(rows)
    above = np.array([(grades > k).mean() if n else 0.5 for k in range(top)]).clip(0.5 / (n + 1), 1 - 0.5 / (n + 1))
    model = OrdinalModel(np.zeros(BUCKETS), -np.log(above / (1 - above)))
    if not n or len(np.unique(grades)) < 2:
        return model
    used, column = np.unique(np.concatenate(rows), return_inverse=True)
    row = np.repeat(np.arange(n), [len(r) for r in rows])
    w, t = np.zeros(len(used)), model.thresholds.copy()
    seen_w, seen_t = np.full(len(used), 1e-8), np.full(top, 1e-8)
    padded_top = np.append(np.full(1, -np.inf), np.append(t, np.inf))
    for _ in range(steps):
        padded_top[1:-1] = t
        s = np.bincount(row, w[column], n)
        # P(grade) = sigmoid(s - lower threshold) - sigmoid(s - upper threshold)
        low, high = _sigmoid(s - padded_top[grades]), _sigmoid(s - padded_top[grades + 1])
        slope_low, slope_high = low * (1 - low), high * (1 - high)
        p = np.maximum(low - high, 1e-9)
        by_score = -(slope_low - slope_high) / p / n
        grad = np.bincount(column, by_score[row], len(used))
        by_cut = np.bincount(grades, slope_low / p, top + 1)[1:] - np.bincount(grades, slope_high / p, top + 1)[:-1]
        seen_w += grad**2
        seen_t += (by_cut / n) ** 2
        rate = RATE / np.sqrt(seen_w)
        w -= rate * grad
        w = np.sign(w) * np.maximum(np.abs(w) - rate * l1, 0)
        t = np.maximum.accumulate(t - 0.1 * by_cut / n / np.sqrt(seen_t))
    model.weights[used] = w
    model.thresholds = t
    return model


def fit_grades(rated: DataFrame, max_rated: int = MAX_RATED) -> OrdinalModel:
    """Fit on ``rated`` (``doc_id``, ``text``, ``grade``); rows without a grade are ignored."""
    rated = rated.filter("grade is not null")
    share = max_rated / max(1, rated.count())

    @F.pandas_udf("binary")
    def found(texts: pd.Series) -> pd.Series:
        return pd.Series([features(t).tobytes() for t in texts], dtype=object)

    sample = rated.filter(uniform("doc_id", seed=3) < share)
    rows = sample.select(found(F.col("text").cast("binary")).alias("f"), F.col("grade").cast("int")).collect()
    return fit_ordinal([np.frombuffer(r["f"], np.int32) for r in rows], np.array([r["grade"] for r in rows], np.int64))


def with_grades(docs: DataFrame, model: OrdinalModel, wanted: int, keep_from: float = KEEP_FROM) -> DataFrame:
    """``docs`` with ``expected_grade``, ``p_good`` = P(grade >= ``wanted``) and ``kept``.

    Null texts and texts without words are scored by their shape alone and
    never kept. Repeated rows are scored alike; an empty table gives an empty
    result. Input columns named like a result column are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("expected double, good double")
    def graded(texts: pd.Series) -> pd.DataFrame:
        tails = shared.value.tails(np.array([shared.value.score(features(t)) for t in texts]))
        good = tails[:, wanted - 1] if wanted <= tails.shape[1] else np.zeros(len(tails))
        return pd.DataFrame({"expected": tails.sum(axis=1), "good": good})

    return (
        docs.withColumn("_grade", graded(F.col("text").cast("binary")))
        .withColumns({"expected_grade": F.col("_grade.expected"), "p_good": F.col("_grade.good")})
        .withColumn("kept", (F.col("p_good") >= keep_from) & F.coalesce(F.col("text").rlike(WORD), F.lit(False)))
        .drop("_grade")
    )


#: Grades taken from the labels: 0 toxic, 1 poor, 2 good.
GOOD = 2


def grade_of_labels() -> Column:
    return F.when(F.col("toxic") == 1, 0).when(F.col("toxic") == 0, F.when(F.col("quality") == 1, GOOD).when(F.col("quality") == 0, 1))


def labelled_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> OrdinalModel:
    """The model fitted on the labelled documents among ``docs``."""
    labels = read_table(spark, data_dir, "labels").select("doc_id", grade_of_labels().alias("grade"))
    return fit_grades(docs.select("doc_id", "text").join(labels, "doc_id"))


def document_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade all documents with a model learned from the labelled ones.

    Gives per document its expected grade (0 toxic, 1 poor, 2 good), the
    probability that it is good, and whether that is enough to keep it.
    """
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    graded = with_grades(docs, labelled_model(spark, docs, data_dir), GOOD)
    return graded.select("doc_id", "expected_grade", "p_good", "kept")
