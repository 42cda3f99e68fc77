"""Quality rules as a short-circuit cascade of DataFrame expressions.

A document is dropped by the first rule it breaks, so the order of the rules
decides the cost but never the verdict. Each rule is timed on a sample, and the
rules that reject most per second go first.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lockerlake.llm.common import WORD, read_documents, stored, uniform

SAMPLE_ROWS = 2_000
BLANKS = r"[\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"
RUN = 3


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once per row."""
    return F.transform(F.array(value), body)[0]


def _or_zero(count: Column) -> Column:
    return F.coalesce(count, F.lit(0)).cast("long")


def repeated_words(words: str | Column) -> Column:
    """Words inside any run of three words that occurs twice or more in the array."""
    words = F.col(words) if isinstance(words, str) else words
    last = F.size(words) - RUN

    def keyed(i: Column) -> Column:
        return F.struct(F.xxhash64(*[words[i + k] for k in range(RUN)]).alias("run"), i.alias("at"))

    def places(runs: Column) -> Column:
        def repeated(x: Column, j: Column) -> Column:
            return (F.get(runs, j - 1)["run"].eqNullSafe(x["run"])) | (F.get(runs, j + 1)["run"].eqNullSafe(x["run"]))

        return F.sort_array(F.transform(F.filter(runs, repeated), lambda x: x["at"]))

    def covered(at: Column) -> Column:
        # Each run adds the words up to the next run's start, three at most.
        steps = F.transform(at, lambda x, j: F.least(F.lit(RUN), F.coalesce(F.get(at, j + 1) - x, F.lit(RUN))))
        return F.aggregate(steps, F.lit(0), lambda total, x: total + x)

    runs = F.sort_array(F.transform(F.sequence(F.lit(0), last), keyed))
    return F.when(last >= 1, _let(_let(runs, places), covered)).otherwise(0).cast("long")


def measures(text: str = "text") -> dict[str, Column]:
    """Counts the rules are stated in; all are 0 for a null text. ``_words`` must hold the text's words."""
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD))
    return {
        "n_words": F.size("_words").cast("long"),
        "word_chars": _or_zero(F.length(text) - F.regexp_count(text, F.lit(BLANKS))),
        "n_symbols": _or_zero(F.regexp_count(text, F.lit(SYMBOLS))),
        "n_dup_lines": _or_zero(_let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))),
        "n_repeat_words": repeated_words("_words"),
    }


def measured(docs: DataFrame) -> DataFrame:
    """``docs`` with the measures of their ``text``; columns of the same names are replaced."""
    words = F.coalesce(F.regexp_extract_all("text", F.lit(WORD), 0), F.array().cast("array<string>"))
    return docs.withColumn("_words", words).withColumns(measures()).drop("_words")


def too_short_or_repetitive() -> Column:
    """The base rule: fewer than 50 words, or over half the words in repeated runs."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


#: What makes a document unfit, stated on its text and measures.
RULES: dict[str, Callable[[], Column]] = {
    "symbols": lambda: F.col("n_symbols") > 0.25 * F.col("n_words"),
    "duplicate lines": lambda: F.col("n_dup_lines") > 2 + 0.3 * F.size(F.split("text", "\n")),
    "word length": lambda: ~F.col("word_chars").between(2 * F.col("n_words"), 20 * F.col("n_words")),
    "shouting": lambda: F.regexp_count("text", F.lit(r"\p{Lu}")) > 0.5 * F.col("word_chars"),
    "exclamations": lambda: F.regexp_count("text", F.lit(r"[!?]{2}")) > 0.1 * F.col("n_words"),
}


def by_rejection_per_cost(docs: DataFrame, rules: dict[str, Column], sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """Rule names, those first that reject most documents per second on a sample."""
    share = sample_rows / max(1, docs.count())
    sample = stored(docs.filter(uniform("doc_id", seed=7) < share).repartition(1), "rule-sample")

    def seconds(rule: Column) -> float:
        began = time.perf_counter()
        sample.select(rule).write.format("noop").mode("overwrite").save()
        return time.perf_counter() - began

    seconds(F.lit(True))
    rejected = sample.agg(*[F.count_if(rule).alias(name) for name, rule in rules.items()]).first()
    return sorted(rules, key=lambda name: -rejected[name] / seconds(rules[name]))


def passes_all(docs: DataFrame, rules: dict[str, Column]) -> Column:
    """True unless a rule holds; rules after the first that holds are not evaluated.

    A rule that is null for a document doesn't reject it.
    """
    verdict = F.when(F.lit(False), False)
    for name in by_rejection_per_cost(docs, rules):
        verdict = verdict.when(rules[name], False)
    return verdict.otherwise(True)


def judge(docs: DataFrame) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) with their measures, ``base_failed`` and ``kept``.

    Null and empty texts have no words and fail the base rule. Repeated rows
    are judged alike. An empty table gives an empty result. Input columns named
    like a result column are replaced.
    """
    rules = {name: rule() for name, rule in RULES.items()}
    verdict = passes_all(measured(docs), rules)
    out = measured(docs).withColumn("base_failed", too_short_or_repetitive())
    return out.withColumn("kept", F.when(F.col("base_failed"), False).otherwise(verdict))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure all documents and keep those that break no quality rule."""
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judge(read_documents(spark, data_dir).select("doc_id", "text")).select("doc_id", *names)
