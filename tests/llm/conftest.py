"""Small documents for the operator tests. All texts are made up."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string"
LETTERS = {"en": "the of and to in is that it for was".split(), "de": "der die und in den von zu das mit sich".split()}


def sentence(rng: random.Random, lang: str, n: int) -> str:
    stems = {"en": ["work", "light", "house", "river"], "de": ["schlag", "burg", "wald", "zeit"]}[lang]
    return " ".join(rng.choice(LETTERS[lang]) if rng.random() < 0.5 else rng.choice(stems) + str(rng.choice(LETTERS[lang])) for _ in range(n))


@pytest.fixture(scope="session")
def rows():
    rng = random.Random(5)
    out = []
    for i in range(60):
        lang = "de" if i % 3 == 0 else "en"
        out.append((i, sentence(rng, lang, rng.randint(1, 120)), lang, f"s{i % 4}"))
    out += [(100 + i, out[7][1], "en", "s0") for i in range(12)]  # copies
    out += [(200 + i, out[8][1] + f" end{i}\n" + out[9][1], "en", None) for i in range(6)]  # near copies, no source
    out += [(300, None, None, None), (301, "", "en", "s1"), (302, " \n\t ", "en", "s1"), (303, "12 — 34", None, "s9")]
    out += [(304, "ümlaut   double  blanks \n \n" + "x" * 400, "de", "s2"), (305, "a " * 5000, "en", "s2")]
    return out


@pytest.fixture(scope="session")
def docs(spark, rows):
    """Odd rows included, dealt over several partitions."""
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="session")
def none(spark):
    return spark.createDataFrame([], SCHEMA)
