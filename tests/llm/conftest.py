"""Rows that the text tests share."""

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def make_text(rng, n, vocabulary=400):
    return "".join(f"w{rng.randrange(vocabulary)}" + rng.choice("    \n") for _ in range(n)).strip()


@pytest.fixture(scope="session")
def odd_rows():
    """Documents made up for the tests: nulls, blanks, ties, copies and a long text."""
    rng = random.Random(5)
    base = make_text(rng, 120)
    rows = [(i, make_text(rng, rng.randrange(5, 200)), "en", f"s{i % 3}") for i in range(40)]
    rows += [(100, None, None, None), (101, "", "en", "s0"), (102, " \t\n ", None, "s1"),
             (103, base, "en", "s1"), (104, base, "en", "s1"), (105, base + " tail", None, None),
             (106, make_text(rng, 20_000, 5000), "en", "s2"), (107, "é\u00a0ß \x00 x", "de", ""),
             (108, "a b c d e f g h " * 50, "en", "s0"), (108, "a b c d e f g h " * 50, "en", "s0")]
    return [r + (len(r[1] or ""),) for r in rows]


@pytest.fixture()
def docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA).repartition(3)
