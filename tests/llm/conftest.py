"""Made-up texts for the text operators, with the odd rows every one must bear."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, length int, row string"


@pytest.fixture(scope="session")
def odd_texts() -> list[tuple[int | None, str | None]]:
    """Nulls, empty and blank texts, repeats, very long texts and odd characters."""
    chance = random.Random(4)
    words = [("".join(chance.choice("aeioustrn") for _ in range(chance.randint(1, 9))))
             for _ in range(400)]
    prose = [" ".join(chance.choices(words, k=chance.randint(3, 300))) + "." for _ in range(60)]
    odd = [None, "", " ", "\n\t ", "x", "This.", "Ünï cödé ▁ 日本語 🎉 İ", "a" * 50_000,
           "the end " * 9_000, "\x00 nul", "Under the MIT License. under the mit license",
           "<|endoftext|> and <s> are plain text", prose[0], prose[0], prose[1] + " more"]
    return [(None, "no id"), (7, "same id"), (7, "same id"),
            *((10 + i, t) for i, t in enumerate([*prose, *odd]))]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """Those texts as documents, with columns whose names operators use too."""
    rows = [(i, t, None, "s", None if t is None else len(t), 1, "r") for i, t in odd_texts]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
