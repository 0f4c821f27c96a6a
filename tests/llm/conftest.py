"""Small made-up corpora, odd rows included."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, task int, number long, slice string, score string"


def sentence(seed: int, words: int) -> str:
    """Made-up words, the same for the same seed."""
    source = random.Random(seed)
    return " ".join("".join(source.choices("abdeinorst", k=source.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """doc_id and text: nulls, empty and very long texts, repeated rows and ids, white space, several scripts."""
    texts = [None, "", " ", "\n\n \t", "...", "a", "é", sentence(1, 40), sentence(1, 40), sentence(2, 20_000), "x" * 30_000,
             "It's  the 1st\r\nline!\u00a0 'll do\u3000so  ", "Ωμέγα ΑΣ. 漢字かな \U0001F642\U0001F642 e\u0301", "x\x1cy !\x1c z",
             "<|endoftext|> is text", sentence(3, 300)]
    rows = list(enumerate(texts, start=5))
    return [*rows, rows[7], rows[1], (None, "no id"), (None, None), (7, "an id again"), (-3, sentence(3, 300) + " more")]


@pytest.fixture(scope="session")
def odd_documents(spark, odd_rows):
    """The odd rows with further columns whose names operators use themselves."""
    return spark.createDataFrame([(i, text, 1, 2, "s", "t") for i, text in odd_rows], SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
