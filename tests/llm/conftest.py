"""Small documents that the tests make up, odd ones among them."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, row string, _at int, key string, shard int"


def made_up_text(seed: int, words: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghiklmnoprstuvw", k=rng.randint(2, 9))) for _ in range(words)).capitalize() + "."


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """Nulls in every column, empty and very long texts, equal texts, repeated rows and ids."""
    texts = {1: made_up_text(1), 2: made_up_text(1).upper(), 3: None, 4: "", 5: " \n\t ", 6: made_up_text(6, 30_000), 7: "Ünï ©️ 🙂 \x00 x", 8: "123 456", 9: made_up_text(9), 10: "a"}
    rows = [(i, t, "en" if i % 2 else None, f"s{i % 3}" if i != 7 else None) for i, t in texts.items()]
    rows += [rows[8], rows[8], (9, made_up_text(99), "de", "s1"), (None, made_up_text(9), None, None), (None, None, None, None), (-5, made_up_text(1), "en", "s0")]
    return rows


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    """The odd rows, with extra columns whose names operators might use themselves."""
    return spark.createDataFrame([(*r, "x", None, "k", 1) for r in odd_rows], SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
