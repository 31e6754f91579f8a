"""Small tables that the tests of the corpus operators share; all texts are made up."""

from __future__ import annotations

import os
import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, code long, line string, nth int, size int"


@pytest.fixture(scope="session")
def tokenizers() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """Nulls, blank and long texts, copies and repeated rows, with columns named like internal ones."""
    random.seed(4)
    words = ["".join(random.choices("abcdefghij", k=random.randint(2, 7))) for _ in range(300)]
    prose = [" ".join(random.choices(words, k=random.randint(1, 60))) for _ in range(60)]
    texts = [None, "", "   ", "\n\n", "one", "Zwölf Boxkämpfer\tjagen\r\nViktor", *prose, *prose[:8],
             "\n".join(prose), " ".join(prose * 40), "... 12 !!", prose[3].upper()]
    rows = [(i, t, "en" if i % 5 else None, None if i % 7 == 0 else f"s{i % 4}", len(t or ""), i, "x", 1, None)
            for i, t in enumerate(texts)]
    return rows + [rows[9], rows[9]]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
