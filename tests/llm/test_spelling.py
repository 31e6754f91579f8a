"""Spelling variants against a comparison of all pairs; all words are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tidewater.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def expected(uses: Counter, least_length: int = 7, ratio: int = 10) -> dict:
    n = {w: c for w, c in uses.items() if w is not None and len(w) >= least_length and c >= 2}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-n[v], v), default=None)
        form[w] = best if best is not None and n[best] >= ratio * n[w] else None
    found = {}
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        found[w] = (form[w], root, n[w], len(near[w]), n[form[w]] if form[w] else None)
    return found


def variants(spark, uses: Counter, **settings) -> dict:
    rows = [(w, "clash") for w, c in uses.items() for _ in range(c)]
    found = spelling.variants(spark.createDataFrame(rows, "word string, n string"), **settings).collect()
    assert len(found) == len({r.word for r in found})
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in found}


@pytest.fixture(scope="module")
def uses() -> Counter:
    """Words with few different letters, so that halves repeat and many words are near each other."""
    draw = random.Random(5)
    words = ["".join(draw.choices("abé", k=draw.randint(5, 10))) for _ in range(700)]
    uses = Counter({w: draw.choice([1, 2, 2, 3, 20, 20, 250]) for w in words})
    return uses | Counter({"a" * 7: 2, "a" * 8: 20, "a" * 9: 200, "a" * 10: 2000, "é" * 3000: 2, "é" * 3001: 30, None: 4, "": 3})


def test_variants_equal_a_comparison_of_all_pairs(spark, uses):
    want = expected(uses)
    assert variants(spark, uses) == want
    assert want["a" * 7][:2] == ("a" * 8, "a" * 10)


def test_groups_beyond_one_part_lose_no_pair(spark, uses, monkeypatch):
    monkeypatch.setattr(spelling, "PART", 7)
    monkeypatch.setattr(spelling, "BLOCK", 10)
    monkeypatch.setattr(spelling, "TASK", 300)
    assert variants(spark, uses, ratio=3) == expected(uses, ratio=3)


def test_words_are_whole_runs_of_letters(spark, odd_docs, odd_rows, no_docs):
    text = "ABCDEFGÀé'xyzxyzx99ÄÄÄÄÄÄÄ short×÷×÷×"
    docs = odd_docs.select("doc_id", "text", "n_chars").union(spark.createDataFrame([(99, text, 1), (None, text, 1)], "a long, b string, c long"))
    found = Counter((r.doc_id, r.word) for r in spelling.words(docs, least_length=7).collect())
    want = Counter()
    for doc_id, text in [(r[0], r[1]) for r in odd_rows] + [(99, text), (None, text)]:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            if len(run) >= 7:
                want[doc_id, re.sub("[A-Z]+", lambda m: m[0].lower(), run)] += 1
    assert found == want and (99, "abcdefgÀé") in want
    assert spelling.variants(spelling.words(no_docs)).count() == 0
