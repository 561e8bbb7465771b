"""Spelling variants against a comparison of all words; all words are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from vitrina.llm import jobs, spelling


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)):] == b[at + 1:]


def wanted_variants(counts: dict[str, int], ratio: int = 5) -> dict[str, tuple]:
    forms, rows = {}, {}
    for word, n in counts.items():
        near = sorted((-m, other) for other, m in counts.items() if one_edit_apart(word, other))
        common = near and -near[0][0] >= ratio * n
        forms[word] = near[0][1] if common else None
        rows[word] = n, len(near), -near[0][0] if common else None
    for word, row in rows.items():
        root = word
        while forms[root]:
            root = forms[root]
        rows[word] = (forms[word], root, *row)
    return rows


@pytest.fixture(scope="module")
def counts():
    draw = random.Random(11)
    found = {}
    for _ in range(60):
        word = "".join(draw.choice("abcdeéÿ") for _ in range(draw.randint(6, 9)))
        for n in (3000, 400, 400, 20, 5):  # a chain of edits, each rarer than the last
            found.setdefault(word, n)
            at = draw.randrange(len(word))
            word = draw.choice([word[:at] + word[at + 1:], word[:at] + "x" + word[at:], word[:at] + "y" + word[at + 1:]])
    long = "".join(draw.choice("abcdefgh") for _ in range(3000))
    return found | {long: 50, long[:1500] + long[1501:]: 7, "a" * 400: 9, "a" * 401: 90}


def test_variants_equal_a_comparison_of_all_words(spark, counts, monkeypatch):
    monkeypatch.setattr(spelling, "SLICE_KEYS", 1 << 12)
    table = spark.createDataFrame([(w, n, "x") for w, n in counts.items()] + [(None, 5, "x"), ("absent", None, "x")], "word string, n long, form string")
    found = {r["word"]: tuple(r)[1:] for r in spelling.spelling_variants(table).collect()}
    assert found == wanted_variants(counts)
    assert any(row[0] and row[0] != row[1] for row in found.values())  # some forms have forms of their own


def test_neighbourhood_keys_are_those_of_the_edited_words():
    draw = np.random.default_rng(12)
    for length in (1, 2, 7):
        word = draw.integers(1, spelling.SYMBOLS + 1, length).tolist()
        edits = {tuple(word)}
        for at in range(length + 1):
            for symbol in range(1, spelling.SYMBOLS + 1):
                edits |= {(*word[:at], symbol, *word[at:])} | ({(*word[:at], symbol, *word[at + 1:]), (*word[:at], *word[at + 1:])} if at < length else set())
        keys = {sum(s * pow(spelling.BASE, i, 1 << 64) for i, s in enumerate(edit)) % (1 << 64) for edit in edits}
        assert {int(k) for _, part in spelling.neighbourhood(np.array([word])) for k in part} == keys


def test_words_of_texts(spark):
    texts = ["Über-Größe's ÀB×c 12x", None, "", "no\nline_end", "ﬁ Ωmega"]
    found = spelling.words_of(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    upper = str.maketrans(spelling.UPPER, spelling.UPPER.lower())
    assert Counter(map(tuple, found)) == Counter((i, w) for i, text in enumerate(texts) for w in re.findall("[A-Za-zÀ-ÿ]+", (text or "").translate(upper)))


def test_rare_and_short_words_do_not_count(spark):
    words = [("letter",)] * 25 + [("lettre",)] * 5 + [("leter",)] * 9 + [("lettr",)] * 9 + [("leetter",)] * 5 + [("lettter",)] * 4 + [(None,)] * 9
    found = jobs.group_spellings(spark.createDataFrame(words, "word string")).collect()
    assert {tuple(r) for r in found} == {("letter", None, "letter", 25, 1, None), ("leetter", "letter", "letter", 5, 1, 25), ("lettre", None, "lettre", 5, 0, None)}
    assert jobs.group_spellings(spark.createDataFrame([], "word string")).count() == 0
    with pytest.raises(ValueError):
        spelling.spelling_variants(spark.createDataFrame([], "word string, n long"), 1)
