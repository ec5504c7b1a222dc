"""Spelling variants against a comparison of all words."""

import collections
import random
import re

import pytest

from tests.conftest import rows
from weft.llm import spelling


def near(one, two):
    if len(one) == len(two):
        return sum(a != b for a, b in zip(one, two)) == 1
    one, two = sorted((one, two), key=len)
    return len(two) == len(one) + 1 and any(two[:k] + two[k + 1 :] == one for k in range(len(two)))


def expected(texts, ratio=5):
    found = collections.Counter(w.translate({c: c + 32 for c in range(65, 91)}) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in found.items() if len(w) >= 6 and n >= 5}
    beside = {w: [v for v in counts if near(w, v)] for w in counts}
    forms = {}
    for word, others in beside.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        if best and counts[best] >= ratio * counts[word]:
            forms[word] = best

    def root(word):
        return root(forms[word]) if word in forms else word

    return [(w, forms.get(w), root(w), n, len(beside[w]), counts.get(forms.get(w))) for w, n in counts.items()]


# Made up: chains of ever commoner forms, ties, equal letters in a row, capitals beyond A-Z.
TEXTS = [
    None,
    "",
    "tomorow " * 5 + "Tomorrow " * 26 + "tomorrows " * 140 + "tomorrowss " * 701,
    "aaaaaa " * 5 + "aaaaaaa " * 30 + "aaaaaab " * 30 + "baaaaaa " * 5,
    "Élodie élodie elodie, " * 6 + "short " * 50 + "x" * 20_000,
    ("z" * 3000 + " ") * 5 + ("z" * 2999 + "y ") * 25,
]


def test_variants_of_odd_texts(spark):
    docs = spark.createDataFrame([(t, 1) for t in TEXTS], "text string, n int")
    assert rows(spelling.spelling_variants(docs)) == rows(spark.createDataFrame(expected(TEXTS), "a string, b string, c string, d bigint, e bigint, f bigint"))
    assert spelling.spelling_variants(docs.limit(0)).count() == 0


@pytest.mark.parametrize("part_words", [5000, 20])
def test_variants_of_many_similar_words(spark, monkeypatch, part_words):
    monkeypatch.setattr(spelling, "PART_WORDS", part_words)  # 20: parts are halved again and again
    draw = random.Random(8)
    texts = [" ".join("".join(draw.choices("ab", [3, 1], k=draw.randint(5, 10))) for _ in range(4000)) for _ in range(3)]
    got = spelling.spelling_variants(spark.createDataFrame([(t,) for t in texts], "text string"))
    assert {tuple(r) for r in got.collect()} == set(expected(texts))


def test_a_state_is_stored_once():
    acceptor = spelling.Acceptor()
    first = acceptor.add(["abcd", "xbcd"])
    assert len(acceptor.arcs) == 5 and acceptor.add(["abcd", "xbcd"]) == first
    assert list(acceptor.one_edit(first, None, True)) == [(0, 1, False)]
