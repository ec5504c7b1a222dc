"""Group the spelling variants of a corpus: frequent words that differ in one character.

The vocabulary is an automaton that accepts its words. Composed with a transducer that makes
one edit, and with the automaton again, it accepts the pairs of near words. No task holds
the whole automaton. A pair agrees before its edit and behind it, so words are dealt out by
the state that their first characters lead to, together with the last ones: one part for edits
in the first half of a word, one for edits in the second half. Parts that are too large
for one task are halved again.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weft.session import small_side, stored

LETTERS = r"[A-Za-zÀ-ÿ]"
PART_WORDS = 5000
TASK_ROWS = 20_000
KNOWN_STATES = 500_000
_PART = ["size", "first", "last", "head", "tail"]


def word_counts(docs: DataFrame, text: str = "text", min_length: int = 6, min_count: int = 5) -> DataFrame:
    """``(word, n)``: runs of letters with A-Z lower-cased, by number of occurrences, for words
    of at least ``min_length`` characters and ``min_count`` occurrences. Null texts have none."""
    runs = F.regexp_extract_all(text, F.lit(f"{LETTERS}{{{min_length},}}"), F.lit(0))
    words = docs.select(F.explode(runs).alias("word")).select(lower_ascii(F.col("word")).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def spelling_variants(docs: DataFrame, text: str = "text", min_length: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` per frequent word of ``docs`` (see ``word_counts``).

    Two words are near if one inserted, deleted or replaced character turns one into the
    other. ``form`` is the near word with most occurrences, of equals the first in
    code-point order, if it occurs at least ``ratio`` times as often as the word; else it is
    null. ``root`` is where the forms of forms end, or the word itself. ``n_near`` counts near
    words. ``ratio`` must be above 1. Repeated rows count again; other columns are ignored.
    """
    if ratio <= 1:
        raise ValueError("ratio must be above 1, or forms could go in circles")
    words = stored(word_counts(docs, text, min_length, min_count), "words")
    pairs = near_words(words)
    best = F.min(F.struct((-F.col("near_n")).alias("low"), F.col("near").alias("form"))).alias("best")
    near = stored(pairs.groupBy("word").agg(F.count("*").alias("n_near"), best), "near-words")
    common = -F.col("best.low") >= ratio * F.col("n")
    found = words.join(near, "word", "left").select(
        "word",
        F.when(common, F.col("best.form")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(common, -F.col("best.low")).alias("form_n"),
    )
    found = stored(found, "forms")
    roots = _roots(found.where("form is not null").select("word", F.col("form").alias("root")))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(forms: DataFrame) -> DataFrame:
    """Follow ``(word, root)`` to the end of each chain; every round doubles the steps taken.
    Counts grow at least ``ratio``-fold with each step, which bounds the chains."""
    while True:
        onward = forms.select(F.col("word").alias("root"), F.col("root").alias("next"))
        forms = stored(forms.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "roots")
        if forms.where("next is not null").isEmpty():
            return forms.drop("next")
        forms = forms.drop("next")


def near_words(words: DataFrame) -> DataFrame:
    """``(word, near, near_n)``: every pair of near words of ``(word, n)``, once in each direction."""
    size = F.length("word")
    # A word meets those of its own length and, as the longer one, those a character shorter.
    roles = F.explode(F.array(F.lit(0), F.lit(1))).alias("longer")
    parts = words.select("word", "n", roles).select("*", (size - F.col("longer")).alias("size"), F.lit(0).alias("first"), (size - F.col("longer")).alias("last"))
    parts = stored(_halved(parts), "word-parts")
    while True:
        keyed = _keyed(parts)
        sizes = keyed.where("last - first > 1").groupBy("part").agg(F.count("*").alias("words"))
        large = stored(sizes.where(F.col("words") > PART_WORDS).select("part"), "large-parts")
        if large.isEmpty():
            break
        rest = keyed.join(small_side(large), "part", "left_anti").select(parts.columns)
        parts = stored(rest.unionByName(_halved(keyed.join(small_side(large), "part", "left_semi").select(parts.columns))), "word-parts")
    middle = F.expr("substring(word, first + 1, last - first + longer)").alias("middle")
    # Small rows stand for much work, so the number of tasks follows from their number.
    dealt = keyed.repartition(1 + parts.count() // TASK_ROWS, "part").select("part", *_PART, "longer", middle, "word", "n")
    dealt = dealt.sortWithinPartitions("part", *_PART, "longer", "middle").drop("part", "middle")
    return dealt.mapInArrow(_compose, "word string, near string, near_n bigint")


def _halved(parts: DataFrame) -> DataFrame:
    """Each part as two: edits in its first half, and in its second half."""
    middle = F.expr("(first + last) div 2").cast("int")
    halves = F.array(F.struct(F.col("first"), middle.alias("last")), F.struct(middle.alias("first"), F.col("last")))
    return parts.withColumn("half", F.explode(halves)).withColumns({"first": F.col("half.first"), "last": F.col("half.last")}).drop("half")


def _keyed(parts: DataFrame) -> DataFrame:
    """Add what the words of a part share: the characters before and behind the possible edits."""
    ends = {"head": F.expr("substring(word, 1, first)"), "tail": F.expr("substring(word, last + longer + 1)")}
    return parts.withColumns(ends).withColumn("part", F.xxhash64(*_PART))


class Acceptor:
    """Minimal automata for sets of equally long strings. Sets share their equal states.

    A state is its arcs: label to (target, number of strings that come before). So the
    path of a string adds up to its place in the sorted set. State 0 accepts.
    """

    def __init__(self) -> None:
        self.known: dict[tuple, int] = {}
        self.arcs: list[dict[str, tuple[int, int]]] = []
        self.sizes: list[int] = []
        self._state(())

    def _state(self, arcs: tuple) -> int:
        if arcs not in self.known:
            self.known[arcs] = len(self.arcs)
            places, before = {}, 0
            for label, target in arcs:
                places[label] = target, before
                before += self.sizes[target]
            self.arcs.append(places)
            self.sizes.append(before or 1)
        return self.known[arcs]

    def add(self, strings: list[str]) -> int:
        """The initial state that accepts ``strings``, which are sorted, distinct and not none."""
        path, arcs = [], [[]]
        for string, following in zip(strings, [*strings[1:], ""]):
            for label in string[len(path) :]:
                path.append(label)
                arcs.append([])
            while len(path) > len(commonprefix([string, following])):
                target = self._state(tuple(arcs.pop()))
                arcs[-1].append((path.pop(), target))
        return self._state(tuple(arcs[0]))

    def shared(self, one: int, two: int, without: str = "") -> Iterator[tuple[int, int]]:
        """Places in both sets of the strings that both states accept, but for those that begin with ``without``."""
        stack = [(one, two, 0, 0)]
        while stack:
            one, two, i, j = stack.pop()
            if one == two == 0:
                yield i, j
            there = self.arcs[two]
            for label, (target, skip) in self.arcs[one].items():
                if label in there and label != without:
                    stack.append((target, there[label][0], i + skip, j + there[label][1]))
            without = ""

    def one_edit(self, own: int, longer: int | None, at_end: bool) -> Iterator[tuple[int, int, bool]]:
        """Compose the set of ``own`` with one edit and itself, or the set of ``longer``.

        Gives the places of both strings, and whether the second is a longer one. Edits stand
        where the strings first differ, so each pair comes once. Behind the last character
        a string only grows if ``at_end``.
        """
        stack = [(own, longer, 0, 0)]
        while stack:
            state, other, i, j = stack.pop()
            arcs = list(self.arcs[state].items())
            for k, (_, (one, skip)) in enumerate(arcs):
                for _, (two, jump) in arcs[k + 1 :]:
                    yield from ((i + skip + a, i + jump + b, False) for a, b in self.shared(one, two))
            there = self.arcs[other] if other is not None else {}
            if state or at_end:
                for label, (two, jump) in there.items():
                    yield from ((i + a, j + jump + b, True) for a, b in self.shared(state, two, label))
            for label, (target, skip) in arcs:
                onward, jump = there.get(label, (None, 0))
                stack.append((target, onward, i + skip, j + jump))


def _compose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words within each part; rows come part by part, sorted."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    acceptor, found = Acceptor(), []
    for (size, first, last, _, tail), part in groupby(rows, itemgetter(0, 1, 2, 3, 4)):
        sides = {longer: [row[6:] for row in side] for longer, side in groupby(part, itemgetter(5))}
        own, longer = sides.get(0, []), sides.get(1, [])
        if len(own) + len(longer) < 2 or not own:
            continue
        if len(acceptor.arcs) > KNOWN_STATES:
            acceptor = Acceptor()
        start = acceptor.add([word[first:last] for word, _ in own])
        beside = acceptor.add([word[first : last + 1] for word, _ in longer]) if longer else None
        for i, j, grown in acceptor.one_edit(start, beside, not tail):
            (word, n), (near, near_n) = own[i], longer[j] if grown else own[j]
            found += [(word, near, near_n), (near, word, n)]
            if len(found) >= 10_000:
                yield _pairs(found)
                found = []
    yield _pairs(found)


def _pairs(found: list[tuple[str, str, int]]) -> pa.RecordBatch:
    columns = zip(*found) if found else ([], [], [])
    types = (pa.string(), pa.string(), pa.int64())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["word", "near", "near_n"])
