"""Find licences in texts: notice phrases and ``SPDX-License-Identifier`` tags.

One Aho-Corasick automaton finds all phrases in a single pass over a text's words. Where it
finds a tag, the licence expression after it is read from the original text and parsed with
a shunting-yard, so that ``(MIT OR GPL-2.0-only WITH Classpath-exception-2.0) AND X11``
gives its licences and whether they permit free use.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weft.llm.words import LOWER, NOT_ALPHANUMERIC

# Phrase in lower-case words -> label.
BASE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
NOTICE_PHRASES = {
    "apache license": "apache",
    "mit license": "mit",
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "mozilla public license": "mpl",
    "cc by nc": "cc-by-nc",
    "cc by sa": "cc-by-sa",
    "creative commons attribution": "cc-by",
    "public domain": "public-domain",
}
TAG = "spdx license identifier"
# How freely a text under the licence may be used, from 0 to 1. Identifiers in expressions
# are matched by the longest of these that they begin with.
FREEDOM = {
    "reserved": 0.0, "cc-by-nc": 0.2, "gpl": 0.4, "agpl": 0.4, "lgpl": 0.5, "cc-by-sa": 0.5, "mpl": 0.6, "cc-by": 0.9,
    "apache": 1.0, "mit": 1.0, "bsd": 1.0, "isc": 1.0, "cc0": 1.0, "unlicense": 1.0, "zlib": 1.0, "public-domain": 1.0,
}
UNKNOWN_FREEDOM = 0.3
NO_NOTICE = 0.5
_TOKEN = re.compile(r"\s*([()]|[A-Za-z0-9][A-Za-z0-9.+-]*)", re.ASCII)
_TAG_TEXT = re.compile(r"spdx-license-identifier\s*:", re.ASCII | re.IGNORECASE)
_RANK = {"or": 1, "and": 2, "with": 3}
_WORDS = bytes(0x20 if NOT_ALPHANUMERIC[b] else int(LOWER[b]) for b in range(256))


def freedom(licence: str) -> float:
    known = [k for k in FREEDOM if licence.startswith(k)]
    return FREEDOM[max(known, key=len)] if known else UNKNOWN_FREEDOM


def parse_expression(text: str, at: int = 0) -> tuple[list[str], float] | None:
    """The licences of the expression at ``at`` in ``text`` and how free it leaves the user.

    ``or`` lets the user choose the freer side, ``and`` binds them to both, and an exception
    after ``with`` never makes a licence stricter. Reading stops where the text no longer
    continues an expression, and at a line's end unless a parenthesis is open or an operator
    came last. ``None`` if no complete one starts there.
    """
    output: list[float] = []
    waiting: list[str] = []
    licences: list[str] = []
    expects_name = True

    def reduce_top() -> None:
        right, left = output.pop(), output.pop()
        output.append({"or": max, "and": min, "with": lambda a, _: a}[waiting.pop()](left, right))

    while match := _TOKEN.match(text, at):
        token = match[1].lower()
        complete = not expects_name or not output
        if complete and "(" not in waiting and "\n" in text[at : match.start(1)]:
            break
        if expects_name:
            if token == "(":
                waiting.append(token)
            elif token == ")" or token in _RANK:
                return None
            else:
                if not (waiting and waiting[-1] == "with"):
                    licences.append(token.rstrip("."))
                output.append(freedom(token))
                expects_name = False
        elif token in _RANK:
            while waiting and waiting[-1] != "(" and _RANK[waiting[-1]] >= _RANK[token]:
                reduce_top()
            waiting.append(token)
            expects_name = True
        elif token == ")" and "(" in waiting:
            while waiting[-1] != "(":
                reduce_top()
            waiting.pop()
        else:
            break
        at = match.end()
    if expects_name or "(" in waiting:
        return None
    while waiting:
        reduce_top()
    return sorted(set(licences)), output[0]


def _automaton() -> ahocorasick.Automaton:
    """Phrases between spaces, so that they only match whole words."""
    found = ahocorasick.Automaton()
    for phrase in {*BASE_PHRASES, *NOTICE_PHRASES, TAG}:
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def scan_text(text: str, automaton: ahocorasick.Automaton) -> tuple:
    """One text's result row; see ``scan_licenses``."""
    words = text.encode("utf-8", "surrogatepass").translate(_WORDS).split()
    joined = f" {b' '.join(words).decode('utf-8', 'surrogatepass')} "
    base, labels, scores, places, tagged = set(), set(), [], [], False
    counted = at = 0
    for end, phrase in automaton.iter(joined):
        start = end - len(phrase) - 1
        if phrase == TAG:
            tagged = True
            continue
        label = BASE_PHRASES.get(phrase) or NOTICE_PHRASES[phrase]
        labels.add(label)
        scores.append(freedom(label))
        if phrase in BASE_PHRASES:
            # Matches end in text order, so their starts may go back by less than a phrase.
            counted += joined.count(" ", at, start) if start >= at else -joined.count(" ", start, at)
            at = start
            places.append(counted)
            base.add(label)
    if tagged:
        for tag in _TAG_TEXT.finditer(text):
            if parsed := parse_expression(text, tag.end()):
                labels.update(parsed[0])
                scores.append(parsed[1])
    first, last = (min(places), max(places)) if places else (None, None)
    return len(words), len(places), first, last, ",".join(sorted(base)), ",".join(sorted(labels)), min(scores, default=NO_NOTICE)


_SCHEMA = pa.schema(
    [("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64())]
)


def scan_licenses(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Per document: ``doc_id, n_words``; ``n_base``, the places where one of the three base
    phrases stands, with the first and last such word counted from 0; their distinct labels
    (``base_labels``); all ``labels`` found, tags included, sorted and comma-joined; and
    ``score``, how free the strictest notice leaves the user (0.5 without any).

    Null and empty texts have no words and no labels. Repeated rows are each reported.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton()
        for batch in batches:
            rows = [scan_text(t.as_py() or "", automaton) for t in batch.column("text")]
            columns = [pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [[]] * len(_SCHEMA), _SCHEMA)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", *_SCHEMA.names])

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kinds = "n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, labels string, score double"
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, {kinds}")
