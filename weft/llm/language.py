"""Language identification: multinomial naive Bayes over hashed character n-grams.

N-grams of one to four characters are taken from the text in lower case, with every run of
characters that are no letters seen as a single separator. Training counts them per
language on the executors; the model is one matrix of log-probabilities of fixed height
(``BUCKETS``) with a column per language, broadcast to the tasks that score.
"""

from __future__ import annotations

import functools
import unicodedata
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weft.llm.samples import hashed_sample
from weft.llm.words import text_bytes, text_slices

BUCKETS = 1 << 16
LONGEST = 4
TRAINING_ROWS = 20_000
UNKNOWN = "und"

# All letters have lower code points; marks on letters count from this number on.
MARK = 0x34000


class NaiveBayes(NamedTuple):
    languages: list[str]
    log_prior: np.ndarray
    log_likelihood: np.ndarray


@functools.cache
def _alphabet() -> np.ndarray:
    """By code point: a letter's lower case, a mark's code point plus ``MARK``, or 0."""
    table = np.zeros(MARK + 1, np.uint32)
    for code in range(MARK):
        kind = unicodedata.category(chr(code))[0]
        if kind in "LM":
            table[code] = ord(chr(code).lower()[0]) if kind == "L" else code + MARK
    return table


def _letters(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The letters of UTF-8 texts on end, 0 for each run of other characters, and where each text starts."""
    at = np.flatnonzero((data & 0xC0) != 0x80)
    first = data[at]
    code = first.astype(np.uint32)
    padded = np.append(data, np.zeros(3, np.uint8))
    for size, lead in ((2, 0xC0), (3, 0xE0), (4, 0xF0)):
        wide = np.flatnonzero((first >= lead) & (first < (lead >> 1 | 0x80)))
        value = code[wide] & (0x7F >> size)
        for k in range(1, size):
            value = value << 6 | (padded[at[wide] + k] & 0x3F)
        code[wide] = value
    letters = _alphabet()[np.minimum(code, MARK)]
    kept = letters > 0
    kept[1:] |= letters[:-1] > 0
    return letters[kept], np.append(0, np.cumsum(kept))[np.searchsorted(at, offsets)]


def _grams(letters: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per n-gram size the bucket at each letter, and whether a whole n-gram begins there."""
    left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(letters))
    code = letters.copy()
    for size in range(1, LONGEST + 1):
        if size > 1:
            room = max(len(code) - size + 1, 0)
            code[:room] = code[:room] * np.uint32(0x01000193) + letters[size - 1 :]
        bucket = ((code ^ np.uint32(size)) * np.uint32(0x9E3779B1)) >> np.uint32(16)
        yield bucket, (left >= size) & (letters > 0)


def train_language(docs: DataFrame, text: str = "text", lang: str = "lang", doc_id: str = "doc_id", rows: int = TRAINING_ROWS) -> NaiveBayes:
    """Learn from about ``rows`` of the texts that have a language. Null or empty texts teach nothing."""
    known = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    chosen = hashed_sample(known, rows, known.count(), text, doc_id)
    pairs = chosen.select(F.col(lang).cast("string").alias("lang"), F.col(text).alias("text"))
    counts = pairs.mapInArrow(_count_grams, "lang string, bucket int, n bigint, texts bigint").groupBy("lang", "bucket").agg(F.sum("n").alias("n"), F.sum("texts").alias("texts"))
    table = counts.toPandas()
    languages = sorted(table["lang"].unique())
    column = table["lang"].map({name: i for i, name in enumerate(languages)}).to_numpy(int)
    texts = np.bincount(column, table["texts"], len(languages))
    grams = table["bucket"].to_numpy(int) >= 0
    seen = np.zeros((BUCKETS, len(languages)))
    seen[table["bucket"].to_numpy(int)[grams], column[grams]] = table["n"].to_numpy(float)[grams]
    likelihood = np.log((seen + 0.5) / (seen.sum(0) + 0.5 * BUCKETS))
    return NaiveBayes(languages, np.log((texts + 1) / (texts.sum() + len(languages))), likelihood.astype(np.float32))


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One task's counts; bucket -1 carries the number of texts."""
    seen: dict[str, np.ndarray] = {}
    texts: dict[str, int] = {}
    for batch in batches:
        for part in text_slices(batch, "text"):
            letters, offsets = _letters(*text_bytes(part.column("text")))
            names = np.array(part.column("lang").to_pylist(), object)
            owner = np.repeat(np.arange(len(names)), np.diff(offsets))
            grams = list(_grams(letters, offsets))
            for name in set(names):
                own = (names == name)[owner]
                texts[name] = texts.get(name, 0) + int((names == name).sum())
                total = seen.setdefault(name, np.zeros(BUCKETS, np.int64))
                for bucket, whole in grams:
                    total += np.bincount(bucket[whole & own], minlength=BUCKETS)
    for name, total in seen.items():
        used = np.flatnonzero(total)
        columns = [[name] * (len(used) + 1), np.append(used, -1).astype(np.int32), np.append(total[used], 0), np.append(np.zeros(len(used), np.int64), texts[name])]
        yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.string()), *map(pa.array, columns[1:])], ["lang", "bucket", "n", "texts"])


def identify_language(docs: DataFrame, model: NaiveBayes, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the language's posterior probability.

    The whole text counts. A text that is null or has no letter, and any text if training
    saw no language, gets ``und`` with score 0. Other columns pass through; existing columns
    of these two names are replaced.
    """
    rows = docs.drop("lang_pred", "score")
    schema = ", ".join([*[f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema], "lang_pred string, score double"])
    return rows.mapInArrow(_scorer(docs.sparkSession.sparkContext.broadcast(model), text), schema)


def _scorer(shared, text: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = pa.array([*model.languages, UNKNOWN], pa.string())
        for batch in batches:
            for part in text_slices(batch, text):
                best, score = _classify(model, *_letters(*text_bytes(part.column(text))))
                yield pa.RecordBatch.from_arrays([*part.columns, names.take(pa.array(best)), pa.array(score)], [*part.schema.names, "lang_pred", "score"])

    return run


def _classify(model: NaiveBayes, letters: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    texts, seen = len(offsets) - 1, np.append(0, np.cumsum((letters > 0) & (letters < MARK)))
    full = seen[offsets[1:]] > seen[offsets[:-1]]
    if not model.languages or not full.any():
        return np.full(texts, len(model.languages)), np.zeros(texts)
    total = np.tile(model.log_prior, (texts, 1)).astype(float)
    for bucket, whole in _grams(letters, offsets):
        at = np.flatnonzero(whole)
        ends = np.searchsorted(at, offsets)
        some = ends[:-1] < ends[1:]
        if some.any():
            total[some] += np.add.reduceat(model.log_likelihood[bucket[at]], ends[:-1][some], axis=0, dtype=np.float64)
    best = total.argmax(1)
    score = 1 / np.exp(total - total.max(1, keepdims=True)).sum(1)
    return np.where(full, best, len(model.languages)), np.where(full, score, 0.0)
