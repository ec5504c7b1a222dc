"""Toxicity score: a factorization machine over hashed terms.

Terms are a text's words and the words' beginnings (4 and 6 bytes), so an inflected insult
still shares terms with its known forms. Besides one weight per term the model learns a
short vector per term. The product of two terms' vectors scores the pair, so an insult next
to the mention of a group can count for more than the two words do apart.

Terms are 64-bit hashes. Only those that training finds informative stay in the model, alone
or in a pair, which keeps it small and leaves a long text of harmless words at its prior.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weft.llm.words import NOT_ALPHANUMERIC, hash_words, map_texts, text_bytes, text_slices

HEADS = (4, 6)
TRAINING_ROWS = 10_000
MAX_TERMS = 4096
MIN_EVIDENCE = 15.0
# Pairs are looked for among this many of the commonest terms. There are millions of them, so
# chance asks for more evidence.
PAIRED_TERMS = 2048
MIN_PAIR_EVIDENCE = 40.0
REJECT_FROM = 0.7


class FactorizationMachine(NamedTuple):
    """``bias + sum of weights + sum over pairs of the products of their factors``."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray


def training_labels(labels: DataFrame, label: str = "toxic", doc_id: str = "doc_id", rows: int = TRAINING_ROWS) -> DataFrame:
    """At most ``rows`` labelled ids ``(id, label)``, chosen by the hash of the id. Rows
    without id or label are left out."""
    known = labels.select(F.col(doc_id).cast("bigint").alias("id"), F.col(label).cast("int").alias("label")).where("id is not null and label is not null")
    return known.orderBy(F.xxhash64("id"), "id", "label").limit(rows)


def train_toxicity(docs: DataFrame, labelled: DataFrame, text: str = "text", doc_id: str = "doc_id") -> FactorizationMachine:
    """Fit the model to the texts of ``labelled`` (``id, label``; a bounded sample that
    ``training_labels`` makes). Without texts of both classes every score is the prior."""
    texts = docs.select(F.col(doc_id).cast("bigint").alias("id"), F.col(text).alias("text"))
    rows = map_texts(texts.join(F.broadcast(labelled), "id").select("label", "text"), _term_lists, "label int, terms binary")
    table = rows.toArrow()
    # Sorted, because rows come in the order of files and tasks, on which no score may depend.
    pairs = sorted(zip(table.column("label").to_pylist(), table.column("terms").to_pylist()))
    return fit([np.frombuffer(terms, np.uint64) for _, terms in pairs], np.array([label for label, _ in pairs], int))


def fit(texts: list[np.ndarray], labels: np.ndarray, rank: int = 8, epochs: int = 60, seed: int = 5) -> FactorizationMachine:
    """Learn from each text's distinct term hashes and its 0/1 label."""
    positive = int((labels == 1).sum())
    empty = np.zeros(0, np.uint64)
    prior = (positive + 1) / (len(labels) + 2)
    bias = float(np.log(prior / (1 - prior)))
    if not positive or positive == len(labels):
        return FactorizationMachine(empty, bias, np.zeros(0), np.zeros((0, rank)))
    terms = np.union1d(_informative(texts, labels), _informative_in_pairs(texts, labels))
    lists = [np.flatnonzero(np.isin(terms, t, assume_unique=True)) for t in texts]
    rng = np.random.default_rng(seed)
    weights, factors = np.zeros(len(terms) + 1), rng.normal(0, 0.1, (len(terms), rank))
    weights[-1] = bias
    squares = [np.full(weights.shape, 1e-8), np.full(factors.shape, 1e-8)]
    for _ in range(epochs):
        order = rng.permutation(len(lists))
        for batch in np.array_split(order, max(1, len(order) // 256)):
            at = np.concatenate([lists[i] for i in batch])
            row = np.repeat(np.arange(len(batch)), [len(lists[i]) for i in batch])
            sums, score = _score(at, row, len(batch), weights[:-1], factors)
            gap = 1 / (1 + np.exp(-(score + weights[-1]))) - labels[batch]
            slope_w = np.append(np.bincount(at, gap[row], len(terms)), gap.sum()) / len(batch) + 1e-5 * np.append(weights[:-1], 0)
            slope_v = np.zeros_like(factors)
            np.add.at(slope_v, at, gap[row, None] * (sums[row] - factors[at]))
            slope_v = slope_v / len(batch) + 1e-4 * factors
            for value, slope, square in zip((weights, factors), (slope_w, slope_v), squares):
                square += slope**2
                value -= 0.2 * slope / np.sqrt(square)
    return FactorizationMachine(terms, float(weights[-1]), weights[:-1], factors)


def _evidence(seen: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Log-likelihood ratios: how much presence in ``seen[0]`` toxic and ``seen[1]`` other texts
    tells about the label."""
    totals = np.array([(labels == 1).sum(), (labels != 1).sum()], seen.dtype).reshape(2, *[1] * (seen.ndim - 1))
    ratio = np.zeros(seen.shape[1:], seen.dtype)
    for cells in (seen, totals - seen):
        expected = cells.sum(0) * totals / totals.sum()
        ratio += 2 * (cells * np.log(np.where(cells > 0, cells, 1) / np.where(cells > 0, expected, 1))).sum(0)
    return ratio


def _informative(texts: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """The terms whose presence tells most about the label."""
    terms, index = np.unique(np.concatenate(texts), return_inverse=True)
    of_label = np.repeat(labels == 1, [len(t) for t in texts])
    ratio = _evidence(np.array([np.bincount(index[of], minlength=len(terms)) for of in (of_label, ~of_label)], float), labels)
    best = np.argsort(-ratio, kind="stable")[:MAX_TERMS]
    return np.sort(terms[best[ratio[best] >= MIN_EVIDENCE]])


def _informative_in_pairs(texts: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Common terms of which two in one text tell much more about the label than either does."""
    terms, counts = np.unique(np.concatenate(texts), return_counts=True)
    terms = np.sort(terms[np.argsort(-counts, kind="stable")[:PAIRED_TERMS]])
    held = np.stack([np.isin(terms, t, assume_unique=True) for t in texts]).astype(np.float32)
    ratio = _evidence(np.stack([held[of].T @ held[of] for of in (labels == 1, labels != 1)]), labels)
    alone = np.diag(ratio)
    return terms[(ratio - np.maximum(alone[:, None], alone) >= MIN_PAIR_EVIDENCE).any(1)]


def _score(at: np.ndarray, row: np.ndarray, rows: int, weights: np.ndarray, factors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per row the sum of its terms' factors, and its score without the bias."""
    sums = np.stack([np.bincount(row, factors[at, k], rows) for k in range(factors.shape[1])], 1)
    own = np.bincount(row, (factors[at] ** 2).sum(1), rows)
    return sums, np.bincount(row, weights[at], rows) + ((sums**2).sum(1) - own) / 2


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Term hashes of consecutive texts with each term's text number."""
    data, offsets = text_bytes(texts)
    words = hash_words(data, offsets, NOT_ALPHANUMERIC, HEADS)
    row = np.repeat(np.arange(len(texts)), words.counts)
    heads = [words.heads[n] for n in HEADS]
    return np.concatenate([words.hashes, *[h for _, h in heads]]), np.concatenate([row, *[row[at] for at, _ in heads]])


def _term_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, "text"):
            terms, row = _terms(part.column("text"))
            lists = [np.unique(terms[row == i]).tobytes() for i in range(part.num_rows)]
            yield pa.RecordBatch.from_arrays([part.column("label"), pa.array(lists, pa.binary())], ["label", "terms"])


def score_toxicity(docs: DataFrame, model: FactorizationMachine, text: str = "text", score: str = "toxicity") -> DataFrame:
    """``docs`` with a column ``score``: the probability, 0 to 1, that the text is toxic.

    All of the text counts. Null and empty texts get the score of a text without any known
    term. Other columns pass through; an existing column named ``score`` is replaced.
    """
    rows = docs.drop(score)
    schema = ", ".join([*[f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema], f"`{score}` double"])
    return map_texts(rows, _scorer(model, text, score), schema)


def _scorer(model: FactorizationMachine, text: str, score: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        likely = np.zeros(1 << 16, bool)  # leaves out most terms that the model lacks
        likely[model.terms >> np.uint64(48)] = True
        for batch in batches:
            for part in text_slices(batch, text):
                terms, row = _terms(part.column(text))
                maybe = np.flatnonzero(likely[terms >> np.uint64(48)])
                at = np.searchsorted(model.terms, terms[maybe])
                known = at < len(model.terms)
                known[known] = model.terms[at[known]] == terms[maybe[known]]
                pairs = np.unique(row[maybe[known]] * len(model.terms) + at[known])
                row, at = np.divmod(pairs, max(len(model.terms), 1))
                total = _score(at, row, part.num_rows, model.weights, model.factors)[1] + model.bias
                scores = 1 / (1 + np.exp(-np.clip(total, -40, 40)))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(scores)], [*part.schema.names, score])

    return run
