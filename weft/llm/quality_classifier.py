"""Quality classifier without hand-made labels.

Several rough heuristics vote on each text: good, bad, or no opinion. How far each can be
trusted is estimated by expectation-maximisation from how they agree and differ over all
texts, as in Dawid and Skene (1979). The votes' weighted verdicts then label a bounded
sample, on which a linear scorer over hashed terms is trained. The scorer also rates texts
on which the heuristics have no opinion.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weft.llm.samples import hashed_sample
from weft.llm.words import WHITE_SPACE, Words, hash_words, mix, shingles, text_bytes, text_slices
from weft.session import stored

BUCKETS = 1 << 16
TRAINING_ROWS = 10_000
KEEP_FROM = 0.5
BAD, NONE, GOOD = 0, 1, 2
LABELLERS = ("symbols", "repeated_runs", "neighbours", "variety", "prose")

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>{}=~^_"))
# What running text seldom has: ASCII signs other than the common punctuation marks.
_OTHERS = np.array([0x20 < b < 0x7F and not chr(b).isalnum() and chr(b) not in ".,;:!?'\"()-/" for b in range(256)])


class QualityModel(NamedTuple):
    bias: float
    weights: np.ndarray


def _shares(data: np.ndarray, offsets: np.ndarray, words: Words) -> dict[str, np.ndarray]:
    """Per text: shares of symbols, of repeated runs of three words, of words equal to the
    one before, of unusual signs, and of different words."""
    total = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])
    runs, ends = shingles(words, 3)
    fresh = np.array([len(np.unique(runs[a:b])) for a, b in zip(ends[:-1], ends[1:])])
    kinds = np.array([len(np.unique(words.hashes[a:b])) for a, b in zip(words.bounds[:-1], words.bounds[1:])])
    again = np.zeros(len(words.hashes) + 1)
    again[2:] = np.cumsum(words.hashes[1:] == words.hashes[:-1]) if len(words.hashes) else 0
    n, size = np.maximum(words.counts, 1), np.maximum(np.diff(offsets), 1)
    return {
        "symbols": total(_SYMBOLS[data]) / size,
        "repeated_runs": 1 - fresh / np.maximum(np.diff(ends), 1),
        "neighbours": (again[words.bounds[1:]] - again[np.minimum(words.bounds[:-1] + 1, words.bounds[1:])]) / n,
        "others": total(_OTHERS[data]) / size,
        "variety": kinds / n,
    }


def _votes(shares: dict[str, np.ndarray], n_words: np.ndarray) -> np.ndarray:
    """One row per text, one column per labeller. Most can only tell bad texts; a text
    without words is bad to all of them. New words get rarer as a text goes on, so the variety
    asked for falls with the root of the length beyond 2,000 words."""
    bad = lambda flags: np.where(flags, BAD, NONE)
    votes = {
        "symbols": bad(shares["symbols"] >= 0.015),
        "repeated_runs": bad(shares["repeated_runs"] >= 0.5),
        "neighbours": bad(shares["neighbours"] >= 0.2),
        "variety": bad(shares["variety"] <= 0.2 / np.sqrt(np.maximum(n_words / 2000, 1))),
        "prose": np.select([(shares["others"] <= 0.005) & (shares["repeated_runs"] <= 0.3), shares["others"] >= 0.03], [GOOD, BAD], NONE),
    }
    votes = np.stack([votes[name] for name in LABELLERS], 1)
    votes[n_words == 0] = BAD
    return votes


def _terms(part: pa.RecordBatch, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashed terms of consecutive texts: text number, bucket and value; and their votes."""
    data, offsets = text_bytes(part.column(text))
    words = hash_words(data, offsets, WHITE_SPACE)
    shares = _shares(data, offsets, words)
    row = np.repeat(np.arange(part.num_rows), words.counts)
    value = 1 / np.sqrt(np.maximum(words.counts, 1))[row] / 4
    # Each measured share is a term too, named by its size in sixteenths.
    levels = [mix(np.minimum(np.ceil(s * 16), 16).astype(np.uint64) + np.uint64(1000 * (k + 1))) for k, s in enumerate(shares.values())]
    each = np.arange(part.num_rows)
    rows = np.concatenate([row, *[each] * len(levels)])
    buckets = np.concatenate([words.hashes, *levels]) >> np.uint64(48)
    values = np.concatenate([value, np.ones(len(levels) * part.num_rows)])
    return rows, buckets.astype(np.int64), values, _votes(shares, words.counts)


def labeller_votes(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``(id_hash, pattern)`` per row: the votes as the digits of a base-3 number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                data, offsets = text_bytes(part.column("text"))
                words = hash_words(data, offsets, WHITE_SPACE)
                votes = _votes(_shares(data, offsets, words), words.counts)
                yield pa.RecordBatch.from_arrays([part.column("id_hash"), pa.array((votes * 3 ** np.arange(votes.shape[1])).sum(1))], ["id_hash", "pattern"])

    rows = docs.select(F.xxhash64(doc_id).alias("id_hash"), F.col(text).alias("text"))
    return rows.mapInArrow(run, "id_hash bigint, pattern bigint")


def estimate_accuracies(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """Fit one accuracy per labeller (how often its opinions are right) to counted patterns.

    Returns each pattern's posterior probability of a good text, and the accuracies. They
    start at 0.8 and stay above one half, which fixes what "good" means.
    """
    votes = patterns[:, None] // 3 ** np.arange(len(LABELLERS)) % 3 - 1
    accuracy, prior = np.full(len(LABELLERS), 0.8), 0.5
    good = np.full(len(patterns), 0.5)
    for _ in range(rounds):
        before = good
        score = np.log(prior / (1 - prior)) + votes @ np.log(accuracy / (1 - accuracy))
        good = 1 / (1 + np.exp(-np.clip(score, -50, 50)))
        right = np.where(votes > 0, good[:, None], np.where(votes < 0, 1 - good[:, None], 0))
        given = (counts[:, None] * (votes != 0)).sum(0)
        accuracy = np.clip(((counts[:, None] * right).sum(0) + 8) / (given + 10), 0.55, 0.99)
        prior = np.clip((counts * good).sum() / counts.sum(), 0.05, 0.95)
        if np.abs(good - before).max() < 1e-9:
            break
    return good, accuracy


def train_quality(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", rows: int = TRAINING_ROWS, seed: int = 3) -> QualityModel:
    """Label by the heuristics of all ``docs``, then fit the scorer on about ``rows`` of them."""
    votes = stored(labeller_votes(docs, text, doc_id), "votes")
    table = votes.groupBy("pattern").count().orderBy("pattern").toPandas()
    if table.empty:
        return QualityModel(0.0, np.zeros(BUCKETS))
    good, _ = estimate_accuracies(table["pattern"].to_numpy(), table["count"].to_numpy(float))
    verdict = np.full(3 ** len(LABELLERS), 0.5)
    verdict[table["pattern"]] = good
    chosen = hashed_sample(docs, rows, int(table["count"].sum()), text, doc_id).select(F.col(text).alias("text"), F.xxhash64(text).alias("place"))

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                row, bucket, value, votes = _terms(part, "text")
                key, inverse = np.unique(row * BUCKETS + bucket, return_inverse=True)
                total = np.bincount(inverse, value).astype(np.float32)
                ends = np.searchsorted(key // BUCKETS, np.arange(part.num_rows + 1)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(pa.array(ends), pa.array(v)) for v in ((key % BUCKETS).astype(np.int32), total)]
                pattern = (votes * 3 ** np.arange(votes.shape[1])).sum(1)
                yield pa.RecordBatch.from_arrays([part.column("place"), pa.array(verdict[pattern]), *lists], ["place", "good", "buckets", "amounts"])

    sample = chosen.mapInArrow(collect, "place bigint, good double, buckets array<int>, amounts array<float>").toArrow()
    # Rows come in the order of files and tasks, on which no score may depend.
    sample = sample.sort_by("place").combine_chunks()
    if not sample.num_rows:
        return QualityModel(0.0, np.zeros(BUCKETS))
    target = sample.column("good").to_numpy()
    buckets, amounts = (pa.concat_arrays(sample.column(c).chunks) for c in ("buckets", "amounts"))
    ends, at, value = buckets.offsets.to_numpy(), buckets.values.to_numpy(), amounts.values.to_numpy()
    rng, weights, bias = np.random.default_rng(seed), np.zeros(BUCKETS), 0.0
    squares, bias_square = np.full(BUCKETS, 1e-6), 1e-6
    for _ in range(15):
        for batch in np.array_split(rng.permutation(len(target)), max(1, len(target) // 128)):
            sizes = ends[batch + 1] - ends[batch]
            own = np.arange(sizes.sum()) + np.repeat(ends[batch] - (np.cumsum(sizes) - sizes), sizes)
            row = np.repeat(np.arange(len(batch)), sizes)
            score = np.bincount(row, weights[at[own]] * value[own], len(batch)) + bias
            gap = (1 / (1 + np.exp(-np.clip(score, -40, 40))) - target[batch]) / len(batch)
            slope = np.bincount(at[own], gap[row] * value[own], BUCKETS) + 1e-6 * weights
            squares += slope**2
            weights -= 0.1 * slope / np.sqrt(squares)
            bias_square += gap.sum() ** 2
            bias -= 0.1 * gap.sum() / np.sqrt(bias_square)
    return QualityModel(float(bias), weights)


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """``docs`` with ``quality_score`` (0 to 1, higher is better) and ``kept`` (from 0.5 on).

    The whole text counts. Null and empty texts are scored like a text without words and
    never kept. Other columns pass through; existing columns of these names are replaced.
    """
    rows = docs.drop("quality_score", "kept")
    schema = ", ".join([*[f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema], "quality_score double, kept boolean"])
    return rows.mapInArrow(_scorer(docs.sparkSession.sparkContext.broadcast(model), text), schema)


def _scorer(shared, text: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for part in text_slices(batch, text):
                row, bucket, value, votes = _terms(part, text)
                score = np.bincount(row, model.weights[bucket] * value, part.num_rows) + model.bias
                score = 1 / (1 + np.exp(-np.clip(score, -40, 40)))
                empty = (votes == BAD).all(1)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(score), pa.array((score >= KEEP_FROM) & ~empty)], [*part.schema.names, "quality_score", "kept"])

    return run
