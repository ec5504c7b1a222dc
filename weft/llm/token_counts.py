"""Count the tokens of texts under a SentencePiece BPE vocabulary, merging whole batches in numpy.

A text falls into pre-tokens that no piece of the vocabulary crosses: a run of spaces with
the word behind it. Every distinct pre-token of a batch is merged once. All of them lie on
end in flat arrays, one entry a character, and each round merges one pair in every
pre-token at once: the pair of lowest rank, the leftmost of equals, which is the pair that
BPE merges next. What is left at the end are the tokens.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weft.llm.words import text_bytes

SPACE = "▁"
SLICE_CHARACTERS = 1 << 20
# Longer pre-tokens merge many pairs a round.
LONG = 64
_NO_PAIR = np.int64(2**62)


class Merges(NamedTuple):
    """A BPE vocabulary as arrays. Symbols are numbers: single characters first, in the order
    of ``characters``, then longer pieces. ``pairs`` holds ``left << 32 | right`` of every pair
    that merges, sorted; ``ranks`` and ``merged`` belong to it."""

    characters: np.ndarray
    is_piece: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray
    longest: int


def load_merges(path: str) -> Merges:
    """Read a SentencePiece BPE model with byte fallback.

    The model must leave texts as they are but for spaces: no case folding or Unicode
    normalisation, white space kept, one space put before the text. Others raise ValueError.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    if not any(map(model.is_byte, ids)) or model.normalize("  ﬁ Å ") != f"{SPACE * 3}ﬁ{SPACE}Å{SPACE}":
        raise ValueError(f"{path} is not a model with byte fallback that keeps texts as they are")
    plain = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    scores = {model.id_to_piece(i).replace(SPACE, " "): model.get_score(i) for i in plain}
    if any(" " in piece.lstrip(" ") for piece in scores):
        raise ValueError(f"{path} has pieces that go on past a word's end")
    characters = sorted(set("".join(scores)))
    longer = [piece for piece in scores if len(piece) > 1]
    number = {piece: i for i, piece in enumerate([*characters, *longer])}
    level = {score: i for i, score in enumerate(sorted({scores[piece] for piece in longer}, reverse=True))}
    found = []
    for piece in longer:
        for cut in range(1, len(piece)):
            if piece[:cut] in number and piece[cut:] in number:
                found.append((number[piece[:cut]] << 32 | number[piece[cut:]], level[scores[piece]], number[piece]))
    pairs, ranks, merged = np.array(sorted(found), np.int64).reshape(-1, 3).T.copy()
    points, is_piece = np.array([*map(ord, characters)]), np.array([c in scores for c in characters])
    return Merges(points, is_piece, pairs, ranks, merged, max(map(len, scores)))


def count_tokens(docs: DataFrame, model: str | None = None, text: str = "text", into: str = "n_tokens") -> DataFrame:
    """``docs`` with a column ``into``: the number of tokens of the whole text.

    ``model`` is the path of a SentencePiece model (see ``load_merges``), by default
    ``piece_bpe_32k.model`` in the folder that the environment variable TOKENIZER_DIR names.
    Only the driver reads it. The counts are those of the library without begin or end tokens; the
    text of a special token is ordinary text. Null and empty texts have no tokens. Other
    columns stay; an existing column named ``into`` is replaced.
    """
    merges = load_merges(model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))

    @F.arrow_udf("bigint")
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(token_counts(texts, merges))

    return docs.withColumn(into, counted(F.col(text)))


def token_counts(texts: pa.Array, merges: Merges) -> np.ndarray:
    """Tokens of each text of a batch; null counts as empty."""
    texts = pc.replace_substring(pc.fill_null(texts.cast(pa.large_string()), ""), SPACE, " ")
    texts = pc.if_else(pc.equal(texts, ""), texts, pc.binary_join_element_wise(pa.scalar(" ", texts.type), texts, pa.scalar("", texts.type)))
    data, offsets = text_bytes(texts)
    if not len(data):
        return np.zeros(len(texts), np.int64)
    space = data == ord(" ")
    begins = space.copy()
    begins[1:] &= ~space[:-1]
    begins[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
    starts = np.append(np.flatnonzero(begins), len(data))
    pieces = pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data))
    coded = pieces.dictionary_encode()
    each = _pre_token_counts(coded.dictionary, merges)[coded.indices.to_numpy()]
    total = np.concatenate([[0], np.cumsum(each)])
    return np.diff(total[np.searchsorted(starts, offsets)])


def _pre_token_counts(pre_tokens: pa.Array, merges: Merges) -> np.ndarray:
    """Tokens of each pre-token, taken in slices of bounded size, short and long ones apart."""
    lengths = pc.utf8_length(pre_tokens).to_numpy()
    counts = np.zeros(len(pre_tokens), np.int64)
    for is_long in (False, True):
        chosen = np.flatnonzero((lengths > LONG) == is_long)
        parts = np.cumsum(lengths[chosen]) // SLICE_CHARACTERS
        for part in np.split(chosen, np.flatnonzero(np.diff(parts)) + 1) if len(chosen) else []:
            text = "".join(pre_tokens.take(pa.array(part)).to_pylist())
            points = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)
            starts = np.cumsum(lengths[part]) - lengths[part]
            counts[part] = _merged_counts(points, starts, merges, is_long)
    return counts


def _merged_counts(points: np.ndarray, starts: np.ndarray, merges: Merges, is_long: bool) -> np.ndarray:
    """Merge the sequences of code points that begin at ``starts`` and count what each leaves."""
    size = len(points)
    at = np.minimum(np.searchsorted(merges.characters, points), len(merges.characters) - 1)
    known = merges.characters[at] == points
    symbols = np.where(known, at, -1)
    # A character without a piece becomes one token a UTF-8 byte.
    width = 1 + (points > 0x7F).astype(np.int64) + (points > 0x7FF) + (points > 0xFFFF)
    tokens = np.where(known & merges.is_piece[at], 1, width)
    place = np.arange(size)
    # Each live entry's neighbours in its sequence; the entry past the end stands for none.
    following, before = place + 1, place - 1
    following[np.append(starts[1:], size) - 1] = size
    before[starts] = size
    following, before = np.append(following, size), np.append(before, size)
    symbols = np.append(symbols, -1)
    keys = np.full(size + 1, _NO_PAIR)
    result = np.zeros(size + 1, np.int64)

    def rank(left: np.ndarray) -> None:
        a, b = symbols[left], symbols[following[left]]
        wanted = np.where((a < 0) | (b < 0), -1, a << 32 | b)
        at = np.minimum(np.searchsorted(merges.pairs, wanted), len(merges.pairs) - 1)
        keys[left] = np.where(merges.pairs[at] == wanted, merges.ranks[at] << 40 | left, _NO_PAIR)
        result[left] = merges.merged[at]

    rank(place)
    while True:
        if is_long:
            lowest = _lowest_nearby(keys[:size], 2 * merges.longest)
        else:
            lowest = np.minimum.reduceat(keys[:size], starts)
            lowest = lowest[lowest < _NO_PAIR] & ((1 << 40) - 1)
        if not len(lowest):
            return np.add.reduceat(tokens, starts)
        gone = following[lowest]
        symbols[lowest], tokens[lowest] = result[lowest], 1
        symbols[gone], tokens[gone], keys[gone] = -1, 0, _NO_PAIR
        after = following[gone]
        following[lowest], before[after] = after, lowest
        rank(lowest)
        previous = before[lowest]
        rank(previous[previous < size])


def _lowest_nearby(keys: np.ndarray, reach: int) -> np.ndarray:
    """Places whose pair is the lowest within ``reach`` characters on both sides.

    BPE merges these pairs whatever happens elsewhere: a lower pair can only come up next to a
    merge outside the reach, and no piece is long enough to get from there to here.
    """
    span = np.concatenate([np.full(reach, _NO_PAIR), keys, np.full(reach, _NO_PAIR)])
    width, wanted = 1, 2 * reach + 1
    while 2 * width <= wanted:
        span = np.minimum(span[:-width], span[width:])
        width *= 2
    lowest = np.minimum(span[: len(keys)], span[wanted - width :][: len(keys)])
    return np.flatnonzero((keys == lowest) & (keys < _NO_PAIR))
