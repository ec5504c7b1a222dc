"""Token counts against the library that the vocabulary is made for."""

import os
import random

import pyarrow as pa
import pytest

from weft.llm.token_counts import count_tokens, load_merges, token_counts

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
# Made up: odd spaces, special tokens as text, characters without a piece, words of one repeated letter.
ODD_TEXTS = [None, "", " ", "  a  b ", "</s><s>x", "\x00", "a▁b", "▁", "ﬁ Å é　x y", "🤖🤖 漢字かな", "a" * 1000, " " * 500, "a\n\nb\tc", "word " * 5000]


@pytest.fixture(scope="module")
def library():
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=MODEL)


def random_texts(alphabet, n, longest, seed=5):
    draw = random.Random(seed)
    return ["".join(draw.choices(alphabet, k=draw.randint(1, longest))) for _ in range(n)]


@pytest.mark.parametrize(
    "texts",
    [
        random_texts("etaoinshr dlu=/+09", 500, 300),
        random_texts("etaoinshrdluABC=/+09", 60, 3000),  # words far longer than those that merge one pair a round
        random_texts("ab=- ", 500, 300),
        random_texts("thé \n漢🤖", 500, 100),
    ],
)
def test_counts_equal_the_librarys(texts, library):
    assert token_counts(pa.array(texts), load_merges(MODEL)).tolist() == [len(library.encode(t)) for t in texts]


def test_column_is_added_to_odd_rows(spark, library):
    rows = [(i, t, "x") for i, t in enumerate(ODD_TEXTS)] + [(3, ODD_TEXTS[3], None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_tokens string")
    got = count_tokens(docs)
    assert got.columns == ["doc_id", "text", "n_tokens"]
    assert sorted((r.doc_id, r.n_tokens) for r in got.collect()) == sorted((i, len(library.encode(t or ""))) for i, t, _ in rows)
    assert count_tokens(docs.limit(0), into="tokens").columns == [*docs.columns, "tokens"]
    assert count_tokens(docs.limit(0)).count() == 0
