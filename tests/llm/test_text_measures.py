"""Operators that read texts row by row, against plain Python on small made-up texts."""

import collections
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from weft.llm import language, quality_classifier, quality_rules, toxicity
from weft.llm.licenses import BASE_PHRASES, parse_expression, scan_licenses
from weft.llm.samples import hashed_sample
from weft.llm.words import WHITE_SPACE, hash_words, map_texts, shingles, text_bytes

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD_TEXTS = [None, "", " \n\t", "a", "a b", "a b c a b c", "x\n\nx\nx y\n", "é È\u00a0ß  z", "# $ %% a|b", "w " * 3000, "a\x00b c", "line\r\nline\r\n", "名前 と 名前 と 名前 と"]


@pytest.fixture(scope="module")
def odd(spark):
    # A clashing column name and a repeated row are part of the input.
    rows = [(i, t, "x") for i, t in enumerate(ODD_TEXTS)] + [(3, "a", "x"), (None, "b c", None)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, score string")


def measured(text):
    words = WORD.findall(text or "")
    runs = collections.Counter(zip(words, words[1:], words[2:]))
    covered = {k + j for k in range(len(words) - 2) if runs[tuple(words[k : k + 3])] > 1 for j in range(3)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (len(words), sum(map(len, words)), symbols, len(lines), len(lines) - len(set(lines)), len(covered))


def test_quality_measures_match_plain_python(odd):
    got = quality_rules.quality_report(odd)
    for row, text in zip(sorted(got.where("doc_id is not null").dropDuplicates(["doc_id"]).collect()), ODD_TEXTS):
        assert tuple(row[1:7]) == measured(text), text
        assert row.base_failed == (row.n_words < 50 or 100 * row.n_repeat_words > 50 * row.n_words)
    assert got.count() == odd.count()
    assert got.where("kept and base_failed").isEmpty()


def test_quality_filter_keeps_columns_and_ablations_count_rules(spark):
    good = " ".join(f"word{i}" for i in range(60))
    docs = spark.createDataFrame([(1, good, "a"), (2, "short", "b"), (3, good + " ###" * 20, "c"), (4, None, None)], "doc_id bigint, text string, n_words string")
    kept = quality_rules.keep_good(docs)
    assert kept.columns == docs.columns and [r.doc_id for r in kept.collect()] == [1]
    rules = {r.rule: (r.failed, r.only_by_rule) for r in quality_rules.rule_ablations(quality_rules.quality_ledger(docs)).collect()}
    assert rules["few_words"] == (2, 2) and rules["many_symbols"] == (1, 1)
    assert quality_rules.keep_good(docs.limit(0)).count() == 0
    named = docs.selectExpr("doc_id", "text", "1 as _words", "2 as _lines", "3 as _runs", "4 as _ledger", "5 as doc")
    assert [tuple(r) for r in quality_rules.keep_good(named).collect()] == [(1, good, 1, 2, 3, 4, 5)]
    assert quality_rules.quality_ledger(named).columns == ["doc_id", "text", "_words", "_lines", "_runs", "doc", "_ledger"]


def test_word_hashes_follow_words_not_positions():
    import pyarrow as pa

    texts = ["The cat  sat", None, "cat", "sat the CAT", "x" * 100_000]
    words = hash_words(*text_bytes(pa.array(texts)), WHITE_SPACE)
    assert words.counts.tolist() == [3, 0, 1, 3, 1]
    assert words.hashes[1] == words.hashes[3] == words.hashes[6] and len(set(words.hashes)) == 4
    items, ends = shingles(words, 2)
    assert np.diff(ends).tolist() == [2, 0, 1, 2, 1] and len(set(items)) == 5


def test_licences_match_a_search_word_by_word(spark):
    texts = ["CC BY cc by-nc", "All rights   reserved. All rights reserved", "general public license", "cc byte", None, "", "accc by"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    for row in scan_licenses(docs).collect():
        words = re.findall(r"[a-z0-9]+", (texts[row.doc_id] or "").lower())
        found = sorted((k, label) for phrase, label in BASE_PHRASES.items() for k in range(len(words)) if words[k : k + len(phrase.split())] == phrase.split())
        assert (row.n_words, row.n_base) == (len(words), len(found))
        assert (row.first_word, row.last_word) == ((found[0][0], found[-1][0]) if found else (None, None))
        assert row.base_labels == ",".join(sorted({label for _, label in found}))


@pytest.mark.parametrize(
    "text,expected",
    [
        ("MIT", (["mit"], 1.0)),
        ("GPL-2.0-only OR MIT AND CC-BY-NC-4.0", (["cc-by-nc-4.0", "gpl-2.0-only", "mit"], 0.4)),
        ("(GPL-2.0-only OR MIT) AND CC-BY-NC-4.0 then text", (["cc-by-nc-4.0", "gpl-2.0-only", "mit"], 0.2)),
        ("GPL-2.0-only WITH Classpath-exception-2.0", (["gpl-2.0-only"], 0.4)),
        ("(MIT", None),
        ("MIT\n\nAnd so it begins", (["mit"], 1.0)),
        ("MIT\nor contact us", (["mit"], 1.0)),
        ("MIT OR\n (GPL-2.0-only\n AND ISC)\nor so", (["gpl-2.0-only", "isc", "mit"], 1.0)),
        ("\nMIT", None),
        ("AND MIT", None),
        ("", None),
    ],
)
def test_licence_expressions(text, expected):
    assert parse_expression(text) == expected


def test_long_licence_expressions_are_read_to_their_end(spark):
    # A made-up package of many components, once in parentheses.
    names = [f"LicenseRef-part-{i:03d}" for i in range(200)]
    long = " AND ".join([*names, "GPL-2.0-only"])
    docs = spark.createDataFrame([(i, f"x SPDX-License-Identifier: {t} */ code") for i, t in enumerate([long, f"({long})"])], "doc_id bigint, text string")
    for row in scan_licenses(docs).collect():
        assert row.labels.split(",") == sorted(n.lower() for n in [*names, "GPL-2.0-only"])
        assert row.score == 0.3


def test_factor_terms_catch_a_pair_that_is_harmless_apart():
    rng = np.random.default_rng(0)
    texts, labels = [], []
    for _ in range(3000):
        present = [t for t in (1, 2) if rng.random() < 0.5]
        texts.append(np.array(sorted([*present, *(rng.choice(50, 5, replace=False) + 100)]), np.uint64))
        labels.append(int(len(present) == 2))
    model = toxicity.fit(texts, np.array(labels))
    score = lambda *terms: toxicity._score(np.searchsorted(model.terms, terms), np.zeros(len(terms), int), 1, model.weights, model.factors)[1][0] + model.bias
    assert score(1, 2) > 1 and score(1) < -1 and score(2) < -1
    pair = (model.factors[0] * model.factors[1]).sum()
    assert pair > 0.5


def test_terms_that_tell_nothing_apart_are_learned_as_a_pair():
    """Texts are toxic if they hold exactly one of two terms, so neither alone says anything."""
    rng = np.random.default_rng(2)
    texts, labels = [], []
    for _ in range(3000):
        present = [t for t in (1, 2) if rng.random() < 0.5]
        texts.append(np.array(sorted([*present, *(rng.choice(50, 5, replace=False) + 100)]), np.uint64))
        labels.append(int(len(present) == 1))
    assert not np.isin([1, 2], toxicity._informative(texts, np.array(labels))).any()
    model = toxicity.fit(texts, np.array(labels))
    score = lambda *terms: toxicity._score(np.searchsorted(model.terms, terms), np.zeros(len(terms), int), 1, model.weights, model.factors)[1][0] + model.bias
    assert score(1) > 1 and score(2) > 1 and score(1, 2) < -1 and model.bias < -1


def test_toxicity_learns_from_labels_and_handles_odd_rows(spark, odd):
    # Made-up insults among made-up harmless words.
    rng = np.random.default_rng(1)
    rows = [(i, " ".join([f"w{k}" for k in rng.integers(0, 300, 40)] + ["blorgface"] * (i % 4 == 0))) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    model = toxicity.train_toxicity(docs, toxicity.training_labels(labels.where("doc_id < 300")))
    held = toxicity.score_toxicity(docs, model).where("doc_id >= 300").collect()
    assert all((r.toxicity >= 0.7) == (r.doc_id % 4 == 0) for r in held)
    scored = toxicity.score_toxicity(odd, model, score="score")
    assert scored.count() == odd.count() and scored.where("score is null or score > 0.7").isEmpty()
    empty = toxicity.train_toxicity(docs.limit(0), toxicity.training_labels(labels.limit(0)))
    assert toxicity.score_toxicity(docs.limit(3), empty).count() == 3


def test_models_do_not_depend_on_the_order_of_rows(spark):
    rng = np.random.default_rng(6)
    rows = [(i, " ".join([f"w{k}" for k in rng.integers(0, 200, 60)] + ["blorgface", "# $"] * (i % 3 == 0)), int(i % 3 == 0)) for i in range(300)]
    toxic, quality = [], []
    for order, tasks in ((rows, 2), (rows[::-1], 5)):
        docs = spark.createDataFrame(order, "doc_id bigint, text string, toxic int").repartition(tasks)
        toxic.append(toxicity.train_toxicity(docs, toxicity.training_labels(docs)))
        quality.append(quality_classifier.train_quality(docs))
    for one, two in (toxic, quality):
        assert all(np.array_equal(a, b) for a, b in zip(one, two))
    assert len(toxic[0].terms) and quality[0][1].any()


def test_language_on_held_out_texts_and_odd_rows(spark, odd):
    parts = {"xx": ["ba", "ko", "lu"], "yy": ["chi", "ße", "rü"]}  # invented languages
    rng = np.random.default_rng(2)
    word = lambda lang: "".join(rng.choice(parts[lang], 3))
    rows = [(i, " ".join(word(lang) for _ in range(12)), lang) for i, lang in enumerate(["xx", "yy"] * 60)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = language.train_language(docs.where("doc_id < 80"))
    assert language.identify_language(docs, model).where("doc_id >= 80 and lang != lang_pred").isEmpty()
    texts = spark.createDataFrame([(t,) for t in [None, "", "12 !?", "…", "é", "b"]], "text string")
    assert [r.lang_pred == "und" for r in language.identify_language(texts, model).collect()] == [True, True, True, True, False, False]
    assert language.identify_language(odd, model).count() == odd.count()
    nothing = language.train_language(docs.limit(0))
    assert {r.lang_pred for r in language.identify_language(docs, nothing).collect()} == {"und"}


def test_language_reads_characters_of_any_script():
    import pyarrow as pa

    texts = ["ÉcoLE  12", "12 ДОМ", None, "", "名前、と", "क्या 𝒳?", "...", "aß\u0301", "😀 z"]
    letters, bounds = language._letters(*text_bytes(pa.array(texts)))
    parts = ["".join(" " if c == 0 else chr(c % language.MARK) for c in letters[a:b]) for a, b in zip(bounds, bounds[1:])]
    assert [" ".join(p.split()) for p in parts] == ["école", "дом", "", "", "名前 と", "क्या 𝒳", "", "aß\u0301", "z"]
    # One language in lower case, one in capitals of the same script: only the letters count.
    grams = lambda text: [bucket[whole].tolist() for bucket, whole in language._grams(*language._letters(*text_bytes(pa.array([text]))))]
    assert grams("добрый день") == grams("ДОБРЫЙ -- ДЕНЬ") != grams("добрый вечер")
    assert [len(g) for g in grams("名前")] == [2, 1, 0, 0]


def test_label_model_finds_the_careless_labeller():
    rng = np.random.default_rng(3)
    good, right = rng.random(20_000) < 0.7, [0.95, 0.9, 0.9, 0.9, 0.6]
    votes = np.stack([np.where(rng.random(len(good)) < a, good, ~good) for a in right], 1) * 2
    patterns, counts = np.unique((votes * 3 ** np.arange(5)).sum(1), return_counts=True)
    _, accuracy = quality_classifier.estimate_accuracies(patterns, counts.astype(float))
    assert np.abs(accuracy - right).max() < 0.03


def test_quality_scorer_separates_junk(spark, odd):
    rng = np.random.default_rng(4)
    prose = lambda: " ".join(f"{a}{b}" for a, b in zip(rng.choice(list("abcdefgh"), 80), rng.integers(0, 99, 80))) + "."
    rows = [(i, ("buy now " * 40 if i % 8 == 1 else prose().replace("a", "$%#")) if i % 4 == 1 else prose()) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    model = quality_classifier.train_quality(docs)
    assert all(r.kept == (r.doc_id % 4 != 1) for r in quality_classifier.score_quality(docs, model).collect())
    assert quality_classifier.score_quality(odd, model).where("text is null and kept").isEmpty()
    assert quality_classifier.score_quality(docs, quality_classifier.train_quality(docs.limit(0))).count() == 400


def test_documents_without_an_id_do_not_swell_the_sample(spark):
    docs = spark.range(4000).selectExpr("if(id % 2 = 0, id, null) as doc_id", "concat('some words ', id) as text")
    sample = hashed_sample(docs, 400, 4000)
    assert 100 < sample.where("doc_id is null").count() < 300 and 100 < sample.where("doc_id is not null").count() < 300
    assert hashed_sample(docs, 4000, 4000).count() == 4000


def test_long_texts_reach_python_a_few_mb_at_a_time(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes]), pa.array([batch.num_rows])], ["bytes", "n"])

    docs = spark.range(0, 4000, 1, 1).select("id", F.repeat(F.lit("word "), 1000).alias("text"))
    got = map_texts(docs, sizes, "bytes bigint, n bigint").collect()
    assert sum(r.n for r in got) == 4000
    assert max(r.bytes for r in got) < 5_000_000
