"""Tests for language identification on held-out texts and decoding of synthetic margins."""

import random

import numpy as np
import pytest

from grandstand.llm import jobs
from grandstand.llm.language_id import (
    LanguageModel,
    build_codewords,
    fit_language_model,
    identify_language,
)
from tests.llm import samples
from tests.samples import make_df

SCHEMA = "text string, lang string"


def predict_languages(spark, model, texts):
    docs = samples.with_colliding_columns(samples.documents(spark, texts), "score")
    return sorted(identify_language(docs, model).collect())


@pytest.mark.parametrize(
    "languages, distance", [(2, 1), (3, 2), (4, 4), (6, 16), (7, 12), (100, 18)]
)
def test_codewords_meet_min_hamming_distance_with_no_constant_bits(languages, distance):
    codes = build_codewords(languages)
    hamming_distances = (codes[:, None] != codes).sum(axis=2)[
        np.triu_indices(languages, 1)
    ]
    assert (
        hamming_distances.min() >= distance
        and (np.abs(codes.sum(axis=0)) < languages).all()
    )


def test_decoding_corrects_single_bit_errors_and_downweights_unreliable_bits():
    codes = build_codewords(4)
    model = LanguageModel(list("abcd"), codes, np.full(codes.shape, 1 / 7), None)
    for index, code in enumerate(codes):
        assert (model.scores(code * (1 - 2 * np.eye(7))).argmax(axis=1) == index).all()
    midpoint = (codes[:1] + codes[1:2]) / 2
    assert model.scores(midpoint)[0, 0] == pytest.approx(model.scores(midpoint)[0, 1])
    model.reliability[1] = (codes[0] == codes[1]) / 3
    assert model.scores(midpoint).argmax() == 1


def test_predicts_language_of_held_out_documents(spark, corpus, corpus_dir):
    rows = jobs.document_languages(spark, corpus_dir).join(corpus, "doc_id").collect()
    held_out = [row for row in rows if row.held_out]
    assert len(rows) == corpus.count() and len(held_out) > len(rows) / 4
    assert np.mean([row.lang_pred == row.lang for row in held_out]) >= 0.99
    assert np.mean([row.ambiguous for row in rows]) < 0.005
    assert all(0 <= row.score <= 1 for row in rows)


def test_learns_many_imbalanced_languages_from_small_sample(spark):
    rng = random.Random(7)
    alphabets = {
        f"l{n}": "".join(rng.sample("abcdefghijklmnopжзий漢字", 12)) for n in range(20)
    }
    labelled = [
        (samples.prose(rng, 200, alphabets[lang]), lang)
        for lang in [*alphabets] * 15 + ["l0"] * 300
    ]
    model = fit_language_model(make_df(spark, labelled, SCHEMA), texts_per_language=20)
    rows = predict_languages(
        spark,
        model,
        [samples.prose(rng, 40, alphabet) for alphabet in alphabets.values()],
    )
    assert [row.lang_pred for row in rows] == list(alphabets)


@pytest.mark.parametrize("flood", [["abc cab"] * 5000, [str(n) for n in range(5000)]])
def test_duplicate_and_non_alphabetic_texts_do_not_shrink_training_sample(spark, flood):
    rng = random.Random(8)
    labelled = [
        (samples.prose(rng, 30, alphabet), alphabet) for alphabet in ["abc", "pqr"] * 9
    ]
    labelled.append(("abc cab", "abc"))
    baseline_model, noisy_model = (
        fit_language_model(make_df(spark, rows, SCHEMA), texts_per_language=10)
        for rows in (labelled, labelled + [(text, "abc") for text in flood])
    )
    assert noisy_model.languages == ["abc", "pqr"]
    assert np.array_equal(noisy_model.weights, baseline_model.weights)


def test_handles_edge_case_mixed_language_and_long_texts(spark):
    labelled = [("abc bca cab " * 9, "x"), ("pqr qrp rpq " * 9, "y")] * 2
    labelled += [(None, "z"), ("1 2", "z"), ("zzz", None)]
    model = fit_language_model(make_df(spark, labelled, SCHEMA))
    assert model.languages == ["x", "y"]
    texts = [
        "abc " * 100_000 + "PQR " * 400_000,
        "abc pqr " * 50,
        *samples.EDGE_CASE_TEXTS,
    ]
    long_row, mixed_row, *edge_cases = predict_languages(spark, model, texts)
    assert long_row.lang_pred == "y" and not long_row.ambiguous and mixed_row.ambiguous
    samples.assert_colliding_columns_preserved(edge_cases)
    for row in edge_cases:
        has_letters = any(map(str.isalpha, row.text or ""))
        assert (row.lang_pred != "und") == (row.score > 0) == has_letters
    assert predict_languages(spark, model, [edge_cases[5].text])[
        0
    ].score == pytest.approx(edge_cases[5].score)


@pytest.mark.parametrize(
    "labelled, expected", [([], ("und", 0)), ([("abc", "x")], ("x", 1))]
)
def test_handles_fewer_than_two_languages(spark, labelled, expected):
    model = fit_language_model(make_df(spark, labelled, SCHEMA))
    assert [
        (row.lang_pred, row.score) for row in predict_languages(spark, model, ["text"])
    ] == [expected]
    assert predict_languages(spark, model, []) == []
