"""Tests for character n-gram models: Kneser-Ney smoothing, language ID and outlier rejection."""

from __future__ import annotations

import math
import random
import string
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.made_up import EDGE_CASE_TEXTS, make_documents_df, generate_text
from wayfold.llm.language import fit_language_model

_RNG = random.Random(0)
TRAINING_ROWS = [
    (doc_id, generate_text(_RNG, _RNG.randint(1, 60), language), language)
    for doc_id, language in enumerate(["north", "south"] * 300)
]


@pytest.fixture(scope="module")
def model(spark):
    edge_case_rows = [
        (None, None, "north"),
        (1, "123", "digits"),
        (2, generate_text(_RNG, 50, "east"), None),
    ]
    return fit_language_model(
        make_documents_df(spark, TRAINING_ROWS + edge_case_rows).withColumn(
            "calibrates", F.lit(1)
        )
    )


def collect_predictions(spark, model, texts):
    docs = make_documents_df(spark, list(enumerate(texts)))
    return [
        row[1] for row in sorted(docs.select("doc_id", model.predict("text")).collect())
    ]


def get_char_ngrams(text: str) -> list[str]:
    words = "".join(c if c.isalpha() else " " for c in text.lower()).split()
    padded = f"\0\0 {' '.join(words)} "
    return [padded[i : i + 4] for i in range(len(padded) - 3)]


def test_cross_entropy_matches_kneser_ney_definition(model):
    counts = {
        4: Counter(
            g for _, text, _ in TRAINING_ROWS[::2] for g in get_char_ngrams(text)
        )
    }
    for order in (3, 2, 1):
        counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])

    def compute_probability(ngram: str) -> float:
        if not ngram:
            return 2**-16
        context_counts = [
            n for other, n in counts[len(ngram)].items() if other[:-1] == ngram[:-1]
        ]
        discounted_count = max(counts[len(ngram)][ngram] - 0.75, 0)
        backoff_prob = compute_probability(ngram[1:])
        return (
            (discounted_count + 0.75 * len(context_counts) * backoff_prob)
            / sum(context_counts)
            if context_counts
            else backoff_prob
        )

    texts = ["Skve, RD!! hjal 7 um", "x", "lami 漢字 né", "- fjor"]
    expected = [
        np.mean([-math.log2(compute_probability(g)) for g in get_char_ngrams(text)])
        for text in texts
    ]
    assert model.languages == ["north", "south"]
    assert model.cross_entropies(pa.array(["", *texts]))[0][1:, 0] == pytest.approx(
        expected
    )


def test_sharded_model_probabilities_sum_to_one(spark):
    sharded_model = fit_language_model(
        make_documents_df(spark, TRAINING_ROWS), order=3, max_grams=100
    )
    for context in ("sk", "a ", "??"):
        packed_context = np.uint64(ord(context[0]) + (ord(context[1]) << 16))
        ngrams = np.arange(2**16, dtype=np.uint64) << np.uint64(32) | packed_context
        assert [
            probs.sum() for probs in sharded_model.probabilities(ngrams)
        ] == pytest.approx([1, 1])


def test_max_grams_does_not_affect_predictions(spark, model):
    rng = random.Random(4)
    texts = [
        *(generate_text(rng, 30, x) for x in ("north", "south", "east")),
        *EDGE_CASE_TEXTS,
    ]
    expected = collect_predictions(spark, model, texts)
    docs = make_documents_df(spark, list(enumerate(texts)))
    sharded_model = fit_language_model(
        make_documents_df(spark, TRAINING_ROWS), max_grams=100
    )
    assert collect_predictions(spark, sharded_model, texts) == expected
    assert sharded_model.blocks == [("north",), ("south",)]
    assert [
        row.guess
        for row in sorted(sharded_model.with_prediction(docs, "guess").collect())
    ] == expected
    accepted_rows = [
        row for row in sorted(docs.collect()) if not expected[row.doc_id].rejected
    ]
    assert sorted(sharded_model.keep_accepted(docs).collect()) == accepted_rows


def test_unseen_texts_are_identified_and_accepted(spark, model):
    rng = random.Random(1)
    languages = ["north", "south"] * 200
    predictions = collect_predictions(
        spark, model, [generate_text(rng, rng.randint(2, 300), x) for x in languages]
    )
    assert [row.lang_pred for row in predictions] == languages
    assert all(0.9 < row.score <= 1 and not row.rejected for row in predictions)


def test_unknown_languages_are_rejected_and_texts_without_letters_are_undetermined(
    spark, model
):
    unknown_language_texts = [
        generate_text(random.Random(2), 30, "east"),
        "the quick brown fox jumps over the lazy dog",
    ]
    predictions = collect_predictions(
        spark, model, [*unknown_language_texts, "12 + 3", *EDGE_CASE_TEXTS]
    )
    assert all(
        row.rejected and row.lang_pred in model.languages for row in predictions[:2]
    )
    assert [tuple(row) for row in predictions[2:6]] == [("und", 0.0, None, True)] * 4
    assert all(
        row.lang_pred in model.languages and 0 < row.score <= 1
        for row in predictions[6:]
    )


def test_rejection_threshold_is_robust_to_labelled_noise(spark):
    # Synthetic noise: random letters labelled as a known language.
    rng = random.Random(3)
    clean_rows = [
        (n, generate_text(rng, 40, x), x)
        for n, x in enumerate(["north", "south"] * 1500)
    ]
    noise_rows = [
        (-n, "".join(rng.choices(string.ascii_letters, k=2000)), "north")
        for n in range(1, 61)
    ]
    docs = make_documents_df(spark, clean_rows + noise_rows)
    accepted_df = fit_language_model(docs).keep_accepted(docs)
    assert sorted(row.doc_id for row in accepted_df.select("doc_id").collect()) == list(
        range(3000)
    )
    assert fit_language_model(docs, stray_share=0).keep_accepted(docs).count() == 3060


def test_language_ties_are_broken_alphabetically(spark):
    tied_model = fit_language_model(
        make_documents_df(spark, [(1, "same text", "b"), (2, "same text", "a")])
    )
    assert collect_predictions(spark, tied_model, ["same"])[0][:2] == ("a", 0.5)


def test_model_without_labels_rejects_only_texts_without_letters(spark):
    docs = make_documents_df(spark, [(1, "words"), (1, "words"), (2, "42"), (3, None)])
    docs = docs.withColumn("rejected", F.lit("mine"))
    accepted_df = fit_language_model(docs).keep_accepted(docs)
    assert accepted_df.collect() == docs.where("doc_id = 1").collect()
