"""Tests that exchange clustering finds word classes and that scoring uses exact counts."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    split_words,
)
from wayfold.llm.class_model import END_TOKEN, fit_class_model
from wayfold.llm.word_classes import exchange_gains, log_likelihood

PARTS_OF_SPEECH = [
    ["the", "a", "this"],
    ["cat", "dog", "fox", "owl"],
    ["runs", "sits", "eats"],
]


def test_exchange_gains_match_log_likelihood_change():
    rng = np.random.default_rng(0)
    bigrams = rng.integers(0, 4, (9, 9))
    classes = rng.integers(0, 4, 9)

    def count_class_bigrams(first_word_class: int) -> np.ndarray:
        membership = np.eye(4)[[first_word_class, *classes[1:]]]
        return membership.T @ bigrams @ membership

    next_counts, prev_counts = (
        np.bincount(classes[1:], counts, 4)
        for counts in (bigrams[0, 1:], bigrams[1:, 0])
    )
    gains = exchange_gains(
        count_class_bigrams(classes[0]),
        classes[0],
        next_counts,
        prev_counts,
        bigrams[0, 0],
    )
    expected = np.array(
        [log_likelihood(count_class_bigrams(target)) for target in range(4)]
    )
    assert gains - gains[0] == pytest.approx(expected - expected[0])


def test_learns_parts_of_speech_and_is_sensitive_to_word_order(spark):
    rng = random.Random(0)
    texts = [" ".join(map(rng.choice, PARTS_OF_SPEECH)) for _ in range(2000)]
    model = fit_class_model(
        make_documents_df(spark, list(enumerate(texts))), n_classes=4
    )
    classes = [set(model.word_classes(words)) for words in PARTS_OF_SPEECH]
    assert sum(map(len, classes)) == len(set.union(*classes))
    eval_df = make_documents_df(
        spark, [(0, "The owl sits"), (1, "sits owl the"), (2, "the gnu sits")]
    )
    grammatical, scrambled, unseen = sorted(model.score(eval_df).collect())
    assert grammatical.score == pytest.approx(math.log10(1 / 36), abs=0.1)
    assert grammatical.base_score == pytest.approx(scrambled.base_score)
    assert max(scrambled.score, unseen.score) < grammatical.score - 3


def test_all_words_at_min_count_are_clustered_by_context(spark):
    # The words share a suffix, so only their contexts differ: nouns come last, verbs come first.
    nouns, verbs = (
        [f"{number}ing" for number in range(parity, 5000, 2)] for parity in (0, 1)
    )
    texts = [f"the {noun}" for noun in nouns] + [f"{verb} it" for verb in verbs]
    docs = spark.createDataFrame([(text,) for text in texts] * 10, "text string")
    model = fit_class_model(docs, sent_words=1000)
    assert set(model.word_classes(nouns)).isdisjoint(model.word_classes(verbs))


def test_counts_are_exact_regardless_of_task_vocabulary_size(spark, large_spark):
    rng = random.Random(1)
    rows = list(
        enumerate(
            [generate_text(rng, rng.randint(1, 80)) for _ in range(60)]
            + EDGE_CASE_TEXTS * 2
        )
    )
    rows += [rows[1], (None, "no id")]
    training_texts = [
        text for doc_id, text in rows if doc_id is not None and doc_id % 3
    ]
    counts = Counter(
        token for text in training_texts for token in [*split_words(text), END_TOKEN]
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)

    scores = []
    for session, limits in (
        (spark, {"sent_words": 10_000}),
        (large_spark, {"sent_words": 5, "block_words": 600}),
    ):
        docs = make_documents_df(session, rows).withColumns(
            {"row": F.lit("mine"), "score": F.lit(0)}
        )
        options = {"n_classes": 3, "sweeps": 1, **limits}
        model = fit_class_model(docs.where("doc_id % 3 != 0"), **options)
        scored = sorted(
            model.score(docs, keep=["doc_id", "text", "row"]).collect(), key=repr
        )
        assert Counter(row[:2] for row in scored) == Counter(rows)
        for row in scored:
            token_counts = [
                counts[token] for token in [*split_words(row.text), END_TOKEN]
            ]
            assert row[2:6] == (
                "mine",
                len(token_counts),
                np.count_nonzero(token_counts),
                counts.total(),
            )
            assert row.base_score == pytest.approx(
                sum(math.log10((n + 0.1) / smoothed_total) for n in token_counts)
            )
        scores.append([row.score for row in scored])
    assert scores[0] == pytest.approx(scores[1]) and max(scores[0]) < 0


def test_unseen_words_have_higher_perplexity_than_rare_words(spark):
    rare_words = [f"{number}ing" for number in range(5000)]
    model = fit_class_model(
        make_documents_df(spark, [(0, " ".join(rare_words))]), n_classes=2, sweeps=0
    )
    seen, unseen = sorted(
        model.score(make_documents_df(spark, [(0, "7ing"), (1, "qzxing")])).collect()
    )
    assert unseen.perplexity > seen.perplexity
