"""Tests that benchmark items are detected at any position and clean documents are retained."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparison import collect_sorted_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    generate_text,
)
from wayfold.llm.decontamination import Decontaminator
from wayfold.llm.queries import SCHEMAS
from wayfold.llm.simhash import HammingIndex, CumulativeBitCounts
from wayfold.sources.tables import create_literal_table


def make_benchmark_df(spark, texts):
    return create_literal_table(spark, SCHEMAS["benchmark"], list(enumerate(texts)))


@pytest.mark.parametrize("window", [1, 14, 255, 300, 701])
def test_fingerprints_match_bitwise_majority_per_window(window):
    features = np.random.default_rng(0).integers(0, 2**64, 700, np.uint64)
    bits = np.unpackbits(features.view(np.uint8)).reshape(-1, 64)
    majorities = (2 * bits[i : i + window].sum(0) > window for i in range(701 - window))
    expected = [np.packbits(majority).view(np.uint64)[0] for majority in majorities]
    assert (
        CumulativeBitCounts(features, window).fingerprints(window).tolist() == expected
    )


@pytest.mark.parametrize("radius", [0, 3, 7, 10])
def test_hamming_index_finds_all_fingerprints_within_radius(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(0, 2**64, 200, np.uint64)
    noise = np.packbits(rng.random((4000, 64)) < (radius + 1) / 64).view(np.uint64)
    probes = np.tile(fingerprints, 20) ^ noise
    matches = np.concatenate(list(HammingIndex(fingerprints, radius).search(probes)))
    expected = np.argwhere(np.bitwise_count(probes[:, None] ^ fingerprints) <= radius)
    assert np.array_equal(np.unique(matches[:, :2], axis=0), expected)


def test_detects_verbatim_and_reformatted_items_at_any_block_size(spark, large_spark):
    rng = random.Random(0)
    items = [
        generate_text(rng, n_words, "south")
        for n_words in (5, 14, 15, 16, 30, 35, 59, 300)
    ]
    rows, expected = [], []
    for item_id, item in enumerate(items):
        reformatted = "!! ".join(item.upper().split())
        cases = [(0, 0, item), (40, 0, reformatted), (0, 9, item), (16_380, 5, item)]
        for words_before, words_after, text in cases:
            expected.append((len(rows), item_id, words_before, 0, 1.0))
            rows.append(
                (
                    len(rows),
                    f"{generate_text(rng, words_before)}\n{text} {generate_text(rng, words_after)}",
                )
            )
    midpoint = len(items[4]) // 2
    shuffled = " ".join(rng.sample(items[4].split(), 30))
    clean_texts = [
        items[4][: midpoint // 2],
        items[4][midpoint + 20 :],
        shuffled,
        generate_text(rng, 5000, "south"),
    ]
    rows += enumerate([*clean_texts, *EDGE_CASE_TEXTS], len(rows))
    for session, block_words in ((spark, 10**6), (large_spark, 200)):
        decontaminator = Decontaminator(
            make_benchmark_df(session, [*items, None, " ?"]), block_words=block_words
        )
        assert collect_sorted_rows(
            decontaminator.leaks(make_documents_df(session, rows))
        ) == sorted(expected, key=repr)


def test_detects_most_items_with_one_word_edit(spark):
    rng = random.Random(1)
    items = [generate_text(rng, rng.randint(25, 60)) for _ in range(200)]
    texts = [
        f"{generate_text(rng, 50)} {apply_random_edits(rng, item, 1)} {generate_text(rng, 50)}"
        for item in items
    ]
    leaks_df = Decontaminator(make_benchmark_df(spark, items)).leaks(
        make_documents_df(spark, list(enumerate(texts)))
    )
    leaks = leaks_df.collect()
    assert all(row.doc_id == row.item_id for row in leaks)
    assert len(leaks) >= 0.9 * len(items)


def get_shingles(words: list[str]) -> list[tuple]:
    return [tuple(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]


def brute_force_leaks(items: list[str], texts: list[str]) -> dict[tuple, float]:
    doc_freqs = Counter(
        shingle for item in items for shingle in set(get_shingles(item.split()))
    )
    leaks, unseen_weight = {}, math.log1p(len(items))
    for item_id, item in enumerate(map(str.split, items)):
        item_counts = Counter(item_shingles := get_shingles(item))
        weights = {
            shingle: math.log1p(len(items) / doc_freqs[shingle])
            for shingle in item_shingles
        }
        for doc_id, words in enumerate(map(str.split, texts)):
            for offset in range(1 - len(item), len(words)):
                window = words[max(offset, 0) : offset + len(item)]
                window_shingles = get_shingles(window)
                is_aligned = any(
                    a == b
                    for a, b in zip(window_shingles, item_shingles[max(-offset, 0) :])
                )
                is_full_window = len(window) == min(len(item), len(words))
                if (is_aligned or is_full_window) and not weights.keys().isdisjoint(
                    window_shingles
                ):
                    intersection_weight, union_weight = (
                        math.fsum(
                            n * weights.get(shingle, unseen_weight)
                            for shingle, n in counts.items()
                        )
                        for counts in (
                            Counter(window_shingles) & item_counts,
                            Counter(window_shingles) | item_counts,
                        )
                    )
                    if intersection_weight / union_weight >= leaks.get(
                        (doc_id, item_id), 0.5
                    ):
                        leaks[doc_id, item_id] = intersection_weight / union_weight
    return leaks


def test_leaks_match_brute_force_for_truncated_and_edited_items(spark):
    rng, texts = random.Random(3), []
    items = [
        generate_text(rng, n_words) for n_words in (1, 2, 3, 14, 21, 30, 37, 44, 50, 59)
    ]
    items += [f"{items[5]} {generate_text(rng, 9)}", "ha " * 11 + "ho"]
    for item in items:
        words = item.split()
        excerpt_lengths = [
            math.ceil(fraction * len(words)) for fraction in (0.6, 0.7, 0.8)
        ]
        excerpts = [
            " ".join(part) for n in excerpt_lengths for part in (words[:n], words[-n:])
        ]
        for variant in [
            *excerpts,
            *(apply_random_edits(rng, item, n) for n in (2, 3, 4) if n < len(words)),
        ]:
            prefix, suffix = (
                generate_text(rng, rng.choice([0, 20, 20])) for _ in range(2)
            )
            texts.append(f"{prefix} {variant} {suffix}")
    leaks_df = Decontaminator(make_benchmark_df(spark, items)).leaks(
        make_documents_df(spark, list(enumerate(texts)))
    )
    actual = {(row.doc_id, row.item_id): row.similarity for row in leaks_df.collect()}
    expected = brute_force_leaks(items, texts)
    assert len(actual) == len(expected) == 100
    assert actual == pytest.approx(expected)


def test_similarity_weights_shingles_by_idf(spark):
    decontaminator = Decontaminator(
        make_benchmark_df(spark, ["a b c d e", "a b c x y"]), threshold=0.1
    )
    leaks = decontaminator.leaks(make_documents_df(spark, [(1, "a b c e d")])).collect()
    common_idf = math.log(1 + 2 / 2)
    rare_idf = math.log(1 + 2 / 1)
    assert sorted(leak.item_id for leak in leaks) == [0, 1]
    assert [leak.similarity for leak in leaks] == pytest.approx(
        [common_idf / (common_idf + 4 * rare_idf)] * 2
    )


def test_flags_rows_by_text_despite_duplicate_or_null_ids(spark):
    item = generate_text(random.Random(2), 20)
    rows = [
        (1, item),
        (1, item),
        (1, "clean"),
        (None, item),
        (None, "clean"),
        (2, None),
    ]
    docs = make_documents_df(spark, rows).withColumn("row_key", F.lit("mine"))
    decontaminator = Decontaminator(make_benchmark_df(spark, [item, item]))
    expected = [
        (i, True, 2, 1.0) if text == item else (i, False, 0, 0.0) for i, text in rows
    ]
    assert collect_sorted_rows(decontaminator.judge(docs)) == sorted(expected, key=repr)
    assert collect_sorted_rows(decontaminator.remove(docs)) == collect_sorted_rows(
        docs.where(~docs.text.eqNullSafe(item))
    )
    assert collect_sorted_rows(
        Decontaminator(make_benchmark_df(spark, [])).remove(docs)
    ) == collect_sorted_rows(docs)
