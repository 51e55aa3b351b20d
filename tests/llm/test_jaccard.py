"""Tests that the Jaccard similarity join matches a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tests.comparison import collect_sorted_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    brute_force_components,
    generate_text,
    split_words,
)
from wayfold.llm import arrays, shingle_counts
from wayfold.llm.cells import Tile
from wayfold.llm.jaccard import JaccardJoin
from wayfold.llm.prefix_filters import PrefixJoin
from wayfold.llm.words import set_digests, shingle_sets


def get_shingles(text: str | None, width: int) -> set[tuple]:
    words = split_words(text)
    return {
        tuple(words[i : i + width]) for i in range(max(len(words) - width, 0) + 1)
    } - {()}


def brute_force_groups(rows, threshold=Fraction(4, 5), width=5) -> list[tuple]:
    ids = [row[0] for row in rows]
    sets = [get_shingles(row[1], width) for row in rows]

    def is_similar(a: int, b: int) -> bool:
        overlap = len(sets[a] & sets[b])
        return overlap > 0 and overlap >= threshold * (
            len(sets[a]) + len(sets[b]) - overlap
        )

    groups = brute_force_components(ids, is_similar)
    return sorted(
        ((i, len(s), g[1], g[0]) for i, s, g in zip(ids, sets, groups)), key=repr
    )


def corpus() -> list[tuple]:
    rng = random.Random(1)
    base_text = generate_text(rng, 90)
    boilerplate = generate_text(rng, 70)
    revisions = [generate_text(rng, 120)]
    for _ in range(25):
        revisions.append(apply_random_edits(rng, revisions[-1], 2))
    unique_words = [f"w{i}" for i in range(105)]
    duplicated_text = generate_text(rng, 60)
    texts = [
        *(apply_random_edits(rng, base_text, rng.randint(0, 3)) for _ in range(90)),
        *(f"{boilerplate} {generate_text(rng, rng.randint(0, 40))}" for _ in range(40)),
        *(generate_text(rng, rng.randint(1, 60)) for _ in range(40)),
        *revisions,
        # At the 0.8 threshold, sets of 100 and 80 shingles match, as do 80 and 64, but not 64 and 51.
        *(" ".join(unique_words[: size + 4]) for size in (100, 80, 64, 51)),
        # A heavily duplicated text whose only near duplicate lacks a few of its shingles.
        *[f"{duplicated_text} one end"] * 15,
        f"{duplicated_text} another ending",
        *EDGE_CASE_TEXTS * 2,
    ]
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        (0, texts[0]),
        (1, base_text),
        (None, base_text),
        (None, "alone here"),
    ]


def test_groups_match_brute_force(spark):
    rows = corpus()
    docs = make_documents_df(spark, rows).withColumns(
        dict.fromkeys(["id", "size", "set"], F.lit("x"))
    )
    assert collect_sorted_rows(JaccardJoin().groups(docs)) == brute_force_groups(rows)


def test_groups_match_brute_force_with_tiling_salting_and_custom_settings(large_spark):
    rows = corpus()
    join = JaccardJoin(threshold=0.7, width=3, orders=4, tile_shingles=12_000)
    groups_df = join.groups(make_documents_df(large_spark, rows))
    assert collect_sorted_rows(groups_df) == brute_force_groups(
        rows, Fraction(7, 10), 3
    )


def test_deduplicate_keeps_one_row_per_group(large_spark):
    rng = random.Random(2)
    text = generate_text(rng, 200)
    other_text = generate_text(rng, 200)
    rows = [
        (5, text),
        (3, apply_random_edits(rng, text, 1)),
        (None, text),
        (7, other_text),
        (7, other_text),
        (8, other_text),
    ]
    rows += [(5, "same id, other text"), (9, None), (10, ""), (None, "no id")]
    docs = make_documents_df(large_spark, rows).withColumn("row_key", F.lit("mine"))
    deduped_df = JaccardJoin().deduplicate(docs)
    assert deduped_df.columns == docs.columns
    expected = [(*rows[i], "mine") for i in (1, 3, 6, 7, 8, 9)]
    assert collect_sorted_rows(
        deduped_df.select("doc_id", "text", "row_key")
    ) == sorted(expected, key=repr)


def test_counts_only_shared_shingles_across_repeated_bucket_merges(monkeypatch):
    monkeypatch.setattr(shingle_counts, "_BUCKET_SHINGLES", 50)
    texts = [text or "" for _, text in corpus()] + [""] * 14
    sets = [frozenset(get_shingles(text, 5)) for text in texts]
    doc_freqs = Counter(shingle for shingle_set in set(sets) for shingle in shingle_set)
    expected, actual = Counter(), Counter()
    for (key, _), shingles in zip(
        set_digests(shingle_sets(pa.array(texts), 5)).tolist(), sets
    ):
        expected[key] += sum(doc_freqs[shingle] > 1 for shingle in shingles)

    chunks = (
        shingle_sets(pa.array(texts[i : i + 7]), 5) for i in range(0, len(texts), 7)
    )
    single_bucket_counts = (
        shingle_counts._compute_partial_counts(chunk, 2**31) for chunk in chunks
    )
    for batch in shingle_counts._merge_partial_counts(
        filter(len, single_bucket_counts)
    ):
        for row in batch.filter(batch["of_set"]).to_pylist():
            actual[row["key"]] += row["n"]
    assert dict(actual) == dict(+expected)


def test_shingle_set_sizes_are_exact_for_edge_case_texts():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        "a b c d",
        "a\x0bb\x0cc\rd e f",
        "\x08 \x0e !",
    ]
    for width in (1, 2, 5):
        sizes = np.diff(shingle_sets(pa.array(["cut off", *texts])[1:], width).offsets)
        assert sizes.tolist() == [len(get_shingles(text, width)) for text in texts]


def test_extra_token_orderings_prune_candidates_without_changing_matches():
    rng = random.Random(3)
    boilerplate = generate_text(rng, 14)
    texts = [
        f"{boilerplate} {generate_text(rng, rng.randint(0, 25))}" for _ in range(80)
    ]
    sets = shingle_sets(pa.array(texts), 5)
    tokens = arrays.to_lists(sets.values.view(np.int64), sets.offsets)
    prefixes = [values[: len(values) // 5 + 1] for values in tokens.to_pylist()]
    tile = Tile(pa.record_batch({"tokens": tokens, "prefix": prefixes}), len(texts), 1)

    def to_pairs(matches) -> set[tuple]:
        return {(probe, row) for probe, rows in matches for row in rows}

    single_order_join = PrefixJoin(Fraction(4, 5), 1)
    multi_order_join = PrefixJoin(Fraction(4, 5), 6)
    assert to_pairs(multi_order_join.candidates(tile)) < to_pairs(
        single_order_join.candidates(tile)
    )
    assert (
        to_pairs(multi_order_join(tile)) == to_pairs(single_order_join(tile)) != set()
    )
