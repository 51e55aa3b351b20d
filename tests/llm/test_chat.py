"""Tests for formatting reply trees as conversations and parsing them. All turns are synthetic."""

from __future__ import annotations

import random
from hashlib import sha256
from statistics import mean

from pyspark.sql import functions as F

from tests.comparison import collect_sorted_rows
from wayfold.llm.chat import ChatTemplate, to_reply_chains, format_reply_trees
from wayfold.llm.queries import SCHEMAS, chat_digests
from wayfold.sources.tables import create_literal_table

MESSAGES_SCHEMA = "tree_id long, message_id long, parent_id long, role string, text string, score double"
TEMPLATE = ChatTemplate()


def collect_branches(spark, rows, max_branches):
    messages_df = create_literal_table(spark, MESSAGES_SCHEMA, rows).withColumn(
        "tree", F.lit("mine")
    )
    formatted_df = format_reply_trees(messages_df, branches=max_branches)
    texts = TEMPLATE.parse(F.col("formatted"))["text"]
    return collect_sorted_rows(formatted_df.select("tree_id", "rank", "leaf_id", texts))


def test_branches_and_ranks_match_tree_traversal(spark, large_spark):
    rng, rows, expected = random.Random(0), [], []
    parent_fns = {
        1: lambda n: rng.randrange(-1, n),
        2: lambda n: n - 1,
        None: lambda n: min(n - 1, 0),
    }
    for tree_id, get_parent in parent_fns.items():
        parents = [get_parent(n) for n in range(15)]
        scores = [rng.choice([None, 1.0, 2.0]) for _ in parents]
        rows += [(tree_id, n, parents[n], "user", str(n), scores[n]) for n in range(15)]
        scored_branches = []
        for leaf in set(range(15)) - set(parents):
            path = [leaf]
            while parents[path[0]] >= 0:
                path.insert(0, parents[path[0]])
            score = mean([scores[n] for n in path if scores[n]] or [0])
            scored_branches.append((-score, leaf, list(map(str, path))))
        expected += [
            (tree_id, rank, *rest)
            for rank, (_, *rest) in enumerate(sorted(scored_branches), 1)
        ]
    expected.sort(key=repr)
    assert collect_branches(large_spark, rows, None) == expected
    assert collect_branches(spark, rows, 2) == [row for row in expected if row[1] <= 2]


def test_keeps_valid_branches_despite_cycles_duplicates_and_missing_ids(spark):
    edges = [
        (1, None),
        (2, 1),
        (2, 1),
        (None, 2),
        (3, 4),
        (4, 3),
        (5, 4),
        (6, 6),
        (7, 99),
    ]
    rows = [
        (0, message_id, parent_id, "user", str(message_id), None)
        for message_id, parent_id in edges
    ]
    assert collect_branches(spark, rows, 5) == [(0, 1, 2, ["1", "2"]), (0, 2, 7, ["7"])]


def test_adversarial_texts_round_trip_and_loss_mask_covers_only_assistant_text(spark):
    rng = random.Random(1)
    special_tokens = [
        TEMPLATE.opener,
        TEMPLATE.separator,
        TEMPLATE.closer,
        *TEMPLATE.reserved,
    ]
    fragments = [
        *special_tokens,
        "\\",
        "<",
        "|>",
        "<\\|im_end|>",
        "\n",
        "é😀",
        "$1",
        "assistant",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 8))) for _ in range(79)
    ] + ["x" * 10**5]
    turns = [(rng.choice(["user", "assistant", text[:30]]), text) for text in texts]
    rows = [(n // 4, n, *turn) for n, turn in enumerate(turns)]
    chains_df = to_reply_chains(
        create_literal_table(spark, SCHEMAS["conversations"], rows)
    )
    formatted_df = format_reply_trees(chains_df)
    conversations = formatted_df.withColumn(
        "turns", TEMPLATE.parse(F.col("formatted"))
    ).collect()
    assert len(conversations) == 20
    for row in conversations:
        expected_turns = turns[4 * row.tree_id :][:4]
        assert list(map(tuple, row.turns)) == expected_turns
        assert [row.formatted.count(token) for token in special_tokens] == [
            4,
            4,
            4,
            0,
            0,
            0,
            0,
            0,
        ]
        span_texts = [row.formatted[span.start : span.end] for span in row.loss_spans]
        encoded = row.formatted.encode()
        assert span_texts == [
            encoded[span.byte_start : span.byte_end].decode() for span in row.loss_spans
        ]
        unescaped = [
            "\\".join(p.replace("\\", "") for p in text.split("\\\\"))
            for text in span_texts
        ]
        assert unescaped == [
            text for role, text in expected_turns if role == "assistant"
        ]


def test_chat_digests_handle_nulls_and_duplicates(spark):
    rows = [(None, None, "assistant", "last"), (None, 1, None, None)] + [
        (None, 0, "user", "é")
    ] * 2
    (row,) = chat_digests(
        create_literal_table(spark, SCHEMAS["conversations"], rows)
    ).collect()
    turns_digest = sha256(
        "user\né\nuser\né\n\n\nassistant\nlast\n".encode()
    ).hexdigest()
    assert row[:5] == (None, 4, turns_digest, 4, sha256(b"last").hexdigest())
