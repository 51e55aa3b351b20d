"""Tests that BPE encoding and decoding match the `tokenizers` library."""

from __future__ import annotations

import os
import random
import struct

import pytest
from tokenizers import Tokenizer

from tests.llm.made_up import EDGE_CASE_TEXTS, make_documents_df
from wayfold.llm.bpe import DEFAULT_FILE, BytePairCodec, MergeRules
from wayfold.sources.tables import create_literal_table


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))


def test_encode_matches_reference_tokenizer_and_round_trips(spark, library):
    rng = random.Random(0)
    whitespace = [
        chr(code_point) for code_point in range(0x3100) if chr(code_point).isspace()
    ]
    fragments = [
        *whitespace,
        *"  \n'sta1.é漢😀",
        "'ll",
        "the",
        "<|endoftext|>",
        "<|end",
        chr(0x88F),
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(1500)]
    texts += [*EDGE_CASE_TEXTS * 2, "".join(map(chr, range(0, 0xD800, 7))), " " * 5000]
    texts.append("'s".join(map(chr, range(0xE000, 0x110000, 97))))
    codec = BytePairCodec()
    docs = make_documents_df(spark, list(enumerate(texts))).withColumn(
        "ids", codec.encode("text")
    )
    results = docs.select(
        "text", "ids", codec.decode("ids"), codec.round_trip("text")
    ).collect()
    assert len(results) == len(texts)
    for text, ids, decoded, round_trip in results:
        assert ids == library.encode(text or "", add_special_tokens=False).ids
        assert decoded == (text or "")
        assert round_trip == (len(ids), struct.pack(f"<{len(ids)}I", *ids), decoded)


def test_decode_matches_reference_tokenizer_for_arbitrary_ids(spark, library):
    rng = random.Random(1)
    id_lists = [rng.choices(range(rng.choice([256, 51_000])), k=12) for _ in range(300)]
    id_lists += [[], None, [None, 65, -4], list(range(50_257))]
    df = create_literal_table(spark, "ids array<int>", [(ids,) for ids in id_lists])
    for ids, decoded in df.select("ids", BytePairCodec().decode("ids")).collect():
        non_negative_ids = [
            token_id for token_id in ids or [] if token_id is not None and token_id >= 0
        ]
        assert decoded == library.decode(non_negative_ids, skip_special_tokens=False)


def test_lower_ranks_merge_first_and_stale_entries_are_skipped():
    merges = MergeRules([(2, 3, 23), (1, 2, 12), (1, 1, 11), (1, 23, 123)], 124)
    assert merges.apply([1, 2, 3]) == [123]
    assert merges.apply([1, 1, 1]) == [11, 1]
    assert merges.apply([]) == []


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairCodec(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
