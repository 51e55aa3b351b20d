"""Tests for the built-in queries and the corpus pipeline on sample and empty tables."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.made_up import make_documents_df, apply_random_edits, generate_text
from wayfold.llm import queries, queries_sql
from wayfold.llm.bpe import DEFAULT_FILE
from wayfold.scratch import store
from wayfold.sources.tables import table_path

QUERIES = {
    query.__name__: query
    for query in (
        corpus_pipeline.run,
        queries.jaccard_join,
        queries.class_model_scores,
        queries.embedding_duplicates,
        queries.chat_formatting,
        queries.language_id,
        queries.benchmark_contamination,
        queries.virtual_slot_shards,
        queries.bpe_round_trip,
        queries.secret_scan,
        queries.url_verdicts,
    )
}


def run_all(spark, data_dir: str) -> dict:
    def run_query(query) -> pa.Table:
        return query(spark.newSession(), data_dir).toArrow()

    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_query, query) for name, query in QUERIES.items()}


@pytest.fixture(scope="module")
def result(spark, small_dir):
    futures = run_all(spark, small_dir)
    return lambda name: futures[name].result().to_pylist()


@pytest.fixture(scope="module")
def docs(small_dir) -> dict[int, dict]:
    rows = pq.read_table(table_path(small_dir, "documents")).to_pylist()
    return {row["doc_id"]: row for row in rows}


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))


@pytest.mark.parametrize(
    ("name", "sql"),
    [
        pytest.param("jaccard_join", queries_sql.JACCARD_GROUPS, id="jaccard"),
        pytest.param(
            "embedding_duplicates", queries_sql.EMBEDDING_GROUPS, id="embeddings"
        ),
        pytest.param("url_verdicts", queries_sql.URL_VERDICTS, id="urls"),
    ],
)
def test_query_matches_reference_sql(result, small_dir, name, sql):
    with duckdb.connect() as connection:
        for table in queries.SCHEMAS:
            connection.read_parquet(table_path(small_dir, table)).create_view(table)
        expected = pa.table(connection.sql(sql)).to_pylist()
    assert sorted(result(name), key=repr) == sorted(expected, key=repr)


def test_token_digests(result, docs, library):
    assert len(result("bpe_round_trip")) == len(docs)
    for row in result("bpe_round_trip"):
        text = docs[row["doc_id"]]["text"]
        assert (
            row["ids_sha256"]
            == sha256(np.array(library.encode(text).ids, "<u4")).hexdigest()
        )
        assert row["decoded_sha256"] == sha256(text.encode()).hexdigest()


def test_shards_contain_all_documents(result, docs):
    rows = result("virtual_slot_shards")
    encoded_texts = {doc_id: doc["text"].encode() for doc_id, doc in docs.items()}
    expected = {
        doc_id: (len(text) + 16, zlib.crc32(text))
        for doc_id, text in encoded_texts.items()
    }
    assert {row["doc_id"]: (row["size"], row["text_crc32"]) for row in rows} == expected
    counts = Counter(row["shard"] for row in rows)
    expected_slots = [
        (shard, slot) for shard in range(40) for slot in range(counts[shard])
    ]
    assert (
        len(counts) == 40
        and sorted((row["shard"], row["slot"]) for row in rows) == expected_slots
    )


def test_flags_documents_containing_benchmark_items(result, docs, small_dir):
    items = pq.read_table(table_path(small_dir, "benchmark"))["text"].to_pylist()
    expected_ids = {
        doc_id
        for doc_id, doc in docs.items()
        if any(item in doc["text"] for item in items)
    }
    flagged_ids = {
        row["doc_id"]
        for row in result("benchmark_contamination")
        if row["contaminated"]
    }
    assert flagged_ids == expected_ids != set()


def test_language_id_accuracy_on_held_out_documents(result, docs):
    held_out = [row for row in result("language_id") if row["held_out"]]
    expected_ids = {doc_id for doc_id in docs if zlib.crc32(b"%d" % doc_id) % 5 == 0}
    assert {row["doc_id"] for row in held_out} == expected_ids
    assert (
        np.mean([row["lang_pred"] == docs[row["doc_id"]]["lang"] for row in held_out])
        >= 0.95
    )


def test_class_model_outperforms_baseline_on_held_out_documents(result):
    held_out = [row for row in result("class_model_scores") if row["held_out"]]
    assert sum(row["score"] for row in held_out) > sum(
        row["base_score"] for row in held_out
    )


def test_secret_counts_and_digests(spark, medium_dir):
    docs_df = queries.read_corpus_table(spark, medium_dir, "documents")
    rows = queries.secret_scan(spark, medium_dir).join(docs_df, "doc_id").collect()
    assert any(row.spans for row in rows)
    for row in rows:
        assert row.n_hex == len(re.findall("[0-9a-f]{24,}", row.text))
        assert row.base_sha256 == sha256(row.spans.encode()).hexdigest()


def test_assignment_span_starts_at_keyword(spark, tmp_path):
    # These credentials are fake.
    cases = [
        (None, (0, 0, 0), "", ""),
        ("token=short", (0, 0, 0), "", ""),
        ('😀 API_Key" : "abc+def"', (1, 0, 0), "assign:2:21", ""),
        (f"secret={'a1' * 12}", (1, 0, 1), "assign:0:31,hex:7:31", ""),
        ("passwd: AKIA" + "MADEUP0123456789", (1, 1, 0), "assign:0:28,access:8:28", ""),
        ("token=madeup token%3Dmadeup", (1, 0, 0), "assign:0:12", ",assign:13:27"),
    ]
    input_rows = [(doc_id, case[0]) for doc_id, case in enumerate(cases)]
    make_documents_df(spark, input_rows).write.parquet(
        table_path(tmp_path, "documents")
    )
    rows = sorted(queries.secret_scan(spark, str(tmp_path)).collect())
    assert [row[1:] for row in rows] == [
        (
            *counts,
            sha256(plaintext_spans.encode()).hexdigest(),
            plaintext_spans + encoded_spans,
        )
        for _, counts, plaintext_spans, encoded_spans in cases
    ]


def test_chat_formatting_round_trips_conversations(result, small_dir):
    turns = (
        pq.read_table(table_path(small_dir, "conversations"))
        .sort_by("turn")
        .to_pylist()
    )
    digests = {turn["conv_id"]: sha256() for turn in turns}
    for turn in turns:
        digests[turn["conv_id"]].update(f"{turn['role']}\n{turn['text']}\n".encode())
    actual = {row["conv_id"]: row["turns_sha256"] for row in result("chat_formatting")}
    assert actual == {
        conv_id: digest.hexdigest() for conv_id, digest in digests.items()
    }


def test_pipeline_retains_most_documents(result, docs):
    assert 0.7 * len(docs) < len(result("run")) < len(docs)
    assert all(row["round_trips"] for row in result("run"))


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path, library):
    rng = random.Random(0)
    benchmark_text, texts = generate_text(rng, 30), [
        generate_text(rng, 150) for _ in range(100)
    ]
    pq.write_table(
        pa.table({"item_id": [1], "text": [benchmark_text]}),
        tmp_path / "benchmark.parquet",
    )
    texts[1] += f" {benchmark_text}"
    # This credential is fake.
    texts[2] += " token=skverd"
    texts += [
        None,
        "",
        "42",
        generate_text(rng, 80, "east"),
        texts[0],
        apply_random_edits(rng, texts[3], 1),
    ]
    rows = [
        (doc_id, text, "north" if doc_id < 100 else None)
        for doc_id, text in enumerate(texts)
    ]
    df = make_documents_df(spark, [*rows, rows[4]]).withColumn(
        "redacted", F.lit("mine")
    )

    input_columns, ids_by_stage = df.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert df.columns == input_columns
        df = store(stage(spark, df, str(tmp_path)), "stage").frame
        ids_by_stage.append(sorted(row.doc_id for row in df.collect()))
    assert ids_by_stage[0] == sorted([*range(100), 4, 104, 105])
    assert ids_by_stage[1] == list(range(100))
    assert ids_by_stage[2] == ids_by_stage[3] == ids_by_stage[4] == [0, *range(2, 100)]
    token_ids = np.frombuffer(df.where("doc_id = 2").head().token_ids, "<u4")
    assert library.decode(token_ids.tolist()) == texts[2].replace(
        "=skverd", "=[REDACTED]"
    )


def test_empty_tables_return_empty_results(spark, small_dir, tmp_path):
    for name in queries.SCHEMAS:
        empty_table = pq.read_schema(table_path(small_dir, name)).empty_table()
        pq.write_table(empty_table, table_path(tmp_path, name))
    row_counts = {
        name: len(future.result())
        for name, future in run_all(spark, str(tmp_path)).items()
    }
    assert row_counts == dict.fromkeys(QUERIES, 0)
