"""From raw documents to token ids: filter by language, deduplicate, decontaminate, redact, encode.

Each stage takes a SparkSession, the previous stage's output, and the data directory. All but the
last preserve the input columns. The first stage drops texts that are null or contain no letters,
and the second drops duplicate rows. Every stage still handles such rows, as well as empty input.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfold.llm.bpe import BytePairCodec
from wayfold.llm.decontamination import Decontaminator
from wayfold.llm.jaccard import JaccardJoin
from wayfold.llm.language import fit_language_model
from wayfold.llm.queries import read_corpus_table
from wayfold.llm.rows import unique_column_name
from wayfold.llm.secret_scan import SecretScanner
from wayfold.scratch import store_result
from wayfold.session import build_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language ID model on the labelled documents and drop texts that match no language."""
    return fit_language_model(docs).keep_accepted(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of exact and near duplicates."""
    return JaccardJoin().deduplicate(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table."""
    return Decontaminator(read_corpus_table(spark, sf_dir, "benchmark")).remove(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute `n_chars` for modified texts."""
    temp_col = unique_column_name(docs, "redacted")
    scanned_df = docs.withColumn(temp_col, SecretScanner().redacted("text"))
    redacted = F.col(temp_col)
    n_chars = F.when(redacted != F.col("text"), F.length(redacted)).otherwise(
        F.col("n_chars")
    )
    return scanned_df.withColumns({"text": redacted, "n_chars": n_chars}).drop(temp_col)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text, then decode it to check that the round trip is lossless.

    Returns `doc_id, lang, source, n_tokens, token_ids, round_trips`. Token ids are packed as
    little-endian unsigned 32-bit integers.
    """
    round_trip_col = BytePairCodec().round_trip("text").alias("coded")
    return docs.select("doc_id", "lang", "source", "text", round_trip_col).selectExpr(
        "doc_id",
        "lang",
        "source",
        "coded.n_tokens",
        "coded.packed_ids AS token_ids",
        "coded.decoded = coalesce(text, '') AS round_trips",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store_result(spark, name, partial(stage, spark, docs, sf_dir)).frame
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the token ids")
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    args = parser.parse_args()
    run(build_session(args.local), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
