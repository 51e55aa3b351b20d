"""Predefined queries. Each takes a SparkSession and a directory of the `SCHEMAS` Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfold.llm.bpe import BytePairCodec
from wayfold.llm.chat import ChatTemplate, to_reply_chains, format_reply_trees
from wayfold.llm.class_model import fit_class_model
from wayfold.llm.decontamination import Decontaminator
from wayfold.llm.embeddings import embedding_groups
from wayfold.llm.jaccard import JaccardJoin
from wayfold.llm.language import fit_language_model
from wayfold.llm.secret_scan import DEFAULT_RULES, SecretScanner
from wayfold.llm.sharding import ShardMap, record_size, with_positions
from wayfold.llm.urls import ALLOW, BLOCK, UrlFilter
from wayfold.scratch import scratch_path
from wayfold.sources.tables import create_literal_table, table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
}
N_SHARDS = 40
URL_RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of an input table, using the schema stored in its Parquet files."""
    return spark.read.parquet(table_path(data_dir, name))


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by Jaccard similarity >= 0.8 on five-word shingles."""
    return JaccardJoin().groups(read_corpus_table(spark, data_dir, "documents"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return docs.select(
        "doc_id", BytePairCodec().round_trip("text").alias("coded")
    ).select(
        "doc_id",
        "coded.n_tokens",
        F.sha2("coded.packed_ids", 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def virtual_slot_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards balanced by bytes. `slot` is the position within the shard."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    shard_map = ShardMap(spark, scratch_path(spark, "shard-map"))
    version = shard_map.rebalance(docs, N_SHARDS)
    assigned_df = shard_map.assign(docs, version).select(
        "doc_id",
        record_size("text").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        "shard",
        "virtual_slot",
    )
    return with_positions(assigned_df).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "position AS slot",
        "int(NULL) AS grown_shard",
        "virtual_slot",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each document contains benchmark items."""
    benchmark_df = read_corpus_table(spark, data_dir, "benchmark")
    return Decontaminator(benchmark_df).judge(
        read_corpus_table(spark, data_dir, "documents")
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 20% of the documents from training."""
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", _is_held_out(5)
    )
    model = fit_language_model(docs.where("NOT held_out"))
    predictions_df = model.with_prediction(
        docs.select("doc_id", "held_out", "text"), "prediction"
    )
    return predictions_df.select("doc_id", "held_out", "prediction.*")


def chat_formatting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation for training, parse it back, and return digests of the result."""
    return chat_digests(read_corpus_table(spark, data_dir, "conversations"))


def chat_digests(
    conversations: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format `conv_id, turn, role, text` rows and hash the round-tripped turns and masked text."""
    formatted = F.col("formatted")
    masked_texts = template.masked_texts(formatted, F.col("loss_spans"))
    parsed_df = format_reply_trees(to_reply_chains(conversations), template).select(
        F.col("tree_id").alias("conv_id"),
        template.parse(formatted).alias("turns"),
        F.array_join(masked_texts, "").alias("loss_text"),
        F.length(formatted).cast("long").alias("formatted_chars"),
    )
    lines_sql = r"transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n'))"
    return parsed_df.selectExpr(
        "conv_id",
        "bigint(size(turns)) AS n_turns",
        f"sha2(array_join({lines_sql}, ''), 256) AS turns_sha256",
        "bigint(length(loss_text)) AS loss_chars",
        "sha2(loss_text, 256) AS loss_sha256",
        "formatted_chars",
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of plaintext secrets, plus the spans of all secrets.

    Spans cover the whole match, so an assignment's span starts at its keyword.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    scan_df = docs.select(
        "doc_id", SecretScanner(whole_matches=True).findings("text").alias("found")
    )
    kinds = (rule.kind for rule in DEFAULT_RULES)
    spans_sql = "array_join(transform({}, f -> concat_ws(':', f.kind, f.start, f.end)), ',')".format
    return scan_df.withColumn(
        "plain", F.expr("filter(found, f -> size(f.layers) = 0)")
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(plain, f -> f.kind = '{kind}'))) AS n_{kind}"
            for kind in kinds
        ),
        f"sha2({spans_sql('plain')}, 256) AS base_sha256",
        f"{spans_sql('found')} AS spans",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's verdict under `URL_RULES`. URLs that match no rule are allowed."""
    rules = create_literal_table(
        spark, "host string, path string, verdict string", URL_RULES
    )
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return (
        UrlFilter(rules)
        .judge(pages)
        .select("page_id", "host", "path", "rule", "verdict")
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate vectors that have the same label and cosine similarity >= 0.98."""
    return embedding_groups(read_corpus_table(spark, data_dir, "embeddings"))


def class_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability, holding out 10% of the documents from training."""
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", _is_held_out(10)
    )
    return fit_class_model(docs.where("NOT held_out")).score(
        docs, keep=["doc_id", "held_out"]
    )


def _is_held_out(n_folds: int) -> Column:
    """Return whether `doc_id` hashes to the first of `n_folds` folds. Null ids are held out too."""
    return F.expr(f"coalesce(crc32(string(doc_id)) % {n_folds} = 0, true)")
