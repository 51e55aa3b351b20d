"""Score texts with a class-based n-gram language model (Brown et al., 1992).

A token's probability is P(class | preceding classes) * P(token | class). Transition probabilities
are interpolated with lower orders using Witten-Bell smoothing.

Classes are learned by exchange clustering. Words with at least `min_count` occurrences are
clustered individually, while rare and unseen words are bucketed by suffix. The full vocabulary
stays in a DataFrame with its counts and classes. The most frequent words are broadcast to tasks,
and the rest are resolved with a join.

Texts are split on ASCII whitespace, A-Z is lowercased, and an end token is appended. A null text is
treated as empty, so it has one token. Duplicate rows are each counted and scored. Other columns are
not read. With no training text, all counts are zero and scores come from smoothing alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfold.llm import arrays
from wayfold.llm.batches import map_texts, sanitize_utf8, iter_text_chunks
from wayfold.llm.rows import releasing_shuffles
from wayfold.llm.word_classes import WordClasses, exchange_classes
from wayfold.llm.word_pairs import TILE_TYPE, Tiling, merge_tiles
from wayfold.llm.words import hash_words
from wayfold.operators.skew import lookup
from wayfold.scratch import (
    MaterialisedFrame,
    IterationCheckpointer,
    store,
    store_result,
)

# Words never contain spaces, so a space is a safe end-of-text marker.
END_TOKEN = " "
PSEUDO_COUNT = 0.1

_ENDINGS, _ENDING_LENGTH = 1024, 3
_DISCOUNT = 0.5
_PIECE_BYTES, _SYMBOL_PIECE_BYTES = 2**23, 2**22
# Longer words are never broadcast, which bounds the size of the broadcast lexicon in bytes.
_MAX_BROADCAST_WORD_LENGTH = 64
_MAX_TRANSITIONS = 2**22
_PARTIAL_SCORE_TYPE = "n_tokens long, log_counts double, log_masses double, symbols binary, unsent array<string>"


def fit_class_model(
    docs: DataFrame,
    text_column: str = "text",
    n_classes: int = 48,
    order: int = 3,
    min_count: int = 10,
    sweeps: int = 4,
    sent_words: int = 200_000,
    block_words: int = 2**21,
) -> ClassModel:
    """Fit a model on all texts in `docs` by counting words, then bigrams, then class n-grams.

    Words with at least `min_count` occurrences are clustered individually, in at most `sweeps`
    passes. The `sent_words` most frequent words are broadcast, and the rest are joined. During
    clustering, tasks receive class labels for `block_words` words at a time. Neither `sent_words`
    nor `block_words` affects the result.
    """
    if order < 1 or n_classes < 1 or (n_classes + 1) ** order > _MAX_TRANSITIONS:
        raise ValueError(f"expected between 2 and {_MAX_TRANSITIONS} class n-grams")
    spark = docs.sparkSession
    texts = docs.select(sanitize_utf8(text_column).alias("text"))
    with releasing_shuffles(spark):
        word_counts = _aggregate_counts(texts, _count_words, "string")
        vocabulary = store(
            word_counts, "vocabulary", tokens=F.expr("coalesce(sum(n), 0)")
        )
        is_common = (F.col("n") >= min_count) & (F.col("key") != END_TOKEN)
        common = _rank_words(vocabulary.frame.where(is_common))
        rare_df = vocabulary.frame.where(~is_common).withColumn(
            "symbol", F.lit(None).cast("long")
        )
        # The clustering units are the end token, the common words and the suffix buckets.
        suffix_units = 1 + common.rows + np.arange(_ENDINGS)
        tiling = Tiling(
            1 + common.rows + _ENDINGS, vocabulary.metrics["tokens"], block_words
        )
        ngram_counts = np.zeros([n_classes + 1] * order)

        def cluster_units() -> DataFrame:
            unit_lexicon = _Lexicon(_get_top_words(common, sent_words), suffix_units)
            units_df = store_result(
                spark, "units", partial(_encode_units, texts, unit_lexicon, common)
            ).frame
            tiles_df = store(_count_bigram_tiles(units_df, tiling), "pairs").frame
            classes = exchange_classes(tiles_df, tiling, n_classes, sweeps)
            codes, counts = (
                _count_class_ngrams(units_df, classes, n_classes + 1, order)
                .toArrow()
                .columns
            )
            ngram_counts.flat[codes.to_numpy()] = counts.to_numpy()
            return classes.table

        labels_df = store_result(spark, "classes", cluster_units).frame
        clustered_df = common.frame.join(labels_df, F.col("symbol") == F.col("word"))
        clustered_df = store(
            clustered_df.selectExpr("key", "n", "label AS symbol"), "common"
        ).frame
        suffix_labels = (
            labels_df.where(F.col("word") > common.rows)
            .toArrow()
            .sort_by("word")["label"]
        )
        vocabulary = replace(vocabulary, frame=clustered_df.union(rare_df))
        lexicon = _Lexicon(
            _get_top_words(vocabulary, sent_words), suffix_labels.to_numpy()
        )
        transition_scores = np.log10(
            _witten_bell(ngram_counts)
            / _compute_class_masses(vocabulary, lexicon, n_classes + 1)
        )
    return ClassModel(vocabulary, lexicon, transition_scores)


@dataclass(frozen=True)
class ClassModel:
    """A fitted class-based n-gram model.

    `vocabulary` has one row per distinct training token (`key`), with its count `n`. Its `symbol`
    column holds the class of each individually clustered word and is null otherwise.
    """

    vocabulary: MaterialisedFrame
    _lexicon: _Lexicon
    # Transition score per class n-gram: log10(P(last class | history) / mass of that class).
    _steps: np.ndarray

    def word_classes(self, words: Sequence[str]) -> list[int]:
        keys = pa.array(words, pa.string())
        vocabulary_df = self.vocabulary.frame
        keys_df = vocabulary_df.sparkSession.createDataFrame(pa.table({"key": keys}))
        known_words = vocabulary_df.join(keys_df, "key", "left_semi").toArrow()
        return _Lexicon(known_words, self._lexicon.endings).look_up(keys)[1].tolist()

    def score(
        self,
        docs: DataFrame,
        keep: Sequence[str] = ("doc_id",),
        text_column: str = "text",
    ) -> DataFrame:
        """Return the `keep` columns, `n_tokens, n_known, train_tokens` and three scores per row.

        `score` is the text's log10 probability, and `perplexity` is the inverse geometric mean of
        its token probabilities. `base_score` is the unigram log10 probability, smoothed by adding
        `PSEUDO_COUNT` to each count.
        """
        partial_scores = map_texts(
            text_column, _PARTIAL_SCORE_TYPE, self._lexicon.read, _PIECE_BYTES
        ).alias("part")
        partial_df = docs.select(F.struct(*keep).alias("kept"), partial_scores).select(
            "kept", "part.*"
        )
        joined_df = _join_non_broadcast_words(
            partial_df,
            self.vocabulary,
            found=F.count("*"),
            base_gain=F.sum(F.log10(1 + F.col("n") / PSEUDO_COUNT)),
            gain=F.sum(F.log10((F.col("n") - _DISCOUNT) / PSEUDO_COUNT)),
        )
        transition_scores = self._steps

        def sum_transition_scores(symbols: np.ndarray, offsets: np.ndarray) -> pa.Array:
            codes = _encode_ngrams(
                symbols, offsets, len(transition_scores), transition_scores.ndim
            )
            return pa.array(
                arrays.segment_sums(transition_scores.ravel()[codes], offsets)
            )

        score = F.expr("log_masses + gain") + _map_symbols(
            sum_transition_scores, "double"
        )
        train_tokens = self.vocabulary.metrics["tokens"]
        log_normalizer = float(
            np.log10(train_tokens + PSEUDO_COUNT * (self.vocabulary.rows + 1))
        )
        return joined_df.withColumn("score", score).select(
            "kept.*",
            "n_tokens",
            F.expr("n_tokens - unsent + found AS n_known"),
            F.lit(train_tokens).cast("long").alias("train_tokens"),
            (
                F.expr("log_counts + base_gain") - F.col("n_tokens") * log_normalizer
            ).alias("base_score"),
            "score",
            F.expr("pow(10, -score / n_tokens) AS perplexity"),
        )


class _Lexicon:
    """In-memory lookup of word counts and symbols, with suffix bucket symbols in `endings`.

    A symbol is a unit ID before clustering and a class ID afterwards. The end token is always 0.
    """

    def __init__(self, known_words: pa.Table, suffix_symbols: np.ndarray):
        is_end = pc.field("key") == END_TOKEN
        words = known_words.filter(~is_end)
        end_count = known_words.filter(is_end)["n"].to_numpy().sum()
        self._words = pa.concat_arrays(
            [pa.array([END_TOKEN]), words["key"].combine_chunks()]
        )
        self._counts = np.concatenate(([end_count], words["n"].to_numpy(), [0]))
        self._symbols = np.concatenate(
            ([0], words["symbol"].fill_null(-1).to_numpy(), [-1])
        )
        self.endings = suffix_symbols

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's count (0 if unknown) and symbol, falling back to its suffix symbol."""
        indices = pc.index_in(words, self._words).fill_null(-1).to_numpy()
        symbols = self._symbols[indices]
        if (is_rare := symbols < 0).any():
            symbols[is_rare] = self.endings[_hash_suffixes(words.filter(is_rare))]
        return self._counts[indices], symbols

    def read(self, texts: pa.Array) -> pa.Array:
        """Compute partial scores, treating words missing from this lexicon as unseen.

        Missing words are listed in `unsent`, and their symbols are flagged by bitwise inversion.

        Each seen word's count is discounted, and the mass freed within a suffix bucket is reserved
        for its unseen words. Each of those gets `PSEUDO_COUNT`, which is less than any seen word in
        the same class.
        """
        words, token_ids, offsets = _tokenize(texts)
        counts, symbols = self.look_up(words)
        masses = np.where(counts > 0, counts - _DISCOUNT, PSEUDO_COUNT)
        symbols = np.where(counts > 0, symbols, ~symbols)[token_ids]
        missing = np.flatnonzero(symbols < 0)
        return arrays.to_struct(
            n_tokens=np.diff(offsets),
            log_counts=arrays.segment_sums(
                np.log10(counts + PSEUDO_COUNT)[token_ids], offsets
            ),
            log_masses=arrays.segment_sums(np.log10(masses)[token_ids], offsets),
            symbols=_pack_symbols(symbols, offsets),
            unsent=arrays.to_lists(
                words.take(token_ids[missing]), np.searchsorted(missing, offsets)
            ),
        )


def _hash_suffixes(words: pa.Array) -> np.ndarray:
    hashes = hash_words(pc.utf8_slice_codeunits(words, -_ENDING_LENGTH)).values
    return (hashes % _ENDINGS).astype(np.int64)


def _pack_symbols(symbols: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each text's symbols into bytes, which Spark transfers much faster than arrays."""
    buffers = (pa.py_buffer(values.astype("<i4")) for values in (4 * offsets, symbols))
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, *buffers])


def _unpack_symbols(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    symbols = np.frombuffer(b"".join(packed.to_pylist()), "<i4").astype(np.int64)
    return symbols, arrays.lengths_to_offsets(pc.binary_length(packed).to_numpy() // 4)


def _join_non_broadcast_words(
    df: DataFrame, vocabulary: MaterialisedFrame, **aggregations: Column
) -> DataFrame:
    """Join each row's `unsent` words to `vocabulary`, adding `aggregations` over the matches.

    Also adds `patches`, where each value packs a word's index in `unsent` into the high 32 bits and
    its symbol into the low 32 bits. The `unsent` array is replaced by its size.
    """
    df = store(df.withColumn("row", F.monotonically_increasing_id()), "rows").frame
    exploded_df = df.selectExpr("row", "posexplode(unsent) AS (place, key)")
    matches_by_row = lookup(exploded_df, vocabulary, ["key"]).groupBy("row")
    patches = F.expr("collect_list(shiftleft(bigint(place), 32) + symbol) AS patches")
    corrections_df = matches_by_row.agg(
        patches, *(expr.alias(name) for name, expr in aggregations.items())
    )
    joined_df = df.withColumn("unsent", F.size("unsent")).join(
        corrections_df, "row", "left"
    )
    return joined_df.withColumns(
        {name: F.coalesce(name, F.lit(0)) for name in aggregations}
    )


def _map_symbols(func: Callable, result_type: str) -> Column:
    """Build a column that applies `patches` to `symbols`, then calls `func(symbols, offsets)`."""

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for packed, patches in (batch.flatten() for batch in batches):
            lengths = pc.binary_length(packed).to_numpy()
            for row_slice in arrays.slices_by_load(lengths, _SYMBOL_PIECE_BYTES):
                symbols, offsets = _unpack_symbols(packed[row_slice])
                missing = np.flatnonzero(symbols < 0)
                symbols[missing] = ~symbols[missing]
                patch_indices, patch_symbols = np.divmod(
                    patches[row_slice].flatten().to_numpy(), 2**32
                )
                patch_counts = (
                    pc.list_value_length(patches[row_slice]).fill_null(0).to_numpy()
                )
                row_starts = np.repeat(
                    np.searchsorted(missing, offsets[:-1]), patch_counts
                )
                symbols[missing[row_starts + patch_indices]] = patch_symbols
                yield func(symbols, offsets)

    symbols_udf = F.arrow_udf(map_batches, result_type).asNondeterministic()
    return symbols_udf(F.struct("symbols", "patches"))


def _rank_words(words_df: DataFrame) -> MaterialisedFrame:
    """Return `key, n, symbol`, where `symbol` is the 1-based rank by descending count, then key."""
    ordered = words_df.orderBy(F.desc("n"), "key").withColumn(
        "id", F.monotonically_increasing_id()
    )
    # These IDs hold a consecutive row number in the low 33 bits and the partition ID above them.
    ordered = store(ordered, "ranked")
    partition_id = F.shiftright("id", 33)
    sizes = dict(ordered.frame.groupBy(partition_id).count().collect())
    start_ranks = (
        arrays.lengths_to_offsets(
            [sizes.get(i, 0) for i in range(max(sizes, default=0))]
        )
        + 1
    )
    rank = (
        F.get(F.lit(start_ranks.tolist()), partition_id.cast("int"))
        + F.col("id") % 2**33
    )
    return ordered.select("key", "n", rank.alias("symbol"))


def _encode_units(
    texts: DataFrame, lexicon: _Lexicon, common: MaterialisedFrame
) -> DataFrame:
    """Encode each `text` as the packed unit IDs of its tokens."""
    partial_scores = map_texts(
        "text", _PARTIAL_SCORE_TYPE, lexicon.read, _PIECE_BYTES
    ).alias("part")
    joined_df = _join_non_broadcast_words(
        texts.select(partial_scores).select("part.symbols", "part.unsent"), common
    )
    return joined_df.select(_map_symbols(_pack_symbols, "binary").alias("text"))


def _count_bigram_tiles(units_df: DataFrame, tiling: Tiling) -> DataFrame:
    def count_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(
            (batch["text"] for batch in batches), _SYMBOL_PIECE_BYTES
        ):
            # Each text's end token also serves as the start token of the next text.
            symbols, _ = _unpack_symbols(chunk)
            yield tiling.tiles(np.roll(symbols, 1), symbols)

    return merge_tiles(units_df.mapInArrow(count_bigrams, TILE_TYPE))


def _count_class_ngrams(
    units_df: DataFrame, classes: WordClasses, base: int, order: int
) -> DataFrame:
    """Return class n-gram counts as `key, n`.

    Unit IDs are replaced with bitwise-inverted class IDs, one block at a time.
    """
    tiling = classes.tiling
    checkpointer = IterationCheckpointer("units")

    def classify(
        block: int, labels: np.ndarray, packed: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        symbols, offsets = _unpack_symbols(packed)
        in_block = symbols // tiling.block_words == block
        symbols[in_block] = ~labels[
            symbols[in_block] - block * tiling.block_words
        ].astype(np.int64)
        return symbols, offsets

    def relabel_block(df: DataFrame, block: int, labels: np.ndarray) -> DataFrame:
        def relabel_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in iter_text_chunks(
                (batch["text"] for batch in batches), _SYMBOL_PIECE_BYTES
            ):
                yield pa.record_batch(
                    {"text": _pack_symbols(*classify(block, labels, chunk))}
                )

        return checkpointer.store(df.mapInArrow(relabel_batches, "text binary")).frame

    last_block = tiling.n_blocks - 1
    for block in range(last_block):
        units_df = relabel_block(units_df, block, classes.block(block))
    classify_last_block = partial(classify, last_block, classes.block(last_block))

    def count_ngrams(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        inverted, offsets = classify_last_block(packed)
        return np.unique(
            _encode_ngrams(~inverted, offsets, base, order), return_counts=True
        )

    return _aggregate_counts(units_df, count_ngrams, "long")


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the token dictionary, each token's dictionary index, and the per-text offsets."""
    # A trailing space leaves an empty string at the end of each list, which becomes the end token.
    tokens = pc.ascii_split_whitespace(
        pc.binary_join_element_wise(pc.ascii_lower(texts), "", " ")
    )
    encoded = tokens.flatten().dictionary_encode()
    words = encoded.dictionary
    token_ids = encoded.indices.to_numpy()
    is_empty = pc.equal(words, "")
    offsets = arrays.lengths_to_offsets(pc.list_value_length(tokens).to_numpy())
    drop_mask = np.asarray(is_empty)[token_ids]
    drop_mask[offsets[1:] - 1] = False
    offsets -= np.searchsorted(np.flatnonzero(drop_mask), offsets)
    return (
        pc.if_else(is_empty, END_TOKEN, words),
        token_ids[~drop_mask].astype(np.intp),
        offsets,
    )


def _encode_ngrams(
    symbols: np.ndarray, offsets: np.ndarray, base: int, order: int
) -> np.ndarray:
    """Encode the n-gram ending at each position as an integer, left-padding each text with 0."""
    codes, lagged = symbols.copy(), symbols
    for lag in range(1, order):
        lagged = np.roll(lagged, 1)
        lagged[offsets[:-1]] = 0
        codes += lagged * base**lag
    return codes


def _count_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    words, token_ids, _ = _tokenize(texts)
    return words, np.bincount(token_ids)


def _aggregate_counts(
    texts: DataFrame, count_func: Callable, key_type: str
) -> DataFrame:
    """Apply `count_func` to chunks of `texts` and sum the counts by key, returning `key, n`."""

    def count_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(
            (batch["text"] for batch in batches), _PIECE_BYTES
        ):
            yield pa.record_batch(list(count_func(chunk)), ["key", "n"])

    partial_counts = texts.mapInArrow(count_chunks, f"key {key_type}, n long")
    return partial_counts.groupBy("key").agg(F.sum("n").alias("n"))


def _get_top_words(vocabulary: MaterialisedFrame, limit: int) -> pa.Table:
    """Return the end token and the `limit` most frequent short words, breaking ties by key.

    A histogram first gives a lower bound on the qualifying counts, so few words need sorting.
    """
    words_df = vocabulary.frame.where(
        F.octet_length("key") <= _MAX_BROADCAST_WORD_LENGTH
    )
    is_end = F.col("key") == END_TOKEN
    magnitude = F.floor(F.log2("n"))
    running_total = 0
    for bucket, bucket_size in sorted(
        words_df.groupBy(magnitude).count().collect(), reverse=True
    ):
        if (running_total := running_total + bucket_size) > limit:
            words_df = words_df.where(is_end | (magnitude >= bucket))
            break
    return words_df.orderBy(~is_end, F.desc("n"), "key").limit(limit + 1).toArrow()


def _compute_class_masses(
    vocabulary: MaterialisedFrame, lexicon: _Lexicon, size: int
) -> np.ndarray:
    """Sum each class's discounted individual word counts and its suffix bucket counts."""

    def count_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets, inverse = np.unique(
                _hash_suffixes(batch["key"]), return_inverse=True
            )
            yield pa.record_batch(
                {"key": buckets, "n": np.bincount(inverse, batch["n"].to_numpy())}
            )

    def sum_by_key(df: DataFrame, length: int) -> np.ndarray:
        keys, totals = df.groupBy("key").sum("n").toArrow().columns
        return np.bincount(keys.to_numpy(), totals.to_numpy(), length)

    word_class = F.when(F.col("key") == END_TOKEN, 0).otherwise(F.col("symbol"))
    rare_df = vocabulary.frame.where(word_class.isNull()).select("key", "n")
    suffix_counts = sum_by_key(
        rare_df.mapInArrow(count_suffixes, "key long, n double"), _ENDINGS
    )
    discounted_df = vocabulary.frame.select(
        word_class.alias("key"), (F.col("n") - _DISCOUNT).alias("n")
    ).dropna()
    suffix_masses = np.bincount(
        lexicon.endings, np.maximum(suffix_counts, PSEUDO_COUNT), size
    )
    return np.maximum(sum_by_key(discounted_df, size) + suffix_masses, PSEUDO_COUNT)


def _witten_bell(counts: np.ndarray) -> np.ndarray:
    """Return the Witten-Bell smoothed P(last class | preceding classes) for every n-gram."""
    if counts.ndim == 1:
        return (counts + 1) / (counts + 1).sum()
    n_types = np.maximum(np.count_nonzero(counts, axis=-1, keepdims=True), 1)
    lower_order_probs = _witten_bell(counts.sum(axis=0))
    return (counts + n_types * lower_order_probs) / (
        counts.sum(axis=-1, keepdims=True) + n_types
    )
