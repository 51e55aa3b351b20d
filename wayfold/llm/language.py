"""Language identification with interpolated Kneser-Ney character models (Chen and Goodman, 1998).

Spark counts the character n-grams of all labelled texts and derives the continuation counts and
interpolation weights. Each language's model is then two sorted arrays of hashes per order. A text
is assigned the language with the lowest cross-entropy per character, and is rejected if even that
exceeds a threshold calibrated on a held-out fold.

Texts are lowercased, and each run of characters other than letters and marks becomes one space.
N-grams use 16 bits per character, so the few characters outside the Basic Multilingual Plane share
2,048 symbols.
"""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field, replace
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfold.llm import arrays
from wayfold.llm.batches import map_texts, sanitize_utf8, iter_text_chunks
from wayfold.llm.rows import unique_column_name
from wayfold.scratch import (
    IterationCheckpointer,
    store,
    store_result,
    temporary_results,
)

UNDETERMINED = "und"

_PREDICTION_TYPE = (
    "lang_pred string, score double, cross_entropy double, rejected boolean"
)
_FIT_TYPE = "entropies array<double>, length long"
_SYMBOLS = 2**16
_SPACE = ord(" ")
_PIECE_BYTES = 2**21
# Beyond this many characters, cross-entropy varies more with topic than with sampling noise.
_SATURATION_LENGTH = 100
# Lower bound on the rejection threshold in excess bits: five standard deviations of the
# per-character log loss.
_MIN_REJECTION_THRESHOLD = 10.0
# Factor by which the anomaly scores of valid texts may exceed an exponential tail.
_HEAVY_TAIL = 2.0
_INVERSE_TEMPERATURES = (0.25, 0.5, 1.0, 2.0, 4.0)


def fit_language_model(
    labelled_df: DataFrame,
    text_column: str = "text",
    label_column: str = "lang",
    order: int = 4,
    discount: float = 0.75,
    false_rejections: float = 0.001,
    calibration_fraction: float = 0.1,
    max_grams: int = 1_000_000,
    stray_share: float = 0.05,
) -> LanguageModel:
    """Fit a model on all rows with a label and at least one letter, including duplicate rows.

    A deterministic `calibration_fraction` of the texts is held out and scored by models trained on
    the rest. This calibrates the score temperature and sets the rejection threshold for a false
    rejection rate of `false_rejections`. Without held-out texts, only texts with no letters are
    rejected. N-grams are not pruned. Texts are scanned once per block of languages; a block holds
    at most `max_grams` n-grams, unless it consists of a single language.

    Up to `stray_share` of the labelled texts may be outliers in no language. They cannot raise the
    threshold to their own anomaly score, so a model can filter the corpus it was trained on.
    """
    if not 1 <= order <= 4 or not 0 < discount < 1:
        raise ValueError("order must lie in 1..4, and discount in (0, 1)")
    if not 0 < false_rejections < 1 or not 0 <= stray_share < 1:
        raise ValueError(
            "false_rejections must lie in (0, 1), and stray_share in [0, 1)"
        )
    examples = labelled_df.select(
        sanitize_utf8(text_column).alias("text"),
        F.col(label_column).cast("string").alias("lang"),
    ).where("lang IS NOT NULL")
    is_holdout = (
        F.pmod(F.xxhash64("text"), F.lit(10_000)) < 10_000 * calibration_fraction
    )
    examples = examples.withColumn("calibrates", is_holdout)

    spark = labelled_df.sparkSession
    counts = _count_ngrams(examples, order)
    weights = store_result(
        spark, "weights", lambda: _kneser_ney(counts, order, discount)
    ).frame
    model, trial_model = (
        _build_model(weights.where(cond), order, max_grams)
        for cond in ("NOT trial", "trial")
    )
    if not trial_model.languages:
        return model
    with temporary_results(spark):
        holdout = examples.where("calibrates")
        return replace(
            model, **_calibrate(trial_model, holdout, false_rejections, stray_share)
        )


@dataclass(frozen=True)
class LanguageModel:
    """Fitted per-language models, with score calibration and a rejection threshold.

    The n-grams stay in a materialised table; `load` fetches them for the requested languages.
    """

    blocks: list[tuple[str, ...]]
    load: Callable[[tuple[str, ...]], _ModelBlock]
    usual_entropy: dict[str, float] = field(default_factory=dict)
    misfit_limit: float = math.inf
    sharpness: float = 1.0

    @property
    def languages(self) -> list[str]:
        return [language for block in self.blocks for language in block]

    def predict(self, text: Column | str) -> Column:
        """Return a struct of `lang_pred`, its probability `score`, `cross_entropy` and `rejected`.

        Ties are broken by language name. A text that is null or has no letters is labelled `und`
        with score 0 and rejected. A model with no languages labels all texts `und`, but rejects
        only null or letterless ones. This method ships all blocks to the tasks at once;
        `with_prediction` ships one at a time.
        """
        full = self.load(tuple(self.languages))
        classify = self._decider()
        return map_texts(
            text,
            _PREDICTION_TYPE,
            lambda batch: classify(*full.cross_entropies(batch)),
            _PIECE_BYTES,
        )

    def with_prediction(
        self, docs: DataFrame, name: str, text_column: str = "text"
    ) -> DataFrame:
        """Add the result of `predict` as column `name`, shipping one block to tasks at a time."""
        if len(self.blocks) <= 1:
            return docs.withColumn(name, self.predict(text_column))
        classify = self._decider()
        fit_col = unique_column_name(docs, f"{name}_fit")

        def predict_batch(fits: pa.Array) -> pa.Array:
            entropies, lengths = fits.flatten()
            return classify(
                entropies.flatten().to_numpy().reshape(len(fits), -1),
                lengths.to_numpy(),
            )

        prediction = F.arrow_udf(predict_batch, _PREDICTION_TYPE).asNondeterministic()(
            fit_col
        )
        return (
            self.with_fit(docs, fit_col, text_column)
            .withColumn(name, prediction)
            .drop(fit_col)
        )

    def with_fit(
        self, docs: DataFrame, name: str, text_column: str = "text"
    ) -> DataFrame:
        """Add a struct `name` of per-language cross-entropies (`entropies`) and text `length`."""
        block_col = unique_column_name(docs, f"{name}_part")
        checkpointer = IterationCheckpointer("fits")
        for block_index, languages in enumerate(self.blocks):
            entropies = F.col(block_col)["entropies"]
            if block_index:
                docs = checkpointer.store(docs).frame
                entropies = F.concat(F.col(name)["entropies"], entropies)
            fit = F.struct(
                entropies.alias("entropies"), F.col(block_col)["length"].alias("length")
            )
            scored = docs.withColumn(block_col, self.load(languages).fit(text_column))
            docs = scored.withColumn(name, fit).drop(block_col)
        return docs

    def keep_accepted(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Filter out rejected rows, leaving the columns of `docs` unchanged."""
        name = unique_column_name(docs, "prediction")
        predictions = self.with_prediction(docs, name, text_column)
        return predictions.where(~F.col(name)["rejected"]).drop(name)

    def probabilities(self, ngrams: np.ndarray) -> Iterator[np.ndarray]:
        """Yield, per language, the probability of each n-gram's last symbol given its context."""
        return self.load(tuple(self.languages)).probabilities(ngrams)

    def cross_entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return bits per character for each text under each language, and the text lengths."""
        return self.load(tuple(self.languages)).cross_entropies(texts)

    def _decider(self) -> Callable[[np.ndarray, np.ndarray], pa.Array]:
        """Build a classifier over cross-entropies and lengths. Its closure captures no n-grams."""
        labels = [*self.languages, UNDETERMINED]
        inv_temp = self.sharpness
        threshold = self.misfit_limit
        baselines = np.array(
            [self.usual_entropy.get(label, math.inf) for label in labels]
        )

        def classify(entropies: np.ndarray, lengths: np.ndarray) -> pa.Array:
            is_known = (lengths > 0) & (len(labels) > 1)
            if len(labels) == 1:
                entropies = np.zeros((len(lengths), 1))
            best_index = entropies.argmin(axis=1)
            min_entropy = entropies.min(axis=1)
            evidence = _evidence_weight(lengths)
            odds = np.exp2(
                -inv_temp * evidence[:, None] * (entropies - min_entropy[:, None])
            )
            anomaly_score = (
                np.maximum(min_entropy - baselines[best_index], 0) * evidence
            )
            return arrays.to_struct(
                lang_pred=pa.array(labels).take(
                    np.where(is_known, best_index, len(labels) - 1)
                ),
                score=is_known / odds.sum(axis=1),
                cross_entropy=pa.array(min_entropy, mask=~is_known),
                rejected=(lengths == 0) | (anomaly_score > threshold),
            )

        return classify


@dataclass(frozen=True)
class _ModelBlock:
    """Complete in-memory models for a subset of languages, as shipped to tasks."""

    order: int
    tables: dict[str, list[tuple[_SortedHashIndex, _SortedHashIndex]]]

    def fit(self, text: Column | str) -> Column:
        def score_batch(texts: pa.Array) -> pa.Array:
            entropies, lengths = self.cross_entropies(texts)
            offsets = np.arange(len(texts) + 1) * entropies.shape[1]
            entropy_lists = arrays.to_lists(entropies.ravel(), offsets)
            return arrays.to_struct(entropies=entropy_lists, length=lengths)

        return map_texts(text, _FIT_TYPE, score_batch, _PIECE_BYTES)

    def probabilities(self, ngrams: np.ndarray) -> Iterator[np.ndarray]:
        suffixes = _index_suffixes(ngrams, self.order)
        for language in sorted(self.tables):
            probs = 1 / _SYMBOLS
            for (discounted, backoff), (hashes, contexts, inverse) in zip(
                self.tables[language], suffixes
            ):
                probs = (
                    discounted.get(hashes, 0.0) + backoff.get(contexts, 1.0) * probs
                )[inverse]
            yield probs

    def cross_entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ngrams, offsets = extract_char_ngrams(texts, self.order)
        encoded = pa.array(ngrams).dictionary_encode()
        lengths = np.diff(offsets)
        indices = encoded.indices.to_numpy().astype(np.intp)
        bits = np.zeros((len(texts), len(self.tables)))
        for column, probs in enumerate(
            self.probabilities(encoded.dictionary.to_numpy())
        ):
            bits[:, column] = -arrays.segment_sums(
                np.log2(probs).take(indices), offsets
            )
        return bits / np.maximum(lengths, 1)[:, None], lengths


def extract_char_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed n-gram ending at each character and trailing space, and per-text offsets.

    A text with no letters has no n-grams.
    """
    terminated = [text + " " for text in texts.to_pylist()]
    code_points = np.frombuffer(
        "".join(terminated).encode("utf-32-le"), np.uint32
    ).astype(np.intp)
    offsets = arrays.lengths_to_offsets([len(text) for text in terminated])
    symbol_map, is_letter = _build_alphabet(code_points)
    symbols = symbol_map.take(code_points)
    mask = symbols != _SPACE
    mask[1:] |= mask[:-1].copy()
    has_letter = np.logical_or.reduceat(is_letter.take(code_points), offsets[:-1])
    for row in np.flatnonzero(~has_letter):
        mask[offsets[row] : offsets[row + 1]] = False
    offsets -= np.searchsorted(np.flatnonzero(~mask), offsets)

    # View four consecutive symbols as one uint64, with the last in the most significant bits.
    padded = np.concatenate(
        ([0, 0, _SPACE], symbols[mask], [0]), dtype="<u2", casting="unsafe"
    )
    ngrams = np.ndarray(offsets[-1], "<u8", padded, strides=(2,)) >> np.uint64(
        16 * (4 - order)
    )
    # Mask out context from the previous text, except for its trailing space.
    for position in range(order - 2):
        starts = offsets[:-1][np.diff(offsets) > position] + position
        ngrams[starts] &= ~np.uint64(_SYMBOLS ** (order - 2 - position) - 1)
    return ngrams, offsets


def _build_alphabet(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables from each observed code point to its symbol and is-letter flag."""
    counts = np.bincount(code_points)
    symbol_map = np.full(len(counts), _SPACE, "<u2")
    is_letter = np.zeros(len(counts), bool)
    for code_point in np.flatnonzero(counts).tolist():
        if unicodedata.category(chr(code_point))[0] in "LM":
            lowered = ord(chr(code_point).lower()[0])
            symbol_map[code_point] = (
                lowered if lowered < _SYMBOLS else 0xD800 + lowered % 2048
            )
            is_letter[code_point] = chr(code_point).isalpha()
    return symbol_map, is_letter


class _SortedHashIndex:
    """Maps key hashes to values using binary search."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        hashes = arrays.mix64(keys)
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._values = np.append(values[order], 0.0)

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        positions = arrays.find(self._hashes, hashes)
        return np.where(positions < 0, default, self._values[positions])


def _index_suffixes(ngrams: np.ndarray, order: int) -> list[tuple[np.ndarray, ...]]:
    """Return distinct suffix hashes, context hashes and inverse indices for orders 1 to `order`."""
    levels = []
    for length in range(order, 0, -1):
        hashes, first, inverse = np.unique(
            arrays.mix64(ngrams), return_index=True, return_inverse=True
        )
        ngrams = ngrams[first]
        levels.append((hashes, arrays.mix64(_get_context(ngrams, length)), inverse))
        ngrams = ngrams >> np.uint64(16)
    return levels[::-1]


def _get_context(ngrams: np.ndarray, length: int) -> np.ndarray:
    return ngrams & np.uint64(_SYMBOLS ** (length - 1) - 1)


def _evidence_weight(lengths: np.ndarray) -> np.ndarray:
    """Return the confidence in a text's cross-entropy relative to that of a single character."""
    return np.sqrt(lengths * _SATURATION_LENGTH / (lengths + _SATURATION_LENGTH))


def _count_ngrams(examples: DataFrame, order: int) -> DataFrame:
    """Return `trial, lang, gram, n`: counts over all texts, and without the holdout as `trial`."""

    def count_texts(texts: pa.Array) -> dict[str, np.ndarray]:
        chunks = (
            extract_char_ngrams(chunk, order)[0] for chunk in iter_text_chunks([texts])
        )
        chunk_counts = pa.concat_arrays([pc.value_counts(ngrams) for ngrams in chunks])
        ngrams, inverse = np.unique(
            chunk_counts.field("values").to_numpy(), return_inverse=True
        )
        counts = np.bincount(inverse, chunk_counts.field("counts").to_numpy())
        return {"gram": ngrams.view(np.int64), "n": counts.astype(np.int64)}

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(["lang", "calibrates"], use_threads=False)
            for group in groups.aggregate([]).to_pylist():
                mask = pc.and_(
                    *(pc.equal(batch[name], value) for name, value in group.items())
                )
                totals = count_texts(batch["text"].filter(mask))
                keys = {
                    name: pa.repeat(value, len(totals["n"]))
                    for name, value in group.items()
                }
                yield pa.record_batch(keys | totals)

    counts = examples.mapInArrow(
        count_partition, "lang string, calibrates boolean, gram long, n long"
    )
    is_trial = F.explode(F.expr("if(calibrates, array(false), array(false, true))"))
    grouped = counts.withColumn("trial", is_trial).groupBy("trial", "lang", "gram")
    return grouped.agg(F.sum("n").alias("n"))


def _kneser_ney(counts: DataFrame, order: int, discount: float) -> DataFrame:
    """Return `trial, lang, length, gram, share`, with discounted conditional probability `share`.

    The highest order uses raw counts. Lower orders use continuation counts, the number of distinct
    preceding symbols.
    """
    model_keys = ["trial", "lang"]
    counts = store(counts, "grams")
    levels = counts.frame.select(*model_keys, F.lit(order).alias("length"), "gram", "n")
    if order > 1:
        extended = counts.frame.withColumn(
            "length", F.explode(F.lit(list(range(1, order))))
        )
        extended = extended.selectExpr(
            *model_keys,
            "length",
            f"shiftrightunsigned(gram, 16 * ({order - 1} - length)) AS gram",
        )
        suffixes = extended.distinct().withColumn(
            "gram", F.shiftrightunsigned("gram", 16)
        )
        levels = levels.union(suffixes.groupBy(*model_keys, "length", "gram").count())

    # Window partitions are bounded: a context has at most one row per symbol.
    context = F.expr("gram & (shiftleft(1L, 16 * (length - 1)) - 1)")
    total = F.sum("n").over(Window.partitionBy(*model_keys, "length", context))
    probs = levels.withColumn("share", (F.col("n") - discount) / total)
    return probs.select(*model_keys, "length", "gram", "share")


def _build_model(weights: DataFrame, order: int, max_grams: int) -> LanguageModel:
    """Build an uncalibrated model from stored weights, filling blocks in language name order."""
    blocks, capacity = [], 0
    for language, size in sorted(weights.groupBy("lang").count().collect()):
        if size > capacity:
            blocks.append(())
            capacity = max_grams
        blocks[-1] += (language,)
        capacity -= size

    @lru_cache(maxsize=1)
    def load_block(languages: tuple[str, ...]) -> _ModelBlock:
        block_weights = weights.where(F.col("lang").isin(list(languages))).toArrow()
        return _ModelBlock(order, _tables(block_weights, order))

    return LanguageModel(blocks, load_block)


def _tables(weights: pa.Table, order: int) -> dict[str, list]:
    """Index discounted n-gram probabilities and context backoff weights by language and order."""
    tables = {}
    for language in weights["lang"].unique().to_pylist():
        language_weights = weights.filter(pc.field("lang") == language).sort_by("gram")
        tables[language] = []
        for length in range(1, order + 1):
            level = language_weights.filter(pc.field("length") == length)
            ngrams = level["gram"].to_numpy().view(np.uint64)
            probs = level["share"].to_numpy()
            contexts, inverse = np.unique(
                _get_context(ngrams, length), return_inverse=True
            )
            backoff = _SortedHashIndex(contexts, 1 - np.bincount(inverse, probs))
            tables[language].append((_SortedHashIndex(ngrams, probs), backoff))
    return tables


def _calibrate(
    model: LanguageModel,
    holdout: DataFrame,
    false_rejections: float,
    stray_share: float,
) -> dict:
    """Estimate calibration parameters from held-out texts that `model` was not trained on."""
    lang_pos = F.array_position(F.lit(model.languages), F.col("lang")).cast("int")
    evidence = (
        f"sqrt(fit.length * {_SATURATION_LENGTH} / (fit.length + {_SATURATION_LENGTH}))"
    )
    fits = model.with_fit(holdout.where(lang_pos > 0), "fit")
    fits = fits.selectExpr("lang", "fit.entropies", f"{evidence} AS evidence")
    # Duplicate texts score identically. Deduplicate so they cannot dominate their language.
    fits = (
        fits.where("evidence > 0")
        .distinct()
        .withColumn("own", F.element_at("entropies", lang_pos))
    )
    fits = store(fits, "fits").frame
    baselines = dict(
        fits.groupBy("lang").agg(F.percentile_approx("own", 0.5)).collect()
    )
    if not baselines:
        return {}

    baseline_map = F.create_map(
        *(F.lit(part) for entry in baselines.items() for part in entry)
    )
    best_pos = F.array_position("entropies", F.array_min("entropies")).cast("int")
    excess = (
        F.array_min("entropies")
        - baseline_map[F.element_at(F.lit(model.languages), best_pos)]
    )
    anomaly_score = F.coalesce(excess * F.col("evidence"), F.lit(0.0))
    losses = (
        f"avg(log(aggregate(entropies, 0D, (odds, e) -> odds + pow(2, {factor} * (own - e)))))"
        for factor in (f"{inv_temp} * evidence" for inv_temp in _INVERSE_TEMPERATURES)
    )
    outlier_fraction = max(stray_share, false_rejections)
    quantiles = F.percentile_approx(
        anomaly_score, [1 - false_rejections, 1 - outlier_fraction]
    )
    count, (threshold, inlier_max), *losses = fits.agg(
        F.count("*"), quantiles, *map(F.expr, losses)
    ).head()

    def get_tail_scale(tail_prob: float) -> float:
        """Return the factor from the `1 - tail_prob` quantile to the threshold.

        Assumes an exponential tail.
        """
        return max(1.0, math.log(false_rejections) / math.log(tail_prob))

    threshold = min(
        threshold, _HEAVY_TAIL * get_tail_scale(outlier_fraction) * inlier_max
    )
    return {
        "usual_entropy": baselines,
        # A small sample cannot estimate an extreme quantile, so extrapolate from its maximum.
        "misfit_limit": get_tail_scale(1 / (count + 1))
        * max(threshold, _MIN_REJECTION_THRESHOLD),
        "sharpness": _INVERSE_TEMPERATURES[int(np.argmin(losses))],
    }
