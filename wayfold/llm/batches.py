"""Helpers for running vectorised functions on bounded-size chunks inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from wayfold.llm.arrays import slices_by_load

# Intermediate arrays are many times larger than the text and are fastest when they fit in cache.
CHUNK_BYTES = 2**19


def iter_text_chunks(
    batches: Iterable[pa.Array], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Split text batches into chunks of about `chunk_bytes`, without splitting any single text."""
    for texts in batches:
        lengths = pc.binary_length(texts).fill_null(0).to_numpy()
        for row_slice in slices_by_load(lengths, chunk_bytes):
            yield texts[row_slice]


def map_texts(
    text: Column | str,
    result_type: str,
    func: Callable[[pa.Array], pa.Array],
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply `func` to chunks of a text column as an Arrow UDF, treating nulls as empty strings."""

    def map_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(func, iter_text_chunks(batches, chunk_bytes))

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each filter on its result.
    return F.arrow_udf(map_chunks, result_type).asNondeterministic()(
        sanitize_utf8(text)
    )


def sanitize_utf8(text: Column | str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))
