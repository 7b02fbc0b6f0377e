"""Shared helpers for text operators: size-bounded Arrow chunks and dictionary-encoded words."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Task memory usage scales with this value, or with the longest text, regardless of batch size.
CHUNK_BYTES = 2 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Kernel = Callable[[pa.Array], pa.Array]


def sanitise_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def use_small_batches() -> None:
    """Limit the session's Arrow batches to about one chunk, unless a size is already configured.

    Spark's default is 64 MB, and each task holds several copies of a batch outside the JVM heap.
    """
    conf = SparkSession.active().conf
    if conf.get(_BATCH_BYTES_SETTING, None) is None:
        conf.set(_BATCH_BYTES_SETTING, CHUNK_BYTES)


def chunks(values: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Split an array into consecutive slices of about ``chunk_bytes``, keeping values whole."""
    sizes = pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)
    chunk_ids = (np.cumsum(sizes) - sizes) // chunk_bytes
    boundaries = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), len(values)]
    return (values[start:end] for start, end in pairwise(boundaries))


def map_chunks(
    values: Column, kernel_factory: Callable[[], Kernel], result_type: str
) -> Column:
    """Apply a kernel, created once per task, to each chunk of a string or binary column."""

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = kernel_factory()
        for batch in batches:
            yield from map(kernel, chunks(batch))

    use_small_batches()
    return F.arrow_udf(apply_kernel, result_type)(values)


def prevent_recomputation(column: Column) -> Column:
    """Wrap an expression so that Spark does not re-evaluate it when filtering on its result."""
    return F.explode(F.array(column))


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each struct field as a top-level column, replacing any column of the same name."""
    temp_name = f"result_{uuid4().hex}"
    struct_df = df.withColumn(temp_name, struct_col)
    fields = struct_df.schema[temp_name].dataType.names
    return struct_df.withColumns(
        {name: struct_df[temp_name][name] for name in fields}
    ).drop(temp_name)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words for a batch of texts, so each distinct word is processed once.

    Text ``i`` consists of ``distinct[indices[bounds[i]:bounds[i + 1]]]``.
    """

    distinct: pa.Array
    indices: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, word_lists: pa.ListArray) -> "Words":
        encoded = word_lists.flatten().dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            word_lists.offsets.to_numpy(),
        )

    def spell(self, values: pa.Array) -> pa.Array:
        """Map each word to its bytes in ``values`` and concatenate the results per text."""
        return concatenate_runs(values.take(self.indices), self.bounds)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the raw bytes of a string or binary array and the offsets of its values."""
    values = values.cast(pa.binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(values) + 1, 4 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from the slices of ``data`` between ``offsets``."""
    byte_offsets = (offsets * data.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def concatenate_runs(values: pa.Array, run_offsets: np.ndarray) -> pa.Array:
    """Concatenate the values between each pair of adjacent ``run_offsets`` into one value."""
    data, byte_offsets = get_bytes_and_offsets(values)
    return binary_array(data, byte_offsets[run_offsets])
