"""Helpers for the NumPy and Arrow operations that run inside Spark tasks."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tapelens.llm.corpus import text_or_empty

MIB = 1 << 20
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MiB, unless the session already sets a limit."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, str(4 * MIB))


def reuse_freed_memory() -> None:
    """Make the allocator retain freed memory, avoiding page faults on each temporary array.

    glibc malloc retains free memory up to twice the size of the largest block freed so far, so
    freeing one large block is enough. Its pages are never touched. Other allocators are unaffected.
    """
    np.empty(24 * MIB, np.uint8)


def map_texts(
    text: Column | str,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = 4 * MIB,
) -> Column:
    """Apply ``func`` to a text column as Arrow arrays of UTF-8 bytes, treating null as empty."""
    limit_arrow_batch_size(SparkSession.active())

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in iter_slices(texts, slice_bytes)]
        )

    return F.arrow_udf(apply_in_slices, return_type)(text_or_empty(text).cast("binary"))


def broadcast_per_worker[Built](
    spark: SparkSession, factory: Callable[..., Built], *args: object
) -> Callable[[], Built]:
    """Broadcast ``args`` and return a getter for ``factory(*args)`` to call in tasks.

    The result is cached in the broadcast value, so each Python worker builds it only once.
    """
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> Built:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(*cache["arguments"])
        return cache["built"]

    return get_or_create


def flat(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a binary array's data buffer, and the value offsets into it."""
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    values = values.cast(pa.binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(
        offsets, np.int32, len(values) + 1, 4 * values.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array by splitting ``items`` at ``offsets`` (in elements, not bytes)."""
    byte_offsets = (offsets * items.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(items)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(items: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), items)


def iter_slices(values: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Split a binary array into slices of at most ``max_bytes`` bytes plus one value."""
    chunk_ids = flat(values)[1][:-1] // max_bytes
    boundaries = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(values)]
    return map(slice, boundaries, boundaries[1:])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def expand_segments(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's segment index and its position within that segment."""
    segment_ids = np.repeat(np.arange(len(lengths)), lengths)
    return (
        segment_ids,
        np.arange(len(segment_ids)) - lengths_to_offsets(lengths)[segment_ids],
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is True at the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each segment of ``values``, or 0 for an empty segment."""
    non_empty = offsets[1:] > offsets[:-1]
    totals = np.zeros(len(non_empty), values.dtype)
    totals[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return totals


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return a flat word array with each text's offsets into it."""
    word_lists = pc.ascii_split_whitespace(texts.cast(pa.binary()).view(pa.string()))
    words = word_lists.flatten().view(pa.binary())
    data, offsets = flat(words)
    empty = np.flatnonzero(offsets[1:] == offsets[:-1])
    starts = word_lists.offsets.to_numpy()
    return binary_array(data, np.delete(offsets, empty)), starts - np.searchsorted(
        empty, starts
    )
