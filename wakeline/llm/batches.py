"""Utilities for applying NumPy code to a text column in chunks of bounded byte size."""

import ctypes
import pickle
import sys
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8

CHUNK_BYTES = 1 << 19
_PAGE_BYTES = 4096


def valid_text(text: Column | str = "text") -> Column:
    """Replace invalid UTF-8 with U+FFFD and alias the column as `text`. Spark accepts such bytes, but Python fails."""
    return make_valid_utf8(text).alias("text")


def iter_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of about `chunk_bytes`. Texts are never split, and nulls become empty strings."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    for start, end in slices_by_weight(sizes, chunk_bytes):
        yield texts[start:end].fill_null("").cast(pa.string())


def release_memory() -> None:
    """Release unused memory to the OS from Arrow's pool and the `malloc` heap used by NumPy and other native code."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(ctypes.c_size_t(0))


def map_text(
    text: Column | str,
    kernel: Callable[[pa.Array], pa.Array],
    result_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply `kernel` to chunks of a text column using an Arrow UDF. `kernel` must return one value per text."""

    @arrow_udf(result_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Python workers are reused and only drop the previous job's model when their next task starts.
        release_memory()
        for texts in batches:
            yield from map(kernel, iter_chunks(texts, chunk_bytes))
            pa.default_memory_pool().release_unused()
        release_memory()

    return process_batches(valid_text(text))


class _CloudpickleWrapper:
    def __init__(self, model: object):
        self.model = model

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.model),)


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size along with its class, so executors do not need the library installed."""
    # Pickling copies the model, so first release memory left over from building it to limit peak usage.
    release_memory()
    return spark.sparkContext.broadcast(_CloudpickleWrapper(model))


def aligned_copy(table: np.ndarray) -> np.ndarray:
    """Return a page-aligned copy, so that random row access touches as few cache lines as possible."""
    buffer = np.empty(table.nbytes + _PAGE_BYTES, np.uint8)
    copy = np.ndarray(
        table.shape, table.dtype.type, buffer, -buffer.ctypes.data % _PAGE_BYTES
    )
    copy[...] = table
    return copy


def utf8_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's concatenated bytes, and the value offsets into it."""
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(values) + 1, 4 * values.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its position within that run."""
    run_ids = np.repeat(np.arange(len(lengths)), lengths)
    return run_ids, np.arange(len(run_ids)) - lengths_to_offsets(lengths)[run_ids]


def run_starts(keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys."""
    is_first = np.ones(len(keys), bool)
    is_first[1:] = keys[1:] != keys[:-1]
    return np.flatnonzero(is_first)


def slices_by_weight(weights: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Return the bounds of consecutive slices whose total weight, excluding their last element, is below `limit`."""
    return pairwise(
        [*run_starts(lengths_to_offsets(weights)[:-1] // limit).tolist(), len(weights)]
    )


def make_struct_array(**fields) -> pa.StructArray:
    """Build an Arrow struct array from one array per field."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def make_list_array(offsets: np.ndarray, values) -> pa.ListArray:
    """Build an Arrow list array from offsets and flattened values."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)
