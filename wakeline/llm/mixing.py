"""Distributed gradient descent by iterative parameter mixing (McDonald, Hall and Mann, 2010)."""

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wakeline.llm.batches import aligned_copy, share

_BLOCKS = 512
_DELTA_SCHEMA = "block int, change binary"


def _changes(deltas: dict[int, np.ndarray]) -> pa.RecordBatch:
    encoded = [delta.astype(np.float16).tobytes() for delta in deltas.values()]
    return pa.record_batch(
        {
            "block": pa.array(list(deltas), pa.int32()),
            "change": pa.array(encoded, pa.binary()),
        }
    )


def _average_deltas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums = defaultdict(float)
    update_counts = defaultdict(int)
    for batch in batches:
        for block, encoded in zip(batch["block"].to_pylist(), batch["change"]):
            delta = np.frombuffer(encoded.as_buffer(), np.float16).astype(np.float32)
            sums[block] += delta
            update_counts[block] += delta != 0
    yield _changes(
        {block: sums[block] / np.maximum(update_counts[block], 1) for block in sums}
    )


def train_with_parameter_mixing(
    df: DataFrame,
    weights: np.ndarray,
    train_fn: Callable[[np.ndarray, Iterator[pa.RecordBatch]], None],
) -> np.ndarray:
    """Train a copy of the weights on each partition with `train_fn(copy, batches)` and return the mixed weights.

    Each weight's delta is averaged only over the partitions that updated it, so rare features are not diluted. Deltas
    are shuffled and averaged by block, so only one copy of the weights is collected to the driver. The number of
    weights must be a multiple of 512.
    """
    initial_weights = share(df.sparkSession, weights)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local = aligned_copy(initial_weights.value)
        train_fn(local, batches)
        local -= initial_weights.value
        yield _changes(
            {
                block: delta
                for block, delta in enumerate(local.reshape(_BLOCKS, -1))
                if delta.any()
            }
        )

    mixed_weights = weights.copy()
    for block, delta in (
        df.mapInArrow(train_partition, _DELTA_SCHEMA)
        .repartition("block")
        .mapInArrow(_average_deltas, _DELTA_SCHEMA)
        .collect()
    ):
        mixed_weights.reshape(_BLOCKS, -1)[block] += np.frombuffer(delta, np.float16)
    initial_weights.destroy()
    return mixed_weights
