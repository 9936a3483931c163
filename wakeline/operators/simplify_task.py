"""Executor-side track simplification for sections that Spark has already split, partitioned and sorted.

Splitting is vectorized across all segments of all sections in an Arrow batch, so the Python loop runs once per
recursion level rather than once per track or point.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wakeline.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Coordinates are quantized to an integer grid with this many steps per degree.
STEPS_PER_DEGREE = 100_000
_MAX_EXACT_DOUBLE_INT = 2.0**53


def _scaled_distances(
    x: np.ndarray, y: np.ndarray, idx, start, end, dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return squared point-to-segment distances as integer-valued numerators and denominators."""
    px, py, dx, dy = (
        (axis[other] - axis[start]).astype(dtype)
        for other in (idx, end)
        for axis in (x, y)
    )
    length_sq = dx * dx + dy * dy
    dot = px * dx + py * dy
    scale = np.maximum(length_sq, 1)
    endpoint_sq = np.where(dot <= 0, px * px + py * py, (px - dx) ** 2 + (py - dy) ** 2)
    return (
        np.where(
            (dot > 0) & (dot < length_sq), (px * dy - py * dx) ** 2, endpoint_sq * scale
        ),
        scale,
    )


def _is_segment_maximum(values: np.ndarray, start: np.ndarray) -> np.ndarray:
    offsets = np.flatnonzero(np.diff(start, prepend=-1))
    return values == np.repeat(
        np.maximum.reduceat(values, offsets), np.diff(offsets, append=len(start))
    )


def _douglas_peucker_mask(
    x: np.ndarray, y: np.ndarray, track_starts: np.ndarray, tolerance: int
) -> np.ndarray:
    """Return a boolean mask of the points to retain from concatenated tracks with integer coordinates."""
    mask = np.zeros(len(x), dtype=bool)
    mask[track_starts] = mask[track_starts - 1] = True
    endpoints = np.flatnonzero(mask)
    idx = np.flatnonzero(~mask)
    next_endpoint = np.searchsorted(endpoints, idx)
    start = endpoints[next_endpoint - 1]
    end = endpoints[next_endpoint]
    while len(idx):
        distance, scale = _scaled_distances(x, y, idx, start, end, np.float64)
        farthest = np.flatnonzero(_is_segment_maximum(distance, start))
        distance = distance[farthest]
        scale = scale[farthest]
        if distance.max() >= _MAX_EXACT_DOUBLE_INT:
            # Doubles preserve ordering but may round large distances to a tie. Recompute with exact Python integers.
            distance, scale = _scaled_distances(
                x, y, idx[farthest], start[farthest], end[farthest], object
            )
        splits = farthest[
            _is_segment_maximum(distance, start[farthest])
            & (distance > scale * tolerance**2)
        ]
        splits = splits[np.diff(start[splits], prepend=-1) > 0]
        mask[idx[splits]] = True

        segment_ids = np.cumsum(np.diff(start, prepend=-1) > 0)
        split_points = np.full(segment_ids[-1] + 1, -1)
        split_points[segment_ids[splits]] = idx[splits]
        split = split_points[segment_ids]
        is_active = (split >= 0) & (split != idx)
        start = np.where(idx > split, split, start)[is_active]
        end = np.where(idx < split, split, end)[is_active]
        idx = idx[is_active]
    return mask


def _find_track_starts(fixes: pa.Table) -> np.ndarray:
    vessel = fixes["vessel_id"]
    section = fixes["section"]
    key_changed = pc.or_(
        pc.not_equal(vessel[1:], vessel[:-1]), pc.not_equal(section[1:], section[:-1])
    )
    return np.concatenate([[0], np.flatnonzero(key_changed.to_numpy()) + 1])


def _rebatch_by_track(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted batches into tables so that no track spans multiple tables."""
    buffer: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        tail = [buffer[-1][-1:]] if buffer else []
        last_start = _find_track_starts(pa.Table.from_batches([*tail, batch]))[-1]
        if last_start > 0:
            split_idx = last_start - len(tail)
            yield pa.Table.from_batches([*buffer, batch[:split_idx]])
            buffer, batch = [], batch[split_idx:]
        buffer.append(batch)
    if buffer:
        yield pa.Table.from_batches(buffer)


def _quantize_degrees(degrees: pa.ChunkedArray) -> np.ndarray:
    steps = pc.round(
        pc.multiply(degrees, float(STEPS_PER_DEGREE)),
        round_mode="half_towards_infinity",
    )
    return steps.to_numpy().astype(np.int64)


def simplify_partition(
    tolerance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the rows retained by simplification. `batches` must be sorted by `vessel_id`, `section` and `timestamp`."""
    for fixes in _rebatch_by_track(batches):
        mask = _douglas_peucker_mask(
            _quantize_degrees(fixes["lon"]),
            _quantize_degrees(fixes["lat"]),
            _find_track_starts(fixes),
            tolerance,
        )
        yield from fixes.filter(mask).to_batches()
