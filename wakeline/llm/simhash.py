"""Near-duplicate detection with SimHash and exact multi-index hashing search (Norouzi, Punjani and Fleet, 2012).

Fingerprints within a small Hamming distance must be within a smaller radius in at least one segment. Each segment
therefore has a table of the distinct fingerprints. Each fingerprint probes the Hamming ball around its segment value,
and candidates are verified on all 64 bits. Tables are partitioned into cells by the segment's leading bits: flipping
those bits gives the cells to probe, and flips of the remaining bits are enumerated within the task.
"""

import math
from functools import partial
from itertools import combinations, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, count, expr, isnotnull

from wakeline.llm.batches import map_text, slices_by_weight, expand_runs
from wakeline.llm.linking import UnionFind, compare_in_tiles, with_component_id
from wakeline.operators.joins import materialize_lookup_table
from wakeline.sources.scratch import materialize, materialize_and_measure

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
_SEED = 42
_MAX_CANDIDATES_PER_BATCH = 1 << 20
# At this size, three segments produce so many chance collisions that two segments with larger radii are cheaper.
_LARGE_CORPUS_THRESHOLD = 100_000_000
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    shingles = zip(*(words[start:] for start in range(min(shingle_words, len(words)))))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
    )
    byte_bins = hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 8 * 256, 256)
    bit_counts = (
        np.bincount(byte_bins.ravel(), minlength=8 * 256).reshape(8, 256)
        @ _BYTE_TO_BITS
    )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes), bitorder="little").tobytes(),
        "little",
        signed=True,
    )


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash as a long, setting each bit that is set in over half of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace and only A-Z are lowercased. A text shorter than `shingle_words` forms a single
    shingle, and a text with no words has fingerprint 0.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_fingerprint(text, shingle_words)
                for text in texts.cast(pa.binary()).to_pylist()
            ],
            pa.int64(),
        )

    return map_text(text, fingerprint_batch, "long")


class _Segment(NamedTuple):
    """A fingerprint bit range starting at `shift`: low `key_bits` for lookups within a cell, then high `cell_bits`."""

    shift: int
    key_bits: int
    cell_bits: int
    radius: int


def _plan_segments(
    num_segments: int, max_distance: int, cell_bits: int
) -> list[_Segment]:
    """Choose segments so that any pair within `max_distance` bits is within the radius of at least one segment."""
    num_segments = min(num_segments, max_distance + 1)
    segments = []
    for i in range(num_segments):
        start = 64 * i // num_segments
        end = 64 * (i + 1) // num_segments
        high_bits = min(cell_bits, end - start)
        segments.append(
            _Segment(
                start,
                end - start - high_bits,
                high_bits,
                (max_distance + 1 + i) // num_segments - 1,
            )
        )
    return segments


def _hamming_ball_masks(bits: int, radius: int) -> list[int]:
    """Return all masks of width `bits` with at most `radius` bits set."""
    return [
        sum(1 << bit for bit in chosen)
        for size in range(radius + 1)
        for chosen in combinations(range(bits), size)
    ]


def _visits(fingerprints: DataFrame, segments: list[_Segment]) -> DataFrame:
    """Emit probe rows per fingerprint and segment: its own cell and each higher cell within the segment's radius."""
    probes = [
        f"struct({i}, {segment.shift + segment.key_bits}, {(1 << segment.cell_bits) - 1}L, {flip_mask}L)"
        for i, segment in enumerate(segments)
        for flip_mask in _hamming_ball_masks(segment.cell_bits, segment.radius)
    ]
    exploded = fingerprints.selectExpr(
        "*", f"inline(array({', '.join(probes)})) AS (segment, shift, mask, flips)"
    )
    source_cell = expr("shiftrightunsigned(fingerprint, shift) & mask")
    target_cell = source_cell.bitwiseXOR(col("flips"))
    return exploded.filter(target_cell >= source_cell).select(
        "node",
        "fingerprint",
        (target_cell * len(segments) + col("segment")).alias("cell"),
        bit_count("flips").alias("flipped"),
    )


def _find_tile_components(
    segments: list[_Segment], max_distance: int, members: pa.Table, visitors: pa.Table
) -> pa.Table:
    segment = segments[members["cell"][0].as_py() % len(segments)]
    build_hashes, probe_hashes = (
        side["fingerprint"].to_numpy().view(np.uint64) for side in (members, visitors)
    )
    key_mask = np.uint64(((1 << segment.key_bits) - 1) << segment.shift)
    order = np.argsort(build_hashes & key_mask)
    keys, bucket_starts, bucket_sizes = np.unique(
        build_hashes[order] & key_mask, return_index=True, return_counts=True
    )
    remaining_radius = segment.radius - visitors["flipped"].to_numpy()

    union_find = UnionFind(members["node"].to_numpy(), visitors["node"].to_numpy())
    for flip_mask in _hamming_ball_masks(segment.key_bits, segment.radius):
        active_probes = np.flatnonzero(remaining_radius >= flip_mask.bit_count())
        probe_keys = (probe_hashes[active_probes] & key_mask) ^ np.uint64(
            flip_mask << segment.shift
        )
        buckets = np.searchsorted(keys, probe_keys).clip(max=len(keys) - 1)
        match_counts = np.where(keys[buckets] == probe_keys, bucket_sizes[buckets], 0)
        for start, end in slices_by_weight(match_counts, _MAX_CANDIDATES_PER_BATCH):
            lookup, offset = expand_runs(match_counts[start:end])
            build_idx = order[bucket_starts[buckets[start + lookup]] + offset]
            probe_idx = active_probes[start + lookup]
            is_near = (
                np.bitwise_count(build_hashes[build_idx] ^ probe_hashes[probe_idx])
                <= max_distance
            )
            union_find.link(build_idx[is_near], probe_idx[is_near])
    roots = union_find.roots()
    return pa.table({"node": union_find.nodes, "root": roots}).filter(
        union_find.nodes != roots
    )


def group_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    segments: int | None = None,
    block_rows: int = 16_384,
) -> DataFrame:
    """Add `component_id` to `doc_id` and `fingerprint` rows: the minimum id in each near-duplicate connected component.

    Fingerprints are deduplicated before the search. `segments` and `block_rows` only affect performance.
    """
    grouped = fingerprints.filter(isnotnull("doc_id")).groupBy("fingerprint")
    distinct, metrics = materialize_and_measure(
        grouped.agg(F.min("doc_id").cast("long").alias("node")),
        "distinct-fingerprints",
        rows=count("*"),
    )
    cell_bits = math.ceil(math.log2(max(2, 4 * metrics["rows"] / block_rows)))
    layout = _plan_segments(
        segments or (2 if metrics["rows"] >= _LARGE_CORPUS_THRESHOLD else 3),
        max_distance,
        cell_bits,
    )
    probes = _visits(distinct, layout)
    link_tile = partial(_find_tile_components, layout, max_distance)
    edges = compare_in_tiles(
        probes.filter("flipped = 0"),
        probes,
        link_tile,
        "node long, root long",
        block_rows,
    )
    components = with_component_id(distinct, edges)
    return fingerprints.join(components, "fingerprint", "left").select(
        "doc_id", "fingerprint", "component_id"
    )


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for each row of a DataFrame with `doc_id` and `text`.

    Null, empty and blank texts all have fingerprint 0 and are grouped like any other. Rows with the same id count as
    one document. A row with a null id adds no edges: it gets the component of an identical fingerprint, or null.
    """
    fingerprints = documents.select(
        "doc_id", simhash("text", shingle_words).alias("fingerprint")
    )
    return group_fingerprints(materialize(fingerprints, "fingerprints"), max_distance)


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate to one full row per component, choosing the smallest id. Rows with a null id are all kept."""
    doc_status = (
        group_near_duplicates(documents, shingle_words, max_distance)
        .groupBy("doc_id")
        .agg(
            (F.min("component_id") == col("doc_id")).alias("is_first"),
            count("*").alias("rows"),
        )
    )
    duplicate_ids = materialize_lookup_table(
        doc_status.filter("NOT is_first OR rows > 1").drop("rows"), "duplicate-ids"
    )
    deduplicated = documents.join(
        duplicate_ids.filter("is_first"), "doc_id", "semi"
    ).dropDuplicates(["doc_id"])
    return documents.join(duplicate_ids, "doc_id", "anti").unionByName(deduplicated)
