"""Pack tokenized documents into fixed-length training sequences.

The whole corpus is one bin-packing problem. Spark builds a histogram of piece lengths, `linear_grouping` turns it into
groups of sequences with the same layout, and each piece is placed by its row number among pieces of the same length.
"""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    inline,
    lit,
    struct,
    when,
)

from wakeline.llm.batches import (
    lengths_to_offsets,
    make_list_array,
    map_text,
    share,
    make_struct_array,
    expand_runs,
)
from wakeline.llm.linear_grouping import BinGroup, plan_bins
from wakeline.llm.numbering import add_group_row_number
from wakeline.llm.tokens import Encoder, get_default_vocabulary
from wakeline.sources.scratch import materialize

SEQUENCE_TOKENS = 2048
_PLACEMENT_COLUMNS = (
    "length",
    "first_number",
    "end_number",
    "first_sequence",
    "first_offset",
    "repeats",
)


def _split_token_ids(
    ids: np.ndarray, offsets: np.ndarray, capacity: int, end_id: int
) -> pa.Array:
    ids = np.insert(ids, offsets[1:], end_id)
    token_counts = np.diff(offsets) + 1
    piece_counts = -(-token_counts // capacity)
    doc_idx, piece_idx = expand_runs(piece_counts)
    ends = token_counts[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
    starts = np.maximum(0, ends - capacity)
    byte_offsets = (4 * lengths_to_offsets(ends - starts)).astype(np.int32)
    piece_ids = pa.Array.from_buffers(
        pa.binary(), len(doc_idx), [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
    )
    pieces = make_struct_array(
        piece=piece_idx.astype(np.int32),
        start=starts,
        length=ends - starts,
        ids=piece_ids,
    )
    return make_list_array(lengths_to_offsets(piece_counts), pieces)


def tokenize_pieces(
    documents: DataFrame,
    vocabulary_path: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize `text` into pieces with `doc_id`, `piece`, `start`, `length` and `ids` (little-endian 32-bit integers).

    `end_id` is appended to every document, so a null or empty text yields one token. Only documents longer than
    `capacity` are split: the first piece holds the remainder and the others are full.
    """
    encoder = share(
        documents.sparkSession, Encoder(vocabulary_path or get_default_vocabulary())
    )
    pieces = map_text(
        "text",
        lambda texts: _split_token_ids(*encoder.value.encode(texts), capacity, end_id),
        "array<struct<piece int, start long, length long, ids binary>>",
        chunk_bytes=4 << 20,
    )
    return documents.select("doc_id", inline(pieces))


def _build_placements(bin_groups: list[BinGroup]) -> pa.Table:
    """Map row-number ranges for each piece length to ranges of sequences, with `repeats` pieces per sequence."""
    rows, assigned, sequence_id = [], Counter(), 0
    for group in bin_groups:
        offset = 0
        for length, repeats in group.contents:
            rows.append(
                (
                    length,
                    assigned[length],
                    assigned[length] + group.bins * repeats,
                    sequence_id,
                    offset,
                    repeats,
                )
            )
            assigned[length] += group.bins * repeats
            offset += length * repeats
        sequence_id += group.bins
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(_PLACEMENT_COLUMNS)).T),
        names=_PLACEMENT_COLUMNS,
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    num_groups: int = 128,
    small_fraction: float = 0.25,
) -> DataFrame:
    """Assign a zero-based, gapless `sequence_id` and `offset` to rows with `doc_id`, `piece` and `length`.

    Pieces longer than `small_fraction` of `capacity` are rounded to `num_groups` sizes. Other columns are preserved,
    and duplicate rows each get their own position. Raises `ValueError` for a length outside 1 to `capacity`. The
    amount of data collected and broadcast is bounded by the capacity, regardless of the number of pieces.
    """
    payload = pieces.drop("sequence_id", "offset")
    materialized = materialize(payload, "pieces").select(
        "doc_id", "piece", "length", struct("*").alias("row")
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(materialized.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have a length outside 1 to {capacity}"
        )
    placements = pieces.sparkSession.createDataFrame(
        _build_placements(plan_bins(histogram, capacity, num_groups, small_fraction))
    )

    numbered = add_group_row_number(
        materialized, "length", ["doc_id", "piece"], "number"
    )
    placed = numbered.join(broadcast(placements), "length").filter(
        "number >= first_number AND number < end_number"
    )
    return placed.selectExpr(
        "row.*",
        "first_sequence + (number - first_number) DIV repeats AS sequence_id",
        "first_offset + (number - first_number) % repeats * length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its concatenated `ids` and its pieces' `doc_ids` and `offsets` in order."""
    pieces = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )
