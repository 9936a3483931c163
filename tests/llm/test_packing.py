import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import EDGE_CASE_ROWS, collect_by_id, documents, generate_text
from tests.support import assert_rows_equal, make_df
from wakeline.llm import queries
from wakeline.llm.linear_grouping import (
    choose_configurations,
    plan_bins,
    round_up_in_groups,
)
from wakeline.llm.packing import assemble_sequences, pack_pieces, tokenize_pieces
from wakeline.llm.tokens import Encoder, get_default_vocabulary
from wakeline.sources.tables import load_table

FRAGMENTS = [
    *"aZéíЖ×1.,'! \n\t  \u0085船",
    "'s",
    " the",
    "...",
    "\n\n",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(get_default_vocabulary())


@pytest.fixture(scope="module")
def encoder():
    return Encoder(get_default_vocabulary())


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_reference_tokenizer(tokenizer, encoder, texts):
    token_ids, offsets = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        doc_tokens.tolist() for doc_tokens in np.split(token_ids, offsets[1:-1])
    ] == expected


def test_groups_have_equal_cardinality_and_round_up():
    assert round_up_in_groups({9: 1, 8: 1, 7: 3, 5: 2, 4: 2}, 3) == {9: 3, 7: 3, 5: 3}


def test_configurations_use_fewer_bins_than_best_fit_on_adversarial_input():
    histogram = {510: 600, 270: 600, 260: 600, 230: 1200}
    assert sum(
        num_bins for _, num_bins in choose_configurations(histogram, 1000)
    ) == pytest.approx(900)
    assert (
        sum(run.bins for run in plan_bins(histogram, 1000, groups=5, small_share=0.2))
        == 900
    )
    assert (
        sum(run.bins for run in plan_bins(histogram, 1000, groups=5, small_share=1))
        == 1100
    )


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 100), st.integers(1, 5) | st.integers(1, 10**11)),
    st.integers(1, 20),
)
def test_bin_plan_packs_all_items_within_capacity(histogram, num_groups):
    packed_counts = Counter()
    for run in plan_bins(histogram, 100, num_groups, 0.25):
        assert (
            run.bins > 0
            and 0
            <= run.free
            == 100 - sum(length * count for length, count in run.contents)
            < 100
        )
        for length, count in run.contents:
            packed_counts[length] += run.bins * count
    assert packed_counts == histogram


def test_documents_round_trip_through_packed_sequences(spark, tokenizer):
    rng = random.Random(1)
    rows = [
        (doc_id, generate_text(rng, rng.randint(1, 40))) for doc_id in range(300)
    ] + EDGE_CASE_ROWS
    rows += [
        (300, generate_text(rng, 20_000)),
        (301, " a" * 63),
        (302, " a" * 64),
        *[(n, "a tie") for n in range(400, 600)],
    ]
    pieces_df = tokenize_pieces(documents(spark, rows, "length", "ids"), capacity=64)
    packed_df = pack_pieces(
        pieces_df.selectExpr("*", "'other' AS number", "'other' AS offset"), capacity=64
    )
    sequences = {
        sequence_id: np.frombuffer(row.ids, "<u4")
        for sequence_id, row in collect_by_id(assemble_sequences(packed_df)).items()
    }

    expected = []
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        end_offsets = range((len(token_ids) - 1) % 64 + 1, len(token_ids) + 1, 64)
        expected += [
            (doc_id, n, max(0, end - 64), token_ids[max(0, end - 64) : end])
            for n, end in enumerate(end_offsets)
        ]
    packed_rows = packed_df.collect()
    actual = [
        (*row[:3], sequences[row.sequence_id][row.offset :][: row.length].tolist())
        for row in packed_rows
    ]
    assert_rows_equal(actual, expected)
    lengths = [len(sequences[sequence_id]) for sequence_id in range(len(sequences))]
    assert max(lengths) <= 64 and sum(lengths) == sum(
        len(piece[3]) for piece in expected
    )


def test_packing_handles_empty_input_and_rejects_invalid_lengths(spark):
    assert_rows_equal(pack_pieces(tokenize_pieces(documents(spark, []))), [])
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(
            make_df(
                spark,
                [(1, 0, 9), (2, 0, None), (3, 0, 8)],
                "doc_id long, piece int, length long",
            ),
            8,
        )


def test_packing_query_uses_near_optimal_sequence_count(spark, gulf_dir, tokenizer):
    pieces = queries.packed_documents(spark, gulf_dir).collect()
    docs_by_id = collect_by_id(load_table(spark, gulf_dir, "documents"))
    assert len({row.sequence_id for row in pieces}) <= 1 + math.ceil(
        sum(row.length for row in pieces) / 2048
    )
    for row in pieces[:100]:
        token_ids = np.array(
            [
                *tokenizer.encode(
                    docs_by_id[row.doc_id].text, add_special_tokens=False
                ).ids,
                0,
            ],
            "<u4",
        )
        assert row.ids_crc32 == zlib.crc32(token_ids[row.start :][: row.length])
