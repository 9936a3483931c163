import random
from statistics import mean

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    SYLLABLES,
    collect_by_id,
    documents,
    generate_text,
)
from tests.support import assert_rows_equal, make_df
from wakeline.llm import queries
from wakeline.llm.language_id import (
    SuffixAutomaton,
    identify_languages,
    filter_by_language,
    train_language_automata,
)
from wakeline.sources.tables import load_table

LABELLED_SCHEMA = f"{DOCUMENT_SCHEMA}, lang string"


@pytest.fixture(scope="module")
def automata(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, generate_text(rng, 200, lang), lang)
        for doc_id, lang in enumerate(list(SYLLABLES) * 10)
    ]
    rows += [
        (90, None, "nothing"),
        (91, "123", "digits"),
        (92, "no label", None),
        (93, "ka", "tiny"),
    ]
    return train_language_automata(make_df(spark, rows, LABELLED_SCHEMA))


@settings(deadline=None, database=None)
@given(st.text("abc", min_size=1, max_size=40), st.text("abcd", max_size=60))
def test_phrase_count_matches_greedy_longest_match_parsing(reference, text):
    remaining, phrase_count = text, 0
    while remaining:
        match_length = max(
            size for size in range(len(remaining) + 1) if remaining[:size] in reference
        )
        remaining, phrase_count = remaining[max(match_length, 1) :], phrase_count + 1
    padded_window = np.frombuffer(text.encode() + bytes(3), np.uint8)[:, None]
    assert SuffixAutomaton.of(reference.encode()).count_phrases(
        padded_window
    ).tolist() == [phrase_count]


def test_identifies_language_from_full_text(spark, automata):
    rng = random.Random(2)
    rows = [
        (doc_id, generate_text(rng, 12, lang).upper())
        for doc_id, lang in enumerate(SYLLABLES)
    ]
    rows += [
        (
            3,
            f"{generate_text(rng, 5000, 'north')} {generate_text(rng, 200_000, 'south')}",
        ),
        (4, "γεια σου κόσμε, τι κάνεις"),
    ]
    result = identify_languages(
        documents(spark, rows + EDGE_CASE_ROWS, "score", "verdict"), automata
    ).collect()
    predictions = {row.doc_id: row for row in result}
    assert sorted(automata) == ["east", "north", "south", "tiny"] and len(
        result
    ) == len(rows + EDGE_CASE_ROWS)
    assert [predictions[doc_id].lang_pred for doc_id in range(4)] == [
        *SYLLABLES,
        "south",
    ]
    assert (
        min(predictions[doc_id].score for doc_id in range(4)) > 0.99
        and predictions[4].score < 0.01
    )
    assert {predictions[doc_id][1:] for doc_id in (-1, -2, -3, -4)} == {
        ("und", 0.0, None)
    }


def test_ties_resolve_to_alphabetically_first_label(spark):
    identical_automata = dict.fromkeys(
        "ba", SuffixAutomaton.of(b" the very same words ")
    )
    prediction = identify_languages(
        documents(spark, [(1, "the very same words")]), identical_automata
    ).first()
    assert (prediction.lang_pred, prediction.score) == (
        "a",
        pytest.approx(0.5, abs=1e-3),
    )


def test_filter_keeps_requested_languages_and_preserves_columns(spark, automata):
    rng = random.Random(3)
    rows = [
        (1, generate_text(rng, 30, "north")),
        (2, generate_text(rng, 30, "east")),
        (3, "γεια σου κόσμε"),
        (4, None),
    ]
    docs = documents(spark, rows, "score", "lang_pred")
    assert_rows_equal(
        filter_by_language(docs, automata),
        [(*row, "other", "other") for row in rows[:2]],
    )
    assert list(collect_by_id(filter_by_language(docs, automata, ["east"]))) == [2]
    assert list(collect_by_id(filter_by_language(docs, {}))) == [1, 2, 3]


def test_language_is_undetermined_without_training_labels(spark, automata):
    empty_automata = train_language_automata(make_df(spark, [], LABELLED_SCHEMA))
    assert_rows_equal(
        identify_languages(documents(spark, [(1, "words")]), empty_automata),
        [(1, "und", 0.0, None)],
    )
    assert_rows_equal(identify_languages(documents(spark, []), automata), [])


def test_predictions_match_labels_on_held_out_documents(spark, gulf_dir):
    joined_df = queries.document_languages(spark, gulf_dir).join(
        load_table(spark, gulf_dir, "documents"), "doc_id"
    )
    assert (
        mean(
            row.lang_pred == row.lang for row in joined_df.filter("held_out").collect()
        )
        >= 0.98
    )
