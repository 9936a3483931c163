import math
import random
from collections import Counter
from itertools import product

import numpy as np
import pytest

from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text, words
from tests.support import assert_rows_equal, make_df
from wakeline.llm import queries
from wakeline.llm.decontamination import (
    LeakRule,
    drop_contaminated,
    find_leaks,
    split_questions_and_answers,
)
from wakeline.llm.wand import BlockMaxIndex
from wakeline.sources.tables import load_table

ITEM_SCHEMA = "item_id bigint, question string, answer string"


@pytest.mark.parametrize("seed", range(8))
@pytest.mark.parametrize("threshold", [1, 40, 150, 400])
def test_wand_matches_exhaustive_scoring(seed, threshold):
    rng = np.random.default_rng(seed)
    has_posting = rng.random((40, 300)) < 1 / np.arange(1, 41)[:, None]
    impacts = has_posting * np.ceil(100 * rng.random((40, 300)) ** 4).astype(np.int64)
    query_terms = rng.random((60, 40)) < rng.random((60, 1))
    index = BlockMaxIndex(40, *np.nonzero(impacts), impacts[impacts > 0])
    hits = index.search(*np.nonzero(query_terms), threshold)
    assert np.array_equal(hits, np.nonzero(query_terms @ impacts >= threshold))


def test_bm25_scores_are_normalized_by_item_self_score(spark):
    rng = random.Random(1)
    items = [words(rng, rng.randint(5, 60)) for _ in range(30)]
    texts = [
        rng.sample(item, rng.randint(1, len(item))) + words(rng, 60)
        for item in items * 3
    ]
    doc_freq = Counter(word for item in items for word in set(item))
    avg_length = sum(map(len, items)) / len(items)

    def bm25(query, item):
        norm = 1.2 * (0.25 + 0.75 * len(item) / avg_length)
        idf = {
            word: math.log(1 + (30.5 - doc_freq[word]) / (doc_freq[word] + 0.5))
            for word in item
        }
        return sum(
            idf[word] * 2.2 * tf / (tf + norm)
            for word, tf in Counter(item).items()
            if word in query
        )

    pairs = product(enumerate(texts), enumerate(items))
    expected = [
        (doc_id, item_id, bm25(text, item) / bm25(item, item))
        for (doc_id, text), (item_id, item) in pairs
    ]
    items_df = make_df(
        spark,
        [(item_id, " ".join(item), None) for item_id, item in enumerate(items)],
        ITEM_SCHEMA,
    )
    docs = documents(spark, list(enumerate(map(" ".join, texts))))
    leaks_df = find_leaks(
        docs, items_df, LeakRule(min_score=0.4, min_overlap=0), max_index_words=400
    )
    scores = {(row.doc_id, row.item_id): row.score for row in leaks_df.collect()}
    assert scores == pytest.approx(
        {
            (doc_id, item_id): score
            for doc_id, item_id, score in expected
            if score >= 0.4
        }
    )


def test_detects_copies_at_any_offset_but_ignores_shared_vocabulary(spark):
    rng = random.Random(2)
    items = [
        (item_id, generate_text(rng, 30), generate_text(rng, 6))
        for item_id in range(20)
    ] + [(20, generate_text(rng, 300), "straße")]
    item_texts = [f"{question} {answer}" for _, question, answer in items]
    edited = " ".join(
        "changed" if i % 9 == 4 else word
        for i, word in enumerate(item_texts[2].split())
    )
    leaked_texts = [
        f"{generate_text(rng, 150_000)} {item_texts[0]}",
        item_texts[1].upper().replace(" ", "!!\n"),
        edited,
        items[3][1],
    ]
    contaminated_rows = [
        *enumerate(leaked_texts),
        (20, f"{generate_text(rng, 77)} {item_texts[20].upper()}"),
        (None, item_texts[6]),
    ]
    clean_rows = [
        (30, " ".join(sorted(item_texts[4].split()))),
        (31, items[5][2]),
        (0, generate_text(rng, 500)),
        *EDGE_CASE_ROWS,
    ]
    items_df = make_df(
        spark, [*items, items[0], (21, None, None), (22, "", "?")], ITEM_SCHEMA
    )
    docs = documents(
        spark, contaminated_rows + clean_rows, "score", "item_id", "identity"
    )

    leaks_df = find_leaks(docs, items_df).select(
        "doc_id", "item_id", "question_overlap", "answer_overlap"
    )
    expected = [
        (0, 0, 1.0, 1.0),
        (1, 1, 1.0, 1.0),
        (2, 2, 0.9, 5 / 6),
        (3, 3, 1.0, 0.0),
        (20, 20, 1.0, 1.0),
    ]
    assert_rows_equal(leaks_df, [*expected, (None, 6, 1.0, 1.0)])
    assert_rows_equal(
        drop_contaminated(docs, items_df),
        [(*row, "other", "other", "other") for row in clean_rows],
    )


def test_detects_copied_question_or_answer_regardless_of_item_fraction(spark):
    rng = random.Random(3)
    lengths = [(20, 40), (45, 14), (44, 14)]
    items = [
        (item_id, generate_text(rng, question_len), generate_text(rng, answer_len))
        for item_id, (question_len, answer_len) in enumerate(lengths)
    ]
    quotes = [
        items[0][1],
        items[1][2],
        " ".join(items[2][1].split()[9:34]),
        " ".join(items[1][2].split()[:12]),
    ]
    rows = [
        (
            doc_id,
            f"{generate_text(rng, 120, 'south')} {quote} {generate_text(rng, 90, 'south')}",
        )
        for doc_id, quote in enumerate(quotes)
    ]
    leaks_df = find_leaks(
        documents(spark, rows), make_df(spark, items, ITEM_SCHEMA)
    ).drop("score")
    assert_rows_equal(
        leaks_df, [(0, 0, 1.0, 0.0), (1, 1, 0.0, 1.0), (2, 2, 25 / 44, 0.0)]
    )


@pytest.mark.parametrize(
    "rule", [LeakRule(), LeakRule(run_words=2, min_overlap=0.3, min_words_alone=5)]
)
def test_retrieval_finds_every_pair_matching_leak_rule(spark, rule):
    rng = random.Random(4)
    items = [
        (words(rng, a + b), a)
        for a, b in product((0, 1, 7, 26, 70), (0, 1, 4, 13, 30, 100))
        if a + b
    ]
    texts = []
    for item, _ in items * 15:
        start, edit_rate = rng.randrange(len(item)) // rng.randint(1, 4), rng.choice(
            (0, 0.1, 0.25)
        )
        quote = [
            "changed" if rng.random() < edit_rate else word
            for word in item[start : start + rng.randint(10, 100)]
        ]
        texts.append(
            words(rng, rng.randrange(200), "south")
            + quote
            + words(rng, rng.randrange(200), "south")
        )
    pairs = product(enumerate(texts), enumerate(items))
    expected = [
        (doc_id, item_id)
        for (doc_id, text), (item_id, item) in pairs
        if rule.overlaps(*item, text)
    ]
    rows = [
        (item_id, " ".join(item[:question_len]), " ".join(item[question_len:]))
        for item_id, (item, question_len) in enumerate(items)
    ]
    leaks_df = find_leaks(
        documents(spark, list(enumerate(map(" ".join, texts)))),
        make_df(spark, rows, ITEM_SCHEMA),
        rule,
    )
    assert len(expected) > 150
    assert_rows_equal(leaks_df.select("doc_id", "item_id"), expected)


def test_empty_inputs_produce_no_leaks(spark):
    assert_rows_equal(
        find_leaks(documents(spark, EDGE_CASE_ROWS), make_df(spark, [], ITEM_SCHEMA)),
        [],
    )
    assert_rows_equal(
        find_leaks(
            documents(spark, []), make_df(spark, [(1, "a b c", "d")], ITEM_SCHEMA)
        ),
        [],
    )


def test_splits_text_into_question_and_answer(spark):
    texts = ["Who? Why? Because.", "Q: 1+1\nAnswer: two", "a b c\nd e f g h", "", None]
    split_df = split_questions_and_answers(
        make_df(spark, list(enumerate(texts)), "item_id bigint, text string")
    )
    expected = [
        ("Who? Why?", " Because."),
        ("Q: 1+1\nAnswer:", " two"),
        ("a b c d e f", "g h"),
        ("", ""),
        (None, None),
    ]
    assert_rows_equal(
        split_df, [(item_id, *pair) for item_id, pair in enumerate(expected)]
    )


def test_benchmark_leaks_query_finds_quoted_items(spark, gulf_dir):
    items, docs = (
        load_table(spark, gulf_dir, name).collect()
        for name in ("benchmark", "documents")
    )
    expected = [
        (row.doc_id, item.item_id)
        for row in docs
        for item in items
        if item.text.upper() in row.text.upper()
    ]
    assert expected
    assert_rows_equal(
        queries.benchmark_leaks(spark, gulf_dir).select("doc_id", "item_id"), expected
    )
