import pytest

from tests.support import assert_rows_equal, make_df
from wakeline.llm.decontamination import find_leaks, split_questions_and_answers
from wakeline.llm.html_text import extract_main_text
from wakeline.llm.language_id import identify_languages, train_language_automata
from wakeline.llm.language_model import score_documents, train_language_model
from wakeline.llm.packing import tokenize_pieces
from wakeline.llm.secret_scan import scan_secrets
from wakeline.llm.simhash import simhash
from wakeline.llm.toxicity import score_toxicity, train_toxicity

# Synthetic text with a Latin-1 letter, an invalid byte and a truncated multi-byte character, around a fake password.
INVALID_UTF8 = b"the caf\xe9 of the port is open \xff to all who know that password=karisto opens the door of it \xe2\x82"
OPERATORS = {
    "languages": lambda docs: identify_languages(
        docs, train_language_automata(docs.selectExpr("*", "'en' AS lang"))
    ),
    "secrets": scan_secrets,
    "leaks": lambda docs: find_leaks(
        docs, split_questions_and_answers(docs.withColumnRenamed("doc_id", "item_id"))
    ),
    "likelihoods": lambda docs: score_documents(docs, train_language_model(docs)),
    "tokens": tokenize_pieces,
    "toxicity": lambda docs: score_toxicity(
        docs,
        train_toxicity(
            docs.selectExpr(
                "text", "true AS toxic", "array(struct(4 AS start, 8 AS end)) AS spans"
            )
        ),
    ),
    "fingerprints": lambda docs: docs.select(simhash("text").alias("fingerprint")),
    "pages": lambda docs: extract_main_text(docs.withColumnRenamed("text", "html")),
}


def make_corpus_df(spark, data: bytes):
    return make_df(spark, [(1, data)], "doc_id bigint, data binary").selectExpr(
        "doc_id", "string(data) AS text"
    )


@pytest.mark.parametrize("operator", OPERATORS.values(), ids=OPERATORS)
def test_invalid_utf8_is_decoded_as_replacement_characters(spark, operator):
    expected = operator(
        make_corpus_df(spark, INVALID_UTF8.decode(errors="replace").encode())
    ).toArrow()
    assert len(expected) == 1
    assert_rows_equal(operator(make_corpus_df(spark, INVALID_UTF8)), expected)
