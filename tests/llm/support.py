"""Helpers for building small test corpora. All text, languages and insults in them are synthetic."""

import random

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id bigint, text string"
SYLLABLES = {
    "north": "ka ri sto ven dal gru mik sor tek hal".split(),
    "south": "lo bé qui na pez ção mu fe ya xi".split(),
    "east": "да ми ло вет кра шу зен бо ти ру".split(),
}
# Null, empty, blank and non-alphabetic texts, non-BMP characters, a null id and a duplicate row.
EDGE_CASE_ROWS = [
    (-1, None),
    (-2, ""),
    (-3, " \t\n"),
    (-4, "12 + 3"),
    (-5, "\U0001f6a2 É İ 船"),
    (None, "no id here"),
]
EDGE_CASE_ROWS += [(-6, "one row twice")] * 2


def words(rng: random.Random, count: int, language: str = "north") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def generate_text(rng: random.Random, count: int, language: str = "north") -> str:
    return " ".join(words(rng, count, language))


def documents(spark, rows, *extra_columns: str):
    """Build a DataFrame of ids and texts, with extra columns that an operator must not overwrite."""
    return make_df(spark, rows, DOCUMENT_SCHEMA).selectExpr(
        "*", *[f"'other' AS `{name}`" for name in extra_columns]
    )


def collect_by_id(df) -> dict:
    return {row[0]: row for row in df.collect()}


def reference_component_ids(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component, using naive label propagation."""
    component_ids = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            if component_ids[a] != component_ids[b]:
                component_ids[a] = component_ids[b] = min(
                    component_ids[a], component_ids[b]
                )
                changed = True
    return component_ids
