"""Tests for HTML main text extraction. The pages here are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import assert_rows_equal, make_df
from wakeline.llm import queries
from wakeline.llm.html_text import html_to_main_text
from wakeline.sources.tables import load_table

FIRST, SECOND = (
    " ".join([f"The {word} of the gulf is one that we have sailed for years."] * 4)
    for word in ("a", "b")
)
KEYWORDS = " ".join(["cheap boats ropes anchors sails offers"] * 4)
MENU = "<ul><li><a href=/>Home</a><li><a href=/news>News</a></ul>"
ARTICLE_HTML = (
    f"<h1>Title</h1><p>{FIRST}<p>Short.<h2>Part</h2><p>{SECOND}<p>The end.</p>"
)
ARTICLE_TEXT = f"Title\n{FIRST}\nShort.\nPart\n{SECOND}\nThe end."
FRAGMENTS = [
    *"<>&/ ",
    "<p>",
    "</p>",
    "<![x",
    "<!--",
    "<li>",
    "</div>",
    "<article>",
    "<h1>",
    FIRST,
]


@pytest.mark.parametrize(
    "page",
    [
        f"<header><h1>Site</h1></header><nav>{MENU}</nav><article>{ARTICLE_HTML}</article><aside>{FIRST}</aside><footer>c",
        f"<div class='page has-sidebar'><div id=text>{ARTICLE_HTML}</div><div class=sideBar_widget>{FIRST}</div></div>",
        f"<div>{MENU}</div><div>Buy now</div><div>{ARTICLE_HTML}</div><div><p>{FIRST}</p></div><div>Imprint</div>",
        f"<form><table><tr><td>{MENU}<td>{ARTICLE_HTML}<td>{KEYWORDS}</table></form>",
        f"<main><article>{ARTICLE_HTML}<section id=comments><article><p>{FIRST * 9}</article></section></article></main>",
        f"<article>{ARTICLE_HTML}<article><p>{FIRST}</article><div><h3>More</h3>{MENU}</div><form>{FIRST}</form></article>",
        f"<div class=cookie-notice>{FIRST}</div>{MENU}{ARTICLE_HTML}{MENU}<div><p>{KEYWORDS}</div><p>Imprint",
        f"<article>{ARTICLE_HTML.replace('<h2>', f'<div class=ad>{FIRST}</div><p hidden>x</p><h2>')}</article>",
        f"<article>{ARTICLE_HTML.replace('<h1>Title</h1>', '<header><h1><a href=x>Title</a></h1><p>By A</header>')}</article>",
    ],
    ids=[
        "tags",
        "names",
        "bare",
        "table",
        "comments",
        "nested",
        "flat",
        "advert",
        "byline",
    ],
)
def test_extracts_article_from_any_layout(page):
    head = "<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>a='</p><p>x'</script></head><body>"
    assert html_to_main_text(head + page) == ARTICLE_TEXT


@pytest.mark.parametrize(
    "layout",
    [
        "<main><section>{}</section><section>{}</section></main>",
        "<section>{}</section><section>{}</section>",
        "<article>{}</article><article>{}</article>",
        "<div>{}</div><div>{}</div>",
        "<div><article>{}</article></div><section><div>{}</div></section>",
    ],
    ids=["main", "sections", "articles", "divisions", "apart"],
)
def test_extracts_all_sections_of_multi_part_article(layout):
    paragraphs = [f"{FIRST} It was day {day}." for day in range(3)]
    second_section = "<h2>Later</h2>" + "".join(
        f"<p>{line}</p>" for line in [*paragraphs, "Home at last."]
    )
    page = f"{MENU}{layout.format(ARTICLE_HTML, second_section)}<div><p>{KEYWORDS}</div><p>Imprint"
    assert html_to_main_text(page) == "\n".join(
        [ARTICLE_TEXT, "Later", *paragraphs, "Home at last."]
    )


def test_keeps_extra_section_without_stop_words_but_drops_teaser():
    teaser = "<article><h2><a href=x>Another story</a></h2><p>Two days ago</article>"
    page = f"<article>{ARTICLE_HTML}</article><article><h2>Gear</h2><ul><li>Rope<li>Sail</ul></article>{teaser}"
    assert html_to_main_text(page) == f"{ARTICLE_TEXT}\nGear\nRope\nSail"


def test_keeps_article_whose_class_name_only_mentions_boilerplate():
    comments = f"<div class=comments><p>{SECOND * 9}</div>"
    assert (
        html_to_main_text(
            f"<div class='layout-with-sidebar tag-ads'><p>{FIRST}</p>{comments}</div>"
        )
        == FIRST
    )
    assert (
        html_to_main_text(
            f"<article class='post social'>{ARTICLE_HTML}</article>{comments}"
        )
        == ARTICLE_TEXT
    )


def test_short_blocks_are_classified_by_their_neighbours():
    assert (
        html_to_main_text(f"<p>{FIRST}<p>Between.<p>{SECOND}")
        == f"{FIRST}\nBetween.\n{SECOND}"
    )
    assert (
        html_to_main_text(
            f"<p>{KEYWORDS}<p>Between.<p><a href=x>{FIRST}</a><p>{SECOND}"
        )
        == SECOND
    )
    assert html_to_main_text(f"{MENU}<p>Alone.") == ""


def test_decodes_entities_and_collapses_whitespace():
    page = "<article><p> a&amp;b\n\t&lt;p&gt;&nbsp;&#233;<!-- c --><b>t</b>é<br>x<br> <br>&amp;amp;</article>"
    assert html_to_main_text(page) == "a&b <p> été x\n&amp;"


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_arbitrary_markup_produces_trimmed_non_empty_lines(fragments):
    assert all(
        line == line.strip() != ""
        for line in html_to_main_text("".join(fragments)).splitlines()
    )


def test_handles_null_empty_duplicate_deeply_nested_and_long_pages(spark, tmp_path):
    pages = [
        (1, None, None),
        (None, "u", ""),
        *[(3, "u", ARTICLE_HTML)] * 2,
        (4, "u", f"<div><p>{FIRST}" * 5000),
    ]
    df = make_df(spark, pages, "page_id bigint, url string, html string").selectExpr(
        "*", "1 AS text", "2 AS n_chars"
    )
    texts = ["", "", ARTICLE_TEXT, ARTICLE_TEXT, "\n".join([FIRST] * 5000)]
    for name, row_count in (("all", len(pages)), ("none", 0)):
        df.limit(row_count).write.parquet(str(tmp_path / name / "pages.parquet"))
        expected = [
            (*page[:2], text, len(text)) for page, text in zip(pages[:row_count], texts)
        ]
        assert_rows_equal(queries.page_texts(spark, str(tmp_path / name)), expected)


def test_page_texts_query_returns_full_article_for_every_page(spark, gulf_dir):
    expected = []
    for page in load_table(spark, gulf_dir, "pages").collect():
        blocks = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1].split(
            "<p>"
        )
        lines = [
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        ]
        expected.append(
            (page.page_id, page.url, text := "\n".join(filter(None, lines)), len(text))
        )
    assert_rows_equal(queries.page_texts(spark, gulf_dir), expected)
