"""Main text extraction from web pages, using two-pass rule-based block classification (after Pomikálek, 2011).

The first pass classifies each block by length, link density and stop-word density. The second gives every undecided
block the label of its nearest decided neighbours. Markup only provides context: elements it marks as boilerplate are
removed first, and all remaining blocks are classified. The detected article region is a hint for undecided blocks: its
boundaries count as good neighbours for blocks inside it and as bad neighbours for blocks outside it.
"""

from dataclasses import dataclass, replace
from enum import Enum
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import length

from wakeline.llm.batches import map_text
from wakeline.llm.html_blocks import HEADINGS, Block, Element, parse_blocks

# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    "a an and are as at be but by for from had has have he her his i in is it its not of on or she that the their "
    "they this to was we were which will with you "
    "aber als auch auf aus bei das dem den der des die ein eine er es für hat ich im ist mit nach nicht sich sie sind "
    "und von war wie wir zu "
    "à au aux avec ce dans de des du elle en est et il je la le les ne nous par pas pour que qui se son sont sur un "
    "une "
    "al como con del el es las lo los más no para pero por su sus una y".split()
)
Label = Enum("Label", "GOOD NEARLY_GOOD SHORT BAD")
# Distance in the DOM tree. Siblings are two steps apart, so only they are closer than the page boundary.
_STEPS_TO_PAGE_EDGE = 3


@dataclass(frozen=True)
class BlockRules:
    """First-pass thresholds. Lengths are in characters, and densities are fractions of characters or words."""

    short_length: int = 70
    long_length: int = 150
    low_stop_density: float = 0.06
    high_stop_density: float = 0.15
    max_link_density: float = 0.5
    stop_words: frozenset[str] = STOP_WORDS

    def classify(self, block: Block, in_article: bool) -> Label:
        """Label a block. An article block with few stop words stays undecided, as it may be a table or a listing."""
        if block.link_chars > self.max_link_density * len(block.text):
            return (
                Label.SHORT if in_article and block.element.tag == "h1" else Label.BAD
            )
        if len(block.text) < self.short_length:
            return Label.SHORT
        words = block.text.lower().split()
        density = sum(map(self.stop_words.__contains__, words)) / len(words)
        if density >= self.high_stop_density and len(block.text) >= self.long_length:
            return Label.GOOD
        return (
            Label.NEARLY_GOOD
            if in_article or density >= self.low_stop_density
            else Label.BAD
        )


class _Page:
    """A parsed page, with each block flagged as content or boilerplate."""

    def __init__(self, html: str):
        self.blocks, self.elements = parse_blocks(html)
        self.is_content = [True] * len(self.blocks)
        self._count()
        self._remove_furniture()
        self._count()

    def _count(self) -> None:
        content = list(zip(self.blocks, self.is_content))
        self._chars = [
            0,
            *accumulate(
                keep * (len(block.text) - block.link_chars) for block, keep in content
            ),
        ]
        self._headlines = [
            0,
            *accumulate(
                int(keep and block.element.tag == "h1") for block, keep in content
            ),
        ]

    def _chars_in(self, element: Element) -> int:
        return self._chars[element.end] - self._chars[element.first]

    def _has_headline(self, element: Element) -> bool:
        return self._headlines[element.end] > self._headlines[element.first]

    def _remove_furniture(self) -> None:
        """Flag boilerplate blocks. Keep headings in an article's header, and treat nested articles as user comments."""
        main = next((element for element in self.elements if element.is_main), None)
        article_end = main_end = removed_end = 0
        for element in self.elements:
            is_comment = element.tag == "article" and element.first < article_end
            is_likely_boilerplate = (
                element.seems_furniture or element.is_header or is_comment
            )
            contains_main = (
                main
                and element.depth < main.depth
                and element.first <= main.first < element.end
            )
            is_primary = 2 * self._chars_in(element) > self._chars[-1] or (
                element.tag == "article" and not is_comment
            )
            contains_article = contains_main or (
                is_primary and self._has_headline(element)
            )
            if (
                is_likely_boilerplate
                and not contains_article
                and element.first >= removed_end
            ):
                keep_headings = element.is_header and element.first < max(
                    article_end, main_end
                )
                for i in range(element.first, element.end):
                    self.is_content[i] = (
                        keep_headings and self.blocks[i].element.tag in HEADINGS
                    )
                removed_end = element.end
            article_end = max(article_end, element.end * (element.tag == "article"))
            main_end = max(main_end, element.end * element.is_main)

    def article(self) -> Element | None:
        """Return the element that contains the article, or None.

        Prefers an `<article>`, falling back to the main or innermost element with the headline and much of the text.
        """
        text_heavy = [
            elem
            for elem in self.elements
            if 3 * self._chars_in(elem) >= self._chars[-1] > 0
        ]
        with_headline = [elem for elem in self.elements if self._has_headline(elem)]
        if articles := [
            elem for elem in with_headline + text_heavy if elem.tag == "article"
        ]:
            return max(
                articles,
                key=lambda elem: (self._has_headline(elem), self._chars_in(elem)),
            )
        containers = [
            elem
            for elem in text_heavy
            if elem.tag not in ("", "html", "body") and elem.end - elem.first > 1
        ]
        candidates = [elem for elem in containers if self._has_headline(elem)] or [
            elem for elem in text_heavy if elem.is_main
        ]
        return max(
            candidates, key=lambda elem: (elem.is_main, elem.depth), default=None
        )

    def siblings(self, element: Element) -> list[Element]:
        """Return the sibling elements that have the same tag and contain content."""
        preceding = self.elements[: self.elements.index(element)]
        parent = next(
            elem for elem in reversed(preceding) if elem.depth < element.depth
        )
        candidates = (
            elem
            for elem in self.elements
            if (elem.tag, elem.depth) == (element.tag, element.depth)
        )
        siblings = (
            elem
            for elem in candidates
            if elem is not element and parent.first <= elem.first < parent.end
        )
        return list(filter(self._chars_in, siblings))


def _classify_blocks(
    page: _Page, rules: BlockRules
) -> tuple[list[Label | None], Element | None]:
    """Return each block's label (None for boilerplate) and the span covering all parts of the article.

    A sibling is part of the article if it has a good block, or is a section or article with no link-heavy block. A long
    block elsewhere that duplicates a good block of the article is treated as a teaser and labelled bad.
    """

    def classify_range(start: int, end: int, in_article: bool) -> list[Label | None]:
        content = zip(page.blocks[start:end], page.is_content[start:end])
        return [
            rules.classify(block, in_article) if is_content else None
            for block, is_content in content
        ]

    article, end = page.article(), len(page.blocks)
    if not article:
        return classify_range(0, end, False), None
    article_labels = classify_range(article.first, article.end, True)
    good_texts = {
        block.text
        for block, label in zip(page.blocks[article.first :], article_labels)
        if label is Label.GOOD
    }
    labels = [
        *classify_range(0, article.first, False),
        *article_labels,
        *classify_range(article.end, end, False),
    ]
    labels = [
        Label.BAD if label and block.text in good_texts else label
        for block, label in zip(page.blocks, labels)
    ]
    labels[article.first : article.end] = article_labels

    span = replace(article)
    for part in page.siblings(article):
        part_labels = classify_range(part.first, part.end, True)
        if Label.GOOD in labels[part.first : part.end] or (
            part.tag in ("article", "section") and Label.BAD not in part_labels
        ):
            labels[part.first : part.end] = part_labels
            span.first, span.end = min(span.first, part.first), max(span.end, part.end)
    return labels, span


def _nearest_decided_labels(
    labels: list[Label | None],
    depths: list[int],
    ancestor_depths: list[int],
    article: Element | None,
) -> list[tuple[Label, int]]:
    """For each block, return the label and tree distance of the nearest preceding decided block or boundary."""
    label, depth = (Label.GOOD, article.depth + 1) if article else (Label.BAD, None)
    common_depth = article.depth if article else 0
    nearest = []
    for i, block_label in enumerate(labels):
        common_depth = min(common_depth, ancestor_depths[i - 1]) if i else common_depth
        nearest.append(
            (
                label,
                (
                    _STEPS_TO_PAGE_EDGE
                    if depth is None
                    else depth + depths[i] - 2 * common_depth
                ),
            )
        )
        if block_label in (Label.GOOD, Label.BAD):
            label = block_label
            depth = depths[i]
            common_depth = depths[i]
    return nearest


def _neighbour_labels(
    blocks: list[Block], labels: list[Label | None], article: Element | None = None
) -> list[tuple]:
    """For each block, return its preceding and following neighbours as found by `_nearest_decided_labels`."""
    depths = [block.element.depth for block in blocks]
    ancestor_depths = [block.valley for block in blocks[1:]]
    preceding = _nearest_decided_labels(labels, depths, ancestor_depths, article)
    return list(
        zip(
            preceding,
            _nearest_decided_labels(
                labels[::-1], depths[::-1], ancestor_depths[::-1], article
            )[::-1],
        )
    )


def html_to_main_text(html: str, rules: BlockRules = BlockRules()) -> str:
    """Return the text of a full page's good blocks in document order, one per line."""
    page = _Page(html)
    blocks, (labels, article) = page.blocks, _classify_blocks(page, rules)
    start, end = (article.first, article.end) if article else (0, len(blocks))
    if Label.GOOD not in labels[start:end]:
        labels[start:end] = [
            Label.GOOD if label is Label.NEARLY_GOOD else label
            for label in labels[start:end]
        ]
    has_headline = any(
        labels[i] and blocks[i].element.tag == "h1" for i in range(start, end)
    )

    page_neighbours = _neighbour_labels(blocks, labels)
    region_neighbours = [
        *_neighbour_labels(blocks[:start], labels[:start]),
        *_neighbour_labels(blocks[start:end], labels[start:end], article),
        *_neighbour_labels(blocks[end:], labels[end:]),
    ]
    lines = []
    for i, (block, label, (before, after)) in enumerate(
        zip(blocks, labels, region_neighbours)
    ):
        is_inside = start <= i < end
        tie_label = Label.GOOD if article and is_inside else Label.BAD
        is_headline = block.element.tag == "h1" and (is_inside or not has_headline)
        if label is Label.NEARLY_GOOD or (label is Label.SHORT and is_headline):
            has_good_neighbour = any(
                neighbour is Label.GOOD
                for neighbour, _ in (before, after, *page_neighbours[i])
            )
            label = Label.GOOD if has_good_neighbour else Label.BAD
        elif label is Label.SHORT and block.element.tag in HEADINGS:
            label = after[0]
        elif label is Label.SHORT:
            label = min(
                before,
                after,
                key=lambda neighbour: (neighbour[1], neighbour[0] is not tie_label),
            )[0]
        if label is Label.GOOD:
            lines.append(block.text)
    return "\n".join(lines)


def main_text(html: Column | str, rules: BlockRules = BlockRules()) -> Column:
    """Return a column expression that applies `html_to_main_text` to `html`."""
    return map_text(
        html,
        lambda pages: pa.array(
            [html_to_main_text(page, rules) for page in pages.to_pylist()]
        ),
        "string",
    )


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Replace the full-page `html` column with its main `text` and `n_chars`, overwriting those columns if present.

    Character references are decoded and whitespace within a block is collapsed to one space. The text is empty if the
    page is null, empty or has no main text. No rows are dropped.
    """
    extracted = pages.withColumn("text", main_text("html", rules)).drop("html")
    return extracted.withColumn("n_chars", length("text").cast("long"))
