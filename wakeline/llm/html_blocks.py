"""Split an HTML page into text blocks annotated with metadata from the markup."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADINGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form header hr html legend li main menu nav ol p pre section summary table td th tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements that are never rendered as text, or that contain boilerplate by definition.
_SKIPPED_TAGS = frozenset(
    "aside audio button canvas dialog footer iframe label menu nav noscript object script select style svg template "
    "textarea title video".split()
)
# Elements with an optional end tag, mapped to the start tags that close them. Any block tag closes a paragraph.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "tr": {"tr"},
    "p": _BLOCK_TAGS,
}
_IMPLICITLY_CLOSED_BY |= dict.fromkeys(("td", "th"), {"td", "th", "tr"})
# Keywords in class, id and role attributes that commonly indicate boilerplate.
_BOILERPLATE_NAMES = frozenset(
    "ad ads adsense advert advertisement advertising adverts alert alertdialog banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies copyright dialog discussion disqus foot footer gdpr "
    "login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo recommended "
    "related replies reply respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar "
    "topbar widget".split()
)
# Modifiers such as `has-sidebar` or `tag-social` do not identify an element's purpose, so they yield no keyword.
_NAME_WORD = re.compile(
    r"(?<![a-z])(?:has|with|no|tag|category)[-_]\S*|([A-Z]?[a-z]+|[A-Z]+)"
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element spanning the page's blocks from index `first` (inclusive) to `end` (exclusive)."""

    tag: str
    depth: int
    first: int
    end: int = 0
    is_main: bool = False
    is_header: bool = False
    seems_furniture: bool = False


@dataclass(slots=True)
class Block:
    """Text between block-level tags. `valley` is the depth of its lowest common ancestor with the previous block."""

    text: str
    link_chars: int
    element: Element
    valley: int


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self.elements = [Element("", 0, 0)]
        # Stack of open tags, each stored as (tag, block-level element, is_skipped, in_link).
        self._open = [("", self.elements[0], False, False)]
        self._open_counts = Counter()
        self._parts = []
        self._link_chars = 0
        self._valley = 0
        self._after_break = False

    def _end_block(self) -> None:
        element = self._open[-1][1]
        if text := " ".join("".join(self._parts).split()):
            self.blocks.append(Block(text, self._link_chars, element, self._valley))
            self._valley = element.depth
        self._parts, self._link_chars = [], 0

    def _close_innermost(self) -> str:
        tag, element, *_ = self._open[-1]
        if element is not self._open[-2][1]:
            self._end_block()
            element.end, self._valley = len(self.blocks), min(
                self._valley, element.depth - 1
            )
        self._open.pop()
        self._open_counts[tag] -= 1
        return tag

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        while tag in _IMPLICITLY_CLOSED_BY.get(self._open[-1][1].tag, ()):
            self._close_innermost()
        _, element, is_skipped, in_link = self._open[-1]
        if not is_skipped and (
            tag in _BLOCK_TAGS or (tag == "br" and self._after_break)
        ):
            self._end_block()
        elif not is_skipped and tag == "br":
            self._parts.append(" ")
            self._after_break = True
        if tag in _VOID_TAGS:
            return

        attributes = {name: value or "" for name, value in attrs}
        identifiers = (
            " ".join(attributes.get(name, "") for name in ("class", "id", "role"))
            if attrs
            else ""
        )
        keywords = {word.lower() for word in _NAME_WORD.findall(identifiers)}
        is_main = tag == "main" or attributes.get("role") == "main"
        may_be_boilerplate = not is_main and tag not in ("html", "body")
        is_likely_boilerplate = tag == "form" or (
            may_be_boilerplate and not keywords.isdisjoint(_BOILERPLATE_NAMES)
        )
        if tag in _BLOCK_TAGS and not is_skipped:
            is_header = tag == "header" or (
                "header" in keywords and tag not in HEADINGS
            )
            element = Element(
                tag,
                element.depth + 1,
                len(self.blocks),
                0,
                is_main,
                is_header,
                is_likely_boilerplate,
            )
            self.elements.append(element)
        else:
            is_skipped |= is_likely_boilerplate
        is_skipped |= (
            tag in _SKIPPED_TAGS
            or "hidden" in attributes
            or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
        )
        self._open.append(
            (tag, element, is_skipped, in_link or (tag == "a" and "href" in attributes))
        )
        self._open_counts[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        while self._open_counts[tag] and self._close_innermost() != tag:
            pass

    def handle_data(self, data: str) -> None:
        *_, is_skipped, in_link = self._open[-1]
        if not is_skipped:
            self._parts.append(data)
            self._link_chars += len(" ".join(data.split())) if in_link else 0
            self._after_break &= data.isspace()

    def close(self) -> None:
        super().close()
        while len(self._open) > 1:
            self._close_innermost()
        self._end_block()
        self.elements[0].end = len(self.blocks)


def parse_blocks(html: str) -> tuple[list[Block], list[Element]]:
    """Return a page's text blocks and block-level elements in document order, with the root element first.

    Malformed markup is parsed leniently. A single `<br>` counts as whitespace, and two in a row end a block.
    """
    parser = _BlockParser()
    # Browsers treat a marked section as a comment, but some versions of the standard library parser reject it.
    parser.feed(html.replace("<![", "<! ["))
    parser.close()
    return parser.blocks, parser.elements
