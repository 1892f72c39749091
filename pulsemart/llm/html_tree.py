"""Lenient HTML parser that builds an element tree and a list of text blocks, and flags boilerplate."""

import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that typically contain a single text block rather than nested blocks.
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "p pre li dt dd address caption figcaption summary".split()
)
# Elements that structure the text within an article.
TEXT_STRUCTURE_TAGS = PARAGRAPH_TAGS | frozenset("blockquote dl figure ol ul".split())

_BLOCK_TAGS = TEXT_STRUCTURE_TAGS | frozenset(
    """article aside body center details dialog div fieldset footer form header hgroup hr html legend main menu nav
    section table tbody td tfoot th thead tr""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is not body text.
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner comment complementary contentinfo dialog form menu menubar navigation search".split()
)
# Class and id tokens that indicate boilerplate and article content, respectively.
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle adv advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs
    comment commentlist comments consent cookie cookies copyright discussion disqus foot footer gdpr header login
    masthead menu modal nav navbar navigation newsletter notice overlay pager pagination popup promo rail recommended
    related replies reply respond responses share sharing side sidebar signup social sponsor sponsored subscribe
    toolbar topbar trending widget widgets""".split()
)
_CONTENT_WORDS = frozenset(
    "article blog body content entry main post prose story text".split()
)
# Modifier classes describe an element's state or topic rather than its purpose.
_MODIFIER_CLASS = re.compile(r"(?<!\S)(?:has|with|without|no|is|tag|category)[-_]\S*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Start tag -> (tags it implicitly closes, boundary tags that stop the search for an open element to close).
_IMPLIED_END_TAGS = {
    "a": ({"a"}, _BLOCK_TAGS),
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}


@dataclass(eq=False)
class Element:
    """An HTML element with flags derived from its markup.

    ``names`` holds the tokens of its ``class``, ``id`` and ``itemprop`` attributes. ``is_unread`` marks
    hidden or skipped elements, and ``is_furniture`` marks boilerplate.
    """

    tag: str
    parent: "Element | None" = None
    classes: str = ""
    names: frozenset[str] = frozenset()
    is_unread: bool = False
    is_furniture: bool = False
    is_content: bool = False


@dataclass
class Block:
    """Text between block boundaries, with counts of its non-whitespace characters overall and inside links."""

    element: Element
    text: str
    chars: int
    link_chars: int


def parse_page(html: str) -> tuple[list[Element], list[Block]]:
    """Parse HTML into elements (root first, parents before children) and non-empty text blocks, both in document order."""
    builder = _TreeBuilder()
    # Replace oversized character references: they can exceed Python's int conversion limit and aren't valid code points.
    builder.feed(re.sub(r"&#\d{100,};?", "�", html))
    builder.close()
    _retag_paragraph_divs(builder.elements, builder.blocks)
    return builder.elements, builder.blocks


class _TreeBuilder(HTMLParser):
    CDATA_CONTENT_ELEMENTS = ("script", "style", "textarea", "title")

    def __init__(self) -> None:
        super().__init__()
        self.elements = [Element("")]
        self.blocks: list[Block] = []
        # Stack of open elements, each paired with its nearest block-level ancestor (or itself, if block-level).
        self._open = [(self.elements[0], self.elements[0])]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self._line_break()
            return
        if tag in _BLOCK_TAGS and not self._within_unread_tag():
            self._end_block()
            self._end_element("p")
        if tag in _IMPLIED_END_TAGS:
            self._end_implied(*_IMPLIED_END_TAGS[tag])
        if tag not in _VOID_TAGS:
            parent, block_element = self._open[-1]
            element = _build_element(
                tag, {name: value or "" for name, value in attrs}, parent
            )
            element.is_furniture |= parent.is_furniture and parent is not block_element
            self.elements.append(element)
            self._open.append(
                (element, element if tag in _BLOCK_TAGS else block_element)
            )
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag not in ("body", "html"):
            self._end_element(tag)

    def handle_data(self, data: str) -> None:
        element, block_element = self._open[-1]
        if element.is_unread or (
            element.is_furniture
            and element is not block_element
            and not self._open_tags["pre"]
        ):
            return
        self._pieces.append(data)
        self._after_break = self._after_break and data.isspace()
        if self._open_tags["a"]:
            self._link_chars += sum(map(len, data.split()))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![`` as a comment, as browsers do. The base class raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        """Finish parsing, discarding any truncated tag or comment at the end of the input."""
        if not re.match(r"<[A-Za-z/!?]", self.rawdata):
            super().close()
        self._end_block()

    def _within_unread_tag(self) -> bool:
        return self._open[-1][0].is_unread and any(
            self._open_tags[tag] for tag in _SKIPPED_TAGS
        )

    def _line_break(self) -> None:
        """Treat a single ``<br>`` as whitespace and two consecutive ones as a block boundary."""
        if self._after_break:
            self._end_block()
        self._pieces.append(" ")
        self._after_break = True

    def _end_implied(self, tags_to_close: set[str], boundary_tags: set[str]) -> None:
        if any(self._open_tags[tag] for tag in tags_to_close):
            nearest_tag = next(
                e.tag
                for e, _ in reversed(self._open)
                if e.tag in tags_to_close or e.tag in boundary_tags
            )
            if nearest_tag in tags_to_close:
                self._end_element(nearest_tag)

    def _end_element(self, tag: str) -> None:
        closed_tag = None
        while self._open_tags[tag] and closed_tag != tag:
            if self._open[-1][0].tag in _BLOCK_TAGS and not self._open[-1][0].is_unread:
                self._end_block()
            closed_tag = self._open.pop()[0].tag
            self._open_tags[closed_tag] -= 1

    def _end_block(self) -> None:
        if words := "".join(self._pieces).split():
            text = " ".join(words)
            self.blocks.append(
                Block(
                    self._open[-1][1],
                    text,
                    len(text) - len(words) + 1,
                    self._link_chars,
                )
            )
        self._pieces, self._link_chars, self._after_break = [], 0, False


def _retag_paragraph_divs(elements: list[Element], blocks: list[Block]) -> None:
    """Retag single-block ``div`` elements as ``p`` when three or more share the same parent and classes."""
    wrappers = {element.parent for element in elements if element.tag in _BLOCK_TAGS}
    sibling_groups = defaultdict(list)
    for element, n_blocks in Counter(block.element for block in blocks).items():
        if element.tag == "div" and n_blocks == 1 and element not in wrappers:
            sibling_groups[element.parent, element.classes].append(element)
    for siblings in sibling_groups.values():
        for element in siblings if len(siblings) > 2 else ():
            element.tag = "p"


def _build_element(tag: str, attributes: dict[str, str], parent: Element) -> Element:
    element = Element(tag, parent, attributes.get("class", ""))
    element.is_unread = parent.is_unread or tag in _SKIPPED_TAGS
    element.is_furniture, element.is_content = tag in _BOILERPLATE_TAGS, tag in (
        "article",
        "main",
    )
    if attributes and tag not in ("html", "body", "main"):
        labels = _MODIFIER_CLASS.sub(
            "",
            " ".join(attributes.get(name, "") for name in ("class", "id", "itemprop")),
        )
        token_sets = [
            {token.lower() for token in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", label)}
            for label in labels.split()
        ]
        element.names = frozenset().union(*token_sets)
        role = attributes.get("role", "").lower()
        has_boilerplate_name = tag not in HEADING_TAGS and not element.names.isdisjoint(
            _BOILERPLATE_WORDS
        )
        has_content_name = any(
            tokens & _CONTENT_WORDS and not tokens & _BOILERPLATE_WORDS
            for tokens in token_sets
        )
        element.is_furniture |= role in _BOILERPLATE_ROLES or has_boilerplate_name
        element.is_content |= role in ("article", "main") or has_content_name
        element.is_unread |= (
            "hidden" in attributes
            or attributes.get("aria-hidden") == "true"
            or bool(_HIDDEN_STYLE.search(attributes.get("style", "")))
        )
    return element
