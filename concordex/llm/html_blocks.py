"""Split possibly malformed HTML into text blocks in a single pass, without building a DOM tree."""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

# Page zones inferred from the markup, ordered from least to most likely to contain main text.
HIDDEN, FURNITURE, LAYOUT, PLAIN, MAIN, ARTICLE = range(6)

# Tags grouped by their HTML parsing and rendering behaviour.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot
    th thead tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TAGS = "iframe noscript script style textarea title".split()
HIDDEN_TAGS = frozenset(
    "audio button canvas datalist label object option select svg template video".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "p": BLOCK_TAGS,
    "tr": {"tr"},
}
IMPLICITLY_CLOSED_BY |= dict.fromkeys(("td", "th"), {"td", "th", "tr"})

# Tags, roles and class/id keywords that indicate each zone. LAYOUT elements may incidentally wrap the main text
# (e.g. a form around the whole page); FURNITURE (boilerplate) elements do not.
ZONE_KEYWORDS = {
    FURNITURE: """ad ads adsense advert advertisement alert aside banner breadcrumb breadcrumbs comment comments
        complementary consent contentinfo cookie cookies copyright dialog disclaimer disqus footer gdpr modal
        newsletter notice pagination popup promo related replies reply share sharing social sponsor sponsored
        subscribe""",
    LAYOUT: "form header masthead menu nav navbar navigation sidebar toolbar topbar widget",
    ARTICLE: "article articlebody",
    MAIN: "content entry main post story",
}
KEYWORD_TO_ZONE = {
    word: zone for zone, words in ZONE_KEYWORDS.items() for word in words.split()
}

MARKUP = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)"""
    r"|<!--.*?(?:-->|\Z)|<[!?/][^>]*+(?:>|\Z)",
    re.DOTALL,
)
RAW_TEXT_END = {tag: re.compile(rf"</{tag}\b|\Z", re.IGNORECASE) for tag in RAW_TAGS}
ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Modifier classes such as has-sidebar, tag-social or comments-open describe an element's properties, not its role.
MODIFIER_CLASS = re.compile(
    r"\b(?:(?:has|with|no|tag|category)[-_]\S*|[a-z]++-(?:open|closed|enabled|disabled)\b)"
)
# Capture at most eight digits: that already exceeds the Unicode range, and int() rejects thousands of digits.
DECIMAL_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*+")
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class BlockElement:
    """A block-level element. Elements with the same path of tags and classes from the root share a ``style`` hash."""

    __slots__ = ("last_no", "no", "parent", "style", "tag", "zone")

    def __init__(
        self, no: int, tag: str, classes: str, zone: int, parent: BlockElement | None
    ) -> None:
        self.no, self.tag, self.zone, self.parent = no, tag, zone, parent or self
        self.style = hash((parent and parent.style, tag, classes))
        # Sequence number of this element's last descendant.
        self.last_no = math.inf

    def holds(self, other: BlockElement) -> bool:
        return self.no <= other.no <= self.last_no


class TextBlock(NamedTuple):
    """A run of text between block-level tags. ``box`` is its containing element."""

    text: str
    link_density: float
    box: BlockElement


class _Element(NamedTuple):
    tag: str
    is_hidden: bool
    in_link: bool
    box: BlockElement


def extract_text_blocks(html: str, wrapper_no: int | None = None) -> list[TextBlock]:
    """Return the visible text blocks in document order, with character references decoded and whitespace collapsed.

    Zone hints on the block element numbered ``wrapper_no`` are ignored.
    """
    parser = _BlockParser(wrapper_no)
    for text, closing, tag, attributes in _tokenize_html(html):
        if text:
            parser.add_text(
                unescape(DECIMAL_REFERENCE.sub(r"&#\1", text) if "&#" in text else text)
            )
        if closing:
            parser.close(tag)
        elif tag:
            parser.open(tag, attributes)
    parser.end_block()
    return parser.blocks


def _tokenize_html(html: str) -> Iterator[tuple[str, str, str, str]]:
    """Yield (preceding text, closing slash, tag, attributes) per markup token, skipping script and style content."""
    pos = 0
    while markup := MARKUP.search(html, pos):
        closing, tag, attributes = markup.groups("")
        tag = tag.lower()
        yield html[pos : markup.start()], closing, tag, attributes
        pos = markup.end()
        if tag in RAW_TEXT_END and not closing and not attributes.endswith("/"):
            pos = RAW_TEXT_END[tag].search(html, pos).start()
    yield html[pos:], "", "", ""


def _zone_and_classes(tag: str, attributes: str) -> tuple[int, str]:
    """Return the zone indicated by an element's own markup, and its class attribute."""
    if tag in HIDDEN_TAGS:
        return HIDDEN, ""
    if not attributes or tag in ("html", "body", "main"):
        return KEYWORD_TO_ZONE.get(tag, PLAIN), ""
    values = {name.lower(): value for name, value in ATTRIBUTE.findall(attributes)}
    if "hidden" in values or "style" in values and HIDDEN_STYLE.search(values["style"]):
        return HIDDEN, ""
    # Ignore heading ids, which are usually generated from the heading text.
    hint_attrs = (
        ("class", "role", "itemprop")
        if tag in HEADINGS
        else ("class", "role", "itemprop", "id")
    )
    hint_text = MODIFIER_CLASS.sub(
        "", " ".join(values[name] for name in hint_attrs if name in values)
    )
    zones = {
        KEYWORD_TO_ZONE.get(word.lower(), PLAIN)
        for word in (tag, *NAME_WORD.findall(hint_text))
    }
    return min(zones) if min(zones) < PLAIN else max(zones), values.get("class", "")


def _resolve_zone(parent: BlockElement, tag: str, zone_hint: int) -> int:
    if parent.zone == LAYOUT and tag == "main":
        return zone_hint
    # An article's headline is often nested in the article's own header.
    if (parent.zone, parent.parent.zone) == (LAYOUT, ARTICLE) and tag in ("h1", "h2"):
        return ARTICLE
    return (
        min(parent.zone, zone_hint)
        if min(parent.zone, zone_hint) < PLAIN
        else max(parent.zone, zone_hint)
    )


class _BlockParser:
    """Tracks the stack of open elements and accumulates the text of the current block."""

    def __init__(self, wrapper_no: int | None) -> None:
        self.blocks: list[TextBlock] = []
        self._wrapper_no = wrapper_no
        self._open = [_Element("", False, False, BlockElement(0, "", "", PLAIN, None))]
        self._boxes_with: dict[str, list[BlockElement]] = defaultdict(list)
        self._parts: list[str] = []
        self._n_linked = self._n_boxes = 0
        self._after_break = False

    def add_text(self, text: str) -> None:
        element = self._open[-1]
        if not element.is_hidden:
            self._parts.append(text)
            self._n_linked += len(" ".join(text.split())) if element.in_link else 0
            self._after_break &= text.isspace()

    def end_block(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            self.blocks.append(
                TextBlock(
                    text, min(self._n_linked / len(text), 1.0), self._open[-1].box
                )
            )
        self._parts, self._n_linked = [], 0

    def open(self, tag: str, attributes: str) -> None:
        is_block = tag in BLOCK_TAGS
        if is_block or tag == "br" and self._after_break:
            self.end_block()
            while tag in IMPLICITLY_CLOSED_BY.get(self._open[-1].box.tag, ()):
                self._close_through(self._open[-1].box.tag)
        elif tag == "br":
            self.add_text(" ")
            self._after_break = True
        if (
            tag in VOID_TAGS
            or attributes.endswith(("'/", '"/', " /"))
            or attributes == "/"
        ):
            return

        (_, is_hidden, in_link, box), (zone_hint, classes) = self._open[
            -1
        ], _zone_and_classes(tag, attributes)
        if is_block:
            self._n_boxes += 1
            zone_hint = PLAIN if self._n_boxes == self._wrapper_no else zone_hint
            box = BlockElement(
                self._n_boxes, tag, classes, _resolve_zone(box, tag, zone_hint), box
            )
        is_hidden |= zone_hint == HIDDEN or zone_hint < PLAIN and not is_block
        self._open.append(
            _Element(
                tag,
                is_hidden,
                in_link or tag == "a" and "href" in attributes.lower(),
                box,
            )
        )
        self._boxes_with[tag].append(box)

    def close(self, tag: str) -> None:
        """Handle an end tag, ignoring unmatched tags and inline tags that would close a block element."""
        if tag in BLOCK_TAGS:
            self.end_block()
        boxes = self._boxes_with.get(tag)
        if boxes and (
            tag in BLOCK_TAGS or tag in HIDDEN_TAGS or boxes[-1] is self._open[-1].box
        ):
            self._close_through(tag)

    def _close_through(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag:
            closed_tag, *_, box = self._open.pop()
            self._boxes_with[closed_tag].pop()
            if closed_tag == box.tag:
                box.last_no = self._n_boxes
