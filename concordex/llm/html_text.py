"""Extract the main text of web pages with two-pass block classification (based on Pomikálek, 2011).

The first pass classifies each block independently by length, link density and stop-word density. The second pass
labels the remaining uncertain blocks from their nearest good or bad neighbours.

If the markup identifies an article, both passes run only on its blocks, and its boundaries count as good neighbours.
This preserves content such as a two-line article or a numeric table within an article.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from concordex.llm.batches import make_row_udf
from concordex.llm.html_blocks import (
    ARTICLE,
    HEADINGS,
    LAYOUT,
    MAIN,
    PLAIN,
    TextBlock,
    BlockElement,
    extract_text_blocks,
)
from concordex.llm.steps import limit_arrow_batch_size

GOOD = "good"
BAD = "bad"
NEARLY_GOOD = "nearly good"
UNSURE = "unsure"

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset(
    """a an and are as at be but by for from had has have he her his i if in is it its not of on or she that the their
    there they this to was we were which will with you
    als auch auf aus bei das dem den der des die ein eine er es für hat ich im ist mit nach nicht sich sie und von war
    wie wird zu
    au avec ce dans de du elle en est et il la le les mais ne par pas plus pour que qui se son sont sur un une
    al como con del el las lo los más no para pero por su una y""".split()
)


class BlockRules(NamedTuple):
    """Thresholds for the first classification pass. Lengths are in characters."""

    short_below: int = 70
    long_from: int = 150
    max_link_density: float = 0.5
    low_stop_density: float = 0.08
    high_stop_density: float = 0.16
    stop_words: frozenset[str] = STOP_WORDS
    # Article markup is trusted only if it covers more than this fraction of the page's non-link text, excluding
    # menus and other boilerplate.
    min_article_share: float = 0.2


def with_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Add the extracted main text to ``pages (html, …)`` as ``text``, replacing any existing column of that name.

    Blocks are emitted in document order, one per line. The result depends only on the page's full HTML, so duplicate
    rows get the same text. It is an empty string for null or empty HTML and for pages with no main text. Empty input
    gives an empty result. No shuffle is required.
    """
    limit_arrow_batch_size(pages.sparkSession)
    return pages.withColumn(
        "text",
        make_row_udf(partial(main_text, rules=rules), "string")(
            make_valid_utf8("html")
        ),
    )


def main_text(html: str | None, rules: BlockRules = BlockRules()) -> str:
    """Extract the main text of a single page."""
    blocks = extract_text_blocks(html or "")
    return _extract_main_text(blocks, rules) or _extract_wrapped_text(
        html or "", blocks, rules
    )


def _extract_wrapped_text(
    html: str, blocks: Sequence[TextBlock], rules: BlockRules
) -> str:
    """Reparse a page with no main text, treating the layout element around its longest block as a page wrapper.

    This fallback applies only if the wrapper contains an article or is a form containing other marked zones. The
    extracted text must also be long and make up at least half of the page's non-link text.
    """
    layout_blocks = [block for block in blocks if block.box.zone == LAYOUT]
    if not layout_blocks:
        return ""
    wrapper = max(layout_blocks, key=_unlinked_length).box
    while wrapper.parent.zone == LAYOUT:
        wrapper = wrapper.parent
    blocks = extract_text_blocks(html, wrapper.no)
    zones = {block.box.zone for block in blocks if wrapper.holds(block.box)}
    text = (
        _extract_main_text(blocks, rules)
        if ARTICLE in zones or wrapper.tag == "form" and zones != {PLAIN}
        else ""
    )
    return (
        text
        if len(text) >= max(rules.long_from, sum(map(_unlinked_length, blocks)) / 2)
        else ""
    )


def _unlinked_length(block: TextBlock) -> float:
    return len(block.text) * (1 - block.link_density)


def _extract_main_text(blocks: Sequence[TextBlock], rules: BlockRules) -> str:
    zone = _select_article_zone(blocks, rules)
    has_article_markup = zone > PLAIN
    if has_article_markup:
        blocks = [block for block in blocks if block.box.zone >= zone]
    labels = [_classify_block(block, rules, has_article_markup) for block in blocks]
    if GOOD not in labels:
        labels = [GOOD if label == NEARLY_GOOD else label for label in labels]
    if not has_article_markup:
        labels = _relabel_around_body(blocks, labels, rules)
    keep_mask = _classify_in_context(blocks, labels, has_article_markup)
    return "\n".join(block.text for block, keep in zip(blocks, keep_mask) if keep)


def _select_article_zone(blocks: Sequence[TextBlock], rules: BlockRules) -> int:
    def total_unlinked_length(min_zone: int) -> float:
        return sum(
            _unlinked_length(block) for block in blocks if block.box.zone >= min_zone
        )

    threshold = rules.min_article_share * total_unlinked_length(PLAIN)
    return next(
        (zone for zone in (ARTICLE, MAIN) if total_unlinked_length(zone) > threshold),
        PLAIN,
    )


def _classify_block(
    block: TextBlock, rules: BlockRules, has_article_markup: bool
) -> str:
    if not _is_readable(block, rules):
        return BAD
    if len(block.text) < rules.short_below:
        return UNSURE
    words = block.text.lower().split()
    stop_density = sum(
        word.strip(string.punctuation) in rules.stop_words for word in words
    ) / len(words)
    if stop_density >= rules.high_stop_density and len(block.text) >= rules.long_from:
        return GOOD
    if stop_density >= rules.low_stop_density:
        return NEARLY_GOOD
    return UNSURE if has_article_markup else BAD


def _relabel_around_body(
    blocks: Sequence[TextBlock], labels: list[str], rules: BlockRules
) -> list[str]:
    """Adjust the first-pass labels based on each block's position relative to the content body.

    The body is the first element with at least half as much text as the largest, with prose weighted double. Its
    highest-weighted block and paragraphs of the same style are good regardless of stop-word density. For blocks outside
    the body and in a different style, nearly good ones before it become unsure, and all those after it become bad, as
    they are assumed to be reader comments or publisher boilerplate.
    """
    weights = {
        idx: len(block.text) * (2 if labels[idx] in (GOOD, NEARLY_GOOD) else 1)
        for idx, block in enumerate(blocks)
        if _is_readable(block, rules)
    }
    if not weights:
        return labels
    scores: Counter[BlockElement] = Counter()
    for idx, weight in weights.items():
        scores[blocks[idx].box.parent] += weight
    min_score = max(scores.values()) / 2
    body = next(box for box, score in scores.items() if score >= min_score)
    reference_box = blocks[
        max((idx for idx in weights if blocks[idx].box.parent is body), key=weights.get)
    ].box

    def relabel(idx: int, box: BlockElement, label: str) -> str:
        if idx in weights and (
            box is reference_box or box.style == reference_box.style and box.tag == "p"
        ):
            return GOOD
        if body.holds(box) or box.parent.style == body.style:
            return label
        return BAD if box.no > body.no else UNSURE if label == NEARLY_GOOD else label

    return [relabel(idx, block.box, labels[idx]) for idx, block in enumerate(blocks)]


def _is_readable(block: TextBlock, rules: BlockRules) -> bool:
    return block.box.zone >= PLAIN and block.link_density <= rules.max_link_density


def _is_near_good_element(box: BlockElement, good_box: BlockElement) -> bool:
    """Check whether ``box`` is inside the parent of ``good_box``. If that is the page root, styles must match too."""
    return good_box.parent.holds(box) and (
        good_box.parent.tag not in ("", "html", "body") or box.style == good_box.style
    )


def _classify_in_context(
    blocks: Sequence[TextBlock], labels: Sequence[str], boundaries_are_good: bool
) -> list[bool]:
    """Return a keep flag for each block, resolving uncertain blocks from their nearest good or bad neighbours.

    A block is kept between two good neighbours and dropped between two bad ones. With one of each, it is kept if it is
    nearly good, is the good neighbour's heading, or shares its container (e.g. an article's short final paragraph).
    Within a marked article, one good neighbour is always enough.
    """

    def find_nearest_classified(indices: range) -> dict[int, int | None]:
        nearest, last_classified = {}, None
        for idx in indices:
            nearest[idx] = last_classified = (
                idx if labels[idx] in (GOOD, BAD) else last_classified
            )
        return nearest

    def should_keep(idx: int) -> bool:
        block = blocks[idx]
        neighbours = (preceding[idx], following[idx])
        good_indices = [
            i
            for i in neighbours
            if (boundaries_are_good if i is None else labels[i] == GOOD)
        ]
        if len(good_indices) != 1 or boundaries_are_good or labels[idx] == NEARLY_GOOD:
            return bool(good_indices)
        return (
            block.box.tag in HEADINGS
            and good_indices[0] > idx
            or _is_near_good_element(block.box, blocks[good_indices[0]].box)
        )

    indices = range(len(blocks))
    preceding = find_nearest_classified(indices)
    following = find_nearest_classified(indices[::-1])
    return [should_keep(idx) for idx in indices]
