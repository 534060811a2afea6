"""Extract plain text and link targets from wiki markup."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    concat,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    trim,
    upper,
    when,
)

from concordex.functions.arrays import bind
from concordex.functions.text import null_to_empty

# Prefixes of file and category links, in German and English.
MEDIA_PREFIX = r"(?:Datei|File|Image|Bild|Kategorie|Category):"

# Each rule is a (pattern, replacement) pair. Possessive quantifiers keep the JVM's regex engine from recursing
# once per character. After an unclosed delimiter, the rest of the text is matched and preserved in one step, so
# that later opening delimiters do not each rescan to the end.
COMMENT = (r"(?s)<!--.*?-->|(<!--.*)", "$1")
EMPTY_FOOTNOTE = (r"<ref[^<>]*/>", "")
FOOTNOTE = (r"<ref[^<>]*+>[^<]*+</ref>", "")
INNERMOST_TEMPLATE = (r"\{\{[^{}]*+\}\}", "")
TABLE = (r"(?s)\{\|.*?\|\}|(\{\|.*)", "$1")
MEDIA_LINK = (rf"\[\[{MEDIA_PREFIX}(?:[^\[\]]++|\[\[[^\[\]]*+\]\])*+\]\]", "")
PIPED_LINK = (r"\[\[[^\[\]|]*+\|([^\[\]|]*+)\]\]", "$1")
PLAIN_LINK = (r"\[\[([^\[\]|]*+)\]\]", "$1")
EXTERNAL_LINK = (r"\[https?://[^\s\]]++\s++([^\]]*+)\]|(\[http[^\]]*+\z)", "$1$2")
EMPHASIS = (r"'{2,5}", "")
HEADING = (r"(^|\n)={2,6}(?=[^=\n]++==) *([^=\n]*[^=\n ]| ) *+={2,6}", "$1$2")
TAG = (r"<[^<>]++>", "")

LINK = r"\[\[([^\[\]]*+)\]\]"


def apply_regex_rules(text: Column, *rules: tuple[str, str]) -> Column:
    """Apply ``(pattern, replacement)`` rules in order, replacing all matches of each."""
    for pattern, replacement in rules:
        text = regexp_replace(text, pattern, replacement)
    return text


def strip_templates(text: Column) -> Column:
    """Remove template calls at any nesting depth, innermost first."""

    def make_state(current_text: Column, converged: Column) -> Column:
        return struct(current_text.alias("text"), converged.alias("settled"))

    def strip_innermost(state: Column, _: Column) -> Column:
        next_state = bind(
            apply_regex_rules(state["text"], INNERMOST_TEMPLATE),
            lambda t: make_state(t, t == state["text"]),
        )
        return when(state["settled"], state).otherwise(next_state)

    def strip_until_converged(input_text: Column) -> Column:
        # Any pass that changes the text removes at least two opening braces, which bounds the number of passes.
        n_braces = octet_length(input_text) - octet_length(
            replace(input_text, lit("{"))
        )
        passes = array_repeat(lit(0), (n_braces / 2).cast("int"))
        return aggregate(passes, make_state(input_text, lit(False)), strip_innermost)[
            "text"
        ]

    return bind(text, strip_until_converged)


def strip_markup(wikitext: Column | str) -> Column:
    """Strip wiki markup, preserving whitespace, entities, redirect lines and unclosed markup."""
    text = strip_templates(
        apply_regex_rules(null_to_empty(wikitext), COMMENT, EMPTY_FOOTNOTE, FOOTNOTE)
    )
    return apply_regex_rules(
        text,
        TABLE,
        MEDIA_LINK,
        PIPED_LINK,
        PLAIN_LINK,
        EXTERNAL_LINK,
        EMPHASIS,
        HEADING,
        TAG,
    )


def normalize_page_title(raw_title: Column) -> Column:
    """Normalise a page title: replace underscores with spaces, trim, and uppercase the first character."""
    return bind(
        trim(replace(raw_title, lit("_"), lit(" "))),
        lambda title: concat(upper(substring(title, 1, 1)), substr(title, lit(2))),
    )


def extract_link_targets(wikitext: Column | str) -> Column:
    """Return the target title of each link in order, excluding file links, category links and links in comments."""
    links = regexp_extract_all(
        apply_regex_rules(null_to_empty(wikitext), COMMENT), lit(LINK), 1
    )
    titles = transform(
        links,
        lambda link: normalize_page_title(
            substring_index(substring_index(link, "|", 1), "#", 1)
        ),
    )
    return F.filter(
        titles, lambda title: (title != "") & ~title.rlike(f"^{MEDIA_PREFIX}")
    )
