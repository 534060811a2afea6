"""Normalize obfuscated spellings by folding case, homoglyphs, digit and symbol substitutions, and accents.

Symbols and accents are as likely to be legitimate as obfuscation, so variants are generated for both interpretations.
"""

from __future__ import annotations

import re
import unicodedata

# Maps each Latin letter to its Cyrillic, Greek and other homoglyphs and its leetspeak digit. The letters i and l
# are treated as equivalent because the same glyphs substitute for both.
HOMOGLYPHS = {
    "a": "аАαΑɑ4",
    "b": "ВьβΒ8",
    "c": "сСϲ",
    "d": "ԁđ",
    "e": "еЕεΕ3",
    "g": "ɡ9",
    "h": "һНΗ",
    "i": "lLıłіІӏιΙ1",
    "j": "јЈ",
    "k": "кКκΚ",
    "m": "мМΜ",
    "n": "ηΝ",
    "o": "øØоОοΟ0",
    "p": "рРρΡ",
    "s": "ѕЅ5",
    "t": "тТτΤ7",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хХχΧ",
    "y": "уУΥ",
    "z": "Ζ",
}
# Symbols commonly substituted for letters.
SYMBOL_TO_LETTER = {"@": "a", "$": "s", "!": "i"}

SYMBOL_IN_WORD = re.compile(r"[@$]|!(?=\w)")
ACCENT = re.compile("[\u0300-\u036f]")
NUMBER = re.compile(r"[0-9](?<!\w[0-9])[0-9]*+(?!\w)")
HOMOGLYPH_TO_LETTER = {
    glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
}


class _LazyFoldingTable(dict):
    """A ``str.translate`` table that computes and caches each character's mapping on first lookup."""

    def __missing__(self, code_point: int) -> str:
        self[code_point] = "".join(
            map(self._folded, unicodedata.normalize("NFKD", chr(code_point)))
        )
        return self[code_point]

    @staticmethod
    def _folded(character: str) -> str:
        category = unicodedata.category(character)
        if category[0] not in "LMN":
            return "" if category == "Cf" else " "
        return (
            HOMOGLYPH_TO_LETTER.get(character)
            or HOMOGLYPH_TO_LETTER.get(character.swapcase())
            or character.casefold()
        )


_FOLDING_TABLE = _LazyFoldingTable()


def folded(text: str) -> str:
    """Return the normalized words of ``text``, each surrounded by single spaces.

    Standalone numbers are dropped, so digits map to letters only within words that also contain letters.
    """
    return " ".join(["", *NUMBER.sub(" ", text).translate(_FOLDING_TABLE).split(), ""])


def folded_variants(text: str) -> set[str]:
    """Return folded variants with symbols treated as punctuation and as letters, each with and without accents."""
    variants = set(
        map(
            folded,
            {text, SYMBOL_IN_WORD.sub(lambda match: SYMBOL_TO_LETTER[match[0]], text)},
        )
    )
    return variants | {
        ACCENT.sub("", variant) for variant in variants if not variant.isascii()
    }
