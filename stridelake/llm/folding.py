"""Normalize obfuscated spellings used to evade word filters."""

import re
import unicodedata

# Maps each Latin letter to its homoglyphs: Cyrillic and Greek letters, digits and symbols.
# "l" is normalized to "i" because "1" and an uppercase "I" can represent either.
_HOMOGLYPHS = {
    "a": "аα4@",
    "b": "вβ8",
    "c": "сϲ",
    "d": "ԁ",
    "e": "еε3",
    "g": "ɡ9",
    "h": "нһ",
    "i": "іιıӏl1",
    "j": "ј",
    "k": "кκ",
    "m": "м",
    "n": "η",
    "o": "оο0",
    "p": "рρ",
    "s": "ѕ5$",
    "t": "тτ7",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хχ",
    "y": "уγ",
}

# Uppercase Greek letters that resemble a different Latin letter than their lowercase forms do.
_UPPERCASE_HOMOGLYPHS = {"Ζ": "z", "Η": "h", "Μ": "m", "Ν": "n", "Υ": "y"}

_HOMOGLYPH_TO_LETTER = {
    glyph: letter for letter, glyphs in _HOMOGLYPHS.items() for glyph in glyphs
}

# Matches digits and symbols that are not obfuscated letters. Starting with a plain character class
# lets the regex engine skip ahead.
_NON_OBFUSCATED_PATTERN = re.compile(
    r"""[0-9@$] (?: (?<![\w@$].) [0-9]*+ (?![\w@$])         # a number or price by itself
                  | (?<=[@$]) (?<![@$].) [@$]*+ (?!\w) )    # signs that no letter follows""",
    re.VERBOSE,
)


class _LazyTranslationTable(dict):
    """A ``str.translate`` table that computes and caches each mapping on first lookup."""

    def __missing__(self, code_point: int) -> str:
        normalized = unicodedata.normalize("NFKC", chr(code_point))
        self[code_point] = _UPPERCASE_HOMOGLYPHS.get(normalized) or "".join(
            map(_normalize_char, normalized.lower())
        )
        return self[code_point]


def _normalize_char(character: str) -> str:
    category = unicodedata.category(character)
    if category == "Cf":
        return ""
    return _HOMOGLYPH_TO_LETTER.get(character) or (
        character if category[0] in "LMN" else " "
    )


_TRANSLATION_TABLE = _LazyTranslationTable()


def normalize_words(text: str) -> list[str]:
    """Split text into lowercase words, replacing homoglyphs and removing invisible characters.

    Punctuation separates words and standalone numbers are dropped. Accents are preserved because
    they distinguish words.
    """
    return (
        _NON_OBFUSCATED_PATTERN.sub(" ", unicodedata.normalize("NFC", text))
        .translate(_TRANSLATION_TABLE)
        .split()
    )
