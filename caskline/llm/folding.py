"""Normalize obfuscated spellings, such as homoglyphs and leetspeak, to a canonical form."""

import re
import unicodedata
from collections.abc import Callable

# Maps each Latin letter to its Cyrillic and Greek homoglyphs.
HOMOGLYPHS = {
    "a": "аАαΑ",
    "b": "вВβΒ",
    "c": "сСϲ",
    "d": "ԁ",
    "e": "еЕεΕ",
    "h": "һнНΗ",
    "i": "іІιΙı",
    "j": "јЈ",
    "k": "кКκΚ",
    "m": "мМΜ",
    "n": "пηΝ",
    "o": "оОοΟ",
    "p": "рРρΡ",
    "s": "ѕЅ",
    "t": "тТτΤ",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хХχΧ",
    "y": "уУγΥ",
    "z": "Ζ",
}
# Maps leetspeak digits and symbols to the letters they represent.
LEET_SUBSTITUTIONS = str.maketrans("01345789@$!|", "oieastbgasii")

_HOMOGLYPH_TO_LATIN = {
    glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
}
_LEET_PATTERN = re.compile(r"[0-9@$!|]+")


class _LazyTranslationTable(dict):
    """A ``str.translate`` table that computes and caches each mapping on first lookup."""

    def __init__(self, translate: Callable[[str], str]):
        self._translate = translate

    def __missing__(self, point: int) -> str:
        return self.setdefault(point, self._translate(chr(point)))


def _normalize_character(character: str) -> str:
    normalized = unicodedata.normalize(
        "NFKC", _HOMOGLYPH_TO_LATIN.get(character, character)
    )
    casefolded = "".join(
        _HOMOGLYPH_TO_LATIN.get(char, char).casefold() for char in normalized
    )
    visible_chars = (
        char
        for char in casefolded
        if unicodedata.category(char) not in ("Mn", "Me", "Cf")
    )
    # "1" and "|" can represent either "i" or "l", so normalize both letters to "i".
    return "".join(
        char if char.isalnum() or ord(char) in LEET_SUBSTITUTIONS else " "
        for char in visible_chars
    ).replace("l", "i")


_NORMALIZATION_TABLE = _LazyTranslationTable(_normalize_character)
_BASE_LETTER_TABLE = _LazyTranslationTable(
    lambda letter: _normalize_character(unicodedata.normalize("NFD", letter)[0])[:1]
    or letter
)


def fold(text: str) -> str:
    """Normalize text to case-folded, single-spaced words, replacing homoglyphs and removing invisible characters.

    Leetspeak is decoded only within words: "1d!0t" normalizes to "idiot", while "2024" stays a number and the
    punctuation in "no!!" is dropped. Accents are preserved because they distinguish words in many languages.
    """
    normalized = unicodedata.normalize("NFC", text).translate(_NORMALIZATION_TABLE)
    return " ".join(_LEET_PATTERN.sub(_decode_leetspeak, f" {normalized} ").split())


def strip_accents(folded_text: str) -> str:
    """Replace each letter of a folded text with its base letter, preserving character offsets."""
    return folded_text.translate(_BASE_LETTER_TABLE)


def _decode_leetspeak(match: re.Match) -> str:
    leet_chars = match[0]
    starts_word = match.string[match.start() - 1] == " "
    ends_word = match.string[match.end()] == " "
    if starts_word and ends_word:
        return "".join(filter(str.isdigit, leet_chars))
    if starts_word:
        leet_chars = leet_chars.lstrip("!|")
    if ends_word:
        leet_chars = leet_chars.rstrip("!|@$" if "$$$" in leet_chars else "!|")
    return leet_chars.translate(LEET_SUBSTITUTIONS)
