"""Normalize obfuscated spellings so that words can be matched against a lexicon."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# Maps Cyrillic, Greek and other homoglyphs to the Latin letters they resemble.
_HOMOGLYPHS = dict(
    zip(
        "авсԁеһніјкморԛѕтԝхуαβεικνορτυχıłøđɡ",
        "abcdehhijkmopqstwxyabeikvoptuxilodg",
        strict=True,
    )
)

# Maps leetspeak digits and symbols to the letters they represent.
_LEETSPEAK_TABLE = str.maketrans("0134578@$!", "oieastbasi")

_SYMBOLS = "@$!"
_BLANK, _LINE_END = ord(" "), ord("\n")

# Lookup table sentinels: an uncached code point, and one that normalizes to zero or multiple characters.
_UNSEEN, _UNEVEN = 0, 1


@dataclass(frozen=True)
class NormalizedTexts:
    """Texts as ``lines`` of words separated and padded by single spaces, with each line's end offset and word count."""

    lines: str
    ends: np.ndarray
    n_words: np.ndarray


class TextNormalizer:
    """Normalizes words to plain lowercase, processing a batch of texts as one array of code points.

    Accents and invisible characters are removed, and styled letters and homoglyphs are mapped to Latin
    letters. In words that contain letters, digits and the symbols ``@``, ``$`` and ``!`` are decoded
    as leetspeak; trailing symbols are treated as punctuation. Numbers are preserved.
    """

    def __init__(self) -> None:
        self._table = np.zeros(sys.maxunicode + 1, np.uint32)
        self._spellings: dict[int, str] = {}

    def fold(self, texts: Sequence[str | None]) -> NormalizedTexts:
        """Normalize each text into one line. A null text has no words."""
        padded_texts = [f" {text or ''} \n" for text in texts]
        original = _code_points("".join(padded_texts))
        code_points = self._looked_up(original)
        code_points[np.cumsum(list(map(len, padded_texts)), dtype=np.int64) - 1] = (
            _LINE_END
        )
        code_points = _decode_leetspeak(self._spelled_out(code_points, original))
        is_space = code_points == _BLANK
        code_points = code_points[~(is_space & np.roll(is_space, 1))]
        line_ends = np.flatnonzero(code_points == _LINE_END)
        n_spaces = np.diff(
            np.searchsorted(np.flatnonzero(code_points == _BLANK), line_ends), prepend=0
        )
        return NormalizedTexts(_text(code_points), line_ends, n_spaces - 1)

    def _looked_up(self, original: np.ndarray) -> np.ndarray:
        """Look up the normalized form of each code point, computing and caching it on first use."""
        code_points = self._table[original]
        uncached = np.unique(original[code_points == _UNSEEN]).tolist()
        for code_point in uncached:
            replacement = self._spellings[code_point] = "".join(
                map(
                    _normalize_character,
                    unicodedata.normalize("NFKD", chr(code_point)).lower(),
                )
            )
            self._table[code_point] = (
                ord(replacement) if len(replacement) == 1 else _UNEVEN
            )
        return self._table[original] if uncached else code_points

    def _spelled_out(self, code_points: np.ndarray, original: np.ndarray) -> np.ndarray:
        """Apply the replacements that are empty or longer than one character."""
        positions = np.flatnonzero(code_points == _UNEVEN)
        replacements = [
            self._spellings[code_point] for code_point in original[positions].tolist()
        ]
        expanded = np.insert(
            code_points,
            np.repeat(positions, list(map(len, replacements))),
            _code_points("".join(replacements)),
        )
        return expanded[expanded != _UNEVEN]


def normalize_words(text: str | None) -> list[str]:
    """Return the words of a text, normalized for lexicon matching."""
    return TextNormalizer().fold([text]).lines.split()


def _normalize_character(character: str) -> str:
    if unicodedata.category(character) in ("Mn", "Cf"):
        return ""
    return (
        _HOMOGLYPHS.get(character, character)
        if character.isalnum() or character in _SYMBOLS
        else " "
    )


def _decode_leetspeak(code_points: np.ndarray) -> np.ndarray:
    """Decode leetspeak in place, processing only the few words that contain a digit or symbol.

    After normalization, digits and symbols are the only code points between space and ``A``.
    """

    def decode_word(word: str) -> str:
        stripped = word.rstrip(_SYMBOLS)
        return (
            stripped
            if stripped.lstrip("$").isdigit()
            else stripped.translate(_LEETSPEAK_TABLE)
        ).ljust(len(word))

    space_positions = np.flatnonzero(code_points == _BLANK)
    needs_decoding = np.zeros(len(space_positions), bool)
    needs_decoding[
        np.searchsorted(
            space_positions,
            np.flatnonzero((code_points > _BLANK) & (code_points < ord("A"))),
        )
        - 1
    ] = True
    mask = np.repeat(needs_decoding, np.diff(space_positions, append=len(code_points)))
    code_points[mask] = _code_points(
        " ".join(map(decode_word, _text(code_points[mask]).split(" ")))
    )
    return code_points


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _text(code_points: np.ndarray) -> str:
    return str(code_points.astype("<u4", copy=False), "utf-32-le")
