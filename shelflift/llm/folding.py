"""Text normalization that reverses obfuscated spellings used to evade word filters."""

import sys
import unicodedata
from functools import cache

import numpy as np

# Maps Cyrillic, Greek, Armenian and phonetic letters to their Latin look-alikes.
HOMOGLYPHS = {
    **dict(zip("аеіјкмнорстухѕԁһԛԝв", "aeijkmhopctyxsdhqwb")),
    **dict(zip("αβεικνορτυχ", "abeikvoptux")),
    **dict(zip("ΖΗΜΝΥ", "zhmny")),
    **dict(zip("հոսցօ", "hnugo")),
    **dict(zip("ɑɡɩ", "agi")),
    **dict(zip("ᴀʙᴄᴅᴇꜰɢʜɪᴊᴋʟᴍɴᴏᴘʀꜱᴛᴜᴠᴡʏᴢ", "abcdefghijklmnoprstuvwyz")),
}
# Leetspeak digits that map to exactly one letter.
LEET_DIGITS = dict(zip("023456789", "ozeasgtbg"))
# Characters with two possible replacements, the default first.
AMBIGUOUS_SUBSTITUTIONS = {"1": ("i", "l"), "@$": ("  ", "as"), "!": (" ", "i")}
# Purely decorative combining marks: underlines, strikethroughs, the grapheme joiner,
# enclosing shapes, and variation selectors.
DECORATIVE_CODE_POINTS = (
    *range(0x0332, 0x0339),
    0x034F,
    *range(0x20D0, 0x20F1),
    *range(0xFE00, 0xFE10),
)

_SPACE, _INVISIBLE = ord(" "), 0
# Beyond the first two Unicode planes there are only ideographs (kept) and invisible tags (removed).
_TABLE_SIZE = 0x20000
_TAGS = slice(0xE0000, 0xE1000)


def normalized_variants(text: str) -> list[str]:
    """Return all normalized variants of a text, the default first.

    Each variant consists of lowercase words separated and surrounded by single spaces.
    Compatibility forms, homoglyphs and digits are mapped to plain letters. Invisible characters
    and decorative marks are removed. Accents are preserved because they distinguish words. Most
    texts have only one variant.
    """
    code_points = _to_code_points(f" {unicodedata.normalize('NFKC', text)} ")
    variants = [_build_normalization_table().take(code_points)]
    for characters, options in AMBIGUOUS_SUBSTITUTIONS.items():
        if any((variants[0] == ord(character)).any() for character in characters):
            variants = [
                _replace_code_points(variant, characters, option)
                for variant in variants
                for option in options
            ]
    return [_decode_words(variant) for variant in variants]


def normalize_text(text: str) -> str:
    """Return the default normalized variant of a text."""
    return normalized_variants(text)[0]


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _replace_code_points(
    code_points: np.ndarray, characters: str, replacements: str
) -> np.ndarray:
    code_points = code_points.copy()
    for character, replacement in zip(characters, replacements):
        code_points[code_points == ord(character)] = ord(replacement)
    return code_points


def _decode_words(code_points: np.ndarray) -> str:
    code_points = code_points[code_points != _INVISIBLE]
    in_word = code_points != _SPACE
    return " " + code_points[1:][in_word[1:] | in_word[:-1]].tobytes().decode(
        "utf-32-le"
    )


@cache
def _build_normalization_table() -> np.ndarray:
    char_map = (
        HOMOGLYPHS
        | LEET_DIGITS
        | {character: character for character in "".join(AMBIGUOUS_SUBSTITUTIONS)}
    )

    def normalize_char(character: str) -> str:
        category = unicodedata.category(character)
        lower = character.lower()[0]
        if character in char_map or lower in char_map:
            return char_map.get(character) or char_map[lower]
        if category == "Cf":
            return chr(_INVISIBLE)
        return lower if category[0] in "LMN" else " "

    table = np.arange(sys.maxunicode + 1, dtype="<u4")
    table[:_TABLE_SIZE] = _to_code_points(
        "".join(map(normalize_char, map(chr, range(_TABLE_SIZE))))
    )
    table[_TAGS] = table[list(DECORATIVE_CODE_POINTS)] = _INVISIBLE
    return table
