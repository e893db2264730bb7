"""Column functions for whitespace cleanup, integer parsing and transliteration."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    lit,
    lower,
    regexp_replace,
    regexp_substr,
    replace,
    translate,
    trim,
)

# The Russian alphabet plus the space, and the Latin replacement for each, aligned by position.
CYRILLIC = "абвгдеёжзийклмнопрстуфхцчшщъыьэюя "
LATIN = "abvgdeejzijklmnoprstufhccss_y_eua_"
TRANSLITERATION = dict(
    zip(CYRILLIC + CYRILLIC.upper(), LATIN + LATIN.upper(), strict=True)
)

# Every character Python treats as whitespace; the highest code point is U+3000.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def strip(text: Column | str) -> Column:
    """Strip Unicode whitespace, including NBSP, from both ends. ``trim`` only removes U+0020."""
    return btrim(text, lit(WHITE_SPACE))


def squash(text: Column | str) -> Column:
    """Collapse each run of tab, LF, CR and NBSP to one space, then strip. Inner spaces are kept."""
    return strip(regexp_replace(text, r"[\t\n\r\xa0]+", " "))


def transliterate(text: Column | str) -> Column:
    """Replace each Russian letter with one Latin character, and spaces with underscores."""
    return translate(text, "".join(TRANSLITERATION), "".join(TRANSLITERATION.values()))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def normalize_words(text: Column | str) -> Column:
    """Normalize text for comparison: lowercase, map ё to е, and separate words by single spaces."""
    folded = replace(lower(text), lit("ё"), lit("е"))
    return trim(regexp_replace(folded, r"[^\p{L}\p{N}]+", " "))


def parse_int(text: Column | str, signed: bool = False) -> Column:
    """Parse the stripped text as a bigint if it is 1 to 18 ASCII digits, otherwise return null."""
    sign = "[+-]?" if signed else ""
    return regexp_substr(strip(text), lit(rf"\A{sign}[0-9]{{1,18}}\z")).cast("bigint")


def parse_spaced_int(text: Column | str) -> Column:
    """Like ``parse_int``, but accept plain spaces as thousands separators."""
    return parse_int(replace(text, lit(" ")))
