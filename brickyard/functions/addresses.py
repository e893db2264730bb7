"""Normalize Russian street addresses to one canonical form per building."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    lit,
    lower,
    map_from_arrays,
    nullif,
    regexp_extract,
    regexp_replace,
    when,
)

from brickyard.functions.text import normalize_words

# Street types and their abbreviations. Hyphens are replaced with spaces before matching.
STREET_TYPES = {
    "улица": ("ул",),
    "проспект": ("пр т", "пр кт", "просп"),
    "переулок": ("пер",),
    "бульвар": ("б р", "бул", "бульв"),
    "шоссе": ("ш",),
    "набережная": ("наб",),
    "площадь": ("пл",),
    "проезд": ("пр д",),
    "микрорайон": ("мкр", "мкрн"),
}
_STREET_TYPE_BY_ALIAS = {
    alias: street_type
    for street_type, aliases in STREET_TYPES.items()
    for alias in (street_type, *aliases)
}
_STREET_TYPE_PATTERN = rf"(?<![^ ])({'|'.join(_STREET_TYPE_BY_ALIAS)})(?![^ ])"
_STREET_AND_HOUSE_PATTERN = (
    r"(?iuU)(?:\A|,)([^,]+?)[,\s]++(?:дом|д\.?)?\s*"
    r"([0-9]+(?:[\s-]?\p{L}(?![\p{L}0-9]))?(?:/[0-9]+)?)"
    r"(?:[,\s]*(?:корпус|корп|к|строение|стр)\.?\s*([0-9]+))?[\s.]*\z"
)


def building(address: Column) -> Column:
    """Normalize the trailing street and house number, e.g. 'лесная улица, 5а'; null if absent.

    The preceding city and district are dropped because addresses do not always include them.
    """
    street, house, block = (
        regexp_extract(address, _STREET_AND_HOUSE_PATTERN, n) for n in (1, 2, 3)
    )
    words = normalize_words(street)
    type_by_alias = map_from_arrays(
        lit(list(_STREET_TYPE_BY_ALIAS)), lit(list(_STREET_TYPE_BY_ALIAS.values()))
    )
    street_type = type_by_alias[regexp_extract(words, _STREET_TYPE_PATTERN, 1)]
    street_name = normalize_words(
        concat_ws(" ", regexp_replace(words, _STREET_TYPE_PATTERN, ""), street_type)
    )
    house_number = lower(regexp_replace(house, r"(?U)[\s-]", ""))
    house_with_block = concat_ws(" к", house_number, nullif(block, lit("")))
    return when(house != "", concat_ws(", ", street_name, house_with_block))
