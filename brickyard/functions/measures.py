"""Parse numbers and dates from display text. Unparseable text returns null instead of raising."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lit,
    make_date,
    nullif,
    nullifzero,
    regexp_extract,
    regexp_extract_all,
    replace,
    struct,
    substring,
    when,
)

_DEGREES_PATTERN = r"(-?[0-9]+(?:\.[0-9]+)?)"
_COORDINATES_PATTERN = rf"\A{_DEGREES_PATTERN} *, *{_DEGREES_PATTERN}\z"
_QUARTER_PATTERN = r"\A[1-4] кв\. (19|[2-9][0-9])[0-9]{2}\z"


def _extract_or_null(text: Column, pattern: str, group: int = 1) -> Column:
    return nullif(regexp_extract(text, pattern, group), lit(""))


def _remove_spaces(text: Column) -> Column:
    return replace(replace(text, lit(" ")), lit("\xa0"))


def roubles(text: Column) -> Column:
    """Parse a leading positive price, as in '5 200 000 руб.'.

    A starting price such as 'от 5 000 руб.' is not exact and returns null.
    """
    return nullifzero(
        _extract_or_null(_remove_spaces(text), r"\A([0-9]{1,12})руб").cast("bigint")
    )


def parse_leading_decimal(text: Column) -> Column:
    """Parse a leading number, accepting a decimal comma or point, as in '2,75 м'."""
    number = _extract_or_null(text, r"\A([0-9]+(?:[.,][0-9]+)?)")
    return nullif(replace(number, lit(","), lit(".")).cast("double"), lit(math.inf))


def square_metres(text: Column) -> Column:
    """Parse a leading positive area, as in '40,5 м²'."""
    return nullifzero(parse_leading_decimal(text))


def leading_small_int(text: Column) -> Column:
    """Parse a leading integer no greater than 999, as in '7 из 17'."""
    return _extract_or_null(text, r"\A0*([0-9]{1,3})(?![0-9])").cast("int")


def leading_count(text: Column) -> Column:
    """Parse a leading integer of up to nine digits, ignoring spaces, as in '1 240 квартир'."""
    return _extract_or_null(_remove_spaces(text), r"\A([0-9]{1,9})(?![0-9])").cast(
        "int"
    )


def integers_in(text: Column) -> Column:
    """Extract all integers of up to nine digits from text such as 'от 9 до 17'."""
    return regexp_extract_all(text, lit(r"(?<![0-9])([0-9]{1,9})(?![0-9])")).cast(
        "array<int>"
    )


def quarter_start(text: Column) -> Column:
    """Return the first day of a quarter formatted exactly like '2 кв. 2026'."""
    year = substring(text, -4, 4).try_cast("int")
    month = substring(text, 1, 1).try_cast("int") * 3 - 2
    return when(text.rlike(_QUARTER_PATTERN), make_date(year, month, lit(1)))


def position(text: Column) -> Column:
    """Parse text like '44.37438, 32.51905' into a ``lat``/``lon`` struct if both are in range."""
    lat, lon = (
        _extract_or_null(text, _COORDINATES_PATTERN, group).cast("double")
        for group in (1, 2)
    )
    in_range = (F.abs(lat) <= 90) & (F.abs(lon) <= 180)
    return when(in_range, struct(lat.alias("lat"), lon.alias("lon")))


def star_score(on: Column, off: Column, stars: Column) -> Column:
    """Compute a rating from star counts.

    A half star is marked both on and off, so it is detected by ``on + off != stars``.
    """
    return on - when(on + off == stars, 0.0).otherwise(0.5)
