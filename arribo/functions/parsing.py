"""Column expressions that turn raw report text into typed values.

Every function returns a built-in Spark expression, so parsing stays in the
JVM inside whole-stage code generation.  None of them raises on dirty input,
whatever the session's ANSI setting: a value that does not parse becomes
NULL (``try_cast``, ``try_divide`` and ``get`` instead of their raising
forms).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from arribo.schema import MONTH_NAMES

# White space trimmed around values: space, tab, LF, CR, VT, FF.
WHITE_SPACE = " \t\n\r\x0b\x0c"
# An optional sign followed by digits, white space around it allowed; the
# 32-bit range is checked by the cast, which also trims the white space.
INTEGER_PATTERN = r"^\s*[+-]?[0-9]+\s*$"
# A decimal or exponent number: 12, -4.5, 4., .5, 1.2e+3, 3E-2.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# A plain decimal: optional sign, digits, optional point and digits.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
YEAR_PATTERN = r"^[0-9]{4}$"
ISO_CODE_PATTERN = r"^[0-9]{1,3}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove surrounding white space, carriage returns included."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def parse_int(c: Column | str) -> Column:
    """32-bit integer from text that, ignoring surrounding white space, is an
    optional sign and digits; anything else (``12.0``, ``1e3``, ``n/a``, an
    overflow) is NULL.

    The pattern check comes first so that only well-formed text reaches the
    cast: a failed cast is several times slower than a successful one.
    """
    c = _col(c)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("int"))


def parse_grouped_int(c: Column | str) -> Column:
    """As :func:`parse_int` after deleting every comma, so thousands
    separators vanish: ``1,234,567`` gives 1234567 and ``1,2,3`` gives 123."""
    return parse_int(F.translate(_col(c), ",", ""))


def parse_count_or_zero(c: Column | str, empty_is_zero: bool = False) -> Column:
    """:func:`parse_grouped_int` where a missing count becomes 0.

    Only NULL counts as missing unless ``empty_is_zero`` is set, which also
    maps the empty string to 0.  Unparsable text stays NULL, never 0.
    """
    c = _col(c)
    missing = c.isNull() | (c == "") if empty_is_zero else c.isNull()
    return F.when(missing, F.lit(0)).otherwise(parse_grouped_int(c))


def parse_decimal(c: Column | str) -> Column:
    """Double from a plain decimal after deleting commas and surrounding
    white space; ``N/D`` and other text give NULL."""
    s = strip_ws(F.translate(_col(c), ",", ""))
    return F.when(s.rlike(DECIMAL_PATTERN), s.try_cast("double"))


def parse_iso_date(c: Column | str) -> Column:
    """Date from text that is exactly ``YYYY-MM-DD`` and names a real day."""
    c = _col(c)
    return F.when(c.rlike(DATE_PATTERN), c.try_cast("date"))


def month_number(c: Column | str) -> Column:
    """1-12 for a Spanish month name in any case, or a one- or two-digit
    month number, after trimming; NULL otherwise."""
    m = F.lower(strip_ws(c))
    by_name = F.array_position(F.array(*[F.lit(n) for n in MONTH_NAMES]), m).cast("int")
    by_number = F.when(m.rlike(r"^[0-9]{1,2}$"), m.try_cast("int"))
    return F.when(by_name > 0, by_name).when(by_number.between(1, 12), by_number)


def is_valid_year(c: Column | str) -> Column:
    """True when the trimmed text is four digits."""
    return strip_ws(c).rlike(YEAR_PATTERN)


def is_valid_iso_code(c: Column | str) -> Column:
    """True when the text is one to three digits."""
    return _col(c).rlike(ISO_CODE_PATTERN)


def normalized_iso_code(c: Column | str) -> Column:
    """Trimmed code left-padded with zeros to three digits (8 and 008 are
    the same code); NULL unless it is one to three digits."""
    s = strip_ws(c)
    return F.when(s.rlike(ISO_CODE_PATTERN), F.lpad(s, 3, "0"))


def coordinates(c: Column | str) -> tuple[Column, Column]:
    """(latitude, longitude) from ``lat, lon`` text.

    The text is split at every comma; with exactly two parts that, trimmed,
    are decimal or exponent numbers both become doubles.  Otherwise (NULL,
    one or three parts, parentheses, letters, ``nan``, ``inf``) both are
    NULL.  Ranges are not checked.
    """
    lat, lon, ok = _coordinate_parts(c)
    return F.when(ok, lat.try_cast("double")), F.when(ok, lon.try_cast("double"))


def _coordinate_parts(c: Column | str) -> tuple[Column, Column, Column]:
    parts = F.split(_col(c), ",")
    lat = strip_ws(F.get(parts, 0))
    lon = strip_ws(F.get(parts, 1))
    ok = (F.size(parts) == 2) & lat.rlike(NUMBER_PATTERN) & lon.rlike(NUMBER_PATTERN)
    return lat, lon, ok


def is_valid_coordinates(c: Column | str) -> Column:
    """True when :func:`coordinates` gives a point (checked without
    converting the numbers)."""
    return F.coalesce(_coordinate_parts(c)[2], F.lit(False))


def percentage(part: Column | str, whole: Column | str) -> Column:
    """``part / whole * 100``, unrounded; NULL when ``whole`` is 0 or either
    side is NULL."""
    return F.try_divide(_col(part), _col(whole)) * F.lit(100.0)
