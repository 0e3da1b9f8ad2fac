"""Strict parsing of landed text.

Raw exports carry dates and numbers as text that may not parse. Casting with
`try_cast` alone is too lenient (it accepts a time suffix or `1e3`), so each
parser first checks the text against an exact pattern and yields NULL otherwise.
Patterns end in `\\z`: `$` would also match before a final line break.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional minus sign, digits, and an optional fraction: "-12", "3.50".
NUMBER_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"

# A calendar date written exactly as yyyy-MM-dd.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Digits at the end of an id: "C10007" -> "10007".
_TRAILING_DIGITS = r"([0-9]+)\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_date(c: Column | str) -> Column:
    """The text as a date when it is exactly a valid yyyy-MM-dd day, else NULL."""
    c = _col(c)
    return F.when(c.rlike(DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def exact_decimal(c: Column | str, precision: int = 18, scale: int = 2) -> Column:
    """The text as a decimal when it is a plain signed number, else NULL.

    Extra fraction digits round half-up to `scale`; a value too large for the
    type is NULL rather than an error.
    """
    c = _col(c)
    return F.when(c.rlike(NUMBER_PATTERN), c.try_cast(f"decimal({precision},{scale})"))


def exact_double(c: Column | str) -> Column:
    """The text as a double when it is a plain signed number, else NULL."""
    c = _col(c)
    return F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double"))


def trailing_digits_key(c: Column | str) -> Column:
    """The integer written by all trailing digits of an id ('SR007' -> 7)."""
    digits = F.regexp_extract(_col(c), _TRAILING_DIGITS, 1)
    return F.when(digits != "", digits.try_cast("long"))
