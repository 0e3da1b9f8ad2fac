"""Column expressions shared by the operators.

Everything here returns a :class:`pyspark.sql.Column` built from Spark's
built-in functions, so it stays inside whole-stage code generation.
"""

from salesmart.functions.parsing import (
    exact_date,
    exact_decimal,
    exact_double,
    trailing_digits_key,
    NUMBER_PATTERN,
    DATE_PATTERN,
)
from salesmart.functions.hashing import record_hash
from salesmart.functions.text import normalise_code, normalise_status, title_words
from salesmart.functions.money import half_up, pct, money, to_double

__all__ = [
    "exact_date",
    "exact_decimal",
    "exact_double",
    "trailing_digits_key",
    "NUMBER_PATTERN",
    "DATE_PATTERN",
    "record_hash",
    "normalise_code",
    "normalise_status",
    "title_words",
    "half_up",
    "pct",
    "money",
    "to_double",
]
