"""Content hash of a row's payload.

Each field is written as its character count, ':' and its text, or '-' for
NULL, and the fields are joined by '|'. The length prefix makes the encoding
unambiguous, so `(a, NULL, b)` and `(a, b, NULL)` hash differently and a '|'
inside a value cannot fake a field boundary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _field(name: str) -> Column:
    value = F.col(name).cast("string")
    return F.when(value.isNull(), F.lit("-")).otherwise(
        F.concat(F.length(value).cast("string"), F.lit(":"), value)
    )


def record_hash(columns: Sequence[str]) -> Column:
    """Lower-case hex SHA-256 of the length-prefixed payload fields, in order."""
    return F.sha2(F.concat_ws("|", *[_field(c) for c in columns]), 256)
