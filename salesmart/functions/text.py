"""Normalisation of codes, statuses and labels."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalise_code(c: Column | str) -> Column:
    """Trimmed and upper-cased: ' usd ' -> 'USD'."""
    c = F.col(c) if isinstance(c, str) else c
    return F.upper(F.trim(c))


def normalise_status(c: Column | str, synonyms: Mapping[str, str] | None = None) -> Column:
    """Trimmed, inner space runs collapsed, upper-cased, synonyms mapped.

    ' shipped ' -> 'COMPLETED' with the default synonym table.
    """
    c = F.col(c) if isinstance(c, str) else c
    base = F.upper(F.regexp_replace(F.trim(c), r"\s+", " "))
    out = base
    for raw, canonical in (synonyms or {}).items():
        out = F.when(base == raw, F.lit(canonical)).otherwise(out)
    return out


def title_words(c: Column | str) -> Column:
    """Trimmed; each space-separated word gets an upper-case first letter.

    The rest of each word is lower-cased, so 'Mid-Market' becomes 'Mid-market'.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.initcap(F.trim(c))
