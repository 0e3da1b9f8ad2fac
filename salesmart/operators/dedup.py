"""Keep one row per key by an ordering, and find repeated keys.

`keep_first` is a grouped `min` (or `max`) over a struct led by the ordering
columns. Unlike `row_number()` over a window, this aggregates partially on the
map side, so a key holding a third of all rows does not land whole in one task.
Struct comparison orders NULL fields first, so `descending=True` puts NULLs
last, which is what "greatest date, NULLs last" needs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.session import materialize

# Most repeated keys, as 64-bit hashes, that every executor holds.
REPEATED_MAX = 5_000_000


def _as_list(x: str | Sequence[str]) -> list[str]:
    return [x] if isinstance(x, str) else list(x)


def keep_first(
    df: DataFrame,
    key: str | Sequence[str],
    order_by: Sequence[str | Column],
    descending: bool = False,
) -> DataFrame:
    """One row per `key`: the row first in `order_by` (ascending, or descending).

    Ties on the whole ordering are broken by the remaining columns, so the
    result is deterministic. Rows whose key is NULL form one group per NULL key
    value, as in `groupBy`. The column order of `df` is kept.
    """
    keys = _as_list(key)
    cols = df.columns
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order_by]
    rest = [c for c in cols if c not in keys]
    picked = F.struct(
        *[o.alias(f"_o{i}") for i, o in enumerate(order_cols)],
        *[F.col(c).alias(c) for c in rest],
    )
    agg = F.max(picked) if descending else F.min(picked)
    out = df.groupBy(*keys).agg(agg.alias("_kept"))
    return out.select(*[F.col(c) if c in keys else F.col(f"_kept.{c}").alias(c) for c in cols])


def keep_latest(df: DataFrame, key: str | Sequence[str], order_by: Sequence[str | Column]) -> DataFrame:
    """One row per key with the greatest ordering values, NULLs last."""
    return keep_first(df, key, order_by, descending=True)


def keep_earliest(df: DataFrame, key: str | Sequence[str], order_by: Sequence[str | Column]) -> DataFrame:
    """One row per key with the smallest ordering values."""
    return keep_first(df, key, order_by, descending=False)


def reduce_repeated(
    df: DataFrame, key: str | Sequence[str], reduce: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """`reduce`, which leaves one row per `key`, applied only to the rows whose key occurs again.

    For large tables with few repeats: `reduce` sorts and shuffles whole rows, while repeated keys are
    found by counting 64-bit hashes. Rows whose key occurs once pass as they are, and keys of equal hash
    count as repeated. With more than `REPEATED_MAX` of them, `reduce` takes all rows. `df` is read
    three times, so it should read stored rows.
    """
    hashed = F.xxhash64(*_as_list(key))
    counts = df.groupBy(hashed.alias("_repeated")).agg(F.count(F.lit(1)).alias("_n"))
    repeated = materialize(counts.where("_n > 1").select("_repeated"))
    if repeated.count() > REPEATED_MAX:
        return reduce(df)
    keyed, repeated = df.withColumn("_repeated", hashed), F.broadcast(repeated)
    once = keyed.join(repeated, "_repeated", "left_anti").drop("_repeated")
    again = keyed.join(repeated, "_repeated", "left_semi").drop("_repeated")
    return once.unionByName(reduce(again))


def duplicate_keys(df: DataFrame, key: str, count_name: str = "copies") -> DataFrame:
    """Non-NULL key values found on two or more rows, with their row count."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias(count_name))
        .where(F.col(count_name) > 1)
    )
