"""Join helpers: size-checked broadcast and point-in-time (as-of) joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest row count a narrow lookup table (a few short columns) may have and
# still be broadcast: about 1M rows of ~50 bytes, some 50 MB per executor.
BROADCAST_MAX_ROWS = 1_000_000
# The same for ids alone or with a key and dates: some 80 bytes a row.
BROADCAST_MAX_IDS = 5_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """`df` marked for broadcast when it holds at most `max_rows` rows.

    The count is checked (one small job) rather than assumed, so a reference
    table that grows past the bound falls back to a shuffled join chosen by the
    optimizer and adaptive execution instead of exhausting executor memory.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def valid_on(date: Column, start: Column, end: Column) -> Column:
    """True when `date` falls in the version interval [start, end); NULL end is open.

    A version whose start equals its end covers no date.
    """
    return (start <= date) & (end.isNull() | (date < end))


def asof_join(
    facts: DataFrame,
    versions: DataFrame,
    key: str,
    date_col: str,
    how: str = "inner",
    start: str = "effective_start_date",
    end: str = "effective_end_date",
) -> DataFrame:
    """Each fact row with the version of its `key` valid on `date_col`.

    The join is an equality on `key` with the validity interval as a residual
    condition, so Spark plans a hash join (broadcast when `versions` is small)
    and each fact row meets only its key's few versions; at most one matches.
    A fact dated on a change date gets the new version. Version columns other
    than the key keep their names; the interval columns are dropped.
    """
    v = versions.withColumnRenamed(key, "_asof_key")
    cond = (facts[key] == v["_asof_key"]) & valid_on(facts[date_col], v[start], v[end])
    return facts.join(v, cond, how).drop("_asof_key", start, end)


def asof_join_fallback(
    facts: DataFrame,
    versions: DataFrame,
    key: str,
    date_col: str,
    columns: list[str],
    start: str = "effective_start_date",
    end: str = "effective_end_date",
) -> DataFrame:
    """Left as-of join of `columns`; a NULL falls back to the key's earliest version.

    Covers facts dated before a key's first version and versions whose value is
    NULL. The versions travel per key as one small array, so the lookup and its
    fallback are a single equi-join with no fan-out over versions.
    """
    per_key = versions.groupBy(key).agg(
        F.min_by(F.struct(*columns), F.col(start)).alias("_first"),
        F.collect_list(F.struct(F.col(start).alias("s"), F.col(end).alias("e"), *columns)).alias("_vs"),
    )
    joined = facts.join(per_key, key, "left")
    d = F.col(date_col)
    valid = F.get(F.filter("_vs", lambda x: (x["s"] <= d) & (x["e"].isNull() | (d < x["e"]))), 0)
    out = joined.withColumns({c: F.coalesce(valid[c], F.col("_first")[c]) for c in columns})
    return out.drop("_first", "_vs")
