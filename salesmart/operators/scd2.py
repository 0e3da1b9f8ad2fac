"""Type-2 slowly changing dimensions.

A version is valid over [effective_start_date, effective_end_date); a NULL end
is open and exactly one version per key is current. All changes are derived
from one snapshot of the dimension in a single plan: untouched rows, closed
rows and opened rows are three branches of one union.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.defaults import AS_OF

VERSION_COLUMNS = ("effective_start_date", "effective_end_date", "is_current")


def scd2_initial(source: DataFrame, key: str, start: Column) -> DataFrame:
    """First load: every source row is one open, current version from `start`."""
    return source.select(
        key,
        *[c for c in source.columns if c != key],
        start.cast("date").alias("effective_start_date"),
        F.lit(None).cast("date").alias("effective_end_date"),
        F.lit(True).alias("is_current"),
    )


def scd2_changes(
    dim: DataFrame, source: DataFrame, key: str, tracked: Sequence[str]
) -> DataFrame:
    """Each source row classified against its key's current version.

    Adds `change_type` ('new', 'changed' or 'unchanged'), `changed_columns`
    (the differing tracked columns joined by ',', in tracked order; empty unless
    changed) and `_current_start`. NULL equals NULL; text compares exactly.
    """
    cur = dim.where("is_current").select(
        F.col(key).alias("_ck"),
        *[F.col(c).alias(f"_cur_{c}") for c in tracked],
        F.col("effective_start_date").alias("_current_start"),
    )
    joined = source.alias("s").join(cur, F.col(f"s.{key}") == F.col("_ck"), "left")
    diffs = [
        F.when(~F.col(c).eqNullSafe(F.col(f"_cur_{c}")), F.lit(c)) for c in tracked
    ]
    changed_list = F.array_compact(F.array(*diffs))
    change_type = (
        F.when(F.col("_ck").isNull(), F.lit("new"))
        .when(F.size(changed_list) > 0, F.lit("changed"))
        .otherwise(F.lit("unchanged"))
    )
    out = joined.withColumn("change_type", change_type).withColumn(
        "changed_columns",
        F.when(F.col("change_type") == "changed", F.array_join(changed_list, ",")).otherwise(
            F.lit("")
        ),
    )
    return out.drop("_ck", *[f"_cur_{c}" for c in tracked])


def scd2_apply(
    dim: DataFrame,
    source: DataFrame,
    key: str,
    tracked: Sequence[str],
    new_start: Column,
    change_date: Column,
) -> DataFrame:
    """The dimension after applying `source`.

    * A key with no version opens a current version at `new_start`.
    * A key whose tracked columns differ from its current version changes at
      d = greatest(`change_date`, current start): the current version ends at
      d and a new current version with the source's columns starts at d. A
      change dated before the current version therefore never makes a
      negative or overlapping interval.
    * Anything else changes nothing, so applying the same source twice is a
      no-op; keys absent from the source stay current.
    """
    attrs = [c for c in dim.columns if c not in VERSION_COLUMNS]
    changes = scd2_changes(dim, source, key, tracked)
    changes = changes.withColumn(
        "_d",
        F.when(
            F.col("change_type") == "changed", F.greatest(change_date, F.col("_current_start"))
        ).otherwise(new_start.cast("date")),
    )
    moving = changes.where(F.col("change_type").isin("new", "changed"))
    opened = moving.select(
        *[F.col(c) for c in attrs],
        F.col("_d").cast("date").alias("effective_start_date"),
        F.lit(None).cast("date").alias("effective_end_date"),
        F.lit(True).alias("is_current"),
    )
    closing = moving.where(F.col("change_type") == "changed").select(
        F.col(key).alias("_close_key"), F.col("_d").alias("_close_at")
    )
    marked = dim.join(
        closing, (dim[key] == closing["_close_key"]) & dim["is_current"], "left"
    )
    closes = F.col("_close_at").isNotNull()
    kept = marked.select(
        *[F.col(c) for c in attrs],
        "effective_start_date",
        F.when(closes, F.col("_close_at")).otherwise(F.col("effective_end_date")).alias(
            "effective_end_date"
        ),
        F.when(closes, F.lit(False)).otherwise(F.col("is_current")).alias("is_current"),
    )
    return kept.unionByName(opened)


def scd2_steps(
    dim: DataFrame,
    changes: DataFrame,
    key: str,
    tracked: Sequence[str],
    order_col: str,
    new_start: Column,
    change_date: Column,
) -> DataFrame:
    """Current versions and change rows of each key in `order_col` order, with what each change does.

    `changes` holds at most one row per key and group. Applying the groups one after another with
    :func:`scd2_apply` is equivalent to this closed form, which needs one pass instead of one job per
    group: after each applied row the key's current tracked values equal that row's, so a row is a change
    exactly when its tracked values differ from the previous row of its key (or from the current version,
    for the first). A change starts at the running greatest of the change dates seen so far and the first
    start. `change_type` is 'new', 'changed' or 'unchanged', and null for a current version; `_start` is
    when the row's version starts.
    """
    attrs = [c for c in dim.columns if c not in VERSION_COLUMNS]
    cur = dim.where("is_current")
    base = cur.select(
        *[F.col(c) for c in attrs],
        F.lit(0).alias("_seq_kind"),
        F.lit(None).cast(changes.schema[order_col].dataType).alias(order_col),
        F.col("effective_start_date").alias("_d"),
    )
    steps = changes.select(
        *[F.col(c) for c in attrs],
        F.lit(1).alias("_seq_kind"),
        F.col(order_col),
        change_date.cast("date").alias("_d"),
    )
    w = Window.partitionBy(key).orderBy(F.col("_seq_kind"), F.col(order_col))
    seq = base.unionByName(steps).withColumn("_pos", F.row_number().over(w))
    differs = F.lit(False)
    for c in tracked:
        differs = differs | ~F.col(c).eqNullSafe(F.lag(c).over(w))
    kind = (
        F.when(F.col("_seq_kind") == 0, F.lit(None))
        .when(F.col("_pos") == 1, F.lit("new"))
        .when(differs, F.lit("changed"))
        .otherwise(F.lit("unchanged"))
    )
    seq = seq.withColumn("change_type", kind)
    # Keys first seen in the change feed start at `new_start` of their first row.
    start = F.when(F.col("change_type") == "new", new_start.cast("date")).when(
        F.col("change_type").isNull() | (F.col("change_type") == "changed"), F.col("_d")
    )
    running = Window.partitionBy(key).orderBy("_pos").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return seq.withColumn("_candidate", start).withColumn("_start", F.max("_candidate").over(running)).drop("_candidate")


def scd2_from_steps(dim: DataFrame, steps: DataFrame, key: str) -> DataFrame:
    """The dimension after the changes that :func:`scd2_steps` has laid out."""
    attrs = [c for c in dim.columns if c not in VERSION_COLUMNS]
    versions = steps.where("change_type is null or change_type <> 'unchanged'")
    vw = Window.partitionBy(key).orderBy("_pos")
    versions = versions.withColumn("_next", F.lead("_start").over(vw))
    opened = versions.select(
        *[F.col(c) for c in attrs],
        F.col("_start").alias("effective_start_date"),
        F.col("_next").alias("effective_end_date"),
        F.col("_next").isNull().alias("is_current"),
    )
    return dim.where(~F.col("is_current")).unionByName(opened)


def scd2_apply_sequence(
    dim: DataFrame,
    changes: DataFrame,
    key: str,
    tracked: Sequence[str],
    order_col: str,
    new_start: Column,
    change_date: Column,
) -> DataFrame:
    """The dimension after applying change rows group by group in `order_col` order."""
    return scd2_from_steps(dim, scd2_steps(dim, changes, key, tracked, order_col, new_start, change_date), key)


def scd2_apply_report(changes: DataFrame, applied: DataFrame) -> DataFrame:
    """Versions closed and opened by one application, and the dimension's total and current rows.

    `changes` is the :func:`scd2_changes` classification of the same source
    and `applied` the resulting dimension, so all four counts describe one
    snapshot.
    """
    moved = changes.agg(
        F.count_if(F.col("change_type") == "changed").alias("versions_closed"),
        F.count_if(F.col("change_type").isin("new", "changed")).alias("versions_opened"),
    )
    sizes = applied.agg(
        F.count(F.lit(1)).alias("total_versions"), F.count_if("is_current").alias("current_versions")
    )
    return moved.crossJoin(sizes)


def scd2_stats(dim: DataFrame, key: str) -> DataFrame:
    """Versions, current rows, keys, versions per key (4 places) and changed keys."""
    per_key = dim.groupBy(key).agg(
        F.count(F.lit(1)).alias("_v"), F.count_if("is_current").alias("_c")
    )
    return per_key.agg(
        F.sum("_v").cast("long").alias("versions"),
        F.sum("_c").cast("long").alias("current_rows"),
        F.count(F.lit(1)).alias("distinct_keys"),
        F.count_if(F.col("_v") > 1).alias("changed_keys"),
    ).select(
        "versions",
        "current_rows",
        "distinct_keys",
        F.round(
            F.try_divide(F.col("versions").cast("decimal(38,10)"), F.col("distinct_keys")), 4
        ).cast("double").alias("avg_versions_per_key"),
        "changed_keys",
    )


def scd2_history(dim: DataFrame, key: str, columns: Sequence[str], min_versions: int = 2) -> DataFrame:
    """Every version of keys having at least `min_versions` versions."""
    many = dim.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_versions)
    return dim.join(many.select(key), key, "left_semi").select(*columns)


def default_start(*cols: str, as_of: _dt.date = AS_OF) -> Column:
    """The first non-NULL of the given date columns, else `as_of`."""
    return F.coalesce(*[F.col(c) for c in cols], F.lit(as_of))
