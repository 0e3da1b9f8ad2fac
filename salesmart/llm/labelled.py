"""Bounded samples of labelled documents, from which the classifiers learn."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType


def split_of(id_col: Column, folds: int) -> Column:
    """A stable fold, 0 to `folds` - 1, from the id's decimal digits."""
    return F.pmod(F.crc32(id_col.cast("string")), F.lit(folds))


def sample(docs: DataFrame, labels: DataFrame, label: str, usable: Column, most: int) -> tuple[list[str], list[int]]:
    """Texts and labels (0 or 1) of at most `most` labelled documents, spread evenly by hash.

    `usable` chooses the rows of `labels` that may be learned from. Documents with a null label, or
    with both labels, are left out. The ids are drawn first, so only their texts are read in full.
    """
    one = labels.where(usable & F.col("doc_id").isNotNull()).groupBy("doc_id")
    agreed = one.agg(F.min(label).alias("low"), F.max(label).alias("label")).where("low = label")
    drawn = agreed.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most).select("doc_id", "label")
    rows = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").orderBy("doc_id", "text").toArrow()
    texts = [t or "" for t in rows["text"].to_pylist()]
    return texts, rows["label"].to_pylist()


def score_column(text: Column, start: Callable[[], Callable[[str], float]]) -> Column:
    """A score of each text; `start()` runs once per task and returns the scoring function."""

    @F.arrow_udf(DoubleType())
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        function = start()
        for texts in batches:
            yield pa.array([function(t.as_py() or "") for t in texts], pa.float64())

    return score(text)
