"""Change files reach the stored dimensions once each, as if applied one after another."""

from __future__ import annotations

import datetime as _dt

import pytest
from pyspark.sql import functions as F

from rows import CUSTOMER, PRODUCT, T0, landing
from salesmart.operators import cleanse, dims, scd2
from salesmart.plans.stored_dimensions import FEEDS, StoredDimension
from salesmart.sources.landing import PRODUCT_UPDATES
from salesmart.sources.lineage import with_lineage


def _changes(spark, name):
    """Made-up change files: several changes of one key, repeats, a late one, a new key changed again."""
    if name == "customer":
        def change(i, **v):
            return {**CUSTOMER, "customer_id": f"C{i}", **v}
        status, base, feed = "customer_status", "customer_master", "customer_updates"
    else:
        def change(i, **v):
            return {**PRODUCT, "product_id": f"P{i}", **v}
        status, base, feed = "product_status", "product_master", "product_master"
    initial = landing(spark, base, [change(1), change(2), change(3)])
    files = [
        ("a", 5, [change(1, **{status: "Held"}, updated_date="2024-02-01"), change(4, updated_date=None), change(2)]),
        ("b", 6, [change(1, updated_date="2024-01-05")] * 2 + [change(1, **{status: "Lost"}, updated_date="2024-01-04")]),
        ("c", 6, [change(4, **{status: "Held"}, updated_date="2024-03-01"), change(4, updated_date="2024-02-01")]),
        ("0", 9, [change(1, updated_date="2025-01-01"), change(3, **{status: "held "})]),
    ]
    parts = [landing(spark, feed, rows, file=file, landed=T0 + _dt.timedelta(days=day)) for file, day, rows in files]
    return initial, parts


@pytest.mark.parametrize("name", ["customer", "product"])
def test_ledger_equals_applying_file_by_file(spark, tmp_path, name):
    initial, parts = _changes(spark, name)
    feed = FEEDS[name]
    first, step = {"customer": (dims.dim_customer_initial, dims.dim_customer_apply), "product": (dims.dim_product, dims.dim_product_apply)}[name]
    payload = feed.spec.payload
    dim = start = first(feed.clean(with_lineage(initial, payload, "B")))
    expected = []
    for part in parts:
        source = feed.clean(with_lineage(part, payload, "B"))
        keyed = source.select(dims.trailing_digits_key(feed.id_col).alias(feed.key_col), *source.columns)
        kinds = scd2.scd2_changes(dim, keyed, feed.version_key, feed.tracked).groupBy("change_type").count().collect()
        dim = step(dim, source).persist()
        count = {r["change_type"]: r["count"] for r in kinds}
        expected.append((part.first()["source_file"], *(count.get(k, 0) for k in ("new", "changed", "unchanged")), dim.count(), dim.where("is_current").count()))

    landed = parts[0]
    for part in parts[1:]:
        landed = landed.unionByName(part)
    stored = StoredDimension(spark, str(tmp_path), name)
    # Two files at first; the others in another session, which must skip the first two.
    assert stored.apply(start, landed.where("source_file in ('a', 'b')")) == 2
    again = StoredDimension(spark, str(tmp_path), name)
    assert again.apply(start, landed) == 2 and again.apply(start, landed) == 0
    got = [tuple(r)[1:2] + tuple(r)[3:] for r in again.ledger().orderBy("landed_at", "source_file").collect()]
    assert got == expected
    versions = again.versions().select(*dim.columns)
    assert versions.exceptAll(dim).count() == 0 and dim.exceptAll(versions).count() == 0


def test_a_feed_without_files(spark, tmp_path):
    products = StoredDimension(spark, str(tmp_path), "product")
    initial = dims.dim_product(cleanse.clean_products(with_lineage(landing(spark, "product_master", [{}]), PRODUCT_UPDATES.payload, "B")))
    assert products.apply(initial, landing(spark, "product_master", [{}]).where(F.lit(False))) == 0
    assert products.versions().count() == 1 and products.ledger().count() == 0
