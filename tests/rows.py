"""Small landing frames built by the tests; all values are made up for the tests."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from salesmart.sources.landing import LANDING_SPECS

T0 = _dt.datetime(2024, 1, 1, 2, 0)

LINE = {
    "transaction_id": "T1", "order_id": "SO1", "transaction_date": "2024-03-01",
    "customer_id": "C10001", "product_id": "P1001", "quantity": "2", "unit_price": "10.00",
    "discount": "0.00", "tax": "1.00", "gross_amount": "20.00", "net_amount": "21.00",
    "currency": "USD", "region_id": "R01", "sales_rep_id": "SR001",
    "transaction_status": "Completed", "source_system": "ERP",
}
CUSTOMER = {
    "customer_id": "C10001", "customer_name": "Acme Test Co", "customer_type": "Direct",
    "customer_segment": "Strategic", "country": "Landia", "state": "AA", "city": "Town",
    "region": "R01", "industry": "Retail", "sales_rep_id": "SR001", "customer_status": "Active",
    "created_date": "2023-01-01", "updated_date": "2023-01-02",
}
PRODUCT = {
    "product_id": "P1001", "product_name": "Widget", "product_category": "Tools",
    "product_subcategory": "Hand", "brand": "Brandy", "unit_price": "10.00", "cost": "6.00",
    "product_status": "Active", "effective_date": "2023-01-01", "updated_date": "2023-01-01",
}


def landing(spark: SparkSession, name: str, rows: list[dict], file: str = "f.csv",
            landed: _dt.datetime = T0) -> DataFrame:
    """Landing rows of dataset `name`: each row overrides a default; lineage may be per row."""
    spec = LANDING_SPECS[name]
    base = {"sales_transactions": LINE, "customer_master": CUSTOMER, "customer_updates": CUSTOMER,
            "product_master": PRODUCT}.get(name, {})
    data = []
    for r in rows:
        full = {**base, **r}
        data.append(tuple(full.get(c) for c in spec.payload)
                    + (full.get("source_file", file), full.get("landed_at", landed)))
    return spark.createDataFrame(data, spec.landing_schema)
