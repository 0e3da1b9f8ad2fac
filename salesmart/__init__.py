"""salesmart: a Spark-native sales warehouse.

Raw order-system exports land as text; salesmart carries them through three layers:

* Bronze: every landed payload once, as received, with lineage and a record hash.
* Silver: typed, normalised, validated against quality rules, deduplicated, in USD.
* Gold: Type-2 customer and product dimensions, a point-in-time sales fact, marts
  and the revenue and customer reports built on them.

Every operator is a function from DataFrames to a DataFrame, so Catalyst plans
each report end to end; only the writers in :mod:`salesmart.sources` and
:mod:`salesmart.streaming` touch storage.
"""

__version__ = "0.1.0"
