"""Business parameters and their defaults.

Every operator takes these as keyword arguments; the values here are only the
defaults a caller gets when it passes nothing.
"""

from __future__ import annotations

import datetime as _dt

# The reporting date used when a caller does not give one.
AS_OF = _dt.date(2026, 6, 15)

# Lifetime revenue above HIGH is "High Value", above LOW "Medium Value".
SEGMENT_HIGH = 100_000
SEGMENT_LOW = 25_000

# Budgeted revenue per calendar day, in USD.
DAILY_BUDGET = 60_000

# Calendar dimension range and the first month of the fiscal year (April).
CALENDAR_START = _dt.date(2024, 1, 1)
CALENDAR_END = _dt.date(2027, 12, 31)
FISCAL_START_MONTH = 4

# Reconciliation tolerance in source-currency units.
RECONCILIATION_TOLERANCE = 0.01

# Report sizes and windows.
TOP_N = 10
PARETO_FRACTION = 0.2
AT_RISK_DAYS = 180
MOVE_SINCE = _dt.date(2025, 1, 1)

# Batch ids for the first load and the customer change feed.
FIRST_BATCH = "B1"
UPDATE_BATCH = "B2"

# Value of the `_source_system` lineage column.
SOURCE_SYSTEM = "ERP"

# Transaction currencies accepted by the domain rule.
VALID_CURRENCIES = ("USD", "EUR", "GBP", "CAD", "INR", "MXN")

# Normalised line statuses accepted by the domain rule, and raw synonyms.
VALID_STATUSES = ("COMPLETED", "RETURNED")
STATUS_SYNONYMS = {"SHIPPED": "COMPLETED"}

# How normalised statuses are shown once a line is valid.
STATUS_LABELS = {"COMPLETED": "Completed", "RETURNED": "Returned"}
