"""Every query with reference SQL returns what the SQL returns, at sf0.01 and on odd tables."""

from __future__ import annotations

import os

import pytest

from compare import diff
from salesmart.plans import jobs, reports
from salesmart.plans.sql import reference_sql

SQL = reference_sql()
# Jobs that write and re-read whole tables are slower; they run on the odd tables only.
WRITING = {"bronze_batch_load", "bronze_stream_ingest", "stream_dedup_horizon", "export_daily_files"}


def _query(name):
    return getattr(reports, name, None) or getattr(jobs, name)


@pytest.mark.parametrize("name", sorted(n for n in SQL if n not in WRITING))
def test_matches_reference_sql_sf001(spark, sf001, name):
    problem = diff(_query(name)(spark, sf001), SQL[name], sf001)
    assert problem is None, problem


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql_odd(spark, data_dir, name):
    odd = os.path.join(data_dir, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables")
    problem = diff(_query(name)(spark, odd), SQL[name], odd)
    assert problem is None, problem
