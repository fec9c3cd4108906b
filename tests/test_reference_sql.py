"""Every query with reference SQL matches it, on the sf0.01 tables and on the copy with odd rows."""

from __future__ import annotations

import pytest

from taxrisk.jobs import features, investigations, marts, model, reports, views
from taxrisk.plans.reference_sql import REFERENCE_SQL
from tests.compare import assert_same_rows

JOB_MODULES = (marts, features, model, reports, views, investigations)
# The incremental job replays arrivals; its own test drives it.
NAMES = sorted(n for n in REFERENCE_SQL if n != "invoice_features_incremental")


def job(name):
    for module in JOB_MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, sf001, name):
    assert_same_rows(job(name)(spark, sf001), REFERENCE_SQL[name], sf001)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    assert_same_rows(job(name)(spark, odd_dir), REFERENCE_SQL[name], odd_dir)
