"""Every query with reference SQL equals DuckDB's answer over the same raw tables."""

from __future__ import annotations

import os

import pytest

from ledgerlens.plans import oracle
from ledgerlens.plans import queries as q
from tests.conftest import check_against_sql

NAMES = sorted(oracle.reference_sql())


def _folders():
    base = os.environ["TEST_DATA_DIR"]
    out = ["sf0.001"]
    if os.path.isdir(os.path.join(base, "odd")):
        out.append("odd")
    return out


@pytest.mark.parametrize("folder", _folders())
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, name, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    df = getattr(q, name)(spark, base)
    check_against_sql(df, base, oracle.reference_sql()[name])


@pytest.mark.parametrize("name", ["forensic_ratios", "temporal_split", "fit_bounds", "class_box_stats"])
def test_query_matches_reference_sql_at_sf001(spark, sf001, name):
    check_against_sql(getattr(q, name)(spark, sf001), sf001, oracle.reference_sql()[name])
