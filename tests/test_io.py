"""Readers match columns by name and writers round-trip exactly."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from ledgerlens.plans import jobs
from ledgerlens.sources.tables import read_firm_years, table_path, write_table
from tests.conftest import assert_same_rows, rows_of


def test_csv_round_trip_with_shuffled_columns(spark, sf0001):
    raw = read_firm_years(spark, table_path(sf0001, "firm_years"))
    cols = list(reversed(raw.columns))
    out = os.path.join(tempfile.mkdtemp(prefix="ledgerlens-io-"), "delivery_csv")
    write_table(raw.select(*cols), out, fmt="csv")
    back = read_firm_years(spark, out, fmt="csv")
    assert back.columns == raw.columns
    # CSV carries NaN as text; the reader's casts keep it a NaN double.
    assert_same_rows(back, rows_of(raw, raw.columns), raw.columns)


def test_enrich_panel_writes_by_year_and_reloads(spark, sf0001):
    out = os.path.join(tempfile.mkdtemp(prefix="ledgerlens-io-"), "enriched")
    panel = jobs.build_enriched_panel(spark, table_path(sf0001, "firm_years"), out)
    years = sorted(d for d in os.listdir(out) if d.startswith("fyear="))
    assert years and panel.count() == panel.select("gvkey", "fyear").distinct().count()
    assert panel.filter(F.col("fyear") == int(years[0].split("=")[1])).count() > 0
