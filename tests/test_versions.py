"""Point-in-time ratios and restatements on invented deliveries, against plain loops over all versions."""

import datetime
import math
import random

import pytest

from ledgerlens.operators import ratios, versions
from ledgerlens.plans import queries as q
from ledgerlens.schema import COMPUTED_RATIOS, DOUBLE_COLUMNS, firm_years_schema
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def rows():
    """Firm-years delivered late, restated, twice at one time with others, and repeated; zeros, NaN and infinities occur."""
    pick = random.Random(6)
    value = lambda: pick.choice([None, 0.0, float("nan"), float("inf"), 1.5, 2.0, 3.25, 4.0, 7.0])
    found = []
    for firm in range(1, 40):
        for year in pick.sample(range(1990, 1998), pick.randint(1, 6)):
            for day in pick.sample(range(1, 12), pick.randint(1, 4)):
                row = {c: value() for c in DOUBLE_COLUMNS} if day % 3 or not found else {c: found[-1][c] for c in DOUBLE_COLUMNS}
                row |= {"gvkey": firm, "fyear": year, "misstate": pick.randint(0, 1), "p_aaer": None, "loaded_at": datetime.datetime(2000, 1, day)}
                found += [row] * pick.choice([1, 1, 2])
    pick.shuffle(found)
    return found


def plain(x):
    return None if x is None or math.isnan(x) else x


def test_ratios_use_only_what_was_delivered(spark, rows):
    known = {(r["gvkey"], r["fyear"], r["loaded_at"]): r for r in rows}
    pairs = []
    for k, ((firm, year, at), row) in enumerate(known.items()):
        earlier = [v for (f, y, t), v in known.items() if f == firm and y < year and t <= at]
        before = max(earlier, key=lambda v: (v["fyear"], v["loaded_at"]), default=None)
        # the pair becomes a firm of its own with two years, so the plain ratios apply
        pairs += [{**row, "gvkey": k, "fyear": 2}] + ([{**before, "gvkey": k, "fyear": 1}] if before else [])
        known[firm, year, at] = row | {"prev": before and before["fyear"]}
    current = ratios.enrich(versions.normalize_missing(spark.createDataFrame(pairs, firm_years_schema())).drop("loaded_at"))
    want = {r.gvkey: tuple(r[c] for c in COMPUTED_RATIOS) for r in current.filter("fyear = 2").collect()}
    found = versions.point_in_time_ratios(spark.createDataFrame(rows, firm_years_schema()).repartition(5))
    assert found.columns == ["gvkey", "fyear", "loaded_at", "misstate", "prev_fyear", *COMPUTED_RATIOS]
    found = {(r.gvkey, r.fyear, r.loaded_at): r for r in found.collect()}
    assert found.keys() == known.keys()
    for k, (key, row) in enumerate(known.items()):
        assert found[key].prev_fyear == row["prev"] and found[key].misstate == row["misstate"]
        assert tuple(found[key][c] for c in COMPUTED_RATIOS) == pytest.approx(want[k], nan_ok=True)


def test_later_deliveries_change_no_row(spark, rows):
    cut = datetime.datetime(2000, 1, 7)
    whole = versions.point_in_time_ratios(spark.createDataFrame(rows, firm_years_schema())).filter(f"loaded_at <= '{cut}'")
    early = versions.point_in_time_ratios(spark.createDataFrame([r for r in rows if r["loaded_at"] <= cut], firm_years_schema()))
    assert sorted(whole.collect(), key=str) == sorted(early.collect(), key=str)


def test_current_ratios_are_those_of_the_last_delivery(spark):
    """Where every firm-year of a firm was delivered before its newest version, both ways agree."""
    folder = data_dir("sf0.001")
    now = {(r.gvkey, r.fyear): r for r in q.forensic_ratios(spark, folder).collect()}
    last: dict = {}
    for r in q.point_in_time_ratios(spark, folder).collect():
        last[r.gvkey] = max(last.get(r.gvkey, r), r, key=lambda x: x.loaded_at)
    for r in last.values():
        assert all(r[c] == pytest.approx(now[r.gvkey, r.fyear][c]) for c in COMPUTED_RATIOS)


def test_restatements_list_changed_items(spark, rows):
    known = {(r["gvkey"], r["fyear"], r["loaded_at"]): r for r in rows}
    want = set()
    for (firm, year, at), row in known.items():
        earlier = [v for (f, y, t), v in known.items() if (f, y) == (firm, year) and t < at]
        if earlier:
            before = max(earlier, key=lambda v: v["loaded_at"])
            for c in ("misstate", *DOUBLE_COLUMNS):
                old, new = plain(before[c]), plain(row[c])
                if old != new:
                    fine = None not in (old, new) and math.isfinite(old) and math.isfinite(new) and old
                    want.add((firm, year, at, c, old, new, (new - old) / abs(old) if fine else None))
    found = versions.restatement_changes(spark.createDataFrame(rows, firm_years_schema()).repartition(3))
    assert found.columns == ["gvkey", "fyear", "loaded_at", "item", "old_value", "new_value", "rel_change"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(want, key=str)
    assert versions.restatement_changes(spark.createDataFrame([], firm_years_schema())).count() == 0
