"""Forensic ratios: year-over-year comparisons of each firm-year with the firm's previous row.

"Previous" is the firm's previous kept row by period, even across a gap in
years. All lags share one window specification, so the plan has one shuffle
by entity, one sort and one window node; a firm's history is at most a few
dozen rows, so no window partition grows with the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.expressions import finite_or_null, safe_div
from ledgerlens.operators.oracle_sql import (CFO_SQL_EXPR, CURRENT_PANEL_CTE,
                                             ENRICHED_PANEL_CTE, _finite, q)
from ledgerlens.schema import COMPUTED_RATIOS, PANEL_COLUMNS, PanelSpec

SPEC = PanelSpec()


# Statement items that the ratios are made of, and those compared with the previous row.
RATIO_INPUTS = ("rect", "sale", "invt", "cogs", "ap", "act", "che", "lct", "dlc", "txp",
                "lt", "at", "dp", "ppegt", "ni")
LAGGED_ITEMS = ("rect", "sale", "invt", "cogs", "ap", "act", "che", "lct", "dlc", "txp", "lt", "at")


def _dep_rate() -> Column:
    return safe_div(F.col("dp"), F.col("ppegt"))


def _margin() -> Column:
    return safe_div(F.col("sale") - F.col("cogs"), F.col("sale"))


def _asset_quality() -> Column:
    return safe_div(F.col("at") - F.col("act") - F.col("ppegt"), F.col("at"))


def lagged_terms(columns) -> dict[str, Column]:
    """What a ratio takes from the previous row, by name: lagged items and sub-ratios that the columns allow."""
    have = set(columns)
    terms = {c: F.col(c) for c in LAGGED_ITEMS if c in have}
    derived = {"dep_rate": (_dep_rate, ("dp", "ppegt")), "margin": (_margin, ("sale", "cogs")),
               "asset_quality": (_asset_quality, ("at", "act", "ppegt"))}
    return terms | {k: make() for k, (make, needs) in derived.items() if have.issuperset(needs)}


def with_previous_row(panel: DataFrame, spec: PanelSpec = SPEC) -> DataFrame:
    """Adds prev__x, the firm's previous-row value, for every lagged item and sub-ratio.

    All lags share one window, so Spark plans a single exchange, sort and window.
    """
    w = Window.partitionBy(spec.entity).orderBy(spec.period)
    # A row without a firm key has no previous row.
    return panel.withColumns({
        f"prev__{name}": F.when(F.col(spec.entity).isNotNull(), F.lag(x, 1).over(w))
        for name, x in lagged_terms(panel.columns).items()})


def _prev(name: str) -> Column:
    return F.col(f"prev__{name}")


def cfo_proxy_expr() -> Column:
    """ni - (d act - d che - d lct + d dlc + d txp), with d x = x - previous x."""
    def d(c: str) -> Column:
        return F.col(c) - _prev(c)

    return F.col("ni") - (d("act") - d("che") - d("lct") + d("dlc") + d("txp"))


def ratio_exprs() -> dict[str, Column]:
    """The ten forensic ratios over a panel carrying the prev__ columns, unfolded."""
    c = F.col
    lag = _prev
    dep_rate, margin, asset_quality = _dep_rate(), _margin(), _asset_quality()
    return {
        "receivables_index": safe_div(safe_div(c("rect"), c("sale")),
                                      safe_div(lag("rect"), lag("sale"))),
        "inventory_index": safe_div(safe_div(c("invt"), c("cogs")),
                                    safe_div(lag("invt"), lag("cogs"))),
        "payables_index": safe_div(safe_div(c("ap"), c("cogs")),
                                   safe_div(lag("ap"), lag("cogs"))),
        "accrual_ratio": safe_div(c("ni") - cfo_proxy_expr(), c("at")),
        "soft_assets_ratio": safe_div(c("at") - c("ppegt") - c("che"), c("at")),
        "depreciation_index": safe_div(lag("dep_rate"), dep_rate),
        "gross_margin_index": safe_div(lag("margin"), margin),
        "sales_growth_index": safe_div(c("sale"), lag("sale")),
        "leverage_index": safe_div(safe_div(c("lt"), c("at")),
                                   safe_div(lag("lt"), lag("at"))),
        "asset_quality_index": safe_div(asset_quality, lag("asset_quality")),
    }


def _drop_prev(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith("prev__")])


def add_forensic_ratios(panel: DataFrame, spec: PanelSpec = SPEC) -> DataFrame:
    """The panel plus the ten ratio columns; no row is dropped and nothing is filled.

    Results are computed once, then infinities and NaN are folded into NULL.
    """
    out = with_previous_row(panel, spec).withColumns(ratio_exprs())
    out = out.withColumns({n: finite_or_null(n) for n in COMPUTED_RATIOS})
    return _drop_prev(out)


def add_cfo_proxy(panel: DataFrame, spec: PanelSpec = SPEC) -> DataFrame:
    out = with_previous_row(panel, spec).withColumn("cfo_proxy", cfo_proxy_expr())
    return _drop_prev(out.withColumn("cfo_proxy", finite_or_null("cfo_proxy")))


def enrich(current: DataFrame, spec: PanelSpec = SPEC) -> DataFrame:
    """Enriched panel: the 46 panel columns in file order plus the ten ratios."""
    base = [c for c in PANEL_COLUMNS if c in current.columns]
    return add_forensic_ratios(current.select(*base), spec)


FORENSIC_RATIOS_SQL = f"""WITH {ENRICHED_PANEL_CTE}
SELECT gvkey, fyear, {", ".join(COMPUTED_RATIOS)} FROM enriched"""

CFO_PROXY_SQL = f"""WITH {CURRENT_PANEL_CTE}
SELECT gvkey, fyear, {_finite(CFO_SQL_EXPR)} AS cfo_proxy
FROM current_panel WINDOW w AS (PARTITION BY gvkey ORDER BY fyear)"""

ENRICH_PANEL_SQL = f"""WITH {ENRICHED_PANEL_CTE}
SELECT * FROM enriched"""

PANEL_PREVIEW_SQL = f"""WITH {ENRICHED_PANEL_CTE}
SELECT gvkey, fyear, misstate, {q("at")}, sale, ni, {", ".join(COMPUTED_RATIOS)}
FROM enriched ORDER BY gvkey, fyear LIMIT 5"""

RECEIVABLES_WATCH_SQL = f"""WITH {ENRICHED_PANEL_CTE}
SELECT gvkey, fyear, misstate, p_aaer, rect, sale, receivables_index FROM enriched
WHERE fyear BETWEEN 2003 AND 2008 AND receivables_index IS NOT NULL
ORDER BY receivables_index DESC, gvkey, fyear LIMIT 20"""
