"""Shared building blocks of the DuckDB reference SQL kept beside each query.

The reference SQL states what a query returns over the raw tables registered
as views under their own names. Tests run it in DuckDB and compare.
"""

from __future__ import annotations

from ledgerlens.schema import (COMPUTED_RATIOS, DOUBLE_COLUMNS, PANEL_COLUMNS,
                               STATEMENT_COLUMNS, SUPPLIED_RATIOS)


def q(name: str) -> str:
    """Quotes an identifier for DuckDB ("at" is a keyword there)."""
    return '"' + name + '"'


def _nan_null(c: str) -> str:
    return f"CASE WHEN isnan({q(c)}) THEN NULL ELSE {q(c)} END AS {q(c)}"


_PANEL_SELECT = ", ".join(
    [q(c) for c in ("gvkey", "fyear", "misstate", "p_aaer")]
    + [_nan_null(c) for c in DOUBLE_COLUMNS] + ["loaded_at"])

# The current panel: latest delivered version per firm-year, NaN as NULL.
CURRENT_PANEL_CTE = f"""
versions AS (
  SELECT gvkey, fyear, count(DISTINCT loaded_at) AS n_versions
  FROM firm_years GROUP BY gvkey, fyear
),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY gvkey, fyear ORDER BY loaded_at DESC) AS rn__
    FROM firm_years) WHERE rn__ = 1
),
current_panel AS (
  SELECT {_PANEL_SELECT} FROM latest
)"""


def _ratio(a: str, b: str) -> str:
    return f"(({a}) / NULLIF({b}, 0))"


def _lag(x: str) -> str:
    return f"lag({x}) OVER w"


def _finite(x: str) -> str:
    return f"CASE WHEN isfinite({x}) THEN {x} END"


_d = {c: f"({q(c)} - {_lag(q(c))})" for c in ("act", "che", "lct", "dlc", "txp")}
CFO_SQL_EXPR = f'({q("ni")} - ({_d["act"]} - {_d["che"]} - {_d["lct"]} + {_d["dlc"]} + {_d["txp"]}))'
_r = _ratio('"dp"', '"ppegt"')
_m = _ratio('"sale" - "cogs"', '"sale"')
_qa = _ratio('"at" - "act" - "ppegt"', '"at"')

RATIO_SQL_EXPRS = {
    "receivables_index": _ratio(_ratio('"rect"', '"sale"'), _ratio(_lag('"rect"'), _lag('"sale"'))),
    "inventory_index": _ratio(_ratio('"invt"', '"cogs"'), _ratio(_lag('"invt"'), _lag('"cogs"'))),
    "payables_index": _ratio(_ratio('"ap"', '"cogs"'), _ratio(_lag('"ap"'), _lag('"cogs"'))),
    "accrual_ratio": _ratio(f'"ni" - {CFO_SQL_EXPR}', '"at"'),
    "soft_assets_ratio": _ratio('"at" - "ppegt" - "che"', '"at"'),
    "depreciation_index": _ratio(_lag(_r), _r),
    "gross_margin_index": _ratio(_lag(_m), _m),
    "sales_growth_index": _ratio('"sale"', _lag('"sale"')),
    "leverage_index": _ratio(_ratio('"lt"', '"at"'), _ratio(_lag('"lt"'), _lag('"at"'))),
    "asset_quality_index": _ratio(_qa, _lag(_qa)),
}

_RATIO_SELECT = ", ".join(f"{_finite(RATIO_SQL_EXPRS[c])} AS {c}" for c in COMPUTED_RATIOS)

# The enriched panel: the current panel plus the ten forensic ratios.
ENRICHED_PANEL_CTE = CURRENT_PANEL_CTE + f""",
enriched AS (
  SELECT {", ".join(q(c) for c in PANEL_COLUMNS)}, {_RATIO_SELECT}
  FROM current_panel
  WINDOW w AS (PARTITION BY gvkey ORDER BY fyear)
)"""

# The split of the enriched panel with the default cut-offs, labels before and after the reset.
SPLIT_CTE = ENRICHED_PANEL_CTE + """,
assigned AS (
  SELECT *, CASE WHEN fyear <= 2001 THEN 'train' WHEN fyear = 2002 THEN 'buffer'
                 WHEN fyear BETWEEN 2003 AND 2008 THEN 'test' ELSE 'rest' END AS split
  FROM enriched
),
test_pos_firms AS (
  SELECT DISTINCT gvkey FROM assigned WHERE split = 'test' AND misstate = 1
),
split_rows AS (
  SELECT a.* EXCLUDE (misstate), a.misstate AS raw_misstate,
         CASE WHEN a.split = 'train' AND a.misstate = 1 AND t.gvkey IS NOT NULL THEN 0
              ELSE a.misstate END AS misstate,
         (a.split = 'train' AND a.misstate = 1 AND t.gvkey IS NOT NULL) AS was_reset
  FROM assigned a LEFT JOIN test_pos_firms t ON a.gvkey = t.gvkey
  WHERE a.split IN ('train', 'test')
)"""

__all__ = ["q", "CURRENT_PANEL_CTE", "ENRICHED_PANEL_CTE", "SPLIT_CTE", "STATEMENT_COLUMNS",
           "SUPPLIED_RATIOS", "RATIO_SQL_EXPRS", "CFO_SQL_EXPR"]
