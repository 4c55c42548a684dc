"""Column roles, feature sets and the declared schema of the firm-year delivery."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# The 28 raw statement items in the order of model feature set A (its vector slots).
RAW_ITEMS: tuple[str, ...] = (
    "act", "ap", "at", "ceq", "che", "cogs", "csho", "dlc", "dltis", "dltt",
    "dp", "ib", "invt", "ivao", "ivst", "lct", "lt", "ni", "ppegt", "pstk",
    "re", "rect", "sale", "sstk", "txp", "txt", "xint", "prcc_f",
)

# The 28 raw statement items in the order the vendor file lists them.
STATEMENT_COLUMNS: tuple[str, ...] = (
    "at", "act", "che", "rect", "invt", "ivst", "ivao", "ppegt",
    "lt", "lct", "ap", "dlc", "dltt", "txp",
    "ceq", "pstk", "re",
    "sale", "cogs", "dp", "xint", "txt", "ib", "ni",
    "dltis", "sstk", "csho", "prcc_f",
)

# The 14 ratios and indicators the vendor supplies, in file order.
SUPPLIED_RATIOS: tuple[str, ...] = (
    "soft_assets", "dpi", "dch_wc", "ch_rsst", "dch_rec", "dch_inv", "ch_cs",
    "ch_cm", "ch_roa", "issue", "bm", "reoa", "EBIT", "ch_fcf",
)

# The ten forensic ratios the enrichment computes, in output order.
COMPUTED_RATIOS: tuple[str, ...] = (
    "receivables_index", "inventory_index", "payables_index", "accrual_ratio",
    "soft_assets_ratio", "depreciation_index", "gross_margin_index",
    "sales_growth_index", "leverage_index", "asset_quality_index",
)

# The ten forensic model features: the computed ratios, except that the supplied
# soft_assets and dpi take the place of soft_assets_ratio and depreciation_index.
FORENSIC_FEATURES: tuple[str, ...] = (
    "receivables_index", "inventory_index", "payables_index", "accrual_ratio",
    "soft_assets", "dpi", "gross_margin_index", "sales_growth_index",
    "leverage_index", "asset_quality_index",
)

# Expected shift of each forensic feature in misstated rows.
FORENSIC_DIRECTIONS: dict[str, str] = {
    f: ("ambiguous" if f == "leverage_index" else "up") for f in FORENSIC_FEATURES
}

FEATURE_SETS: dict[str, tuple[str, ...]] = {
    "A": RAW_ITEMS,
    "B": RAW_ITEMS + FORENSIC_FEATURES,
}

AUXILIARY_COLUMNS: tuple[str, ...] = ("gvkey", "fyear", "misstate", "p_aaer")

PANEL_COLUMNS: tuple[str, ...] = AUXILIARY_COLUMNS + STATEMENT_COLUMNS + SUPPLIED_RATIOS

DOUBLE_COLUMNS: tuple[str, ...] = STATEMENT_COLUMNS + SUPPLIED_RATIOS


def firm_years_schema() -> T.StructType:
    """Declared schema of the raw delivery: 46 panel columns plus the delivery time."""
    fields = [
        T.StructField("gvkey", T.LongType(), False),
        T.StructField("fyear", T.IntegerType(), True),
        T.StructField("misstate", T.IntegerType(), True),
        T.StructField("p_aaer", T.StringType(), True),
    ]
    fields += [T.StructField(c, T.DoubleType(), True) for c in DOUBLE_COLUMNS]
    fields.append(T.StructField("loaded_at", T.TimestampType(), True))
    return T.StructType(fields)


def column_role(name: str) -> str:
    """Role of a panel column: auxiliary, raw, derived or other."""
    if name in AUXILIARY_COLUMNS:
        return "auxiliary"
    if name in STATEMENT_COLUMNS:
        return "raw"
    if name in SUPPLIED_RATIOS:
        return "derived"
    return "other"


@dataclass(frozen=True)
class PanelSpec:
    """Names of the key, period, label, release and version columns of a panel."""

    entity: str = "gvkey"
    period: str = "fyear"
    label: str = "misstate"
    release: str = "p_aaer"
    version: str = "loaded_at"

    @property
    def keys(self) -> list[str]:
        return [self.entity, self.period]


@dataclass(frozen=True)
class SplitSpec:
    """Inclusive year cut-offs of the leakage-safe temporal split."""

    train_end: int = 2001
    buffer: int = 2002
    test_start: int = 2003
    test_end: int = 2008


SPLIT_NAMES: tuple[str, ...] = ("train", "buffer", "test", "rest")
