"""The DuckDB reference SQL of every query whose result SQL can state, by query name."""

from __future__ import annotations

from ledgerlens.operators import cleaning, panel, profiling, ratios, screening, split
from ledgerlens.schema import FEATURE_SETS


def reference_sql() -> dict[str, str]:
    feats = list(FEATURE_SETS["B"])
    return {
        "merge_restatements": panel.MERGE_RESTATEMENTS_SQL,
        "forensic_ratios": ratios.FORENSIC_RATIOS_SQL,
        "cfo_proxy": ratios.CFO_PROXY_SQL,
        "panel_preview": ratios.PANEL_PREVIEW_SQL,
        "receivables_watch": ratios.RECEIVABLES_WATCH_SQL,
        "assign_split": split.ASSIGN_SPLIT_SQL,
        "split_summary": split.SPLIT_SUMMARY_SQL,
        "positive_firms": split.POSITIVE_FIRMS_SQL,
        "serial_overlap": split.SERIAL_OVERLAP_SQL,
        "temporal_split": split.TEMPORAL_SPLIT_SQL,
        "reset_impact": split.RESET_IMPACT_SQL,
        "split_audit": split.SPLIT_AUDIT_SQL,
        "panel_overview": profiling.PANEL_OVERVIEW_SQL,
        "class_balance": profiling.CLASS_BALANCE_SQL,
        "prevalence_by_year": profiling.PREVALENCE_BY_YEAR_SQL,
        "year_coverage": profiling.YEAR_COVERAGE_SQL,
        "top_years": profiling.TOP_YEARS_SQL,
        "peak_years": profiling.PEAK_YEARS_SQL,
        "offender_years": profiling.OFFENDER_YEARS_SQL,
        "offender_histogram": profiling.OFFENDER_HISTOGRAM_SQL,
        "offender_summary": profiling.OFFENDER_SUMMARY_SQL,
        "missingness": profiling.MISSINGNESS_SQL,
        "missingness_summary": profiling.MISSINGNESS_SUMMARY_SQL,
        "lag_coverage": profiling.LAG_COVERAGE_SQL,
        "magnitude_extremes": profiling.MAGNITUDE_EXTREMES_SQL,
        "describe_features": profiling.DESCRIBE_FEATURES_SQL,
        "fit_bounds": cleaning.fit_bounds_sql(feats),
        "fit_medians": cleaning.fit_medians_sql(feats),
        "outlier_counts": cleaning.outlier_counts_sql(feats),
        "imputed_counts": cleaning.imputed_counts_sql(feats),
        "ratio_correlations": screening.ratio_correlations_sql(),
        "log_box_stats": screening.log_box_stats_sql(),
        "class_box_stats": screening.class_box_stats_sql(),
    }
