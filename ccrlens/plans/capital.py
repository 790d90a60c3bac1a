"""Capital jobs: rollups, factors, prior-day joins, the five reports and their extracts.

Amounts are summed as exact decimals and turned into doubles only in the final
projection, so partition order never changes a total. Every job reads only
the dates it needs: a movement report scans from the earlier of its start and
prior start, a history report from its history start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ccrlens.config import ReportWindow
from ccrlens.functions import measures as M
from ccrlens.operators import joins as J
from ccrlens.operators import rollups as R
from ccrlens.plans import reports
from ccrlens.plans.context import CDS, OTC, ReportContext
from ccrlens.plans.reports import dbl

# Extract name -> columns after business_date, in the order the pivots expect.
MOVEMENT_EXTRACTS = {
    "mtm": ("asset_class", "counterparty", "mark_to_market"),
    "rwa": ("asset_class", "cva_rwa", "rwa", "counterparty"),
    "ead": ("asset_class", "ead", "ead_change_pct", "ead_class_contrib_pct", "counterparty"),
    "pd": ("asset_class", "pd"),
    "otc_capital": ("asset_class", "counterparty", "capital", "capital_diff"),
    "lgd": ("asset_class", "lgd"),
    "collateral": ("asset_class", "counterparty", "collateral"),
}
CDS_MOVEMENT_EXTRACTS = {"cds_capital": ("asset_class", "counterparty", "capital", "capital_diff")}
HISTORY_EXTRACTS = {"otc_history": ("asset_class", "counterparty", "capital")}
CDS_HISTORY_EXTRACTS = {"cds_history": ("asset_class", "counterparty", "capital")}
DETAIL_EXTRACTS = {"source_system": ("source_system", "counterparty")}


def extract(report: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """A column subset of a report; every row kept, nothing deduplicated."""
    return report.select("business_date", *columns)


# ---------------------------------------------------------------- rollups


def counterparty_rollup(spark: SparkSession, folder: str) -> DataFrame:
    groups = ReportContext.open(spark, folder).scope_data(OTC).groups
    return groups.select(*R.GROUP_KEYS, *[dbl(name) for name, _ in R.ROLLUP_MEASURES])


def prior_rollup(spark: SparkSession, folder: str) -> DataFrame:
    ctx = ReportContext.open(spark, folder)
    window = ctx.window()
    groups = ctx.scope_data(OTC, window.prior_start).groups
    return R.prior_rollup(groups, window.prior_start).select(
        "business_date", "prior_date", "counterparty", "entity", "asset_class",
        dbl("prev_ead"), dbl("prev_rwa"), dbl("prev_cva_rwa"),
    )


def asset_class_ead(spark: SparkSession, folder: str) -> DataFrame:
    groups = ReportContext.open(spark, folder).scope_data(OTC).groups
    return R.asset_class_ead(groups).select("business_date", "asset_class", dbl("class_ead"))


def portfolio_totals(spark: SparkSession, folder: str) -> DataFrame:
    groups = ReportContext.open(spark, folder).scope_data(OTC).groups
    return R.portfolio_totals(groups).select(
        "business_date", dbl("sum_rwa"), dbl("sum_cva_rwa"), dbl("sum_cva_a"), dbl("sum_cva_b")
    )


def div_factor(spark: SparkSession, folder: str) -> DataFrame:
    return ReportContext.open(spark, folder).scope_data(OTC).day_factors


def cds_div_factor(spark: SparkSession, folder: str) -> DataFrame:
    return ReportContext.open(spark, folder).scope_data(CDS).day_factors


def adjusted_rwa_capital(spark: SparkSession, folder: str) -> DataFrame:
    """Adjusted RWA and capital of every OTC group with its same-day factor."""
    data = ReportContext.open(spark, folder).scope_data(OTC).checkpointed(*R.FACTOR_MEASURES)
    rows = J.with_factor(data.groups, data.day_factors)
    adj = M.adjusted_rwa("rwa", "cva_rwa", "div_factor")
    return rows.select(
        *R.GROUP_KEYS, dbl("rwa"), dbl("cva_rwa"), "div_factor",
        adj.alias("adjusted_rwa"), M.capital(adj, data.scope).alias("capital"),
    )


# ---------------------------------------------------------------- prior-day joins


def _otc_movement_data(spark: SparkSession, folder: str, *measures: str) -> tuple[reports.ScopeData, ReportWindow]:
    """The standard window's OTC rollup, computed once with the given measures and shared by all branches."""
    ctx = ReportContext.open(spark, folder)
    window = ctx.window()
    return ctx.movement_data(OTC, window).checkpointed(*measures), window


def join_prior_counterparty(spark: SparkSession, folder: str) -> DataFrame:
    data, window = _otc_movement_data(spark, folder, "ead", *R.FACTOR_MEASURES)
    rows = reports.movement_joins(data, window, class_totals=False, prior_factors=False)
    return rows.select(
        *R.GROUP_KEYS, dbl("ead"), dbl("rwa"), dbl("cva_rwa"), "prior_date", "prior_asset_class",
        dbl("prev_ead"), dbl("prev_rwa"), dbl("prev_cva_rwa"),
    )


def join_prior_class_total(spark: SparkSession, folder: str) -> DataFrame:
    data, window = _otc_movement_data(spark, folder, "ead")
    current = R.from_day(data.groups, window.start)
    rows = J.with_prior_class_total(current, J.prior_class_side(data.groups, window.prior_start))
    return rows.select(*R.GROUP_KEYS, F.col("class_prior_date").alias("prior_date"), dbl("prev_class_ead"))


def join_factor(spark: SparkSession, folder: str) -> DataFrame:
    data, window = _otc_movement_data(spark, folder, *R.FACTOR_MEASURES)
    return J.with_factor(R.from_day(data.groups, window.start), data.day_factors).select(*R.GROUP_KEYS, "div_factor")


def join_prior_factor(spark: SparkSession, folder: str) -> DataFrame:
    data, window = _otc_movement_data(spark, folder, *R.FACTOR_MEASURES)
    current = R.from_day(data.groups, window.start)
    rows = J.with_prior_factor(current, J.prior_factor_side(data.day_factors, window.prior_start))
    return rows.select(*R.GROUP_KEYS, F.col("factor_prior_date").alias("prior_date"), "prev_div_factor")


def ead_change_pct(spark: SparkSession, folder: str) -> DataFrame:
    data, window = _otc_movement_data(spark, folder, "ead", *R.FACTOR_MEASURES)
    rows = reports.movement_joins(data, window, class_totals=False, prior_factors=False)
    return rows.select(
        "business_date", "counterparty", "asset_class", "prior_asset_class", dbl("ead"), dbl("prev_ead"),
        M.ead_change_pct(F.col("ead"), F.col("prev_ead")).alias("ead_change_pct"),
    )


def ead_class_contrib_pct(spark: SparkSession, folder: str) -> DataFrame:
    data, window = _otc_movement_data(spark, folder, "ead", *R.FACTOR_MEASURES)
    rows = reports.movement_joins(data, window, class_totals=True, prior_factors=False)
    return rows.select(
        "business_date", "counterparty", "asset_class", "prior_asset_class", dbl("ead"), dbl("prev_ead"),
        dbl("prev_class_ead"),
        M.ead_class_contrib_pct(F.col("ead"), F.col("prev_ead"), F.col("prev_class_ead")).alias(
            "ead_class_contrib_pct"
        ),
    )


def capital_diff(spark: SparkSession, folder: str) -> DataFrame:
    data, window = _otc_movement_data(spark, folder, "ead", *R.FACTOR_MEASURES)
    rows = reports.movement_joins(data, window, class_totals=False, prior_factors=True)
    adj = M.adjusted_rwa("rwa", "cva_rwa", "div_factor")
    prev_adj = M.adjusted_rwa("prev_rwa", "prev_cva_rwa", "prev_div_factor")
    return rows.select(
        *R.GROUP_KEYS, F.col("prior_asset_class").alias("prev_asset_class"),
        adj.alias("adjusted_rwa"), prev_adj.alias("prev_adjusted_rwa"),
        M.guarded_change(adj, prev_adj).alias("capital_diff"),
    )


# ---------------------------------------------------------------- reports


def movement_report(
    ctx: ReportContext, scope: str, window: ReportWindow, match_asset_class: bool = False, diff_in_capital: bool = False
) -> DataFrame:
    data = ctx.movement_data(scope, window).checkpointed()
    return reports.capital_movement(data, window, match_asset_class, diff_in_capital)


def history_report(ctx: ReportContext, scope: str, window: ReportWindow) -> DataFrame:
    return reports.capital_history(ctx.scope_data(scope, window.history_start).checkpointed(), window)


def otc_capital_movement(spark: SparkSession, folder: str) -> DataFrame:
    ctx = ReportContext.open(spark, folder)
    return movement_report(ctx, OTC, ctx.window())


def cds_capital_movement(spark: SparkSession, folder: str) -> DataFrame:
    ctx = ReportContext.open(spark, folder)
    return movement_report(ctx, CDS, ctx.window())


def otc_movement_matched_class(spark: SparkSession, folder: str) -> DataFrame:
    ctx = ReportContext.open(spark, folder)
    return movement_report(ctx, OTC, ctx.window(), match_asset_class=True)


def cds_movement_matched_class(spark: SparkSession, folder: str) -> DataFrame:
    ctx = ReportContext.open(spark, folder)
    return movement_report(ctx, CDS, ctx.window(), match_asset_class=True)


def otc_movement_scaled_diff(spark: SparkSession, folder: str) -> DataFrame:
    ctx = ReportContext.open(spark, folder)
    return movement_report(ctx, OTC, ctx.window(), diff_in_capital=True)


def otc_movement_late_prior(spark: SparkSession, folder: str) -> DataFrame:
    ctx = ReportContext.open(spark, folder)
    return movement_report(ctx, OTC, ctx.window("late_prior"))


def otc_movement_all_windows(spark: SparkSession, folder: str) -> DataFrame:
    """The OTC movement report of every configured run, tagged by run, as one bag.

    All runs share one rollup, from the earliest date that any of them reads, and one set of prior-day joins.
    """
    ctx = ReportContext.open(spark, folder)
    windows = ctx.settings.windows.values()
    data = ctx.scope_data(OTC, min(w.earliest for w in windows)).checkpointed()
    return reports.capital_movement_per_run(data, windows)


def otc_capital_history(spark: SparkSession, folder: str) -> DataFrame:
    ctx = ReportContext.open(spark, folder)
    return history_report(ctx, OTC, ctx.window())


def cds_capital_history(spark: SparkSession, folder: str) -> DataFrame:
    ctx = ReportContext.open(spark, folder)
    return history_report(ctx, CDS, ctx.window())


def transaction_detail(spark: SparkSession, folder: str) -> DataFrame:
    ctx = ReportContext.open(spark, folder)
    return reports.transaction_detail(ctx.trades(), ctx.window())


# ---------------------------------------------------------------- extracts


def extract_mtm(spark: SparkSession, folder: str) -> DataFrame:
    return extract(otc_capital_movement(spark, folder), MOVEMENT_EXTRACTS["mtm"])


def extract_rwa(spark: SparkSession, folder: str) -> DataFrame:
    return extract(otc_capital_movement(spark, folder), MOVEMENT_EXTRACTS["rwa"])


def extract_ead(spark: SparkSession, folder: str) -> DataFrame:
    return extract(otc_capital_movement(spark, folder), MOVEMENT_EXTRACTS["ead"])


def extract_pd(spark: SparkSession, folder: str) -> DataFrame:
    return extract(otc_capital_movement(spark, folder), MOVEMENT_EXTRACTS["pd"])


def extract_otc_capital(spark: SparkSession, folder: str) -> DataFrame:
    return extract(otc_capital_movement(spark, folder), MOVEMENT_EXTRACTS["otc_capital"])


def extract_lgd(spark: SparkSession, folder: str) -> DataFrame:
    return extract(otc_capital_movement(spark, folder), MOVEMENT_EXTRACTS["lgd"])


def extract_collateral(spark: SparkSession, folder: str) -> DataFrame:
    return extract(otc_capital_movement(spark, folder), MOVEMENT_EXTRACTS["collateral"])


def _capital_per_group(spark: SparkSession, folder: str, scope: str) -> DataFrame:
    """The history extract of one scope, from a rollup of just the measures that capital needs."""
    ctx = ReportContext.open(spark, folder)
    window = ctx.window()
    data = ctx.scope_data(scope, window.history_start).checkpointed(*R.FACTOR_MEASURES)
    return extract(reports.history_rows(data, window), HISTORY_EXTRACTS["otc_history"])


def extract_otc_history(spark: SparkSession, folder: str) -> DataFrame:
    return _capital_per_group(spark, folder, OTC)


def extract_cds_capital(spark: SparkSession, folder: str) -> DataFrame:
    return extract(cds_capital_movement(spark, folder), CDS_MOVEMENT_EXTRACTS["cds_capital"])


def extract_cds_history(spark: SparkSession, folder: str) -> DataFrame:
    return _capital_per_group(spark, folder, CDS)


def extract_source_system(spark: SparkSession, folder: str) -> DataFrame:
    return extract(transaction_detail(spark, folder), DETAIL_EXTRACTS["source_system"])
