"""Named jobs: each reads the raw extracts in ``data_dir`` and returns one result.

Every job has the signature ``(spark, data_dir) -> DataFrame`` and uses the
default parameters of its operator; call the operator directly for others.
"""

from __future__ import annotations

import datetime as dt
import functools
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import (
    cleaning, customers, discounts, measures, products, profiling, regions, returns, sales, targets, validation, whatif,
)
from ..operators import model as mdl
from ..operators.model import FACT_LINE_COLUMNS, StarModel
from ..session import shared_dir
from ..sources.raw import ORDER_BUSINESS_COLUMNS, RawTables
from . import changes, report
from .analysis import load_model, register_views, table_sizes
from .build import star_schema
from .monthly import MonthlyStore
from .user_copies import write_user_extracts

YEAR_END_CLOSE = dt.date(2025, 2, 1)  # extracts loaded from this day on came after the books of 2024 were closed


def on_model(operator: Callable[[StarModel], DataFrame]) -> Callable[[SparkSession, str], DataFrame]:
    """The job that applies ``operator`` with its defaults to the model of a data folder."""

    @functools.wraps(operator)
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return operator(load_model(spark, data_dir))

    return job


# Sales performance

sales_kpis = on_model(sales.sales_kpis)
monthly_yoy = on_model(sales.monthly_yoy)
period_growth = on_model(sales.period_growth)
rebased_index = on_model(sales.rebased_index)
profit_bridge = on_model(sales.profit_bridge)
margin_mix_rate = on_model(sales.margin_mix_rate)
profit_change_contribution = on_model(sales.profit_change_contribution)
seasonality = on_model(sales.seasonality)
order_value_stats = on_model(sales.order_value_stats)
order_value_median_approx = on_model(sales.order_value_median_approx)
monthly_moving_average = on_model(sales.monthly_moving_average)

# Products

category_performance = on_model(products.category_performance)
top_products = on_model(products.top_products)
loss_making_products = on_model(products.loss_making_products)
loss_making_summary = on_model(products.loss_making_summary)
category_trend = on_model(products.category_trend)
margin_excluding = on_model(products.margin_excluding)
margin_by_year = on_model(products.margin_by_year)
revenue_margin_quadrants = on_model(products.revenue_margin_quadrants)
high_revenue_low_margin = on_model(products.high_revenue_low_margin)
chronic_underperformers = on_model(products.chronic_underperformers)
pareto_threshold = on_model(products.pareto_threshold)
pareto_curve = on_model(products.pareto_curve)

# Discounts

discount_trend = on_model(discounts.discount_trend)
discount_band_margin = on_model(discounts.discount_band_margin)
deep_discount_cost = on_model(discounts.deep_discount_cost)
deep_discount_by_year = on_model(discounts.deep_discount_by_year)
discount_tiers = on_model(discounts.discount_tiers)
discount_margin_grid = on_model(discounts.discount_margin_grid)
margin_sign_flips = on_model(discounts.margin_sign_flips)
negative_band_summary = on_model(discounts.negative_band_summary)
margin_by_discount_band = on_model(discounts.margin_by_discount_band)

# Discount-cap what-if

cap_exposure = on_model(whatif.cap_exposure)
cap_bounds = on_model(whatif.cap_bounds)
cap_sensitivity = on_model(whatif.cap_sensitivity)
cap_breakeven_survival = on_model(whatif.cap_breakeven_survival)
breakeven_caps = on_model(whatif.breakeven_caps)
subcategory_cap_bounds = on_model(whatif.subcategory_cap_bounds)
compare_cap_policies = on_model(whatif.compare_cap_policies)
full_price_erosion = on_model(whatif.full_price_erosion)
full_price_margin_by_region = on_model(whatif.full_price_margin_by_region)
margin_recovery_by_subcategory = on_model(whatif.margin_recovery_by_subcategory)

# Customers

top_customers = on_model(customers.top_customers)
customer_concentration = on_model(customers.customer_concentration)
repeat_rate = on_model(customers.repeat_rate)
cohort_retention = on_model(customers.cohort_retention)
acquisition_windows = on_model(customers.acquisition_windows)
cohort_quality = on_model(customers.cohort_quality)
customer_rfm = on_model(customers.customer_rfm)
rfm_segments = on_model(customers.rfm_segments)
win_back_list = on_model(customers.win_back_list)
at_risk_value = on_model(customers.at_risk_value)
customer_activity = on_model(customers.customer_activity)
order_frequency = on_model(customers.order_frequency)
repeat_customers_by_year = on_model(customers.repeat_customers_by_year)
new_customers_by_month = on_model(customers.new_customers_by_month)

# Regions

region_scorecard = on_model(regions.region_scorecard)
region_growth = on_model(regions.region_growth)
top_states = on_model(regions.top_states)
loss_making_states = on_model(regions.loss_making_states)
region_share_gap = on_model(regions.region_share_gap)
region_vs_company = on_model(regions.region_vs_company)
region_profit_contribution = on_model(regions.region_profit_contribution)
mix_adjusted_margin = on_model(regions.mix_adjusted_margin)
region_cagr = on_model(regions.region_cagr)
share_of_total_by_subcategory = on_model(regions.share_of_total_by_subcategory)

# Returns

return_summary = on_model(returns.return_summary)
gross_to_net = on_model(returns.gross_to_net)
return_rate_trend = on_model(returns.return_rate_trend)
return_rate_by = on_model(returns.return_rate_by)
top_returned_products = on_model(returns.top_returned_products)
returned_profit_by_year = on_model(returns.returned_profit_by_year)
returned_vs_kept = on_model(returns.returned_vs_kept)
return_rank_overlap = on_model(returns.return_rank_overlap)

# Targets

target_vs_actual = on_model(targets.target_vs_actual)
target_attainment = on_model(targets.target_attainment)
target_year = on_model(targets.target_year)
target_completeness = on_model(targets.target_completeness)
target_plausibility = on_model(targets.target_plausibility)


def target_unit_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return targets.target_unit_repairs(star_schema(spark, data_dir).fact_target)


target_measures_by_region = on_model(targets.target_measures_by_region)

# Report measures

headline_kpis = on_model(measures.headline_kpis)
time_intelligence_by_month = on_model(measures.time_intelligence_by_month)
product_name_revenue_rank = on_model(measures.product_name_revenue_rank)


def evaluate_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product page's matrix: every base and ratio measure by category and
    sub-category for the latest calendar year, with recomputed subtotals."""
    m = load_model(spark, data_dir)
    names = measures.BASE + measures.RATIOS + ["Repeat Customers", "Repeat Rate %", "Revenue LY", "Revenue YoY %",
                                               "% of Total Revenue", "Margin % vs Company"]
    return measures.evaluate(m, names, ["category", "sub_category"], {"year": [m.end.year]}, subtotals=True)


def board_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    m = load_model(spark, data_dir)
    at_risk = customers.customer_rfm(m).where(F.col("rfm_segment") == customers.AT_RISK)
    return whatif.board_decisions(m, at_risk)


profit_gap_waterfall = on_model(sales.profit_gap_waterfall)


def restated_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines arrive when their earliest copy is loaded."""
    copies = RawTables.load(spark, data_dir).order_lines.groupBy(*ORDER_BUSINESS_COLUMNS).agg(F.min("loaded_at").alias("arrived"))
    clean = cleaning.classify_order_lines(copies).where("reject_reason IS NULL").selectExpr(*cleaning.clean_columns_sql(), "arrived")
    return sales.restated_months(clean, mdl.DEFAULT_START, mdl.DEFAULT_END)


def model_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the model's views; returns each with its row count."""
    names = register_views(star_schema(spark, data_dir))
    return spark.sql(" UNION ALL ".join(f"SELECT '{n}' AS view_name, count(*) AS rows FROM {n}" for n in names))


def model_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What extracts loaded since the year-end close changed in the model."""
    return changes.model_changes(star_schema(spark, data_dir), YEAR_END_CLOSE)


def model_table_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return table_sizes(star_schema(spark, data_dir))


def user_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every report user's copy of the model; returns the lines of all copies."""
    folder = f"{shared_dir(spark)}/user-extracts-{uuid.uuid4().hex}"
    return write_user_extracts(star_schema(spark, data_dir), RawTables.load(spark, data_dir).user_regions, folder)["lines"]


product_detail = on_model(measures.product_detail)

# Cleaning, quarantine and the keyed model


def monthly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every month of the order extracts into a store of its own; returns the load log."""
    store = MonthlyStore(spark, f"{shared_dir(spark)}/monthly-{uuid.uuid4().hex}")
    return store.load(RawTables.load(spark, data_dir).order_lines).drop("load")


def _raw(spark: SparkSession, data_dir: str) -> RawTables:
    return RawTables.load(spark, data_dir)


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, write and check the whole star schema, replacing every stored table; returns the
    stored line fact."""
    return star_schema(spark, data_dir, rebuild=True).build().fact_order_line.select(*FACT_LINE_COLUMNS)


def clean_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean lines; the rejected ones are stored in the quarantine in the same run."""
    schema = star_schema(spark, data_dir)
    schema.store("rejected", "orders_clean")
    return schema.orders_clean


def rejected_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return star_schema(spark, data_dir).rejected


def reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    b = star_schema(spark, data_dir)
    return cleaning.reject_summary(b.rejected, b.staged)


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    b = star_schema(spark, data_dir)
    return cleaning.cleaning_audit(b.staged, b.parsed, b.rejected, b.returns_clean)


def clean_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return star_schema(spark, data_dir).returns_clean


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return star_schema(spark, data_dir).dim_customer


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return star_schema(spark, data_dir).dim_product


def dim_product_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    b = star_schema(spark, data_dir)
    return mdl.dim_product_latest(b.orders_clean)


def dim_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    return star_schema(spark, data_dir).dim_geography


def fact_return(spark: SparkSession, data_dir: str) -> DataFrame:
    return star_schema(spark, data_dir).fact_return


def fact_target(spark: SparkSession, data_dir: str) -> DataFrame:
    return star_schema(spark, data_dir).fact_target


def unmapped_region_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    return mdl.unmapped_region_spellings(raw.targets, raw.crosswalk)


# Validation


def key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.key_check(star_schema(spark, data_dir))


def foreign_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.foreign_key_check(star_schema(spark, data_dir))


def calendar_check(spark: SparkSession, data_dir: str) -> DataFrame:
    b = star_schema(spark, data_dir)
    return validation.calendar_check(b.dim_date, b.orders_clean)


def reconcile_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.reconcile_model(star_schema(spark, data_dir))


def control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    b = star_schema(spark, data_dir)
    return validation.control_totals(b.fact_order_line, b.fact_return)


def fanout_check(spark: SparkSession, data_dir: str) -> DataFrame:
    b = star_schema(spark, data_dir)
    return validation.fanout_check(b.fact_order_line, b.returns_clean, b.fact_return)


def gate_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.gate_values(star_schema(spark, data_dir))


def additivity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    b = star_schema(spark, data_dir)
    return validation.additivity_check(b.fact_order_line, b.dim_geography, b.dim_product)


# Profiling of the raw extracts


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    r = _raw(spark, data_dir)
    return profiling.table_shape(r.order_lines, r.returns, r.targets)


def grain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    r = _raw(spark, data_dir)
    return profiling.grain_check(r.order_lines, r.returns, r.targets)


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.duplicate_keys(_raw(spark, data_dir).order_lines)


def duplicate_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.duplicate_versions(_raw(spark, data_dir).order_lines)


def duplicate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.duplicate_summary(duplicate_versions(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.column_profile(_raw(spark, data_dir).order_lines)


def text_hygiene(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.text_hygiene(_raw(spark, data_dir).order_lines)


def text_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    r = _raw(spark, data_dir)
    return profiling.text_variants(r.order_lines, r.targets)


def pattern_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    r = _raw(spark, data_dir)
    return profiling.pattern_violations(r.order_lines, r.targets)


def invalid_values(spark: SparkSession, data_dir: str) -> DataFrame:
    r = _raw(spark, data_dir)
    return profiling.invalid_values(r.order_lines, r.targets)


def range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.range_violations(_raw(spark, data_dir).order_lines)


def date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.date_range(_raw(spark, data_dir).order_lines)


def date_order_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.date_order_violations(_raw(spark, data_dir).order_lines)


def dependency_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.dependency_violations(_raw(spark, data_dir).order_lines)


def orphan_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    r = _raw(spark, data_dir)
    return profiling.orphan_returns(r.returns, r.order_lines)


def padded_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.padded_identifiers(_raw(spark, data_dir).order_lines)


def placeholder_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.placeholder_values(_raw(spark, data_dir).order_lines)


def defect_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.defect_sweep(_raw(spark, data_dir).order_lines)


def target_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return targets.target_file_audit(_raw(spark, data_dir).targets)


def target_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    r = _raw(spark, data_dir)
    return targets.target_spellings(r.targets, r.crosswalk)


# Report


def role_filtered_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.role_filtered_scorecard(load_model(spark, data_dir), _raw(spark, data_dir).user_regions)


def report_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the stored model up to date and compute the data behind every visual of the
    four report pages (see ``plans.report``)."""
    return report.refresh(spark, load_model(spark, data_dir), _raw(spark, data_dir).user_regions)


profit_change_by_month = on_model(sales.profit_change_by_month)
margin_mix_rate_total = on_model(sales.margin_mix_rate_total)
quarterly_growth = on_model(sales.quarterly_growth)
mix_adjusted_margin_by_year = on_model(regions.mix_adjusted_margin_by_year)


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    return profiling.value_counts({"raw_order_lines": raw.order_lines, "raw_returns": raw.returns, "raw_targets": raw.targets})
