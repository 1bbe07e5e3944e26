"""Small cases worked by hand: missing regions, last year's figures, targets and roles.

All rows are made up for the test.
"""

import dataclasses
import datetime as dt
import os
from decimal import Decimal

from handmade import line, model, one
from test_cleaning import raw_row, reasons

from tillwise.operators import customers, measures, regions, sales

YEARS = [dt.date(y, 3, 5) for y in (2021, 2022, 2023, 2024)]
TARGETS = "region string, year int, revenue_target decimal(16,2)"


def with_targets(spark, m, rows):
    rows = [(region, year, Decimal(target)) for region, year, target in rows]
    return dataclasses.replace(m, targets=spark.createDataFrame(rows, TARGETS))


def test_number_too_large_for_a_rate_is_out_of_range(spark):
    got = reasons(spark, [raw_row("1", discount="100"), raw_row("2", discount="1.5"), raw_row("3", discount="ten")])
    assert got == {"1": "discount_out_of_range", "2": "discount_out_of_range", "3": "unparseable_value"}


def test_seeing_every_region_includes_lines_without_one(spark):
    m = with_targets(spark, model(spark, [
        line("A", "c1", 100, 0, 10, region=None), line("A", "c1", 50, 0, 5, region="West"), line("B", "c1", 300, 0, 90, region="East"),
    ], ["A"]), [("West", 2024, 70), ("North", 2024, 30)])
    users = spark.createDataFrame(
        [("all", "Commercial", None, True), ("west", "Regional Manager", "West", False), ("none", "Restricted", "Nowhere", False)],
        "user_name string, role_name string, region string, sees_customer_names boolean",
    )
    got = {r["user_name"]: r for r in measures.role_filtered_scorecard(m, users).collect()}
    assert (got["all"]["lines"], got["all"]["orders"], float(got["all"]["revenue"]), float(got["all"]["target_total"])) == (3, 2, 450.0, 100.0)
    assert got["all"]["returned_orders"] == 1
    assert (got["west"]["lines"], got["west"]["orders"], float(got["west"]["revenue"])) == (1, 1, 50.0)
    assert (got["none"]["lines"], got["none"]["orders"], got["none"]["revenue"]) == (0, 0, None)


def test_exposure_is_not_rounded_before_dividing(spark):
    # 1,000 orders over 310 days: 1000 * 30.44 / 310 = 98.194, with months rounded first 98.193
    rows = [line(f"O{i}", "c1", 1, 0, 0, date=dt.date(2024, 2, 25)) for i in range(1000)]
    assert one(customers.cohort_quality(model(spark, rows)))["orders_per_month_exposed"] == 98.194


def test_last_year_without_a_year_in_the_question(spark):
    m = model(spark, [line(f"O{d.year}", "c1", 100 * i, 0, 10, date=d) for i, d in enumerate(YEARS, 1)])
    r = one(measures.evaluate(m, ["Revenue", "Revenue LY", "Revenue YoY"]))
    assert (r["Revenue"], r["Revenue LY"], r["Revenue YoY"]) == (1000.0, 600.0, 400.0)


def test_cells_with_sales_only_last_year_stay(spark):
    m = model(spark, [line("A", "c1", 100, 0, 10, date=YEARS[2], region="East"), line("B", "c1", 300, 0, 90, date=YEARS[3])])
    got = {r["region"]: r for r in measures.evaluate(m, ["Revenue", "Revenue LY"], ["region"], {"year": [2024]}).collect()}
    assert got["East"]["Revenue"] is None and float(got["East"]["Revenue LY"]) == 100.0


def test_product_filter_leaves_the_target_alone(spark):
    m = model(spark, [line("A", "c1", 100, 0, 10), line("B", "c1", 300, 0, 90, date=YEARS[2], sub_category="Tables", product="P-2")])
    m = with_targets(spark, m, [("West", 2023, 1000), ("West", 2024, 2000), ("West", 2030, 9)])
    assert one(measures.evaluate(m, ["Revenue Target"], filters={"sub_category": ["Chairs"]}))["Revenue Target"] == 3000.0
    got = {r["year"]: r for r in measures.evaluate(m, ["Revenue Target", "Target Status"], ["year"], {"sub_category": ["Chairs"]}).collect()}
    assert float(got[2023]["Revenue Target"]) == 1000.0 and got[2023]["Target Status"] == "No actuals"


def test_restricted_role_gets_no_real_names(spark):
    m = measures.apply_role(model(spark, [line("A", "c1", 100, 0, 10), line("B", "c1", 100, 0, 10, region="East")], ["A"]), ["West"])
    assert m.lines.count() == 1
    assert all("customer_name" not in df.columns for df in (m.lines, m.returns, m.customers))


def test_mix_and_rate_effects_add_up_to_the_margin_change(spark):
    rows = [
        line("A", "c1", 100, 0, 30, date=YEARS[0]), line("B", "c1", 100, 0.10, 10, date=YEARS[0]),
        line("C", "c2", 100, 0, 25), line("D", "c2", 100, 0.60, -30),
    ]
    total = one(sales.margin_mix_rate_total(model(spark, rows)))
    assert total["total_margin_change_pp"] == round(-5 / 140 * 100 - 40 / 190 * 100, 2)
    bands = {r["band"]: r for r in sales.margin_mix_rate(model(spark, rows)).collect()}
    assert bands["5 50%+"]["margin_base_pct"] is None and bands["2 1-19%"]["margin_current_pct"] is None
    assert one(sales.margin_mix_rate_total(model(spark, rows[2:])))["total_mix_effect_pp"] is None
