"""Measures over time, ranks and subtotals against values worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from handmade import line, model, one
from tillwise.operators import measures, products, regions, validation, whatif
from tillwise.operators.measures import evaluate
from tillwise.plans.analysis import analysis_model
from tillwise.plans.build import star_schema


def day(month, d, year=2024):
    return dt.date(year, month, d)


def values(df, *keys):
    rows = [r.asDict() for r in df.collect()]
    return {tuple(r[k] for k in keys): {c: float(v) if isinstance(v, Decimal) else v for c, v in r.items() if c not in keys} for r in rows}


def test_day_cells_look_back_by_date(spark):
    m = model(spark, [
        line("A", "c1", 10, 0, 1, date=day(2, 28, 2023)), line("B", "c1", 20, 0, 1, date=day(3, 1, 2023)), line("C", "c1", 40, 0, 1, date=day(12, 31, 2023)),
        line("D", "c1", 100, 0, 1, date=day(2, 28)), line("E", "c1", 200, 0, 1, date=day(2, 29)), line("F", "c2", 400, 0, 1, date=day(3, 1)),
    ])
    names = ["Revenue", "Revenue LY", "Revenue YTD", "Revenue Rolling 12M", "Revenue 3M Moving Avg", "New Customers"]
    got = values(evaluate(m, names, ["order_date"]), "order_date")
    plain = lambda d: tuple(got[(d,)][n] for n in names)
    assert plain(day(2, 28)) == (100, 10, 100, 160, 70, 0)
    # Both last days of February look back to 28 February; twelve months to the 29th begin on 1 March.
    assert plain(day(2, 29)) == (200, 10, 300, 360, pytest.approx(340 / 3), 0)
    assert plain(day(3, 1)) == (400, 20, 700, 740, pytest.approx(740 / 4), 1)
    months = values(evaluate(m, names[:4], ["year_month"], {"year": [2024]}), "year_month")
    assert months[("2024-02",)] == {"Revenue": 300, "Revenue LY": 10, "Revenue YTD": 300, "Revenue Rolling 12M": 360}
    # A year later, the whole of February counts, its 29th too.
    later = values(evaluate(m, ["Revenue LY"], ["year_month"], {"year_month": ["2024-12", "2024-03"]}), "year_month")
    assert later == {("2024-03",): {"Revenue LY": 20}, ("2024-12",): {"Revenue LY": 40}}


def test_first_orders_are_found_before_dates_are_filtered(spark):
    m = model(spark, [
        line("A", "c1", 10, 0, 1, date=day(1, 1, 2023)), line("B", "c1", 10, 0, 1, date=day(1, 1), region="East"),
        line("C", "c2", 10, 0, 1, date=day(5, 1)), line("D", "c2", 10, 0, 1, date=day(6, 1)),
    ])
    assert one(evaluate(m, ["New Customers"], filters={"year": [2024]})) == {"New Customers": 1}
    by_region = values(evaluate(m, ["New Customers"], ["region"], {"year": [2024]}), "region")
    assert by_region == {("East",): {"New Customers": 1}, ("West",): {"New Customers": 1}}
    by_month = values(evaluate(m, ["New Customers"], ["year_month"]), "year_month")
    assert {k[0]: v["New Customers"] for k, v in by_month.items()} == {"2023-01": 1, "2024-01": 0, "2024-05": 1, "2024-06": 0}


def test_subtotals_differ_from_missing_groups(spark):
    m = model(spark, [line("A", "c1", 10, 0, 1, product="P-1"), line("B", "c1", 30, 0, 1, product="P-2", sub_category=None), line("A", "c1", 5, 0, 1, product="P-3", category="Office")])
    got = values(evaluate(m, ["Revenue", "Orders", "% of Total Revenue"], ["category", "sub_category"], subtotals=True), "level", "category", "sub_category")
    assert {k: (v["Revenue"], v["Orders"]) for k, v in got.items()} == {
        (0, None, None): (45, 2), (1, "Furniture", None): (40, 2), (1, "Office", None): (5, 1),
        (2, "Furniture", None): (30, 1), (2, "Furniture", "Chairs"): (10, 1), (2, "Office", "Chairs"): (5, 1),
    }
    assert got[(2, "Furniture", None)]["% of Total Revenue"] == pytest.approx(30 / 45)


def test_names_are_ranked_inside_their_group(spark):
    sales = {"P-1": 50, "P-2": 30, "P-3": 30, "P-4": 10}
    m = model(spark, [line(p, "c1", s, 0, 1, product=p) for p, s in sales.items()] + [line("E", "c1", 7, 0, 1, product="P-4", region="East")])
    got = values(evaluate(m, ["Revenue Rank", "Cumulative Revenue %"], ["region", "product_name"]), "region", "product_name")
    ranks = {k: (v["Revenue Rank"], round(v["Cumulative Revenue %"], 4)) for k, v in got.items()}
    assert ranks == {
        ("West", "Product P-1"): (1, 0.4167), ("West", "Product P-2"): (2, 0.9167), ("West", "Product P-3"): (2, 0.9167),
        ("West", "Product P-4"): (3, 1.0), ("East", "Product P-4"): (1, 1.0),
    }
    with pytest.raises(ValueError, match="product_name"):
        evaluate(m, ["Revenue Rank"], ["region"])


def test_seasons_and_refresh_date(spark):
    m = model(spark, [line("A", "c1", 10, 0, 1, date=day(1, 5, 2023)), line("B", "c1", 30, 0, 1, date=day(1, 5)), line("C", "c1", 80, 0, 1, date=day(2, 5))])
    got = values(evaluate(m, ["Seasonality Index", "Last Refresh"], ["month_no"], {"year": [2024]}), "month_no")
    assert got == {(1,): {"Seasonality Index": 50, "Last Refresh": "Data through 31 Dec 2024"}, (2,): {"Seasonality Index": 200, "Last Refresh": "Data through 31 Dec 2024"}}


def test_lines_without_a_sub_category_are_capped_and_compared(spark):
    m = model(spark, [line("A", "c1", 100, 0.5, -5, product="P-1"), line("B", "c1", 100, 0.5, -5, product="P-2", sub_category=None), line("C", "c1", 10, 0, 9, product="P-1"), line("D", "c1", 10, 0, 9, product="P-2", sub_category=None)])
    assert one(whatif.subcategory_cap_bounds(m, min_lines=1))["lines_repriced"] == 2
    shares = values(regions.share_of_total_by_subcategory(m), "sub_category")
    assert shares[(None,)]["revenue_all_regions"] == shares[("Chairs",)]["revenue_all_regions"] == 60


def test_a_share_of_exactly_eighty_percent_counts(spark):
    m = model(spark, [line("A", "c1", "2.76", 0, 1, product="P-1"), line("B", "c1", "0.69", 0, 1, product="P-2")])
    assert one(products.pareto_threshold(m))["products_to_reach_share"] == 1


def test_a_returned_order_counts_in_every_sub_category_it_touches(spark):
    rows = [line("A", "c1", 10, 0, 1, product="P-1"), line("A", "c1", 10, 0, 1, product="P-2", sub_category="Desks"), line("B", "c1", 10, 0, 1, product="P-1")]
    got = values(evaluate(model(spark, rows, ["A"]), ["Returned Orders", "Return Rate %"], ["sub_category"]), "sub_category")
    assert got == {("Chairs",): {"Returned Orders": 1, "Return Rate %": 0.5}, ("Desks",): {"Returned Orders": 1, "Return Rate %": 1}}


def test_measures_reproduce_the_gate_values(spark, data_root):
    schema = star_schema(spark, f"{data_root}/odd", dt.date(1990, 1, 1), dt.date(2099, 12, 31))  # no line lies outside
    gates = {r["gate"]: r["value"] for r in validation.gate_values(schema).collect()}
    m = analysis_model(schema)
    total = {
        "revenue": "Revenue", "profit": "Profit", "margin": "Margin %", "units": "Units", "order_lines": "Order Lines", "orders": "Orders", "customers": "Customers",
        "aov": "AOV", "returned_orders": "Returned Orders", "return_rate": "Return Rate %", "net_revenue": "Net Revenue", "revenue_at_30_plus": "Revenue at 30%+ Discount",
        "profit_at_30_plus": "Profit at 30%+ Discount", "profit_at_50_plus": "Profit at 50%+ Discount", "repeat_customers": "Repeat Customers", "repeat_rate": "Repeat Rate %",
        "avg_lines_per_order": "Avg Lines per Order", "revenue_per_customer": "Revenue per Customer", "recovery_upper": "Margin Recovery (Upper)", "recovery_lower": "Margin Recovery (Lower)",
    }
    found = one(evaluate(m, list(total.values())))
    assert {g: found[name] for g, name in total.items()} == {g: pytest.approx(float(gates[g]), abs=1e-4) for g in total}
    assert one(evaluate(m, ["Revenue"], filters={"region": ["West"]}))["Revenue"] == pytest.approx(float(gates["revenue_west"]))
    assert one(evaluate(m, ["Revenue"], filters={"category": ["Furniture"]}))["Revenue"] == pytest.approx(float(gates["revenue_furniture"]))
    assert len(gates) == 28 and gates["aov_per_line"] != gates["aov"]


def test_orders_of_a_product_are_shuffled_once_for_all_sections(spark, capsys, monkeypatch):
    monkeypatch.setattr(measures, "LINES_COUNTED_AT_ONCE", 1)
    m = model(spark, [
        line("A", "c1", 10, 0, 1), line("A", "c1", 20, "0.2", 1), line("A", "c1", 30, "0.2", 1, date=day(4, 1)),
        line("B", "c2", 40, 0, 1), line("B", "c2", 5, 0, 1, date=day(1, 1, 2019)),
    ], returned_ids=["A"])
    detail = measures.product_detail(m)
    detail.explain()
    by_order = [x for x in capsys.readouterr().out.splitlines() if "Exchange hashpartitioning" in x and "order_id" in x and "product_name" in x]
    assert len(by_order) == 1 and "section" not in by_order[0]
    got = values(detail, "section", "label")
    assert {k: (v["revenue"], v["orders"], v["return_rate"]) for k, v in got.items()} == {
        ("total", None): (95, 2, 0.5), ("discount_band", "0.00"): (55, 2, 0.5), ("discount_band", "0.20"): (40, 1, 1),
        ("month", "2024-03"): (66, 2, 0.5), ("month", "2024-04"): (24, 1, 1),
    }
