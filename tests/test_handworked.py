"""A four-line case worked by hand: each figure has a grain mistake it would expose.

Order A (two lines) is listed twice in the returns; B and C are kept.
"""

from handmade import line, model, one

from tillwise.operators import discounts, measures, returns, sales, whatif


def rows():
    return [
        line("A", "c1", 100, 0.50, -20),
        line("A", "c1", 200, 0.00, 60, product="P-2"),
        line("B", "c1", 100, 0.30, 0, product="P-3"),
        line("C", "c2", 100, 0.00, 30, product="P-4"),
    ]


def test_revenue_profit_margin_and_order_value(spark):
    m = model(spark, rows(), ["A", "A"])
    k = one(measures.headline_kpis(m))
    assert k["revenue"] == 420.0  # joining raw returns to lines would give 670
    assert k["profit"] == 70.0
    assert k["margin"] == 0.1667
    assert k["aov"] == 140.0  # the mean line is 105
    assert k["return_rate"] == 0.3333  # by line it would be 0.5
    assert k["net_revenue"] == 170.0


def test_weighted_discount(spark):
    m = model(spark, rows(), ["A"])
    t = one(discounts.discount_trend(m))
    assert t["avg_discount_pct_weighted"] == 16.0  # the unweighted mean is 20
    assert t["avg_discount_pct_unweighted"] == 20.0


def test_cap_bounds_and_break_even(spark):
    m = model(spark, rows(), ["A"])
    b = [r for r in whatif.cap_bounds(m, 2024, [0.30]).collect()][0]
    assert b["orders_lost"] == 1  # '>=' would also catch B
    assert float(b["upper_bound_gain"]) == 20.0
    assert float(b["lower_bound_gain"]) == -40.0  # dropping only the capped line gives +20
    s = one(whatif.cap_breakeven_survival(m, 2024, 0.30))
    assert s["breakeven_survival_rate_pct"] == 66.7  # swapping gain and stake gives 33.3
    at = {float(r["survival_rate"]): float(r["net_profit_change"]) for r in whatif.cap_sensitivity(m, 2024, 0.30).collect()}
    assert at[0.75] == 5.0 and at[1.0] == 20.0 and at[0.0] == -40.0


def test_return_summary_counts_orders_once(spark):
    m = model(spark, rows(), ["A", "A"])
    r = one(returns.return_summary(m))
    assert r["returned_orders"] == 1 and r["total_orders"] == 3
    assert r["returned_revenue"] == 250.0
    g = {x["step"]: float(x["revenue"]) for x in returns.gross_to_net(m).collect()}
    assert g == {"Gross": 420.0, "Returns": -250.0, "Net": 170.0}


def test_profit_bridge_residual_is_zero(spark):
    import datetime as dt
    rs = rows() + [line("D", "c3", 300, 0.10, 40, date=dt.date(2023, 6, 1)), line("E", "c3", 50, 0.0, 5, date=dt.date(2022, 6, 1))]
    m = model(spark, rs)
    for r in sales.profit_bridge(m).collect():
        assert float(r["residual_must_be_zero"]) == 0.0
        assert abs(float(r["volume_effect"]) + float(r["margin_rate_effect"]) - float(r["profit_change"])) <= 0.011


def test_margin_mix_rate_adds_up_with_a_band_missing_in_one_year(spark):
    import datetime as dt
    rs = [
        line("A", "c1", 100, 0.0, 30, date=dt.date(2021, 2, 1)),
        line("B", "c1", 100, 0.10, 10, date=dt.date(2021, 2, 1)),
        line("C", "c2", 100, 0.0, 25, date=dt.date(2024, 2, 1)),
        line("D", "c2", 100, 0.60, -30, date=dt.date(2024, 2, 1)),
    ]
    m = model(spark, rs)
    out = margin_rows = sales.margin_mix_rate(m, 2021, 2024).collect()
    total = sum(float(r["mix_effect_pp"]) + float(r["rate_effect_pp"]) for r in out)
    m0 = 40 / 190 * 100
    m1 = -5 / 140 * 100
    assert abs(total - (m1 - m0)) < 0.05
    assert {r["band"] for r in margin_rows} == {"1 0%", "2 1-19%", "5 50%+"}
