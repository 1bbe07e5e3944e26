"""Sales performance: yearly KPIs, growth, month-on-year, rebased indices, the profit
bridge, margin mix and rate, seasonality and order-value statistics.

Every operator aggregates the line frame to a small frame (years, months, bands)
first; windows without a partition key only ever run over those small frames.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.exprs import (
    count_if, frac, money, month_name, month_number, pct, pct_r, ratio, rnd, sum_if, times100,
)
from ..functions.ranking import exact_median
from .discounts import band_floor
from .model import StarModel


def sales_kpis(m: StarModel) -> DataFrame:
    """Per calendar year: lines, orders, customers, units, revenue, profit, margin,
    order value (per order, not per line) and mean line discount."""
    g = m.dated().groupBy("year").agg(
        F.count(F.lit(1)).alias("order_lines"),
        F.countDistinct("order_id").alias("orders"),
        F.countDistinct("customer_id").alias("customers"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("sales").alias("rev"),
        F.sum("profit").alias("pro"),
        F.avg("discount").alias("disc"),
    )
    return g.select(
        F.col("year").cast("int"), "order_lines", "orders", "customers", "units",
        money("rev").alias("revenue"), money("pro").alias("profit"),
        pct_r("pro", "rev", 2).alias("margin_pct"),
        money(ratio("rev", "orders")).alias("aov"),
        rnd(times100("disc"), 2, 12).alias("avg_discount_pct"),
    )


def _monthly(m: StarModel) -> DataFrame:
    return m.dated().groupBy("year_month").agg(
        F.min(month_number("order_date")).alias("mi"), F.sum("sales").alias("rev"), F.sum("profit").alias("pro")
    )


def monthly_yoy(m: StarModel) -> DataFrame:
    """Per month with lines: revenue and profit against the same calendar month a year
    earlier, matched by month number (never by row position)."""
    cur = _monthly(m)
    ly = cur.select((F.col("mi") + 12).alias("mi"), F.col("rev").alias("rev_ly"), F.col("pro").alias("pro_ly"))
    j = cur.join(ly, "mi", "left")
    return j.select(
        "year_month", money("rev").alias("revenue"), money("rev_ly").alias("revenue_ly"),
        rnd(pct(F.col("rev") - F.col("rev_ly"), "rev_ly"), 1, 12).alias("revenue_yoy_pct"),
        money("pro").alias("profit"),
        rnd(pct(F.col("pro") - F.col("pro_ly"), "pro_ly"), 1, 12).alias("profit_yoy_pct"),
        pct_r("pro", "rev", 2).alias("margin_pct"),
    )


def _yearly(lines: DataFrame, by: list[str] | None = None) -> DataFrame:
    return lines.groupBy(*(by or []), "year").agg(F.sum("sales").alias("rev"), F.sum("profit").alias("pro"))


def period_growth(m: StarModel) -> DataFrame:
    """Per year: revenue and profit growth on the previous listed year, margin and its
    change in percentage points."""
    y = _yearly(m.dated())
    w = Window.orderBy("year")
    y = y.withColumns({"rev0": F.lag("rev").over(w), "pro0": F.lag("pro").over(w), "mp": pct("pro", "rev")})
    y = y.withColumn("mp0", F.lag("mp").over(w))
    return y.select(
        F.col("year").cast("int"), money("rev").alias("revenue"),
        rnd(pct(F.col("rev") - F.col("rev0"), "rev0"), 1, 12).alias("revenue_growth_pct"),
        money("pro").alias("profit"),
        rnd(pct(F.col("pro") - F.col("pro0"), "pro0"), 1, 12).alias("profit_growth_pct"),
        rnd("mp", 2, 12).alias("margin_pct"),
        rnd(F.col("mp") - F.col("mp0"), 2, 12).alias("margin_change_pp"),
    )


def rebased_index(m: StarModel) -> DataFrame:
    """Monthly revenue and profit indexed to the first month with sales (= 100)."""
    mo = _monthly(m)
    w = Window.orderBy("mi").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    mo = mo.withColumns({"rev1": F.first("rev").over(w), "pro1": F.first("pro").over(w)})
    return mo.select(
        "year_month", pct_r("rev", "rev1", 1).alias("revenue_index"),
        pct_r("pro", "pro1", 1).alias("profit_index"), pct_r("pro", "rev", 2).alias("margin_pct"),
    )


def profit_bridge(m: StarModel) -> DataFrame:
    """Each year's profit change split into a volume effect at last year's margin and a
    margin-rate effect on this year's revenue; the residual is zero by construction."""
    y = _yearly(m.dated())
    w = Window.orderBy("year")
    y = y.withColumn("mg", frac(ratio("pro", "rev")))
    y = y.withColumns({"rev0": F.lag("rev").over(w), "pro0": F.lag("pro").over(w), "mg0": F.lag("mg").over(w)})
    y = y.where(F.col("rev0").isNotNull())
    vol = (F.col("rev") - F.col("rev0")) * F.col("mg0")
    rate = (F.col("mg") - F.col("mg0")) * F.col("rev")
    chg = F.col("pro") - F.col("pro0")
    return y.select(
        F.col("year").cast("int"), money(chg).alias("profit_change"), money(vol).alias("volume_effect"),
        money(rate).alias("margin_rate_effect"), money(vol + rate - chg).alias("residual_must_be_zero"),
    )


# Discount bands of the margin mix analysis: label and exclusive upper edge
# ('1 0%' is exactly zero; the last band has no upper edge).
MIX_BANDS = [("1 0%", None), ("2 1-19%", 0.20), ("3 20-29%", 0.30), ("4 30-49%", 0.50), ("5 50%+", None)]


def mix_band(discount: str = "discount"):
    d = F.col(discount)
    return (
        F.when(d == 0, "1 0%").when(d < 0.20, "2 1-19%").when(d < 0.30, "3 20-29%")
        .when(d < 0.50, "4 30-49%").otherwise("5 50%+")
    )


def _mix_and_rate(m: StarModel, base: int, current: int) -> DataFrame:
    """Per discount band: revenue shares ``w0``, ``w1`` and margins ``m0``, ``m1`` of two years and
    the unrounded ``mix`` and ``rate`` effects.

    A band missing from one year has weight 0 there; only the effects borrow the other
    year's margin, so that summed over bands they equal the total margin change.
    """
    lines = m.lines.where(F.col("year").isin(base, current))
    g = lines.groupBy(mix_band().alias("band")).agg(
        sum_if(F.col("year") == base, F.col("sales")).alias("r0"),
        sum_if(F.col("year") == base, F.col("profit")).alias("p0"),
        sum_if(F.col("year") == current, F.col("sales")).alias("r1"),
        sum_if(F.col("year") == current, F.col("profit")).alias("p1"),
    )
    tot = Window.partitionBy()
    g = g.withColumns({"t0": F.sum("r0").over(tot), "t1": F.sum("r1").over(tot)})
    zero = F.lit(0).cast("decimal(24,16)")
    g = g.withColumns({
        "w0": F.coalesce(frac(ratio("r0", "t0")), zero), "w1": F.coalesce(frac(ratio("r1", "t1")), zero),
        "m0": frac(ratio("p0", "r0")), "m1": frac(ratio("p1", "r1")),
    })
    before, after = F.coalesce("m0", "m1"), F.coalesce("m1", "m0")
    return g.withColumns({"mix": (F.col("w1") - F.col("w0")) * before, "rate": F.col("w1") * (after - before)})


def margin_mix_rate(m: StarModel, base: int = 2021, current: int = 2024) -> DataFrame:
    """Margin change between two years split into discount-band mix and within-band rate."""
    return _mix_and_rate(m, base, current).select(
        "band",
        rnd(times100("w0"), 1, 12).alias("pct_of_revenue_base"),
        rnd(times100("w1"), 1, 12).alias("pct_of_revenue_current"),
        rnd(times100("m0"), 2, 12).alias("margin_base_pct"),
        rnd(times100("m1"), 2, 12).alias("margin_current_pct"),
        rnd(times100("mix"), 2, 12).alias("mix_effect_pp"),
        rnd(times100("rate"), 2, 12).alias("rate_effect_pp"),
    )


def margin_mix_rate_total(m: StarModel, base: int = 2021, current: int = 2024) -> DataFrame:
    """The bands' mix and rate effects summed, which equal the whole margin change; NULL when
    either year has no revenue."""
    g = _mix_and_rate(m, base, current).agg(
        F.sum("mix").alias("mix"), F.sum("rate").alias("rate"), F.first("t0").alias("t0"), F.first("t1").alias("t1")
    )
    both = (F.col("t0") != 0) & (F.col("t1") != 0)
    effect = lambda value: rnd(times100(F.when(both, value)), 2, 12)
    return g.select(
        effect(F.col("mix")).alias("total_mix_effect_pp"), effect(F.col("rate")).alias("total_rate_effect_pp"),
        effect(F.col("mix") + F.col("rate")).alias("total_margin_change_pp"),
    )


def profit_change_by_month(m: StarModel, prior: int = 2023, current: int = 2024) -> DataFrame:
    """Per calendar month: the change in revenue, profit and margin between two years."""
    cells = m.dated().where(F.col("year").isin(prior, current)).groupBy(F.month("order_date").alias("month_no"))
    value = lambda year, column: sum_if(F.col("year") == year, F.col(column))
    g = cells.agg(
        value(prior, "sales").alias("r0"), value(prior, "profit").alias("p0"),
        value(current, "sales").alias("r1"), value(current, "profit").alias("p1"),
    )
    return g.select(
        "month_no", month_name("month_no").alias("month_name"), money(F.col("r1") - F.col("r0")).alias("revenue_change"),
        money(F.col("p1") - F.col("p0")).alias("profit_change"), rnd(pct("p1", "r1") - pct("p0", "r0"), 2, 12).alias("margin_change_pp"),
    )


def quarterly_growth(m: StarModel) -> DataFrame:
    """Per quarter: growth on the same quarter a year earlier, and whether that growth is
    faster or slower than in the quarter just before."""
    quarter = F.year("order_date") * 4 + F.quarter("order_date") - 1
    q = m.dated().groupBy(quarter.alias("q")).agg(F.sum("sales").alias("rev"), F.sum("profit").alias("pro"))
    year_ago = q.select((F.col("q") + 4).alias("q"), F.col("rev").alias("rev0"), F.col("pro").alias("pro0"))
    g = q.join(year_ago, "q", "left").withColumns({
        "growth": pct(F.col("rev") - F.col("rev0"), "rev0"), "margin": pct("pro", "rev"), "margin0": pct("pro0", "rev0"),
    })
    g = g.join(g.select((F.col("q") + 1).alias("q"), F.col("growth").alias("growth_before")), "q", "left")
    return g.select(
        F.format_string("%d-Q%d", F.expr("q div 4"), F.col("q") % 4 + 1).alias("year_quarter"), money("rev").alias("revenue"),
        rnd("growth", 1, 12).alias("revenue_yoy_pct"), rnd(F.col("growth") - F.col("growth_before"), 1, 12).alias("growth_change_pp"),
        money("pro").alias("profit"), rnd(pct(F.col("pro") - F.col("pro0"), "pro0"), 1, 12).alias("profit_yoy_pct"),
        rnd("margin", 2, 12).alias("margin_pct"), rnd(F.col("margin") - F.col("margin0"), 2, 12).alias("margin_change_pp"),
    )


def profit_change_contribution(m: StarModel, prior: int = 2023, current: int = 2024, by: list[str] | None = None) -> DataFrame:
    """Per group (default category and sub-category): revenue and profit change between
    two years, share of the total profit change, both margins and the margin change."""
    keys = by or ["category", "sub_category"]
    lines = m.lines.where(F.col("year").isin(prior, current))
    g = lines.groupBy(*keys).agg(
        sum_if(F.col("year") == prior, F.col("sales")).alias("r0"),
        sum_if(F.col("year") == prior, F.col("profit")).alias("p0"),
        sum_if(F.col("year") == current, F.col("sales")).alias("r1"),
        sum_if(F.col("year") == current, F.col("profit")).alias("p1"),
    )
    g = g.withColumns({"dp": F.col("p1") - F.col("p0"), "dr": F.col("r1") - F.col("r0")})
    g = g.withColumn("dp_total", F.sum("dp").over(Window.partitionBy()))
    return g.select(
        *keys, money("dr").alias("revenue_change"), money("dp").alias("profit_change"),
        pct_r("dp", "dp_total", 1).alias("pct_of_total_profit_change"),
        pct_r("p0", "r0", 2).alias("margin_prior_pct"), pct_r("p1", "r1", 2).alias("margin_current_pct"),
        rnd(pct("p1", "r1") - pct("p0", "r0"), 2, 12).alias("margin_change_pp"),
    )


def seasonality(m: StarModel) -> DataFrame:
    """Seasonality index per calendar month by the mean of month means and by the mean
    of all (year, month) cells; they differ when a year is partial."""
    cells = m.dated().groupBy("year", "month_no").agg(F.sum("sales").alias("rev"))
    cell_mean = cells.agg(F.avg("rev").alias("cell_mean"))
    mon = cells.groupBy("month_no").agg(F.avg("rev").alias("avg_rev"))
    mon = mon.withColumn("mean_of_means", F.avg("avg_rev").over(Window.partitionBy()))
    mon = mon.crossJoin(F.broadcast(cell_mean))
    idx = pct("avg_rev", "mean_of_means")
    return mon.select(
        F.col("month_no").cast("int"), month_name("month_no").alias("month_name"),
        money("avg_rev").alias("avg_month_revenue"),
        rnd(idx, 1, 12).alias("seasonality_index"),
        rnd(idx - 100, 1, 12).alias("pct_vs_typical_month"),
        pct_r("avg_rev", "cell_mean", 1).alias("seasonality_index_all_months"),
    )


def _orders_by_year(m: StarModel) -> DataFrame:
    return m.dated().groupBy("order_id", "year").agg(
        F.sum("sales").alias("order_value"), F.sum("profit").alias("order_profit"),
        F.count(F.lit(1)).alias("lines"),
    )


def order_value_stats(m: StarModel) -> DataFrame:
    """Per year at order grain: orders, mean and exact median order value, lines and
    profit per order, AOV growth; plus the mean line value for contrast."""
    orders = _orders_by_year(m)
    per = orders.groupBy("year").agg(
        F.count(F.lit(1)).alias("orders"), F.avg("order_value").alias("aov"),
        F.avg("lines").alias("lpo"), F.avg("order_profit").alias("apo"),
    )
    med = exact_median(orders, ["year"], "order_value", "median")
    line_value = m.dated().agg(F.avg("sales").alias("alv"))
    w = Window.orderBy("year")
    j = per.join(med, "year", "left").crossJoin(F.broadcast(line_value)).withColumn("aov0", F.lag("aov").over(w))
    return j.select(
        F.col("year").cast("int"), "orders", money("aov").alias("aov_mean"), money("median").alias("aov_median"),
        rnd("lpo", 2, 12).alias("avg_lines_per_order"), money("apo").alias("avg_order_profit"),
        rnd(pct(F.col("aov") - F.col("aov0"), "aov0"), 1, 12).alias("aov_yoy_pct"),
        money("alv").alias("avg_line_value"),
    )


def order_value_median_approx(m: StarModel, accuracy: int = 10000) -> DataFrame:
    """Approximate yearly median order value for very large inputs.

    ``percentile_approx`` returns an observed value whose rank error is at most
    ``1 / accuracy`` of the group's orders, from a mergeable sketch rather than
    buffered values.
    """
    orders = _orders_by_year(m)
    return orders.groupBy("year").agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile_approx(F.col("order_value").cast("double"), 0.5, accuracy).alias("aov_median_approx"),
    ).select(F.col("year").cast("int"), "orders", "aov_median_approx")


def monthly_moving_average(m: StarModel, months: int = 3) -> DataFrame:
    """Every calendar month (empty months as 0): revenue, the previous month's revenue
    and the mean of this and the previous ``months - 1`` months."""
    spine = m.calendar.groupBy("year_month").agg(F.min(month_number("date_key")).alias("mi"))
    rev = m.dated().groupBy("year_month").agg(F.sum("sales").alias("rev"))
    j = spine.join(rev, "year_month", "left").withColumn("rev", F.coalesce("rev", F.lit(0).cast("decimal(24,4)")))
    w = Window.orderBy("mi")
    return j.select(
        "year_month", money("rev").alias("revenue"), money(F.lag("rev").over(w)).alias("prev_month_revenue"),
        money(F.avg("rev").over(w.rowsBetween(-(months - 1), 0))).alias("moving_avg_3m"),
    )


def restated_months(arrivals: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """How far each month has moved since it was first reported, at the end of the month after it.

    ``arrivals`` are clean lines with ``arrived``, the time at which each was first loaded.
    """
    first = month_number("arrived") - month_number("order_date") <= 1
    g = arrivals.where(F.col("order_date").between(F.lit(start), F.lit(end))).groupBy(F.date_format("order_date", "yyyy-MM").alias("year_month")).agg(
        F.coalesce(sum_if(first, F.col("sales")), F.lit(0)).alias("r0"), sum_if(first, F.col("profit")).alias("p0"), F.coalesce(F.sum("sales"), F.lit(0)).alias("r1"),
        F.sum("profit").alias("p1"), count_if(~first).alias("late_lines"), F.max(F.date_format("arrived", "yyyy-MM")).alias("last_arrival"),
    )
    return g.select(
        "year_month", money("r0").alias("revenue_first"), money("r1").alias("revenue_now"), pct_r(F.col("r1") - F.col("r0"), "r0", 2).alias("revenue_change_pct"),
        rnd(ratio("p0", "r0"), 4, 12).alias("margin_first"), rnd(ratio("p1", "r1"), 4, 12).alias("margin_now"), "late_lines", "last_arrival",
    )


GAP_STEPS = ("revenue growth", "product mix", "regional mix", "discounting", "returns")


def profit_gap_waterfall(m: StarModel, base: int = 2023, current: int = 2024) -> DataFrame:
    """Why profit lags behind revenue: the profit change between two years, split step by step.

    Each step groups the lines by one more attribute and asks what profit the current revenue
    would make at the base year's margins per group; its amount is the change that the finer
    grouping makes. The rest changed inside the groups. The lines are read once: coarser
    groups are sums of the finest ones.
    """
    attributes = ["sub_category", "region", "discount_band", "is_returned"]
    money_of = lambda year, c: F.coalesce(sum_if(F.col("year") == year, F.col(c)), F.lit(0)).cast("decimal(24,4)")
    cells = m.lines.where(F.col("year").isin(base, current)).withColumn("discount_band", band_floor()).groupBy(*attributes).agg(
        money_of(base, "sales").alias("r0"), money_of(base, "profit").alias("p0"), money_of(current, "sales").alias("r1"), money_of(current, "profit").alias("p1"),
        count_if(F.col("year") == current).alias("n1"),
    )
    levels = cells.withColumn("level", F.explode(F.array(*map(F.lit, range(len(attributes) + 1)))))
    levels = levels.withColumns({a: F.when(F.col("level") > i, F.col(a)) for i, a in enumerate(attributes)})
    groups = levels.groupBy("level", *attributes).agg(*[F.sum(c).cast("double").alias(c) for c in ("r0", "p0", "r1", "p1")], F.sum("n1").alias("n1"))
    kept = F.when(F.col("r0") == 0, F.col("p1")).otherwise(F.try_divide(F.col("r1") * F.col("p0"), F.col("r0")))
    expected = groups.groupBy("level").agg(F.coalesce(sum_if(F.col("n1") > 0, kept), F.lit(0.0)).alias("k"), F.sum("p0").alias("p0"), F.sum("p1").alias("p1"))
    one = expected.agg(F.max("p0").alias("p0"), F.max("p1").alias("p1"), *[F.max(F.when(F.col("level") == i, F.col("k"))).alias(f"k{i}") for i in range(len(GAP_STEPS))])
    marks = ["p0", *[f"k{i}" for i in range(len(GAP_STEPS))], "p1"]
    steps = [("base profit", F.col("p0"), F.col("p0"))]
    steps += [(name, F.col(b) - F.col(a), F.col(b)) for name, a, b in zip((*GAP_STEPS, "margin within groups"), marks, marks[1:])]
    steps.append(("current profit", F.col("p1"), F.col("p1")))
    rows = [F.struct(F.lit(i).alias("step_no"), F.lit(n).alias("step"), x.alias("amount"), total.alias("running_total")) for i, (n, x, total) in enumerate(steps, 1)]
    return one.where("p0 IS NOT NULL").select(F.inline(F.array(*rows)))
