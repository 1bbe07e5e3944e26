"""Regional performance: scorecard, growth, states, share gaps, comparison with the
company, profit contribution, mix-adjusted margin, CAGR and sub-category shares.

The region is the order's delivery region (from the geography), not the
customer's; a customer buying in two regions counts in both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.exprs import frac, money, pct, pct_r, ratio, rnd, sum_if, times100
from ..functions.joins import join_null_safe
from .model import StarModel
from .sales import profit_change_contribution


def region_scorecard(m: StarModel) -> DataFrame:
    """Per region: orders, customers, revenue and profit with shares, margin, mean
    discount and order value."""
    g = m.lines.groupBy("region").agg(
        F.countDistinct("order_id").alias("orders"), F.countDistinct("customer_id").alias("customers"),
        F.sum("sales").alias("rev"), F.sum("profit").alias("pro"), F.avg("discount").alias("avg_d"),
    )
    w = Window.partitionBy()
    g = g.withColumns({"tr": F.sum("rev").over(w), "tp": F.sum("pro").over(w)})
    return g.select(
        "region", "orders", "customers", money("rev").alias("revenue"), pct_r("rev", "tr", 1).alias("pct_of_revenue"),
        money("pro").alias("profit"), pct_r("pro", "tp", 1).alias("pct_of_profit"),
        pct_r("pro", "rev", 2).alias("margin_pct"), rnd(times100("avg_d"), 2, 12).alias("avg_discount_pct"),
        money(ratio("rev", "orders")).alias("aov"),
    )


def region_growth(m: StarModel) -> DataFrame:
    """Revenue growth and margin change per region against its previous listed year."""
    g = m.dated().groupBy("region", "year").agg(F.sum("sales").alias("rev"), F.sum("profit").alias("pro"))
    w = Window.partitionBy("region").orderBy("year")
    g = g.withColumns({"rev0": F.lag("rev").over(w), "mp": pct("pro", "rev")}).withColumn("mp0", F.lag("mp").over(w))
    return g.select(
        "region", F.col("year").cast("int"), money("rev").alias("revenue"),
        rnd(pct(F.col("rev") - F.col("rev0"), "rev0"), 1, 12).alias("revenue_growth_pct"),
        money("pro").alias("profit"), rnd("mp", 2, 12).alias("margin_pct"),
        rnd(F.col("mp") - F.col("mp0"), 2, 12).alias("margin_change_pp"),
    )


def _state_groups(lines: DataFrame) -> DataFrame:
    return lines.groupBy("state", "region").agg(F.sum("sales").alias("rev"), F.sum("profit").alias("pro"))


def top_states(m: StarModel, n: int = 10) -> DataFrame:
    """The ``n`` (state, region) groups with the most revenue."""
    order = [F.col("rev").desc_nulls_last(), F.col("state").asc(), F.col("region").asc()]
    top = _state_groups(m.lines).orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank_no"), "state", "region",
        money("rev").alias("revenue"), money("pro").alias("profit"), pct_r("pro", "rev", 2).alias("margin_pct"),
    )


def loss_making_states(m: StarModel, min_discount: float = 0.0) -> DataFrame:
    """(State, region) groups with negative total profit, optionally over lines with
    discount >= ``min_discount`` only (0 applies no filter)."""
    lines = m.lines
    if min_discount > 0:
        lines = lines.where(F.col("discount") >= F.lit(min_discount))
    g = _state_groups(lines).where(F.col("pro") < 0)
    return g.select("state", "region", money("rev").alias("revenue"), money("pro").alias("profit"),
                    pct_r("pro", "rev", 2).alias("margin_pct"))


def region_share_gap(m: StarModel) -> DataFrame:
    """Per region: shares of revenue, profit, customers and orders (totals are sums of
    the regional figures), per-customer figures and revenue-minus-profit share gap."""
    g = m.lines.groupBy("region").agg(
        F.countDistinct("customer_id").alias("cu"), F.countDistinct("order_id").alias("od"),
        F.sum("sales").alias("rev"), F.sum("profit").alias("pro"), F.avg("discount").alias("avg_d"),
    )
    w = Window.partitionBy()
    g = g.withColumns({"tr": F.sum("rev").over(w), "tp": F.sum("pro").over(w), "tc": F.sum("cu").over(w), "to": F.sum("od").over(w)})
    return g.select(
        "region", pct_r("rev", "tr", 1).alias("pct_of_revenue"), pct_r("pro", "tp", 1).alias("pct_of_profit"),
        pct_r("cu", "tc", 1).alias("pct_of_customers"), pct_r("od", "to", 1).alias("pct_of_orders"),
        money(ratio("rev", "cu")).alias("revenue_per_customer"), rnd(ratio("od", "cu"), 2, 12).alias("orders_per_customer"),
        rnd(times100("avg_d"), 2, 12).alias("avg_discount_pct"), pct_r("pro", "rev", 2).alias("margin_pct"),
        rnd(pct("rev", "tr") - pct("pro", "tp"), 1, 12).alias("revenue_minus_profit_share_pp"),
    )


def region_vs_company(m: StarModel, base: int = 2021, current: int = 2024) -> DataFrame:
    """Each region's growth and latest margin against the company's, in pp."""
    y = F.col("year")
    aggs = [
        sum_if(y == base, F.col("sales")).alias("r0"), sum_if(y == current, F.col("sales")).alias("r1"),
        sum_if(y == current, F.col("profit")).alias("p1"),
    ]
    reg = m.dated().groupBy("region").agg(*aggs)
    comp = m.dated().agg(*aggs).select(*[F.col(c).alias(f"c{c}") for c in ("r0", "r1", "p1")])
    j = reg.crossJoin(F.broadcast(comp))
    g_r = pct(F.col("r1"), "r0") - 100
    g_c = pct(F.col("cr1"), "cr0") - 100
    return j.select(
        "region", rnd(g_r, 1, 12).alias("revenue_growth_pct"), rnd(g_c, 1, 12).alias("company_growth_pct"),
        rnd(g_r - g_c, 1, 12).alias("growth_vs_company_pp"), pct_r("p1", "r1", 2).alias("margin_current_pct"),
        pct_r("cp1", "cr1", 2).alias("company_margin_current_pct"),
        rnd(pct("p1", "r1") - pct("cp1", "cr1"), 2, 12).alias("margin_vs_company_pp"),
    )


def region_profit_contribution(m: StarModel, prior: int = 2023, current: int = 2024) -> DataFrame:
    """Each region's revenue and profit change and its share of the company's change."""
    c = profit_change_contribution(m, prior, current, by=["region"])
    return c.select(
        "region", "revenue_change", "profit_change",
        F.col("pct_of_total_profit_change").alias("pct_of_company_profit_change"), "margin_change_pp",
    )


def _mix_adjusted(lines: DataFrame, over: list[str]) -> DataFrame:
    """Actual and mix-adjusted margin per region and ``over``; NULL counts as a region and
    as a sub-category. The weights' own quotient is not rounded."""
    sums = lines.groupBy("region", "sub_category", *over).agg(F.sum("sales").alias("rr"), F.sum("profit").alias("rp"))
    company = sums.groupBy("sub_category", *over).agg(F.sum("rr").alias("sr"))
    company = company.withColumn("w", frac(ratio("sr", F.sum("sr").over(Window.partitionBy(*over)))))
    own = join_null_safe(sums.where("rr > 0"), company, ["sub_category", *over])
    adj = own.groupBy("region", *over).agg(
        F.sum(F.col("w") * frac(ratio("rp", "rr"))).alias("wm"), F.sum("w").alias("ws")
    )
    adj = adj.select("region", *over, F.try_divide(F.col("wm").cast("decimal(20,16)"), F.col("ws").cast("decimal(20,16)")).alias("adj"))
    act = sums.groupBy("region", *over).agg(ratio(F.sum("rp"), F.sum("rr")).alias("act"))
    return join_null_safe(act, adj, ["region", *over]).select(
        "region", *over, rnd(times100("act"), 2, 12).alias("actual_margin_pct"),
        rnd(times100("adj"), 2, 12).alias("mix_adjusted_margin_pct"),
        rnd(times100(F.col("act") - F.col("adj")), 2, 12).alias("mix_effect_pp"),
    )


def mix_adjusted_margin(m: StarModel) -> DataFrame:
    """Each region's margin re-weighted to the company's sub-category mix; the gap to the
    actual margin is the mix effect."""
    return _mix_adjusted(m.lines, [])


def mix_adjusted_margin_by_year(m: StarModel) -> DataFrame:
    """``mix_adjusted_margin`` of each calendar year by itself, to follow the mix over time."""
    return _mix_adjusted(m.dated().withColumn("year", F.col("year").cast("int")), ["year"])


def region_cagr(m: StarModel, base: int = 2021, current: int = 2024) -> DataFrame:
    """Compound annual revenue growth per region between two years (a double)."""
    y = F.col("year")
    g = m.dated().where(y.isin(base, current)).groupBy("region").agg(
        sum_if(y == base, F.col("sales")).alias("r0"), sum_if(y == current, F.col("sales")).alias("r1")
    )
    ok = (F.col("r0") > 0) & (F.col("r1") > 0)
    cagr = F.when(ok, (F.pow(F.col("r1").cast("double") / F.col("r0").cast("double"), 1.0 / (current - base)) - 1) * 100)
    return g.select("region", money("r0").alias("revenue_base"), money("r1").alias("revenue_current"), cagr.alias("cagr_pct"))


def share_of_total_by_subcategory(m: StarModel) -> DataFrame:
    """Per region and sub-category: revenue and profit, shares of the region's total over
    all products, the sub-category's all-region revenue, and margin gap to the company."""
    cell = m.lines.groupBy("region", "sub_category").agg(F.sum("sales").alias("rev"), F.sum("profit").alias("pro"))
    reg = m.lines.groupBy("region").agg(F.sum("sales").alias("reg_rev"), F.sum("profit").alias("reg_pro"))
    sub = m.lines.groupBy("sub_category").agg(F.sum("sales").alias("all_rev"))
    comp = m.lines.agg(ratio(F.sum("profit"), F.sum("sales")).alias("cm"))
    j = join_null_safe(join_null_safe(cell, reg, ["region"]), sub, ["sub_category"]).crossJoin(F.broadcast(comp))
    return j.select(
        "region", "sub_category", money("rev").alias("revenue"), money("pro").alias("profit"),
        rnd(ratio("rev", "reg_rev"), 4, 12).alias("pct_of_total_revenue"),
        rnd(ratio("pro", "reg_pro"), 4, 12).alias("pct_of_total_profit"),
        money("all_rev").alias("revenue_all_regions"),
        rnd(times100(ratio("pro", "rev") - F.col("cm")), 2, 12).alias("margin_vs_company_pp"),
    )
