"""Discount-cap what-if analysis, in closed form.

For a cap ``c`` a line is affected when its discount exceeds ``c`` (strictly) and an
order is affected when any of its lines is. Repricing affected lines at the cap
gains ``G = sum(gross_list_value * (1 - c) - sales)`` if every customer stays; if
every affected order is lost instead, the whole profit ``P`` of those orders goes.
At survival rate ``s`` the change is ``G*s - P*(1-s)``; break-even survival is
``P / (G + P)``.

Scenario sweeps never multiply lines by caps: one pass adds a gain column per
cap, the lines roll up once to orders, and the per-cap columns are unpivoted
after aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.exprs import count_if, frac, money, pct, pct_r, ratio, rnd, sum_if
from ..functions.joins import join_null_safe
from .discounts import dec, margin_grid
from .model import StarModel

CAPS = [0.50, 0.40, 0.30, 0.25, 0.20, 0.15]
SURVIVAL_RATES = [1.00, 0.90, 0.75, 0.50, 0.25, 0.00]


def gain(cap: Column) -> Column:
    """Money regained on one line repriced at ``cap`` (NULL when not affected)."""
    return F.when(F.col("discount") > cap, F.col("gross_list_value") * (F.lit(1) - cap) - F.col("sales"))


def _zero() -> Column:
    return F.lit(0).cast("decimal(24,4)")


def cap_exposure(m: StarModel, caps: list[float] | None = None) -> DataFrame:
    """Per cap over all lines: lines, orders, revenue and profit above it, with shares."""
    caps = caps or CAPS
    d = F.col("discount")
    line_aggs = [F.count(F.lit(1)).alias("n"), F.sum("sales").alias("rev")]
    for i, c in enumerate(caps):
        line_aggs += [
            count_if(d > dec(c)).alias(f"l{i}"),
            sum_if(d > dec(c), F.col("sales")).alias(f"r{i}"),
            sum_if(d > dec(c), F.col("profit")).alias(f"p{i}"),
        ]
    per_line = m.lines.agg(*line_aggs)
    orders = m.lines.groupBy("order_id").agg(F.max("discount").alias("md"))
    per_order = orders.agg(F.count(F.lit(1)).alias("orders"), *[count_if(F.col("md") > dec(c)).alias(f"o{i}") for i, c in enumerate(caps)])
    wide = per_line.crossJoin(per_order)
    rows = F.explode(F.array(*[
        F.struct(dec(c).alias("cap"), F.col(f"l{i}").alias("l"), F.col(f"o{i}").alias("o"),
                 F.col(f"r{i}").alias("r"), F.col(f"p{i}").alias("p"))
        for i, c in enumerate(caps)
    ])).alias("x")
    long = wide.select("n", "rev", "orders", rows)
    return long.select(
        F.col("x.cap").alias("cap"),
        F.col("x.l").cast("bigint").alias("lines_above_cap"),
        F.col("x.o").cast("bigint").alias("orders_touched"),
        pct_r("x.o", "orders", 1).alias("pct_of_orders"),
        money(F.coalesce("x.r", _zero())).alias("revenue_above_cap"),
        pct_r(F.coalesce("x.r", _zero()), "rev", 1).alias("pct_of_revenue"),
        money(F.coalesce("x.p", _zero())).alias("profit_above_cap"),
    )


def _order_rollup(lines: DataFrame, caps: list[float]) -> DataFrame:
    """One row per order: highest discount, sales, profit, and the gain under each cap."""
    return lines.groupBy("order_id").agg(
        F.max("discount").alias("md"), F.sum("sales").alias("os"), F.sum("profit").alias("op"),
        *[F.sum(gain(dec(c))).alias(f"g{i}") for i, c in enumerate(caps)],
    )


def gain_and_stake(lines: DataFrame, caps: list[float]) -> DataFrame:
    """One row: the lines' profit and, per cap ``i``, gain ``G{i}``, stake ``P{i}``,
    affected orders ``O{i}`` and their sales ``S{i}`` (zeros when none)."""
    orders = _order_rollup(lines, caps)
    aggs = [F.coalesce(F.sum("op"), _zero()).alias("actual")]
    for i, c in enumerate(caps):
        hit = F.col("md") > dec(c)
        aggs += [
            F.coalesce(F.sum(f"g{i}"), _zero()).alias(f"G{i}"),
            F.coalesce(sum_if(hit, F.col("op")), _zero()).alias(f"P{i}"),
            count_if(hit).alias(f"O{i}"),
            F.coalesce(sum_if(hit, F.col("os")), _zero()).alias(f"S{i}"),
        ]
    return orders.agg(*aggs)


def cap_bounds(m: StarModel, year: int = 2024, caps: list[float] | None = None) -> DataFrame:
    """Per flat cap: upper bound ``G`` and lower bound ``-P`` on one year's profit change,
    in money and as a percent of the year's profit, with orders and revenue at risk."""
    caps = caps or CAPS
    one = gain_and_stake(m.lines.where(F.col("year") == year), caps)
    rows = F.explode(F.array(*[
        F.struct(dec(c).alias("cap"), F.col(f"G{i}").alias("G"), F.col(f"P{i}").alias("P"),
                 F.col(f"O{i}").alias("O"), F.col(f"S{i}").alias("S"))
        for i, c in enumerate(caps)
    ])).alias("x")
    long = one.select("actual", rows)
    return long.select(
        F.col("x.cap").alias("cap"), money("actual").alias("actual_profit"),
        money("x.G").alias("upper_bound_gain"), pct_r("x.G", "actual", 1).alias("upper_bound_gain_pct"),
        money(-F.col("x.P")).alias("lower_bound_gain"), pct_r(-F.col("x.P"), "actual", 1).alias("lower_bound_gain_pct"),
        F.col("x.O").cast("bigint").alias("orders_lost"), money("x.S").alias("revenue_at_risk_if_all_lost"),
    )


def cap_sensitivity(m: StarModel, year: int = 2024, cap: float = 0.30, rates: list[float] | None = None) -> DataFrame:
    """Profit change under one cap for a range of assumed order survival rates."""
    one = gain_and_stake(m.lines.where(F.col("year") == year), [cap])
    rates_col = F.explode(F.array(*[dec(s) for s in (rates or SURVIVAL_RATES)])).alias("s")
    long = one.select("actual", "G0", "P0", rates_col)
    change = F.col("G0") * F.col("s") - F.col("P0") * (F.lit(1) - F.col("s"))
    return long.select(
        F.col("s").alias("survival_rate"), money(change).alias("net_profit_change"),
        pct_r(change, "actual", 1).alias("pct_of_profit"),
    )


def cap_breakeven_survival(m: StarModel, year: int = 2024, cap: float = 0.30) -> DataFrame:
    """Gain, stake and the order survival rate at which capping breaks even."""
    one = gain_and_stake(m.lines.where(F.col("year") == year), [cap])
    return one.select(
        money("G0").alias("gain_if_all_survive"), money("P0").alias("profit_at_stake"),
        pct_r("P0", F.col("G0") + F.col("P0"), 1).alias("breakeven_survival_rate_pct"),
    )


def breakeven_caps(m: StarModel, min_lines: int = 200, fallback: float = 0.85) -> DataFrame:
    """Per sub-category: the highest nearest-five-point band whose margin is >= 0.

    Warning: when no retained band is profitable the ``fallback`` (0.85) applies,
    which hands the worst sub-category the loosest cap; sub-categories with no
    band of ``min_lines`` lines are left out entirely.
    """
    g = margin_grid(m.lines, min_lines)
    return g.groupBy("sub_category").agg(
        F.coalesce(F.max(F.when(F.col("margin") >= 0, F.col("discount_band"))), dec(fallback)).alias("breakeven_cap")
    )


def _capped_lines(m: StarModel, year: int, caps: DataFrame) -> DataFrame:
    """The year's lines whose sub-category, NULL included, has a cap."""
    c = caps.select("sub_category", F.col("breakeven_cap").alias("cap"))
    return join_null_safe(m.lines.where(F.col("year") == year), c, ["sub_category"]).where(F.col("cap").isNotNull())


def subcategory_cap_bounds(m: StarModel, year: int = 2024, min_lines: int = 200, fallback: float = 0.85) -> DataFrame:
    """Bounds on one year's profit change when each sub-category is capped at its own
    break-even band."""
    lines = _capped_lines(m, year, breakeven_caps(m, min_lines, fallback))
    hit = F.col("discount") > F.col("cap")
    orders = lines.groupBy("order_id").agg(
        count_if(hit).alias("hits"), F.sum(gain(F.col("cap"))).alias("g"), F.sum("profit").alias("p")
    )
    one = orders.agg(
        F.sum("hits").cast("bigint").alias("lines_repriced"),
        count_if(F.col("hits") > 0).alias("orders_touched"),
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("g"), _zero()).alias("G"),
        F.coalesce(sum_if(F.col("hits") > 0, F.col("p")), _zero()).alias("P"),
    )
    return one.select(
        F.lit("per sub-category cap at its own break-even").alias("policy"),
        F.coalesce("lines_repriced", F.lit(0).cast("bigint")).alias("lines_repriced"),
        "orders_touched", pct_r("orders_touched", "orders", 1).alias("pct_of_orders"),
        money("G").alias("upper_bound_gain"), money(-F.col("P")).alias("lower_bound_gain"),
    )


def _policy_row(lines: DataFrame, cap: Column, policy: str) -> DataFrame:
    hit = F.col("discount") > cap
    return lines.agg(
        count_if(hit).alias("lines_repriced"),
        F.countDistinct(F.when(hit, F.col("order_id"))).alias("orders_touched"),
        money(F.coalesce(F.sum(gain(cap)), _zero())).alias("upper_bound_gain"),
    ).select(F.lit(policy).alias("policy"), "lines_repriced", "orders_touched", "upper_bound_gain")


def compare_cap_policies(m: StarModel, year: int = 2024, flat: float = 0.30, min_lines: int = 200, fallback: float = 0.85) -> DataFrame:
    """A flat cap beside per-sub-category break-even caps: lines, orders, upper bound."""
    label = f"flat {round(flat * 100)}% cap"
    flat_row = _policy_row(m.lines.where(F.col("year") == year), dec(flat), label)
    per_row = _policy_row(_capped_lines(m, year, breakeven_caps(m, min_lines, fallback)), F.col("cap"), "per sub-category cap")
    return flat_row.unionByName(per_row)


def _two_year_margins(lines: DataFrame, keys: list[Column], base: int, current: int) -> DataFrame:
    return lines.where(F.col("year").isin(base, current)).groupBy(*keys).agg(
        sum_if(F.col("year") == base, F.col("sales")).alias("r0"),
        sum_if(F.col("year") == base, F.col("profit")).alias("p0"),
        sum_if(F.col("year") == current, F.col("sales")).alias("r1"),
        sum_if(F.col("year") == current, F.col("profit")).alias("p1"),
    )


def full_price_erosion(m: StarModel, base: int = 2021, current: int = 2024) -> DataFrame:
    """Margin change between two years for full-price and for discounted sales."""
    bucket = F.when(F.col("discount") == 0, "sold at full price").otherwise("sold at a discount")
    g = _two_year_margins(m.lines, [bucket.alias("bucket")], base, current)
    return g.select(
        "bucket", pct_r("p0", "r0", 2).alias("margin_base_pct"), pct_r("p1", "r1", 2).alias("margin_current_pct"),
        rnd(pct("p1", "r1") - pct("p0", "r0"), 2, 12).alias("change_pp"), money("r1").alias("revenue_current"),
    )


def full_price_margin_by_region(m: StarModel, base: int = 2021, current: int = 2024) -> DataFrame:
    """Margin change per region on undiscounted lines between two years."""
    g = _two_year_margins(m.lines.where(F.col("discount") == 0), [F.col("region")], base, current)
    return g.select(
        "region", pct_r("p0", "r0", 2).alias("full_price_margin_base_pct"),
        pct_r("p1", "r1", 2).alias("full_price_margin_current_pct"),
        rnd(pct("p1", "r1") - pct("p0", "r0"), 2, 12).alias("change_pp"),
    )


def recovery_bounds(lines: DataFrame, by: list[str], cap: float = 0.30, survival: float = 0.75) -> DataFrame:
    """Recovery bounds per group, each group's filters applied to the whole calculation:
    affected orders and their stake are found inside the group only."""
    c = dec(cap)
    orders = lines.groupBy(*by, "order_id").agg(
        F.max("discount").alias("md"), F.sum("profit").alias("op"), F.sum(gain(c)).alias("og")
    )
    g = orders.groupBy(*by).agg(
        F.coalesce(F.sum("og"), _zero()).alias("G"),
        F.coalesce(sum_if(F.col("md") > c, F.col("op")), _zero()).alias("P"),
    )
    s = dec(survival)
    return g.select(
        *by, money("G").alias("recovery_upper"), money(-F.col("P")).alias("recovery_lower"),
        money(F.col("G") * s - F.col("P") * (F.lit(1) - s)).alias("recovery_at_survival"),
        rnd(ratio("P", F.col("G") + F.col("P")), 4, 12).alias("breakeven_survival"),
    )


def margin_recovery_by_subcategory(m: StarModel, cap: float = 0.30, survival: float = 0.75) -> DataFrame:
    """Recovery bounds per calendar year and sub-category; cells do not add up to the whole."""
    out = recovery_bounds(m.dated(), ["year", "sub_category"], cap, survival)
    return out.withColumn("year", F.col("year").cast("int"))


def _outcome(lines: DataFrame, cap: Column) -> DataFrame:
    """One row: orders with a line above ``cap``, the gain ``G`` of capping them and the stake ``P``."""
    orders = lines.groupBy("order_id").agg(F.count_if(F.col("discount") > cap).alias("hits"), F.sum(gain(cap)).alias("g"), F.sum("profit").alias("p"))
    hit = F.col("hits") > 0
    return orders.agg(count_if(hit).alias("affected"), F.coalesce(F.sum("g"), _zero()).alias("G"), F.coalesce(sum_if(hit, F.col("p")), _zero()).alias("P"))


def board_decisions(m: StarModel, at_risk: DataFrame, year: int = 2024, flat: float = 0.30, won_back: float = 0.10) -> DataFrame:
    """Three decisions with the money that each option could bring.

    1: a flat discount cap, or one per sub-category at its break-even band. 2: full-price
    margins of each region raised to that of the best one. 3: a share of the ``at_risk``
    customers (with their lifetime ``profit``) won back.
    """
    lines = m.lines.where(F.col("year") == year)
    none = F.lit(None).cast("decimal(24,4)")
    caps = [
        _outcome(of, cap).select(
            F.lit(1).alias("decision_no"), F.lit(option).alias("option"), "affected", F.col("G").alias("gain"), (-F.col("P")).alias("loss"),
            ratio("P", F.col("G") + F.col("P")).alias("survival"),
        )
        for option, of, cap in (
            (f"flat {round(flat * 100)}% cap", lines, dec(flat)), ("per sub-category cap", _capped_lines(m, year, breakeven_caps(m)), F.col("cap")),
        )
    ]
    full_price = lines.where("discount = 0").groupBy("region").agg(
        F.countDistinct("order_id").alias("affected"), F.sum("sales").alias("rev"), F.coalesce(F.sum("profit"), _zero()).alias("pro")
    ).where("rev > 0").withColumn("margin", frac(ratio("pro", "rev")))
    best = full_price.agg(F.max("margin").alias("best"))
    gaps = full_price.crossJoin(F.broadcast(best)).select(
        F.lit(2), "region", "affected", F.when(F.col("margin") == F.col("best"), 0).otherwise(F.col("best") * F.col("rev") - F.col("pro")), none, none
    )
    back = at_risk.agg(F.count(F.lit(1)), (F.coalesce(F.sum("profit"), _zero()) * dec(won_back)).alias("gain")).select(
        F.lit(3), F.lit(f"win back {round(won_back * 100)}%"), "count(1)", "gain", none, none
    )
    return caps[0].union(caps[1]).union(gaps).union(back).select(
        "decision_no", "option", "affected", money("gain").alias("upper_gain"), money("loss").alias("lower_gain"), rnd("survival", 4, 12).alias("breakeven_survival")
    )
