"""Discount analysis: yearly discount depth, margin by discount band, deep-discount
cost, tiers, and the sub-category by band margin grid with its sign flips.

Three band rules are in use and kept apart: ten-point bands rounded down (with
zero on its own), five-point bands rounded to nearest, and five-point bands
rounded down.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.exprs import count_if, money, pct_r, ratio, rnd, sum_if, times100
from .model import StarModel


def dec(x: float | str, dtype: str = "decimal(4,2)") -> Column:
    """A decimal literal (parameters are exact, never floating point)."""
    return F.lit(Decimal(str(x))).cast(dtype)


def band_nearest(discount: str | Column = "discount", width: float = 0.05) -> Column:
    """Discount rounded to the nearest band edge, halves up, as ``decimal(4,2)``."""
    d = F.col(discount) if isinstance(discount, str) else discount
    steps = round(1 / width)
    return (F.round(d * steps, 0) / steps).cast("decimal(4,2)")


def band_floor(discount: str | Column = "discount", width: float = 0.05) -> Column:
    """Discount rounded down to a band edge, as ``decimal(4,2)``."""
    d = F.col(discount) if isinstance(discount, str) else discount
    steps = round(1 / width)
    return (F.floor(d * steps) / steps).cast("decimal(4,2)")


def discount_trend(m: StarModel, deep: float = 0.50) -> DataFrame:
    """Per year: mean and weighted discount, discount money, undiscounted line share,
    and line and revenue shares at or above ``deep``."""
    d = F.col("discount")
    g = m.dated().groupBy("year").agg(
        F.avg("discount").alias("avg_d"),
        F.sum("discount_value").alias("dv"),
        F.sum(F.when(F.col("discount_value").isNotNull(), F.col("gross_list_value"))).alias("glv"),
        F.count(F.lit(1)).alias("n"),
        count_if(d == 0).alias("n0"),
        count_if(d >= dec(deep)).alias("nd"),
        sum_if(d >= dec(deep), F.col("sales")).alias("rd"),
        F.sum("sales").alias("rev"),
    )
    return g.select(
        F.col("year").cast("int"),
        rnd(times100("avg_d"), 2, 12).alias("avg_discount_pct_unweighted"),
        pct_r("dv", "glv", 2).alias("avg_discount_pct_weighted"),
        money("dv").alias("discount_dollars"),
        pct_r("n0", "n", 1).alias("pct_lines_no_discount"),
        pct_r("nd", "n", 1).alias("pct_lines_deep"),
        pct_r("rd", "rev", 1).alias("pct_revenue_deep"),
    )


def _ten_point_band(d: Column) -> tuple[Column, Column]:
    b = (F.floor(d * 10) * 10).cast("int")
    label = F.when(d == 0, F.lit("00%")).otherwise(
        F.concat(F.lpad(b.cast("string"), 2, "0"), F.lit("-"), (b + 9).cast("string"), F.lit("%"))
    )
    edge = F.when(d == 0, F.lit(-1)).otherwise(b)
    return label, edge


def discount_band_margin(m: StarModel, min_lines: int = 1000) -> DataFrame:
    """Margin per ten-point band rounded down (zero discount on its own); bands with
    fewer than ``min_lines`` lines are dropped before line shares are taken."""
    label, edge = _ten_point_band(F.col("discount"))
    g = m.lines.groupBy(label.alias("discount_band")).agg(
        F.min(edge).alias("edge"), F.count(F.lit(1)).alias("lines"),
        F.sum("sales").alias("rev"), F.sum("profit").alias("pro"),
    ).where(F.col("lines") >= min_lines)
    g = g.withColumn("kept", F.sum("lines").over(Window.partitionBy()))
    return g.orderBy("edge").select(
        "discount_band", "lines", pct_r("lines", "kept", 1).alias("pct_of_lines"),
        money("rev").alias("revenue"), money("pro").alias("profit"), pct_r("pro", "rev", 2).alias("margin_pct"),
    )


def deep_discount_cost(m: StarModel, deep: float = 0.50) -> DataFrame:
    """What lines at or above ``deep`` cost, with profit averaged over calendar years."""
    years = len(m.years)
    g = m.lines.where(F.col("discount") >= dec(deep)).agg(
        F.count(F.lit(1)).alias("lines"), F.countDistinct("order_id").alias("orders_affected"),
        F.sum("sales").alias("rev"), F.sum("profit").alias("pro"), F.sum("discount_value").alias("dv"),
    )
    return g.select(
        "lines", "orders_affected", money("rev").alias("revenue"), money("pro").alias("profit"),
        pct_r("pro", "rev", 2).alias("margin_pct"),
        money(ratio("pro", F.lit(years))).alias("profit_per_year_avg"),
        money("dv").alias("discount_given_away"),
    )


def deep_discount_by_year(m: StarModel, deep: float = 0.50) -> DataFrame:
    """Lines at or above ``deep`` per calendar year: lines, revenue, profit, margin."""
    g = m.dated().where(F.col("discount") >= dec(deep)).groupBy("year").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("sales").alias("rev"), F.sum("profit").alias("pro")
    )
    return g.select(
        F.col("year").cast("int"), "lines", money("rev").alias("revenue"), money("pro").alias("profit"),
        pct_r("pro", "rev", 2).alias("margin_pct"),
    )


# Discount tiers: (inclusive lower edge, label), highest first; everything below the
# lowest edge (undiscounted lines included) is 'a under 20%'.
DISCOUNT_TIERS = [(0.50, "e 50%+"), (0.40, "d 40-49%"), (0.30, "c 30-39%"), (0.20, "b 20-29%")]


def discount_tier(tiers: list[tuple[float, str]] | None = None, below: str = "a under 20%") -> Column:
    expr = None
    for edge, label in tiers or DISCOUNT_TIERS:
        cond = F.col("discount") >= dec(edge)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(below)


def discount_tiers(m: StarModel, tiers: list[tuple[float, str]] | None = None) -> DataFrame:
    """Lines, revenue, profit and margin per discount tier (lower edges inclusive)."""
    g = m.lines.groupBy(discount_tier(tiers).alias("band")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("sales").alias("rev"), F.sum("profit").alias("pro")
    )
    return g.select(
        "band", "lines", money("rev").alias("revenue"), money("pro").alias("profit"),
        pct_r("pro", "rev", 2).alias("margin_pct"),
    )


def margin_grid(lines: DataFrame, min_lines: int = 200) -> DataFrame:
    """Unrounded sub-category by nearest five-point band cells with at least ``min_lines``
    lines: ``sub_category, discount_band, lines, rev, pro, margin``."""
    g = lines.groupBy("sub_category", band_nearest().alias("discount_band")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("sales").alias("rev"), F.sum("profit").alias("pro")
    )
    return g.where(F.col("lines") >= min_lines).withColumn("margin", ratio("pro", "rev"))


def discount_margin_grid(m: StarModel, min_lines: int = 200) -> DataFrame:
    """Lines, revenue and margin per sub-category and nearest five-point band."""
    g = margin_grid(m.lines, min_lines)
    return g.select(
        "sub_category", "discount_band", "lines", money("rev").alias("revenue"),
        pct_r("pro", "rev", 2).alias("margin_pct"),
    )


def margin_sign_flips(m: StarModel, min_lines: int = 200) -> DataFrame:
    """Bands where a sub-category's margin turns negative right after a profitable band."""
    g = margin_grid(m.lines, min_lines)
    w = Window.partitionBy("sub_category").orderBy(F.col("discount_band").asc_nulls_last())
    g = g.withColumns({
        "prev_band": F.lag("discount_band").over(w), "prev_margin": F.lag("margin").over(w),
    })
    flips = g.where((F.col("margin") < 0) & (F.col("prev_margin") >= 0))
    return flips.select(
        "sub_category",
        F.col("prev_band").alias("last_profitable_discount"),
        F.col("discount_band").alias("first_lossmaking_discount"),
        rnd(times100("prev_margin"), 2, 12).alias("margin_at_last_profitable_pct"),
        rnd(times100("margin"), 2, 12).alias("margin_at_first_lossmaking_pct"),
        F.col("lines").alias("lines_in_lossmaking_band"),
    )


def negative_band_summary(m: StarModel, min_lines: int = 200) -> DataFrame:
    """For sub-categories with a losing band: first losing band, highest profitable band
    and band counts."""
    g = margin_grid(m.lines, min_lines)
    neg = F.col("margin") < 0
    s = g.groupBy("sub_category").agg(
        F.min(F.when(neg, F.col("discount_band"))).alias("first_negative_band"),
        F.max(F.when(F.col("margin") >= 0, F.col("discount_band"))).alias("highest_profitable_band"),
        count_if(neg).alias("negative_bands"),
        F.count(F.lit(1)).alias("bands_observed"),
    )
    return s.where(F.col("negative_bands") > 0)


def margin_by_discount_band(m: StarModel) -> DataFrame:
    """Report view: revenue, profit and margin (a fraction) by discount rounded down to
    five points, with no minimum line count."""
    g = m.lines.groupBy(band_floor().alias("discount_band")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("sales").alias("rev"), F.sum("profit").alias("pro")
    )
    return g.select(
        "discount_band", "lines", money("rev").alias("revenue"), money("pro").alias("profit"),
        rnd(ratio("pro", "rev"), 4, 12).alias("margin"),
    )

