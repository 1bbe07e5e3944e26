"""Customer analytics: top customers, concentration, repeat rate, cohorts, RFM scores
and segments, activity and order-frequency bands.

A customer rollup (orders, lines, revenue, profit, first and last order) is the
shared shape; ranks over all customers use the distributed ranking helpers.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.exprs import count_if, money, month_number, pct_r, ratio, rnd, sum_if
from ..functions.ranking import ntile_from_rank, row_number_global, running_rank
from .model import StarModel

AS_OF = dt.date(2024, 12, 31)


def customer_rollup(lines: DataFrame) -> DataFrame:
    """One row per customer: orders, lines, revenue, profit, first and last order date."""
    return lines.groupBy("customer_id").agg(
        F.countDistinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("sales").alias("revenue"),
        F.sum("profit").alias("profit"),
        F.min("order_date").alias("first_date"),
        F.max("order_date").alias("last_date"),
    )


def top_customers(m: StarModel, n: int = 20) -> DataFrame:
    """The ``n`` customers with the most revenue, with masked names (never real ones)."""
    order = [F.col("revenue").desc_nulls_last(), F.col("customer_id").asc()]
    top = customer_rollup(m.lines).orderBy(*order).limit(n)
    top = top.withColumn("rank_no", F.row_number().over(Window.orderBy(*order)).cast("int"))
    j = top.join(m.customers.select("customer_id", "customer_name_masked", "segment"), "customer_id", "left")
    return j.select(
        "rank_no", "customer_id", "customer_name_masked", "segment", "orders", money("revenue").alias("revenue"),
        money("profit").alias("profit"), pct_r("profit", "revenue", 1).alias("margin_pct"),
        F.col("last_date").alias("last_order"),
    )


def customer_concentration(m: StarModel, tops: list[float] | None = None) -> DataFrame:
    """Share of revenue held by the top ``t`` fraction of customers, for each ``t``."""
    tops = tops or [0.01, 0.10, 0.20, 0.50]
    per = m.lines.groupBy("customer_id").agg(F.sum("sales").alias("rev"))
    ranked = running_rank(per, [F.col("rev").desc_nulls_last(), F.col("customer_id").asc()], "rk", {"cum": "rev"})
    stats = per.agg(F.count(F.lit(1)).alias("n"), F.sum("rev").alias("total"))
    shares = stats.select("n", "total", F.explode(F.array(*[F.lit(Decimal(str(t))).cast("decimal(4,2)") for t in tops])).alias("top_share"))
    shares = shares.withColumn("k", F.floor(F.col("top_share") * F.col("n")).cast("bigint"))
    j = shares.join(ranked.select("rk", "cum"), shares["k"] == ranked["rk"], "left")
    return j.select(
        "top_share", F.col("k").alias("customers_in_bucket"),
        F.when(F.col("k") > 0, pct_r("cum", "total", 1)).alias("pct_of_revenue"),
    )


def repeat_rate(m: StarModel) -> DataFrame:
    """Repeat customers (two or more orders), their share of customers and revenue, and
    the wrong line-based rate for contrast."""
    c = customer_rollup(m.lines)
    rep = F.col("orders") >= 2
    g = c.agg(
        F.count(F.lit(1)).alias("customers"), count_if(rep).alias("repeat_customers"),
        sum_if(rep, F.col("revenue")).alias("rep_rev"), F.sum("revenue").alias("rev"),
        count_if(F.col("lines") >= 2).alias("multi_line"),
    )
    return g.select(
        "customers", "repeat_customers", pct_r("repeat_customers", "customers", 1).alias("repeat_rate_pct"),
        pct_r("rep_rev", "rev", 1).alias("pct_revenue_from_repeat"),
        pct_r("multi_line", "customers", 1).alias("wrong_repeat_rate_on_lines"),
    )


def cohort_retention(m: StarModel, max_offset: int = 12) -> DataFrame:
    """Per first-order-month cohort and offset 0..``max_offset``: share of the cohort
    active exactly that many calendar months later (0 when none, 100 at offset 0)."""
    active = m.lines.select("customer_id", month_number("order_date").alias("mi")).distinct()
    first = active.groupBy("customer_id").agg(F.min("mi").alias("cohort_mi"))
    sizes = first.groupBy("cohort_mi").agg(F.count(F.lit(1)).alias("cohort_size"))
    counts = (
        active.join(first, "customer_id")
        .withColumn("months_since", (F.col("mi") - F.col("cohort_mi")).cast("int"))
        .where(F.col("months_since").between(0, max_offset))
        .groupBy("cohort_mi", "months_since")
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    offsets = F.explode(F.sequence(F.lit(0), F.lit(max_offset))).alias("months_since")
    grid = sizes.select("cohort_mi", "cohort_size", offsets)
    j = grid.join(counts, ["cohort_mi", "months_since"], "left").withColumn(
        "active_customers", F.coalesce("active_customers", F.lit(0).cast("bigint"))
    )
    label = F.format_string("%04d-%02d", F.floor(F.col("cohort_mi") / 12).cast("int"), (F.col("cohort_mi") % 12 + 1).cast("int"))
    return j.select(
        label.alias("cohort"), "months_since", "cohort_size", "active_customers",
        pct_r("active_customers", "cohort_size", 1).alias("retention_pct"),
    )


ACQUISITION_WINDOWS = [
    (dt.date(2022, 10, 1), dt.date(2023, 3, 31)),
    (dt.date(2023, 4, 1), dt.date(2023, 9, 30)),
    (dt.date(2023, 10, 1), dt.date(2024, 3, 31)),
]


def acquisition_windows(m: StarModel, windows: list[tuple[dt.date, dt.date]] | None = None) -> DataFrame:
    """Customers first seen in each inclusive date window: count, mean lifetime orders,
    reorder rate and mean lifetime revenue."""
    c = customer_rollup(m.lines)
    label = None
    for a, b in windows or ACQUISITION_WINDOWS:
        cond = F.col("first_date").between(F.lit(a), F.lit(b))
        name = F.lit(f"{a.isoformat()}..{b.isoformat()}")
        label = F.when(cond, name) if label is None else label.when(cond, name)
    g = c.withColumn("acquisition_window", label).where(F.col("acquisition_window").isNotNull())
    g = g.groupBy("acquisition_window").agg(
        F.count(F.lit(1)).alias("customers"), F.avg("orders").alias("ao"),
        count_if(F.col("orders") >= 2).alias("re"), F.avg("revenue").alias("ar"),
    )
    return g.select(
        "acquisition_window", "customers", rnd("ao", 3, 12).alias("avg_lifetime_orders"),
        pct_r("re", "customers", 1).alias("pct_who_reordered"), money("ar").alias("avg_lifetime_revenue"),
    )


def cohort_quality(m: StarModel, as_of: dt.date = AS_OF) -> DataFrame:
    """Per acquisition year: customers, lifetime orders and revenue, reorder rate, and
    orders per month of exposure (at least one month)."""
    c = customer_rollup(m.lines)
    month = F.lit(Decimal("30.44"))
    days = F.datediff(F.lit(as_of), F.col("first_date")).cast("decimal(10,2)")
    c = c.withColumn("rate", ratio(F.col("orders") * month, F.greatest(month, days)))
    g = c.groupBy(F.year("first_date").alias("cohort_year")).agg(
        F.count(F.lit(1)).alias("customers_acquired"), F.avg("orders").alias("ao"), F.avg("revenue").alias("ar"),
        count_if(F.col("orders") >= 2).alias("re"), F.avg("rate").alias("opm"),
    )
    return g.select(
        F.col("cohort_year").cast("int"), "customers_acquired", rnd("ao", 2, 12).alias("avg_lifetime_orders"),
        money("ar").alias("avg_lifetime_revenue"), pct_r("re", "customers_acquired", 1).alias("pct_who_reordered"),
        rnd("opm", 3, 12).alias("orders_per_month_exposed"),
    )


def rfm_segment(r: Column, f: Column, mo: Column) -> Column:
    """RFM segment from quintile scores (1 is best); the first matching rule wins."""
    return (
        F.when((r <= 2) & (f <= 2) & (mo <= 2), "Champions")
        .when((r <= 2) & (mo <= 2), "Loyal high value")
        .when(r <= 2, "Recent, low value")
        .when((r >= 4) & (mo <= 2), "AT RISK - high value")
        .when((r >= 4) & (f >= 4), "Lost / one-off")
        .otherwise("Middle")
    )


def customer_rfm(m: StarModel, as_of: dt.date = AS_OF, tiles: int = 5) -> DataFrame:
    """Recency, frequency and monetary quintiles per customer (1 is best, ties by
    customer id) and the resulting segment."""
    c = customer_rollup(m.lines).select(
        "customer_id", F.datediff(F.lit(as_of), F.col("last_date")).cast("int").alias("recency_days"),
        F.col("orders").alias("frequency"), F.col("revenue").alias("monetary"), "profit",
        F.col("first_date").alias("first_order"), F.col("last_date").alias("last_order"),
    )
    cid = F.col("customer_id").asc()
    c = row_number_global(c, [F.col("recency_days").asc_nulls_last(), cid], "_rr")
    c = row_number_global(c, [F.col("frequency").desc_nulls_last(), cid], "_fr")
    c = row_number_global(c, [F.col("monetary").desc_nulls_last(), cid], "_mr")
    n = c.agg(F.count(F.lit(1)).alias("_n"))
    c = c.crossJoin(F.broadcast(n))
    r, f, mo = (ntile_from_rank(F.col(x), F.col("_n"), tiles) for x in ("_rr", "_fr", "_mr"))
    c = c.withColumns({"r_score": r, "f_score": f, "m_score": mo})
    return c.select(
        "customer_id", "recency_days", "frequency", "monetary", "profit", "first_order", "last_order",
        "r_score", "f_score", "m_score", (F.lit(tiles + 1) - F.col("r_score")).cast("int").alias("r_rank_display"),
        rfm_segment(F.col("r_score"), F.col("f_score"), F.col("m_score")).alias("rfm_segment"),
    )


def rfm_segments(m: StarModel, as_of: dt.date = AS_OF) -> DataFrame:
    """Per RFM segment: customers, revenue, both shares, mean quiet days and orders."""
    s = customer_rfm(m, as_of).groupBy("rfm_segment").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("monetary").alias("rev"),
        F.avg("recency_days").alias("ad"), F.avg("frequency").alias("af"),
    )
    w = Window.partitionBy()
    s = s.withColumns({"tc": F.sum("customers").over(w), "tr": F.sum("rev").over(w)})
    return s.select(
        "rfm_segment", "customers", pct_r("customers", "tc", 1).alias("pct_of_customers"),
        money("rev").alias("revenue"), pct_r("rev", "tr", 1).alias("pct_of_revenue"),
        F.round("ad", 0).cast("bigint").alias("avg_days_since_last_order"), rnd("af", 2, 12).alias("avg_orders"),
    )


AT_RISK = "AT RISK - high value"


def win_back_list(m: StarModel, as_of: dt.date = AS_OF, n: int = 20) -> DataFrame:
    """The ``n`` at-risk high-value customers with the most lifetime revenue."""
    order = [F.col("monetary").desc_nulls_last(), F.col("customer_id").asc()]
    top = customer_rfm(m, as_of).where(F.col("rfm_segment") == AT_RISK).orderBy(*order).limit(n)
    top = top.withColumn("rank_no", F.row_number().over(Window.orderBy(*order)).cast("int"))
    j = top.join(m.customers.select("customer_id", "customer_name_masked", "segment"), "customer_id", "left")
    return j.select(
        "rank_no", "customer_id", "customer_name_masked", "segment", F.col("frequency").alias("orders"),
        money("monetary").alias("lifetime_revenue"), money("profit").alias("lifetime_profit"),
        F.col("recency_days").alias("days_since_last_order"), "last_order",
    )


def at_risk_value(m: StarModel, as_of: dt.date = AS_OF) -> DataFrame:
    """Size of the at-risk high-value segment."""
    g = customer_rfm(m, as_of).where(F.col("rfm_segment") == AT_RISK).agg(
        F.count(F.lit(1)).alias("at_risk_customers"), F.sum("monetary").alias("rev"),
        F.sum("profit").alias("pro"), F.avg("recency_days").alias("ad"),
    )
    return g.select(
        "at_risk_customers", money("rev").alias("lifetime_revenue_at_risk"),
        money("pro").alias("lifetime_profit_at_risk"), F.round("ad", 0).cast("bigint").alias("avg_days_quiet"),
    )


def _activity(lines: DataFrame, by: list[Column]) -> DataFrame:
    return lines.groupBy(*by).agg(
        F.countDistinct("customer_id").alias("active_customers"), F.countDistinct("order_id").alias("orders"),
        F.sum("sales").alias("rev"),
    )


def customer_activity(m: StarModel) -> DataFrame:
    """Active customers, orders and per-customer figures per year and overall; distinct
    counts are recomputed for the overall row, never summed."""
    yearly = _activity(m.dated(), [F.col("year").cast("int").alias("year")])
    overall = _activity(m.lines, []).select(F.lit(None).cast("int").alias("year"), "*")
    both = yearly.unionByName(overall)
    return both.select(
        "year", "active_customers", "orders", rnd(ratio("orders", "active_customers"), 2, 12).alias("orders_per_customer"),
        money(ratio("rev", "active_customers")).alias("revenue_per_customer"),
    )


# Lifetime order-count bands: (label, lowest count, highest count or None).
FREQUENCY_BANDS = [("1 order", 1, 1), ("2 orders", 2, 2), ("3-5 orders", 3, 5), ("6-10 orders", 6, 10), ("11+ orders", 11, None)]


def order_frequency(m: StarModel) -> DataFrame:
    """Customers, their share and their orders per band of lifetime order count."""
    o = F.col("orders")
    band = None
    for label, lo, hi in FREQUENCY_BANDS:
        cond = (o >= lo) if hi is None else o.between(lo, hi)
        band = F.when(cond, label) if band is None else band.when(cond, label)
    c = customer_rollup(m.lines).withColumn("frequency_band", band)
    g = c.groupBy("frequency_band").agg(F.count(F.lit(1)).alias("customers"), F.sum("orders").cast("bigint").alias("orders"))
    g = g.withColumn("total", F.sum("customers").over(Window.partitionBy()))
    return g.select("frequency_band", "customers", pct_r("customers", "total", 1).alias("pct_of_customers"), "orders")


def repeat_customers_by_year(m: StarModel) -> DataFrame:
    """Per year: customers, customers with two or more orders inside that year, and
    their share; years are not additive."""
    per = m.dated().groupBy("year", "customer_id").agg(F.countDistinct("order_id").alias("o"))
    g = per.groupBy("year").agg(F.count(F.lit(1)).alias("customers"), count_if(F.col("o") >= 2).alias("repeat_customers"))
    return g.select(
        F.col("year").cast("int"), "customers", "repeat_customers",
        rnd(ratio("repeat_customers", "customers"), 4, 12).alias("repeat_rate"),
    )


def new_customers_by_month(m: StarModel) -> DataFrame:
    """Per calendar month: customers whose first order ever falls in it, and customers
    active in it; months without any are 0."""
    first = m.lines.groupBy("customer_id").agg(F.min("order_date").alias("fd"))
    new = first.groupBy(F.date_format("fd", "yyyy-MM").alias("year_month")).agg(F.count(F.lit(1)).alias("new_customers"))
    act = m.dated().groupBy("year_month").agg(F.countDistinct("customer_id").alias("active_customers"))
    spine = m.calendar.select("year_month").distinct()
    j = spine.join(new, "year_month", "left").join(act, "year_month", "left")
    zero = F.lit(0).cast("bigint")
    return j.select("year_month", F.coalesce("new_customers", zero).alias("new_customers"),
                    F.coalesce("active_customers", zero).alias("active_customers"))
