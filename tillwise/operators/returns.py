"""Returns analysis at order grain: summary, gross-to-net waterfall, rate trend, rates
by sub-category and region, most returned products, returned profit, returned
against kept orders, and the revenue/return-rate rank overlap.

Return counts come from the return fact (one row per returned order) or from
distinct order ids of flagged lines, never from line counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.exprs import money, pct_r, ratio, rnd, sum_if, times100
from .model import StarModel


def return_summary(m: StarModel) -> DataFrame:
    """Returned and total orders, return rate, returned revenue and profit, and the
    share of revenue returned."""
    r = m.returns.agg(
        F.count(F.lit(1)).alias("returned_orders"), F.sum("order_sales").alias("rr"), F.sum("order_profit").alias("rp")
    )
    t = m.lines.agg(F.countDistinct("order_id").alias("total_orders"), F.sum("sales").alias("rev"))
    return r.crossJoin(t).select(
        "returned_orders", "total_orders", pct_r("returned_orders", "total_orders", 2).alias("return_rate_pct"),
        money("rr").alias("returned_revenue"), money("rp").alias("returned_profit"),
        pct_r("rr", "rev", 2).alias("pct_of_revenue_returned"),
    )


def gross_to_net(m: StarModel) -> DataFrame:
    """Gross, returns (negative) and net revenue and profit as three ordered rows."""
    ret = F.col("is_returned")
    g = m.lines.agg(
        F.sum("sales").alias("gr"), F.sum("profit").alias("gp"),
        F.coalesce(sum_if(ret, F.col("sales")), F.lit(0)).alias("rr"),
        F.coalesce(sum_if(ret, F.col("profit")), F.lit(0)).alias("rp"),
        sum_if(~ret, F.col("sales")).alias("nr"), sum_if(~ret, F.col("profit")).alias("np"),
    )
    def step(no: int, name: str, r, p, margin: bool):
        return F.struct(
            F.lit(no).alias("step_no"), F.lit(name).alias("step"), r.cast("decimal(24,4)").alias("r"),
            p.cast("decimal(24,4)").alias("p"), F.lit(margin).alias("m"),
        )
    rows = F.explode(F.array(
        step(1, "Gross", F.col("gr"), F.col("gp"), True),
        step(2, "Returns", -F.col("rr"), -F.col("rp"), False),
        step(3, "Net", F.col("nr"), F.col("np"), True),
    )).alias("x")
    s = g.select(rows)
    return s.select(
        F.col("x.step_no").cast("int").alias("step_no"), F.col("x.step").alias("step"),
        money("x.r").alias("revenue"), money("x.p").alias("profit"),
        F.when(F.col("x.m"), pct_r("x.p", "x.r", 2)).alias("margin_pct"),
    )


def return_rate_trend(m: StarModel) -> DataFrame:
    """Return rate per year and per month of the order date (0 when nothing returned);
    returned revenue on year rows only."""
    d = m.dated()
    ret = m.returns.where(F.col("date_key").between(F.lit(m.start), F.lit(m.end)))
    out = None
    for grain, fmt in (("year", "yyyy"), ("month", "yyyy-MM")):
        o = d.groupBy(F.date_format("order_date", fmt).alias("period")).agg(F.countDistinct("order_id").alias("orders"))
        r = ret.groupBy(F.date_format("date_key", fmt).alias("period")).agg(
            F.count(F.lit(1)).alias("ro"), F.sum("order_sales").alias("rs")
        )
        j = o.join(r, "period", "left").withColumn("ro", F.coalesce("ro", F.lit(0).cast("bigint")))
        rows = j.select(
            F.lit(grain).alias("grain"), "period", "orders", F.col("ro").alias("returned_orders"),
            pct_r("ro", "orders", 2).alias("return_rate_pct"),
            (money("rs") if grain == "year" else F.lit(None).cast("decimal(20,2)")).alias("returned_revenue"),
        )
        out = rows if out is None else out.unionByName(rows)
    return out


def _return_rates(lines: DataFrame, keys: list[str]) -> DataFrame:
    ret = F.col("is_returned")
    return lines.groupBy(*keys).agg(
        F.countDistinct("order_id").alias("orders_touching"),
        F.countDistinct(F.when(ret, F.col("order_id"))).alias("returned_orders"),
        sum_if(ret, F.col("sales")).alias("rr"), F.sum("sales").alias("rev"),
    )


def return_rate_by(m: StarModel) -> DataFrame:
    """Return rate per sub-category and per region, over the orders touching each."""
    def rows(dim: str, keys: list[str], group: str, category):
        g = _return_rates(m.lines, keys)
        return g.select(
            F.lit(dim).alias("dimension"), category.alias("category"), F.col(group).alias("group_value"),
            "orders_touching", "returned_orders", pct_r("returned_orders", "orders_touching", 2).alias("return_rate_pct"),
            money("rr").alias("revenue_on_returned_orders"), pct_r("rr", "rev", 2).alias("pct_revenue_returned"),
        )
    return rows("sub_category", ["category", "sub_category"], "sub_category", F.col("category")).unionByName(
        rows("region", ["region"], "region", F.lit(None).cast("string"))
    )


def top_returned_products(m: StarModel, min_orders: int = 200, n: int = 15) -> DataFrame:
    """The ``n`` products with the highest return rate among those on ``min_orders`` orders."""
    ret = F.col("is_returned")
    per_order = m.lines.groupBy("product_id", "order_id").agg(F.count_if(ret).alias("flagged"), F.sum("sales").alias("rev"))
    p = per_order.groupBy("product_id").agg(
        F.count("order_id").alias("orders"), F.count_if(F.col("flagged") > 0).alias("returned"), F.sum("rev").alias("rev")
    ).where(F.col("orders") >= min_orders).withColumn("rate", ratio("returned", "orders"))
    p = p.join(m.products.select("product_id", "product_name", "sub_category"), "product_id")
    order = [F.col("rate").desc_nulls_last(), F.col("product_id").asc()]
    top = p.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank_no"), "product_id",
        F.substring("product_name", 1, 45).alias("product"), "sub_category", "orders", "returned",
        pct_r("returned", "orders", 2).alias("return_rate_pct"), money("rev").alias("revenue"),
    )


def returned_profit_by_year(m: StarModel) -> DataFrame:
    """Orders, revenue, profit and margin booked on returned orders, per calendar year."""
    r = m.returns.where(F.col("date_key").between(F.lit(m.start), F.lit(m.end)))
    g = r.groupBy(F.year("date_key").alias("year")).agg(
        F.count(F.lit(1)).alias("returned_orders"), F.sum("order_sales").alias("rs"), F.sum("order_profit").alias("rp")
    )
    return g.select(
        F.col("year").cast("int"), "returned_orders", money("rs").alias("revenue_on_returned_orders"),
        money("rp").alias("profit_on_returned_orders"), pct_r("rp", "rs", 2).alias("margin_on_returned_pct"),
    )


def returned_vs_kept(m: StarModel) -> DataFrame:
    """Returned against kept orders: count, order value, discount, margin, units per line."""
    g = m.lines.groupBy(F.when(F.col("is_returned"), "returned").otherwise("kept").alias("bucket")).agg(
        F.countDistinct("order_id").alias("orders"), F.sum("sales").alias("rev"), F.sum("profit").alias("pro"),
        F.avg("discount").alias("avg_d"), F.avg("quantity").alias("avg_q"),
    )
    return g.select(
        "bucket", "orders", money(ratio("rev", "orders")).alias("aov"), rnd(times100("avg_d"), 2, 12).alias("avg_discount_pct"),
        pct_r("pro", "rev", 2).alias("margin_pct"), rnd("avg_q", 2, 12).alias("avg_units_per_line"),
    )


def return_rank_overlap(m: StarModel, top: int = 6) -> DataFrame:
    """Sub-categories ranked by revenue and by return rate, flagged when in the top
    ``top`` of both, with net profit and margin after returns."""
    ret = F.col("is_returned")
    g = m.lines.groupBy("category", "sub_category").agg(
        F.sum("sales").alias("rev"), F.countDistinct("order_id").alias("orders"),
        F.countDistinct(F.when(ret, F.col("order_id"))).alias("ro"),
        F.coalesce(sum_if(ret, F.col("sales")), F.lit(0)).alias("rr"),
        sum_if(~ret, F.col("profit")).alias("np"),
    ).withColumn("rate", ratio("ro", "orders"))
    g = g.withColumns({
        "revenue_rank": F.rank().over(Window.orderBy(F.col("rev").desc_nulls_last())).cast("int"),
        "return_rate_rank": F.rank().over(Window.orderBy(F.col("rate").desc_nulls_last())).cast("int"),
    })
    both = (F.col("revenue_rank") <= top) & (F.col("return_rate_rank") <= top)
    return g.select(
        "category", "sub_category", "revenue_rank", "return_rate_rank", money("rev").alias("revenue"),
        pct_r("ro", "orders", 2).alias("return_rate_pct"), money("rr").alias("revenue_on_returned_orders"),
        money("np").alias("net_profit_after_returns"),
        pct_r("np", F.col("rev") - F.col("rr"), 2).alias("net_margin_pct"),
        F.when(both, "TOP SELLER + HIGH RETURNS").otherwise("").alias("flag"),
    )
