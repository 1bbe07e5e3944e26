"""Product performance: category shares, top and loss-making products, category
trends, margin by year, revenue/margin quadrants, chronic underperformers and the
Pareto curve.

Product attributes come from the product dimension (smallest value per id).
Rankings over all products use the distributed ranking helpers, never a window
without a partition key over the product list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.exprs import count_if, money, pct, pct_r, ratio, rnd, sum_if, times100
from ..functions.ranking import exact_median, running_rank
from .discounts import dec
from .model import StarModel


def _per_product(m: StarModel) -> DataFrame:
    """Figures per product. Names join the finished sums: text inside the aggregate would
    make Spark sort every line."""
    figures = m.lines.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("sales").alias("rev"), F.sum("profit").alias("pro"), F.avg("discount").alias("avg_d")
    )
    return figures.join(m.products.select("product_id", "product_name", "sub_category"), "product_id")


def category_performance(m: StarModel) -> DataFrame:
    """Revenue, profit, margin and shares at category and at sub-category level."""
    total = m.lines.agg(F.sum("sales").alias("t_rev"), F.sum("profit").alias("t_pro"))
    cat = m.lines.groupBy("category").agg(
        F.countDistinct("product_id").alias("products"), F.sum("sales").alias("rev"), F.sum("profit").alias("pro")
    ).crossJoin(F.broadcast(total))
    sub = m.lines.groupBy("category", "sub_category").agg(
        F.sum("sales").alias("rev"), F.sum("profit").alias("pro"), F.avg("discount").alias("avg_d")
    ).crossJoin(F.broadcast(total))
    cat_rows = cat.select(
        F.lit("category").alias("level"), "category", F.lit(None).cast("string").alias("sub_category"),
        "products", money("rev").alias("revenue"), pct_r("rev", "t_rev", 1).alias("pct_of_revenue"),
        money("pro").alias("profit"), pct_r("pro", "t_pro", 1).alias("pct_of_profit"),
        pct_r("pro", "rev", 2).alias("margin_pct"), F.lit(None).cast("decimal(12,2)").alias("avg_discount_pct"),
    )
    sub_rows = sub.select(
        F.lit("sub_category").alias("level"), "category", "sub_category", F.lit(None).cast("bigint").alias("products"),
        money("rev").alias("revenue"), pct_r("rev", "t_rev", 1).alias("pct_of_revenue"),
        money("pro").alias("profit"), F.lit(None).cast("decimal(12,1)").alias("pct_of_profit"),
        pct_r("pro", "rev", 2).alias("margin_pct"), rnd(times100("avg_d"), 2, 12).alias("avg_discount_pct"),
    )
    return cat_rows.unionByName(sub_rows)


def top_products(m: StarModel, n: int = 15, rankings: list[str] | None = None) -> DataFrame:
    """Top ``n`` products by revenue, by profit and by margin (revenue 0 left out of
    the margin ranking), ties by product id."""
    p = _per_product(m).withColumn("margin", ratio("pro", "rev"))
    value = {"revenue": F.col("rev"), "profit": F.col("pro"), "margin": F.col("margin")}
    out = None
    for name in rankings or ["revenue", "profit", "margin"]:
        src = p.where(F.col("rev") != 0) if name == "margin" else p
        top = src.orderBy(value[name].desc_nulls_last(), F.col("product_id").asc()).limit(n)
        w = Window.orderBy(value[name].desc_nulls_last(), F.col("product_id").asc())
        rows = top.select(
            F.lit(name).alias("order_by"), F.row_number().over(w).cast("int").alias("rank_no"), "product_id",
            F.substring("product_name", 1, 50).alias("product"), "sub_category", money("rev").alias("revenue"),
            money("pro").alias("profit"), pct_r("pro", "rev", 2).alias("margin_pct"),
        )
        out = rows if out is None else out.unionByName(rows)
    return out


def loss_making_products(m: StarModel, min_lines: int = 50, n: int = 20) -> DataFrame:
    """The ``n`` products losing the most money among those with ``min_lines`` lines."""
    p = _per_product(m).where((F.col("pro") < 0) & (F.col("lines") >= min_lines))
    order = [F.col("pro").asc(), F.col("product_id").asc()]
    top = p.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank_no"), "product_id",
        F.substring("product_name", 1, 45).alias("product"), "sub_category", "lines",
        money("rev").alias("revenue"), money("pro").alias("profit"), pct_r("pro", "rev", 2).alias("margin_pct"),
        rnd(times100("avg_d"), 1, 12).alias("avg_discount_pct"),
    )


def loss_making_summary(m: StarModel) -> DataFrame:
    """How many products lose money overall, their share, total loss and revenue."""
    p = _per_product(m)
    loss = F.col("pro") < 0
    g = p.agg(
        count_if(loss).alias("loss_making_products"), F.count(F.lit(1)).alias("total_products"),
        sum_if(loss, F.col("pro")).alias("loss"), sum_if(loss, F.col("rev")).alias("loss_rev"),
    )
    return g.select(
        "loss_making_products", "total_products",
        pct_r("loss_making_products", "total_products", 1).alias("pct_loss_making"),
        money("loss").alias("total_loss"), money("loss_rev").alias("revenue_at_a_loss"),
    )


def category_trend(m: StarModel, base: int = 2021, prior: int = 2023, current: int = 2024) -> DataFrame:
    """Per category: revenue and margin in the first and last year, the margin change
    and the latest profit change."""
    y = F.col("year")
    g = m.dated().groupBy("category").agg(
        sum_if(y == base, F.col("sales")).alias("r0"), sum_if(y == base, F.col("profit")).alias("p0"),
        sum_if(y == prior, F.col("profit")).alias("pp"),
        sum_if(y == current, F.col("sales")).alias("r1"), sum_if(y == current, F.col("profit")).alias("p1"),
    )
    return g.select(
        "category", money("r0").alias("revenue_base"), money("r1").alias("revenue_current"),
        pct_r("p0", "r0", 2).alias("margin_base_pct"), pct_r("p1", "r1", 2).alias("margin_current_pct"),
        rnd(pct("p1", "r1") - pct("p0", "r0"), 2, 12).alias("margin_change_pp"),
        money(F.col("p1") - F.col("pp")).alias("profit_change_latest"),
    )


def margin_excluding(m: StarModel, category: str = "Furniture") -> DataFrame:
    """Yearly company margin with and without one category."""
    keep = ~F.col("category").eqNullSafe(F.lit(category))
    g = m.dated().groupBy("year").agg(
        F.sum("sales").alias("rev"), F.sum("profit").alias("pro"),
        sum_if(keep, F.col("sales")).alias("rev_x"), sum_if(keep, F.col("profit")).alias("pro_x"),
    )
    return g.select(
        F.col("year").cast("int"), pct_r("pro", "rev", 2).alias("margin_all_pct"),
        pct_r("pro_x", "rev_x", 2).alias("margin_excluding_pct"),
    )


def margin_by_year(m: StarModel, years: list[int] | None = None) -> DataFrame:
    """One margin column per year for each sub-category, and the first-to-last change."""
    ys = years or m.years
    y = F.col("year")
    aggs = []
    for yr in ys:
        aggs += [sum_if(y == yr, F.col("sales")).alias(f"r{yr}"), sum_if(y == yr, F.col("profit")).alias(f"p{yr}")]
    g = m.dated().groupBy("category", "sub_category").agg(*aggs)
    first, last = ys[0], ys[-1]
    return g.select(
        "category", "sub_category",
        *[pct_r(f"p{yr}", f"r{yr}", 2).alias(f"margin_{yr}_pct") for yr in ys],
        rnd(pct(f"p{last}", f"r{last}") - pct(f"p{first}", f"r{first}"), 2, 12).alias("change_pp"),
    )


QUADRANTS = ["1 high rev / high margin", "2 HIGH REV / LOW MARGIN", "3 low rev / high margin", "4 low rev / low margin"]


def _quadrant_products(m: StarModel, min_lines: int) -> DataFrame:
    p = _per_product(m).where(F.col("lines") >= min_lines).withColumn("margin", ratio("pro", "rev"))
    keyed = p.withColumn("_all", F.lit(1))
    cut_rev = exact_median(keyed, ["_all"], "rev", "cut_rev")
    cut_margin = exact_median(keyed, ["_all"], "margin", "cut_margin")
    cuts = cut_rev.join(cut_margin, "_all")
    j = keyed.join(F.broadcast(cuts), "_all")
    hi_r = F.col("rev") >= F.col("cut_rev")
    hi_m = F.col("margin") >= F.col("cut_margin")
    q = (F.when(hi_r & hi_m, QUADRANTS[0]).when(hi_r, QUADRANTS[1]).when(hi_m, QUADRANTS[2]).otherwise(QUADRANTS[3]))
    return j.withColumn("quadrant", q)


def revenue_margin_quadrants(m: StarModel, min_lines: int = 50) -> DataFrame:
    """Established products split at median revenue and median margin (equal counts as
    high), summarised per quadrant."""
    q = _quadrant_products(m, min_lines).groupBy("quadrant").agg(
        F.count(F.lit(1)).alias("products"), F.sum("rev").alias("rev"), F.sum("pro").alias("pro"),
        F.avg("avg_d").alias("avg_d"),
    )
    return q.select(
        "quadrant", "products", money("rev").alias("revenue"), money("pro").alias("profit"),
        pct_r("pro", "rev", 2).alias("margin_pct"), rnd(times100("avg_d"), 1, 12).alias("avg_discount_pct"),
    )


def high_revenue_low_margin(m: StarModel, min_lines: int = 50, n: int = 20) -> DataFrame:
    """The ``n`` lowest-margin products with revenue at or above the median revenue and
    margin below the median margin."""
    p = _quadrant_products(m, min_lines).where(
        (F.col("rev") >= F.col("cut_rev")) & (F.col("margin") < F.col("cut_margin"))
    )
    order = [F.col("margin").asc(), F.col("product_id").asc()]
    top = p.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank_no"), "product_id",
        F.substring("product_name", 1, 45).alias("product"), "sub_category", money("rev").alias("revenue"),
        money("pro").alias("profit"), pct_r("pro", "rev", 2).alias("margin_pct"),
        rnd(times100("avg_d"), 1, 12).alias("avg_discount_pct"),
    )


def chronic_underperformers(m: StarModel, share: float = 0.75) -> DataFrame:
    """Sub-categories whose monthly margin sits below the company's in at least
    ``share`` of the months they sell in."""
    lines = m.dated()
    company = lines.groupBy("year_month").agg(ratio(F.sum("profit"), F.sum("sales")).alias("cm"))
    sub = lines.groupBy("category", "sub_category", "year_month").agg(
        ratio(F.sum("profit"), F.sum("sales")).alias("sm")
    )
    j = sub.join(F.broadcast(company), "year_month")
    g = j.groupBy("category", "sub_category").agg(
        F.count(F.lit(1)).alias("months_observed"),
        count_if(F.col("sm") < F.col("cm")).alias("months_below_company"),
        count_if(F.col("sm") < 0).alias("months_negative"),
        F.avg("sm").alias("avg_m"),
    )
    return g.select(
        "category", "sub_category", "months_observed", "months_below_company",
        pct_r("months_below_company", "months_observed", 0).alias("pct_months_below"),
        "months_negative", rnd(times100("avg_m"), 2, 12).alias("avg_monthly_margin_pct"),
        F.when(F.col("months_below_company") >= F.lit(share) * F.col("months_observed"), "CHRONIC")
        .otherwise("").alias("verdict"),
    )


def _pareto(m: StarModel) -> DataFrame:
    p = m.lines.groupBy("product_id").agg(F.sum("sales").alias("rev"))
    ranked = running_rank(p, [F.col("rev").desc_nulls_last(), F.col("product_id").asc()], "product_rank", {"cum": "rev"})
    total = p.agg(F.sum("rev").alias("total"), F.count(F.lit(1)).alias("total_products"))
    return ranked.crossJoin(F.broadcast(total))


def pareto_threshold(m: StarModel, share: float = 0.80) -> DataFrame:
    """Fewest top-revenue products whose revenue reaches ``share`` of the total."""
    r = _pareto(m)
    k = r.where(F.col("cum") >= F.col("total") * dec(share)).agg(
        F.min("product_rank").alias("products_to_reach_share"), F.first("total_products").alias("tp")
    )
    tp = r.agg(F.max("total_products").alias("total_products"))
    return k.crossJoin(tp).select(
        F.col("products_to_reach_share").cast("bigint"), "total_products",
        pct_r("products_to_reach_share", "total_products", 1).alias("pct_of_catalogue"),
    )


def pareto_curve(m: StarModel, step: int = 100) -> DataFrame:
    """Cumulative revenue share of the top products at rank 1 and every ``step``th rank."""
    r = _pareto(m).where((F.col("product_rank") == 1) | (F.col("product_rank") % step == 0))
    return r.select(
        F.col("product_rank").cast("bigint"), pct_r("cum", "total", 1).alias("cumulative_pct_of_revenue")
    )
