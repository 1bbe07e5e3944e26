"""Named report measures evaluated under any grouping and filter.

``evaluate(model, measures, by, filters)`` computes each requested measure per
group. Measures that need the same facts and filters share one ``groupBy``; those
that shift or lift filters (last year, year to date, share of total, all regions,
company margin, new customers) run a second aggregate without those filters and are
joined back on the group keys. Distinct counts, repeat customers and recovery bounds are
recomputed at each grain, never summed from finer groups. For subtotals each line
counts once per level, so every level comes out of the same pass.

Ratios are fractions (not percentages) and NULL on a zero denominator.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.exprs import count_if, money, month_number, ratio, rnd, sum_if
from ..functions.ranking import rank_within, running_rank
from .discounts import band_floor, dec
from ..functions.joins import join_null_safe
from .model import StarModel
from .whatif import gain

PRODUCT_KEYS = {"product_id", "product_name", "category", "sub_category"}
GEOGRAPHY_KEYS = {"country", "region", "state", "city", "postal_code"}
DATE_KEYS = {"year", "year_month", "month_no", "order_date"}


# A task tells apart the orders of about so many lines, however many there are.
LINES_COUNTED_AT_ONCE = 250_000


# Base measures that count each order or customer of a cell once, and the column that names it.
COUNTED = {"Orders": "order_id", "Returned Orders": "order_id", "Customers": "customer_id"}


# Line-level base aggregates behind the additive and ratio measures.
def _base_aggs() -> dict[str, Column]:
    ret = F.col("is_returned")
    d = F.col("discount")
    return {
        "Revenue": F.sum("sales"),
        "Profit": F.sum("profit"),
        "Units": F.sum("quantity").cast("bigint"),
        "Discount Value": F.sum("discount_value"),
        "Gross List Value": F.sum("gross_list_value"),
        "Order Lines": F.count(F.lit(1)),
        "_avg_discount": F.avg("discount"),
        "_glv_with_dv": F.sum(F.when(F.col("discount_value").isNotNull(), F.col("gross_list_value"))),
        "Returned Revenue": sum_if(ret, F.col("sales")),
        "Returned Profit": sum_if(ret, F.col("profit")),
        "Revenue at 30%+ Discount": sum_if(d >= dec(0.30), F.col("sales")),
        "Profit at 30%+ Discount": sum_if(d >= dec(0.30), F.col("profit")),
        "Profit at 50%+ Discount": sum_if(d >= dec(0.50), F.col("profit")),
    }


def _derived() -> dict[str, Column]:
    c = F.col
    zero = F.lit(0).cast("decimal(24,4)")
    net_rev = c("`Revenue`") - F.coalesce(c("`Returned Revenue`"), zero)
    net_pro = c("`Profit`") - F.coalesce(c("`Returned Profit`"), zero)
    return {
        "Margin %": ratio(c("`Profit`"), c("`Revenue`")),
        "AOV": ratio(c("`Revenue`"), c("`Orders`")),
        "Avg Lines per Order": ratio(c("`Order Lines`"), c("`Orders`")),
        "Revenue per Customer": ratio(c("`Revenue`"), c("`Customers`")),
        "Avg Order Profit": ratio(c("`Profit`"), c("`Orders`")),
        "Orders per Customer": ratio(c("`Orders`"), c("`Customers`")),
        "Discount % (weighted)": ratio(c("`Discount Value`"), c("_glv_with_dv")),
        "Discount % (unweighted)": c("_avg_discount"),
        "Return Rate %": ratio(c("`Returned Orders`"), c("`Orders`")),
        "Net Revenue": net_rev,
        "Net Profit": net_pro,
        "Net Margin %": ratio(net_pro, net_rev),
        "% Revenue Deeply Discounted": ratio(c("`Revenue at 30%+ Discount`"), c("`Revenue`")),
    }


RECOVERY = ["Margin Recovery (Upper)", "Margin Recovery (Lower)", "Margin Recovery (at stated survival)", "Break-even Survival Rate"]
REPEAT = ["Repeat Customers", "Repeat Rate %"]
TIME = ["Revenue LY", "Profit LY", "Margin % LY", "Revenue YoY", "Revenue YoY %", "Profit YoY %", "Margin Change (pp)"]
SHARES = ["% of Total Revenue", "% of Total Profit", "Revenue (All Regions)", "Margin % vs Company"]
RUNNING = ["Revenue YTD", "Revenue Rolling 12M", "Revenue 3M Moving Avg"]
RANKS = ["Revenue Rank", "Cumulative Revenue %"]
OTHERS = ["New Customers", "Seasonality Index", "Last Refresh"]
TARGET = ["Revenue Target", "Target Attainment %", "Target Variance", "Target Status"]

BASE = [
    "Revenue", "Profit", "Units", "Discount Value", "Gross List Value", "Order Lines", "Orders", "Customers",
    "Returned Orders", "Returned Revenue", "Returned Profit", "Revenue at 30%+ Discount",
    "Profit at 30%+ Discount", "Profit at 50%+ Discount",
]
RATIOS = [
    "Margin %", "AOV", "Avg Lines per Order", "Revenue per Customer", "Avg Order Profit", "Orders per Customer",
    "Discount % (weighted)", "Discount % (unweighted)", "Return Rate %", "Net Revenue", "Net Profit",
    "Net Margin %", "% Revenue Deeply Discounted",
]
# Every measure ``evaluate`` knows.
MEASURES = BASE + RATIOS + RECOVERY + REPEAT + TIME + RUNNING + SHARES + RANKS + OTHERS + TARGET

# Base aggregates each derived measure is computed from.
NEEDS = {
    "Margin %": ["Profit", "Revenue"], "AOV": ["Revenue", "Orders"], "Avg Lines per Order": ["Order Lines", "Orders"],
    "Revenue per Customer": ["Revenue", "Customers"], "Avg Order Profit": ["Profit", "Orders"],
    "Orders per Customer": ["Orders", "Customers"], "Discount % (weighted)": ["Discount Value", "_glv_with_dv"],
    "Discount % (unweighted)": ["_avg_discount"], "Return Rate %": ["Returned Orders", "Orders"],
    "Net Revenue": ["Revenue", "Returned Revenue"], "Net Profit": ["Profit", "Returned Profit"],
    "Net Margin %": ["Revenue", "Returned Revenue", "Profit", "Returned Profit"],
    "% Revenue Deeply Discounted": ["Revenue at 30%+ Discount", "Revenue"],
    **{m: ["Revenue", "Profit"] for m in TIME + SHARES},
    **{m: ["Revenue"] for m in TARGET + RANKS},
}


def _needed_base(measures: list[str]) -> list[str]:
    need = [m for m in measures if m in BASE]
    for m in measures:
        need += NEEDS.get(m, [])
    return list(dict.fromkeys(need)) or ["Order Lines"]


@dataclass(frozen=True)
class Cells:
    """The cells of a report visual: its grouping columns, its filters, and whether it shows
    subtotals (``level`` is how many leading columns a cell is grouped by)."""

    by: list[str]
    filters: dict[str, list] = field(default_factory=dict)
    subtotals: bool = False

    def keys(self, without: set[str] = frozenset()) -> list[str]:
        return ["level"] * self.subtotals + [k for k in self.by if k not in without]

    def of(self, df: DataFrame, without: set[str] = frozenset()) -> DataFrame:
        """The rows of ``df`` that some cell shows, with filters on columns ``without`` lifted
        and, for subtotals, each row once per level with the finer columns cleared."""
        for column, values in self.filters.items():
            if column in df.columns and column not in without:
                df = df.where(F.col(column).isin(list(values)))
        if self.subtotals:
            df = df.withColumn("level", F.explode(F.array(*map(F.lit, range(len(self.by) + 1)))))
            df = df.withColumns({k: F.when(F.col("level") > i, F.col(k)) for i, k in enumerate(self.by) if k in df.columns})
        return df


def _prepare(m: StarModel) -> DataFrame:
    return m.dated().withColumns({"discount_band": band_floor(), "_day": F.col("order_date")})


def _calendar(m: StarModel) -> DataFrame:
    """The calendar's days under the names that lines use."""
    day = F.col("date_key")
    return m.calendar.select(
        day.alias("order_date"), day.alias("_day"), F.year(day).alias("year"), F.month(day).alias("month_no"), F.date_format(day, "yyyy-MM").alias("year_month")
    )


def _last_year(m: StarModel, lines: DataFrame, cells: Cells) -> DataFrame:
    """Revenue and profit of each cell's dates moved back a year, also outside the date
    filters. Cells of days look up the same day (28 February for the 29th), coarser cells
    whole months, so a leap day is neither lost nor counted twice."""
    by_day = "order_date" in cells.by or "order_date" in cells.filters
    period = (lambda d: d) if by_day else month_number
    back = F.add_months("_day", -12) if by_day else month_number("_day") - 12
    dates = [k for k in cells.keys() if k in DATE_KEYS or k == "level"]
    wanted = cells.of(_calendar(m)).select(*dates, back.alias("_period")).distinct()
    groups = cells.keys(DATE_KEYS)
    sums = cells.of(lines, DATE_KEYS).groupBy(*groups, period(F.col("_day")).alias("_period")).agg(
        F.sum("sales").alias("_rev"), F.sum("profit").alias("_pro")
    )
    return sums.join(wanted, ["level"] * cells.subtotals + ["_period"]).groupBy(*cells.keys()).agg(
        F.sum("_rev").alias("_rev_ly"), F.sum("_pro").alias("_pro_ly")
    )


def _running(m: StarModel, lines: DataFrame, cells: Cells, shown: DataFrame) -> DataFrame:
    """Revenue from 1 January, of twelve months and per selling day of three months, each up
    to the last date of the cells in ``shown``.

    Each period is the difference of two running totals of the group's days. The dates asked
    for are sorted in among those days, so no calendar is filled up for any group.
    """
    dates = [k for k in cells.keys() if k in DATE_KEYS or k == "level"]
    groups = cells.keys(DATE_KEYS)
    last = cells.of(_calendar(m)).groupBy(*dates).agg(F.max("_day").alias("_to"))
    whole = F.col("_to") == F.last_day("_to")  # months that end with a whole month are whole months
    months_back = lambda n: F.when(whole, F.last_day(F.add_months("_to", -n))).otherwise(F.add_months("_to", -n))
    ends = {"to": F.col("_to"), "year": F.date_sub(F.trunc("_to", "year"), 1), "m12": months_back(12), "m3": months_back(3)}
    asked = join_null_safe(shown.select(*cells.keys()), last, dates).select(
        *[F.col(k).alias(f"_cell_{k}") for k in dates], *groups,
        F.explode(F.array(*[F.struct(F.lit(n).alias("name"), d.alias("day")) for n, d in ends.items()])).alias("_end"),
    )
    days = cells.of(lines, DATE_KEYS).groupBy(*groups, "_day").agg(F.sum("sales").alias("_rev"))
    days = days.withColumn("_days", F.lit(1)).unionByName(
        asked.select("*", F.col("_end.day").alias("_day"), F.col("_end.name").alias("_name")).drop("_end"), allowMissingColumns=True
    )
    so_far = Window.partitionBy(*groups).orderBy("_day", F.col("_name").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    totals = days.withColumns({"_sum": F.coalesce(F.sum("_rev").over(so_far), F.lit(0)), "_n": F.coalesce(F.sum("_days").over(so_far), F.lit(0))})
    at = lambda name, c: F.max(F.when(F.col("_name") == name, F.col(c)))
    wide = totals.where("_name IS NOT NULL").groupBy(*[k for k in groups if k != "level"], *[F.col(f"_cell_{k}").alias(k) for k in dates]).agg(
        *[at(n, c).alias(f"{c}_{n}") for n in ends for c in ("_sum", "_n")]
    )
    since = lambda n: F.when(F.col("_n_to") > F.col(f"_n_{n}"), F.col("_sum_to") - F.col(f"_sum_{n}"))
    return wide.select(
        *cells.keys(), since("year").alias("Revenue YTD"), since("m12").alias("Revenue Rolling 12M"),
        ratio(since("m3"), F.col("_n_to") - F.col("_n_m3")).alias("Revenue 3M Moving Avg"),
    )


def _new_customers(lines: DataFrame, cells: Cells) -> DataFrame:
    """Customers whose first order falls in a cell's dates. First is the first of the cell's
    region, product and so on; only date filters are lifted to find it."""
    first = cells.of(lines, DATE_KEYS).groupBy(*cells.keys(DATE_KEYS), "customer_id").agg(F.min("_day").alias("order_date"))
    dated = first.withColumns({"year": F.year("order_date"), "month_no": F.month("order_date"), "year_month": F.date_format("order_date", "yyyy-MM")})
    for column, values in cells.filters.items():
        if column in DATE_KEYS:
            dated = dated.where(F.col(column).isin(list(values)))
    if cells.subtotals:
        dated = dated.withColumns({k: F.when(F.col("level") > i, F.col(k)) for i, k in enumerate(cells.by) if k in DATE_KEYS})
    return dated.groupBy(*cells.keys()).agg(F.count(F.lit(1)).alias("New Customers"))


def _seasonality(m: StarModel, lines: DataFrame, cells: Cells) -> DataFrame:
    """A cell's calendar months, averaged over all years, against the average month (= 100)."""
    dates = [k for k in cells.keys() if k in DATE_KEYS or k == "level"]
    groups = cells.keys(DATE_KEYS)
    months = cells.of(lines, DATE_KEYS).groupBy(*groups, F.year("_day").alias("_y"), F.month("_day").alias("_m")).agg(F.sum("sales").alias("_rev"))
    wanted = cells.of(_calendar(m)).select(*dates, F.month("_day").alias("_m")).distinct()
    level = ["level"] * cells.subtotals
    mean = months.join(wanted, level + ["_m"]).groupBy(*cells.keys()).agg(F.avg("_rev").alias("_mean"))
    overall = months.groupBy(*groups).agg(F.avg("_rev").alias("_overall"))
    return join_null_safe(mean, overall, groups).select(*cells.keys(), (ratio("_mean", "_overall") * 100).alias("Seasonality Index"))


def evaluate(
    m: StarModel,
    measures: list[str],
    by: list[str] | None = None,
    filters: dict[str, list] | None = None,
    cap: float = 0.30,
    survival: float = 0.75,
    subtotals: bool = False,
) -> DataFrame:
    """Evaluate named measures per group of ``by`` under ``filters`` ({column: values}).

    Grouping and filter columns are line columns: ``order_date``, ``year``, ``year_month``,
    ``month_no``, ``region``, ``state``, ``city``, ``category``, ``sub_category``,
    ``product_name``, ``product_id``, ``segment``, ``ship_mode``, ``discount_band``.
    With ``subtotals`` every leading prefix of ``by`` is evaluated as well, as a report matrix
    shows it. ``level`` then says how many columns a row is grouped by, which tells a
    subtotal from a group without a value. Ranks are among the product names of a group.
    """
    cells = Cells(list(by or []), dict(filters or {}), subtotals)
    keys = cells.keys()
    asked = set(measures)
    if unknown := sorted(asked - set(MEASURES)):
        raise ValueError(f"unknown measures: {unknown}")
    if asked & set(RANKS) and "product_name" not in cells.by:
        raise ValueError("product names can only be ranked where product_name is a grouping column")
    lines = _prepare(m)
    cur = cells.of(lines)
    base = _base_aggs()
    needed = _needed_base(measures)
    g = cur.groupBy(*keys).agg(F.count(F.lit(1)).alias("_lines"), *[base[k].alias(k) for k in needed if k not in COUNTED])
    # Beside sums, a distinct count would keep a copy of every sum for each order in the memory of each task.
    for ident in dict.fromkeys(COUNTED[k] for k in needed if k in COUNTED):
        members = cur.groupBy(*keys, F.col(ident).alias("_id")).agg(F.bool_or("is_returned").alias("_returned"))
        counted = lambda k: F.when(F.col("_returned"), F.col("_id")) if k == "Returned Orders" else F.col("_id")
        counts = members.groupBy(*keys).agg(*[F.count(counted(k)).alias(k) for k in needed if COUNTED.get(k) == ident])
        g = join_null_safe(g, counts, keys)
    g = g.select("*", *[v.alias(k) for k, v in _derived().items() if k in asked])
    if asked & set(RECOVERY):
        c = dec(cap)
        s = dec(survival)
        orders = cur.groupBy(*keys, "order_id").agg(F.max("discount").alias("md"), F.sum("profit").alias("op"), F.sum(gain(c)).alias("og"))
        rec = orders.groupBy(*keys).agg(F.coalesce(F.sum("og"), F.lit(0)).alias("_G"), F.coalesce(sum_if(F.col("md") > c, F.col("op")), F.lit(0)).alias("_P"))
        rec = rec.select(
            *keys, F.col("_G").alias("Margin Recovery (Upper)"), (-F.col("_P")).alias("Margin Recovery (Lower)"),
            (F.col("_G") * s - F.col("_P") * (F.lit(1) - s)).alias("Margin Recovery (at stated survival)"),
            ratio("_P", F.col("_G") + F.col("_P")).alias("Break-even Survival Rate"),
        )
        g = join_null_safe(g, rec, keys)
    if asked & set(REPEAT):
        per = cur.groupBy(*keys, "customer_id").agg(F.countDistinct("order_id").alias("o"))
        rep = per.groupBy(*keys).agg(count_if(F.col("o") >= 2).alias("Repeat Customers"), F.count(F.lit(1)).alias("_cust"))
        rep = rep.withColumn("Repeat Rate %", ratio("Repeat Customers", "_cust")).drop("_cust")
        g = join_null_safe(g, rep, keys)
    if asked & set(RUNNING):
        g = join_null_safe(g, _running(m, lines, cells, g), keys)
    if "New Customers" in asked:
        g = join_null_safe(g, _new_customers(lines, cells), keys).withColumn("New Customers", F.coalesce("New Customers", F.lit(0)))
    if "Seasonality Index" in asked:
        g = join_null_safe(g, _seasonality(m, lines, cells), keys)
    if asked & set(RANKS):
        named = F.col("level") > cells.by.index("product_name") if subtotals else F.lit(True)
        others = cells.keys({"product_name"})
        ranked = rank_within(g.where(named).select(*keys, "Revenue"), others, "Revenue", "Revenue Rank", "_held", "_all")
        ranked = ranked.select(*keys, "`Revenue Rank`", ratio("_held", "_all").alias("Cumulative Revenue %"))
        g = join_null_safe(g, ranked, keys)
    if asked & set(TIME):
        g = join_null_safe(g, _last_year(m, lines, cells), keys, "full").select(
            "*", F.col("_rev_ly").alias("Revenue LY"), F.col("_pro_ly").alias("Profit LY"),
            ratio("_pro_ly", "_rev_ly").alias("Margin % LY"),
            (F.col("`Revenue`") - F.col("_rev_ly")).alias("Revenue YoY"),
            ratio(F.col("`Revenue`") - F.col("_rev_ly"), "_rev_ly").alias("Revenue YoY %"),
            ratio(F.col("`Profit`") - F.col("_pro_ly"), "_pro_ly").alias("Profit YoY %"),
            ((ratio(F.col("`Profit`"), F.col("`Revenue`")) - ratio("_pro_ly", "_rev_ly")) * 100).alias("Margin Change (pp)"),
        )
    if asked & set(SHARES):
        for lifted, sums in (
            (PRODUCT_KEYS, [F.sum("sales").alias("_tr"), F.sum("profit").alias("_tp")]),
            (GEOGRAPHY_KEYS, [F.sum("sales").alias("Revenue (All Regions)")]),
            (PRODUCT_KEYS | GEOGRAPHY_KEYS, [ratio(F.sum("profit"), F.sum("sales")).alias("_cm")]),
        ):
            rest = cells.keys(lifted)
            g = join_null_safe(g, cells.of(lines, lifted).groupBy(*rest).agg(*sums), rest)
        g = g.withColumns({
            "% of Total Revenue": ratio(F.col("`Revenue`"), "_tr"),
            "% of Total Profit": ratio(F.col("`Profit`"), "_tp"),
            "Margin % vs Company": (ratio(F.col("`Profit`"), F.col("`Revenue`")) - F.col("_cm")) * 100,
        })
    if asked & set(TARGET):
        g = _with_targets(m, lines, g, cells)
    if "Last Refresh" in asked:
        g = g.withColumn("Last Refresh", F.lit(f"Data through {m.end.day} {m.end:%b %Y}"))
    return g.select(*keys, *measures)


def _with_targets(m: StarModel, lines: DataFrame, g: DataFrame, cells: Cells) -> DataFrame:
    """Revenue Target sums the targets of the regions and calendar years that a cell's
    geography and dates select; products, customers and discounts have no effect on it (a
    month cell gets its whole year's target)."""
    level = ["level"] * cells.subtotals
    places = [k for k in cells.by if k in GEOGRAPHY_KEYS]
    dates = [k for k in cells.by if k in DATE_KEYS]
    not_places = set(cells.filters) - GEOGRAPHY_KEYS
    regions = cells.of(lines.withColumn("_region", F.col("region")), not_places).select(*level, *places, "_region").distinct()
    years = cells.of(_calendar(m).withColumn("_year", F.col("year"))).select(*level, *dates, "_year").distinct()
    t = m.targets.select(F.col("region").alias("_region"), F.col("year").alias("_year"), "revenue_target")
    keys = level + places + dates
    tc = t.join(regions, "_region").join(years, level + ["_year"]).groupBy(*keys).agg(F.sum("revenue_target").alias("Revenue Target"))
    g = join_null_safe(g, tc, keys, "full" if set(cells.by) == {*places, *dates} else "left")
    rev, tgt = F.col("`Revenue`"), F.col("`Revenue Target`")
    return g.withColumns({
        "Target Attainment %": ratio(rev, tgt),
        "Target Variance": rev - tgt,
        "Target Status": F.when(tgt.isNull(), "No target set").when(rev.isNull(), "No actuals")
        .when(rev >= tgt, "Met").otherwise("Missed"),
    })


def apply_role(m: StarModel, regions: list[str] | None) -> StarModel:
    """The model as a role sees it: ``None`` sees everything; otherwise lines, returns and
    targets are restricted to the listed regions and customer names are dropped."""
    if regions is None:
        return m
    keep = F.col("region").isin(list(regions))
    return StarModel(
        lines=m.lines.where(keep).drop("customer_name"), returns=m.returns.where(keep).drop("customer_name"), calendar=m.calendar,
        targets=m.targets.where(keep), customers=m.customers.drop("customer_name"), products=m.products,
        start=m.start, end=m.end,
    )


def headline_kpis(m: StarModel, cap: float = 0.30, survival: float = 0.75) -> DataFrame:
    """The margin page's ungrouped cards over all lines."""
    lines = m.lines
    ret = F.col("is_returned")
    g = lines.agg(
        F.sum("sales").alias("rev"), F.sum("profit").alias("pro"), F.countDistinct("order_id").alias("orders"),
        F.countDistinct("customer_id").alias("customers"), F.coalesce(sum_if(ret, F.col("sales")), F.lit(0)).alias("rr"),
    )
    r = m.returns.agg(F.count(F.lit(1)).alias("ro"))
    c = dec(cap)
    s = dec(survival)
    orders = lines.groupBy("order_id").agg(F.max("discount").alias("md"), F.sum("profit").alias("op"), F.sum(gain(c)).alias("og"))
    gp = orders.agg(F.coalesce(F.sum("og"), F.lit(0)).alias("G"), F.coalesce(sum_if(F.col("md") > c, F.col("op")), F.lit(0)).alias("P"))
    j = g.crossJoin(r).crossJoin(gp)
    return j.select(
        money("rev").alias("revenue"), money("pro").alias("profit"), rnd(ratio("pro", "rev"), 4, 12).alias("margin"),
        money(ratio("rev", "orders")).alias("aov"), "orders", "customers",
        rnd(ratio("ro", "orders"), 4, 12).alias("return_rate"), money(F.col("rev") - F.col("rr")).alias("net_revenue"),
        money("G").alias("recovery_upper"), money(-F.col("P")).alias("recovery_lower"),
        money(F.col("G") * s - F.col("P") * (F.lit(1) - s)).alias("recovery_at_survival"),
        rnd(ratio("P", F.col("G") + F.col("P")), 4, 12).alias("breakeven_survival"),
    )


def time_intelligence_by_month(m: StarModel) -> DataFrame:
    """Per calendar month: revenue, last year's revenue and margin, year-on-year change,
    year to date, rolling twelve months and the three-month average per selling day."""
    spine = m.calendar.groupBy("year_month").agg(F.min("year").alias("year"), F.min(month_number("date_key")).alias("mi"))
    mo = m.dated().groupBy("year_month").agg(
        F.sum("sales").alias("rev"), F.sum("profit").alias("pro"), F.countDistinct("order_date").alias("days")
    )
    j = spine.join(mo, "year_month", "left")
    ly = j.select((F.col("mi") + 12).alias("mi"), F.col("rev").alias("rev_ly"), F.col("pro").alias("pro_ly"))
    j = j.join(ly, "mi", "left")
    w_all = Window.orderBy("mi")
    w_ytd = Window.partitionBy("year").orderBy("mi").rowsBetween(Window.unboundedPreceding, 0)
    margin, margin_ly = ratio("pro", "rev"), ratio("pro_ly", "rev_ly")
    return j.select(
        "year_month", money("rev").alias("revenue"), money("rev_ly").alias("revenue_ly"),
        money(F.col("rev") - F.col("rev_ly")).alias("revenue_yoy"),
        rnd(ratio(F.col("rev") - F.col("rev_ly"), "rev_ly"), 4, 12).alias("revenue_yoy_pct"),
        rnd(margin_ly, 4, 12).alias("margin_ly"),
        rnd((margin - margin_ly) * 100, 2, 12).alias("margin_change_pp"),
        money(F.sum("rev").over(w_ytd)).alias("revenue_ytd"),
        money(F.sum("rev").over(w_all.rangeBetween(-11, 0))).alias("revenue_rolling_12m"),
        money(ratio(F.sum("rev").over(w_all.rangeBetween(-2, 0)), F.sum("days").over(w_all.rangeBetween(-2, 0)))).alias("revenue_3m_daily_avg"),
    )


def product_detail(m: StarModel) -> DataFrame:
    """The drill-through page of every product name: its total, months and discount bands.

    Money is summed where the lines are. Only what tells the orders of a product apart is
    shuffled, once for all three sections. Ranks compare the names of the same section and
    label. Running revenue is worked out over the months that a product sold in, without
    filling the others.
    """
    in_months = F.array(F.struct(F.lit("month").alias("section"), F.col("year_month").alias("label")))
    always = F.array(
        F.struct(F.lit("total").alias("section"), F.lit(None).cast("string").alias("label")),
        F.struct(F.lit("discount_band").alias("section"), band_floor().cast("string").alias("label")),
    )
    sections = F.when(F.col("in_calendar"), F.concat(always, in_months)).otherwise(always)
    keys = ["product_name", "section", "label"]
    in_sections = lambda lines, *columns: lines.withColumn("_s", F.explode(sections)).select("product_name", "_s.*", *columns)
    sums = in_sections(m.lines, "sales", "profit").groupBy(*keys).agg(
        F.coalesce(F.sum("sales"), F.lit(0).cast("decimal(24,4)")).alias("rev"), F.sum("profit").alias("pro")
    )
    # All lines of a product's order are in one part, so its sections are told apart without another shuffle.
    together = m.lines.select("product_name", "order_id", "discount", "in_calendar", "year_month", "is_returned").repartition(
        m.lines.count() // LINES_COUNTED_AT_ONCE + 1, "product_name", "order_id"
    )
    per_order = in_sections(together, "order_id", "is_returned").groupBy(*keys, "order_id").agg(F.max("is_returned").alias("returned"))
    orders = per_order.groupBy(*keys).agg(F.count("order_id").alias("orders"), count_if(F.col("returned")).alias("returned"))
    days = m.dated().select("product_name", F.lit("month").alias("section"), F.col("year_month").alias("label"), "order_date").distinct()
    days = days.groupBy(*keys).agg(F.count("order_date").alias("days"))
    ranked = join_null_safe(rank_within(sums, ["section", "label"], "rev", "revenue_rank", "held", "all"), orders, keys)
    month = F.to_date(F.when(F.col("section") == "month", F.concat("label", F.lit("-01"))))
    j = join_null_safe(ranked, days, keys).withColumns({"mi": month_number(month), "year": F.year(month)})
    trend = Window.partitionBy("product_name", "section").orderBy("mi")
    only_months = lambda c: F.when(F.col("section") == "month", c)
    three = trend.rangeBetween(-2, 0)
    return j.select(
        *keys, money("rev").alias("revenue"), rnd(ratio("pro", "rev"), 4, 12).alias("margin"), "orders",
        rnd(ratio("returned", "orders"), 4, 12).alias("return_rate"), F.col("revenue_rank").cast("bigint"),
        rnd(ratio("held", "all"), 4, 12).alias("cumulative_revenue_pct"),
        only_months(money(F.sum("rev").over(Window.partitionBy("product_name", "section", "year").orderBy("mi")))).alias("revenue_ytd"),
        only_months(money(F.sum("rev").over(trend.rangeBetween(-11, 0)))).alias("revenue_rolling_12m"),
        only_months(money(ratio(F.sum("rev").over(three), F.sum("days").over(three)))).alias("revenue_3m_daily_avg"),
    )


def product_name_revenue_rank(m: StarModel) -> DataFrame:
    """Dense revenue rank of product names and the cumulative share of names at or above
    each (ties included), ranked over distinct revenue values."""
    names = m.lines.groupBy("product_name").agg(F.sum("sales").alias("rev"))
    values = names.groupBy("rev").agg(F.sum("rev").alias("tie_total"))
    ranked = running_rank(values, [F.col("rev").desc_nulls_last()], "revenue_rank", {"cum": "tie_total"})
    total = names.agg(F.sum("rev").alias("total"))
    j = names.join(ranked.select(F.col("rev").alias("_r"), "revenue_rank", "cum"), names["rev"].eqNullSafe(F.col("_r")))
    return j.crossJoin(F.broadcast(total)).select(
        "product_name", money("rev").alias("revenue"), F.col("revenue_rank").cast("bigint"),
        rnd(ratio("cum", "total"), 4, 12).alias("cumulative_revenue_pct"),
    )


NO_REGION = "(no region)"


def with_region(df: DataFrame) -> DataFrame:
    """Rows without a region get one of their own, which only users who see every region see."""
    return df.withColumn("region", F.coalesce("region", F.lit(NO_REGION)))


def visible_regions(user_regions: DataFrame, regions: DataFrame) -> DataFrame:
    """Each ``user_name`` with every ``region`` they may see; a NULL region stands for all ``regions``."""
    explicit = user_regions.where(F.col("region").isNotNull()).select("user_name", "region")
    everything = user_regions.where(F.col("region").isNull()).select("user_name").crossJoin(regions.distinct())
    return explicit.unionByName(everything).distinct()


def role_filtered_scorecard(m: StarModel, user_regions: DataFrame) -> DataFrame:
    """What each report user may see: lines, orders, revenue, profit, returned orders and
    targets restricted to their regions (a NULL region row sees every region)."""
    users = user_regions.groupBy("user_name").agg(
        F.min("role_name").alias("role_name"), F.bool_and("sees_customer_names").alias("sees_customer_names")
    )
    lines, rets, tgts = (with_region(df) for df in (m.lines, m.returns, m.targets))
    visible = visible_regions(user_regions, lines.select("region").union(rets.select("region")).union(tgts.select("region")))
    per_region = lines.groupBy("region").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("sales").alias("rev"), F.sum("profit").alias("pro")
    )
    per_region = per_region.join(rets.groupBy("region").agg(F.count(F.lit(1)).alias("ro")), "region", "full")
    sums = visible.join(per_region, "region").groupBy("user_name").agg(
        F.sum("lines").alias("lines"), F.sum("rev").alias("rev"), F.sum("pro").alias("pro"), F.sum("ro").alias("ro")
    )
    tsum = visible.join(tgts.groupBy("region").agg(F.sum("revenue_target").alias("tt")), "region").groupBy("user_name").agg(F.sum("tt").alias("tt"))
    # Orders are counted by the set of regions they touch, so none is repeated for every user.
    touched = lines.groupBy("order_id").agg(F.sort_array(F.collect_set("region")).alias("regions")).groupBy("regions").agg(F.count(F.lit(1)).alias("n"))
    shown = visible.join(touched.select("regions", "n", F.explode("regions").alias("region")), "region").select("user_name", "regions", "n").distinct()
    osum = shown.groupBy("user_name").agg(F.sum("n").alias("orders"))
    zero = F.lit(0).cast("bigint")
    j = users.join(sums, "user_name", "left").join(osum, "user_name", "left").join(tsum, "user_name", "left")
    return j.select(
        "user_name", "role_name", "sees_customer_names", F.coalesce(F.col("lines").cast("bigint"), zero).alias("lines"),
        F.coalesce("orders", zero).alias("orders"), money("rev").alias("revenue"), money("pro").alias("profit"),
        F.coalesce(F.col("ro").cast("bigint"), zero).alias("returned_orders"), money("tt").alias("target_total"),
    )
