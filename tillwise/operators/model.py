"""Dimensional model: calendar, customer, product and geography dimensions, the line,
return and target facts, and the wide line frame that analyses read.

Returns belong to orders and sales to lines, so returned money is always summed
at order grain before it meets anything else.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.exprs import blank_to_null, strip
from ..functions.ranking import row_number_global
from .cleaning import CLEAN_COLUMNS

DEFAULT_START = dt.date(2021, 1, 1)
DEFAULT_END = dt.date(2024, 12, 31)

GEOGRAPHY_COLUMNS = ["country", "region", "state", "city", "postal_code"]
# Geography key order: region, state, city, postal code, then country.
GEOGRAPHY_ORDER = ["region", "state", "city", "postal_code", "country"]
PRODUCT_ATTRS = ["product_name", "category", "sub_category"]


def dim_date(spark: SparkSession, start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END) -> DataFrame:
    """Gap-free calendar from ``start`` to ``end``, one row per day (18 columns).

    Weekdays are ISO (Monday = 1); ``month_index`` counts months from January of
    the first year; ``is_latest_year`` marks the last calendar year.
    """
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 day"))).alias("date_key")
    )
    d = F.col("date_key")
    dow = F.weekday(d) + 1
    return days.select(
        d,
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter_no"),
        F.concat(F.lit("Q"), F.quarter(d)).alias("quarter_name"),
        F.concat(F.year(d), F.lit("-Q"), F.quarter(d)).alias("year_quarter"),
        F.month(d).alias("month_no"),
        F.date_format(d, "MMM").alias("month_name"),
        F.date_format(d, "yyyy-MM").alias("year_month"),
        ((F.year(d) - start.year) * 12 + F.month(d) - 1).alias("month_index"),
        F.dayofmonth(d).alias("day_of_month"),
        dow.alias("day_of_week_no"),
        F.date_format(d, "E").alias("day_of_week"),
        (dow >= 6).alias("is_weekend"),
        F.trunc(d, "month").alias("month_start"),
        F.last_day(d).alias("month_end"),
        F.date_trunc("quarter", d).cast("date").alias("quarter_start"),
        F.trunc(d, "year").alias("year_start"),
        (F.year(d) == end.year).alias("is_latest_year"),
    )


def mask_name(name: str | Column, ident: str | Column) -> Column:
    """``Ada Stone`` with ``AS-1`` becomes ``A. S. (AS-1)``; pieces split on single spaces."""
    n = F.col(name) if isinstance(name, str) else name
    i = F.col(ident) if isinstance(ident, str) else ident
    initials = F.array_join(F.transform(F.split(n, " "), lambda w: F.concat(F.substring(w, 1, 1), F.lit("."))), " ")
    return F.concat(initials, F.lit(" ("), i, F.lit(")"))


def dim_customer(clean: DataFrame, keyed: bool = True) -> DataFrame:
    """One row per customer id; name and segment are each the smallest value seen."""
    d = clean.select("customer_id", "customer_name", "segment").distinct().groupBy("customer_id").agg(
        F.min("customer_name").alias("customer_name"), F.min("segment").alias("segment")
    ).withColumn("customer_name_masked", mask_name("customer_name", "customer_id"))
    if not keyed:
        return d
    d = row_number_global(d, [F.col("customer_id").asc_nulls_first()], "customer_key")
    return d.select(F.col("customer_key").cast("bigint"), "customer_id", "customer_name", "segment", "customer_name_masked")


def dim_product(clean: DataFrame, keyed: bool = True) -> DataFrame:
    """One row per product id; name, category and sub-category are each the smallest seen."""
    d = clean.select("product_id", *PRODUCT_ATTRS).distinct().groupBy("product_id").agg(*[F.min(a).alias(a) for a in PRODUCT_ATTRS])
    if not keyed:
        return d
    d = row_number_global(d, [F.col("product_id").asc_nulls_first()], "product_key")
    return d.select(F.col("product_key").cast("bigint"), "product_id", *PRODUCT_ATTRS)


def dim_product_latest(clean: DataFrame, keyed: bool = True) -> DataFrame:
    """Product dimension where the most recently ordered description wins.

    The winning line has the latest order date, ties going to the largest line
    key; because the line key sorts by (order date, order id, product id, other
    columns), comparing that tuple picks the same line without computing keys. Only
    lines of a product's latest date are compared.
    """
    latest = clean.groupBy("product_id").agg(F.max("order_date").alias("_latest"))
    clean = clean.join(latest, "product_id").where(F.col("order_date").eqNullSafe(F.col("_latest"))).drop("_latest")
    order_tuple = F.struct(*[F.col(c) for c in ["order_date", "order_id"] + [c for c in CLEAN_COLUMNS if c not in ("order_date", "order_id", "product_id")]])
    d = clean.groupBy("product_id").agg(F.max_by(F.struct(*PRODUCT_ATTRS), order_tuple).alias("_d")).select(
        "product_id", *[F.col(f"_d.{a}").alias(a) for a in PRODUCT_ATTRS]
    )
    if not keyed:
        return d
    d = row_number_global(d, [F.col("product_id").asc_nulls_first()], "product_key")
    return d.select(F.col("product_key").cast("bigint"), "product_id", *PRODUCT_ATTRS)


def dim_geography(clean: DataFrame, keyed: bool = True) -> DataFrame:
    """Distinct delivery locations (NULL is a value); keyed by region, state, city,
    postal code, then country."""
    d = clean.select(*GEOGRAPHY_COLUMNS).distinct()
    if not keyed:
        return d
    d = row_number_global(d, [F.col(c).asc_nulls_first() for c in GEOGRAPHY_ORDER], "geography_key")
    return d.select(F.col("geography_key").cast("bigint"), *GEOGRAPHY_COLUMNS)


def returned_flag(lines: DataFrame, returns_clean: DataFrame) -> DataFrame:
    """Add ``is_returned``: the line's order id is a returned order id. Adds no rows."""
    ids = returns_clean.select(F.col("order_id").alias("_ret_id")).distinct()
    return (
        lines.join(ids, lines["order_id"] == ids["_ret_id"], "left")
        .withColumn("is_returned", F.col("_ret_id").isNotNull())
        .drop("_ret_id")
    )


FACT_LINE_COLUMNS = [
    "order_line_key", "order_id", "date_key", "customer_key", "product_key", "geography_key",
    "ship_date", "ship_mode", "sales", "profit", "gross_list_value", "discount_value", "quantity",
    "discount", "ship_date_invalid", "is_loss_making", "is_returned", "year",
]


def fact_order_line(
    keyed_clean: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    geography: DataFrame,
    returns_clean: DataFrame,
) -> DataFrame:
    """Line fact: natural keys swapped for surrogate keys, one row per clean line.

    Customers and returned orders grow with the lines, so these joins may shuffle every line. They come last, when
    the texts of product and location are already swapped for keys.
    """
    c = customers.select("customer_id", "customer_key")
    p = products.select("product_id", "product_key")
    g = geography.select([F.col(x).alias(f"_g_{x}") for x in GEOGRAPHY_COLUMNS] + ["geography_key"])
    f = keyed_clean.join(p, "product_id")
    f = f.join(g, _geo_on(f, g)).drop(*[f"_g_{x}" for x in GEOGRAPHY_COLUMNS])
    f = returned_flag(f.join(c, "customer_id"), returns_clean)
    return f.select(
        "order_line_key", "order_id", F.col("order_date").alias("date_key"), "customer_key", "product_key",
        "geography_key", "ship_date", "ship_mode", "sales", "profit", "gross_list_value", "discount_value",
        "quantity", "discount", "ship_date_invalid", "is_loss_making", "is_returned",
        F.year("order_date").alias("year"),
    )


def _geo_on(f: DataFrame, g: DataFrame) -> Column:
    cond = None
    for x in GEOGRAPHY_COLUMNS:
        e = f[x].eqNullSafe(g[f"_g_{x}"])
        cond = e if cond is None else cond & e
    return cond


def fact_return(fact_lines: DataFrame, returns_clean: DataFrame) -> DataFrame:
    """One row per returned order that still has fact lines, with that order's totals.

    Only flagged lines are aggregated, then joined to the returns at order grain,
    so no money is ever multiplied by the number of lines or returns rows.
    """
    per_order = fact_lines.where(F.col("is_returned")).groupBy("order_id").agg(
        F.min("date_key").alias("date_key"),
        F.min("customer_key").alias("customer_key"),
        F.min("geography_key").alias("geography_key"),
        F.count(F.lit(1)).alias("order_lines"),
        F.sum("quantity").cast("bigint").alias("order_quantity"),
        F.sum("sales").alias("order_sales"),
        F.sum("profit").alias("order_profit"),
    )
    return per_order.join(returns_clean, "order_id").select(
        "order_id", "return_status", "date_key", "customer_key", "geography_key", "order_lines",
        "order_quantity", "order_sales", "order_profit",
    )


def apply_crosswalk(df: DataFrame, column: str, crosswalk: DataFrame, out: str = "mapped_region") -> DataFrame:
    """Exact, case-sensitive lookup of the trimmed spelling; unknown spellings give NULL.

    The crosswalk is a fixed list of spellings, small by construction, so it is broadcast.
    """
    cw = F.broadcast(crosswalk.select(F.col("raw_region").alias("_cw_raw"), F.col("region").alias(out)))
    return df.join(cw, strip(column) == cw["_cw_raw"], "left").drop("_cw_raw")


def fact_target(raw_targets: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Target fact at region-year grain: mapped, typed, de-duplicated and scaled.

    Rows whose spelling the crosswalk lacks are left out (see
    ``unmapped_region_spellings``); conflicting rows for one region-year are all kept.
    """
    mapped = apply_crosswalk(raw_targets, "region", crosswalk).where(F.col("mapped_region").isNotNull())
    typed = mapped.select(
        F.col("mapped_region").alias("region"),
        strip("year").try_cast("int").alias("year"),
        strip("revenue_target").try_cast("decimal(16,2)").alias("raw_target_as_supplied"),
        blank_to_null("units").alias("units"),
        blank_to_null("owner").alias("owner"),
    ).distinct()
    return typed.select(
        "region",
        "year",
        F.when(F.col("units") == "000s", F.col("raw_target_as_supplied") * 1000)
        .otherwise(F.col("raw_target_as_supplied"))
        .cast("decimal(16,2)")
        .alias("revenue_target"),
        "raw_target_as_supplied",
        F.coalesce(F.col("units"), F.lit("units")).alias("supplied_units"),
        F.col("owner").alias("supplied_owner"),
    )


def unmapped_region_spellings(raw_targets: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Trimmed target spellings (NULL as empty text) that the crosswalk does not know."""
    spelled = raw_targets.select(F.coalesce(strip("region"), F.lit("")).alias("raw_region"))
    known = F.broadcast(crosswalk.select("raw_region"))
    return spelled.join(known, "raw_region", "left_anti").groupBy("raw_region").agg(
        F.count(F.lit(1)).alias("target_rows")
    )


@dataclass
class StarModel:
    """The analysis view of the star schema.

    ``lines`` is the line fact widened with the attributes analyses group by
    (product attributes from the product dimension, the delivery geography, the
    customer id) plus ``in_calendar``. ``returns`` is the return fact at order
    grain with the delivery region of its geography. ``calendar`` is ``dim_date``.
    """

    lines: DataFrame
    returns: DataFrame
    calendar: DataFrame
    targets: DataFrame
    customers: DataFrame
    products: DataFrame
    start: dt.date = DEFAULT_START
    end: dt.date = DEFAULT_END

    def dated(self) -> DataFrame:
        """Lines whose order date lies inside the calendar."""
        return self.lines.where(F.col("in_calendar"))

    @property
    def years(self) -> list[int]:
        return list(range(self.start.year, self.end.year + 1))


def analysis_lines(clean: DataFrame, returns_clean: DataFrame, products: DataFrame | None = None) -> DataFrame:
    """Clean lines widened for analysis: product attributes from the product dimension,
    ``is_returned``, ``year``, ``month_no`` and ``year_month``.

    ``products`` is the stored dimension. Its size is known before the join, so a small one is
    sent to the lines, which need no shuffle then.
    """
    products = products or dim_product(clean, keyed=False)
    base = clean.drop(*PRODUCT_ATTRS).join(products.select("product_id", *PRODUCT_ATTRS), "product_id")
    base = returned_flag(base, returns_clean)
    od = F.col("order_date")
    return base.withColumns(
        {
            "year": F.year(od),
            "month_no": F.month(od),
            "year_month": F.date_format(od, "yyyy-MM"),
        }
    )


def flag_in_calendar(lines: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Add ``in_calendar``: the order date lies between ``start`` and ``end``."""
    return lines.withColumn("in_calendar", F.col("order_date").between(F.lit(start), F.lit(end)))


def analysis_returns(lines: DataFrame, returns_clean: DataFrame) -> DataFrame:
    """Return fact at order grain from widened lines: the order's earliest date, smallest
    customer id and smallest location (key order, NULL first), line count and totals."""
    geo = F.min(F.struct(*[F.col(c) for c in GEOGRAPHY_ORDER])).alias("_geo")
    per_order = lines.where(F.col("is_returned")).groupBy("order_id").agg(
        F.min("order_date").alias("date_key"),
        F.min("customer_id").alias("customer_id"),
        geo,
        F.count(F.lit(1)).alias("order_lines"),
        F.sum("quantity").cast("bigint").alias("order_quantity"),
        F.sum("sales").alias("order_sales"),
        F.sum("profit").alias("order_profit"),
    )
    return per_order.join(returns_clean, "order_id").select(
        "order_id", "return_status", "date_key", "customer_id", F.col("_geo.region").alias("region"),
        "order_lines", "order_quantity", "order_sales", "order_profit",
    )
