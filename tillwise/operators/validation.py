"""Validation and reconciliation of the built star schema.

Spark enforces no keys, so uniqueness, non-NULL keys, referential integrity and
conservation of rows and money are queries with PASS/FAIL verdicts at zero
tolerance. Each check aggregates to a handful of rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.exprs import count_if, ratio, rnd, sum_if
from .cleaning import parse_order_lines

SCALAR = "decimal(38,4)"


def _verdict(ok: Column) -> Column:
    return F.when(ok, "PASS").otherwise("FAIL")


def _key_row(table: str, df: DataFrame, keys: list[str], primary: bool) -> DataFrame:
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    g = df.agg(
        (F.count(F.lit(1)) - F.count_distinct(F.struct(*keys))).alias("duplicates"),
        (count_if(any_null) if primary else F.lit(0).cast("bigint")).alias("null_keys"),
    )
    return g.select(
        F.lit(table).alias("table_name"), F.lit(", ".join(keys)).alias("key_columns"),
        F.col("duplicates").cast("bigint"), F.col("null_keys").cast("bigint"),
        _verdict((F.col("duplicates") == 0) & (F.col("null_keys") == 0)).alias("verdict"),
    )


def _distinct(df: DataFrame, column: str, name: str) -> DataFrame:
    """One row: how many values ``column`` has, NULL not counted.

    Beside sums, a distinct count would keep a copy of every sum for each value in the memory of each task.
    """
    return df.select(column).distinct().agg(F.count(column).alias(name))


def key_check(m) -> DataFrame:
    """Primary keys unique and non-NULL; natural keys unique (NULL counts as a value)."""
    rows = [
        _key_row("dim_date", m.dim_date, ["date_key"], True),
        _key_row("dim_customer", m.dim_customer, ["customer_key"], True),
        _key_row("dim_product", m.dim_product, ["product_key"], True),
        _key_row("dim_geography", m.dim_geography, ["geography_key"], True),
        _key_row("fact_order_line", m.fact_order_line, ["order_line_key"], True),
        _key_row("fact_return", m.fact_return, ["order_id"], True),
        _key_row("fact_target", m.fact_target, ["region", "year"], True),
        _key_row("dim_customer", m.dim_customer, ["customer_id"], False),
        _key_row("dim_product", m.dim_product, ["product_id"], False),
        _key_row("dim_geography", m.dim_geography, ["country", "region", "state", "city", "postal_code"], False),
    ]
    return reduce(DataFrame.unionByName, rows)


def _fk_row(child_name: str, child: DataFrame, ckey: str, parent_name: str, parent: DataFrame, pkey: str) -> DataFrame:
    c = child.select(F.col(ckey).alias("_k"))
    p = parent.select(F.col(pkey).alias("_k")).distinct()
    orphans = c.where(F.col("_k").isNotNull()).join(p, "_k", "left_anti").agg(F.count(F.lit(1)).alias("orphans"))
    nulls = c.agg(count_if(F.col("_k").isNull()).alias("null_keys"))
    return orphans.crossJoin(nulls).select(
        F.lit(f"{child_name}.{ckey} -> {parent_name}.{pkey}").alias("relationship"), "orphans", "null_keys"
    )


def foreign_key_check(m) -> DataFrame:
    """Orphan and NULL foreign keys of every relationship, and returns without lines."""
    f, r = m.fact_order_line, m.fact_return
    rows = [
        _fk_row("fact_order_line", f, "date_key", "dim_date", m.dim_date, "date_key"),
        _fk_row("fact_order_line", f, "customer_key", "dim_customer", m.dim_customer, "customer_key"),
        _fk_row("fact_order_line", f, "product_key", "dim_product", m.dim_product, "product_key"),
        _fk_row("fact_order_line", f, "geography_key", "dim_geography", m.dim_geography, "geography_key"),
        _fk_row("fact_return", r, "date_key", "dim_date", m.dim_date, "date_key"),
        _fk_row("fact_return", r, "customer_key", "dim_customer", m.dim_customer, "customer_key"),
        _fk_row("fact_return", r, "geography_key", "dim_geography", m.dim_geography, "geography_key"),
        _fk_row("fact_return", r, "order_id", "fact_order_line", f, "order_id"),
        _fk_row("clean_returns", m.returns_clean, "order_id", "fact_order_line", f, "order_id"),
    ]
    return reduce(DataFrame.unionByName, rows)


def calendar_check(dim_date: DataFrame, clean: DataFrame) -> DataFrame:
    """The calendar is contiguous and complete, and every clean order date lies in it."""
    g = dim_date.agg(
        F.count(F.lit(1)).alias("rows"), F.min("date_key").alias("first_day"), F.max("date_key").alias("last_day"),
        count_if(F.col("year").isNull() | F.col("month_no").isNull()).alias("null_attrs"),
    ).withColumn("days_expected", (F.datediff("last_day", "first_day") + 1).cast("bigint"))
    missing = clean.select(F.col("order_date").alias("date_key")).distinct().join(
        dim_date.select("date_key"), "date_key", "left_anti"
    ).agg(F.count(F.lit(1)).alias("fact_dates_missing"))
    return g.crossJoin(missing).select(
        "rows", "first_day", "last_day", "days_expected", (F.col("rows") - F.col("days_expected")).alias("gap_count"),
        "null_attrs", _verdict((F.col("rows") == F.col("days_expected")) & (F.col("null_attrs") == 0)).alias("verdict"),
        "fact_dates_missing",
    )


def reconcile_model(m, expected_lost_returns: int | None = None) -> DataFrame:
    """Fifteen zero-tolerance verdicts tying staged, clean, rejected, returns and model.

    1-4 staged = clean + rejected (rows, sales, profit, quantity); 5-10 clean = line
    fact (rows, sales, profit, quantity, orders, customers); 11 returned orders with
    lines = return fact rows; 12 flagged lines = lines of returned orders; 13 fact
    lines with an unresolved dimension key = 0; 14 return fact order sales = sales of
    flagged lines; 15 returned orders lost to quarantine (INFO unless an expected
    count is given).
    """
    c = parse_order_lines(m.staged)

    def parsed_totals(lines: DataFrame, prefix: str) -> DataFrame:
        return lines.agg(
            F.count(F.lit(1)).alias(f"{prefix}_rows"), F.sum("_p_sales").alias(f"{prefix}_sales"),
            F.sum("_p_profit").alias(f"{prefix}_profit"), F.sum("_p_quantity").cast("bigint").alias(f"{prefix}_qty"),
        )

    # The quarantine keeps raw text, so its money is parsed again from the table itself.
    st = parsed_totals(c, "s").crossJoin(parsed_totals(parse_order_lines(m.rejected), "r"))
    oc = m.orders_clean.agg(
        F.count(F.lit(1)).alias("oc_rows"), F.sum("sales").alias("oc_sales"), F.sum("profit").alias("oc_profit"),
        F.sum("quantity").cast("bigint").alias("oc_qty"),
    ).crossJoin(_distinct(m.orders_clean, "order_id", "oc_orders")).crossJoin(_distinct(m.orders_clean, "customer_id", "oc_customers"))
    f = m.fact_order_line
    unresolved = F.col("customer_key").isNull() | F.col("product_key").isNull() | F.col("geography_key").isNull()
    fa = f.agg(
        F.count(F.lit(1)).alias("f_rows"), F.sum("sales").alias("f_sales"), F.sum("profit").alias("f_profit"),
        F.sum("quantity").cast("bigint").alias("f_qty"), count_if(F.col("is_returned")).alias("f_flagged"),
        sum_if(F.col("is_returned"), F.col("sales")).alias("f_ret_sales"), count_if(unresolved).alias("f_unresolved"),
    ).crossJoin(_distinct(f, "order_id", "f_orders")).crossJoin(_distinct(f, "customer_key", "f_customers"))
    fr = m.fact_return.agg(F.count(F.lit(1)).alias("fr_rows"), F.sum("order_sales").alias("fr_sales"))
    fact_orders = f.select("order_id").distinct()
    rc = m.returns_clean
    covered = rc.join(fact_orders, "order_id", "left_semi").agg(F.count(F.lit(1)).alias("rc_covered"))
    lines_of_returned = f.join(rc.select("order_id"), "order_id", "left_semi").agg(F.count(F.lit(1)).alias("f_lines_ret"))
    staged_ids = c.select(F.trim("order_id").alias("order_id")).distinct()
    lost = (
        rc.join(fact_orders, "order_id", "left_anti").join(staged_ids, "order_id", "left_semi")
        .agg(F.count(F.lit(1)).alias("lost"))
    )
    w = st.crossJoin(oc).crossJoin(fa).crossJoin(fr).crossJoin(covered).crossJoin(lines_of_returned).crossJoin(lost)
    checks = [
        (1, "staged rows = clean + rejected", "s_rows", F.col("oc_rows") + F.col("r_rows")),
        (2, "staged sales = clean + rejected", "s_sales", F.coalesce("oc_sales", F.lit(0)) + F.coalesce("r_sales", F.lit(0))),
        (3, "staged profit = clean + rejected", "s_profit", F.coalesce("oc_profit", F.lit(0)) + F.coalesce("r_profit", F.lit(0))),
        (4, "staged quantity = clean + rejected", "s_qty", F.coalesce("oc_qty", F.lit(0)) + F.coalesce("r_qty", F.lit(0))),
        (5, "clean rows = fact rows", "oc_rows", F.col("f_rows")),
        (6, "clean sales = fact sales", "oc_sales", F.col("f_sales")),
        (7, "clean profit = fact profit", "oc_profit", F.col("f_profit")),
        (8, "clean quantity = fact quantity", "oc_qty", F.col("f_qty")),
        (9, "clean orders = fact orders", "oc_orders", F.col("f_orders")),
        (10, "clean customers = fact customers", "oc_customers", F.col("f_customers")),
        (11, "returned orders with lines = return fact rows", "rc_covered", F.col("fr_rows")),
        (12, "lines of returned orders = flagged lines", "f_lines_ret", F.col("f_flagged")),
        (13, "fact lines with unresolved keys", F.lit(0), F.col("f_unresolved")),
        (14, "return fact sales = sales of flagged lines", "fr_sales", F.col("f_ret_sales")),
    ]
    structs = [
        F.struct(
            F.lit(i).alias("check_no"), F.lit(name).alias("metric"),
            (F.col(e) if isinstance(e, str) else e).cast(SCALAR).alias("expected"), a.cast(SCALAR).alias("actual"),
            F.lit(False).alias("info"),
        )
        for i, name, e, a in checks
    ]
    exp15 = F.lit(expected_lost_returns).cast(SCALAR) if expected_lost_returns is not None else F.lit(None).cast(SCALAR)
    structs.append(F.struct(
        F.lit(15).alias("check_no"), F.lit("returned orders lost to quarantine").alias("metric"), exp15.alias("expected"),
        F.col("lost").cast(SCALAR).alias("actual"), F.lit(expected_lost_returns is None).alias("info"),
    ))
    long = w.select(F.explode(F.array(*structs)).alias("x")).select("x.*")
    diff = F.col("actual") - F.col("expected")
    return long.select(
        "check_no", "metric", "expected", "actual", diff.alias("difference"),
        F.when(F.col("info"), "INFO").otherwise(_verdict(diff == 0)).alias("verdict"),
    )


def control_totals(fact: DataFrame, fact_return: DataFrame) -> DataFrame:
    """The line fact's control totals as (metric, value) rows for later gates."""
    g = fact.agg(
        F.count(F.lit(1)).alias("rows"), F.sum("sales").alias("sum_sales"), F.sum("profit").alias("sum_profit"),
        F.sum("quantity").alias("sum_quantity"),
    ).crossJoin(_distinct(fact, "order_id", "distinct_orders")).crossJoin(_distinct(fact, "customer_key", "distinct_customers"))
    r = fact_return.agg(F.count(F.lit(1)).alias("returned_orders"))
    j = g.crossJoin(r).withColumn("overall_margin_pct", rnd(ratio("sum_profit", "sum_sales") * 100, 2, 12))
    names = ["rows", "sum_sales", "sum_profit", "sum_quantity", "distinct_orders", "distinct_customers",
             "returned_orders", "overall_margin_pct"]
    return j.select(*[F.col(n).cast(SCALAR).alias(n) for n in names]).unpivot([], names, "metric", "value")


def fanout_check(fact: DataFrame, returns_clean: DataFrame, fact_return: DataFrame) -> DataFrame:
    """How joining returns to lines inflates the return rate, against the order-grain rate."""
    ret = fact_return.agg(F.count(F.lit(1)).alias("returned_orders"))
    tot = fact.agg(F.countDistinct("order_id").alias("total_orders"), F.count(F.lit(1)).alias("lines"))
    lr = fact.join(returns_clean.select("order_id"), "order_id", "left_semi").agg(
        F.count(F.lit(1)).alias("lines_of_returned_orders")
    )
    j = ret.crossJoin(tot).crossJoin(lr)
    return j.select(
        "returned_orders", "total_orders", rnd(ratio("returned_orders", "total_orders") * 100, 2, 12).alias("return_rate_pct_correct"),
        "lines_of_returned_orders", rnd(ratio("lines_of_returned_orders", "lines") * 100, 2, 12).alias("return_rate_pct_if_measured_on_lines"),
        rnd(ratio("lines_of_returned_orders", "returned_orders"), 2, 12).alias("inflation_factor"),
    )


def additivity_check(fact: DataFrame, dim_geography: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Regions, categories, and net plus returned each sum exactly to total revenue."""
    total = fact.agg(F.sum("sales").alias("total"))
    by_region = fact.join(dim_geography.select("geography_key", "region"), "geography_key").groupBy("region").agg(
        F.sum("sales").alias("s")
    ).agg(F.sum("s").alias("regions"))
    by_cat = fact.join(dim_product.select("product_key", "category"), "product_key").groupBy("category").agg(
        F.sum("sales").alias("s")
    ).agg(F.sum("s").alias("categories"))
    split = fact.groupBy("is_returned").agg(F.sum("sales").alias("s")).agg(F.sum("s").alias("parts"))
    j = total.crossJoin(by_region).crossJoin(by_cat).crossJoin(split)
    rows = F.explode(F.array(
        F.struct(F.lit("regions sum to total revenue").alias("check_name"), (F.col("total") - F.col("regions")).cast(SCALAR).alias("difference")),
        F.struct(F.lit("categories sum to total revenue").alias("check_name"), (F.col("total") - F.col("categories")).cast(SCALAR).alias("difference")),
        F.struct(F.lit("net + returned = gross revenue").alias("check_name"), (F.col("total") - F.col("parts")).cast(SCALAR).alias("difference")),
    )).alias("x")
    return j.select(rows).select("x.*")


def gate_values(m) -> DataFrame:
    """Twenty-eight reference values that report measures must reproduce: 11 totals,
    7 filtered values, 7 grain-sensitive values and 3 deliberately wrong-grain variants
    that expose a grain mistake. One (group, gate, value) row each, value as decimal."""
    f = m.fact_order_line.join(m.dim_geography.select("geography_key", "region"), "geography_key").join(
        m.dim_product.select("product_key", "category", "sub_category"), "product_key"
    )
    d = F.col("discount")
    ret = F.col("is_returned")
    west, furn = F.col("region") == "West", F.col("category") == "Furniture"
    latest = F.col("year") == F.lit(m.dim_date.agg(F.max("year")).first()[0])
    t = f.agg(
        F.sum("sales").alias("revenue"), F.sum("profit").alias("profit"), F.sum("quantity").alias("units"),
        F.count(F.lit(1)).alias("order_lines"), F.sum("discount_value").alias("discount_value"),
        F.sum("gross_list_value").alias("gross_list_value"), F.coalesce(sum_if(ret, F.col("sales")), F.lit(0)).alias("returned_revenue"),
        sum_if(west, F.col("sales")).alias("revenue_west"), sum_if(furn, F.col("sales")).alias("revenue_furniture"),
        sum_if(latest, F.col("sales")).alias("revenue_latest_year"), sum_if(latest, F.col("profit")).alias("profit_latest_year"),
        sum_if(d >= 0.30, F.col("sales")).alias("revenue_at_30_plus"), sum_if(d >= 0.30, F.col("profit")).alias("profit_at_30_plus"),
        sum_if(d >= 0.50, F.col("profit")).alias("profit_at_50_plus"),
        F.avg("sales").alias("wrong_aov_per_line"), count_if(ret).alias("flagged_lines"),
    )
    r = m.fact_return.agg(F.count(F.lit(1)).alias("returned_orders"))
    cust = f.groupBy("customer_key").agg(F.countDistinct("order_id").alias("o"), F.count(F.lit(1)).alias("n")).agg(
        count_if(F.col("o") >= 2).alias("repeat_customers"), count_if(F.col("n") >= 2).alias("multi_line_customers"),
        F.count("customer_key").alias("customers"),
    )
    orders = f.groupBy("order_id").agg(
        F.max("discount").alias("md"), F.sum("profit").alias("op"),
        F.sum(F.when(d > 0.30, F.col("gross_list_value") * (F.lit(1) - F.lit(0.30).cast("decimal(4,2)")) - F.col("sales"))).alias("og"),
    ).agg(
        F.coalesce(F.sum("og"), F.lit(0)).alias("G"), F.coalesce(sum_if(F.col("md") > 0.30, F.col("op")), F.lit(0)).alias("P"),
        F.count("order_id").alias("orders"),
    )
    j = t.crossJoin(r).crossJoin(cust).crossJoin(orders)
    c = F.col
    values = [
        ("total", "revenue", c("revenue")), ("total", "profit", c("profit")), ("total", "margin", ratio("profit", "revenue")),
        ("total", "units", c("units")), ("total", "order_lines", c("order_lines")), ("total", "orders", c("orders")),
        ("total", "customers", c("customers")), ("total", "aov", ratio("revenue", "orders")),
        ("total", "returned_orders", c("returned_orders")), ("total", "return_rate", ratio("returned_orders", "orders")),
        ("total", "net_revenue", c("revenue") - c("returned_revenue")),
        ("filtered", "revenue_west", c("revenue_west")), ("filtered", "revenue_furniture", c("revenue_furniture")),
        ("filtered", "revenue_latest_year", c("revenue_latest_year")), ("filtered", "margin_latest_year", ratio("profit_latest_year", "revenue_latest_year")),
        ("filtered", "revenue_at_30_plus", c("revenue_at_30_plus")), ("filtered", "profit_at_30_plus", c("profit_at_30_plus")),
        ("filtered", "profit_at_50_plus", c("profit_at_50_plus")),
        ("grain", "repeat_customers", c("repeat_customers")), ("grain", "repeat_rate", ratio("repeat_customers", "customers")),
        ("grain", "avg_lines_per_order", ratio("order_lines", "orders")), ("grain", "revenue_per_customer", ratio("revenue", "customers")),
        ("grain", "weighted_discount", ratio("discount_value", "gross_list_value")),
        ("grain", "recovery_upper", c("G")), ("grain", "recovery_lower", -c("P")),
        ("wrong", "aov_per_line", c("wrong_aov_per_line")), ("wrong", "return_rate_on_lines", ratio("flagged_lines", "order_lines")),
        ("wrong", "repeat_rate_on_lines", ratio("multi_line_customers", "customers")),
    ]
    rows = F.explode(F.array(*[
        F.struct(F.lit(g).alias("gate_group"), F.lit(n).alias("gate"), rnd(v, 4, 38).alias("value")) for g, n, v in values
    ])).alias("x")
    return j.select(rows).select("x.*")
