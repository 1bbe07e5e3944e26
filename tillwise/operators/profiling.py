"""Profiling of raw extracts: shapes, grains, duplicates, column statistics, text
hygiene, value patterns, ranges, dates, dependencies, orphans and placeholders.

Every check reads values as received and changes nothing. Per-column checks
unpivot the raw table to (column, value) pairs and aggregate once, so every
column is profiled in one scan.
"""

from __future__ import annotations

from functools import reduce
import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.exprs import count_if, sql_quote, strip
from ..functions.parsing import DATE_FORMATS, DECIMAL_SHAPE, INTEGER_SHAPE, MDY_SHAPE, POSTAL_SHAPE, YEAR_SHAPE, parse_date
from ..sources.raw import ORDER_BUSINESS_COLUMNS

# Expected shapes checked by the pattern profile: (table, column, regex).
PATTERN_CHECKS = [
    ("raw_order_lines", "sales", DECIMAL_SHAPE),
    ("raw_order_lines", "discount", DECIMAL_SHAPE),
    ("raw_order_lines", "profit", DECIMAL_SHAPE),
    ("raw_order_lines", "quantity", INTEGER_SHAPE),
    ("raw_order_lines", "order_date", MDY_SHAPE),
    ("raw_order_lines", "ship_date", MDY_SHAPE),
    ("raw_order_lines", "postal_code", POSTAL_SHAPE),
    ("raw_targets", "revenue_target", DECIMAL_SHAPE),
    ("raw_targets", "year", YEAR_SHAPE),
]

# Text standing in for a missing value, compared trimmed and lower-cased.
PLACEHOLDERS = ["n/a", "na", "null", "none", "unknown", "-"]

TEXT_COLUMNS = [
    "ship_mode", "customer_name", "segment", "country_region", "city", "state", "region",
    "category", "sub_category", "product_name",
]

# Attribute dependencies that should hold on raw lines: key column -> attributes.
DEPENDENCIES = [
    ("customer_id", "customer_name"), ("customer_id", "segment"),
    ("product_id", "product_name"), ("product_id", "category"), ("product_id", "sub_category"),
    ("order_id", "customer_id"), ("order_id", "order_date"),
]

CANONICAL_REGIONS = ["West", "East", "Central", "South"]


def _long(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, value) pairs for ``columns``, one per row and column."""
    return df.select(*columns).unpivot([], columns, "column_name", "value")


def table_shape(lines: DataFrame, returns: DataFrame, targets: DataFrame) -> DataFrame:
    """Row count of each raw table, and the text range of raw order dates."""
    od = lines.agg(
        F.count(F.lit(1)).alias("total_rows"), F.min("order_date").alias("min_order_date_text"),
        F.max("order_date").alias("max_order_date_text"),
    ).select(F.lit("raw_order_lines").alias("table_name"), "*")
    none = F.lit(None).cast("string")
    others = [
        t.agg(F.count(F.lit(1)).alias("total_rows")).select(
            F.lit(name).alias("table_name"), "total_rows", none.alias("min_order_date_text"), none.alias("max_order_date_text")
        )
        for name, t in (("raw_returns", returns), ("raw_targets", targets))
    ]
    return od.unionByName(others[0]).unionByName(others[1])


def grain_check(lines: DataFrame, returns: DataFrame, targets: DataFrame) -> DataFrame:
    """Rows, distinct key tuples (NULL is a value) and excess rows per candidate grain."""
    grains = [
        ("raw_order_lines", lines, ["order_id", "product_id"]),
        ("raw_order_lines", lines, ["row_id"]),
        ("raw_returns", returns, ["order_id"]),
        ("raw_targets", targets, ["region", "year"]),
    ]
    out = None
    for name, df, keys in grains:
        g = df.agg(F.count(F.lit(1)).alias("total_rows"), F.count_distinct(F.struct(*keys)).alias("distinct_keys"))
        g = g.select(
            F.lit(name).alias("table_name"), F.lit(", ".join(keys)).alias("grain"), "total_rows", "distinct_keys",
            (F.col("total_rows") - F.col("distinct_keys")).alias("excess_rows"),
        )
        out = g if out is None else out.unionByName(g)
    return out


def duplicate_keys(lines: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Raw key tuples seen more than once, with their counts (NULL groups with NULL)."""
    keys = keys or ["order_id", "product_id"]
    return (
        lines.groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .orderBy(F.col("occurrences").desc(), *[F.col(k).asc() for k in keys])
    )


def duplicate_versions(lines: DataFrame, keys: list[str] | None = None, ignore: list[str] | None = None) -> DataFrame:
    """Each repeated key labelled EXACT_DUPLICATE (one version of the other business
    columns) or MULTIPLE_VERSIONS; versions compare whole tuples, NULL equal to NULL."""
    keys = keys or ["order_id", "product_id"]
    ignore = set(ignore or ["row_id"])
    content = [c for c in ORDER_BUSINESS_COLUMNS if c not in keys and c not in ignore]
    g = lines.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("occurrences"), F.count_distinct(F.struct(*content)).alias("versions")
    ).where(F.col("occurrences") > 1)
    return g.withColumn(
        "duplicate_type", F.when(F.col("versions") == 1, "EXACT_DUPLICATE").otherwise("MULTIPLE_VERSIONS")
    )


def duplicate_summary(versions: DataFrame) -> DataFrame:
    """Number of repeated keys per duplicate type."""
    return versions.groupBy("duplicate_type").agg(F.count(F.lit(1)).alias("keys"))


def column_profile(lines: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per column: rows, NULLs, blanks, distinct non-NULL values, text min and max.

    Counts, minima and maxima come from one ungrouped aggregate, which sorts nothing;
    only distinct values are looked for as (column, value) pairs.
    """
    cols = columns or ORDER_BUSINESS_COLUMNS
    wide = lines.agg(*[
        F.struct(
            F.lit(c).alias("column_name"), F.count(F.lit(1)).alias("total_rows"), count_if(F.col(c).isNull()).alias("null_count"),
            count_if(F.col(c).isNotNull() & (strip(c) == "")).alias("blank_count"),
            F.min(c).alias("min_value"), F.max(c).alias("max_value"),
        ).alias(c)
        for c in cols
    ])
    stats = wide.select(F.inline(F.array(*cols)))
    distinct = (
        _long(lines, cols).where(F.col("value").isNotNull()).distinct()
        .groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_count"))
    )
    return stats.join(distinct, "column_name", "left").select(
        "column_name", "total_rows", "null_count", "blank_count",
        F.coalesce("distinct_count", F.lit(0).cast("bigint")).alias("distinct_count"), "min_value", "max_value",
    )


def text_hygiene(lines: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Distinct raw spellings against distinct trimmed, lower-cased values per column."""
    v = F.col("value")
    g = _long(lines, columns or TEXT_COLUMNS).groupBy("column_name").agg(
        F.countDistinct(v).alias("raw_distinct"), F.countDistinct(F.lower(strip(v))).alias("normalised_distinct")
    )
    return g.withColumn("difference", F.col("raw_distinct") - F.col("normalised_distinct"))


def text_variants(lines: DataFrame, targets: DataFrame) -> DataFrame:
    """Normalised values written more than one way, with their quoted raw spellings."""
    sources = [
        lines.select(F.lit("raw_order_lines.category").alias("source_column"), F.col("category").alias("v")),
        lines.select(F.lit("raw_order_lines.region").alias("source_column"), F.col("region").alias("v")),
        targets.select(F.lit("raw_targets.region").alias("source_column"), F.col("region").alias("v")),
    ]
    allv = sources[0].unionByName(sources[1]).unionByName(sources[2]).where(F.col("v").isNotNull()).distinct()
    g = allv.groupBy("source_column", F.lower(strip("v")).alias("normalised_value")).agg(
        F.count(F.lit(1)).alias("raw_variations"),
        F.array_join(F.array_sort(F.collect_list(sql_quote("v"))), ", ").alias("raw_values"),
    )
    return g.where(F.col("raw_variations") > 1)


def _failing(df: DataFrame, column: str, shape: str) -> Column:
    v = F.col(column)
    return v.isNotNull() & (strip(v) != "") & ~v.rlike(shape)


def pattern_violations(lines: DataFrame, targets: DataFrame) -> DataFrame:
    """Non-blank raw values failing their expected shape, counted per checked column."""
    out = None
    for table, df in (("raw_order_lines", lines), ("raw_targets", targets)):
        checks = [(c, s) for t, c, s in PATTERN_CHECKS if t == table]
        g = df.agg(F.count(F.lit(1)).alias("total_rows"), *[count_if(_failing(df, c, s)).alias(c) for c, s in checks])
        g = g.unpivot(["total_rows"], [c for c, _ in checks], "column_name", "invalid_rows")
        g = g.select(F.lit(table).alias("table_name"), "column_name", "total_rows", "invalid_rows")
        out = g if out is None else out.unionByName(g)
    return out


def invalid_values(lines: DataFrame, targets: DataFrame) -> DataFrame:
    """The distinct raw values failing a column's expected shape, with their counts."""
    out = None
    for table, df in (("raw_order_lines", lines), ("raw_targets", targets)):
        for t, c, s in PATTERN_CHECKS:
            if t != table:
                continue
            g = df.where(_failing(df, c, s)).groupBy(F.col(c).alias("value")).agg(F.count(F.lit(1)).alias("occurrences"))
            g = g.select(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"), "value", "occurrences")
            out = g if out is None else out.unionByName(g)
    return out


def _as_number(column: str, shape: str, dtype: str) -> Column:
    v = F.col(column)
    return F.when(v.rlike(shape), v.try_cast(dtype))


def range_violations(lines: DataFrame, detail: bool = False) -> DataFrame:
    """Among well-formed raw numbers: quantities <= 0, discounts outside [0, 1], negative
    sales and negative profit (reported, not an error). Counts per rule, or with ``detail``
    the rows that break one, each with ``rule_names``."""
    q = _as_number("quantity", INTEGER_SHAPE, "bigint")
    d = _as_number("discount", DECIMAL_SHAPE, "decimal(20,4)")
    s = _as_number("sales", DECIMAL_SHAPE, "decimal(24,4)")
    p = _as_number("profit", DECIMAL_SHAPE, "decimal(24,4)")
    rules = {"quantity_non_positive": q <= 0, "discount_out_of_range": (d < 0) | (d > 1), "sales_negative": s < 0, "profit_negative": p < 0}
    if detail:
        broken = F.array_compact(F.array(*[F.when(rule, F.lit(name)) for name, rule in rules.items()]))
        return lines.withColumn("rule_names", broken).where(F.size("rule_names") > 0)
    g = lines.agg(*[count_if(rule).alias(name) for name, rule in rules.items()])
    return g.unpivot([], g.columns, "rule_name", "violations")


def _well_formed_dates(lines: DataFrame) -> DataFrame:
    return lines.select(
        parse_date(strip("order_date"), DATE_FORMATS).alias("od"), parse_date(strip("ship_date"), DATE_FORMATS).alias("sd")
    ).where(F.col("od").isNotNull() & F.col("sd").isNotNull())


def date_range(lines: DataFrame) -> DataFrame:
    """Earliest and latest order and ship dates over rows whose dates are all well-formed."""
    return _well_formed_dates(lines).agg(
        F.count(F.lit(1)).alias("rows_used"), F.min("od").alias("min_order_date"), F.max("od").alias("max_order_date"),
        F.min("sd").alias("min_ship_date"), F.max("sd").alias("max_ship_date"),
    )


def date_order_violations(lines: DataFrame) -> DataFrame:
    """Rows shipped before they were ordered, per number of days early."""
    d = _well_formed_dates(lines).withColumn("days_early", F.datediff("od", "sd"))
    return d.where(F.col("days_early") > 0).groupBy("days_early").agg(F.count(F.lit(1)).alias("violating_rows"))


def dependency_violations(lines: DataFrame, dependencies: list[tuple[str, str]] | None = None) -> DataFrame:
    """Keys carrying more than one (trimmed, non-empty) value of an attribute that should
    depend on them, with the sorted values joined by ' | '."""
    pairs = F.array(*[
        F.struct(
            F.lit(key).alias("key_column"), F.lit(attr).alias("attribute"),
            strip(key).alias("key_value"), strip(attr).alias("attribute_value"),
        )
        for key, attr in dependencies or DEPENDENCIES
    ])
    g = lines.select(F.inline(pairs)).where("key_value != '' AND attribute_value != ''").distinct().groupBy(
        "key_column", "attribute", "key_value"
    ).agg(
        F.count(F.lit(1)).alias("distinct_values"),
        F.array_join(F.array_sort(F.collect_list("attribute_value")), " | ").alias("attribute_values"),
    )
    return g.where(F.col("distinct_values") >= 2)


def orphan_returns(returns: DataFrame, lines: DataFrame) -> DataFrame:
    """Returned order ids (trimmed, non-empty) that match no raw order line at all."""
    r = returns.select(strip("order_id").alias("order_id")).where(F.col("order_id").isNotNull() & (F.col("order_id") != ""))
    known = lines.select(strip("order_id").alias("order_id")).where(F.col("order_id").isNotNull()).distinct()
    return r.join(known, "order_id", "left_anti").groupBy("order_id").agg(F.count(F.lit(1)).alias("return_rows"))


def padded_identifiers(lines: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Rows per column whose value carries leading or trailing spaces (zeros included)."""
    cols = columns or ORDER_BUSINESS_COLUMNS
    g = lines.agg(*[count_if(F.col(c).isNotNull() & (F.col(c) != strip(c))).alias(c) for c in cols])
    return g.unpivot([], cols, "column_name", "padded_rows")


def placeholder_values(lines: DataFrame, columns: list[str] | None = None, tokens: list[str] | None = None) -> DataFrame:
    """Placeholder text standing in for missing values, per column and raw spelling."""
    v = F.col("value")
    long = _long(lines, columns or ORDER_BUSINESS_COLUMNS)
    hit = v.isNotNull() & (v != "") & F.lower(strip(v)).isin(tokens or PLACEHOLDERS)
    return long.where(hit).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("occurrences"))


def defect_sweep(lines: DataFrame, start: dt.date = dt.date(2021, 1, 1), end: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    """Named defect checks on raw order lines; only checks that fire are reported."""
    od = parse_date(strip("order_date"), DATE_FORMATS)
    sd = parse_date(strip("ship_date"), DATE_FORMATS)
    non_ascii = r"[^\x00-\x7F]"
    g = lines.agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_distinct(F.struct(*ORDER_BUSINESS_COLUMNS)).alias("_distinct"),
        count_if(od.isNotNull() & ~od.between(F.lit(start), F.lit(end))).alias("order_date_outside_window"),
        count_if(F.col("customer_name").rlike(non_ascii)).alias("non_ascii_customer_name"),
        count_if(F.col("product_name").rlike(non_ascii)).alias("non_ascii_product_name"),
        count_if(F.col("region").isNotNull() & ~F.col("region").isin(CANONICAL_REGIONS)).alias("region_not_canonical"),
        count_if(od.isNotNull() & sd.isNotNull() & (sd < od)).alias("ship_before_order"),
        count_if(F.col("postal_code").isNotNull() & ~F.col("postal_code").rlike(POSTAL_SHAPE)).alias("postal_code_not_5_digits"),
        count_if(F.col("sales").contains(",") | F.col("profit").contains(",")).alias("thousands_separator"),
    )
    g = g.withColumn("exact_duplicate_rows", F.col("_rows") - F.col("_distinct")).drop("_rows", "_distinct")
    checks = [
        "exact_duplicate_rows", "order_date_outside_window", "non_ascii_customer_name", "non_ascii_product_name",
        "region_not_canonical", "ship_before_order", "postal_code_not_5_digits", "thousands_separator",
    ]
    long = g.select(*checks).unpivot([], checks, "check_name", "affected_rows")
    return long.where(F.col("affected_rows") > 0)


# Coded columns whose values are worth listing, by raw table.
CODED_COLUMNS = {
    "raw_returns": ["return_status"],
    "raw_order_lines": ["ship_mode", "segment", "country_region", "region", "category", "sub_category", "quantity", "discount"],
    "raw_targets": ["region", "year", "units", "owner"],
}


def value_counts(tables: dict[str, DataFrame], columns: dict[str, list[str]] | None = None) -> DataFrame:
    """How often each value occurs, exactly as received, in coded columns of raw tables."""
    parts = []
    for table, names in (columns or CODED_COLUMNS).items():
        cells = F.explode(F.array(*[F.struct(F.lit(f"{table}.{c}").alias("source_column"), F.col(c).alias("value")) for c in names]))
        parts.append(tables[table].select(cells.alias("c")).groupBy("c.source_column", "c.value").agg(F.count(F.lit(1)).alias("occurrences")))
    return reduce(DataFrame.unionByName, parts)
