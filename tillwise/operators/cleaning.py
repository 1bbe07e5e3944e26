"""Cleaning: stage, parse, classify and split raw order lines; reduce raw returns.

Every raw row ends up either clean or quarantined with the first reason that
rejects it; nothing is silently dropped. Exact repeats (equal in all 21
business columns, NULL equal to NULL) are one staged row, represented by the
copy that was loaded first.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.exprs import MONEY, RATE, count_if, pct, rnd, strip
from ..functions.parsing import DECIMAL_SHAPE, DATE_FORMATS, date_sql, decimal_sql, int_sql
from ..functions.ranking import row_number_global
from ..sources.raw import ORDER_BUSINESS_COLUMNS

EXACT = "decimal(38,20)"

# Reject reasons in the order they are tested; the first that matches wins.
REJECT_REASONS = [
    "missing_order_id",
    "missing_customer_id",
    "missing_product_id",
    "missing_order_date",
    "unparseable_value",
    "zero_sales_with_quantity",
    "negative_sales",
    "non_positive_quantity",
    "discount_out_of_range",
]

CLEAN_COLUMNS = [
    "src_row_id", "order_id", "order_date", "ship_date", "ship_date_invalid", "ship_mode",
    "customer_id", "customer_name", "segment", "country", "city", "state", "postal_code",
    "region", "product_id", "category", "sub_category", "product_name", "sales", "quantity",
    "discount", "profit", "gross_list_value", "discount_value", "is_loss_making",
]


def parse_order_lines(staged: DataFrame, date_formats: list[tuple[str, str]] | None = None) -> DataFrame:
    """Add trimmed text (``_t_*``, empty as NULL) and typed values (``_p_*``).

    Expressions are written as SQL text so a wide projection costs one call to
    the JVM rather than one per column function.
    """
    fmts = date_formats or DATE_FORMATS
    trimmed = staged.selectExpr("*", *[f"nullif(trim(`{c}`), '') AS `_t_{c}`" for c in ORDER_BUSINESS_COLUMNS])
    return trimmed.selectExpr(
        "*",
        f"{date_sql('_t_order_date', fmts)} AS _p_order_date",
        f"{date_sql('_t_ship_date', fmts)} AS _p_ship_date",
        f"{decimal_sql('_t_sales', MONEY, strip_commas=True)} AS _p_sales",
        f"{decimal_sql('_t_profit', MONEY, strip_commas=True)} AS _p_profit",
        f"{int_sql('_t_quantity')} AS _p_quantity",
        f"{decimal_sql('_t_discount', RATE)} AS _p_discount",
        # as written, before rounding to the stored scale: rules test these
        f"{decimal_sql('_t_sales', EXACT, strip_commas=True)} AS _x_sales",
        f"{decimal_sql('_t_discount', EXACT)} AS _x_discount",
    )


# Measures whose non-empty text must parse; anything else is ``unparseable_value``.
PARSED_MEASURES = ["order_date", "ship_date", "sales", "profit", "quantity", "discount"]


def reject_reason_sql() -> str:
    """First matching reject rule over parsed columns; NULL for a clean line.

    A NULL measure breaks no rule; non-empty text that does not parse is
    ``unparseable_value``.
    """
    unparseable = " OR ".join(f"(_t_{m} IS NOT NULL AND _p_{m} IS NULL)" for m in PARSED_MEASURES if m != "discount")
    number = f"_t_discount RLIKE r'{DECIMAL_SHAPE}'"
    unparseable += f" OR (_t_discount IS NOT NULL AND NOT {number})"
    return (
        "CASE WHEN _t_order_id IS NULL THEN 'missing_order_id'"
        " WHEN _t_customer_id IS NULL THEN 'missing_customer_id'"
        " WHEN _t_product_id IS NULL THEN 'missing_product_id'"
        " WHEN _t_order_date IS NULL THEN 'missing_order_date'"
        f" WHEN {unparseable} THEN 'unparseable_value'"
        " WHEN _x_sales = 0 AND _p_quantity >= 1 THEN 'zero_sales_with_quantity'"
        " WHEN _x_sales < 0 THEN 'negative_sales'"
        " WHEN _p_quantity <= 0 THEN 'non_positive_quantity'"
        # a number too large for a rate is out of range as well
        f" WHEN _x_discount < 0 OR _x_discount > 1 OR (_x_discount IS NULL AND {number}) THEN 'discount_out_of_range'"
        " END"
    )


def reject_reason() -> Column:
    """The reject rule chain as a column (see ``reject_reason_sql``)."""
    return F.expr(reject_reason_sql())


def classify_order_lines(lines: DataFrame, date_formats: list[tuple[str, str]] | None = None) -> DataFrame:
    """Parsed lines with ``reject_reason`` (NULL when clean)."""
    return parse_order_lines(lines, date_formats).selectExpr("*", f"{reject_reason_sql()} AS reject_reason")


# So many repeated lines at most are looked up where the lines are; if there are more, all lines are shuffled instead.
MOST_LOOKED_UP = 1_000_000


def repeated_marks(marks: DataFrame) -> DataFrame:
    """The values of the column ``_mark`` that occur more than once."""
    return marks.groupBy("_mark").agg(F.count(F.lit(1)).alias("_copies")).where("_copies > 1").select("_mark")


def line_mark() -> Column:
    """A short hash of a raw line. Equal lines have equal marks; lines of equal marks still have to be compared."""
    return F.xxhash64(*ORDER_BUSINESS_COLUMNS).alias("_mark")


def split_repeats(marked: DataFrame, repeated: DataFrame | None) -> tuple[DataFrame | None, DataFrame]:
    """``marked`` lines that surely have no copy (None if that was not worth finding out), and the others.

    ``repeated`` holds the marks that occur more than once and should be stored, as it is read several times.
    """
    if repeated is None or repeated.count() > MOST_LOOKED_UP:
        return None, marked.drop("_mark")
    few = F.broadcast(repeated)
    return marked.join(few, "_mark", "left_anti").drop("_mark"), marked.join(few, "_mark", "left_semi").drop("_mark")


def distinct_order_lines(raw: DataFrame, repeated: DataFrame | None = None, typed: str | None = None) -> DataFrame:
    """One row per distinct raw line (all 21 business columns, NULL equal to NULL), as
    received, with its ``reject_reason``. With ``typed``, a column of that name holds what
    ``clean_lines`` makes of the line, or NULL if it is rejected.

    Copies collapse before the shuffle, so a line sent many times costs no more than one
    sent once. Nothing but the grouping columns is kept, so no row is ever sorted. Given the
    ``repeated`` marks, only lines that may have copies are shuffled at all.
    """
    single, several = split_repeats(raw.select(*ORDER_BUSINESS_COLUMNS, line_mark()), repeated)
    lines = several.distinct() if single is None else single.unionAll(several.distinct())
    clean = [f"CASE WHEN reject_reason IS NULL THEN struct({', '.join(clean_columns_sql())}) END AS `{typed}`"] if typed else []
    return classify_order_lines(lines).selectExpr(*ORDER_BUSINESS_COLUMNS, "reject_reason", *clean)


def first_copies(raw: DataFrame, repeated: DataFrame | None = None) -> DataFrame:
    """One row per distinct raw line with the load columns of its earliest copy (then the
    smallest file name); ``repeated`` as in ``distinct_order_lines``."""
    columns = [*ORDER_BUSINESS_COLUMNS, "source_file", "loaded_at"]
    single, several = split_repeats(raw.select(*columns, line_mark()), repeated)
    first = several.groupBy(*ORDER_BUSINESS_COLUMNS).agg(F.min(F.struct("loaded_at", "source_file")).alias("_first"))
    first = first.select(*ORDER_BUSINESS_COLUMNS, "_first.source_file", "_first.loaded_at")
    return first if single is None else single.unionAll(first)


def line_digest() -> Column:
    """16 bytes that stand for a raw line wherever it is sent again; NULL and empty text differ."""
    return F.unhex(F.md5(F.to_json(F.struct(*ORDER_BUSINESS_COLUMNS))))


def rejected_lines(raw: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
    """The quarantine: each distinct rejected line as received, the reason, and the run timestamp.

    ``source_file`` and ``loaded_at`` are those of the earliest-loaded copy (then the
    smallest file name).
    """
    ts = run_ts or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    return (
        classify_order_lines(raw).where(F.col("reject_reason").isNotNull())
        .groupBy(*ORDER_BUSINESS_COLUMNS, "reject_reason").agg(F.min(F.struct("loaded_at", "source_file")).alias("_first"))
        .select(
            *ORDER_BUSINESS_COLUMNS, F.col("_first.source_file").alias("source_file"),
            F.col("_first.loaded_at").alias("loaded_at"), "reject_reason", F.lit(ts).cast("timestamp").alias("rejected_at"),
        )
    )


def clean_columns_sql() -> list[str]:
    """Typed, normalised and flagged columns of an accepted line, as SQL."""
    invalid = "CASE WHEN _p_order_date IS NOT NULL AND _p_ship_date IS NOT NULL THEN _p_ship_date < _p_order_date END"
    gross = f"CAST(CASE WHEN _p_discount != 1 THEN round(_p_sales / (1 - _p_discount), 4) END AS {MONEY})"
    return [
        "_t_row_id AS src_row_id",
        "_t_order_id AS order_id",
        "_p_order_date AS order_date",
        f"CASE WHEN {invalid} THEN CAST(NULL AS date) ELSE _p_ship_date END AS ship_date",
        f"{invalid} AS ship_date_invalid",
        "_t_ship_mode AS ship_mode",
        "_t_customer_id AS customer_id",
        "_t_customer_name AS customer_name",
        "_t_segment AS segment",
        "_t_country_region AS country",
        "_t_city AS city",
        "_t_state AS state",
        "CASE WHEN _t_postal_code IS NULL THEN 'UNKNOWN' ELSE lpad(_t_postal_code, 5, '0') END AS postal_code",
        "initcap(_t_region) AS region",
        "_t_product_id AS product_id",
        "_t_category AS category",
        "_t_sub_category AS sub_category",
        "_t_product_name AS product_name",
        "_p_sales AS sales",
        "_p_quantity AS quantity",
        "_p_discount AS discount",
        "_p_profit AS profit",
        f"{gross} AS gross_list_value",
        f"CAST({gross} - _p_sales AS {MONEY}) AS discount_value",
        "_p_profit < 0 AS is_loss_making",
    ]


def clean_lines(classified: DataFrame, keep_load_columns: bool = False) -> DataFrame:
    """Accepted lines without a line key (analyses need none)."""
    extra = ["source_file", "loaded_at"] if keep_load_columns else []
    return classified.where(F.col("reject_reason").isNull()).selectExpr(*clean_columns_sql(), *extra)


def line_key_order() -> list[Column]:
    """Line key order: order date, order id, product id, then the remaining columns,
    NULL first, text by code point."""
    first = ["order_date", "order_id", "product_id"]
    rest = [c for c in CLEAN_COLUMNS if c not in first]
    return [F.col(c).asc_nulls_first() for c in first + rest]


def with_line_key(
    clean: DataFrame, partitions: int | None = None, store: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """Add the dense 1..n ``order_line_key`` with a distributed global ranking (``store`` as in ``row_number_global``)."""
    keyed = row_number_global(clean, line_key_order(), "order_line_key", partitions, store)
    return keyed.select(F.col("order_line_key").cast("bigint"), *[c for c in clean.columns])


def clean_returns(raw_returns: DataFrame) -> DataFrame:
    """One row per returned order id (trimmed, non-empty), with its smallest status."""
    t = raw_returns.select(strip("order_id").alias("order_id"), strip("return_status").alias("return_status"))
    return (
        t.where(F.col("order_id").isNotNull() & (F.col("order_id") != ""))
        .groupBy("order_id")
        .agg(F.min("return_status").alias("return_status"))
    )


def reject_summary(rejected: DataFrame, staged: DataFrame) -> DataFrame:
    """Rejected rows per reason and their percentage of all staged rows (4 places)."""
    total = staged.agg(F.count(F.lit(1)).alias("_staged"))
    per = rejected.groupBy("reject_reason").agg(F.count(F.lit(1)).alias("rejected_rows"))
    return per.crossJoin(F.broadcast(total)).select(
        "reject_reason", "rejected_rows", rnd(pct("rejected_rows", "_staged"), 4, 12).alias("pct_of_staged")
    )


def cleaning_audit(staged: DataFrame, clean: DataFrame, rejected: DataFrame, returns_clean: DataFrame) -> DataFrame:
    """Nine check rows proving staged = clean + rejected and counting the fixes that fired.

    Each table's rows are counted in that table, so a row lost while storing one shows.
    """
    split = staged.agg(F.count(F.lit(1)).alias("staged_rows")).crossJoin(rejected.agg(F.count(F.lit(1)).alias("rejected_rows")))
    fixes = clean.agg(
        F.count(F.lit(1)).alias("clean_rows"),
        F.countDistinct("region").alias("distinct_regions"),
        count_if((F.length("postal_code") != 5) & (F.col("postal_code") != "UNKNOWN")).alias("bad_postal_codes"),
        count_if(F.col("ship_date_invalid")).alias("ship_date_invalid_rows"),
        count_if(F.col("is_loss_making")).alias("loss_making_rows"),
    )
    rets = returns_clean.agg(F.count(F.lit(1)).alias("returned_orders"))
    wide = split.crossJoin(fixes).crossJoin(rets).withColumn(
        "difference", F.col("staged_rows") - F.col("clean_rows") - F.col("rejected_rows")
    )
    names = [
        "staged_rows", "clean_rows", "rejected_rows", "difference", "distinct_regions",
        "bad_postal_codes", "ship_date_invalid_rows", "loss_making_rows", "returned_orders",
    ]
    return wide.select([F.col(n).cast("bigint") for n in names]).unpivot(
        [], names, "check_name", "value"
    )
