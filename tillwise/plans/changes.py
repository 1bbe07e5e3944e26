"""What late extracts did to the model: how many rows of each table they added or changed."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.exprs import count_if
from ..operators import model as mdl
from .build import StarSchema

COUNTS = ("rows_before", "rows_after", "rows_added", "rows_removed", "rows_changed")


def table_changes(name: str, before: DataFrame, after: DataFrame, key: list[str] | None = None) -> DataFrame:
    """One row that compares two states of a table.

    Rows match on ``key``, NULL equal to NULL, and have changed if another column differs.
    Without a key they match on all columns, one copy matching one copy.
    """
    key = key or before.columns
    rest = F.struct(F.lit(0), *[c for c in before.columns if c not in key])
    sides = [df.select(*key, rest.alias("_rest"), F.lit(old).alias("_old")) for df, old in ((before, True), (after, False))]
    old = F.col("_old")
    matched = sides[0].unionByName(sides[1]).groupBy(*key).agg(
        count_if(old).alias("b"), count_if(~old).alias("a"),
        F.max(F.when(old, F.col("_rest"))).alias("was"), F.max(F.when(~old, F.col("_rest"))).alias("now"),
    )
    total = lambda c: F.coalesce(F.sum(c), F.lit(0))
    return matched.agg(
        total("b").alias("rows_before"), total("a").alias("rows_after"),
        total(F.greatest(F.col("a") - F.col("b"), F.lit(0))).alias("rows_added"),
        total(F.greatest(F.col("b") - F.col("a"), F.lit(0))).alias("rows_removed"),
        count_if((F.col("a") > 0) & (F.col("b") > 0) & ~F.col("was").eqNullSafe(F.col("now"))).alias("rows_changed"),
    ).select(F.lit(name).alias("table_name"), *COUNTS)


def model_changes(schema: StarSchema, close: dt.date) -> DataFrame:
    """Per model table: its rows from what was loaded before ``close``, its rows now, and how
    many were added, removed or changed since.

    A clean line belongs to the earlier state if its first copy was loaded by then, so both
    states come from one stored table of lines and surrogate keys are never computed.
    """
    after = schema.arrivals
    in_time = F.col("loaded_at") < F.lit(close).cast("timestamp_ntz")
    before = after.where(in_time)

    def returns(lines: DataFrame) -> DataFrame:
        return mdl.analysis_returns(mdl.returned_flag(lines, schema.returns_clean), schema.returns_clean).drop("customer_id", "region")

    # Extracts only ever add lines, so these need no matching.
    lines = after.agg(count_if(in_time).alias("rows_before"), F.count(F.lit(1)).alias("rows_after")).select(
        F.lit("fact_order_line").alias("table_name"), "rows_before", "rows_after",
        (F.col("rows_after") - F.col("rows_before")).alias("rows_added"),
        F.lit(0).cast("bigint").alias("rows_removed"), F.lit(0).cast("bigint").alias("rows_changed"),
    )
    return reduce(DataFrame.unionByName, [
        table_changes("dim_date", schema.dim_date, schema.dim_date, ["date_key"]),
        table_changes("dim_customer", mdl.dim_customer(before, keyed=False), mdl.dim_customer(after, keyed=False), ["customer_id"]),
        table_changes("dim_product", mdl.dim_product(before, keyed=False), mdl.dim_product(after, keyed=False), ["product_id"]),
        table_changes("dim_geography", mdl.dim_geography(before, keyed=False), mdl.dim_geography(after, keyed=False)),
        lines,
        table_changes("fact_return", returns(before), returns(after), ["order_id"]),
        table_changes("fact_target", schema.fact_target, schema.fact_target),
    ])
