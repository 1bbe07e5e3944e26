"""The analysis view of the star schema.

Analyses need no surrogate keys, since each key maps one-to-one to a natural key. They
read one wide table of lines, partitioned by year, and prune its columns.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import customers, whatif
from ..operators.model import (
    DEFAULT_END, DEFAULT_START, PRODUCT_ATTRS, StarModel, analysis_returns, dim_customer, dim_date, fact_target,
    flag_in_calendar,
)
from .build import StarSchema, star_schema


def analysis_model(schema: StarSchema) -> StarModel:
    """What analyses read of a star schema; all but the stored lines stays lazy."""
    start, end = schema.start, schema.end
    lines = flag_in_calendar(schema.sales_lines, start, end)
    return StarModel(
        lines=lines,
        returns=analysis_returns(lines, schema.returns_clean),
        calendar=dim_date(schema.spark, start, end),
        targets=fact_target(schema.raw.targets, schema.raw.crosswalk),
        customers=dim_customer(lines, keyed=False),
        products=lines.select("product_id", *PRODUCT_ATTRS).distinct(),
        start=start,
        end=end,
    )


def load_model(spark: SparkSession, data_dir: str, start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END) -> StarModel:
    """The analysis model of the raw extracts in ``data_dir``; the first use stores its lines."""
    return analysis_model(star_schema(spark, data_dir, start, end))


MODEL_TABLES = ("dim_date", "dim_customer", "dim_product", "dim_geography", "fact_order_line", "fact_return", "fact_target")


def table_sizes(schema: StarSchema) -> DataFrame:
    """Rows of each model table. No column is read: Parquet files state their row counts."""
    counts = [getattr(schema, name).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows") for name in MODEL_TABLES]
    return reduce(DataFrame.unionAll, counts)


def register_views(schema: StarSchema) -> list[str]:
    """Open the stored model, the RFM scores and the break-even caps to SQL in this session;
    returns the names of the views."""
    model = analysis_model(schema)
    views = {name: getattr(schema, name) for name in MODEL_TABLES}
    views |= {"v_customer_rfm": customers.customer_rfm(model), "v_subcat_breakeven": whatif.breakeven_caps(model)}
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)
