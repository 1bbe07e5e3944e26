"""A copy of the model for each report user: only their regions, and no real customer names
unless they may see them.

These are filtered copies, not access control: whoever may read a user's folder sees its
content, so the store has to grant each folder to its user alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.measures import NO_REGION, visible_regions, with_region
from .build import PIECE_BYTES, StarSchema, unsorted_writes

LINE_COLUMNS = [
    "user_name", "order_line_key", "order_id", "date_key", "region", "customer_id", "customer_name", "product_id",
    "sales", "profit", "quantity", "discount", "is_returned",
]


def write_user_extracts(schema: StarSchema, user_regions: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Write ``lines``, ``returns``, ``targets`` and ``customers`` under ``folder``, each with one
    subfolder ``user_name=<name>`` per user, and return them as stored.

    A user sees real names only if every one of their rows in ``user_regions`` allows it.
    """
    places = with_region(schema.dim_geography.select("geography_key", "region"))
    targets = with_region(schema.fact_target)
    visible = visible_regions(user_regions, places.select("region").union(targets.select("region")))
    users = user_regions.groupBy("user_name").agg(F.bool_and("sees_customer_names").alias("_named"))
    visible = visible.join(users, "user_name")
    shown = lambda df: df.join(visible, "region").withColumn("region", F.nullif("region", F.lit(NO_REGION)))
    name = F.when(F.col("_named"), F.col("customer_name")).otherwise(F.col("customer_name_masked"))

    lines = shown(schema.fact_order_line.join(places, "geography_key"))
    people = lines.select("user_name", "_named", "customer_key").distinct().join(schema.dim_customer, "customer_key")
    tables = {
        "lines": lines.join(schema.dim_customer, "customer_key").join(schema.dim_product.select("product_key", "product_id"), "product_key")
        .withColumn("customer_name", name).select(*LINE_COLUMNS),
        "returns": shown(schema.fact_return.join(places, "geography_key")).drop("_named"),
        "targets": shown(targets).drop("_named"),
        "customers": people.withColumn("customer_name", name).select("user_name", "customer_id", "customer_name", "segment"),
    }
    stored = {}
    for table, rows in tables.items():
        with unsorted_writes(schema.spark):
            rows.write.option("parquet.block.size", PIECE_BYTES // 2).partitionBy("user_name").parquet(f"{folder}/{table}")
        stored[table] = schema.spark.read.schema(rows.schema).parquet(f"{folder}/{table}").select(*rows.columns)
    return stored
