"""Helpers that the corpus operators share: reading tables and cutting lineage."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import checkpoint_dir

ASCII_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the session's shared checkpoint folder and read it back.

    Later stages then start from files that survive lost executors, and the optimizer
    knows the table's real size when it picks join strategies.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ascii_lower(c: str | Column) -> Column:
    """Lower-case the letters A-Z and leave every other character as it is."""
    return F.translate(c, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def numbered(df: DataFrame, number: str, name: str) -> DataFrame:
    """``materialise`` ``df`` with a column ``number`` that counts its rows from 0 without gaps.

    Numbers follow the tasks that wrote the rows; only the sizes of these are summed up.
    """
    written = materialise(df.withColumn("_row", F.monotonically_increasing_id()), name).withColumn("_task", F.shiftright("_row", 33))
    sizes = written.groupBy("_task").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_task", (F.coalesce(F.sum("_size").over(before), F.lit(0)) - F.shiftleft("_task", 33)).alias("_offset"))
    return written.join(F.broadcast(offsets), "_task").withColumn(number, F.col("_row") + F.col("_offset")).drop("_task", "_row", "_offset")
