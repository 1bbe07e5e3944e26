"""The distributed ranking helpers agree with plain (single-partition) windows."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tillwise.functions.ranking import exact_median, ntile_from_rank, row_number_global, running_rank


def frame(spark, n=997, seed=7):
    rnd = random.Random(seed)
    rows = [(f"k{i:05d}", rnd.randint(0, 40), rnd.choice(["a", "b", None])) for i in range(n)]
    return spark.createDataFrame(rows, "id string, v int, g string").repartition(5)


def test_row_number_global_matches_window(spark):
    df = frame(spark)
    order = [F.col("v").desc(), F.col("id").asc()]
    ours = row_number_global(df, order, "rk", partitions=6).select("id", "rk")
    ref = df.select("id", F.row_number().over(Window.orderBy(*order)).alias("rk"))
    assert ours.exceptAll(ref).count() == 0 and ref.exceptAll(ours).count() == 0


def test_running_rank_sums_match_window(spark):
    df = frame(spark)
    order = [F.col("v").desc(), F.col("id").asc()]
    ours = running_rank(df, order, "rk", {"cum": "v"}, partitions=4).select("id", "rk", "cum")
    w = Window.orderBy(*order)
    ref = df.select("id", F.row_number().over(w).alias("rk"), F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("cum"))
    assert ours.exceptAll(ref).count() == 0


def test_ntile_from_rank_matches_ntile(spark):
    for n in [1, 3, 5, 12, 998]:
        df = spark.range(n).withColumn("rk", F.col("id") + 1)
        ours = df.select("rk", ntile_from_rank(F.col("rk"), F.lit(n), 5).alias("t"))
        ref = df.select("rk", F.ntile(5).over(Window.orderBy("rk")).alias("t"))
        assert ours.exceptAll(ref).count() == 0, n


def test_exact_median_matches_percentile(spark):
    df = frame(spark).where(F.col("g").isNotNull())
    ours = {r["g"]: float(r["m"]) for r in exact_median(df, ["g"], "v", "m").collect()}
    ref = {r["g"]: float(r["m"]) for r in df.groupBy("g").agg(F.percentile("v", 0.5).alias("m")).collect()}
    assert ours == ref
