"""Distributed global ranking.

A window with ``orderBy`` and no ``partitionBy`` moves every row into one task.
These helpers instead range-partition on the full sort key, number rows inside
each sorted partition, and add the row counts (and running totals) of all earlier
partitions, which form a frame with one row per partition. The range-partitioned
frame is checkpointed first so that the partition assignment used for the
counts is the one used for the numbering, even if tasks are re-run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_dir
from .joins import join_null_safe

_PID = "_rank_pid"
_POS = "_rank_pos"


def _sorted_and_fixed(
    df: DataFrame, order: list[Column], partitions: int | None, store: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    ranged = (
        df.repartitionByRange(*([partitions] if partitions else []), *order)
        .sortWithinPartitions(*order)
        .withColumn(_POS, F.monotonically_increasing_id())
    )
    if store:
        return store(ranged)
    checkpoint_dir(df.sparkSession)
    return ranged.checkpoint(eager=True)


def row_number_global(
    df: DataFrame, order: list[Column], name: str, partitions: int | None = None,
    store: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Add ``name`` = 1..n in the order of ``order`` (which should be a total order).

    ``store`` writes the sorted rows and returns them as stored, in place of a checkpoint, which
    takes several times the space of a Parquet table for wide rows.

    Row ids inside a partition come from ``monotonically_increasing_id``, which
    encodes the partition index in the upper bits and the position in the lower
    33 bits; partition sizes come from a one-row-per-partition aggregate.
    """
    fixed = _sorted_and_fixed(df, order, partitions, store)
    fixed = fixed.withColumn(_PID, F.shiftright(F.col(_POS), 33))
    sizes = fixed.groupBy(_PID).agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        _PID,
        (F.sum("_n").over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, 0)) - F.col("_n")).alias("_off"),
    )
    return (
        fixed.join(F.broadcast(offsets), _PID)
        .withColumn(name, F.col("_off") + F.col(_POS) - F.shiftleft(F.col(_PID), 33) + 1)
        .drop(_PID, _POS, "_off")
    )


def running_rank(
    df: DataFrame,
    order: list[Column],
    rank_name: str,
    sums: dict[str, str] | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Global row number plus running sums (``{output: input column}``) in sort order.

    The running sum at rank k is the total of the first k rows. Inside each
    range partition a window keyed by the partition id does the running sum;
    earlier partitions contribute through a broadcast one-row-per-partition prefix.
    """
    sums = sums or {}
    fixed = _sorted_and_fixed(df, order, partitions).withColumn(_PID, F.shiftright(F.col(_POS), 33))
    w = Window.partitionBy(_PID).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = fixed.select(
        "*",
        (F.col(_POS) - F.shiftleft(F.col(_PID), 33) + 1).alias("_local_rank"),
        *[F.sum(src).over(w).alias(f"_local_{out}") for out, src in sums.items()],
    )
    totals = fixed.groupBy(_PID).agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(src).alias(f"_tot_{out}") for out, src in sums.items()]
    )
    prefix_w = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    prefix = totals.select(
        _PID,
        F.coalesce(F.sum("_n").over(prefix_w), F.lit(0)).alias("_off"),
        *[F.sum(f"_tot_{out}").over(prefix_w).alias(f"_pre_{out}") for out in sums],
    )
    out = local.join(F.broadcast(prefix), _PID).withColumn(rank_name, F.col("_off") + F.col("_local_rank"))
    for o in sums:
        out = out.withColumn(o, F.coalesce(F.col(f"_pre_{o}") + F.col(f"_local_{o}"), F.col(f"_local_{o}")))
    drop = [_PID, _POS, "_off", "_local_rank"] + [f"_local_{o}" for o in sums] + [f"_pre_{o}" for o in sums]
    return out.drop(*drop)


def rank_within(df: DataFrame, groups: list[str], value: str, rank: str, held: str, total: str) -> DataFrame:
    """Dense rank of ``value``, largest first, inside each group, the sum ``held`` by rows with at
    least this value, and the group's ``total``. NULL ranks last and is a group like any other.

    All groups are ranked in one global order and their first rank is taken off, so a group far
    larger than the rest is spread over many tasks.
    """
    values = df.groupBy(*groups, value).agg(F.sum(value).alias("_tie"))
    order = [F.col(g).asc_nulls_first() for g in groups] + [F.col(value).desc_nulls_last()]
    ranked = running_rank(values, order, "_rank", {"_sum": "_tie"})
    firsts = ranked.groupBy(*groups).agg(
        F.min(F.struct("_rank", (F.col("_sum") - F.coalesce("_tie", F.lit(0))).alias("before"))).alias("_first"), F.sum("_tie").alias(total)
    )
    placed = join_null_safe(ranked, firsts, groups).select(
        *groups, value, (F.col("_rank") - F.col("_first._rank") + 1).alias(rank), (F.col("_sum") - F.col("_first.before")).alias(held), total
    )
    return join_null_safe(df, placed, [*groups, value])


def ntile_from_rank(rank: Column, n: Column, tiles: int) -> Column:
    """``ntile(tiles)`` from a 1-based rank and the row count: the first ``n % tiles``
    tiles hold one extra row."""
    q = F.floor(n / tiles)
    rem = n - q * tiles
    big = rem * (q + 1)
    return F.when(rank <= big, F.floor((rank - 1) / (q + 1)) + 1).otherwise(
        rem + F.floor(F.try_divide(rank - big - 1, q)) + 1
    ).cast("int")


def exact_median(df: DataFrame, group_cols: list[str], value: str, out: str, partitions: int | None = None) -> DataFrame:
    """Continuous median of ``value`` per group (mean of the two middle values for an
    even count), exact and distributed: rows are globally ranked by (group, value)
    and only the one or two middle rows of each group are kept and averaged, so no
    group is ever buffered in one task. Group columns must be non-NULL; NULL values
    are ignored."""
    base = df.where(F.col(value).isNotNull()).select(*group_cols, value)
    order = [F.col(g).asc_nulls_first() for g in group_cols] + [F.col(value).asc()]
    ranked = row_number_global(base, order, "_med_rank", partitions)
    stats = ranked.groupBy(*group_cols).agg(F.min("_med_rank").alias("_first"), F.count(F.lit(1)).alias("_n"))
    # One or two ranks per group are looked up by rank, so no group gathers in one task.
    lo = F.col("_first") + F.floor((F.col("_n") + 1) / 2) - 1
    hi = F.col("_first") + F.floor(F.col("_n") / 2)
    middle = stats.select(*group_cols, F.explode(F.array_distinct(F.array(lo, hi))).alias("_med_rank"))
    return ranked.select("_med_rank", value).join(middle, "_med_rank").groupBy(*group_cols).agg(F.avg(value).alias(out))
