"""Sharding along a Hilbert curve over several metadata columns.

Each metadata column is quantised at its own quantiles over all rows. The cell numbers
are the coordinates of a point on a Hilbert curve, and sorting by the position on that
curve keeps rows together that are close in all columns at once. Cutting the sorted rows
into runs gives files whose minima and maxima are narrow in every column, so a filter on
any of them skips most files. All work runs in built-in Spark expressions.

Law: ``rows``. Shards hold equally many rows, give or take one.

Defined cases: null metadata sorts first; a null text has no bytes; rows that repeat in
full take neighbouring places; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ..functions.ranking import row_number_global, running_rank

SHARDS = 16
BITS = 5  # each column is cut into 2^BITS cells at most
METADATA = ("source", "lang", "doc_id")


def _text_cuts(df: DataFrame, name: str, cells: int) -> list[bytes]:
    """The whole values that part a text column's rows, in byte order, into ``cells`` equal
    runs, from the count of each distinct value."""
    counts = df.select(F.col(name).cast("binary").alias("value")).where("value IS NOT NULL").groupBy("value").agg(F.count(F.lit(1)).alias("n"))
    ranked = running_rank(counts, [F.col("value")], "rank", {"upto": "n"})
    n = ranked.agg(F.max("upto")).first()[0] or 0
    return [bytes(v) for v in ranked.agg(*[
        F.min(F.when(F.col("upto") >= -(-i * n // cells), F.col("value"))).alias(f"c{i}") for i in range(1, cells)
    ]).first() if v is not None]


def _cuts(df: DataFrame, metadata: tuple[str, ...], cells: int) -> dict[str, list]:
    """The values between the cells of each column, numbers as doubles and texts as bytes."""
    texts = [c for c in metadata if isinstance(df.schema[c].dataType, StringType)]
    numbers = [c for c in metadata if c not in texts]
    shares = [i / cells for i in range(1, cells)]
    found = df.agg(*[F.percentile_approx(F.col(c).cast("double"), shares, 10_000) for c in numbers]).first() if numbers else ()
    return {c: _text_cuts(df, c, cells) for c in texts} | {c: cuts or [] for c, cuts in zip(numbers, found)}


def _bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def hilbert_index(cells: list[Column], bits: int) -> Column:
    """The position on the Hilbert curve of a cell, given its number in each dimension.

    From the highest bit down, each dimension either mirrors the first one or trades its
    lower bits with it, which undoes the turns that the curve takes in that octant; the
    Gray code of the outcome, bits interleaved, is the position.
    """
    n = len(cells)
    steps = F.array(*[F.struct(F.lit(1 << b).alias("bit"), F.lit(i).alias("i")) for b in range(bits - 1, 0, -1) for i in range(n)])
    steps = steps.cast("array<struct<bit:int,i:int>>")

    def turn(x: Column, step: Column) -> Column:
        own, low = F.get(x, step.i), step.bit - 1
        mirrored = own.bitwiseAND(step.bit) != 0
        traded = F.get(x, F.lit(0)).bitwiseXOR(own).bitwiseAND(low)
        first = F.get(x, F.lit(0)).bitwiseXOR(F.when(mirrored, low).otherwise(traded))
        return F.transform(x, lambda v, k: F.when(k == 0, first).when((k == step.i) & ~mirrored, v.bitwiseXOR(traded)).otherwise(v))

    high = F.array(*[F.lit(1 << b) for b in range(bits - 1, 0, -1)]).cast("array<int>")
    places = F.array(*[F.struct(F.lit(1 << b).alias("bit"), F.lit(i).alias("i")) for b in range(bits - 1, -1, -1) for i in range(n)])

    def gray(x: Column) -> Column:
        """Each dimension takes in the one before it."""
        before = lambda a: F.coalesce(F.try_element_at(a, F.lit(-1)), F.lit(0))
        return F.aggregate(x, F.array().cast("array<int>"), lambda a, v: F.concat(a, F.array(v.bitwiseXOR(before(a)))))

    def settle(g: Column) -> Column:
        """What the last dimension's higher bits change in the lower bits of all."""
        flip = lambda t, bit: F.when(F.element_at(g, -1).bitwiseAND(bit) != 0, t.bitwiseXOR(bit - 1)).otherwise(t)
        return F.aggregate(high, F.lit(0), flip)

    def interleave(g: Column, by: Column) -> Column:
        bit = lambda p: F.get(g, p.i).bitwiseXOR(by).bitwiseAND(p.bit).cast("boolean").cast("long")
        return F.aggregate(places, F.lit(0).cast("long"), lambda h, p: h * 2 + bit(p))

    start = F.array(*[c.cast("int") for c in cells])
    return _bind(F.aggregate(steps, start, turn), lambda x: _bind(gray(x), lambda g: _bind(settle(g), lambda by: interleave(g, by))))


def add_curve(df: DataFrame, metadata: tuple[str, ...] = METADATA, bits: int = BITS, name: str = "curve") -> DataFrame:
    """``df`` with each row's position on the Hilbert curve over its ``metadata`` cells."""
    cuts = _cuts(df, metadata, 1 << bits)
    value = lambda c: F.col(c).cast("binary" if isinstance(df.schema[c].dataType, StringType) else "double")
    cells = [reduce(Column.__add__, [(value(c) > F.lit(cut)).cast("int") for cut in sorted(set(cuts[c]))], F.lit(0)) for c in metadata]
    cells = [F.coalesce(c, F.lit(0)) for c in cells]
    return df.withColumn(name, hilbert_index(cells, bits))


def assign_shards(
    df: DataFrame, tie_break: tuple[str, ...], metadata: tuple[str, ...] = METADATA, shards: int = SHARDS
) -> DataFrame:
    """``df`` with ``shard`` (0 to ``shards`` - 1) and ``slot``, the row's place in its shard.

    Rows with the same place on the curve follow in the order of the ``tie_break`` columns.
    """
    order = [F.col("_curve"), *[F.col(c).asc_nulls_first() for c in tie_break]]
    ranked = row_number_global(add_curve(df, metadata, name="_curve"), order, "_rank")
    n = max(1, ranked.count())
    shard = F.expr(f"int((_rank - 1) * {shards} div {n})")
    first = F.expr(f"(shard * {n}L + {shards - 1}) div {shards}")
    return ranked.withColumn("shard", shard).withColumn("slot", F.col("_rank") - 1 - first).drop("_curve", "_rank")


def document_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """One row per document: ``doc_id``, ``size`` (UTF-8 bytes plus one), ``text_crc32``, the
    balancing ``law``, ``shard``, ``slot``, and ``grown_shard``, which this law leaves null."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    narrow = docs.select(
        *dict.fromkeys(["doc_id", *METADATA]), (F.length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    return assign_shards(narrow, ("text_crc32", "doc_id"), shards=shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write assigned rows as Parquet, one folder and one file per shard, in slot order."""
    (
        sharded.repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
    )
