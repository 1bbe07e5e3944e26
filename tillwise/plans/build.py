"""The star schema: raw extracts to quarantine, clean lines, dimensions and facts with
dense surrogate keys, stored as Parquet and checked.

A table is built from those it depends on when it is first asked for, and read from its
files ever after. So a query builds no more than it needs, and what one query has built
serves all later ones, in other sessions too.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import __version__
from ..operators import model as mdl
from ..operators import validation
from ..operators.cleaning import (
    classify_order_lines, clean_lines, clean_returns, distinct_order_lines, first_copies, line_mark,
    rejected_lines, repeated_marks, with_line_key,
)
from ..session import shared_dir
from ..sources.raw import RawTables, files_version

TABLES = (
    "rejected", "orders_clean", "returns_clean", "region_map", "dim_date", "dim_customer", "dim_product",
    "dim_geography", "fact_order_line", "fact_return", "fact_target",
)


# Stored files can be read in pieces of this size by tasks that write by year: rows take about 15 times as much memory
# as their files.
PIECE_BYTES = 16 << 20


# A task sorts about so many lines to number them, however many there are.
LINES_SORTED_AT_ONCE = 250_000


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """In here tables are written by year, or by another column of few values, without sorting their rows, which
    would take the memory of whole tasks or spill to disk.

    A task keeps one file open per value; only rows of further values are sorted. It reads no more than
    ``PIECE_BYTES`` of files. Joins that shuffle look up the smaller side instead of sorting both.
    """
    settings = {
        "spark.sql.maxConcurrentOutputFileWriters": "32",
        "spark.sql.files.maxPartitionBytes": str(PIECE_BYTES),
        "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    }
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


class StarSchema:
    """The tables of the star schema of ``raw`` under ``path``, one Parquet folder each.

    ``version`` names the state of the extracts. Tables stored for the same version are
    read, others are built and replace what is there; a table that a stopped run left
    half-written counts as missing. Without a version, or to ``rebuild``, every table is built anew.
    One session at a time may build under a path.
    """

    def __init__(
        self,
        spark: SparkSession,
        raw: RawTables,
        path: str,
        start: dt.date = mdl.DEFAULT_START,
        end: dt.date = mdl.DEFAULT_END,
        run_ts: dt.datetime | None = None,
        version: str | None = None,
        rebuild: bool = False,
    ):
        self.spark, self.raw, self.path = spark, raw, path
        self.start, self.end, self.run_ts = start, end, run_ts
        self.version = version or uuid.uuid4().hex
        self.rebuild = rebuild

    def _stored(self, name: str, build: Callable[[], DataFrame], partition_by: str | None = None, blocks_a_piece: int = 2) -> DataFrame:
        """Table ``name`` with its declared types, built and written if it is not there yet.

        A one-row table beside it, written last, holds its version and schema.
        """
        label = f"{self.path}/complete/{name}"
        try:
            stored = self.spark.read.schema("version string, schema string").parquet(label).first()
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            stored = None
        if stored and stored["version"] == self.version and not self.rebuild:
            schema = T.StructType.fromJson(json.loads(stored["schema"]))
        else:
            table = build()
            schema = table.schema
            writer = table.write.mode("overwrite").option("parquet.block.size", PIECE_BYTES // blocks_a_piece)
            if partition_by:
                with unsorted_writes(self.spark):
                    writer.partitionBy(partition_by).parquet(f"{self.path}/{name}")
            else:
                writer.parquet(f"{self.path}/{name}")
            self.spark.range(1).select(
                F.lit(self.version).alias("version"), F.lit(schema.json()).alias("schema")
            ).coalesce(1).write.mode("overwrite").parquet(label)
        return self.spark.read.schema(schema).parquet(f"{self.path}/{name}")

    @cached_property
    def classified(self) -> DataFrame:
        """Every distinct raw line with the reason that rejects it or, in ``clean``, its typed and normalised columns.

        So each line is parsed once for all tables, and both forms are written in one pass. Rows are twice as wide as
        others, and so are the blocks, as each repeats the texts that its lines share.
        """
        return self._stored(
            "classified", lambda: distinct_order_lines(self.raw.order_lines, self.repeats, typed="clean"), blocks_a_piece=1
        )

    @cached_property
    def parsed(self) -> DataFrame:
        """The clean lines, typed and normalised."""
        return self.classified.where("reject_reason IS NULL").select("clean.*")

    @cached_property
    def repeats(self) -> DataFrame:
        """The marks of raw lines that may have copies, so that all others stay where they are."""
        return self._stored("repeats", lambda: repeated_marks(self.raw.order_lines.select(line_mark())))

    @cached_property
    def staged(self) -> DataFrame:
        """Every distinct raw line with the reason that rejects it, if any."""
        return self.classified.drop("clean")

    @cached_property
    def arrivals(self) -> DataFrame:
        """The clean lines with the file and load time of their earliest copy."""
        return self._stored("arrivals", lambda: clean_lines(classify_order_lines(first_copies(self.raw.order_lines, self.repeats)), keep_load_columns=True))

    @cached_property
    def rejected(self) -> DataFrame:
        return self._stored("rejected", lambda: rejected_lines(self.raw.order_lines, self.run_ts))

    @cached_property
    def orders_clean(self) -> DataFrame:
        return self._stored("orders_clean", lambda: with_line_key(
            self.parsed, self.parsed.count() // LINES_SORTED_AT_ONCE + 1, store=lambda lines: self._stored("lines_in_order", lambda: lines)
        ))

    @cached_property
    def returns_clean(self) -> DataFrame:
        return self._stored("returns_clean", lambda: clean_returns(self.raw.returns))

    @cached_property
    def region_map(self) -> DataFrame:
        return self._stored("region_map", lambda: self.raw.crosswalk)

    @cached_property
    def dim_date(self) -> DataFrame:
        return self._stored(f"dim_date_{self.start}_{self.end}", lambda: mdl.dim_date(self.spark, self.start, self.end))

    @cached_property
    def dim_customer(self) -> DataFrame:
        return self._stored("dim_customer", lambda: mdl.dim_customer(self.parsed))

    @cached_property
    def dim_product(self) -> DataFrame:
        return self._stored("dim_product", lambda: mdl.dim_product(self.parsed))

    @cached_property
    def dim_geography(self) -> DataFrame:
        return self._stored("dim_geography", lambda: mdl.dim_geography(self.parsed))

    @cached_property
    def fact_order_line(self) -> DataFrame:
        return self._stored(
            "fact_order_line",
            lambda: mdl.fact_order_line(
                self.orders_clean, self.dim_customer, self.dim_product, self.dim_geography, self.returns_clean
            ),
            partition_by="year",
        )

    @cached_property
    def fact_return(self) -> DataFrame:
        return self._stored("fact_return", lambda: mdl.fact_return(self.fact_order_line, self.returns_clean))

    @cached_property
    def fact_target(self) -> DataFrame:
        return self._stored("fact_target", lambda: mdl.fact_target(self.raw.targets, self.raw.crosswalk))

    @cached_property
    def sales_lines(self) -> DataFrame:
        """Clean lines widened with what analyses group by, so that these join nothing."""
        return self._stored(
            "sales_lines", lambda: mdl.analysis_lines(self.parsed, self.returns_clean, self.dim_product), partition_by="year"
        )

    @cached_property
    def checks(self) -> dict[str, DataFrame]:
        """The key, foreign-key and reconciliation checks of the stored tables."""
        found = {
            "key_check": validation.key_check, "foreign_key_check": validation.foreign_key_check,
            "reconcile_model": validation.reconcile_model,
        }
        return {name: self._stored(f"checks/{name}_{self.start}_{self.end}", lambda check=check: check(self).coalesce(1)) for name, check in found.items()}

    def store(self, *names: str) -> None:
        """Build and write the named tables that are not there yet."""
        for name in names:
            getattr(self, name)

    def build(self, fail_on_error: bool = False) -> StarSchema:
        """Store and check all tables; with ``fail_on_error`` a failed key or reconciliation
        verdict raises."""
        self.store(*TABLES)
        failed = {name: self.checks[name].where("verdict = 'FAIL'").count() for name in ("key_check", "reconcile_model")}
        if fail_on_error and any(failed.values()):
            raise RuntimeError(f"model checks failed: {failed}")
        return self


def star_schema(
    spark: SparkSession, data_dir: str, start: dt.date = mdl.DEFAULT_START, end: dt.date = mdl.DEFAULT_END, rebuild: bool = False
) -> StarSchema:
    """The star schema of the extracts in ``data_dir``, stored in a folder of its own under the
    session's shared folder and rebuilt when an extract changes, or when asked to ``rebuild``."""
    raw = RawTables.load(spark, data_dir)
    path = f"{shared_dir(spark)}/star-schema-{hashlib.sha256(data_dir.rstrip('/').encode()).hexdigest()[:16]}"
    return StarSchema(spark, raw, path, start, end, version=f"{__version__}:{files_version(spark, data_dir)}", rebuild=rebuild)
