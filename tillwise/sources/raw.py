"""Raw extracts: fixed all-text schemas, bound by position, never inferred."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The 21 business columns of an order line, in file order (row_id to profit).
ORDER_BUSINESS_COLUMNS = [
    "row_id", "order_id", "order_date", "ship_date", "ship_mode", "customer_id",
    "customer_name", "segment", "country_region", "city", "state", "postal_code",
    "region", "product_id", "category", "sub_category", "product_name", "sales",
    "quantity", "discount", "profit",
]
# Load bookkeeping appended to each line by the extract loader.
ORDER_LOAD_COLUMNS = ["source_file", "loaded_at"]

RAW_ORDER_LINES_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in ORDER_BUSINESS_COLUMNS]
    + [T.StructField("source_file", T.StringType()), T.StructField("loaded_at", T.TimestampNTZType())]
)
RAW_RETURNS_SCHEMA = T.StructType(
    [T.StructField("return_status", T.StringType()), T.StructField("order_id", T.StringType())]
)
RAW_TARGETS_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in ["region", "year", "revenue_target", "units", "owner"]]
)
REGION_CROSSWALK_SCHEMA = T.StructType(
    [T.StructField("raw_region", T.StringType()), T.StructField("region", T.StringType())]
)
USER_REGIONS_SCHEMA = T.StructType(
    [
        T.StructField("user_name", T.StringType()),
        T.StructField("role_name", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("sees_customer_names", T.BooleanType()),
    ]
)

RAW_SCHEMAS = {
    "raw_order_lines": RAW_ORDER_LINES_SCHEMA,
    "raw_returns": RAW_RETURNS_SCHEMA,
    "raw_targets": RAW_TARGETS_SCHEMA,
    "region_crosswalk": REGION_CROSSWALK_SCHEMA,
    "user_regions": USER_REGIONS_SCHEMA,
}


def bind_by_position(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Rename and cast columns by position to a fixed schema; extra columns are an error."""
    if len(df.columns) != len(schema.fields):
        raise ValueError(f"expected {len(schema.fields)} columns, found {len(df.columns)}: {df.columns}")
    return df.select(
        [F.col(f"`{src}`").cast(f.dataType).alias(f.name) for src, f in zip(df.columns, schema.fields)]
    )


def read_raw_csv(spark: SparkSession, path: str, schema: T.StructType, damaged: str | None = None) -> DataFrame:
    """Read UTF-8 CSV extracts with a header line; columns bind by position to ``schema``.

    Values come back unchanged, quoted line breaks included; empty text is NULL. Each file is
    read by one task, since only its start tells which line breaks are quoted, so large
    extracts should come in several files. With ``damaged``, a column of that name holds the
    whole record where it has too few or too many values, and NULL elsewhere.
    """
    wanted = T.StructType([*schema.fields, *([T.StructField(damaged, T.StringType())] if damaged else [])])
    reader = spark.read.schema(wanted).options(header=True, multiLine=True, escape='"', encoding="UTF-8", mode="PERMISSIVE")
    read = (reader.option("columnNameOfCorruptRecord", damaged) if damaged else reader).csv(path)
    texts = {f.name: F.nullif(F.col(f.name), F.lit("")) for f in schema.fields if isinstance(f.dataType, T.StringType)}
    return read.withColumns(texts)


def read_csv_extracts(spark: SparkSession, folder: str, damaged: str | None = None) -> DataFrame:
    """The order lines of all CSV extracts in ``folder``, which has one subfolder
    ``source_file=<name>`` of files per extract."""
    business = T.StructType([T.StructField(c, T.StringType()) for c in [*ORDER_BUSINESS_COLUMNS, "source_file"]])
    return read_raw_csv(spark, folder, business, damaged)


def read_raw_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet extract and bind its columns by position to ``schema``."""
    return bind_by_position(spark.read.parquet(path), schema)


def read_raw_table(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read raw table ``name`` from ``data_dir`` (``name.parquet`` or ``name.csv``)."""
    schema = RAW_SCHEMAS[name]
    if fmt == "csv":
        return read_raw_csv(spark, f"{data_dir}/{name}.csv", schema)
    return read_raw_parquet(spark, f"{data_dir}/{name}.parquet", schema)


def files_version(spark: SparkSession, data_dir: str) -> str:
    """A digest of the names, sizes and modification times of the extracts' files in ``data_dir``."""
    paths = [f"{data_dir}/{name}.parquet" for name in RAW_SCHEMAS if name != "user_regions"]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    return ":".join(map(str, files.agg(
        F.count(F.lit(1)), F.sum("length"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()))


@dataclass
class RawTables:
    """The raw extracts one build reads."""

    order_lines: DataFrame
    returns: DataFrame
    targets: DataFrame
    crosswalk: DataFrame
    user_regions: DataFrame | None = None

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str, fmt: str = "parquet", with_users: bool = True) -> "RawTables":
        users = read_raw_table(spark, data_dir, "user_regions", fmt) if with_users else None
        return cls(
            order_lines=read_raw_table(spark, data_dir, "raw_order_lines", fmt),
            returns=read_raw_table(spark, data_dir, "raw_returns", fmt),
            targets=read_raw_table(spark, data_dir, "raw_targets", fmt),
            crosswalk=read_raw_table(spark, data_dir, "region_crosswalk", fmt),
            user_regions=users,
        )
