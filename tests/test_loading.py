"""Monthly loads, CSV extracts, reject rules and user copies on rows made up for the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillwise.operators.cleaning import classify_order_lines
from tillwise.plans import build, jobs, user_copies
from tillwise.plans.build import StarSchema, star_schema
from tillwise.plans.user_copies import write_user_extracts
from tillwise.sources.raw import ORDER_BUSINESS_COLUMNS, RAW_SCHEMAS, RawTables, read_csv_extracts, read_raw_csv


def test_csv_values_come_back_unchanged(spark, tmp_path):
    folder = tmp_path / "source_file=jan.csv"
    folder.mkdir()
    header = ",".join(f"name{i}" for i in range(21))
    record = ['"a ""quoted"", \nlong name"', " padded ", "007", '""', ""] + ["é"] * 16
    (folder / "part.csv").write_text(f"{header}\n{','.join(record)}\nonly,three,values\n")
    rows = read_csv_extracts(spark, str(tmp_path), damaged="damaged").orderBy("row_id").collect()
    assert rows[0][:6] == ('a "quoted", \nlong name', " padded ", "007", None, None, "é")
    assert [r["damaged"] for r in rows] == [None, "only,three,values"] and {r["source_file"] for r in rows} == {"jan.csv"}
    returns = tmp_path / "returns.csv"
    returns.write_text('status,order\nYes,"A\n1"\n')
    assert [tuple(r) for r in read_raw_csv(spark, str(returns), RAW_SCHEMAS["raw_returns"]).collect()] == [("Yes", "A\n1")]


@pytest.mark.parametrize(
    "sales, discount, reason",
    [("5", "1.00004", "discount_out_of_range"), ("5", "-0.00004", "discount_out_of_range"), ("0.00004", "0", None), ("-0.00004", "0", "negative_sales"), ("0.000", "0", "zero_sales_with_quantity")],
)
def test_rules_see_numbers_before_rounding(spark, sales, discount, reason):
    row = dict.fromkeys(ORDER_BUSINESS_COLUMNS) | {"order_id": "A", "customer_id": "c", "product_id": "p", "order_date": "1/2/2024", "quantity": "1", "sales": sales, "discount": discount}
    raw = spark.createDataFrame([tuple(row.values())], ", ".join(f"{c} string" for c in row))
    assert classify_order_lines(raw).first()["reject_reason"] == reason


def test_users_get_their_regions_and_no_hidden_names(spark, data_root, tmp_path):
    schema = star_schema(spark, f"{data_root}/odd")
    users = spark.createDataFrame(
        [("all", "r", None, True), ("west", "r", "West", False), ("two", "r", "West", True), ("two", "r", "East", False), ("none", "r", "Moon", True)],
        "user_name string, role_name string, region string, sees_customer_names boolean",
    )
    copies = write_user_extracts(schema, users, str(tmp_path))
    regions = {r[0]: set(r[1]) for r in copies["lines"].groupBy("user_name").agg(F.collect_set(F.coalesce("region", F.lit("?")))).collect()}
    assert regions["west"] == {"West"} and regions["two"] == {"West", "East"} and "?" in regions["all"] and "none" not in regions
    assert copies["lines"].where("user_name = 'all'").count() == schema.fact_order_line.count()
    real = schema.dim_customer.where("customer_name != customer_name_masked").select("customer_name")
    for table in ("lines", "customers"):
        assert copies[table].where("user_name IN ('west', 'two')").join(real, "customer_name", "left_semi").count() == 0
    assert copies["returns"].where("user_name = 'all'").count() == schema.fact_return.count()
    assert {r[0] for r in copies["targets"].where("user_name = 'west'").select("region").collect()} <= {"West"}


def test_views_answer_sql_and_sizes_read_no_column(spark, data_root):
    data_dir = f"{data_root}/odd"
    rows = {r["view_name"]: r["rows"] for r in jobs.model_views(spark, data_dir).collect()}
    assert len(rows) == 9 and rows["dim_date"] == 1461
    assert spark.sql("SELECT count(*) FROM fact_order_line JOIN dim_product USING (product_key)").first()[0] == rows["fact_order_line"]
    sizes = jobs.model_table_sizes(spark, data_dir)
    assert {r[0]: r[1] for r in sizes.collect()} == {k: v for k, v in rows.items() if not k.startswith("v_")}
    assert set(line.strip() for line in sizes._jdf.queryExecution().toString().splitlines() if "ReadSchema" in line and "struct<>" not in line) == set()


def test_checks_and_rebuilds_follow_the_calendar_and_the_extracts(spark, data_root, tmp_path):
    raw = RawTables.load(spark, f"{data_root}/sf0.001")
    wide = StarSchema(spark, raw, str(tmp_path), version="1")
    orphans = lambda schema: {r["relationship"]: r["orphans"] for r in schema.checks["foreign_key_check"].collect()}
    narrow = StarSchema(spark, raw, str(tmp_path), start=dt.date(2024, 1, 1), version="1")
    assert orphans(wide) != orphans(narrow)
    spark.range(1).selectExpr("'x' AS order_id", "'Yes' AS return_status").write.mode("overwrite").parquet(f"{tmp_path}/returns_clean")
    assert StarSchema(spark, raw, str(tmp_path), version="1").returns_clean.count() == 1
    assert StarSchema(spark, raw, str(tmp_path), version="1", rebuild=True).returns_clean.count() > 1


def test_tables_partitioned_by_year_are_written_in_small_pieces(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(build, "PIECE_BYTES", 40_000)
    schema, split = StarSchema(spark, None, str(tmp_path)), spark.conf.get("spark.sql.files.maxPartitionBytes")
    texts = spark.range(0, 20_000, 1, 1).selectExpr("id", "sha2(string(id), 256) AS text", "IF(id < 10000, 2023, 2024) AS year")
    whole = schema._stored("whole", lambda: texts)
    by_year = schema._stored("by_year", lambda: whole, partition_by="year")
    assert sorted(by_year.select(*texts.columns).collect()) == sorted(texts.collect())
    assert len(by_year.inputFiles()) > 5  # one task would have sorted all rows and left one file a year
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == split


def test_sorted_lines_are_stored_once_and_not_checkpointed(spark, data_root, tmp_path, monkeypatch):
    monkeypatch.setattr(type(spark.range(1)), "checkpoint", None)
    schema = StarSchema(spark, RawTables.load(spark, f"{data_root}/sf0.001"), str(tmp_path))
    n = schema.parsed.count()
    assert schema.orders_clean.agg(F.min("order_line_key"), F.max("order_line_key"), F.countDistinct("order_line_key")).first()[:] == (1, n, n)


def test_writing_by_year_sorts_no_rows(spark, tmp_path):
    spark.sql(f"CREATE TABLE lines_by_year (id BIGINT, year INT) USING parquet PARTITIONED BY (year) LOCATION '{tmp_path}/lines'")
    insert = "EXPLAIN INSERT INTO lines_by_year SELECT id, CAST(2020 + id % 4 AS INT) FROM range(100)"
    try:
        with build.unsorted_writes(spark):
            assert "Sort" not in spark.sql(insert).first()[0]
        assert "Sort" in spark.sql(insert).first()[0]
    finally:
        spark.sql("DROP TABLE lines_by_year")


def test_user_copies_are_written_without_sorting(spark, data_root, tmp_path, monkeypatch):
    unsorted, entered = build.unsorted_writes, []
    monkeypatch.setattr(user_copies, "unsorted_writes", lambda session: entered.append(session) or unsorted(session), raising=False)
    users = spark.createDataFrame([("all", "r", None, True)], "user_name string, role_name string, region string, sees_customer_names boolean")
    copies = write_user_extracts(star_schema(spark, f"{data_root}/odd"), users, str(tmp_path))
    assert len(entered) == len(copies) == 4
