"""Cleaning rules on raw rows made up for the test (ids, names and values are invented)."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tillwise.operators.cleaning import (
    classify_order_lines, clean_lines, clean_returns, distinct_order_lines, first_copies, line_mark, rejected_lines, repeated_marks,
    split_repeats, with_line_key,
)
from tillwise.operators.profiling import dependency_violations
from tillwise.sources.raw import RAW_ORDER_LINES_SCHEMA

T0 = dt.datetime(2024, 2, 1, 3, 0, 0)
T1 = dt.datetime(2024, 3, 1, 3, 0, 0)


def raw_row(row_id="1", order_id="OR-2024-00000001", order_date="1/15/2024", ship_date="1/18/2024", customer_id="AB-00000001",
            customer_name="Ada Stone", region="West", product_id="FUR-CHA-000001", postal="2134", sales="100.00",
            quantity="2", discount="0.2", profit="10.5", source_file="orders_2024_02_00.csv", loaded_at=T0):
    return (row_id, order_id, order_date, ship_date, "Standard", customer_id, customer_name, "Consumer", "Land", "Town",
            "State", postal, region, product_id, "Furniture", "Chairs", "Chair", sales, quantity, discount, profit,
            source_file, loaded_at)


def reasons(spark, rows):
    df = spark.createDataFrame(rows, RAW_ORDER_LINES_SCHEMA)
    return {r["row_id"]: r["reject_reason"] for r in classify_order_lines(df).collect()}


def test_first_matching_reject_reason(spark):
    rows = [
        raw_row("1"),
        raw_row("2", order_id="  "),
        raw_row("3", customer_id=None),
        raw_row("4", product_id=""),
        raw_row("5", order_date=None),
        raw_row("6", sales="n/a"),
        raw_row("7", order_date="2/30/2023"),
        raw_row("8", sales="0", quantity="3"),
        raw_row("9", sales="-5"),
        raw_row("10", quantity="0"),
        raw_row("11", discount="1.35"),
        raw_row("12", quantity="3.5"),
        raw_row("13", order_id=None, sales="TBD"),
        raw_row("14", sales=None, quantity=None, discount=None, profit=None),
        raw_row("15", sales="1,234.5600"),
        raw_row("16", order_date="2024-01-15", ship_date="15-01-2024"),
    ]
    got = reasons(spark, rows)
    assert got == {
        "1": None, "2": "missing_order_id", "3": "missing_customer_id", "4": "missing_product_id",
        "5": "missing_order_date", "6": "unparseable_value", "7": "unparseable_value",
        "8": "zero_sales_with_quantity", "9": "negative_sales", "10": "non_positive_quantity",
        "11": "discount_out_of_range", "12": "unparseable_value", "13": "missing_order_id", "14": None,
        "15": None, "16": None,
    }


def test_clean_values_and_flags(spark):
    rows = [
        raw_row("1", region=" wEST ", postal="2134", sales="1,234.5600", discount="0.6", profit="-3"),
        raw_row("2", order_date="1/15/2024", ship_date="1/10/2024", postal=None, discount="1", sales="0", quantity=None),
        raw_row("3", postal="123456", customer_name="Ada  Stone"),
    ]
    df = spark.createDataFrame(rows, RAW_ORDER_LINES_SCHEMA)
    clean = {r["src_row_id"]: r for r in clean_lines(classify_order_lines(df)).collect()}
    a = clean["1"]
    assert a["region"] == "West" and a["postal_code"] == "02134" and a["sales"] == Decimal("1234.5600")
    assert a["gross_list_value"] == Decimal("3086.4000") and a["discount_value"] == Decimal("1851.8400")
    assert a["is_loss_making"] is True and a["ship_date_invalid"] is False
    b = clean["2"]
    assert b["ship_date"] is None and b["ship_date_invalid"] is True and b["postal_code"] == "UNKNOWN"
    assert b["gross_list_value"] is None
    assert clean["3"]["postal_code"] == "12345"


def test_repeats_count_once_and_earliest_copy_stands(spark):
    late = raw_row("1", source_file="orders_2024_03_00.csv", loaded_at=T1)
    early = raw_row("1")
    padded = raw_row("1", region="West ")
    bad_late = raw_row("2", sales="n/a", source_file="orders_2024_03_00.csv", loaded_at=T1)
    bad_early = raw_row("2", sales="n/a")
    df = spark.createDataFrame([late, early, early, padded, bad_late, bad_early], RAW_ORDER_LINES_SCHEMA)
    classified = classify_order_lines(distinct_order_lines(df).drop("reject_reason"))
    assert classified.count() == 3
    rej = rejected_lines(df, dt.datetime(2024, 5, 1)).collect()
    assert len(rej) == 1 and rej[0]["source_file"] == "orders_2024_02_00.csv" and rej[0]["loaded_at"] == T0
    assert rej[0]["sales"] == "n/a"
    assert clean_lines(classified).count() == 2


def test_line_keys_are_dense_and_ordered(spark):
    rows = [raw_row(str(i), order_id=f"OR-2024-{i % 7:08d}", order_date=f"1/{1 + i % 28}/2024", product_id=f"P{i % 3}") for i in range(60)]
    df = spark.createDataFrame(rows, RAW_ORDER_LINES_SCHEMA)
    keyed = with_line_key(clean_lines(classify_order_lines(df)), partitions=4)
    ks = [r["order_line_key"] for r in keyed.orderBy("order_line_key").collect()]
    assert ks == list(range(1, 61))
    ordered = keyed.orderBy("order_date", "order_id", "product_id", "src_row_id").select("order_line_key").collect()
    assert [r[0] for r in ordered] == list(range(1, 61))


def test_clean_returns_one_row_per_order(spark):
    raw = spark.createDataFrame(
        [("Yes", "A1"), ("yes", " A1 "), ("Y", "B2"), (None, "  "), ("Yes", None), (None, "C3")],
        "return_status string, order_id string",
    )
    got = {r["order_id"]: r["return_status"] for r in clean_returns(raw).collect()}
    assert got == {"A1": "Yes", "B2": "Y", "C3": None}
    assert clean_returns(raw).where(F.col("order_id") == "").count() == 0


def test_ids_with_more_than_one_value_of_an_attribute(spark):
    rows = [
        raw_row("1", order_id="O1", customer_id="C1", customer_name="Ada Stone"),
        raw_row("2", order_id="O2", customer_id=" C1", customer_name="ada Stone "),
        raw_row("3", order_id="O3", customer_id="C1", customer_name=None), raw_row("4", order_id="O4", customer_id=None, customer_name="Bo"),
    ]
    got = dependency_violations(spark.createDataFrame(rows, RAW_ORDER_LINES_SCHEMA)).collect()
    assert [tuple(r) for r in got] == [("customer_id", "customer_name", "C1", 2, "Ada Stone | ada Stone")]


def test_only_lines_with_copies_are_compared(spark, tmp_path):
    rows = [raw_row("1"), raw_row("2", region=None), raw_row("2", region=None, source_file="again.csv", loaded_at=T1), raw_row("2", region=""), raw_row(None, loaded_at=T1), raw_row(None)]
    raw = spark.createDataFrame(rows, RAW_ORDER_LINES_SCHEMA)
    repeated_marks(raw.select(line_mark())).write.parquet(f"{tmp_path}/repeats")
    repeated = spark.read.parquet(f"{tmp_path}/repeats")
    single, several = split_repeats(raw.select("*", line_mark()), repeated)
    assert (single.count(), several.count()) == (2, 4)
    for reduce in (distinct_order_lines, first_copies):
        assert sorted(reduce(raw, repeated).collect(), key=str) == sorted(reduce(raw).collect(), key=str)
    assert distinct_order_lines(raw, repeated).count() == 4
    assert {r["loaded_at"] for r in first_copies(raw, repeated).collect()} == {T0}
