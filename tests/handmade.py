"""Build small analysis models from rows written in a test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tillwise.operators.model import (
    StarModel, analysis_lines, analysis_returns, dim_customer, dim_date, dim_product, flag_in_calendar,
)
from tillwise.operators.cleaning import clean_returns
from tillwise.sources.raw import RAW_TARGETS_SCHEMA, REGION_CROSSWALK_SCHEMA

CLEAN_SCHEMA = (
    "src_row_id string, order_id string, order_date date, ship_date date, ship_date_invalid boolean, ship_mode string, "
    "customer_id string, customer_name string, segment string, country string, city string, state string, "
    "postal_code string, region string, product_id string, category string, sub_category string, product_name string, "
    "sales decimal(14,4), quantity int, discount decimal(6,4), profit decimal(14,4), gross_list_value decimal(14,4), "
    "discount_value decimal(14,4), is_loss_making boolean"
)


def line(order_id, customer_id, list_value, discount, profit, *, date=dt.date(2024, 3, 5), product="P-1",
         sub_category="Chairs", category="Furniture", region="West", state="S1", quantity=1):
    """One clean line; sales are the list value after discount."""
    lv, d = Decimal(str(list_value)), Decimal(str(discount))
    sales = lv * (1 - d)
    return (
        None, order_id, date, date, False, "Standard", customer_id, f"Name {customer_id}", "Consumer", "Land", "City",
        state, "00001", region, product, category, sub_category, f"Product {product}", sales, quantity, d,
        Decimal(str(profit)), None if d == 1 else lv, None if d == 1 else lv - sales, Decimal(str(profit)) < 0,
    )


def model(spark, rows, returned_ids=(), start=dt.date(2021, 1, 1), end=dt.date(2024, 12, 31)) -> StarModel:
    clean = spark.createDataFrame(rows, CLEAN_SCHEMA)
    raw_returns = spark.createDataFrame([("Yes", i) for i in returned_ids], "return_status string, order_id string")
    returns = clean_returns(raw_returns)
    lines = flag_in_calendar(analysis_lines(clean, returns), start, end)
    empty_targets = spark.createDataFrame([], RAW_TARGETS_SCHEMA)
    from tillwise.operators.model import fact_target
    return StarModel(
        lines=lines, returns=analysis_returns(lines, returns), calendar=dim_date(spark, start, end),
        targets=fact_target(empty_targets, spark.createDataFrame([], REGION_CROSSWALK_SCHEMA)),
        customers=dim_customer(clean, keyed=False), products=dim_product(clean, keyed=False),
        start=start, end=end,
    )


def one(df) -> dict:
    rows = df.collect()
    assert len(rows) == 1
    return {k: (float(v) if isinstance(v, Decimal) else v) for k, v in rows[0].asDict().items()}

