"""The keyed build on the smallest tables: keys, integrity, conservation, and checks
that fail when their input is broken."""

import copy
import dataclasses

import pytest
from pyspark.sql import functions as F

from tillwise.operators import model as mdl
from tillwise.operators import validation
from tillwise.operators.cleaning import classify_order_lines, clean_lines, distinct_order_lines
from tillwise.operators.measures import evaluate
from tillwise.plans import build
from tillwise.plans.analysis import analysis_model
from tillwise.plans.build import StarSchema
from tillwise.sources.raw import RAW_SCHEMAS, RawTables, files_version


@pytest.fixture(scope="module")
def built(spark, data_root, tmp_path_factory):
    return StarSchema(spark, RawTables.load(spark, f"{data_root}/sf0.001"), str(tmp_path_factory.mktemp("model"))).build()


def replaced(schema, **tables):
    """The schema with other frames in place of some stored tables."""
    other = copy.copy(schema)
    vars(other).update(tables)
    return other


def test_keys_unique_except_conflicting_targets(built):
    rows = {(r["table_name"], r["key_columns"]): r for r in validation.key_check(built).collect()}
    for (table, keys), r in rows.items():
        if table != "fact_target":
            assert r["verdict"] == "PASS", (table, keys)


def test_reconciliation_passes(built):
    for r in validation.reconcile_model(built).collect():
        assert r["verdict"] in ("PASS", "INFO"), r


def test_fact_keeps_every_clean_line(built):
    assert built.fact_order_line.count() == built.orders_clean.count()
    fk = {r["relationship"]: r for r in validation.foreign_key_check(built).collect()}
    assert fk["fact_order_line.product_key -> dim_product.product_key"]["orphans"] == 0
    assert fk["fact_order_line.geography_key -> dim_geography.geography_key"]["orphans"] == 0


def test_additivity(built):
    for r in validation.additivity_check(built.fact_order_line, built.dim_geography, built.dim_product).collect():
        assert r["difference"] == 0


def test_reconciliation_fails_when_a_fact_line_is_lost(built):
    first = built.fact_order_line.agg(F.min("order_line_key")).first()[0]
    broken = replaced(built, fact_order_line=built.fact_order_line.where(F.col("order_line_key") != first))
    verdicts = {r["check_no"]: r["verdict"] for r in validation.reconcile_model(broken).collect()}
    assert verdicts[5] == "FAIL"


def test_key_check_fails_on_a_duplicated_key(built):
    dup = built.dim_product.unionByName(built.dim_product.limit(1))
    broken = replaced(built, dim_product=dup)
    rows = {(r["table_name"], r["key_columns"]): r["verdict"] for r in validation.key_check(broken).collect()}
    assert rows[("dim_product", "product_key")] == "FAIL"


def test_reconciliation_fails_when_a_clean_or_rejected_row_is_lost(built):
    for table in ("orders_clean", "rejected"):
        rows = getattr(built, table)
        fewer = rows.limit(rows.count() - 1)
        broken = replaced(built, **{table: fewer})
        verdicts = {r["check_no"]: r["verdict"] for r in validation.reconcile_model(broken).collect()}
        assert verdicts[1] == "FAIL", table


def test_stored_tables_serve_later_uses_until_the_extracts_change(spark, data_root, tmp_path):
    raw = RawTables.load(spark, f"{data_root}/sf0.001")
    path = str(tmp_path)
    first = StarSchema(spark, raw, path, version="one")
    n = first.staged.count()
    nothing = dataclasses.replace(raw, order_lines=raw.order_lines.limit(0))
    assert StarSchema(spark, nothing, path, version="one").staged.count() == n
    changed = StarSchema(spark, nothing, path, version="two")
    assert changed.staged.count() == 0 and changed.fact_order_line.count() == 0 and changed.sales_lines.count() == 0


def test_a_half_written_table_is_replaced(spark, data_root, tmp_path):
    raw = RawTables.load(spark, f"{data_root}/sf0.001")
    expected = StarSchema(spark, raw, str(tmp_path / "whole"), version="one").returns_clean
    expected.limit(1).write.parquet(str(tmp_path / "stopped" / "returns_clean"))
    assert StarSchema(spark, raw, str(tmp_path / "stopped"), version="one").returns_clean.count() == expected.count() > 1


def test_extracts_have_a_version_that_changes_with_their_files(spark, data_root, tmp_path):
    for name in RAW_SCHEMAS:
        spark.range(2).write.parquet(f"{tmp_path}/{name}.parquet")
    before = files_version(spark, str(tmp_path))
    assert files_version(spark, str(tmp_path)) == before
    spark.range(1).write.mode("append").parquet(f"{tmp_path}/raw_returns.parquet")
    assert files_version(spark, str(tmp_path)) != before


def test_staging_sorts_no_lines(spark, data_root, capsys):
    distinct_order_lines(RawTables.load(spark, f"{data_root}/sf0.001").order_lines).explain()
    plan = capsys.readouterr().out
    assert "HashAggregate" in plan and "Sort" not in plan


def test_distinct_counts_keep_no_sums_per_order(built, capsys):
    model = analysis_model(built)
    counted = ["Revenue", "Profit", "Orders", "Returned Orders", "Customers"]
    for totals in (
        validation.control_totals(built.fact_order_line, built.fact_return), validation.gate_values(built),
        validation.reconcile_model(built), evaluate(model, counted, ["region"], subtotals=True),
    ):
        totals.explain()
        assert "gid#" not in capsys.readouterr().out  # groups of columns counted beside sums
    got = evaluate(model, counted).first()
    lines = model.dated()
    expected = lines.agg(F.countDistinct("order_id"), F.countDistinct(F.when(F.col("is_returned"), F.col("order_id"))), F.countDistinct("customer_id"))
    assert got[2:] == expected.first()[:]


def test_customers_are_joined_when_places_are_keys(built, capsys):
    mdl.fact_order_line(built.orders_clean, built.dim_customer, built.dim_product, built.dim_geography, built.returns_clean).explain()
    joins = [line for line in capsys.readouterr().out.splitlines() if "Join" in line]  # the last join comes first
    assert ["customer_id" in joins[1], "city" in joins[2], "product_id" in joins[3]] == [True] * 3


def test_lines_are_numbered_in_parts_of_bounded_size(spark, data_root, tmp_path, monkeypatch):
    monkeypatch.setattr(build, "LINES_SORTED_AT_ONCE", 100)
    schema = StarSchema(spark, RawTables.load(spark, f"{data_root}/sf0.001"), str(tmp_path))
    n = schema.orders_clean.count()
    parts = schema._stored("lines_in_order", lambda: None).groupBy(F.input_file_name()).count()
    assert parts.count() > n // 200 and parts.agg(F.max("count")).first()[0] < 400
    assert schema.orders_clean.agg(F.max("order_line_key"), F.countDistinct("order_line_key")).first()[:] == (n, n)


def test_lines_are_parsed_once_for_their_staged_and_their_clean_form(spark, data_root, tmp_path):
    schema = StarSchema(spark, RawTables.load(spark, f"{data_root}/sf0.001"), str(tmp_path))
    assert set(schema.parsed.inputFiles()) == set(schema.staged.inputFiles())
    again = clean_lines(classify_order_lines(schema.staged.drop("reject_reason")))
    assert schema.parsed.columns == again.columns and schema.parsed.count() == again.count() > 0
    assert schema.parsed.exceptAll(again).count() == 0
