"""Every query with reference SQL returns exactly what the DuckDB SQL returns."""

import pytest

from compare import differences, duck, rows_of_spark, rows_of_sql
from tillwise.operators.sql import reference_queries
from tillwise.plans import jobs

QUERIES = reference_queries()
# Queries whose correct result may legitimately be empty at small scale.
MAY_BE_EMPTY = {"orphan_returns", "placeholder_values", "loss_making_states", "margin_sign_flips", "negative_band_summary", "loss_making_products"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    spark_cols, spark_rows = rows_of_spark(getattr(jobs, name)(spark, data_dir))
    sql_cols, sql_rows = rows_of_sql(duck(data_dir), QUERIES[name])
    assert spark_cols == sql_cols
    if name not in MAY_BE_EMPTY:
        assert sql_rows, "reference result is empty, so the comparison would prove nothing"
    assert differences(spark_rows, sql_rows) == []
