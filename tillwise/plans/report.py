"""Report refresh: the data behind every visual of the four report pages.

Each visual is one ``evaluate`` call (or a named analysis) over the stored
model. The refresh returns them as one long frame, one row per visual row, with
the row's values as JSON so visuals of different shapes share one result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import measures, whatif
from ..operators.model import StarModel

# The four pages and their visuals: (page, visual, builder of its data).
CARD_MEASURES = [
    "Revenue", "Profit", "Margin %", "AOV", "Return Rate %", "Net Revenue", "Margin Recovery (Upper)",
    "Margin Recovery (Lower)", "Margin Recovery (at stated survival)", "Break-even Survival Rate",
]


def visuals(m: StarModel, user_regions: DataFrame | None = None) -> list[tuple[str, str, DataFrame]]:
    """Every visual's data as (page, visual, frame)."""
    ev = measures.evaluate
    out = [
        ("margin", "kpi cards", ev(m, CARD_MEASURES)),
        ("margin", "revenue and profit by month", ev(m, ["Revenue", "Profit"], ["year_month"])),
        ("margin", "margin by discount band", ev(m, ["Revenue", "Profit", "Margin %"], ["discount_band"])),
        ("margin", "break-even caps", whatif.breakeven_caps(m)),
        ("product", "category matrix", ev(m, ["Revenue", "Profit", "Margin %", "% of Total Revenue"], ["category", "sub_category"], subtotals=True)),
        ("product", "products by revenue", measures.product_name_revenue_rank(m)),
        ("product", "margin against company", ev(m, ["Revenue", "Margin %", "Margin % vs Company", "Units"], ["product_name"])),
        ("region", "targets by region", measures.evaluate(m, ["Revenue", "Revenue Target", "Target Attainment %", "Target Status"], ["region", "year"])),
        ("region", "margin by year and region", ev(m, ["Margin %"], ["year", "region"])),
        ("region", "margin by state", ev(m, ["Revenue", "Margin %"], ["state"])),
        ("customer", "repeat rate", ev(m, ["Customers", "Repeat Customers", "Repeat Rate %"])),
        ("customer", "return rate by month", ev(m, ["Orders", "Returned Orders", "Return Rate %"], ["year_month"])),
        ("customer", "return rate by sub-category", ev(m, ["Orders", "Returned Orders", "Return Rate %"], ["sub_category"])),
        ("customer", "gross to net", ev(m, ["Revenue", "Returned Revenue", "Net Revenue", "Net Margin %"])),
    ]
    if user_regions is not None:
        out.append(("security", "what each user sees", measures.role_filtered_scorecard(m, user_regions)))
    return out


def refresh(spark: SparkSession, m: StarModel, user_regions: DataFrame | None = None) -> DataFrame:
    """All visuals as rows of (page, visual, row_json)."""
    frames = [
        df.select(F.lit(page).alias("page"), F.lit(name).alias("visual"), F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns])).alias("row_json"))
        for page, name, df in visuals(m, user_regions)
    ]
    result = frames[0]
    for f in frames[1:]:
        result = result.unionByName(f)
    return result
