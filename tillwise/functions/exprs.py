"""Column helpers shared by every operator: rounding, safe ratios, text and dates.

Money stays in decimals end to end. Ratios divide a ``decimal(30,10)``
numerator by a ``decimal(24,4)`` denominator so the quotient keeps 14 places, and rounding is
half up and applied only on output.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(14,4)"
SUM_MONEY = "decimal(24,4)"
RATE = "decimal(6,4)"
# Fractions used as factors of further products keep 16 digits after the point.
FRACTION = "decimal(24,16)"
# Ratio operands: the numerator keeps 10 places (means), the denominator 4 (money
# sums); Spark then keeps 14 places in the quotient.
NUMERATOR = "decimal(30,10)"
DENOMINATOR = "decimal(24,4)"


def hundred() -> Column:
    """The literal 100 as ``decimal(3,0)``, so scaling keeps every decimal place."""
    return F.lit(Decimal(100)).cast("decimal(3,0)")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rnd(c: str | Column, scale: int, precision: int = 20) -> Column:
    """Round half up to ``scale`` places and type as ``decimal(precision, scale)``."""
    return F.round(col(c), scale).cast(f"decimal({precision},{scale})")


def money(c: str | Column) -> Column:
    """Reported money: 2 places, half up, ``decimal(20,2)``."""
    return rnd(c, 2, 20)


def ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` in decimals (14 places), NULL when ``den`` is 0 or NULL."""
    return F.try_divide(col(num).cast(NUMERATOR), col(den).cast(DENOMINATOR))


def pct(num: str | Column, den: str | Column) -> Column:
    """``100 * num / den``, unrounded (10 places), NULL on a zero denominator."""
    return ratio(num, den) * hundred()


def pct_r(num: str | Column, den: str | Column, scale: int) -> Column:
    """``100 * num / den`` rounded half up to ``scale`` places as ``decimal(12, scale)``."""
    return rnd(pct(num, den), scale, 12)


def frac(c: str | Column) -> Column:
    """Narrow an unrounded fraction so products of fractions keep their precision."""
    return col(c).cast(FRACTION)


def sum_if(cond: Column, value: str | Column) -> Column:
    return F.sum(F.when(cond, col(value)))


def count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def year_month(d: str | Column) -> Column:
    """``YYYY-MM`` label of a date."""
    return F.date_format(col(d), "yyyy-MM")


def month_number(d: str | Column) -> Column:
    """Months since year 0: consecutive calendar months differ by 1."""
    return F.year(col(d)) * 12 + F.month(col(d)) - 1


def strip(c: str | Column) -> Column:
    """Remove leading and trailing spaces (the space character only)."""
    return F.trim(col(c))


def blank_to_null(c: str | Column) -> Column:
    """Trim spaces; empty text becomes NULL."""
    t = strip(c)
    return F.when(t != F.lit(""), t)


def sql_quote(c: str | Column) -> Column:
    """Quote text in single quotes, doubling any quote inside."""
    return F.concat(F.lit("'"), F.replace(col(c), F.lit("'"), F.lit("''")), F.lit("'"))


def times100(c: str | Column) -> Column:
    """Scale a fraction to a percentage without losing decimal places."""
    return col(c) * hundred()


def month_name(month_no: str | Column) -> Column:
    """Three-letter English month name of a month number 1-12."""
    return F.date_format(F.make_date(F.lit(2000), col(month_no), F.lit(1)), "MMM")
