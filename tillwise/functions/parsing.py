"""Text-to-type parsing with explicit shapes, so a value either parses or is reported.

Each parser returns NULL for text that is not of its shape; callers compare the
input with the output to tell an unparseable value from a missing one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .exprs import col

# Expected shapes of raw values (whole value, \z so a trailing newline never passes).
DECIMAL_SHAPE = r"^-?[0-9]+(\.[0-9]+)?\z"
INTEGER_SHAPE = r"^-?[0-9]+\z"
MDY_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
YEAR_SHAPE = r"^[0-9]{4}\z"
POSTAL_SHAPE = r"^[0-9]{5}\z"

# Date layouts accepted by the cleaning step, tried in this order:
# M/D/YYYY, YYYY-MM-DD, DD-MM-YYYY (shape regex, Spark datetime pattern).
DATE_FORMATS = [
    (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z", "M/d/yyyy"),
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z", "yyyy-MM-dd"),
    (r"^[0-9]{2}-[0-9]{2}-[0-9]{4}\z", "dd-MM-yyyy"),
]


def decimal_sql(v: str, dtype: str, strip_commas: bool = False) -> str:
    """SQL: decimal text (optionally with thousands commas) to ``dtype``; NULL if malformed."""
    x = f"replace({v}, ',', '')" if strip_commas else v
    return f"CASE WHEN {x} RLIKE r'{DECIMAL_SHAPE}' THEN try_cast({x} AS {dtype}) END"


def int_sql(v: str) -> str:
    """SQL: integer text to ``int``; NULL if malformed or out of range."""
    return f"CASE WHEN {v} RLIKE r'{INTEGER_SHAPE}' THEN try_cast({v} AS int) END"


def date_sql(v: str, formats: list[tuple[str, str]] | None = None) -> str:
    """SQL: text to a date, trying each (shape, pattern) in order."""
    tries = [f"CASE WHEN {v} RLIKE r'{shape}' THEN try_to_date({v}, '{fmt}') END" for shape, fmt in (formats or DATE_FORMATS)]
    return f"coalesce({', '.join(tries)})"


def parse_date(c: str | Column, formats: list[tuple[str, str]] | None = None) -> Column:
    """Text to a date, trying each (shape, pattern) in order; impossible dates give NULL."""
    v = col(c)
    tries = [F.when(v.rlike(shape), F.try_to_date(v, fmt)) for shape, fmt in (formats or DATE_FORMATS)]
    return F.coalesce(*tries)
