"""Reference SQL for DuckDB, written independently of the Spark operators as a test.

``model.sql`` restates the cleaning rules and the widened line model as common
table expressions; each ``<query>.sql`` holds the final SELECT of one query (or
further CTEs introduced by a comma) over that model or over the raw tables,
which must be registered as views under their own names.
"""

from __future__ import annotations

from importlib import resources


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(name).read_text()


def reference_sql(query: str) -> str:
    """Full DuckDB SQL for ``query``: the model CTEs followed by the query body."""
    return _text("model.sql") + _text(f"{query}.sql")


def reference_queries() -> dict[str, str]:
    """Every query that has reference SQL."""
    names = sorted(
        p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql") and p.name != "model.sql"
    )
    return {n: reference_sql(n) for n in names}
