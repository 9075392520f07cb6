"""Reference DuckDB SQL queries that compute exact results, for cross-checking the jobs.

Each package keeps its queries in its ``sql`` folder. A query refers to snapshot tables by name,
may use the common table expressions (CTEs) in ``definitions.sql``, and may embed another query as
``${package/name}``.
"""

import re
from importlib.resources import files


def load_sql(name: str) -> str:
    """One self-contained statement, such as ``load_sql("analytics/headline_totals")``."""
    return inline_definitions(_read_statement(name))


def inline_definitions(statement: str) -> str:
    """Make a statement self-contained by inlining the shared CTEs and any referenced queries."""
    definitions = (files("basketry") / "definitions.sql").read_text(encoding="utf-8")
    return f"{definitions}SELECT * FROM {_as_subquery(statement)}"


def _read_statement(name: str) -> str:
    package, stem = name.split("/")
    return (files("basketry") / package / "sql" / f"{stem}.sql").read_text(
        encoding="utf-8"
    )


def _as_subquery(statement: str) -> str:
    expanded = re.sub(
        r"\$\{(\w+/\w+)\}",
        lambda match: _as_subquery(_read_statement(match[1])),
        statement,
    )
    return f"(\n{expanded}\n)"
