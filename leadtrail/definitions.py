"""Reference DuckDB SQL definitions of the queries under the default settings.

Each ``<name>.sql`` file is stored next to its Spark implementation and favours clarity over
speed. The tests validate the Spark code against these definitions. A file may select from the
input tables and, by name, from other definitions. A ``{name}`` placeholder expands to a
self-contained subquery whose input table names resolve in the enclosing scope.
"""

from __future__ import annotations

import re
from graphlib import TopologicalSorter
from pathlib import Path

FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def build_definition_sql(name: str, **overrides: str) -> str:
    """Build a single SQL statement that computes ``name`` from the input tables.

    ``overrides`` maps definition names, such as ``report_dates``, to replacement SQL.
    """
    sql_by_name: dict[str, str] = {}
    pending = [name]
    while pending:
        cte = pending.pop()
        if cte not in sql_by_name:
            sql_by_name[cte] = overrides.get(cte) or FILES[cte].read_text(
                encoding="utf-8"
            )
            pending += _find_dependencies(sql_by_name[cte])
    order = TopologicalSorter(
        {cte: _find_dependencies(sql) for cte, sql in sql_by_name.items()}
    ).static_order()
    ctes = ",\n".join(f"{cte} AS (\n{sql_by_name[cte]})" for cte in order)
    ctes = re.sub(
        r"\{([a-z_]+)\}",
        lambda match: f"({build_definition_sql(match[1], **overrides)})",
        ctes,
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _find_dependencies(statement: str) -> list[str]:
    return [
        name
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", statement)
        if name in FILES
    ]
