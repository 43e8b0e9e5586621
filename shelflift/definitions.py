"""Reference SQL definitions of the queries, used to validate the Spark implementation.

Each ``sql/<name>.sql`` file in this package defines one relation in DuckDB's dialect, written for
clarity rather than speed. It may select from the inputs and from other definitions, and may use
the macros in ``SQL_MACROS``. Macro arguments must not contain parentheses or commas.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path

_PARSE_NUMBER_SQL = (
    r"(CASE WHEN regexp_full_match({0}, ' *[+-]?[0-9]{{1,12}}(\.[0-9]+)? *')"
    " THEN try_cast(trim({0}, ' ') AS DECIMAL(19, 6)) END)"
)
_TO_MILLIONTHS_SQL = "(({})::DECIMAL(38, 6) * 1000000)::HUGEINT"
_A = _TO_MILLIONTHS_SQL.format("{0}")
_B = _TO_MILLIONTHS_SQL.format("{1}")

SQL_MACROS = {
    "AS_NUMBER": _PARSE_NUMBER_SQL,
    "AS_WHOLE": f"trunc({_PARSE_NUMBER_SQL})::BIGINT",
    "AS_DATE": (
        "(CASE WHEN regexp_full_match({0}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {0} >= '1900'"
        " THEN try_cast({0} AS DATE) END)"
    ),
    "FLAG": "coalesce({0}, false)::INTEGER",
    "RATIO": "(CASE WHEN {1} > 0 THEN ({0})::DOUBLE / ({1})::DOUBLE END)",
    # Round half away from zero using integer arithmetic, because DuckDB divides decimals as doubles.
    "ROUNDED_RATIO": (
        f"(CASE WHEN {{1}} > 0 THEN sign({{0}})"
        f" * ((2 * abs({_A}) * 1e{{2}}::HUGEINT + {_B}) // (2 * {_B})) / 1e{{2}} END)"
    ),
}


@cache
def names() -> dict[str, Path]:
    """Return a mapping from relation name to SQL file path."""
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def render_sql(name: str) -> str:
    """Return a definition's ``SELECT`` statement with its macros expanded."""

    def expand_macro(match: re.Match) -> str:
        return SQL_MACROS[match[1]].format(*map(str.strip, match[2].split(",")))

    return re.sub(
        rf"\b({'|'.join(SQL_MACROS)})\(([^()]*)\)",
        expand_macro,
        names()[name].read_text(),
    )


def resolve_dependencies(name: str) -> list[str]:
    """Return a definition and its transitive dependencies in topological order."""
    graph, pending = {}, [name]
    while pending:
        current = pending.pop()
        if current not in graph:
            tables = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", render_sql(current))
            graph[current] = [table for table in tables if table in names()]
            pending += graph[current]
    return list(TopologicalSorter(graph).static_order())


def statement(name: str) -> str:
    """Build a self-contained query that inlines dependencies as CTEs and reads only the input tables."""
    ctes = ",\n".join(
        f"{cte} AS MATERIALIZED (\n{render_sql(cte)})"
        for cte in resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
