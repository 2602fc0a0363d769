"""Reference DuckDB SQL versions of the queries, for validating Spark results on a small dataset.

Each ``sql/<name>.sql`` next to a query's code is a single SELECT over the input tables. It may use:

- the results listed in a ``-- uses:`` line, referenced as tables;
- ``padded_id(column)`` and ``number_in(column)``, the two parsing macros shared by all tables;
- ``rounded(expression, places)``, which rounds the exact decimal value half away from zero.
"""

import re
from functools import cache
from pathlib import Path

_DECIMAL_PATTERN = " *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *"

_SQL_MACROS = {
    r"\bpadded_id\(([\w.]+)\)": r"(repeat('0', greatest(6 - length(\1), 0)) || \1)",
    r"\bnumber_in\(([\w.]+)\)": (
        rf"(CASE WHEN regexp_full_match(\1, '{_DECIMAL_PATTERN}') AND isfinite(TRY_CAST(\1 AS DOUBLE))"
        r" THEN TRY_CAST(\1 AS DOUBLE) END)"
    ),
    r"\brounded\((.+), (\d)\)": r"round(CAST(\1 AS DECIMAL(38, 11)), \2)::DOUBLE",
}


@cache
def sql_files() -> dict[str, Path]:
    """Return the path of every SQL file in the package, keyed by query name."""
    return {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def build_sql(name: str) -> str:
    """Build a self-contained statement for the named query, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{dep} AS (\n{_load_sql(dep)})" for dep in _resolve_dependencies(name)
    )
    return (
        f"WITH {ctes}\nSELECT * FROM (\n{_load_sql(name)})" if ctes else _load_sql(name)
    )


def _load_sql(name: str) -> str:
    sql = sql_files()[name].read_text(encoding="utf-8")
    for pattern, replacement in _SQL_MACROS.items():
        sql = re.sub(pattern, replacement, sql)
    return sql


def _resolve_dependencies(name: str) -> list[str]:
    """Return a query's transitive dependencies in topological order."""
    lines = re.findall(r"^-- uses: (.+)$", _load_sql(name), flags=re.MULTILINE)
    direct_deps = [dep for line in lines for dep in line.split(", ")]
    return list(
        dict.fromkeys(
            query for dep in direct_deps for query in [*_resolve_dependencies(dep), dep]
        )
    )
