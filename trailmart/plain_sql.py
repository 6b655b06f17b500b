"""Brute-force reference implementations of the queries in DuckDB SQL.

They are independent of the Spark plans, which makes them useful as test oracles. Each lives in a
.sql file next to the code it describes and may use three macros:

- `@name` refers to the result of another file's statement;
- `@name[table=other]` does the same, substituting the statement `other` for an input table;
- `KM(lat1, lon1, lat2, lon2)` expands to the great-circle distance.
"""

import functools
import re
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"@(\w+)(?:\[(\w+)=(\w+)\])?")
_DISTANCE_PATTERN = re.compile(r"KM\(([\w.]+), ([\w.]+), ([\w.]+), ([\w.]+)\)")
_HAVERSINE_TEMPLATE = (
    r"(2 * 6371 * asin(sqrt(least(1, pow(sin(radians(\3 - \1) / 2), 2)"
    r" + cos(radians(\1)) * cos(radians(\3)) * pow(sin(radians(\4 - \2) / 2), 2)))))"
)


@functools.cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_statement(name: str) -> bool:
    """Check whether a SQL statement with this name exists."""
    return name in _find_sql_files()


def statement(name: str) -> str:
    """Return the named SQL statement with macros expanded. It reads from views named after the input tables."""
    ctes: dict[str, str] = {}
    final_cte = _add_cte(name, {}, ctes)
    definitions = ", ".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {final_cte}"


def _add_cte(name: str, overrides: dict[str, str], ctes: dict[str, str]) -> str:
    """Add a statement to `ctes` after its dependencies and return its CTE name."""

    def expand_include(match: re.Match) -> str:
        dependency, table, replacement = match.groups()
        return _add_cte(
            dependency, overrides | {table: replacement} if table else overrides, ctes
        )

    cte_name = "_over_".join([f"{name}_rows", *overrides.values()])
    if cte_name not in ctes:
        sql = _INCLUDE_PATTERN.sub(
            expand_include,
            _DISTANCE_PATTERN.sub(
                _HAVERSINE_TEMPLATE, _find_sql_files()[name].read_text(encoding="utf-8")
            ),
        )
        for table, replacement in overrides.items():
            sql = sql.replace(table, _add_cte(replacement, {}, ctes))
        ctes[cte_name] = sql
    return cte_name
