"""Reference SQL definitions used to verify query results with DuckDB.

Each package has one `sql/<name>.sql` per result. A file can depend on others in two ways:

* a first line `-- uses: a, b` makes those results available as CTEs;
* `${a}` inlines that definition, so an enclosing `WITH` can override the tables it reads.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_USES_PATTERN = re.compile(r"-- uses: (.*)")
_PLACEHOLDER_PATTERN = re.compile(r"\$\{(\w+)}")


def get_definition_names(*extra_roots: Path) -> set[str]:
    """Return the names of all SQL definitions."""
    return set(_find_sql_files(*extra_roots))


def resolve_definition(name: str, *extra_roots: Path) -> str:
    """Resolve a definition and its dependencies into one SQL statement over the source tables."""
    sql_files = _find_sql_files(*extra_roots)
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = sql_files[cte_name].read_text(encoding="utf-8")
        uses_match = _USES_PATTERN.match(sql)
        for dependency in uses_match[1].split(", ") if uses_match else ():
            add_cte(dependency)
        sql = _PLACEHOLDER_PATTERN.sub(
            lambda match: resolve_definition(match[1], *extra_roots), sql
        )
        ctes.setdefault(cte_name, f"{cte_name} AS (\n{sql})")

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"


def _find_sql_files(*extra_roots: Path) -> dict[str, Path]:
    roots = (_PACKAGE_DIR, *extra_roots)
    return {file.stem: file for root in roots for file in root.glob("*/sql/*.sql")}
