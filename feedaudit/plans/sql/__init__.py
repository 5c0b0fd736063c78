"""DuckDB reference queries that define each plan's expected output for the default window.

The queries are independent of the Spark code, and the tests compare the two. They read the
input tables as views. A line ``-- uses: a, b`` makes the queries ``a.sql`` and ``b.sql``
available as CTEs with those names.
"""

import re
from importlib.resources import files

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def has_sql(name: str) -> bool:
    """Return whether the named query exists. Estimates, samples and models have none."""
    return files(__name__).joinpath(f"{name}.sql").is_file()


def get_sql(name: str) -> str:
    """Return the named query with its dependencies resolved."""
    return compose_sql(_read_sql_file(name))


def compose_sql(statement: str) -> str:
    """Prepend a statement's direct and transitive dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for line in _USES_PATTERN.findall(sql):
            for name in line.split(", "):
                if name not in ctes:
                    collect_dependencies(_read_sql_file(name))
                    ctes[name] = _read_sql_file(name)

    collect_dependencies(statement)
    if not ctes:
        return statement
    cte_definitions = ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
    return f"WITH {cte_definitions}\nSELECT * FROM (\n{statement})"


def _read_sql_file(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
