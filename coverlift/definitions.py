"""Reference SQL definitions of the job outputs, in the DuckDB dialect.

The definitions live in the ``sql`` directories next to the jobs and favour clarity over
scalability. Tests compare the Spark output against them. A definition can reference raw tables by
name, as well as any definitions declared as dependencies on its ``-- uses:`` line.
"""

from importlib.resources import files
from importlib.resources.abc import Traversable

SQL_PACKAGES = ("coverlift.plans", "coverlift.streaming")
DEPENDENCY_PREFIX = "-- uses:"


def _find_sql_file(name: str) -> Traversable | None:
    candidates = (files(package) / "sql" / f"{name}.sql" for package in SQL_PACKAGES)
    return next((path for path in candidates if path.is_file()), None)


def _collect_definitions(name: str, definitions: dict[str, str]) -> dict[str, str]:
    """Add the named definition and its dependencies to ``definitions`` in topological order."""
    if name not in definitions:
        sql = _find_sql_file(name).read_text(encoding="utf-8")
        for line in sql.splitlines():
            if line.startswith(DEPENDENCY_PREFIX):
                for dependency in line.removeprefix(DEPENDENCY_PREFIX).split(","):
                    _collect_definitions(dependency.strip(), definitions)
        definitions[name] = sql
    return definitions


def has_sql_definition(name: str) -> bool:
    """Return whether the job has a SQL definition. Models and estimates cannot be expressed in SQL."""
    return _find_sql_file(name) is not None


def build_sql_definition(name: str) -> str:
    """Build a self-contained query that returns the named job's output under default settings."""
    ctes = (
        f"{cte_name} AS MATERIALIZED (\n{sql})"
        for cte_name, sql in _collect_definitions(name, {}).items()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
