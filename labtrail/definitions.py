"""Reference implementations of the queries in plain DuckDB SQL.

Each package's ``sql`` directory contains one SELECT per result. The statements favor clarity over
scalability, so they serve as both documentation and an independent check of the Spark code.
A statement can reference another by file name, as if it were a table, or inline it with
``{{name}}`` to run it over different inputs. Output timestamps are timezone-naive UTC.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _load_sql_statements() -> dict[str, str]:
    return {
        file.stem: file.read_text(encoding="utf-8")
        for file in Path(__file__).parent.glob("*/sql/*.sql")
    }


def names() -> list[str]:
    """Return the sorted names of all SQL definitions."""
    return sorted(_load_sql_statements())


def get_definition_sql(name: str) -> str:
    """Return self-contained SQL for the named definition, over the tables in `labtrail.schemas.TABLES`."""
    return prepend_definitions(_load_sql_statements()[name])


def prepend_definitions(statement: str) -> str:
    """Prepend a statement's direct and transitive dependencies as CTEs, and expand ``{{name}}`` includes."""
    ctes = ",\n".join(
        f"{name} AS (\n{_load_sql_statements()[name]})"
        for name in dict.fromkeys(_resolve_dependencies(statement))
    )
    body = re.sub(
        r"\{\{(\w+)\}\}", lambda match: get_definition_sql(match[1]), statement
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{body})" if ctes else body


def _resolve_dependencies(statement: str) -> list[str]:
    direct_deps = [
        name
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", statement)
        if name in _load_sql_statements()
    ]
    return [
        dep
        for name in dict.fromkeys(direct_deps)
        for dep in (*_resolve_dependencies(_load_sql_statements()[name]), name)
    ]
