"""Reference SQL definitions of the queries, in DuckDB's dialect.

Each package stores them in its ``sql`` directory. They specify a query's expected result without
regard for scalability, and the tests validate the Spark jobs against them. A file may begin with
directives such as ``-- uses: dump/records, dump/paths`` to reference other definitions by file name.
"""

from __future__ import annotations

import re
from importlib.resources import files

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def definition(name: str) -> str:
    """Return the self-contained SQL for ``package/name``."""
    return with_dependencies(_read(name))


def with_dependencies(sql: str) -> str:
    """Prepend the definitions that ``sql`` depends on as common table expressions."""
    dependencies = _resolve_dependencies(sql)
    if not dependencies:
        return sql
    ctes = ",\n".join(
        f"{name.split('/')[1]} AS (\n{text})" for name, text in dependencies.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})"


def _resolve_dependencies(sql: str) -> dict[str, str]:
    dependencies: dict[str, str] = {}
    for names in _USES_PATTERN.findall(sql):
        for name in names.split(", "):
            text = _read(name)
            dependencies |= {**_resolve_dependencies(text), name: text}
    return dependencies


def _read(name: str) -> str:
    package, stem = name.split("/")
    return (files("shelfwork") / package / "sql" / f"{stem}.sql").read_text(
        encoding="utf-8"
    )
