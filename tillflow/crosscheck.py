"""Independent statements of the results in DuckDB SQL, which the tests compare the queries with.

Each lies in the `sql` folder of the package that computes the result. A first line
`-- uses: a, b` makes the statements a.sql and b.sql available as tables of those names.
"""

from __future__ import annotations

from pathlib import Path

_USES_PREFIX = "-- uses:"
_SQL_PATHS = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def statement_names() -> set[str]:
    return set(_SQL_PATHS)


def _read_statement(name: str) -> str:
    return _SQL_PATHS[name].read_text(encoding="utf-8")


def _resolve_dependencies(statement: str) -> dict[str, str]:
    """The statements that one relies on, directly or not, each after those that it needs."""
    first_line = statement.partition("\n")[0]
    needed: dict[str, str] = {}
    if first_line.startswith(_USES_PREFIX):
        for name in first_line.removeprefix(_USES_PREFIX).replace(",", " ").split():
            text = _read_statement(name)
            needed |= _resolve_dependencies(text) | {name: text}
    return needed


def expand_sql(statement: str) -> str:
    """The statement together with everything it uses, as one query over the standard tables."""
    tables = ",\n".join(
        f"{name} AS (\n{text})"
        for name, text in _resolve_dependencies(statement).items()
    )
    return f"WITH {tables}\nSELECT * FROM (\n{statement})" if tables else statement


def crosscheck_sql(name: str) -> str:
    """The named statement, ready to run."""
    return expand_sql(_read_statement(name))
