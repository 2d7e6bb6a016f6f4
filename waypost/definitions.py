"""Reference SQL definitions of the queries, in the DuckDB dialect.

Each `<name>.sql` file is stored next to the implementation of the query `<name>`. It favours clarity
over performance, and the tests validate the Spark output against it. It can reference the input
tables by name and the common table expressions (CTEs) in `common_terms.sql`.
"""

from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_COMMON_CTES_PATH = _PACKAGE_DIR / "common_terms.sql"


def _find_sql_files() -> dict[str, Path]:
    return {
        path.stem: path
        for path in _PACKAGE_DIR.rglob("*.sql")
        if path != _COMMON_CTES_PATH
    }


def list_definition_names() -> list[str]:
    """Return the sorted names of all reference SQL definitions."""
    return sorted(_find_sql_files())


def with_common_ctes(query: str) -> str:
    """Prepend the shared CTEs to a query so that it is self-contained."""
    return f"{_COMMON_CTES_PATH.read_text(encoding='utf-8')}SELECT * FROM (\n{query}\n)"


def load_definition(name: str) -> str:
    """Load the reference SQL for `name`, including the shared CTEs."""
    return with_common_ctes(_find_sql_files()[name].read_text(encoding="utf-8"))
