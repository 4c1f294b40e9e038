"""Reference implementations of the corpus queries in DuckDB SQL, used by tests to verify results."""

from pathlib import Path

_SQL_FOLDER = Path(__file__).with_name("sql")


def load_statements(*extra_dirs: Path) -> dict[str, str]:
    """Load the available reference SQL statements, keyed by query name."""
    sql_files = (
        path
        for directory in (_SQL_FOLDER, *extra_dirs)
        for path in sorted(directory.glob("*.sql"))
    )
    return {path.stem: path.read_text(encoding="utf-8") for path in sql_files}
