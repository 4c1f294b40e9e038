"""Reference implementations of the queries in DuckDB SQL, used by the tests to verify results.

The statements favour readability over speed. ``sql/<query>.sql`` may begin with a directive such as
``-- uses: calls.records, segments``. The listed files in ``sql/steps`` become common table expressions
(CTEs) in that order, each named after the part of its file name before the first dot.
"""

from pathlib import Path

_SQL_FOLDER = Path(__file__).with_name("sql")
_USES_DIRECTIVE = "-- uses:"


def load_statements(*extra_folders: Path) -> dict[str, str]:
    """Load the complete SQL statement for each query that has one, keyed by query name."""
    files = (
        file
        for folder in (_SQL_FOLDER, *extra_folders)
        for file in sorted(folder.glob("*.sql"))
    )
    return {file.stem: prepend_ctes(file.read_text(encoding="utf-8")) for file in files}


def prepend_ctes(sql: str) -> str:
    """Prepend a CTE for each step listed in the statement's leading ``-- uses:`` directive, if present."""
    header, _, body = sql.partition("\n")
    if not header.startswith(_USES_DIRECTIVE):
        return sql
    ctes = []
    for step in map(str.strip, header.removeprefix(_USES_DIRECTIVE).split(",")):
        definition = (_SQL_FOLDER / "steps" / f"{step}.sql").read_text(encoding="utf-8")
        ctes.append(f"{step.partition('.')[0]} AS MATERIALIZED (\n{definition})")
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{body})"
