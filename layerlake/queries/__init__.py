"""Built-in queries: functions that take a SparkSession and an input table directory and return a DataFrame.

Queries that write data use a new working directory and return the data read back from it. Where a
result can be expressed in SQL, `sql/<name>.sql` provides an independent reference in DuckDB's dialect.
"""

from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def expected_sql(name: str) -> str | None:
    """Return the reference SQL for the query function `name`, or None if it has none."""
    sql_path = _SQL_DIR / f"{name}.sql"
    return (
        with_shared_ctes(sql_path.read_text(encoding="utf-8"))
        if sql_path.is_file()
        else None
    )


def with_shared_ctes(statement: str) -> str:
    """Wrap `statement` so that it can reference the CTEs in `sql/shared_steps.sql`."""
    ctes = (_SQL_DIR / "shared_steps.sql").read_text(encoding="utf-8")
    return f"WITH\n{ctes}SELECT * FROM (\n{statement})"
