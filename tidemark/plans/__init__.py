"""Jobs: operators composed into syncs, exports and audits over whole tables.

Each job module exposes functions of ``(spark, data_dir)`` that read the
tables under ``data_dir`` and return the job's result as a DataFrame.
"""

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str | None:
    """The DuckDB SQL that states a job's result over the same tables, if any.

    Used by the tests as an independent statement of what a job returns; the
    tables are registered as views under their own names.
    """
    path = _SQL_DIR / f"{name}.sql"
    return path.read_text() if path.exists() else None


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))
