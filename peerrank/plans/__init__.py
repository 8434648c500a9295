"""End-to-end jobs built from the operators, one function per job."""

from pathlib import Path

_SQL_DIR = Path(__file__).parent / "sql"


def reference_sql(name: str) -> str:
    """DuckDB SQL stating what job ``name`` returns, over tables named as views."""
    return (_SQL_DIR / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Jobs that have reference SQL."""
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))
