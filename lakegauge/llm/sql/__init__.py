"""DuckDB SQL equivalents of some of the built-in reports."""

from importlib import resources


def get_report_sql(name: str) -> str:
    """Return the SQL for the named report. It queries views named after the report's tables."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
