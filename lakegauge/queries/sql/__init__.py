"""What many of the queries return, stated as plain DuckDB SQL with no regard for speed.

Each file is named after its query. The tests compare the two.
"""

from importlib.resources import files

_SHARED_RELATIONS = "shared_relations"


def list_sql_queries() -> list[str]:
    """The names of the queries that have SQL."""
    names = {file.name for file in files(__package__).iterdir()}
    return sorted(
        {name.removesuffix(".sql") for name in names if name.endswith(".sql")}
        - {_SHARED_RELATIONS}
    )


def build_standalone_sql(query: str) -> str:
    """One self-contained statement over views that are named after the input tables."""
    shared, own = (
        files(__package__).joinpath(f"{name}.sql").read_text()
        for name in (_SHARED_RELATIONS, query)
    )
    return f"WITH\n{shared}SELECT * FROM (\n{own})"
