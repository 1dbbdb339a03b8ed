"""Derive column, table and schema names from CSV headers and file paths."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SCHEMA = "DEFAULT_SCHEMA"
DEFAULT_TABLE = "DEFAULT_TABLE"


def literal_column(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    escaped = name.replace("`", "``")
    return F.col(f"`{escaped}`")


def fill_blank_headers(header: Column) -> Column:
    """Replace null or empty header names with `Unnamed: <position>`."""

    def fill_blank(name: Column, position: Column) -> Column:
        default_name = F.concat(F.lit("Unnamed: "), position.cast("string"))
        return F.when(name != "", name).otherwise(default_name)

    return F.when(~F.array_contains(header, ""), header).otherwise(
        F.transform(header, fill_blank)
    )


def deduplicate_names(names: Column) -> Column:
    """Make names unique by giving the n-th duplicate the n-th unused suffix (.1, .2, ...)."""

    def make_unique(name: Column, position: Column) -> Column:
        prior_count = position - F.size(
            F.array_remove(F.slice(names, 1, position), name)
        )
        candidates = F.transform(
            F.sequence(F.lit(1), F.size(names)),
            lambda suffix: F.concat(name, F.lit("."), suffix.cast("string")),
        )
        unused_names = F.array_except(candidates, names)
        return F.when(prior_count == 0, name).otherwise(
            F.get(unused_names, prior_count - 1)
        )

    all_unique = F.size(F.array_distinct(names)) == F.size(names)
    return F.when(all_unique, names).otherwise(F.transform(names, make_unique))


def normalize_name_words(name: Column) -> Column:
    """Normalize a name to lowercase ASCII words, each surrounded by single spaces."""
    return F.lower(
        F.regexp_replace(F.concat(F.lit(" "), name, F.lit(" ")), "[^A-Za-z]+", " ")
    )


def split_camel_case(name: Column) -> Column:
    """Insert a space at each lowercase-to-uppercase boundary."""
    return F.regexp_replace(name, "(?<=[a-z])(?=[A-Z])", " ")


def parse_table_path(path: Column) -> dict[str, Column]:
    """Extract the schema, table and file names from the last three segments of a relative path."""
    parts = F.split(path, "/")
    return {
        "schema_name": F.coalesce(
            F.try_element_at(parts, F.lit(-3)), F.lit(DEFAULT_SCHEMA)
        ),
        "table_name": F.coalesce(
            F.try_element_at(parts, F.lit(-2)), F.lit(DEFAULT_TABLE)
        ),
        "file_name": F.element_at(parts, -1),
    }


def is_csv_path(path: Column) -> Column:
    """Check whether the path ends with `.csv` (case-sensitive)."""
    return path.endswith(".csv")


def is_table_path(path: Column) -> Column:
    """Check whether the path has exactly three segments: schema/table/file."""
    return F.size(F.split(path, "/")) == 3


def parent_folder(path: Column) -> Column:
    """Return a file's parent folder, or an empty string for a file in the root."""
    return F.regexp_extract(path, r"(?s)\A(.*)/", 1)


def top_folder(path: Column) -> Column:
    """Return a path's top-level folder, or an empty string for a file in the root."""
    return F.regexp_extract(path, r"\A([^/]*)/", 1)


def ancestor_folders(path: Column) -> Column:
    """Return all ancestor folders of a file, starting with the root (an empty string)."""
    depths = F.sequence(F.lit(0), F.size(F.split(path, "/")) - 1)
    folders = F.transform(
        depths, lambda n: F.array_join(F.slice(F.split(path, "/"), 1, n), "/")
    )
    return F.array_distinct(folders)
