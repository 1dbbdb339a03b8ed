"""Queries for keys, functional dependencies and relationships between tables."""

from pyspark.sql import DataFrame, SparkSession

from lakegauge.operators import (
    composite_links,
    foreign_keys,
    key_search,
    keys,
    relationships,
)
from lakegauge.plans.joined_tables import JoinedTables
from lakegauge.sources.tables import read_landed_lake, read_table
from lakegauge.toolkit.scratch import resolve_output_folder


def keys_across_files(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether columns that are keys within each file are also keys of the whole table."""
    return keys.check_keys_across_files(read_landed_lake(spark, folder))


def composite_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find column pairs that uniquely identify a table's records when neither column does alone."""
    return keys.composite_keys(read_landed_lake(spark, folder)).drop("places")


def minimal_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find all minimal column sets, of any size, that uniquely identify rows of `timecards`."""
    return key_search.minimal_keys(read_table(spark, folder, "timecards"))


def functional_dependencies(spark: SparkSession, folder: str) -> DataFrame:
    """Find columns that functionally determine another column of the same table."""
    return keys.functional_dependencies(read_landed_lake(spark, folder))


def foreign_key_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Infer candidate foreign keys for each schema."""
    return foreign_keys.infer_foreign_keys(read_landed_lake(spark, folder))


def orphan_values(spark: SparkSession, folder: str) -> DataFrame:
    """Find approximate foreign keys and the values that have no matching parent row."""
    return foreign_keys.orphan_values(read_landed_lake(spark, folder))


def composite_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Infer candidate two-column foreign keys, which single-column overlap cannot confirm."""
    return composite_links.composite_foreign_keys(read_landed_lake(spark, folder))


def column_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Find groups of columns that share a value domain."""
    return relationships.find_column_domains(read_landed_lake(spark, folder))


def join_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Find the shortest foreign key join path between any two tables of a schema."""
    return relationships.find_join_paths(foreign_key_candidates(spark, folder))


def table_load_order(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a load order with parents before children, and identify circular dependencies."""
    lake = read_landed_lake(spark, folder)
    return relationships.compute_load_order(lake, foreign_keys.infer_foreign_keys(lake))


def publish_joined_tables(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Join each record to its parents by foreign key and publish the result to `<output>/wide`."""
    joined_tables = JoinedTables(spark, f"{resolve_output_folder(spark, output)}/wide")
    joined_tables.publish(read_landed_lake(spark, folder))
    return joined_tables.by_route()
