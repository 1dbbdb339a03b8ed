"""Denormalize a lake by joining each table to its ancestors, and publish the wide tables.

All small schemas share one plan with partition-local joins, and all large schemas share another.
Routes (join paths) are resolved using only record ids, and parent values are fetched once at the
end. In a large schema, a parent referenced by a third of the records is salted in both joins.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakegauge.functions.names import deduplicate_names
from lakegauge.lake import TABLE_KEY, Lake, collect_sorted_list
from lakegauge.operators.foreign_keys import infer_foreign_keys
from lakegauge.operators.references import RECORD_KEY
from lakegauge.operators.routes import (
    select_best_links,
    resolve_record_routes,
    find_table_routes,
)
from lakegauge.sinks.editions import get_latest_version_path, new_edition
from lakegauge.toolkit import storage
from lakegauge.toolkit.joins import join_lookup
from lakegauge.toolkit.scratch import materialize, store

_ROUTE_FIELDS = [
    "route_no",
    "route_columns",
    "reached_table",
    "offset",
    "table_columns",
]
_RECORD_KEY_TYPE = "struct<file_id: long, row_no: long>"
_WIDE_ROW_SCHEMA = f"file_id long, row_no long, wide_values array<string>, reached array<{_RECORD_KEY_TYPE}>"
_METADATA_SCHEMA = """
    schema_name string, table_name string,
    routes array<struct<
        route_no: int, route_columns: array<string>, reached_table: string, offset: int, width: int
    >>"""


@dataclass(frozen=True)
class JoinedTables:
    """Wide tables stored in a folder. Each run publishes a version that replaces the previous one.

    Each wide table has its own Parquet folder with one row per record: `file_id`, `row_no`, the
    original and joined values (`wide_values`), and each route's target record (`reached`). Rows
    also include the table name and `routes`, which add negligible storage and save readers a join.
    """

    spark: SparkSession
    folder: str

    def publish(self, lake: Lake, links: DataFrame | None = None) -> None:
        """Denormalize each table that has a route along `links` (default: inferred foreign keys).

        Each child column follows one link and routes are acyclic, so no record is dropped or
        duplicated. A null or unmatched join key produces null values for that route.
        """
        with new_edition(self.spark, self.folder) as version_path:
            # Copy the lake: it caches materialized tables, which are deleted when this block exits.
            lake = replace(lake).gathered()
            links = materialize(
                select_best_links(infer_foreign_keys(lake) if links is None else links),
                "links",
            )
            layouts = store(
                _build_layouts(lake, find_table_routes(links)),
                f"{version_path}/layouts",
            )
            _columns(layouts).write.parquet(f"{version_path}/columns")
            for part in lake.schema_parts or [lake]:
                with part.placement.joining(self.spark):
                    rows = _build_wide_rows(replace(part), links, layouts)
                    rows.write.parquet(
                        f"{version_path}/tables", "append", "table_id", "zstd"
                    )

    def columns(self) -> DataFrame:
        """Return the `position`, `wide_name` and lineage of each wide table's columns.

        Lineage consists of `route_no` (0 for the table's own columns), `route_columns`,
        `source_table` and `source_column`.
        """
        return self.spark.read.parquet(self._path("columns"))

    def table(self, schema_name: str, table_name: str) -> DataFrame:
        """Read one wide table, with one column per `wide_name`, without scanning other tables."""
        is_requested = (F.col("schema_name") == schema_name) & (
            F.col("table_name") == table_name
        )
        layout = (
            self.spark.read.parquet(self._path("layouts")).filter(is_requested).first()
        )
        if layout is None:
            raise KeyError(f"{schema_name}.{table_name} has no wide table")
        path = self._path(f"tables/table_id={layout.table_id}")
        paths = [path] if storage.exists(self.spark, path) else []
        values = (
            F.col("wide_values")[i].alias(name)
            for i, name in enumerate(layout.wide_names)
        )
        return self.spark.read.schema(_WIDE_ROW_SCHEMA).parquet(*paths).select(*values)

    def by_route(self) -> DataFrame:
        """Return one row per stored record and route, with the target record and its values."""
        rows = self.spark.read.schema(
            f"{_WIDE_ROW_SCHEMA}, {_METADATA_SCHEMA}"
        ).parquet(self._path("tables"))
        missing_routes_error = F.raise_error(
            F.lit("This edition does not name its routes; publish it again")
        )
        route_rows = rows.select(
            "*", F.inline(F.coalesce("routes", missing_routes_error))
        )
        target = F.get("reached", F.col("route_no") - 1)
        values = F.slice("wide_values", F.col("offset") + 1, F.col("width"))
        return route_rows.select(
            *RECORD_KEY,
            "route_no",
            *TABLE_KEY,
            "route_columns",
            "reached_table",
            *(target[name].alias(f"reached_{name}") for name in RECORD_KEY),
            F.when(target.isNotNull(), values).alias("reached_values"),
        )

    def _path(self, subpath: str) -> str:
        return f"{get_latest_version_path(self.spark, self.folder)}/{subpath}"


def _build_layouts(lake: Lake, routes: DataFrame) -> DataFrame:
    """Build each wide table's `table_id`, `wide_names` and `routes`. Route 0 is the base table."""
    base_routes = (
        routes.select(*TABLE_KEY).distinct().select(*TABLE_KEY, F.array(), "table_name")
    )
    target_layouts = lake.table_layouts().withColumnRenamed(
        "table_name", "reached_table"
    )
    target_layouts = materialize(target_layouts, "table-layouts")
    routes = join_lookup(
        routes.union(base_routes),
        target_layouts,
        ["schema_name", "reached_table"],
        TABLE_KEY,
    )
    window = Window.partitionBy(*TABLE_KEY).orderBy(
        F.size("route_columns"), "route_columns"
    )
    width = F.size("table_columns")
    offset = (F.sum(width).over(window) - width).cast("int")
    numbered_routes = routes.withColumns(
        {"route_no": F.row_number().over(window) - 1, "offset": offset}
    )

    def qualify_column_names(route: Column) -> Column:
        prefix = route["route_columns"]
        return F.transform(
            route["table_columns"], lambda name: F.concat_ws(" > ", prefix, name)
        )

    return (
        numbered_routes.groupBy(*TABLE_KEY)
        .agg(collect_sorted_list(F.struct(*_ROUTE_FIELDS), "route_no").alias("routes"))
        .withColumn(
            "table_id", F.sha2(F.to_json(F.array(*TABLE_KEY)), 256).substr(1, 32)
        )
        .withColumn(
            "wide_names", F.flatten(F.transform("routes", qualify_column_names))
        )
        .withColumn("wide_names", deduplicate_names(F.col("wide_names")))
    )


def _columns(layouts: DataFrame) -> DataFrame:
    position = F.col("offset") + F.col("place")
    return (
        layouts.select("*", F.inline("routes"))
        .select("*", F.posexplode("table_columns").alias("place", "source_column"))
        .select(
            *TABLE_KEY,
            "table_id",
            position.alias("position"),
            F.col("wide_names")[position].alias("wide_name"),
            "route_no",
            "route_columns",
            F.col("reached_table").alias("source_table"),
            "source_column",
        )
    )


def _build_wide_rows(lake: Lake, links: DataFrame, layouts: DataFrame) -> DataFrame:
    def get_table_records(tables: DataFrame) -> DataFrame:
        records = lake.aligned_records().withColumn("record", F.struct(*RECORD_KEY))
        return lake.join_tables(records.drop("table_columns"), tables)

    def to_route_metadata(route: Column) -> Column:
        return route.withField("width", F.size(route["table_columns"])).dropFields(
            "table_columns"
        )

    def get_match(route: Column) -> Column:
        return F.try_element_at("found", route["route_columns"])

    def get_route_values(route: Column) -> Column:
        null_values = F.array_repeat(F.lit(None).cast("string"), route["width"])
        return F.coalesce(get_match(route)["aligned_values"], null_values)

    placement = lake.placement
    partition_columns = lake.placement.columns
    parents = get_table_records(
        links.select("schema_name", "parent_table").toDF(*TABLE_KEY).distinct()
    )
    parents = parents.select(
        *partition_columns, F.col("record").alias("target"), "aligned_values"
    )
    parents = placement.store(parents, "parent-values")
    matches = placement.join(
        resolve_record_routes(lake, links), parents, ["target"], ["record"]
    )
    if not partition_columns:
        # Shuffle first: map-side aggregation does not shrink lists and would sort all values twice.
        matches = matches.repartition("record")
    entries = F.collect_list(
        F.struct("route_columns", F.struct("target", "aligned_values"))
    )
    matches_by_record = matches.groupBy(*partition_columns, "record").agg(
        F.map_from_entries(entries).alias("found")
    )

    parent_routes = F.transform(
        F.slice("routes", 2, F.size("routes")), to_route_metadata
    ).alias("routes")
    rows = get_table_records(layouts.select(*TABLE_KEY, "table_id", parent_routes))
    rows = rows.join(matches_by_record, [*partition_columns, "record"], "left")
    routes = F.col("routes")
    return rows.select(
        *(F.col(name).cast("long") for name in RECORD_KEY),
        F.concat(
            "aligned_values", F.flatten(F.transform(routes, get_route_values))
        ).alias("wide_values"),
        F.transform(
            routes, lambda route: get_match(route)["target"].cast(_RECORD_KEY_TYPE)
        ).alias("reached"),
        *TABLE_KEY,
        routes,
        "table_id",
    )
