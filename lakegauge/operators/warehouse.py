"""Profile and compare typed tables, preserving native types and treating only SQL NULL as null."""

import operator
from collections.abc import Mapping
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DoubleType,
    FloatType,
    IntegralType,
    MapType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from lakegauge.functions.names import literal_column
from lakegauge.functions.values import is_alphabetic
from lakegauge.lake import COLUMN_KEY
from lakegauge.operators.overlap import compare_columns_by_attributes
from lakegauge.operators.value_classes import ValueClasses

_SLOT_TYPES = {
    "as_long": "long",
    "as_double": "double",
    "as_moment": "timestamp_ntz",
    "as_text": "string",
}
_SLOT_BY_TYPE = {
    "integer": "as_long",
    "double": "as_double",
    "float": "as_double",
    "timestamp": "as_moment",
}
_CELL_KEY = ["scan_no", "place"]


def profile_typed_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per column with its counts, primary key flag and string pattern statistics."""
    text = F.col("as_text")
    row_count = F.col("row_count")
    column_stats = (
        _value_counts(tables)
        .groupBy(_CELL_KEY)
        .agg(
            F.sum(row_count).alias("record_count"),
            F.sum(F.when(_is_null(), row_count)).alias("null_row_count"),
            F.count("*").alias("distinct_row_count"),
            F.bool_and(is_alphabetic(text)).alias("only_letters"),
            F.min(F.length(text)).alias("min_length"),
            F.max(F.length(text)).alias("max_length"),
        )
    )
    count_columns = ["record_count", "null_row_count", "distinct_row_count"]
    is_string = F.col("kind") == "string"
    is_length_uniform = F.col("min_length").eqNullSafe(F.col("max_length"))
    return (
        _catalog(tables)
        .join(column_stats, _CELL_KEY, "left")
        .fillna(0, [*count_columns, "max_length"])
        .select(
            "table_name",
            "column_name",
            *count_columns,
            (F.col("distinct_row_count") == F.col("record_count")).alias("primary_key"),
            (is_string & F.coalesce("only_letters", F.lit(True))).alias("all_alphabet"),
            (is_string & is_length_uniform).alias("is_length_uniform"),
            F.when(is_string, F.col("max_length")).alias("type_length"),
        )
    )


def compare_typed_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the overlap of every cross-table column pair within the same type family.

    Integers of all widths form one family, as do both timestamp types. Other types must match.
    """
    # Columns are only compared within a schema, so use the type family as the schema name.
    columns = _catalog(tables).withColumnRenamed("kind", "schema_name")
    value = F.coalesce(*(F.col(slot).cast("string") for slot in _SLOT_TYPES))
    counts = (
        _value_counts(tables)
        .filter(~_is_null())
        .join(columns, _CELL_KEY)
        .select(*COLUMN_KEY, value.alias("value"), "row_count")
    )
    return compare_columns_by_attributes(columns, ValueClasses.of_named(counts)).drop(
        "schema_name"
    )


def _plan_scans(
    tables: Mapping[str, DataFrame],
) -> list[tuple[str, str, list[StructField]]]:
    """Group each table's columns by the slot (typed value column) that stores them losslessly.

    This avoids casting numbers to strings. With a columnar source, each column is still read once.
    """
    groups = (
        (
            name,
            slot,
            [field for field in table.schema if _slot_for_field(field) == slot],
        )
        for name, table in tables.items()
        for slot in _SLOT_TYPES
    )
    return [(name, slot, fields) for name, slot, fields in groups if fields]


def _catalog(tables: Mapping[str, DataFrame]) -> DataFrame:
    names = [*_CELL_KEY, "table_name", "column_name", "kind"]
    columns = [
        dict(
            zip(
                names,
                (scan_no, position, table, field.name, _type_family(field)),
                strict=True,
            )
        )
        for scan_no, (table, _, fields) in enumerate(_plan_scans(tables))
        for position, field in enumerate(fields)
    ]
    return next(iter(tables.values())).sparkSession.createDataFrame(
        pa.Table.from_pylist(columns)
    )


def _value_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows per column and distinct value, including null, in a single shuffle."""

    def unpivot(
        scan_no: int, table: str, slot: str, fields: list[StructField]
    ) -> DataFrame:
        values = F.array(
            *(_stored_value(field).cast(_SLOT_TYPES[slot]) for field in fields)
        )
        return tables[table].select(
            F.lit(scan_no).alias("scan_no"), F.posexplode(values).alias("place", slot)
        )

    scan_dfs = (
        unpivot(scan_no, *scan) for scan_no, scan in enumerate(_plan_scans(tables))
    )
    all_cells = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), scan_dfs
    )
    for slot in _SLOT_TYPES.keys() - all_cells.columns:
        all_cells = all_cells.withColumn(slot, F.lit(None).cast(_SLOT_TYPES[slot]))
    return all_cells.groupBy(*_CELL_KEY, *_SLOT_TYPES).agg(
        F.count("*").alias("row_count")
    )


def _is_null() -> Column:
    return reduce(operator.and_, (F.col(slot).isNull() for slot in _SLOT_TYPES))


def _type_family(field: StructField) -> str:
    if isinstance(field.dataType, IntegralType):
        return "integer"
    if isinstance(field.dataType, TimestampType | TimestampNTZType):
        return "timestamp"
    return field.dataType.simpleString()


def _slot_for_field(field: StructField) -> str:
    return _SLOT_BY_TYPE.get(_type_family(field), "as_text")


def _stored_value(field: StructField) -> Column:
    value = literal_column(field.name)
    match field.dataType:
        case TimestampType():
            # A direct cast would merge distinct instants that share a local time when DST ends.
            epoch = F.lit("1970-01-01").cast("timestamp_ntz")
            return F.timestamp_add("MICROSECOND", F.unix_micros(value), epoch)
        case DoubleType() | FloatType():
            return value + 0.0
        case BinaryType():
            return F.hex(value)
        case ArrayType() | MapType() | StructType():
            return F.to_json(value)
    return value
