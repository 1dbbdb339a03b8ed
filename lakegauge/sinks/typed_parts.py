"""Write and read Parquet part files with per-table schemas on executors.

Spark's writer supports one schema per job, but a lake has thousands of tables. Spark therefore
casts the values and partitions the records, and PyArrow writes each part with its table's schema.
This module is pickled by value for executors and must not import the rest of the package.
"""

import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs

LINEAGE_COLUMNS = ["file_path", "row_no"]
# Maps manifest types to storage types. Input records have one array column per storage type.
STORED_TYPES = {
    "INT": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DATE_TIME": "timestamp_ntz",
    "TIME": "string",
    "VARCHAR": "string",
}
CELLS_ARROW_SCHEMA = pa.schema(
    {
        "folder": pa.string(),
        "column_no": pa.int32(),
        "file_path": pa.string(),
        "row_no": pa.int64(),
        "whole": pa.int64(),
        "real": pa.float64(),
        "text": pa.string(),
    }
)


def write_part(
    store: fs.FileSystem, root: str, records: pa.Table, layout: pa.Table
) -> pa.Table:
    """Write records to a part file using the `folder` and `columns` of the single `layout` row.

    The write is idempotent: a temporary file is moved to a deterministic name once complete, so a
    retried task replaces its own output.
    """
    (part_spec,) = layout.to_pylist()
    columns = {name: records[name] for name in LINEAGE_COLUMNS}
    for column in part_spec["columns"]:
        storage_type = STORED_TYPES[column["data_type"]]
        value_index = part_spec[f"{storage_type}_columns"].index(column["column_no"])
        columns[column["stored_name"]] = pc.list_element(
            records[f"{storage_type}_values"], value_index
        )

    folder = f"{root}/{part_spec['folder']}"
    file_name = f"part-{part_spec['part']:05}.parquet"
    store.create_dir(folder)
    temp_path = f"{folder}/_{uuid.uuid4().hex}"
    pq.write_table(pa.table(columns), temp_path, filesystem=store)
    store.move(temp_path, f"{folder}/{file_name}")
    return pa.table({"folder": [part_spec["folder"]], "name": [file_name]})


def read_cells(
    store: fs.FileSystem, root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Read the part files listed in `batches` and unpivot them to `CELLS_ARROW_SCHEMA`.

    The conversion preserves the ordering and equality of values.
    """
    for part in (part for batch in batches for part in batch.to_pylist()):
        path = f"{root}/{part['folder']}/{part['name']}"
        with pq.ParquetFile(path, filesystem=store) as parquet_file:
            for records in parquet_file.iter_batches():
                for column_no, values in enumerate(
                    records.drop_columns(LINEAGE_COLUMNS).columns
                ):
                    cells = {
                        field.name: pa.nulls(len(values), field.type)
                        for field in CELLS_ARROW_SCHEMA
                    }
                    cells |= {
                        name: records[name] for name in LINEAGE_COLUMNS
                    } | _to_comparable_arrays(values)
                    cells["folder"] = pa.repeat(part["folder"], len(values))
                    cells["column_no"] = pa.repeat(column_no, len(values))
                    yield pa.record_batch(cells).cast(CELLS_ARROW_SCHEMA)


def _to_comparable_arrays(values: pa.Array) -> dict[str, pa.Array]:
    if pa.types.is_floating(values.type):
        return {"real": values}
    if values.type in (pa.string(), pa.large_string()):
        return {"text": values}
    return {
        "whole": values.cast(pa.int32()) if pa.types.is_date(values.type) else values
    }
