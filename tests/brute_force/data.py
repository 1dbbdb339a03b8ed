"""Load a directory of Parquet tables as Python objects for the reference implementations."""

import re
from collections import defaultdict
from dataclasses import dataclass
from datetime import datetime
from functools import cache, cached_property
from types import SimpleNamespace

import pyarrow.parquet as pq

from tests.brute_force import text


@dataclass
class File:
    key: object
    schema: str
    table: str
    name: str
    header: list
    raw: dict
    landed_at: datetime | None = None

    @cached_property
    def names(self):
        return text.column_names(self.header)

    @cached_property
    def records(self):
        return {
            row_no: text.fit(fields, len(self.header))
            for row_no, fields in sorted(self.raw.items())
        }

    @cached_property
    def columns(self):
        rows = self.records.values()
        return {
            name: [row[index] for row in rows] for index, name in enumerate(self.names)
        }

    @cached_property
    def profiles(self):
        return {
            name: text.compute_statistics(values)
            for name, values in self.columns.items()
        }


@dataclass
class Table:
    schema: str
    name: str
    files: list

    @property
    def key(self):
        return self.schema, self.name

    @property
    def size(self):
        return sum(len(file.records) for file in self.files)

    @cached_property
    def columns(self):
        names = dict.fromkeys(name for file in self.files for name in file.names)
        return {
            name: [
                v
                for f in self.files
                for v in f.columns.get(name, [None] * len(f.records))
            ]
            for name in names
        }

    @cached_property
    def records(self):
        return [
            tuple(values[i] for values in self.columns.values())
            for i in range(self.size)
        ]

    @cached_property
    def origins(self):
        return [(file, row_no) for file in self.files for row_no in file.records]


def group_by(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def group_into_tables(files):
    groups = group_by(
        sorted(files, key=lambda file: file.name), lambda f: (f.schema, f.table)
    )
    return [Table(*key, groups[key]) for key in sorted(groups)]


class ReferenceData:
    def __init__(self, folder):
        self.folder = folder

    def arrow(self, name):
        return pq.read_table(f"{self.folder}/{name}.parquet")

    def rows(self, name):
        return [SimpleNamespace(**row) for row in self.arrow(name).to_pylist()]

    def cleaned(self, name):
        columns = self.arrow(name).to_pydict()
        return {
            column: list(map(text.clean, values)) for column, values in columns.items()
        }

    @cached_property
    def files(self):
        records_by_file = group_by(self.rows("landed_rows"), lambda row: row.file_id)
        return [
            File(
                row.file_id,
                row.schema_name,
                row.table_name,
                row.file_name,
                row.header_names,
                {
                    record.row_no: record.field_values
                    for record in records_by_file[row.file_id]
                },
                row.landed_at,
            )
            for row in self.rows("landed_files")
        ]

    @cached_property
    def tables(self):
        return group_into_tables(self.files)

    @cached_property
    def columns(self):
        """Column values keyed by (schema, table, column name)."""
        return {
            (*t.key, name): values
            for t in self.tables
            for name, values in t.columns.items()
        }

    @cached_property
    def manifest(self):
        lines = sorted(self.rows("manifest_lines"), key=lambda line: line.line_no)
        for line in lines:
            vars(line).update(
                {name: None for name, value in vars(line).items() if value == ""}
            )
            length = (line.type_length or "").strip(" ")
            is_valid_int = re.fullmatch("[+-]?[0-9]+", length) and text.is_int32(length)
            line.type_length = int(length) if is_valid_int else None
            line.column = (line.schema_name, line.table_name, line.column_name)
        return lines

    @cached_property
    def lines_by_table(self):
        return group_by(self.manifest, lambda line: line.column[:2])

    def lines_of(self, file):
        lines = self.lines_by_table.get((file.schema, file.table), [])
        return [line for line in lines if line.column_name in file.names]


@cache
def load(folder):
    return ReferenceData(folder)
