"""Brute-force profiling, manifest and overlap queries for the landed lake and wide tables."""

import math
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations, groupby, pairwise, product

from tests.brute_force import text
from tests.brute_force.data import group_by
from tests.brute_force.text import present

WAREHOUSE_TABLES = (
    "customer",
    "lineitem",
    "nation",
    "orders",
    "part",
    "region",
    "supplier",
)
TYPE_RULES = {
    "INT": text.is_int32,
    "BIGINT": text.is_int64,
    "DECIMAL": text.is_number,
    "DOUBLE": text.is_number,
    "BOOLEAN": text.is_truth,
}


def counted(values):
    return Counter(present(values))


def compute_overlap(first, second):
    """Return non-null counts (n1, n2), matching row counts (m, m2) and three match percentages."""
    shared = first.keys() & second.keys()
    n1, n2 = first.total(), second.total()
    m, m2 = (sum(counts[value] for value in shared) for counts in (first, second))
    return (
        n1,
        n2,
        m,
        m2,
        *(a / b * 100 if b else 0.0 for a, b in ((m, n1), (m, n2), (m2, n2))),
    )


def iter_table_pairs(tables):
    for schema_tables in group_by(tables, lambda table: table.schema).values():
        yield from combinations(schema_tables, 2)


def iter_column_pairs(tables, transform=counted):
    """Yield each pair's (schema, tables, columns) names and transformed values, in report order."""
    cols = {
        t.key: {name: transform(values) for name, values in t.columns.items()}
        for t in tables
    }
    for first, second in iter_table_pairs(tables):
        for first_col, second_col in product(first.columns, second.columns):
            names = (first.schema, first.name, second.name, first_col, second_col)
            yield names, cols[first.key][first_col], cols[second.key][second_col]


def build_numbered_comparisons(tables):
    pairs = enumerate(iter_column_pairs(tables), 1)
    return [
        (*names, idx, *compute_overlap(first, second))
        for idx, (names, first, second) in pairs
    ]


def build_profile_rows(files):
    return [
        (
            f.key,
            col_no,
            f.schema,
            f.table,
            name,
            len(f.names),
            len(f.records),
            *profile.values(),
        )
        for f in files
        for col_no, (name, profile) in enumerate(f.profiles.items())
    ]


def get_file_statistics(data, *stat_names):
    return [
        (file.key, col_no, *(profile[name] for name in stat_names))
        for file in data.files
        for col_no, profile in enumerate(file.profiles.values())
    ]


def breaks_type(value, line):
    declared_type = line.data_type or ""
    validator = (
        TYPE_RULES.get(declared_type.upper()) if declared_type.isascii() else None
    )
    return bool(validator) and value is not None and not validator(value)


def breaks_length(value, line):
    return 0 < (line.type_length or 0) < len(value or "")


def get_finite_numbers(data):
    """Yield each numeric column with its sorted finite values and count of infinite values."""
    for column, values in data.columns.items():
        if all(map(text.is_number, present(values))):
            numbers = [text.number(value) for value in present(values)]
            if finite := sorted(filter(math.isfinite, numbers)):
                yield column, finite, len(numbers) - len(finite)


def iter_warehouse_columns(data):
    for table in WAREHOUSE_TABLES:
        pa_table = data.arrow(table)
        for field in pa_table.schema:
            dtype = re.match("[a-z]+", str(field.type).removeprefix("large_"))[0]
            values = [
                "NaN" if value != value else value
                for value in pa_table[field.name].to_pylist()
            ]
            yield table, field.name, dtype, values


def normalize_nulls(data):
    return zip(*data.cleaned("employees").values(), strict=True)


def normalize_headers(data):
    return [
        (f.key, i, f.header[i], name)
        for f in data.files
        for i, name in enumerate(f.names)
    ]


def column_cells(data):
    return [
        (file.key, row_no, file.schema, file.table, col_no, file.names[col_no], value)
        for file in data.files
        for row_no, values in file.records.items()
        for col_no, value in enumerate(values)
    ]


def union_table_files(data):
    return [
        (file.key, row_no, *table.key, record)
        for table in data.tables
        for (file, row_no), record in zip(table.origins, table.records, strict=True)
    ]


def table_shape(data):
    for file in data.files:
        deltas = [len(fields) - len(file.names) for fields in file.raw.values()]
        ragged_counts = sum(delta < 0 for delta in deltas), sum(
            delta > 0 for delta in deltas
        )
        yield file.key, file.schema, file.table, len(file.names), len(
            deltas
        ), *ragged_counts


def lake_summary(data):
    groups = {("lake", "", ""): data.files}
    groups |= group_by(data.files, lambda file: ("schema", file.schema, ""))
    groups |= group_by(data.files, lambda file: ("table", file.schema, file.table))
    for key, files in groups.items():
        cells = [
            value
            for file in files
            for values in file.columns.values()
            for value in values
        ]
        null_count = cells.count(None)
        record_count = sum(len(file.records) for file in files)
        last_landed_at = max((file.landed_at for file in files), default=None)
        null_ratio = null_count / len(cells) if cells else None
        yield *key, len(files), record_count, len(
            cells
        ), null_count, null_ratio, last_landed_at


def data_type(data):
    return get_file_statistics(data, "data_type")


def column_counts(data):
    return get_file_statistics(
        data, "distinct_row_count", "null_row_count", "primary_key"
    )


def column_flags(data):
    return get_file_statistics(
        data, "all_numeric", "all_alphabet", "is_length_uniform", "type_length"
    )


def is_date_column(data):
    for file in data.files:
        for col_no, date_kind in enumerate(
            map(text.column_date_kind, file.columns.values())
        ):
            yield file.key, col_no, date_kind is not None, date_kind


def profile_files(data):
    return build_profile_rows(data.files)


def profile_document(file):
    columns = [
        {"column_name": name} | {key: profile[key] for key in text.STATISTICS[:-1]}
        for name, profile in file.profiles.items()
    ]
    return {
        "table_name": file.table,
        "column_count": len(file.names),
        "record_count": len(file.records),
        "columns": columns,
        "schema_name": file.schema,
    }


def build_filtered_document(file, lines):
    columns = [
        {"column_name": line.column_name} | file.profiles[line.column_name]
        for line in lines
    ]
    return {"schema_name": file.schema, "table_name": file.table, "columns": columns}


def profile_json(data):
    return [
        (f.key, f.schema, f.table, len(f.names), len(f.records), profile_document(f))
        for f in data.files
    ]


def profile_tables(data):
    for table in data.tables:
        for col_no, (name, values) in enumerate(table.columns.items()):
            file_count = sum(name in file.names for file in table.files)
            yield *table.key, name, col_no, table.size, file_count, *text.compute_statistics(
                values
            ).values()


def profile_dataframes(data):
    for table in ("employees", "timecards"):
        for col_no, (name, values) in enumerate(data.cleaned(table).items()):
            yield table, name, col_no, len(values), *text.compute_statistics(
                values
            ).values()


def profile_warehouse(data):
    for table, name, dtype, values in iter_warehouse_columns(data):
        string_stats = False, False, None
        if dtype == "string":
            lengths = set(map(len, present(values)))
            string_stats = (
                all(map(str.isalpha, present(values))),
                len(lengths) == 1,
                max(lengths | {0}),
            )
        distinct_count = len(set(values))
        counts = len(values), values.count(None), distinct_count
        yield table, name, *counts, distinct_count == len(values), *string_stats


def top_values(data):
    for column, values in data.columns.items():
        counts = counted(values)
        for rank, value in enumerate(
            sorted(counts, key=lambda v: (-counts[v], v))[:10], 1
        ):
            yield *column, rank, value, counts[value], counts[value] / counts.total()


def value_patterns(data):
    def to_pattern(value):
        symbols = ("A" if c.isalpha() else "9" if "0" <= c <= "9" else c for c in value)
        return "".join(s if s in "A9" else "".join(run) for s, run in groupby(symbols))

    for column, values in data.columns.items():
        groups = group_by(present(values), to_pattern)
        for rank, pattern in enumerate(
            sorted(groups, key=lambda p: (-len(groups[p]), p))[:5], 1
        ):
            lengths = list(map(len, groups[pattern]))
            yield *column, rank, pattern, len(lengths), min(lengths), max(lengths)


def numeric_summary(data):
    for column, finite, infinite_count in get_finite_numbers(data):
        mean = float(sum(map(Fraction, finite)) / len(finite))
        quartiles = (finite[math.ceil(len(finite) * q / 4) - 1] for q in (1, 2, 3))
        yield *column, len(finite), infinite_count, finite[0], finite[
            -1
        ], mean, *quartiles


def type_breakers(data):
    for table in data.tables:
        for name, values in table.columns.items():
            counts = counted(values)
            dtypes = {
                v: "NUMBER" if text.is_number(v) else text.date_kind(v) for v in counts
            }
            for dtype in set(dtypes.values()) - {None}:
                outliers = [value for value in counts if dtypes[value] != dtype]
                for value in (
                    outliers
                    if 10 * sum(map(counts.get, outliers)) <= counts.total()
                    else []
                ):
                    cells = zip(table.origins, values, strict=True)
                    first = min(
                        (file.name, row_no) for (file, row_no), v in cells if v == value
                    )
                    yield *table.key, name, value, dtype, counts[value], *first


def sort_by_landing_time(files):
    return sorted(files, key=lambda file: (file.landed_at, file.key))


def schema_drift(data):
    for table in data.tables:
        for old, new in pairwise(sort_by_landing_time(table.files)):
            if old.names != new.names:
                added = [name for name in new.names if name not in old.names]
                removed = [name for name in old.names if name not in new.names]
                positions = [
                    old.names.index(name) for name in new.names if name in old.names
                ]
                yield new.key, *table.key, old.key, added, removed, positions != sorted(
                    positions
                )


def renamed_columns(data):
    def normalize_name(name):
        return "".join(filter(str.isalnum, name)).lower()

    for table in data.tables:
        for old, new in pairwise(sort_by_landing_time(table.files)):
            removed = [name for name in old.names if name not in new.names]
            added = [name for name in new.names if name not in old.names]
            for match_rule, old_key, new_key in [
                ("spelling", normalize_name, normalize_name),
                ("position", old.names.index, new.names.index),
            ]:
                for name, old_name in product(added, removed):
                    if (
                        name in added
                        and old_name in removed
                        and old_key(old_name) == new_key(name)
                    ):
                        added.remove(name)
                        removed.remove(old_name)
                        yield new.key, *table.key, old.key, old_name, name, match_rule


def profile_drift(data):
    for table in data.tables:
        for name in table.columns:
            files = sort_by_landing_time(
                f for f in table.files if f.records and name in f.names
            )
            for old, new in pairwise(files):
                types = [file.profiles[name]["data_type"] for file in (new, old)]
                null_ratios = [
                    Fraction(f.columns[name].count(None), len(f.records))
                    for f in (new, old)
                ]
                if types[0] != types[1] or abs(
                    null_ratios[0] - null_ratios[1]
                ) >= Fraction(1, 4):
                    yield new.key, name, *table.key, old.key, *types, *map(
                        float, null_ratios
                    )


def duplicate_records(data):
    for table in data.tables:
        groups = group_by(range(table.size), table.records.__getitem__).values()
        sizes = list(map(len, groups))
        cross_file = sum(
            len({table.origins[i][0].key for i in group}) > 1 for group in groups
        )
        duplicated = sum(size > 1 for size in sizes)
        yield *table.key, table.size, len(sizes), duplicated, cross_file, max(
            sizes, default=0
        )


def overlapping_exports(data):
    for table in data.tables:
        by_file = group_by(
            zip(table.origins, table.records, strict=True), lambda pair: pair[0][0].key
        )
        seen = set()
        for file in sort_by_landing_time(table.files):
            rows = [record for _, record in by_file[file.key]]
            if overlap := sum(record in seen for record in rows):
                yield file.key, *table.key, file.name, len(
                    rows
                ), overlap, overlap == len(rows)
            seen.update(rows)


def table_copies(data):
    rows = {
        t.key: {tuple(sorted(present(record))) for record in t.records}
        for t in data.tables
    }
    for pair in iter_table_pairs(data.tables):
        for table, other in (pair, pair[::-1]):
            size = len(rows[table.key])
            shared = len(rows[table.key] & rows[other.key])
            if 2 * shared >= size > 0:
                yield *table.key, other.name, size, shared, shared / size


def infer_date_formats(data):
    formats = [
        "yyyy-MM-dd",
        "yyyy/MM/dd",
        "yyyyMMdd",
        "dd/MM/yyyy",
        "MM/dd/yyyy",
        "dd.MM.yyyy",
    ]
    for column, values in data.columns.items():
        non_null, parsed = present(values), {}
        for fmt in map("".join, product(formats, ["", " HH:mm", " HH:mm:ss"])):
            timestamps = (
                text.parse_datetime(v, fmt) for v in non_null if len(v) == len(fmt)
            )
            parsed[fmt] = present(timestamps)
        if 2 * sum(1800 <= ts.year < 2200 for ts in parsed["yyyyMMdd"]) <= len(
            parsed["yyyyMMdd"]
        ):
            parsed["yyyyMMdd"] = []
        best, second, *_ = sorted(parsed, key=lambda fmt: -len(parsed[fmt]))
        if 10 * len(parsed[best]) >= 9 * len(non_null) > 0:
            bounds = (min(parsed[best]), max(parsed[best]))
            ambiguous = len(parsed[best]) == len(parsed[second])
            yield *column, len(non_null), len(parsed[best]), best, *bounds, ambiguous


def manifest_json(data):
    valid_lines = [
        line for line in data.manifest if line.schema_name and line.table_name
    ]
    schemas = group_by(valid_lines, lambda line: line.schema_name).values()
    tables = [
        grp
        for lines in schemas
        for grp in group_by(lines, lambda x: x.table_name).values()
    ]
    for table_no, lines in enumerate(tables, 1):
        schema, table, _ = lines[0].column
        keys = ("column_name", "data_type", "type_length")
        columns = [{key: getattr(line, key) for key in keys} for line in lines]
        document = {"schema_name": schema, "table_name": table, "columns": columns}
        yield schema, table, table_no, [line.column_name for line in lines], document


def get_latest_matching_files(data):
    matching = (
        [file for file in table.files if data.lines_of(file)] for table in data.tables
    )
    return [files[-1] for files in matching if files]


def manifest_tables(data):
    for file in data.files:
        if lines := data.lines_by_table.get((file.schema, file.table)):
            yield file.key, file.schema, file.table, file.name, len(lines), len(
                data.lines_of(file)
            )


def manifest_columns(data):
    latest_keys = {file.key for file in get_latest_matching_files(data)}
    return [
        (
            line.line_no,
            f.key,
            *line.column,
            f.names.index(line.column_name),
            i,
            f.key in latest_keys,
        )
        for f in data.files
        for i, line in enumerate(data.lines_of(f))
    ]


def manifest_fallback(data):
    matched = [
        (f, [line.column_name for line in data.lines_of(f)])
        for f in get_latest_matching_files(data)
    ]
    return [
        (
            file.key,
            i,
            bool(matched),
            file.schema,
            file.table,
            name,
            *file.profiles[name].values(),
        )
        for file, names in matched or [(file, file.names) for file in data.files]
        for i, name in enumerate(names)
    ]


def filtered_profile_json(data):
    for file in get_latest_matching_files(data):
        lines = data.lines_of(file)
        names = [line.column_name for line in lines]
        yield file.schema, file.table, file.key, names, build_filtered_document(
            file, lines
        )


def manifest_coverage(data):
    files_by_table = {table.key: table.files for table in data.tables}
    schemas = {schema for schema, _ in files_by_table}
    declared = Counter(
        x.column for x in data.manifest if all(x.column) and x.schema_name in schemas
    )
    declared_tables = {column[:2] for column in declared}
    for column in {*declared, *data.columns}:
        files = files_by_table.get(column[:2], [])
        if column not in declared:
            status = (
                "undeclared_column"
                if column[:2] in declared_tables
                else "undeclared_table"
            )
        elif column not in data.columns:
            status = "missing_column" if files else "missing_table"
        else:
            status = "matched"
        yield *column, status, declared[column], sum(
            column[2] in f.names for f in files
        ), len(files)


def manifest_conformance(data):
    for line in data.manifest:
        if line.column in data.columns:
            values = present(data.columns[line.column])
            errors = [
                sum(rule(v, line) for v in values)
                for rule in (breaks_type, breaks_length)
            ]
            max_length = max(map(len, values), default=0)
            yield line.line_no, *line.column, len(values), *errors, max_length, not any(
                errors
            )


def declared_date_formats(data):
    for line in data.manifest:
        date_format = line.date_format or line.date_time_format or ""
        tokens = re.findall("yyyy|MM|dd|HH|mm|ss|[^ \\-/.:]", date_format)
        is_supported = (
            len(tokens) == len(set(tokens))
            and {"yyyy", "MM", "dd"} <= set(tokens)
            and all(len(token) > 1 for token in tokens)
        )
        if is_supported and line.column in data.columns:
            values = present(data.columns[line.column])
            timestamps = present(
                text.parse_datetime(value, date_format) for value in values
            )
            bounds = min(timestamps, default=None), max(timestamps, default=None)
            all_parsed = 0 < len(timestamps) == len(values)
            yield line.line_no, *line.column, len(values), len(
                timestamps
            ), all_parsed, *bounds


def find_invalid_columns(data, file, record, is_invalid):
    lines = data.lines_of(file)
    return [
        name
        for name, value in zip(file.names, record, strict=True)
        if any(is_invalid(value, line) for line in lines if line.column_name == name)
    ]


def manifest_quarantine(data):
    for file in data.files:
        for row_no, record in file.records.items():
            invalid = [
                find_invalid_columns(data, file, record, rule)
                for rule in (breaks_type, breaks_length)
            ]
            if any(invalid):
                yield file.key, row_no, file.schema, file.table, *invalid


def stream_manifest_alerts(data):
    files = {file.key: file for file in data.files}
    violations = [
        (row[0], name, row[1])
        for row in manifest_quarantine(data)
        for name in {*row[4], *row[5]}
    ]
    for (file_id, name), rows in group_by(violations, lambda cell: cell[:2]).items():
        file, first_row_no = files[file_id], min(rows)[2]
        value = file.records[first_row_no][file.names.index(name)]
        yield file_id, name, file.schema, file.table, len(rows), first_row_no, value


def manifest_draft(data):
    type_checks = [
        ("INT", text.is_int32),
        ("BIGINT", text.is_int64),
        ("VARCHAR", lambda value: text.integer(value) is not None),
        ("DOUBLE", text.is_number),
        ("BOOLEAN", text.is_truth),
    ]
    for table in data.tables:
        for col_no, (name, values) in enumerate(table.columns.items()):
            non_null = set(present(values))
            candidates = (
                t for t, check in type_checks if non_null and all(map(check, non_null))
            )
            dtype = (
                next(candidates, None) or text.column_date_kind(non_null) or "VARCHAR"
            )
            yield *table.key, name, col_no, dtype, max(map(len, non_null), default=0)


def stream_column_stats(data):
    for table in data.tables:
        for name in table.columns:
            if cells := [
                value for file in table.files for value in file.columns.get(name, [])
            ]:
                non_null = present(cells)
                lengths = [len(value) for value in non_null] or [None]
                counts = (
                    cells.count(None),
                    len(set(non_null)),
                    sum(map(text.is_number, non_null)),
                )
                yield *table.key, name, len(cells), *counts, min(lengths), max(lengths)


def table_pairs(data):
    for first, second in iter_table_pairs(data.tables):
        cols1 = set(first.columns)
        cols2 = set(second.columns)
        similarity = len(cols1 & cols2) / len(cols1 | cols2) if cols1 | cols2 else 0.0
        counts = len(cols1), len(cols2), len(cols1) * len(cols2), len(cols1 & cols2)
        yield *first.key, second.name, *counts, similarity


def column_pairs(data):
    return [
        (*names, i)
        for i, (names, _, _) in enumerate(iter_column_pairs(data.tables, len), 1)
    ]


def get_employee_codes(data):
    return set(present(data.cleaned("employees")["employee_code"]))


def matching_rows(data):
    codes = get_employee_codes(data)
    return [
        tuple(vars(row).values())
        for row in data.rows("timecards")
        if row.employee_code in codes
    ]


def report_block(row):
    return (
        f"comparison_count:{row[5]}\nFirst Table :{row[1]}\nSecond Table:{row[2]}\n"
        f"column 1:{row[3]}\ncolumn 2:{row[4]}\n"
        f"Forward Matching percentage :{row[10]!r}\nReverse Matching percentage :{row[11]!r}"
    )


def overlap_report(data):
    return [
        (row[5], report_block(row)) for row in build_numbered_comparisons(data.tables)
    ]


def overlap_typed(data):
    pairs = iter_column_pairs(
        data.tables, lambda values: (text.data_type(values), counted(values))
    )
    return [
        (*names, a[0], *compute_overlap(a[1], b[1]))
        for names, a, b in pairs
        if a[0] == b[0]
    ]


def overlap_matches(data):
    for names, first, second in iter_column_pairs(data.tables):
        if shared := len(first.keys() & second.keys()):
            jaccard = shared / len(first.keys() | second.keys())
            yield *names, *compute_overlap(first, second), len(first), len(
                second
            ), shared, jaccard


def overlap_warehouse(data):
    columns = [
        (*column, counted(values)) for *column, values in iter_warehouse_columns(data)
    ]
    return [
        (a[0], b[0], a[1], b[1], *compute_overlap(a[3], b[3]))
        for a, b in product(columns, columns)
        if a[0] < b[0] and a[2] == b[2]
    ]


def overlap_normalized(data):
    def normalize(value):
        cleaned = "".join(
            char.lower() if char.isascii() else char for char in value.strip(" ")
        )
        return (
            cleaned.lstrip("0") or "0" if re.fullmatch("[0-9]+", cleaned) else cleaned
        )

    def count_raw_and_normalized(values):
        return counted(values), Counter(map(normalize, present(values)))

    for names, first, second in iter_column_pairs(
        data.tables, count_raw_and_normalized
    ):
        (n1, n2, m, m2), (_, _, normalized_m, normalized_m2) = (
            compute_overlap(first[i], second[i])[:4] for i in (0, 1)
        )
        if normalized_m > m or normalized_m2 > m2:
            yield *names, n1, m, normalized_m, n2, m2, normalized_m2


def best_column_matches(data):
    candidates = [
        ((schema, *source), (-jaccard, -shared, *target))
        for schema, t1, t2, c1, c2, *_, shared, jaccard in overlap_matches(data)
        for source, target in (((t1, c1), (t2, c2)), ((t2, c2), (t1, c1)))
    ]
    for column, matches in group_by(
        sorted(candidates), lambda candidate: candidate[0]
    ).items():
        for rank, (_, (jaccard, shared, *target)) in enumerate(matches[:3], 1):
            yield *column, rank, *target, -shared, -jaccard


def find_joinable_columns(data):
    join_keys = get_employee_codes(data)
    for column, values in data.columns.items():
        if matches := [value for value in values if value in join_keys]:
            rows = len(present(values))
            shared = len(set(matches))
            yield *column, rows, len(matches), shared, len(
                matches
            ) / rows, shared / len(join_keys)


def stream_overlap(data):
    first, second = (
        {name: counted(values) for name, values in data.cleaned(table).items()}
        for table in ("employees", "timecards")
    )
    return [
        (a, b, *compute_overlap(first[a], second[b])) for a, b in product(first, second)
    ]


def pii_labels(data):
    value_rules = {
        "EMAIL": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}",
        "IP_ADDRESS": r"[0-9]{1,3}(\.[0-9]{1,3}){3}",
        "PHONE": r"[0-9]{3}\)?[-.\x20][0-9]{3}[-.\x20][0-9]{4}",
    }
    name_rules = [
        ("first name", "PERSON_NAME"),
        ("last name", "PERSON_NAME"),
        ("birth date", "BIRTH_DATE"),
        ("gender", "GENDER"),
        ("phone", "PHONE"),
        ("fax", "PHONE"),
        ("email", "EMAIL"),
    ]
    for column, values in data.columns.items():
        non_null, detections = present(values), []
        for label, pattern in value_rules.items():
            match_count = sum(bool(re.search(pattern, value)) for value in non_null)
            if match_count and 2 * match_count >= len(non_null):
                detections.append((label, "value", match_count / len(non_null)))
        words = " ".join(re.findall("[A-Za-z]+", column[2])).lower()
        detections += [
            (label, "name", None)
            for key, label in name_rules
            if f" {key} " in f" {words} "
        ]
        yield *column, *[*detections, ("None", "none", None)][0]
