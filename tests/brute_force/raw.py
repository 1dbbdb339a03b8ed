"""Brute-force queries over raw files and their change events."""

import csv
import re
from collections import defaultdict
from datetime import datetime, timedelta
from functools import cache
from types import SimpleNamespace

from tests.brute_force import landed, text
from tests.brute_force.data import File, group_by, group_into_tables


def identity(path):
    parts = path.split("/")
    schema = parts[-3] if len(parts) > 2 else "DEFAULT_SCHEMA"
    return schema, parts[-2] if len(parts) > 1 else "DEFAULT_TABLE"


@cache
def scan(path, content, encoding="utf-8"):
    """Parse CSV content and return its status and File, or its status and None if unreadable."""
    status, header, records = text.parse_csv(content, encoding)
    if status != "ok":
        return status, None
    return status, File(
        path, *identity(path), path.split("/")[-1], header, dict(enumerate(records, 1))
    )


def contents(data):
    return {row.file_path: row.file_bytes for row in data.rows("lake_files")}


def filter_csv_files(lake):
    return {path: content for path, content in lake.items() if path.endswith(".csv")}


def parse_readable_files(lake, encoding="utf-8"):
    files = (scan(path, content, encoding)[1] for path, content in lake.items())
    return [file for file in files if file]


def profile_rows(lake, encoding="utf-8"):
    return landed.build_profile_rows(
        parse_readable_files(filter_csv_files(lake), encoding)
    )


def requested(data, files):
    """Return each table's last matching file in key order, with the manifest lines it matches."""
    last = {
        (f.schema, f.table): f
        for f in sorted(files, key=lambda f: f.key)
        if data.lines_of(f)
    }
    return [(file, data.lines_of(file)) for file in last.values()]


def winners(data):
    events = [
        row for row in data.rows("lake_changes") if row.change_type in ("put", "delete")
    ]
    return {
        e.file_path: e
        for e in sorted(events, key=lambda e: (e.changed_at, e.change_id))
    }


def apply_lake_changes(data):
    lake = contents(data)
    for path, event in winners(data).items():
        lake.pop(path, None)
        if event.change_type == "put":
            lake[path] = event.file_bytes or b""
    return lake


def parse_raw_tables(lake):
    return group_into_tables(
        parse_readable_files(
            {path: lake[path] for path in lake if path.count("/") == 2}
        )
    )


def build_overlap_rows(lake):
    return landed.build_numbered_comparisons(parse_raw_tables(lake))


def resolve_request(request):
    """Validate a crawl request and return its status, folder and location."""
    if request.connection_type not in ("LocalStorage", "FTP", "SFTP"):
        return "invalid_type", None, None
    if request.file_path is None:
        return "incomplete", None, None
    folder = request.file_path.rstrip("/")
    if request.connection_type == "LocalStorage":
        return "ok", folder, folder
    port = (
        int(request.port_text) if re.fullmatch("[0-9]+", request.port_text or "") else 0
    )
    login = (request.host_name, request.login_name, request.login_password)
    if None in login or not 0 < port < 65536:
        return "incomplete", None, None
    return (
        "ok",
        folder,
        f"{request.connection_type.lower()}://{request.host_name}:{port}/{folder}",
    )


def get_csv_files_under(lake, folder):
    return {
        p: c
        for p, c in filter_csv_files(lake).items()
        if not folder or p.startswith(folder + "/")
    }


def process_table(data):
    return profile_rows(contents(data))


def process_table_remote(data):
    return profile_rows(contents(data), "latin-1")


def process_table_manifest(data):
    files = parse_readable_files(filter_csv_files(contents(data)))
    matched = [
        (f, [line.column_name for line in lines]) for f, lines in requested(data, files)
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
        for file, names in matched or [(file, file.names) for file in files]
        for i, name in enumerate(names)
    ]


def process_requests(data):
    lake = contents(data)
    for request in data.rows("crawl_requests"):
        status, folder, _ = resolve_request(request)
        if status != "ok":
            yield request.request_id, status, *[None] * 7
            continue
        csv_files = get_csv_files_under(lake, folder)
        files = parse_readable_files(
            csv_files,
            "utf-8" if request.connection_type == "LocalStorage" else "latin-1",
        )
        matched = requested(data, files) if request.metadata_file_path else []
        profiles = [
            file.profiles[line.column_name] for file, lines in matched for line in lines
        ]
        profiles = profiles or [
            profile for file in files for profile in file.profiles.values()
        ]
        yield (
            request.request_id,
            status,
            len(files),
            len(csv_files) - len(files),
            bool(matched),
            len(matched or files),
            len(profiles),
            sum(profile["null_row_count"] for profile in profiles),
            sum(profile["primary_key"] for profile in profiles),
        )


def crawl_overlap(data):
    return build_overlap_rows(contents(data))


def catalog_files(data):
    for path, content in filter_csv_files(contents(data)).items():
        status, file = scan(path, content)
        if not file:
            yield path, status, None, None, None, None
            continue
        stat_names = ("distinct_row_count", "null_row_count")
        totals = (
            sum(profile[name] for profile in file.profiles.values())
            for name in stat_names
        )
        yield path, status, len(file.records), len(file.names), *totals


def recrawl_upsert(data):
    change_ids = {path: event.change_id for path, event in winners(data).items()}
    return [
        (*row, change_ids.get(row[0])) for row in profile_rows(apply_lake_changes(data))
    ]


def recrawl_overlap(data):
    before, after = (
        {row[:5]: row[6:] for row in build_overlap_rows(lake)}
        for lake in (contents(data), apply_lake_changes(data))
    )
    for pair in before | after:
        old, new = before.get(pair), after.get(pair)
        if old != new:
            change_type = "changed" if old and new else "added" if new else "removed"
            yield *pair, change_type, old and old[2], new and new[2], old and old[
                4
            ], new and new[4]


def list_csv_files(data):
    return [
        (path, *identity(path), len(c))
        for path, c in filter_csv_files(contents(data)).items()
    ]


def list_lake_tables(data):
    lake = contents(data)
    paths = [path for path in lake if path.count("/") == 2 and lake[path]]
    for table, table_paths in group_by(paths, identity).items():
        names = sorted(path.split("/")[2] for path in table_paths)
        yield *table, names, len(table_paths), sum(
            len(lake[path]) for path in table_paths
        )


def scan_csv_strings(data, encoding="utf-8"):
    files = parse_readable_files(filter_csv_files(contents(data)), encoding)
    return [
        (file.key, row_no, values)
        for file in files
        for row_no, values in file.records.items()
    ]


def scan_csv_latin1(data):
    return scan_csv_strings(data, "latin-1")


def scan_csv_typed(data):
    type_index = {
        "int64": 0,
        "uint64": 1,
        "float64": 2,
        "bool": 3,
        "BOOLEAN": 3,
        "VARCHAR": 4,
    }
    for file in parse_readable_files(filter_csv_files(contents(data))):
        for col_no, (name, values) in enumerate(file.columns.items()):
            dtype = text.data_type(values)
            for row_no, value in enumerate(values, 1):
                cells = (
                    text.cast_value(value, dtype) if type_index[dtype] == i else None
                    for i in range(5)
                )
                yield file.key, row_no, col_no, name, dtype, *cells


def scan_skip_undecodable(data):
    return [row[:3] for row in catalog_files(data)]


def scan_connection(data):
    lake = contents(data)
    for request in data.rows("crawl_requests"):
        status, folder, location = resolve_request(request)
        if status != "ok":
            yield request.request_id, status, None, None, None, None
            continue
        encoding = (
            "UTF-8" if request.connection_type == "LocalStorage" else "ISO-8859-1"
        )
        files = get_csv_files_under(lake, folder)
        total_bytes = sum(map(len, files.values()))
        yield request.request_id, status, location, encoding, len(files), total_bytes


def scan_manifest(data):
    lines = enumerate(data.manifest, 1)
    return [
        (line_no, *line.column, line.data_type, line.type_length)
        for line_no, line in lines
    ]


def duplicate_files(data):
    files = sorted(
        data.rows("lake_files"), key=lambda row: (row.modified_at, row.file_path)
    )
    for content, (original, *copies) in group_by(
        files, lambda row: row.file_bytes
    ).items():
        for copy in copies if content else []:
            same_folder = (
                copy.file_path.split("/")[:-1] == original.file_path.split("/")[:-1]
            )
            yield copy.file_path, original.file_path, len(copies) + 1, len(
                content
            ), same_folder


def wrong_delimiters(data):
    for path, content in filter_csv_files(contents(data)).items():
        if scan(path, content)[0] in ("ok", "malformed"):
            lines = [
                line
                for line in content.decode("utf-8-sig").splitlines(True)
                if line.strip()
            ]
            unquoted_header = "".join("".join(lines).split('"')[::2]).partition("\n")[0]
            delimiter_count, delimiter = max(
                (unquoted_header.count(sep), sep) for sep in ";\t|"
            )
            if delimiter_count > unquoted_header.count(","):
                header, *records = csv.reader(lines, delimiter=delimiter)
                valid_count = sum(len(record) == len(header) for record in records)
                yield path, delimiter, len(header), len(records), valid_count / max(
                    len(records), 1
                )


def load_typed_tables(data):
    parsers = {
        "INT": text.integer,
        "BIGINT": text.integer,
        "DOUBLE": text.number,
        "BOOLEAN": lambda value: value.lower() == "true",
        "DATE_TIME": datetime.fromisoformat,
    }
    for table in parse_raw_tables(contents(data)):
        for *column, col_no, dtype, _ in landed.manifest_draft(
            SimpleNamespace(tables=[table])
        ):
            values = [
                v and parsers.get(dtype, str)(v) for v in table.columns[column[2]]
            ]
            distinct = set(values) - {None}
            argmax = (None, None)
            if distinct:
                file, row_no = table.origins[values.index(max(distinct))]
                argmax = (file.key, row_no)
            yield *column, col_no, dtype, len(values), values.count(None), len(
                distinct
            ), *argmax


def record_change_feed(data):
    def index_by_content(lake):
        row_ids = defaultdict(list)
        for table in parse_raw_tables(lake):
            for (file, row_no), record in zip(
                table.origins, table.records, strict=True
            ):
                content = frozenset(
                    pair for pair in zip(table.columns, record) if pair[1]
                )
                row_ids[table.key, content].append((file.key, row_no))
        return row_ids

    before, after = map(index_by_content, (contents(data), apply_lake_changes(data)))
    for key in before | after:
        old, new = before[key], after[key]
        if len(old) != len(new):
            change_type, occurrences = (
                ("gained", new) if len(new) > len(old) else ("lost", old)
            )
            yield *key[0], change_type, *min(occurrences), len(old), len(new)


def stream_file_profiles(data):
    return process_table(data)


def stream_lake_catalog(data):
    catalog = {
        row.file_path: (True, None, row.modified_at, len(row.file_bytes), 0)
        for row in data.rows("lake_files")
    }
    events = [
        row for row in data.rows("lake_changes") if row.change_type in ("put", "delete")
    ]
    for path, latest_event in winners(data).items():
        exists = latest_event.change_type == "put"
        size = len(latest_event.file_bytes or b"") if exists else None
        count = len({event.change_id for event in events if event.file_path == path})
        catalog[path] = (
            exists,
            latest_event.change_id,
            latest_event.changed_at,
            size,
            count,
        )
    return [(path, *state) for path, state in catalog.items()]


def stream_change_windows(data):
    def get_window_key(event):
        folder = event.file_path.split("/")[0] if "/" in event.file_path else ""
        return folder, event.changed_at.date()

    deduplicated = {event.change_id: event for event in data.rows("lake_changes")}
    for key, events in group_by(deduplicated.values(), get_window_key).items():
        puts = [event for event in events if event.change_type == "put"]
        yield (
            *key,
            len(puts),
            sum(event.change_type == "delete" for event in events),
            sum(len(put.file_bytes or b"") for put in puts),
            len({event.file_path for event in events}),
            sum(e.logged_at - e.changed_at > timedelta(hours=1) for e in events),
        )
