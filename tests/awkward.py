"""Small versions of all input tables, covering data profiling edge cases.

All names, addresses, credentials and corrupt files here are synthetic test data.
"""

import csv
import io
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from tests.brute_force.text import column_names

BASE_TIMESTAMP = datetime(2025, 3, 8, 23)
TEXT = pa.string()
LONG = pa.int64()
MOMENT = pa.timestamp("us")
COLUMN_NAMES = [
    "id",
    "Id",
    "a",
    "a",
    "a.1",
    "",
    None,
    "NA",
    " a",
    "first_name",
    "x`y.z",
    'q"\n',
    "E-Mail",
]
REVIEW_DECISIONS = [True, False, None]
NULL_VALUES = [None, "", "NA", "null", "#N/A N/A", "-nan"]
VALUE_POOLS = [
    ["1", "01", "+1", " 1\t", "2", "-0", "0", "000", "3"],
    ["1", "2", "3", "4", "5", "6", "7"],
    ["2147483647", "-2147483648", "02147483647", "0" * 50 + "7", "\x0b7\x0c"],
    [str(2**31), str(2**53), str(2**53 + 1), f"+{2**53 + 1}", f"-{2**53 + 1}"],
    ["9223372036854775807", "9223372036854775808", "18446744073709551615", "-0", "0"],
    [
        "18446744073709551616",
        "018446744073709551616",
        "-9223372036854775809",
        "9" * 400,
        "5",
    ],
    ["1e3", "1000", "1000.", ".5", "0.50", "-0.0", "0", "1E-400", " 2.5\n"],
    ["inf", "-Infinity", "+INF", "1e999", " inf ", "1.7e308", "1.6e308", "-inf"],
    ["1d", "0x1p3", "1_000", "1e", "٣", "1", "NAN", "\u00a01", "ınf"],
    ["true", "TRUE", "False", "false"],
    ["true", "inf", "falſe", "Null", "𠮷野", "ｚ", "José"],
    [
        "Jose\u0301",
        "José",
        " ab ",
        "AB",
        "ab",
        "Ab ",
        " ",
        "  ",
        "É",
        "é",
        "a\x00b",
        "ab\n",
    ],
    ["2024-02-29", "0001-01-01", "9999-12-31", "1582-10-10"],
    [
        "2024-01-05",
        "2023-02-29",
        "2024-1-5",
        "0000-01-01",
        "31/12/1999",
        "31/04/2000",
        "19991231",
    ],
    ["2025-03-09 02:30:00", "2024-01-01 23:59:59.123456", "2024-01-01 00:00:00.5"],
    [
        "2025-03-09 02:30:00",
        "2024-01-01 23:59:60",
        "2024-01-01 24:00:00",
        "2024-02-30 01:00:00",
    ],
    ["01/02/2024", "12/11/1999", "03/03/2003"],
    ["00:00:00", "23:59:59", "12:30:00"],
    ["a@example.com", "see b.c@example.org", "10.0.0.1", "(212) 555-0100", "x@y"],
    ['say "hi"', "a,b", "line\r\nbreak", "cr\rcr", '"', "back\\slash", "w" * 3000],
]
RAW_FILES = {
    "top.csv": b"a\n1\n",
    "shop/shallow.csv": b"a,b\n1\n",
    "shop/orders/deep/er/x.csv": b"id\n1\n2",
    "old/shop/orders/zz.csv": b"id,a\n7,x\n",
    "shop/orders/_hidden.csv": b"id\n1\n",
    "shop/orders/.dot.csv": b"id\n2\n",
    "_staging/.t/x.csv": b"id\n3\n",
    "shop/orders/a+b 100%25 [1]{x}*.csv": b"id\r1\r\r2\r",
    "shop/orders/UPPER.CSV": b"id\n4\n",
    "shop/orders/notes.txt.gz": b"id\n5\n",
    "shop/orders/zero.csv": b"",
    "shop/orders/blank.csv": b" \t\r\n\n",
    "shop/orders/mark.csv": b"\xef\xbb\xbf",
    "shop/orders/marked.csv": b'\xef\xbb\xbf"a,b",c\n1,2\n',
    "shop/orders/twice.csv": b"\xef\xbb\xbf\xef\xbb\xbfid\n1\n",
    "shop/orders/latin.csv": b"id\nJos\xe9\n\x85\x00\n",
    "shop/orders/surrogate.csv": b"id\n\xed\xa0\x80\n",
    "shop/orders/open.csv": b'id\n1\n"2\n3\n',
    "shop/orders/open header.csv": b'"id',
    "shop/orders/open doubled.csv": b'id\n"2""',
    "shop/orders/open and bad.csv": b'id\n"2\n3\n\xff',
    "shop/orders/long.csv": b"id\n1\n2,\n",
    "shop/items/quotes.csv": b'\n"i\nd",,i\n"a"b"c,x"y,"""",\n'.replace(b",\n", b"\n"),
    "shop/items/spaces.csv": b'a\n" "\n""\n  \n "x\n\x0c\n',
    "shop/items/header only.csv": b"a,a,,A,a.1",
    "shop/items/tabs.csv": b"a;\tb\tc\n1\t2\t3\n1\t2\n",
    "shop/items/copy.csv": b"id\n1\n",
    "007/2024/\u00f8\U00020bb7.csv": b"NA;b\n1;2\n",
}


def write_edge_case_tables(folder, seed=0):
    """Write all input tables to `folder` as Parquet and return its path as a string."""
    rng = random.Random(seed)
    files = _make_random_files(rng) | _make_related_files(rng)
    raw_files = RAW_FILES | {
        f"{path}.csv": _to_csv_bytes(rng, files[path]) for path in list(files)[::2]
    }
    columns = sorted(
        {
            (*path.split("/")[:2], name)
            for path in files
            for name in column_names(files[path][0])
        }
    )
    tables = {
        **_make_landed_tables(rng, files),
        **_make_raw_tables(rng, raw_files),
        **_make_governance_tables(rng, columns),
        **_make_wide_tables(rng),
        **_make_warehouse_tables(rng),
        **_make_text_tables(),
    }
    for name, table in tables.items():
        pq.write_table(table, f"{folder}/{name}.parquet", row_group_size=200)
    return str(folder)


def write_empty_tables(folder, like):
    """Write empty tables with the same names and schemas as those in the `like` directory."""
    for source in like.glob("*.parquet"):
        pq.write_table(pq.read_table(source).slice(0, 0), folder / source.name)
    return str(folder)


def _table(rows, **types):
    return pa.Table.from_pylist(
        [dict(zip(types, row, strict=True)) for row in rows], pa.schema(types)
    )


def _random_timestamp(rng):
    return BASE_TIMESTAMP + timedelta(
        hours=rng.randrange(6), microseconds=rng.choice([0, 0, 1])
    )


def _make_random_files(rng):
    files = {"shop/no columns/f": [[], [], ["surplus"]], "solo/only/f": [["a"], ["1"]]}
    for schema in ("shop", "Shop", "007"):
        for table in ("orders", "items", "ｚ", "𠮷"):
            pools = {name: rng.choice(VALUE_POOLS) for name in COLUMN_NAMES}
            for name in rng.sample(["b", "a", "B", "10", "9"], rng.randint(1, 4)):
                header = rng.sample(COLUMN_NAMES, rng.randint(1, 7))
                null_rate, ragged_rate = rng.choice([0, 0, 0.3]), rng.choice(
                    [0, 0, 0.2]
                )
                rows = [
                    [
                        rng.choice(
                            NULL_VALUES if rng.random() < null_rate else pools[column]
                        )
                        for column in header
                    ]
                    for _ in range(rng.choice([0, 1, 2, 4, 12]))
                ]
                rows = [
                    rng.choice([r[:-1], [*r, "9"]]) if rng.random() < ragged_rate else r
                    for r in rows
                ]
                files[f"{schema}/{table}/{name}"] = [header, *rows]
    for index, pool in enumerate(VALUE_POOLS):
        files[f"pools/p{index}/whole"] = [
            ["v", "gap"],
            *([value, value] for value in pool),
            pool[:1],
        ]
    return files


def _make_related_files(rng):
    """Generate files with keys, a long foreign key chain, a cycle, orphan rows and size skew."""
    files = {}
    for depth in range(10):
        rows = [[f"k{depth}-{n}", f"k{depth + 1}-{min(n, 19)}"] for n in range(21)]
        files[f"linked/chain{depth * 7 % 10}/f"] = [
            ["id", "email" if depth == 6 else "next"],
            *rows,
        ]
    for table_name in ("twin a", "twin b"):
        files[f"linked/{table_name}/f"] = [
            ["id"],
            [None],
            *([f"k3-{n}"] for n in range(21)),
        ]
    lines = [
        [str(order), str(line), f"{order % 3}"]
        for order in range(12)
        for line in range(3)
    ]
    files["linked/lines/1"] = [["order", "line", "region"], *lines[:20]]
    files["linked/lines/2"] = [
        ["region", "line", "order"],
        *(row[::-1] for row in lines[20:]),
    ]
    files["linked/returns/f"] = [
        ["l", "o"],
        ["1", "4"],
        ["1", "4"],
        ["2", "11"],
        ["77", "NA"],
    ]
    files["linked/events/f"] = [
        ["key", "day", "amount"],
        *(
            [
                f"k0-{rng.choice([0, rng.randrange(22)])}",
                f"2024-02-{rng.randint(10, 30)}",
                rng.choice(["oops", None, *[str(rng.randrange(10**6))] * 30]),
            ]
            for _ in range(1500)
        ),
    ]
    for step in range(6):
        files[f"sliding/w{step * 5 % 6}/f"] = [
            ["v"],
            *([str(n + 2 * step)] for n in range(6)),
        ]
    return files


def _to_csv_bytes(rng, rows):
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    line_terminator = rng.choice(["\n", "\r\n", "\r"])
    csv.writer(buffer, quoting=quoting, lineterminator=line_terminator).writerows(rows)
    return buffer.getvalue().encode(rng.choice(["utf-8", "utf-8-sig"]))


def _make_landed_tables(rng, files):
    file_ids = dict(zip(files, rng.sample(range(-5, 500), len(files)), strict=True))
    headers = [
        (file_ids[path], *path.split("/"), rows[0], _random_timestamp(rng))
        for path, rows in files.items()
    ]
    records = [
        (file_ids[path], 3 * i, row)
        for path in files
        for i, row in enumerate(files[path][1:], 1)
    ]
    records.append((9999, 1, ["left", "over"]))
    rng.shuffle(records)
    name_fields = dict.fromkeys(["schema_name", "table_name", "file_name"], TEXT)
    return {
        "landed_files": _table(
            headers,
            file_id=LONG,
            **name_fields,
            header_names=pa.list_(TEXT),
            landed_at=MOMENT,
        ),
        "landed_rows": _table(
            records, file_id=LONG, row_no=LONG, field_values=pa.list_(TEXT)
        ),
    }


def _make_raw_tables(rng, raw_files):
    paths = [
        *rng.sample([p for p in raw_files if not p.startswith("linked")], 12),
        "new/t/x.csv",
        "new.csv",
    ]
    change_events = []
    for change_id in range(50):
        changed_at = _random_timestamp(rng)
        delay = timedelta(
            hours=rng.choice([0, 1, 1, 300]), microseconds=rng.randrange(2)
        )
        change_type = rng.choice(["put", "put", "put", "delete", "PUT", "rename"])
        content = rng.choice([None, *rng.sample(list(raw_files.values()), 5)])
        event = (
            change_id,
            rng.choice(paths),
            change_type,
            changed_at,
            changed_at + delay,
            content,
        )
        change_events += [event] * rng.choice([1, 1, 3])
    requests = [
        (
            request_id,
            rng.choice([*["LocalStorage", "FTP", "SFTP"] * 4, "ftp", "", None]),
            rng.choice(
                [
                    "",
                    "/",
                    "shop",
                    "shop//",
                    "sho",
                    "shop/orders",
                    "sliding",
                    "/shop",
                    "%",
                    None,
                ]
            ),
            rng.choice(["m.csv", " ", "", None]),
            rng.choice([*["files.invalid"] * 8, "", None]),
            rng.choice(
                [
                    *["21", "00022", "65535"] * 4,
                    "65536",
                    "0",
                    "+21",
                    "21\n",
                    "9" * 30,
                    None,
                ]
            ),
            rng.choice([*["crawler"] * 9, None]),
            rng.choice([*["made-up-secret"] * 8, "", None]),
        )
        for request_id in range(120)
    ]
    fields = "connection_type file_path metadata_file_path host_name port_text login_name login_password"
    return {
        "lake_files": _table(
            [
                (path, _random_timestamp(rng), content)
                for path, content in raw_files.items()
            ],
            file_path=TEXT,
            modified_at=MOMENT,
            file_bytes=pa.binary(),
        ),
        "lake_changes": _table(
            change_events,
            change_id=LONG,
            file_path=TEXT,
            change_type=TEXT,
            changed_at=MOMENT,
            logged_at=MOMENT,
            file_bytes=pa.binary(),
        ),
        "crawl_requests": _table(
            requests, request_id=LONG, **dict.fromkeys(fields.split(), TEXT)
        ),
    }


def _make_governance_tables(rng, columns):
    types = [
        "INT",
        "int",
        "ınt",
        "BIGINT",
        "Decimal",
        "DOUBLE",
        "BOOLEAN",
        "DATE",
        " INT",
        "",
        None,
    ]
    lengths = [
        "3",
        " +4 ",
        "010",
        "0",
        "-1",
        "MAX",
        "10,2",
        "10.0",
        "2147483648",
        "\t3",
        "",
        None,
    ]
    formats = ["yyyy-MM-dd", "dd/MM/yyyy", "yyyyMMdd", "yyyy-MM-dd HH:mm:ss", "", None]
    invalid_formats = [
        "ISO",
        "yyyy-MM",
        "yyyy-MM-dd-dd",
        "yyyyy-MM-dd",
        "yyyy-MMM-dd",
        "yyyy-MM-ddTHH",
    ]
    declared = [column for column in columns if column[0] != "sliding"]
    declared += [column for column in columns if column[0] == "pools"] * 3
    declared += [
        ("shop", "ghost", "a"),
        ("shop", "orders", "ghost"),
        ("elsewhere", "NA", "a"),
    ] * 2
    declared += [
        (None, "orders", "id"),
        ("shop", "", "id"),
        ("shop", "orders", None),
    ] * 2
    manifest_lines = [
        (
            2 * line_no - 7,
            *column,
            rng.choice(types),
            rng.choice(lengths),
            rng.choice(formats * 3 + invalid_formats),
            rng.choice(formats),
        )
        for line_no, column in enumerate(rng.sample(declared, len(declared) * 5 // 6))
    ]
    rng.shuffle(manifest_lines)
    reviewed = [*rng.choices(columns, k=12), ("shop", "ghost", "a")] * 2
    column_reviews = [
        (i, *c, rng.choice(["None", "EMAIL", None])) for i, c in enumerate(reviewed)
    ]
    link_reviews = [
        (
            i,
            "sliding",
            f"w{rng.randrange(6)}",
            "v",
            f"w{i % 6}",
            "v",
            rng.choice(REVIEW_DECISIONS),
        )
        for i in range(24)
    ]
    key_fields = ["schema_name", "table_name", "column_name"]
    manifest_fields = [
        *key_fields,
        "data_type",
        "type_length",
        "date_format",
        "date_time_format",
    ]
    link_fields = [
        "schema_name",
        "child_table",
        "child_column",
        "parent_table",
        "parent_column",
    ]
    return {
        "manifest_lines": _table(
            manifest_lines, line_no=LONG, **dict.fromkeys(manifest_fields, TEXT)
        ),
        "column_reviews": _table(
            column_reviews,
            review_id=LONG,
            **dict.fromkeys([*key_fields, "pii_label"], TEXT),
        ),
        "link_reviews": _table(
            link_reviews,
            review_id=LONG,
            **dict.fromkeys(link_fields, TEXT),
            is_link=pa.bool_(),
        ),
    }


def _make_wide_tables(rng):
    codes = ["k0-1", "k0-2", "K0-3", " k0-4", "1", "NA", None]
    remarks = ["r" * 100 + "a", "r" * 100 + "b", "r" * 64, "", "null"]
    employees = [
        (rng.choice(codes), rng.choice(VALUE_POOLS[10]), rng.choice(VALUE_POOLS[0]))
        for _ in range(12)
    ]
    timecards = [
        (
            str(i // 2),
            *map(rng.choice, (codes, VALUE_POOLS[0], VALUE_POOLS[1], remarks)),
        )
        for i in range(30)
    ]
    employees = [
        (*row, [None, "2024-05-01", "NA", "soon"][i % 4])
        for i, row in enumerate(employees)
    ]
    employees += [
        ("k3-2", None, None, "2023-01-31"),
        ("k0-0", None, None, "2023-01-31"),
    ]
    employee_columns = ["employee_code", "first_name", "extension", "termination_date"]
    timecard_columns = ["card_no", "employee_code", "value", "hours.worked", "remark"]
    return {
        "employees": _table(employees * 2, **dict.fromkeys(employee_columns, TEXT)),
        "timecards": _table(
            timecards + timecards[:3], **dict.fromkeys(timecard_columns, TEXT)
        ),
    }


def _make_text_tables():
    texts = [
        "ask Zoë Quill",
        "ASK ZOË QUILL",
        "🙂 sent to Port Ume\n",
        "w " * 3000,
        " ",
        *NULL_VALUES,
    ]
    cells = [(i, "notes", "memo", f"f{i // 5}", text) for i, text in enumerate(texts)]
    annotations = [
        (0, [(4, "Zoë Quill", "PERSON")]),
        (1, [(0, "from an older text", "PERSON")]),
        (2, [(10, "Port Ume", "PLACE")]),
        (2, None),
        (4, []),
        (5, []),
        (99, [None]),
    ]
    annotation_type = pa.struct(
        {"start_pos": pa.int32(), "name_text": TEXT, "name_kind": TEXT}
    )
    cell_fields = ["schema_name", "table_name", "column_name", "cell_text"]
    reviews = [(i, *review) for i, review in enumerate(annotations)]
    return {
        "text_cells": _table(cells, cell_id=LONG, **dict.fromkeys(cell_fields, TEXT)),
        "name_reviews": _table(
            reviews,
            review_id=LONG,
            cell_id=LONG,
            marked_names=pa.list_(annotation_type),
        ),
    }


def _make_warehouse_tables(rng):
    doubles = [0.0, -0.0, float("nan"), 1.0, 1e300, None]
    tables = {}
    for table_index, name in enumerate(
        "region nation customer supplier part orders lineitem".split()
    ):
        words = rng.choice([["NA", "ab"], ["", "1", "é", None], [None]])
        rows = [
            (
                i,
                rng.choice([1, 2, None]),
                rng.choice(doubles),
                rng.choice(words),
                _random_timestamp(rng),
            )
            for i in range(2 * table_index)
        ]
        tables[name] = _table(
            rows, key=LONG, small=pa.int32(), value=pa.float64(), word=TEXT, at=MOMENT
        )
    return tables
