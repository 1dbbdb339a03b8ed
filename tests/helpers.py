"""Test helpers for comparing results, building small inputs and collecting Spark metrics."""

import json
import math
import uuid
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
from pyspark.sql import functions as F

from lakegauge import Lake
from lakegauge.queries.registry import QUERIES
from lakegauge.sources.tables import SCHEMAS
from tests.brute_force import bounds, landed, raw, structure
from tests.brute_force.data import load

MAX_CONCURRENT_QUERIES = 4
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
NO_BROADCAST_CONF = {"spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}


def collect_rows(df):
    """Collect rows as tuples, parsing `*_doc` columns as JSON to ignore escaping differences."""
    parsers = [
        json.loads if name.endswith("_doc") else lambda cell: cell
        for name in df.columns
    ]
    return [
        tuple(f(cell) for f, cell in zip(parsers, row, strict=True))
        for row in df.collect()
    ]


def assert_same_rows(df, expected):
    """Assert that the rows match in any order, using a relative tolerance for doubles."""
    actual, expected = (
        sorted(map(_plain, rows), key=_sort_key)
        for rows in (collect_rows(df), expected)
    )
    mismatches = [
        pair for pair in zip(actual, expected, strict=False) if not _rows_match(*pair)
    ]
    assert (len(actual), mismatches[:3]) == (len(expected), [])


def assert_query_correct(name, df, data_dir):
    """Check the result of the query `name` against its brute-force version or its error bounds."""
    if _is_defined_in(bounds, name):
        return getattr(bounds, name)(load(data_dir), df.collect())
    (module,) = (
        module for module in (landed, raw, structure) if _is_defined_in(module, name)
    )
    return assert_same_rows(df, getattr(module, name)(load(data_dir)))


def assert_queries_correct(spark, names, data_dir):
    """Run and check registered queries concurrently, since small queries are latency-bound."""
    with ThreadPoolExecutor(MAX_CONCURRENT_QUERIES) as pool:
        list(
            pool.map(
                lambda name: assert_query_correct(
                    name, QUERIES[name](spark, data_dir), data_dir
                ),
                names,
            )
        )


def assert_matches_duckdb(df, sql, data_dir):
    """Assert that column names and rows match DuckDB's result for `sql` over `data_dir`."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        expected = connection.execute(sql)
        assert df.columns == [column[0] for column in expected.description]
        assert_same_rows(df, expected.fetchall())


def create_test_lake(spark, files):
    """Build a lake from `{"schema/table/file": [header, record, ...]}`, given in arrival order."""
    headers, records = [], []
    for file_id, (path, (header, *rows)) in enumerate(files.items(), 1):
        headers.append(
            (
                file_id,
                *path.split("/"),
                header,
                datetime(2024, 1, 1) + timedelta(file_id),
            )
        )
        for row_no, row in enumerate(rows, 1):
            records.append(
                (file_id, row_no, [cell if cell is None else str(cell) for cell in row])
            )
    return Lake.landed(
        spark.createDataFrame(headers, SCHEMAS["landed_files"]),
        spark.createDataFrame(records, SCHEMAS["landed_rows"]),
    )


def write_tree(root, files):
    """Write `{relative path: text or bytes}` under `root` and return the root as a string."""
    Path(root).mkdir(parents=True, exist_ok=True)
    for path, content in files.items():
        target = Path(root, path)
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(content.encode() if isinstance(content, str) else content)
    return str(root)


def read_text(output_dir):
    """Concatenate the part files of a text output in filename order."""
    return "".join(
        part.read_bytes().decode() for part in sorted(Path(output_dir).glob("part-*"))
    )


def read_documents(output_dir):
    """Read the documents from a JSON Lines output directory."""
    return [json.loads(line) for line in read_text(output_dir).split("\n") if line]


def assert_same_documents(output_dir, expected):
    """Assert that the JSON documents match, ignoring document order but not key order."""
    assert sorted(map(json.dumps, read_documents(output_dir))) == sorted(
        map(json.dumps, expected)
    )


def largest_partition_fraction(df):
    """Return the fraction of rows in the largest partition."""
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def get_job_ids(spark, action):
    """Call `action` and return the IDs of the Spark jobs it triggers."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, "measured")
    action()
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return sc.statusTracker().getJobIdsForGroup(job_group)


def get_stage_metrics(spark, job_ids):
    """Return the metrics for the last attempt of each stage in the given jobs."""
    sc = spark.sparkContext
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, job_ids)
    stages = {
        stage for job in jobs for stage in job.stageIds if tracker.getStageInfo(stage)
    }
    return [status_store.lastStageAttempt(stage) for stage in stages]


def count_shuffled_rows(spark, action):
    """Call `action` and return the total shuffle records written by its jobs."""
    return sum(
        stage.shuffleWriteRecords()
        for stage in get_stage_metrics(spark, get_job_ids(spark, action))
    )


@contextmanager
def settings(spark, changed):
    """Temporarily override the Spark session configuration."""
    original_conf = {key: spark.conf.get(key) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def _is_defined_in(module, name):
    return getattr(getattr(module, name, None), "__module__", None) == module.__name__


def _plain(value):
    if isinstance(value, dict):
        return json.dumps(value)
    return tuple(map(_plain, value)) if isinstance(value, list | tuple) else value


def _sort_key(row):
    return [str(cell) for cell in row if not isinstance(cell, float)], str(row)


def _rows_match(row, other):
    return len(row) == len(other) and all(
        math.isclose(a, b, rel_tol=1e-9) if {type(a), type(b)} == {float} else a == b
        for a, b in zip(row, other, strict=True)
    )
