"""Tests for many crawl requests on the same directory. All requests are synthetic."""

from pathlib import Path

from pyspark.sql import functions as F

from lakegauge.plans.requests import answer_requests
from lakegauge.sources.tables import read_declarations, read_table
from tests.helpers import assert_same_rows


def test_duplicate_documents_are_stored_compactly(spark, awkward_tables, output):
    contents = [(f"shop/t{i}/f.csv", b"a,b,c,d\n1,2,3,4\n") for i in range(30)]
    files = spark.createDataFrame(contents, "file_path string, file_bytes binary")
    param_names = read_table(spark, awkward_tables, "crawl_requests").columns[1:]
    params = dict.fromkeys(param_names) | {
        "connection_type": "LocalStorage",
        "file_path": "shop",
    }
    fields = {name: F.lit(value).cast("string") for name, value in params.items()}
    requests = spark.range(200).toDF("request_id").withColumns(fields)
    answer_requests(requests, files, read_declarations(spark, awkward_tables), output)

    written = spark.read.json(f"{output}/documents").select(
        "request_id", "document.table_name"
    )
    assert_same_rows(
        written, [(request_id, f"t{i}") for request_id in range(200) for i in range(30)]
    )
    assert (
        sum(part.stat().st_size for part in Path(output).glob("documents/part-*"))
        < 6000 * 50
    )
