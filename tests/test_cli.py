"""End-to-end CLI tests on a directory of CSV files."""

import json

import pytest

from lakegauge.cli import SECRET_VARIABLE, main
from tests.helpers import assert_same_rows, write_tree

FILES = {
    "lake/shop/customers/a.csv": "id,tier\n1,gold\n2,gold\n",
    "lake/shop/orders/a.csv": "customer\n1\n2\n2\n",
    "manifest.csv": (
        "SCHEMA_NAME,TABLE_NAME,COLUMN_NAME,DATA_TYPE,TYPE_LENGTH\nshop,customers,tier,,3\n"
    ),
}


@pytest.fixture
def run(spark, tmp_path, capsys):
    write_tree(tmp_path, FILES)

    def run_command(command):
        main([arg.replace("~", str(tmp_path)) for arg in command.split()])
        return capsys.readouterr().out

    return run_command


def test_profile_from_json_request(run, tmp_path):
    request = {"connectionType": "LocalStorage", "filePath": f"{tmp_path}/lake"}
    write_tree(tmp_path, {"request.json": json.dumps(request)})
    assert "Wrote 3 column profiles" in run(
        "profile --request ~/request.json --output ~/out"
    )


def test_catalog_resumes_across_runs(run):
    command = "catalog ~/lake --output ~/out --files-per-batch 1 --max-batches 1"
    assert "1 files; 1 are still to do" in run(command)
    assert "2 files; 0 are still to do" in run(command)


def test_land_then_query(spark, run, tmp_path):
    run("land ~/lake --manifest ~/manifest.csv --output ~/tables")
    run("query foreign_key_candidates ~/tables --output ~/keys")
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/keys/result"),
        [("shop", "orders", "customer", "customers", "id", 3, 2, 2, 1.0)],
    )
    assert "Wrote 2 rows" in run(
        "query manifest_quarantine ~/tables --output ~/checked"
    )


def test_land_then_publish(run, monkeypatch, capsys):
    run("land ~/lake --output ~/tables")
    assert "Published 1 wide tables" in run("widen ~/tables --output ~/wide")
    monkeypatch.delenv(SECRET_VARIABLE, raising=False)
    with pytest.raises(SystemExit):
        run("mask ~/tables --output ~/masked")
    assert SECRET_VARIABLE in capsys.readouterr().err
    monkeypatch.setenv(SECRET_VARIABLE, "made up for this test")
    assert "Masked 0 columns of 5 records" in run("mask ~/tables --output ~/masked")


def test_land_then_process_data_subject_requests(run, tmp_path):
    write_tree(tmp_path, {"subjects.txt": "2\n\n"})
    run("land ~/lake --output ~/tables")
    common_args = "~/tables --subjects ~/subjects.txt --output"
    assert "Found 3 records of 1 subjects" in run(f"access {common_args} ~/found")
    with pytest.raises(SystemExit, match="No such table to hold: shop/order"):
        run(f"erase {common_args} ~/copy --hold shop/order")
    assert "Erased 2 records; 1 had to stay" in run(
        f"erase {common_args} ~/copy --hold shop/customers"
    )


def test_invalid_connection_type_is_usage_error(run, capsys):
    with pytest.raises(SystemExit):
        run("overlap ~/lake --type ftp --output ~/out")
    assert "Invalid connection type" in capsys.readouterr().err
