"""Tests for publishing masked lakes and wide tables. All PII and secrets are synthetic."""

import hashlib
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from lakegauge.lake import COLUMN_KEY
from lakegauge.operators.foreign_keys import LINK, infer_foreign_keys
from lakegauge.plans.joined_tables import JoinedTables
from lakegauge.plans.masked_lake import MaskedLake
from lakegauge.sinks.editions import get_latest_version_path, new_edition
from tests.helpers import (
    NO_BROADCAST_CONF,
    assert_same_rows,
    settings,
    create_test_lake,
)

SECRET = "pepper-for-tests"


def pseudonymize(value):
    return hashlib.sha256(f"{SECRET}:{value}".encode()).hexdigest()


def test_readers_see_only_committed_versions(spark, output):
    with pytest.raises(FileNotFoundError):
        get_latest_version_path(spark, output)
    with new_edition(spark, output) as first_version:
        pass
    with pytest.raises(ZeroDivisionError), new_edition(spark, output) as failed_version:
        Path(failed_version).mkdir()
        raise ZeroDivisionError
    assert get_latest_version_path(spark, output) == first_version
    with new_edition(spark, output) as third_version:
        assert third_version != failed_version
    assert get_latest_version_path(spark, output) == third_version


def test_masking_propagates_along_and_preserves_foreign_keys(
    spark, output, monkeypatch, capsys
):
    def explain_and_write(writer, *args, **kwargs):
        writer._df.explain(extended=True)
        write_parquet(writer, *args, **kwargs)

    lake = create_test_lake(
        spark,
        {
            "s/people/f": [["id", "town"], ["Ann", "x"], ["ann ", "x"]],
            "s/calls/f": [["caller"], ["Ann"], ["ann "], ["Ann"], ["NA", "surplus"]],
            "s/bills/f": [["total", "payer"], [7, "Ann"], [7, "Ann"], [7, "ann "], [7]],
        },
    )
    links = spark.createDataFrame(infer_foreign_keys(lake).collect())
    labels = spark.createDataFrame(
        [("s", "calls", "caller", "NAME")], [*COLUMN_KEY, "pii_label"]
    )
    masked_lake = MaskedLake(spark, output)
    write_parquet = DataFrameWriter.parquet
    masked_lake.publish(lake, "an earlier secret", labels.limit(0), links.limit(0))
    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    masked_lake.publish(lake, SECRET, labels, links)
    plans = capsys.readouterr().out
    assert "sha2" in plans and SECRET not in plans

    linked_columns = [("people", "id"), ("calls", "caller"), ("bills", "payer")]
    expected = [("s", *column, "calls", "caller", "NAME") for column in linked_columns]
    assert_same_rows(masked_lake.masked_columns(), expected)
    assert_same_rows(
        masked_lake.records()
        .filter("table_name = 'calls'")
        .select("field_values", "masked_fields"),
        [*(([pseudonymize(name)], 1) for name in ("Ann", "ann ", "Ann")), ([None], 0)],
    )
    assert_same_rows(infer_foreign_keys(masked_lake.lake()), links.collect())
    with pytest.raises(ValueError, match="secret"):
        masked_lake.publish(lake, "")


def test_wide_table_is_readable_standalone_and_rerun_adds_no_duplicates(spark, output):
    lake = create_test_lake(
        spark,
        {
            "s/2024/a": [
                ["item", "shop"],
                *[["pen", "s1"]] * 1500,
                ["ink", "s2"],
                ["cap", "NA"],
            ],
            "s/2024/b": [["shop"], ["unknown"]],
            "s/shops/f": [
                ["id", "town", "best"],
                ["s1", "t1", "ink"],
                ["s2", None, "ink"],
            ],
            "s/towns/f": [["id", "name"], ["t1", "Ume"], ["t1", "a later twin"]],
            "s/planned/f": [["town"]],
        },
    )
    foreign_keys = [("2024", "shop", "shops", "id"), ("shops", "best", "2024", "item")]
    foreign_keys += [
        ("shops", "town", "towns", "id"),
        ("planned", "town", "towns", "id"),
    ]
    links = spark.createDataFrame(
        [("s", *foreign_key) for foreign_key in foreign_keys], LINK
    )
    tables = JoinedTables(spark, output)
    tables.publish(lake, links.limit(0))
    assert tables.by_route().isEmpty()
    with settings(spark, NO_BROADCAST_CONF):
        tables.publish(lake, links)

    wide_table = tables.table("s", "2024")
    assert wide_table.columns[::3] == ["item", "shop > town", "shop > town > name"]
    assert_same_rows(
        wide_table,
        [
            *[("pen", "s1", "s1", "t1", "ink", "t1", "Ume")] * 1500,
            ("ink", "s2", "s2", None, "ink", None, None),
            ("cap", *[None] * 6),
            (None, "unknown", *[None] * 5),
        ],
    )
    lineage = tables.columns().filter("table_name = '2024' AND position = 6").first()
    assert lineage[-4:] == (2, ["shop", "town"], "towns", "name")
    assert tables.table("s", "planned").isEmpty()
    with pytest.raises(KeyError):
        tables.table("s", "towns")
