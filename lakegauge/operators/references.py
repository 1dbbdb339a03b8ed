"""Extract foreign key values and resolve child records to their parent records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakegauge.lake import COLUMN_KEY, Lake
from lakegauge.operators.foreign_keys import CHILD, PARENT

RECORD_KEY = ["file_id", "row_no"]


def extract_link_cells(lake: Lake, links: DataFrame, side: list[str]) -> DataFrame:
    """Return each non-null `value` on one side of the links, with its `record` and `key`.

    `side` is `CHILD` or `PARENT`, and `key` identifies the parent column. Cells are not shuffled.
    """
    columns = links.select(*side, F.struct(*PARENT)).toDF(*COLUMN_KEY, "key").distinct()
    cells = lake.cells_of(columns).dropna(subset="value")
    record = F.struct(*RECORD_KEY).alias("record")
    return cells.select(*lake.placement.columns, "key", "value", record, *COLUMN_KEY)


def references(lake: Lake, links: DataFrame) -> DataFrame:
    """Resolve each child `record` and `COLUMN_KEY` to its parent `key` and `target` record.

    If a parent column violates uniqueness, the first record with the matching value is used.
    """
    partitioning = lake.placement
    parents = extract_link_cells(lake, links, PARENT).groupBy(
        *partitioning.columns, "key", "value"
    )
    parents = partitioning.store(
        parents.agg(F.min("record").alias("target")), "parents"
    )
    children = extract_link_cells(lake, links, CHILD)
    return partitioning.join(children, parents, ["key", "value"], ["record"]).drop(
        "value"
    )
