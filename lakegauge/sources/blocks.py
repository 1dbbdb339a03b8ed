"""Split large CSV files into record-aligned blocks so that one file can be read in parallel.

A newline may be inside a quoted field, which a split cannot detect in isolation. However, a line
starts in one of only two states: quoted or unquoted. Each split therefore reports its end state
for both start states, and a window function over these small summaries resolves the actual
state.
"""

from functools import partial

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lakegauge.functions.csv_text import UTF_8
from lakegauge.lake import collect_sorted_list
from lakegauge.sources.tasks import probe_quotes
from lakegauge.sources.tree import FileTree
from lakegauge.toolkit.scratch import materialize

_PROBE_SCHEMA = (
    "line_start long, start_if_quoted long, opens boolean, stays_open boolean"
)


def compute_block_ranges(
    tree: FileTree, files_df: DataFrame, encoding: str, block_bytes: int, tasks: int
) -> DataFrame:
    """Split each file into record-aligned byte ranges (`start`, `end`) of about `block_bytes`.

    A file with an unclosed quote cannot be aligned to records. It is split on line boundaries
    instead, which keeps its blocks small and still lets the reader detect the unclosed quote.
    """
    return _align_to_record_boundaries(
        _probe_splits(tree, files_df, encoding, block_bytes, tasks, _PROBE_SCHEMA)
    )


def fetch_record_blocks(
    tree: FileTree, files_df: DataFrame, encoding: str, block_bytes: int, tasks: int
) -> DataFrame:
    """Return the blocks of `compute_block_ranges` with their `content` or `problem`.

    Files are read only once: each split retains its probed lines, and blocks are built from them.
    """
    result_schema = f"{_PROBE_SCHEMA}, content binary, problem string"
    splits_df = materialize(
        _probe_splits(tree, files_df, encoding, block_bytes, tasks, result_schema),
        "pieces",
    )
    start = F.col("start")
    end = F.col("end")
    line_start = F.zeroifnull("line_start")
    last_byte_offset = F.greatest(end - 1, start)
    offsets = F.sequence(
        start - start % block_bytes, last_byte_offset, F.lit(block_bytes)
    )
    skipped_bytes = F.greatest(start - line_start, F.lit(0))
    fragment = F.substring(
        "content", skipped_bytes + 1, end - line_start - skipped_bytes
    )
    content = F.aggregate(
        collect_sorted_list(fragment, "offset"),
        F.lit(b""),
        lambda acc, x: F.concat(acc, x),
    )
    return (
        _align_to_record_boundaries(splits_df)
        .withColumn("offset", F.explode(offsets))
        .join(splits_df, ["file_path", "offset"])
        .groupBy("file_path", "start", "end")
        .agg(content.alias("content"), F.min("problem").alias("problem"))
    )


def _probe_splits(
    tree: FileTree,
    files_df: DataFrame,
    encoding: str,
    block_bytes: int,
    tasks: int,
    result_schema: str,
) -> DataFrame:
    offsets = F.sequence(F.lit(0), F.col("size_bytes") - 1, F.lit(block_bytes))
    splits_df = files_df.select(
        "file_path", "size_bytes", F.explode(offsets).alias("offset")
    )
    probe = partial(probe_quotes, length=block_bytes, skips_mark=encoding == UTF_8)
    return tree.map(
        splits_df.repartition(tasks, "file_path", "offset"), probe, result_schema
    )


def _align_to_record_boundaries(splits_df: DataFrame) -> DataFrame:
    offset_window = Window.partitionBy("file_path").orderBy("offset")
    file_window = offset_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    starts_quoted = F.lag("ends_quoted", 1, False).over(offset_window)
    start = (
        F.when(F.col("offset") == 0, 0)
        .when(
            starts_quoted & ~F.last("ends_quoted").over(file_window),
            F.col("start_if_quoted"),
        )
        .otherwise(F.col("line_start"))
    )
    end = F.coalesce(F.lead("start").over(offset_window), "size_bytes")
    return (
        _with_quote_state(splits_df, offset_window)
        .withColumn("start", start)
        .filter(F.col("start").isNotNull())
        .select("file_path", "start", end.alias("end"))
    )


def _with_quote_state(splits_df: DataFrame, offset_window: WindowSpec) -> DataFrame:
    """Add `ends_quoted`, which indicates whether each split ends inside a quoted field.

    A split either resets the quote state to a fixed value, preserves it, or toggles it. The state
    is therefore that of the last resetting split, inverted once per subsequent toggling split.
    """
    opens = F.col("opens")
    stays_open = F.col("stays_open")
    toggle_counts_df = splits_df.withColumn(
        "flips", F.count_if(opens & ~stays_open).over(offset_window)
    )
    reset_baseline = F.when(opens == stays_open, opens.cast("int") - F.col("flips"))
    parity = F.zeroifnull(
        F.last(reset_baseline, ignorenulls=True).over(offset_window)
    ) + F.col("flips")
    return toggle_counts_df.withColumn("ends_quoted", parity % 2 == 1)
