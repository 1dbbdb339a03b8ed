"""Uniform, deterministic table sampling and sample-based profiling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakegauge.functions.values import is_number
from lakegauge.lake import COLUMN_KEY, COLUMN_HASH_KEY, TABLE_KEY, Lake
from lakegauge.toolkit.ordering import top_n_per_group
from lakegauge.toolkit.scratch import materialize


def sample_records(lake: Lake, size: int = 1000, seed: int = 0) -> DataFrame:
    """Sample up to `size` records per table, with their `file_id` and `row_no`.

    Selects the records with the lowest hash of seed, file and row, so the sample is uniform and
    independent of partitioning. Only hashes below a threshold are ranked. About `2 * size + 100`
    records pass this prefilter; the probability that fewer than `size` pass is below 1 in 10^21.
    """
    thresholds = lake.tables().select(
        *TABLE_KEY, F.try_divide(F.lit(2 * size + 100), "record_count").alias("bound")
    )
    file_thresholds = materialize(
        lake.files.select("file_id", *TABLE_KEY).join(thresholds, TABLE_KEY), "bounds"
    )
    normalized_hash = F.xxhash64(F.lit(seed), "file_id", "row_no") / 2.0**64 + 0.5
    candidates = (
        lake.records_with(file_thresholds)
        .withColumn("lot", normalized_hash)
        .filter("lot <= bound")
    )
    sample = top_n_per_group(
        candidates, TABLE_KEY, ["lot", "file_id", "row_no"], size, "draw_no"
    )
    return sample.select(*TABLE_KEY, "file_id", "row_no", "field_values")


def profile_sample(lake: Lake, sample: DataFrame) -> DataFrame:
    """Estimate each column's fraction of null and numeric values from a sample of records."""
    sample_sizes = sample.groupBy(*TABLE_KEY).agg(F.count("*").alias("sample_rows"))
    counts = (
        lake.with_records(sample)
        .values()
        .groupBy(*COLUMN_HASH_KEY)
        .agg(
            F.count("*").alias("present"),
            F.count_if(is_number(F.col("value"))).alias("numbers"),
        )
    )
    sample_rows = F.col("sample_rows")
    return (
        lake.named(counts, "left")
        .join(lake.tables().join(sample_sizes, TABLE_KEY), TABLE_KEY)
        .select(
            *COLUMN_KEY,
            "record_count",
            sample_rows,
            ((sample_rows - F.zeroifnull("present")) / sample_rows).alias("null_share"),
            (F.zeroifnull("numbers") / sample_rows).alias("number_share"),
        )
    )
