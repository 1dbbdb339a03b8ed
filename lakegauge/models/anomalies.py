"""Score each file by how much it deviates from the other files in its table.

Metrics cover a file's size and header and, for each column, its nulls, formats and value range.
Baselines are learned per table from the median and quartiles of each metric, which are robust to
outliers. The fewer files a table has, the more its baselines shrink toward lake-wide statistics.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakegauge.functions.numbers import share
from lakegauge.functions.values import parse_number, is_finite
from lakegauge.lake import COLUMN_KEY, FILE_COLUMN_KEY, TABLE_KEY, Lake, explode_columns
from lakegauge.toolkit.joins import join_lookup
from lakegauge.toolkit.scratch import materialize

ASPECTS = ("size", "nulls", "format", "range", "header")
METRIC_KEY = [*COLUMN_KEY, "measure"]
ANOMALY_THRESHOLD = 6.0

# Value formats. Each metric is the fraction of a column's values in a file that match the pattern.
FORMAT_PATTERNS = {
    "iso_date_share": r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "letter_share": r"\p{L}",
    "padded_share": r"\A\s|\s\z",
}

_FILE_LEVEL_COLUMN = ""
_IQR_PER_SIGMA = 1.349


def compute_file_metrics(lake: Lake) -> DataFrame:
    """Return one row per file and `METRIC_KEY` with its `aspect`, `observed` value and `tolerance`.

    The tolerance is the smallest meaningful deviation. It prevents inflated scores in tables of
    near-identical files, and it widens for metrics computed from few rows.

    A table's typical columns are those present in most of its files. A typical column missing from
    a file is treated as all null, and any extra columns count toward the file's `unknown_share`.
    """
    value, number = F.col("value"), F.col("number")
    signed_log = F.when(is_finite(number), F.signum(number) * F.log1p(F.abs(number)))
    column_stats = (
        lake.file_values()
        .withColumn("number", parse_number(value))
        .groupBy(*FILE_COLUMN_KEY)
        .agg(
            F.count("*").alias("values"),
            F.count(signed_log).alias("numbers"),
            *(
                F.avg(value.rlike(pattern).cast("int")).alias(name)
                for name, pattern in FORMAT_PATTERNS.items()
            ),
            F.log(F.avg(F.length(value))).alias("log_length"),
            F.round(F.avg(signed_log), 9).alias("log_typical"),
            F.min(signed_log).alias("log_least"),
            F.max(signed_log).alias("log_greatest"),
        )
    )
    record_count = F.col("record_count")
    value_count = F.col("values")
    number_count = F.col("numbers")
    column_metrics = F.array(
        _metric_struct(
            "nulls",
            "null_share",
            1 - F.zeroifnull(value_count) / record_count,
            0.03,
            record_count,
        ),
        _metric_struct(
            "format", "number_share", number_count / value_count, 0.03, value_count
        ),
        *(
            _metric_struct("format", name, F.col(name), 0.03, value_count)
            for name in FORMAT_PATTERNS
        ),
        _metric_struct("format", "log_length", F.col("log_length"), 0.15, value_count),
        *(
            _metric_struct(
                "range",
                name,
                F.when(2 * number_count > value_count, F.col(name)),
                min_tolerance,
                number_count,
            )
            for name, min_tolerance in (
                ("log_typical", 0.3),
                ("log_least", 1.5),
                ("log_greatest", 1.0),
            )
        ),
    )
    typical_names = F.coalesce("usual_names", F.array())
    unknown_share = share(
        F.size(F.array_except("column_names", typical_names)), "column_count"
    )
    file_metrics = F.array(
        _metric_struct("size", "log_records", F.log1p(record_count), 0.3),
        _metric_struct("header", "unknown_share", unknown_share, 0.05),
    )
    files = join_lookup(
        lake.sized_files(), _typical_column_names(lake), TABLE_KEY, ["file_id"], "left"
    )
    files = materialize(files, "files")
    non_empty_files = files.filter(record_count > 0)
    missing_columns = non_empty_files.withColumn(
        "column_name", F.explode(F.array_except(typical_names, "column_names"))
    )
    return (
        explode_columns(non_empty_files)
        .join(column_stats, FILE_COLUMN_KEY, "left")
        .unionByName(missing_columns, allowMissingColumns=True)
        .select("file_id", *COLUMN_KEY, F.inline(column_metrics))
        .union(
            files.select(
                "file_id", *TABLE_KEY, F.lit(_FILE_LEVEL_COLUMN), F.inline(file_metrics)
            )
        )
        .filter(F.col("observed").isNotNull())
    )


def fit_baselines(metrics: DataFrame) -> DataFrame:
    """Compute each metric's baseline: its `typical` value, `spread` and `pooled_share`.

    A table's own statistics are blended with the mean and standard deviation of the same metric
    across all files and columns in the lake. The weight of these pooled statistics, `pooled_share`,
    is 1 for a single file and decays quickly as the file count grows.
    """
    q1, median, q3 = (F.col("quartiles")[i] for i in range(3))
    # Use the narrower half of the IQR so that one outlier among three files cannot widen the spread.
    spread = 2 * F.least(median - q1, q3 - median) / _IQR_PER_SIGMA
    pooled_stats = metrics.groupBy("measure").agg(
        F.round(F.avg("observed"), 9).alias("mean"),
        F.round(F.stddev_pop("observed"), 9).alias("deviation"),
    )
    pooled_share = F.pow(0.5, F.pow(F.col("files") - 1, 2))
    return (
        metrics.groupBy(*METRIC_KEY)
        .agg(
            F.count("*").alias("files"),
            F.percentile_approx("observed", [0.25, 0.5, 0.75]).alias("quartiles"),
        )
        .join(F.broadcast(pooled_stats), "measure")
        .select(
            *METRIC_KEY,
            (median + pooled_share * (F.col("mean") - median)).alias("typical"),
            (spread + pooled_share * (F.col("deviation") - spread)).alias("spread"),
            pooled_share.alias("pooled_share"),
        )
    )


def score_files(
    lake: Lake,
    metrics: DataFrame,
    baselines: DataFrame,
    threshold: float = ANOMALY_THRESHOLD,
) -> DataFrame:
    """Return one row per file with a score per aspect and the metric that deviates most.

    Scores are robust z-scores: the distance from the typical value in robust standard deviations.
    """
    score = F.abs(F.col("observed") - F.col("typical")) / F.hypot("spread", "tolerance")
    worst_metric = F.max(
        F.struct("score", "measure", "column_name", "observed", "typical")
    )
    scores = (
        join_lookup(metrics, baselines, METRIC_KEY, ["file_id"])
        .withColumn("score", F.round(score, 6))
        .groupBy("file_id")
        .agg(
            worst_metric.alias("worst"),
            *(
                F.max(F.when(F.col("aspect") == aspect, F.col("score"))).alias(aspect)
                for aspect in ASPECTS
            ),
        )
    )
    anomaly_score = F.zeroifnull("worst.score")
    return lake.files.join(scores, "file_id", "left").select(
        "file_id",
        *TABLE_KEY,
        "file_name",
        *(F.zeroifnull(aspect).alias(f"{aspect}_score") for aspect in ASPECTS),
        anomaly_score.alias("anomaly_score"),
        (anomaly_score >= threshold).alias("is_anomaly"),
        F.col("worst.measure").alias("worst_measure"),
        F.nullif("worst.column_name", F.lit(_FILE_LEVEL_COLUMN)).alias("worst_column"),
        F.col("worst.observed").alias("observed_value"),
        F.col("worst.typical").alias("typical_value"),
    )


def _typical_column_names(lake: Lake) -> DataFrame:
    """Collect the columns present in most of each table's files as `usual_names`.

    The list is bounded by twice the average number of columns per file.
    """
    file_counts = lake.files.groupBy(*TABLE_KEY).agg(F.count("*").alias("files"))
    column_counts = (
        lake.file_columns().groupBy(*COLUMN_KEY).count().join(file_counts, TABLE_KEY)
    )
    typical_columns = column_counts.filter(2 * F.col("count") > F.col("files")).groupBy(
        *TABLE_KEY
    )
    return materialize(
        typical_columns.agg(F.collect_list("column_name").alias("usual_names")),
        "headers",
    )


def _metric_struct(
    aspect: str,
    name: str,
    observed: Column,
    min_tolerance: float,
    sample_size: Column | None = None,
) -> Column:
    tolerance = (
        F.lit(min_tolerance)
        if sample_size is None
        else min_tolerance + F.try_divide(F.lit(0.5), F.sqrt(sample_size))
    )
    return F.struct(
        F.lit(aspect).alias("aspect"),
        F.lit(name).alias("measure"),
        observed.alias("observed"),
        tolerance.alias("tolerance"),
    )
