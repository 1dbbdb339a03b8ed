"""Machine learning queries trained on lake data and data steward reviews."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from lakegauge.models import anomalies, clusters, link_model
from lakegauge.sinks.documents import write_json_rows
from lakegauge.sources.tables import read_landed_lake, read_table
from lakegauge.toolkit.scratch import materialize, resolve_output_folder, store


def link_classifier(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Train on `link_reviews` and score links. See `<output>/model` and `<output>/quality`."""
    output = resolve_output_folder(spark, output)
    reviews = read_table(spark, folder, "link_reviews")
    pairs = materialize(
        link_model.examples(read_landed_lake(spark, folder), reviews), "examples"
    )
    link_model.train(pairs).save(f"{output}/model")
    predictions = link_model.predict(PipelineModel.load(f"{output}/model"), pairs)
    write_json_rows(link_model.evaluate(predictions), f"{output}/quality")
    return predictions


def column_clusters(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Cluster columns by profile and write the centroids and sizes to `<output>/clusters`."""
    clustered = clusters.cluster_columns(read_landed_lake(spark, folder))
    path = f"{resolve_output_folder(spark, output)}/clusters"
    write_json_rows(clusters.describe_clusters(clustered), path)
    return clustered


def file_anomaly_scores(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Compute file anomaly scores against per-table baselines saved to `<output>/norms`."""
    lake = read_landed_lake(spark, folder)
    metrics = materialize(anomalies.compute_file_metrics(lake), "measures")
    baselines = store(
        anomalies.fit_baselines(metrics),
        f"{resolve_output_folder(spark, output)}/norms",
    )
    return anomalies.score_files(lake, metrics, baselines)
