"""Tests for softmax regression on packed training examples."""

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import functions as F

from lakegauge.models import softmax


def test_fit_on_packed_examples_matches_mllib_on_sparse_vectors(spark):
    row_id = F.col("id").cast("int")
    # Some terms are correlated, one is rare, and two are often equal. No example has label 1.
    terms = F.array(
        row_id % 3, row_id % 6, row_id % 7 + 10, row_id % 997 + 20, F.lit(-1)
    )
    label = F.when(F.hash(row_id) % 9 == 0, 3).otherwise(
        2 * (row_id % 6 == 1).cast("int")
    )
    examples = spark.range(3000).select(terms.alias("terms"), label.alias("label"))
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=softmax.NUM_FEATURES
    )
    expected = LogisticRegression(
        family="multinomial", maxIter=8, regParam=1e-5, standardization=False
    ).fit(hashing_tf.transform(examples))

    hashed = examples.withColumn(
        "features", F.transform("terms", lambda term: F.hash(term))
    )
    weights, bias = softmax.fit(hashed, iterations=8, ridge=1e-5)
    np.testing.assert_allclose(
        weights, expected.coefficientMatrix.toArray().T, atol=1e-6
    )
    np.testing.assert_allclose(bias, expected.interceptVector.toArray(), atol=1e-6)


def test_fit_handles_single_label_and_empty_input(spark):
    examples = (
        spark.range(5).select(F.array(F.hash("id")), F.lit(1)).toDF("features", "label")
    )
    weights, bias = softmax.fit(examples, iterations=8, ridge=1e-5)
    assert not weights.any() and bias.tolist() == [0, np.inf]
    assert softmax.fit(examples.limit(0), iterations=8, ridge=1e-5)[1].size == 0
