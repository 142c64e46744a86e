"""Correction of stored model probabilities by what agronomists found."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldscan.functions import scores as S
from fieldscan.operators.model import is_held_out
from fieldscan.plans.scores import reviewed_scores, scored_rows
from fieldscan.session import checkpoint_dir, materialize


def calibrate(scores: DataFrame, points: DataFrame) -> DataFrame:
    """Add ``calibrated`` to ``scores``: the share of right diagnoses at each probability, by isotonic regression.

    ``points`` has a row per judged score: ``model_version``, ``probability`` and ``correct``.
    Each version's curve never falls; it is a straight line between neighbouring probabilities
    that occur in its points, and constant beyond them.  A version without points gives null.
    """
    # Equal probabilities are one point with their number as its weight.
    merged = points.groupBy("model_version", "probability").agg(F.avg(F.col("correct").cast("double")).alias("right"), F.count("*").cast("double").alias("n"))
    merged = materialize(merged, "calibration_points")
    versions = [r.model_version for r in merged.select("model_version").distinct().collect()]
    parts = [scores.where(~F.coalesce(F.col("model_version").isin(versions), F.lit(False))).withColumn("calibrated", F.lit(None).cast("double"))]
    for version in versions:
        same = F.col("model_version") == version
        curve = IsotonicRegression(featuresCol="probability", labelCol="right", weightCol="n", predictionCol="calibrated").fit(merged.where(same))
        parts.append(curve.transform(scores.where(same)))
    return reduce(DataFrame.unionByName, parts)


def score_calibrate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrated probability and risk band of every stored score; a fifth of the reviews is kept to measure it."""
    checkpoint_dir(spark)
    reviewed = reviewed_scores(spark, data_dir).where(~is_held_out())
    points = reviewed.select("model_version", "probability", (F.col("predicted_disease") == F.col("disease")).alias("correct"))
    scores = scored_rows(spark, data_dir).where("probability IS NOT NULL").select("score_id", "model_version", "probability")
    banded = calibrate(scores, points).withColumn("_rounded", F.round("calibrated", 6))
    return banded.withColumn("risk_level", F.expr(S.risk_level("_rounded"))).drop("_rounded")
