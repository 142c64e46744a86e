"""Stored model scores: slot alignment, top class, label, risk and the latest score per report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldscan.functions import scores as S


def with_top_class(model_scores: DataFrame) -> DataFrame:
    """Add ``aligned`` (19 class slots), ``valid``, ``probability``, ``class_id`` and ``risk_level``."""
    out = model_scores.withColumns(
        {"aligned": F.expr(S.align_probabilities("classes", "probs")), "valid": F.expr(S.valid_probs("classes", "probs"))}
    )
    out = out.withColumns({"probability": F.expr(S.top_probability("aligned")), "class_id": F.expr(S.top_index("aligned"))})
    return out.withColumn("risk_level", F.expr(S.risk_level("probability")))


def with_label(scored: DataFrame, disease_classes: DataFrame) -> DataFrame:
    """Add ``predicted_disease``: the class's name, else ``Class_<id>``."""
    names = disease_classes.dropDuplicates(["class_id"]).select("class_id", F.col("disease").alias("_disease"))
    out = scored.join(names, on="class_id", how="left")
    return out.withColumn("predicted_disease", F.expr(S.class_label("class_id", "_disease"))).drop("_disease")


def latest_per_report(model_scores: DataFrame) -> DataFrame:
    """Each report's newest score row (greatest scored_at, then score_id), reduced before the shuffle.

    Only the derived fields travel: valid, probability, class_id, model_version, score_id.
    """
    scored = with_top_class(model_scores)
    row = F.struct("score_id", "model_version", "scored_at", "valid", "probability", "class_id")
    latest = scored.groupBy("report_id").agg(F.max_by(row, F.struct("scored_at", "score_id")).alias("s"))
    return latest.select("report_id", "s.*")


def latest_valid_per_report(model_scores: DataFrame) -> DataFrame:
    """Each report's newest score among the valid ones."""
    scored = with_top_class(model_scores).filter(F.col("valid"))
    row = F.struct("score_id", "model_version", "scored_at", "probability", "class_id")
    latest = scored.groupBy("report_id").agg(F.max_by(row, F.struct("scored_at", "score_id")).alias("s"))
    return latest.select("report_id", "s.*")
