"""Upsert of new model scores into the stored predictions table.

The predictions table is partitioned by report date.  A merge reads only the partitions
holding a report with a valid score newer than its stored one, recomputes their rows and
overwrites just those partitions (dynamic partition overwrite); other partitions are not
touched.  The result for a row is its newest valid score, which equals applying the scores
in scored_at order, so neither rerunning a merge nor merging older scores changes anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldscan.functions import scores as S
from fieldscan.functions import text as X
from fieldscan.operators import advice as A
from fieldscan.operators.scores import latest_valid_per_report, with_label
from fieldscan.plans import diagnose as D
from fieldscan.plans.views import with_views
from fieldscan.session import checkpoint_dir, materialize, store_dir
from fieldscan.sources import sinks
from fieldscan.sources.tables import Tables

MERGED_COLUMNS = ["predicted_disease", "probability", "risk_level", "llm_recommendations", "model_version"]
# Columns that only merges set.
SCORE_COLUMNS = {"model_version": "string", "scored_at": "timestamp", "score_id": "bigint"}


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    """The predictions table, with the columns that merges set (NULL where none has)."""
    stored = spark.read.option("mergeSchema", "true").parquet(path)
    return stored.withColumns({c: F.lit(None).cast(t) for c, t in SCORE_COLUMNS.items() if c not in stored.columns})


def merge_scores(
    spark: SparkSession, path: str, model_scores: DataFrame, disease_classes: DataFrame, advice_templates: DataFrame
) -> None:
    """Merge the newest valid score of each stored report into the predictions table at ``path``."""
    checkpoint_dir(spark)
    stored = read_predictions(spark, path)
    latest = with_label(latest_valid_per_report(model_scores), disease_classes).select(
        F.col("report_id").alias("_id"),
        F.col("model_version").alias("_version"),
        F.col("probability").alias("_p"),
        F.col("predicted_disease").alias("_disease"),
        F.col("scored_at").alias("_scored_at"),
        F.col("score_id").alias("_score_id"),
    )
    newer = F.expr("_id IS NOT NULL AND (score_id IS NULL OR struct(_scored_at, _score_id) > struct(scored_at, score_id))")
    hit = stored.select("id", "report_date", "scored_at", "score_id").join(latest, F.col("id") == F.col("_id")).filter(newer)
    dates = [r[0] for r in hit.select("report_date").distinct().collect()]
    if not dates:
        return
    part = stored.filter(F.col("report_date").isin(dates)).join(latest, F.col("id") == F.col("_id"), "left")
    scored = part.withColumns(
        {
            "_risk": F.expr(S.risk_level("_p")),
            "requested": F.expr(X.language_code("native_language")),
        }
    )
    scored = scored.withColumn("template_key", F.expr(S.template_key("_risk")))
    scored = A.with_template(scored, advice_templates)
    advice = F.expr(f"CASE WHEN template_key IS NOT NULL THEN {A.risk_advice('template', '_disease', 'temperature', 'humidity')} END")
    matched = F.col("_newer")
    merged = scored.withColumn("_newer", newer).withColumns(
        {
            "predicted_disease": F.when(matched, F.col("_disease")).otherwise(F.col("predicted_disease")),
            "probability": F.when(matched, F.col("_p")).otherwise(F.col("probability")),
            "risk_level": F.when(matched, F.col("_risk")).otherwise(F.col("risk_level")),
            "llm_recommendations": F.when(matched, advice).otherwise(F.col("llm_recommendations")),
            "model_version": F.when(matched, F.col("_version")).otherwise(F.col("model_version")),
            "scored_at": F.when(matched, F.col("_scored_at")).otherwise(F.col("scored_at")),
            "score_id": F.when(matched, F.col("_score_id")).otherwise(F.col("score_id")),
        }
    ).select(*stored.columns)
    # The rewritten partitions are computed from a checkpointed copy, so overwriting the
    # files they were read from is safe.
    merged = materialize(merged, "rescore_merge")
    merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("report_date").parquet(path)


def rescore_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the no-model predictions (if not stored yet), merge stored scores into them, return the table."""
    checkpoint_dir(spark)
    tables = Tables(spark, data_dir)
    path = store_dir(spark, data_dir, "rescore_merge") + "/predictions"
    diagnosed = materialize(D.diagnose_frame(tables, None), "rescore_predictions")
    sinks.predictions_sink(D.prediction_rows(diagnosed), path)
    merge_scores(spark, path, tables.model_scores, tables.disease_classes, tables.advice_templates)
    return read_predictions(spark, path).select("id", *MERGED_COLUMNS)


# Reference SQL (DuckDB) stating what the job returns; tests compare the job with it.
RESCORE_MERGE_SQL = with_views(
    """best AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY report_id ORDER BY scored_at DESC, score_id DESC) AS rk
    FROM scores WHERE valid) s WHERE rk = 1
),
m AS (
  SELECT d.report_id, d.template_key AS tk0, d.predicted_disease AS pd0, d.llm_recommendations AS lr0, d.lang_code,
    d.temperature_text, d.humidity_text, b.model_version AS mv, b.probability AS bp,
    coalesce(c.disease, 'Class_' || CAST(b.class_id AS VARCHAR)) AS bd,
    CASE WHEN isnan(b.probability) THEN 'Unknown' WHEN b.probability < 0.4 THEN 'Low' WHEN b.probability < 0.7 THEN 'Medium'
      ELSE 'High' END AS br
  FROM diag d LEFT JOIN best b ON b.report_id = d.report_id LEFT JOIN classes c ON c.class_id = b.class_id
  WHERE d.is_supported
),
m2 AS (
  SELECT m.*, coalesce(t1.template, t2.template) AS tpl_text
  FROM m LEFT JOIN tpl t1 ON t1.template_key = lower(m.br) AND t1.lang_code = m.lang_code
  LEFT JOIN tpl t2 ON t2.template_key = lower(m.br) AND t2.lang_code = 'en'
)
SELECT report_id AS id,
  CASE WHEN mv IS NULL THEN pd0 ELSE bd END AS predicted_disease,
  CASE WHEN mv IS NULL THEN 0.0 ELSE bp END AS probability,
  CASE WHEN mv IS NULL THEN 'Unknown' ELSE br END AS risk_level,
  CASE WHEN mv IS NULL THEN lr0 WHEN tpl_text IS NULL THEN NULL ELSE array_to_string(list_transform(
    range(1, len(string_split_regex(tpl_text, '\\{(disease|temperature|humidity)\\}')) + 1),
    lambda i: string_split_regex(tpl_text, '\\{(disease|temperature|humidity)\\}')[i] || coalesce(
      CASE regexp_extract_all(tpl_text, '\\{(disease|temperature|humidity)\\}', 1)[i]
        WHEN 'disease' THEN bd WHEN 'temperature' THEN temperature_text WHEN 'humidity' THEN humidity_text END, '')), '')
  END AS llm_recommendations,
  mv AS model_version
FROM m2""",
    "diag_plain",
    "scores",
    "classes",
).replace("\nbest AS (", ",\nbest AS (", 1)
