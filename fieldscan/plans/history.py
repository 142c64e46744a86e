"""What each farmer was told and when: the spans of time in which a report's stored diagnosis stayed the same."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldscan.functions import scores as S
from fieldscan.functions.sql import lit
from fieldscan.operators.scores import with_label, with_top_class
from fieldscan.plans.common import routed_reports
from fieldscan.plans.views import with_views
from fieldscan.session import checkpoint_dir, materialize, store_dir
from fieldscan.sources import versions
from fieldscan.sources.tables import Tables

TOLD = ["predicted_disease", "probability", "risk_level", "model_version"]


def diagnosis_spans(reports: DataFrame, scores: DataFrame) -> DataFrame:
    """Spans of equal diagnoses per report: ``id``, ``valid_from``, ``valid_to`` and the columns of TOLD.

    ``reports`` holds ``report_id`` once with ``received_at``; ``scores`` the valid scores with
    ``scored_at``, ``score_id`` and TOLD.  A report begins without a model's diagnosis.  A score
    holds from its time on, or from the report's arrival if that is later.  Of scores that take
    effect at one moment the last counts, and one that changes nothing starts no span.
    """
    first = F.struct(
        F.lit(S.NO_MODEL_DISEASE).alias("predicted_disease"),
        F.lit(0.0).alias("probability"),
        F.lit(S.UNKNOWN_RISK).alias("risk_level"),
        F.lit(None).cast("string").alias("model_version"),
    )
    start = reports.select("report_id", F.col("received_at").alias("valid_from"), F.lit(None).cast("timestamp").alias("scored_at"), F.lit(None).cast("long").alias("score_id"), first.alias("told"))
    scored = scores.join(reports, "report_id").select(
        "report_id", F.greatest("scored_at", "received_at").alias("valid_from"), "scored_at", "score_id", F.struct(*TOLD).alias("told")
    )
    # A missing score comes before every other, so the beginning yields to a score at the same moment.
    latest = start.union(scored).groupBy("report_id", "valid_from").agg(F.max_by("told", F.struct("scored_at", "score_id")).alias("told"))
    order = Window.partitionBy("report_id").orderBy("valid_from")
    before = latest.withColumns({"before": F.lag("told").over(order), "nth": F.row_number().over(order)})
    changed = before.where((F.col("nth") == 1) | ~F.col("told").eqNullSafe(F.col("before")))
    return changed.select(F.col("report_id").alias("id"), "valid_from", F.lead("valid_from").over(order).alias("valid_to"), "told.*")


def diagnosis_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history of all supported reports and publish it where it differs from the stored one."""
    checkpoint_dir(spark)
    tables = Tables(spark, data_dir)
    reports = routed_reports(spark, data_dir, ["report_id", "received_at"]).where("is_supported").select("report_id", "received_at")
    scores = with_label(with_top_class(tables.model_scores).where("valid"), tables.disease_classes)
    spans = materialize(diagnosis_spans(materialize(reports, "history_reports"), scores), "history")
    path = store_dir(spark, data_dir, "diagnosis_history") + "/history"
    stored = versions.current_version(spark, path)

    def mark(rows: DataFrame) -> tuple:
        # Equal tables have equal counts and sums of row hashes, in any order.
        return tuple(rows.agg(F.count("*"), F.sum(F.xxhash64(*spans.columns).cast("decimal(38,0)"))).first())

    if stored is None or mark(spark.read.parquet(stored)) != mark(spans):
        stored = versions.publish(spans, path)
    return spark.read.schema(spans.schema).parquet(stored)


# Reference SQL (DuckDB) stating what the job returns; tests compare the job with it.
DIAGNOSIS_HISTORY_SQL = with_views(
    f"""sup AS (SELECT report_id, received_at FROM routed WHERE is_supported),
events AS (
  SELECT report_id, received_at AS valid_from, TIMESTAMPTZ '0001-01-01' AS scored_at, -1 AS score_id,
    {lit(S.NO_MODEL_DISEASE)} AS predicted_disease, 0.0::DOUBLE AS probability, {lit(S.UNKNOWN_RISK)} AS risk_level, NULL::VARCHAR AS model_version
  FROM sup
  UNION ALL
  SELECT s.report_id, greatest(s.scored_at, r.received_at), s.scored_at, s.score_id, coalesce(c.disease, 'Class_' || CAST(s.class_id AS VARCHAR)),
    s.probability, s.risk_level, s.model_version
  FROM scores s JOIN sup r ON r.report_id = s.report_id LEFT JOIN classes c ON c.class_id = s.class_id WHERE s.valid
),
kept AS (
  SELECT *, row_number() OVER (PARTITION BY report_id ORDER BY valid_from) AS nth,
    lag(struct_pack(a := predicted_disease, b := probability, c := risk_level, d := model_version)) OVER (PARTITION BY report_id ORDER BY valid_from) AS before
  FROM (SELECT *, row_number() OVER (PARTITION BY report_id, valid_from ORDER BY scored_at DESC, score_id DESC) AS rk FROM events) e WHERE rk = 1
)
SELECT report_id AS id, valid_from, lead(valid_from) OVER (PARTITION BY report_id ORDER BY valid_from) AS valid_to,
  predicted_disease, probability, risk_level, model_version
FROM kept WHERE nth = 1 OR before IS DISTINCT FROM struct_pack(a := predicted_disease, b := probability, c := risk_level, d := model_version)""",
    "routed",
    "scores",
    "classes",
).replace("\nsup AS (", ",\nsup AS (", 1)
