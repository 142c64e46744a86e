"""Jobs over stored model scores: slots, top class, labels, risk, versions and drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldscan.operators.scores import with_label, with_top_class
from fieldscan.sources.tables import Tables
from fieldscan.plans.views import with_views

OLD_VERSION = "rf-2026.07.1"
NEW_VERSION = "rf-2026.09.2"


def scored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_top_class(Tables(spark, data_dir).model_scores)


def probability_align(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored score's probabilities placed in the 19 class slots, zero elsewhere."""
    return scored_rows(spark, data_dir).select("score_id", "report_id", "aligned")


def top_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored score's most probable class (first on a tie) and its probability."""
    return scored_rows(spark, data_dir).select("score_id", "probability", "class_id")


def label_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disease name of each stored score's top class, or ``Class_<id>``."""
    df = scored_rows(spark, data_dir).filter(F.col("class_id").isNotNull()).select("score_id", "class_id")
    return with_label(df, Tables(spark, data_dir).disease_classes).select("score_id", "class_id", "predicted_disease")


def risk_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk band of each stored score's top probability."""
    return scored_rows(spark, data_dir).select("score_id", "probability", "risk_level")


def class_remap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard prediction of each valid score: dense position of the top entry and its class id."""
    df = Tables(spark, data_dir).model_scores.filter(
        F.expr("probs IS NOT NULL AND size(probs) = size(classes) AND NOT exists(probs, x -> isnan(x))")
    )
    df = df.withColumn("dense_index", F.expr("CAST(array_position(probs, array_max(probs)) - 1 AS INT)"))
    return df.select("score_id", "dense_index", F.expr("get(classes, dense_index)").alias("class_id"))


def model_version_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model version: rows, reports, usable scores, mean confidence and risk mix."""
    df = scored_rows(spark, data_dir)
    valid = F.col("probability").isNotNull()
    agg = df.groupBy("model_version").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("report_id").alias("reports"),
        F.count_if(valid).alias("valid_rows"),
        F.avg("probability").alias("mean_probability"),
        F.count_if(valid & (F.col("risk_level") == "Low")).alias("low"),
        F.count_if(valid & (F.col("risk_level") == "Medium")).alias("medium"),
        F.count_if(valid & (F.col("risk_level") == "High")).alias("high"),
    )
    return agg


def risk_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How re-scoring with the newer model moved reports between risk bands."""
    df = scored_rows(spark, data_dir).filter(F.col("model_version").isin(OLD_VERSION, NEW_VERSION))
    order = F.struct("scored_at", "score_id")
    per_report = df.groupBy("report_id").agg(
        F.max_by(F.when(F.col("model_version") == OLD_VERSION, F.col("risk_level")), F.when(F.col("model_version") == OLD_VERSION, order)).alias("old_risk"),
        F.max_by(F.when(F.col("model_version") == NEW_VERSION, F.col("risk_level")), F.when(F.col("model_version") == NEW_VERSION, order)).alias("new_risk"),
        F.count_if(F.col("model_version") == OLD_VERSION).alias("_old"),
        F.count_if(F.col("model_version") == NEW_VERSION).alias("_new"),
    )
    both = per_report.filter((F.col("_old") > 0) & (F.col("_new") > 0))
    return both.groupBy("old_risk", "new_risk").agg(F.count(F.lit(1)).alias("reports"))


def approx_probability_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of top-class probability per model version."""
    df = scored_rows(spark, data_dir).filter(F.col("probability").isNotNull())
    q = df.groupBy("model_version").agg(F.percentile_approx("probability", [0.5, 0.9], 10000).alias("q"))
    return q.select("model_version", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def reviewed_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of reviewed reports, one per report and model version, with the ``disease`` an agronomist found.

    A version's newest score of a report counts; when it is unusable, the report is left out
    for that version.
    """
    tables = Tables(spark, data_dir)
    reviews = tables.labelled_reports.where("disease IS NOT NULL").dropDuplicates(["report_id"]).select("report_id", "disease")
    row = F.struct("probability", "class_id", "risk_level")
    newest = (
        scored_rows(spark, data_dir)
        .groupBy("report_id", "model_version")
        .agg(F.max_by(row, F.struct("scored_at", "score_id")).alias("s"))
        .select("report_id", "model_version", "s.*")
        .where("probability IS NOT NULL")
    )
    return with_label(newest.join(reviews, "report_id"), tables.disease_classes)


def score_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each risk band of each model version names the disease that an agronomist found."""
    return (
        reviewed_scores(spark, data_dir)
        .groupBy("model_version", "risk_level")
        .agg(
            F.count(F.lit(1)).alias("reviewed"),
            F.count_if(F.col("predicted_disease") == F.col("disease")).alias("correct"),
            F.avg("probability").alias("mean_probability"),
        )
        .select("model_version", "risk_level", "reviewed", "correct", (F.col("correct") / F.col("reviewed")).alias("accuracy"), "mean_probability")
    )


# Reference SQL (DuckDB) stating what each job returns; tests compare the jobs with it.
SCORE_REVIEW_SQL = with_views(
    """SELECT model_version, risk_level, count(*) AS reviewed, count(*) FILTER (WHERE named = disease) AS correct,
  count(*) FILTER (WHERE named = disease) / count(*) AS accuracy, avg(probability) AS mean_probability
FROM (
  SELECT s.*, coalesce(c.disease, 'Class_' || CAST(s.class_id AS VARCHAR)) AS named, l.disease
  FROM (SELECT *, row_number() OVER (PARTITION BY report_id, model_version ORDER BY scored_at DESC, score_id DESC) AS rn FROM scores) s
  JOIN (SELECT DISTINCT report_id, disease FROM labelled_reports WHERE disease IS NOT NULL) l ON l.report_id = s.report_id
  LEFT JOIN classes c ON c.class_id = s.class_id
  WHERE s.rn = 1 AND s.probability IS NOT NULL) x
GROUP BY ALL""",
    "scores",
    "classes",
)
PROBABILITY_ALIGN_SQL = with_views("SELECT score_id, report_id, aligned FROM scores", "scores")
TOP_CLASS_SQL = with_views("SELECT score_id, probability, class_id FROM scores", "scores")
LABEL_DECODE_SQL = with_views(
    "SELECT s.score_id, s.class_id, coalesce(c.disease, 'Class_' || CAST(s.class_id AS VARCHAR)) AS predicted_disease "
    "FROM scores s LEFT JOIN classes c ON c.class_id = s.class_id WHERE s.class_id IS NOT NULL",
    "scores",
    "classes",
)
RISK_LEVEL_SQL = with_views("SELECT score_id, probability, risk_level FROM scores", "scores")
CLASS_REMAP_SQL = with_views(
    "SELECT score_id, CAST(list_position(probs, list_max(probs)) - 1 AS INTEGER) AS dense_index, "
    "classes[list_position(probs, list_max(probs))] AS class_id FROM scores WHERE valid",
    "scores",
)
MODEL_VERSION_DRIFT_SQL = with_views(
    "SELECT model_version, count(*) AS rows, count(DISTINCT report_id) AS reports, count(probability) AS valid_rows, "
    "avg(probability) AS mean_probability, count(*) FILTER (WHERE risk_level = 'Low' AND probability IS NOT NULL) AS low, "
    "count(*) FILTER (WHERE risk_level = 'Medium' AND probability IS NOT NULL) AS medium, "
    "count(*) FILTER (WHERE risk_level = 'High' AND probability IS NOT NULL) AS high FROM scores GROUP BY model_version",
    "scores",
)
RISK_TRANSITIONS_SQL = with_views(
    f"""SELECT o.risk_level AS old_risk, n.risk_level AS new_risk, count(*) AS reports FROM
  (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY report_id ORDER BY scored_at DESC, score_id DESC) AS rn
     FROM scores WHERE model_version = '{OLD_VERSION}') x WHERE rn = 1) o
  JOIN (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY report_id ORDER BY scored_at DESC, score_id DESC) AS rn
     FROM scores WHERE model_version = '{NEW_VERSION}') y WHERE rn = 1) n ON n.report_id = o.report_id
GROUP BY ALL""",
    "scores",
)
