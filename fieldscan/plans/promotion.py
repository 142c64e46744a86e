"""Saved reports of crops that the classifier has since learned move from the backlog to the predictions.

A report is routed by the crop list in force when it arrives.  When the list grows, the backlog
is searched for crops that are now covered, their reports are diagnosed and stored with the
predictions, and a new version of the backlog without them is published.  Every step can run
again, so a stop anywhere leaves no report lost or stored twice after the next run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldscan.plans import diagnose as D
from fieldscan.plans.views import with_views
from fieldscan.schemas import UNSUPPORTED_COLUMNS
from fieldscan.session import checkpoint_dir, materialize, store_dir
from fieldscan.sources import sinks, versions
from fieldscan.sources.config import crop_lists_by_day, supported_crops
from fieldscan.sources.tables import Tables

PROMOTION_COLUMNS = ["id", "crop_type", "old_version", "report_date"]


def with_route_on_arrival(reports: DataFrame, crop_config: DataFrame) -> DataFrame:
    """Add ``is_supported`` and ``old_version`` by the crop list in force at ``received_at``."""
    last_day = reports.agg(F.max(F.to_date("received_at"))).first()[0]
    lists = crop_lists_by_day(crop_config, last_day).withColumnRenamed("version", "old_version")
    in_force = F.expr("to_date(received_at) = day AND received_at >= valid_from AND (valid_to IS NULL OR received_at < valid_to)")
    routed = reports.join(lists, in_force, "left")
    return routed.withColumn("is_supported", F.expr("coalesce(array_contains(crops, crop_type), false)")).drop("day", "valid_from", "valid_to", "crops")


def store_arrivals(diagnosed: DataFrame, target: str) -> None:
    """Store reports by their route on arrival: each in predictions or in the backlog, unless it is in either."""
    spark = diagnosed.sparkSession
    backlog = D.unsupported_rows(diagnosed).select(*UNSUPPORTED_COLUMNS)
    sinks.predictions_sink(D.prediction_rows(diagnosed), f"{target}/predictions")
    moved = sinks.read_stored(spark, f"{target}/predictions")
    if moved is not None:
        backlog = backlog.join(moved.select("id", "report_date"), ["id", "report_date"], "left_anti")
    folder = versions.current_version(spark, f"{target}/unsupported_crops")
    if folder is None:
        versions.publish(backlog, f"{target}/unsupported_crops", "report_date")
    else:
        sinks.unsupported_sink(backlog, folder)


def promote_backlog(tables: Tables, target: str, scorer: D.Scorer | None) -> int:
    """Move the backlog's reports of crops that the latest list covers to the predictions; returns their number.

    ``promotions`` under ``target`` lists them with the version of the list they arrived under.
    """
    spark = tables.spark
    backlog = spark.read.parquet(versions.current_version(spark, f"{target}/unsupported_crops"))
    crops = supported_crops(tables.crop_config)
    due = backlog.join(crops, F.col("extracted_crop_type") == F.col("crop"), "left_semi").select("id", "report_date")
    due = materialize(due, "promoted")
    number = due.count()
    if not number:
        return 0
    saved = tables.field_reports.join(due.select(F.col("id").alias("report_id")), "report_id", "left_semi")
    diagnosed = materialize(D.diagnose_frame(tables, scorer, reports=saved), "promoted_reports")
    arrived = with_route_on_arrival(diagnosed.drop("is_supported"), tables.crop_config)
    sinks.append_new(arrived.withColumnRenamed("report_id", "id").select(*PROMOTION_COLUMNS), f"{target}/promotions", ["id"], "report_date")
    sinks.predictions_sink(D.prediction_rows(diagnosed), f"{target}/predictions")
    versions.publish(backlog.join(due, ["id", "report_date"], "left_anti").select(*UNSUPPORTED_COLUMNS), f"{target}/unsupported_crops", "report_date")
    return number


def backlog_promote(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Store all reports as routed on arrival, promote what the latest crop list covers, return the promoted."""
    checkpoint_dir(spark)
    target = target or store_dir(spark, data_dir, "backlog_promote")
    tables = Tables(spark, data_dir)
    scorer = D.stored_scorer(tables.model_scores, tables.disease_classes)
    store_arrivals(materialize(D.diagnose_frame(tables, scorer, route=with_route_on_arrival), "arrivals"), target)
    promote_backlog(tables, target, scorer)
    columns = ["predicted_disease", "probability", "risk_level", "llm_recommendations"]
    promoted = sinks.read_stored(spark, f"{target}/promotions")
    if promoted is None:
        empty = "id bigint, crop_type string, old_version bigint, predicted_disease string, probability double, risk_level string"
        return spark.createDataFrame([], empty + ", llm_recommendations string")
    stored = spark.read.parquet(f"{target}/predictions").select("id", "report_date", *columns)
    return promoted.join(stored, ["id", "report_date"]).select("id", "crop_type", "old_version", *columns)


# Reference SQL (DuckDB) stating what the job returns; tests compare the job with it.
BACKLOG_PROMOTE_SQL = with_views(
    """lists AS (
  SELECT version, published_at, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
    THEN coalesce(list_transform(json_extract_string(body, '$.supported_crops[*]'), lambda c: lower(c)), CAST([] AS VARCHAR[]))
    ELSE ['soybean', 'soya bean', 'soybeans'] END AS crops
  FROM crop_config
),
arrival AS (
  SELECT d.report_id, arg_max(l.version, struct_pack(p := l.published_at, v := l.version)) AS version,
    arg_max(l.crops, struct_pack(p := l.published_at, v := l.version)) AS crops
  FROM diag d JOIN lists l ON l.published_at <= d.received_at GROUP BY d.report_id
)
SELECT d.report_id AS id, d.crop_type, a.version AS old_version, d.predicted_disease, d.probability, d.risk_level, d.llm_recommendations
FROM diag d LEFT JOIN arrival a ON a.report_id = d.report_id
WHERE d.is_supported AND NOT coalesce(list_contains(coalesce(a.crops, ['soybean', 'soya bean', 'soybeans']), d.crop_type), false)""",
    "diag_scored",
).replace("\nlists AS (", ",\nlists AS (", 1)
