"""Shared building blocks of the jobs: prepared reports, routes and scored diagnoses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldscan.operators import reports as R
from fieldscan.plans.diagnose import with_route
from fieldscan.sources.tables import Tables


def distinct_reports(spark: SparkSession, data_dir: str, columns: list[str], coordinate_fallback: bool = False) -> DataFrame:
    """Prepared reports reduced to ``columns`` (report_id included), one row per report_id.

    Only the selected derived columns travel through the dedup shuffle.
    """
    cols = columns if "report_id" in columns else ["report_id", *columns]
    prepared = R.prepare(Tables(spark, data_dir).field_reports, coordinate_fallback)
    return R.one_per_report(prepared.select(*cols))


def accepted_reports(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    """Accepted reports with ``columns``, one row per report_id."""
    cols = list(dict.fromkeys([*columns, "error"]))
    return R.accepted(distinct_reports(spark, data_dir, cols)).drop(*([] if "error" in columns else ["error"]))


def routed_reports(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    """Accepted reports with ``columns``, crop_type and is_supported."""
    cols = list(dict.fromkeys([*columns, "crop_type"]))
    return with_route(accepted_reports(spark, data_dir, cols), Tables(spark, data_dir).crop_config)


def route_name(is_supported: str = "is_supported") -> F.Column:
    return F.expr(f"CASE WHEN {is_supported} THEN 'supported' ELSE 'unsupported' END")
