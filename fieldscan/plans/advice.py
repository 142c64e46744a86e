"""Advice jobs: templates by language, filled advice, model prompts and display formats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldscan.functions import text as X
from fieldscan.operators import advice as A
from fieldscan.plans.common import route_name, routed_reports
from fieldscan.plans.diagnose import scored_frame
from fieldscan.sources.tables import Tables
from fieldscan.plans.views import with_views


def advice_localize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Template of each accepted report in the farmer's language, else English."""
    df = scored_frame(spark, data_dir, weather=False)
    return df.select("report_id", "template_key", F.col("lang_code").alias("requested"), "advice_lang", "template")


def advice_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advice for each scored supported report, filled with disease and weather."""
    df = scored_frame(spark, data_dir).filter(F.col("is_supported"))
    return df.select("report_id", "llm_recommendations", "advice_lang")


def fallback_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fallback advice for unsupported crops, quoting the crop and the description verbatim."""
    cols = ["report_id", "description", "lang_code"]
    df = routed_reports(spark, data_dir, cols).filter(~F.col("is_supported"))
    df = df.withColumns({"template_key": F.lit(A.FALLBACK_KEY), "requested": F.col("lang_code")})
    df = A.with_template(df, Tables(spark, data_dir).advice_templates)
    text = A.fallback_advice("template", "crop_type", "description")
    return df.select("report_id", F.expr(text).alias("llm_estimate"), "advice_lang")


def advice_prompt(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prompt an advice-writing language model would receive for each supported report."""
    df = scored_frame(spark, data_dir, advice=False).filter(F.col("is_supported"))
    prompt = A.prompt_text("description", "predicted_disease", "risk_level", "temperature", "humidity", "native_language")
    return df.select("report_id", F.expr(prompt).alias("prompt"))


def format_result(df: DataFrame) -> DataFrame:
    """Display columns of diagnoses: weather units, percentage, colour and advice placeholder."""
    return df.select(
        "id",
        F.expr(f"CASE WHEN temperature IS NULL THEN 'N/A' ELSE concat({X.temperature_text('temperature')}, '°C') END").alias(
            "temperature_text"
        ),
        F.expr(f"CASE WHEN humidity IS NULL THEN 'N/A' ELSE concat({X.humidity_text('humidity')}, '%') END").alias(
            "humidity_text"
        ),
        F.expr(f"CASE WHEN NOT is_supported THEN '--' ELSE {X.percent_text('probability')} END").alias("probability_text"),
        F.expr(
            "CASE WHEN NOT is_supported OR risk_level = 'Unknown' THEN 'gray' WHEN risk_level = 'High' THEN 'red' "
            "WHEN risk_level = 'Medium' THEN 'yellow' ELSE 'green' END"
        ).alias("color"),
        F.expr("coalesce(llm_recommendations, 'No recommendations available.')").alias("advice_text"),
    )


def result_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scored diagnosis formatted for display."""
    return format_result(scored_frame(spark, data_dir).withColumnRenamed("report_id", "id"))


def template_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per template key and advice language: present, language served instead, reports served."""
    grid = [(k, lang) for k in A.TEMPLATE_KEYS for lang in X.ADVICE_LANGUAGES]
    pairs = spark.createDataFrame(grid, "template_key string, lang_code string")
    present = A.template_table(Tables(spark, data_dir).advice_templates).select(
        "template_key", "lang_code", F.lit(True).alias("present")
    )
    served = (
        scored_frame(spark, data_dir, weather=False, advice=False)
        .filter(F.col("template_key").isNotNull())
        .groupBy("template_key", F.col("lang_code"))
        .agg(F.count(F.lit(1)).alias("reports"))
    )
    out = pairs.join(present, ["template_key", "lang_code"], "left").join(served, ["template_key", "lang_code"], "left")
    return out.select(
        "template_key",
        "lang_code",
        F.coalesce("present", F.lit(False)).alias("present"),
        F.expr("CASE WHEN present THEN lang_code ELSE 'en' END").alias("served_lang"),
        F.coalesce("reports", F.lit(0)).cast("bigint").alias("reports"),
    )


def language_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted reports per advice language and route, to size translation work."""
    df = routed_reports(spark, data_dir, ["report_id", "lang_code"])
    return df.groupBy("lang_code", route_name().alias("route")).agg(F.count(F.lit(1)).alias("reports"))


# Reference SQL (DuckDB) stating what each job returns; tests compare the jobs with it.
ADVICE_LOCALIZE_SQL = with_views(
    "SELECT report_id, template_key, lang_code AS requested, advice_lang, template FROM diag", "diag_scored"
)
ADVICE_TEXT_SQL = with_views("SELECT report_id, llm_recommendations, advice_lang FROM diag WHERE is_supported", "diag_scored")
FALLBACK_ADVICE_SQL = with_views(
    "SELECT report_id, llm_recommendations AS llm_estimate, advice_lang FROM diag WHERE NOT is_supported", "diag_plain"
)
ADVICE_PROMPT_SQL = with_views(
    "SELECT report_id, 'You are an expert agronomist. The farmer describes the crop as: ''' || description || "
    "'''. The ML model predicts ''' || predicted_disease || ''' with a ''' || risk_level || ''' risk level. Weather is ' || "
    "temperature_text || '°C and ' || humidity_text || '% humidity. Generate actionable advice in simple layman terms in "
    "the language: ' || native_language || '.' AS prompt FROM diag WHERE is_supported",
    "diag_scored",
)
RESULT_FORMAT_SQL = with_views(
    """SELECT report_id AS id,
  CASE WHEN temperature IS NULL THEN 'N/A' ELSE temperature_text || '°C' END AS temperature_text,
  CASE WHEN humidity IS NULL THEN 'N/A' ELSE humidity_text || '%' END AS humidity_text,
  CASE WHEN NOT is_supported THEN '--' ELSE printf('%.2f', floor(probability * 10000 + 0.5) / 100) || '%' END AS probability_text,
  CASE WHEN NOT is_supported OR risk_level = 'Unknown' THEN 'gray' WHEN risk_level = 'High' THEN 'red'
       WHEN risk_level = 'Medium' THEN 'yellow' ELSE 'green' END AS color,
  coalesce(llm_recommendations, 'No recommendations available.') AS advice_text
FROM diag""",
    "diag_scored",
)
TEMPLATE_COVERAGE_SQL = with_views(
    """SELECT k.template_key, l.lang_code, t.template IS NOT NULL AS present,
  CASE WHEN t.template IS NOT NULL THEN l.lang_code ELSE 'en' END AS served_lang,
  (SELECT count(*) FROM diag d WHERE d.template_key = k.template_key AND d.lang_code = l.lang_code) AS reports
FROM (VALUES ('high'), ('medium'), ('low'), ('fallback')) k(template_key)
CROSS JOIN (VALUES ('en'), ('hi'), ('mr'), ('te'), ('ta'), ('gu'), ('es')) l(lang_code)
LEFT JOIN tpl t ON t.template_key = k.template_key AND t.lang_code = l.lang_code""",
    "diag_scored",
)
LANGUAGE_DEMAND_SQL = with_views(
    "SELECT lang_code, CASE WHEN is_supported THEN 'supported' ELSE 'unsupported' END AS route, count(*) AS reports "
    "FROM routed GROUP BY ALL",
    "routed",
)
