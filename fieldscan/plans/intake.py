"""Jobs over incoming field reports: defaults, validation, stamps, features and routes.

Every per-report job derives its columns in one narrow projection and only then
collapses repeated submissions, so the dedup shuffle carries just those columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldscan.functions import scores as S
from fieldscan.operators import reports as R
from fieldscan.operators.answers import complete_answers
from fieldscan.operators.images import named_attachments
from fieldscan.operators.quantiles import exact_quantile
from fieldscan.plans.common import distinct_reports, route_name, routed_reports
from fieldscan.plans.diagnose import intake
from fieldscan.schemas import ATTR_COLUMNS
from fieldscan.session import materialize, store_dir
from fieldscan.sources import sinks
from fieldscan.sources.config import supported_crops as load_supported_crops
from fieldscan.sources.tables import Tables
from fieldscan.plans.views import with_views


def report_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each report's description, language and explicit crop after the form defaults."""
    return distinct_reports(spark, data_dir, ["report_id", "description", "native_language", "explicit_crop_type"])


def report_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each report's parsed coordinates and rejection reason (NULL when accepted)."""
    return distinct_reports(spark, data_dir, ["report_id", "latitude", "longitude", "error"])


def coordinate_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coordinates with the browser's default point for reports that have no location."""
    cols = ["report_id", "latitude", "longitude", "fallback_used", "error"]
    return distinct_reports(spark, data_dir, cols, coordinate_fallback=True)


def record_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record id, UTC time and report date of each report, stable across reruns."""
    df = distinct_reports(spark, data_dir, ["report_id", "timestamp", "report_date"])
    return df.select(F.col("report_id").alias("id"), "timestamp", "report_date")


def crop_detect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each report's crop: explicit choice, else crop words in description or image path, else soybean."""
    return distinct_reports(spark, data_dir, ["report_id", "crop_type"])


def soil_infer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each report's soil type, from whether a soil photo was attached."""
    return distinct_reports(spark, data_dir, ["report_id", "soil_type"])


def language_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each report's advice language code."""
    return distinct_reports(spark, data_dir, ["report_id", "lang_code"])


def feature_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model features: the eleven attributes with gaps as 0.0, detected crop and soil."""
    df = distinct_reports(spark, data_dir, ["report_id", *ATTR_COLUMNS, "crop_type", "soil_type"])
    return R.with_filled_attributes(df)


def attribute_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the attribute columns of each report, in the numeric order of their suffix."""
    reports = Tables(spark, data_dir).field_reports
    return R.one_per_report(reports.select("report_id", *R.attribute_columns(reports)))


def image_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Storage path of each named crop or soil photo of each report."""
    df = distinct_reports(spark, data_dir, ["report_id", "timestamp", "report_date", "crop_image_name", "soil_image_name"])
    return named_attachments(df).select("report_id", "kind", "path")


def supported_crops(spark: SparkSession, data_dir: str) -> DataFrame:
    """The supported crops of the latest published configuration (or the built-in default)."""
    return load_supported_crops(Tables(spark, data_dir).crop_config)


def crop_supported(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each accepted report's crop is in the supported list."""
    return routed_reports(spark, data_dir, ["report_id"]).select("report_id", "crop_type", "is_supported")


def crop_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """The single route of each accepted report: the model or the fallback."""
    return routed_reports(spark, data_dir, ["report_id"]).select("report_id", "crop_type", route_name().alias("route"))


def fallback_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fallback diagnosis of accepted reports whose crop the model does not cover."""
    df = routed_reports(spark, data_dir, ["report_id"]).filter(~F.col("is_supported"))
    return df.select(
        "report_id",
        F.expr("concat('Unknown (Model untrained on ', crop_type, ')')").alias("predicted_disease"),
        F.lit(0.0).alias("probability"),
        F.lit(S.FALLBACK_RISK).alias("risk_level"),
        F.lit(False).alias("is_supported"),
    )


def no_model_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fixed result supported reports get when no trained model is available."""
    df = routed_reports(spark, data_dir, ["report_id"]).filter(F.col("is_supported"))
    return df.select(
        "report_id",
        F.lit(S.NO_MODEL_DISEASE).alias("predicted_disease"),
        F.lit(0.0).alias("probability"),
        F.lit(S.UNKNOWN_RISK).alias("risk_level"),
    )


def error_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected reports with their reason and raw coordinates, also stored in the rejects table."""
    cols = ["report_id", "error", "raw_latitude", "raw_longitude", "received_at", "report_date"]
    rejects = materialize(R.rejected(distinct_reports(spark, data_dir, cols)), "error_quarantine")
    sinks.rejects_sink(rejects, store_dir(spark, data_dir, "report_intake") + "/rejects")
    return rejects.drop("report_date")


INTAKE_COLUMNS = [
    "report_id",
    "device_id",
    "received_at",
    "timestamp",
    "report_date",
    "latitude",
    "longitude",
    "description",
    "native_language",
    "explicit_crop_type",
    "crop_image_name",
    "soil_image_name",
    *ATTR_COLUMNS,
]


def report_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, stamped, deduplicated reports, stored by report date; rejected ones quarantined."""
    base = materialize(intake(Tables(spark, data_dir).field_reports), "report_intake")
    target = store_dir(spark, data_dir, "report_intake")
    sinks.rejects_sink(
        R.rejected(base).select("report_id", "error", "raw_latitude", "raw_longitude", "received_at", "report_date"),
        f"{target}/rejects",
    )
    clean = R.accepted(base).select(*INTAKE_COLUMNS)
    sinks.append_new(clean, f"{target}/reports", ["report_id"], "report_date")
    return clean


def duplicate_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports that arrived more than once, with the number of copies."""
    reports = Tables(spark, data_dir).field_reports
    counts = reports.groupBy("report_id").agg(F.first("device_id").alias("device_id"), F.count(F.lit(1)).alias("copies"))
    return counts.filter(F.col("copies") > 1)


def device_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device: reports, rejected, routed to the fallback, first and last arrival.

    Reports are collapsed on report_id first (a uniform key), then aggregated per device
    with map-side partial aggregation, so a device sending a large share of all reports
    does not concentrate rows in one task.
    """
    from fieldscan.plans.diagnose import with_route

    df = distinct_reports(spark, data_dir, ["report_id", "device_id", "received_at", "error", "crop_type"])
    df = with_route(df, Tables(spark, data_dir).crop_config)
    return df.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_if(F.col("error").isNotNull()).alias("rejected"),
        F.count_if(F.col("error").isNull() & ~F.col("is_supported")).alias("unsupported"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )


def report_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival day: reports, exact median and maximum delay, late syncs and early clocks."""
    df = distinct_reports(spark, data_dir, ["report_id", "submitted_at", "received_at"]).filter(
        F.col("submitted_at").isNotNull()
    )
    df = df.select(
        F.to_date("received_at").alias("received_date"),
        F.expr("(unix_micros(received_at) - unix_micros(submitted_at)) / 1000000D").alias("delay"),
    )
    df = materialize(df, "report_delays")
    summary = df.groupBy("received_date").agg(
        F.count(F.lit(1)).alias("reports"),
        F.max("delay").alias("max_delay"),
        F.count_if(F.col("delay") > 86400).alias("late_reports"),
        F.count_if(F.col("delay") < 0).alias("early_clock"),
    )
    median = exact_quantile(df, ["received_date"], "delay", 0.5, "median_delay", stage=False)
    out = summary.join(median, on="received_date", how="left")
    return out.select("received_date", "reports", "median_delay", "max_delay", "late_reports", "early_clock")


def attribute_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Questionnaire answers of every report, rejected ones included, with gaps filled from the other answers."""
    answers = Tables(spark, data_dir).field_reports.select("report_id", *ATTR_COLUMNS)
    return complete_answers(R.one_per_report(answers), ATTR_COLUMNS)


def attribute_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per attribute column: filled count, distinct values, range, and values reviewers never had.

    The attributes are unpivoted to (column, value) rows and counted, so only distinct
    values meet the reviewed ones.
    """
    tables = Tables(spark, data_dir)

    def values(rows: DataFrame) -> DataFrame:
        return rows.unpivot("report_id", ATTR_COLUMNS, "column", "value").filter(F.col("value").isNotNull())

    reports = R.one_per_report(tables.field_reports.select("report_id", *ATTR_COLUMNS))
    per_value = values(reports).groupBy("column", "value").agg(F.count(F.lit(1)).alias("_n"))
    seen = values(tables.labelled_reports).select("column", "value").distinct().withColumn("_seen", F.lit(True))
    stats = per_value.join(seen, ["column", "value"], "left").groupBy("column").agg(
        F.sum("_n").alias("non_null"),
        F.count(F.lit(1)).alias("distinct_values"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.sum(F.when(F.col("_seen").isNull(), F.col("_n"))).alias("unseen"),
    )
    columns = spark.createDataFrame([(c,) for c in ATTR_COLUMNS], "column string")
    out = columns.join(stats, on="column", how="left")
    return out.select(
        "column",
        F.coalesce("non_null", F.lit(0)).cast("bigint").alias("non_null"),
        F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"),
        "min_value",
        "max_value",
        F.coalesce("unseen", F.lit(0)).cast("bigint").alias("unseen"),
    )


# Reference SQL (DuckDB) stating what each job returns; tests compare the jobs with it.
REPORT_DEFAULTS_SQL = with_views("SELECT report_id, description, native_language, explicit_crop_type FROM rep_base", "rep_base")
REPORT_VALIDATE_SQL = with_views("SELECT report_id, latitude, longitude, error FROM rep", "rep")
RECORD_STAMP_SQL = with_views("SELECT report_id AS id, ts AS timestamp, report_date FROM rep_base", "rep_base")
CROP_DETECT_SQL = with_views("SELECT report_id, crop_type FROM rep", "rep")
SOIL_INFER_SQL = with_views("SELECT report_id, soil_type FROM rep", "rep")
LANGUAGE_CODE_SQL = with_views("SELECT report_id, lang_code FROM rep", "rep")
FEATURE_EXTRACT_SQL = with_views(
    "SELECT report_id, "
    + ", ".join(f"coalesce({c}, 0.0) AS {c}" for c in ATTR_COLUMNS)
    + ", crop_type, soil_type FROM rep",
    "rep",
)
ATTRIBUTE_SELECT_SQL = "SELECT DISTINCT report_id, " + ", ".join(ATTR_COLUMNS) + " FROM field_reports"
IMAGE_PATH_SQL = with_views(
    "SELECT report_id, 'crop' AS kind, crop_image_path AS path FROM rep WHERE crop_image_path IS NOT NULL "
    "UNION ALL SELECT report_id, 'soil', soil_image_path FROM rep WHERE soil_image_path IS NOT NULL",
    "rep",
)
SUPPORTED_CROPS_SQL = with_views("SELECT crop FROM crops", "crops")
CROP_SUPPORTED_SQL = with_views("SELECT report_id, crop_type, is_supported FROM routed", "routed")
CROP_ROUTE_SQL = with_views(
    "SELECT report_id, crop_type, CASE WHEN is_supported THEN 'supported' ELSE 'unsupported' END AS route FROM routed",
    "routed",
)
FALLBACK_RESULT_SQL = with_views(
    "SELECT report_id, 'Unknown (Model untrained on ' || crop_type || ')' AS predicted_disease, 0.0 AS probability, "
    "'Fallback Estimate' AS risk_level, false AS is_supported FROM routed WHERE NOT is_supported",
    "routed",
)
NO_MODEL_RESULT_SQL = with_views(
    "SELECT report_id, 'Error: Model not loaded' AS predicted_disease, 0.0 AS probability, 'Unknown' AS risk_level "
    "FROM routed WHERE is_supported",
    "routed",
)
ERROR_QUARANTINE_SQL = with_views(
    "SELECT report_id, error, raw_latitude, raw_longitude, received_at FROM rep WHERE error IS NOT NULL", "rep"
)
REPORT_INTAKE_SQL = with_views(
    "SELECT report_id, device_id, received_at, ts AS timestamp, report_date, latitude, longitude, description, "
    "native_language, explicit_crop_type, crop_image_name, soil_image_name, "
    + ", ".join(ATTR_COLUMNS)
    + " FROM rep WHERE error IS NULL",
    "rep",
)
DUPLICATE_SUBMISSIONS_SQL = (
    "SELECT report_id, any_value(device_id) AS device_id, count(*) AS copies FROM field_reports "
    "GROUP BY report_id HAVING count(*) > 1"
)
DEVICE_ACTIVITY_SQL = with_views(
    """SELECT rep.device_id, count(*) AS reports, count(*) FILTER (WHERE rep.error IS NOT NULL) AS rejected,
  count(*) FILTER (WHERE rep.error IS NULL AND crops.crop IS NULL) AS unsupported,
  min(rep.received_at) AS first_received, max(rep.received_at) AS last_received
FROM rep LEFT JOIN crops ON crops.crop = rep.crop_type GROUP BY rep.device_id""",
    "rep",
    "crops",
)
REPORT_LATENCY_SQL = with_views(
    """SELECT CAST(timezone('UTC', received_at) AS DATE) AS received_date, count(*) AS reports,
  quantile_disc(delay, 0.5) AS median_delay, max(delay) AS max_delay,
  count(*) FILTER (WHERE delay > 86400) AS late_reports, count(*) FILTER (WHERE delay < 0) AS early_clock
FROM (SELECT received_at, (epoch_us(received_at) - epoch_us(submitted_at)) / 1000000.0 AS delay
      FROM rep_base WHERE submitted_at IS NOT NULL) d
GROUP BY 1""",
    "rep_base",
)
ATTRIBUTE_PROFILE_SQL = """WITH r AS (SELECT DISTINCT report_id, """ + ", ".join(ATTR_COLUMNS) + """ FROM field_reports),
long AS (UNPIVOT r ON """ + ", ".join(ATTR_COLUMNS) + """ INTO NAME "column" VALUE value),
seen AS (SELECT DISTINCT "column", value FROM (UNPIVOT labelled_reports ON """ + ", ".join(ATTR_COLUMNS) + """ INTO NAME "column" VALUE value) u)
SELECT l."column", count(*) AS non_null, count(DISTINCT l.value) AS distinct_values, min(l.value) AS min_value,
  max(l.value) AS max_value, count(*) FILTER (WHERE s.value IS NULL) AS unseen
FROM long l LEFT JOIN seen s ON s."column" = l."column" AND s.value = l.value
GROUP BY l."column\""""


def device_report_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device: reports sent and the longest silence between consecutive reports.

    ``longest_gap_hours`` is the largest time between two consecutive report times of the
    device (NULL with a single report) and ``gap_start`` the report time the silence began
    at (the earliest such gap on a tie).  Computed in two levels so a device sending a
    large share of all reports never lands in one task: gaps inside each (device, hour)
    first, then the gaps between a device's consecutive non-empty hours, over one summary
    row per hour.
    """
    df = distinct_reports(spark, data_dir, ["report_id", "device_id", "timestamp"])
    df = df.withColumn("hour", F.date_trunc("HOUR", "timestamp"))
    within = Window.partitionBy("device_id", "hour").orderBy("timestamp", "report_id")
    df = df.withColumn("prev", F.lag("timestamp").over(within))
    gap = F.expr("(unix_micros(timestamp) - unix_micros(prev)) / 1000000D")
    hours = df.groupBy("device_id", "hour").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("timestamp").alias("first"),
        F.max("timestamp").alias("last"),
        F.min(F.when(F.col("prev").isNotNull(), F.struct((-gap).alias("neg"), F.col("prev").alias("start")))).alias("best"),
    )
    across = Window.partitionBy("device_id").orderBy("hour")
    hours = hours.withColumn("prev_last", F.lag("last").over(across))
    cross = F.when(
        F.col("prev_last").isNotNull(),
        F.struct(F.expr("-(unix_micros(first) - unix_micros(prev_last)) / 1000000D").alias("neg"), F.col("prev_last").alias("start")),
    )
    per_device = hours.groupBy("device_id").agg(
        F.sum("n").alias("reports"),
        F.least(F.min("best"), F.min(cross)).alias("g"),
    )
    return per_device.select(
        "device_id",
        "reports",
        (-F.col("g.neg") / 3600).alias("longest_gap_hours"),
        F.col("g.start").alias("gap_start"),
    )


DEVICE_REPORT_GAPS_SQL = with_views(
    """SELECT device_id, count(*) AS reports,
  max(gap) / 3600 AS longest_gap_hours,
  arg_min(prev, struct_pack(a := -gap, b := prev)) FILTER (WHERE prev IS NOT NULL) AS gap_start
FROM (SELECT device_id, ts, lag(ts) OVER (PARTITION BY device_id ORDER BY ts, report_id) AS prev,
        (epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY device_id ORDER BY ts, report_id))) / 1000000.0 AS gap
      FROM rep_base) g
GROUP BY device_id""",
    "rep_base",
)
