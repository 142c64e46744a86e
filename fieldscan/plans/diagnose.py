"""The diagnosis pipeline: intake, routing, weather, scoring, advice, and the stored tables.

Shuffles of reports: one on report_id (copies collapse; stored scores join on the same
partitioning) and one on (cell, time bucket) for the weather as-of join.  Every other
input (crop list, templates, class names, places) is a small dimension, which
Spark broadcasts while its size is under the session's threshold.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldscan.functions import scores as S
from fieldscan.functions.sql import lit
from fieldscan.operators import advice as A
from fieldscan.operators import reports as R
from fieldscan.operators.images import archive_rows
from fieldscan.operators.scores import latest_per_report, with_label
from fieldscan.operators.weather import DEFAULT_TOLERANCE_SECONDS, latest_reading, readings, with_cells
from fieldscan.schemas import ATTR_COLUMNS, PREDICTIONS_COLUMNS, RESPONSE_COLUMNS
from fieldscan.session import checkpoint_dir, materialize, store_dir
from fieldscan.sources import sinks
from fieldscan.sources.config import supported_crops
from fieldscan.sources.tables import Tables, read_reports
from fieldscan.plans.views import with_views

# Columns of a prepared report that the pipeline carries.
REPORT_COLUMNS = [
    "report_id",
    "device_id",
    "submitted_at",
    "received_at",
    "timestamp",
    "report_date",
    "raw_latitude",
    "raw_longitude",
    "latitude",
    "longitude",
    "error",
    "description",
    "native_language",
    "explicit_crop_type",
    "crop_image_name",
    "soil_image_name",
    "crop_image_path",
    "soil_image_path",
    "crop_type",
    "soil_type",
    "lang_code",
    *ATTR_COLUMNS,
]

# A scorer adds probability, class_id, predicted_disease (and may add model_version)
# to supported reports; rows it cannot score keep NULL probability.
Scorer = Callable[[DataFrame], DataFrame]


def intake(field_reports: DataFrame, coordinate_fallback: bool = False) -> DataFrame:
    """Prepared reports, one row per report_id, rejected ones included (``error`` set).

    Copies are collapsed on the raw rows first, so the per-row rules run spread over all
    partitions of that shuffle instead of the input splits.  The crop is detected before
    the shuffle: jobs that do not read the description then leave it out of the shuffle.
    """
    raw = R.one_per_report(R.with_raw_crop(field_reports))
    return R.prepare(raw, coordinate_fallback).select(*REPORT_COLUMNS)


def with_route(reports: DataFrame, crop_config: DataFrame) -> DataFrame:
    """Add ``is_supported``: the detected crop is exactly an entry of the supported list."""
    crops = supported_crops(crop_config).select(F.col("crop").alias("_crop"))
    out = reports.join(crops, F.col("crop_type") == F.col("_crop"), "left")
    return out.withColumn("is_supported", F.col("_crop").isNotNull()).drop("_crop")


def stored_scorer(model_scores: DataFrame, disease_classes: DataFrame, restrict: bool = False) -> Scorer:
    """Score reports from their newest stored score; an invalid newest score scores nothing.

    ``restrict`` (for a small set of reports, such as a micro-batch) keeps only the scores
    of those reports before reducing them to the newest per report.
    """

    def score(reports: DataFrame) -> DataFrame:
        scores = model_scores
        if restrict:
            scores = scores.join(reports.select("report_id"), "report_id", "left_semi")
        latest = latest_per_report(scores).select(
            "report_id",
            F.col("model_version"),
            F.when(F.col("valid"), F.col("probability")).alias("probability"),
            F.when(F.col("valid"), F.col("class_id")).alias("class_id"),
        )
        joined = reports.join(latest, on="report_id", how="left")
        return with_label(joined, disease_classes)

    return score


def with_diagnosis(reports: DataFrame, scorer: Scorer | None) -> DataFrame:
    """Add predicted_disease, probability, risk_level and template_key to routed reports."""
    if scorer is None:
        scored = reports.withColumns(
            {
                "probability": F.lit(None).cast("double"),
                "predicted_disease": F.lit(None).cast("string"),
            }
        )
    else:
        scored = scorer(reports)
    no_model = lit(S.NO_MODEL_DISEASE)
    out = scored.withColumns(
        {
            "predicted_disease": F.expr(
                "CASE WHEN NOT is_supported THEN concat('Unknown (Model untrained on ', crop_type, ')') "
                f"WHEN probability IS NOT NULL THEN predicted_disease ELSE {no_model} END"
            ),
            "risk_level": F.expr(
                f"CASE WHEN NOT is_supported THEN {lit(S.FALLBACK_RISK)} "
                f"WHEN probability IS NOT NULL THEN {S.risk_level('probability')} ELSE {lit(S.UNKNOWN_RISK)} END"
            ),
            "probability": F.expr("CASE WHEN is_supported AND probability IS NOT NULL THEN probability ELSE 0D END"),
        }
    )
    key = f"CASE WHEN NOT is_supported THEN {lit(A.FALLBACK_KEY)} ELSE {S.template_key('risk_level')} END"
    return out.withColumn("template_key", F.expr(key))


def with_weather(
    reports: DataFrame,
    weather_obs: DataFrame,
    raw_reports: DataFrame | None = None,
    time_bounded: bool = False,
) -> DataFrame:
    """Add cells and the current reading: obs_id, temperature, humidity (NULL when none).

    The as-of join runs on narrow keys (report_id, cell, time) only; its result is reduced
    to one reading per report_id and joined back on report_id, on which the wide report
    rows are already partitioned.  So the wide rows (long descriptions included) are not
    shuffled for the weather, and a busy cell's partition holds only small rows.  With
    ``raw_reports`` the keys come straight from the raw input (copies collapse after the
    as-of join), so they need no shuffle of their own before it.  ``time_bounded`` (for a
    micro-batch) first reads the batch's time range and filters the readings to it, a
    filter the Parquet scan applies to its row groups.
    """
    source = reports if raw_reports is None else R.prepare(raw_reports)
    keys = with_cells(R.accepted(source).select("report_id", "latitude", "longitude", "timestamp"))
    weather = readings(weather_obs)
    if time_bounded:
        # Times cross to Python as microseconds, which no process time zone can shift.
        lo, hi = keys.agg(F.min(F.unix_micros("timestamp")), F.max(F.unix_micros("timestamp"))).first()
        if lo is None:
            weather = weather.limit(0)
        else:
            since = lo - DEFAULT_TOLERANCE_SECONDS * 1_000_000
            weather = weather.filter(F.expr(f"observed_at BETWEEN timestamp_micros({since}) AND timestamp_micros({hi})"))
    found = latest_reading(keys, weather).select("report_id", "reading")
    found = found.filter(F.col("reading").isNotNull()).dropDuplicates(["report_id"])
    joined = with_cells(reports).join(found, on="report_id", how="left")
    return joined.withColumns(
        {
            "obs_id": F.col("reading.obs_id"),
            "temperature": F.col("reading.temperature"),
            "humidity": F.col("reading.humidity"),
        }
    ).drop("reading")


def with_advice(reports: DataFrame, advice_templates: DataFrame) -> DataFrame:
    """Add template, advice_lang and the filled advice ``llm_recommendations``."""
    out = A.with_template(reports.withColumn("requested", F.col("lang_code")), advice_templates)
    text = (
        f"CASE WHEN template_key = {lit(A.FALLBACK_KEY)} THEN {A.fallback_advice('template', 'crop_type', 'description')} "
        f"WHEN template_key IS NOT NULL THEN {A.risk_advice('template', 'predicted_disease', 'temperature', 'humidity')} END"
    )
    return out.withColumn("llm_recommendations", F.expr(text))


# Columns a diagnosis adds; rejected reports carry NULL in all of them.
DIAGNOSIS_COLUMNS = [
    "is_supported",
    "model_version",
    "probability",
    "class_id",
    "predicted_disease",
    "risk_level",
    "template_key",
    "cell_lat",
    "cell_lon",
    "obs_id",
    "temperature",
    "humidity",
    "requested",
    "template",
    "advice_lang",
    "llm_recommendations",
]


def diagnose_frame(
    tables: Tables,
    scorer: Scorer | None,
    coordinate_fallback: bool = False,
    reports: DataFrame | None = None,
    weather: bool = True,
    advice: bool = True,
    route: Callable[[DataFrame, DataFrame], DataFrame] = with_route,
) -> DataFrame:
    """Every report with its diagnosis columns; rejected reports carry only ``error``.

    Rejected reports travel through the same plan (their grid cell is NULL, so no reading
    matches) and their diagnosis columns are cleared at the end: the reports are read and
    shuffled once, with no second branch.  ``reports`` overrides the field_reports table
    (a streaming micro-batch, for instance); ``weather`` and ``advice`` can be switched
    off for jobs that need neither.  ``route`` adds ``is_supported`` from the crop lists.
    """
    raw = tables.field_reports if reports is None else reports
    base = intake(raw, coordinate_fallback)
    out = route(base, tables.crop_config)
    out = with_diagnosis(out, scorer)
    if weather:
        keys_from = None if coordinate_fallback else raw
        out = with_weather(out, tables.weather_obs, keys_from, time_bounded=reports is not None)
    else:
        out = with_cells(out).withColumns(
            {
                "obs_id": F.lit(None).cast("bigint"),
                "temperature": F.lit(None).cast("double"),
                "humidity": F.lit(None).cast("double"),
            }
        )
    if advice:
        out = with_advice(out, tables.advice_templates)
    ok = F.col("error").isNull()
    return out.withColumns({c: F.when(ok, F.col(c)) for c in DIAGNOSIS_COLUMNS if c in out.columns})


def responses(diagnosed: DataFrame) -> DataFrame:
    """The nine response fields, one row per accepted report."""
    return R.accepted(diagnosed).select(F.col("report_id").alias("id"), *RESPONSE_COLUMNS[1:])


def prediction_rows(diagnosed: DataFrame) -> DataFrame:
    """Rows of the predictions table: supported reports with inputs, filled attributes, weather."""
    sup = R.accepted(diagnosed).filter(F.col("is_supported"))
    return R.with_filled_attributes(sup).withColumnRenamed("report_id", "id")


def unsupported_rows(diagnosed: DataFrame) -> DataFrame:
    """Rows of the unsupported_crops table, kept for later training."""
    uns = R.accepted(diagnosed).filter(~F.col("is_supported"))
    return uns.select(
        F.col("report_id").alias("id"),
        "timestamp",
        "description",
        "crop_image_path",
        "soil_image_path",
        "native_language",
        F.col("crop_type").alias("extracted_crop_type"),
        F.col("soil_type").alias("extracted_soil_type"),
        "latitude",
        "longitude",
        F.col("llm_recommendations").alias("llm_estimate"),
        "report_date",
    )


def reject_rows(diagnosed: DataFrame) -> DataFrame:
    return R.rejected(diagnosed).select(
        "report_id",
        "error",
        F.col("raw_latitude"),
        F.col("raw_longitude"),
        "received_at",
        "report_date",
    )


def store_diagnosis(diagnosed: DataFrame, report_images: DataFrame, target: str, batch: bool = False) -> None:
    """Write predictions, unsupported_crops, rejects and the image archive under ``target``.

    The four tables are independent, so their write jobs are submitted concurrently and
    share the cluster; each is key-checked, so a retried write stores nothing twice.
    ``batch`` marks a micro-batch: only its reports' uploads are read for the archive.
    Otherwise uploads archived before are left out before their bytes are read.
    """
    archive = f"{target}/image_archive"
    stored = None if batch else sinks.read_stored(diagnosed.sparkSession, archive)
    writes = [
        lambda: sinks.predictions_sink(prediction_rows(diagnosed), f"{target}/predictions"),
        lambda: sinks.unsupported_sink(unsupported_rows(diagnosed), f"{target}/unsupported_crops"),
        lambda: sinks.rejects_sink(reject_rows(diagnosed), f"{target}/rejects"),
        lambda: sinks.archive_sink(archive_rows(R.accepted(diagnosed), report_images, batch, stored), archive),
    ]
    run_concurrently(writes)


def run_concurrently(tasks: list[Callable[[], object]]) -> list[object]:
    """Run independent Spark actions from driver threads; re-raise the first failure."""
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        futures = [pool.submit(task) for task in tasks]
        return [f.result() for f in futures]


def run_diagnosis(
    spark: SparkSession,
    data_dir: str,
    job: str,
    scorer_for: Callable[[Tables], Scorer | None],
    target: str | None = None,
    reports: DataFrame | None = None,
) -> DataFrame:
    """Diagnose all reports, store the results, and return the response rows.

    The diagnosed frame is checkpointed once to the shared checkpoint folder; the four
    stored tables and the returned responses all read from that copy.  ``reports`` replaces
    the folder's field_reports table, for instance by ``read_reports`` of JSON or CSV files.
    """
    checkpoint_dir(spark)
    tables = Tables(spark, data_dir)
    diagnosed = materialize(diagnose_frame(tables, scorer_for(tables), reports=reports), job)
    store_diagnosis(diagnosed, tables.report_images, target or store_dir(spark, data_dir, job))
    return responses(diagnosed)


def diagnose_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnose every report as the service ships: no trained model, fallback for other crops."""
    return run_diagnosis(spark, data_dir, "diagnose_reports", lambda t: None)


def diagnose_files(spark: SparkSession, data_dir: str, files: dict[str, str], target: str) -> DataFrame:
    """Diagnose reports delivered as files; ``files`` maps a format (json, csv) to its folder.

    The files are parsed once.  Records that cannot be read as a report are stored with
    their text in ``unreadable`` under ``target``, beside the tables of the diagnosis.
    """
    parts = [read_reports(spark, path, fmt, "record").withColumn("format", F.lit(fmt)) for fmt, path in files.items()]
    delivered = materialize(reduce(DataFrame.unionByName, parts), "delivered_reports")
    sound = "record IS NULL AND report_id IS NOT NULL AND received_at IS NOT NULL"
    fields = delivered.drop("record", "format").columns
    broken = delivered.where(f"NOT ({sound})").select(F.coalesce("record", F.to_json(F.struct(*fields))).alias("record"), "format")
    sinks.append_new(broken.distinct(), f"{target}/unreadable", ["record"], "format")
    return run_diagnosis(spark, data_dir, "diagnose_files", lambda t: None, target, delivered.where(sound).select(*fields))


def diagnose_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnose every report, taking supported crops' class probabilities from stored scores."""
    return run_diagnosis(
        spark, data_dir, "diagnose_scored", lambda t: stored_scorer(t.model_scores, t.disease_classes)
    )


def scored_frame(
    spark: SparkSession, data_dir: str, weather: bool = True, advice: bool = True, coordinate_fallback: bool = False
) -> DataFrame:
    """Diagnosed accepted reports with stored scores, all columns, without storing anything."""
    tables = Tables(spark, data_dir)
    scorer = stored_scorer(tables.model_scores, tables.disease_classes)
    return R.accepted(diagnose_frame(tables, scorer, coordinate_fallback, weather=weather, advice=advice))


def predictions_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows the no-model diagnosis appends to the predictions table (stored, then returned)."""
    checkpoint_dir(spark)
    tables = Tables(spark, data_dir)
    diagnosed = materialize(diagnose_frame(tables, None), "predictions_sink")
    rows = prediction_rows(diagnosed).select(*PREDICTIONS_COLUMNS)
    sinks.predictions_sink(rows, store_dir(spark, data_dir, "diagnose_reports") + "/predictions")
    return rows


def unsupported_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows the diagnosis appends to the unsupported_crops table (stored, then returned)."""
    checkpoint_dir(spark)
    tables = Tables(spark, data_dir)
    diagnosed = materialize(diagnose_frame(tables, None, weather=False), "unsupported_sink")
    rows = unsupported_rows(diagnosed)
    sinks.unsupported_sink(rows, store_dir(spark, data_dir, "diagnose_reports") + "/unsupported_crops")
    return rows


# Reference SQL (DuckDB) stating what each job returns; tests compare the jobs with it.
_RESPONSE = (
    "SELECT report_id AS id, ts AS timestamp, predicted_disease, probability, risk_level, temperature, humidity, "
    "llm_recommendations, is_supported FROM diag"
)
DIAGNOSE_REPORTS_SQL = with_views(_RESPONSE, "diag_plain")
DIAGNOSE_SCORED_SQL = with_views(_RESPONSE, "diag_scored")
PREDICTIONS_SINK_SQL = with_views(
    "SELECT report_id AS id, ts AS timestamp, description, crop_image_path, soil_image_path, native_language, "
    + ", ".join(f"coalesce({c}, 0.0) AS {c}" for c in ATTR_COLUMNS)
    + ", temperature, humidity, predicted_disease, probability, risk_level, llm_recommendations, report_date "
    "FROM diag WHERE is_supported",
    "diag_plain",
)
UNSUPPORTED_SINK_SQL = with_views(
    "SELECT report_id AS id, ts AS timestamp, description, crop_image_path, soil_image_path, native_language, "
    "crop_type AS extracted_crop_type, soil_type AS extracted_soil_type, latitude, longitude, "
    "llm_recommendations AS llm_estimate, report_date FROM diag WHERE NOT is_supported",
    "diag_plain",
)
