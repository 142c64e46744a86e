"""Streaming jobs: each reads its table as a stream of arriving Parquet files.

Micro-batches reuse the batch operators inside ``foreachBatch`` (the weather as-of join
needs a window that streaming plans do not allow) and store through key-checked sinks,
so a replayed or restarted batch never stores a row twice, and a copy arriving in a
later batch finds its key already stored.  The newest reading per cell is kept in
Structured Streaming's aggregation state.  Every job keeps its progress in a checkpoint
under its store folder and resumes from it; with ``availableNow`` it consumes what has
arrived and stops.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldscan.operators import reports as R
from fieldscan.operators.places import with_place
from fieldscan.operators.weather import readings
from fieldscan.plans import diagnose as D
from fieldscan.plans.outbreaks import backlog_summary
from fieldscan.schemas import INPUT_TABLES, RESPONSE_COLUMNS
from fieldscan.session import checkpoint_dir, store_dir
from fieldscan.sources import sinks, versions
from fieldscan.sources.tables import Tables, read_table_stream, table_path
from fieldscan.plans.views import with_views

# A report counts in its hour unless it arrives more than this after the hour ends.
HOUR_CLOSE_SECONDS = 24 * 3600


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _source(data_dir: str, table: str, source: str | None) -> str:
    return source or table_path(data_dir, table)


def _target(spark: SparkSession, data_dir: str, job: str, target: str | None) -> str:
    checkpoint_dir(spark)
    return target or store_dir(spark, data_dir, job)


def _stored(spark: SparkSession, path: str, empty_schema: str) -> DataFrame:
    """The table a stream maintains, or no rows (with its columns) before anything arrived."""
    stored = sinks.read_stored(spark, path)
    if stored is None:
        return spark.createDataFrame([], empty_schema)
    return stored


_RESPONSE_DDL = (
    "id bigint, timestamp timestamp, predicted_disease string, probability double, risk_level string, "
    "temperature double, humidity double, llm_recommendations string, is_supported boolean, report_date date"
)
_ALERT_DDL = (
    "id bigint, timestamp timestamp, predicted_disease string, probability double, place_name string, "
    "lang_code string, report_date date"
)
_HOUR_DDL = "report_id bigint, window_start timestamp, risk_level string, received_at timestamp, report_date date"
_BACKLOG_DDL = "id bigint, crop_type string, soil_type string, crop_image_name string, timestamp timestamp, report_date date"
_READING_DDL = (
    "obs_id bigint, observed_at timestamp, latitude double, longitude double, cell_lat bigint, cell_lon bigint, "
    "temperature double, humidity double, obs_date date"
)
_CELL_DDL = "cell_lat bigint, cell_lon bigint, observed_at timestamp, obs_id bigint, temperature double, humidity double"


def _append_once(rows: DataFrame, path: str, keys: list[str], partition_col: str) -> None:
    """Key-checked append of a micro-batch's rows, computed once (the append reads them thrice)."""
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        sinks.append_new(rows, path, keys, partition_col)
    finally:
        rows.unpersist()


def diagnose_batch(tables: Tables, batch: DataFrame, target: str, scorer=None) -> DataFrame:
    """Diagnose one micro-batch and store it; returns the batch's diagnosed frame (persisted)."""
    diagnosed = D.diagnose_frame(tables, scorer, reports=batch).persist(StorageLevel.MEMORY_AND_DISK)
    sinks.responses_sink(D.responses(diagnosed).withColumn("report_date", F.to_date("timestamp")), f"{target}/responses")
    D.store_diagnosis(diagnosed, tables.report_images, target, batch=True)
    return diagnosed


def diagnose_stream(
    spark: SparkSession,
    data_dir: str,
    source: str | None = None,
    target: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Diagnose reports as they arrive (no trained model); returns the stored responses.

    Stored tables under ``target``: responses, predictions, unsupported_crops, rejects and
    the image archive, each holding every report once across batches, replays and restarts.
    """
    target = _target(spark, data_dir, "diagnose_stream", target)
    tables = Tables(spark, data_dir)
    stream = read_table_stream(spark, _source(data_dir, "field_reports", source), "field_reports", max_files_per_trigger)

    def each(batch: DataFrame, batch_id: int) -> None:
        diagnose_batch(tables, batch, target).unpersist()

    _run(stream.writeStream.foreachBatch(each), f"{target}/_checkpoints/diagnose")
    return _stored(spark, f"{target}/responses", _RESPONSE_DDL).select(*RESPONSE_COLUMNS)


def high_risk_alerts_stream(
    spark: SparkSession,
    data_dir: str,
    source: str | None = None,
    target: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """One alert per High-risk diagnosis (stored scores), with place and language, emitted once."""
    target = _target(spark, data_dir, "high_risk_alerts_stream", target)
    tables = Tables(spark, data_dir)
    scorer = D.stored_scorer(tables.model_scores, tables.disease_classes, restrict=True)
    stream = read_table_stream(spark, _source(data_dir, "field_reports", source), "field_reports", max_files_per_trigger)

    def each(batch: DataFrame, batch_id: int) -> None:
        diagnosed = R.accepted(D.diagnose_frame(tables, scorer, reports=batch, weather=False, advice=False))
        high = with_place(diagnosed.filter(F.col("risk_level") == "High"), tables.place_names)
        alerts = high.select(
            F.col("report_id").alias("id"), "timestamp", "predicted_disease", "probability", "place_name", "lang_code", "report_date"
        )
        _append_once(alerts, f"{target}/alerts", ["id"], "report_date")

    _run(stream.writeStream.foreachBatch(each), f"{target}/_checkpoints/alerts")
    columns = ["id", "timestamp", "predicted_disease", "probability", "place_name", "lang_code"]
    return _stored(spark, f"{target}/alerts", _ALERT_DDL).select(*columns)


def risk_counts_stream(
    spark: SparkSession,
    data_dir: str,
    source: str | None = None,
    target: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Diagnosed reports per hour and risk band; an hour closes a day after it ends.

    Each report's (hour, risk) fact is stored once; a report arriving more than a day after
    its hour ended is dropped.  Both rules depend only on the report's own times, so the
    counts do not depend on how arrivals are split into batches.
    """
    target = _target(spark, data_dir, "risk_counts_stream", target)
    tables = Tables(spark, data_dir)
    scorer = D.stored_scorer(tables.model_scores, tables.disease_classes, restrict=True)
    stream = read_table_stream(spark, _source(data_dir, "field_reports", source), "field_reports", max_files_per_trigger)

    def each(batch: DataFrame, batch_id: int) -> None:
        diagnosed = R.accepted(D.diagnose_frame(tables, scorer, reports=batch, weather=False, advice=False))
        facts = diagnosed.select(
            "report_id", F.expr("date_trunc('HOUR', timestamp)").alias("window_start"), "risk_level", "received_at", "report_date"
        ).filter(
            F.expr(f"unix_micros(received_at) <= unix_micros(window_start) + {(3600 + HOUR_CLOSE_SECONDS) * 1_000_000}")
        )
        _append_once(facts, f"{target}/hour_facts", ["report_id"], "report_date")

    _run(stream.writeStream.foreachBatch(each), f"{target}/_checkpoints/hours")
    facts = _stored(spark, f"{target}/hour_facts", _HOUR_DDL)
    return facts.groupBy("window_start", "risk_level").agg(F.count(F.lit(1)).alias("reports"))


def unsupported_backlog_stream(
    spark: SparkSession,
    data_dir: str,
    source: str | None = None,
    target: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep the unsupported_crops table current as reports arrive; return its backlog summary."""
    target = _target(spark, data_dir, "unsupported_backlog_stream", target)
    tables = Tables(spark, data_dir)
    stream = read_table_stream(spark, _source(data_dir, "field_reports", source), "field_reports", max_files_per_trigger)

    def each(batch: DataFrame, batch_id: int) -> None:
        routed = D.with_route(R.accepted(D.intake(batch)), tables.crop_config)
        rows = routed.filter(~F.col("is_supported")).select(
            F.col("report_id").alias("id"), "crop_type", "soil_type", "crop_image_name", "timestamp", "report_date"
        )
        _append_once(rows, f"{target}/backlog", ["id"], "report_date")

    _run(stream.writeStream.foreachBatch(each), f"{target}/_checkpoints/backlog")
    return backlog_summary(_stored(spark, f"{target}/backlog", _BACKLOG_DDL))


def report_dedup_stream(
    spark: SparkSession,
    data_dir: str,
    source: str | None = None,
    target: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Drop resent copies from the report stream; each submission is stored once.

    Each micro-batch collapses its own copies and appends only report_ids not stored yet.
    Copies repeat the arrival time, so the stored table, partitioned by arrival date, is the
    memory of seen reports: only the partitions of the batch's dates are read for the check,
    whatever the arrival order and however late a copy comes.
    """
    target = _target(spark, data_dir, "report_dedup_stream", target)
    stream = read_table_stream(spark, _source(data_dir, "field_reports", source), "field_reports", max_files_per_trigger)

    def each(batch: DataFrame, batch_id: int) -> None:
        rows = batch.dropDuplicates(["report_id"]).withColumn("received_date", F.to_date("received_at"))
        _append_once(rows, f"{target}/reports", ["report_id"], "received_date")

    _run(stream.writeStream.foreachBatch(each), f"{target}/_checkpoints/reports")
    reports_ddl = str(INPUT_TABLES["field_reports"].simpleString())[len("struct<"):-1].replace(":", " ")
    return _stored(spark, f"{target}/reports", reports_ddl + ", received_date date").drop("received_date")


def weather_intake_stream(
    spark: SparkSession,
    data_dir: str,
    source: str | None = None,
    target: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Parse and store weather replies as they are logged, each reading once.

    Replayed replies are copies, so a reading's observation date is fixed: each batch's new
    obs_ids are checked against the stored partitions of their dates only.
    """
    target = _target(spark, data_dir, "weather_intake_stream", target)
    stream = read_table_stream(spark, _source(data_dir, "weather_obs", source), "weather_obs", max_files_per_trigger)

    def each(batch: DataFrame, batch_id: int) -> None:
        rows = readings(batch.dropDuplicates(["obs_id"])).withColumn("obs_date", F.to_date("observed_at"))
        _append_once(rows, f"{target}/readings", ["obs_id"], "obs_date")

    _run(stream.writeStream.foreachBatch(each), f"{target}/_checkpoints/readings")
    return _stored(spark, f"{target}/readings", _READING_DDL).drop("obs_date")


def latest_weather_stream(
    spark: SparkSession,
    data_dir: str,
    source: str | None = None,
    target: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The newest reading per grid cell, whatever the arrival order.

    A streaming aggregation keeps, per cell, the greatest (observed_at, obs_id) reading in
    state, so a late older reading never wins.  Each batch publishes the table anew with one
    row per cell: its size depends on the area covered, not on the readings so far.  Readers
    see the table before until the new one is complete, also when the job stops in between.
    """
    target = _target(spark, data_dir, "latest_weather_stream", target)
    stream = read_table_stream(spark, _source(data_dir, "weather_obs", source), "weather_obs", max_files_per_trigger)
    latest = readings(stream).groupBy("cell_lat", "cell_lon").agg(
        F.max(F.struct("observed_at", "obs_id", "temperature", "humidity")).alias("r")
    )

    def each(batch: DataFrame, batch_id: int) -> None:
        versions.publish(batch.select("cell_lat", "cell_lon", "r.*"), f"{target}/cells")

    _run(latest.writeStream.outputMode("complete").foreachBatch(each), f"{target}/_checkpoints/cells")
    newest = versions.current_version(spark, f"{target}/cells")
    cells = spark.read.parquet(newest) if newest else spark.createDataFrame([], _CELL_DDL)
    return cells.select("cell_lat", "cell_lon", "obs_id", "observed_at", "temperature", "humidity")


# Reference SQL (DuckDB) for the final state of each stream; tests compare the jobs with it.
_PLACES = """cellnames AS (
  SELECT cell_lat, cell_lon, arg_min(place_name, place_id) AS place_name FROM (
    SELECT CAST(floor(latitude / 0.25) AS BIGINT) AS cell_lat, CAST(floor(longitude / 0.25) AS BIGINT) AS cell_lon, place_id,
      coalesce(nullif(village, ''), nullif(town, ''), nullif(city, ''), nullif(county, ''), 'Known Area') AS place_name
    FROM place_names) p GROUP BY ALL
)"""
HIGH_RISK_ALERTS_STREAM_SQL = with_views(
    "\nSELECT d.report_id AS id, d.ts AS timestamp, d.predicted_disease, d.probability, c.place_name, d.lang_code "
    "FROM diag d LEFT JOIN cellnames c ON c.cell_lat = d.cell_lat AND c.cell_lon = d.cell_lon WHERE d.risk_level = 'High'",
    "diag_scored",
).replace("\n\nSELECT d.report_id", ",\n" + _PLACES + "\nSELECT d.report_id", 1)
RISK_COUNTS_STREAM_SQL = with_views(
    "SELECT timezone('UTC', date_trunc('hour', timezone('UTC', ts))) AS window_start, risk_level, count(*) AS reports "
    "FROM diag WHERE received_at <= timezone('UTC', date_trunc('hour', timezone('UTC', ts))) + INTERVAL 25 HOUR GROUP BY ALL",
    "diag_scored",
)
REPORT_DEDUP_STREAM_SQL = "SELECT DISTINCT * FROM field_reports"
LATEST_WEATHER_STREAM_SQL = with_views(
    "SELECT cell_lat, cell_lon, obs_id, observed_at, temperature, humidity FROM (SELECT *, row_number() OVER "
    "(PARTITION BY cell_lat, cell_lon ORDER BY observed_at DESC, obs_id DESC) AS rn FROM obs) o WHERE rn = 1",
    "obs",
)
