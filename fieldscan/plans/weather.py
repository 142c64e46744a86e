"""Weather jobs: parsing replies, storing readings by cell, and the as-of join with reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldscan.operators.nearest import nearest_reading
from fieldscan.operators.weather import latest_reading, readings, with_cells
from fieldscan.session import materialize, store_dir
from fieldscan.sources import sinks
from fieldscan.sources.tables import Tables
from fieldscan.plans.views import with_views

READING_COLUMNS = ["obs_id", "observed_at", "latitude", "longitude", "cell_lat", "cell_lon", "temperature", "humidity"]


def distinct_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed readings, one per obs_id (replayed replies are copies)."""
    return readings(Tables(spark, data_dir).weather_obs).dropDuplicates(["obs_id"])


def weather_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature and humidity of each logged reply; broken or partial JSON gives NULLs."""
    return distinct_readings(spark, data_dir).select("obs_id", "temperature", "humidity")


def weather_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed readings by grid cell, one per obs_id, stored keyed by obs_id and partitioned by date."""
    rows = materialize(distinct_readings(spark, data_dir).select(*READING_COLUMNS), "weather_intake")
    stored = rows.withColumn("obs_date", F.to_date("observed_at"))
    sinks.append_new(stored, store_dir(spark, data_dir, "weather_intake") + "/readings", ["obs_id"], "obs_date")
    return rows


def enriched_reports(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    """Accepted reports with ``columns`` and the current reading (struct ``reading``).

    The as-of join runs on the raw rows' narrow keys; copies collapse afterwards.
    """
    from fieldscan.operators import reports as R

    cols = list(dict.fromkeys(["report_id", "timestamp", "latitude", "longitude", *columns]))
    raw = R.accepted(R.prepare(Tables(spark, data_dir).field_reports).select(*cols, "error")).drop("error")
    joined = latest_reading(with_cells(raw), readings(Tables(spark, data_dir).weather_obs))
    return joined.dropDuplicates(["report_id"])


def weather_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reading current at each accepted report's cell and time, or NULLs."""
    df = enriched_reports(spark, data_dir, [])
    return df.select("report_id", "reading.obs_id", "reading.temperature", "reading.humidity")


def weather_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """For reports without a current reading in their own grid cell, the nearest current one and its distance.

    Only readings with both temperature and humidity count, and only points on the globe.
    """
    on_globe = "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"
    missing = enriched_reports(spark, data_dir, []).where("reading IS NULL").where(on_globe)
    usable = distinct_readings(spark, data_dir).where("temperature IS NOT NULL AND humidity IS NOT NULL").where(on_globe)
    return nearest_reading(missing, usable)


def weather_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per report date: accepted reports, those with a current reading, with temperature, humidity."""
    df = enriched_reports(spark, data_dir, ["report_date"])
    return df.groupBy("report_date").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count("reading.obs_id").alias("matched"),
        F.count("reading.temperature").alias("with_temperature"),
        F.count("reading.humidity").alias("with_humidity"),
    )


def weather_daily_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cell and day: readings, temperature range and mean, mean humidity.

    Replies are collapsed on obs_id first (a uniform key); the per-cell aggregation then
    runs with map-side partial aggregation, so a busy cell does not load one task.
    """
    df = distinct_readings(spark, data_dir).select(
        "cell_lat", "cell_lon", F.to_date("observed_at").alias("obs_date"), "temperature", "humidity"
    )
    return df.groupBy("cell_lat", "cell_lon", "obs_date").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"),
        F.avg("temperature").alias("avg_temperature"),
        F.avg("humidity").alias("avg_humidity"),
    )


# Reference SQL (DuckDB) stating what each job returns; tests compare the jobs with it.
WEATHER_PARSE_SQL = with_views("SELECT obs_id, temperature, humidity FROM obs", "obs")
WEATHER_INTAKE_SQL = with_views(
    "SELECT obs_id, observed_at, latitude, longitude, cell_lat, cell_lon, temperature, humidity FROM obs", "obs"
)
WEATHER_ENRICH_SQL = with_views("SELECT report_id, obs_id, temperature, humidity FROM enriched", "enriched")
WEATHER_COVERAGE_SQL = with_views(
    "SELECT report_date, count(*) AS reports, count(obs_id) AS matched, count(temperature) AS with_temperature, "
    "count(humidity) AS with_humidity FROM enriched GROUP BY report_date",
    "enriched",
)
WEATHER_DAILY_CELL_SQL = with_views(
    "SELECT cell_lat, cell_lon, CAST(timezone('UTC', observed_at) AS DATE) AS obs_date, count(*) AS readings, "
    "min(temperature) AS min_temperature, max(temperature) AS max_temperature, avg(temperature) AS avg_temperature, "
    "avg(humidity) AS avg_humidity FROM obs GROUP BY ALL",
    "obs",
)
WEATHER_NEAREST_SQL = with_views(
    """near AS (
  SELECT e.report_id, o.obs_id, o.observed_at, o.temperature, o.humidity, round(2 * 6371 * asin(least(1, sqrt(
    pow(sin(radians(o.latitude - e.latitude) / 2), 2)
    + cos(radians(e.latitude)) * cos(radians(o.latitude)) * pow(sin(radians(o.longitude - e.longitude) / 2), 2)))), 3) AS distance_km
  FROM enriched e JOIN obs o ON o.observed_at BETWEEN e.ts - INTERVAL 3 HOUR AND e.ts
  WHERE e.obs_id IS NULL AND o.temperature IS NOT NULL AND o.humidity IS NOT NULL
    AND o.latitude BETWEEN -90 AND 90 AND o.longitude BETWEEN -180 AND 180
),
best AS (SELECT *, row_number() OVER (PARTITION BY report_id ORDER BY distance_km, observed_at DESC, obs_id DESC) AS rk FROM near)
SELECT e.report_id, b.obs_id, b.distance_km, b.temperature, b.humidity
FROM enriched e LEFT JOIN (SELECT * FROM best WHERE rk = 1) b ON b.report_id = e.report_id
WHERE e.obs_id IS NULL AND e.latitude BETWEEN -90 AND 90 AND e.longitude BETWEEN -180 AND 180""",
    "enriched",
).replace("\nnear AS (", ",\nnear AS (", 1)
