"""Weather readings by grid cell and the as-of join of reports with them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldscan.functions.weather import CELL_DEGREES, grid_cell, parse_reply

# A reading is current for a report when it is at most this old at the report's time.
DEFAULT_TOLERANCE_SECONDS = 3 * 3600


def readings(weather_obs: DataFrame, cell_degrees: float = CELL_DEGREES) -> DataFrame:
    """Parsed weather rows with their grid cell (replayed copies are not removed here)."""
    parsed = weather_obs.select(
        "obs_id",
        "observed_at",
        "latitude",
        "longitude",
        F.expr(grid_cell("latitude", cell_degrees)).alias("cell_lat"),
        F.expr(grid_cell("longitude", cell_degrees)).alias("cell_lon"),
        F.expr(parse_reply("payload")).alias("_current"),
    )
    return parsed.select(
        "obs_id",
        "observed_at",
        "latitude",
        "longitude",
        "cell_lat",
        "cell_lon",
        F.col("_current.temperature_2m").alias("temperature"),
        F.col("_current.relative_humidity_2m").alias("humidity"),
    )


def with_cells(df: DataFrame, lat: str = "latitude", lon: str = "longitude", cell_degrees: float = CELL_DEGREES) -> DataFrame:
    return df.withColumns(
        {"cell_lat": F.expr(grid_cell(lat, cell_degrees)), "cell_lon": F.expr(grid_cell(lon, cell_degrees))}
    )


def latest_reading(
    reports: DataFrame,
    weather: DataFrame,
    time_col: str = "timestamp",
    tolerance_seconds: int = DEFAULT_TOLERANCE_SECONDS,
) -> DataFrame:
    """Left as-of join: each report gets the newest reading of its cell at most ``tolerance`` old.

    ``reports`` needs ``cell_lat``, ``cell_lon`` and ``time_col``; ``weather`` is the output
    of :func:`readings`.  The result is ``reports`` plus a struct column ``reading``
    (obs_id, observed_at, temperature, humidity), NULL when no reading qualifies.  A reading
    is taken whole, so a NULL field is never filled from another observation; among
    readings at the same instant the greater obs_id wins.

    Plan: reports and readings are unioned and sorted within (cell, time bucket) partitions;
    a running ``last(ignorenulls)`` carries the newest reading to each report.  Buckets are
    as wide as the tolerance and every reading is copied into the next bucket too, so each
    report sees all its candidates while no partition holds more than two buckets of one
    cell.  This avoids both an inequality join (rows multiply within a cell) and one hot
    partition per busy cell.  Copies of a reading are harmless: they are equal.
    """
    width = tolerance_seconds * 1_000_000
    bucket = f"floor(unix_micros(observed_at) / {width})"
    obs = weather.select(
        "cell_lat",
        "cell_lon",
        F.col("observed_at").alias("_t"),
        F.lit(0).alias("_side"),
        F.col("obs_id").alias("_obs_id"),
        F.struct("obs_id", "observed_at", "temperature", "humidity").alias("_reading"),
        F.expr(f"explode(array({bucket}, {bucket} + 1))").alias("_bucket"),
    )
    rep = reports.withColumns(
        {
            "_t": F.col(time_col),
            "_side": F.lit(1),
            "_bucket": F.expr(f"floor(unix_micros(`{time_col}`) / {width})"),
        }
    )
    both = rep.unionByName(obs, allowMissingColumns=True)
    running = (
        Window.partitionBy("cell_lat", "cell_lon", "_bucket")
        .orderBy("_t", "_side", "_obs_id")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    out = both.withColumn("reading", F.last("_reading", ignorenulls=True).over(running)).filter(F.col("_side") == 1)
    current = f"reading.observed_at >= `{time_col}` - make_dt_interval(0, 0, 0, {tolerance_seconds})"
    out = out.withColumn("reading", F.expr(f"CASE WHEN {current} THEN reading END"))
    return out.drop("_t", "_side", "_bucket", "_obs_id", "_reading")
