"""Looking ahead: weather before each disease, devices to warn, and next week's high-risk reports."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldscan.functions.geo import EARTH_KM, haversine, haversine_km, space_km
from fieldscan.functions.intake import FALLBACK_LATITUDE, FALLBACK_LONGITUDE
from fieldscan.operators.weather import readings
from fieldscan.plans.diagnose import scored_frame
from fieldscan.plans.outbreaks import week_start
from fieldscan.plans.views import with_views
from fieldscan.session import materialize
from fieldscan.sources.tables import Tables

CELL = ["cell_lat", "cell_lon"]
WARN_KM = 10.0
# A device counts as present for this long after a report.
PRESENT = "INTERVAL 7 DAYS"
# Side in km of the cubes that nearby points are matched by, and how far a point reaches into the cubes around its own.
CUBE_KM = 4 * WARN_KM
REACH_KM = WARN_KM + 0.005
# The same limits as a haversine and in degrees of latitude.
WARN_HAVERSINE = math.sin(WARN_KM / EARTH_KM / 2) ** 2
REACH_DEGREES = math.degrees(REACH_KM / EARTH_KM)
# The season's first week, and the weeks that are forecast.
FIRST_WEEK = dt.date(2026, 6, 1)
FORECAST_FROM, FORECAST_TO = dt.date(2026, 10, 5), dt.date(2026, 11, 23)
# Weeks behind a cell's share of all high-risk reports.
HISTORY = 8


def past_week_weather(reports: DataFrame, weather: DataFrame) -> DataFrame:
    """Add to each report the number and means of its cell's readings in the seven days up to it.

    ``reports`` has report_id, cell_lat, cell_lon and timestamp; ``weather`` is the output of
    ``readings``, one row per obs_id.  The readings of a week are those up to its end less
    those before its start.  Both are running totals, built from one total per cell and day
    and a running sum inside that day, so no report is paired with its readings.
    """
    measures = {
        "readings": F.lit(1),
        "temperatures": F.col("temperature").isNotNull().cast("int"),
        "temperature_sum": F.coalesce("temperature", F.lit(0.0)),
        "humidities": F.col("humidity").isNotNull().cast("int"),
        "humidity_sum": F.coalesce("humidity", F.lit(0.0)),
    }
    seen = weather.select(*CELL, F.col("observed_at").alias("at"), F.lit(1).alias("turn"), *[v.alias(k) for k, v in measures.items()])
    # At one instant a week's start comes before the readings and its end after them.
    edges = F.array(
        F.struct((F.col("timestamp") - F.expr("INTERVAL 7 DAYS")).alias("at"), F.lit(0).alias("turn")),
        F.struct(F.col("timestamp").alias("at"), F.lit(2).alias("turn")),
    )
    asked = reports.select("report_id", *CELL, F.inline(edges))
    both = asked.unionByName(seen, allowMissingColumns=True).withColumn("day", F.to_date("at"))
    days = both.groupBy(*CELL, "day").agg(*[F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in measures])
    before = Window.partitionBy(*CELL).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(*CELL, "day", *[F.coalesce(F.sum(m).over(before), F.lit(0)).alias(f"{m}_before") for m in measures])
    inside = Window.partitionBy(*CELL, "day").orderBy("at", "turn").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = both.select("report_id", *CELL, "day", "turn", *[F.coalesce(F.sum(m).over(inside), F.lit(0)).alias(m) for m in measures])
    sign = F.col("turn") - 1
    totals = (
        running.where("turn <> 1")
        .join(days, [*CELL, "day"])
        .groupBy("report_id")
        .agg(*[F.sum(sign * (F.col(m) + F.col(f"{m}_before"))).alias(m) for m in measures])
        .select(
            "report_id",
            "readings",
            F.expr("CASE WHEN temperatures > 0 THEN temperature_sum / temperatures END").alias("temperature"),
            F.expr("CASE WHEN humidities > 0 THEN humidity_sum / humidities END").alias("humidity"),
        )
    )
    return reports.join(totals, "report_id", "left")


def disease_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean weather of the week before a diagnosis, per disease and (NULL disease) over all of them."""
    diagnosed = scored_frame(spark, data_dir, weather=False, advice=False).where("risk_level IN ('Low', 'Medium', 'High')")
    diagnosed = materialize(diagnosed.select("report_id", *CELL, "timestamp", "predicted_disease"), "disease_weather")
    weather = readings(Tables(spark, data_dir).weather_obs).dropDuplicates(["obs_id"])
    return (
        past_week_weather(diagnosed, weather)
        .rollup("predicted_disease")
        .agg(
            F.count(F.lit(1)).alias("reports"),
            F.count_if(F.col("readings") > 0).alias("with_readings"),
            F.avg("temperature").alias("avg_temperature"),
            F.avg("humidity").alias("avg_humidity"),
        )
    )


def presences(rows: DataFrame) -> DataFrame:
    """Periods in which each device counts as present at each of its points: ``since`` and ``until``.

    Reports at most PRESENT apart make one period.  They are first reduced to one row a day,
    so a device that sends a large share of all reports is no large group.
    """
    point = ["device_id", "latitude", "longitude"]
    days = rows.groupBy(*point, F.to_date("timestamp").alias("day")).agg(F.min("timestamp").alias("since"), F.max("timestamp").alias("last"))
    order = Window.partitionBy(*point).orderBy("day")
    starts = F.coalesce(F.col("since") > F.lag("last").over(order) + F.expr(PRESENT), F.lit(True))
    periods = days.withColumn("starts", starts.cast("int")).withColumn("period", F.sum("starts").over(order))
    return periods.groupBy(*point, "period").agg(F.min("since").alias("since"), (F.max("last") + F.expr(PRESENT)).alias("until")).drop("period")


def warned_devices(rows: DataFrame) -> DataFrame:
    """Per device and date, the alerts of other devices within WARN_KM and PRESENT of its reports, and the nearest one's distance.

    Alerts and presences meet by week and by cube of space, and exact times and distances
    decide.  An alert lies in one cube, which gets every presence in its reach.  So each cube
    counts its alerts where they met, and only counts travel on.  An alert near several
    points of a device is one bit of a set of 64, so it counts once.
    """
    cubes = ["x", "y", "z"]
    number = F.row_number().over(Window.partitionBy(*cubes, "alert_date").orderBy("report_id")) - 1
    alerts = (
        rows.where("risk_level = 'High'")
        .select(
            "report_id",
            F.col("device_id").alias("alert_device"),
            F.col("timestamp").alias("alert_at"),
            F.to_date("timestamp").alias("alert_date"),
            F.col("latitude").alias("alert_lat"),
            F.col("longitude").alias("alert_lon"),
            week_start().alias("week"),
            *[F.floor(at / CUBE_KM).alias(c) for c, at in zip(cubes, space_km(), strict=True)],
        )
        .withColumn("number", number)
        .select("*", F.expr("number div 64").alias("block"), F.expr("shiftleft(1L, number % 64)").alias("bit"))
        .drop("report_id", "number")
    )
    present = presences(rows).select(
        "*",
        F.explode(F.sequence(week_start("since"), week_start("until"), F.expr("INTERVAL 7 DAYS"))).alias("week"),
        *[F.array_distinct(F.array(*[F.floor((at + reach) / CUBE_KM) for reach in (-REACH_KM, REACH_KM)])).alias(c) for c, at in zip(cubes, space_km(), strict=True)],
    )
    for c in cubes:
        present = present.withColumn(c, F.explode(c))
    area = ["week", *cubes, "device_id", "alert_date"]
    return (
        alerts.join(present, ["week", *cubes])
        .where(f"alert_device <> device_id AND alert_at BETWEEN since AND until AND abs(latitude - alert_lat) <= {REACH_DEGREES!r}D")
        .withColumn("apart", F.expr(haversine("alert_lat", "alert_lon", "latitude", "longitude")))
        .where(F.col("apart") <= WARN_HAVERSINE)
        .groupBy(*area, "block")
        .agg(F.bit_or("bit").alias("bits"), F.min("apart").alias("apart"))
        .groupBy(*area)
        .agg(F.sum(F.bit_count("bits")).alias("alerts"), F.min("apart").alias("apart"))
        .groupBy("device_id", "alert_date")
        .agg(F.sum("alerts").alias("alerts"), F.min("apart").alias("apart"))
        .select("device_id", "alert_date", "alerts", haversine_km("apart").alias("nearest_km"))
    )


def outbreak_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices to warn per day: they reported in the week before within 10 km of another device's High diagnosis.

    Points off the globe and the browser's default point take no part.
    """
    rows = scored_frame(spark, data_dir, weather=False, advice=False).where("is_supported").where(
        f"latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT (latitude = {FALLBACK_LATITUDE}D AND longitude = {FALLBACK_LONGITUDE}D)"
    )
    return warned_devices(materialize(rows.select("report_id", "device_id", "timestamp", "latitude", "longitude", "risk_level"), "warning_rows"))


def outbreak_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """High-risk reports expected per cell and week from the weeks before, beside the actual count.

    The season's course in all cells together and the cell's share of it give an expected
    count.  A linear model, fitted on the weeks before FORECAST_FROM, weighs it by the last
    week's count and weather.  Every input of a forecast was known when its week began.
    """
    rows = scored_frame(spark, data_dir, weather=False, advice=False).where("is_supported")
    counts = materialize(
        rows.groupBy(*CELL, week_start().alias("week_start")).agg(F.count_if(F.col("risk_level") == "High").alias("high_reports")), "weekly_counts"
    )
    weather = (
        readings(Tables(spark, data_dir).weather_obs)
        .dropDuplicates(["obs_id"])
        .groupBy(*CELL, week_start("observed_at").alias("week_start"))
        .agg(F.avg("temperature").alias("temperature"), F.avg("humidity").alias("humidity"))
    )
    weeks = F.sequence(F.lit(FIRST_WEEK), F.lit(FORECAST_TO), F.expr("INTERVAL 7 DAYS"))
    cells = counts.where(F.col("week_start") < F.lit(FORECAST_FROM)).select(*CELL).distinct()
    grid = cells.withColumn("week_start", F.explode(weeks)).join(counts, [*CELL, "week_start"], "left").join(weather, [*CELL, "week_start"], "left")
    grid = materialize(grid.fillna(0, ["high_reports"]), "forecast_grid")
    order, season = Window.partitionBy(*CELL).orderBy("week_start"), Window.orderBy("week_start")
    # One row per week: the level of the last two weeks, carried on at the pace of the last three.
    course = (
        grid.groupBy("week_start")
        .agg(F.sum("high_reports").alias("n"))
        .withColumn("level", F.sum("n").over(season.rowsBetween(-2, -1)) / 2)
        .withColumn("pace", (F.col("level") + 0.5) / (F.lag("level").over(season) + 0.5))
        .withColumn("history", F.sum("n").over(season.rowsBetween(-HISTORY, -1)))
        .select("week_start", "history", (F.col("level") * F.pow(F.greatest(F.least("pace", F.lit(2.0)), F.lit(0.5)), F.lit(1.5))).alias("course"))
    )
    share = F.sum("high_reports").over(order.rowsBetween(-HISTORY, -1)) / F.greatest("history", F.lit(1))
    # A week without readings counts as an ordinary one.
    warmth = F.coalesce((F.lag("temperature").over(order) - 27) / 10, F.lit(0.0))
    damp = F.coalesce((F.lag("humidity").over(order) - 70) / 20, F.lit(0.0))
    known = grid.join(course, "week_start").select(
        *CELL,
        "week_start",
        "high_reports",
        F.lag("high_reports").over(order).cast("double").alias("last_week"),
        (share * F.col("course")).alias("expected"),
        (share * F.col("course") * warmth).alias("warm"),
        (share * F.col("course") * damp).alias("damp"),
    )
    known = known.where(F.col("week_start") >= F.lit(FIRST_WEEK + dt.timedelta(weeks=4)))
    inputs = VectorAssembler(inputCols=["last_week", "expected", "warm", "damp"], outputCol="features")
    known = materialize(inputs.transform(known), "forecast_inputs")
    past = known.where(F.col("week_start") < F.lit(FORECAST_FROM))
    asked = known.where(F.col("week_start") >= F.lit(FORECAST_FROM))
    if past.isEmpty():
        return asked.select(*CELL, "week_start", F.lit(0.0).alias("forecast"), "high_reports")
    model = LinearRegression(labelCol="high_reports", regParam=0.01, fitIntercept=False).fit(past)
    return model.transform(asked).select(*CELL, "week_start", F.greatest("prediction", F.lit(0.0)).alias("forecast"), "high_reports")


# Reference SQL (DuckDB) stating what each job returns; tests compare the jobs with it.
DISEASE_WEATHER_SQL = with_views(
    """SELECT predicted_disease, count(*) AS reports, count(*) FILTER (WHERE n > 0) AS with_readings, avg(t) AS avg_temperature, avg(h) AS avg_humidity
FROM (
  SELECT d.report_id, d.predicted_disease, count(o.obs_id) AS n, avg(o.temperature) AS t, avg(o.humidity) AS h
  FROM diag d LEFT JOIN obs o ON o.cell_lat = d.cell_lat AND o.cell_lon = d.cell_lon AND o.observed_at BETWEEN d.ts - INTERVAL 7 DAY AND d.ts
  WHERE d.risk_level IN ('Low', 'Medium', 'High') GROUP BY ALL) x
GROUP BY ROLLUP (predicted_disease)""",
    "diag_scored",
    "obs",
)
OUTBREAK_WARNINGS_SQL = with_views(
    """SELECT device_id, alert_date, count(DISTINCT report_id) AS alerts, min(km) AS nearest_km FROM (
  SELECT r.device_id, CAST(timezone('UTC', a.ts) AS DATE) AS alert_date, a.report_id,
    2 * 6371.0 * asin(least(1.0, sqrt(pow(sin(radians(r.latitude - a.latitude) / 2), 2)
      + cos(radians(a.latitude)) * cos(radians(r.latitude)) * pow(sin(radians(r.longitude - a.longitude) / 2), 2)))) AS km
  FROM placed a JOIN placed r ON r.device_id <> a.device_id AND r.ts BETWEEN a.ts - INTERVAL 7 DAY AND a.ts
  WHERE a.risk_level = 'High') x
WHERE km <= 10 GROUP BY ALL""",
    "diag_scored",
).replace(
    "\nSELECT device_id, alert_date",
    """,
placed AS (SELECT * FROM diag WHERE is_supported AND abs(latitude) <= 90 AND abs(longitude) <= 180
  AND NOT (latitude = 28.6139 AND longitude = 77.2090))
SELECT device_id, alert_date""",
    1,
)
