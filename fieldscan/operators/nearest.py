"""Nearest current weather reading of points whose own grid cell has none.

The search widens step by step.  Points and readings meet by cube of space and by time, first
in small cubes and then in wider ones; a point is settled once its best reading is
nearer than anything outside the cubes searched could be.  Only points without a near reading go
on to wider cubes; the last step's span the whole earth.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldscan.functions.geo import EARTH_KM, distance_km, space_km
from fieldscan.operators.weather import DEFAULT_TOLERANCE_SECONDS
from fieldscan.session import materialize

# Width of the first cubes, and how much wider each next step's are.
FIRST_KM = 40.0
WIDEN = 4
METRE = 3

READING = ["obs_id", "observed_at", "latitude", "longitude", "temperature", "humidity"]


def _cube(column: str, width: float) -> Column:
    return F.floor(F.col(column) / width)


def _chord(km: Column) -> Column:
    """Straight distance through the earth of two points ``km`` apart on its surface."""
    return 2 * EARTH_KM * F.sin(F.least(km / (2 * EARTH_KM), F.lit(3.141592653589793 / 2)))


def _search(points: DataFrame, readings: DataFrame, width: float, tolerance: int) -> DataFrame:
    """Best reading for each point within its cube and those around it: adds ``found`` (null when none)."""
    axes = ["x", "y", "z"]
    around = points.select("report_id", "timestamp", F.col("latitude").alias("lat"), F.col("longitude").alias("lon"), *axes)
    slot = f"floor(unix_micros({{}}) / {tolerance * 1_000_000})"
    for axis in axes:
        here = _cube(axis, width)
        around = around.withColumn(f"c{axis}", F.explode(F.array(here - 1, here, here + 1)))
    around = around.withColumn("slot", F.expr(slot.format("timestamp"))).drop(*axes)
    # A reading is current in its own slot of time and the next one.
    there = readings.select(*READING, *[_cube(a, width).alias(f"c{a}") for a in axes], F.expr(f"explode(array({slot.format('observed_at')}, {slot.format('observed_at')} + 1))").alias("slot"))
    current = F.expr(f"observed_at <= timestamp AND observed_at >= timestamp - make_dt_interval(0, 0, 0, {tolerance})")
    met = around.join(there, ["cx", "cy", "cz", "slot"]).where(current)
    km = F.round(distance_km("lat", "lon", "latitude", "longitude"), METRE)
    order = F.struct(km.alias("km"), (-F.unix_micros("observed_at")).alias("age"), (-F.col("obs_id")).alias("id"))
    best = met.groupBy("report_id").agg(F.min(F.struct(order.alias("order"), F.struct("obs_id", km.alias("distance_km"), "temperature", "humidity").alias("reading"))).alias("b"))
    return points.join(best.select("report_id", F.col("b.reading").alias("found")), "report_id", "left")


def nearest_reading(points: DataFrame, readings: DataFrame, tolerance: int = DEFAULT_TOLERANCE_SECONDS) -> DataFrame:
    """The nearest reading that is current at each point's time, however far away.

    ``points`` has distinct ``report_id`` with ``latitude``, ``longitude`` and ``timestamp``;
    ``readings`` has the columns of READING.  All coordinates must lie on the globe.  Returns
    ``report_id``, ``obs_id``, ``distance_km`` (to the metre), ``temperature`` and ``humidity``;
    of equally near readings the newest, then the one with the greatest obs_id.  A point
    without a current reading anywhere has nulls.
    """
    columns = ["report_id", "obs_id", "distance_km", "temperature", "humidity"]
    space = dict(zip("xyz", space_km(), strict=True))
    readings = materialize(readings.select(*READING).withColumns(space), "nearest_readings")
    open_points = materialize(points.select("report_id", "latitude", "longitude", "timestamp").withColumns(space), "nearest_points")
    width, settled = FIRST_KM, []
    while True:
        last = width >= 2 * EARTH_KM
        found = materialize(_search(open_points, readings, width, tolerance), "nearest_found")
        # Cubes next to a point's own reach at least their width; half a metre covers the rounding.
        near = F.coalesce(_chord(F.col("found.distance_km") + 0.0005) < width, F.lit(False)) | F.lit(last)
        settled.append(found.where(near).select("report_id", "found.*").select(*columns))
        open_points = found.where(~near).drop("found")
        if last or open_points.isEmpty():
            break
        width *= WIDEN
    out = settled[0]
    for more in settled[1:]:
        out = out.unionByName(more)
    return out
