"""Place names of reports and the crop mix by place."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldscan.operators.places import with_place
from fieldscan.operators.weather import with_cells
from fieldscan.plans.common import accepted_reports, routed_reports
from fieldscan.sources.tables import Tables
from fieldscan.plans.views import with_views


def place_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name of each accepted report's place, from the names on its grid cell."""
    df = with_cells(accepted_reports(spark, data_dir, ["report_id", "latitude", "longitude"]))
    return with_place(df, Tables(spark, data_dir).place_names).select("report_id", "place_name")


def crop_mix_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted reports per place name and detected crop, with those routed to the fallback."""
    df = with_cells(routed_reports(spark, data_dir, ["report_id", "latitude", "longitude"]))
    df = with_place(df, Tables(spark, data_dir).place_names)
    return df.groupBy("place_name", "crop_type").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_if(~F.col("is_supported")).alias("unsupported"),
    )


# Reference SQL (DuckDB) stating what each job returns; tests compare the jobs with it.
_PLACES_VIEW = """cellnames AS (
  SELECT cell_lat, cell_lon, arg_min(place_name, place_id) AS place_name FROM (
    SELECT CAST(floor(latitude / 0.25) AS BIGINT) AS cell_lat, CAST(floor(longitude / 0.25) AS BIGINT) AS cell_lon, place_id,
      coalesce(nullif(village, ''), nullif(town, ''), nullif(city, ''), nullif(county, ''), 'Known Area') AS place_name
    FROM place_names) p GROUP BY ALL
)"""
PLACE_LOOKUP_SQL = with_views(
    "SELECT r.report_id, c.place_name FROM routed r LEFT JOIN cellnames c ON c.cell_lat = r.cell_lat AND c.cell_lon = r.cell_lon",
    "routed",
).replace("\nSELECT r.report_id", ",\n" + _PLACES_VIEW + "\nSELECT r.report_id", 1)
CROP_MIX_BY_PLACE_SQL = with_views(
    "SELECT c.place_name, r.crop_type, count(*) AS reports, count(*) FILTER (WHERE NOT r.is_supported) AS unsupported "
    "FROM routed r LEFT JOIN cellnames c ON c.cell_lat = r.cell_lat AND c.cell_lon = r.cell_lon GROUP BY ALL",
    "routed",
).replace("\nSELECT c.place_name", ",\n" + _PLACES_VIEW + "\nSELECT c.place_name", 1)
