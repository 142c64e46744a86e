"""Place names of grid cells, from reverse-geocoded points."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldscan.functions.sql import lit
from fieldscan.functions.weather import CELL_DEGREES, grid_cell

UNNAMED_PLACE = "Known Area"
NAME_FIELDS = ["village", "town", "city", "county"]


def place_name_of(*fields: str) -> str:
    """First non-NULL, non-empty name among the fields, else 'Known Area' (SQL text)."""
    return "coalesce(" + ", ".join([f"nullif({f}, '')" for f in fields] + [lit(UNNAMED_PLACE)]) + ")"


def cell_places(place_names: DataFrame, cell_degrees: float = CELL_DEGREES) -> DataFrame:
    """One name per grid cell: the place row with the least place_id names it."""
    named = place_names.select(
        F.expr(grid_cell("latitude", cell_degrees)).alias("cell_lat"),
        F.expr(grid_cell("longitude", cell_degrees)).alias("cell_lon"),
        "place_id",
        F.expr(place_name_of(*NAME_FIELDS)).alias("place_name"),
    )
    return named.groupBy("cell_lat", "cell_lon").agg(F.min_by("place_name", "place_id").alias("place_name"))


def with_place(reports: DataFrame, place_names: DataFrame, cell_degrees: float = CELL_DEGREES) -> DataFrame:
    """Add ``place_name`` (NULL when the cell has no place row); reports need cell columns."""
    cells = cell_places(place_names, cell_degrees)
    return reports.join(cells, on=["cell_lat", "cell_lon"], how="left")
