"""Reports without a location get the default point; a location that can't be read does not."""

from __future__ import annotations

from fieldscan.plans.intake import coordinate_fallback
from fieldscan.schemas import INPUT_TABLES


def test_coordinate_fallback(spark, tmp_path):
    cases = {
        1: ("21.5", " 78.25 ", (21.5, 78.25, False, None)),
        2: (None, "78", (28.6139, 77.209, True, None)),
        3: ("21", " \t", (28.6139, 77.209, True, None)),
        4: ("abc", "78", (None, 78.0, False, "invalid coordinates")),
        5: ("nan", "", (28.6139, 77.209, True, None)),
    }
    schema = INPUT_TABLES["field_reports"]
    rows = [{"report_id": i, "latitude": lat, "longitude": lon} for i, (lat, lon, _) in cases.items()]
    spark.createDataFrame(rows * 2, "report_id long, latitude string, longitude string").selectExpr(
        *[f.name if f.name in rows[0] else f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in schema]
    ).write.parquet(str(tmp_path / "field_reports.parquet"))
    got = {r.report_id: (r.latitude, r.longitude, r.fallback_used, r.error) for r in coordinate_fallback(spark, str(tmp_path)).collect()}
    assert got == {i: want for i, (_, _, want) in cases.items()}
