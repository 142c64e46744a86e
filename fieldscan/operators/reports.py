"""Intake of field reports: form defaults, coordinate checks, stamps, features, dedup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldscan.functions import crops as C
from fieldscan.functions import intake as I
from fieldscan.functions import text as X
from fieldscan.schemas import ATTR_COLUMNS


def with_defaults(reports: DataFrame) -> DataFrame:
    """Fill the form defaults: empty description, English, Unknown crop."""
    return reports.withColumns(
        {
            "description": F.expr(I.default_description("description")),
            "native_language": F.expr(I.default_language("native_language")),
            "explicit_crop_type": F.expr(I.default_crop("explicit_crop_type")),
        }
    )


def with_coordinate_fallback(reports: DataFrame) -> DataFrame:
    """Give reports without a location the browser's default point (before validation).

    When either coordinate is NULL or blank both are replaced and ``fallback_used`` is set;
    a present but unparseable value is left for validation to reject.
    """
    missing = f"({I.is_blank('latitude')} OR {I.is_blank('longitude')})"
    return reports.withColumn("fallback_used", F.expr(missing)).withColumns(
        {
            "latitude": F.expr(f"CASE WHEN fallback_used THEN '{I.FALLBACK_LATITUDE}' ELSE latitude END"),
            "longitude": F.expr(f"CASE WHEN fallback_used THEN '{I.FALLBACK_LONGITUDE}' ELSE longitude END"),
        }
    )


def with_validation(reports: DataFrame) -> DataFrame:
    """Parse coordinates; keep the raw text and add the rejection reason (NULL when accepted)."""
    out = reports.withColumnsRenamed({"latitude": "raw_latitude", "longitude": "raw_longitude"})
    out = out.withColumns(
        {"latitude": F.expr(I.parse_coordinate("raw_latitude")), "longitude": F.expr(I.parse_coordinate("raw_longitude"))}
    )
    return out.withColumn(
        "error", F.expr(I.coordinate_error("raw_latitude", "raw_longitude", "latitude", "longitude"))
    )


def with_stamp(reports: DataFrame) -> DataFrame:
    """Record time (submitted, else received) and its UTC date; no run clock is involved."""
    return reports.withColumn("timestamp", F.expr(I.record_time("submitted_at", "received_at"))).withColumn(
        "report_date", F.to_date("timestamp")
    )


def with_raw_crop(reports: DataFrame) -> DataFrame:
    """Add ``crop_type`` computed straight from raw report columns (defaults applied inline).

    Detecting the crop before copies are collapsed means the long description text need not
    travel through that shuffle when nothing after it reads the description.
    """
    explicit = f"({I.default_crop('explicit_crop_type')})"
    description = f"({I.default_description('description')})"
    stamp = f"({I.record_time('submitted_at', 'received_at')})"
    path = f"({X.image_path('report_id', 'crop', 'crop_image_name', stamp)})"
    return reports.withColumn("crop_type", F.expr(C.detect_crop(explicit, description, path)))


def with_features(reports: DataFrame) -> DataFrame:
    """Image paths, detected crop, soil type and advice language of stamped, defaulted reports.

    A ``crop_type`` already present (see :func:`with_raw_crop`) is kept.
    """
    out = reports.withColumns(
        {
            "crop_image_path": F.expr(X.image_path("report_id", "crop", "crop_image_name", "timestamp")),
            "soil_image_path": F.expr(X.image_path("report_id", "soil", "soil_image_name", "timestamp")),
            "soil_type": F.expr(C.infer_soil("soil_image_name")),
            "lang_code": F.expr(X.language_code("native_language")),
        }
    )
    if "crop_type" in reports.columns:
        return out
    return out.withColumn("crop_type", F.expr(C.detect_crop("explicit_crop_type", "description", "crop_image_path")))


def with_filled_attributes(reports: DataFrame) -> DataFrame:
    """Questionnaire attributes with gaps read as 0.0."""
    return reports.withColumns({c: F.expr(f"coalesce({c}, 0D)") for c in ATTR_COLUMNS})


def prepare(reports: DataFrame, coordinate_fallback: bool = False) -> DataFrame:
    """All per-row derivations of raw reports, as narrow projections.

    Nothing here shuffles; Catalyst prunes whatever a caller does not select.
    """
    out = with_defaults(reports)
    if coordinate_fallback:
        out = with_coordinate_fallback(out)
    return with_features(with_stamp(with_validation(out)))


def one_per_report(df: DataFrame) -> DataFrame:
    """One row per report_id (repeated rows are copies); select narrow columns first."""
    return df.dropDuplicates(["report_id"])


def accepted(df: DataFrame) -> DataFrame:
    return df.filter(F.col("error").isNull())


def rejected(df: DataFrame) -> DataFrame:
    return df.filter(F.col("error").isNotNull())


def attribute_columns(df: DataFrame, prefix: str = "attr_") -> list[str]:
    """Columns whose names start with ``prefix``, ordered by the number after it."""

    def number(col: str) -> tuple[int, str]:
        suffix = col[len(prefix):]
        return (int(suffix), col) if suffix.isdigit() else (10**9, col)

    return sorted((c for c in df.columns if c.startswith(prefix)), key=number)
