"""Explicit schemas of the input tables and of the stored result tables."""

from __future__ import annotations

from pyspark.sql import types as T

ATTR_COLUMNS = [f"attr_{i}" for i in range(1, 11)] + ["attr_35"]


def _attrs() -> list[T.StructField]:
    return [T.StructField(c, T.DoubleType()) for c in ATTR_COLUMNS]


FIELD_REPORTS = T.StructType(
    [
        T.StructField("report_id", T.LongType()),
        T.StructField("device_id", T.LongType()),
        T.StructField("submitted_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("latitude", T.StringType()),
        T.StructField("longitude", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("native_language", T.StringType()),
        T.StructField("explicit_crop_type", T.StringType()),
        T.StructField("crop_image_name", T.StringType()),
        T.StructField("soil_image_name", T.StringType()),
        *_attrs(),
    ]
)

REPORT_IMAGES = T.StructType(
    [
        T.StructField("image_id", T.LongType()),
        T.StructField("report_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("uploaded_at", T.TimestampType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

WEATHER_OBS = T.StructType(
    [
        T.StructField("obs_id", T.LongType()),
        T.StructField("observed_at", T.TimestampType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("payload", T.StringType()),
    ]
)

LABELLED_REPORTS = T.StructType(
    [
        T.StructField("report_id", T.LongType()),
        *_attrs(),
        T.StructField("disease", T.StringType()),
        T.StructField("labelled_at", T.TimestampType()),
    ]
)

MODEL_SCORES = T.StructType(
    [
        T.StructField("score_id", T.LongType()),
        T.StructField("report_id", T.LongType()),
        T.StructField("model_version", T.StringType()),
        T.StructField("scored_at", T.TimestampType()),
        T.StructField("classes", T.ArrayType(T.IntegerType())),
        T.StructField("probs", T.ArrayType(T.DoubleType())),
    ]
)

PLACE_NAMES = T.StructType(
    [
        T.StructField("place_id", T.LongType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("village", T.StringType()),
        T.StructField("town", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("county", T.StringType()),
    ]
)

CROP_CONFIG = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("published_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

DISEASE_CLASSES = T.StructType(
    [
        T.StructField("class_id", T.IntegerType()),
        T.StructField("disease", T.StringType()),
    ]
)

ADVICE_TEMPLATES = T.StructType(
    [
        T.StructField("template_key", T.StringType()),
        T.StructField("lang_code", T.StringType()),
        T.StructField("template", T.StringType()),
    ]
)

INPUT_TABLES: dict[str, T.StructType] = {
    "field_reports": FIELD_REPORTS,
    "report_images": REPORT_IMAGES,
    "weather_obs": WEATHER_OBS,
    "labelled_reports": LABELLED_REPORTS,
    "model_scores": MODEL_SCORES,
    "place_names": PLACE_NAMES,
    "crop_config": CROP_CONFIG,
    "disease_classes": DISEASE_CLASSES,
    "advice_templates": ADVICE_TEMPLATES,
}

# The nine fields of a diagnosis response.
RESPONSE_COLUMNS = [
    "id",
    "timestamp",
    "predicted_disease",
    "probability",
    "risk_level",
    "temperature",
    "humidity",
    "llm_recommendations",
    "is_supported",
]

# Stored table of supported reports' results.
PREDICTIONS_COLUMNS = [
    "id",
    "timestamp",
    "description",
    "crop_image_path",
    "soil_image_path",
    "native_language",
    *ATTR_COLUMNS,
    "temperature",
    "humidity",
    "predicted_disease",
    "probability",
    "risk_level",
    "llm_recommendations",
    "report_date",
]

# Stored table of reports whose crop the model does not cover.
UNSUPPORTED_COLUMNS = [
    "id",
    "timestamp",
    "description",
    "crop_image_path",
    "soil_image_path",
    "native_language",
    "extracted_crop_type",
    "extracted_soil_type",
    "latitude",
    "longitude",
    "llm_estimate",
    "report_date",
]

REJECTS_COLUMNS = ["report_id", "error", "raw_latitude", "raw_longitude", "received_at", "report_date"]
