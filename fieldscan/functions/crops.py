"""Crop and soil identification rules (SQL text over column names)."""

from __future__ import annotations

from fieldscan.functions.sql import lit, name

# Crop words searched in the description and crop image path, in priority order.
CROP_KEYWORDS = ["cotton", "wheat", "rice", "tomato"]
# Crop reported when nothing else identifies it.
DEFAULT_DETECTED_CROP = "soybean"
# Explicit choices that do not name a crop (compared lower-cased).
NON_CROP_CHOICES = ["unknown", "other", ""]

SOIL_WITH_IMAGE = "black soil"
SOIL_WITHOUT_IMAGE = "alluvial"

# Crop list used when the published configuration is unreadable.
DEFAULT_SUPPORTED_CROPS = ["soybean", "soya bean", "soybeans"]


def detect_crop(explicit_crop: str, description: str, crop_image_path: str) -> str:
    """Crop of a report: the explicit choice, else the first crop word found, else soybean.

    ``explicit_crop`` and ``description`` are the values after the form defaults; the crop
    image path is the generated storage path (NULL when no image was named).  Matching is
    on lower-cased text, as substrings, with no trimming.
    """
    chosen = f"lower({name(explicit_crop)})"
    text = f"lower(coalesce({name(description)}, ''))"
    path = f"lower(coalesce({name(crop_image_path)}, ''))"
    skip = ", ".join(lit(c) for c in NON_CROP_CHOICES)
    parts = [f"CASE WHEN {chosen} IS NOT NULL AND {chosen} NOT IN ({skip}) THEN {chosen}"]
    for word in CROP_KEYWORDS:
        parts.append(f"WHEN contains({text}, {lit(word)}) OR contains({path}, {lit(word)}) THEN {lit(word)}")
    parts.append(f"ELSE {lit(DEFAULT_DETECTED_CROP)} END")
    return " ".join(parts)


def infer_soil(soil_image_name: str) -> str:
    """Soil type from whether a soil photo was named (white space alone counts as a name)."""
    c = name(soil_image_name)
    return f"CASE WHEN {c} IS NOT NULL AND {c} != '' THEN {lit(SOIL_WITH_IMAGE)} ELSE {lit(SOIL_WITHOUT_IMAGE)} END"
