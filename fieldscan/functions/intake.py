"""Form defaults, coordinate parsing and record stamping of field reports.

Each rule takes column names (or parenthesised SQL expressions) and returns SQL text;
``column(...)`` turns it into a Column.
"""

from __future__ import annotations

from fieldscan.functions.sql import lit, name

# Defaults the report form applies to fields left out.
DEFAULT_DESCRIPTION = ""
DEFAULT_LANGUAGE = "English"
DEFAULT_CROP = "Unknown"

# The browser's fallback point when the device gives no location.
FALLBACK_LATITUDE = "28.6139"
FALLBACK_LONGITUDE = "77.2090"

MISSING_COORDINATES = "missing coordinates"
INVALID_COORDINATES = "invalid coordinates"

# Leading or trailing white space, Unicode-aware (tab and no-break space included).
EDGE_SPACE = r"(?U)^\s+|\s+$"
# A plain decimal number: sign, digits with an optional fraction or a point and digits, exponent.
DECIMAL = r"^[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def default_description(c: str) -> str:
    return f"coalesce({name(c)}, {lit(DEFAULT_DESCRIPTION)})"


def default_language(c: str) -> str:
    c = name(c)
    return f"CASE WHEN {c} IS NULL OR {c} = '' THEN {lit(DEFAULT_LANGUAGE)} ELSE {c} END"


def default_crop(c: str) -> str:
    c = name(c)
    return f"CASE WHEN {c} IS NULL OR {c} = '' THEN {lit(DEFAULT_CROP)} ELSE {c} END"


def trimmed(c: str) -> str:
    """Text without leading and trailing white space."""
    return f"regexp_replace({name(c)}, {lit(EDGE_SPACE)}, '')"


def is_blank(c: str) -> str:
    """NULL, or nothing but white space."""
    return f"({name(c)} IS NULL OR {trimmed(c)} = '')"


def parse_coordinate(c: str) -> str:
    """Coordinate text as a finite double; NULL unless it is a plain decimal number."""
    t = trimmed(c)
    v = f"(CASE WHEN {t} RLIKE {lit(DECIMAL)} THEN try_cast({t} AS DOUBLE) END)"
    return f"(CASE WHEN NOT isnan({v}) AND abs({v}) <= 1.7976931348623157E308 THEN {v} END)"


def coordinate_error(raw_lat: str, raw_lon: str, lat: str, lon: str) -> str:
    """Rejection reason of a report's coordinates, NULL when both parse."""
    return (
        f"CASE WHEN {is_blank(raw_lat)} OR {is_blank(raw_lon)} THEN {lit(MISSING_COORDINATES)} "
        f"WHEN {name(lat)} IS NULL OR {name(lon)} IS NULL THEN {lit(INVALID_COORDINATES)} END"
    )


def record_time(submitted_at: str, received_at: str) -> str:
    """Time of record: when the phone submitted the report, else when it arrived."""
    return f"coalesce({name(submitted_at)}, {name(received_at)})"
