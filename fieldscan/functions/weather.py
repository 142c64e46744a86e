"""Weather reply parsing and the grid cells reports and readings are matched on."""

from __future__ import annotations

from fieldscan.functions.sql import name

# Grid cell size in degrees.
CELL_DEGREES = 0.25

# The part of the weather service's reply that is read; any other key is ignored.
REPLY_SCHEMA = "struct<current: struct<temperature_2m: double, relative_humidity_2m: double>>"


def parse_reply(payload: str) -> str:
    """The reply's ``current`` struct (temperature_2m, relative_humidity_2m) from JSON text.

    A broken reply, a missing or non-object ``current`` or a missing, null or non-numeric
    value gives NULL for that field only; integers widen to double.  The reply is parsed as
    the only element of a list, so text after it or a second object makes it broken.
    """
    strict = "map('allowNonNumericNumbers', 'false', 'allowSingleQuotes', 'false')"
    parsed = f"from_json(concat('[', {name(payload)}, ']'), 'array<{REPLY_SCHEMA}>', {strict})"
    return f"get(get(filter(array({parsed}), r -> size(r) = 1), 0), 0).current"


def grid_cell(coordinate: str, cell_degrees: float = CELL_DEGREES) -> str:
    """Index of the grid cell holding a coordinate; floor keeps cells on both sides of 0 apart."""
    return f"CAST(floor({name(coordinate)} / {cell_degrees}D) AS BIGINT)"
