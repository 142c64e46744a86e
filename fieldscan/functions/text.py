"""Language codes, stored image paths, template filling and display formats (SQL text)."""

from __future__ import annotations

from fieldscan.functions.sql import lit, name

# First word of the farmer's language, lower-cased, to the code of the advice language.
LANGUAGE_CODES = {
    "hindi": "hi",
    "marathi": "mr",
    "telugu": "te",
    "tamil": "ta",
    "gujarati": "gu",
    "spanish": "es",
}
DEFAULT_LANGUAGE_CODE = "en"
ADVICE_LANGUAGES = ["en", "hi", "mr", "te", "ta", "gu", "es"]


def language_code(native_language: str) -> str:
    """Advice language code: the first run of non-white-space characters, lower-cased, mapped."""
    word = f"lower(regexp_extract({name(native_language)}, {lit(r'(?U)(\S+)')}, 1))"
    pairs = ", ".join(f"{lit(k)}, {lit(v)}" for k, v in LANGUAGE_CODES.items())
    return f"coalesce(try_element_at(map({pairs}), {word}), {lit(DEFAULT_LANGUAGE_CODE)})"


def image_path(report_id: str, kind: str, file_name: str, stamp: str) -> str:
    """Storage path ``<report_id>/<kind>_<yyyyMMddHHmmss>.<ext>`` of a named upload, else NULL.

    The extension is the text after the last dot of the uploaded name, case kept; a name
    without a dot is itself the extension.  Times are formatted in the session time zone (UTC).
    """
    n = name(file_name)
    return (
        f"CASE WHEN {n} IS NOT NULL AND {n} != '' THEN concat(CAST({name(report_id)} AS STRING), "
        f"{lit('/' + kind + '_')}, date_format({name(stamp)}, 'yyyyMMddHHmmss'), '.', "
        f"substring_index({n}, '.', -1)) END"
    )


def template_pieces(template: str, slots: list[str]) -> str:
    """Split a template into pieces: even positions are literal text, odd positions slot names.

    Slots are marked with a NUL character, which stored text does not contain.
    """
    pattern = r"\{(" + "|".join(slots) + r")\}"
    marked = f"regexp_replace({name(template)}, {lit(pattern)}, concat(char(0), '$1', char(0)))"
    return f"split({marked}, char(0))"


def fill_template(template: str, values: dict[str, str]) -> str:
    """Fill ``{slot}`` markers in one pass, so inserted text is never searched for slots again.

    ``values`` maps slot names to SQL expressions of the text to insert.
    """
    cases = " ".join(f"WHEN _p = {lit(k)} THEN {v}" for k, v in values.items())
    pieces = template_pieces(template, list(values))
    return (
        f"CASE WHEN {name(template)} IS NOT NULL THEN array_join(transform({pieces}, "
        f"(_p, _i) -> CASE WHEN _i % 2 = 1 THEN CASE {cases} ELSE _p END ELSE _p END), '') END"
    )


def temperature_text(temperature: str) -> str:
    """Temperature rounded half up to one decimal, or 'N/A'."""
    t = name(temperature)
    return f"CASE WHEN {t} IS NULL THEN 'N/A' ELSE format_string('%.1f', floor({t} * 10 + 0.5) / 10) END"


def humidity_text(humidity: str) -> str:
    """Relative humidity rounded half up to a whole number, or 'N/A'."""
    h = name(humidity)
    return f"CASE WHEN {h} IS NULL THEN 'N/A' ELSE CAST(floor({h} + 0.5) AS STRING) END"


def percent_text(probability: str) -> str:
    """Probability as a percentage with two decimals, rounded half up."""
    p = name(probability)
    return f"concat(format_string('%.2f', floor({p} * 10000 + 0.5) / 100), '%')"
