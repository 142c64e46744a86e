"""Advice templates by language and the advice texts filled from them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldscan.functions import text as X
from fieldscan.functions.sql import lit, name

FALLBACK_KEY = "fallback"
ENGLISH = "en"
TEMPLATE_KEYS = ["high", "medium", "low", "fallback"]


def template_table(advice_templates: DataFrame) -> DataFrame:
    """One template per (template_key, lang_code); copies of a pair collapse."""
    return advice_templates.dropDuplicates(["template_key", "lang_code"])


def with_template(df: DataFrame, advice_templates: DataFrame) -> DataFrame:
    """Add ``template`` and ``advice_lang`` for ``template_key`` in language ``requested``.

    The requested language's template is used when it exists, else the English one; a NULL
    key gives NULL for both.
    """
    t = template_table(advice_templates)
    wanted = t.select(F.col("template_key").alias("_k1"), F.col("lang_code").alias("_l1"), F.col("template").alias("_t1"))
    english = t.filter(F.col("lang_code") == ENGLISH).select(F.col("template_key").alias("_k2"), F.col("template").alias("_t2"))
    out = df.join(wanted, (F.col("template_key") == F.col("_k1")) & (F.col("requested") == F.col("_l1")), "left")
    out = out.join(english, F.col("template_key") == F.col("_k2"), "left").drop("_k1", "_l1", "_k2")
    return out.withColumns(
        {
            "template": F.expr("coalesce(_t1, _t2)"),
            "advice_lang": F.expr(f"CASE WHEN _t1 IS NOT NULL THEN requested WHEN _t2 IS NOT NULL THEN {lit(ENGLISH)} END"),
        }
    ).drop("_t1", "_t2")


def risk_advice(template: str, disease: str, temperature: str, humidity: str) -> str:
    """Advice for a risk band: the disease and, where the template asks, the weather (SQL text)."""
    return X.fill_template(
        template,
        {
            "disease": name(disease),
            "temperature": X.temperature_text(temperature),
            "humidity": X.humidity_text(humidity),
        },
    )


def fallback_advice(template: str, crop: str, description: str) -> str:
    """Advice for an unsupported crop, quoting the crop and the farmer's description verbatim."""
    return X.fill_template(template, {"crop": name(crop), "description": name(description)})


PROMPT_PARTS = [
    "You are an expert agronomist. The farmer describes the crop as: '",
    "'. The ML model predicts '",
    "' with a '",
    "' risk level. Weather is ",
    "°C and ",
    "% humidity. Generate actionable advice in simple layman terms in the language: ",
    ".",
]


def prompt_text(description: str, disease: str, risk: str, temperature: str, humidity: str, language: str) -> str:
    """Prompt an advice-writing language model would receive for a scored report (SQL text)."""
    p = [lit(x) for x in PROMPT_PARTS]
    values = [name(description), name(disease), name(risk), X.temperature_text(temperature), X.humidity_text(humidity), name(language)]
    pieces = [p[0]]
    for value, text in zip(values, p[1:]):
        pieces += [value, text]
    return "concat(" + ", ".join(pieces) + ")"
