"""The supported-crop list, loaded from the latest published crop configuration."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldscan.functions.crops import DEFAULT_SUPPORTED_CROPS


def _crop_list(body: Column) -> Column:
    """Lower-cased ``supported_crops`` of a JSON object, [] without the key, the default if not an object."""
    # Parsed as the only element of a list, so text after the object makes the body broken.
    listing = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))
    doc = F.try_variant_get(listing, "$[0]", "variant")
    single = F.try_variant_get(listing, "$[1]", "variant").isNull()
    is_object = F.coalesce(F.schema_of_variant(doc).startswith("OBJECT") & single, F.lit(False))
    listed = F.coalesce(F.try_variant_get(doc, "$.supported_crops", "array<string>"), F.array().cast("array<string>"))
    default = F.array(*[F.lit(c) for c in DEFAULT_SUPPORTED_CROPS])
    return F.when(is_object, F.transform(listed, lambda c: F.lower(c))).otherwise(default)


def supported_crops(crop_config: DataFrame) -> DataFrame:
    """One row per distinct supported crop, from the latest version (by published_at, then version).

    Earlier versions are ignored even if valid; a broken latest body gives the built-in default.
    """
    latest = crop_config.agg(F.max_by(F.col("body"), F.struct("published_at", "version")).alias("body"))
    crops = latest.select(F.explode(_crop_list(F.col("body"))).alias("crop"))
    return crops.filter(F.col("crop").isNotNull()).distinct()


def crop_lists_by_day(crop_config: DataFrame, last_day: dt.date | None) -> DataFrame:
    """Which crop list held when: a row per list and day, up to ``last_day``, for joins by day.

    A version holds from ``valid_from`` until the next is published (``valid_to``, null for the
    last); of versions published at the same moment the greatest counts.  Before the first one
    the built-in default list holds, with ``version`` null.  ``crops`` is the list as
    :func:`supported_crops` reads it.
    """
    order = Window.orderBy("published_at", "version")
    published = crop_config.select("version", F.col("published_at").alias("valid_from"), _crop_list(F.col("body")).alias("crops"), F.lead("published_at").over(order).alias("valid_to"))
    default = F.array(*[F.lit(c) for c in DEFAULT_SUPPORTED_CROPS])
    first = crop_config.agg(F.min("published_at").alias("valid_to")).select(
        F.lit(None).cast("long").alias("version"), F.timestamp_seconds(F.lit(0)).alias("valid_from"), default.alias("crops"), "valid_to"
    )
    spans = first.union(published).where("valid_to IS NULL OR valid_from < valid_to")
    last = F.greatest(F.to_date("valid_from"), F.coalesce(F.to_date("valid_to"), F.lit(last_day).cast("date"), F.to_date("valid_from")))
    return spans.select("*", F.explode(F.sequence(F.to_date("valid_from"), last)).alias("day"))
