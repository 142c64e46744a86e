"""Misspelt names of supported crops, which cost their reports a diagnosis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldscan.functions.edits import deletions
from fieldscan.plans.common import routed_reports
from fieldscan.session import materialize
from fieldscan.sources.config import supported_crops
from fieldscan.sources.tables import Tables

MAX_EDITS = 2
# Names up to this long may differ by one edit only.
SHORT_NAME = 5


def meant_crops(names: DataFrame, crops: DataFrame) -> DataFrame:
    """The supported crop that each name probably means: ``crop_type``, ``meant_crop`` and ``edits``.

    ``names`` has distinct values in ``crop_type`` and ``crops`` in ``crop``.  An edit inserts,
    deletes or replaces a character.  The nearest crop wins, ties go to the smallest in
    code-point order; names that are too far from all crops have no row.

    Names and crops meet where they become equal by leaving out characters, so no name is
    compared with all crops.
    """
    longest = crops.agg(F.max(F.char_length("crop"))).first()[0] or 0
    # A longer name is out of reach of every crop.
    near = names.where(F.char_length("crop_type") <= longest + MAX_EDITS)
    keyed = near.select("crop_type", F.explode(F.expr(deletions("crop_type", MAX_EDITS))).alias("key"))
    entries = crops.select("crop", F.explode(F.expr(deletions("crop", MAX_EDITS))).alias("key"))
    pairs = keyed.join(entries, "key").select("crop_type", "crop").distinct().withColumn("edits", F.levenshtein("crop_type", "crop"))
    allowed = F.when(F.char_length("crop_type") > SHORT_NAME, MAX_EDITS).otherwise(1)
    best = pairs.where(F.col("edits") <= allowed).groupBy("crop_type").agg(F.min(F.struct("edits", "crop")).alias("b"))
    return best.select("crop_type", F.col("b.crop").alias("meant_crop"), F.col("b.edits").alias("edits"))


def crop_spelling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports that got only the fallback because a supported crop's name was misspelt."""
    missed = materialize(routed_reports(spark, data_dir, ["report_id"]).where("NOT is_supported").select("report_id", "crop_type"), "missed_crops")
    meant = meant_crops(missed.select("crop_type").distinct(), supported_crops(Tables(spark, data_dir).crop_config))
    return missed.join(meant, "crop_type").select("report_id", "crop_type", "meant_crop", "edits")
