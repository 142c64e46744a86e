"""Clean a text corpus for language-model training and plan its mix.

Toxic documents go first, then near copies and documents that hold benchmark text.  Personal
data is redacted in what is left, and the sources are weighted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldscan.llm import decontamination, mixing, near_duplicates, personal_data, toxicity
from fieldscan.llm.tables import read_documents, read_text_table
from fieldscan.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that the toxicity field, fitted on all but the held-out labels, lets pass."""
    labels = read_text_table(spark, data_dir, "labels").where(f"not {toxicity.held_out()}")
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxic_field(docs, labels), keep_text=True)
    return scored.where(F.col("score") < toxicity.TOXIC_FROM).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each near-duplicate group, and one of repeated rows."""
    kept = near_duplicates.near_duplicates(docs).where("kept").select(F.col("doc_id").alias("kept_id"), F.col("text_key").alias("kept_key")).distinct()
    keyed = docs.withColumn("text_key", F.xxhash64("text")).dropDuplicates(["doc_id", "text_key"])
    same = F.col("doc_id").eqNullSafe(F.col("kept_id")) & (F.col("text_key") == F.col("kept_key"))
    return keyed.join(kept, same, "left_semi").select(docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents of whose words less than a twentieth belong to benchmark phrases."""
    found = decontamination.find_benchmark_text(docs, read_text_table(spark, data_dir, "benchmark"), keep_text=True)
    clean = found.withColumn("n_hit", F.expr(decontamination.HIT_WORDS)).where(f"not {decontamination.contaminated()}")
    return clean.select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind in brackets; ``n_chars`` follows the new text."""
    found = personal_data.find_personal_data(docs, personal_data.fit_selector(docs))
    return personal_data.redact(found).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def weight_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Plan the copies and training positions that bring the sources to their target weights."""
    return mixing.mix_sources(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_text),
    ("personal data", redact_personal_data),
    ("source mixing", weight_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages over the documents; each result is written before the next stage reads it."""
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
