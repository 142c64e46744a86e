"""Input tables of the text operators: columns they need, typed, whatever else a table holds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldscan.sources.tables import table_path

TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "benchmark": "item_id long, text string",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
}


def read_text_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the text tables with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents."""
    return read_text_table(spark, data_dir, "documents")
