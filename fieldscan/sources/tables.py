"""Batch and streaming readers of the input tables, always with explicit schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fieldscan.schemas import INPUT_TABLES


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema (no inference, no full scan)."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(table_path(data_dir, name))


def stream_path(path: str) -> str:
    """Path a file stream source can watch.

    A folder is watched as it is.  A single file is given as a one-name glob, since the
    file source only accepts folders as base paths.
    """
    if any(ch in path for ch in "*?[{") or os.path.isdir(path):
        return path
    parent, name = os.path.split(path.rstrip("/"))
    return f"{parent}/{{{name}}}"


def read_table_stream(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table as a stream of newly arriving Parquet files, with its declared schema."""
    reader = spark.readStream.schema(INPUT_TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(path))


class Tables:
    """The input tables of one folder, read lazily with their schemas.

    Report dates, hours and weeks are defined in UTC, so the session time zone is pinned
    to UTC for the jobs that read these tables.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        if spark.conf.get("spark.sql.session.timeZone", "UTC") != "UTC":
            spark.conf.set("spark.sql.session.timeZone", "UTC")
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in INPUT_TABLES:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)


def read_reports(spark: SparkSession, path: str, fmt: str = "parquet", unreadable: str | None = None) -> DataFrame:
    """Field reports from Parquet, JSON (one object per line) or CSV with a header line.

    The schema is always the declared one; coordinates stay text so that validation sees
    them as sent.  Malformed JSON or CSV records keep their parseable fields (PERMISSIVE);
    ``unreadable`` names a further column for their text, NULL in sound records.
    """
    schema = StructType(list(INPUT_TABLES["field_reports"]))
    if unreadable:
        schema = schema.add(unreadable, "string")
    reader = spark.read.schema(schema).format(fmt)
    if unreadable:
        reader = reader.option("columnNameOfCorruptRecord", unreadable)
    if fmt == "csv":
        reader = reader.option("header", "true").option("multiLine", "true").option("escape", '"')
    if fmt in ("csv", "json"):
        reader = reader.option("mode", "PERMISSIVE").option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][XXX]")
    return reader.load(path)
