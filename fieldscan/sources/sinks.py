"""Append-only Parquet tables that a rerun or a replayed micro-batch never duplicates.

Each table has a key and a date partition column.  Before appending, new rows are
anti-joined with the keys already stored in the partitions the new rows fall in, so
only those partitions' key columns are read.  A failed write leaves no visible rows
(the job commit publishes files), and the next run appends what is still missing.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldscan.schemas import PREDICTIONS_COLUMNS, REJECTS_COLUMNS, RESPONSE_COLUMNS, UNSUPPORTED_COLUMNS


def read_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The stored table at ``path``, or None when nothing has been written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def append_new(df: DataFrame, path: str, keys: list[str], partition_col: str) -> int:
    """Append the rows of ``df`` whose key is not stored yet; returns the number of rows offered.

    ``df`` must hold each key once.  The table is created on first use and partitioned by
    ``partition_col``; a key always lies in one partition, as it is derived from the row,
    so only the stored partitions of the new rows' dates are read for the key check.
    """
    spark = df.sparkSession
    stored = read_stored(spark, path)
    new = df
    if stored is not None:
        dates = [r[0] for r in df.select(partition_col).distinct().collect()]
        if not dates:
            return 0
        present = stored.filter(F.col(partition_col).isin(dates)).select(*keys, partition_col)
        new = df.join(present, on=[*keys, partition_col], how="left_anti")
    clustered(new, partition_col).write.mode("append").partitionBy(partition_col).parquet(path)
    return 1


def clustered(df: DataFrame, partition_col: str) -> DataFrame:
    """Bring the rows of a date together for writing.

    Adaptive execution splits a busy date over several writers and lets one writer hold
    several small dates, so files come out near the advised size.
    """
    return df.hint("rebalance", partition_col)


def predictions_sink(df: DataFrame, path: str) -> int:
    """Append supported reports' results (created if absent), keyed by id, by report_date."""
    return append_new(df.select(*PREDICTIONS_COLUMNS), path, ["id"], "report_date")


def unsupported_sink(df: DataFrame, path: str) -> int:
    """Append reports of unsupported crops, kept for later training, keyed by id, by report_date."""
    return append_new(df.select(*UNSUPPORTED_COLUMNS), path, ["id"], "report_date")


def rejects_sink(df: DataFrame, path: str) -> int:
    """Append rejected reports with their reason and raw coordinates, keyed by report_id."""
    return append_new(df.select(*REJECTS_COLUMNS), path, ["report_id"], "report_date")


def archive_sink(df: DataFrame, path: str) -> int:
    """Append archived uploads (report_id, kind, path, bytes), keyed by report and kind."""
    cols = ["report_id", "kind", "path", "size_bytes", "content", "report_date"]
    return append_new(df.select(*cols), path, ["report_id", "kind"], "report_date")


def responses_sink(df: DataFrame, path: str) -> int:
    """Append the nine response fields of accepted reports, keyed by id, by report_date."""
    return append_new(df.select(*RESPONSE_COLUMNS, "report_date"), path, ["id"], "report_date")
