"""Tables that are replaced as a whole: readers see the version before until the next one is complete."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldscan.sources.sinks import clustered, read_stored


def current_version(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest published version of the table at ``path``, or None before the first."""
    versions = read_stored(spark, f"{path}/versions")
    newest = versions.orderBy(F.desc("number")).first() if versions is not None else None
    return f"{path}/{newest.version}" if newest else None


def publish(rows: DataFrame, path: str, partition_col: str | None = None) -> str:
    """Write ``rows`` as a new version of the table at ``path``, then make it the current one.

    A stop before the last step leaves the version before in place.  Earlier versions stay on
    disk, so a reader that has begun can finish.  One job at a time may publish to a table.
    """
    spark = rows.sparkSession
    version = uuid.uuid4().hex
    writer = (clustered(rows, partition_col) if partition_col else rows).write
    (writer.partitionBy(partition_col) if partition_col else writer).parquet(f"{path}/{version}")
    versions = read_stored(spark, f"{path}/versions")
    last = versions.agg(F.max("number")).first()[0] if versions is not None else None
    row = spark.range(1).select(F.lit(version).alias("version"), F.lit((last or 0) + 1).cast("long").alias("number"))
    row.write.mode("append").parquet(f"{path}/versions")
    return f"{path}/{version}"
