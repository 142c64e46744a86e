"""Row numbers over a whole sorted table, without bringing it to one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldscan.session import materialize

# Bits of an increasing id that count rows within a partition; the others hold the partition.
ROW_BITS = 33


def numbered(rows: DataFrame, order: list[Column], label: str) -> DataFrame:
    """Store ``rows`` sorted by ``order`` and add ``place``, their number in that order from 0.

    Rows are dealt to partitions by ranges of all of ``order``, so a value that a third of the
    rows share is spread too.  Only the partitions' row counts meet in one task.
    """
    dealt = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    stored = materialize(dealt.withColumn("spot", F.monotonically_increasing_id()), label)
    part = F.shiftright("spot", ROW_BITS)
    counts = stored.groupBy(part.alias("part")).agg(F.count("*").alias("n"))
    before = counts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    # One row per partition: small whatever the table's size.
    placed = stored.join(F.broadcast(before), part == F.col("part"))
    within = F.col("spot").bitwiseAND(F.lit((1 << ROW_BITS) - 1))
    return placed.withColumn("place", F.col("before") + within).drop("spot", "part", "before")
