"""Exact order statistics per group without collecting a group into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldscan.session import materialize

# Rank accuracy of the sketch that brackets the exact value (relative error 1/accuracy).
SKETCH_ACCURACY = 100_000


def exact_quantile(
    df: DataFrame,
    groups: list[str],
    value: str,
    q: float,
    out: str,
    accuracy: int = SKETCH_ACCURACY,
    stage: bool = True,
) -> DataFrame:
    """Per group, the smallest value v with at least ``q`` of the group's values <= v.

    That is the ``ceil(q * n)``-th smallest value.  A quantile sketch (bounded memory per
    group) first brackets it between two values whose ranks are guaranteed to lie below
    and above the target; the values below the bracket are only counted, and just the
    values inside it (about 4/accuracy of the group) are ranked exactly.  NULL values are
    ignored.  The narrow input is staged once in the shared checkpoint folder, as three
    passes read it (``stage=False`` when the caller already staged it).  Returns
    ``groups + [out]``.
    """
    margin = 2.0 / accuracy
    lo_q, hi_q = max(q - margin, 0.0), min(q + margin, 1.0)
    vals = df.select(*groups, F.col(value).alias("_v")).filter(F.col("_v").isNotNull())
    if stage:
        # The narrow (group, value) rows are read three times below; stage them once.
        vals = materialize(vals, "quantile_values")
    stats = vals.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx("_v", [lo_q, hi_q], accuracy).alias("_b"),
    )
    stats = stats.select(
        *groups,
        F.expr(f"CAST(ceil({q}D * _n) AS BIGINT)").alias("_k"),
        F.col("_b")[0].alias("_lo"),
        F.col("_b")[1].alias("_hi"),
    )
    # Staged, the brackets have a known size: when small they are broadcast and no value is shuffled.
    stats = materialize(stats, "quantile_brackets")
    tagged = vals.join(stats, on=groups, how="inner")
    below = tagged.groupBy(*groups).agg(F.sum(F.expr("CASE WHEN _v < _lo THEN 1 ELSE 0 END")).alias("_below"))
    band = tagged.filter((F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi"))).join(below, on=groups)
    ranked = band.withColumn("_r", F.row_number().over(Window.partitionBy(*groups).orderBy("_v")))
    picked = ranked.filter(F.col("_r") + F.col("_below") == F.col("_k")).select(*groups, F.col("_v").alias(out))
    return stats.select(*groups).join(picked, on=groups, how="left")
