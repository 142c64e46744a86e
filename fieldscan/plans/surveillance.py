"""Surveillance of high-risk diagnoses: where and when they pile up, and where they stay too frequent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldscan.operators.scan import scan_clusters
from fieldscan.plans.diagnose import scored_frame
from fieldscan.plans.outbreaks import week_start
from fieldscan.plans.views import with_views
from fieldscan.session import checkpoint_dir, materialize

# An alarm counts the high-risk reports beyond this multiple of the usual share ...
USUAL_FACTOR = 1.5
# ... and is raised when so many have piled up.
ALARM_EXCESS = 3


def weekly_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored reports per grid cell and week (``week_start``): ``reports`` and ``high_reports``."""
    rows = scored_frame(spark, data_dir, weather=False, advice=False).where("risk_level IN ('Low', 'Medium', 'High')")
    return rows.groupBy("cell_lat", "cell_lon", week_start().alias("week_start")).agg(
        F.count(F.lit(1)).alias("reports"), F.count_if(F.col("risk_level") == "High").alias("high_reports")
    )


def outbreak_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per first week, the square of cells and span of weeks in which high-risk diagnoses pile up most."""
    checkpoint_dir(spark)
    # Weeks are numbered by their Monday's days since 1970.
    counts = weekly_cells(spark, data_dir).withColumn("week", F.expr("(unix_date(week_start) + 3) div 7"))
    found = scan_clusters(materialize(counts, "weekly_cells"))
    start = F.expr("date_from_unix_date(cast(week * 7 - 3 AS INT))").alias("week_start")
    size = [F.col(c).cast("int").alias(c) for c in ("weeks", "side")]
    return found.select(start, size[0], "cell_lat", "cell_lon", size[1], "reports", "high_reports", "score", "p_value")


def piled_up(cells: DataFrame) -> DataFrame:
    """Add ``expected``, ``excess`` and ``alarm`` to weekly counts (see :func:`weekly_cells`).

    A cell's excess adds up its high-risk reports beyond what is expected and never falls below
    0.  That equals a running sum less the smallest it has been.  A week's usual share comes from
    all cells and all earlier weeks; the first week has none.
    """
    # One row a week: the table's time span, not its size, bounds this window.
    weeks = cells.groupBy("week_start").agg(F.sum("reports").alias("n"), F.sum("high_reports").alias("h"))
    before = Window.orderBy("week_start").rowsBetween(Window.unboundedPreceding, -1)
    usual = weeks.select("week_start", (F.sum("h").over(before) / F.sum("n").over(before)).alias("usual"))
    joined = cells.join(usual, "week_start").withColumn("expected", USUAL_FACTOR * F.col("usual") * F.col("reports"))
    so_far = Window.partitionBy("cell_lat", "cell_lon").orderBy("week_start").rowsBetween(Window.unboundedPreceding, 0)
    summed = joined.withColumn("sum", F.sum(F.coalesce(F.col("high_reports") - F.col("expected"), F.lit(0.0))).over(so_far))
    excess = F.col("sum") - F.least(F.lit(0.0), F.min("sum").over(so_far))
    return summed.withColumn("excess", excess).withColumn("alarm", F.round("excess", 9) >= ALARM_EXCESS).drop("usual", "sum")


def risk_alarm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly counts of each cell with an alarm where high-risk diagnoses stay above the usual level."""
    cells = materialize(weekly_cells(spark, data_dir), "weekly_cells")
    return piled_up(cells).select("cell_lat", "cell_lon", "week_start", "reports", "high_reports", "expected", "excess", "alarm")


# Reference SQL (DuckDB) stating what the job returns; tests compare the job with it.
RISK_ALARM_SQL = with_views(
    f"""c AS (
  SELECT cell_lat, cell_lon, CAST(date_trunc('week', timezone('UTC', ts)) AS DATE) AS week_start, count(*) AS reports,
    count(*) FILTER (WHERE risk_level = 'High') AS high_reports
  FROM diag WHERE risk_level IN ('Low', 'Medium', 'High') GROUP BY ALL
),
e AS (
  SELECT c.*, {USUAL_FACTOR} * (SELECT sum(b.high_reports) / sum(b.reports) FROM c b WHERE b.week_start < c.week_start) * reports AS expected FROM c
),
s AS (SELECT *, sum(coalesce(high_reports - expected, 0)) OVER w AS total FROM e WINDOW w AS (PARTITION BY cell_lat, cell_lon ORDER BY week_start)),
x AS (SELECT *, total - least(0, min(total) OVER w) AS excess FROM s WINDOW w AS (PARTITION BY cell_lat, cell_lon ORDER BY week_start))
SELECT cell_lat, cell_lon, week_start, reports, high_reports, expected, excess, round(excess, 9) >= {ALARM_EXCESS} AS alarm FROM x""",
    "diag_scored",
).replace("\nc AS (", ",\nc AS (", 1)
