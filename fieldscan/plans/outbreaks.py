"""Outbreak indicators over diagnosed reports: daily counts, hotspots, clusters, backlog, sketches."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldscan.functions.geo import space_km
from fieldscan.operators.clusters import grid_components
from fieldscan.plans.common import accepted_reports, routed_reports
from fieldscan.plans.diagnose import scored_frame
from fieldscan.plans.views import with_views
from fieldscan.session import materialize

# A cell is hot in a week with at least this many High diagnoses.
HOT_CELL_MIN_HIGH = 3
TOP_DISEASES_PER_CELL = 3
HEAVY_HITTER_SHARE = 0.01
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 2026
HOTSPOT_CLUSTERS = 5


def week_start(ts: str = "timestamp") -> F.Column:
    """Monday on or before the UTC date of a timestamp."""
    return F.expr(f"to_date(date_trunc('WEEK', {ts}))")


def daily_risk_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnosed reports per day and risk band."""
    df = scored_frame(spark, data_dir, weather=False, advice=False)
    return df.groupBy("report_date", "risk_level").agg(F.count(F.lit(1)).alias("reports"))


def disease_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells and weeks with High diagnoses: counts, share base and the leading High disease.

    Counts are reduced per (cell, week, disease) with partial aggregation before any ranking.
    """
    df = scored_frame(spark, data_dir, weather=False, advice=False).filter(F.col("is_supported"))
    per_disease = df.groupBy("cell_lat", "cell_lon", week_start().alias("week_start"), "predicted_disease").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("risk_level") == "High").alias("h")
    )
    per_cell = per_disease.groupBy("cell_lat", "cell_lon", "week_start").agg(
        F.sum("h").alias("high_reports"),
        F.sum("n").alias("reports"),
        F.min(F.when(F.col("h") > 0, F.struct((-F.col("h")).alias("neg"), F.col("predicted_disease").alias("d")))).alias("_top"),
    )
    return per_cell.filter(F.col("high_reports") > 0).select(
        "cell_lat", "cell_lon", "week_start", "high_reports", "reports", F.col("_top.d").alias("top_disease")
    )


def top_diseases_by_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most frequently predicted diseases of each cell (ties by name)."""
    df = scored_frame(spark, data_dir, weather=False, advice=False).filter(F.col("risk_level").isin("Low", "Medium", "High"))
    counts = df.groupBy("cell_lat", "cell_lon", "predicted_disease").agg(F.count(F.lit(1)).alias("reports"))
    order = Window.partitionBy("cell_lat", "cell_lon").orderBy(F.desc("reports"), F.asc("predicted_disease"))
    ranked = counts.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= TOP_DISEASES_PER_CELL)
    return ranked.select("cell_lat", "cell_lon", "rank", "predicted_disease", "reports")


def outbreak_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hot cells per week grouped into clusters of neighbouring cells (connected components)."""
    df = scored_frame(spark, data_dir, weather=False, advice=False).filter(F.col("risk_level") == "High")
    hot = (
        df.groupBy(week_start().alias("week_start"), "cell_lat", "cell_lon")
        .agg(F.count(F.lit(1)).alias("high_reports"))
        .filter(F.col("high_reports") >= HOT_CELL_MIN_HIGH)
    )
    hot = materialize(hot, "hot_cells")
    labels = grid_components(hot, ["week_start"])
    sizes = labels.groupBy("week_start", "label_lat", "label_lon").agg(F.count(F.lit(1)).alias("cluster_cells"))
    out = hot.join(labels, ["week_start", "cell_lat", "cell_lon"]).join(sizes, ["week_start", "label_lat", "label_lon"])
    return out.select(
        "week_start",
        "cell_lat",
        "cell_lon",
        "high_reports",
        F.col("label_lat").alias("cluster_lat"),
        F.col("label_lon").alias("cluster_lon"),
        "cluster_cells",
    )


def hotspot_kmeans(spark: SparkSession, data_dir: str, k: int = HOTSPOT_CLUSTERS, seed: int = 7) -> DataFrame:
    """Centres of High-risk report concentrations: k-means over their coordinates on the globe.

    Returns one row per centre with its coordinates and the number of reports it holds.
    """
    df = scored_frame(spark, data_dir, weather=False, advice=False).filter(F.col("risk_level") == "High")
    df = df.filter(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))
    return hotspot_centres(df.select("report_id", "latitude", "longitude"), k, seed)


def hotspot_centres(points: DataFrame, k: int, seed: int) -> DataFrame:
    """k-means (MLlib, distributed) over positions in space; centres and member counts.

    In space, points on both sides of the date line are neighbours.  Each centre is given by
    the point of the globe above it.
    """
    spark = points.sparkSession
    positions = points.withColumns(dict(zip(["x", "y", "z"], space_km(), strict=True)))
    vectors = VectorAssembler(inputCols=["x", "y", "z"], outputCol="features").transform(positions)
    vectors = materialize(vectors, "hotspot_points")
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(vectors)
    assigned = model.transform(vectors).groupBy("cluster").agg(F.count(F.lit(1)).alias("reports"))
    centres = spark.createDataFrame(
        [(i, math.degrees(math.atan2(z, math.hypot(x, y))), math.degrees(math.atan2(y, x))) for i, (x, y, z) in enumerate(model.clusterCenters())],
        "cluster int, center_lat double, center_lon double",
    )
    return centres.join(assigned, "cluster", "left").select(
        "cluster", "center_lat", "center_lon", F.coalesce("reports", F.lit(0)).cast("bigint").alias("reports")
    )


def training_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports saved for future training, per detected crop and soil."""
    df = routed_reports(spark, data_dir, ["report_id", "soil_type", "crop_image_name", "timestamp"]).filter(
        ~F.col("is_supported")
    )
    return backlog_summary(df)


def backlog_summary(df: DataFrame) -> DataFrame:
    """Count, with-photo count and first/last time per (crop_type, soil_type) of unsupported reports."""
    return df.groupBy(
        F.col("crop_type").alias("extracted_crop_type"), F.col("soil_type").alias("extracted_soil_type")
    ).agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_if(F.col("crop_image_name").isNotNull() & (F.col("crop_image_name") != "")).alias("with_image"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )


def crop_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crops making up at least 1% of accepted reports, with their counts.

    Counts are exact (a grouped count with map-side combining scales to any number of
    crops); the share threshold compares with the total through a scalar subquery.
    """
    df = accepted_reports(spark, data_dir, ["report_id", "crop_type"])
    counts = df.groupBy("crop_type").agg(F.count(F.lit(1)).alias("reports_est"))
    total = counts.select(F.sum("reports_est")).scalar()
    return counts.filter(F.col("reports_est") >= F.lit(HEAVY_HITTER_SHARE) * total)


def approx_distinct_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct devices per report date (HyperLogLog++, 1% error).

    Copies of a report share device and date, so no dedup shuffle is needed.
    """
    df = accepted_reports_no_dedup(spark, data_dir)
    return df.groupBy("report_date").agg(F.approx_count_distinct("device_id", 0.01).alias("devices_est"))


def accepted_reports_no_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    from fieldscan.operators import reports as R
    from fieldscan.sources.tables import Tables

    return R.accepted(R.prepare(Tables(spark, data_dir).field_reports).select("device_id", "report_date", "error"))


def report_sample(spark: SparkSession, data_dir: str, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED) -> DataFrame:
    """Reproducible Bernoulli sample of accepted reports, the same fraction within every crop.

    Each report is kept when a seeded hash of its id falls below ``fraction``, so the draw is
    independent per report and does not depend on partitioning; copies of a report are
    drawn alike, so the sample is taken before collapsing them.
    """
    from fieldscan.operators import reports as R
    from fieldscan.sources.tables import Tables

    keep = F.expr(f"(xxhash64(report_id, {int(seed)}L) & 9007199254740991L) / 9007199254740992D < {float(fraction)}D")
    prepared = R.prepare(Tables(spark, data_dir).field_reports).filter(keep)
    return R.one_per_report(R.accepted(prepared.select("report_id", "crop_type", "error"))).select("report_id", "crop_type")


# Reference SQL (DuckDB) stating what each job returns; tests compare the jobs with it.
_WEEK = "CAST(date_trunc('week', timezone('UTC', ts)) AS DATE)"
DAILY_RISK_COUNTS_SQL = with_views("SELECT report_date, risk_level, count(*) AS reports FROM diag GROUP BY ALL", "diag_scored")
DISEASE_HOTSPOTS_SQL = with_views(
    f"""SELECT cell_lat, cell_lon, week_start, sum(h) AS high_reports, sum(n) AS reports,
  arg_min(predicted_disease, struct_pack(a := -h, b := predicted_disease)) FILTER (WHERE h > 0) AS top_disease
FROM (SELECT cell_lat, cell_lon, {_WEEK} AS week_start, predicted_disease, count(*) AS n,
        count(*) FILTER (WHERE risk_level = 'High') AS h
      FROM diag WHERE is_supported GROUP BY ALL) x
GROUP BY ALL HAVING sum(h) > 0""",
    "diag_scored",
)
TOP_DISEASES_BY_CELL_SQL = with_views(
    """SELECT cell_lat, cell_lon, CAST(rk AS INTEGER) AS rank, predicted_disease, reports FROM (
  SELECT *, row_number() OVER (PARTITION BY cell_lat, cell_lon ORDER BY reports DESC, predicted_disease) AS rk FROM (
    SELECT cell_lat, cell_lon, predicted_disease, count(*) AS reports FROM diag
    WHERE risk_level IN ('Low', 'Medium', 'High') GROUP BY ALL) c) r
WHERE rk <= 3""",
    "diag_scored",
)
OUTBREAK_CLUSTERS_SQL = with_views(
    f"""hot AS (SELECT {_WEEK} AS week_start, cell_lat, cell_lon, count(*) AS high_reports FROM diag
  WHERE risk_level = 'High' GROUP BY ALL HAVING count(*) >= 3),
walk AS (
  SELECT week_start, cell_lat, cell_lon, cell_lat AS r_lat, cell_lon AS r_lon FROM hot
  UNION
  SELECT w.week_start, w.cell_lat, w.cell_lon, h.cell_lat, h.cell_lon FROM walk w JOIN hot h
    ON h.week_start = w.week_start AND abs(h.cell_lat - w.r_lat) <= 1 AND abs(h.cell_lon - w.r_lon) <= 1
),
lab AS (SELECT week_start, cell_lat, cell_lon, min(struct_pack(a := r_lat, b := r_lon)) AS lbl FROM walk GROUP BY ALL)
SELECT h.week_start, h.cell_lat, h.cell_lon, h.high_reports, l.lbl.a AS cluster_lat, l.lbl.b AS cluster_lon,
  count(*) OVER (PARTITION BY h.week_start, l.lbl) AS cluster_cells
FROM hot h JOIN lab l USING (week_start, cell_lat, cell_lon)""",
    "diag_scored",
).replace("\nhot AS (", ",\nhot AS (", 1).replace("WITH ", "WITH RECURSIVE ", 1)
TRAINING_BACKLOG_SQL = with_views(
    "SELECT crop_type AS extracted_crop_type, soil_type AS extracted_soil_type, count(*) AS reports, "
    "count(*) FILTER (WHERE crop_image_name IS NOT NULL AND crop_image_name <> '') AS with_image, "
    "min(ts) AS first_seen, max(ts) AS last_seen FROM routed WHERE NOT is_supported GROUP BY ALL",
    "routed",
)


def weekly_supported_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per grid cell and week: accepted reports, those the model covers, and their share.

    Shows where and when the classifier serves the reports that come in, and where the
    backlog for new crops builds up.
    """
    from fieldscan.operators.weather import with_cells

    df = with_cells(routed_reports(spark, data_dir, ["report_id", "latitude", "longitude", "timestamp"]))
    counts = df.groupBy("cell_lat", "cell_lon", week_start().alias("week_start")).agg(
        F.count(F.lit(1)).alias("reports"), F.count_if(F.col("is_supported")).alias("supported")
    )
    return counts.withColumn("supported_share", F.col("supported") / F.col("reports"))


WEEKLY_SUPPORTED_SHARE_SQL = with_views(
    f"SELECT cell_lat, cell_lon, {_WEEK} AS week_start, count(*) AS reports, count(*) FILTER (WHERE is_supported) AS supported, "
    "count(*) FILTER (WHERE is_supported) / count(*) AS supported_share FROM routed GROUP BY ALL",
    "routed",
)
