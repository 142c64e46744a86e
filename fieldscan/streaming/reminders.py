"""Reminders to farmers who were told to watch their plants and haven't reported since.

The stream's memory is its stored tables, partitioned by report date, so a follow-up that
arrives weeks late is still found, and a micro-batch reads only the days around its own
reports.  ``visits`` holds every accepted report once, ``reminders`` each one ever given and
``withdrawn`` those whose follow-up came later.  All three only grow and are checked by key, so
a batch that runs again after a stop changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldscan.operators import reports as R
from fieldscan.plans import diagnose as D
from fieldscan.plans.views import with_views
from fieldscan.session import checkpoint_dir, store_dir
from fieldscan.sources import sinks
from fieldscan.sources.tables import Tables, read_table_stream, table_path

# How long a farmer is asked to watch plants at medium risk.
WATCH_HOURS = 48
HOUR_MICROS = 3_600_000_000
WATCH_MICROS = WATCH_HOURS * HOUR_MICROS
WATCHED_RISK = "Medium"

REMINDER_DDL = "id bigint, device_id bigint, predicted_disease string, due timestamp, lang_code string, report_date date"


def device_hours(visits: DataFrame) -> DataFrame:
    """First and last visit of each device and hour, and ``next``, the first of its next hour with any.

    However many visits a busy device has, it has one row an hour here.
    """
    at = F.unix_micros("timestamp")
    hours = visits.groupBy("device_id", _hour().alias("hour")).agg(F.min(at).alias("first"), F.max(at).alias("last"))
    return hours.withColumn("next", F.lead("first").over(Window.partitionBy("device_id").orderBy("hour")))


def followed_up(visits: DataFrame, hours: DataFrame) -> DataFrame:
    """Add ``followed``: the same device has a visit later than the row's and at most the watch time later.

    ``hours`` are the devices' hours; visits of other devices are dropped.  The next visit lies in
    the row's own hour or is the first of the next.
    """
    at = F.unix_micros("timestamp")
    found = visits.withColumn("hour", _hour()).join(hours, ["device_id", "hour"])
    followed = (F.col("last") > at) | F.coalesce(F.col("next") <= at + WATCH_MICROS, F.lit(False))
    return found.withColumn("followed", followed).drop("hour", "first", "last", "next")


def _hour() -> F.Column:
    return F.expr(f"unix_micros(timestamp) div {HOUR_MICROS}")


def _days_around(rows: DataFrame) -> list[dt.date]:
    """Report dates of ``rows`` and of the watch time before and after them."""
    days = {r[0] for r in rows.select("report_date").distinct().collect()}
    reach = -(-WATCH_HOURS // 24)
    return sorted({day + dt.timedelta(days=n) for day in days for n in range(-reach, reach + 1)})


def remember_batch(batch: DataFrame, target: str) -> None:
    """Store a micro-batch's diagnosed reports, then give and withdraw the reminders they decide.

    ``batch`` holds accepted reports once: ``id``, ``device_id``, ``timestamp``, ``report_date``,
    ``risk_level``, ``predicted_disease``, ``lang_code``.
    """
    spark = batch.sparkSession
    sinks.append_new(batch, f"{target}/visits", ["id"], "report_date")
    days = _days_around(batch)
    if not days:
        return
    visits = spark.read.parquet(f"{target}/visits").where(F.col("report_date").isin(days))
    hours = device_hours(visits).join(batch.select("device_id").distinct(), "device_id", "left_semi")
    watched = followed_up(visits.where(F.col("risk_level") == WATCHED_RISK), hours)
    watched = watched.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        due = F.col("timestamp") + F.make_dt_interval(hours=F.lit(WATCH_HOURS))
        # Only the batch's own reports can need a new reminder: the days at the edge are not complete here.
        fresh = watched.where("not followed").join(batch.select("id"), "id", "left_semi")
        fresh = fresh.select("id", "device_id", "predicted_disease", due.alias("due"), "lang_code", "report_date")
        sinks.append_new(fresh, f"{target}/reminders", ["id"], "report_date")
        given = sinks.read_stored(spark, f"{target}/reminders")
        if given is not None:
            given = given.where(F.col("report_date").isin(days)).select("id")
            late = watched.where("followed").join(given, "id", "left_semi").select("id", "report_date")
            sinks.append_new(late, f"{target}/withdrawn", ["id"], "report_date")
    finally:
        watched.unpersist()


def open_reminders(spark: SparkSession, target: str) -> DataFrame:
    """Reminders that have been given and not withdrawn."""
    given = sinks.read_stored(spark, f"{target}/reminders")
    if given is None:
        return spark.createDataFrame([], REMINDER_DDL)
    withdrawn = sinks.read_stored(spark, f"{target}/withdrawn")
    return given if withdrawn is None else given.join(withdrawn, ["id", "report_date"], "left_anti")


def watch_reminders_stream(
    spark: SparkSession,
    data_dir: str,
    source: str | None = None,
    target: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Remind farmers told to watch a medium-risk crop who haven't reported again within the watch time.

    Any other accepted report of the same device is a follow-up, whatever its crop and risk; a
    resent copy is none.  The result doesn't depend on the order in which reports arrive.
    """
    checkpoint_dir(spark)
    target = target or store_dir(spark, data_dir, "watch_reminders_stream")
    tables = Tables(spark, data_dir)
    scorer = D.stored_scorer(tables.model_scores, tables.disease_classes, restrict=True)
    stream = read_table_stream(spark, source or table_path(data_dir, "field_reports"), "field_reports", max_files_per_trigger)

    def each(batch: DataFrame, batch_id: int) -> None:
        diagnosed = R.accepted(D.diagnose_frame(tables, scorer, reports=batch, weather=False, advice=False))
        columns = ["device_id", "timestamp", "report_date", "risk_level", "predicted_disease", "lang_code"]
        rows = diagnosed.select(F.col("report_id").alias("id"), *columns).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            remember_batch(rows, target)
        finally:
            rows.unpersist()

    writer = stream.writeStream.foreachBatch(each).option("checkpointLocation", f"{target}/_checkpoints/reminders")
    writer.trigger(availableNow=True).start().awaitTermination()
    return open_reminders(spark, target).select("id", "device_id", "predicted_disease", "due", "lang_code")


# Reference SQL (DuckDB) for the final state of the stream.
WATCH_REMINDERS_STREAM_SQL = with_views(
    f"""SELECT d.report_id AS id, d.device_id, d.predicted_disease, d.ts + INTERVAL {WATCH_HOURS} HOUR AS due, d.lang_code
FROM diag d WHERE d.risk_level = '{WATCHED_RISK}' AND NOT EXISTS (
  SELECT 1 FROM diag f WHERE f.device_id = d.device_id AND f.ts > d.ts AND f.ts <= d.ts + INTERVAL {WATCH_HOURS} HOUR)""",
    "diag_scored",
)
