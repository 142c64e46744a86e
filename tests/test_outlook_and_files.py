"""Forecasts use the past alone and beat last week's count; broken records in report files change nothing else."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from fieldscan.plans import diagnose, outlook
from reference import data_dir


def test_forecast_beats_last_week_and_ignores_the_future(spark, tmp_path):
    folder, cut = data_dir("sf0.01"), "2026-10-19"
    rows = {(r.cell_lat, r.cell_lon, str(r.week_start)): r for r in outlook.outbreak_forecast(spark, folder).collect()}
    weeks = sorted({w for _, _, w in rows})
    assert len(weeks) == 8
    later = [(k, r, rows[*k[:2], weeks[weeks.index(k[2]) - 1]]) for k, r in rows.items() if k[2] > weeks[0]]
    assert sum((r.forecast - r.high_reports) ** 2 for _, r, _ in later) <= sum((r.high_reports - p.high_reports) ** 2 for _, r, p in later)
    for name in os.listdir(folder):
        if name not in ("field_reports.parquet", "weather_obs.parquet"):
            os.symlink(f"{folder}/{name}", tmp_path / name)
    past = F.coalesce("submitted_at", "received_at") < F.lit(cut).cast("timestamp")
    spark.read.parquet(f"{folder}/field_reports.parquet").where(past).write.parquet(str(tmp_path / "field_reports.parquet"))
    spark.read.parquet(f"{folder}/weather_obs.parquet").where(F.col("observed_at") < cut).write.parquet(str(tmp_path / "weather_obs.parquet"))
    for r in outlook.outbreak_forecast(spark, str(tmp_path)).where(F.col("week_start") <= cut).collect():
        assert abs(r.forecast - rows[r.cell_lat, r.cell_lon, str(r.week_start)].forecast) < 1e-6


def test_broken_records_are_set_aside(spark, fresh_store, tmp_path):
    # Records made up for the test; two of them are deliberately broken.
    good = '{"report_id": %d, "device_id": 1, "received_at": "2026-07-01T08:00:00.000001Z", "latitude": "20.1", "longitude": "77.5"}'
    lines = [good % 1, good % 1, good % 2, '{"report_id": 3, "device', '{"device_id": 4}']
    (tmp_path / "reports").mkdir()
    (tmp_path / "reports" / "a.json").write_text("\n".join(lines))
    for _ in range(2):
        got = diagnose.diagnose_files(spark, data_dir("sf0.001"), {"json": str(tmp_path / "reports")}, str(tmp_path / "out")).collect()
        assert sorted((r.id, r.timestamp.microsecond) for r in got) == [(1, 1), (2, 1)]
        aside = [r.record for r in spark.read.parquet(str(tmp_path / "out/unreadable")).collect()]
        assert sorted(aside) == ['{"device_id":4}', lines[3]] or sorted(aside) == sorted([lines[3], lines[4]])


def test_warnings_are_counted_where_alerts_and_devices_meet(spark):
    # 150 alerts of one day in one field; device 1 reported from two points near them, device 2 from too far away.
    at = dt.datetime(2026, 7, 8, 9)
    alerts = [(100 + i, 50, at + dt.timedelta(minutes=i), 20.0 + i / 10000, 77.0, "High") for i in range(150)]
    others = [(1, 1, at - dt.timedelta(days=2), 20.05, 77.0, "Low"), (2, 1, at - dt.timedelta(days=1), 19.95, 77.0, "Low"), (3, 2, at, 20.2, 77.0, "Low")]
    rows = spark.createDataFrame(alerts + others, "report_id long, device_id long, timestamp timestamp, latitude double, longitude double, risk_level string")
    got = outlook.warned_devices(rows).collect()
    assert [(r.device_id, r.alert_date, r.alerts) for r in got] == [(1, at.date(), 150)]
    assert abs(got[0].nearest_km - 0.0351 * 111.195) < 0.01
    # Pairs of an alert and a device don't travel: after they met, rows are dealt out by device and date alone.
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = outlook.warned_devices(rows)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert plan.split("Join")[0].count("Exchange") == 1
