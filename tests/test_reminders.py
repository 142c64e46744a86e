"""Reminders depend on the reports alone, not on when and in which batches they arrive."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

import pyarrow.parquet as pq
import pytest

from fieldscan.session import materialize
from fieldscan.streaming import reminders
from reference import data_dir, diff, duck, rows_of_spark, rows_of_sql

VISIT = "id bigint, device_id bigint, timestamp timestamp, report_date date, risk_level string, predicted_disease string, lang_code string"
START = dt.datetime(2026, 7, 1, 12)


def visit(id: int, device: int, hours: float, risk: str = "Low"):
    at = START + dt.timedelta(hours=hours)
    return id, device, at, at.date(), risk, "rust", "hi"


def reminded(spark, batches) -> set[int]:
    target = tempfile.mkdtemp(prefix="fieldscan-test-target-")
    for rows in batches:
        reminders.remember_batch(materialize(spark.createDataFrame(rows, VISIT), "batch"), target)
    return {r.id for r in reminders.open_reminders(spark, target).collect()}


def test_follow_up_before_with_and_after_its_report(spark):
    watch, answer = visit(1, 7, 0, "Medium"), visit(2, 7, 48)
    for batches in ([[watch], [answer]], [[answer], [watch]], [[watch, answer]], [[watch], [visit(3, 7, 900)], [answer]], [[watch], [answer], [watch]]):
        assert 1 not in reminded(spark, batches)
    # Too late, at the same moment, from another device, or the report itself once more.
    for other in (visit(2, 7, 48.001), visit(2, 7, 0), visit(2, 8, 5), watch):
        assert reminded(spark, [[watch], [other]]) == {1}


def test_batches_in_any_order_agree(spark):
    draw = random.Random(1)
    rows = [visit(i, draw.randrange(4), draw.randrange(600), draw.choice(["Medium", "High"])) for i in range(60)]
    want = {r[0] for r in rows if r[4] == "Medium" and not any(s[1] == r[1] and 0 < (s[2] - r[2]).total_seconds() <= 48 * 3600 for s in rows)}
    draw.shuffle(rows)
    assert reminded(spark, [rows[:5], rows[5:35], rows[35:]]) == want


def test_busy_device_has_one_row_an_hour(spark):
    # Half of the visits come from one device; no step may bring all of them together.
    rows = [visit(i, 7 if i % 2 else i, i / 100) for i in range(6000)]
    visits = spark.createDataFrame(rows, VISIT)
    hours = reminders.device_hours(visits)
    assert hours.where("device_id = 7").count() == 60
    got = {r.id for r in reminders.followed_up(visits, hours).where("followed").collect()}
    assert got == set(range(1, 5999, 2))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stream_matches_reference_sql_and_resumes(spark, fresh_store, scale):
    folder = data_dir(scale)
    source, target = (tempfile.mkdtemp(prefix=f"fieldscan-test-{x}-") for x in ("source", "target"))
    table = pq.read_table(f"{folder}/field_reports.parquet")
    parts = 3
    for part in range(parts):
        pq.write_table(table.take(list(range(part, len(table), parts))), os.path.join(source, f"part-{part}.parquet"))
        got = rows_of_spark(reminders.watch_reminders_stream(spark, folder, source=source, target=target))
    want = rows_of_sql(duck(folder), reminders.WATCH_REMINDERS_STREAM_SQL)
    assert want and got == want, diff(got, want)
