"""Saved reports move to the predictions once their crop is covered, whole and once."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from fieldscan.plans import diagnose as D
from fieldscan.plans import promotion
from fieldscan.session import materialize
from fieldscan.sources import versions
from fieldscan.sources.config import crop_lists_by_day
from fieldscan.sources.tables import Tables
from reference import data_dir, diff, duck, rows_of_spark, rows_of_sql


def stored_ids(spark, target):
    backlog = spark.read.parquet(versions.current_version(spark, f"{target}/unsupported_crops"))
    predictions = spark.read.parquet(f"{target}/predictions")
    return [sorted(r.id for r in t.select("id").collect()) for t in (backlog, predictions)]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_promotion_matches_reference_sql_and_reruns(spark, fresh_store, scale):
    folder, target = data_dir(scale), tempfile.mkdtemp(prefix="fieldscan-test-target-")
    want = rows_of_sql(duck(folder), promotion.BACKLOG_PROMOTE_SQL)
    got = rows_of_spark(promotion.backlog_promote(spark, folder, target))
    assert want and got == want, diff(got, want)
    before = stored_ids(spark, target)
    assert rows_of_spark(promotion.backlog_promote(spark, folder, target)) == want
    assert stored_ids(spark, target) == before
    accepted = [r[0] for r in duck(folder).execute(D.DIAGNOSE_SCORED_SQL).fetchall()]
    assert sorted(before[0] + before[1]) == sorted(accepted)


def test_stop_between_the_two_tables_loses_and_doubles_nothing(spark, fresh_store, monkeypatch):
    folder, target = data_dir("sf0.001"), tempfile.mkdtemp(prefix="fieldscan-test-target-")
    tables = Tables(spark, folder)
    arrivals = materialize(D.diagnose_frame(tables, None, route=promotion.with_route_on_arrival), "arrivals")
    promotion.store_arrivals(arrivals, target)
    backlog, predictions = stored_ids(spark, target)

    def stop(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(promotion.versions, "publish", stop)
        with pytest.raises(RuntimeError):
            promotion.promote_backlog(tables, target, None)
    assert stored_ids(spark, target)[0] == backlog
    number = promotion.promote_backlog(tables, target, None)
    after = stored_ids(spark, target)
    assert number and len(after[0]) == len(backlog) - number
    assert sorted(after[0] + after[1]) == sorted(backlog + predictions)
    assert promotion.promote_backlog(tables, target, None) == 0


def test_crop_list_in_force(spark):
    def at(day, hour=0):
        return dt.datetime(2026, 6, day, hour, tzinfo=dt.timezone.utc)

    rows = [(1, at(3, 6), '{"supported_crops": ["Soy"]}'), (2, at(3, 9), "broken"), (3, at(3, 9), '{"supported_crops": []}'), (4, at(5), "{}")]
    lists = crop_lists_by_day(spark.createDataFrame(rows, "version long, published_at timestamp, body string"), dt.date(2026, 6, 7))
    recent = lists.where(F.col("day") >= "2026-06-02").collect()
    held = {(r.day.day, r.version): list(r.crops) for r in recent}
    default = ["soybean", "soya bean", "soybeans"]
    assert held == {(2, None): default, (3, None): default, (3, 1): ["soy"], (3, 3): [], (4, 3): [], (5, 3): [], **{(d, 4): [] for d in (5, 6, 7)}}
