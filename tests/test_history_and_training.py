"""Histories without gaps, doubtful labels that were changed on purpose, and training for new crops."""

from __future__ import annotations

import random

import pytest
from fieldscan.plans import history
from fieldscan.plans.rescore import rescore_merge
from fieldscan.session import store_dir
from fieldscan.sources import versions
from reference import data_dir, diff, duck, rows_of_spark, rows_of_sql


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_history_matches_reference_sql_and_reruns(spark, fresh_store, scale):
    folder = data_dir(scale)
    got = rows_of_spark(history.diagnosis_history(spark, folder))
    want = rows_of_sql(duck(folder), history.DIAGNOSIS_HISTORY_SQL)
    assert want and got == want, diff(got, want)
    path = store_dir(spark, folder, "diagnosis_history") + "/history"
    version = versions.current_version(spark, path)
    assert rows_of_spark(history.diagnosis_history(spark, folder)) == want
    assert versions.current_version(spark, path) == version


def test_last_span_agrees_with_merged_scores(spark, fresh_store):
    folder = data_dir("sf0.001")
    last = history.diagnosis_history(spark, folder).where("valid_to IS NULL").select("id", *history.TOLD)
    assert rows_of_spark(last) == rows_of_spark(rescore_merge(spark, folder).select("id", *history.TOLD))
