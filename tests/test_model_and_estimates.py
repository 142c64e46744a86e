"""The classifier meets its hold-out bar and round-trips; estimates stay within their bounds."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import functions as F
from fieldscan.plans import intake, model, outbreaks, scores
from reference import data_dir


def test_model_evaluate_accuracy(spark, fresh_store):
    rows = {r.disease: r for r in model.model_evaluate(spark, data_dir("sf0.01")).collect()}
    overall = rows[None]
    assert overall.recall >= 0.60
    assert overall.support == sum(r.support for d, r in rows.items() if d is not None)


def test_model_score_laws(spark, fresh_store):
    out = model.model_score(spark, data_dir("sf0.001")).collect()
    assert out
    for r in out:
        assert len(r.probs) == 19
        assert abs(sum(r.probs) - 1.0) < 1e-6
        assert all(0.0 <= p <= 1.0 for p in r.probs)
        assert r.probability == max(r.probs) and r.probs.index(r.probability) == r.class_id


def test_diagnose_with_model_laws(spark, fresh_store):
    folder = data_dir("sf0.001")
    out = model.diagnose_with_model(spark, folder)
    labels = {r[0] for r in spark.read.parquet(f"{folder}/labelled_reports.parquet").select("disease").dropna().collect()}
    sup = out.filter("is_supported").collect()
    assert sup and all(0.0 < r.probability <= 1.0 and r.predicted_disease in labels for r in sup)


def test_approx_distinct_devices_within_five_percent(spark, fresh_store):
    folder = data_dir("sf0.01")
    est = {r.report_date: r.devices_est for r in outbreaks.approx_distinct_devices(spark, folder).collect()}
    exact_df = intake.report_validate(spark, folder).filter("error IS NULL").select("report_id")
    stamps = intake.record_stamp(spark, folder).withColumnRenamed("id", "report_id")
    devices = spark.read.parquet(f"{folder}/field_reports.parquet").select("report_id", "device_id").distinct()
    exact = exact_df.join(stamps, "report_id").join(devices, "report_id").groupBy("report_date").agg(
        F.countDistinct("device_id").alias("n")
    )
    exact = {r.report_date: r.n for r in exact.collect()}
    assert set(est) == set(exact)
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_approx_quantiles_rank_bound(spark, fresh_store):
    folder = data_dir("sf0.01")
    got = {r.model_version: r for r in scores.approx_probability_quantiles(spark, folder).collect()}
    probs = scores.top_class(spark, folder).join(
        spark.read.parquet(f"{folder}/model_scores.parquet").select("score_id", "model_version"), "score_id"
    ).filter("probability IS NOT NULL")
    for version, row in got.items():
        vals = sorted(r.probability for r in probs.filter(F.col("model_version") == version).collect())
        n = len(vals)
        for q, v in ((0.5, row.p50), (0.9, row.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_heavy_hitters(spark, fresh_store):
    folder = data_dir("sf0.01")
    crops = Counter(r.crop_type for r in intake.crop_route(spark, folder).collect())
    total = sum(crops.values())
    got = {r.crop_type: r.reports_est for r in outbreaks.crop_heavy_hitters(spark, folder).collect()}
    for crop, n in crops.items():
        if n >= 0.01 * total:
            assert crop in got and abs(got[crop] - n) <= 0.001 * total
        if n < 0.005 * total:
            assert crop not in got


def test_report_sample_bounds_and_reproducibility(spark, fresh_store):
    folder = data_dir("sf0.1")
    a = outbreaks.report_sample(spark, folder).collect()
    b = outbreaks.report_sample(spark, folder).collect()
    assert sorted(a) == sorted(b)
    assert len({r.report_id for r in a}) == len(a)
    per_crop = Counter(r.crop_type for r in intake.crop_route(spark, folder).collect())
    got = Counter(r.crop_type for r in a)
    for crop, n in per_crop.items():
        assert abs(got[crop] - 0.01 * n) <= 3 * math.sqrt(0.01 * n) + 1
