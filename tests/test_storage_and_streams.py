"""Stored tables are written once per key, and streams equal batch runs across restarts."""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from fieldscan.plans import diagnose
from fieldscan.plans.rescore import MERGED_COLUMNS, rescore_merge
from fieldscan.sources.sinks import append_new
from fieldscan.streaming import jobs as streams
from reference import data_dir, rows_of_spark


def test_append_new_is_idempotent(spark, fresh_store):
    path = os.path.join(fresh_store, "t")
    df = spark.createDataFrame([(1, "a", "2026-07-01"), (2, "b", "2026-07-02")], "id bigint, v string, d string")
    append_new(df, path, ["id"], "d")
    append_new(df, path, ["id"], "d")
    more = spark.createDataFrame([(2, "b", "2026-07-02"), (3, "c", "2026-07-02")], "id bigint, v string, d string")
    append_new(more, path, ["id"], "d")
    rows = sorted(tuple(r) for r in spark.read.parquet(path).select("id", "v").collect())
    assert rows == [(1, "a"), (2, "b"), (3, "c")]


def test_diagnosis_rerun_stores_nothing_twice(spark, fresh_store):
    folder = data_dir("sf0.001")
    first = rows_of_spark(diagnose.diagnose_reports(spark, folder))
    second = rows_of_spark(diagnose.diagnose_reports(spark, folder))
    assert first == second
    from fieldscan.session import store_dir

    target = store_dir(spark, folder, "diagnose_reports")
    pred = spark.read.parquet(f"{target}/predictions")
    uns = spark.read.parquet(f"{target}/unsupported_crops")
    rej = spark.read.parquet(f"{target}/rejects")
    assert pred.count() == pred.select("id").distinct().count()
    assert pred.count() + uns.count() == sum(first.values())
    reports = spark.read.parquet(f"{folder}/field_reports.parquet").select("report_id").distinct().count()
    assert pred.count() + uns.count() + rej.count() == reports
    assert "report_date" in pred.columns


def test_reports_from_json_are_diagnosed_like_the_table(spark, fresh_store, tmp_path):
    from fieldscan.sources.tables import Tables, read_reports

    folder = data_dir("sf0.001")
    Tables(spark, folder).field_reports.write.option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(str(tmp_path / "reports"))
    reports = read_reports(spark, str(tmp_path / "reports"), "json")
    got = diagnose.run_diagnosis(spark, folder, "from_json", lambda tables: None, reports=reports)
    assert rows_of_spark(got) == rows_of_spark(diagnose.diagnose_reports(spark, folder))


def test_rescore_merge_rerun_changes_nothing(spark, fresh_store):
    folder = data_dir("sf0.001")
    first = rows_of_spark(rescore_merge(spark, folder))
    second = rows_of_spark(rescore_merge(spark, folder))
    assert first == second


def test_older_scores_merged_late_change_nothing(spark, fresh_store):
    from pyspark.sql import functions as F

    from fieldscan.plans.rescore import merge_scores, read_predictions
    from fieldscan.session import store_dir
    from fieldscan.sources.tables import Tables

    folder = data_dir("sf0.001")
    first = rows_of_spark(rescore_merge(spark, folder))
    path = store_dir(spark, folder, "rescore_merge") + "/predictions"
    files = set(spark.read.parquet(path).inputFiles())
    tables = Tables(spark, folder)
    older = tables.model_scores.where(F.col("model_version") == "rf-2026.07.1")
    merge_scores(spark, path, older, tables.disease_classes, tables.advice_templates)
    assert set(spark.read.parquet(path).inputFiles()) == files
    assert rows_of_spark(read_predictions(spark, path).select("id", *MERGED_COLUMNS)) == first


def _split_source(folder: str, parts: int) -> list[pa.Table]:
    table = pq.read_table(f"{folder}/field_reports.parquet")
    table = table.take(pc.sort_indices(table, [("received_at", "ascending")]))
    size = (table.num_rows + parts - 1) // parts
    chunks = [table.slice(i * size, size) for i in range(parts)]
    # Resend the first reports again in the last part, so copies fall into different batches.
    chunks[-1] = pa.concat_tables([chunks[-1], table.slice(0, 25)])
    return chunks


def test_diagnose_stream_resumes_and_equals_batch(spark, fresh_store):
    folder = data_dir("sf0.001")
    source = tempfile.mkdtemp(prefix="fieldscan-test-source-")
    target = tempfile.mkdtemp(prefix="fieldscan-test-target-")
    chunks = _split_source(folder, 4)
    for i, chunk in enumerate(chunks[:2]):
        pq.write_table(chunk, os.path.join(source, f"part-{i:05d}.parquet"))
    streams.diagnose_stream(spark, folder, source=source, target=target, max_files_per_trigger=1)
    for i, chunk in enumerate(chunks[2:], start=2):
        pq.write_table(chunk, os.path.join(source, f"part-{i:05d}.parquet"))
    streamed = rows_of_spark(streams.diagnose_stream(spark, folder, source=source, target=target, max_files_per_trigger=1))
    batch = rows_of_spark(diagnose.diagnose_reports(spark, folder))
    assert streamed == batch
    pred = spark.read.parquet(f"{target}/predictions")
    assert pred.count() == pred.select("id").distinct().count()


def test_report_dedup_stream_drops_late_copies(spark, fresh_store):
    folder = data_dir("sf0.001")
    source = tempfile.mkdtemp(prefix="fieldscan-test-source-")
    target = tempfile.mkdtemp(prefix="fieldscan-test-target-")
    for i, chunk in enumerate(_split_source(folder, 3)):
        pq.write_table(chunk, os.path.join(source, f"part-{i:05d}.parquet"))
    out = streams.report_dedup_stream(spark, folder, source=source, target=target, max_files_per_trigger=1)
    raw = spark.read.parquet(f"{folder}/field_reports.parquet")
    assert out.count() == raw.select("report_id").distinct().count()
    assert out.select("report_id").distinct().count() == out.count()


def test_latest_weather_ignores_arrival_order(spark, fresh_store):
    folder = data_dir("sf0.001")
    source = tempfile.mkdtemp(prefix="fieldscan-test-source-")
    target = tempfile.mkdtemp(prefix="fieldscan-test-target-")
    table = pq.read_table(f"{folder}/weather_obs.parquet")
    table = table.take(pc.sort_indices(table, [("observed_at", "descending")]))  # newest first, oldest last
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), os.path.join(source, "part-00000.parquet"))
    pq.write_table(table.slice(half), os.path.join(source, "part-00001.parquet"))
    got = rows_of_spark(streams.latest_weather_stream(spark, folder, source=source, target=target, max_files_per_trigger=1))
    whole = rows_of_spark(streams.latest_weather_stream(spark, folder, target=tempfile.mkdtemp(prefix="fieldscan-test-target-")))
    assert got == whole
    # A batch that stops while it writes leaves a version that nobody reads.
    spark.range(3).write.parquet(f"{target}/cells/unfinished")
    assert rows_of_spark(streams.latest_weather_stream(spark, folder, source=source, target=target)) == got


def test_alert_and_hourly_streams_equal_one_batch(spark, fresh_store):
    folder = data_dir("sf0.001")
    source = tempfile.mkdtemp(prefix="fieldscan-test-source-")
    for i, chunk in enumerate(_split_source(folder, 4)):
        pq.write_table(chunk, os.path.join(source, f"part-{i:05d}.parquet"))
    for job in (streams.high_risk_alerts_stream, streams.risk_counts_stream, streams.unsupported_backlog_stream):
        split = rows_of_spark(job(spark, folder, source=source, target=tempfile.mkdtemp(prefix="fieldscan-test-target-"), max_files_per_trigger=1))
        whole = rows_of_spark(job(spark, folder, target=tempfile.mkdtemp(prefix="fieldscan-test-target-")))
        assert split == whole, job.__name__


def test_streams_before_any_arrival_return_no_rows(spark, fresh_store):
    folder = data_dir("sf0.001")
    empty = tempfile.mkdtemp(prefix="fieldscan-test-source-")
    jobs = [
        streams.diagnose_stream,
        streams.high_risk_alerts_stream,
        streams.risk_counts_stream,
        streams.unsupported_backlog_stream,
        streams.report_dedup_stream,
        streams.weather_intake_stream,
        streams.latest_weather_stream,
    ]
    for job in jobs:
        out = job(spark, folder, source=empty, target=tempfile.mkdtemp(prefix="fieldscan-test-target-"))
        assert out.count() == 0, job.__name__


def test_store_folder_of_a_uri_does_not_depend_on_the_working_directory(spark, tmp_path, monkeypatch):
    from fieldscan.session import store_dir

    first = store_dir(spark, "s3a://bucket/season", "job")
    monkeypatch.chdir(tmp_path)
    assert store_dir(spark, "s3a://bucket/season/", "job") == first
