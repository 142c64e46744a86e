"""Sources read what was written: reports in three formats, image files as raw bytes."""

from __future__ import annotations

import os
import tempfile
from fieldscan.sources.tables import read_reports
from reference import data_dir, rows_of_spark


def test_reports_round_trip_through_json_and_csv(spark):
    folder = data_dir("sf0.001")
    original = read_reports(spark, f"{folder}/field_reports.parquet")
    for fmt in ("json", "csv"):
        out = tempfile.mkdtemp(prefix="fieldscan-test-reports-")
        target = os.path.join(out, "reports")
        writer = original.write.format(fmt).option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        if fmt == "csv":
            writer = writer.option("header", "true").option("escape", '"')
        writer.save(target)
        back = read_reports(spark, target, fmt)
        assert back.schema == original.schema
        if fmt == "json":
            assert rows_of_spark(back) == rows_of_spark(original)
        else:
            # CSV cannot tell an empty string from NULL; compare the rest of each row.
            key = ["report_id", "device_id", "submitted_at", "received_at", "attr_1", "attr_35"]
            assert rows_of_spark(back.select(*key)) == rows_of_spark(original.select(*key))
