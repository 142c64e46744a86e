"""Nearest readings against all pairs, and completed answers against answers that were hidden."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter

import pytest

from fieldscan.operators.answers import complete_answers
from fieldscan.operators.nearest import nearest_reading
from fieldscan.schemas import ATTR_COLUMNS
from fieldscan.sources.tables import Tables
from reference import data_dir

NOON = dt.datetime(2026, 7, 1, 12)


def km(a, b, c, d):
    a, b, c, d = (math.radians(x) for x in (a, b, c, d))
    h = math.sin((c - a) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((d - b) / 2) ** 2
    return round(2 * 6371 * math.asin(min(1, math.sqrt(h))), 3)


def test_nearest_reading_matches_all_pairs(spark):
    draw = random.Random(11)

    def spot():
        lat, lon = draw.choice([(20, 78), (0, 179.9), (0, -179.9), (89.9, 10), (89.9, -170), (-60, 0)])
        return max(-90.0, min(90.0, lat + draw.uniform(-1, 1))), max(-180.0, min(180.0, lon + draw.uniform(-0.1, 0.1)))

    points = [(i, *spot(), NOON + dt.timedelta(minutes=draw.randrange(2000))) for i in range(120)]
    points.append((999, 20.0, 78.0, NOON - dt.timedelta(days=9)))
    readings = [(i, NOON + dt.timedelta(minutes=draw.randrange(-200, 2000)), *spot(), 20.0 + i, 50.0) for i in range(60)]
    readings += [(100 + i, r[1], *r[2:]) for i, r in enumerate(readings[:20])]  # equally near and new
    frames = (
        spark.createDataFrame(points, "report_id long, latitude double, longitude double, timestamp timestamp"),
        spark.createDataFrame(readings, "obs_id long, observed_at timestamp, latitude double, longitude double, temperature double, humidity double"),
    )
    got = {r.report_id: (r.obs_id, r.distance_km) for r in nearest_reading(*frames).collect()}
    want = {}
    for i, lat, lon, at in points:
        near = [(km(lat, lon, r[2], r[3]), at - r[1], -r[0]) for r in readings if dt.timedelta(0) <= at - r[1] <= dt.timedelta(hours=3)]
        want[i] = (-min(near)[2], pytest.approx(min(near)[0], abs=0.0011)) if near else (None, None)
    assert got == want


def hidden_and_found(spark, rows, columns):
    """Shares of hidden answers that come back, and that each column's most frequent answer gets right."""
    draw = random.Random(4)
    hidden, left = {}, []
    for key, *answers in rows:
        kept = list(answers)
        for i, a in enumerate(answers):
            if a is not None and draw.random() < 0.05:
                hidden[key, i], kept[i] = a, None
        left.append((key, *kept))
    schema = "report_id long, " + ", ".join(f"{c} double" for c in columns)
    done = {r.report_id: r[1:] for r in complete_answers(spark.createDataFrame(left, schema), columns).collect()}
    for key, *kept in left:
        assert all(k is None or k == d for k, d in zip(kept, done[key], strict=True))
        assert (None in done[key]) == all(k is None for k in kept)
    usual = [Counter(r[i + 1] for r in left if r[i + 1] is not None).most_common(1)[0][0] for i in range(len(columns))]
    scored = [(k, v) for k, v in hidden.items() if any(x is not None for x in done[k[0]])]
    return sum(done[k][i] == v for (k, i), v in scored) / len(hidden), sum(usual[i] == v for (_, i), v in hidden.items()) / len(hidden)


def test_hidden_answers_of_reports_come_back(spark):
    reports = Tables(spark, data_dir("sf0.01")).field_reports.select("report_id", *ATTR_COLUMNS).dropDuplicates(["report_id"])
    found, usual = hidden_and_found(spark, [tuple(r) for r in reports.collect()], ATTR_COLUMNS)
    assert found > usual + 0.1, (found, usual)


def test_answers_with_nan_and_without_any(spark):
    nan = float("nan")
    rows = [(1, 1.0, 5.0), (2, 1.0, 5.0), (3, 2.0, 6.0), (4, 2.0, None), (5, None, None), (6, nan, None), (7, None, 5.0)]
    got = {r[0]: tuple(r)[1:] for r in complete_answers(spark.createDataFrame(rows, "id long, a double, b double"), ["a", "b"], "id").collect()}
    assert got[4] == (2.0, 6.0) and got[5] == (None, None) and got[7] == (1.0, 5.0)
    assert math.isnan(got[6][0])
