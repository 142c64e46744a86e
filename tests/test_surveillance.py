"""Outbreak scan, alarms, calibration and crop names against plain versions over made-up rows."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from fieldscan.operators.scan import scan_clusters
from fieldscan.plans import calibration, crop_names, surveillance

CELL = "cell_lat long, cell_lon long, week long, reports long, high_reports long"


def plain_scan(rows):
    """Best window per first week by trying all of them."""
    all_n, all_c = sum(r[3] for r in rows), sum(r[4] for r in rows)

    def part(a, b):
        return a * math.log(a / b) if a else 0.0

    best = {}
    for week in {r[2] for r in rows}:
        for weeks in range(1, 5):
            for side in range(1, 5):
                corners = {(r[0] - i, r[1] - j) for r in rows for i in range(side) for j in range(side)}
                for lat, lon in corners:
                    inside = [r for r in rows if lat <= r[0] < lat + side and lon <= r[1] < lon + side and week <= r[2] < week + weeks]
                    n, c = sum(r[3] for r in inside), sum(r[4] for r in inside)
                    if not any(r[4] for r in inside if r[2] == week) or n == all_n or c / n <= (all_c - c) / (all_n - n):
                        continue
                    score = part(c, n) + part(n - c, n) + part(all_c - c, all_n - n) + part(all_n - n - all_c + c, all_n - n)
                    score = round(score - part(all_c, all_n) - part(all_n - all_c, all_n), 9)
                    found = (-score, weeks, side, lat, lon, n, c)
                    best[week] = min(best.get(week, found), found)
    return {w: (b[1], b[3], b[4], b[2], b[5], b[6], pytest.approx(-b[0])) for w, b in best.items()}


def made_cells(draw, weeks, share, cells=8):
    rows = []
    for lat in range(28, 28 + cells):  # across the edge of a tile
        for week in range(10, 10 + weeks):
            n = draw.randrange(1, 9)
            rows.append((lat, -lat % 7 - 3, week, n, sum(draw.random() < share for _ in range(n))))
    return rows


def test_scan_matches_plain_version(spark):
    rows = made_cells(random.Random(4), 6, 0.3)
    got = scan_clusters(spark.createDataFrame(rows, CELL), trials=20).collect()
    assert {r.week: (r.weeks, r.cell_lat, r.cell_lon, r.side, r.reports, r.high_reports, r.score) for r in got} == plain_scan(rows)


def test_scan_finds_a_planted_outbreak_and_nothing_in_noise(spark):
    rows = made_cells(random.Random(8), 12, 0.2, 20)
    quiet = scan_clusters(spark.createDataFrame(rows, CELL), trials=200).collect()
    assert min(r.p_value for r in quiet) > 0.02
    planted = [(a, b, w, n + 12, h + 12) if a in (33, 34) and w in (15, 16) else (a, b, w, n, h) for a, b, w, n, h in rows]
    found = min(scan_clusters(spark.createDataFrame(planted, CELL), trials=200).collect(), key=lambda r: -r.score)
    assert found.p_value < 0.01 and found.week in (15, 16) and found.high_reports >= 24


def test_scan_of_no_rows(spark):
    assert scan_clusters(spark.createDataFrame([], CELL), trials=5).count() == 0


def test_alarm_equals_a_plain_loop(spark):
    draw = random.Random(6)
    monday = dt.date(2026, 6, 1)
    rows = []
    for week in range(12):
        for cell in range(5):
            if draw.random() < 0.8:
                n = draw.randrange(1, 9)
                rows.append((cell, 0, monday + dt.timedelta(weeks=week), n, min(n, draw.randrange(3) + 3 * (cell == 1 and week > 6))))
    got = surveillance.piled_up(spark.createDataFrame(rows, "cell_lat long, cell_lon long, week_start date, reports long, high_reports long")).collect()
    excess, want = {}, {}
    for cell, _, week, n, h in sorted(rows, key=lambda r: r[2]):
        earlier = [r for r in rows if r[2] < week]
        expected = 1.5 * sum(r[4] for r in earlier) / sum(r[3] for r in earlier) * n if earlier else None
        excess[cell] = max(0, excess.get(cell, 0) + h - expected) if earlier else 0
        want[cell, week] = (pytest.approx(expected), pytest.approx(excess[cell], abs=1e-9), excess[cell] >= 3)
    assert {(r.cell_lat, r.week_start): (r.expected, r.excess, r.alarm) for r in got} == want
    assert any(r.alarm for r in got if r.cell_lat == 1)


def plain_isotonic(points):
    """Pooled means: {probability: fitted share}."""
    blocks = []
    for p in sorted({p for p, _ in points}):
        ys = [y for q, y in points if q == p]
        blocks.append([sum(ys), len(ys), [p]])
        while len(blocks) > 1 and blocks[-2][0] / blocks[-2][1] >= blocks[-1][0] / blocks[-1][1]:
            total, n, ps = blocks.pop()
            blocks[-1] = [blocks[-1][0] + total, blocks[-1][1] + n, blocks[-1][2] + ps]
    return {p: total / n for total, n, ps in blocks for p in ps}


def test_calibration_matches_pooled_means_and_helps(spark):
    """Scores of a made-up model that is right less often than it says."""
    draw = random.Random(9)
    rows = [(p := round(draw.random(), 2), draw.random() < p * p) for _ in range(3000)]
    points = spark.createDataFrame([("a", p, y) for p, y in rows[:2000]], "model_version string, probability double, correct boolean")
    scores = [(i, "a", p) for i, (p, _) in enumerate(rows[2000:])] + [(-1, "b", 0.5), (-2, "a", -1.0), (-3, "a", 0.1234)]
    got = {r.score_id: r.calibrated for r in calibration.calibrate(spark.createDataFrame(scores, "score_id long, model_version string, probability double"), points).collect()}
    curve = plain_isotonic(rows[:2000])
    assert all(got[i] == pytest.approx(curve[p]) for i, (p, _) in enumerate(rows[2000:]) if p in curve)
    assert got[-1] is None and got[-2] == pytest.approx(curve[min(curve)])
    assert got[-3] == pytest.approx(curve[0.12] + 0.34 * (curve[0.13] - curve[0.12]))

    def error(predicted):
        return sum((y - q) ** 2 for q, (_, y) in zip(predicted, rows[2000:], strict=True))

    assert error([got[i] for i in range(1000)]) < error([p for p, _ in rows[2000:]])


def test_crop_names_match_all_pairs(spark):
    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            above, row = row, [i]
            for j, y in enumerate(b, 1):
                row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
        return row[-1]

    draw = random.Random(7)
    crops = ["soybean", "soybeans", "soy", "सोयाबीन", ""]
    names = {"soybean ", "soybaen", "so", "soi", "x", "y" * 500, "सोयबीन", "soyabeans"}
    for _ in range(150):
        name = list(draw.choice(crops[:4]))
        for _ in range(draw.randrange(1, 4)):
            name.insert(draw.randrange(len(name) + 1), draw.choice("soy "))
        names.add("".join(name))
    names -= set(crops)
    frames = spark.createDataFrame([(n,) for n in names], "crop_type string"), spark.createDataFrame([(c,) for c in crops], "crop string")
    got = {r.crop_type: (r.edits, r.meant_crop) for r in crop_names.meant_crops(*frames).collect()}
    nearest = {n: min((distance(n, c), c) for c in crops) for n in names}
    assert got == {n: b for n, b in nearest.items() if b[0] <= (2 if len(n) > 5 else 1)}
