"""Operators checked against brute-force Python versions on small rows built here."""

from __future__ import annotations

import datetime as dt
import math
import random


from fieldscan.operators.clusters import grid_components
from fieldscan.operators.quantiles import exact_quantile
from fieldscan.operators.weather import latest_reading

T0 = dt.datetime(2026, 7, 1, 0, 0, 0)


def brute_asof(reports, obs, tolerance):
    out = {}
    for rid, cell, t in reports:
        best = None
        for oid, ocell, ot, temp in obs:
            if ocell == cell and t - tolerance <= ot <= t:
                if best is None or (ot, oid) > (best[1], best[0]):
                    best = (oid, ot, temp)
        out[rid] = best[0] if best else None
    return out


def test_asof_join_matches_brute_force(spark):
    rng = random.Random(5)
    tolerance = dt.timedelta(hours=3)
    obs, reports = [], []
    for oid in range(400):
        cell = rng.randrange(3)
        ot = T0 + dt.timedelta(minutes=rng.randrange(0, 60 * 48, 15))
        obs.append((oid, cell, ot, float(rng.randrange(40)) if rng.random() > 0.2 else None))
    obs += [obs[0], obs[1]]  # replayed readings are exact copies
    for rid in range(600):
        cell = rng.randrange(4)
        t = T0 + dt.timedelta(minutes=rng.randrange(0, 60 * 50, 5))
        reports.append((rid, cell, t))
    # Boundary cases: a reading exactly at the report's time and exactly tolerance old.
    obs.append((1000, 0, T0 + dt.timedelta(hours=30), 1.0))
    reports.append((1000, 0, T0 + dt.timedelta(hours=30)))
    reports.append((1001, 0, T0 + dt.timedelta(hours=33)))
    obs_df = spark.createDataFrame(
        [(o[0], o[1], 0, o[2], o[3], None) for o in obs],
        "obs_id bigint, cell_lat bigint, cell_lon bigint, observed_at timestamp, temperature double, humidity double",
    )
    rep_df = spark.createDataFrame([(r[0], r[1], 0, r[2]) for r in reports], "report_id bigint, cell_lat bigint, cell_lon bigint, timestamp timestamp")
    got = {r.report_id: r.obs_id for r in latest_reading(rep_df, obs_df).select("report_id", "reading.obs_id").collect()}
    want = brute_asof(reports, obs, tolerance)
    assert got == want
    assert got[1000] == 1000


def brute_components(cells):
    label = {}
    for c in sorted(cells):
        if c in label:
            continue
        stack, comp = [c], []
        label[c] = c
        while stack:
            x = stack.pop()
            comp.append(x)
            for y in cells:
                if y not in label and abs(y[0] - x[0]) <= 1 and abs(y[1] - x[1]) <= 1:
                    label[y] = c
                    stack.append(y)
    return label


def test_components_match_brute_force(spark):
    rng = random.Random(3)
    cells = {(rng.randrange(12), rng.randrange(12)) for _ in range(50)}
    cells |= {(20 + i, 20 + i) for i in range(9)}  # a long diagonal chain
    df = spark.createDataFrame([(1, a, b) for a, b in cells], "g int, cell_lat bigint, cell_lon bigint")
    got = {(r.cell_lat, r.cell_lon): (r.label_lat, r.label_lon) for r in grid_components(df, ["g"]).collect()}
    assert got == brute_components(cells)


def test_exact_quantile_matches_sorting(spark):
    rng = random.Random(9)
    rows = []
    for g in range(5):
        n = rng.randrange(1, 400)
        rows += [(g, float(rng.randrange(50))) for _ in range(n)]  # many ties
    rows += [(9, None)]
    df = spark.createDataFrame(rows, "g int, v double")
    got = {r.g: r.m for r in exact_quantile(df, ["g"], "v", 0.5, "m").collect()}
    for g in range(5):
        vals = sorted(v for gg, v in rows if gg == g)
        assert got[g] == vals[math.ceil(0.5 * len(vals)) - 1]
    assert 9 not in got


def test_exact_quantile_with_coarse_sketch(spark):
    rng = random.Random(2)
    rows = [(0, rng.random()) for _ in range(5000)]
    df = spark.createDataFrame(rows, "g int, v double")
    got = exact_quantile(df, ["g"], "v", 0.9, "q", accuracy=50).first().q
    vals = sorted(v for _, v in rows)
    assert got == vals[math.ceil(0.9 * len(vals)) - 1]


def test_kmeans_hotspots_find_separated_groups(spark):
    from fieldscan.plans.outbreaks import hotspot_centres

    rng = random.Random(4)
    centres = [(10.0, 70.0), (20.0, 80.0), (30.0, 75.0)]
    rows = [(i, c[0] + rng.uniform(-0.2, 0.2), c[1] + rng.uniform(-0.2, 0.2)) for c in centres for i in range(60)]
    points = spark.createDataFrame(rows, "report_id bigint, latitude double, longitude double")
    found = hotspot_centres(points, 3, 7).collect()
    assert sorted((round(r.center_lat), round(r.center_lon), r.reports) for r in found) == sorted(
        (round(a), round(b), 60) for a, b in centres
    )


def test_kmeans_hotspots_know_no_date_line(spark):
    from fieldscan.plans.outbreaks import hotspot_centres

    rows = [(i, -17.0, 179.5 if i % 2 else -179.5) for i in range(20)] + [(100 + i, 20.0, 78.0) for i in range(10)]
    found = {round(c.center_lat): c for c in hotspot_centres(spark.createDataFrame(rows, "report_id long, latitude double, longitude double"), 2, 7).collect()}
    assert {lat: c.reports for lat, c in found.items()} == {-17: 20, 20: 10} and abs(found[-17].center_lon) > 179.9
