"""Space-time scan for places and weeks in which marked rows pile up beyond chance.

Windows are squares of grid cells over consecutive weeks.  Rows are first counted per cell and
week, so the scan's size depends on the area and the season, not on the number of rows.  The
map is cut into tiles that also hold the cells just beyond their edge; each task scans one tile
for the real labels and for many sets of labels dealt out at random, whose best scores show what
chance alone brings about.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldscan.session import materialize

MAX_SIDE = 4
MAX_WEEKS = 4
# Cells along a tile and weeks in it, without those that it shares with the next tile.
TILE_CELLS = 32
TILE_WEEKS = 13
# Random labellings; their share above a score is off by 0.1 about once in 15,000 scores.
TRIALS = 400
# Scores closer than this are equal.
DIGITS = 9

COUNTS = "cell_lat long, cell_lon long, week long, reports long, marked array<int>"
FOUND = "trial int, week long, weeks int, cell_lat long, cell_lon long, side int, reports long, high_reports long, score double"


def log_ratio(n: np.ndarray, c: np.ndarray, all_n: int, all_c: np.ndarray) -> np.ndarray:
    """Log likelihood ratio of one share of marked rows inside and another outside against one share everywhere.

    ``n`` rows and ``c`` marked ones are inside.  0 where the share inside is not the greater one.
    """

    def part(count: np.ndarray, of: np.ndarray) -> np.ndarray:
        return count * np.log(np.where(count > 0, count, 1) / np.where(count > 0, of, 1))

    n, c, all_c = np.broadcast_arrays(n, c, all_c)
    more = c * (all_n - n) > (all_c - c) * n
    n, c, all_c = n[more], c[more], all_c[more]
    inside = part(c, n) + part(n - c, n)
    outside = part(all_c - c, all_n - n) + part(all_n - n - all_c + c, all_n - n)
    same = part(all_c, np.int64(all_n)) + part(all_n - all_c, np.int64(all_n))
    score = np.zeros(more.shape)
    score[more] = np.round(inside + outside - same, DIGITS)
    return score


def _shifted_sum(values: np.ndarray, axis: int, count: int) -> np.ndarray:
    """Sum of ``count`` consecutive entries along ``axis``, zero beyond the end."""
    total = values.copy()
    for step in range(1, count):
        source, target = [slice(None)] * values.ndim, [slice(None)] * values.ndim
        source[axis], target[axis] = slice(step, None), slice(None, -step)
        total[tuple(target)] += values[tuple(source)]
    return total


def _scan_tile(key: tuple, rows: pd.DataFrame, all_n: int, totals: np.ndarray) -> pd.DataFrame:
    """Best real window of each first week in a tile, and the best score of each random labelling."""
    week, lat, lon = (int(k) for k in key)
    whole = (TILE_WEEKS + MAX_WEEKS - 1, TILE_CELLS + MAX_SIDE - 1, TILE_CELLS + MAX_SIDE - 1)
    spot = [rows["week"] - week * TILE_WEEKS, rows["cell_lat"] - lat * TILE_CELLS, rows["cell_lon"] - lon * TILE_CELLS]
    # Only the part of the tile that holds rows or begins a window over them is laid out.
    low = [max(int(s.min()) - reach + 1, 0) for s, reach in zip(spot, (MAX_WEEKS, MAX_SIDE, MAX_SIDE), strict=True)]
    shape = tuple(min(int(s.max()) + 1, size) - first for s, size, first in zip(spot, whole, low, strict=True))
    week, lat, lon = week * TILE_WEEKS + low[0], lat * TILE_CELLS + low[1], lon * TILE_CELLS + low[2]
    spot = tuple(s.to_numpy() - first for s, first in zip(spot, low, strict=True))
    reports = np.zeros(shape, np.int64)
    reports[spot] = rows["reports"]
    marked = np.stack(rows["marked"].to_numpy())
    own = np.zeros(shape, bool)
    own[: TILE_WEEKS - low[0], : TILE_CELLS - low[1], : TILE_CELLS - low[2]] = True
    best, chance = {}, np.zeros(len(totals))
    # A slice of the labellings at a time bounds the memory of a task.
    for start in range(0, len(totals), 50):
        part = slice(start, start + 50)
        labels = np.zeros((marked[:, part].shape[1], *shape), np.int32)
        labels[(slice(None), *spot)] = marked[:, part].T
        for weeks in range(1, MAX_WEEKS + 1):
            n_weeks, c_weeks = _shifted_sum(reports, 0, weeks), _shifted_sum(labels, 1, weeks)
            for side in range(1, MAX_SIDE + 1):
                n = _shifted_sum(_shifted_sum(n_weeks, 1, side), 2, side)
                at = np.nonzero(own & (n > 0))
                inside = n[at]
                c = _shifted_sum(_shifted_sum(c_weeks, 2, side), 3, side)[(slice(None), *at)]
                score = log_ratio(inside[None], c.astype(np.int64), all_n, totals[part, None])
                if score.size:
                    chance[part] = np.maximum(chance[part], score.max(axis=1))
                if start == 0:
                    first = _shifted_sum(_shifted_sum(labels[0], 1, side), 2, side)[at]
                    for i in np.flatnonzero((score[0] > 0) & (first > 0)):
                        found = (-score[0][i], weeks, side, int(at[1][i]), int(at[2][i]), int(inside[i]), int(c[0][i]))
                        begin = int(at[0][i])
                        best[begin] = min(best.get(begin, found), found)
    real = [(0, week + w, b[1], lat + b[3], lon + b[4], b[2], b[5], b[6], -b[0]) for w, b in best.items()]
    random = [(t, None, None, None, None, None, None, None, chance[t]) for t in range(1, len(totals))]
    return pd.DataFrame(real + random, columns=[c.split()[0] for c in FOUND.split(", ")]).astype(
        {c: "Int64" for c in ("week", "weeks", "cell_lat", "cell_lon", "side", "reports", "high_reports")}
    )


def scan_clusters(counts: DataFrame, trials: int = TRIALS, seed: int = 5) -> DataFrame:
    """The window of each first week in which marked rows pile up most, with the probability of that by chance.

    ``counts`` has a row per cell and week with rows: ``cell_lat``, ``cell_lon``, ``week`` (a
    running number), ``reports`` and ``high_reports``, the marked ones.  A window's first week
    must hold a marked row.  Of equal scores the window with the fewest weeks, the smallest
    side and the least cell wins.

    ``p_value`` is the share of random labellings in which any window scores as high.  Labels
    are drawn per cell and week at the overall share, and each labelling is rated by its own
    total, which only differs from the real one by chance.
    """
    all_n, all_c = counts.agg(F.sum("reports"), F.sum("high_reports")).first()
    share = (all_c or 0) / (all_n or 1)

    def label(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            drawn = []
            for r in rows.itertuples():
                # Seeded by place and week, so a task that runs again deals out the same labels.
                rng = np.random.default_rng([seed, r.cell_lat & 0xFFFFFFFF, r.cell_lon & 0xFFFFFFFF, r.week & 0xFFFFFFFF])
                drawn.append(np.concatenate([[r.high_reports], rng.binomial(r.reports, share, trials)]).astype(np.int32))
            yield rows.drop(columns="high_reports").assign(marked=drawn)

    columns = ["cell_lat", "cell_lon", "week", "reports", "high_reports"]
    labelled = materialize(counts.select(*columns).mapInPandas(label, COUNTS), "labelled_cells")
    sums = labelled.select(F.posexplode("marked").alias("trial", "c")).groupBy("trial").agg(F.sum("c").alias("c")).collect()
    totals = np.zeros(trials + 1, np.int64)
    for row in sums:
        totals[row.trial] = row.c

    def tiles(column: str, size: int, reach: int) -> F.Column:
        """The tile that a cell or week lies in, and the one before if that one's windows reach it."""
        here = F.floor(F.col(column) / size)
        return F.explode(F.array_distinct(F.array(here, F.floor((F.col(column) - reach + 1) / size))))

    spread = labelled.withColumn("tile_week", tiles("week", TILE_WEEKS, MAX_WEEKS))
    spread = spread.withColumn("tile_lat", tiles("cell_lat", TILE_CELLS, MAX_SIDE)).withColumn("tile_lon", tiles("cell_lon", TILE_CELLS, MAX_SIDE))
    found = materialize(
        spread.groupBy("tile_week", "tile_lat", "tile_lon").applyInPandas(lambda key, rows: _scan_tile(key, rows, all_n, totals), FOUND), "windows"
    )
    # One number per labelling, whatever the table's size.
    chance = [r.best for r in found.where("trial > 0").groupBy("trial").agg(F.max("score").alias("best")).collect()]
    order = F.struct((-F.col("score")).alias("less"), "weeks", "side", "cell_lat", "cell_lon")
    best = found.where("trial = 0").groupBy("week").agg(F.min_by(F.struct("weeks", "cell_lat", "cell_lon", "side", "reports", "high_reports", "score"), order).alias("w"))
    above = F.size(F.filter(F.array(*[F.lit(c) for c in chance]).cast("array<double>"), lambda s: s >= F.col("w.score")))
    return best.select("week", "w.*", ((above + 1) / (trials + 1)).alias("p_value"))
