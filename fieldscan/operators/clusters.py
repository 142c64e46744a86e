"""Connected components of neighbouring grid cells, computed with joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldscan.session import checkpoint_dir, materialize

# The eight neighbours of a cell and the cell itself.
NEIGHBOUR_OFFSETS = [(a, b) for a in (-1, 0, 1) for b in (-1, 0, 1)]


def grid_components(cells: DataFrame, groups: list[str], lat: str = "cell_lat", lon: str = "cell_lon") -> DataFrame:
    """Label each cell with the smallest cell (by lat, then lon) of its connected component.

    Cells of the same ``groups`` value whose coordinates each differ by at most 1 are
    connected.  Edges come from an equi-join of every cell's nine neighbour keys with the
    cells (no pairwise comparison).  Labels then spread by min-label propagation with
    pointer jumping (a label's own label is taken too), which needs a number of rounds
    logarithmic in practice; each round's labels are written to the shared checkpoint folder so
    lineage stays short.  Returns ``groups + [lat, lon, label_lat, label_lon]``.
    """
    checkpoint_dir(cells.sparkSession)
    nodes = cells.select(*groups, F.col(lat).alias("_lat"), F.col(lon).alias("_lon")).distinct()
    offsets = F.array(*[F.struct(F.lit(a).alias("da"), F.lit(b).alias("db")) for a, b in NEIGHBOUR_OFFSETS])
    probes = nodes.select(*groups, "_lat", "_lon", F.explode(offsets).alias("_o")).select(
        *groups,
        "_lat",
        "_lon",
        (F.col("_lat") + F.col("_o.da")).alias("_nlat"),
        (F.col("_lon") + F.col("_o.db")).alias("_nlon"),
    )
    targets = nodes.select(*groups, F.col("_lat").alias("_nlat"), F.col("_lon").alias("_nlon"))
    edges = materialize(probes.join(targets, on=[*groups, "_nlat", "_nlon"], how="inner"), "cell_edges")

    labels = nodes.select(*groups, "_lat", "_lon", F.struct(F.col("_lat").alias("a"), F.col("_lon").alias("b")).alias("_label"))
    labels = materialize(labels, "cell_labels")
    while True:
        neighbour_labels = edges.join(
            labels.select(*groups, F.col("_lat").alias("_nlat"), F.col("_lon").alias("_nlon"), F.col("_label").alias("_nl")),
            on=[*groups, "_nlat", "_nlon"],
        )
        spread = neighbour_labels.groupBy(*groups, "_lat", "_lon").agg(F.min("_nl").alias("_label"))
        new_labels = materialize(_jump(spread, groups), "cell_labels")
        changed = (
            new_labels.alias("n")
            .join(labels.alias("o"), on=[*groups, "_lat", "_lon"])
            .filter(F.col("n._label") != F.col("o._label"))
            .limit(1)
            .count()
        )
        labels = new_labels
        if changed == 0:
            break
    return labels.select(
        *groups,
        F.col("_lat").alias(lat),
        F.col("_lon").alias(lon),
        F.col("_label.a").alias("label_lat"),
        F.col("_label.b").alias("label_lon"),
    )


def _jump(labels: DataFrame, groups: list[str]) -> DataFrame:
    """Each cell takes the smaller of its label and its label's label."""
    of_label = labels.select(
        *[F.col(g).alias(f"_j_{g}") for g in groups],
        F.col("_lat").alias("_jl"),
        F.col("_lon").alias("_jo"),
        F.col("_label").alias("_ll"),
    )
    cond = [F.col(g) == F.col(f"_j_{g}") for g in groups] + [
        F.col("_label.a") == F.col("_jl"),
        F.col("_label.b") == F.col("_jo"),
    ]
    joined = labels.join(of_label, on=cond, how="left")
    best = F.when(F.col("_ll").isNotNull() & (F.col("_ll") < F.col("_label")), F.col("_ll")).otherwise(F.col("_label"))
    return joined.select(*groups, "_lat", "_lon", best.alias("_label"))
