"""A Merkle manifest of a dataset: one root digest, and a proof for every row.

Rows are leaves.  Within each group every few consecutive digests are hashed into one until a
single one is left; the groups' digests are joined into the root in the same way.  Inner nodes
are stored as rows that name their parent, and a recursive query climbs from every leaf to the
root.  A row that has changed since the manifest was built leads to another root.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldscan.llm.ordering import numbered
from fieldscan.session import materialize

# Digests that are hashed into one.
FAN = 3
# A stored node holds this many levels of the tree, so a climb takes fewer joins.
LEVELS = 3
SPAN = FAN**LEVELS
# Depths of stored nodes from here on belong to the tree over the groups.
TOP = 32

HEX = "array_join(transform({}, h -> lower(hex(h))), '')"
# Digests one level above an array of digests.
ABOVE = (
    f"transform(sequence(0, (size({{0}}) - 1) div {FAN}), "
    f"i -> unhex(sha2({HEX.format(f'slice({{0}}, i * {FAN} + 1, {FAN})')}, 256)))"
)
# Climb through a stored node: the digest above replaces that of the leaf's branch, those beside it are kept.
RUN = f"slice(level, a.slot div {FAN} * {FAN} + 1, {FAN})"
FOLD = f"""aggregate(n.levels, named_struct('slot', c.slot, 'hash', c.hash, 'beside', ''), (a, level) -> named_struct(
  'slot', a.slot div {FAN},
  'hash', unhex(sha2({HEX.format(f"transform({RUN}, (h, i) -> if(i = a.slot % {FAN}, a.hash, h))")}, 256)),
  'beside', coalesce(concat(a.beside, {HEX.format(f"filter({RUN}, (h, i) -> i <> a.slot % {FAN})")}), '')))"""
CLIMB = f"""
WITH RECURSIVE climb(place, step, link, slot, hash, beside) AS (
  SELECT place, 0, link, slot, hash, CAST('' AS BINARY) FROM {{leaves}}
  UNION ALL
  SELECT place, step + 1, parent, parent_slot, up.hash, unhex(up.beside)
  FROM (SELECT c.place, c.step, n.parent, n.parent_slot, {FOLD} AS up FROM climb c JOIN {{nodes}} n ON c.link = n.node)
)
SELECT * FROM climb LIMIT ALL"""


class Manifest(NamedTuple):
    """``leaves``: the rows with ``place``, ``subroot``, ``link`` and ``slot``; ``nodes``; the ``root`` digest."""

    leaves: DataFrame
    nodes: DataFrame
    root: bytes | None


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row: each value with its length in bytes before it, a dash for null."""
    texts = [c.cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.sha2(F.concat(*parts), 256))


def _node(tree: Column, depth: int, at: Column) -> Column:
    """Number of the stored node over position ``at`` of a tree's nodes at ``depth``."""
    return (tree + F.floor(at / SPAN)) * 64 + depth


def _lift(nodes: DataFrame, depth: int, groups: int) -> DataFrame:
    """Stored nodes over ``nodes`` (tree, rank, size, at, hash), with their parents, and the rows for the next depth."""
    merged = nodes.where("size > 1").groupBy("tree", "rank", "size", F.floor(F.col("at") / SPAN).alias("block"))
    held = merged.agg(F.expr("transform(array_sort(collect_list(struct(at, hash))), x -> x.hash)").alias("l0"))
    for level in range(1, LEVELS + 1):
        held = held.withColumn(f"l{level}", F.expr(ABOVE.format(f"l{level - 1}")))
    levels = F.lit(LEVELS)
    for level in range(LEVELS - 1, 0, -1):
        levels = F.when(F.col("size") <= FAN**level, level).otherwise(levels)
    held = held.withColumn("n_levels", levels).select(
        "tree",
        "rank",
        F.ceil(F.col("size") / SPAN).alias("size"),
        F.col("block").alias("at"),
        F.expr(f"slice(array({', '.join(f'l{i}' for i in range(LEVELS))}), 1, n_levels)").alias("levels"),
        F.expr(f"array({', '.join(f'l{i}' for i in range(1, LEVELS + 1))})[n_levels - 1][0]").alias("hash"),
    )
    stored = held.withColumn("node", F.col("tree") * 64 + F.col("at") * 64 + depth)
    return _linked(stored, depth + 1, groups, "parent", "parent_slot")


def _linked(nodes: DataFrame, depth: int, groups: int, link: str, slot: str) -> DataFrame:
    """Add the stored node above each node: in its own tree, else in the tree over the groups, else none."""
    top = F.when(F.lit(groups > 1) & F.col("rank").isNotNull(), _node(F.lit(0), TOP, F.col("rank")))
    inside = F.col("size") > 1
    return nodes.withColumns(
        {
            link: F.when(inside, _node(F.col("tree"), depth, F.col("at"))).otherwise(top),
            slot: F.when(inside, F.col("at") % SPAN).otherwise(F.col("rank") % SPAN),
        }
    )


def _tree(nodes: DataFrame, size: int, depth: int, groups: int) -> list[DataFrame]:
    """All depths of stored nodes over ``nodes``, the largest of whose trees has ``size`` of them."""
    depths: list[DataFrame] = []
    while size > 1:
        nodes = materialize(_lift(nodes, depth, groups), "manifest-nodes")
        depths.append(nodes)
        size, depth = -(-size // SPAN), depth + 1
    return depths


def build_manifest(rows: DataFrame, group: str = "source", order: str = "doc_id") -> Manifest:
    """Build the trees over ``rows``, whose column ``leaf`` holds their digests (see :func:`row_digest`).

    Leaves ascend by ``order`` within their ``group`` and groups by name, nulls first; rows
    equal in both ascend by digest.  All rows are leaves, repeated ones too.  All their columns
    are kept.  An empty table has no root.
    """
    placed = numbered(rows, [F.asc_nulls_first(group), F.asc_nulls_first(order), F.asc("leaf")], "manifest-leaves")
    sizes = placed.groupBy(group).agg(F.min("place").alias("tree"), F.count("*").alias("size"))
    trees = numbered(sizes, [F.asc("tree")], "manifest-groups").withColumnRenamed("place", "rank").withColumnRenamed(group, "_group")
    groups, largest = trees.agg(F.count("*"), F.max("size")).first()
    leaves = placed.join(trees, F.col(group).eqNullSafe(F.col("_group"))).drop("_group").withColumn("at", F.col("place") - F.col("tree"))
    nodes = leaves.select("tree", "rank", "size", "at", F.col("leaf").alias("hash"))
    depths = _tree(nodes, largest or 0, 0, groups)
    single = [d.where("size = 1").select("tree", "rank", "hash") for d in [nodes, *depths]]
    subroots = single[0]
    for more in single[1:]:
        subroots = subroots.union(more)
    subroots = materialize(subroots, "manifest-subroots")
    upper = subroots.select(
        F.lit(0).cast("long").alias("tree"), F.lit(None).cast("long").alias("rank"), F.lit(groups).cast("long").alias("size"), F.col("rank").alias("at"), "hash"
    )
    tops = _tree(upper, groups, TOP, groups)
    last = (tops[-1] if tops else subroots).select("hash").first()
    columns = ["node", "parent", "parent_slot", "levels"]
    stored = [d.select(*columns) for d in depths + tops]
    empty = "node long, parent long, parent_slot long, levels array<array<binary>>"
    all_nodes = stored[0] if stored else rows.sparkSession.createDataFrame([], empty)
    for more in stored[1:]:
        all_nodes = all_nodes.union(more)
    known = subroots.select(F.col("tree").alias("_tree"), F.col("hash").alias("subroot"))
    linked = _linked(leaves, 0, groups, "link", "slot").join(known, F.col("tree") == F.col("_tree"))
    return Manifest(linked.drop("_tree", "tree", "rank", "size", "at"), all_nodes, bytes(last.hash) if last else None)


def prove(manifest: Manifest, received: str = "leaf") -> DataFrame:
    """Climb from every leaf to the root, starting with the digest in column ``received``.

    Returns the leaves with ``folded_root``, which differs from the root where that digest is
    not the leaf's, ``verified``, and ``proof_sha256`` of the digests beside the way, in order.
    """
    leaves = materialize(manifest.leaves, "manifest-linked")
    start = leaves.select("place", "link", "slot", F.col(received).alias("hash"))
    steps = leaves.sparkSession.sql(CLIMB, leaves=start, nodes=materialize(manifest.nodes, "manifest-tree"))
    found = steps.groupBy("place").agg(
        F.max_by("hash", "step").alias("folded_root"), F.array_sort(F.collect_list(F.struct("step", "beside"))).alias("steps")
    )
    proof = F.sha2(F.expr("array_join(transform(steps, s -> lower(hex(s.beside))), '')"), 256)
    verified = F.col("folded_root").eqNullSafe(F.lit(manifest.root))
    return leaves.join(found.withColumn("proof_sha256", proof).drop("steps"), "place").withColumn("verified", verified).drop("link", "slot")
