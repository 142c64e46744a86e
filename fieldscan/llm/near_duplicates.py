"""Near-duplicate documents: compressed min-hash registers find candidates, full shingle sets confirm them.

A document's set holds its distinct runs of words.  Each set is summarised by registers:
a shingle's hash picks a register, which keeps the smallest remainder as its count of
leading zeros and the first ten bits after them (two bytes in all).  Bands of registers
bring alike documents together, the share of equal registers, corrected for chance
collisions, estimates their similarity, and pairs near or above the limit are confirmed
on their full sets.  Small sets fill too few registers for that.  They meet by their first
shingles in a fixed order instead, of which any pair at the limit shares one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldscan.llm import words
from fieldscan.llm.components import connected_components
from fieldscan.llm.tables import read_documents
from fieldscan.session import materialize

REGISTERS = 128
BAND_ROWS = 5
BANDS = REGISTERS // BAND_ROWS
EMPTY = 65535
# Chance that the minima of two different sets fall into one register value (ten mantissa bits).
COLLISION = 0.18 / 1024
# Groups above these sizes are split into blocks.  Every block also holds the group's anchors, a sixteenth of its size.
BLOCK_SKETCHES = 4096
BLOCK_SHINGLES = 2_000_000
ANCHORS = 16
# Bitmaps of 32,768 bits each that tell which texts may be wanted: 4 MB in all, however many texts there are.
BITMAPS = 1024
# Sets up to this size meet by their first shingles, so that none of their links is missed.
SMALL_SET = 256
# Shingles in more than one in COMMON of the small sets come last in the order; one text in SAMPLED is looked at.
COMMON, SAMPLED = 1000, 32
# Registers are dealt to bands in a fixed shuffled order, so that neighbours fall into different bands.
BAND_ORDER = np.random.default_rng(7).permutation(REGISTERS)[: BANDS * BAND_ROWS].reshape(BANDS, BAND_ROWS)


def shingle_sets(column: pa.Array, length: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``length`` words; a shorter text is one run."""
    found = words.find_words(column, words.LOWERED)
    runs, sets = words.run_hashes(found.hashes, length), []
    for a, b in zip(found.bounds[:-1], found.bounds[1:], strict=True):
        own = runs[a : b - length + 1] if b - a >= length else words.run_hashes(found.hashes[a:b], b - a) if b > a else runs[:0]
        own = np.sort(own)
        keep = np.ones(len(own), bool)
        keep[1:] = own[1:] != own[:-1]
        sets.append(own[keep])
    return sets


def registers_of(sets: list[np.ndarray]) -> np.ndarray:
    """One row of registers for each set; EMPTY where no shingle fell."""
    table = np.full((len(sets), REGISTERS), EMPTY, np.uint16)
    if total := sum(map(len, sets)):
        hashes = np.concatenate(sets)
        row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        # The top seven bits pick the register.  As a float, the rest is its leading-zero count and first bits.
        rest = (hashes & np.uint64((1 << 57) - 1)).astype(np.float64) + 1
        value = (rest.view(np.int64) >> 42) - (1023 << 10)
        slot = row * REGISTERS + (hashes >> np.uint64(57)).astype(np.int64)
        order = np.sort(slot << 16 | value)
        first = np.ones(total, bool)
        first[1:] = (order[1:] >> 16) != (order[:-1] >> 16)
        table.ravel()[order[first] >> 16] = order[first] & 0xFFFF
    return table


def band_keys(table: np.ndarray) -> np.ndarray:
    """A key for each band; an empty register borrows the value of the next filled one before it."""
    filled = np.where(table != EMPTY, np.arange(REGISTERS), -1)
    twice = np.maximum.accumulate(np.concatenate([filled, np.where(filled >= 0, filled + REGISTERS, -1)], 1), 1)
    source = np.maximum(twice[:, REGISTERS:], 0) % REGISTERS
    dense = np.take_along_axis(table, source, 1).astype(np.uint64) * np.uint64(128) + source.astype(np.uint64)
    keys = np.tile(np.arange(BANDS, dtype=np.uint64) + np.uint64(1), (len(table), 1))
    for j in range(BAND_ROWS):
        keys = words.mix(keys * np.uint64(words.MULTIPLIER) + dense[:, BAND_ORDER[:, j]])
    return keys.view(np.int64)


def first_shingles(own: np.ndarray, common: np.ndarray, similarity_percent: int) -> np.ndarray:
    """The set's first shingles, common ones last: so many that every set alike shares one of them."""
    if len(common):
        place = np.minimum(np.searchsorted(common, own), len(common) - 1)
        own = own[np.argsort(common[place] == own, kind="stable")]
    return own[: len(own) + similarity_percent * len(own) // -100 + 1].view(np.int64)


def estimated_alike(similarity: float) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Test of one sketch against many: is their estimated similarity within four errors of the limit?"""

    def alike(one: np.ndarray, many: np.ndarray) -> np.ndarray:
        used = np.maximum(((many != EMPTY) | (one != EMPTY)).sum(1), 1)
        same = ((many == one) & (one != EMPTY)).sum(1) / used
        estimate = (same - COLLISION) / (1 - COLLISION)
        return estimate >= similarity - 4 * np.sqrt(similarity * (1 - similarity) / used)

    return alike


def search(n: int, alike: Callable[[int, np.ndarray], np.ndarray]) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Breadth-first search over n items: for each group of linked items, its first item and the others.

    Each item is compared only with items that no group has reached yet, so a large group
    costs little more than one pass and gives as many links as it has members.
    """
    firsts, others, left = [], [], np.arange(n)
    while len(left) > 1:
        root, left = left[0], left[1:]
        queue = [root]
        while queue and len(left):
            near = alike(queue.pop(), left)
            if near.any():
                found, left = left[near], left[~near]
                queue.extend(found)
                firsts.append(np.full(len(found), root))
                others.append(found)
    return firsts, others


def links_in_groups(test: Callable[[pa.Table], Callable[[int, np.ndarray], np.ndarray]], keys: list[str]) -> Callable:
    """Function for ``mapInArrow`` over rows sorted by ``keys``: links between the nodes of each group."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in words.whole_groups(batches, keys):
            node, a, b = table.column("node").to_numpy(), [], []
            for start, end in zip(bounds[:-1], bounds[1:], strict=True):
                if end - start > 1:
                    firsts, others = search(end - start, test(table.slice(start, end - start)))
                    a += [node[start + x] for x in firsts]
                    b += [node[start + x] for x in others]
            if a:
                yield pa.record_batch({"a": np.concatenate(a), "b": np.concatenate(b)})

    return link


def first_blocks(most: int) -> str:
    """SQL for a row's blocks in the first pass over its group: one of them, or all for one row in ANCHORS blocks' worth.

    These anchors tie the alike rows of different blocks together.
    """
    n = f"ceil(weight / {most})"
    return f"if(pmod(xxhash64(node, 1), {ANCHORS} * {n}) = 0, sequence(0L, {n} - 1), array(pmod(xxhash64(node), {n})))"


def remaining_blocks(rows: DataFrame, components: DataFrame, most: int) -> DataFrame:
    """Blocks in which all pairs of a group meet that the first pass may have left apart.

    The group's largest component is linked already.  Each other row meets every row of the
    group, so a large group of copies costs rows in proportion to its size, not to its square.
    """
    found = rows.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    parts = found.groupBy("group", "component").agg(F.sum("size").alias("part"))
    largest = parts.groupBy("group").agg(F.max(F.struct("part", "component")).alias("largest"), F.sum("part").alias("whole"))
    left = largest.select("group", F.col("largest.component").alias("main"), F.expr("whole - largest.part").alias("apart")).where("apart > 0")
    n, k = f"ceil(weight / {most})", f"ceil(apart / {most})"
    met = f"transform(sequence(0L, {k} - 1), i -> pmod(xxhash64(node), {n}) + {n} * i)"
    meets = f"transform(sequence(0L, {n} - 1), i -> i + {n} * pmod(xxhash64(node, 2), {k}))"
    dealt = found.join(left, "group").withColumn("blocks", F.expr(f"if(component = main, {met}, array_union({met}, {meets}))"))
    return dealt.drop("size", "weight", "component", "main", "apart")


def linked(rows: DataFrame, weights: DataFrame, most: int, load: Callable[[DataFrame], DataFrame], test: Callable) -> DataFrame:
    """Links (``a``, ``b``) that connect all alike nodes of each group.

    ``rows`` has ``group``, ``node`` and ``size``; ``weights`` the summed size of each group as
    ``weight``.  ``load`` adds what ``test`` compares.  Groups of more than ``most`` in weight
    are split into blocks, compared first by themselves and then as far as they are not linked.
    """

    def compare(blocks: DataFrame) -> DataFrame:
        dealt = load(blocks).withColumn("block", F.explode("blocks")).drop("blocks")
        dealt = dealt.repartition("group", "block").sortWithinPartitions("group", "block")
        return dealt.mapInArrow(links_in_groups(test, ["group", "block"]), "a long, b long")

    first = compare(rows.join(weights, "group").withColumn("blocks", F.expr(first_blocks(most))).drop("size", "weight"))
    split = weights.where(F.col("weight") > most)
    if split.isEmpty():
        return first
    first = materialize(first, "first-links")
    return first.union(compare(remaining_blocks(rows.join(split, "group"), connected_components(first), most)))


def perhaps_among(rows: DataFrame, wanted: DataFrame, columns: list[str]) -> DataFrame:
    """Drop most rows whose ``columns`` don't occur in ``wanted``, so that they needn't travel to a join with it.

    Keys set bits in bitmaps of a fixed total size.  No row with a partner is dropped; the more
    keys there are, the more others pass.
    """
    slot = F.xxhash64(*columns)
    bit, bitmap = slot.bitwiseAND(F.lit(32767)), F.pmod(F.shiftright(slot, 15), F.lit(BITMAPS))
    bitmaps = wanted.groupBy(bitmap.alias("bitmap")).agg(F.bitmap_construct_agg(bit).alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", (F.shiftright(bit, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    is_set = F.call_function("getbit", byte, bit.bitwiseAND(F.lit(7)).cast("int")) == 1
    return rows.join(F.broadcast(bitmaps), (bitmap == F.col("bitmap")) & is_set, "left_semi")


def near_duplicates(docs: DataFrame, similarity_percent: int = 80, shingle_words: int = 5) -> DataFrame:
    """Group documents whose shingle sets overlap by at least ``similarity_percent`` of their union.

    Reads ``doc_id`` and ``text``; other columns are ignored.  Returns a row per input row:
    ``doc_id``, ``n_shingles`` (set size), ``component_id`` (smallest doc_id reachable over
    links, itself included), ``kept`` (it is that document) and ``text_key`` (hash of the text).  Null or blank texts have no
    set and stand alone.  Rows that repeat a doc_id count as one document when linking.  A
    row without doc_id takes the group of an equal set, if any, and else has a null group.
    """
    limit = similarity_percent / 100

    def small_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in words.slices(batches):
            sets = [s for s in shingle_sets(part.column("text"), shingle_words) if 0 < len(s) <= SMALL_SET]
            if sets:
                yield pa.record_batch({"shingle": np.concatenate(sets).view(np.int64), "first": np.concatenate([np.arange(len(s)) == 0 for s in sets])})

    def meeting_keys(bands: np.ndarray, own: np.ndarray) -> np.ndarray:
        # A set somewhat above the small size has both, as it can be alike to sets on either side.
        firsts = first_shingles(own, common, similarity_percent) if similarity_percent * len(own) <= 100 * SMALL_SET else bands[:0]
        return np.concatenate([firsts, bands]) if len(own) > SMALL_SET else firsts

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in words.slices(batches):
            sets = shingle_sets(part.column("text"), shingle_words)
            table = registers_of(sets)
            # A set too small to reach the limit with one more shingle has only equal partners, met by digest.
            keys = [
                meeting_keys(k, s) if 100 * len(s) >= similarity_percent * (len(s) + 1) else k[:0]
                for k, s in zip(band_keys(table), sets, strict=True)
            ]
            yield pa.record_batch(
                {
                    "doc_id": part.column("doc_id"),
                    "text_key": part.column("text_key"),
                    "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                    "digest": pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                    "registers": pa.array([x.tobytes() for x in table], pa.binary()),
                    "bands": pa.array(keys, pa.list_(pa.int64())),
                }
            )

    def compare_sketches(table: pa.Table) -> Callable[[int, np.ndarray], np.ndarray]:
        sketches = np.frombuffer(b"".join(table.column("registers").to_pylist()), np.uint16).reshape(-1, REGISTERS)
        sizes = table.column("n_shingles").to_numpy()
        likely = estimated_alike(limit)

        def alike(i: int, many: np.ndarray) -> np.ndarray:
            # Each register that differs takes a shingle that only one set has, and sets alike have few of those.
            differ = (sketches[many] != sketches[i]).sum(1)
            possible = differ * (100 + similarity_percent) <= (100 - similarity_percent) * (sizes[many] + sizes[i])
            return np.where(np.minimum(sizes[many], sizes[i]) <= SMALL_SET, possible, likely(sketches[i], sketches[many]))

        return alike

    def compare_sets(table: pa.Table) -> Callable[[int, np.ndarray], np.ndarray]:
        raw = table.column("hashes").to_pylist()
        sizes = np.array([len(x) // 8 for x in raw])
        _, ids = np.unique(np.frombuffer(b"".join(raw), np.uint64), return_inverse=True)
        ends = np.cumsum(sizes)
        mark = np.zeros(int(ids.max()) + 1, np.int64)

        def alike(i: int, many: np.ndarray) -> np.ndarray:
            own = ids[ends[i] - sizes[i] : ends[i]]
            mark[own] = 1
            if len(many) * 4 < len(sizes):
                shared = np.array([mark[ids[ends[j] - sizes[j] : ends[j]]].sum() for j in many])
            else:
                shared = np.add.reduceat(mark[ids], ends - sizes)[many]
            mark[own] = 0
            return 100 * shared >= similarity_percent * (sizes[i] + sizes[many] - shared)

        return alike

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in words.slices(batches):
            sets = shingle_sets(part.column("text"), shingle_words)
            yield pa.record_batch(
                {
                    "group": part.column("group"),
                    "blocks": part.column("blocks"),
                    "node": part.column("doc_id"),
                    "hashes": pa.array([s.tobytes() for s in sets], pa.binary()),
                }
            )

    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    sample = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLED)) == 0).select("text").mapInArrow(small_shingles, "shingle long, first boolean").persist()
    often = max(sample.where("first").count() // COMMON, 8)
    common = np.sort(np.array([r.shingle for r in sample.groupBy("shingle").count().where(F.col("count") > often).collect()], np.int64).view(np.uint64))
    sample.unpersist()
    sketches = materialize(
        texts.mapInArrow(
            sketch,
            "doc_id long, text_key long, n_shingles long, digest binary, registers binary, bands array<long>",
        ),
        "sketches",
    )
    # Equal sets are one node, named by the smallest doc_id among them.
    sets = materialize(
        sketches.where("n_shingles > 0 and doc_id is not null")
        .groupBy("digest")
        .agg(
            F.min(F.struct("doc_id", "text_key")).alias("first"),
            F.first("n_shingles").alias("n_shingles"),
            F.first("registers").alias("registers"),
            F.first("bands").alias("bands"),
        )
        .select("digest", F.col("first.doc_id").alias("node"), F.col("first.text_key").alias("text_key"), "n_shingles", "registers", "bands"),
        "sets",
    )
    keys = sets.select("node", F.explode("bands").alias("group"), F.lit(1).alias("size"))
    shared = materialize(keys.groupBy("group").agg(F.count("*").alias("weight")).where("weight > 1"), "shared-keys")
    registers = sets.select("node", "registers", "n_shingles")
    likely = linked(keys, shared, BLOCK_SKETCHES, lambda blocks: blocks.join(registers, "node"), compare_sketches)
    families = connected_components(likely).withColumnRenamed("component", "group")
    members = materialize(sets.join(families, "node").select("node", "text_key", "group", F.col("n_shingles").alias("size")), "families")
    key = ["doc_id", "text_key"]
    likely_texts = perhaps_among(texts, members.withColumnRenamed("node", "doc_id"), key)
    totals = members.groupBy("group").agg(F.sum("size").alias("weight"))

    def with_sets(blocks: DataFrame) -> DataFrame:
        wanted = blocks.withColumnRenamed("node", "doc_id")
        return likely_texts.join(wanted, key).mapInArrow(full_sets, "group long, blocks array<long>, node long, hashes binary")

    sure = linked(members, totals, BLOCK_SHINGLES, with_sets, compare_sets)
    groups = connected_components(sure)
    named = sets.join(groups, "node", "left").select("digest", F.coalesce("component", "node").alias("component"))
    return (
        sketches.select("doc_id", "n_shingles", "digest", "text_key")
        .join(named, "digest", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"), "text_key")
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
        .select("doc_id", "n_shingles", "component_id", "kept", "text_key")
    )


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, on runs of four words."""
    return near_duplicates(read_documents(spark, data_dir), similarity_percent=80, shingle_words=4)
