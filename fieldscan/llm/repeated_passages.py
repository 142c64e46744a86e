"""Removal of passages that an earlier document already has.

A window is a fixed number of consecutive words.  The smallest hash among the short word
runs inside a window is its minimiser; equal windows have equal minimisers.  Consecutive
windows with one minimiser travel together as one packed string of words to that
minimiser's bucket, where sorting finds the smallest doc_id of each window.  Of equal
strings only that of the smallest doc_id travels; the others repeat it as a whole.  The
windows of a minimiser too frequent for one bucket are counted as rows instead, combined
before they travel, so a passage that very many documents share fills no task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldscan.llm import words
from fieldscan.llm.tables import read_documents
from fieldscan.session import materialize

# Words in the runs that minimisers are chosen from.
RUN_WORDS = 12
# The windows of a minimiser with more than this, about 30 MB, are compared as rows of their own.
BUCKET_WINDOWS = 250_000
RUNS = "array<struct<start:int,n:int,spot:long,piece:long>>"
RANGES = "array<struct<first:int,last:int>>"


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` consecutive values, from running minima within blocks."""
    n = len(values)
    blocks = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[:n] = values
    table = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(table, 1).ravel()
    back = np.minimum.accumulate(table[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(back[: n - width + 1], ahead[width - 1 : n])


def minimiser_runs(hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First window, number of windows, minimiser and hash of all windows of each run of windows that share a minimiser."""
    part = min(RUN_WORDS, window)
    if len(hashes) < window:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.uint64)
    low = sliding_minimum(words.run_hashes(hashes, part), window - part + 1)
    starts = np.concatenate([[0], np.flatnonzero(low[1:] != low[:-1]) + 1])
    pieces = np.add.reduceat(words.run_hashes(hashes, window), starts)
    return starts, np.diff(np.append(starts, len(low))), low[starts], pieces


def window_digests(hashes: np.ndarray, window: int) -> np.ndarray:
    """Two independent 64-bit hashes of each window, as two columns."""
    return np.stack([words.run_hashes(hashes, window), words.run_hashes(words.mix(hashes ^ np.uint64(0x5BD1E995)), window)], 1)


def unpack(packed: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, place in the row and digest of each window in packed strings, all rows at once."""
    sizes = np.array([len(x) // 8 for x in packed])
    windows = sizes - window + 1
    row = np.repeat(np.arange(len(packed)), windows)
    place = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
    joined = np.frombuffer(b"".join(packed), np.uint64)
    return row, place, window_digests(joined, window)[(np.cumsum(sizes) - sizes)[row] + place]


def remove_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """Drop each word inside a window that also occurs in a document with a smaller doc_id.

    Reads ``doc_id`` and ``text``; other columns are ignored.  Returns a row per input row:
    ``doc_id``, ``n_words``, ``n_removed``, ``kept_sha256`` (of the kept words joined by one
    space) and ``removed``, the ranges of removed word positions (end exclusive).  Windows
    are judged on the input.  A null text has no words.  A row without doc_id keeps all its
    words and removes none elsewhere; rows that share a doc_id remove nothing from each other.
    Words and windows are compared by 64-bit and 128-bit hashes.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in words.slices(batches):
            found = words.find_words(part.column("text"), words.PLAIN)
            counts, starts, ns, spots, pieces = [], [], [], [], []
            for a, b in zip(found.bounds[:-1], found.bounds[1:], strict=True):
                start, n, spot, piece = minimiser_runs(found.hashes[a:b], window)
                counts.append(len(start))
                starts.append(start)
                ns.append(n)
                spots.append(spot)
                pieces.append(piece)
            runs = pa.StructArray.from_arrays(
                [
                    pa.array(np.concatenate(starts), pa.int32()),
                    pa.array(np.concatenate(ns), pa.int32()),
                    pa.array(np.concatenate(spots).view(np.int64)),
                    pa.array(np.concatenate(pieces).view(np.int64)),
                ],
                ["start", "n", "spot", "piece"],
            )
            kept = [hashlib.sha256(b" ".join((t or "").encode().split())).hexdigest() for t in part.column("text").to_pylist()]
            yield pa.record_batch(
                {
                    "doc_id": part.column("doc_id"),
                    "text_key": part.column("text_key"),
                    "n_words": pa.array(np.diff(found.bounds), pa.int64()),
                    "kept_sha256": pa.array(kept, pa.string()),
                    "runs": pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), runs),
                }
            )

    def run_words(batches: Iterator[pa.RecordBatch], frequent: bool) -> Iterator[tuple[pa.RecordBatch, list[tuple[int, dict, np.ndarray]]]]:
        """Rows with the word hashes of their runs whose minimiser is, or isn't, too frequent for a bucket."""
        for part in words.slices(batches):
            found = words.find_words(part.column("text"), words.PLAIN)
            pieces = []
            for row, runs in enumerate(part.column("runs").to_pylist()):
                own = found.hashes[found.bounds[row] : found.bounds[row + 1]]
                pieces += [(row, r, own[r["start"] : r["start"] + r["n"] + window - 1]) for r in runs if r["frequent"] == frequent]
            if pieces:
                yield part, pieces

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, pieces in run_words(batches, frequent=False):
            rows = pa.array([row for row, _, _ in pieces])
            yield pa.record_batch(
                {
                    "bucket": pa.array([run["spot"] for _, run, _ in pieces], pa.int64()),
                    "doc_id": part.column("doc_id").take(rows),
                    "text_key": part.column("text_key").take(rows),
                    "start": pa.array([run["start"] for _, run, _ in pieces], pa.int32()),
                    "packed": pa.array([piece.tobytes() for _, _, piece in pieces], pa.binary()),
                }
            )

    def list_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, pieces in run_words(batches, frequent=True):
            digests = np.concatenate([window_digests(piece, window) for _, _, piece in pieces]).view(np.int64)
            rows = pa.array(np.repeat([row for row, _, _ in pieces], [run["n"] for _, run, _ in pieces]))
            yield pa.record_batch(
                {
                    "doc_id": part.column("doc_id").take(rows),
                    "text_key": part.column("text_key").take(rows),
                    "first": pa.array(np.concatenate([run["start"] + np.arange(run["n"]) for _, run, _ in pieces]), pa.int32()),
                    "digest": pa.array(digests[:, 0].copy()),
                    "second_digest": pa.array(digests[:, 1].copy()),
                }
            )

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, _ in words.whole_groups(batches, ["bucket"]):
            row, place, digest = unpack(table.column("packed").to_pylist(), window)
            doc = table.column("doc_id").to_numpy()[row]
            order = np.lexsort((doc, digest[:, 1], digest[:, 0]))
            ranked = digest[order]
            first = np.concatenate([[True], (ranked[1:] != ranked[:-1]).any(1)])
            earliest = doc[order][np.flatnonzero(first)[np.cumsum(first) - 1]]
            late = np.zeros(len(row), bool)
            late[order] = doc[order] > earliest
            hit = np.flatnonzero(late)
            if len(hit):
                # Windows that touch or overlap cover one range of words.
                cut = np.flatnonzero((np.diff(place[hit]) > window) | (np.diff(row[hit]) != 0)) + 1
                a, b = hit[np.concatenate([[0], cut])], hit[np.append(cut, len(hit)) - 1]
                start = table.column("start").to_numpy()[row[a]]
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(doc[a]),
                        "text_key": pa.array(table.column("text_key").to_numpy()[row[a]]),
                        "first": pa.array(start + place[a], pa.int32()),
                        "last": pa.array(start + place[b] + window, pa.int32()),
                    }
                )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in words.slices(batches):
            removed, shas, counts = [], [], []
            for text, ranges in zip(part.column("text").to_pylist(), part.column("ranges").to_pylist(), strict=True):
                merged: list[list[int]] = []
                for r in sorted(ranges, key=lambda r: r["first"]):
                    if merged and r["first"] <= merged[-1][1]:
                        merged[-1][1] = max(merged[-1][1], r["last"])
                    else:
                        merged.append([r["first"], r["last"]])
                own, kept, done = text.encode().split(), [], 0
                for a, b in merged:
                    kept += own[done:a]
                    done = b
                kept += own[done:]
                removed.append([{"first": a, "last": b} for a, b in merged])
                counts.append(len(own) - len(kept))
                shas.append(hashlib.sha256(b" ".join(kept)).hexdigest())
            yield pa.record_batch(
                {
                    "doc_id": part.column("doc_id"),
                    "text_key": part.column("text_key"),
                    "n_removed": pa.array(counts, pa.int64()),
                    "left_sha256": pa.array(shas, pa.string()),
                    "removed": pa.array(removed, pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))),
                }
            )

    key = ["doc_id", "text_key"]
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    scanned = materialize(
        texts.mapInArrow(scan, f"doc_id long, text_key long, n_words long, kept_sha256 string, runs {RUNS}"), "runs"
    )
    runs = scanned.where("doc_id is not null").select(*key, F.inline("runs"))
    pieces = runs.groupBy("spot", "piece").agg(
        F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest"), F.first("n").alias("windows")
    )
    spots = pieces.groupBy("spot").agg(
        (F.min("earliest") < F.max("earliest")).alias("contested"), (F.sum("windows") > BUCKET_WINDOWS).alias("frequent")
    )
    # Runs of later documents repeat the earliest one's as a whole.  Different runs of one minimiser need a closer look.
    shared = pieces.join(spots, "spot").where("contested or earliest < latest").drop("latest", "windows")
    late = F.col("doc_id") > F.col("earliest")
    whole = F.struct(F.col("start").alias("first"), (F.col("start") + F.col("n") + F.lit(window - 1)).alias("last"))
    wanted = materialize(
        runs.join(shared, ["spot", "piece"])
        .where(late | F.col("contested"))
        .groupBy(*key)
        .agg(
            F.collect_set(F.when(late, whole)).alias("repeats"),
            F.collect_set(F.when(~late, F.struct("start", "n", "spot", "frequent"))).alias("runs"),
        ),
        "wanted",
    )
    # Packing and cutting read the texts from one shuffle on the documents' key.
    affected = texts.join(wanted, key).dropDuplicates(key)
    found = (
        affected.where("exists(runs, r -> not r.frequent)")
        .mapInArrow(pack, "bucket long, doc_id long, text_key long, start int, packed binary")
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(judge, "doc_id long, text_key long, first int, last int")
    )
    with_frequent = "exists(runs, r -> r.frequent)"
    if not wanted.where(with_frequent).isEmpty():
        listed = affected.where(with_frequent).mapInArrow(list_windows, "doc_id long, text_key long, first int, digest long, second_digest long")
        listed = materialize(listed, "frequent-windows")
        digest = ["digest", "second_digest"]
        earliest = listed.groupBy(*digest).agg(F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest")).where("earliest < latest")
        # Stored, its size is known: where it is small, the windows of a common passage stay where they are.
        earliest = materialize(earliest, "earliest-windows")
        repeated = listed.join(earliest, digest).where("doc_id > earliest")
        found = found.union(repeated.select(*key, "first", (F.col("first") + window).alias("last")))
    ranges = found.groupBy(*key).agg(F.collect_list(F.struct("first", "last")).alias("found"))
    changed = (
        affected.select(*key, "text", "repeats")
        .join(ranges, key, "left")
        .select(*key, "text", F.concat("repeats", F.coalesce("found", F.array().cast(RANGES))).alias("ranges"))
        .where("size(ranges) > 0")
        .mapInArrow(cut, f"doc_id long, text_key long, n_removed long, left_sha256 string, removed {RANGES}")
    )
    return (
        scanned.drop("runs")
        .join(changed, key, "left")
        .select(
            "doc_id",
            "n_words",
            F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
            F.coalesce("left_sha256", "kept_sha256").alias("kept_sha256"),
            F.coalesce("removed", F.array().cast(RANGES)).alias("removed"),
        )
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that repeat an earlier document, removed from all documents."""
    return remove_repeats(read_documents(spark, data_dir), window=50).drop("removed")
