"""Benchmark decontamination: find benchmark phrases in training documents.

Each slice of documents is a shard with an FM-index over its words.  Phrases are searched
backwards through the wavelet matrix of the shard's Burrows-Wheeler transform, located by
sampled suffix positions, and merged to removal spans.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldscan.llm import words
from fieldscan.llm.tables import read_documents, read_text_table
from fieldscan.session import materialize

# Benchmark words read and searched at a time; a larger benchmark takes several passes.
BLOCK_WORDS = 250_000
SAMPLE_EVERY = 8
SPANS = "array<struct<first:int,last:int>>"
SPAN_TYPE = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))


class Phrases(NamedTuple):
    """Distinct phrases of one length as word numbers, and the items that hold each."""

    vocabulary: np.ndarray
    rows: np.ndarray
    items: list[list[str]]


def phrases_of(items: list[tuple[str | None, str | None]], window: int) -> list[Phrases]:
    """Windows of each item by their length; an item of fewer words is one window."""
    found = words.find_words(pa.array([text for _, text in items], pa.string()), words.ALPHANUMERIC)
    holders: dict[int, dict[bytes, set[str]]] = {}
    for (name, _), a, b in zip(items, found.bounds[:-1], found.bounds[1:], strict=True):
        length = min(window, b - a)
        for i in range(a, b - length + 1) if length else ():
            own = holders.setdefault(length, {}).setdefault(found.hashes[i : i + length].tobytes(), set())
            own |= {name} - {None}
    groups = []
    for length, phrases in holders.items():
        vocabulary, rows = np.unique(np.frombuffer(b"".join(phrases), np.uint64), return_inverse=True)
        groups.append(Phrases(vocabulary, rows.reshape(-1, length) + 1, [sorted(x) for x in phrases.values()]))
    return groups


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Suffix array by doubling the compared prefix until all suffixes differ."""
    _, rank = np.unique(text, return_inverse=True)
    step = 1
    while True:
        after = np.zeros(len(text), np.int64)
        after[:-step] = rank[step:] + 1
        pairs = rank * (len(text) + 1) + after
        order = np.argsort(pairs, kind="stable")
        ranked = pairs[order]
        rank = np.empty(len(text), np.int64)
        rank[order] = np.concatenate([[0], np.cumsum(ranked[1:] != ranked[:-1])])
        step *= 2
        if rank[order[-1]] == len(text) - 1 or step >= len(text):
            return order


class PhraseIndex:
    """FM-index of a sequence of small numbers, searched for many phrases at once."""

    def __init__(self, text: np.ndarray):
        order = suffix_order(text)
        last = text[order - 1]
        self.before = np.concatenate([[0], np.cumsum(np.bincount(text))])
        self.last, self.sampled = last, order % SAMPLE_EVERY == 0
        self.position, self.place = order[self.sampled], np.cumsum(self.sampled, dtype=np.int32) - 1
        self.levels = []
        for bit in reversed(range(int(text.max()).bit_length())):
            ones = (last >> bit) & 1
            self.levels.append((bit, np.concatenate([[0], np.cumsum(ones)]), len(ones) - int(ones.sum())))
            last = np.concatenate([last[ones == 0], last[ones == 1]])

    def rank(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """How often each symbol occurs in the transform before a row."""
        start = np.zeros_like(row)
        for bit, ones, zeros in self.levels:
            up = (symbol >> bit) & 1 == 1
            row = np.where(up, zeros + ones[row], row - ones[row])
            start = np.where(up, zeros + ones[start], start - ones[start])
        return row - start

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of each phrase found and the position it starts at, once for each occurrence."""
        live = np.flatnonzero((phrases < len(self.before) - 1).all(1))
        symbol = phrases[live, -1]
        low, high = self.before[symbol], self.before[symbol + 1]
        for j in range(phrases.shape[1] - 2, -1, -1):
            keep = low < high
            live, low, high = live[keep], low[keep], high[keep]
            symbol = phrases[live, j]
            low, high = self.before[symbol] + self.rank(symbol, low), self.before[symbol] + self.rank(symbol, high)
        count = np.maximum(high - low, 0)
        phrase = np.repeat(live, count)
        row = np.repeat(low, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        steps, walking = np.zeros(len(row), np.int64), np.flatnonzero(~self.sampled[row])
        while len(walking):
            symbol = self.last[row[walking]]
            row[walking] = self.before[symbol] + self.rank(symbol, row[walking])
            steps[walking] += 1
            walking = walking[~self.sampled[row[walking]]]
        return phrase, self.position[self.place[row]] + steps


def occurrences(found: words.Words, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """Phrases in a shard: their numbers and the words they start at.

    Only runs of benchmark words as long as a phrase are indexed; no phrase fits elsewhere.
    """
    length = phrases.rows.shape[1]
    number = np.minimum(np.searchsorted(phrases.vocabulary, found.hashes), len(phrases.vocabulary) - 1)
    known = phrases.vocabulary[number] == found.hashes
    begins = known.copy()
    begins[1:] &= ~known[:-1]
    edges = found.bounds[:-1][found.bounds[:-1] < len(known)]
    begins[edges] = known[edges]
    run = np.cumsum(begins)
    at = np.flatnonzero(known)
    at = at[np.bincount(run[at])[run[at]] >= length] if len(at) else at
    if not len(at):
        return at, at
    # A zero before each run and at the end keeps phrases inside one run.
    place = np.arange(len(at)) + np.unique(run[at], return_inverse=True)[1] + 1
    text = np.zeros(place[-1] + 2, np.int64)
    text[place] = number[at] + 1
    word = np.zeros(len(text), np.int64)
    word[place] = at
    phrase, start = PhraseIndex(text).find(phrases.rows)
    return phrase, word[start]


def merge(spans: list[tuple[int, int]]) -> list[dict[str, int]]:
    """Spans in order, with overlapping and touching ones joined."""
    merged: list[dict[str, int]] = []
    for first, last in sorted(spans):
        if merged and first <= merged[-1]["last"]:
            merged[-1]["last"] = max(merged[-1]["last"], last)
        else:
            merged.append({"first": first, "last": last})
    return merged


def benchmark_blocks(benchmark: DataFrame, block_words: int) -> Iterator[list[tuple[str | None, str | None]]]:
    """The benchmark's items in blocks of about ``block_words`` words; a longer item is a block of its own."""
    block: list[tuple[str | None, str | None]] = []
    size = 0
    for row in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        words_about = len(row[1] or "") // 6
        if block and size + words_about > block_words:
            yield block
            block, size = [], 0
        block.append(tuple(row))
        size += words_about
    yield block


def find_benchmark_text(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, keep_text: bool = False, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Find the benchmark's windows of ``window`` words in whole documents.

    Words are runs of letters, digits and non-ASCII characters, A-Z lowered.  An item of
    fewer words is one window; an item without words is none.  ``benchmark`` has ``item_id``
    and ``text``.  Returns all columns of ``docs``, ``text`` only if asked, with ``n_words``, ``spans``
    (hit word positions, end exclusive) and ``items`` (ids, as text, of the items found).
    A null text has no words; an item without an id hits but is not listed.  Every row is
    judged alone, so repeated rows give repeated results.  No row is shuffled.

    Only one block of about ``block_words`` benchmark words is sent to the tasks at a time.  Each
    further block takes another pass over the documents, which are stored in between.
    """
    keep = [c for c in docs.columns if c not in ("text", "n_words", "spans", "items")]
    rest = "".join(f"`{name}` {kind}, " for name, kind in docs.select(*keep).dtypes)
    found_before = docs.select(*keep, "text", F.array().cast(SPANS).alias("spans"), F.array().cast("array<string>").alias("items"))

    def search(groups: list[Phrases], last: bool) -> DataFrame:
        passed = {"text": "string"} if keep_text or not last else {}
        passed |= {"n_words": "long"} if last else {}
        names = [*keep, *passed, "spans", "items"]

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in words.slices(batches):
                found = words.find_words(part.column("text"), words.ALPHANUMERIC)
                spans = [[(s["first"], s["last"]) for s in x] for x in part.column("spans").to_pylist()]
                items = [set(x) for x in part.column("items").to_pylist()]
                for phrases in groups:
                    phrase, at = occurrences(found, phrases)
                    doc = np.searchsorted(found.bounds, at, "right") - 1
                    for d, p, first in zip(doc.tolist(), phrase.tolist(), (at - found.bounds[doc]).tolist(), strict=True):
                        spans[d].append((first, first + phrases.rows.shape[1]))
                        items[d].update(phrases.items[p])
                columns = [part.column(c) for c in keep] + ([part.column("text")] if keep_text or not last else [])
                columns += [pa.array(np.diff(found.bounds), pa.int64())] if last else []
                columns += [pa.array([merge(x) for x in spans], SPAN_TYPE), pa.array([sorted(x) for x in items], pa.list_(pa.string()))]
                yield pa.record_batch(columns, names)

        return found_before.mapInArrow(scan, rest + "".join(f"{k} {v}, " for k, v in passed.items()) + f"spans {SPANS}, items array<string>")

    blocks = benchmark_blocks(benchmark, block_words)
    block = next(blocks)
    while (following := next(blocks, None)) is not None:
        found_before = materialize(search(phrases_of(block, window), last=False), "benchmark-pass")
        block = following
    return search(phrases_of(block, window), last=True)


HIT_WORDS = "aggregate(spans, 0L, (n, s) -> n + s.last - s.first)"


def contaminated(n_hit: str = "n_hit", n_words: str = "n_words") -> str:
    """Rule for a contaminated document: at least a twentieth of its words are hit."""
    return f"({n_hit} > 0 and 20 * {n_hit} >= {n_words})"


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words, hit words and benchmark items of every document, and whether it counts as contaminated."""
    found = find_benchmark_text(read_documents(spark, data_dir).select("doc_id", "text"), read_text_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        F.expr(HIT_WORDS).alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
    ).withColumn("contaminated", F.expr(contaminated()))
