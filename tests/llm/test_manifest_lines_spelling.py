"""Row proofs, shared lines and spelling variants against plain versions, over small rows made up here."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from fieldscan.llm import manifest, repeated_lines, spelling

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def item(value) -> str:
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


# --- manifest ---


def plain_proofs(rows):
    """(key, leaf) -> (root, proof digest) of the same trees, built with lists."""
    groups = defaultdict(list)
    for group, order, leaf in rows:
        groups[group].append((order is not None, order or 0, leaf))
    paths = defaultdict(list)

    def fold(nodes):
        while len(nodes) > 1:
            above = []
            for i in range(0, len(nodes), 3):
                run = nodes[i : i + 3]
                for j, (_, leaves) in enumerate(run):
                    for leaf in leaves:
                        paths[leaf] += [h for k, (h, _) in enumerate(run) if k != j]
                above.append((sha(*[h for h, _ in run]), [x for _, leaves in run for x in leaves]))
            nodes = above
        return nodes[0]

    tops = []
    for group in sorted(groups, key=lambda g: (g is not None, (g or "").encode())):
        ranked = sorted(groups[group])
        tops.append(fold([(leaf, [(group, i)]) for i, (_, _, leaf) in enumerate(ranked)]))
    root = fold(tops)[0]
    return root, Counter((group, groups_row[2], sha(*paths[(group, i)])) for group in groups for i, groups_row in enumerate(sorted(groups[group])))


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 4, None: 1, "é": 3}, {"big": 95, "b": 27, "c": 28, "d": 2, "": 9}])
def test_manifest_matches_lists(spark, sizes):
    rows = [(i if i else None, f"text {i} of {g}", None, g, i) for g, n in sizes.items() for i in range(n)]
    rows += rows[:1]  # a repeated row is a leaf of its own
    docs = spark.createDataFrame(rows, DOCS)
    leaves = docs.select("source", "doc_id", manifest.row_digest(F.col("doc_id"), F.col("text")).alias("leaf"))
    built = manifest.build_manifest(leaves)
    root, proofs = plain_proofs([(r[3], r[0], sha(item(r[0]), item(r[1]))) for r in rows])
    assert built.root.hex() == root
    got = manifest.prove(built).collect()
    assert all(r.verified and r.folded_root.hex() == root for r in got)
    assert Counter((r.source, r.leaf.hex(), r.proof_sha256) for r in got) == proofs


def test_manifest_finds_changed_rows(spark):
    docs = spark.range(200).select(F.col("id").alias("doc_id"), F.expr("concat('s', id % 3)").alias("source"))
    rows = docs.select("*", manifest.row_digest(F.col("doc_id")).alias("leaf"))
    rows = rows.withColumn("received", F.when(F.col("doc_id") % 50 == 7, manifest.row_digest(F.lit("other"))).otherwise(F.col("leaf")))
    got = manifest.prove(manifest.build_manifest(rows), "received")
    assert {r.doc_id for r in got.where("not verified").collect()} == {7, 57, 107, 157}


def test_manifest_of_no_rows(spark):
    built = manifest.build_manifest(spark.createDataFrame([], "doc_id long, source string, leaf binary"))
    assert built.root is None
    assert manifest.prove(built).count() == 0


# --- lines ---


def plain_lines(rows, min_chars, min_documents):
    def key(line):
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\x0c\r"))

    holders = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc_id)

    def stays(doc_id, line):
        k = key(line)
        return len(k) < min_chars or len(holders[k]) < min_documents or max(holders[k]) == doc_id

    return {i: "\n".join(line for line in (text or "").split("\n") if stays(i, line)) for i, text in rows}


def test_lines_match_plain_version(spark):
    draw = random.Random(5)
    pool = [f"{'shared' if i % 3 else 'SHÄRED'} line {i}" for i in range(12)]
    rows = []
    for i in range(300):
        lines = [draw.choice(pool[: 1 + i % 12]).title() if draw.random() < 0.3 else draw.choice(pool) for _ in range(draw.randrange(8))]
        rows.append((i, "\n".join(f"{' ' * draw.randrange(2)}{line}\t" for line in lines)))
    rows += [(300, None), (301, ""), (302, "\n\n"), (303, "\n".join(["shared line 1", "own"] * 100))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("keep", F.lit("x")).drop("keep")
    for least in (2, 5, 400):
        bitmaps = repeated_lines.repeated_lines(docs, min_chars=5, min_documents=least)
        got = {r.doc_id: r.text or "" for r in repeated_lines.keep_lines(docs, bitmaps).collect()}
        assert got == plain_lines(rows, 5, least)


def test_common_line_is_judged_in_pieces(spark, monkeypatch):
    """A line in all documents stays in the last one, however the sorted rows are cut."""
    monkeypatch.setattr(repeated_lines, "RUN_ROWS", 7)
    docs = spark.range(100).select(F.col("id").alias("doc_id"), F.lit("the same footer").alias("text"))
    bitmaps = repeated_lines.repeated_lines(docs, min_chars=5, min_documents=5)
    assert bitmaps.count() == 99
    assert [r.doc_id for r in repeated_lines.keep_lines(docs, bitmaps).where("text <> ''").collect()] == [99]


def test_lines_with_repeated_rows_and_missing_ids(spark):
    rows = [(None, "a common line"), (1, "a common line"), (1, "a common line"), (2, "a common line\nmore")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = repeated_lines.keep_lines(docs, repeated_lines.repeated_lines(docs, 5, 3))
    assert sorted((r.doc_id or 0, r.text, r.n_dropped) for r in kept.collect()) == [(0, "", 1), (1, "", 1), (1, "", 1), (2, "a common line\nmore", 0)]
    # Equal rows are one document, so four documents are not reached.
    assert repeated_lines.repeated_lines(docs, 5, 4).count() == 0


def test_lines_of_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert repeated_lines.keep_lines(docs, repeated_lines.repeated_lines(docs)).count() == 0


# --- spelling ---


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def near_pairs(spark, words):
    got = spelling.near_words(spark.createDataFrame([(w,) for w in words], "word string")).collect()
    pairs = {(r.word, r.near) for r in got}
    assert len(pairs) == len(got)
    return pairs


def test_near_words_match_all_pairs(spark):
    draw = random.Random(3)
    words = {"".join(draw.choice("abÉ") for _ in range(draw.randrange(2, 9))) for _ in range(400)}
    # Around the length from which words are compared by halves, and far beyond it.
    for size in (62, 63, 64, 65, 66, 3000):
        base = "".join(draw.choice("abcd") for _ in range(size))
        words |= {base, *(base[:i] + "x" + base[i + 1 :] for i in (0, size // 2, size - 1)), *(base[:i] + base[i + 1 :] for i in (0, size // 2, size - 1))}
    words |= {"a" * n for n in (7, 8, 63, 64, 65, 66)}
    assert near_pairs(spark, words) == {(a, b) for a in words for b in words if abs(len(a) - len(b)) < 2 and a != b and one_edit(a, b)}


def test_forms_and_roots(spark):
    counts = [("morningg", 2), ("morning", 20), ("morninx", 20), ("mornin", 400), ("evening", 3), ("evenings", 29)]
    got = {r.word: r for r in spelling.spelling_forms(spark.createDataFrame(counts, "word string, n long")).collect()}
    assert (got["morningg"].form, got["morningg"].form_n, got["morningg"].root) == ("morning", 20, "mornin")
    assert (got["morninx"].form, got["morninx"].n_near, got["mornin"].form, got["mornin"].root) == ("mornin", 2, None, "mornin")
    assert (got["evening"].form, got["evening"].n_near, got["evening"].root) == (None, 1, "evening")


def test_words_of_odd_texts(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "Straßen, STRAßEN 12 É_É"), (4, "Straßen×x")], "doc_id long, text string")
    counts = {r.word: r.n for r in spelling.count_words(spelling.word_runs(docs, 1), 1, 1).collect()}
    assert counts == {"straßen": 2, "É": 2, "straßen×x": 1}
    assert spelling.spelling_forms(spelling.count_words(spelling.word_runs(docs.limit(0)))).count() == 0
