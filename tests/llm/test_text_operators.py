"""Text operators against plain versions, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from fieldscan.llm import archives, decontamination, fingerprints, licenses, mixing, near_duplicates, personal_data, repeated_passages, toxicity, url_rules

WORDS = [f"w{i}" for i in range(400)]


def text(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, shared passages and odd rows, with an extra column of a clashing name."""
    base, rows = text(1, 120), []
    for i in range(12):
        words = base.split()
        words[i * 9] = "changed"
        rows.append((100 + i, " ".join(words) if i % 3 else base))
    rows += [(i, text(i, 90)) for i in range(10)] + [(50 + i, text(i, 60) + " " + text(99, 70)) for i in range(4)]
    rows += [(200, None), (201, ""), (202, " \t\n"), (203, "one"), (204, "one"), (None, text(1, 120)), (205, "ü😀 " * 3000), (206, "a" * 100_000)]
    return spark.createDataFrame(rows, "doc_id long, text string").withColumn("source", F.lit("web")).withColumn("spans", F.lit("x"))


def shingles(value: str | None, n: int) -> frozenset:
    words = (value or "").lower().split()
    return frozenset(tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))) if words else frozenset()


@pytest.mark.parametrize("sketches, set_hashes", [(4096, 2_000_000), (3, 300)])
def test_near_duplicates_match_all_pairs(spark, docs, monkeypatch, sketches, set_hashes):
    monkeypatch.setattr(near_duplicates, "BLOCK_SKETCHES", sketches)
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", set_hashes)
    rows = [r for r in docs.collect() if r.doc_id is not None]
    sets, group = {r.doc_id: shingles(r.text, 4) for r in rows}, {r.doc_id: r.doc_id for r in rows}
    for _ in rows:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = near_duplicates.near_duplicates(docs, 80, 4).where("doc_id is not null").collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {d: (len(sets[d]), group[d], group[d] == d) for d in sets}
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_short_near_duplicates_are_all_linked(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "SAMPLED", 1)
    # Pairs of 4 and 5 shingles that share 4, behind which all texts of the second half share a passage.
    rows = []
    for i in range(400):
        value = text(i, 7) if i < 200 else text(i, 30) + " " + text(999, 20)
        rows += [(2 * i, value), (2 * i + 1, f"{value} more")]
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 80, 4).collect()
    assert {r.doc_id: r.component_id for r in got} == {d: d - d % 2 for d, _ in rows}


@pytest.mark.parametrize("limit", [250_000, 20])
def test_repeated_passages_match_a_scan_of_all_windows(docs, monkeypatch, limit):
    monkeypatch.setattr(repeated_passages, "BUCKET_WINDOWS", limit)
    rows = {r.doc_id: (r.text or "").encode().split() for r in docs.collect() if r.doc_id is not None}
    first: dict = {}
    for doc in sorted(rows):
        for i in range(len(rows[doc]) - 49):
            first.setdefault(tuple(rows[doc][i : i + 50]), doc)
    want = {}
    for doc, words in rows.items():
        gone = {j for i in range(len(words) - 49) if first[tuple(words[i : i + 50])] < doc for j in range(i, i + 50)}
        kept = b" ".join(w for j, w in enumerate(words) if j not in gone)
        want[doc] = (len(words), len(gone), hashlib.sha256(kept).hexdigest())
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in repeated_passages.remove_repeats(docs).collect() if r.doc_id is not None}
    assert got == want


def test_benchmark_phrases_are_found_at_every_length(spark, docs):
    items = [(1, text(3, 90)[:200]), (2, "One"), (3, None), (4, "..."), (None, text(5, 20))]
    found = decontamination.find_benchmark_text(docs, spark.createDataFrame(items, "item_id long, text string"), keep_text=True)
    got = {r.doc_id: r for r in found.collect()}
    assert got[3]["items"] == ["1"] and got[3].spans[0].first == 0 and got[3].text == text(3, 90)
    assert got[203]["items"] == ["2"] and (got[203].n_words, got[203].spans[0].last) == (1, 1)
    assert got[5]["items"] == [] and got[5].spans[0].last == 20
    assert got[200].n_words == 0 and not got[1].spans
    empty = decontamination.find_benchmark_text(docs, spark.createDataFrame([], "item_id long, text string"))
    assert empty.where("size(spans) > 0").count() == 0


def test_benchmark_blocks_equal_a_plain_search(spark, docs):
    items = [(str(i), text(i, 30 + i)) for i in range(8)] + [("8", "w1 W2"), ("9", text(99, 70)), ("10", "one")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    windows = {}
    for name, value in items:
        own = value.lower().split()
        for i in range(max(1, len(own) - 12)):
            windows.setdefault(tuple(own[i : i + 13]), set()).add(name)

    def search(value: str | None) -> tuple[list[int], list[str]]:
        own, hit, names = (value or "").lower().split(), set(), set()
        for length in {len(w) for w in windows}:
            for i in range(len(own) - length + 1):
                if found := windows.get(tuple(own[i : i + length])):
                    hit |= set(range(i, i + length))
                    names |= found
        return sorted(hit), sorted(names)

    for block_words in (decontamination.BLOCK_WORDS, 40):
        found = decontamination.find_benchmark_text(docs, benchmark, keep_text=True, block_words=block_words).collect()
        assert len(found) == docs.count()
        for row in found:
            hit = [i for s in row.spans for i in range(s.first, s.last)]
            assert (hit, row["items"]) == search(row.text), row.doc_id


def test_toxicity_is_learned_from_labels_and_located(spark):
    # "grumble" stands in for an insult.
    rows = [(i, text(i, 40) + (" Grumble! " if i % 4 == 0 else " ") + text(i + 900, 20)) for i in range(240)] + [(900, None), (901, "")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    labels = table.where("doc_id < 160").select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    scored = {r.doc_id: r for r in toxicity.score_toxicity(table, toxicity.fit_toxic_field(table, labels), keep_text=True).collect()}
    assert all((scored[i].score >= toxicity.TOXIC_FROM) == (i % 4 == 0) for i in range(160, 240))
    span = scored[200].toxic_spans[0]
    assert scored[200].text[span.first : span.last] == "Grumble" and 0 <= scored[900].score < 0.5
    nothing = toxicity.fit_toxic_field(table, labels.limit(0))
    assert toxicity.score_toxicity(table, nothing).select("score").distinct().count() == 1


def test_personal_data_formats_and_redaction(spark):
    # Numbers and addresses made up for the test.
    rows = ["a@b.co_x@y.z 1.2.3.4.5 256.1.1.1", "é😀 x@y.com,+123456789", "4111 1111 1111 1111 and 4111 1111 1111 1112", "9" * 5000, None, ""]
    table = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = personal_data.find_personal_data(table, "false")
    got = [r[0] for r in found.orderBy("doc_id").select(personal_data.listed("spans")).collect()]
    assert got == ["email:0:6,email:6:12,ip:13:20", "email:3:10,phone:11:21", "card:0:19", "", "", ""]
    redacted = [r.text for r in personal_data.redact(found).orderBy("doc_id").collect()]
    assert redacted[:2] == ["[email][email] [ip].5 256.1.1.1", "é😀 [email],[phone]"] and redacted[4] is None


def test_local_numbers_and_unnamed_secrets_are_found(spark):
    # Numbers, keys and passwords made up for the test.
    numbers = ["id 123-45-6789.", "(555) 123-4567", "DE89 3704 0044 0532 0130 00 AND", "DE88 3704 0044 0532 0130 00", "account no: 12345678", "2024-05-12 1000", "0171 2345678", "+1 (743) 555-3824"]
    keys = [hashlib.sha1(str(i).encode()).hexdigest() for i in range(240)]
    named = [f'x token = "{k}" y' for k in keys[:120]] + [f"x password={k[:18]} y" for k in keys[120:160]]
    plain = [f"see notes/{text(i, 1)}/page-{i}.html now" for i in range(200)]
    for others in ([], plain):
        rows = numbers + [f"x {k} y" for k in keys[200:]] + named + others
        table = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
        found = personal_data.find_personal_data(table, personal_data.fit_selector(table))
        got = [r[0] for r in found.orderBy("doc_id").select(personal_data.listed("spans")).collect()]
        assert got[:8] == ["identity:3:14", "phone:0:14", "account:0:27", "", "number:12:20", "", "phone:0:12", "phone:0:17"]
        assert got[8:48] == ["secret:2:42"] * 40 and all(got[48:208]) and not any(got[208:])


def test_secrets_are_learned_from_all_documents(spark):
    # Keys and commit ids made up for the test.  The only named keys are in a few of very many documents.
    keys = [hashlib.sha1(str(i).encode()).hexdigest() for i in range(400)]
    many = spark.range(1000, 61000).selectExpr("id as doc_id", "concat('see notes/word/page-', id, '.html now') as text")
    few = [f"x token = {k} y" for k in keys[:60]] + [f"x {k} y" for k in keys[60:70]]
    table = spark.createDataFrame(list(enumerate(few)), "doc_id long, text string").unionByName(many)
    found = personal_data.find_personal_data(table, personal_data.fit_selector(table)).where("size(spans) > 0")
    assert sorted(r.doc_id for r in found.select("doc_id").collect()) == list(range(70))
    mixed = [f"x token = {k} y" for k in keys[:200]] + [f"in commit {k} y" for k in keys[200:300]] + [f"x {k} y" for k in keys[300:]]
    table = spark.createDataFrame(list(enumerate(mixed)), "doc_id long, text string")
    found = personal_data.find_personal_data(table, personal_data.fit_selector(table)).where("size(spans) > 0")
    got = {r.doc_id for r in found.select("doc_id").collect()}
    assert set(range(200)) <= got and not got & set(range(200, 300)) and len(got) < 210


def test_fingerprints_measure_shared_passages(spark, docs):
    rows = [(3, "A b. C d. E f."), (2, "A b. C d. X y."), (1, "A b. C d. X y."), (0, None)]
    table = fingerprints.with_next_text(spark.createDataFrame(rows, "doc_id long, text string").fillna(""))
    both = table.select("doc_id", fingerprints.sketched(F.col("text")).alias("own"), fingerprints.sketched(F.col("next_text")).alias("next"))
    near = both.select("doc_id", fingerprints.likeness("own", "next").alias("near"))
    got = {r.doc_id: round(r.near, 4) for r in near.collect()}
    assert got == {3: 0.6667, 2: 1.0, 1: 0.0, 0: 0.0}


def test_mixing_lifts_small_sources_within_the_limit(spark):
    rows = [(i, "big" if i % 10 else "small", text(i, 30)) for i in range(2000)] + [(5000, None, None)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, source string, text string"), entropy=1.0, repeats=3.0)
    got = {r.source: r for r in mixed.groupBy("source").agg(F.avg("copies").alias("copies"), F.count("*").alias("n"), F.first("target_weight").alias("w")).collect()}
    assert got["big"].copies == 1 and 2.7 <= got["small"].copies <= 3 and got["small"].n == 200 and got[None].copies == 1
    assert abs(got["small"].w - 0.25) < 0.01


def test_copies_of_a_text_are_mixed_apart(spark):
    rows = [(i, "big" if i % 10 else "small", text(7 if i % 20 == 0 else i, 30)) for i in range(4000)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, source string, text string"), entropy=1.0, repeats=2.5)
    small = mixed.where("source = 'small'")
    assert 2.4 <= small.agg(F.avg("copies")).first()[0] <= 2.5
    assert small.where("doc_id % 20 = 0").select(F.col("positions")[0]).distinct().count() > 100


GPL_NOTICE = "This work is licensed under the GNU General Public License, version 3."


def test_licenses_align_with_gaps_and_repeat(spark):
    notice = GPL_NOTICE
    rows = [(0, f"x y {notice} z"), (1, notice.replace("GNU", "GNU big") + " " + notice), (2, "the public work"), (3, None)]
    got = {r.doc_id: r.licenses for r in licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string"), {"GPL-3.0": [GPL_NOTICE]}).collect()}
    assert [(m.license, m.coverage, m.first) for m in got[0]] == [("GPL-3.0", 1.0, 2)]
    assert len(got[1]) == 2 and not got[2] and not got[3]


def test_repeated_licence_notices_are_each_found(spark):
    notice = GPL_NOTICE
    rows = [(0, f"the end is under review\n{notice}\n{notice}\nthis is the rest"), (1, f"is the {notice} {notice.replace('GNU', 'new GNU')} {notice} the work")]
    got = {r.doc_id: r.licenses for r in licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string"), {"GPL-3.0": [GPL_NOTICE]}).collect()}
    assert [(m.license, m.coverage, m.first, m.last) for m in got[0]] == [("GPL-3.0", 1.0, 5, 17), ("GPL-3.0", 1.0, 17, 29)]
    assert [(m.coverage, m.first, m.last) for m in got[1]] == [(1.0, 2, 14), (1.0, 14, 27), (1.0, 27, 39)]


def test_similar_licences_are_told_apart(spark):
    known = [(name, text) for name, texts in licenses.LICENSES.items() for text in texts]
    rows = [(i, f"see {text} now") for i, (_, text) in enumerate(known)]
    both = f"{GPL_NOTICE} {GPL_NOTICE.replace('General', 'Lesser General')}"
    got = {r.doc_id: r.licenses for r in licenses.find_licenses(spark.createDataFrame([*rows, (9999, both)], "doc_id long, text string")).collect()}
    assert {i: [m.license for m in got[i]] for i, _ in rows} == {i: [name] for i, (name, _) in enumerate(known)}
    assert [m.license for m in got[9999]] == ["GPL-3.0", "LGPL-3.0"]


def test_usual_notices_are_found(spark):
    header = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
        Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option)
        any later version. This program is distributed in the hope that it will be useful."""
    expected = {
        header: "GPL-3.0",
        header.replace("General", "Affero General"): "AGPL-3.0",
        "GNU GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007\n\n Copyright": "GPL-3.0",
        "Apache License\n Version 2.0, January 2004\n http://www.apache.org/licenses/": "Apache-2.0",
        "// SPDX-License-Identifier: GPL-2.0-or-later": "GPL-2.0",
        "The code is licensed under the MIT License.": "MIT",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.": "CC-BY-SA-3.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "The public may use this under a general licence of version 3.": None,
    }
    table = spark.createDataFrame(list(expected.items()), "text string, expected string").withColumn("doc_id", F.col("text"))
    for row in licenses.find_licenses(table).collect():
        assert [m.license for m in row.licenses] == ([row.expected] if row.expected else []), row.doc_id


def test_url_rules_prefer_the_longest(spark):
    urls = ["http://A.Example.NET/en/x?q", "https://example.net/de", "http://x.org/fr/", "http://x.com/de/", "http://notexample.com/de/", "ftp:/x", None, "http://net"]
    table = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = spark.createDataFrame(url_rules.PAGE_RULES, "verdict string, host string, path string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge_urls(table, rules).collect()}
    assert got[0] == ("a.example.net", "/en/x", "example.net/en/", "allow") and got[1][2:] == ("net/", "block")
    assert got[2][2:] == ("org/fr/", "allow") and got[4][2:] == (None, "allow") and got[5] == got[6] == ("", "", None, "allow") and got[7][2] is None


def test_archives_round_trip_and_refer_to_copies(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archives.chunks, "__defaults__", (50,))
    # Payloads that hold the format's own marks.
    html = ["é" * 90, "é" * 90, "WARC/1.1\r\n\r\nWARC-Type: x\r\n" * 9 + "WARC/1.1", "short", "short", None, ""]
    table = spark.createDataFrame([(i + 1, "http://x/\r\n", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    archives.write_archive(table, str(tmp_path / "a"))
    archive = archives.read_archive(spark, str(tmp_path / "a"))
    got = {r.page_id: r for r in archives.archived_records(archive).collect()}
    for i, value in enumerate(html, 1):
        payload = (value or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
    assert (got[2].record_type, got[2].refers_to) == ("revisit", 1) and {got[i].record_type for i in (1, 3, 4, 5, 6, 7)} == {"response"}
    blocks = archive.where("page_id = 3").orderBy("chunk").collect()
    assert b"".join(bytes(r.block) for r in blocks).decode() == html[2] and len(blocks) > 5
