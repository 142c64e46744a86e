"""Word splitting, marginals and archive headers against plain versions, over cases made up here."""

from __future__ import annotations

import hashlib
import itertools
import math

import numpy as np
import pyarrow as pa
import pytest

from fieldscan.llm import words
from fieldscan.llm.archives import archived_records, read_archive, write_archive
from fieldscan.llm.near_duplicates import near_duplicates
from fieldscan.llm.repeated_passages import remove_repeats
from fieldscan.llm.toxicity import ToxicField


def test_nul_is_part_of_a_word():
    text = "one\0two three \0 four"
    found = words.find_words(pa.array([text]), words.PLAIN)
    assert [bytes(found.data[a:b]).decode() for a, b in zip(found.starts, found.ends, strict=True)] == text.split(" ")
    assert len(words.find_words(pa.array([text]), words.ALPHANUMERIC).starts) == 4


def test_texts_with_nul_keep_their_places(spark):
    shared = " ".join(f"w{i}" for i in range(60))
    rows = [(1, shared), (2, f"a\0b \0 {shared} end"), (3, "a\0b c d e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in remove_repeats(docs, window=50).collect()}
    assert got[2] == (63, 60, hashlib.sha256("a\0b \0 end".encode()).hexdigest())
    assert {r.doc_id: r.n_shingles for r in near_duplicates(docs).collect()}[3] == 1


@pytest.mark.parametrize("tags", ["t", "tppp", "pptpt", "ttpp", "ppppt", "tpppptp"])
def test_marginals_sum_over_all_taggings(tags):
    """``t`` is a telling word with evidence of its own, ``p`` a plain one."""
    field = ToxicField(np.empty(0, np.uint64), np.empty(0), -1.2, np.array([[1.5, 0.4], [0.7, 2.5]]), 1.0, 0.0)
    at = [i for i, tag in enumerate(tags) if tag == "t"]
    evidence = np.array([2.0 + 0.3 * i for i in range(len(at))])
    weight = {i: e for i, e in zip(at, evidence, strict=True)}
    total, toxic = 0.0, np.zeros(len(at))
    for tagging in itertools.product((0, 1), repeat=len(tags)):
        p = math.exp(sum(field.bias + weight.get(i, 0.0) for i, y in enumerate(tagging) if y))
        p *= math.prod(field.links[a, b] for a, b in itertools.pairwise(tagging))
        total += p
        toxic += p * np.array([tagging[i] for i in at])
    got = field.marginals(evidence, np.diff(at, prepend=-1) - 1, len(tags) - 1 - at[-1])
    assert got == pytest.approx(toxic / total)


def test_url_with_a_version_mark_is_archived(spark, tmp_path):
    rows = [(1, "http://a.example/WARC/1.1", "<p>one</p>"), (2, "http://a.example/WARC/1.1\r\nx", None), (3, None, "WARC/1.1\r\n" * 3)]
    write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "archive"))
    got = {r.page_id: r.payload_digest for r in archived_records(read_archive(spark, str(tmp_path / "archive"))).collect()}
    assert got == {i: hashlib.sha256((html or "").encode()).hexdigest() for i, _, html in rows}
