"""Each stage of the corpus pipeline removes or changes what it should, and nothing else."""

from __future__ import annotations

import random

import corpus_pipeline
from fieldscan.session import materialize

WORDS = [f"w{i}" for i in range(400)]


def text(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def test_stages_take_out_what_they_should(spark, tmp_path):
    # "grumble" stands in for an insult; the address is made up for the test.
    plain = {i: text(i, 60) for i in range(240)}
    toxic = {i for i in plain if i % 4 == 0}
    texts = {i: f"{t} Grumble! {text(i + 900, 20)}" if i in toxic else t for i, t in plain.items()}
    texts |= {
        1001: texts[1] + " more",
        1002: text(5000, 30) + " " + text(5001, 40),
        1003: text(5002, 40) + " someone@example.org",
        1004: None,
        1005: "",
    }
    rows = [(i, t, "en", "wiki" if i % 10 == 3 else "web", len(t or "")) for i, t in [*texts.items(), (5, texts[5])]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    labels = spark.createDataFrame([(i, 1, int(i in toxic)) for i in range(160)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(7, text(5000, 30))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    gone, left = {}, docs
    for name, stage in corpus_pipeline.STAGES:
        after = materialize(stage(spark, left, str(tmp_path)), "stage-test")
        assert after.columns[: len(docs.columns)] == docs.columns, name
        before, kept = ([r.doc_id for r in x.select("doc_id").collect()] for x in (left, after))
        gone[name] = (set(before) - set(kept), len(before) - len(kept))
        left = after
    assert gone == {
        "toxicity": (toxic, len(toxic)),
        "near duplicates": ({1001}, 2),
        "benchmark decontamination": ({1002}, 1),
        "personal data": (set(), 0),
        "source mixing": (set(), 0),
    }
    final = {r.doc_id: r for r in left.collect()}
    assert {i for i, r in final.items() if r.text != texts[i]} == {1003}
    assert final[1003].text.endswith(" [email]") and final[1003].n_chars == len(final[1003].text)
    assert all(r.copies == len(r.positions) >= 1 for r in final.values())
    assert sum(r.copies for r in final.values() if r.source == "wiki") > sum(r.source == "wiki" for r in final.values())
