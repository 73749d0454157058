"""Every stage judges rows by themselves. All texts and credentials are made up."""

from __future__ import annotations

import os
import random
import tempfile

import pytest

import corpus_pipeline

DOCS = "doc_id long, text string, `secrets.found` string, _row int, component_id string"
WORDS = "amber basil cedar delta ember fjord grove heron ivory jade karst lemon maple north ocean pearl".split()


def prose(rng, n=60):
    return " ".join(rng.choice(WORDS) + rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def made(spark):
    rng = random.Random(8)
    folder = tempfile.mkdtemp(prefix="cohortlab-run-")
    toxic = [prose(rng, 20) + " grubsnout wretch " * 3 + prose(rng, 20) for _ in range(80)]
    clean = [prose(rng) for _ in range(80)]
    quote = prose(rng, 40)
    learned = [(k, t) for k, t in enumerate(toxic[:78] + clean[:60])]
    spark.createDataFrame([(k, int(k < 78)) for k, _ in learned], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, quote)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    rows = [*learned, (900, toxic[78]), (900, clean[60]), (None, toxic[79]), (None, clean[61]), (None, clean[62]),
            (901, clean[63]), (901, clean[63]), (902, clean[63]), (901, clean[64]), (None, clean[65] + quote), (903, clean[66] + quote),
            (903, clean[67]), (904, None), (904, None), (905, ""), (None, "key password=hunter2hunter2")]
    docs = spark.createDataFrame([(*r, "mine", k, "c") for k, r in enumerate(rows)], DOCS).repartition(3)
    docs.write.parquet(f"{folder}/documents.parquet")
    return folder, toxic, clean, quote


def test_stages_keep_clean_rows_and_columns(spark, made):
    folder, toxic, clean, quote = made
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs.columns
    texts = [r["text"] for r in docs.collect()]
    stages = dict(corpus_pipeline.STAGES)

    def after(name, frame):
        found = stages[name](spark, frame, folder)
        assert found.columns == columns
        assert {(r["secrets.found"], r["component_id"]) for r in found.collect()} == {("mine", "c")}
        return found, sorted(r["text"] or "" for r in found.collect())

    found, left = after("toxicity", docs)
    assert left == sorted(t or "" for t in texts if t not in toxic)
    _, left = after("near_duplicates", docs)
    assert left == sorted([*{t for t in texts if t}, "", "", ""])
    _, left = after("decontamination", docs)
    assert left == sorted(t or "" for t in texts if quote not in (t or ""))
    _, left = after("secrets", docs)
    assert left == sorted((t or "").replace("password=hunter2hunter2", "[SECRET]") for t in texts)
    assert stages["packing"](spark, docs, folder).select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_stages_take_empty_tables(spark, made):
    docs = spark.createDataFrame([], DOCS)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, made[0]).count() == 0


def test_the_whole_pipeline(spark, made):
    assert os.environ["TOKENIZER_DIR"]
    folder, _, clean, _ = made
    assert corpus_pipeline.run(spark, folder).select("doc_id").distinct().count() > 50
