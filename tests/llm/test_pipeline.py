"""The corpus pipeline over documents whose fate is known. All texts are made up for the test."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from podium.llm.storage import settle

from .test_corpus import prose


def test_each_stage_drops_what_it_should(spark, tmp_path):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    rng = random.Random(13)
    items = [" ".join(prose(rng, 30)) for _ in range(3)]
    vocabulary = prose(rng, 900)
    clean = {i: " ".join(rng.choices(vocabulary, k=70)) for i in range(100)}
    # "grumfle" stands for an insult, in ever new spellings.
    toxic = {i: " ".join([*rng.choices(vocabulary, k=35), "grumfle" + "".join(rng.choices("abcd", k=2)), *rng.choices(vocabulary, k=35)]) for i in range(200, 300)}
    leaks = {i: " ".join([*rng.choices(vocabulary, k=60), items[i % 3], *rng.choices(vocabulary, k=40)]) for i in range(300, 306)}
    copies = {400 + i: clean[i] if i % 2 else clean[i] + " changed" for i in range(20)}
    texts = {**clean, **toxic, **leaks, **copies}
    footer = "\nRead more pages of this site"

    rows = [(i, text + footer, "site", "en", len(text + footer)) for i, text in texts.items()]
    documents = spark.createDataFrame([*rows, (900, None, None, None, None)], "doc_id bigint, text string, source string, lang string, n_chars bigint")
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i in toxic)) for i in texts if i < 300]
    spark.createDataFrame(labels, "doc_id bigint, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    docs, after = documents, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = settle(stage(spark, docs, str(tmp_path)))
        after[name] = {r[0] for r in docs.select("doc_id").collect()}
        if name != "packing":
            assert docs.columns == documents.columns
        if name == "line_dedup":
            assert docs.where(F.col("text").contains("Read more")).count() == 0
            assert docs.where("n_chars <> length(text)").count() == 0
    assert len(after["toxicity"] & toxic.keys()) <= 5 and len(clean.keys() - after["toxicity"]) <= 5
    assert after["line_dedup"] == after["toxicity"]
    gone = after["line_dedup"] - after["near_dedup"]
    assert gone == {i for i in copies if i in after["line_dedup"] and i - 400 in after["line_dedup"]}
    assert after["near_dedup"] - after["decontamination"] == leaks.keys() & after["near_dedup"] and len(leaks.keys() & after["near_dedup"]) >= 5
    assert after["packing"] == after["decontamination"] and 900 in after["packing"]
