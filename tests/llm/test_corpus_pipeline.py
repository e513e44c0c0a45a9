"""The pipeline over a small corpus with planted rows, all made up for this test."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_take_effect(spark, scratch):
    rng = random.Random(2)
    words = [f"{a}{b}" for a in "bcdfgklm" for b in ("ara", "eti", "ovo", "uzu", "ini")]

    def prose(n):
        return " ".join(rng.choice(words) for _ in range(n))

    item, clean = prose(30), [prose(60) for _ in range(300)]
    toxic = [f"{prose(30)} you idiot moron {prose(30)}" for _ in range(60)]
    texts = [*clean, *toxic, clean[0], clean[1] + " end", f"{prose(20)} {item} {prose(20)}", None, ""]
    base = f"{scratch}/corpus"
    rows = [(i, t, "en", f"s{i % 2}", "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, size string")
    docs.write.parquet(f"{base}/documents.parquet")
    spark.createDataFrame([(i, int(300 <= i < 360)) for i in range(360)], "doc_id long, toxic int").write.parquet(f"{base}/labels.parquet")
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(f"{base}/benchmark.parquet")

    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.written(stage(spark, docs, base), "pipeline_test")
        kept[name] = [r.doc_id for r in docs.collect()]
    everything = set(range(len(texts)))
    assert set(kept["toxicity"]) == everything - set(range(300, 360))
    assert set(kept["near duplicates"]) == set(kept["toxicity"]) - {360, 361}
    assert set(kept["benchmark decontamination"]) == set(kept["near duplicates"]) - {362}
    assert len(kept["source mix"]) > len(kept["near duplicates"]) and sorted(kept["token files"]) == sorted(kept["source mix"])
