"""The pipeline's own work: going on after a failure, and passing columns on."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline


def test_rerun_goes_on_after_the_last_finished_stage(spark, tmp_path, monkeypatch):
    spark.range(10).write.parquet(str(tmp_path / "documents.parquet"))
    calls = []

    def halve(spark, docs, base):
        calls.append("halve")
        return docs.where("id % 2 = 0")

    def shift(spark, docs, base):
        calls.append("shift")
        if calls.count("shift") == 1:
            raise RuntimeError("made up for the test")
        return docs.selectExpr("id + 1 as id")

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("halve", halve), ("shift", shift)])
    with pytest.raises(RuntimeError):
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "run"))
    for _ in range(2):
        got = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "run"))
        assert sorted(r.id for r in got.collect()) == [1, 3, 5, 7, 9]
    assert calls == ["halve", "shift", "shift"]


def test_mix_passes_clashing_columns_on(spark):
    rows = [(i, "a b c d", "s" if i % 2 else None, i, i + 1, "x") for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copies long, id long, row string")
    mixed = corpus_pipeline.mix(spark, docs, "")
    assert mixed.columns == docs.columns
    found = Counter(tuple(r) for r in mixed.collect())
    assert found and set(found) <= set(rows) and max(found.values()) <= 2
