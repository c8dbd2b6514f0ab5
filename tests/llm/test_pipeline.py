"""Tests for each stage of the corpus pipeline. Insults and credentials are synthetic test data."""

import random

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from starhash.llm.frames import stored
from tests.llm.corpus import generate_text
from tests.support import make_arrow_table, collect_sorted_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, n_chars long, score string, row string, removed_lines string"


def write_corpus(corpus_dir, texts: list[tuple], labels: list[tuple]) -> str:
    rows = [
        (doc_id, text, None if text is None else len(text), "a", "b", None)
        for doc_id, text in texts
    ]
    pq.write_table(
        make_arrow_table(rows, DOCUMENTS_SCHEMA), corpus_dir / "documents.parquet"
    )
    pq.write_table(
        make_arrow_table(labels, "doc_id long, toxic int"),
        corpus_dir / "labels.parquet",
    )
    return str(corpus_dir)


def test_each_stage_only_affects_targeted_documents(spark, tmp_path):
    rng = random.Random(1)
    clean = {doc_id: generate_text(rng, 150) for doc_id in range(100)}
    toxic = {
        doc_id: f"{generate_text(rng, 20)} nitwit {generate_text(rng, 20)}"
        for doc_id in range(100, 125)
    }
    unique_text = generate_text(rng, 80)
    access_key = "AKIA" + "MADEUPFORTHETEST"
    injected = {
        200: clean[0],
        201: f"{unique_text}\n{clean[1]}",
        202: f"{clean[2]} Bade.",
    }
    injected[203] = f"Ba {access_key}."
    edge_cases = {
        None: generate_text(rng, 30),
        300: None,
        301: "",
        302: generate_text(rng, 40_000),
    }
    texts = [*(clean | toxic | injected | edge_cases).items(), (3, clean[3])]
    labels = [(doc_id, int(doc_id in toxic)) for doc_id in range(120)] + [
        (None, 1),
        (300, None),
        (5, 0),
    ]
    corpus_dir = write_corpus(tmp_path, texts, labels)

    expected = clean | injected | edge_cases
    updates_by_stage = {
        "line_dedup": {201: unique_text},
        "secret_scan": {203: "Ba [SECRET]."},
    }
    dropped_by_stage = {"line_dedup": [200], "near_dedup": [202]}
    docs_df = input_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    *filter_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        docs_df = stored(stage(spark, docs_df, corpus_dir))
        expected = {
            doc_id: text
            for doc_id, text in expected.items()
            if doc_id not in dropped_by_stage.get(name, [])
        }
        expected |= updates_by_stage.get(name, {})
        assert docs_df.dtypes == input_df.dtypes
        rows = collect_sorted_rows(docs_df)
        assert {row[0]: row[1] for row in rows} == expected, name
        for _, text, *other_values in rows:
            assert other_values == [None if text is None else len(text), "a", "b", None]
    assert len(rows) == len(expected)

    segments = packing_stage(spark, docs_df, corpus_dir).collect()
    token_counts = {segment.doc_id: segment.doc_tokens for segment in segments}
    assert token_counts.keys() == expected.keys()
    assert sum(len(segment.ids) for segment in segments) == 4 * sum(
        token_counts.values()
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [], [])).collect() == []


def test_interrupted_run_resumes_from_last_checkpoint(spark, tmp_path, monkeypatch):
    corpus_dir = write_corpus(
        tmp_path, [(1, "token = madeupforthetest"), (2, None)], []
    )
    output_dir, calls = str(tmp_path / "stages"), []

    def mask_spy(*args):
        calls.append("mask")
        return corpus_pipeline.mask_secrets(*args)

    def flaky_pack(*args):
        calls.append("pack")
        if calls.count("pack") == 1:
            raise InterruptedError
        return corpus_pipeline.pack_sequences(*args)

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("mask", mask_spy), ("pack", flaky_pack)]
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.run_with_checkpoints(spark, corpus_dir, output_dir, "first")
    resumed_rows = collect_sorted_rows(
        corpus_pipeline.run_with_checkpoints(spark, corpus_dir, output_dir, "first")
    )
    assert calls == ["mask", "pack", "pack"]
    assert [row[0] for row in resumed_rows] == [1, 2]
    assert (
        collect_sorted_rows(
            corpus_pipeline.run_with_checkpoints(
                spark, corpus_dir, output_dir, "second"
            )
        )
        == resumed_rows
    )
    assert calls[3:] == ["mask", "pack"]
