"""End-to-end tests that run each corpus pipeline stage on the previous stage's output."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tests.llm.support import (
    BYTE_VOCABULARY,
    EDGE_CASE_ROWS,
    documents,
    reference_token_ids,
)
from tests.support import assert_same_rows, index_by_key
from tillhouse.llm.queries import read_corpus_table
from tillhouse.sources.scratch import stage


def test_pipeline_filters_deduplicates_and_packs_documents(
    spark, sample_dir, monkeypatch
):
    stage_inputs = {}

    def spy_on_stage(name, apply_stage):
        def wrapper(spark, docs, sf_dir):
            stage_inputs[name] = docs
            return apply_stage(spark, docs, sf_dir)

        return name, wrapper

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [spy_on_stage(*s) for s in corpus_pipeline.STAGES]
    )
    monkeypatch.setattr(corpus_pipeline, "release", lambda *_: None)
    pieces = corpus_pipeline.run(spark, sample_dir)
    assert len({docs.schema for docs in stage_inputs.values()}) == 1
    texts = (index_by_key(docs, "doc_id", "text") for docs in stage_inputs.values())
    raw, high_quality, non_toxic, deduped = texts
    assert deduped.items() < non_toxic.items() < high_quality.items() < raw.items()

    labels = (
        read_corpus_table(spark, sample_dir, "labels").toPandas().set_index("doc_id")
    )
    retention = (
        labels.assign(kept=labels.index.isin(high_quality))
        .groupby("quality")["kept"]
        .mean()
    )
    assert retention[1] > 0.99 and retention[0] < 0.05
    labels = labels[labels.index.isin(high_quality)]
    retention = (
        labels.assign(kept=labels.index.isin(non_toxic)).groupby("toxic")["kept"].mean()
    )
    assert retention[0] > 0.99 and retention[1] < 0.2

    assert (
        len(set(deduped.values())) == len(deduped) > 0.95 * len(set(non_toxic.values()))
    )
    token_counts = {
        doc_id: len(reference_token_ids(BYTE_VOCABULARY, text)) + 1
        for doc_id, text in deduped.items()
    }
    assert dict(pieces.groupBy("doc_id").sum("length").collect()) == token_counts


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS], ids=["empty", "odd"])
def test_unlabelled_edge_case_rows_are_only_deduplicated(spark, tmp_path, rows):
    empty_labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    empty_labels.write.parquet(str(tmp_path / "labels.parquet"))
    docs = documents(spark, rows)
    input_dtypes, (*filters, (_, pack)) = docs.dtypes, corpus_pipeline.STAGES
    for _, apply_stage in filters:
        docs = stage(apply_stage(spark, docs, str(tmp_path)))
        assert docs.dtypes == input_dtypes
    assert_same_rows(docs.select("doc_id", "text").collect(), set(rows))
    assert pack(spark, docs, str(tmp_path)).where("start = 0").count() == len(set(rows))
