"""Test that each pipeline stage's output propagates downstream. The credential here is fake."""

from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from martwright import scratch
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_text,
    write_warehouse,
)


def test_packed_output_is_filtered_deduplicated_redacted_and_mixed(
    spark, byte_bpe, tmp_path
):
    clean_texts = [generate_text(seed, 100) for seed in range(40)]
    text_with_secret = f"{generate_text('leak', 99)} password=made-up-value"
    dropped_texts = [
        clean_texts[0],
        f"{clean_texts[1]} and more",
        "spam " * 200,
        *EDGE_CASE_TEXTS,
    ]
    texts = [*clean_texts, text_with_secret, *dropped_texts]
    docs_df = make_corpus(
        spark, texts, source=["heavy"] * 10 + ["light"] * (len(texts) - 10)
    )
    segments = corpus_pipeline.run(spark, write_warehouse(docs_df, tmp_path)).collect()
    copy_counts = Counter(row.doc_id for row in segments if row.start == 0)
    expected_texts = [*clean_texts, f"{generate_text('leak', 99)} [REDACTED]"]
    assert sorted(copy_counts) == list(range(len(expected_texts)))
    token_counts = Counter(
        (row.doc_id, *indexed_token)
        for row in segments
        for indexed_token in enumerate(
            np.frombuffer(row.ids, "<u4").tolist(), row.start
        )
    )
    assert token_counts == {
        (doc_id, *indexed_token): copy_counts[doc_id]
        for doc_id, text in enumerate(expected_texts)
        for indexed_token in enumerate([*byte_bpe.encode(text).ids, 0])
    }
    assert [copy_counts[doc_id] for doc_id in range(10)] == [2] * 10
    assert copy_counts.total() == pytest.approx(1.5 * 41, abs=0.5)


def test_deletes_intermediate_table_after_next_is_written(spark, tmp_path, monkeypatch):
    table_counts = []

    def count_tables(spark, docs_df, folder):
        table_counts.append(len(list(tmp_path.glob("shared/*/stage-*"))))
        return docs_df

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("count", count_tables)] * 4)
    folder = write_warehouse(make_corpus(spark, ["one"]), tmp_path)
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path / "shared"))
    assert [row.text for row in corpus_pipeline.run(spark, folder).collect()] == ["one"]
    assert table_counts == [0, 1, 1, 1]
    assert spark.read.parquet(f"{folder}/documents.parquet").count() == 1


def test_cli_writes_padded_sequences_and_rejects_existing_output(
    spark, byte_bpe, tmp_path
):
    text = generate_text(1, 60)
    output = str(tmp_path / "sequences")
    folder = write_warehouse(make_corpus(spark, [text, text, None]), tmp_path)
    corpus_pipeline.main(["--input", folder, "--output", output])
    [sequence] = spark.read.parquet(output).collect()
    token_ids = [*byte_bpe.encode(text).ids, 0] * 2
    assert np.frombuffer(sequence.ids, "<u4").tolist() == token_ids + [0] * (
        1024 - len(token_ids)
    )
    with pytest.raises(FileExistsError):
        corpus_pipeline.main(["--input", folder, "--output", output])


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_and_empty_input(spark, odd_docs, name, stage):
    result_df = stage(spark, odd_docs, "")
    assert {70, None} <= {row.doc_id for row in result_df.collect()}
    assert name == "packing" or result_df.dtypes == odd_docs.dtypes
    assert stage(spark, odd_docs.filter("doc_id < 0"), "").collect() == []
