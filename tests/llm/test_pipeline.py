"""Tests for the corpus pipeline and its stages. The credential used here is synthetic."""

from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lanetally.files import Folder
from lanetally.llm.results import read_result
from lanetally.scratch import get_scratch_root
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    document,
    generate_text,
    write_table,
)

BENCHMARK_SCHEMA = pa.schema({"item_id": "int64", "text": "string"})


def write_corpus(corpus_dir, documents: list[dict], benchmark_items: list[dict]) -> str:
    write_table(corpus_dir / "documents.parquet", documents, DOCUMENT_SCHEMA)
    write_table(corpus_dir / "benchmark.parquet", benchmark_items, BENCHMARK_SCHEMA)
    return str(corpus_dir)


def test_each_stage_affects_only_targeted_documents(
    spark, tmp_path, tokenizer_dir, monkeypatch
):
    question = generate_text("question", 20)
    rows = [
        document(n, generate_text(n, 200, lang), lang)
        for n, lang in enumerate(["aa", "bb"] * 10)
    ]
    rows += [
        document(100, generate_text(0, 200)),
        document(101, generate_text(2, 195) + " more", None),
    ]
    rows += [
        document(102, f"{generate_text(102)} {question}"),
        document(None, f"{question} {generate_text(7.5)}"),
    ]
    rows += [
        document(103, f"{generate_text(103)} password=k4Tz9qLw2"),
        *EDGE_CASE_DOCUMENTS[:6],
    ]
    corpus_dir = write_corpus(
        tmp_path, rows + EDGE_CASE_DOCUMENTS[-1:], [{"item_id": 1, "text": question}]
    )

    input_dfs, snapshots = [], []

    def record_inputs(stage):
        def wrapper(spark, docs_df, corpus_dir):
            input_dfs.append(docs_df)
            snapshots.append(Counter(docs_df.collect()))
            return stage(spark, docs_df, corpus_dir)

        return wrapper

    def count_scratch_tables() -> int:
        return len(Folder(spark, get_scratch_root(spark)).matching("lanetally-step-*"))

    stages = [(name, record_inputs(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    n_tables = count_scratch_tables()
    segments = corpus_pipeline.run(spark, corpus_dir).collect()
    assert count_scratch_tables() == n_tables + 1

    assert all(docs_df.dtypes == input_dfs[0].dtypes for docs_df in input_dfs)
    affected_ids = [
        {row.doc_id for row in before - after}
        for before, after in zip(snapshots, snapshots[1:])
    ]
    assert affected_ids == [{9001, 9002, 9003}, {100, 101, 9004}, {102, None}, {103}]
    (redacted,) = snapshots[-1] - snapshots[0]
    assert (
        redacted.text == f"{generate_text(103)} password=[SECRET]"
        and redacted.n_chars == len(redacted.text)
    )
    packed_ids = Counter(
        segment.doc_id for segment in segments if segment.token_start == 0
    )
    assert packed_ids == Counter([*range(20), 103, 9004, 9005, None])


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    corpus_dir = write_corpus(
        tmp_path / "corpus", [document(n, generate_text(n)) for n in range(6)], []
    )
    output_dir = str(tmp_path / "output")
    executed_stages = []
    doc_id = F.col("doc_id")

    def make_filter_stage(name, condition):
        return name, lambda spark, docs_df, corpus_dir: executed_stages.append(
            name
        ) or docs_df.filter(condition)

    failing_condition = F.assert_true(doc_id != 4, "stopped").isNull()
    stages = [
        make_filter_stage("first", doc_id > 0),
        make_filter_stage("second", failing_condition),
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.main([corpus_dir, output_dir])

    stages[1] = make_filter_stage("second", doc_id < 5)
    for _ in range(2):
        corpus_pipeline.main([corpus_dir, output_dir])
    assert executed_stages == ["first", "second", "second"]
    output_rows = read_result(spark, f"{output_dir}/second").collect()
    assert sorted(row.doc_id for row in output_rows) == [1, 2, 3, 4]
    with pytest.raises(ValueError, match="was made from"):
        corpus_pipeline.run(spark, write_corpus(tmp_path / "other", [], []), output_dir)


def test_empty_corpus_returns_no_rows(spark, tmp_path, tokenizer_dir):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [], [])).collect() == []
