"""Test the full-table queries and the pipeline on small and empty corpora."""

import zlib
from collections import Counter

import duckdb
import numpy as np
import pytest

import corpus_pipeline
from musterbook.llm import queries
from musterbook.llm.__main__ import main
from musterbook.llm.documents import read_table
from musterbook.llm.quality import classify_quality
from musterbook.operators import joins
from musterbook.sources.scratch import materialize
from tests.llm.support import (
    make_documents_df,
    reference_token_ids,
    requires_tokenizer,
    make_edge_case_rows,
    unpack_token_ids,
    write_corpus,
)
from tests.support import require_data_folder, values

CORPUS_SIZE = 210
TOKENIZER_QUERIES = (queries.packed_pieces, queries.token_counts, queries.token_files)


@pytest.fixture(scope="module")
def corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("corpus"), CORPUS_SIZE)


@pytest.fixture(scope="module")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty"), 0)


def test_held_out_accuracy_on_the_sample_corpus(spark):
    data_dir = require_data_folder("sf0.01")
    held_out_df = (
        queries.quality_scores(spark, data_dir)
        .filter("held_out")
        .join(read_table(spark, data_dir, "labels"), "doc_id")
    )
    confusion_matrix = values(held_out_df, "quality", "predicted")
    assert all(
        confusion_matrix[label, label] > 20 * confusion_matrix[label, 1 - label]
        for label in (0, 1)
    )


@requires_tokenizer
def test_cli_writes_token_files_and_report(spark, corpus, tmp_path):
    main(
        [
            "token_files",
            corpus,
            "--target",
            f"{tmp_path}/tokens",
            "--parquet",
            f"{tmp_path}/report",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/report").count() == CORPUS_SIZE
    assert any(tmp_path.glob("tokens/*.planes"))


@requires_tokenizer
def test_each_stage_consumes_previous_stage_output(spark, corpus, monkeypatch):
    monkeypatch.setattr(
        joins, "SMALL_TABLE_BYTES", 0
    )  # Force the join strategy used for a large corpus.
    corpus_rows = [
        tuple(row) for row in read_table(spark, corpus, "documents").collect()
    ]
    docs = make_documents_df(spark, corpus_rows + make_edge_case_rows())
    outputs = {}
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, corpus), name)
        outputs[name] = docs.orderBy(
            "_metadata.file_path", "_metadata.row_index"
        ).collect()

    def get_corpus_ids(stage_name):
        return sorted(
            row.doc_id
            for row in outputs[stage_name]
            if row.doc_id in range(CORPUS_SIZE)
        )

    clean_ids = [doc_id for doc_id in range(CORPUS_SIZE) if doc_id % 7]
    assert get_corpus_ids("quality") == clean_ids
    assert get_corpus_ids("exact_dedup") == [
        doc_id for doc_id in clean_ids if doc_id % 21 != 3
    ]
    assert get_corpus_ids("near_dedup") == [
        doc_id for doc_id in clean_ids if doc_id % 21 not in (3, 5)
    ]
    repeats = Counter(row.text for row in outputs["mix"])
    assert (
        repeats.keys() < {row.text for row in outputs["near_dedup"]}
        and 1 < max(repeats.values()) <= 3
    )

    pieces = sorted(
        outputs["pack"], key=lambda piece: (piece.sequence_id, piece.offset)
    )
    expected_tokens = [
        token for row in outputs["mix"] for token in (*reference_token_ids(row.text), 0)
    ]
    assert [
        token for piece in pieces for token in unpack_token_ids(piece.ids)
    ] == expected_tokens


def test_filter_stages_handle_edge_case_rows(spark, corpus):
    edge_cases = Counter(make_edge_case_rows())
    stages = dict(corpus_pipeline.STAGES)

    def run_stage(stage_name, docs):
        output_rows = (
            stages[stage_name](spark, docs, corpus).select("doc_id", "text").collect()
        )
        return Counter(
            tuple(row) for row in output_rows if row.doc_id not in range(CORPUS_SIZE)
        )

    docs = make_documents_df(
        spark,
        [
            *map(tuple, read_table(spark, corpus, "documents").collect()),
            *edge_cases.elements(),
        ],
    )
    accepted_ids = values(
        classify_quality(docs, queries.read_training_labels(spark, corpus)).filter(
            "predicted = 1"
        ),
        "doc_id",
    )
    clean_counts = run_stage("quality", docs)
    assert all(edge_cases[row] == count for row, count in clean_counts.items())
    assert Counter(
        doc_id for doc_id, _ in clean_counts.elements()
    ) == accepted_ids - Counter(range(CORPUS_SIZE))

    # Exact deduplication keeps the empty text over the null text, and document 9008 over 9007.
    docs = make_documents_df(spark, make_edge_case_rows())
    assert run_stage("exact_dedup", docs) == Counter(
        row for row in edge_cases if row[0] not in (9001, 9007)
    )
    assert run_stage("near_dedup", docs) == Counter(
        row for row in edge_cases if row[0] not in (9002, 9003, 9008)
    )
    assert run_stage("mix", docs) == Counter(
        row for row in edge_cases.elements() if row[0] not in (9001, 9002, 9003)
    )


@requires_tokenizer
def test_pipeline_on_an_empty_corpus(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()
