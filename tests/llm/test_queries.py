"""Test the queries on the sample tables and the pipeline on synthetic documents."""

import hashlib
import os
import struct

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from stridelake.llm import queries
from stridelake.llm.tasks import store
from stridelake.llm.tokens import tokenizer_file
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, collect_documents
from tests.support import make_arrow_table, assert_same_rows


@pytest.fixture(scope="module")
def tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def held_out_rates(
    spark, data_dir, predictions_df, label_col: str, prediction_col: str
) -> dict[int, float]:
    """Return the positive prediction rate for each label value in the held-out set."""
    labels_df = queries.read_table(spark, data_dir, "labels").filter(
        queries.is_held_out()
    )
    positive_rate = F.avg(F.col(prediction_col).cast("int"))
    return dict(
        predictions_df.join(labels_df, "doc_id")
        .groupBy(label_col)
        .agg(positive_rate)
        .collect()
    )


def write_unlabeled_corpus(path, rows) -> str:
    pq.write_table(
        make_arrow_table(rows, "doc_id bigint, text string"), path / "documents.parquet"
    )
    pq.write_table(
        make_arrow_table([], "doc_id bigint, toxic int"), path / "labels.parquet"
    )
    return str(path)


def test_line_model_keeps_high_quality_and_drops_low_quality_documents(spark, tables):
    predictions_df = queries.line_quality_predictions(spark, tables).filter(
        "NOT base_failed"
    )
    keep_rates = held_out_rates(spark, tables, predictions_df, "quality", "kept")
    assert keep_rates[1] > 0.98 and keep_rates[0] < 0.02


def test_resampling_prefers_high_quality_documents(spark, tables):
    resampled_df = queries.resampled_documents(spark, tables)
    keep_rates = held_out_rates(spark, tables, resampled_df, "quality", "kept")
    assert keep_rates[1] > 0.95 and keep_rates[0] < 0.2


def test_toxicity_scores_separate_toxic_and_clean_documents(spark, tables):
    scores_df = queries.toxicity_scores(spark, tables)
    flag_rates = held_out_rates(
        spark, tables, scores_df.filter("held_out"), "toxic", "predicted"
    )
    assert flag_rates[1] > 0.85 and flag_rates[0] < 0.01


def test_bpe_round_trip_is_lossless(spark, sample):
    doc_rows = queries.read_table(spark, sample.folder, "documents").collect()
    digests_df = queries.byte_pair_round_trip(spark, sample.folder).select(
        "doc_id", "decoded_sha256"
    )
    expected = [
        (row.doc_id, hashlib.sha256(row.text.encode()).hexdigest()) for row in doc_rows
    ]
    assert_same_rows(digests_df, expected)


def test_secret_findings_are_listed_by_offset_and_type(spark, tmp_path):
    # The token is fake test data.
    data_dir = write_unlabeled_corpus(
        tmp_path, [(1, "é token=" + "c0ffee" * 4), (2, None)]
    )
    findings = "assign:2:32,hex:8:32"
    digests = [hashlib.sha256(text.encode()).hexdigest() for text in (findings, "")]
    expected = [(1, 1, 0, 1, digests[0], findings), (2, 0, 0, 0, digests[1], "")]
    assert_same_rows(queries.secret_findings(spark, data_dir), expected)


def test_secret_assignment_is_detected_by_value_and_reported_with_full_span(
    spark, tmp_path
):
    # The credentials are fake test data.
    data_dir = write_unlabeled_corpus(
        tmp_path, [(1, "😀 password=12345 'API_KEY' : 'abcdef'")]
    )
    digest = hashlib.sha256(b"assign:18:36").hexdigest()
    assert_same_rows(
        queries.secret_findings(spark, data_dir), [(1, 1, 0, 0, digest, "assign:18:36")]
    )


def test_nearest_embeddings_match_reference_sql(spark, tables):
    connection = duckdb.connect()
    connection.read_parquet(f"{tables}/embeddings.parquet").create_view("embeddings")
    expected = connection.sql(queries.NEAREST_EMBEDDINGS_SQL).fetchall()
    assert_same_rows(queries.nearest_embeddings(spark, tables), expected)


def test_each_stage_changes_only_its_target_documents(spark, tmp_path):
    passage = generate_text(1, 60)
    other_passage = generate_text(2, 60)
    # The insults and the password are synthetic test data.
    texts_by_id = {
        1: f"{generate_text(3, 100)} {passage} {generate_text(4, 100)} {other_passage}",
        2: f"{generate_text(5, 50)} you 1d10t, you moron",
        3: generate_text(6, 200),
        4: generate_text(6, 200) + " more",
        5: f"{generate_text(7, 100)} {passage} end",
        6: f"{other_passage} {passage}",
        7: f"{generate_text(8, 60)} password: hunter22",
    }
    docs = documents(spark, [*texts_by_id.items(), *EDGE_CASE_ROWS])
    data_dir = write_unlabeled_corpus(tmp_path, [])
    expected_changes = [
        {2: None},
        {4: None},
        {5: f"{generate_text(7, 100)} end", 6: None},
        {7: f"{generate_text(8, 60)} password: [SECRET]"},
    ]
    for stage_index, ((_, stage), change) in enumerate(
        zip(corpus_pipeline.STAGES, expected_changes)
    ):
        docs = store(stage(spark, docs, data_dir))
        texts_by_id = {
            doc_id: text for doc_id, text in (texts_by_id | change).items() if text
        }
        edge_case_rows = set(EDGE_CASE_ROWS) if stage_index else EDGE_CASE_ROWS
        assert_same_rows(
            collect_documents(docs), [*texts_by_id.items(), *edge_case_rows]
        )

    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    pieces_df = corpus_pipeline.packed(spark, docs, data_dir).filter(
        F.col("doc_id").between(1, 7)
    )
    tokens_by_doc = {
        row.doc_id: struct.unpack(f"<{row.length}I", row.ids)
        for row in pieces_df.collect()
    }
    assert {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in tokens_by_doc.items()
    } == texts_by_id


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_unlabeled_corpus(tmp_path, [])).collect() == []
    )
