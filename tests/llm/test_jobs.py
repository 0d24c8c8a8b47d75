"""Tests for the corpus jobs on sample and empty tables."""

import hashlib
import zlib
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from droughtmart.llm import jobs
from droughtmart.plans.catalogue import expected_sql
from droughtmart.session import run_concurrently
from tests.llm.corpus import make_document_table
from tests.support import assert_same_rows, run_sql, collect_tuples

TABLES = ("documents", "labels", "embeddings", "pages", "conversations")


@pytest.mark.parametrize(
    "job",
    [jobs.exact_neighbours, jobs.remove_repeated_passages, jobs.group_near_duplicates],
)
def test_job_matches_reference_sql(spark, medium_data, job):
    assert_same_rows(job(spark, medium_data), run_sql(expected_sql(job), medium_data))


@pytest.mark.parametrize(
    ("job", "table", "is_right", "least"),
    [
        (jobs.score_toxicity, "labels", "predicted = toxic", 0.96),
        (jobs.score_quality, "labels", "predicted = quality", 0.96),
        (jobs.identify_languages, "documents", "lang_pred = lang", 0.98),
    ],
)
def test_accuracy_on_held_out_documents(spark, data_root, job, table, is_right, least):
    data_dir = str(data_root / "sf0.1")
    predictions_df = job(spark, data_dir).join(
        jobs.read_table(spark, data_dir, table), "doc_id", "left"
    )
    rows = collect_tuples(predictions_df.select("doc_id", "held_out", F.expr(is_right)))
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, held_out, _ in rows
    )
    correct_flags = [
        is_correct
        for _, held_out, is_correct in rows
        if held_out and is_correct is not None
    ]
    assert sum(correct_flags) >= least * len(correct_flags) > 0


def test_training_labels_exclude_held_out_documents(spark, medium_data):
    ids = [
        row.doc_id
        for row in jobs.read_training_labels(spark, medium_data, "toxic").collect()
    ]
    assert {zlib.crc32(str(doc_id).encode()) % 4 for doc_id in ids} == {0, 1, 3}


def test_scan_secrets_returns_expected_report(spark, tmp_path):
    # Dummy token, not a real credential.
    pq.write_table(
        make_document_table([(1, "é token=0123456789abcdef"), (2, None)]),
        tmp_path / "documents.parquet",
    )
    base_findings = "assign:2:24,hex:8:24"
    assert collect_tuples(jobs.scan_secrets(spark, str(tmp_path))) == [
        (
            1,
            1,
            0,
            1,
            hashlib.sha256(base_findings.encode()).hexdigest(),
            f"{base_findings},literal:8:24",
        ),
        (2, 0, 0, 0, hashlib.sha256(b"").hexdigest(), ""),
    ]


def test_all_jobs_return_no_rows_for_empty_tables(spark, small_data, tmp_path):
    for name in TABLES:
        pq.write_table(
            pq.read_schema(f"{small_data}/{name}.parquet").empty_table(),
            tmp_path / f"{name}.parquet",
        )
    runs = (
        partial(lambda job: job(spark, str(tmp_path)).collect(), job)
        for job in jobs.JOBS
    )
    assert run_concurrently(spark, *runs) == [[]] * 13
