"""Tests for the built-in queries and the corpus pipeline on sample and empty tables."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece

import corpus_pipeline
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, EDGE_CASE_ROWS, generate_text
from tests.support import query_duckdb, assert_matches_sql
from tidelake.llm import queries, statements
from tidelake.llm.piece_model import DEFAULT_MODEL
from tidelake.workspace import run_concurrently


@pytest.fixture(scope="module")
def sample(sample_data) -> str:
    return str(sample_data / "sf0.01")


@pytest.fixture(scope="module")
def library() -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(
        f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_MODEL}"
    )


def test_queries_match_reference_sql(spark, sample):
    cases = [
        (queries.minhash_near_dedup, statements.NEAR_DUPLICATE_GROUPS_SQL),
        (queries.exact_top_k, statements.TOP_K_INNER_PRODUCTS_SQL),
        (queries.benchmark_decontamination, statements.BENCHMARK_HITS_SQL),
        (queries.url_filter, statements.URL_VERDICTS_SQL),
    ]
    run_concurrently(
        spark, lambda case: assert_matches_sql(spark, *case, [sample]), cases
    )


def test_token_digests_match_sentencepiece(spark, sample, library):
    result = queries.sentencepiece_round_trip(spark, sample).toArrow()
    joined = query_duckdb(
        sample, "FROM documents LEFT JOIN found USING (doc_id)", found=result
    )
    for row in joined.to_pylist():
        ids = library.encode(row["text"])
        assert (row["n_tokens"], row["n_bytes_spanned"]) == (
            len(ids),
            len(row["text"].encode()),
        )
        assert (
            row["ids_sha256"]
            == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        )
        assert (
            row["decoded_sha256"]
            == hashlib.sha256(library.decode(ids).encode()).hexdigest()
        )


@pytest.mark.parametrize(
    ("query", "truth", "is_right"),
    [
        (queries.language_id, "documents", "lang_pred = lang"),
        (queries.toxicity, "labels", "predicted = toxic"),
    ],
)
def test_holdout_accuracy_exceeds_threshold(spark, sample_data, query, truth, is_right):
    data_dir = sample_data / "sf0.1"
    predictions = query(spark, str(data_dir)).toArrow()
    for row in predictions.to_pylist():
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1)
    accuracy_sql = f"SELECT avg(({is_right})::INT) FROM found JOIN {truth} USING (doc_id) WHERE held_out"
    assert query_duckdb(data_dir, accuracy_sql, found=predictions)[0][0].as_py() > 0.98


def test_license_scan_detects_notices_in_sample_data(spark, sample):
    result = queries.license_scan(spark, sample).toArrow()
    misclassified_sql = """
        FROM documents LEFT JOIN found USING (doc_id)
        WHERE (license IS NOT NULL) <> regexp_matches(text, '(ed under (the|CC) |rights reserved)')
    """
    assert query_duckdb(sample, misclassified_sql, found=result).num_rows == 0


def test_empty_tables_return_empty_results(spark, sample, tmp_path):
    for name in ("documents", "labels", "benchmark", "embeddings", "pages"):
        schema = pq.read_schema(Path(sample, f"{name}.parquet"))
        pq.write_table(schema.empty_table(), tmp_path / f"{name}.parquet")
    all_queries = [
        corpus_pipeline.run,
        queries.sentencepiece_round_trip,
        queries.language_id,
        queries.minhash_near_dedup,
        queries.exact_top_k,
        queries.benchmark_decontamination,
        queries.suffix_array_dedup,
        queries.license_scan,
        queries.url_filter,
        queries.toxicity,
        queries.line_dedup,
    ]
    results = run_concurrently(
        spark, lambda query: query(spark, str(tmp_path)).collect(), all_queries
    )
    assert results == [[]] * len(all_queries)


def test_pipeline_removes_duplicate_toxic_and_contaminated_text(
    spark, tmp_path, library
):
    rng = random.Random(1)
    clean_docs = {i: generate_text(rng, 80) for i in range(200)}
    question = generate_text(rng, 20)
    footer = "Made-up footer that every page of a site would carry."
    # The insult is synthetic test data.
    toxic_docs = {
        i: f"{generate_text(rng, 40)} snarkface {generate_text(rng, 9)}"
        for i in range(200, 260)
    }
    trimmed_docs = {i: generate_text(rng, 30) for i in (301, 302)}
    injected_docs = {
        300: f"{generate_text(rng, 30)}\n{footer}",
        301: f"{trimmed_docs[301]}\n{footer}",
        302: f"{footer[:-1]}!\n{trimmed_docs[302]}",
        303: clean_docs[0],
        304: "\n".join(
            " ".join(clean_docs[1].split()[start : start + 20])
            for start in range(0, 80, 20)
        ),
        305: f"{generate_text(rng, 50)} {question}",
    }
    rows = [*(clean_docs | toxic_docs | injected_docs).items(), *EDGE_CASE_ROWS]
    extra_columns = dict.fromkeys(CONFLICTING_COLUMN_NAMES, "extra") | {"n_chars": 0}
    tables = {
        "documents": [
            {"doc_id": doc_id, "text": text} | extra_columns for doc_id, text in rows
        ],
        "labels": [{"doc_id": i, "toxic": int(i in toxic_docs)} for i in range(250)],
        "benchmark": [{"item_id": 1, "text": question}],
    }
    for name, table in tables.items():
        pq.write_table(pa.Table.from_pylist(table), tmp_path / f"{name}.parquet")

    actual = corpus_pipeline.run(spark, str(tmp_path)).collect()

    expected = {
        *(clean_docs | trimmed_docs).items(),
        (300, injected_docs[300]),
        *EDGE_CASE_ROWS,
    }
    assert len(actual) == len(expected)
    assert {(row.doc_id, tuple(row.ids)) for row in actual} == {
        (doc_id, tuple(library.encode(text or ""))) for doc_id, text in expected
    }
    assert [row.doc_id for row in actual if not row.lossless] == [9005]
