"""Queries that run each operator on a full table with production settings.

The data directory contains `documents`, `labels` (for a subset of documents), `benchmark`,
`embeddings` and `pages`, each as `NAME.parquet`. Texts and id lists are reported as SHA-256 digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidelake.llm.decontamination import find_contamination
from tidelake.llm.language import identify_language, learn_profiles
from tidelake.llm.licenses import scan_licenses
from tidelake.llm.line_dedup import deduplicate_lines
from tidelake.llm.near_duplicates import NearDuplicateConfig, near_duplicate_groups
from tidelake.llm.piece_model import read_model
from tidelake.llm.repeats import remove_repeats
from tidelake.llm.tokenization import encode_and_decode
from tidelake.llm.top_k import quantize, top_k_search
from tidelake.llm.toxicity import (
    DECISION_THRESHOLD,
    ToxicityModel,
    score_toxicity,
    train_toxicity,
)
from tidelake.llm.url_filter import ALLOW, BLOCK, filter_urls
from tidelake.operators.frames import create_local_df
from tidelake.wiki import load

URL_RULES = {
    "com/": ALLOW,
    "example.com/en/": BLOCK,
    "www.example.com/en/": ALLOW,
    "net/es/": BLOCK,
    "net/fr/": BLOCK,
}


def held_out() -> Column:
    """Flag the third of ids held out from all training for evaluation. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1).alias("held_out")


def fit_toxicity(spark: SparkSession, docs: DataFrame, data_dir: str) -> ToxicityModel:
    return train_toxicity(docs, load(spark, data_dir, "labels").filter(~held_out()))


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document. `n_bytes_spanned` counts the source bytes its tokens span."""
    return encode_and_decode(_texts(spark, data_dir), read_model()).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        _list_digest("ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        F.expr("bigint(offsets[size(ids)] - offsets[0]) AS n_bytes_spanned"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles learned from the training split."""
    profiles = learn_profiles(load(spark, data_dir, "documents").filter(~held_out()))
    predictions = identify_language(_texts(spark, data_dir), profiles)
    return predictions.select("doc_id", held_out(), "lang_pred", "score")


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose four-word shingle sets have a Jaccard similarity of at least 80%."""
    return near_duplicate_groups(
        _texts(spark, data_dir), NearDuplicateConfig(shingle_words=4)
    )


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 20th embedding, find the top 20 other embeddings by quantized inner product."""
    embeddings = load(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding", 64).alias("vector"))
    return top_k_search(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a benchmark 10-gram."""
    contamination = find_contamination(
        _texts(spark, data_dir), load(spark, data_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        _list_digest("item_ids").alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.size("spans").cast("long").alias("n_spans"),
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 200-byte substring that occurs more than once, and summarize each document."""
    n_bytes = F.zeroifnull(F.octet_length("text")).cast("long")
    return remove_repeats(_texts(spark, data_dir), length=200).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per license match. A document without matches gets one row with nulls."""
    scanned = scan_licenses(_texts(spark, data_dir))
    return scanned.select(
        "doc_id",
        F.size("licenses").cast("long").alias("n_matches"),
        F.inline_outer("licenses").alias(
            "license", "coverage", "start_byte", "end_byte"
        ),
    )


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each page's URL against `URL_RULES`. URLs that match no rule are allowed."""
    rule_rows = [
        {"pattern": pattern, "verdict": verdict}
        for pattern, verdict in URL_RULES.items()
    ]
    rules = create_local_df(
        spark, rule_rows, StructType.fromDDL("pattern string, verdict string")
    )
    return filter_urls(
        load(spark, data_dir, "pages").select("page_id", "url"), rules
    ).drop("url")


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model fitted on the training split's labels."""
    docs = _texts(spark, data_dir)
    scored = score_toxicity(docs, fit_toxicity(spark, docs, data_dir))
    predicted = (F.col("score") >= DECISION_THRESHOLD).cast("int")
    return scored.select("doc_id", held_out(), "score", predicted.alias("predicted"))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus."""
    deduplicated = deduplicate_lines(_texts(spark, data_dir))
    n_removed = F.size("removed_lines").cast("long").alias("n_removed")
    return deduplicated.select("doc_id", "n_lines", n_removed, "kept_text")


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "documents").select("doc_id", "text")


def _list_digest(col_name: str) -> Column:
    return F.sha2(F.array_join(F.col(col_name).cast("array<string>"), ","), 256)
