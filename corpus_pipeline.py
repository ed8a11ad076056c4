"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize documents.

Each stage takes the output of the previous stage and the directory containing the `labels` and
`benchmark` tables. All stages except the last preserve the input columns. Null and empty texts
pass through every stage and produce no tokens; an empty input produces an empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.functions.rows import quoted
from tidelake.llm.decontamination import find_contamination
from tidelake.llm.line_dedup import deduplicate_lines
from tidelake.llm.near_duplicates import drop_near_duplicates
from tidelake.llm.piece_model import read_model
from tidelake.llm.queries import fit_toxicity
from tidelake.llm.tokenization import encode_and_decode
from tidelake.llm.toxicity import DECISION_THRESHOLD, score_toxicity
from tidelake.scratch import Scratch
from tidelake.wiki import load


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled documents."""
    scored_df = score_toxicity(_pack_columns(docs), fit_toxicity(spark, docs, sf_dir))
    return _unpack_columns(scored_df.filter(F.col("score") < DECISION_THRESHOLD), docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines, drop documents left blank as a result, and update `n_chars`."""
    deduped_df = (
        deduplicate_lines(_pack_columns(docs))
        .filter((F.size("removed_lines") == 0) | F.col("kept_text").rlike(r"\S"))
        .withColumn("text", F.col("kept_text"))
    )
    deduped_df = _unpack_columns(deduped_df, docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id row per near-duplicate group (80% similarity on five-word shingles)."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap the benchmark, since surrounding text may leak the answer."""
    contamination_df = find_contamination(
        _pack_columns(docs), load(spark, sf_dir, "benchmark")
    )
    return _unpack_columns(contamination_df.filter(F.size("spans") == 0), docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token `ids`, byte `offsets`, and whether decoding is lossless."""
    return encode_and_decode(docs.select("doc_id", "text"), read_model()).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        "ids",
        "offsets",
        (F.col("decoded") == F.ifnull("text", F.lit(""))).alias("lossless"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("minhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_contaminated),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing intermediate results to shared storage."""
    docs = load(spark, sf_dir, "documents")
    *filter_stages, (_, last_stage) = STAGES
    with Scratch(spark, "corpus") as scratch:
        for stage_number, (_, stage) in enumerate(filter_stages, 1):
            save = scratch.keep if stage_number == len(filter_stages) else scratch.save
            docs = save(stage(spark, docs, sf_dir)).rows
    return last_stage(spark, docs, sf_dir)


def _pack_columns(docs: DataFrame) -> DataFrame:
    """Pack all columns except `text` into a struct so operator outputs cannot overwrite them."""
    passthrough_struct = F.struct(*map(quoted, docs.drop("text").columns))
    return docs.select("doc_id", "text", passthrough_struct.alias("row"))


def _unpack_columns(packed_df: DataFrame, docs: DataFrame) -> DataFrame:
    return packed_df.select("row.*", "text").select(*map(quoted, docs.columns))
