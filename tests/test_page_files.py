"""Tests that the low-overhead write path for many small pages matches the default path's output."""

from __future__ import annotations
from pyspark.sql import functions as F

from tests.support import collect_column
from tidelake.sources.landing import Export, LandingArea

# Synthetic test data: edge-case strings for a CSV writer.
TEXTS = [
    None,
    "",
    " a ",
    "\\N",
    '"hi", then',
    "two\r\nlines",
    "#1",
    "\0\ufeff",
    "漢字🙂",
    "\t",
]


def test_output_directories_and_bytes_are_independent_of_page_count(spark, tmp_path):
    text_col = F.array(*map(F.lit, TEXTS))[F.expr(f"int(id % {len(TEXTS)})")]
    source_df = spark.range(12_000, numPartitions=1).withColumn("text", text_col)
    # The second page spans an Arrow batch boundary.
    paged_df = source_df.selectExpr(
        "'Structured/a b%2F+:=/item' AS folder",
        "concat('0a_', id DIV 7000, '_7000') AS page_key",
        "7000 AS page_rows",
        "id AS row_offset",
        "struct(text, id / 7, array(text), binary(text), timestamp_micros(id), id > 5,"
        " TIMESTAMP_NTZ '2024-01-02 03:04:05.06', DATE '2024-02-29', 1.50, text AS last) AS row",
    )

    def run_export(page_count):
        root = tmp_path / f"with {page_count} pages"
        export = Export("item", id="ab", page_count=page_count)
        timings_df = LandingArea(spark, str(root)).write(export, paged_df)
        job_ids = collect_column(timings_df.filter("start_time <= end_time"), "job_id")
        files = root.rglob("item.ab-*")
        return job_ids, {
            file.parent.relative_to(root): file.read_bytes() for file in files
        }

    job_ids, contents_by_dir = run_export(2)
    assert len(job_ids) == len(contents_by_dir) == 2 and run_export(10**6) == (
        job_ids,
        contents_by_dir,
    )
