"""Convert native database export files whose schema is unknown."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tidelake.functions.paths import percent_decode
from tidelake.functions.records import parse_field
from tidelake.model import TEXT
from tidelake.reporting import log_findings
from tidelake.scratch import Scratch
from tidelake.sources.lake import append_load
from tidelake.sources.records import scan_records, split_record_fields
from tidelake.sources.storage import HadoopPath

ROWS = "rows"
QUARANTINE = "quarantine"
LOADS = "loads"


def convert_prefix(
    spark: SparkSession, prefix: str, target_dir: str, load_no: int
) -> bool:
    """Load all files whose path starts with `prefix`, and return whether any were found.

    Appends to three datasets under `target_dir`:

    - `rows`: each record's `file_name` and its fields as string columns `_c0`, `_c1` and so on.
      Shorter records are padded with nulls.
    - `quarantine`: the records with invalid syntax.
    - `loads`: one row with the record counts and file names.
    """
    parent_dir, _, name_prefix = prefix.rpartition("/")
    files = HadoopPath(spark, parent_dir).glob(f"{name_prefix}*")
    if not files:
        return False
    file_name = percent_decode(F.substring_index("uri", "/", -1))
    records = split_record_fields(scan_records(spark, *map(str, files))).select(
        file_name.alias("file_name"),
        "record_no",
        F.expr("if(valid_syntax, fields, NULL) AS fields"),
        F.expr("if(valid_syntax, NULL, record_text) AS record_text"),
    )
    with Scratch(spark, "records") as scratch:
        staged = scratch.save(records, width=F.max(F.array_size("fields")))
        field_cols = [
            parse_field(F.get("fields", i), TEXT).alias(f"_c{i}")
            for i in range(staged.totals["width"] or 0)
        ]
        invalid_df = staged.rows.filter("fields IS NULL").drop("fields")
        outputs = {
            ROWS: staged.rows.filter("fields IS NOT NULL").select(
                "file_name", *field_cols
            ),
            QUARANTINE: invalid_df,
            LOADS: staged.rows.agg(
                F.count("fields").alias("record_count"),
                F.count("record_text").alias("damaged_count"),
                F.sort_array(F.collect_set("file_name")).alias("file_names"),
            ),
        }
        for dataset, df in outputs.items():
            append_load(df, f"{target_dir}/{dataset}", load_no)
        log_findings(invalid_df.drop("record_text"), "records with broken syntax")
    return True
