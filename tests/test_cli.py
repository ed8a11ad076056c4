from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from tests.support import ITEM, collect_column, create_df, jan, collect_rows
from tidelake import cli
from tidelake.plans.markers import advance
from tidelake.plans.state import State
from tidelake.workspace import unique_name

ORDER_CONFIG = {
    "table_name": "order",
    "batch_size": "2",
    "column_name": "Order No",
    "starting_value": 1,
}


def test_ingests_arbitrary_schema_from_source_to_catalog(spark, tmp_path, capsys):
    def run_cli(*args):
        return cli.main(args, spark)

    def add_orders(db_name, *order_numbers):
        orders_df = create_df(
            spark,
            "`Order No` int, `row` array<string>",
            [(n, ["x"]) for n in order_numbers],
        )
        orders_df.write.mode("append").parquet(f"{tmp_path}/source/{db_name}/order")

    specs = dict.fromkeys(["east", "west", "gone"], [ORDER_CONFIG])
    (tmp_path / "tables.json").write_text(
        json.dumps({"databases": list(specs), **specs})
    )
    source_args = (
        f"--source={tmp_path}/source/{{db}}/{{table}}",
        f"--config={tmp_path}/tables.json",
    )
    state_arg, landing_arg, lake_arg = (
        f"--{name}={tmp_path}/{name}" for name in ("state", "landing", "lake")
    )
    database = f"test_{unique_name()}"
    add_orders("east", 1, 2, 3, 4)
    add_orders("west", 7)

    assert run_cli("validate", *source_args, f"--output={tmp_path}/verdicts") == 0
    verdicts = collect_rows(
        spark.read.parquet(f"{tmp_path}/verdicts"), "verdict", "rows_above"
    )
    assert verdicts == [("empty_source", None), ("ok", 1), ("ok", 3)]
    assert run_cli("export", *source_args, state_arg, landing_arg) == 0
    assert (
        run_cli("convert", state_arg, landing_arg, lake_arg, f"--database={database}")
        == 0
    )
    published_df = spark.table(f"{database}.east__order")
    assert collect_rows(published_df, "`Order No`", "`row`") == [
        (2, ["x"]),
        (3, ["x"]),
        (4, ["x"]),
    ]

    add_orders("west", 8, 9, 10)
    assert (
        run_cli("backlog", *source_args, state_arg, f"--output={tmp_path}/backlog") == 0
    )
    assert collect_column(spark.read.parquet(f"{tmp_path}/backlog"), "page_count") == [
        0,
        0,
        2,
    ]
    assert run_cli("crawl", state_arg, lake_arg) == 0
    assert "Structured/west/order/order" in capsys.readouterr().out
    assert [run_cli("report", name, state_arg) for name in cli.REPORTS] == [0] * len(
        cli.REPORTS
    )


def test_plan_and_export_use_per_database_cursor_and_key(spark, tmp_path):
    rows = [(n, db_name, jan(2), str(9 - n)) for db_name in "abc" for n in (1, 2, 3)]
    create_df(spark, ITEM.schema, rows).write.parquet(f"{tmp_path}/item")
    id_spec = {
        "table_name": "item",
        "batch_size": 2,
        "column_name": "id",
        "starting_value": 1,
    }
    timestamp_spec = id_spec | {
        "column_name": "changed",
        "starting_value": "2024-01-01",
    }
    specs = {
        "a": [id_spec],
        "b": [timestamp_spec],
        "c": [timestamp_spec | {"key_column": "note"}],
    }
    (tmp_path / "tables.json").write_text(
        json.dumps({"databases": list(specs), **specs})
    )
    common_args = [f"--source={tmp_path}/{{table}}", f"--config={tmp_path}/tables.json"]
    common_args.append(f"--state={tmp_path}/state")

    assert cli.main(["plan", *common_args], spark) == 0
    for command in ("export-planned", "export"):
        assert (
            cli.main([command, *common_args, f"--landing={tmp_path}/landing"], spark)
            == 0
        )

    landing_df = spark.read.csv(f"{tmp_path}/landing", recursiveFileLookup=True)
    pages_df = landing_df.groupBy("_c1", "_metadata.file_path").agg(
        F.sort_array(F.collect_list("_c0"))
    )
    assert collect_rows(pages_df.drop("file_path")) == [
        ("a", ["2", "3"]),
        ("b", ["1", "2"]),
        ("b", ["3"]),
        ("c", ["1"]),
        ("c", ["2", "3"]),
    ]


def test_exit_codes_distinguish_temporary_failures_from_config_errors(spark, tmp_path):
    convert_args = [
        "convert",
        *[f"--{name}={tmp_path}/{name}" for name in ("state", "landing", "lake")],
    ]
    with State(spark, f"{tmp_path}/state").lease("export"):
        assert cli.main(convert_args, spark) == cli.EXIT_TEMPORARY_FAILURE
        assert cli.main(["release", convert_args[1]], spark) == 0
        assert cli.main(convert_args, spark) == 0
    assert (
        cli.main(["query", "no.such", f"--data={tmp_path}"], spark)
        == cli.EXIT_CONFIG_ERROR
    )


def test_runs_builtin_query_by_name(spark, sample_data, capsys):
    args = ["query", "monitoring.error_signatures", f"--data={sample_data}/sf0.001"]
    assert cli.main(args, spark) == 0
    assert "rows_affected" in capsys.readouterr().out
