from __future__ import annotations

from inspect import signature

import pyarrow.csv

from habitscope.cli import build_parser, main
from habitscope.sources.travel_csv import TRAVEL_TABLES, get_csv_paths
from habitscope.sql_definitions import load_sql_definition
from tests.compare import assert_same_table, run_sql


def test_command_arguments_match_job_signatures():
    (commands,) = [
        action.choices for action in build_parser()._actions if action.choices
    ]
    for command in commands.values():
        arguments = {action.dest for action in command._actions} - {"help"}
        assert arguments == set(signature(command.get_default("job")).parameters) - {
            "spark"
        }


def test_csv_to_submission_end_to_end_with_utc_offset(spark, small_tables, tmp_path):
    for name in (*TRAVEL_TABLES, "external_features"):
        for origin, path in get_csv_paths(str(tmp_path), name).items():
            statement = (
                f"SELECT * EXCLUDE (origin) FROM {name} WHERE origin = '{origin}'"
            )
            pyarrow.csv.write_csv(run_sql(statement, small_tables), path)

    tables_dir, features_dir, log_path = (
        str(tmp_path / name) for name in ("tables", "features", "log")
    )
    output_dir = tmp_path / "output"
    main(["ingest-travel", str(tmp_path), tables_dir, "--utc-offset", "8"])
    main(["propensity-features", tables_dir, features_dir])
    main(
        [
            "propensity-submit",
            features_dir,
            str(output_dir),
            "--score-log",
            log_path,
            "--max-rounds",
            "1",
        ]
    )

    statement = f"""
        SELECT userid, (last_hour + 8) % 24 AS last_hour, rating_count, last_type_long
        FROM ({load_sql_definition("propensity_features")}) WHERE action_count > 0"""
    expected = run_sql(statement, small_tables)
    active_users_df = spark.read.parquet(features_dir).filter("action_count > 0")
    assert_same_table(
        active_users_df.select(*expected.column_names).toArrow(), expected
    )
    assert any(output_dir.glob("submission_auc_*/_SUCCESS"))
