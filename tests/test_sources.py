from __future__ import annotations
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from habitscope.sources.reports import append_to_score_log, read_score_log
from habitscope.sources.tables import read_table
from habitscope.sources.travel_csv import profile_csv_tables, read_csv_tables
from habitscope.storage import (
    load_stored,
    materialize,
    scratch_scope,
    get_shared_dir,
    store_once,
)
from tests.awkward_tables import generate_edge_case_tables
from tests.frames import create_df, collect_sorted

LOG_LINES = [row["line"] for row in generate_edge_case_tables()["video_log_lines"]]


def read_lines_by_file(directory: Path) -> dict[str, list[str]]:
    """Read the lines of each part file without Spark, keyed by file name."""
    return {
        path.name: path.read_bytes().decode().split("\n")[:-1]
        for path in directory.glob("part-*")
    }


@pytest.fixture
def log_file(tmp_path) -> str:
    path = tmp_path / "log.txt"
    path.write_bytes("\n".join(LOG_LINES).encode())
    return str(path)


def test_train_and_test_csvs_are_unioned_by_name(spark, tmp_path):
    (tmp_path / "order_future_train.csv").write_text("order_type,userid\n1,10\n0,11\n")
    (tmp_path / "order_future_test.csv").write_text("userid\n12\n")
    tables = read_csv_tables(spark, str(tmp_path), ["order_future"])
    assert collect_sorted(tables["order_future"]) == [
        (10, 1, "train"),
        (11, 0, "train"),
        (12, None, "test"),
    ]
    report = collect_sorted(profile_csv_tables(tables))
    assert ("order_future", "test", "order_type", 1, 1, 0, None) in report


def test_external_features_allow_arbitrary_column_names(spark, tmp_path):
    name = "external_features"
    (tmp_path / f"{name}_train.csv").write_text(
        "userid,loyalty,future_order_type\n1,0.5,1\n"
    )
    (tmp_path / f"{name}_test.csv").write_text("userid,loyalty\n2,NaN\n")
    read_csv_tables(spark, str(tmp_path), [name])[name].write.parquet(
        f"{tmp_path}/{name}.parquet"
    )
    df = read_table(spark, str(tmp_path), name)
    assert collect_sorted(df, "userid", "loyalty", "origin") == [
        (1, 0.5, "train"),
        (2, None, "test"),
    ]


def test_score_log_append_preserves_previous_runs(spark, tmp_path):
    for name, auc in (("first", 0.75), ("second", None)):
        logged_df = append_to_score_log(
            create_df(spark, [(auc,)], auc="double"), str(tmp_path), name
        )
        assert collect_sorted(logged_df) == [(auc,)]
    assert collect_sorted(
        read_score_log(spark, str(tmp_path)), "model_name", "auc"
    ) == [
        ("first", 0.75),
        ("second", None),
    ]


def test_store_once_reuses_complete_output_and_rebuilds_incomplete_output(
    spark, tmp_path
):
    assert store_once(spark, str(tmp_path), lambda: spark.range(3)).count() == 3
    assert (
        store_once(spark, str(tmp_path), lambda: pytest.fail("built twice")).count()
        == 3
    )

    (success_marker,) = tmp_path.glob("*/_SUCCESS")
    success_marker.unlink()
    with pytest.raises(FileNotFoundError):
        load_stored(spark, str(tmp_path))
    assert store_once(spark, str(tmp_path), lambda: spark.range(5)).count() == 5
    assert any(success_marker.parent.glob("part-*"))


def test_materialize_writes_to_shared_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        get_shared_dir(spark).removeprefix("file:") in path for path in files
    )


def test_scratch_scope_deletes_only_files_written_in_scope(spark):
    def get_input_paths(df) -> list[Path]:
        return [Path(urlparse(uri).path) for uri in df.inputFiles()]

    outer_paths = get_input_paths(materialize(spark.range(3)))
    with scratch_scope(spark):
        scoped_paths = get_input_paths(materialize(spark.range(3)))
        assert all(path.exists() for path in scoped_paths)
    assert all(path.exists() for path in outer_paths) and not any(
        path.exists() for path in scoped_paths
    )


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
