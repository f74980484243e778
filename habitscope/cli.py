"""Command-line interface: run `python -m habitscope <command>`, or use `spark-submit`.

Tables are Parquet, or CSV with a header if the path ends in `.csv`. No command overwrites existing
output. A retention feature table's category dictionary is stored alongside it in `<table>.codes`.
"""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from habitscope.learning.tuning import Grid, grid_report, stage_report
from habitscope.operators.combine import ORIGIN, union_by_name
from habitscope.operators.encoding import CategoryDictionary
from habitscope.plans.retention import priors as retention_priors
from habitscope.plans.retention import training as retention
from habitscope.plans.retention.backtest import backtest_files
from habitscope.plans.retention.events import CATEGORY_COLUMNS, parse_events
from habitscope.plans.retention.features import build_viewer_features
from habitscope.plans.retention.model_queries import FOLD_SEED, FOLDS
from habitscope.plans.retention.saved_model import SavedModel
from habitscope.plans.retention.stacking import (
    learners_with_rounds,
    stack_saved_models,
    stacked_submission,
)
from habitscope.plans.retention.tastes import build_user_embeddings
from habitscope.plans.retention.viewers import ANCHOR_DATE
from habitscope.plans.travel import training as propensity
from habitscope.plans.travel.features import build_traveller_features
from habitscope.session import build_session
from habitscope.sources.csv_files import read_csv, write_csv
from habitscope.sources.event_log import (
    PART,
    quarantined_lines,
    stored_events,
    triage_lines,
)
from habitscope.sources.reports import default_score_log_path
from habitscope.sources.schemas import TABLE_SCHEMAS
from habitscope.sources.tables import (
    shift_to_local_time,
    read_table,
    replace_nan_with_null,
)
from habitscope.sources.text_files import (
    LINES_PER_SHARD,
    read_lines,
    shard_text_file,
    without_carriage_returns,
)
from habitscope.sources.travel_csv import (
    MULTILINE_TABLES,
    TRAVEL_TABLES,
    read_csv_tables,
)
from habitscope.storage import exists, load_stored, require_unused_path, write_table
from habitscope.streaming.daily_videos import DailyVideoStats
from habitscope.streaming.ingest import ingest_files


def ingest(
    spark: SparkSession,
    source: str,
    output: str,
    quarantine: str,
    unlabelled: bool,
    utc_offset: float,
) -> None:
    """Parse a tab-separated log into <output>/part=events and quarantine malformed lines."""
    columns = TABLE_SCHEMAS["video_log_test" if unlabelled else "video_log"]
    parsed_df = triage_lines(
        without_carriage_returns(read_lines(spark, source)), columns
    )
    stored_df = write_table(shift_to_local_time(parsed_df, utc_offset), output, PART)
    quarantined_lines(stored_df).write.parquet(quarantine, "append")


def ingest_new(spark: SparkSession, source: str, folder: str) -> None:
    """Incrementally ingest shards added to <source> since the last run into <folder>/table."""
    ingest_files(spark, source, folder).catch_up()


def merge_days(spark: SparkSession, log: str, folder: str) -> None:
    """Merge new days, and days with late-arriving rows, into the stored per-video statistics."""
    days = DailyVideoStats(spark, folder).merge_days(
        parse_events(_read_event_log(spark, log))
    )
    print(f"Merged {len(days)} days: {' '.join(days)}")


def fit_dictionary(spark: SparkSession, log: str, output: str) -> None:
    """Fit the category dictionary shared by training and scoring."""
    CategoryDictionary.fit(
        parse_events(_read_event_log(spark, log)), CATEGORY_COLUMNS, output
    )


def fit_priors(spark: SparkSession, log: str, output: str) -> None:
    """Fit the six category-to-retention lookups, ideally on a log from an earlier period."""
    priors = retention_priors.fit_priors(parse_events(_read_event_log(spark, log)))
    priors.select(*TABLE_SCHEMAS["keep_priors"]).write.parquet(output)


def fit_user_priors(spark: SparkSession, log: str, test: str, output: str) -> None:
    """Cross-fit priors to avoid label leakage, writing <output>/origin=train and origin=test."""
    events = (parse_events(_read_event_log(spark, path)) for path in (log, test))
    priors = retention_priors.cross_fitted_priors(*events, FOLDS, FOLD_SEED)
    priors.write.parquet(output, partitionBy=ORIGIN)


def fit_embeddings(spark: SparkSession, log: str, test: str, output: str) -> None:
    """Fit the user embeddings used for stacking on the combined training and test logs."""
    _write_table(
        build_user_embeddings(
            union_by_name(parse_events(_read_event_log(spark, p)) for p in (log, test))
        ),
        output,
    )


def retention_features(
    spark: SparkSession,
    log: str,
    priors: str,
    output: str,
    dictionary: str | None,
    anchor: date,
) -> None:
    """Build the retention feature table from a training or test log."""
    events = _read_event_log(spark, log)
    priors_df = _read(spark, priors)
    if dictionary:
        codes = CategoryDictionary.load(spark, dictionary)
    else:
        codes = CategoryDictionary.fit(parse_events(events), CATEGORY_COLUMNS)
    _write_table(
        build_viewer_features(events, priors_df, dictionary=codes, anchor=anchor),
        output,
    )
    codes.save(_codes_path(output))


def train(spark: SparkSession, features: str, model: str, max_rounds: int) -> None:
    """Train and save the retention model. Its training sets are stored in <model>/sets."""
    settings = replace(retention.MODEL, max_rounds=max_rounds)
    codes = _codes(spark, features)
    curve = retention.train_model(
        _read(spark, features), model, settings, dictionary=codes
    ).curve
    if codes:
        codes.save(_codes_path(f"{model}/sets"))
    print(f"Validation AUC {curve.best_auc} with {curve.best_round} trees")


def score(spark: SparkSession, features: str, model: str, output: str) -> None:
    """Score a feature table with a saved retention model that uses the same category codes."""
    _write_table(
        SavedModel(spark, model).score(_read(spark, features), _codes(spark, features)),
        output,
    )


def backtest(
    spark: SparkSession,
    source: str,
    priors: str,
    model: str,
    output: str,
    quarantine: str,
) -> None:
    """Score a labelled text log with a saved model, and compute its AUC and accuracy."""
    _write_table(
        backtest_files(spark, source, _read(spark, priors), model, quarantine), output
    )


def grid_search(
    spark: SparkSession, sets: str, model: str, max_rounds: int, grid: Grid
) -> None:
    """Run a hyperparameter grid search on stored training sets, and save the best model."""
    settings = replace(retention.SEARCH_START, max_rounds=max_rounds)
    codes = _codes(spark, sets)
    candidates = retention.search_grid(
        load_stored(spark, sets), model, settings, grid, codes
    )
    grid_report(spark, candidates, grid).show(len(candidates))


def staged_search(spark: SparkSession, sets: str, model: str, max_rounds: int) -> None:
    """Tune one parameter group at a time on stored training sets, and save the best model."""
    settings = replace(retention.SEARCH_START, max_rounds=max_rounds)
    codes = _codes(spark, sets)
    candidates = retention.search_in_stages(
        load_stored(spark, sets), model, settings, dictionary=codes
    )
    stage_report(spark, candidates, retention.STAGES).show(len(candidates))


def stack_models(
    spark: SparkSession,
    features: str,
    test: str,
    embeddings: str,
    output: str,
    models: Sequence[str] | None,
    max_rounds: int,
) -> None:
    """Stack boosted models with a decision tree meta-learner, and write the test submission."""
    tables = [_read(spark, path) for path in (features, test, embeddings)]
    if models:
        stack_saved_models(models, *tables, output)
    else:
        stacked_submission(*tables, output, learners_with_rounds(max_rounds))


def ingest_travel(
    spark: SparkSession,
    source: str,
    tables: str,
    utc_offset: float,
    multiline: Sequence[str],
) -> None:
    """Convert a folder of <table>_train.csv and <table>_test.csv files to Parquet travel tables."""
    table_names = [*TRAVEL_TABLES, "external_features"]
    for name, df in read_csv_tables(spark, source, table_names, multiline).items():
        shift_to_local_time(df, utc_offset).write.parquet(f"{tables}/{name}.parquet")


def propensity_features(
    spark: SparkSession, tables: str, output: str, suffix_store: str | None
) -> None:
    """Build the propensity feature table from a folder of travel tables."""
    table_reader = partial(read_table, spark, tables)
    _write_table(
        build_traveller_features(table_reader, suffix_store=suffix_store), output
    )


def propensity_submit(
    spark: SparkSession,
    features: str,
    output: str,
    score_log: str | None,
    max_rounds: int,
) -> None:
    """Train the five-fold propensity model, and write its scores and the submission."""
    require_unused_path(spark, output)
    settings = replace(propensity.MODEL, max_rounds=max_rounds)
    scores = propensity.cross_validated_scores(_read(spark, features), settings)
    propensity.deliver_scores(
        scores, output, score_log or default_score_log_path(spark)
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="habitscope", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, job: Callable, *paths: str, max_rounds: int = 0
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(name, help=job.__doc__, description=job.__doc__)
        command.set_defaults(job=job)
        for path in paths:
            command.add_argument(path)
        if max_rounds:
            help_text = "most boosting rounds per model (default: %(default)s)"
            command.add_argument(
                "--max-rounds", type=int, default=max_rounds, help=help_text
            )
        return command

    shard_cmd = add_command("shard", shard_text_file, "source", "folder")
    shard_cmd.add_argument(
        "--max-lines", type=int, default=LINES_PER_SHARD, help="lines per file"
    )
    ingest_cmd = add_command("ingest", ingest, "source", "output", "quarantine")
    ingest_cmd.add_argument(
        "--unlabelled", action="store_true", help="the log has no label field"
    )
    add_command("ingest-new", ingest_new, "source", "folder")
    add_command("merge-days", merge_days, "log", "folder")
    add_command("fit-dictionary", fit_dictionary, "log", "output")
    add_command("fit-priors", fit_priors, "log", "output")
    add_command("fit-user-priors", fit_user_priors, "log", "test", "output")
    add_command("fit-embeddings", fit_embeddings, "log", "test", "output")
    retention_cmd = add_command(
        "retention-features", retention_features, "log", "priors", "output"
    )
    retention_cmd.add_argument(
        "--dictionary", help="output of fit-dictionary (default: fit on this log)"
    )
    retention_cmd.add_argument(
        "--anchor",
        type=date.fromisoformat,
        default=ANCHOR_DATE,
        help="the log's last day",
    )

    search_rounds = retention.SEARCH_START.max_rounds
    add_command(
        "train", train, "features", "model", max_rounds=retention.MODEL.max_rounds
    )
    add_command("score", score, "features", "model", "output")
    add_command(
        "backtest", backtest, "source", "priors", "model", "output", "quarantine"
    )
    search_cmd = add_command(
        "grid-search", grid_search, "sets", "model", max_rounds=search_rounds
    )
    search_cmd.add_argument(
        "--grid",
        type=json.loads,
        default=retention.GRID,
        help='as JSON: {"max_depth": [4, 6]}',
    )
    add_command(
        "staged-search", staged_search, "sets", "model", max_rounds=search_rounds
    )
    paths = "features", "test", "embeddings", "output"
    stack_cmd = add_command("stack", stack_models, *paths, max_rounds=search_rounds)
    stack_cmd.add_argument(
        "--models", nargs="+", help="saved models whose settings to stack"
    )

    ingest_travel_cmd = add_command("ingest-travel", ingest_travel, "source", "tables")
    ingest_travel_cmd.add_argument(
        "--multiline",
        nargs="*",
        default=MULTILINE_TABLES,
        help="tables with line breaks in values",
    )
    propensity_cmd = add_command(
        "propensity-features", propensity_features, "tables", "output"
    )
    propensity_cmd.add_argument(
        "--suffix-store", help="folder that keeps the suffix rates for reruns"
    )
    propensity_rounds = propensity.MODEL.max_rounds
    submit_cmd = add_command(
        "propensity-submit",
        propensity_submit,
        "features",
        "output",
        max_rounds=propensity_rounds,
    )
    submit_cmd.add_argument(
        "--score-log", help="folder to which the fold AUCs are appended"
    )
    for command in (ingest_cmd, ingest_travel_cmd):
        command.add_argument(
            "--utc-offset", type=float, default=0, help="users' clock, in hours"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("habitscope").setLevel(logging.INFO)
    job = args.pop("job")
    job(
        SparkSession.getActiveSession() or build_session(f"habitscope {job.__name__}"),
        **args,
    )


def _read(spark: SparkSession, path: str) -> DataFrame:
    return (
        read_csv(spark, path)
        if path.endswith(".csv")
        else replace_nan_with_null(spark.read.parquet(path))
    )


def _read_event_log(spark: SparkSession, path: str) -> DataFrame:
    """Read an event log written by `ingest` or `ingest_new`."""
    df = spark.read.parquet(path)
    return stored_events(df) if PART in df.columns else df


def _codes_path(table_path: str) -> str:
    return f"{table_path.rstrip('/')}.codes"


def _codes(spark: SparkSession, table_path: str) -> CategoryDictionary | None:
    path = _codes_path(table_path)
    return CategoryDictionary.load(spark, path) if exists(spark, path) else None


def _write_table(df: DataFrame, path: str) -> None:
    if path.endswith(".csv"):
        write_csv(df, path)
    else:
        df.write.parquet(path)
