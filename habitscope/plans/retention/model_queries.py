"""Split, training, scoring and tuning queries on the video log. Each reads a directory of tables.

Queries write artifacts to `output`, which defaults to a new directory under `spark.checkpoint.dir`.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.ml import Estimator
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from habitscope.functions.columns import passthrough_columns
from habitscope.learning import metrics, splits, tuning
from habitscope.learning.boosting import mean_of_known
from habitscope.learning.ensembles import fit_fold_models, fold_predictions
from habitscope.learning.matrix import (
    feature_names,
    mean_assembler,
    to_vectors,
    training_matrix,
)
from habitscope.learning.splits import FOLD, SPLIT
from habitscope.operators.combine import (
    ORIGIN,
    TEST,
    TRAIN,
    split_train_test,
    union_train_test,
)
from habitscope.operators.encoding import CategoryDictionary
from habitscope.operators.joins import LookupTable, left_join_all
from habitscope.plans.retention import backtest, priors, stacking, tastes, training
from habitscope.plans.retention.events import (
    LABEL,
    PLAY_TIME,
    TIME,
    USER,
    is_labelled,
    labelled_users,
    read_events,
    summarize_users,
)
from habitscope.plans.retention.feature_queries import (
    retention_features,
    retention_test_features,
)
from habitscope.plans.retention.features import (
    get_feature_names_by_block,
    build_viewer_features,
)
from habitscope.plans.retention.saved_model import SavedModel
from habitscope.plans.retention.users import users_with_embeddings
from habitscope.plans.retention.viewers import ENCODED_COLUMNS
from habitscope.session import compute_once, run_concurrently
from habitscope.sources.reports import (
    append_to_score_log,
    default_score_log_path,
    create_report_df,
)
from habitscope.sources.schemas import TABLE_SCHEMAS
from habitscope.sources.tables import read_table
from habitscope.storage import materialize, new_shared_path, write_table

FOLDS = 5
FOLD_SEED = 2017
MODEL_ROUNDS = training.MODEL.max_rounds
SEARCH_ROUNDS = training.SEARCH_START.max_rounds


def fit_retention_priors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit the six retention prior lookups and write them with the keep_priors schema."""
    priors_df = materialize(priors.fit_priors(read_events(spark, data_dir)))
    priors_df.select(*TABLE_SCHEMAS["keep_priors"]).write.parquet(
        output or new_shared_path(spark, "priors")
    )
    return priors_df


def out_of_fold_priors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold priors for training users and fold-averaged priors for test users."""
    test_events = read_events(spark, data_dir, "video_log_test")
    return priors.cross_fitted_priors(
        read_events(spark, data_dir), test_events, FOLDS, FOLD_SEED
    )


def cross_fitted_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build training and test features using `out_of_fold_priors` instead of supplied priors."""
    dictionary = _codes(spark, data_dir)
    user_priors = materialize(out_of_fold_priors(spark, data_dir))
    train, test = (
        build_viewer_features(
            read_table(spark, data_dir, table_name),
            user_priors.filter(col(ORIGIN) == origin),
            dictionary=dictionary,
        )
        for origin, table_name in ((TRAIN, "video_log"), (TEST, "video_log_test"))
    )
    return union_train_test(train, test)


def fit_user_embeddings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit per-user class, creator and tag embeddings and write them in user_embeddings format."""
    logs = (
        read_events(spark, data_dir, name) for name in ("video_log", "video_log_test")
    )
    embeddings = tastes.build_user_embeddings(union_train_test(*logs))
    return write_table(embeddings, output or new_shared_path(spark, "user-embeddings"))


def holdout_split(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split the labelled users 80/20 and write both sets. A rerun loads them from `output`."""
    split_df = splits.load_or_create_holdout(
        spark,
        output or new_shared_path(spark, "holdout"),
        lambda: labelled_users(read_events(spark, data_dir)),
        USER,
        training.HOLDOUT_SEED,
    )
    return split_df.select(USER, SPLIT, LABEL)


def assign_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each labelled user a hash-based, a contiguous and a stratified fold."""
    users = materialize(labelled_users(read_events(spark, data_dir)))
    users = users.withColumn(
        "shuffled_fold", splits.assign_hash_fold(USER, FOLDS, FOLD_SEED)
    )
    users = materialize(
        splits.with_contiguous_folds(users, USER, FOLDS, "contiguous_fold")
    )
    return splits.with_stratified_folds(
        users,
        USER,
        LABEL,
        training.SEARCH_FOLDS,
        training.HOLDOUT_SEED,
        "stratified_fold",
    )


def stack_users_with_embeddings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write training and test users with embeddings as separate tables and return their union."""
    output = output or new_shared_path(spark, "users")
    tables = zip(
        (TRAIN, TEST),
        split_train_test(_read_users_with_embeddings(spark, data_dir), LABEL),
    )
    written_dfs = run_concurrently(
        spark, lambda item: write_table(item[1], f"{output}/{item[0]}"), tables
    )
    return union_train_test(*written_dfs)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact AUC of three baseline per-user scores."""
    users = summarize_users(read_events(spark, data_dir))
    users = left_join_all(
        users, [read_table(spark, data_dir, "user_embeddings")], [USER]
    )
    scores = passthrough_columns(["event_count", "last_event_time", "class_emb_0"])
    return metrics.compute_exact_auc(users, scores, LABEL)


def approx_event_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate AUC of four raw fields against the event-level label."""
    scores = passthrough_columns([PLAY_TIME, "video_duration", "upload_time", TIME])
    return metrics.compute_approx_auc(read_events(spark, data_dir), scores, LABEL)


def fold_score_report(
    spark: SparkSession, data_dir: str, score_log: str | None = None
) -> DataFrame:
    """Compute and log per-fold AUC and accuracy, using each user's first-day prior as a baseline."""
    users = summarize_users(read_events(spark, data_dir)).filter(is_labelled())
    users = users.withColumn(FOLD, splits.assign_hash_fold(USER, FOLDS, FOLD_SEED))
    prior_lookup = LookupTable.of(read_table(spark, data_dir, "keep_priors"))
    scored_df = priors.with_prior(users, prior_lookup, "action_day", "score")
    report = metrics.evaluate_folds(scored_df, "score", LABEL)
    return append_to_score_log(
        report, score_log or default_score_log_path(spark), "first_day_prior"
    )


def feature_label_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between each retention feature and the label."""
    users = retention_features(spark, data_dir).filter(is_labelled())
    return metrics.label_correlations(users, feature_names(users, USER, LABEL), LABEL)


def feature_bin_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the retention rate for each feature's quartile bins and missing values."""
    users = materialize(retention_features(spark, data_dir).filter(is_labelled()))
    return metrics.label_rates_by_bin(users, feature_names(users, USER, LABEL), LABEL)


def retention_train_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_rounds: int = MODEL_ROUNDS,
) -> DataFrame:
    """Train and save the retention model, and score every labelled user with it."""
    model = _ModelRunTables(spark, data_dir, output).train(max_rounds)
    _, validation = splits.get_train_validation_sets(model.scores)
    auc = metrics.evaluate_scores(validation, "score", LABEL).first().auc
    return model.scores.withColumns(
        {
            "best_round": lit(model.curve.best_round),
            "validation_auc": lit(auc).cast("double"),
        }
    )


def feature_importance(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_rounds: int = MODEL_ROUNDS,
) -> DataFrame:
    """Train the retention model and rank the features by split count."""
    model = _ModelRunTables(spark, data_dir, output).train(max_rounds)
    rows = [(*entry, rank) for rank, entry in enumerate(model.importance.items(), 1)]
    schema = {
        "feature_name": "string",
        "importance": "bigint",
        "importance_rank": "int",
    }
    return create_report_df(spark, rows, schema)


def retention_score_test_users(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_rounds: int = MODEL_ROUNDS,
) -> DataFrame:
    """Train and save the model with its category dictionary, then reload it to score test users."""
    run = _ModelRunTables(spark, data_dir, output)
    run.beside_test_features(lambda: run.train(max_rounds))
    return SavedModel(spark, run.output).score(run.test_features(), run.codes)


def backtest_log_delivery(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_rounds: int = MODEL_ROUNDS,
) -> DataFrame:
    """Train and save the model, then backtest it on the users in a later batch of raw log lines."""
    run = _ModelRunTables(spark, data_dir, output)
    run.train(max_rounds)
    lines, priors_df = (
        read_table(spark, data_dir, name) for name in ("video_log_lines", "keep_priors")
    )
    return backtest.backtest_lines(
        lines, priors_df, run.output, f"{run.output}/quarantine"
    )


def cv_learning_curve(
    spark: SparkSession, data_dir: str, max_rounds: int = SEARCH_ROUNDS
) -> DataFrame:
    """Report three-fold AUC per boosting round, stopping after ten rounds without improvement."""
    params = replace(training.SEARCH_START, max_rounds=max_rounds)
    curve = training.learning_curve(_ModelRunTables(spark, data_dir).sets(), params)
    rows = [
        (round_no, *aucs, mean_of_known(aucs), round_no == curve.best_round)
        for round_no, aucs in enumerate(curve.aucs, 1)
    ]
    fold_fields = {f"auc_{fold}": "double" for fold in range(training.SEARCH_FOLDS)}
    schema = {
        "round_no": "int",
        **fold_fields,
        "mean_auc": "double",
        "is_best": "boolean",
    }
    return create_report_df(spark, rows, schema)


def retention_grid_search(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_rounds: int = SEARCH_ROUNDS,
) -> DataFrame:
    """Report three-fold accuracy by depth and learning rate. Refit and save the best model."""
    candidates = _ModelRunTables(spark, data_dir, output).search_grid(max_rounds)
    return tuning.grid_report(spark, candidates, training.GRID)


def retention_staged_search(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_rounds: int = SEARCH_ROUNDS,
) -> DataFrame:
    """Report three-fold AUC per candidate in four tuning stages. Refit and save the final best."""
    candidates = _ModelRunTables(spark, data_dir, output).search_in_stages(max_rounds)
    return tuning.stage_report(spark, candidates, training.STAGES)


def select_feature_blocks(
    spark: SparkSession, data_dir: str, classifier: Estimator | None = None
) -> DataFrame:
    """Run forward selection over the feature blocks, keeping those that improve holdout AUC."""
    training_sets = _ModelRunTables(spark, data_dir).sets()
    blocks = get_feature_names_by_block(read_table(spark, data_dir, "video_log"))
    steps = tuning.select_blocks(
        training.holdout_matrix(training_sets),
        blocks,
        classifier or _build_random_forest(),
    )
    rows = [
        (n, step.block, step.auc, step.kept, step.best_auc)
        for n, step in enumerate(steps, 1)
    ]
    schema = {
        "step_no": "int",
        "block_name": "string",
        "auc": "double",
        "kept": "boolean",
        "best_auc": "double",
    }
    return create_report_df(spark, rows, schema)


def out_of_fold_predict(
    spark: SparkSession,
    data_dir: str,
    classifier: Estimator | None = None,
    folds: int = FOLDS,
) -> DataFrame:
    """Score training users out of fold, and test users with every fold's model."""
    train, test = split_train_test(
        materialize(_read_users_with_embeddings(spark, data_dir)), LABEL
    )
    train = train.filter(is_labelled())
    assembler = mean_assembler(train, feature_names(train, USER, LABEL))
    users = union_train_test(splits.with_contiguous_folds(train, USER, folds), test)
    vectors = to_vectors(users, ORIGIN, USER, LABEL, FOLD, assemble=assembler)
    matrix = training_matrix(vectors, USER, LABEL)
    (models,) = fit_fold_models(matrix, [classifier or _build_random_forest()], folds)
    return fold_predictions(matrix, models).select(
        ORIGIN, USER, FOLD, LABEL, "score", "blended"
    )


def retention_stacked_submission(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_rounds: int = SEARCH_ROUNDS,
) -> DataFrame:
    """Stack three boosted models with a decision tree meta-learner and write the test submission."""
    inputs = _ModelRunTables(spark, data_dir, output).stacking_inputs()
    return stacking.stacked_submission(
        *inputs, stacking.learners_with_rounds(max_rounds)
    )


def retention_stack_saved_models(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_rounds: int = MODEL_ROUNDS,
) -> DataFrame:
    """Save a default and two tuned models, then stack learners with their saved hyperparameters."""
    run = _ModelRunTables(spark, data_dir, output)
    search_rounds = min(max_rounds, SEARCH_ROUNDS)
    jobs_by_path = {
        run.output: lambda: run.train(max_rounds),
        run.grid_model: lambda: run.search_grid(search_rounds),
        run.staged_model: lambda: run.search_in_stages(search_rounds),
    }
    run.beside_test_features(*jobs_by_path.values())
    return stacking.stack_saved_models(list(jobs_by_path), *run.stacking_inputs())


class _ModelRunTables:
    """Tables shared by a query's model jobs. Derived ones are written to `output` on first use."""

    def __init__(
        self, spark: SparkSession, data_dir: str, output: str | None = None
    ) -> None:
        self.spark = spark
        self.output = output or new_shared_path(spark, "retention-model")
        self.grid_model, self.staged_model = (
            f"{self.output}/grid",
            f"{self.output}/staged",
        )
        self.codes = _codes(spark, data_dir)

        def write_features(query, name: str) -> DataFrame:
            return write_table(
                query(spark, data_dir, self.codes), f"{self.output}/{name}"
            )

        self.features = compute_once(
            lambda: write_features(retention_features, "train_features")
        )
        self.test_features = compute_once(
            lambda: write_features(retention_test_features, "test_features")
        )
        self.embeddings = compute_once(
            lambda: read_table(spark, data_dir, "user_embeddings")
        )
        self.sets = compute_once(
            lambda: training.training_sets(self.features(), f"{self.output}/sets")
        )

    def beside_test_features(self, *jobs: Callable[[], object]) -> None:
        """Run the jobs and write the test features concurrently to make use of idle cores."""
        run_concurrently(self.spark, lambda job: job(), [*jobs, self.test_features])

    def train(self, max_rounds: int) -> training.TrainedModel:
        params = replace(training.MODEL, max_rounds=max_rounds)
        early_stopping_rounds = training.MODEL_PATIENCE
        return training.fit_and_save(
            self.sets(), self.output, params, early_stopping_rounds, self.codes
        )

    def search_grid(self, max_rounds: int) -> list[tuning.GridCandidate]:
        base_params = replace(training.SEARCH_START, max_rounds=max_rounds)
        return training.search_grid(
            self.sets(), self.grid_model, base_params, dictionary=self.codes
        )

    def search_in_stages(self, max_rounds: int) -> list[tuning.StageCandidate]:
        base_params = replace(training.SEARCH_START, max_rounds=max_rounds)
        path = self.staged_model
        return training.search_in_stages(
            self.sets(), path, base_params, dictionary=self.codes
        )

    def stacking_inputs(self) -> tuple[DataFrame, DataFrame, DataFrame, str]:
        self.beside_test_features(self.features)
        return (
            self.features(),
            self.test_features(),
            self.embeddings(),
            f"{self.output}/submission",
        )


def _read_users_with_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return users_with_embeddings(
        read_events(spark, data_dir),
        read_table(spark, data_dir, "video_log_test"),
        read_table(spark, data_dir, "user_embeddings"),
    )


def _codes(spark: SparkSession, data_dir: str) -> CategoryDictionary:
    return CategoryDictionary.fit(read_events(spark, data_dir), ENCODED_COLUMNS)


def _build_random_forest() -> Estimator:
    """Build the default classifier, which needs no tuning and only one data pass per tree level."""
    return RandomForestClassifier(
        numTrees=30, maxDepth=4, minInstancesPerNode=10, seed=FOLD_SEED
    )
