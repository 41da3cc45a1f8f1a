"""Command-line interface: ``python -m prodrome COMMAND ...``, or ``prodrome/__main__.py`` under ``spark-submit``."""

import logging
import time
from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from prodrome import streaming
from prodrome.learning import BaggedLogisticRegression, VotingForest
from prodrome.learning.logistic import MEAN_MARGIN, RULES
from prodrome.operators.loading import validate_exports
from prodrome.plans.backtest import backtest as run_backtest
from prodrome.plans.comparisons import compare_classifiers
from prodrome.plans.dataset import read_dataset, run_dataset
from prodrome.plans.ingest import run_ingest
from prodrome.plans.joint_search import FEATURE_COUNTS, run_joint_search
from prodrome.plans.refresh import run_refresh
from prodrome.plans.repair import repair_in_place, run_repair
from prodrome.plans.scoring import run_scoring
from prodrome.plans.study import DEFAULT_STUDY, StudySettings, run_study
from prodrome.plans.training import run_training
from prodrome.queries.catalog import QUERIES
from prodrome.session import with_recommended_settings
from prodrome.settings import (
    DAY_MS,
    DEFAULT_GAP_MS,
    DEFAULT_SEED,
    DEFAULT_THRESHOLD,
    HEART_FAILURE,
    Target,
)
from prodrome.sources.exports import CandidateList, ExportFormat, read_exports
from prodrome.sources.layouts import export_names
from prodrome.streaming.onsets import DEFAULT_SALTS

logger = logging.getLogger("prodrome")

_MAX_DISPLAY_ROWS = 100

CommandOutput = dict[str, DataFrame]


def _build_target(args: Namespace) -> Target:
    return Target(
        args.target_code,
        DEFAULT_GAP_MS if args.gap_days is None else int(args.gap_days * DAY_MS),
    )


def _build_candidate_list(args: Namespace) -> CandidateList | None:
    return CandidateList(*args.candidates) if args.candidates else None


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def _build_landing(spark: SparkSession, args: Namespace) -> streaming.Landing:
    return streaming.Landing(
        spark, args.data_dir, args.format, poll_interval=args.poll_interval
    )


def study(spark: SparkSession, args: Namespace) -> CommandOutput:
    """Tune a logistic model and a random forest on a data directory, and report evaluation metrics."""
    settings = StudySettings(
        target=_build_target(args),
        outpatient=args.outpatient,
        bagging=args.bagging,
        test_fraction=args.test_fraction,
        disjoint_controls=args.disjoint_controls,
        penalties=tuple(args.penalties),
        bag_counts=tuple(args.bag_counts),
        tree_counts=tuple(args.tree_counts),
        folds=args.folds,
        seed=args.seed,
        candidates=_build_candidate_list(args),
    )
    if args.repair:
        repair_in_place(spark, args.data_dir, args.outpatient)
    report = run_study(
        spark,
        args.data_dir,
        args.output_dir,
        settings,
        args.format,
        args.broken_exports,
    )
    return {name: df.orderBy(df.columns[:3]) for name, df in report.items()}


def repair(spark: SparkSession, args: Namespace) -> CommandOutput:
    """Reassemble encounter records that are split across multiple lines."""
    run_repair(spark, args.broken_exports, args.output_dir)
    return {}


def repair_folder(spark: SparkSession, args: Namespace) -> CommandOutput:
    """Repair the encounter exports of a CSV data directory in place, for all batch jobs that read it."""
    repair_in_place(spark, args.data_dir, args.outpatient)
    return {}


def ingest(spark: SparkSession, args: Namespace) -> CommandOutput:
    """Load the exports into typed event tables and quarantine invalid rows."""
    return {
        "written": run_ingest(
            spark, args.data_dir, args.output_dir, args.outpatient, args.format
        ).account()
    }


def dataset(spark: SparkSession, args: Namespace) -> CommandOutput:
    """Write one label and one sparse feature vector per patient."""
    paths = args.data_dir, args.output_dir
    result = run_dataset(
        spark,
        *paths,
        _build_target(args),
        args.outpatient,
        args.format,
        _build_candidate_list(args),
    )
    return {"preview": result.preview()}


def train_logistic(spark: SparkSession, args: Namespace) -> CommandOutput:
    """Train a bagged logistic model on a saved dataset."""
    estimator = BaggedLogisticRegression(
        numBags=args.bags if args.bagging else 1,
        bootstrap=args.bagging,
        regParam=args.penalty,
        maxIter=args.iterations,
        seed=args.seed,
    )
    weights_df = run_training(
        read_dataset(spark, args.dataset_dir), estimator, args.model_path
    ).table
    return {"weights": weights_df.groupBy("bag_id").count().orderBy("bag_id")}


def train_forest(spark: SparkSession, args: Namespace) -> CommandOutput:
    """Train a hard-voting random forest on a saved dataset."""
    estimator = VotingForest(
        numTrees=args.trees, featureSubsetStrategy=args.feature_subset, seed=args.seed
    )
    nodes_df = run_training(
        read_dataset(spark, args.dataset_dir), estimator, args.model_path
    ).table
    return {"nodes": nodes_df.groupBy("tree_id").count().orderBy("tree_id")}


def compare(spark: SparkSession, args: Namespace) -> CommandOutput:
    """Compare gradient descent and two random forests, without hyperparameter tuning."""
    return compare_classifiers(spark.read.parquet(args.vectors), seed=args.seed)


def search(spark: SparkSession, args: Namespace) -> CommandOutput:
    """Tune the number of features together with the penalty and the number of trees."""
    grids = args.feature_counts, args.penalties, args.bag_counts, args.tree_counts
    return run_joint_search(
        spark.read.parquet(args.vectors), *grids, args.folds, args.seed
    ).report


def backtest(spark: SparkSession, args: Namespace) -> CommandOutput:
    """Train on the early deliveries of a Parquet data directory, and test against the later ones."""
    exports = validate_exports(
        read_exports(
            spark, args.data_dir, export_names(args.outpatient), ExportFormat.PARQUET
        )
    )
    return run_backtest(exports, args.past_ends, _build_target(args))


def score(spark: SparkSession, args: Namespace) -> CommandOutput:
    """Score every patient in a data directory with a saved model."""
    paths = args.data_dir, args.model_path, args.output_dir
    scores_df = run_scoring(
        spark,
        *paths,
        args.rule,
        args.threshold,
        _build_target(args),
        args.outpatient,
        args.format,
    )
    return {"patients": scores_df.groupBy("prediction").count().orderBy("prediction")}


def refresh(spark: SparkSession, args: Namespace) -> CommandOutput:
    """Merge new deliveries from a Parquet data directory into a feature table."""
    run_refresh(
        spark,
        args.data_dir,
        args.output_dir,
        args.received_before,
        _build_target(args),
        args.outpatient,
    )
    return {}


def stream_events(spark: SparkSession, args: Namespace) -> CommandOutput:
    """Append incoming lab results, medication fills and vital signs to one event table."""
    streaming.append_events(_build_landing(spark, args), args.output_dir)
    return {}


def stream_onsets(spark: SparkSession, args: Namespace) -> CommandOutput:
    """Incrementally update a table of disease onsets."""
    streaming.maintain_onsets(
        _build_landing(spark, args),
        args.output_dir,
        args.target_code,
        args.outpatient,
        args.salts,
    )
    return {}


def stream_lab_means(spark: SparkSession, args: Namespace) -> CommandOutput:
    """Incrementally update the mean per patient and lab test."""
    streaming.maintain_lab_means(_build_landing(spark, args), args.output_dir)
    return {}


def stream_heart_codes(spark: SparkSession, args: Namespace) -> CommandOutput:
    """Incrementally update the monthly counts of heart-related diagnosis codes."""
    streaming.maintain_monthly_heart_codes(
        _build_landing(spark, args), args.output_dir, args.outpatient
    )
    return {}


def stream_risks(spark: SparkSession, args: Namespace) -> CommandOutput:
    """Incrementally update each patient's risk score using a saved ensemble."""
    streaming.maintain_risks(
        _build_landing(spark, args),
        args.model_path,
        args.output_dir,
        _build_target(args),
        args.outpatient,
        args.threshold,
    )
    return {}


def query(spark: SparkSession, args: Namespace) -> CommandOutput:
    """Run a predefined query on a Parquet data directory, and show or write the result."""
    result_df = QUERIES[args.name](spark, args.data_dir)
    if not args.output:
        return {args.name: result_df}
    result_df.write.parquet(args.output)
    return {}


_ARGUMENTS = {
    "name": {"choices": QUERIES, "metavar": "name", "help": "one of: %(choices)s"},
    "data_dir": {"help": "folder that holds the exports"},
    "output_dir": {"help": "folder of the job's results; name the same one to resume"},
    "dataset_dir": {"help": "output folder of the dataset or study command"},
    "model_path": {"help": "Parquet table of the model"},
    "vectors": {"help": "Parquet table of patient_id, label and features"},
    "broken_exports": {
        "help": "text file, folder of them, or Parquet table of their lines"
    },
    "past_ends": {
        "type": _instant,
        "help": "first time of delivery that the model may not see; UTC by default",
    },
    "--repair": {
        "action": "store_true",
        "help": "first repair the folder's own encounter exports in place",
    },
    "--candidates": {
        "nargs": 2,
        "metavar": ("TABLE", "LIST"),
        "help": "keep only the features of this list",
    },
    "--feature-counts": {
        "type": int,
        "nargs": "+",
        "default": FEATURE_COUNTS,
        "help": "feature counts to try",
    },
    "--broken-exports": {"help": "further encounter exports to repair and include"},
    "--format": {
        "type": ExportFormat,
        "default": "csv",
        "help": ", ".join(fmt.value for fmt in ExportFormat),
    },
    "--outpatient": {
        "action": BooleanOptionalAction,
        "default": True,
        "help": "include outpatient visits",
    },
    "--target-code": {
        "default": HEART_FAILURE,
        "help": "exact text of the diagnosis to predict",
    },
    "--gap-days": {
        "type": float,
        "help": "how long before onset a history ends; about 17 days if not given",
    },
    "--bagging": {
        "action": BooleanOptionalAction,
        "default": True,
        "help": "fit to bootstrap samples",
    },
    "--test-fraction": {
        "type": float,
        "default": DEFAULT_STUDY.test_fraction,
        "help": "share of cases to hold out",
    },
    "--disjoint-controls": {
        "action": "store_true",
        "help": "keep training controls out of the test set",
    },
    "--penalties": {
        "type": float,
        "nargs": "+",
        "default": DEFAULT_STUDY.penalties,
        "help": "L2 penalties to try",
    },
    "--bag-counts": {
        "type": int,
        "nargs": "+",
        "default": DEFAULT_STUDY.bag_counts,
        "help": "bag counts to try",
    },
    "--tree-counts": {
        "type": int,
        "nargs": "+",
        "default": DEFAULT_STUDY.tree_counts,
        "help": "tree counts to try",
    },
    "--folds": {
        "type": int,
        "default": DEFAULT_STUDY.folds,
        "help": "folds of the cross-validation",
    },
    "--seed": {
        "type": int,
        "default": DEFAULT_SEED,
        "help": "seed of all random draws",
    },
    "--bags": {
        "type": int,
        "default": BaggedLogisticRegression.defaults["numBags"],
        "help": "number of models",
    },
    "--penalty": {
        "type": float,
        "default": BaggedLogisticRegression.defaults["regParam"],
        "help": "L2 penalty",
    },
    "--iterations": {
        "type": int,
        "default": BaggedLogisticRegression.defaults["maxIter"],
        "help": "limit per model",
    },
    "--trees": {"type": int, "default": 9, "help": "number of trees"},
    "--feature-subset": {
        "default": "auto",
        "help": VotingForest.featureSubsetStrategy.doc,
    },
    "--rule": {
        "choices": RULES,
        "default": MEAN_MARGIN,
        "help": "how an ensemble's bags are combined",
    },
    "--threshold": {
        "type": float,
        "default": DEFAULT_THRESHOLD,
        "help": "predict 1 above this probability",
    },
    "--received-before": {
        "type": _instant,
        "help": "leave later deliveries for another run; ISO time, UTC by default",
    },
    "--poll-interval": {
        "help": "keep running and look for files this often, such as '10 minutes'"
    },
    "--salts": {
        "type": int,
        "default": DEFAULT_SALTS,
        "help": "ways to split the visits of one encounter id",
    },
    "--output": {"help": "write the whole result to this new Parquet table"},
}

_COHORT_OPTIONS = "--outpatient --target-code --gap-days"
_TUNING_OPTIONS = "--test-fraction --disjoint-controls --bagging --penalties --bag-counts --tree-counts --folds --seed"
_COMMANDS: dict[Callable[[SparkSession, Namespace], CommandOutput], str] = {
    study: f"data_dir output_dir --format --repair --broken-exports --candidates {_COHORT_OPTIONS} {_TUNING_OPTIONS}",
    repair: "broken_exports output_dir",
    repair_folder: "data_dir --outpatient",
    ingest: "data_dir output_dir --format --outpatient",
    dataset: f"data_dir output_dir --format --candidates {_COHORT_OPTIONS}",
    train_logistic: "dataset_dir model_path --bagging --bags --penalty --iterations --seed",
    train_forest: "dataset_dir model_path --trees --feature-subset --seed",
    compare: "vectors --seed",
    search: "vectors --feature-counts --penalties --bag-counts --tree-counts --folds --seed",
    backtest: f"data_dir past_ends {_COHORT_OPTIONS}",
    score: f"data_dir model_path output_dir --format --rule --threshold {_COHORT_OPTIONS}",
    refresh: f"data_dir output_dir --received-before {_COHORT_OPTIONS}",
    stream_events: "data_dir output_dir --format --poll-interval",
    stream_onsets: "data_dir output_dir --format --poll-interval --outpatient --target-code --salts",
    stream_lab_means: "data_dir output_dir --format --poll-interval",
    stream_heart_codes: "data_dir output_dir --format --poll-interval --outpatient",
    stream_risks: f"data_dir model_path output_dir --format --poll-interval --threshold {_COHORT_OPTIONS}",
    query: "name data_dir --output",
}


def parse_arguments(argv: Sequence[str] | None = None) -> Namespace:
    parser = ArgumentParser(
        "prodrome", description="Predict disease onset from health-record exports."
    )
    subparsers = parser.add_subparsers(metavar="command", required=True)
    for command, arguments in _COMMANDS.items():
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(run=command)
        for argument in arguments.split():
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    subparsers.choices["study"].set_defaults(outpatient=DEFAULT_STUDY.outpatient)
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    start_time = time.monotonic()
    builder = SparkSession.builder.appName("prodrome").config(
        "spark.cleaner.referenceTracking.cleanCheckpoints", True
    )
    spark = spark or with_recommended_settings(builder.getOrCreate())
    for title, df in args.run(spark, args).items():
        print(title)
        df.show(_MAX_DISPLAY_ROWS, truncate=60)
    logger.info("Finished in %.1f s", time.monotonic() - start_time)
