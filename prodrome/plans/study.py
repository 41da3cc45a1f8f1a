"""The main job: load the exports, tune a logistic model and a forest, and report their evaluation metrics.

Stages written to the output folder, in order:

``repaired``, ``repaired_index``             the repaired exports in shared files, if malformed ones were given
``screened/<export>``                        the validated rows of each export
``quarantine``, one table per event source   the rejected rows and the typed events
``features``, ``dictionary``, ``dataset``    the pre-cutoff features, in long format and as labelled vectors
``split``                                    each patient's ``label``, ``in_train`` and ``in_test``
``models/<name>``                            the ``search`` results, refitted ``model`` and ``confusion`` counts
``report/<name>``                            the tables that ``run_study`` returns
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prodrome.concurrency import map_concurrently, run_concurrently
from prodrome.learning import Search, TrainingSet, evaluate
from prodrome.operators import features, loading, metrics, overview, sampling
from prodrome.operators.repair import is_outpatient_file, parse_and_validate_records
from prodrome.operators.summaries import fill_missing_groups
from prodrome.plans.dataset import Dataset, store_dataset
from prodrome.plans.ingest import IngestResult, ingest
from prodrome.plans.repair import read_repaired, repair
from prodrome.plans.training import (
    BAG_COUNTS,
    PENALTIES,
    TREE_COUNTS,
    tune_forest,
    tune_logistic,
)
from prodrome.settings import DEFAULT_SEED, DEFAULT_TARGET, Target
from prodrome.sources.exports import CandidateList, ExportFormat, read_exports
from prodrome.sources.job_folder import JobFolder
from prodrome.sources.layouts import export_names
from prodrome.sources.text_exports import read_lines

_CONFUSION_SCHEMA = "model string, subset string, chosen double, tn bigint, fp bigint, fn bigint, tp bigint"

Report = dict[str, DataFrame]


@dataclass(frozen=True)
class StudySettings:
    """Study configuration: the prediction target, included visits and features, sampling and hyperparameter grids."""

    target: Target = DEFAULT_TARGET
    outpatient: bool = False
    bagging: bool = True
    test_fraction: float = sampling.TEST_FRACTION
    disjoint_controls: bool = False
    penalties: tuple[float, ...] = PENALTIES
    bag_counts: tuple[int, ...] = BAG_COUNTS
    tree_counts: tuple[int, ...] = TREE_COUNTS
    folds: int = sampling.DEFAULT_FOLDS
    seed: int = DEFAULT_SEED
    candidates: CandidateList | None = None


DEFAULT_STUDY = StudySettings()


def run_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    settings: StudySettings = DEFAULT_STUDY,
    stored_as: ExportFormat = ExportFormat.CSV,
    broken_exports: str | None = None,
) -> Report:
    """Run a study on a data folder, repairing and including ``broken_exports`` if given.

    Returns the report tables by name: ``quality`` (confusion counts, accuracy and AUROC per
    model and subset; empty if the training set lacks a class), ``roc_points``, ``row_counts``,
    ``subset_sizes``, ``overview``, ``heart_codes``, ``preview`` and, for a candidate list,
    ``feature_sources``. ``settings.outpatient`` also applies to ``broken_exports``.
    """
    names = export_names(settings.outpatient)
    input_paths = stored_as.paths(data_dir, names) + (
        [broken_exports] if broken_exports else []
    )
    input_paths += [settings.candidates.path] if settings.candidates else []
    exports = loading.validate_exports(read_exports(spark, data_dir, names, stored_as))
    folder = JobFolder(spark, output_dir, input_paths, (stored_as, settings))
    if broken_exports:
        repair(folder, read_lines(spark, broken_exports), packed=True)
        records = read_repaired(folder, packed=True).where(
            F.lit(settings.outpatient) | ~is_outpatient_file()
        )
        exports[loading.REPAIRED] = parse_and_validate_records(records)
    return _run_study_stages(folder, ingest(folder, exports), settings)


def run_list_studies(
    spark: SparkSession,
    data_dir: str,
    candidates_path: str,
    output_dir: str,
    settings: StudySettings = DEFAULT_STUDY,
    stored_as: ExportFormat = ExportFormat.CSV,
) -> dict[str, Report]:
    """Load and aggregate the exports once, then run one study per candidate list under ``lists/<number>``."""
    names = export_names(settings.outpatient)
    folder = JobFolder(
        spark,
        output_dir,
        [*stored_as.paths(data_dir, names), candidates_path],
        (stored_as, settings),
    )
    ingested = ingest(
        folder,
        loading.validate_exports(read_exports(spark, data_dir, names, stored_as)),
    )
    event_log = loading.EventLog.of(ingested.events())
    all_features = folder.table(
        "features", partial(features.history_features, event_log, settings.target)
    )
    studies = {}
    for list_index, candidates in enumerate(
        CandidateList.all_in(spark, candidates_path)
    ):
        list_folder = JobFolder(
            spark, folder.path(f"lists/{list_index}"), settings=candidates
        )
        list_settings = replace(settings, candidates=candidates)
        studies[candidates.name] = partial(
            _run_study_stages, list_folder, ingested, list_settings, all_features
        )
    return run_concurrently(spark, studies)


def _run_study_stages(
    folder: JobFolder,
    ingested: IngestResult,
    settings: StudySettings,
    all_features: DataFrame | None = None,
) -> Report:
    get_event_log = partial(loading.EventLog.of, ingested.events())
    dataset = store_dataset(
        folder, get_event_log, settings.target, settings.candidates, all_features
    )
    split = sampling.case_control_split(
        dataset.patients,
        settings.test_fraction,
        settings.seed,
        settings.disjoint_controls,
        stored=True,
    )
    results = run_concurrently(
        folder.spark,
        {
            "split": partial(folder.table, "split", partial(split.drop, "features")),
            "data": partial(_write_data_report, folder, ingested, dataset, split),
            "models": partial(_write_model_report, folder, dataset, split, settings),
        },
    )
    if settings.candidates:
        results["data"] |= _write_report(
            folder, feature_sources=partial(features.source_profile, dataset.features)
        )
    return results["data"] | results["models"]


def _write_report(folder: JobFolder, **builders: Callable[[], DataFrame]) -> Report:
    stages = {
        name: partial(folder.table, f"report/{name}", build)
        for name, build in builders.items()
    }
    return run_concurrently(folder.spark, stages)


def _write_data_report(
    folder: JobFolder, ingested: IngestResult, dataset: Dataset, split: DataFrame
) -> Report:
    events = ingested.events()

    def compute_row_counts() -> DataFrame:
        loaded_counts = ingested.account().select(
            "event_source", "rejected", "loaded_rows"
        )
        retained_counts = dataset.features.groupBy("event_source").agg(
            F.sum("events").alias("kept_rows")
        )
        return loaded_counts.join(retained_counts, "event_source", "left").fillna(0)

    return _write_report(
        folder,
        row_counts=compute_row_counts,
        overview=partial(overview.heart_overview, events),
        heart_codes=partial(overview.heart_codes, events),
        preview=dataset.preview,
        subset_sizes=partial(sampling.subset_sizes, split),
    )


def _write_model_report(
    folder: JobFolder, dataset: Dataset, split: DataFrame, settings: StudySettings
) -> Report:
    model_names = ["bagged_logistic" if settings.bagging else "logistic", "forest"]
    all_finished = all(folder.has(f"models/{name}") for name in model_names)
    training = None if all_finished else TrainingSet.of(split.where("in_train"))

    def tune_and_save(name: str, path: str) -> None:
        if name == "forest":
            search = tune_forest(
                training, settings.tree_counts, settings.folds, settings.seed
            )
        else:
            search = tune_logistic(
                training,
                settings.penalties,
                settings.bag_counts,
                settings.bagging,
                settings.folds,
                settings.seed,
            )
        _write_model(path, name, search, dataset, split)

    def get_confusion_counts(name: str) -> DataFrame:
        stage_path = folder.stage(f"models/{name}", partial(tune_and_save, name))
        return folder.spark.read.schema(_CONFUSION_SCHEMA).parquet(
            f"{stage_path}/confusion"
        )

    counts = reduce(
        DataFrame.unionByName,
        map_concurrently(folder.spark, get_confusion_counts, model_names),
    )
    return _write_report(
        folder,
        quality=lambda: metrics.build_quality_report(counts),
        roc_points=lambda: metrics.compute_prediction_roc_points(
            counts, ["model", "subset"]
        ),
    )


def _write_model(
    path: str, name: str, search: Search, dataset: Dataset, split: DataFrame
) -> None:
    """Write the results, confusion counts and refitted model (if any) of a completed grid search.

    The counts' ``chosen`` column holds the best value of the first grid parameter: the penalty or number of trees.
    """
    best_value = float(next(iter(search.chosen.values())))
    counts = evaluate(
        {name: search.model}, sampling.explode_subsets(split), ["subset"]
    ).drop("model")
    confusion = fill_missing_groups(counts, "subset", ["train", "test"])
    confusion = confusion.withColumns(
        {"model": F.lit(name), "chosen": F.lit(best_value)}
    )
    tables = {
        "search": search.table,
        "confusion": confusion if search.model else confusion.limit(0),
    }
    if search.model:
        tables["model"] = search.model.table(dataset.space.dictionary)
    map_concurrently(
        split.sparkSession,
        lambda key: tables[key].write.parquet(f"{path}/{key}"),
        tables,
    )
