"""Train/test splits, cross-validation folds and bootstrap samples of labelled patients.

Inputs have one row per ``patient_id`` with a ``label``; other columns are passed through. Sampling is
deterministic in the patient id and seed, so results are stable across retries and row orderings.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prodrome.functions.constants import typed_literal
from prodrome.functions.draws import uniform_to_poisson, uniform
from prodrome.functions.vectors import fingerprint
from prodrome.operators.joins import lookup_join
from prodrome.settings import DEFAULT_SEED
from prodrome.sources.scratch import measure, checkpoint_with_metrics

TEST_FRACTION = 0.2
TEST_CONTROL_SEED = 54321
DEFAULT_FOLDS = 3
DEFAULT_BAGS = 10


def _is_sampled(fraction: float, seed: int, sample_name: str) -> Column:
    if not 0 <= fraction <= 1:
        raise ValueError(
            f"The share of {sample_name} must lie between 0 and 1, not {fraction}."
        )
    return uniform(seed, sample_name, "patient_id") < fraction


def _sampling_fraction(sample_size: int, population_size: int) -> float:
    return min(sample_size / population_size, 1.0) if population_size else 1.0


def case_control_split(
    patients: DataFrame,
    test_fraction: float = TEST_FRACTION,
    seed: int = DEFAULT_SEED,
    disjoint: bool = False,
    stored: bool = False,
) -> DataFrame:
    """Add ``in_train`` and ``in_test`` flags for a class-balanced training set and a large test set.

    ``test_fraction`` of the cases is held out. The training set gets the remaining cases and about as
    many controls; the test set gets about as many controls as remain. By default the two control
    samples are independent and can overlap, which inflates test metrics. With ``disjoint``, every
    patient is in exactly one set. The input is checkpointed unless it is already ``stored``.
    """
    is_case = F.col("label") == 1
    is_held_out = _is_sampled(test_fraction, seed, "test cases")
    aggs = {
        "training_cases": F.count_if(is_case & ~is_held_out),
        "controls": F.count_if(~is_case),
    }
    patients, counts = (
        (patients, measure(patients, **aggs))
        if stored
        else checkpoint_with_metrics(patients, **aggs)
    )
    control_fraction = _sampling_fraction(counts["training_cases"], counts["controls"])
    is_train_control = _is_sampled(control_fraction, seed, "training controls")
    is_test_control = (
        ~is_train_control
        if disjoint
        else _is_sampled(1 - control_fraction, seed, "test controls")
    )
    return patients.withColumns(
        {
            "in_train": F.when(is_case, ~is_held_out).otherwise(is_train_control),
            "in_test": F.when(is_case, is_held_out).otherwise(is_test_control),
        }
    )


def balanced_test_split(
    patients: DataFrame,
    test_fraction: float = TEST_FRACTION,
    seed: int = DEFAULT_SEED,
    test_control_seed: int = TEST_CONTROL_SEED,
) -> DataFrame:
    """Add ``in_train`` and ``in_test`` flags so that both sets are class-balanced.

    Cases with the same ``features`` vector as a test case are excluded from training to prevent
    data leakage. Cases are joined on a hash of their vector to the deduplicated hashes of the
    test cases, so a large group of duplicates can't cause a many-to-many join.
    """
    is_case = F.col("label") == 1
    is_held_out = _is_sampled(test_fraction, seed, "test cases")
    patients, counts = checkpoint_with_metrics(
        patients,
        test_cases=F.count_if(is_case & is_held_out),
        controls=F.count_if(~is_case),
    )

    cases = patients.where(is_case).withColumns(
        {"digest": fingerprint("features"), "in_test": is_held_out}
    )
    test_digests = (
        cases.where("in_test")
        .select("digest", F.lit(True).alias("is_tested"))
        .distinct()
    )
    cases = lookup_join(cases, test_digests, ["digest"], "left").withColumn(
        "in_train", F.isnull("is_tested")
    )
    cases, train_counts = checkpoint_with_metrics(
        cases.drop("digest", "is_tested"), cases=F.count_if("in_train")
    )

    train_control_fraction = _sampling_fraction(
        train_counts["cases"], counts["controls"]
    )
    test_control_fraction = _sampling_fraction(
        counts["test_cases"] + 1, counts["controls"]
    )
    controls = patients.where(~is_case).withColumns(
        {
            "in_train": _is_sampled(train_control_fraction, seed, "training controls"),
            "in_test": _is_sampled(
                test_control_fraction, test_control_seed, "test controls"
            ),
        }
    )
    return controls.unionByName(cases)


def holdout_split(
    patients: DataFrame, train_fraction: float = 0.6, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``in_train`` and ``in_test`` flags for a random split, without rebalancing the classes."""
    in_train = _is_sampled(train_fraction, seed, "training patients")
    return patients.withColumns({"in_train": in_train, "in_test": ~in_train})


def explode_subsets(split: DataFrame) -> DataFrame:
    """Return one row per patient and ``subset`` (``train`` or ``test``) they belong to."""
    subsets = F.array(
        F.when(F.col("in_train"), "train"), F.when(F.col("in_test"), "test")
    )
    return (
        split.withColumn("subset", F.explode(subsets))
        .where("subset IS NOT NULL")
        .drop("in_train", "in_test")
    )


def subset_sizes(split: DataFrame) -> DataFrame:
    """Count cases and controls in ``all``, ``train``, ``test`` and ``both`` (the train/test overlap)."""
    subset_predicates = {
        "all": "true",
        "train": "in_train",
        "test": "in_test",
        "both": "in_train AND in_test",
    }
    sizes = [
        F.struct(
            F.lit(name).alias("subset"),
            F.expr(f"count_if({predicate} AND label = 1)").alias("cases"),
            F.expr(f"count_if({predicate} AND label = 0)").alias("controls"),
        )
        for name, predicate in subset_predicates.items()
    ]
    return split.agg(F.array(*sizes).alias("sizes")).select(F.inline("sizes"))


def with_folds(
    patients: DataFrame, folds: int = DEFAULT_FOLDS, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add the zero-based cross-validation ``fold`` in which each patient is held out."""
    if folds < 2:
        raise ValueError("Cross-validation needs at least two folds.")
    return patients.withColumn(
        "fold", (uniform(seed, "folds", "patient_id") * folds).cast("int")
    )


def draw_bootstrap_samples(
    df: DataFrame,
    bag_ids: Iterable[int],
    seed: int = DEFAULT_SEED,
    id_column: str = "patient_id",
) -> DataFrame:
    """Repeat each row per ``bag_id`` and add ``copies``, the number of times it is sampled (possibly 0).

    Independent Poisson(1) counts resample each class with replacement at its original expected size,
    without requiring a count or a shuffle.
    """
    return (
        df.select(
            F.explode(typed_literal(list(bag_ids), "array<bigint>")).alias("bag_id"),
            "*",
        )
        .withColumn("copies", uniform(seed, "bootstrap", id_column, "bag_id"))
        .withColumn("copies", uniform_to_poisson("copies"))
    )


def bootstrap_bags(
    patients: DataFrame, bags: int = DEFAULT_BAGS, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return one row per ``bag_id`` and sampled patient, with the sample count in ``copies``."""
    return draw_bootstrap_samples(patients, range(bags), seed).where("copies > 0")


def compute_bag_sizes(
    patients: DataFrame, bags: int = DEFAULT_BAGS, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the dataset size, distinct patients sampled, and total and per-class sample sizes for each bag."""
    return (
        draw_bootstrap_samples(patients, range(bags), seed)
        .groupBy("bag_id")
        .agg(
            F.count("*").alias("dataset_size"),
            F.expr("count_if(copies > 0)").alias("patients"),
            F.sum("copies").alias("sample_size"),
            F.expr("sum(if(label = 1, copies, 0))").alias("case_copies"),
            F.expr("sum(if(label = 0, copies, 0))").alias("control_copies"),
        )
    )
