import math
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from prodrome.functions.vectors import sparse_vector
from prodrome.operators import sampling
from prodrome.queries import sampling as queries
from tests.support import (
    assert_plausible_sample_size,
    assert_same_rows,
    stated,
    without_broadcasts,
)

SPLIT_QUERIES = [
    queries.case_control_split,
    queries.disjoint_case_control_split,
    queries.balanced_test_split,
    queries.random_holdout_split,
    queries.cross_validation_folds,
]


@pytest.fixture(scope="module")
def patients(spark):
    """30,000 patients, 20% of them cases. A third share a feature vector, half of those with an explicit zero."""
    value = F.expr("if(id % 3 = 0, 0.5D, double(id))")
    has_explicit_zero = F.expr("id % 2 = 0")
    indices = F.when(has_explicit_zero, F.lit([0, 1])).otherwise(F.lit([1]))
    values = F.when(has_explicit_zero, F.array(F.lit(0.0), value)).otherwise(
        F.array(value)
    )
    return spark.range(30_000).select(
        F.expr("concat('P', id) AS patient_id"),
        F.expr("int(id % 5 = 0) AS label"),
        value.alias("value"),
        sparse_vector(F.lit(2), indices, values).alias("features"),
    )


def classes(split_df):
    pdf = split_df.drop("features").toPandas()
    return pdf[pdf.label == 1], pdf[pdf.label == 0]


def test_case_control_split_samples_controls_independently(patients):
    cases, controls = classes(sampling.case_control_split(patients, test_fraction=0.3))
    fraction = cases.in_train.sum() / len(controls)
    assert (cases.in_train != cases.in_test).all()
    assert_plausible_sample_size(cases.in_test.sum(), len(cases), 0.3)
    assert_plausible_sample_size(controls.in_train.sum(), len(controls), fraction)
    assert_plausible_sample_size(controls.in_test.sum(), len(controls), 1 - fraction)
    assert_plausible_sample_size(
        (controls.in_train & controls.in_test).sum(),
        len(controls),
        fraction * (1 - fraction),
    )


def test_disjoint_split_assigns_each_patient_to_exactly_one_set(patients):
    cases, controls = classes(sampling.case_control_split(patients, disjoint=True))
    assert (controls.in_train != controls.in_test).all()
    assert_plausible_sample_size(cases.in_test.sum(), len(cases), 0.2)
    assert_plausible_sample_size(
        controls.in_train.sum(), len(controls), cases.in_train.sum() / len(controls)
    )


def test_assigns_all_controls_to_training_when_controls_are_scarce(patients):
    _, controls = classes(
        sampling.case_control_split(patients.withColumn("label", 1 - F.col("label")))
    )
    assert controls.in_train.all() and not controls.in_test.any()


def test_balanced_split_excludes_duplicates_of_test_cases_from_training(
    spark, patients
):
    with without_broadcasts(spark):
        cases, controls = classes(sampling.balanced_test_split(patients))
    assert len(cases) + len(controls) == 30_000
    assert (cases.in_train == ~cases.value.isin(cases.value[cases.in_test])).all()
    assert (~cases.in_train & ~cases.in_test).sum() > 1000
    assert_plausible_sample_size(cases.in_test.sum(), len(cases), 0.2)
    assert_plausible_sample_size(
        controls.in_train.sum(), len(controls), cases.in_train.sum() / len(controls)
    )
    assert_plausible_sample_size(
        controls.in_test.sum(), len(controls), (cases.in_test.sum() + 1) / len(controls)
    )


def test_holdout_and_folds_are_independent_of_label(patients):
    for class_pdf in classes(
        sampling.with_folds(sampling.holdout_split(patients), folds=4)
    ):
        assert_plausible_sample_size(class_pdf.in_train.sum(), len(class_pdf), 0.6)
        assert set(class_pdf.fold) == {0, 1, 2, 3}
        for fold in range(4):
            assert_plausible_sample_size(
                (class_pdf.in_train & (class_pdf.fold == fold)).sum(),
                len(class_pdf),
                0.6 / 4,
            )


def test_bags_are_independent_resamples_of_each_class(patients):
    reported_sizes = (
        sampling.compute_bag_sizes(patients, bags=4).toPandas().set_index("bag_id")
    )
    assert set(reported_sizes.dataset_size) == {30_000}
    class_samples = classes(sampling.bootstrap_bags(patients, bags=4))
    for class_pdf, size, column in zip(
        class_samples, (6_000, 24_000), ("case_copies", "control_copies")
    ):
        bags = dict(list(class_pdf.groupby("bag_id")))
        assert list(bags) == [0, 1, 2, 3]
        for bag_id, bag in bags.items():
            assert abs(bag.copies.sum() - size) <= 5 * math.sqrt(size) + 1
            assert reported_sizes[column][bag_id] == bag.copies.sum()
            assert_plausible_sample_size(size - len(bag), size, 1 / math.e)
            assert_plausible_sample_size((bag.copies == 2).sum(), size, 0.5 / math.e)
        for bag_a, bag_b in combinations(bags.values(), 2):
            assert_plausible_sample_size(
                bag_a.patient_id.isin(bag_b.patient_id).sum(),
                size,
                (1 - 1 / math.e) ** 2,
            )


@pytest.mark.parametrize(
    "draw",
    [
        sampling.case_control_split,
        sampling.balanced_test_split,
        sampling.holdout_split,
        sampling.with_folds,
        sampling.bootstrap_bags,
    ],
)
def test_sampling_depends_on_seed_not_row_order(patients, draw):
    subset_df = patients.where("value BETWEEN 1 AND 1000")
    baseline = sorted(draw(subset_df, seed=1).drop("features").collect())
    reordered_df = subset_df.repartition(5).sortWithinPartitions(F.desc("value"))
    assert sorted(draw(reordered_df, seed=1).drop("features").collect()) == baseline
    assert sorted(draw(subset_df, seed=2).drop("features").collect()) != baseline


def test_rejects_invalid_parameters(patients):
    with pytest.raises(ValueError, match="between 0 and 1"):
        sampling.case_control_split(patients, test_fraction=20)
    with pytest.raises(ValueError, match="two folds"):
        sampling.with_folds(patients, folds=1)


@pytest.mark.parametrize("query", SPLIT_QUERIES)
def test_splits_cover_exactly_the_labelled_dataset(spark, odd_data, empty_data, query):
    expected = stated("labelled_dataset", odd_data).select(["patient_id", "label"])
    assert_same_rows(
        query(spark, odd_data).dropna().select("patient_id", "label"), expected
    )
    assert query(spark, empty_data).count() == 0


def test_reported_sizes_match_samples(spark, odd_data):
    cases, controls = classes(queries.case_control_split(spark, odd_data))
    assert_same_rows(
        queries.case_control_split_sizes(spark, odd_data),
        [
            ("all", len(cases), len(controls)),
            ("train", int(cases.in_train.sum()), int(controls.in_train.sum())),
            ("test", int(cases.in_test.sum()), int(controls.in_test.sum())),
            ("both", 0, int((controls.in_train & controls.in_test).sum())),
        ],
    )
    bag_sizes = (
        queries.stratified_bootstrap_bags(spark, odd_data)
        .groupBy("bag_id")
        .agg(F.count("*"), F.sum("copies"))
    )
    assert_same_rows(
        queries.bootstrap_bag_sizes(spark, odd_data).select(
            "bag_id", "patients", "sample_size"
        ),
        bag_sizes,
    )
