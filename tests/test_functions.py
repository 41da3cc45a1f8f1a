import math
import random
import re
from contextlib import suppress
from datetime import datetime, timedelta

import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from prodrome.functions import clinical, ensembles, fields, text, times, vectors
from prodrome.functions.constants import typed_literal, create_literal_df
from prodrome.functions.draws import uniform_to_poisson, uniform
from prodrome.functions.numeric import sigmoid
from prodrome.functions.trees import Node, forest_votes
from tests import made_up
from tests.support import assert_plausible_sample_size, collect_rows

MAX_UTC_OFFSET = timedelta(hours=18)


def evaluate(spark, expression, inputs, data_type="string"):
    """Load the inputs into column ``x`` and return the expression's value for each."""
    input_df = create_literal_df(
        spark, [{"x": value} for value in inputs], f"x {data_type}"
    )
    return [value for (value,) in collect_rows(input_df.select(expression))]


def test_parses_valid_numbers(spark):
    assert evaluate(spark, fields.try_parse_number("x"), made_up.VALID_NUMBERS) == list(
        made_up.VALID_NUMBERS.values()
    )


def test_invalid_numbers_parse_to_null_or_zero(spark):
    assert set(
        evaluate(spark, fields.try_parse_number("x"), made_up.INVALID_NUMBERS)
    ) == {None}
    assert set(
        evaluate(spark, fields.parse_number_or_zero("x"), made_up.INVALID_NUMBERS)
    ) == {0.0}


def test_parses_valid_timestamps_to_utc(spark):
    expected = {
        "2012-02-29T23:59:59Z": datetime(2012, 2, 29, 23, 59, 59),
        "2012-03-11T02:30:00-05": datetime(2012, 3, 11, 7, 30),
        "2012-03-11T02:30:00+0530": datetime(2012, 3, 10, 21),
        "2012-03-11T02:30:00-00:30": datetime(2012, 3, 11, 3),
        "2000-02-29T00:00:00+18:00": datetime(2000, 2, 28, 6),
        "1582-10-10T00:00:00-00": datetime(1582, 10, 10),
    }
    assert all(evaluate(spark, fields.is_valid_timestamp("x"), expected))
    assert evaluate(spark, fields.parse_timestamp("x"), expected) == list(
        expected.values()
    )


def test_rejects_invalid_timestamps(spark):
    assert set(
        evaluate(spark, fields.is_valid_timestamp("x"), made_up.INVALID_DATES)
    ) == {False}


def fuzz_strings(examples, alphabet, count=20_000):
    """Generate random variants of the examples, each with up to two characters replaced, inserted or deleted."""
    rng = random.Random(0)
    variants = []
    for variant in rng.choices(examples, k=count):
        for pos in rng.choices(range(len(variant) + 1), k=rng.randint(1, 2)):
            variant = (
                variant[:pos]
                + rng.choice([*alphabet, ""])
                + variant[pos + rng.choice([0, 1, 1, 1]) :]
            )
        variants.append(variant)
    return variants


def test_timestamp_parsing_matches_python_on_fuzzed_input(spark):
    def parse_in_python(raw):
        match = re.fullmatch(
            r"(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d)(?:Z|([+-])(\d\d)(?::?([0-5]\d))?)", raw
        )
        with suppress(ValueError):
            if (
                match
                and (
                    offset := timedelta(
                        hours=int(match[3] or 0), minutes=int(match[4] or 0)
                    )
                )
                <= MAX_UTC_OFFSET
            ):
                return datetime.strptime(match[1], "%Y-%m-%dT%H:%M:%S") + (
                    offset if match[2] == "-" else -offset
                )
        return None

    inputs = fuzz_strings(
        [f"2012-02-29T20:30:50{offset}" for offset in made_up.UTC_OFFSETS],
        "0123456789-+:.TZ ",
    )
    assert evaluate(
        spark,
        F.when(fields.is_valid_timestamp("x"), fields.parse_timestamp("x")),
        inputs,
    ) == list(map(parse_in_python, inputs))


def test_number_parsing_matches_python_on_fuzzed_input(spark):
    def parse_in_python(raw):
        with suppress(ValueError):
            return float(raw) if math.isfinite(float(raw)) else None
        return None

    inputs = fuzz_strings([*made_up.VALID_NUMBERS, "1e99"], "0189+-.eEdfx, \t")
    assert evaluate(spark, fields.try_parse_number("x"), inputs) == list(
        map(parse_in_python, inputs)
    )


def test_utc_month_and_subtract_millis_ignore_session_time_zone(spark):
    dates = ["2012-04-01T00:00:00Z", "2012-04-01T00:00:00+01", "1969-12-31T23:59:59Z"]
    timestamp = fields.parse_timestamp("x")
    assert evaluate(spark, times.utc_month(timestamp), dates) == [
        "2012-04",
        "2012-03",
        "1969-12",
    ]
    assert evaluate(
        spark, times.subtract_millis(timestamp, 31 * 86_400_000), dates[:1]
    ) == [datetime(2012, 3, 1)]


def test_converts_only_known_units(spark):
    heights = evaluate(
        spark,
        clinical.height_in_metres(F.lit(78.74), "x"),
        ["cm", "in", "CM", "ft", None],
    )
    weights = evaluate(
        spark,
        clinical.weight_in_kilograms(F.lit(220.462262185), "x"),
        ["kg", "lbs", "lb", "kg "],
    )
    assert heights == pytest.approx([0.7874, 2, 0, 0, 0])
    assert weights == pytest.approx([220.462262185, 100, 0, 0])


def test_body_mass_index_is_always_finite(spark):
    bmi = clinical.body_mass_index(F.col("x"), F.lit(80.0))
    assert evaluate(spark, bmi, [2.0, -2.0, 0.0, 1e-160, 1e-200], "double") == [
        20,
        20,
        0,
        0,
        0,
    ]


def test_heart_code_range_bounds_are_exclusive(spark):
    codes = {
        "390": False,
        "390.01": True,
        " 428.0": True,
        "494.99": True,
        "495.0": False,
        "V428": False,
        "NaN": False,
    }
    assert evaluate(spark, clinical.is_heart_code("x"), codes) == list(codes.values())


def test_extracts_table_name_from_path(spark):
    names = {
        "a/b-c.csv": "c",
        "x.CSV": "CSV",
        "x.csv~": "x.csv~",
        "dir/": "dir/",
        ".csv": "csv",
        "a.csv.csv": "csv",
    }
    names |= {"é1.csv": "1", "x.csv\n": "x.csv\n", "": ""}
    assert evaluate(spark, text.table_name(F.col("x")), names) == list(names.values())
    assert [text.table_name_of(path) for path in names] == list(names.values())


def test_csv_fields_split_on_unquoted_commas(spark):
    third_fields = {
        "a,b,c,d": "c",
        'a,"b,""b""",c': "c",
        'a,b,"c,c","open': "c,c",
        "a,b,": "",
        'a,"b,c': "",
        "a": "",
    }
    assert evaluate(spark, text.csv_field(F.col("x"), 2), third_fields) == list(
        third_fields.values()
    )
    assert (
        evaluate(spark, text.has_csv_field(F.col("x"), 2), third_fields)
        == [True] * 4 + [False] * 2
    )


def test_extracts_csv_field_after_very_long_field(spark):
    assert evaluate(
        spark, text.csv_field(F.col("x"), 1), ['"' + 'a,""' * 100_000 + '",b']
    ) == ["b"]


def test_sigmoid_saturates_at_extreme_margins(spark):
    assert evaluate(spark, sigmoid("x"), [-1e308, 0.0, 1e308], "double") == [0, 0.5, 1]


def test_ensemble_rules_can_disagree(spark):
    margins = typed_literal([2.0, -0.5, -0.5], "array<double>")
    votes = ensembles.count_votes(margins, 0.5)
    rules = (
        sigmoid(ensembles.mean_margin(margins)),
        ensembles.mean_probability(margins),
        ensembles.majority_vote(votes, 3),
    )
    assert list(spark.range(1).select(*rules).first()) == pytest.approx(
        [0.582570, 0.545293, 0], abs=1e-6
    )


def test_ties_predict_zero(spark):
    assert evaluate(spark, ensembles.majority_vote(F.col("x"), 4), [2, 3], "int") == [
        0,
        1,
    ]
    assert evaluate(
        spark, ensembles.binarize(F.col("x"), 0.5), [0.5, 0.51], "double"
    ) == [0, 1]


def test_uniform_to_poisson_follows_poisson_distribution(spark):
    draws_df = spark.range(200_000).select(uniform(1, "test", "id").alias("draw"))
    counts = dict(draws_df.groupBy(uniform_to_poisson("draw")).count().collect())
    for k in range(7):
        assert_plausible_sample_size(
            counts[k], 200_000, math.exp(-1) / math.factorial(k)
        )


def test_sparse_vector_preserves_exact_values(spark):
    values = [0.0, 1 / 3, -5e-324, 1.7976931348623157e308]
    indices = typed_literal([0, 7, 8, 99], "array<int>")
    vector = vectors.sparse_vector(
        F.lit(10**9), indices, typed_literal(values, "array<double>")
    )
    (actual,) = spark.range(1).select(vector).first()
    assert (actual.size, list(actual.indices), list(actual.values)) == (
        10**9,
        [0, 7, 8, 99],
        values,
    )


def test_equal_dense_and_sparse_vectors_give_same_results(spark):
    inputs = [
        Vectors.dense(0, 2, 0),
        Vectors.sparse(3, {1: 2}),
        Vectors.sparse(3, {0: -0.0, 1: 2}),
    ]
    inputs.append(Vectors.dense(2, 0, 0))
    indices, values = vectors.vector_entries("x")
    results_df = spark.createDataFrame([(vector,) for vector in inputs], ["x"]).select(
        vectors.vector_size("x"),
        vectors.dot(indices, values, typed_literal([1, 10, 100], "array<double>")),
        forest_votes(
            [Node(0, 1, feature_index=0, threshold=0.0), Node(0, 3, vote=1)],
            *vectors.vector_entries("x"),
        ),
        vectors.fingerprint("x"),
    )
    dense, sparse, sparse_with_zero, different = results_df.collect()
    assert dense == sparse == sparse_with_zero
    assert (dense[:3], different[:3]) == ((3, 20, 0), (3, 2, 1))
    assert dense[3] != different[3]
