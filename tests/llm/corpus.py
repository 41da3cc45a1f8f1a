"""Synthetic test documents and brute-force reference implementations of the operators."""

import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pyarrow.parquet as pq

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "document",
    "page",
    "id",
    "key",
    "kept",
    "score",
    "count",
    "host",
    "bytes",
    "words",
    "_salt",
    "a.b",
)
SYLLABLES = ("ba", "ke", "li", "mo", "nu", "ré", "sa", "ti", "vo", "zü")


def make_corpus_df(spark, rows, id_column="doc_id", text_column="text", partitions=3):
    """Build a DataFrame from ``(id, text)`` rows, with an extra column for each conflicting name."""
    columns = {id_column: pa.array([row[0] for row in rows], pa.int64())}
    columns[text_column] = pa.array([row[1] for row in rows], pa.string())
    columns |= {
        name: pa.array([name] * len(rows), pa.string()) for name in CONFLICTING_COLUMNS
    }
    return spark.createDataFrame(pa.table(columns)).repartition(partitions)


def collect_retained_rows(result, original):
    """Assert that a filter left all columns unchanged and return a Counter of the retained ``(id, text)`` rows."""
    assert result.dtypes == original.dtypes
    rows = result.collect()
    assert all(tuple(row[2:]) == CONFLICTING_COLUMNS for row in rows)
    return Counter(tuple(row[:2]) for row in rows)


def read_sample_rows(data_dir, table="documents", columns=("doc_id", "text")):
    return [
        tuple(row.values())
        for row in pq.read_table(
            f"{data_dir}/{table}.parquet", columns=[*columns]
        ).to_pylist()
    ]


def generate_text(seed, num_words):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_words(text, positions, prefix="x"):
    return " ".join(
        f"{prefix}{i}" if i in positions else word
        for i, word in enumerate(text.split())
    )


def make_edge_case_rows():
    """Return rows with nulls, empty and blank texts, a duplicate row, a duplicate id and a text longer than a chunk."""
    duplicate_row = (9004, generate_text("repeated", 70))
    return [
        (9001, None),
        (9002, ""),
        (9003, " \n\t "),
        duplicate_row,
        duplicate_row,
        (9005, generate_text("one use", 60)),
        (9005, generate_text("another use", 60)),
        (None, generate_text("nameless", 60)),
        (9006, generate_text("long", 170_000)),
        (9007, "😀 İstanbul \x00 Straße"),
    ]


def shingles(text, shingle_size=5):
    words = (text or "").lower().split()
    return {
        tuple(words[i : i + shingle_size])
        for i in range(max(1, len(words) - shingle_size + 1))
    }


def find_similar_pairs(texts, threshold=0.8):
    shingle_sets = [shingles(text) for text in texts]
    overlaps = (
        (i, j, len(shingle_sets[i] & shingle_sets[j]))
        for i, j in combinations(range(len(shingle_sets)), 2)
    )
    return [
        (i, j)
        for i, j, n in overlaps
        if n / (len(shingle_sets[i]) + len(shingle_sets[j]) - n) >= threshold
    ]


def find_connected_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return components


def numeric_gradient(loss, weight, num_samples=6):
    """Estimate the gradient of ``loss()`` by central differences at sampled weights, keyed by flat index."""
    gradients = {}
    for index in random.Random(0).sample(
        range(weight.size), min(num_samples, weight.size)
    ):
        original, losses = weight.flat[index], []
        for step in (1e-6, -1e-6):
            weight.flat[index] = original + step
            losses.append(loss())
        weight.flat[index] = original
        gradients[index] = (losses[0] - losses[1]) / 2e-6
    return gradients


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
