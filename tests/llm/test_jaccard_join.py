import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from prodrome.llm import queries
from prodrome.llm.components import connected_components
from prodrome.llm.jaccard_join import (
    LSHForestConfig,
    drop_near_duplicates,
    mark_near_duplicates,
)
from prodrome.llm.minhash import build_shingle_sets
from prodrome.llm.words import split_words
from tests.llm.corpus import (
    make_corpus_df,
    find_connected_components,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    find_similar_pairs,
    collect_retained_rows,
)
from tests.llm.corpus import replace_words as changed


def expected_cluster_rows(rows, threshold=0.8):
    pairs = find_similar_pairs([text for _, text in rows], threshold)
    clusters = find_connected_components(range(len(rows)), pairs)
    degrees = Counter(i for pair in pairs for i in pair)
    for i, (doc_id, _) in enumerate(rows):
        canonical_id = min(
            (rows[j][0] for j in clusters[i] if rows[j][0] is not None), default=None
        )
        yield doc_id, canonical_id, len(clusters[i]), degrees[i], doc_id == canonical_id


def make_near_duplicate_rows():
    base_text = generate_text("base", 49)
    drift_words = generate_text("drift", 300).split()
    return [
        (1, base_text),
        (2, base_text.upper()),
        # 40 of 50 shingles are shared, so the Jaccard similarity is exactly at the threshold.
        (3, changed(base_text, {20})),
        (4, changed(base_text, {10, 30}, "y")),
        *((10 + i, " ".join(drift_words[8 * i : 8 * i + 100])) for i in range(12)),
        (30, "two words"),
        (31, "Two\nwords"),
        (32, "two words more"),
        (None, base_text),
        *make_edge_case_rows(),
    ]


def test_clusters_and_link_counts_match_brute_force(spark):
    rows = make_near_duplicate_rows()
    actual = Counter(
        map(tuple, mark_near_duplicates(make_corpus_df(spark, rows)).collect())
    )
    assert actual == Counter(expected_cluster_rows(rows))
    assert {(3, 1, 4, 3, False), (4, 4, 1, 0, True), (21, 10, 12, 1, False)} <= set(
        actual
    )


@pytest.mark.parametrize(
    "block_sets", [8, 70], ids=["many tiles", "some buckets not crowded"]
)
def test_oversized_buckets_do_not_drop_or_duplicate_links(spark, block_sets):
    rng = random.Random(1)
    base_text = generate_text("crowd", 200)
    texts = [
        changed(
            base_text, set(rng.sample(range(200), rng.randint(0, 4))), f"v{i % 110}-"
        )
        for i in range(150)
    ]
    rows = list(
        enumerate(texts + texts[:20] + [generate_text(i, 50) for i in range(30)])
    )
    actual = mark_near_duplicates(
        make_corpus_df(spark, rows), LSHForestConfig(block_sets=block_sets, trees=48)
    )
    assert Counter(map(tuple, actual.collect())) == Counter(expected_cluster_rows(rows))


def test_uses_shorter_prefixes_for_lower_similarity(spark):
    originals = [generate_text(i, 100) for i in range(40)]
    rows = list(
        enumerate(
            originals + [changed(text, set(range(10, 100, 15))) for text in originals]
        )
    )
    actual = mark_near_duplicates(
        make_corpus_df(spark, rows), LSHForestConfig(threshold=0.5)
    ).collect()
    assert {row.n_links for row in actual} == {1}
    assert (
        LSHForestConfig().depth_for({0.95: 10})
        == 8
        > LSHForestConfig().depth_for({0.95: 10, 0.8: 1})
        > LSHForestConfig().depth_for({0.8: 1})
    )


def test_minhash_collision_rate_approximates_jaccard_similarity():
    originals = [generate_text(i, 49) for i in range(300)]
    words = split_words(
        pa.array(originals + [changed(text, {20}) for text in originals])
    )
    signatures = build_shingle_sets(
        words.hashes(), words.offsets[:-1], words.offsets[1:], 5
    ).signatures(32, 8)
    matches = signatures[:300] == signatures[300:]
    assert matches.mean() == pytest.approx(0.8, abs=0.01)
    assert np.all(matches, axis=2).mean() == pytest.approx(0.8**8, abs=0.015)


def test_keeps_one_row_per_cluster(spark):
    rows = make_near_duplicate_rows()
    docs = make_corpus_df(spark, rows)
    retained_rows = collect_retained_rows(drop_near_duplicates(docs), docs)
    assert set(retained_rows.values()) == {1}
    expected_ids = [1, 4, 10, 30, 32, 9001, 9004, 9005, 9005, None, 9006, 9007]
    assert Counter(doc_id for doc_id, _ in retained_rows) == Counter(expected_ids)


def test_empty_corpus(spark):
    assert mark_near_duplicates(make_corpus_df(spark, [])).collect() == []


def test_query_matches_brute_force(spark, small_data):
    actual = queries.near_duplicates(spark, small_data).collect()
    assert sorted(map(tuple, actual)) == sorted(
        expected_cluster_rows(read_sample_rows(small_data))
    )


def test_connected_components_handles_path_star_and_cycles(spark):
    edges = [
        *((i, i + 1) for i in range(25)),
        *((500, i) for i in range(100, 400)),
        (700, 700),
        (701, 702),
        (702, 701),
    ]
    labels = dict(
        connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    )
    expected = find_connected_components(
        labels, [edge for edge in edges if edge != (700, 700)]
    )
    assert all(
        {other for other in labels if labels[other] == labels[node]} == expected[node]
        for node in labels
    )
