import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from prodrome.llm import queries
from prodrome.llm.decontamination import (
    find_best_match,
    drop_contaminated,
    find_leaks,
    mark_contaminated,
    normalise,
)
from tests.llm.corpus import (
    make_corpus_df,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    collect_retained_rows,
)


def substring_distance(pattern, text):
    """Return the best substring match's edit distance and end offset, using row-by-row dynamic programming."""
    chars = np.array([ord(char) for char in text], int)
    offsets = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for i, char in enumerate(pattern, 1):
        row = np.append(i, np.minimum(row[1:] + 1, row[:-1] + (chars != ord(char))))
        row = np.minimum.accumulate(row - offsets) + offsets
    return row.min(), row.argmin()


def apply_random_edits(text, num_edits, rng):
    """Return the text deliberately corrupted by random deletions, substitutions and insertions."""
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "#", "#" + text[pos]]) + text[pos + 1 :]
    return text


@settings(database=None, deadline=None)
@given(st.text("abé", min_size=1, max_size=90), st.text("abé", max_size=120))
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert find_best_match(pattern, text) == substring_distance(pattern, text)


@pytest.mark.parametrize(
    "error_rate, block_bytes", [(0.1, 1 << 20), (0.25, 400), (0.01, 1 << 20)]
)
def test_leaks_match_brute_force(spark, error_rate, block_bytes):
    rng = random.Random(0)
    items = [(i, generate_text(f"item {i}", 5 + 6 * i)) for i in range(6)]
    rows = []
    for i in range(120):
        item = rng.choice(items)[1]
        leak = apply_random_edits(
            item, max(0, int(error_rate * len(item)) + rng.randint(-2, 4)), rng
        )
        rows.append(
            (
                i,
                f"{generate_text(i, rng.choice([0, 20]))} {leak} {generate_text(i + 500, rng.choice([0, 20]))}",
            )
        )
    distances = (
        (i, j, substring_distance(item, normalise(text))[0])
        for i, text in rows
        for j, item in items
    )
    expected = [
        (i, j, distance)
        for i, j, distance in distances
        if distance <= error_rate * len(items[j][1])
    ]
    actual = find_leaks(
        make_corpus_df(spark, rows),
        make_corpus_df(spark, items, "item_id"),
        error_rate,
        block_bytes=block_bytes,
    )
    assert (
        sorted(map(tuple, actual.select("row.doc_id", "item_id", "distance").collect()))
        == expected
    )
    assert 20 < len(expected) < 120


def test_edge_case_documents_and_benchmark_items(spark):
    rows, item = make_edge_case_rows(), "Die Straße ist lang und führt nach Hause."
    items = [(1, item), (1, item), (2, None), (3, ""), (4, "ba")]
    items += [(5, dict(rows)[9006][-90:]), (6, dict(rows)[9004][:80])]
    rows += [
        (1, f"x {item.upper()} y".replace(" ", "\n  ")),
        (2, item[:20]),
        (3, item[20:]),
    ]
    docs = make_corpus_df(spark, rows, partitions=1)
    benchmark = make_corpus_df(spark, items, "item_id")
    marked = mark_contaminated(docs, benchmark).collect()
    assert len(marked) == len(rows)
    flagged = sorted(
        (row.doc_id, row.n_items, row.min_distance)
        for row in marked
        if row.contaminated
    )
    assert flagged == [(1, 1, 0), (9004, 1, 0), (9004, 1, 0), (9006, 1, 0)]
    clean_rows = Counter(row for row in rows if row[0] not in (1, 9004, 9006))
    assert collect_retained_rows(drop_contaminated(docs, benchmark), docs) == clean_rows


def test_empty_tables(spark):
    rows = [(1, generate_text(1, 30))]
    assert (
        mark_contaminated(
            make_corpus_df(spark, []), make_corpus_df(spark, rows, "item_id")
        ).collect()
        == []
    )
    assert mark_contaminated(
        make_corpus_df(spark, rows), make_corpus_df(spark, [], "item_id")
    ).collect() == [(1, False, 0, None, [])]


def test_query_flags_documents_containing_benchmark_items(spark, medium_data):
    items = [
        normalise(text)
        for _, text in read_sample_rows(medium_data, "benchmark", ["item_id", "text"])
    ]
    texts = {doc_id: normalise(text) for doc_id, text in read_sample_rows(medium_data)}
    expected_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    actual = (
        queries.benchmark_leaks(spark, medium_data).where("min_distance = 0").collect()
    )
    assert expected_ids and {row.doc_id for row in actual} == expected_ids
