import hashlib
from collections import Counter, defaultdict

import duckdb
import pytest

from prodrome.llm import queries
from prodrome.llm.exact_dedup import (
    DedupIndex,
    BucketDirectory,
    drop_exact_duplicates,
    mark_exact_duplicates,
)
from tests.llm.corpus import (
    make_corpus_df,
    make_edge_case_rows,
    generate_text,
    collect_retained_rows,
)

ROWS = [
    *enumerate(
        [
            "Copy of Me",
            "copy OF me",
            "copy of me ",
            "École",
            "école",
            "ÉCOLE",
            "\N{KELVIN SIGN}",
            "k",
        ]
    ),
    *((100 + i, generate_text(i % 40, 20)) for i in range(60)),
    *((1000 + i, "the most copied text") for i in range(2000)),
    (None, "COPY OF ME"),
    *make_edge_case_rows(),
]


def expected_dedup_rows(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").encode().lower()].append(doc_id)
    for text, ids in groups.items():
        canonical_id = max(
            (doc_id for doc_id in ids if doc_id is not None), default=None
        )
        yield from (
            (
                doc_id,
                canonical_id,
                len(ids),
                doc_id == canonical_id,
                hashlib.sha256(text).hexdigest(),
            )
            for doc_id in ids
        )


@pytest.mark.parametrize(
    "settings",
    [{}, {"key_bits": 3, "bucket_bytes": 500}],
    ids=["default", "colliding keys"],
)
def test_groups_duplicates_by_ascii_lowercased_bytes(spark, settings):
    marked = mark_exact_duplicates(
        DedupIndex.build(make_corpus_df(spark, ROWS), **settings)
    )
    assert Counter(map(tuple, marked.collect())) == Counter(expected_dedup_rows(ROWS))


def test_keeps_one_row_per_group(spark):
    docs = make_corpus_df(spark, ROWS)
    retained_rows = collect_retained_rows(drop_exact_duplicates(docs), docs)
    assert set(retained_rows.values()) == {1}
    assert Counter(doc_id for doc_id, _ in retained_rows) == Counter(
        row[0] for row in set(expected_dedup_rows(ROWS)) if row[3]
    )


def test_directory_doubles_only_when_splitting_single_slot_bucket():
    directory = BucketDirectory().split({1})
    assert directory.slots == (0b10, 0b11)
    assert directory.split({0b11}).slots == (0b10, 0b10, 0b110, 0b111)
    assert directory.split({0b11}).split({0b10}).slots == (0b100, 0b101, 0b110, 0b111)


def test_splits_only_buckets_over_capacity():
    assert BucketDirectory().grown([1, 1, 1, 1, 3, 3, 9, 20], capacity=6).buckets == [
        0b10,
        0b110,
        0b1110,
        0b1111,
    ]


def test_persisted_index_finds_duplicates_in_new_documents(spark, tmp_path):
    rows = [(i, generate_text(i % 30, 10)) for i in range(40)]
    built_index = DedupIndex.build(
        make_corpus_df(spark, rows), str(tmp_path / "index"), bucket_bytes=1000
    )
    index = DedupIndex.open(spark, built_index.path)
    assert index.directory == built_index.directory and len(index.directory.buckets) > 3
    new_docs = make_corpus_df(
        spark,
        [
            (100, generate_text(3, 10)),
            (101, generate_text(25, 10)),
            (102, "unseen"),
            (103, None),
        ],
    )
    assert sorted(map(tuple, index.find(new_docs).collect())) == [
        (100, 33, 2),
        (101, 25, 1),
    ]


def test_empty_corpus(spark):
    assert (
        mark_exact_duplicates(DedupIndex.build(make_corpus_df(spark, []))).collect()
        == []
    )


def test_query_matches_reference_sql(spark, medium_data):
    with duckdb.connect() as conn:
        conn.sql(f"CREATE VIEW documents AS FROM '{medium_data}/documents.parquet'")
        expected = conn.sql(queries.EXACT_DUPLICATES_SQL).fetchall()
    assert sorted(
        map(tuple, queries.exact_copies(spark, medium_data).collect())
    ) == sorted(expected)
