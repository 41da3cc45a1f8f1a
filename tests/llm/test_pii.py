"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import hashlib
import random
import re
from collections import Counter

from prodrome.llm import queries
from prodrome.llm.pii import BASE_RECOGNIZERS, find_pii, redact
from tests.llm.corpus import (
    make_corpus_df,
    make_edge_case_rows,
    get_physical_plan,
    read_sample_rows,
    collect_retained_rows,
)


def extract_digits(match):
    return [int(char) for char in match if char.isdigit()]


def is_card(match):
    luhn_sum = sum(
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(extract_digits(match)))
    )
    return 12 <= len(extract_digits(match)) <= 19 and luhn_sum % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: all(float(octet) <= 255 for octet in match.split(".")),
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def find_reference_spans(text):
    matches = (
        (kind, match, is_valid)
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
    )
    return sorted(
        (
            (kind, *match.span())
            for kind, match, is_valid in matches
            if is_valid(match[0])
        ),
        key=lambda span: span[1],
    )


def find_spans_by_id(spark, texts, **kwargs):
    return dict(
        find_pii(make_corpus_df(spark, list(enumerate(texts))), **kwargs).collect()
    )


def test_spans_match_reference_detectors(spark):
    rng = random.Random(0)
    fragments = ["a@b.c", "_x", "@", ".", "+", "-", " ", "😀", "1", "0", "256"]
    fragments += ["10.0.0.1", "4111111111111111", "+1 (555) 0100"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(1500)]
    texts += [
        "a@b.c_d@e.f",
        "0000000000001.2.3.4",
        "99999999999.1.1.1",
        "1.2.3.4.5.6.7.8",
        "4111111111111111@b.cc",
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    actual = find_pii(
        make_corpus_df(spark, rows), recognizers=BASE_RECOGNIZERS
    ).collect()
    expected = Counter(
        (doc_id, tuple(find_reference_spans(text))) for doc_id, text in rows
    )
    assert (
        Counter(
            (row.doc_id, tuple(tuple(span[:3]) for span in row.spans)) for row in actual
        )
        == expected
    )
    assert {span[0] for _, spans in expected for span in spans} == set(
        REFERENCE_DETECTORS
    )


def test_handles_long_tokens_and_many_matches(spark):
    spans_by_id = find_spans_by_id(
        spark,
        [
            "1" * 300_000,
            "a" * 300_000 + " @",
            "x@y" + ".z" * 100_000,
            "é a@b.cc" * 30_000,
        ],
    )
    assert spans_by_id[0] == spans_by_id[1] == []
    assert [span[:3] for span in spans_by_id[2]] == [("email", 0, 200_003)]
    assert [span.start for span in spans_by_id[3]] == list(range(2, 240_000, 8))


def test_validates_checksums_and_boosts_score_for_context_words(spark):
    cases = {
        "sent 4111 1111 1111 1111": [("card", 0.6)],
        "Visa 4111 1111 1111 1111": [("card", 0.9)],
        "Visa 4111 1111 1111 1112": [],
        "to GB82 WEST 1234 5698 7654 32": [("iban", 0.7)],
        "IBAN: GB82WEST12345698765432": [("iban", 1.0)],
        "IBAN: GB83WEST12345698765432": [],
        "part 123-45-6789": [],
        "123-45-6789 is the SSN": [("ssn", 0.6)],
        "SSN 000-45-6789": [],
        "ssn" + " far" * 20 + " 123-45-6789": [],
        "call (202) 555-0100": [("local_number", 0.6)],
        "call +1 (202) 555-0100": [("phone", 0.9)],
        'api_key = "abcdef0123abcdef0123abcdef"': [("secret", 0.6)],
        "monkey abcdef0123abcdef0123abcdef": [],
    }
    spans_by_id = find_spans_by_id(spark, cases)
    assert {
        text: [(span.kind, span.score) for span in spans_by_id[i]]
        for i, text in enumerate(cases)
    } == cases


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    cases = {
        "😀 a@b.cc\ufeff or 10.0.0.1": "😀 [EMAIL]\ufeff or [IP]",
        "\ufeffx4111111111111111@10.0.0.1, é": "\ufeff[EMAIL], é",
        "nothing here": "nothing here",
        None: "",
    }
    docs_df = make_corpus_df(spark, list(enumerate(cases)))
    assert collect_retained_rows(redact(docs_df), docs_df) == Counter(
        enumerate(cases.values())
    )


def test_handles_empty_corpus(spark):
    assert find_spans_by_id(spark, []) == {}


def test_query_matches_reference_counts_and_hashes_without_shuffles_or_python_udfs(
    spark, medium_data
):
    result_df = queries.personal_data(spark, medium_data)
    rows_by_id = {row.doc_id: row for row in result_df.collect()}
    for doc_id, text in read_sample_rows(medium_data):
        spans = find_reference_spans(text)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        counts = [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_DETECTORS
        ]
        assert rows_by_id[doc_id][1:6] == (
            *counts,
            hashlib.sha256(",".join(serialized_spans).encode()).hexdigest(),
        )
        assert set(serialized_spans) <= set(rows_by_id[doc_id].spans.split(","))
    assert not re.search("Exchange|Python|Arrow", get_physical_plan(result_df))
