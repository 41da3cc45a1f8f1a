"""Detect licences by sentence matching, using only DataFrame functions and no shuffle.

Sentences are normalised and mapped to the IDs of known licence sentences, and the ID sequence is matched against
ordered rules (German, Manabe and Inoue, "A Sentence-Matching Method for Automatic License Identification of
Source Code Files", 2010). Merely mentioning a licence does not count as a grant.
"""

import re
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prodrome.functions.constants import typed_literal
from prodrome.llm.columns import let
from prodrome.llm.license_rules import (
    CATEGORIES,
    LEGAL_STEMS,
    RESERVED,
    RULES,
    SENTENCE_PATTERNS,
    LicenseRule,
)
from prodrome.llm.tables import select_texts

UNKNOWN = "unknown"

# A single line break is not a sentence boundary, since notices are often line-wrapped.
_SENTENCE_END_PATTERN = r"[.!?](?<!\bv\.)(?<!\bver\.)\s|\n\r?\n"
_LEGAL_KEYWORD_PATTERN = (
    r"\b(?:licensed under|copyright(?:ed)?|redistribution|license agreement)\b"
)
_NORMALISATION_RULES = (
    ("licenc", "licens"),
    (r"\.(?![0-9])|(?<![0-9])\.", " "),
    (r"[^a-z0-9.+]+", " "),
    (r"\b(?:version|ver|v) ?(?=[0-9])", "v"),
    (r"\.0\b", ""),
)


def scan_licenses(
    docs: DataFrame,
    sentence_patterns: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenseRule] = RULES,
    stems: Sequence[str] = LEGAL_STEMS,
) -> DataFrame:
    """Return ``doc_id, licenses, category, sentence_ids`` for each input row.

    ``sentence_ids`` lists the recognised sentences in order. An unrecognised sentence with a legal keyword appears
    as ``unknown`` and breaks a rule's sequence. ``licenses`` lists the distinct matched licences in order of
    appearance. ``category`` is that of the most restrictive licence granted. Without a grant, it is ``reserved``
    if rights are reserved, ``unknown`` if there are other legal sentences, and ``none`` otherwise, including for
    null or empty text. Null IDs are preserved, and duplicate rows get the same result.
    """

    def has_stem(text: Column) -> Column:
        return reduce(or_, (text.contains(stem) for stem in stems))

    def classify_sentence(sentence: Column) -> Column:
        fallback_ids = F.when(
            sentence.rlike(_LEGAL_KEYWORD_PATTERN), F.array(F.lit(UNKNOWN))
        ).otherwise(F.array())
        matched_ids = _match_pattern_names(sentence, list(sentence_patterns.items()))
        return let(
            matched_ids,
            lambda ids: F.when(F.size(ids) > 0, ids).otherwise(fallback_ids),
        )

    def extract_sentence_ids(text: Column) -> Column:
        legal_sentences = F.transform(
            F.filter(F.split(text, _SENTENCE_END_PATTERN), has_stem), _normalise
        )
        return F.when(
            has_stem(text), F.flatten(F.transform(legal_sentences, classify_sentence))
        ).otherwise(F.array())

    rule_patterns = [(rule.license, _sequence_pattern(rule)) for rule in rules]
    licenses = F.array_distinct(
        _match_pattern_names(F.array_join("sentence_ids", " "), rule_patterns)
    )
    sentences_df = select_texts(docs).select(
        "doc_id", let(F.lower("text"), extract_sentence_ids).alias("sentence_ids")
    )
    licenses_df = sentences_df.withColumn("licenses", licenses)
    return licenses_df.select(
        "doc_id", "licenses", _resolve_category(rules).alias("category"), "sentence_ids"
    )


def _normalise(sentence: Column) -> Column:
    for pattern, replacement in _NORMALISATION_RULES:
        sentence = F.regexp_replace(sentence, pattern, replacement)
    return F.trim(sentence)


def _match_pattern_names(text: Column, patterns: Sequence[tuple[str, str]]) -> Column:
    """Scan space-separated tokens left to right, returning the name of the first matching pattern for each match."""
    combined_pattern = (
        f"(?<![^ ])(?:{'|'.join(pattern for _, pattern in patterns)})(?![^ ])"
    )

    def get_pattern_name(match: Column) -> Column:
        return F.coalesce(
            *(
                F.when(match.rlike(f"^(?:{pattern})$"), name)
                for name, pattern in patterns
            )
        )

    return F.transform(
        F.regexp_extract_all(text, F.lit(combined_pattern), 0), get_pattern_name
    )


def _sequence_pattern(rule: LicenseRule) -> str:
    parts = (
        (re.escape(token.removesuffix("?")), "?" if token.endswith("?") else "")
        for token in rule.sentences.split()
    )
    return "".join(
        f"(?: ?{sentence_id}(?![^ ])){quantifier}" for sentence_id, quantifier in parts
    )


def _resolve_category(rules: Sequence[LicenseRule]) -> Column:
    category_order = [RESERVED, *CATEGORIES]
    ranks = typed_literal(
        {rule.license: category_order.index(rule.category) for rule in rules},
        "map<string, int>",
    )
    max_rank = F.array_max(F.transform("licenses", lambda name: ranks[name]))
    fallback_category = F.when(F.size("sentence_ids") > 0, UNKNOWN).otherwise("none")
    return F.coalesce(
        F.get(typed_literal(category_order, "array<string>"), max_rank),
        fallback_category,
    )
