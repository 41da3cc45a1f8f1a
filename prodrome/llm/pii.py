"""Detect and redact personally identifiable information (PII), using only DataFrame functions and no shuffle.

A regular expression finds candidate spans, a validator such as a checksum confirms them, and nearby context words
boost their score. Distinctive PII types pass the default threshold on their own; the others require a context word.
"""

import codecs
import operator
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prodrome.llm.columns import let, prefix_scan
from prodrome.llm.tables import text_or_empty, select_texts

MIN_SCORE = 0.5
CONTEXT_BONUS = 0.3
CONTEXT_CHARS = 40


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Check that the digit sum, with every second digit from the right doubled, is a multiple of ten."""
    weighted = F.transform(
        F.split(F.reverse(digits), ""), lambda digit, i: digit.cast("int") * (1 + i % 2)
    )
    return (
        F.aggregate(
            weighted, F.lit(0), lambda acc, n: acc + F.when(n > 9, n - 9).otherwise(n)
        )
        % 10
        == 0
    )


def passes_mod_97(iban: Column) -> Column:
    """Check that an IBAN without spaces is 1 modulo 97, with its first four characters moved last and A-Z as 10-35."""
    rotated = F.concat(F.substring(iban, 5, F.length(iban)), F.substring(iban, 1, 4))
    numbers = F.transform(
        F.split(rotated, ""), lambda char: F.conv(char, 36, 10).cast("int")
    )
    return (
        F.aggregate(
            numbers,
            F.lit(0),
            lambda acc, n: (acc * F.when(n > 9, 100).otherwise(10) + n) % 97,
        )
        == 1
    )


def _is_card(match: Column) -> Column:
    return let(
        _extract_digits(match),
        lambda digits: F.when(F.length(digits).between(12, 19), passes_luhn(digits)),
    )


def _is_iban(match: Column) -> Column:
    return let(
        F.replace(match, F.lit(" ")),
        lambda iban: F.length(iban).between(15, 34) & passes_mod_97(iban),
    )


def _is_ip_address(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda octet: octet.try_cast("int") <= 255)


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one PII type. ``hint`` is a cheap prefilter regex that every text with a match must satisfy."""

    kind: str
    pattern: str
    score: float
    context: tuple[str, ...]
    confirm: Callable[[Column], Column] = lambda _: F.lit(True)
    hint: str = "[0-9]"


# Lookbehinds anchor a match to the start of a character run or the end of the previous match, and possessive
# quantifiers never backtrack. Neither changes the matches; on very long runs they keep time linear and avoid stack overflow.
BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        score=0.7,
        context=("email", "mail", "contact", "write"),
        hint="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        score=0.5,
        context=("ip", "address", "host", "server", "client"),
        confirm=_is_ip_address,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        score=0.6,
        context=("card", "credit", "debit", "visa", "mastercard", "payment"),
        confirm=_is_card,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        score=0.6,
        context=("phone", "telephone", "tel", "mobile", "call", "fax"),
        confirm=lambda match: F.length(_extract_digits(match)).between(9, 15),
    ),
)
RECOGNIZERS = (
    *BASE_RECOGNIZERS,
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)\b",
        score=0.7,
        context=("iban", "account", "bank", "transfer"),
        confirm=_is_iban,
    ),
    Recognizer(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        score=0.3,
        context=("ssn", "social security", "taxpayer"),
        confirm=lambda match: ~match.rlike("^(?:000|666|9)|-00-|-0000"),
    ),
    Recognizer(
        "local_number",
        r"(?<![0-9+])(?<![0-9][ .-])(?:\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        score=0.3,
        context=("phone", "telephone", "tel", "mobile", "call", "fax"),
    ),
    Recognizer(
        "secret",
        r"[A-Za-z0-9_-]{24,}+",
        score=0.3,
        context=("token", "secret", "key", "password", "bearer"),
        confirm=lambda match: match.rlike("[0-9]") & match.rlike("[A-Za-z]"),
    ),
)


def spans(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return an array of PII spans ``(kind, start, end, score)``, with zero-based, end-exclusive code point offsets.

    Each recognizer takes its leftmost non-overlapping matches and drops invalid ones without trying shorter matches.
    Spans of different kinds may overlap. They are sorted by start offset, with ties broken by recognizer order.
    """
    candidates = F.concat(
        *(
            _recognize(text, recognizer, order)
            for order, recognizer in enumerate(recognizers)
        )
    )
    accepted = F.sort_array(
        F.filter(candidates, lambda span: span["score"] >= min_score)
    )
    fields = ("kind", "start", "end", "score")
    return F.transform(
        accepted, lambda span: F.struct(*(span[name].alias(name) for name in fields))
    )


def find_pii(docs: DataFrame, **settings) -> DataFrame:
    """Return ``doc_id`` and the detected PII ``spans`` for each input row.

    Null or empty text has no spans. Null ids are preserved, and duplicate rows get the same result.
    """
    return select_texts(docs).select(
        "doc_id", spans(F.col("text"), **settings).alias("spans")
    )


def redact(docs: DataFrame, **settings) -> DataFrame:
    """Replace each PII span with a placeholder such as ``[EMAIL]``. Null text becomes an empty string.

    Overlapping spans are merged and labelled with the kind of the first span.
    """
    text = text_or_empty()

    def redact_text(pii_spans: Column) -> Column:
        # UTF-32 is fixed-width, so extracting a substring doesn't rescan the preceding text.
        masked = let(
            F.encode(text, "UTF-32"),
            lambda utf32_text: _mask_spans(utf32_text, pii_spans),
        )
        return F.when(F.size(pii_spans) > 0, masked).otherwise(text)

    return docs.withColumn("text", let(spans(text, **settings), redact_text))


def _mask_spans(utf32_text: Column, pii_spans: Column) -> Column:
    def decode_slice(start: Column, end: Column) -> Column:
        segment = F.substring(utf32_text, 4 * start + 1, 4 * (end - start))
        return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), segment), "UTF-32")

    def build_masked_text(running_max_ends: Column) -> Column:
        def render_segment(span: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(running_max_ends, i - 1), F.lit(0))
            placeholder = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.when(
                span["start"] >= prev_end,
                F.concat(decode_slice(prev_end, span["start"]), placeholder),
            )

        tail = decode_slice(
            F.element_at(running_max_ends, -1), F.shiftright(F.length(utf32_text), 2)
        )
        return F.concat(F.array_join(F.transform(pii_spans, render_segment), ""), tail)

    return let(prefix_scan(pii_spans["end"], F.greatest), build_masked_text)


def _recognize(text: Column, recognizer: Recognizer, order: int) -> Column:
    """Return all of a recognizer's matches as spans, with a null score for those that fail validation.

    Spark doesn't return match offsets, so they are derived from the lengths of the matches and the gaps between them.
    """
    context_pattern = f"(?i)(?<![a-z])(?:{'|'.join(map(re.escape, recognizer.context)) or '(?!)'})(?![a-z])"
    boosted_score = min(1.0, round(recognizer.score + CONTEXT_BONUS, 6))

    def locate_matches(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            match = F.get(matches, i)
            context_chars = F.lit(CONTEXT_CHARS)
            context = F.concat_ws(
                " ",
                F.right(F.get(gaps, i), context_chars),
                F.left(F.get(gaps, i + 1), context_chars),
            )
            score = F.when(context.rlike(context_pattern), boosted_score).otherwise(
                recognizer.score
            )
            return F.struct(
                (end - F.length(match)).alias("start"),
                F.lit(order).alias("order"),
                end.alias("end"),
                F.lit(recognizer.kind).alias("kind"),
                F.when(recognizer.confirm(match), score).alias("score"),
            )

        offset_deltas = F.transform(
            matches, lambda match, i: F.length(F.get(gaps, i)) + F.length(match)
        )
        return F.transform(prefix_scan(offset_deltas, operator.add), build_span)

    def to_spans_or_null(matches: Column) -> Column:
        return F.when(
            F.size(matches) > 0,
            let(
                F.split(text, recognizer.pattern),
                lambda gaps: locate_matches(matches, gaps),
            ),
        )

    candidates = let(
        F.regexp_extract_all(text, F.lit(recognizer.pattern), 0), to_spans_or_null
    )
    return F.coalesce(F.when(text.rlike(recognizer.hint), candidates), F.array())
