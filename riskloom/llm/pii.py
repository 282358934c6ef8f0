"""PII detection and masking using only DataFrame expressions, with no shuffle.

Regexes find candidate spans, checksums and range checks validate them, and context words adjust
the score. The patterns avoid backtracking and match only at the start of a character run, so very
long runs of letters or digits take linear time and cannot overflow the stack.
"""

import operator
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.columns import let, prefix_scan, sanitized_text, with_struct_fields

CONTEXT_CHARACTERS = 40
CONTEXT_WEIGHT = 0.35

# Context words that suggest a number is not PII.
NEGATIVE_CONTEXT_WORDS = (
    "invoice",
    "isbn",
    "order",
    "serial",
    "sku",
    "tracking",
    "version",
)

_SPANS_SCHEMA = (
    "array<struct<start: int, place: int, end: int, kind: string, score: double>>"
)


def passes_luhn(digits: Column) -> Column:
    """Check whether a digit string ends in a valid Luhn check digit."""

    def weight_digit(digit: Column, i: Column) -> Column:
        value = (F.ascii(digit) - ord("0")) * (i % 2 + 1)
        return F.when(value > 9, value - 9).otherwise(value)

    values = F.transform(F.split(F.reverse(digits), ""), weight_digit)
    return F.aggregate(values, F.lit(0), lambda acc, value: acc + value) % 10 == 0


def passes_mod_97(iban: Column) -> Column:
    """Validate the check digits of an IBAN without spaces. Letters A-Z map to 10-35."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        code = F.ascii(character)
        as_letter = remainder * 100 + code - ord("A") + 10
        return (
            F.when(code <= ord("9"), remainder * 10 + code - ord("0")).otherwise(
                as_letter
            )
            % 97
        )

    rotated = F.concat(F.substr(iban, F.lit(5)), F.left(iban, F.lit(4)))
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _is_ip(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(14, 19) & passes_luhn(
        _extract_digits(match)
    )


def _is_phone(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(10, 15)


def _is_local_phone(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(9, 12)


def _is_iban(match: Column) -> Column:
    iban = F.replace(match, F.lit(" "))
    return F.length(iban).between(15, 34) & passes_mod_97(iban)


def _is_ssn(match: Column) -> Column:
    return ~match.rlike("^(000|666|9)|-00-|-0000")


def _has_letters_and_digits(match: Column) -> Column:
    return match.rlike("[0-9]") & match.rlike("[A-Za-z]")


@dataclass(frozen=True)
class Recogniser:
    """Detection rule for one kind of PII.

    ``confirm`` validates a match, and ``score`` is its score before context adjustment. ``clue``
    is a cheap prefilter regex that every match contains, so texts without it are skipped.
    """

    kind: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    context_words: tuple[str, ...]
    clue: str = "[0-9]"


_CARD_CONTEXT_WORDS = (
    "amex",
    "card",
    "carte",
    "credit",
    "karte",
    "mastercard",
    "tarjeta",
    "visa",
)
_PHONE_CONTEXT_WORDS = (
    "call",
    "fax",
    "mobile",
    "phone",
    "tel",
    "telefon",
    "teléfono",
    "téléphone",
)

# Validated matches of the base kinds are reported regardless of score.
BASE_RECOGNISERS = (
    Recogniser(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        F.isnotnull,
        0.85,
        ("contact", "correo", "courriel", "email", "mail"),
        clue="@",
    ),
    Recogniser(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _is_ip,
        0.6,
        ("address", "client", "host", "ip", "server"),
    ),
    Recogniser(
        "card", r"[0-9](?:[\x20-]?[0-9])++", _is_card, 0.65, _CARD_CONTEXT_WORDS
    ),
    Recogniser(
        "phone", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone, 0.65, _PHONE_CONTEXT_WORDS
    ),
)

# These kinds are filtered by score; those starting below 0.5 need a context word to be reported.
# The first two catch card and phone numbers that a base pattern merges with an adjacent number.
SCORED_RECOGNISERS = (
    Recogniser(
        "card_number",
        r"(?<![0-9])[2-6][0-9]{3}(?:[0-9]{10,15}|(?:[\x20-][0-9]{4}){3})(?![0-9])",
        _is_card,
        0.55,
        _CARD_CONTEXT_WORDS,
    ),
    Recogniser(
        "phone_number",
        r"\+[0-9]{1,3}[\x20.-]?\(?[0-9]{3}\)?[\x20.-]?[0-9]{3}[\x20.-]?[0-9]{4}(?![0-9])",
        _is_phone,
        0.55,
        _PHONE_CONTEXT_WORDS,
    ),
    Recogniser(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?\b",
        _is_iban,
        0.9,
        ("account", "bank", "compte", "cuenta", "iban", "konto"),
    ),
    Recogniser(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        _is_ssn,
        0.5,
        ("social security", "ssn", "taxpayer"),
    ),
    Recogniser(
        "local_phone",
        r"(?<![0-9+(])(?<![0-9)][\x20.-])\(?[0-9]{2,5}\)?(?:[\x20./-][0-9]{2,8}){1,4}+(?![0-9])",
        _is_local_phone,
        0.3,
        _PHONE_CONTEXT_WORDS,
    ),
    Recogniser(
        "credential",
        r"""(?<=[=:]\x20?["']?)[A-Za-z0-9_+/-]{12,}+""",
        _has_letters_and_digits,
        0.3,
        ("key", "passwd", "password", "secret", "token"),
    ),
    Recogniser(
        "access_key", r"\bAKIA[A-Z0-9]{16}\b", F.isnotnull, 0.85, ("key",), clue="AKIA"
    ),
)

BASE_KINDS = tuple(recogniser.kind for recogniser in BASE_RECOGNISERS)


def detect_pii(documents: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Add ``pii_spans``: the ``kind``, ``start``, ``end`` and ``score`` of each match in ``text``.

    Offsets are zero-based code point positions with an exclusive end. Spans are sorted by start,
    then by recogniser order. Matches of one kind are leftmost and never overlap; a match that
    fails validation is dropped, and no part of it is rescanned for that kind. Spans from scored
    recognisers are dropped if they are contained in a base span.

    Null or empty texts have no spans, and long texts are not truncated. Duplicate rows are
    preserved, and an existing ``pii_spans`` column is overwritten.
    """
    spans = let(sanitized_text(), lambda text: _find_all_spans(text, min_score))
    return with_struct_fields(documents, F.struct(spans.alias("pii_spans")))


def mask_pii(documents: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Replace each PII span in ``text`` with its kind in brackets, such as ``[EMAIL]``.

    Overlapping spans are merged into one mask labelled with the first span's kind. Texts without
    spans (including nulls), all other columns and duplicate rows are preserved.
    """

    def mask_text(text: Column) -> Column:
        def apply_masks(spans: Column) -> Column:
            return F.when(F.size(spans) > 0, _mask_spans(text, spans)).otherwise(
                F.col("text")
            )

        return let(_find_all_spans(text, min_score), apply_masks)

    return documents.withColumn("text", let(sanitized_text(), mask_text))


def _find_all_spans(text: Column, min_score: float) -> Column:
    by_prefilter: dict[str, list[Column]] = {}
    for priority, recogniser in enumerate(BASE_RECOGNISERS + SCORED_RECOGNISERS):
        threshold = 0.0 if recogniser in BASE_RECOGNISERS else min_score
        by_prefilter.setdefault(recogniser.clue, []).append(
            _find_spans(text, recogniser, priority, threshold)
        )
    span_arrays = (
        _spans_if(text.rlike(prefilter), F.concat(*spans))
        for prefilter, spans in by_prefilter.items()
    )
    return F.transform(
        let(F.sort_array(F.concat(*span_arrays)), _drop_covered_spans),
        lambda span: F.struct(
            *(span[n].alias(n) for n in ("kind", "start", "end", "score"))
        ),
    )


def _drop_covered_spans(spans: Column) -> Column:
    def is_base(span: Column) -> Column:
        return span["place"] < len(BASE_RECOGNISERS)

    def drop_covered(max_ends: Column) -> Column:
        return F.filter(
            spans, lambda span, i: is_base(span) | (span["end"] > max_ends[i])
        )

    base_ends = F.transform(
        spans, lambda span: F.when(is_base(span), span["end"]).otherwise(0)
    )
    return let(prefix_scan(base_ends, F.greatest), drop_covered)


def _find_spans(
    text: Column, recogniser: Recogniser, priority: int, min_score: float
) -> Column:
    """Find one recogniser's spans, deriving offsets from cumulative match and gap lengths."""

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            fields = F.struct(
                (end - F.length(matches[i])).alias("start"),
                F.lit(priority).alias("place"),
                end.alias("end"),
                F.lit(recogniser.kind).alias("kind"),
                _score_with_context(recogniser, gaps[i], gaps[i + 1]).alias("score"),
            )
            return F.when(recogniser.confirm(matches[i]), fields)

        lengths = F.transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        candidates = F.transform(prefix_scan(lengths, operator.add), build_span)
        return F.filter(candidates, lambda span: span["score"] >= min_score)

    def matches_to_spans(matches: Column) -> Column:
        gaps = F.split(text, recogniser.pattern)
        return _spans_if(
            F.size(matches) > 0,
            let(gaps, lambda bound_gaps: build_spans(matches, bound_gaps)),
        )

    return let(
        F.regexp_extract_all(text, F.lit(recogniser.pattern), 0), matches_to_spans
    )


def _spans_if(condition: Column, spans: Column) -> Column:
    return F.when(condition, spans).otherwise(F.array().cast(_SPANS_SCHEMA))


def _score_with_context(
    recogniser: Recogniser, before: Column, after: Column
) -> Column:
    context_size = F.lit(CONTEXT_CHARACTERS)
    context = F.concat_ws(
        " ", F.substr(before, -context_size), F.left(after, context_size)
    )

    def contains_any(words: tuple[str, ...]) -> Column:
        return context.rlike(rf"(?iu)(?<!\p{{L}})({'|'.join(words)})(?!\p{{L}})").cast(
            "int"
        )

    evidence = contains_any(recogniser.context_words) - contains_any(
        NEGATIVE_CONTEXT_WORDS
    )
    score = F.round(recogniser.score + CONTEXT_WEIGHT * evidence, 2)
    return F.greatest(F.least(score, F.lit(1.0)), F.lit(0.0))


def _mask_spans(text: Column, spans: Column) -> Column:
    """Replace spans with masks, slicing the text as UTF-32 for constant-time offset lookups."""

    def build_masked_text(utf32: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # The decoder strips one leading BOM, so prepend one to preserve any in the text.
            bom = F.lit("\ufeff".encode("utf-32-be"))
            segment = F.substring(utf32, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(bom, segment), "UTF-32")

        def mask_segment(span: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            mask = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.when(
                span["start"] >= prev_end,
                F.concat(slice_text(prev_end, span["start"]), mask),
            )

        suffix = slice_text(F.element_at(max_ends, -1), F.length(text))
        return F.concat(F.array_join(F.transform(spans, mask_segment), ""), suffix)

    max_ends = prefix_scan(spans["end"], F.greatest)
    return let(
        F.encode(text, "UTF-32"),
        lambda utf32: let(max_ends, lambda ends: build_masked_text(utf32, ends)),
    )
