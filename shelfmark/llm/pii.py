"""PII detection and redaction using only built-in Spark functions.

A regular expression finds candidate spans, a validator such as a checksum confirms them, and context
words adjust their score. All patterns run in linear time and constant stack space on any input.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    element_at,
    forall,
    format_string,
    greatest,
    isnotnull,
    least,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    substr,
    transform,
    translate,
    try_element_at,
    when,
)

from shelfmark.functions.values import evaluate_once, is_true

# Context window size on each side of a span, and the score adjustments for positive and negative context.
CONTEXT_CHARACTERS = 40
SUPPORT, DOUBT = 0.3, -0.2
NEGATIVE_CONTEXT_WORDS = "example|sample|dummy|test|version|order|invoice|isbn|serial"

_SPANS_TYPE = (
    "array<struct<start: int, rank: int, kind: string, end: int, score: double>>"
)


@dataclass(frozen=True)
class PiiRecognizer:
    """Detection rules for one kind of PII.

    `confirms` validates a match of `pattern`, and `score` is its base score before context adjustments.
    `context` matches the positive context words. `sign` is a cheap prefilter pattern: texts that do not
    match it are skipped.
    """

    kind: str
    sign: str
    pattern: str
    confirms: Callable[[Column], Column]
    score: float
    context: str


def passes_luhn(digits: Column) -> Column:
    """Check whether a string of digits ends in a valid Luhn check digit."""

    def get_digit_value(digit: Column, index: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(index % 2 == 1, doubled).otherwise(digit).cast("int")

    digit_values = transform(split(reverse(digits), ""), get_digit_value)
    return aggregate(digit_values, lit(0), lambda acc, x: acc + x) % 10 == 0


def passes_mod_97(iban: Column) -> Column:
    """Check whether an uppercase alphanumeric string has valid IBAN check digits (ISO 7064)."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = conv(character, 36, 10).cast("int")
        return (remainder * when(character > "9", 100).otherwise(10) + value) % 97

    rotated = concat(substr(iban, lit(5)), left(iban, lit(4)))
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1


def _keep_chars(allowed: str, match: Column) -> Column:
    return regexp_replace(match, f"[^{allowed}]", "")


def _is_ip_address(match: Column) -> Column:
    return forall(
        split(match, r"\."), lambda octet: is_true(octet.try_cast("int") <= 255)
    )


def _is_card(match: Column) -> Column:
    return evaluate_once(
        _keep_chars("0-9", match),
        lambda digits: length(digits).between(14, 19) & passes_luhn(digits),
    )


def _is_phone(match: Column) -> Column:
    return length(_keep_chars("0-9", match)).between(10, 15)


def _is_iban(match: Column) -> Column:
    return evaluate_once(
        _keep_chars("0-9A-Z", match),
        lambda iban: length(iban).between(15, 34) & passes_mod_97(iban),
    )


def _is_social_security_number(match: Column) -> Column:
    """Reject SSNs with an all-zero group or an area number of 666 or 900-999."""
    return ~match.rlike("^(000|666|9)|-00-|-0000")


def _is_secret(match: Column) -> Column:
    return match.rlike("[0-9]") & match.rlike("[A-Za-z]")


RECOGNIZERS = (
    PiiRecognizer(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        isnotnull,
        0.8,
        "e?mail|contact|write|reply",
    ),
    PiiRecognizer(
        "ip",
        r"\.[0-9]",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _is_ip_address,
        0.7,
        "ip|address|host|client",
    ),
    PiiRecognizer(
        "card",
        "[0-9]",
        "[0-9](?:[ -]?[0-9])++",
        _is_card,
        0.7,
        "card|credit|debit|visa|mastercard|amex",
    ),
    PiiRecognizer(
        "phone",
        r"\+",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _is_phone,
        0.7,
        "phone|tel|call|mobile|fax",
    ),
    PiiRecognizer(
        "iban",
        "[0-9][0-9]",
        r"\b[A-Z]{2}[0-9]{2}(?:[0-9A-Z]{11,30}|(?: [0-9A-Z]{4}){2,7}(?: [0-9][0-9A-Z]{0,2})?)\b",
        _is_iban,
        0.8,
        "iban|account|bank|transfer",
    ),
    PiiRecognizer(
        "ssn",
        "-[0-9]",
        "(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        _is_social_security_number,
        0.4,
        "ssn|social security",
    ),
    PiiRecognizer(
        "secret",
        "[0-9]",
        "(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{20,}+",
        _is_secret,
        0.3,
        "key|apikey|token|secret|password|bearer",
    ),
)


def detect_pii(
    documents: DataFrame,
    min_score: float = 0.5,
    recognizers: Sequence[PiiRecognizer] = RECOGNIZERS,
) -> DataFrame:
    """Add `spans`: the `kind`, `start`, exclusive `end` and `score` of each PII match in `text`.

    Positions are zero-based code point offsets. Matches of one kind are leftmost and non-overlapping, and
    a match that fails validation is dropped entirely. Different kinds may overlap. Spans are sorted by
    start, then by recognizer order. Emails, IP addresses, cards, phone numbers and IBANs meet the default
    `min_score` in any context, whereas the other kinds need positive context to reach it.

    Null or empty text has no spans. All rows are preserved, including duplicates, and there is no shuffle.
    An existing `spans` column is replaced, and empty input produces empty output.
    """
    text = coalesce(col("text").cast("string"), lit(""))
    all_spans = concat(
        *(_spans(text, recognizer, rank) for rank, recognizer in enumerate(recognizers))
    )
    filtered_spans = sort_array(
        F.filter(all_spans, lambda span: span["score"] >= min_score)
    )
    fields = ("kind", "start", "end", "score")
    return documents.withColumn(
        "spans",
        transform(
            filtered_spans,
            lambda span: struct(*(span[name].alias(name) for name in fields)),
        ),
    )


def redact(text: Column, spans: Column) -> Column:
    """Replace each span with a placeholder such as `[email]`. Overlapping spans share the first placeholder."""

    def redact_span(acc: Column, span: Column) -> Column:
        preceding_text = substr(text, acc["end"] + 1, span["start"] - acc["end"])
        segment = when(
            span["start"] >= acc["end"],
            concat(preceding_text, format_string("[%s]", span["kind"])),
        )
        redacted = concat_ws("", acc["text"], segment)
        return struct(
            redacted.alias("text"), greatest(acc["end"], span["end"]).alias("end")
        )

    initial_state = struct(lit("").alias("text"), lit(0).alias("end"))
    return aggregate(
        spans,
        initial_state,
        redact_span,
        lambda acc: concat(acc["text"], substr(text, acc["end"] + 1)),
    )


def _spans(text: Column, recognizer: PiiRecognizer, rank: int) -> Column:
    """Return one recognizer's validated spans, deriving positions from the lengths of matches and gaps."""

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, index: Column) -> Column:
            fields = {
                "start": end - length(matches[index]),
                "rank": lit(rank),
                "kind": lit(recognizer.kind),
                "end": end,
                "score": _score_with_context(recognizer, gaps[index], gaps[index + 1]),
            }
            is_valid = recognizer.confirms(matches[index])
            return when(
                is_valid, struct(*(value.alias(name) for name, value in fields.items()))
            )

        segment_lengths = transform(
            matches, lambda match, index: length(gaps[index]) + length(match)
        )
        return F.filter(
            transform(_cumulative_sum(segment_lengths), build_span),
            lambda span: span.isNotNull(),
        )

    def build_spans_if_matched(matches: Column) -> Column:
        valid_spans = evaluate_once(
            split(text, recognizer.pattern), lambda gaps: build_spans(matches, gaps)
        )
        return when(size(matches) > 0, valid_spans)

    spans = evaluate_once(
        regexp_extract_all(text, lit(recognizer.pattern), 0), build_spans_if_matched
    )
    return coalesce(when(text.rlike(recognizer.sign), spans), array().cast(_SPANS_TYPE))


def _score_with_context(
    recognizer: PiiRecognizer, before: Column, after: Column
) -> Column:
    window_size = lit(CONTEXT_CHARACTERS)
    context = concat_ws(" ", right(before, window_size), left(after, window_size))

    def get_adjustment(pattern: str, delta: float) -> Column:
        return when(
            context.rlike(rf"(?i)(?<!\p{{L}})({pattern})(?!\p{{L}})"), delta
        ).otherwise(0)

    score = (
        recognizer.score
        + get_adjustment(recognizer.context, SUPPORT)
        + get_adjustment(NEGATIVE_CONTEXT_WORDS, DOUBT)
    )
    return F.round(least(score, lit(1.0)), 2)


def _cumulative_sum(numbers: Column) -> Column:
    """Return the cumulative sums of a non-empty array, working in blocks because each append makes a copy."""

    def append_block_sums(totals: Column, block: Column) -> Column:
        carry = array(coalesce(try_element_at(totals, lit(-1)), lit(0)))
        block_sums = aggregate(
            block, carry, lambda acc, x: array_append(acc, element_at(acc, -1) + x)
        )
        return concat(totals, F.slice(block_sums, 2, size(block)))

    def sum_in_blocks(values: Column) -> Column:
        block_size = ceil(sqrt(size(values))).cast("int")
        blocks = transform(
            sequence(lit(1), size(values), block_size),
            lambda start: F.slice(values, start, block_size),
        )
        return aggregate(blocks, array().cast("array<int>"), append_block_sums)

    return evaluate_once(numbers, sum_in_blocks)
