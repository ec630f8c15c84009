"""Tests for PII detection against a Python regex reference. All addresses, numbers and keys are fake."""

import hashlib
import random
import re

from pyspark.sql.functions import col

from shelfmark.llm.corpus import personal_data_report
from shelfmark.llm.pii import detect_pii, redact
from tests.llm.corpora import read_test_rows, create_text_df, with_clashing_columns
from tests.support import assert_rows, get_test_data_dir, get_physical_plan


def extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match)]


def is_card(match):
    luhn_sum = sum(
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(extract_digits(match)[::-1])
    )
    return 14 <= len(extract_digits(match)) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 10 <= len(extract_digits(match)) <= 15,
    ),
}


def by_hand(doc_id, text):
    spans = sorted(
        (match.start(), rank, kind, match.end())
        for rank, (kind, (pattern, is_valid)) in enumerate(REFERENCE_RULES.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )
    serialized = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)
    return (
        doc_id,
        *(serialized.count(kind) for kind in REFERENCE_RULES),
        hashlib.sha256(serialized.encode()).hexdigest(),
    )


def collect_pii_spans(spark, texts, **options):
    rows = detect_pii(create_text_df(spark, texts), **options).collect()
    return [
        [(span.kind, row.text[span.start : span.end], span.score) for span in row.spans]
        for row in rows
    ]


def test_report_matches_reference_without_udfs_or_shuffles(spark):
    report_df = personal_data_report(spark, get_test_data_dir("sf0.01"))
    assert_rows(
        report_df.drop("spans"),
        [by_hand(row["doc_id"], row["text"]) for row in read_test_rows("documents")],
    )
    assert not re.search("Python|Pandas|Arrow|Exchange", get_physical_plan(report_df))


def test_report_matches_reference_on_random_pii_fragments(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        *" .-+@_(😀é\n",
        "a@b.c",
        "1.2.3.4",
        "0000000000255",
        "256",
        "4111 1111 1111 1111",
        "example ",
    ]
    fragments += ["+1 (202) 555-0100", "0", "x", "99999999999999999999"]
    texts = [
        None,
        "",
        "a@b.c_d@e.f",
        *("".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(1500)),
    ]
    create_text_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    assert_rows(
        personal_data_report(spark, str(tmp_path)).drop("spans"),
        map(by_hand, range(len(texts)), texts),
    )


def test_validates_checksums_and_adjusts_scores_by_context(spark):
    cases = {
        "pay 4111-1111-1111-1111 now": [("card", "4111-1111-1111-1111", 0.7)],
        "VISA 4111111111111111": [("card", "4111111111111111", 1.0)],
        "order 4111111111111111": [("card", "4111111111111111", 0.5)],
        "card 4111111111111112": [],
        "to GB82 WEST 1234 5698 7654 32 EUR": [
            ("iban", "GB82 WEST 1234 5698 7654 32", 0.8)
        ],
        "IBAN GB83WEST12345698765432": [],
        "part 123-45-6789": [],
        "SSN: 123-45-6789 or 666-45-6789": [("ssn", "123-45-6789", 0.7)],
        'api_key="a1b2c3d4e5f6a7b8c9d0e1"': [("secret", "a1b2c3d4e5f6a7b8c9d0e1", 0.6)],
        "monkeys a1b2c3d4e5f6a7b8c9d0e1": [],
    }
    assert dict(zip(cases, collect_pii_spans(spark, cases))) == cases
    assert collect_pii_spans(spark, ["order 4111111111111111"], min_score=0.6) == [[]]


def test_handles_very_long_and_adversarial_texts(spark):
    texts = [
        "a" * 10**6 + " @",
        "1 " * 10**6,
        "1" * 10**6 + ".1",
        "x@" + "a." * 10**6,
        "é a@b.c" * 30_000,
    ]
    assert [len(spans) for spans in collect_pii_spans(spark, texts)] == [
        0,
        0,
        0,
        1,
        30_000,
    ]


def test_redacts_pii_and_preserves_other_columns(spark):
    texts = [None, "", "😀 a@b.c, 1.2.3.4@b.c or 10.0.0.1.", "nothing"] * 2
    pii_df = detect_pii(with_clashing_columns(create_text_df(spark, texts)))
    redacted_rows = pii_df.select(redact(col("text"), col("spans")), "score").collect()
    assert redacted_rows == [
        (text, "score")
        for text in [None, "", "😀 [email], [email] or [ip].", "nothing"] * 2
    ]
    assert detect_pii(create_text_df(spark, [])).isEmpty()
