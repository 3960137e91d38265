"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import hashlib
import random
import re

import pytest

from reelvotes.llm import queries
from reelvotes.llm.pii import detect_pii, fit_detector, redact
from reelvotes.llm.pii_examples import generate_synthetic_examples
from tests.compare import fetch_sql_rows, physical_plan, collect_rows
from tests.llm.samples import EDGE_CASE_TEXTS, create_documents_df


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn_check(value):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: all(float(octet) <= 255 for octet in value.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 12 <= len(extract_digits(value)) <= 19
        and passes_luhn_check(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def find_validated_spans(text):
    matches = [
        (kind, match)
        for kind, (pattern, _) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
    ]
    return sorted(
        (
            (kind, *match.span())
            for kind, match in matches
            if REFERENCE_RULES[kind][1](match[0])
        ),
        key=lambda span: span[1],
    )


@pytest.fixture(scope="module")
def detector(spark):
    return fit_detector(generate_synthetic_examples(spark))


def test_confirmed_spans_match_reference_rules_on_fuzzed_text(spark, detector):
    rng = random.Random(0)
    fragments = [
        "a",
        "é😀",
        "@",
        ".",
        "-",
        " ",
        "+",
        "_",
        "(",
        ")",
        "\n",
        "0",
        "7",
        "255",
        "256",
        "00",
        "b.c",
        "1.2",
        "4242424242424242",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        *("".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(3000)),
    ]
    texts += ["".join(rng.choices("0123456789012..  -+(", k=40)) for _ in range(1500)]
    detected_df = detect_pii(
        create_documents_df(spark, [(None, text) for text in texts]), detector
    )
    assert not re.search("Exchange|Python|Arrow", physical_plan(detected_df))
    for text, spans in collect_rows(detected_df.select("text", "spans")):
        assert [span[:3] for span in spans if span.confirmed] == find_validated_spans(
            text
        ), text


def test_classifies_ambiguous_values_by_format_and_context(spark, detector):
    pii_by_template = {
        "You can write to {} any time": "jane.roe [at] example [dot] org",
        "The office answers on {} until six": "(415) 555-0134",
        "Her mobile is {} now": "4155550134",
        "Employee SSN {} on file": "078-05-1120",
        "paid by credit card {} today": "4111.1111.1111.1111",
        "connection from {} closed": "2001:db8:85a3::8a2e:370:7334",
        "export password={} first": "hunter42x",
        "😀\ufeff{}\ufeff é": "+1 (415) 555-0134",
    }
    non_pii_texts = [
        "Your order 4155550134 has shipped",
        "It ran from 2019-03-14 12:30:15 for 365 days and cost 1 250 000",
        "Fixed in commit 9fceb02d0ae598e95dc970b74767f19372d61af8, version 10.0.19041.1",
        "Note: nothing here, see https://example.org/page",
    ]
    texts = (
        [template.format(value) for template, value in pii_by_template.items()]
        + non_pii_texts
        + [None]
    )
    redacted_df = redact(
        detect_pii(create_documents_df(spark, enumerate(texts)), detector), "{}"
    )
    assert [text for (text,) in collect_rows(redacted_df.select("text"))] == [
        *pii_by_template,
        *non_pii_texts,
        "",
    ]


def test_detector_is_accurate_on_held_out_examples(spark, detector):
    held_out_df = (
        generate_synthetic_examples(spark, 10_000)
        .subtract(generate_synthetic_examples(spark))
        .withColumnRenamed("spans", "truth")
    )
    outcomes_df = detect_pii(held_out_df, detector).selectExpr(
        "size(truth) > 0", "size(spans) > 0"
    )
    outcomes = collect_rows(outcomes_df)
    for label in (False, True):
        assert outcomes.count((label, label)) >= 0.97 * sum(
            has_pii == label for has_pii, _ in outcomes
        )


def test_handles_long_character_runs_and_many_spans(spark, detector):
    texts = [
        "7" * 200_000,
        "a" * 200_000 + " @",
        "x@y" + ".z" * 100_000,
        "+1" + " " * 200_000,
        "é a@b.c " * 20_000,
    ]
    redacted_df = redact(
        detect_pii(create_documents_df(spark, enumerate(texts)), detector), "_"
    )
    assert collect_rows(
        redacted_df.selectExpr("size(filter(spans, span -> span.confirmed))")
    ) == [
        (0,),
        (0,),
        (1,),
        (0,),
        (20_000,),
    ]
    assert redacted_df.filter("doc_id = 4").first()["text"] == "é _ " * 20_000


def test_untrained_detector_reports_confirmed_spans(spark):
    untrained_detector = fit_detector(generate_synthetic_examples(spark, 0))
    detected_df = detect_pii(
        create_documents_df(spark, [(1, "a@b.c, call (415) 555-0134")]),
        untrained_detector,
    )
    assert [span[:3] for span in detected_df.first()["spans"]] == [("email", 0, 5)]


def test_query_matches_reference_rules_on_sample_corpus(spark, medium_dir):
    results_by_doc_id = {
        row[0]: row[1:]
        for row in collect_rows(queries.personal_data(spark, medium_dir))
    }
    for doc_id, text in fetch_sql_rows(
        medium_dir, "SELECT doc_id, text FROM documents"
    ):
        *counts, digest, spans = results_by_doc_id.pop(doc_id)
        expected = [":".join(map(str, span)) for span in find_validated_spans(text)]
        assert counts == [
            sum(span.startswith(kind) for span in expected) for kind in REFERENCE_RULES
        ]
        assert digest == hashlib.sha256(",".join(expected).encode()).hexdigest()
        assert [span for span in spans.split(",") if span in expected] == expected
        assert not spans or re.search("[0-9@]", text)
    assert not results_by_doc_id
