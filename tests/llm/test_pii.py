"""Tests for PII detection: base rules catch all well-formed PII, and the tree model finds more from format and context.

All addresses and numbers in this file are synthetic.
"""

import hashlib
import random
import re

import pytest

from playmart.llm import queries
from playmart.llm.pii import detect_pii, fit_detector
from playmart.llm.pii_candidates import CANDIDATES_SQL
from playmart.llm.pii_examples import generate_examples
from tests.building import collect_sorted
from tests.llm.building import (
    EDGE_CASE_ROWS,
    make_docs_df,
    get_executed_plan,
    sort_rows,
    generate_text,
)


def passes_luhn(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) * (1 + pos % 2), 10))
            for pos, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda value, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value, digits: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value, digits: 16 <= len(digits) <= 19 and passes_luhn(digits),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value, digits: 8 <= len(digits) <= 15),
}
REDACTION_CASES = {
    "🎵 Mail ann@example.org, from 192.0.2.7.": "🎵 Mail [EMAIL], from [IP].",
    "Pay 4111 1111 1111 1111 or +1 (202) 555-0143": "Pay [CARD] or [PHONE]",
    "Overlapping +1 555 192.0.2.17 here": "Overlapping [PHONE] here",
    "It is ann.lee [at] example [dot] org now": "It is [EMAIL] now",
    "Ask bobby at example dot com today": "Ask [EMAIL] today",
    "Seen from 2001:db8::8a2e:7334 twice": "Seen from [IP] twice",
    "Try (202) 555-0143 tonight": "Try [PHONE] tonight",
    "Please call 2025550143 tonight": "Please call [PHONE] tonight",
    "Then 3782 822463 10005 was charged": "Then [CARD] was charged",
    "From 192.0.2.17 4111111111111111 came": "From [IP] [CARD] came",
    "Both +1 (202) 555-0143 4111111111111111 leaked": "Both [PHONE] [CARD] leaked",
    "My card number 4111-1111-1111-1112 has a typo": "My card number [CARD] has a typo",
}
NON_PII_TEXTS = [
    "Your order 2025550143 has shipped",
    "The serial: 4111-1111-1111-1112 is worn",
    "Lot 4111111111111112 and the draw 12 7 33 41 5 19 28 46 3",
    "On 2021-03-14 at 12:05:33 and on 14.03.1999",
    "In version 310.412.5.700 or ISBN 978-3-161-48410-0",
    "Licensed under CC BY-NC 4.0. From 1998-2004 it cost 1.250.000 crowns",
]


def reference_pii_spans(text: str) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


@pytest.fixture(scope="module")
def examples(spark):
    return generate_examples(
        make_docs_df(
            spark, [*EDGE_CASE_ROWS, *((i, generate_text(i)) for i in range(300))]
        ),
        8000,
    )


@pytest.fixture(scope="module")
def detector(examples):
    return fit_detector(examples.filter("crc32(text) % 4 > 0"))


def test_base_spans_match_reference_rules_on_fuzzed_text(spark, detector):
    rng = random.Random(0)
    fragments = [
        *"  ..--@+()a_🎵\n01",
        "255",
        "256",
        "007",
        "1.2.3.4",
        "a@b.c",
        "4111 1111",
        "1111",
        "+49 30 1234",
    ]
    texts = [
        "".join(rng.choices([*fragments, " 4111111111111111 "], k=rng.randrange(30)))
        for _ in range(3000)
    ]
    texts += ["a@b.co 1.1.1.1, " * count for count in (128, 255, 256, 257, 700)]
    for doc_id, spans, _ in collect_sorted(
        detect_pii(make_docs_df(spark, enumerate(texts)), detector)
    ):
        assert sorted(span[:3] for span in spans if span.is_base) == sorted(
            reference_pii_spans(texts[doc_id])
        ), texts[doc_id]


def test_redacts_based_on_format_and_context(spark, detector):
    result_df = detect_pii(
        make_docs_df(spark, enumerate([*REDACTION_CASES, *NON_PII_TEXTS])), detector
    )
    assert [row[2] for row in collect_sorted(result_df)] == [
        *REDACTION_CASES.values(),
        *NON_PII_TEXTS,
    ]
    assert not re.search("Python|Arrow|hashpartitioning", get_executed_plan(result_df))


def test_obfuscated_email_detection_ignores_unrelated_text(spark, detector):
    addresses = [
        "jane At example Dot com",
        "jane at example.com",
        "jane@example Dot com",
        "jane AT example dOt org",
    ]
    texts = [
        f"Ask {address} today{suffix}"
        for suffix in ("", " (or never)")
        for address in addresses
    ]
    docs_df = make_docs_df(spark, enumerate(texts))
    candidates = collect_sorted(
        docs_df.selectExpr(
            "doc_id", f"transform({CANDIDATES_SQL}, c -> c.value) AS proposed"
        )
    )
    assert [values for _, values in candidates] == [
        [address] for address in addresses
    ] * 2
    redacted = [
        row[2].removesuffix(" (or never)")
        for row in collect_sorted(detect_pii(docs_df, detector))
    ]
    assert redacted[0] == "Ask [EMAIL] today" and redacted[:4] == redacted[4:]


def test_precision_and_recall_on_held_out_examples(spark, examples, detector):
    held_out = examples.filter("crc32(text) % 4 = 0").collect()
    result_df = detect_pii(
        make_docs_df(spark, enumerate(row.text for row in held_out)), detector
    )
    predicted_ids = {doc_id for doc_id, spans, _ in collect_sorted(result_df) if spans}
    expected_ids = {doc_id for doc_id, row in enumerate(held_out) if row.spans}
    assert len(predicted_ids & expected_ids) > 0.95 * max(
        len(predicted_ids), len(expected_ids)
    )


def test_edge_case_rows_and_long_repetitive_texts_are_not_redacted(spark, detector):
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(
            ["1 " * 100_000, "7" * 200_000, "@ (" + "a." * 100_000, "a:" * 50_000], 100
        ),
    ]
    expected = sort_rows((doc_id, [], text or "") for doc_id, text in rows)
    assert collect_sorted(detect_pii(make_docs_df(spark, rows), detector)) == expected
    assert detect_pii(make_docs_df(spark, []), detector).isEmpty()


def test_without_training_examples_detects_only_base_spans(spark):
    detector = fit_detector(generate_examples(make_docs_df(spark, []), 0))
    result_df = detect_pii(
        make_docs_df(spark, [(1, "a@example.org, call (202) 555-0143")]), detector
    )
    assert result_df.first().redacted == "[EMAIL], call (202) 555-0143"


def test_query_counts_base_spans_and_does_not_flag_clean_documents(
    spark, recorded_dir, texts
):
    actual = collect_sorted(queries.personal_data(spark, recorded_dir))
    assert [row[0] for row in actual] == list(texts)
    for doc_id, *counts, digest, spans in actual:
        base_spans = reference_pii_spans(texts[doc_id])
        serialized_spans = [":".join(map(str, span)) for span in base_spans]
        assert counts == [
            sum(span[0] == kind for span in base_spans) for kind in REFERENCE_RULES
        ]
        assert digest == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        assert [
            span for span in spans.split(",") if span in serialized_spans
        ] == serialized_spans
        assert not spans or re.search("@|[0-9.]{7}|[0-9]{4}", texts[doc_id])
