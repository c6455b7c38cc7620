"""Tests for PII detection and redaction. All addresses, numbers and names are synthetic."""

import hashlib
import random
import re
from collections import Counter

from labtrail.llm import pii, queries
from tests.llm.corpus import (
    collect_multiset,
    documents,
    uses_python_udf,
    load_sample_documents,
)


def extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def is_luhn_valid(digits: list[int]) -> bool:
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda text: True),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text: 13 <= len(extract_digits(text)) <= 19
        and is_luhn_valid(extract_digits(text)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def find_expected_pii_spans(text: str | None) -> tuple:
    return tuple(
        (kind, *match.span())
        for kind, (pattern, is_valid) in RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )


def spans(spark, rows: list[tuple]) -> list[tuple]:
    result = pii.spans_by_document(documents(spark, rows)).collect()
    return [(row.doc_id, tuple(map(tuple, row.spans))) for row in result]


def test_fixed_rules_match_reference_regexes(spark):
    rng = random.Random(8)
    fragments = "a b@c.d _ @ . . - + ( ) 1 25 256 007 1.2.3 4111111111111111 4111-1111 +47 😀 é".split() + [
        " ",
        "\n",
    ]
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(600)]
    texts += [
        "a@b.c_d@e.f",
        "0000000000001.2.3.4 99999999999.1.1.1",
        "4111 1111 1111 1111",
    ]
    texts += ["+1 (555) 010-0000", "", None]
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        (0, "x@y.z"),
        (None, "x@y.z"),
        (None, "x@y.z"),
    ]
    actual = Counter(
        (doc_id, tuple(s for s in doc_spans if s[0] != pii.LEARNED))
        for doc_id, doc_spans in spans(spark, rows)
    )
    assert actual == Counter(
        (doc_id, find_expected_pii_spans(text)) for doc_id, text in rows
    )


def test_long_repetitive_inputs_do_not_overflow_or_hang(spark):
    prefixes = [
        "1" * 300_000,
        "1 " * 200_000,
        "a" * 300_000,
        "a." * 200_000,
        "+1" + " " * 300_000,
        "a_" * 200_000,
    ]
    rows = [
        *enumerate(f"{prefix};x@y.z" for prefix in prefixes),
        (9, "a@b" + ".c" * 200_000),
        (10, "x@y.z " * 20_000),
    ]
    spans_by_doc = dict(spans(spark, rows))
    assert all(
        spans_by_doc[doc_id] == (("email", len(prefix) + 1, len(prefix) + 6),)
        for doc_id, prefix in enumerate(prefixes)
    )
    assert spans_by_doc[9] == (("email", 0, 400_003),)
    assert len(spans_by_doc[10]) == 20_000


def test_patterns_discover_identifiers_over_multiple_iterations(spark):
    usernames = ["kari_1984", "ola.n77", "per-5521"]
    texts = [
        *(f"Please contact user u{i}@example.org soon" for i in range(20)),
        *(f"so contact user {name} today" for name in usernames),
        # This pattern only reaches the confidence threshold with the usernames found in the first iteration.
        *(
            f"signed by {name}"
            for name in [
                *usernames,
                "nils_9000",
                *(f"v{i}@example.org" for i in range(4)),
            ]
        ),
        *(f"see page ISO-{i}" for i in range(9000, 9020)),
        *(f"see page w{i}@example.org" for i in range(3)),
        "contact user support",
        "contact user 4111111111111112",
        "Elsewhere (kari_1984) too",
    ]
    detections = spans(spark, list(enumerate(texts)))
    learned_counts = Counter(
        texts[doc_id][start:end]
        for doc_id, doc_spans in detections
        for kind, start, end in doc_spans
        if kind == "learned"
    )
    assert learned_counts == {
        "kari_1984": 3,
        "ola.n77": 2,
        "per-5521": 2,
        "nils_9000": 1,
    }


def test_redaction_preserves_non_pii_content(spark):
    cases = [
        (1, "😀é x@y.z, 10.0.0.1 ü", "😀é [EMAIL], [IP] ü"),
        (1, "nothing 2.0", "nothing 2.0"),
        (None, "a@10.0.0.1.org+1 555 010 0000", "[EMAIL][PHONE]"),
        (2, "4111 1111 1111 1111", "[CARD]"),
        (2, "4111 1111 1111 1111", "[CARD]"),
        (3, None, None),
        (4, "", ""),
    ]
    docs_df = documents(spark, [case[:2] for case in cases])
    redacted_df = pii.redact(docs_df)
    assert redacted_df.dtypes == docs_df.dtypes
    assert not uses_python_udf(redacted_df)
    assert collect_multiset(redacted_df.select("doc_id", "text")) == Counter(
        case[::2] for case in cases
    )


def test_empty_table(spark):
    assert spans(spark, []) == []


def test_query_reports_fixed_rule_matches(spark, sample_data):
    data_dir = sample_data / "sf0.01"
    texts = dict(load_sample_documents(data_dir))
    rows = queries.personal_data(spark, str(data_dir)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        expected = find_expected_pii_spans(texts[row.doc_id])
        serialized_spans = ",".join(":".join(map(str, span)) for span in expected)
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert row.spans.startswith(serialized_spans)
        assert [row[f"n_{kind}"] for kind in RULES] == [
            sum(span[0] == kind for span in expected) for kind in RULES
        ]
