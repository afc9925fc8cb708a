"""Tests for credential scanning and redaction. All credentials here are fake."""

import hashlib
import random
import re

from farewind.llm import queries
from farewind.llm.credentials import redact_credentials, scan_credentials
from tests.llm.corpus import make_documents, read_table_rows
from tests.support import assert_rows_equal, collect_sorted_rows

# Maps each kind to (regex, capture group to check, minimum length of that group).
HIGH_CONFIDENCE_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}
ACCESS_ID = "AKIA" + "TEST" * 4
KEY = "MadeUp0Key" * 4


def find_high_confidence_spans(text: str) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in HIGH_CONFIDENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_report_counts_and_hashes_high_confidence_findings(spark, corpus):
    expected = []
    for doc_id, text in read_table_rows(corpus, "documents", "doc_id", "text"):
        spans = find_high_confidence_spans(text or "")
        digest = hashlib.sha256(
            ",".join("{}:{}:{}".format(*span) for span in spans).encode()
        ).hexdigest()
        expected.append(
            (
                doc_id,
                *(
                    sum(span[0] == kind for span in spans)
                    for kind in HIGH_CONFIDENCE_PATTERNS
                ),
                digest,
            )
        )
    assert_rows_equal(
        queries.credential_findings(spark, corpus).drop("spans"), expected
    )


def test_high_confidence_spans_match_reference_regexes_on_random_texts(spark):
    rng = random.Random(5)
    fragments = [
        "token",
        "SeCrEt",
        "api_Key",
        "=",
        ":",
        " ",
        '"',
        "abcd",
        "0f" * 8,
        "AKIA",
        "Z9Z9Z9",
        "🙂",
        "\n",
        "to\u212aen",
    ]
    texts = ["".join(rng.choices(fragments, k=120)) for _ in range(300)] + [
        "token=secret : abcdefghij",
        "0" * 32,
    ]
    for doc_id, spans in collect_sorted_rows(
        scan_credentials(make_documents(spark, texts)).drop("text_hash")
    ):
        actual = [
            (span["kind"], span["start"], span["end"])
            for span in spans
            if span["kind"] in HIGH_CONFIDENCE_PATTERNS
        ]
        assert actual == find_high_confidence_spans(texts[doc_id])


def test_low_confidence_findings_require_nearby_complementary_match_in_same_paragraph(
    spark,
):
    cases = {
        f"alone {KEY}": [],
        "user=ada host=db.example.test": [],
        f"pwd=abc {KEY}": [],
        f"{ACCESS_ID}\n{KEY}": [("access", ACCESS_ID), ("key", KEY)],
        f"{ACCESS_ID}\n \n{KEY}": [("access", ACCESS_ID)],
        "user=ada"
        + " " * 20
        + "pwd=abc": [("identifier", "user=ada"), ("passcode", "pwd=abc")],
        "user=ada" + " " * 21 + "pwd=abc": [],
        "🙂 password: abc, server=db:5432": [
            ("passcode", "password: abc"),
            ("endpoint", "server=db:5432"),
        ],
        "login: ada token=abcdefgh": [
            ("identifier", "login: ada"),
            ("assign", "token=abcdefgh"),
        ],
        "see pg://ada:abc@db/x": [
            ("endpoint", "pg://ada:abc@db"),
            ("identifier", "ada"),
            ("passcode", "abc"),
        ],
    }
    texts = list(cases)
    for doc_id, spans in collect_sorted_rows(
        scan_credentials(make_documents(spark, texts), reach=20).drop("text_hash")
    ):
        text = texts[doc_id]
        assert [
            (span["kind"], text[span["start"] : span["end"]]) for span in spans
        ] == cases[text]


def test_redaction_replaces_each_merged_span_once_and_preserves_other_data(spark):
    texts = [
        f'\ufeff🙂 token = "{"0f" * 20}" é {ACCESS_ID}\ufeff',
        ACCESS_ID,
        "user=ada pwd=abc " * 3000,
        "clean",
        None,
    ]
    docs_df = make_documents(spark, texts).selectExpr(
        "*", "7L AS n_chars", "'own' AS spans", "'own' AS redacted"
    )
    expected = ['\ufeff🙂 #" é #\ufeff', "#", "# # " * 3000]
    rows = [(doc_id, text, len(text)) for doc_id, text in enumerate(expected)] + [
        (3, "clean", 7),
        (4, None, 7),
    ]
    assert_rows_equal(
        redact_credentials(docs_df, "#", length_column="n_chars"),
        [(*row, "own", "own") for row in rows],
    )
