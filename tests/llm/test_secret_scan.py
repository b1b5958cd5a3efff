"""Tests for secret detection and redaction on hand-written lines. All credentials are fake."""

import random
import re
from string import ascii_letters, ascii_uppercase, digits

import pytest

from scoresheet.llm.secret_examples import generate_example_findings
from scoresheet.llm.secret_scan import MASK, Forest, find_secrets, redact_secrets
from scoresheet.llm.tables import load_table
from tests.llm.support import EDGE_CASE_TEXTS, random_text, table
from tests.support import assert_same_rows, read_rows

SCHEMA = "doc_id bigint, text string, source string"
FINDINGS_SCHEMA = (
    "value string, before string, after string, path string, is_secret boolean"
)
HEX = "0123456789abcdef"


def made_up(alphabet, length, seed):
    return "".join(random.Random(seed).choices(alphabet, k=length))


def secret_lines(seed):
    """Return (line template, fake secret) pairs."""
    alphanumeric = ascii_letters + digits
    pem_boundary = "-----{} RSA PRIVATE KEY-----"
    body = "\n".join(made_up(alphanumeric, 64, seed + line) for line in range(5))
    return [
        (
            "our id is {} since May",
            "AKIA" + made_up(ascii_uppercase + digits, 16, seed),
        ),
        ("{}", "AKIA" + made_up(ascii_uppercase, 16, seed)),
        ("clone with {} today", "ghp_" + made_up(alphanumeric, 36, seed)),
        ('token = "{}"', made_up(HEX, 40, seed)),
        ("login password={} twice", made_up(HEX, 18, seed)),
        ("const apiKey = '{}';", made_up(alphanumeric, 32, seed)),
        (
            "SERVICE_2_SECRET_ACCESS_KEY={}",
            "a" + made_up(alphanumeric + "+/", 39, seed),
        ),
        ("Authorization: Bearer {}", made_up(alphanumeric, 48, seed)),
        ("mysql://app:{}@db.invalid/main", made_up(alphanumeric, 14, seed)),
        (
            "key file:\n{}\nthanks",
            f"{pem_boundary.format('BEGIN')}\n{body}\n{pem_boundary.format('END')}",
        ),
    ]


def harmless_lines(seed):
    return [
        f"see commit {made_up(HEX, 40, seed)} for details",
        f"sha256: {made_up(HEX, 64, seed)}",
        f"order {made_up(digits, 16, seed)} has shipped",
        "request "
        + "-".join(made_up(HEX, size, seed + size) for size in (8, 4, 4, 4, 12)),
        'api_key = "YOUR_API_KEY_HERE"',
        "password=xxxxxxxxxxxx",
        "token: ${ACCESS_TOKEN}",
        "call createRequestHandlerFactory2 first",
        "write to someone.42@mail3.example.com or visit https://example.com/docs/2024/index",
    ]


@pytest.fixture(scope="module")
def forest(spark):
    return Forest.fit(generate_example_findings(spark))


def test_redacts_secrets_and_preserves_non_secrets(spark, forest):
    cases = [
        (template.format(secret), template.format(MASK))
        for seed in range(30)
        for template, secret in secret_lines(seed)
    ]
    cases += [(line, line) for seed in range(30) for line in harmless_lines(seed)]
    docs_df = table(
        spark, [(n, text, "src") for n, (text, _) in enumerate(cases)], SCHEMA
    )
    redacted = dict(redact_secrets(docs_df, forest).select("doc_id", "text").collect())
    mismatches = [
        redacted[n] for n, (_, expected) in enumerate(cases) if redacted[n] != expected
    ]
    assert len(mismatches) <= 0.01 * len(cases), mismatches


def test_classifier_learns_path_features_from_custom_labels(spark):
    findings = [
        (
            made_up(HEX, 32, n),
            "token=",
            None,
            ("tests/a.py", "deploy/a.py")[n % 2],
            n % 2 == 1,
        )
        for n in range(200)
    ]
    findings += [
        (None, "", "", "", True),
        ("", "", "", "", True),
        ("abc", None, None, None, None),
    ]
    custom_forest = Forest.fit(spark.createDataFrame(findings, FINDINGS_SCHEMA))
    text = f"token={made_up(HEX, 32, -1)}"
    docs_df = table(spark, [(1, text, "pkg/test/b.py"), (2, text, "prod/b.py")], SCHEMA)
    predictions_df = find_secrets(docs_df, custom_forest).select("doc_id", "is_secret")
    assert_same_rows(predictions_df, [(1, False), (2, True)])


def test_edge_case_rows(spark, forest):
    secret = made_up(HEX, 40, 0)
    long_text = random_text(0, 200_000)
    line = f'🙂 token = "{secret}"\n'
    clean_docs = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, "a-" * 100_000),
        (21, "=:" * 100_000),
        (22, long_text),
    ]
    secret_docs = [
        (None, line),
        (30, line),
        (30, line),
        (31, f"{long_text} {line}"),
        (32, line * 3000),
    ]
    docs_df = table(
        spark, [(n, text, None) for n, text in clean_docs + secret_docs], SCHEMA
    )

    expected_spans = [
        (n, m.start(), 40) for n, text in secret_docs for m in re.finditer(secret, text)
    ]
    secrets_df = find_secrets(docs_df, forest).where("is_secret")
    assert_same_rows(secrets_df.select("doc_id", "start", "length"), expected_spans)

    redacted_df = redact_secrets(redact_secrets(docs_df, forest), forest)
    assert redacted_df.columns == docs_df.columns
    masked_docs = [(n, text.replace(secret, MASK)) for n, text in secret_docs]
    assert_same_rows(redacted_df.select("doc_id", "text"), clean_docs + masked_docs)


def test_empty_training_set_and_empty_input(spark):
    untrained = Forest.fit(spark.createDataFrame([], FINDINGS_SCHEMA))
    assert (
        find_secrets(table(spark, [(1, "a=whatever")]), untrained, path=None)
        .first()
        .is_secret
    )
    assert find_secrets(table(spark, [], SCHEMA), untrained).isEmpty()


def test_scans_corpus_without_python_udfs_or_shuffle(spark, data_root, forest, plan_of):
    docs_df = load_table(spark, str(data_root / "sf0.1"), "documents")
    secret_pattern = (
        r'(?i)(?<=token = ")[0-9a-f]{40}|(?<=password=)[0-9a-f]{18}|AKIA[A-Z0-9]{16}'
    )
    expected = [
        (row["doc_id"], match.start())
        for row in read_rows(data_root / "sf0.1", "documents")
        for match in re.finditer(secret_pattern, row["text"])
    ]
    findings_df = find_secrets(docs_df, forest)
    assert_same_rows(findings_df.where("is_secret").select("doc_id", "start"), expected)
    assert expected and findings_df.count() > 2 * len(expected)
    assert not re.search(
        "Python|Arrow|Pandas|Exchange", plan_of(redact_secrets(docs_df, forest))
    )
