"""Tests for the secret scanner on held-out findings. All credentials in this file are fake."""

import re
from base64 import encodebytes
from random import Random

import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import count

from loanlake.llm import queries, secret_scan
from loanlake.llm.corpus import read_table
from loanlake.llm.secret_examples import build_synthetic_findings
from tests.llm.samples import documents, make_edge_case_rows
from tests.rows import bag, collect_sorted, table

HEX_TOKEN = "9f3c1a7be04d58c2a6f1903b7d4e8c5a21b06f7d"
ALPHANUMERIC_TOKEN = "q7Xk2LpZ9vRt4MwB8nYc3HdF6sJg"
PEM_BODY = encodebytes(Random(1).randbytes(600)).decode()
PRIVATE_KEYS = [
    f"-----BEGIN PRIVATE KEY-----\n{PEM_BODY}-----END PRIVATE KEY-----",
    f"-----BEGIN RSA PRIVATE KEY-----\nProc-Type: 4,ENCRYPTED\n\n{PEM_BODY}-----END RSA PRIVATE KEY-----",
    f"-----BEGIN PGP PRIVATE KEY BLOCK-----\r\nVersion: 1.0\r\n\r\n{PEM_BODY}-----END PGP PRIVATE KEY BLOCK-----",
    f"-----BEGIN OPENSSH PRIVATE KEY-----\n{PEM_BODY.strip()}",
]
SECRETS = {
    f'é😀 token = "{HEX_TOKEN}" and more': HEX_TOKEN,
    f"export SERVICE_API_KEY={ALPHANUMERIC_TOKEN}": ALPHANUMERIC_TOKEN,
    f"curl -H 'Authorization: Bearer {ALPHANUMERIC_TOKEN}'": ALPHANUMERIC_TOKEN,
    "mysql://root:u8Rk2pQz7w@db.invalid/shop": "u8Rk2pQz7w",
    "redis://:u8Rk2pQz7w@db.invalid/0": "u8Rk2pQz7w",
    f"use ghp_{ALPHANUMERIC_TOKEN} to log in": f"ghp_{ALPHANUMERIC_TOKEN}",
    **{f"It reads\n{key}\nand so on": key for key in PRIVATE_KEYS},
}
FALSE_POSITIVES = [
    f"fixed in commit {HEX_TOKEN}",
    "request id 3f2b8c1e-7a4d-4e9b-b6c5-0d1e2f3a4b5c",
    'password = "${DATABASE_PASSWORD}"',
    'api_key = "your_api_key_here"',
    "token: xxxxxxxxxxxxxxxxxxxx",
    "new DefaultConnectionManagerProvider()",
    "Donaudampfschifffahrtsgesellschaft",
    "Author: Marianne",
]


@pytest.fixture(scope="module")
def forest(spark):
    return secret_scan.train(build_synthetic_findings(spark))


def test_model_is_accurate_on_held_out_findings(spark, forest):
    held_out = forest.with_score(
        build_synthetic_findings(spark, lines=1_500, seed=2),
        secret_scan._build_features(),
    ).toPandas()
    positive_rate = (
        (held_out.score >= secret_scan.THRESHOLD).groupby(held_out.label).mean()
    )
    assert positive_rate[1] > 0.97 and positive_rate[0] < 0.03


def test_model_serializes_to_executors_after_session_observes_metrics(spark, forest):
    spark.range(1).observe(Observation(), count("*")).collect()
    findings_df = secret_scan.scan(documents(spark, list(enumerate(SECRETS))), forest)
    assert findings_df.where("is_secret").count() == len(SECRETS)


def test_patterns_match_all_candidates_and_model_flags_only_secrets(spark, forest):
    texts = [*SECRETS, *FALSE_POSITIVES]
    findings = secret_scan.scan(
        documents(spark, list(enumerate(texts))), forest
    ).collect()
    assert {row.doc_id for row in findings} == set(range(len(texts)))
    assert {
        texts[row.doc_id]: texts[row.doc_id][row.start : row.end]
        for row in findings
        if row.is_secret
    } == SECRETS


def test_model_learns_false_positive_paths_from_reviewed_findings(spark):
    rows = [
        (n, f'token = "{HEX_TOKEN}{n}"', ("tests/keys.py", "src/keys.py")[n % 2])
        for n in range(60)
    ]
    docs = table(spark, "doc_id long, text string, path string", rows)
    reviewed_df = secret_scan.find_candidates(docs, "path").selectExpr(
        "*", "doc_id % 2 AS label"
    )
    findings_df = secret_scan.scan(
        docs, secret_scan.train(reviewed_df), path_column="path"
    )
    assert collect_sorted(findings_df, "doc_id", "is_secret") == [
        (n, n % 2 == 1) for n in range(60)
    ]


def test_redaction_masks_all_secrets_and_preserves_other_content(spark, forest):
    secret_text, masked_text = (
        f'😀 secret = "{value}"\ncommit {HEX_TOKEN}\n' * 300
        for value in (ALPHANUMERIC_TOKEN, secret_scan.MASK)
    )
    docs, expected_df = (
        documents(spark, [*make_edge_case_rows(), (1, text), (1, text), (None, text)])
        for text in (secret_text, masked_text)
    )
    redacted_df = secret_scan.redact(docs, forest)
    assert redacted_df.dtypes == docs.dtypes and bag(redacted_df) == bag(expected_df)


def test_summary_preserves_rows_with_duplicate_or_null_ids(spark, forest):
    secret_text = f'token = "{HEX_TOKEN}"\ncommit {HEX_TOKEN}'
    docs = documents(
        spark,
        [
            (1, secret_text),
            (1, secret_text),
            (1, "clean"),
            (None, secret_text),
            (None, None),
        ],
    )
    counts_df = secret_scan.summarise_findings(docs, forest).selectExpr(
        "doc_id", "n_candidates", "size(secrets)"
    )
    assert collect_sorted(counts_df) == [
        (1, 0, 0),
        (1, 2, 1),
        (1, 2, 1),
        (None, 0, 0),
        (None, 2, 1),
    ]


def test_model_without_training_data_flags_every_candidate(spark):
    fallback_model = secret_scan.train(
        build_synthetic_findings(spark, lines=10).limit(0)
    )
    docs = table(
        spark, "doc_id long, text string", [(1, FALSE_POSITIVES[0]), (2, None)]
    )
    assert collect_sorted(secret_scan.redact(docs, fallback_model)) == [
        (1, "fixed in commit [SECRET]"),
        (2, None),
    ]


def test_query_counts_secrets_in_sample_documents(spark, data_root):
    docs = read_table(spark, f"{data_root}/sf0.1", "documents").collect()
    expected = sorted(
        (doc.doc_id, len(re.findall(r'(?i)token = "[0-9a-f]{40}"', doc.text)))
        for doc in docs
    )
    assert (
        collect_sorted(
            queries.secret_findings(spark, f"{data_root}/sf0.1"), "doc_id", "n_secrets"
        )
        == expected
    )
