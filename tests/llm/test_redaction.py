"""Test that redaction replaces exactly the spans the scan reports. All credentials are fake."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from creditloom.llm.redaction import redact_secrets
from creditloom.llm.secret_scan import calibrate_thresholds, find_secrets
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    with_conflicting_columns,
)
from tests.llm.test_secret_scan import make_random_key, make_random_identifier
from tests.support import assert_rows, physical_plan, rows_of


def mask_secrets(text, secrets):
    masked_offsets = {
        offset for _, start, end in secrets for offset in range(start, end)
    }
    runs = [
        list(offsets)
        for _, offsets in groupby(range(len(text)), masked_offsets.__contains__)
    ]
    return "".join(
        "█" if run[0] in masked_offsets else text[run[0] : run[-1] + 1] for run in runs
    )


def test_merges_overlapping_and_adjacent_secrets(spark):
    digest, access_key = "00ff" * 8, "AKIA" + "A" * 12
    cases = {
        "é password='abcdefgh' 😀\n": ("é password='[REDACTED]' 😀\n", 1),
        f"token={digest}": ("token=[REDACTED]", 1),
        f"{digest}{access_key}": ("[REDACTED]", 1),
        f"{digest} {access_key}": ("[REDACTED] [REDACTED]", 2),
        "password=short": ("password=short", 0),
        "": ("", 0),
        None: (None, 0),
    }
    redacted_df = redact_secrets(documents(spark, cases).coalesce(1))
    assert_rows(redacted_df.select("text", "n_redacted"), cases.values())
    assert "Exchange" not in physical_plan(redacted_df)
    assert find_secrets(redacted_df).filter("size(secrets) > 0").isEmpty()


def test_redacts_exactly_the_reported_spans_in_full_corpus_and_shard(spark):
    rng = random.Random(0)
    fragments = [
        "token",
        "=",
        ":",
        " ",
        " ",
        "'",
        "é",
        "😀",
        "AKIA",
        "0" * 11,
        "aaaa",
        "\n",
    ]

    def make_random_text():
        standalone_tokens = [
            f" {make_random_key(rng, 'base62', 40)} ",
            f" {make_random_identifier(rng)} ",
        ]
        return "".join(rng.choices(fragments + standalone_tokens, k=40))

    texts = [make_random_text() for _ in range(400)] + [
        "é " * 10**6 + make_random_text()
    ]
    corpus_df = documents(spark, texts)
    scan_rows = find_secrets(corpus_df).collect()
    assert {secret.kind for row in scan_rows for secret in row.secrets} >= {
        "assign",
        "random",
    }
    expected = [
        (doc_id, mask_secrets(texts[doc_id], secrets))
        for doc_id, secrets in sorted(scan_rows)
    ]
    assert_rows(
        redact_secrets(corpus_df, placeholder="█").select("doc_id", "text"), expected
    )
    shard_df = redact_secrets(
        corpus_df.filter("doc_id < 3"), calibrate_thresholds(corpus_df), "█"
    )
    assert_rows(shard_df.select("doc_id", "text"), expected[:3])


def test_edge_case_documents_are_unchanged(spark):
    corpus_df = with_conflicting_columns(documents(spark, make_edge_case_documents()))
    redacted_df = redact_secrets(corpus_df.withColumn("n_redacted", F.lit("mine")))
    assert rows_of(redacted_df) == rows_of(corpus_df.withColumn("n_redacted", F.lit(0)))


def test_accepts_empty_corpus_and_rejects_too_few_thresholds(spark):
    assert redact_secrets(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="strata"):
        redact_secrets(documents(spark, []), thresholds=[30])
