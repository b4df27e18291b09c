"""Test secret patterns and the randomness tests' power and error rate. All credentials are fake."""

import base64
import random

import numpy as np
import pytest

from creditloom.llm import randomness
from creditloom.llm.secret_scan import MAX_SCORE, compute_fdr_threshold, find_secrets
from tests.llm import plain_versions as plain
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows

ALPHABETS = {encoding.name: encoding.alphabet for encoding in randomness.ENCODINGS}

WORDS = """account balance customer request handler internal service manager default settings report
    interest payment schedule transaction record reader writer stream context session status
    """.split()


def make_random_key(rng, encoding, length):
    return "".join(rng.choices(ALPHABETS[encoding], k=length))


def make_random_identifier(rng):
    words = rng.sample(WORDS, rng.randint(3, 6))
    separator = rng.choice(["", "_", "-", "/"])
    return separator.join(map(rng.choice([str.lower, str.upper, str.title]), words))


def score_tokens(*tokens):
    data = np.frombuffer("".join(tokens).encode(), np.uint8)
    encodings, scores = randomness.score_randomness(
        data, np.array(list(map(len, tokens)))
    )
    return [randomness.ENCODINGS[index].name for index in encodings], scores


def extract_secrets(spark, texts):
    scan_rows = find_secrets(documents(spark, texts)).collect()
    return [
        (kind, texts[doc_id][start:end])
        for doc_id, secrets in scan_rows
        for kind, start, end in secrets
    ]


def test_infers_smallest_matching_alphabet():
    assert score_tokens(*ALPHABETS.values())[0] == list(ALPHABETS)
    assert score_tokens("a+b-c/d_e+f-g/h_")[1] == -np.inf


def test_random_tokens_give_standard_normal_statistics():
    lengths = np.full(4000, 64)
    alphabet_sizes = np.full(4000, 16)
    token_ids = np.repeat(np.arange(4000), lengths)
    values = np.random.default_rng(0).integers(16, size=len(token_ids))
    for z_scores in (
        randomness.uniformity_test(
            values, token_ids, lengths, alphabet_sizes, np.full(4000, 0.15)
        ),
        randomness.runs_test(values, token_ids, lengths, alphabet_sizes),
        randomness.serial_test(values, token_ids, lengths),
    ):
        assert np.mean(z_scores.from_random**2) == pytest.approx(1, abs=0.25)


@pytest.mark.parametrize(
    "token",
    [
        "DEADBEEF" * 4,
        "0" * 28 + "1F3A",
        "0123456789ABCDEF" * 2,
        "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
        "0z1y2x3w4v5u6t7s8r9q",
        "x" * 40,
        base64.b64encode(" ".join(WORDS * 8).encode()).decode().rstrip("="),
    ],
    ids=[
        "few symbols",
        "padded",
        "counting",
        "alphabet",
        "alternating",
        "constant",
        "plain text",
    ],
)
def test_patterned_tokens_have_low_randomness_scores(token):
    assert score_tokens(token)[1] < 1


def test_fdr_threshold_matches_benjamini_hochberg():
    # A score of 3.0 has a p-value of 0.00135, the rank-1 cutoff for 37 tests (0.05 / 37).
    assert compute_fdr_threshold({0: 36, 30: 1}, 0.05) == 30
    assert compute_fdr_threshold({0: 37, 30: 1}, 0.05) > MAX_SCORE
    assert compute_fdr_threshold({0: 37, 30: 1, 60: 1}, 0.05) <= 30
    assert compute_fdr_threshold({}, 0.05) > MAX_SCORE


def test_detects_standalone_keys_among_identifiers_with_high_precision_and_recall(
    spark,
):
    rng = random.Random(0)
    key_specs = [
        ("upper_hex", 40),
        ("base32", 52),
        ("base62", 32),
        ("base64", 44),
        ("base64url", 43),
    ]
    keys = [make_random_key(rng, *spec) for spec in key_specs for _ in range(60)]
    tokens = [*keys, *(make_random_identifier(rng) for _ in range(6000))]
    detected = extract_secrets(
        spark, [f"{prose(n, 5)} «{token}» ok" for n, token in enumerate(tokens)]
    )
    true_positives = [text for _, text in detected if any(text in key for key in keys)]
    assert {kind for kind, _ in detected} == {"random"} and len(
        true_positives
    ) >= 0.95 * len(detected)
    assert sum(map(len, true_positives)) >= 0.9 * sum(map(len, keys))


def test_extracts_key_from_path_and_does_not_duplicate_pattern_match(spark):
    key = make_random_key(random.Random(1), "upper_hex", 48)
    texts = [f"see /internal/service/report/{key}/status", f"secret: {key}"]
    assert sorted(extract_secrets(spark, texts)) == [("assign", key), ("random", key)]


def test_repeated_borderline_token_is_not_flagged(spark):
    rng = random.Random(2)
    background_tokens = ["".join(rng.choices("etaoinshr", k=20)) for _ in range(500)]
    borderline_token = "dermatoglyphicss"
    assert 2 < score_tokens(borderline_token)[1] < 3.6
    assert extract_secrets(spark, background_tokens + [borderline_token] * 500) == []


def test_patterns_match_expected_spans(spark):
    digest = "00ff" * 8
    cases = {
        "😀é API_Key\" = 'abc.def=g'": [("assign", 15, 24)],
        "password=short token:1234567": [],
        "token=secret=abcdefgh": [("assign", 6, 21)],
        "token=secret: abcdefgh": [],
        "to\N{KELVIN SIGN}en=abcdefgh": [],
        "AKIA" + "A" * 11 + " AKIA" + "A" * 12: [("access", 16, 32)],
        f"passwd:{digest} {digest[1:]}": [("assign", 7, 39), ("hex", 7, 39)],
        digest[:16]: [],
        digest[16:] + " ": [],
    }
    actual_df = find_secrets(documents(spark, cases))
    assert_rows(
        actual_df,
        [(doc_id, tuple(secrets)) for doc_id, secrets in enumerate(cases.values())],
    )


def test_patterns_match_reference_on_random_text_and_edge_cases(spark):
    rng = random.Random(3)
    fragments = [
        "token",
        "Secret",
        "=",
        ":",
        " ",
        "'",
        "é",
        "😀",
        "AKIA",
        "0" * 11,
        "aaaa",
        "\n",
        ".",
    ]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=60))) for doc_id in range(100, 500)
    ]
    rows += [
        *make_edge_case_documents(),
        (9, "é " * 10**6 + "token=aaaaaaaa"),
        (10, "a" * 3 * 10**6),
    ]
    actual_df = find_secrets(with_conflicting_columns(documents(spark, rows)))
    assert_rows(
        actual_df, [(row[0], tuple(plain.find_pattern_secrets(row[1]))) for row in rows]
    )


def test_empty_corpus_and_empty_documents(spark):
    assert find_secrets(documents(spark, [])).count() == 0
    assert_rows(find_secrets(documents(spark, ["", None])), [(0, ()), (1, ())])
