"""Tests for rule counts against a Python reference, and calibration against the exact binomial CDF."""

import math
import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from creditloom.llm import quality_rules as rules
from tests.llm.plain_versions import base_counts
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    prose,
    with_conflicting_columns,
)
from tests.support import make_df, physical_plan, rows_of

LABEL_SCHEMA = "doc_id bigint, is_good boolean"
BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)

# With only this rule, level `n` rejects documents with more than `20 - n` flaws.
FLAW_RULES = [rules.Rule("max_flaws", "flaws", "one", 20, 0)]
FLAW_METRICS_SCHEMA = (
    "doc_id bigint, stratum string, flaws int, one int, base_failed boolean"
)


def exact_binomial_cdf(successes, trials, prob):
    prob = Fraction(prob).limit_denominator(10**10)
    success_weight = prob.numerator
    failure_weight = prob.denominator - prob.numerator
    terms = (
        math.comb(trials, k) * success_weight**k * failure_weight ** (trials - k)
        for k in range(successes + 1)
    )
    return sum(terms) / prob.denominator**trials


def calibrate(spark, strata):
    """Calibrate `FLAW_RULES` on the flaw counts of each stratum's good and bad documents."""
    cases = [
        (stratum, flaws, is_good)
        for stratum, counts_by_label in strata.items()
        for is_good, counts in zip((True, False), counts_by_label)
        for flaws in counts
    ]
    rows = [
        (n, stratum, flaws, 1, False) for n, (stratum, flaws, _) in enumerate(cases)
    ]
    metrics = make_df(spark, FLAW_METRICS_SCHEMA, rows)
    labels = make_df(
        spark, LABEL_SCHEMA, [(n, case[2]) for n, case in enumerate(cases)]
    )
    return {
        row.stratum: row
        for row in rules.calibrate_cutoffs(metrics, labels, FLAW_RULES).collect()
    }


def test_counts_match_reference_for_edge_case_and_repetitive_texts(spark):
    rng = random.Random(0)
    fragments = ["a ", "b ", "a b c d e ", "\n", " \n", "x\r\n", "#", "<é>", "ab "]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(300)]
    rows = make_edge_case_documents() + list(enumerate(texts, 10))
    metrics = rules.measure_documents(with_conflicting_columns(documents(spark, rows)))
    expected = Counter((doc_id, *base_counts(text)) for doc_id, text, *_ in rows)
    assert rows_of(metrics, "doc_id", *BASE_COLUMNS) == expected


def test_binomial_cdf_and_upper_bound_are_exact(spark):
    cases = [(0, 1), (0, 59), (3, 10), (10, 10), (90, 2000)]
    k, n = F.col("k"), F.col("n")
    actual = make_df(spark, "k bigint, n bigint", cases).select(
        k,
        n,
        rules.binomial_cdf(k, n, F.lit(0.05)),
        rules.binomial_upper_bound(k, n, 0.01),
    )
    for successes, trials, cdf, bound in actual.collect():
        assert cdf == pytest.approx(exact_binomial_cdf(successes, trials, 0.05))
        assert exact_binomial_cdf(successes, trials, bound) == pytest.approx(
            0.01 if bound < 1 else 1, 1e-5
        )


def test_cutoffs_tighten_only_while_risk_bound_holds(spark):
    overlapping = ([0] * 900 + list(range(1, 21)) * 5, list(range(1, 21)) * 50)
    strata = {
        "overlapping": overlapping,
        None: ([4] * 200, [10] * 9),
        "few": ([0] * 30, [20] * 30),
    }
    actual = calibrate(spark, strata)
    assert set(actual) == {"overlapping", None}

    max_good_rejected = max(
        k for k in range(0, 60, 5) if exact_binomial_cdf(k, 1000, 0.05) <= 0.05 / 2
    )
    assert actual["overlapping"].good_rejected == max_good_rejected == 35
    assert actual["overlapping"].cutoffs.max_flaws == 13
    assert (actual[None].good_rejected, actual[None].bad_rejected) == (0, 9)
    assert actual[None].cutoffs.max_flaws == 7
    assert all(row.risk_bound <= 0.05 for row in actual.values())


def test_more_strata_require_more_labels_per_stratum(spark):
    minimal_sample = ([0] * 59, [20])
    assert set(calibrate(spark, {"a": minimal_sample})) == {"a"}
    assert set(calibrate(spark, {"a": minimal_sample, "b": ([0] * 72, [20])})) == {"b"}


def test_multiple_testing_correction_excludes_strata_too_small_to_pass(spark):
    undersized_strata = {f"rare {n}": ([0] * 3, [20]) for n in range(200)}
    assert set(calibrate(spark, {"a": ([0] * 59, [20]), **undersized_strata})) == {"a"}
    eligible_strata = dict.fromkeys("abc", ([0] * 72, [20]))
    assert not calibrate(spark, eligible_strata | undersized_strata)


def test_cutoffs_are_applied_per_stratum(spark):
    # Synthetic symbol-heavy texts: junk in one stratum and normal in the other.
    def make_symbol_text(seed):
        return prose(seed, 40).replace(" ", "# ")

    rows = [(n, prose(n, 40), "prose") for n in range(100)]
    rows += [(n, make_symbol_text(n), "code") for n in range(100, 200)]
    rows += [(n, make_symbol_text(n), "prose") for n in range(200, 210)]
    labels = [(n, n < 200) for n in range(205)] + [
        (0, False),
        (None, True),
        (206, None),
    ]
    rows += [
        (300, make_symbol_text(0), None),
        (301, None, "prose"),
        (None, prose(0, 40), "prose"),
    ]
    metrics = rules.measure_documents(documents(spark, rows))
    cutoffs = rules.calibrate_cutoffs(metrics, make_df(spark, LABEL_SCHEMA, labels))
    result = rules.apply_cutoffs(metrics, cutoffs)
    rejected = dict(
        result.filter("NOT kept").select("doc_id", "failed_rules").collect()
    )
    assert rejected == {301: [], **dict.fromkeys(range(200, 210), ["max_symbol_share"])}
    assert "Python" not in physical_plan(result)

    conflicting_names = ("cutoffs", "key", "row", "odd.name", "kept", "failed_rules")
    with_conflicts = metrics.select(
        "*", *[F.lit("mine").alias(name) for name in conflicting_names]
    )
    conflict_result = rules.apply_cutoffs(with_conflicts, cutoffs)
    assert (
        conflict_result.columns == with_conflicts.columns
        and conflict_result.first()[-6:-2] == ("mine",) * 4
    )
    assert rows_of(conflict_result, *result.columns) == rows_of(result)


@pytest.mark.parametrize("texts", [[], [prose(0, 40)]])
def test_no_labels(spark, texts):
    metrics = rules.measure_documents(documents(spark, texts))
    cutoffs = rules.calibrate_cutoffs(metrics, make_df(spark, LABEL_SCHEMA, []))
    assert rules.apply_cutoffs(metrics, cutoffs).filter("kept").count() == len(texts)
