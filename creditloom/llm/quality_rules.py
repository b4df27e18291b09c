"""Quality rules with cutoffs calibrated to bound the false rejection rate of good documents.

Each rule has a range of reasonable cutoffs, and all rules tighten together in `NUM_LEVELS` steps.
Each level gets an exact binomial test per stratum on labelled documents held out from rule design
("Learn then Test", Angelopoulos et al., 2021). Levels are nested and use fixed-sequence testing,
which needs no multiplicity correction. A Bonferroni correction is applied across strata, excluding
those with too few labels to ever pass (Tarone, 1990). The guarantee therefore holds for all strata
simultaneously, whichever certified level is selected for each.

Implemented with native Spark expressions, without UDFs.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom.llm.corpus import WORD_PATTERN, let, null_safe_key, null_to_empty, words
from creditloom.operators.joins import lookup_join
from creditloom.runtime import materialize

NUM_LEVELS = 20

# Settings for the base rules, which apply to every stratum.
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5

SYMBOL_PATTERN = r"[#*$%&|<>]"


@dataclass(frozen=True)
class Rule:
    """A limit on `count / total`: an upper bound if `loosest > strictest`, else a lower bound."""

    name: str
    count: str
    total: str
    loosest: float
    strictest: float

    def cutoff(self, level: Column) -> Column:
        """Interpolate the cutoff for a level from 0 (loosest) to `NUM_LEVELS` (strictest)."""
        return self.loosest + (self.strictest - self.loosest) * level / NUM_LEVELS

    def rejects(self, cutoff: Column) -> Column:
        """Return whether the ratio violates `cutoff`; null for a null cutoff or a zero total."""
        ratio = F.try_divide(self.count, self.total)
        return ratio > cutoff if self.loosest > self.strictest else ratio < cutoff


RULES = (
    Rule("max_symbol_share", "n_symbols", "word_chars", 0.5, 0.02),
    Rule("max_capital_share", "n_capitals", "word_chars", 0.9, 0.2),
    Rule("max_duplicate_line_share", "n_dup_lines", "n_lines", 0.9, 0.5),
    Rule("max_mean_word_length", "word_chars", "n_words", 30, 12),
    Rule("min_mean_word_length", "word_chars", "n_words", 1.5, 3),
)


def measure_documents(documents: DataFrame, stratum: str = "lang") -> DataFrame:
    """Return `doc_id`, `stratum`, the metrics used by the rules and `base_failed` for each row.

    `word_chars` counts code points in words, `n_lines` counts lines containing a word, and
    `n_dup_lines` counts those that duplicate an earlier line. `n_repeat_words` counts words covered
    by a 5-gram that occurs more than once in the text. `base_failed` is true if the text has fewer
    than ten words or repeated 5-grams cover more than 20% of them.

    Null text is treated as empty and fails. Rows are measured independently and other columns are
    ignored. Texts are measured in full on the map side, so only the metrics are passed downstream.

    Materialize the result, since both `calibrate_cutoffs` and `apply_cutoffs` read it.
    """
    text = null_to_empty("text")
    tokenized = documents.select(
        "doc_id",
        F.col(stratum).alias("stratum"),
        words(text).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        F.regexp_count(text, F.lit(SYMBOL_PATTERN)).alias("n_symbols"),
        F.regexp_count(text, F.lit(r"\p{Lu}")).alias("n_capitals"),
    )
    metrics = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.col("n_symbols"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": let(F.col("words"), _count_repeated_words),
        "n_lines": F.size("lines"),
        "n_capitals": F.col("n_capitals"),
    }
    n_words = F.col("n_words")
    return tokenized.select(
        "doc_id",
        "stratum",
        *[expr.cast("bigint").alias(name) for name, expr in metrics.items()],
    ).withColumn(
        "base_failed",
        (n_words < MIN_WORDS)
        | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words),
    )


def _count_repeated_words(text_words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Sorting makes duplicate n-grams adjacent. The sort is skipped if all n-gram hashes are distinct.
    """
    n_ngrams = F.size(text_words) - (REPEAT_WINDOW - 1)
    starts = F.sequence(F.lit(0), n_ngrams - 1)

    def get_ngram(start: Column) -> Column:
        return F.concat_ws(
            " ", *[text_words[start + offset] for offset in range(REPEAT_WINDOW)]
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, idx: Column) -> Column:
            return ngram.window.isin(
                *[F.get(sorted_ngrams, idx + offset).window for offset in (-1, 1)]
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate).start)

    def count_covered_words(dup_starts: Column) -> Column:
        def count_new_words(start: Column, idx: Column) -> Column:
            return F.least(start - F.get(dup_starts, idx - 1), F.lit(REPEAT_WINDOW))

        return F.aggregate(
            F.transform(dup_starts, count_new_words), F.lit(0), lambda acc, n: acc + n
        )

    def count_repeated(ngrams: Column) -> Column:
        hashes = F.array_distinct(F.transform(ngrams, lambda ngram: F.xxhash64(ngram)))
        indexed_ngrams = F.arrays_zip(ngrams.alias("window"), starts.alias("start"))
        dup_starts = let(F.sort_array(indexed_ngrams), find_duplicate_starts)
        return F.when(F.size(hashes) == n_ngrams, 0).otherwise(
            let(dup_starts, count_covered_words)
        )

    return F.when(n_ngrams < 2, 0).otherwise(
        let(F.transform(starts, get_ngram), count_repeated)
    )


def calibrate_cutoffs(
    metrics: DataFrame,
    labels: DataFrame,
    rules: Sequence[Rule] = RULES,
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
) -> DataFrame:
    """Calibrate each stratum's `level` and `cutoffs` against `labels` (`doc_id`, `is_good`).

    With the given `confidence`, no stratum's false rejection rate exceeds `max_false_rejection`
    among good documents that pass the base rules. Selects the certified level with the fewest
    misclassified documents, taking the median level on a tie. Each row also includes `n_good`,
    `good_rejected`, `bad_rejected` and `risk_bound`, the exact upper bound on that rate.

    Strata with too few labels to certify any level are omitted. Null is a separate stratum. Null
    labels are ignored, and a document is good if any of its labels is true. Rows are deduplicated
    by `doc_id`.
    """
    if not (0 < max_false_rejection < 1 and 0 < confidence < 1):
        raise ValueError("max_false_rejection and confidence must lie between 0 and 1")
    deduped_labels = (
        labels.groupBy("doc_id").agg(F.max("is_good").alias("is_good")).dropna()
    )
    levels = F.sequence(F.lit(0), F.lit(NUM_LEVELS))

    def passes_rules(level: Column) -> Column:
        return (
            F.size(_get_failed_rules(rules, [rule.cutoff(level) for rule in rules]))
            == 0
        )

    label_counts = materialize(
        metrics.filter(~F.col("base_failed"))
        .groupBy("doc_id")
        .agg(
            F.min("stratum").alias("stratum"),
            F.min(F.size(F.filter(levels, passes_rules))).alias("first_rejecting"),
        )
        .join(deduped_labels, "doc_id")
        .groupBy("stratum", "first_rejecting")
        .agg(
            F.count_if("is_good").alias("good"),
            F.count_if(~F.col("is_good")).alias("bad"),
        ),
        "rule-tallies",
    )
    alpha = _error_rate_per_stratum(label_counts, max_false_rejection, 1 - confidence)

    is_rejected = (F.col("first_rejecting") <= F.col("level")).cast("int")
    level_stats = (
        label_counts.withColumn("level", F.explode(levels))
        .groupBy("stratum", "level")
        .agg(
            F.sum("good").alias("n_good"),
            F.sum(F.col("good") * is_rejected).alias("good_rejected"),
            F.sum(F.col("bad") * is_rejected).alias("bad_rejected"),
        )
    )
    good_rejected = F.col("good_rejected")
    n_good = F.col("n_good")
    # At or above the mean the p-value is at least 0.5, so skip computing the CDF.
    p_value = F.when(
        good_rejected < n_good * max_false_rejection,
        binomial_cdf(good_rejected, n_good, F.lit(max_false_rejection)),
    ).otherwise(1.0)
    stratum_window = Window.partitionBy("stratum")
    error_window = stratum_window.orderBy(good_rejected - F.col("bad_rejected"))
    median_rank = F.ceil(F.count("*").over(stratum_window) / 2)
    return (
        level_stats.withColumn(
            "worst_p", F.max(p_value).over(stratum_window.orderBy("level"))
        )
        .filter(F.col("worst_p") <= alpha)
        .withColumn("place", F.rank().over(error_window))
        .filter(F.col("place") == 1)
        .withColumn(
            "is_middle",
            F.row_number().over(stratum_window.orderBy("level")) == median_rank,
        )
        .filter("is_middle")
        .select(
            *level_stats.columns,
            binomial_upper_bound(good_rejected, n_good, alpha).alias("risk_bound"),
            F.struct(
                *[rule.cutoff(F.col("level")).alias(rule.name) for rule in rules]
            ).alias("cutoffs"),
        )
    )


def _error_rate_per_stratum(
    label_counts: DataFrame, max_risk: float, alpha: float
) -> float:
    """Divide `alpha` by the smallest test count covering all testable strata (Tarone's correction).

    A stratum is testable if it would pass with zero false rejections. This depends only on its
    number of good documents, so a long tail of sparsely labelled strata costs no statistical power.
    """

    def min_sample_size(n_tests: int) -> int:
        return math.ceil(math.log(alpha / n_tests) / math.log1p(-max_risk))

    sizes = label_counts.groupBy("stratum").agg(F.sum("good").alias("n_good"))
    max_tests = max(sizes.count(), 1)
    # Strata above the cap are always testable, so capping sizes collects only O(log strata) rows.
    histogram = (
        sizes.groupBy(F.least("n_good", F.lit(min_sample_size(max_tests))))
        .count()
        .collect()
    )

    def covers_testable_strata(n_tests: int) -> bool:
        return (
            sum(
                n_strata
                for n_good, n_strata in histogram
                if n_good >= min_sample_size(n_tests)
            )
            <= n_tests
        )

    return alpha / bisect_left(
        range(max_tests + 1), True, lo=1, key=covers_testable_strata
    )


def apply_cutoffs(
    metrics: DataFrame, calibration: DataFrame, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Add `failed_rules` and `kept`, which is true if all base and calibrated rules pass.

    Only the base rules apply to strata without certified cutoffs. Existing output columns are
    overwritten and all others pass through.
    """
    join_key = null_safe_key("stratum").alias("key")
    cutoffs = materialize(calibration.select(join_key, "cutoffs"), "rule-cutoffs")
    wrapped = metrics.select(join_key, "doc_id", F.struct("*").alias("row"))
    joined = lookup_join(wrapped, cutoffs, ["key"], spread_by=["doc_id"])
    # Hold the cutoffs in `failed_rules`, which is overwritten anyway, to avoid a name collision.
    rows = joined.select(
        F.col("row").withField("failed_rules", F.col("cutoffs")).alias("row")
    )
    failed_rules = _get_failed_rules(
        rules, [F.col("failed_rules")[rule.name] for rule in rules]
    )
    passes_all = ~F.col("base_failed") & (F.size(failed_rules) == 0)
    return rows.select("row.*").withColumns(
        {"failed_rules": failed_rules, "kept": passes_all}
    )


def _get_failed_rules(rules: Sequence[Rule], cutoffs: Sequence[Column]) -> Column:
    failed = [
        F.when(rule.rejects(cutoff), rule.name) for rule, cutoff in zip(rules, cutoffs)
    ]
    return F.array_compact(F.array(*failed))


def binomial_cdf(successes: Column, trials: Column, probability: Column) -> Column:
    """Return the exact binomial P(X <= `successes`), computing the terms in log space."""

    def make_state(log_term: Column, partial_sum: Column) -> Column:
        return F.struct(
            log_term.alias("log_term"), (partial_sum + F.exp(log_term)).alias("total")
        )

    def add_term(acc: Column, k: Column) -> Column:
        ratio = (trials - k + 1) / k * probability / (1 - probability)
        return make_state(acc.log_term + F.log(ratio), acc.total)

    k_values = F.array_remove(F.sequence(F.lit(0), successes), 0)
    return F.aggregate(
        k_values, make_state(trials * F.log1p(-probability), F.lit(0.0)), add_term
    ).total


def binomial_upper_bound(successes: Column, trials: Column, alpha: float) -> Column:
    """Return the one-sided Clopper-Pearson bound on the success probability, to nine decimals."""

    def tighten_bound(bound: Column, step: Column) -> Column:
        is_rejected = binomial_cdf(successes, trials, bound - step) <= alpha
        return F.when(is_rejected, bound - step).otherwise(bound)

    bisection_steps = F.transform(
        F.sequence(F.lit(1), F.lit(30)), lambda power: F.pow(0.5, power)
    )
    return F.aggregate(bisection_steps, F.lit(1.0), tighten_bound)
