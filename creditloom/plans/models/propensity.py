"""Propensity models for application approval and for drawdown after approval.

Both models train only on earlier applications and score later ones, as they would in production.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.domain import is_approved, is_decided
from creditloom.functions.columns import holds
from creditloom.plans.metrics.conversion import days_to_first_draw, link_drawdowns
from creditloom.plans.models.scorecard import fit_scorecard
from creditloom.plans.segments.profiles import attach_profile

CATEGORICAL_FEATURES = ("product", "channel", "segment")


def _applicant_features() -> dict[str, Column]:
    """Return the numeric feature expressions, keyed by column name.

    Monetary values are log-transformed. A negative score only indicates a missing credit file.
    """
    score = F.col("risk_score").cast("double")
    return {
        "known_score": F.when(score >= 0, score),
        "lacks_credit_file": holds(score < 0).cast("double"),
        "years": F.col("age").cast("double"),
        "log_income": F.ln("monthly_income"),
        "log_amount": F.ln("amount"),
    }


def approval_scores(
    credit_df: DataFrame, profiles_df: DataFrame, score_from: date
) -> DataFrame:
    """Predict the approval `probability` of decided applications dated `score_from` or later.

    The model is trained on earlier decisions. Summing the probabilities over a period gives the
    expected number of approvals for its applicant mix.
    """
    features = _applicant_features()
    decided_df = attach_profile(
        credit_df.filter(is_decided()), profiles_df, "application_id"
    ).withColumns({"is_approved": is_approved(), **features})
    is_train = F.col("biz_date") < F.lit(score_from)
    predict = fit_scorecard(
        decided_df.filter(is_train), "is_approved", list(features), CATEGORICAL_FEATURES
    )
    return predict(decided_df.filter(~is_train)).select(
        "application_id", "is_approved", "probability"
    )


def draw_scores(
    credit_df: DataFrame,
    drawdowns_df: DataFrame,
    profiles_df: DataFrame,
    score_from: date,
    horizon_days: int = 14,
) -> DataFrame:
    """Predict the `probability` that an approval is drawn within `horizon_days`.

    Approvals dated `score_from` or later are scored. Training data ends `horizon_days` before
    `score_from`, because labels for later approvals were not yet known on that date.
    """
    features = {**_applicant_features(), "price": F.col("annual_rate").cast("double")}
    approvals_df = attach_profile(
        credit_df.filter(is_approved()), profiles_df, "application_id"
    )
    labelled_df = link_drawdowns(approvals_df, drawdowns_df).withColumns(
        {"drew": holds(days_to_first_draw() <= horizon_days), **features}
    )
    train_df = labelled_df.filter(
        F.col("biz_date") < F.date_sub(F.lit(score_from), horizon_days)
    )
    predict = fit_scorecard(train_df, "drew", list(features), CATEGORICAL_FEATURES)
    scoring_df = labelled_df.filter(F.col("biz_date") >= F.lit(score_from))
    return predict(scoring_df).select("application_id", "drew", "probability")
