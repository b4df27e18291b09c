"""Test models for holdout accuracy, data leakage and handling of edge-case rows."""

import random
from datetime import date, timedelta
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from creditloom.plans.models import clusters, propensity, queries, tiers, volume
from creditloom.plans.models.scorecard import fit_scorecard
from creditloom.plans.pricing import effect
from creditloom.plans.pricing.queries import price_raise_effect
from creditloom.plans.sql_fragments import PRICE_CHANGES
from creditloom.sources.tables import ParquetTables
from tests.support import connect_duckdb, make_df, sample_folder, table


def area_under_roc(labels, scores):
    ranks = scores.rank(na_option="top")
    positives = labels.sum()
    return (ranks[labels].mean() - (positives + 1) / 2) / (len(labels) - positives)


def log_loss(labels, probability):
    return -np.log(np.where(labels, probability, 1 - probability)).mean()


def test_approval_model_outperforms_risk_score_on_holdout(spark):
    folder = sample_folder("sf0.1")
    decisions_pdf = (
        connect_duckdb(folder)
        .sql("""SELECT application_id, risk_score, status = 'APPROVED' AS granted,
                  biz_date >= '2024-04-01' AS is_later
           FROM credit_application LEFT JOIN customer_profile USING (customer_id)
           WHERE status IN ('APPROVED', 'REJECTED')""")
        .df()
    )
    scored_pdf = queries.approval_model(spark, folder).toPandas().merge(decisions_pdf)
    assert len(scored_pdf) == decisions_pdf.is_later.sum() and scored_pdf.is_later.all()
    assert (scored_pdf.is_approved == scored_pdf.granted).all()
    labels = scored_pdf.granted
    base_rate = decisions_pdf.granted[~decisions_pdf.is_later].mean()
    baseline_auc = area_under_roc(labels, scored_pdf.risk_score)
    assert area_under_roc(labels, scored_pdf.probability) > baseline_auc
    assert log_loss(labels, scored_pdf.probability) < 0.9 * log_loss(labels, base_rate)


def test_draw_propensity_model_outperforms_baseline_on_holdout(spark):
    folder = sample_folder("sf0.1")
    approvals_pdf = (
        connect_duckdb(folder).sql("""SELECT application_id, biz_date, EXISTS (
               FROM drawdown d WHERE d.application_id = c.application_id AND d.status = 'SUCCESS'
                                 AND draw_date <= biz_date + 14) AS outcome
           FROM credit_application c WHERE status = 'APPROVED'""").df()
    )
    scored_pdf = (
        queries.draw_propensity_model(spark, folder).toPandas().merge(approvals_pdf)
    )
    assert len(scored_pdf) == (approvals_pdf.biz_date >= "2024-03-15").sum()
    assert (scored_pdf.drew == scored_pdf.outcome).all()
    matured_pdf = scored_pdf[scored_pdf.biz_date <= "2024-04-15"]
    base_rate = approvals_pdf.outcome[approvals_pdf.biz_date < "2024-03-01"].mean()
    assert area_under_roc(matured_pdf.drew, matured_pdf.probability) > 0.6
    assert log_loss(matured_pdf.drew, matured_pdf.probability) < log_loss(
        matured_pdf.drew, base_rate
    )


def test_approval_model_has_no_label_leakage_and_scores_edge_case_rows(
    spark, awkward_folder
):
    tables = ParquetTables(spark, awkward_folder)
    start = date(2024, 4, 1)
    applications_df = tables["credit_application"].where(
        F.col("status").isin("APPROVED", "REJECTED")
    )
    is_holdout = F.col("biz_date") >= start
    relabeled_status = F.when(is_holdout, "REJECTED").otherwise(applications_df.status)
    relabeled_df = applications_df.withColumn("status", relabeled_status)
    scores, relabeled_scores = (
        {
            row.application_id: row.probability
            for row in propensity.approval_scores(
                df, tables["customer_profile"], start
            ).collect()
        }
        for df in (applications_df, relabeled_df)
    )
    assert len(scores) == applications_df.where(is_holdout).count()
    assert all(0 < probability < 1 for probability in scores.values())
    assert scores == pytest.approx(relabeled_scores)


def test_probability_defaults_to_half_without_training_data(spark, awkward_folder):
    scored_df = queries.draw_propensity_model(
        spark, awkward_folder, score_from=date(2020, 1, 1)
    )
    assert {row.probability for row in scored_df.collect()} == {0.5}


def test_scorecard_fits_high_cardinality_categorical_feature(spark):
    rows = [(f"channel {n}", n % 2 == 0, None) for n in range(200)] * 50
    train_df = make_df(spark, "channel string, passed boolean, amount double", rows)
    scored_df = fit_scorecard(train_df, "passed", ["amount"], ["channel"])(
        train_df.distinct()
    )
    assert all(abs(row.probability - row.passed) < 0.1 for row in scored_df.collect())


def collect_observation(spark):
    observation = Observation()
    spark.range(3).observe(observation, F.count("*").alias("rows")).collect()
    assert observation.get == {"rows": 3}


def test_approval_scoring_works_after_another_job_uses_observation(spark):
    collect_observation(spark)
    templates = [
        {"channel": "web", "status": "REJECTED"},
        {"channel": "app", "status": "APPROVED"},
    ]
    days = ["2024-01-10"] * 40 + ["2024-04-10"] * 2
    rows = [
        {"application_id": n, "biz_date": day, **templates[n % 2]}
        for n, day in enumerate(days)
    ]
    applications_df = table(spark, "credit_application", rows, product="A")
    profiles_df = table(spark, "customer_profile", [])
    scored_rows = propensity.approval_scores(
        applications_df, profiles_df, date(2024, 4, 1)
    ).collect()
    assert {row.application_id: row.probability > 0.5 for row in scored_rows} == {
        40: False,
        41: True,
    }


def test_draw_scoring_works_after_another_job_uses_observation(spark):
    collect_observation(spark)
    days = ["2024-01-10"] * 40 + ["2024-04-10"] * 2
    rows = [
        {"application_id": n, "biz_date": day, "channel": ("web", "app")[n % 2]}
        for n, day in enumerate(days)
    ]
    applications_df = table(
        spark, "credit_application", rows, product="A", status="APPROVED"
    )
    drawdown_rows = [{"drawdown_id": n, "application_id": n} for n in range(1, 40, 2)]
    drawdowns_df = table(
        spark, "drawdown", drawdown_rows, status="SUCCESS", draw_date="2024-01-11"
    )
    profiles_df = table(spark, "customer_profile", [])
    scored_rows = propensity.draw_scores(
        applications_df, drawdowns_df, profiles_df, date(2024, 4, 1)
    ).collect()
    assert {row.application_id: row.probability > 0.5 for row in scored_rows} == {
        40: False,
        41: True,
    }


def impurity(bands):
    return sum(
        positives * (size - positives) / size for size, positives in bands if size
    )


@pytest.mark.parametrize("seed", range(5))
def test_min_gini_splits_match_brute_force(seed):
    rng = random.Random(seed)
    sizes = [rng.choice([0, 1, 5, 40]) for _ in range(12)]
    positives = [rng.randint(0, size) for size in sizes]

    def split_impurity(splits):
        return impurity(
            (sum(sizes[a:b]), sum(positives[a:b]))
            for a, b in pairwise([0, *splits, 12])
        )

    splits = tiers.find_min_gini_splits(sizes, positives, bands=4)
    assert 0 < splits[0] < splits[1] < splits[2] < 12
    assert split_impurity(splits) == pytest.approx(
        min(map(split_impurity, combinations(range(1, 12), 3)))
    )


def test_learned_bands_are_contiguous_with_exact_counts(spark, awkward_folder):
    bands = sorted(queries.learn_tier_cutoffs(spark, awkward_folder).collect())
    decisions = (
        connect_duckdb(awkward_folder)
        .sql("""SELECT risk_score, status = 'APPROVED' FROM credit_application
           JOIN customer_profile USING (customer_id)
           WHERE status IN ('APPROVED', 'REJECTED') AND risk_score >= 0""")
        .fetchall()
    )
    assert [band.band_no for band in bands] == [1, 2, 3, 4]
    assert [band.lo for band in bands] + [None] == [None] + [band.hi for band in bands]
    for band in bands:
        band_labels = [
            approved
            for score, approved in decisions
            if (band.lo or 0) <= score < (band.hi or 10**9)
        ]
        assert (band.applications, band.approved) == (
            len(band_labels),
            sum(band_labels),
        )


@pytest.mark.parametrize("size", ["sf0.001", "sf0.1"])
def test_clustering_has_low_inertia_and_assigns_nearest_centroid(spark, size):
    folder = sample_folder(size)
    features_pdf = (
        connect_duckdb(folder)
        .sql(
            """SELECT customer_id, risk_score::DOUBLE AS score, age::DOUBLE AS age,
                  ln(monthly_income) AS income
           FROM customer_profile WHERE risk_score >= 0 AND age IS NOT NULL AND monthly_income > 0"""
        )
        .df()
    )
    clusters_pdf = queries.customer_clusters(spark, folder).toPandas()
    assert (clusters_pdf.is_complete == clusters_pdf.cluster_no.notna()).all()
    assert set(clusters_pdf.customer_id[clusters_pdf.is_complete]) == set(
        features_pdf.customer_id
    )

    complete_pdf = features_pdf.merge(clusters_pdf)
    points = complete_pdf[["score", "age", "income"]].to_numpy()
    labels = complete_pdf.cluster_no.astype(int) - 1
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(labels) == set(range(6))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(6)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert ((points - centroids[labels]) ** 2).sum() <= 0.4 * (points**2).sum()
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95


@pytest.mark.parametrize(("income", "expected"), [(100, {1}), (0, {None})])
def test_clustering_handles_identical_or_incomplete_profiles(spark, income, expected):
    rows = [{"customer_id": n} for n in range(3)]
    profiles_df = table(
        spark, "customer_profile", rows, risk_score=1, age=30, monthly_income=income
    )
    assert {
        row.cluster_no for row in clusters.customer_clusters(profiles_df).collect()
    } == expected


def test_dense_points_with_outlier_produce_no_empty_clusters(spark):
    scores = (
        [f"5000.{n:02d}" for n in range(100)]
        + [f"5001.{n:02d}" for n in range(100)]
        + ["0"]
    )
    rows = [{"customer_id": n, "risk_score": score} for n, score in enumerate(scores)]
    profiles_df = table(spark, "customer_profile", rows, age=30, monthly_income=100)
    cluster_ids = {
        row.cluster_no for row in clusters.customer_clusters(profiles_df).collect()
    }
    assert cluster_ids == {1, 2, 3, 4, 5, 6}


def test_forecast_outperforms_series_mean_baseline(spark):
    folder = sample_folder("sf0.1")
    baseline_pdf = (
        connect_duckdb(folder)
        .sql(
            """SELECT product, channel,
                  count(*) / (DATE '2024-04-17' - min(min(biz_date)) OVER ()) AS usual
           FROM credit_application WHERE biz_date < '2024-04-17' GROUP BY product, channel"""
        )
        .df()
    )
    forecast_pdf = queries.volume_forecast(spark, folder).toPandas().merge(baseline_pdf)
    assert len(forecast_pdf) == 14 * len(baseline_pdf)
    assert (forecast_pdf.forecast - forecast_pdf.actual).abs().sum() < 0.85 * (
        forecast_pdf.usual - forecast_pdf.actual
    ).abs().sum()


def test_forecast_captures_weekly_seasonality_and_ignores_spike_and_future_data(spark):
    start = date(2024, 4, 17)
    days = [start + timedelta(n) for n in range(-56, 0)]
    rows = [{"biz_date": day} for day in days for _ in range(day.weekday())]
    rows += [{"biz_date": days[-2]}] * 100 + [{"biz_date": start}] * 500
    rows += [{"biz_date": start, "channel": "new"}]
    applications_df = table(spark, "credit_application", rows, product="A")
    forecast = sorted(volume.volume_forecast(applications_df, start).collect())
    assert [row.actual for row in forecast] == [500] + [0] * 13
    weekly_pattern = [row.biz_date.weekday() for row in forecast]
    assert [row.forecast for row in forecast] == pytest.approx(weekly_pattern)


def test_forecast_includes_long_inactive_channel(spark):
    start = date(2024, 4, 17)
    rows = [
        {
            "biz_date": start - timedelta(days_ago),
            "channel": "old" if days_ago > 70 else "new",
        }
        for days_ago in range(1, 141)
    ]
    applications_df = table(spark, "credit_application", rows * 4, product="A")
    forecast_df = volume.volume_forecast(
        applications_df, start, horizon_days=1, half_life_days=70
    )
    by_channel = dict(forecast_df.select("channel", "forecast").collect())
    assert by_channel == pytest.approx({"old": 4 / 3, "new": 8 / 3})


def estimate_effect_from_cells(spark, cells, customer_id_fn=lambda idx: idx):
    """Estimate the matched effect from (channel, is_raised, approval count, draw rate) cells.

    Within each cell, approvals with a drawdown are generated first.
    """
    approvals = [
        (channel, is_raised, n < size * rate, 100 * is_raised)
        for channel, is_raised, size, rate in cells
        for n in range(size)
    ]
    rows = [
        ("A", customer_id_fn(idx), *approval) for idx, approval in enumerate(approvals)
    ]
    schema = """product string, customer_id bigint, channel string, is_raised boolean,
                drew boolean, change_bp int"""
    return effect.estimate_matched_effect(
        make_df(spark, schema, rows), ["product"], ["channel"]
    ).first()


def test_matching_recovers_true_effect_under_simpsons_paradox(spark):
    """Price increases cut draw rates by 10 points, but mostly affect the highest-rate channel."""
    cells = [
        ("eager", True, 900, 0.7),
        ("eager", False, 100, 0.8),
        (None, True, 100, 0.2),
        (None, False, 900, 0.3),
        ("all raised", True, 60, 0.25),
    ]
    estimate = estimate_effect_from_cells(spark, cells)
    assert (estimate.raises, estimate.matched, estimate.exactly_matched) == (
        1060,
        1060,
        1000,
    )
    assert estimate.controls == 1000
    assert (estimate.mean_rise_bp, estimate.effect_per_100bp) == pytest.approx(
        (100, -0.1)
    )
    assert estimate.effect == pytest.approx(-0.1)
    assert estimate.effect_low < -0.1 < estimate.effect_high < 0 < estimate.naive_gap


def test_dominant_customer_widens_confidence_interval(spark):
    cells = [("web", True, 400, 0.5), ("web", False, 400, 0.6)]
    independent = estimate_effect_from_cells(spark, cells)
    clustered = estimate_effect_from_cells(spark, cells, lambda idx: max(idx, 99))
    assert independent.effect == pytest.approx(clustered.effect)
    assert independent.standard_error == pytest.approx(
        (0.25 / 400 + 0.24 / 400) ** 0.5, rel=0.01
    )
    # Excluding the dominant customer's 100 draws would cut the treated draw rate from 1/2 to 1/3.
    assert clustered.standard_error == pytest.approx(1 / 6, rel=0.05)


def test_price_raise_effect_includes_all_matured_increases(spark, awkward_folder):
    [(expected_count,)] = (
        connect_duckdb(awkward_folder)
        .sql(
            f"""SELECT count(*) FROM {PRICE_CHANGES}
            WHERE change_bp > 0 AND biz_date + 14 <= (SELECT max(draw_date) FROM drawdown)"""
        )
        .fetchall()
    )
    groups = price_raise_effect(spark, awkward_folder).collect()
    assert sum(group.raises for group in groups) == expected_count
    assert all((group.effect is None) == (group.matched == 0) for group in groups)
