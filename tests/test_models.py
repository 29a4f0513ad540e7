"""Tests that the models are accurate on held-out data and free of data leakage."""

from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerwatch.models import fraud
from ledgerwatch.models.case_priority import case_priorities
from ledgerwatch.models.forecast import forecast_volumes
from ledgerwatch.models.segments import FEATURES, customer_segments
from ledgerwatch.models.unusual_days import score_daily_anomalies
from ledgerwatch.plans import learning, sql
from ledgerwatch.schemas import ALERT
from ledgerwatch.sources.tables import read_table
from tests.compare import assert_matches_sql, assert_rows_equal, run_sql
from tests.rows import alert, collect_column, create_df, txn


@pytest.fixture(scope="module")
def large_bank(data_root) -> str:
    return str(data_root / "sf0.1")


def compute_roc_auc(scores: dict, labels: dict) -> float:
    """Return the ROC AUC over records that have both a score and a label."""
    labeled = pd.DataFrame({"score": scores, "truth": labels}).dropna()
    is_fraud = labeled["truth"] == 1
    n_pos, n_neg = is_fraud.sum(), (~is_fraud).sum()
    assert min(n_pos, n_neg) >= 20
    return (labeled["score"].rank()[is_fraud].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )


def assert_scores_match(actual: dict, expected: dict) -> None:
    assert actual == pytest.approx(expected, abs=1e-9)
    assert actual and all(0 <= score <= 1 for score in actual.values())


@pytest.mark.parametrize(("data", "at_least"), [("bank", 0.70), ("large_bank", 0.78)])
def test_fraud_scores_meet_minimum_holdout_auc(spark, request, data, at_least):
    data = request.getfixturevalue(data)
    verdicts = dict(run_sql(data, f"WITH {sql.VERDICTS} FROM verdicts")[1])
    assert (
        compute_roc_auc(
            dict(learning.learn_fraud_scores(spark, data).collect()), verdicts
        )
        >= at_least
    )


def test_fraud_scores_have_no_label_leakage_and_match_saved_model(
    spark, odd_bank, folder
):
    transactions, labels = (
        read_table(spark, odd_bank, name)
        for name in ("bank_transactions", "fraud_labels")
    )
    cutoff = date(2024, 12, 1)
    scores = dict(fraud.train_and_score(transactions, labels, cutoff, folder).collect())
    holdout_sql = f"WITH {sql.USABLE} SELECT transaction_id FROM usable WHERE txn_day >= '{cutoff}'"
    assert set(scores) == {
        transaction_id for (transaction_id,) in run_sql(odd_bank, holdout_sql)[1]
    }
    assert_scores_match(
        dict(fraud.score(transactions, cutoff, folder).collect()), scores
    )
    training_labels = labels.where(~F.col("transaction_id").isin(list(scores)))
    assert_scores_match(
        dict(
            fraud.train_and_score(
                transactions, training_labels, cutoff, folder
            ).collect()
        ),
        scores,
    )


def test_daily_anomaly_scores_meet_minimum_auc(spark, large_bank):
    daily_scores = (
        learning.learn_unusual_customer_days(spark, large_bank).toArrow().to_pandas()
    )
    assert (
        compute_roc_auc(
            daily_scores["anomaly_score"].to_dict(),
            daily_scores["day_verdict"].to_dict(),
        )
        >= 0.65
    )


def test_daily_anomalies_have_exact_aggregates_and_label_independent_scores(
    spark, odd_bank
):
    transactions, labels = (
        read_table(spark, odd_bank, name)
        for name in ("bank_transactions", "fraud_labels")
    )
    daily_df = score_daily_anomalies(transactions, labels)
    assert np.isfinite(collect_column(daily_df, "anomaly_score")).all()
    assert_rows_equal(
        daily_df.drop("day_verdict"),
        score_daily_anomalies(transactions, labels.limit(0)).drop("day_verdict"),
    )
    assert_matches_sql(
        daily_df.drop("anomaly_score"),
        odd_bank,
        f"""WITH {sql.USABLE}, {sql.VERDICTS}
        SELECT customer_id, txn_day, count(*) AS transaction_count, fsum(amount) AS total_amount,
            max(verdict) AS day_verdict
        FROM usable LEFT JOIN verdicts USING (transaction_id) GROUP BY ALL""",
    )


@pytest.mark.parametrize("data", ["bank", "large_bank"])
def test_segments_have_low_inertia_and_assign_customers_to_nearest_centroid(
    spark, request, data
):
    customers = (
        learning.learn_customer_segments(spark, request.getfixturevalue(data))
        .toArrow()
        .to_pandas()
    )
    features = customers[list(FEATURES)]
    scaled_features = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled_features.groupby(customers["segment_no"]).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (
        squared_distances[customers.index, customers["segment_no"]].sum()
        <= (scaled_features**2).sum().sum() / 2
    )
    assert (squared_distances.argmin(axis=1) == customers["segment_no"]).mean() >= 0.95


def test_segment_features_match_reference_sql(spark, odd_bank):
    assert_matches_sql(
        learning.learn_customer_segments(spark, odd_bank).drop("segment_no"),
        odd_bank,
        f"""WITH {sql.USABLE}
        SELECT customer_id, ln(count(*)) AS log_count, avg(ln(1 + abs(amount))) AS mean_log_amount,
            avg((amount > 1e8)::INT) AS high_share, avg((transaction_type = 'Deposit')::INT) AS deposit_share
        FROM usable GROUP BY ALL HAVING count(*) >= 10""",
    )


@pytest.mark.parametrize(("amounts", "segments"), [([5.0, 5.0], 1), ([5.0, 2e8], 2)])
def test_segmentation_handles_fewer_distinct_points_than_clusters(
    spark, amounts, segments
):
    records = [txn(amount, customer=f"c{i}") for i, amount in enumerate(amounts)] * 10
    assert (
        len(
            set(
                collect_column(
                    customer_segments(create_df(spark, records)), "segment_no"
                )
            )
        )
        == segments
    )


@pytest.mark.parametrize(("data", "at_least"), [("bank", 0.60), ("large_bank", 0.74)])
def test_case_priorities_meet_minimum_auc(spark, request, data, at_least):
    data = request.getfixturevalue(data)
    outcomes_sql = f"""WITH {sql.CURRENT_CASES} SELECT case_id, (investigation_status = 'CONFIRMED')::INT
        FROM cases WHERE investigation_status IN ('CONFIRMED', 'DISMISSED')"""
    scores = learning.learn_case_priority(spark, data).select(
        "case_id", "priority_score"
    )
    assert (
        compute_roc_auc(dict(scores.collect()), dict(run_sql(data, outcomes_sql)[1]))
        >= at_least
    )


def test_case_priorities_have_no_label_leakage(spark, odd_bank):
    def compute_priorities(versions):
        return dict(
            case_priorities(versions, datetime(2024, 9, 1)).drop("fraud_type").collect()
        )

    versions = read_table(spark, odd_bank, "case_versions")
    scores = compute_priorities(versions)
    status = F.when(F.col("case_id").isin(list(scores)), "CONFIRMED").otherwise(
        F.col("investigation_status")
    )
    assert_scores_match(
        compute_priorities(versions.withColumn("investigation_status", status)), scores
    )


def test_forecast_outperforms_mean_baseline(spark, large_bank):
    counts_sql = (
        f"SELECT fraud_type, {sql.ALERT_DATE}, count(*) FROM alert_log GROUP BY ALL"
    )
    actual = {
        (rule, day): count for rule, day, count in run_sql(large_bank, counts_sql)[1]
    }
    training_days = pd.date_range(
        learning.FORECAST_FROM_FIRST, learning.FORECAST_FROM_LAST
    ).date
    forecast_error = baseline_error = 0.0
    for rule, day, forecast in learning.forecast_alert_volume(
        spark, large_bank
    ).collect():
        mean = np.mean(
            [actual.get((rule, training_day), 0) for training_day in training_days]
        )
        forecast_error += abs(forecast - actual.get((rule, day), 0))
        baseline_error += abs(mean - actual.get((rule, day), 0))
    assert forecast_error < baseline_error


def test_forecast_learns_weekly_seasonality_from_training_window_only(spark):
    start, end = date(2024, 1, 1), date(2024, 2, 25)
    days = [start + timedelta(days=offset) for offset in range(56)]
    alerts = [
        alert(fraud_timestamp=str(day)) for day in days if day.weekday() == 3
    ] * 10
    alerts += [
        alert(rule=rule, fraud_timestamp="2024-02-26")
        for rule in ("HIGH_AMOUNT", "NEW")
    ] * 50
    forecast = forecast_volumes(
        create_df(spark, alerts + [alert(fraud_timestamp="")], ALERT), start, end, 7
    )
    by_weekday = {
        row.alert_date.weekday(): row.forecast_count for row in forecast.collect()
    }
    assert forecast.count() == 7
    assert by_weekday == pytest.approx(
        {weekday: 10.0 if weekday == 3 else 0.0 for weekday in range(7)}
    )
