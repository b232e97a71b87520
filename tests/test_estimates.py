"""Test estimates against brute-force implementations and evaluate models on held-out data."""

import math
from datetime import date, timedelta
from functools import cache
from itertools import product

import numpy as np
import pandas as pd
import pytest

from tendermill.analyses.drop_causes import find_drop_causes
from tendermill.estimates import (
    anomalies,
    forecast,
    prediction,
    queries,
    sampling,
    sketches,
    smoothing,
)
from tendermill.models import derived
from tendermill.models.transactions import weighted_transactions, weighted_with_coverage
from tendermill.plain_sql import render_sql
from tests.compare import assert_same_frames, assert_same_rows, connect_duckdb
from tests.rows import (
    make_payment,
    record,
    create_staged_reports,
    create_staged_payments,
)

NULL_PLACEHOLDER = "<null>"


@cache
def by_sql(data_dir: str, model: str) -> pd.DataFrame:
    """Run a model's reference SQL in DuckDB, filling null country, currency and state with a placeholder."""
    with connect_duckdb(data_dir) as connection:
        return fill_null_categories(connection.sql(render_sql(model)).df())


def fill_null_categories(pdf: pd.DataFrame) -> pd.DataFrame:
    return pdf.fillna(dict.fromkeys(["country", "currency", "state"], NULL_PLACEHOLDER))


def collect_as_pandas(df) -> pd.DataFrame:
    return fill_null_categories(df.toArrow().to_pandas())


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def log_loss(labels: pd.Series, probabilities: pd.Series | float) -> float:
    return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()


def day(offset: int) -> str:
    return str(date(2019, 1, 1) + timedelta(offset))


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, samples, odd_dir):
    return str(samples / "sf0.1") if request.param == "sample" else odd_dir


def test_approx_percentiles_are_within_rank_error(spark, data_dir):
    payments = by_sql(data_dir, "stage_acceptance").query(
        "state in ('ACCEPTED', 'DECLINED') and amount_usd.notna()"
    )
    groups = {
        key: np.sort(amounts)
        for key, amounts in payments.groupby(["country", "state"]).amount_usd
    }
    result = collect_as_pandas(
        queries.approx_amount_percentiles(spark, data_dir)
    ).set_index(["country", "state"])

    assert result.payments.to_dict() == {
        key: len(amounts) for key, amounts in groups.items()
    }
    for key, amounts in groups.items():
        size = len(amounts)
        for column, quantile in sketches.PERCENTILES.items():
            ranks = np.clip(
                [
                    math.floor((quantile - 0.002) * size),
                    math.ceil((quantile + 0.002) * size + 1),
                ],
                1,
                size,
            )
            lower_bound, upper_bound = amounts[ranks - 1]
            assert lower_bound <= result.at[key, column] <= upper_bound


def test_approx_distinct_counts_are_within_tolerance_and_ignore_duplicates(
    spark, data_dir
):
    payments = by_sql(data_dir, "stage_acceptance")
    months = payments.groupby(
        payments.transaction_date.dt.strftime("%Y-%m-01").fillna("None")
    )
    groups = {
        ("total", "None"): payments,
        **{("month", month): group for month, group in months},
    }
    result = queries.approx_distinct_references(spark, data_dir)
    estimates = {(row.level, str(row.month_start)): row for row in result.collect()}

    assert estimates.keys() == groups.keys()
    for key, group in groups.items():
        assert estimates[key].payment_rows == len(group)
        assert estimates[key].approx_payments == pytest.approx(
            group.external_ref.nunique(), rel=0.03
        )
        assert estimates[key].approx_invoices == pytest.approx(
            group.ref.nunique(), rel=0.03
        )
    duplicated_df = derived.payments(spark, data_dir).union(
        derived.payments(spark, data_dir).repartition(3)
    )
    assert_same_frames(
        sketches.estimate_distinct_counts(duplicated_df).drop("payment_rows"),
        result.drop("payment_rows"),
    )


def test_audit_sample_has_exact_quotas_and_is_representative(spark, data_dir):
    payments = by_sql(data_dir, "stage_acceptance")
    sample = collect_as_pandas(queries.audit_sample(spark, data_dir))

    stratum_sizes = payments.groupby(["country", "state"]).size()
    quotas = {
        key: min(size, max(5, math.ceil(size / 100)))
        for key, size in stratum_sizes.items()
    }
    assert sample.groupby(["country", "state"]).size().to_dict() == quotas
    assert sample.weight.sum() == pytest.approx(len(payments))
    error = (
        np.average(sample.cvv_provided, weights=sample.weight)
        - payments.cvv_provided.mean()
    )
    assert abs(error) <= 2.5 * np.sqrt((sample.weight**2).sum()) / len(payments)


def test_stratified_sample_is_deterministic_per_seed_and_samples_duplicates_individually(
    spark, monkeypatch
):
    rows = [make_payment("same")] * 1000 + [make_payment(f"p{i}") for i in range(1000)]

    def sample_references(payments, seed):
        return sorted(
            row.external_ref
            for row in sampling.stratified_sample(payments, seed, 10, 5).collect()
        )

    sample = sample_references(create_staged_payments(spark, rows), seed=1)
    assert sample == sample_references(
        create_staged_payments(spark, rows[::-1]).repartition(3), seed=1
    )
    assert sample != sample_references(create_staged_payments(spark, rows), seed=2)
    assert 70 < sample.count("same") < 130
    monkeypatch.setattr(sampling, "MARGIN", -1.0)
    assert sample == sample_references(create_staged_payments(spark, rows), seed=1)


def test_odds_ratios_match_dense_logistic_regression(spark, data_dir):
    pdf = by_sql(data_dir, "stage_acceptance").query(
        "state in ('ACCEPTED', 'DECLINED') and amount_usd > 0"
    )
    design = pd.get_dummies(pdf.country).assign(
        cvv=pdf.cvv_provided, amount=np.log10(pdf.amount_usd / 1e4)
    )
    features = design.to_numpy(float)
    accepted = (pdf.state == "ACCEPTED").to_numpy()
    coefficients = np.zeros(features.shape[1])
    for _ in range(10):
        probabilities = 1 / (1 + np.exp(-features @ coefficients))
        hessian = (
            features.T * probabilities * (1 - probabilities)
        ) @ features + np.eye(len(coefficients))
        coefficients -= np.linalg.solve(
            hessian, features.T @ (probabilities - accepted) + coefficients
        )

    result = collect_as_pandas(queries.cvv_effect_adjusted(spark, data_dir))
    names = result.country.where(result.term == "country", result.term)
    assert dict(zip(names, result.odds_ratio)) == pytest.approx(
        dict(zip(design, np.exp(coefficients))), rel=1e-7
    )
    assert dict(zip(names, result.payments)) == {
        **pdf.country.value_counts(),
        "cvv": len(pdf),
        "amount": len(pdf),
    }


def beta_binomial_log_likelihood(counts, mean: float, strength: float) -> float:
    def log_beta(a: float, b: float) -> float:
        return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)

    alpha = mean * strength
    beta = (1 - mean) * strength
    return sum(
        log_beta(alpha + events, beta + trials - events) - log_beta(alpha, beta)
        for trials, events in counts
    )


def test_fitted_prior_maximizes_likelihood(spark, data_dir):
    transactions = by_sql(data_dir, "payment_transactions").query(
        "is_accepted and not is_missing_chargeback_data"
    )
    markets = transactions.groupby(["country", "currency"]).is_chargeback.agg(
        ["size", "sum"]
    )
    result = queries.smoothed_chargeback_rates(spark, data_dir)
    rates = collect_as_pandas(result)
    assert_same_rows(
        rates.iloc[:, :4].itertuples(index=False),
        markets.reset_index().itertuples(index=False),
    )

    mean, strength = smoothing.fit_prior(result)
    smoothed = (rates.chargebacks + mean * strength) / (rates.accepted + strength)
    assert np.allclose(rates.smoothed_rate_pct, 100 * smoothed)
    counts = markets.to_numpy().tolist()
    best = beta_binomial_log_likelihood(counts, mean, strength)
    other_strengths = np.clip(
        [strength * 0.999, strength * 1.001, *np.geomspace(1, 1e4, 20)], 1, 1e4
    )
    for other_mean in mean * np.array([0.5, 0.9, 0.999, 1, 1.001, 1.1, 1.5]):
        assert all(
            beta_binomial_log_likelihood(counts, other_mean, other) <= best + 1e-7
            for other in other_strengths
        )


def test_acceptance_model_outperforms_base_rate(spark, samples):
    attempts = by_sql(str(samples / "sf0.01"), "stage_acceptance").query(
        "state in ('ACCEPTED', 'DECLINED')"
    )
    holdout_start = attempts.transaction_date.max() - pd.Timedelta(days=59)
    base_rate = (
        attempts[attempts.transaction_date < holdout_start].state == "ACCEPTED"
    ).mean()
    scored = collect_as_pandas(
        queries.predict_acceptance(spark, str(samples / "sf0.01"))
    )

    assert len(scored) == (attempts.transaction_date >= holdout_start).sum()
    assert roc_auc(scored.is_accepted, scored.accept_probability) >= 0.63
    assert log_loss(scored.is_accepted, scored.accept_probability) < log_loss(
        scored.is_accepted, base_rate
    )


def test_chargeback_model_outperforms_base_rate(spark, samples):
    accepted = by_sql(str(samples / "sf0.1"), "payment_transactions").query(
        "is_accepted and transaction_date.notna()"
    )
    is_before_holdout = (
        accepted.transaction_date
        < accepted.transaction_date.max() - pd.Timedelta(days=59)
    )
    training = accepted[is_before_holdout & ~accepted.is_missing_chargeback_data]
    scored = collect_as_pandas(
        queries.score_chargeback_risk(spark, str(samples / "sf0.1"))
    )
    labeled = scored[scored.raw_is_chargeback.notna()]
    labels = labeled.raw_is_chargeback.astype(bool)

    assert len(scored) == len(accepted) - len(training)
    assert roc_auc(labels, labeled.chargeback_probability) >= 0.63
    assert log_loss(labels, labeled.chargeback_probability) < log_loss(
        labels, training.is_chargeback.mean()
    )


def test_predictions_ignore_holdout_labels_and_handle_unseen_values(spark):
    history = [
        make_payment(date_time=day(0)),
        make_payment(date_time=day(0), state="DECLINED", cvv_provided="FALSE"),
    ] * 20
    unseen_values = {
        "date_time": day(100),
        "country": "ZZ",
        "currency": None,
        "source": None,
        "amount": None,
    }

    def predict_probability(state):
        payments = create_staged_payments(
            spark, [*history, make_payment(state=state, **unseen_values)]
        )
        return (
            prediction.predict_acceptance_probabilities(payments, 60)
            .first()
            .accept_probability
        )

    assert (
        0
        < predict_probability("ACCEPTED")
        == pytest.approx(predict_probability("DECLINED"))
    )


def test_missing_chargeback_record_is_not_a_negative_label(spark):
    payments = [
        make_payment("lost", date_time=day(0)),
        *[make_payment("unknown", date_time=day(0))] * 50,
    ]
    reports = create_staged_reports(
        spark,
        [*payments, make_payment("recent", date_time=day(100))],
        [record("lost", "TRUE")],
    )
    risks = prediction.predict_chargeback_risks(
        weighted_with_coverage(*reports), 60
    ).collect()
    assert len(risks) == 51
    assert all(0.5 < risk.chargeback_probability < 1 for risk in risks)
    assert all(
        risk.expected_loss_usd == 100 * risk.chargeback_probability for risk in risks
    )


@pytest.mark.parametrize(("size", "allowed_share"), [("sf0.01", 1.0), ("sf0.1", 0.85)])
def test_forecast_outperforms_flat_baseline(spark, samples, size, allowed_share):
    daily = collect_as_pandas(queries.forecast_daily_volume(spark, str(samples / size)))
    error = (daily.forecast_transactions - daily.actual_transactions).abs().sum()
    assert (
        error
        <= allowed_share
        * (daily.baseline_transactions - daily.actual_transactions).abs().sum()
    )


def test_holdout_data_does_not_leak_into_forecast(spark):
    history = [
        make_payment(date_time=day(offset), country=country)
        for offset in range(14)
        for country in ("US", None)
    ]

    def run_backtest(holdout_rows):
        weighted = weighted_transactions(
            *create_staged_reports(spark, history + holdout_rows)
        )
        return (
            collect_as_pandas(forecast.backtest(weighted, 28))
            .set_index(["country", "transaction_date"])
            .sort_index()
        )

    low_volume = run_backtest([make_payment(date_time=day(41), country="new")])
    high_volume = run_backtest([make_payment(date_time=day(41))] * 90)
    assert len(high_volume) == 2 * 28 and high_volume.actual_transactions.sum() == 90
    assert set(high_volume.baseline_transactions) == {0.5}
    assert np.allclose(low_volume.forecast_transactions, 1) and np.allclose(
        high_volume.forecast_transactions, 1
    )


def test_forecast_uses_oldest_year_of_three_year_history(spark):
    def forecast_sunday_volume(early_sunday_volume: int) -> float:
        weighted = spark.range(3 * 365).selectExpr(
            "'US' AS country",
            "date_add(DATE'2017-01-01', int(id)) AS transaction_date",
            "timestamp(transaction_date) AS transaction_timestamp",
            f"if(id < 300 AND id % 7 = 0, {early_sunday_volume}, 100) AS copies",
        )
        return (
            forecast.backtest(weighted, 28)
            .where("dayofweek(transaction_date) = 1")
            .first()
            .forecast_transactions
        )

    assert forecast_sunday_volume(100) == pytest.approx(100)
    assert 101 < forecast_sunday_volume(120) < 110


def test_outliers_are_scored_per_country(spark):
    inliers = [make_payment("usual")] * 1024 + [
        make_payment("usual", country="FR", currency="EUR")
    ] * 10
    outliers = [
        make_payment("currency", currency="EUR", amount="80.00"),
        make_payment("amount", amount="9000000.00"),
    ]
    outliers += [
        make_payment("hour", date_time="2019-01-10T03:00:00Z"),
        make_payment("cvv", cvv_provided=None),
    ]
    scores = collect_as_pandas(
        anomalies.score_outliers(
            create_staged_payments(spark, inliers + outliers), review_from=10
        )
    )

    assert len(scores) == len(inliers + outliers)
    assert set(scores.query("external_ref == 'usual'").unusual_score) == {0}
    flagged = scores.query("needs_review")
    assert len(flagged) == len(outliers) and flagged.main_reason.equals(
        flagged.external_ref
    )


def test_outlier_scores_match_brute_force(spark, odd_dir):
    payments = by_sql(odd_dir, "stage_acceptance")
    features = [
        payments.amount_usd.map(
            lambda usd: (
                math.floor(4 * math.log10(usd)) if usd > 0 else f"sign {np.sign(usd)}"
            )
        ),
        payments.currency,
        payments.transaction_timestamp.dt.hour,
        payments.cvv_provided,
    ]
    expected = 0.0
    for feature in features:
        frequencies = payments.groupby(
            ["country", feature.astype(str)]
        ).country.transform("size")
        expected += np.log2(
            frequencies.groupby(payments.country).transform("max") / frequencies
        )

    scored = collect_as_pandas(queries.unusual_payments(spark, odd_dir))
    assert_same_rows(
        zip(scored.external_ref, scored.unusual_score),
        zip(payments.external_ref, expected),
    )


def test_injected_incidents_are_identified_as_drop_causes(spark):
    def make_segment_payments(day_offset, country, source, cvv):
        in_incident = day_offset == 20 and (
            country == "FR" and source == "BACKUP" or country == "MX" and cvv == "FALSE"
        )
        num_accepted = {"FR": 2, "MX": 6}[country] if in_incident else 16
        fields = {
            "date_time": day(day_offset),
            "country": country,
            "source": source,
            "cvv_provided": cvv,
        }
        return [
            make_payment(state="ACCEPTED" if i < num_accepted else "DECLINED", **fields)
            for i in range(20)
        ]

    segments = product(
        range(22), ["US", "FR", "MX", "UK"], ["MAIN", "BACKUP"], ["TRUE", "FALSE"]
    )
    weighted = weighted_transactions(
        *create_staged_reports(
            spark,
            [row for segment in segments for row in make_segment_payments(*segment)],
        )
    )
    causes = find_drop_causes(weighted, per_day=3)
    assert_same_rows(
        causes.select(
            "transaction_date", "place", "segment", "lost_acceptances", "is_significant"
        ).collect(),
        [
            (date(2019, 1, 21), 1, "country = FR, source = BACKUP", 28.0, True),
            (date(2019, 1, 21), 2, "country = MX, cvv_provided = false", 20.0, True),
        ],
    )


def test_drop_causes_in_random_noise_are_rarely_significant(spark):
    weighted = spark.range(365 * 400).selectExpr(
        "date_add(DATE'2019-01-01', int(id % 365)) AS transaction_date",
        "timestamp(transaction_date) AS transaction_timestamp",
        "string(pmod(hash(id, 1), 30)) AS country",
        "'USD' AS currency",
        "string(pmod(hash(id, 2), 2)) AS source",
        "hash(id, 3) > 0 AS cvv_provided",
        "50D AS amount_usd",
        "pmod(hash(id, 4), 10) < 7 AS is_accepted",
        "1L AS copies",
    )
    significance_flags = [
        cause.is_significant
        for cause in find_drop_causes(weighted, per_day=3).collect()
    ]
    assert len(significance_flags) > 20 and sum(significance_flags) <= 1
