"""Test transactions and marts against hand-calculated expected values."""

from datetime import date

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tendermill.functions.measures import amount_band
from tendermill.models import marts
from tendermill.models.transactions import (
    build_transactions,
    weighted_transactions,
    weighted_with_coverage,
)
from tests.compare import assert_same_frames, assert_same_rows
from tests.rows import make_payment, record, create_staged_reports

DAY = date(2019, 1, 10)
PAYMENTS = [
    make_payment("kept"),
    make_payment("lost", amount="40.00", cvv_provided="FALSE"),
    make_payment("declined", amount="30.00", state="DECLINED"),
    make_payment("unpriced", amount=None),
    make_payment(
        "abroad",
        amount="8.00",
        state="PENDING",
        country="FR",
        currency="EUR",
        date_time=None,
    ),
]
CHARGEBACK_RECORDS = [
    record("kept"),
    record("lost", "TRUE"),
    record("declined", "TRUE"),
    record("orphan", "TRUE"),
]


@pytest.fixture(scope="module")
def weighted(spark):
    return weighted_transactions(
        *create_staged_reports(spark, PAYMENTS, CHARGEBACK_RECORDS)
    )


def test_distinguishes_missing_record_from_no_chargeback(spark):
    df = build_transactions(
        *create_staged_reports(
            spark,
            [*PAYMENTS, make_payment(None)],
            [*CHARGEBACK_RECORDS, record(None, "TRUE")],
        )
    )
    columns = (
        "raw_is_chargeback",
        "is_missing_chargeback_data",
        "gross_revenue_usd",
        "net_revenue_usd",
    )
    assert_same_rows(
        df.select("external_ref", *columns).collect(),
        [
            ("kept", False, False, 100.0, 100.0),
            ("lost", True, False, 40.0, 0.0),
            ("declined", True, False, 0.0, 0.0),
            ("unpriced", None, True, None, None),
            ("abroad", None, True, 0.0, 0.0),
            (None, None, True, 100.0, 100.0),
        ],
    )


def test_duplicate_join_keys_on_both_sides_fan_out(spark):
    df = build_transactions(
        *create_staged_reports(
            spark, [make_payment()] * 2, [record(), record(), record(chargeback="TRUE")]
        )
    )
    assert dict(df.groupBy("is_chargeback").count().collect()) == {False: 4, True: 2}


@pytest.mark.parametrize("weigh", [weighted_transactions, weighted_with_coverage])
def test_hot_key_fan_out_is_aggregated_without_materializing_rows(spark, weigh):
    copies = F.explode(F.sequence(F.lit(1), F.lit(100_000)))
    skewed_reports = (
        df.withColumn("copy", copies).drop("copy")
        for df in create_staged_reports(spark, [make_payment()], [record()])
    )
    daily_row = marts.daily_metrics(
        marts.aggregate_by_market_day(weigh(*skewed_reports))
    ).first()
    assert (daily_row.total_transactions, daily_row.daily_net_revenue_usd) == (
        10**10,
        1e12,
    )


def test_weighted_transactions_omit_missing_chargeback_flag(weighted):
    with pytest.raises(AnalysisException):
        weighted.filter("is_missing_chargeback_data")


def test_daily_mart(weighted):
    assert_same_rows(
        marts.daily_metrics(marts.transaction_measures(weighted)).collect(),
        [
            (
                DAY,
                4,
                3,
                1,
                2,
                140.0,
                100.0,
                70.0,
                70.0,
                170 / 3,
                75.0,
                25.0,
                200 / 3,
                1,
                1,
            ),
            (None, 1, 0, 0, 0, 0.0, 0.0, 0.0, None, 10.0, 0.0, 0.0, None, 1, 1),
        ],
    )


def test_country_mart(weighted):
    assert marts.country_metrics(marts.transaction_measures(weighted)).filter(
        "country = 'US'"
    ).first().asDict() == {
        "country": "US",
        "currency": "USD",
        "total_transactions": 4,
        "accepted_transactions": 3,
        "declined_transactions": 1,
        "chargeback_transactions": 2,
        "total_gross_revenue_usd": 140.0,
        "total_net_revenue_usd": 100.0,
        "total_chargeback_amount_usd": 70.0,
        "total_declined_amount_usd": 30.0,
        "avg_accepted_amount_usd": 70.0,
        "avg_transaction_amount_usd": 170 / 3,
        "min_accepted_amount_usd": 40.0,
        "max_accepted_amount_usd": 100.0,
        "acceptance_rate_pct": 75.0,
        "decline_rate_pct": 25.0,
        "chargeback_rate_pct": 200 / 3,
        "transactions_with_cvv": 3,
        "cvv_acceptance_rate_pct": 200 / 3,
        "first_transaction_date": DAY,
        "last_transaction_date": DAY,
    }


def test_revenue_is_null_when_all_accepted_amounts_are_null(spark):
    null_amount_df = weighted_transactions(
        *create_staged_reports(spark, [make_payment(amount=None)])
    )
    assert marts.payment_summary(
        marts.transaction_measures(null_amount_df)
    ).collect() == [
        (DAY, "US", "USD", 1, 1, 0, 0, None, None, 0.0, None, None, 100.0, 0.0)
    ]


@pytest.mark.parametrize("name", marts.MARTS)
def test_preaggregation_does_not_change_mart(weighted, name):
    build_mart = marts.MARTS[name]
    assert_same_frames(
        build_mart(marts.aggregate_by_market_day(weighted)),
        build_mart(marts.transaction_measures(weighted)),
    )


def test_amount_bands_use_amount_rounded_to_cents(spark):
    bands = [
        (None, "unknown"),
        (0.0049, "not_positive"),
        (0.005, "under_100"),
        (99.9949, "under_100"),
        (99.995, "under_1k"),
        (999.995, "under_10k"),
        (9_999.995, "under_100k"),
        (99_999.995, "under_1m"),
        (999_999.995, "1m_or_more"),
    ]
    assert (
        spark.createDataFrame(bands, "usd double, band string")
        .select("usd", amount_band("usd"))
        .collect()
        == bands
    )
