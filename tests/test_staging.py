"""Test staging against hand-computed values and Python's JSON and decimal parsers.

The malformed values are synthetic.
"""

import json
import re
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal
from random import Random

import pytest
from pyspark.errors import PySparkException

from tendermill.functions.rates import CURRENCIES, rate_column
from tendermill.models import staging
from tendermill.sources.reports import ACCEPTANCE
from tests.compare import assert_same_frames
from tests.rows import (
    RATES_JSON,
    create_table_df,
    make_payment,
    record,
    create_staged_reports,
    create_staged_payments,
)

TIMESTAMP_CASES = {
    "2019-01-06T23:30:00.000Z": datetime(2019, 1, 6, 23, 30),
    "2019-01-06 23:30": datetime(2019, 1, 6, 23, 30),
    "2019-01-06": datetime(2019, 1, 6),
    "2019-01-06T23:30:15-05:00": datetime(2019, 1, 6, 23, 30, 15),
    "\t2019-01-06T23:30:15.1234567Z\n": datetime(2019, 1, 6, 23, 30, 15, 123456),
    "2019-03-10T02:30:00.000Z": datetime(2019, 3, 10, 2, 30),
    "2020-02-29T00:00:00.000Z": datetime(2020, 2, 29),
    "1999-12-31T00:00:00.000Z": datetime(1999, 12, 31),
    "2019-02-29T00:00:00.000Z": None,
    "2019-01-06T24:00:00.000Z": None,
    "2019-01-06T23": None,
    "2019-01-06T23:30:00 UTC": None,
    "2019-1-6": None,
    "2019": None,
    "06/01/2019 23:30": None,
    "now": None,
    "": None,
    None: None,
}
AMOUNT_CASES = {
    "12.50": "12.50",
    "12": "12.00",
    "1.005": "1.01",
    "-1.005": "-1.01",
    " 7.10\t": "7.10",
    "+.5": "0.50",
    "007.": "7.00",
    "9.904E+03": "9904.00",
    "0e50": "0.00",
    "1e-999999999": "0.00",
    "9999999999999999.99": "9999999999999999.99",
    "9999999999999999.995": None,
    "1e999999999": None,
    "1,234.50": None,
    "12.50 EUR": None,
    "١٢.٥٠": None,
    "\x0112.50": None,
    "NaN": None,
    "": None,
    None: None,
}


def get_staged_values(spark, raw_column, raw_values, staged_column):
    rows = (
        create_staged_payments(
            spark, [make_payment(**{raw_column: raw}) for raw in raw_values]
        )
        .select(staged_column)
        .collect()
    )
    return dict(zip(raw_values, (value for (value,) in rows)))


def test_timestamps_are_parsed_without_timezone_conversion(spark):
    assert (
        get_staged_values(spark, "date_time", TIMESTAMP_CASES, "transaction_timestamp")
        == TIMESTAMP_CASES
    )


def test_amounts_are_rounded_half_away_from_zero(spark):
    expected = {raw: value and Decimal(value) for raw, value in AMOUNT_CASES.items()}
    assert get_staged_values(spark, "amount", AMOUNT_CASES, "amount") == expected


def test_only_exact_true_sets_a_flag(spark):
    raw_values = ["TRUE", "true", "TRUE ", "1", "", None]
    payments_df, chargebacks_df = create_staged_reports(
        spark,
        [make_payment(status=raw, cvv_provided=raw) for raw in raw_values],
        [record(chargeback=raw, status=raw) for raw in raw_values],
    )
    expected = [(raw == "TRUE", raw == "TRUE") for raw in raw_values]
    assert payments_df.select("is_active", "cvv_provided").collect() == expected
    assert chargebacks_df.select("is_active", "is_chargeback").collect() == expected


def test_day_of_week_starts_at_zero_on_sunday(spark):
    payments_df = create_staged_payments(
        spark,
        [
            make_payment(date_time="2019-01-06T23:30:00Z"),
            make_payment(date_time="2018-12-29"),
        ],
    )
    date_parts_df = payments_df.select(
        "transaction_date",
        "transaction_year",
        "transaction_month",
        "transaction_day_of_week",
    )
    assert date_parts_df.collect() == [
        (date(2019, 1, 6), 2019, 1, 0),
        (date(2018, 12, 29), 2018, 12, 6),
    ]


def test_amounts_are_converted_at_the_rounded_rate(spark):
    cases = [
        ("USD", "not json", 100.0),
        ("EUR", '{"USD":1,"EUR":0.8765}', 100 / 0.877),
        ("EUR", '{"EUR":0.8,"X":{"a":1,"a":2}}', 125.0),
        ("EUR", '{"EUR":8.7649999999999999999e-1}', 100 / 0.876),
        ("EUR", '{"EUR":"8.7649999999999999999e-1"}', 100 / 0.876),
        ("GBP", '{ "GBP" : " 0.5 " }', 200.0),
        ("CAD", '{"CAD":-1.25}', -80.0),
        ("SEK", '{"USD":2,"SEK":10}', 50.0),
        (None, '{"USD":4}', 25.0),
        ("eur", RATES_JSON, 100.0),
        ("MXN", '{"MXN":0.0004}', None),
        ("MXN", '{"USD":1,"XMXN":20}', None),
        ("EUR", '{"USD":1,"EUR":0.8', None),
    ]
    payments_df = create_staged_payments(
        spark,
        [
            make_payment(currency=currency, rates=payload)
            for currency, payload, _ in cases
        ],
    )
    assert (
        payments_df.select("currency", "exchange_rates", "amount_usd").collect()
        == cases
    )


def parse_expected_rate(rates_json: str, currency: str) -> Decimal | None:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        rates = json.loads(
            rates_json, parse_float=str, parse_int=str, parse_constant=reject_constant
        )
    except ValueError:
        return None
    raw_rate = rates.get(currency) if isinstance(rates, dict) else None
    if not isinstance(raw_rate, str) or not re.fullmatch(
        r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", raw_rate, re.ASCII
    ):
        return None
    return (
        Decimal(raw_rate).quantize(Decimal("0.001"), ROUND_HALF_UP)
        if abs(Decimal(raw_rate)) < 10**15
        else None
    )


def test_rate_parsing_matches_strict_parser_on_fuzzed_json(spark):
    rng = Random(1)
    valid_payloads = [
        RATES_JSON,
        '{"EUR":0.87654,"GBP":"5e-1", "X":{"CAD":[1]},"MXN":null,"US\\u0044":1}',
    ]

    def mutate(text: str) -> str:
        position = rng.randrange(len(text) + 1)
        return (
            text[:position]
            + rng.choice(["", *'{}[]",:.0-e\\ \n5'])
            + text[position + rng.randrange(2) :]
        )

    payloads = [mutate(rng.choice(valid_payloads)) for _ in range(1500)]
    payloads += (
        [mutate(payload) for payload in payloads[:500]]
        + valid_payloads * 2
        + [RATES_JSON + RATES_JSON, '{"EUR":NaN}', f"[{RATES_JSON}]"]
    )
    report_df = create_table_df(
        spark, ACCEPTANCE.name, [make_payment(rates=payload) for payload in payloads]
    )
    rows = staging.stage_payments(report_df).collect()

    assert sorted(row.exchange_rates for row in rows) == sorted(payloads)
    for row in rows:
        expected = [
            parse_expected_rate(row.exchange_rates, currency) for currency in CURRENCIES
        ]
        assert [
            row[rate_column(currency)] for currency in CURRENCIES
        ] == expected, row.exchange_rates


def test_view_sql_matches_dataframe_staging(spark, odd_dir):
    view_sql = staging.payments_sql(f"parquet.`{ACCEPTANCE.path(odd_dir)}`")
    assert_same_frames(
        spark.sql(view_sql), staging.stage_payments(ACCEPTANCE.read(spark, odd_dir))
    )


@pytest.mark.parametrize(
    ("column", "text"),
    [
        ("date_time", "n/a"),
        ("amount", "1,2"),
        ("rates", "{"),
        ("rates", '{"EUR":"n/a"}'),
        ("rates", '{"EUR":999999999999999.9995}'),
    ],
)
def test_strict_mode_error_identifies_column_and_payment(spark, column, text):
    report_df = create_table_df(
        spark,
        ACCEPTANCE.name,
        [make_payment("good"), make_payment("bad", **{column: text})],
    )
    with pytest.raises(PySparkException, match=f"Unreadable {column} in payment bad"):
        staging.stage_payments(report_df, strict=True).select("country").collect()


def test_strict_mode_allows_nulls(spark):
    rows = [
        make_payment(date_time=None, amount=None, rates=None),
        make_payment(rates='{"EUR":null}'),
    ]
    assert (
        staging.stage_payments(
            create_table_df(spark, ACCEPTANCE.name, rows), strict=True
        ).count()
        == 2
    )


def test_unparseable_and_missing_values_are_counted_separately(spark):
    rows = [
        make_payment(date_time=None, amount=""),
        make_payment(amount="x", rates="[]"),
        make_payment(rates=None),
        make_payment(),
    ]
    assert staging.count_unparseable_values(
        create_table_df(spark, ACCEPTANCE.name, rows)
    ).first().asDict() == {
        "row_count": 4,
        "missing_date_time": 1,
        "unreadable_date_time": 0,
        "missing_amount": 0,
        "unreadable_amount": 2,
        "missing_rates": 1,
        "unreadable_rates": 1,
    }
