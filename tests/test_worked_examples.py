"""Test each analysis and data quality check on a small dataset against hand-calculated expected results."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from typing import NamedTuple

import pytest

from tendermill.analyses import queries as analyses
from tendermill.jobs import JOBS, discover_jobs
from tendermill.quality import queries as quality
from tests.compare import assert_same_rows
from tests.concurrently import started_cases
from tests.rows import append_rows, make_message, make_payment, record


class Example(NamedTuple):
    """A test case: input tables and the rows expected after filtering by `where` and selecting `columns`."""

    tables: dict[str, list[dict]]
    columns: str
    rows: list[tuple]
    ordered: bool = False
    where: str = "true"


def tables(
    payments=(), chargebacks=(), payment_updates=(), chargeback_updates=()
) -> dict[str, list[dict]]:
    return {
        "acceptance_report": list(payments),
        "chargeback_report": list(chargebacks),
        "acceptance_updates": list(payment_updates),
        "chargeback_updates": list(chargeback_updates),
    }


def make_declined_payment(reference: str | None = "d", **overrides) -> dict:
    return make_payment(reference, state="DECLINED", **overrides)


def make_euro_payment(reference: str, rate: str, **overrides) -> dict:
    return make_payment(
        reference, currency="EUR", rates=f'{{"USD":1,"EUR":{rate}}}', **overrides
    )


def make_january_date(day: int) -> date:
    return date(2019, 1, 1) + timedelta(day - 1)


def make_payment_attempts(
    day: date, accepted: int, total: int, country: str = "US"
) -> list[dict]:
    overrides = {"date_time": str(day), "country": country}
    return [make_payment(**overrides)] * accepted + [
        make_declined_payment(**overrides)
    ] * (total - accepted)


NEW_YEARS_EVE = date(2018, 12, 31)
DECEMBER = date(2018, 12, 1)
JANUARY = date(2019, 1, 1)
FEBRUARY = date(2019, 2, 1)

# Six transactions: a (100), b (50, charged back), c twice (80 EUR = 100 USD), d (declined), e (null timestamp).
# 2018-12-31 is a Monday, and 2019-01-06 is the Sunday of the same week.
SHOP_TABLES = tables(
    [
        make_payment("a", date_time="2018-12-31T23:00:00+05:00"),
        make_payment(
            "b", date_time="2019-01-06T09:30", amount="50", cvv_provided="true"
        ),
        make_payment(
            "c", date_time="2019-01-07", amount="80", country="FR", currency="EUR"
        ),
        make_declined_payment("d", date_time="2019-01-06T09:45", amount="30"),
        make_payment("e", date_time=None, amount="1", state="PENDING", country="FR"),
    ],
    [
        record("a"),
        record("b", "TRUE"),
        record("c"),
        record("c"),
        record("D ", "TRUE"),
        record(None),
    ],
)

# Payment a has its amount and date corrected, and has a chargeback that is later reversed.
# The chargeback records for b are deduplicated. Payment c is new and is charged back immediately.
HISTORY_TABLES = tables(
    [
        make_payment("a"),
        make_payment("b", date_time="2019-01-11", amount="10"),
        make_payment(None, date_time="2019-01-12", amount="1"),
    ],
    [record("a"), record("b"), record("b")],
    [
        make_message(
            1,
            "2019-02-01T10:00",
            make_payment("a", date_time="2019-02-01", amount="999"),
        ),
        make_message(
            2,
            "2019-02-01T10:00",
            make_payment("a", date_time="2019-02-01", amount="70"),
        ),
        make_message(
            3,
            "2019-02-02T00:00:01",
            make_payment("c", date_time="2019-02-01", amount="5"),
        ),
        make_message(
            3,
            "2019-02-02T00:00:01",
            make_payment("c", date_time="2019-02-01", amount="5"),
        ),
        make_message(
            4, "2019-02-02T00:00:00", make_payment(None, date_time="2019-02-01")
        ),
    ],
    [
        make_message(1, "2019-02-01T09:00", record("a", "TRUE")),
        make_message(2, "2019-02-02", record("a")),
        make_message(3, "2019-02-02", record("b")),
        make_message(4, "2019-02-02", record("c", "TRUE")),
    ],
)
DAY_ONE = date(2019, 2, 1)
DAY_TWO = date(2019, 2, 2)

ELEVEN_TIED_COUNTRIES = tables(
    [
        make_payment(f"{country}{number}", country=country)
        for country in [None, *"JIHGFEDCBA"]
        for number in (1, 2)
    ],
    [record(f"{country}1", "TRUE") for country in [None, *"ABCDEFGHIJ"]],
)

EXAMPLES = {
    "acceptance_rate_over_time": Example(
        SHOP_TABLES,
        "transaction_date acceptance_rate_pct declined_transactions total_transactions",
        [
            (NEW_YEARS_EVE, 100.0, 0, 1),
            (make_january_date(6), 50.0, 1, 2),
            (make_january_date(7), 100.0, 0, 2),
            (None, 0.0, 0, 1),
        ],
        ordered=True,
    ),
    "acceptance_rate_overview": Example(
        SHOP_TABLES,
        "*",
        [(3, NEW_YEARS_EVE, make_january_date(7), 250 / 3, 50.0, 100.0, 5 / 3)],
    ),
    "recent_daily_trend": Example(
        tables(
            make_payment(date_time=str(make_january_date(day))) for day in (1, 2, 32)
        ),
        "transaction_date daily_net_revenue_usd",
        [(make_january_date(32), 100.0), (make_january_date(2), 100.0)],
        ordered=True,
    ),
    "weekly_metrics": Example(
        SHOP_TABLES,
        "*",
        [
            (make_january_date(7), 2, 2, 200.0, 100.0),
            (NEW_YEARS_EVE, 3, 2, 100.0, 75.0),
            (None, 1, 0, 0.0, 0.0),
        ],
        True,
    ),
    "monthly_metrics": Example(
        SHOP_TABLES,
        "*",
        [(JANUARY, 2, 4, 3, 1, 200.0, 75.0, 75.0)],
        where="month_start = '2019-01-01'",
    ),
    "summary_for_date_range": Example(
        tables(
            make_payment(date_time=str(make_january_date(day)))
            for day in (32, 31, 1, 0)
        ),
        "transaction_date gross_revenue_usd",
        [(make_january_date(1), 100.0), (make_january_date(31), 100.0)],
        ordered=True,
    ),
    "declined_amount_over_threshold": Example(
        tables(
            [make_declined_payment(amount="12500000")] * 2
            + [
                make_declined_payment(amount="25000000.01", country="FR"),
                make_payment(amount="9e9", country="FR"),
            ]
        ),
        "*",
        [("FR", "USD", 25000000.01, 1, 2, 50.0, 25.0)],
    ),
    "declined_threshold_crossing": Example(
        tables(
            make_declined_payment(date_time=str(make_january_date(day)), amount=usd)
            for day, usd in [(1, "25e6"), (2, "1"), (3, "-5")]
        ),
        "*",
        [("US", make_january_date(2), 25000001.0, 2, 24999996.0)],
    ),
    "top_countries_by_net_revenue": Example(
        ELEVEN_TIED_COUNTRIES,
        "country total_net_revenue_usd",
        [(country, 100.0) for country in "ABCDEFGHIJ"],
        True,
    ),
    "highest_chargeback_rates": Example(
        ELEVEN_TIED_COUNTRIES,
        "country chargeback_rate_pct",
        [(country, 50.0) for country in "ABCDEFGHIJ"],
        True,
    ),
    "currency_performance": Example(
        SHOP_TABLES,
        "*",
        [("EUR", 1, 2, 2, 200.0, 100.0, 0.0), ("USD", 2, 4, 2, 100.0, 100 / 3, 50.0)],
        ordered=True,
    ),
    "revenue_subtotals": Example(
        SHOP_TABLES,
        "level month_start transactions gross_revenue_usd net_revenue_usd lost_revenue_usd",
        [
            ("month", DECEMBER, 1, 100.0, 100.0, 0.0),
            ("month", JANUARY, 4, 250.0, 200.0, 50.0),
            ("month", None, 1, 0.0, 0.0, 0.0),
            ("total", None, 6, 350.0, 300.0, 50.0),
        ],
        where="level IN ('month', 'total')",
    ),
    "country_month_over_month": Example(
        SHOP_TABLES,
        "*",
        [
            ("US", DECEMBER, 100.0, None, None, 100.0, 1),
            ("US", JANUARY, 0.0, 100.0, -100.0, 0.0, 2),
            ("FR", JANUARY, 200.0, None, None, 100.0, 1),
        ],
    ),
    "latest_accepted_transactions": Example(
        tables(
            [
                *(make_payment(f"{number:03}") for number in range(100)),
                make_payment("z", amount="101"),
                make_declined_payment("0"),
            ]
        ),
        "external_ref has_chargeback",
        [("z", "No"), *((f"{number:03}", "No") for number in range(99))],
        ordered=True,
    ),
    "cvv_impact": Example(
        SHOP_TABLES,
        "*",
        [
            ("FR", True, 3, 2, 200 / 3),
            ("US", False, 1, 1, 100.0),
            ("US", True, 2, 1, 50.0),
        ],
        ordered=True,
    ),
    "acceptance_by_weekday_hour": Example(
        SHOP_TABLES,
        "*",
        [
            (1, 23, 1, 1, 0, 100.0, 0.0),
            (0, 9, 2, 1, 1, 50.0, 100.0),
            (1, 0, 2, 2, 0, 100.0, 0.0),
        ],
    ),
    "acceptance_by_amount_band": Example(
        tables(
            make_declined_payment(amount=amount)
            for amount in (None, "0", "99.99", "100", "999999.99", "1e6")
        ),
        "band declined_amount_usd",
        [
            ("unknown", 0.0),
            ("not_positive", 0.0),
            ("under_100", 99.99),
            ("under_1k", 100.0),
        ]
        + [("under_1m", 999999.99), ("1m_or_more", 1e6)],
    ),
    "rolling_acceptance_rate": Example(
        tables(
            make_payment_attempts(make_january_date(1), 0, 2)
            + make_payment_attempts(make_january_date(7), 1, 1)
            + make_payment_attempts(make_january_date(8), 1, 1)
        ),
        "transaction_date transactions_7d acceptance_rate_7d_pct acceptance_rate_30d_pct",
        [
            (make_january_date(1), 2, 0.0, 0.0),
            (make_january_date(7), 3, 100 / 3, 100 / 3),
            (make_january_date(8), 2, 100.0, 50.0),
        ],
    ),
    "acceptance_drop_days": Example(
        tables(
            make_payment_attempts(make_january_date(1), 15, 30)
            + make_payment_attempts(make_january_date(29), 0, 9)
            + make_payment_attempts(make_january_date(1), 15, 30, "FR")
            + make_payment_attempts(make_january_date(29), 0, 16, "FR")
        ),
        "country baseline_rate_pct z_score is_drop",
        [("US", 50.0, -3.0, False), ("FR", 50.0, -4.0, True)],
        where="baseline_transactions > 0",
    ),
    "acceptance_change_by_country": Example(
        SHOP_TABLES,
        "*",
        [(JANUARY, "US", 2, 1, -50.0, -25.0), (JANUARY, "FR", 2, 0, 50.0, 0.0)],
    ),
    "retry_recovery": Example(
        tables(
            [
                make_declined_payment(ref=invoice, date_time="2019-01-01")
                for invoice in ("in time", "too late", "at once", "refused")
            ]
            + [
                make_payment(ref="in time", date_time="2019-01-08"),
                make_payment(ref="too late", date_time="2019-01-08T00:00:01"),
            ]
            + [
                make_payment(ref="at once", date_time="2019-01-01"),
                make_declined_payment(ref="refused", date_time="2019-01-02"),
            ]
        ),
        "*",
        [("US", 4, 2, 1, 25.0, 168 * 3600.0)],
    ),
    "double_charged_invoices": Example(
        tables(
            [
                make_payment("a", ref="unpriced"),
                make_euro_payment("b", "0", ref="unpriced"),
            ]
            + [
                make_payment(reference, ref="refunded", amount=usd)
                for reference, usd in zip("cde", ["100", "100", "-100"])
            ]
            + [
                make_payment(reference, ref="partly", amount=usd)
                for reference, usd in zip("fgh", ["100", "60", "-10"])
            ]
            + [make_payment("i", ref="only repeated")] * 2
        ),
        "ref unpriced_charges excess_usd credited_usd outstanding_usd",
        [
            ("unpriced", 1, None, 0.0, None),
            ("refunded", 0, 100.0, 100.0, 0.0),
            ("partly", 0, 60.0, 10.0, 50.0),
        ],
    ),
    "missing_chargeback_transactions": Example(
        SHOP_TABLES,
        "external_ref transaction_status_note",
        [("d", "Declined - Missing Chargeback Data"), ("e", "Unknown State")],
        ordered=True,
    ),
    "missing_chargeback_summary": Example(SHOP_TABLES, "*", [(6, 2, 100 / 3)]),
    "chargeback_coverage_gaps": Example(
        tables(
            [make_payment("a"), make_payment("b", amount="7"), make_declined_payment()],
            [record("a")],
        ),
        "*",
        [
            ("state", "ACCEPTED", 2, 1, 50.0, 7.0),
            ("state", "DECLINED", 1, 1, 100.0, 0.0),
        ]
        + [
            (*group, 3, 2, 200 / 3, 7.0)
            for group in [("source", "MAIN"), ("country", "US"), ("month", "2019-01")]
        ],
    ),
    "chargeback_outages": Example(
        # Exactly half of the payments on day 3 have no chargeback record, and day 5 has no payments.
        tables(
            [
                *(
                    make_payment("x", date_time=str(make_january_date(day)))
                    for day in (1, 2, 3, 4, 6)
                ),
                make_payment(date_time="2019-01-03"),
            ],
            [record()],
        ),
        "first_date last_date day_count",
        [
            (make_january_date(1), make_january_date(2), 2),
            (make_january_date(4), make_january_date(4), 1),
            (make_january_date(6), make_january_date(6), 1),
        ],
    ),
    "largest_chargebacks_per_country": Example(
        tables(
            (
                make_payment(reference, amount=usd)
                for reference, usd in zip("abcde", "98554")
            ),
            (record(reference, "TRUE") for reference in "aaabcde"),
        ),
        "place external_ref country_chargeback_usd",
        [(rank, reference, 49.0) for rank, reference in enumerate("aaabc", 1)],
    ),
    "daily_exchange_rates": Example(
        tables(
            make_euro_payment("a", rate) for rate in ("0.8", '"0.90001"', "0", "null")
        ),
        "quote_currency quotes min_rate median_rate max_rate",
        [("USD", 4, 1.0, 1.0, 1.0), ("EUR", 2, 0.8, 0.850005, 0.90001)],
    ),
    "usd_conversion_gap": Example(
        tables(
            [
                make_payment(currency="SEK", amount="95"),
                make_euro_payment("a", "0.0014", amount="7"),
                make_payment(currency="XXX"),
            ]
        ),
        "*",
        [
            ("SEK", 1, 1, 95.0, 10.0, 9.5),
            ("EUR", 1, 1, 7000.0, 5000.0, 1.4),
            ("XXX", 1, 0, None, None, None),
        ],
    ),
    "repair_missing_rates": Example(
        tables(
            make_euro_payment(reference, rate, date_time=str(make_january_date(day)))
            for reference, rate, day in [
                ("early", 0, 1),
                ("x", 0.8, 2),
                ("y", 0.5, 2),
                ("mended", 0, 2),
                ("z", 0.1, 3),
            ]
        ),
        "external_ref rate repaired_amount_usd",
        [("early", None, None), ("mended", Decimal("0.500"), 200.0)],
    ),
    "exchange_rate_outliers": Example(
        tables(
            make_euro_payment(rate, rate)
            for rate in ("0.719", "0.72", "0.8", "0.88", "0.881")
        ),
        "external_ref day_median_rate usd_at_median",
        [("0.719", 0.8, 125.0), ("0.881", 0.8, 125.0)],
    ),
    "delivery_lateness": Example(
        HISTORY_TABLES,
        "*",
        [
            (DAY_ONE, 2, 0, 0, 0, 36000.0, 36000.0, 36000.0),
            (DAY_TWO, 2, 1, 0, 1, 86400.0, 86401.0, 86401.0),
        ],
    ),
    "chargeback_delay_by_month": Example(
        HISTORY_TABLES,
        "payment_month disputes max_delay_days",
        [(JANUARY, 1, 22), (FEBRUARY, 1, 1)],
    ),
    "chargeback_status_history": Example(
        HISTORY_TABLES,
        "external_ref version is_chargeback valid_to",
        [
            ("a", 1, False, datetime(2019, 2, 1, 9)),
            ("a", 2, True, datetime(2019, 2, 2)),
            ("a", 3, False, None),
        ]
        + [("b", 1, False, None), ("c", 1, True, None)],
    ),
    "restated_days": Example(
        HISTORY_TABLES,
        "transaction_date change_type old_transactions new_transactions old_net_revenue_usd new_net_revenue_usd",
        [
            (make_january_date(10), "removed", 1, None, 100.0, None),
            (make_january_date(11), "changed", 2, 1, 20.0, 10.0),
            (DAY_ONE, "added", None, 2, None, 70.0),
        ],
    ),
    "revenue_as_known": Example(
        HISTORY_TABLES,
        "*",
        [
            (None, JANUARY, 4, 4, 0, 1, 121.0, 121.0),
            (DAY_ONE, JANUARY, 3, 3, 0, 1, 21.0, 21.0),
            (DAY_ONE, FEBRUARY, 1, 1, 1, 0, 70.0, 0.0),
            (DAY_TWO, JANUARY, 2, 2, 0, 1, 11.0, 11.0),
            (DAY_TWO, FEBRUARY, 2, 2, 1, 0, 75.0, 70.0),
        ],
    ),
    "revenue_change_journal": Example(
        HISTORY_TABLES,
        "*",
        [
            (DAY_ONE, "a", "acceptance", "correction", 100.0, 70.0),
            (DAY_ONE, "a", "chargeback", "chargeback", 70.0, 0.0),
            (DAY_TWO, "a", "chargeback", "reversal", 0.0, 70.0),
            (DAY_TWO, "b", "chargeback", "repeats_removed", 20.0, 10.0),
            (DAY_TWO, "c", "acceptance", "new_payment", 0.0, 5.0),
            (DAY_TWO, "c", "chargeback", "chargeback", 5.0, 0.0),
        ],
    ),
    "run_data_tests": Example(
        SHOP_TABLES,
        "model test failures",
        [
            ("stage_acceptance", "not_null", 1),
            ("stage_acceptance", "accepted_values", 1),
        ]
        + [("stage_chargeback", "unique", 1), ("stage_chargeback", "not_null", 1)]
        + [("payment_transactions", "unique", 1)]
        + [
            ("mart_payment_summary", "not_null", 1),
            ("mart_daily_metrics", "not_null", 1),
        ],
        where="NOT passed",
    ),
    "data_test_failures": Example(
        tables(
            [make_payment("a")] * 2 + [make_payment(None)],
            [record("a")] * 3 + [record(None)] * 2,
        ),
        "model value row_count",
        [
            ("stage_acceptance", "a", 2),
            ("stage_chargeback", "a", 3),
            ("payment_transactions", "a", 6),
        ]
        + [
            ("stage_acceptance", None, 1),
            ("stage_chargeback", None, 2),
            ("payment_transactions", None, 1),
        ],
    ),
    "unreadable_value_counts": Example(
        tables(
            [
                make_payment(date_time="2019-02-30", amount=None),
                make_payment(rates="[]"),
            ]
        ),
        "*",
        [(2, 0, 1, 1, 0, 0, 1)],
    ),
    "quarantine_bad_payments": Example(
        tables(
            [
                make_payment("fine", state=None),
                make_payment(None, amount="x"),
                make_payment("a"),
                make_payment("a", state="accepted"),
            ]
        ),
        "null_reference repeated_reference no_timestamp no_usd_amount unexpected_state",
        [
            (True, False, False, True, False),
            (False, True, False, False, False),
            (False, True, False, False, True),
        ],
    ),
    "chargebacks_on_unaccepted": Example(
        tables(
            [
                make_payment("a"),
                make_declined_payment("b"),
                make_payment("c", state=None),
            ],
            (record(reference, "TRUE") for reference in "abbc"),
        ),
        "external_ref state",
        [("b", "DECLINED"), ("b", "DECLINED"), ("c", None)],
    ),
    "net_revenue_above_gross": Example(
        tables(
            [
                make_payment("a"),
                *(make_payment(reference, amount="-5") for reference in "bc"),
            ],
            (record(reference, "TRUE") for reference in "ab"),
        ),
        "external_ref gross_revenue_usd net_revenue_usd",
        [("b", -5.0, 0.0)],
    ),
    "exchange_rate_checks": Example(
        tables(
            [
                *(
                    make_euro_payment("a", rate)
                    for rate in ("0.8", "0.0004", "-1", "null", "oops")
                ),
                make_payment(currency="SEK"),
            ]
        ),
        "finding payments without_usd_amount",
        [
            ("ok", 1, 0),
            ("zero_rate", 1, 1),
            ("negative_rate", 1, 0),
            ("missing_rate", 1, 1),
        ]
        + [("unreadable_rates", 1, 1), ("unsupported_currency", 1, 0)],
    ),
    "duplicate_references": Example(
        tables(
            [
                make_payment(""),
                make_payment("", ref=None),
                make_payment(None),
                make_payment(None),
            ],
            map(record, "aaA"),
        ),
        "*",
        [("acceptance_report", "", 2, 2), ("chargeback_report", "a", 2, 1)],
    ),
    "reference_overlap": Example(
        SHOP_TABLES,
        "*",
        [
            ("both", 3, 3, 4),
            ("acceptance_only", 2, 2, 0),
            ("chargeback_only", 1, 0, 1),
            ("null_reference", 0, 0, 1),
        ],
    ),
    "orphan_chargebacks": Example(
        SHOP_TABLES,
        "external_ref near_matches suggested_ref",
        [("D ", 1, "d"), (None, 0, None)],
    ),
    "repeat_inflation": Example(
        SHOP_TABLES, "*", [("US", 3, 3, 3, 100.0, 100.0), ("FR", 2, 3, 2, 200.0, 100.0)]
    ),
    "profile_raw_columns": Example(
        tables(
            make_payment(amount=amount) for amount in ("1", "1", "", None, "1,000 €")
        ),
        "*",
        [("acceptance_report", "amount", 5, 1, 1, 3, 0, 7, 2)],
        where="column_name = 'amount'",
    ),
    "profile_value_counts": Example(
        SHOP_TABLES,
        "value row_count share_pct first_date last_date",
        [
            ("US", 3, 60.0, NEW_YEARS_EVE, make_january_date(6)),
            ("FR", 2, 40.0, make_january_date(7), make_january_date(7)),
        ],
        where="column_name = 'country'",
    ),
}


@pytest.fixture(scope="module")
def worked(request, spark, tmp_path_factory):
    input_dirs = {job: tmp_path_factory.mktemp(job) for job in EXAMPLES}

    def assert_job_output(job: str) -> None:
        example = EXAMPLES[job]
        result_df = JOBS[job](
            spark.newSession(), append_rows(input_dirs[job], **example.tables)
        )
        actual_rows = (
            result_df.filter(example.where).select(*example.columns.split()).collect()
        )
        assert_same_rows(actual_rows, example.rows, example.ordered)

    with started_cases(request, assert_job_output) as futures:
        yield futures


@pytest.mark.parametrize("job", EXAMPLES)
def test_job_returns_expected_rows(request, worked, job):
    worked[request.node.nodeid].result()


def test_every_analysis_and_check_has_an_example():
    # explain_acceptance_drop needs weeks of payment data, so its example is in the estimates tests.
    assert {*discover_jobs(analyses), *discover_jobs(quality)} == {
        *EXAMPLES,
        "explain_acceptance_drop",
    }
