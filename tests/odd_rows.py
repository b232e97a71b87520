"""Small synthetic reports and feeds covering malformed values and other edge cases.

Values are sampled from small pools, so every table has duplicate references and ties on timestamps, amounts and rates.
"""

from random import Random

from tests.rows import RATES_JSON, make_message, make_payment, record

EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "n/a",
    "2019",
    "2019-02-30T10:00:00.000Z",
    "2019-01-05T24:00:00.000Z",
    "0000-01-01",
    "01/03/2019 05:53",
    "2019-1-5",
    "2019-01-05T10:00:00 UTC",
    "2018-12-31",
    "2019-01-31 23:59",
    " 2019-09-30T23:59:59.999999+14:00\t",
    "2019-03-10T02:30:00-05:00",
    "2019-11-03T01:30:00.000Z",
]
EDGE_CASE_AMOUNTS = [
    None,
    "",
    "N/A",
    "1,234.50",
    "12.50 EUR",
    "99999999999999999999.00",
    "0",
    "-50.00",
    "0.004",
    "99.995",
    " 1000 ",
    "+.5",
    "2.6E+07",
]
EDGE_CASE_RATES_JSON = [
    None,
    "",
    "{}",
    "[]",
    '{"USD":1,"EUR":0.8',
    '{"USD":1,"EUR":0.8} trailing',
    '{"USD":1,"EUR":00.8}',
    "{'USD':1,'EUR':0.8}",
    '{"usd":1,"eur":0.8}',
    '{"USD":1,"EUR":0.8,"GBP":99999999999999999999}',
    ' { "EUR" : 0.8805 , "USD" : 1.0 , "GBP" : "0.55" } ',
    '{"USD":2,"EUR":0,"GBP":null,"CAD":-1.25,"MXN":"n/a"}',
    '{"USD":0,"EUR":1e-05,"GBP":5.0,"CAD":true,"MXN":[20],"SEK":{"EUR":3}}',
    '{"USD":1,"EUR":0.88,"GBP":0.45,"CAD":12.5,"MXN":2}',
]
EDGE_CASE_REFERENCES = [
    None,
    "",
    "UNKNOWN",
    "007",
    "7",
    "p1 ",
    " P2",
    "P3",
    "pé",
    "PÉ",
    "Pé",
]
COUNTRIES = ["US", "FR", "UK", "MX"]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows for both reports and both feeds, keyed by table name."""
    rng = Random(seed)

    def sample_value(
        typical_values: list, edge_cases: list, edge_case_rate: float = 0.15
    ):
        return rng.choice(
            edge_cases if rng.random() < edge_case_rate else typical_values
        )

    def sample_reference(num_references: int) -> str | None:
        return sample_value(
            [f"p{rng.randrange(num_references)}"], EDGE_CASE_REFERENCES, 0.1
        )

    def generate_payment(num_references: int, months: list[str]) -> dict:
        valid_timestamp = f"{rng.choice(months)}-0{rng.randint(1, 6)}T{rng.choice(['00', '06', '13'])}:00:00.000Z"
        return make_payment(
            sample_reference(num_references),
            status=sample_value(["TRUE"], [None, "true", "FALSE", "TRUE "]),
            source=sample_value(["MAIN", "BACKUP"], [None, "main"]),
            ref=sample_value(
                [f"invoice-{rng.randrange(60)}"], [None, "", 'a,"b"\\', "😀"]
            ),
            date_time=sample_value([valid_timestamp], EDGE_CASE_TIMESTAMPS),
            state=sample_value(
                ["ACCEPTED", "ACCEPTED", "DECLINED"],
                [None, "PENDING", "accepted", "DECLINED "],
            ),
            cvv_provided=sample_value(["TRUE", "FALSE"], [None, "", "Y"]),
            amount=sample_value(
                ["10.00", "250.00", "4000.00", "9000000.00"], EDGE_CASE_AMOUNTS, 0.25
            ),
            country=sample_value(COUNTRIES, [None, "", "us", "NA"]),
            currency=sample_value(
                ["USD", "EUR", "GBP", "CAD", "MXN"], [None, "eur", "SEK", "JPY"]
            ),
            rates=sample_value([RATES_JSON], EDGE_CASE_RATES_JSON, 0.35),
        )

    def generate_chargeback(num_references: int) -> dict:
        chargeback_flag = sample_value(
            ["FALSE", "FALSE", "TRUE"], [None, "", "true", "TRUE "]
        )
        return record(
            sample_reference(num_references),
            chargeback_flag,
            status=sample_value(["TRUE"], [None, "true"]),
        )

    def to_messages(rows: list[dict]) -> list[dict]:
        update_ids = rng.sample(range(10 * len(rows)), len(rows))
        delivery_times = [
            f"2019-10-0{day}T{hour}:00:00"
            for day in range(1, 9)
            for hour in ("00", "13")
        ]
        return [
            make_message(update_id, rng.choice(delivery_times), row)
            for update_id, row in zip(update_ids, rows)
        ]

    def add_duplicates(rows: list[dict]) -> list[dict]:
        all_rows = rows + rng.choices(rows, k=len(rows) // 8)
        return rng.sample(all_rows, len(all_rows))

    report_months = ["2018-12", "2019-01", "2019-08", "2019-09"]
    return {
        "acceptance_report": add_duplicates(
            [generate_payment(500, report_months) for _ in range(700)]
        ),
        "chargeback_report": add_duplicates(
            [generate_chargeback(560) for _ in range(500)]
        ),
        "acceptance_updates": add_duplicates(
            to_messages(
                [generate_payment(650, ["2019-09", "2019-10"]) for _ in range(400)]
            )
        ),
        "chargeback_updates": add_duplicates(
            to_messages([generate_chargeback(650) for _ in range(450)])
        ),
    }
