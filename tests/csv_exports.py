"""Helpers for writing report rows in the payment processor's CSV export format."""

import csv
from collections.abc import Sequence
from pathlib import Path

from tendermill.sources.reports import ACCEPTANCE, CHARGEBACK, Report


def write_export(
    path: Path, report: Report, rows: Sequence[dict], closing_text: str = "", **dialect
) -> str:
    """Write a CSV export with a header and return its parent directory."""
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as stream:
        writer = csv.DictWriter(stream, report.columns, **dialect)
        writer.writeheader()
        writer.writerows(rows)
        stream.write(closing_text)
    return str(path.parent)


def write_landing_folders(
    root: Path, payments: Sequence[dict], chargebacks: Sequence[dict]
) -> tuple[str, str]:
    """Write the acceptance and chargeback exports and return their directories."""
    return (
        write_export(
            root / "acceptance" / "export.csv",
            ACCEPTANCE,
            payments,
            closing_text="End of report",
        ),
        write_export(root / "chargeback" / "export.csv", CHARGEBACK, chargebacks),
    )
