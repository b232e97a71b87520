"""Test CSV ingestion. The malformed lines are synthetic."""

import csv
import gzip
import re
from itertools import product

from tendermill.plans.queries import load_acceptance_files, load_chargeback_files
from tendermill.plans.raw import rejected_table_name
from tendermill.plans.warehouse import Warehouse
from tendermill.sources.reports import ACCEPTANCE, CHARGEBACK
from tests.compare import assert_same_rows
from tests.csv_exports import write_export
from tests.odd_rows import generate_edge_case_tables
from tests.rows import record

HEADER = "external_ref,status,source,chargeback"
WELL_FORMED_LINES = {
    "007,TRUE,NA,null": ("007", "TRUE", "NA", "null"),
    ' a ,"", ,': (" a ", None, " ", None),
    ",,,": (None, None, None, None),
    '"a,b","say ""hi""","""",\\': ("a,b", 'say "hi"', '"', "\\"),
    '"\\",é😀,#,x\ry': ("\\", "é😀", "#", "x\ry"),
    HEADER: CHARGEBACK.columns,
}
MALFORMED_LINES = [
    "a,b,c",
    "a,b,c,d,",
    "a;b;c;d",
    'a,b,c,"d',
    'a,b"b,c,d',
    '"a"x,b,c,d',
    ' "a",b,c,d',
    "   ",
    "The end",
]


def test_loads_valid_lines_verbatim_and_rejects_malformed_lines(spark, tmp_path):
    lines = [HEADER, *WELL_FORMED_LINES, "", *MALFORMED_LINES]
    (tmp_path / "plain.csv").write_bytes("\n".join(lines).encode())
    (tmp_path / "50% a+b.csv").write_bytes(
        "\r\n".join([*lines, ""]).encode("utf-8-sig")
    )
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress("\n".join(lines).encode()))

    rows_per_file = [(*fields, None) for fields in WELL_FORMED_LINES.values()] + [
        (None,) * 4 + (line,) for line in MALFORMED_LINES
    ]
    expected = [
        (file.name, *row) for file in tmp_path.iterdir() for row in rows_per_file
    ]
    assert_same_rows(load_chargeback_files(spark, str(tmp_path)).collect(), expected)


def test_parsing_matches_csv_grammar_for_all_short_lines(spark, tmp_path):
    def parse_line(line: str) -> tuple:
        if not re.fullmatch(r'(("([^"]|"")*"|[^,"]*),){4}', line + ","):
            return None, None, None, None, line
        return *(field or None for field in next(csv.reader([line]))), None

    lines = [
        "".join(chars)
        for length in range(1, 10)
        for chars in product(',"a', repeat=length)
    ]
    (tmp_path / "all.csv").write_text("\n".join([HEADER, *lines]))
    assert_same_rows(
        load_chargeback_files(spark, str(tmp_path)).drop("file_name").collect(),
        map(parse_line, lines),
    )


def test_first_line_is_always_treated_as_header(spark, tmp_path):
    (tmp_path / "blank.csv").write_text("\na,,,\n")
    (tmp_path / "headless.csv").write_text("b,,,\nb,,,\n")
    (tmp_path / "empty.csv").write_text("")
    loaded_df = load_chargeback_files(spark, str(tmp_path)).select(
        "file_name", "external_ref"
    )
    assert_same_rows(loaded_df.collect(), [("blank.csv", "a"), ("headless.csv", "b")])


def test_csv_round_trip_with_multiple_input_splits(spark, tmp_path, set_conf):
    set_conf("spark.sql.files.maxPartitionBytes", "16k")
    set_conf("spark.sql.files.openCostInBytes", "1")
    rows = generate_edge_case_tables()[ACCEPTANCE.name]
    write_export(tmp_path / "first.csv", ACCEPTANCE, rows[:400], lineterminator="\n")
    write_export(tmp_path / "second.csv", ACCEPTANCE, rows[400:], quoting=csv.QUOTE_ALL)

    expected = [[row[column] or None for column in ACCEPTANCE.columns] for row in rows]
    assert_same_rows(
        load_acceptance_files(spark, str(tmp_path))
        .select(*ACCEPTANCE.columns)
        .collect(),
        expected,
    )


def test_reload_overwrites_table_and_quarantine(spark, tmp_path):
    export_path = tmp_path / "landing" / "export.csv"
    output_dir = str(tmp_path / "warehouse")
    load_chargeback_files(
        spark,
        write_export(export_path, CHARGEBACK, [record("old")], "End of report"),
        output_dir,
    )
    assert Warehouse(spark, output_dir).raw.read(
        rejected_table_name(CHARGEBACK)
    ).collect() == [("export.csv", "End of report")]

    loaded_df = load_chargeback_files(
        spark, write_export(export_path, CHARGEBACK, [record("new")]), output_dir
    )
    assert loaded_df.select("external_ref", "rejected_line").collect() == [
        ("new", None)
    ]
