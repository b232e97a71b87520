"""Read and parse the processor's CSV exports, which have a header followed by one record per line.

Spark's CSV reader repairs or drops malformed input, such as an unclosed quote or a whitespace-only
line. That is unsafe for payment data, so files are read as text and split into the report's
declared columns with a strict regex. Large files are still read in parallel splits, and compressed
files are decompressed.

An export in the landing directory is a single file, or a directory of part files that each have a header.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tendermill.session import clone_session
from tendermill.sources.reports import MAX_BYTES_PER_BATCH, Report
from tendermill.storage.files import HadoopPath

_TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}
_LINE_COLUMNS = (
    "value",
    "_metadata.file_path",
    "_metadata.file_block_start = 0 AS in_first_split",
)
# monotonically_increasing_id() starts each task's row IDs at a multiple of this value.
_IDS_PER_TASK = 2**33
# Matches the next field and its comma. Group 2 is the value: quoted with inner quotes doubled, or free of commas and quotes.
_FIELD_PATTERN = r'\G("?+)((?<=")[^"]*(?:""[^"]*)*+|[^,"]*)\1,'


def read_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read all lines from the exports in a directory."""
    return (
        _single_split_session(spark)
        .read.options(**_TEXT_OPTIONS)
        .text(landing_dir)
        .selectExpr(*_LINE_COLUMNS)
    )


def stream_lines(
    spark: SparkSession, landing_dir: str, max_bytes: int = MAX_BYTES_PER_BATCH
) -> DataFrame:
    """Stream lines from files as they arrive. Files must be moved into the directory atomically.

    The stream uses a cloned session, so its queries are listed in that session's `streams.active`.
    """
    reader = _single_split_session(spark).readStream.options(
        maxBytesPerTrigger=max_bytes, **_TEXT_OPTIONS
    )
    return reader.text(landing_dir).selectExpr(*_LINE_COLUMNS)


def parse_lines(lines: DataFrame, landing_dir: str, report: Report) -> DataFrame:
    """Parse lines into `file_name`, the report's columns and `rejected_line`, skipping headers and empty lines.

    Lines with exactly the report's fields keep their values verbatim, with empty fields as null. Malformed lines
    yield nulls, with the raw text in `rejected_line`. `lines` must come directly from `read_lines` or `stream_lines`.
    """
    # Append a newline as a sentinel field. The line is well formed if the sentinel is at the expected index.
    extracted_fields = F.regexp_extract_all(
        F.concat("line", F.lit(",\n,")), F.lit(_FIELD_PATTERN), 2
    )
    is_well_formed = F.get("found", len(report.columns)) == "\n"
    return (
        lines.withColumn(
            "line_in_task", F.monotonically_increasing_id() % _IDS_PER_TASK
        )
        .filter(
            r"NOT (in_first_split AND line_in_task = 0) AND value NOT IN ('', '\r')"
        )
        .withColumn(
            "file_name", _export_file_name(HadoopPath(lines.sparkSession, landing_dir))
        )
        .selectExpr(
            "file_name",
            r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS line",
        )
        .withColumn("found", extracted_fields)
        .withColumn("fields", F.when(is_well_formed, F.col("found")))
        .select(
            "file_name",
            *(
                _unescape_field(F.get("fields", index)).alias(column)
                for index, column in enumerate(report.columns)
            ),
            F.when(F.isnull("fields"), F.col("line")).alias("rejected_line"),
        )
    )


def _single_split_session(spark: SparkSession) -> SparkSession:
    """Create a session that never packs multiple files into one task, so a header is always a task's first line."""
    session = clone_session(spark)
    session.conf.set(
        "spark.sql.files.openCostInBytes",
        spark.conf.get("spark.sql.files.maxPartitionBytes"),
    )
    session.conf.unset("spark.sql.files.maxPartitionNum")
    return session


def _export_file_name(landing_dir: HadoopPath) -> Column:
    # Skip the URI scheme, the optional host and the landing directory's path components.
    name = F.regexp_extract(
        "file_path",
        rf"\A[^/]*(?://[^/]*)?+(?:/[^/]+){{{landing_dir.depth()}}}/([^/]+)",
        1,
    )
    return F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))


def _unescape_field(field: Column) -> Column:
    return F.when(field != "", F.replace(field, F.lit('""'), F.lit('"')))
