"""Hash rows to detect duplicates, and explode weighted rows back into individual rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum copies of a row that a task generates at a time. Additional blocks are repartitioned to other tasks.
COPIES_PER_BLOCK = 100_000
OVERFLOW_TASKS = 1024

# The second branch is normally empty, in which case adaptive query execution prunes it.
_REPEAT_ROWS_SQL = f"""
    SELECT * EXCEPT (copies, skipped),
           explode(sequence(skipped + 1, least(copies, skipped + {COPIES_PER_BLOCK}))) AS copy
    FROM (
        SELECT *, 0L AS skipped FROM {{weighted}}
        UNION ALL
        SELECT /*+ REPARTITION({OVERFLOW_TASKS}) */
               *, explode(sequence({COPIES_PER_BLOCK}, copies - 1, {COPIES_PER_BLOCK}))
        FROM {{heavy}}
        WHERE copies > {COPIES_PER_BLOCK}
    )"""


def repeat_rows(weighted: DataFrame, heavy: DataFrame | None = None) -> DataFrame:
    """Repeat each row `copies` times, numbering the copies from 1 in column `copy`.

    `weighted` is scanned a second time for rows with more than `COPIES_PER_BLOCK` copies. If that is
    expensive, pass as `heavy` a subset that is cheap to scan and contains all such rows.
    """
    return weighted.sparkSession.sql(
        _REPEAT_ROWS_SQL, weighted=weighted, heavy=weighted if heavy is None else heavy
    )


def row_hash(columns: Sequence[str]) -> Column:
    """Return a SHA-256 hash of string columns that distinguishes null from the empty string.

    Comparing hashes shuffles 32 bytes per row instead of the whole row.
    """
    fields = (
        F.coalesce(F.concat(F.octet_length(column), F.lit(":"), column), F.lit("-"))
        for column in columns
    )
    return F.unhex(F.sha2(F.concat(*fields), 256))
