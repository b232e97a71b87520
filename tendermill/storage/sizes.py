"""DataFrame size estimates from planner statistics. At most, these helpers run a count on a small stored table."""

from pyspark.sql import DataFrame

# Approximate ratio of a few columns' size in a hash table to their share of a wide table's compressed files.
_DECOMPRESSION_RATIO = 32
# Approximate size of a hash table row with a string key, regardless of how well it compresses on disk.
_HASHED_ROW_BYTES = 128


def estimated_bytes(rows: DataFrame) -> int:
    """Return the planner's size estimate. For stored data this is the file size."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_file_scan(rows: DataFrame) -> bool:
    """Return whether the plan is a plain file scan, which has a known size and is cheap to count."""
    return rows._jdf.queryExecution().optimizedPlan().nodeName() == "LogicalRelation"


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether that size is within the session's `spark.sql.autoBroadcastJoinThreshold`."""
    return (
        estimated_bytes(rows) <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def fits_broadcast_in_memory(rows: DataFrame) -> bool:
    """Like `fits_broadcast`, but use the in-memory size, which far exceeds the estimate for a stored table's keys."""
    return (
        _DECOMPRESSION_RATIO * estimated_bytes(rows)
        <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def fits_broadcast_counted(rows: DataFrame) -> bool:
    """Like `fits_broadcast_in_memory`, but also check a file scan's row count, as sequential keys compress very well."""
    if not fits_broadcast_in_memory(rows):
        return False
    threshold = rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    return not is_file_scan(rows) or _HASHED_ROW_BYTES * rows.count() <= threshold
