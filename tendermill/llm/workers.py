"""Helpers for running NumPy and Arrow code inside Spark tasks."""

import io
import zipfile
from collections.abc import Callable, Iterator, Mapping
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

import tendermill
from tendermill.llm.arrays import batch_by_size
from tendermill.llm.rows import unique_column_name
from tendermill.session import apply_default_settings
from tendermill.storage.files import HadoopPath
from tendermill.storage.scratch import create_scratch_folder

# By default Spark lets a batch of documents grow to 64 MB, and a task holds several copies of it off-heap.
BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20)}

# Maps a batch (one Arrow array per input) to output columns of the same length.
Kernel = Callable[..., Mapping[str, object]]

_prepared_contexts: WeakSet[SparkContext] = WeakSet()
_prepare_lock = Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors and cap the Arrow batch size unless the session already sets it."""
    apply_default_settings(spark, BATCH_SETTINGS)
    with _prepare_lock:
        if spark.sparkContext not in _prepared_contexts:
            archive = (
                HadoopPath(spark, create_scratch_folder(spark, "code"))
                / "tendermill-workers.zip"
            )
            archive.create(_zip_library())
            spark.sparkContext.addPyFile(str(archive))
            _prepared_contexts.add(spark.sparkContext)


def with_computed_columns(
    df: DataFrame,
    inputs: list[Column],
    make_kernel: Callable[[], Kernel],
    schema: str,
    batch_length: int = 1 << 20,
) -> DataFrame:
    """Add the columns in `schema`, computed from `inputs`. The first input must be a non-null binary or array column.

    Each task calls `make_kernel` once, then runs the kernel on batches sized so that the lengths of the first input
    total about `batch_length`. There is no shuffle, and only `inputs` leave the JVM, so other columns may have any type.
    """
    prepare_workers(df.sparkSession)
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_type))

    @F.arrow_udf(result_type)
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = None
        for batch in batches:
            kernel = kernel or make_kernel()
            for batch_slice in batch_by_size(_lengths(batch.field(0)), batch_length):
                columns = kernel(*batch[batch_slice].flatten())
                yield pa.StructArray.from_arrays(
                    [pa.array(columns[f.name], f.type) for f in fields], fields=fields
                )

    # Marked nondeterministic only to stop the optimizer from duplicating the UDF call in downstream filters.
    result_column = unique_column_name(df, "computed")
    result_df = df.withColumn(
        result_column, compute.asNondeterministic()(F.struct(*inputs))
    )
    return result_df.withColumns(
        {name: F.col(result_column)[name] for name in result_type.names}
    ).drop(result_column)


def _lengths(values: pa.Array) -> np.ndarray:
    return (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )(values).to_numpy()


def _zip_library() -> bytes:
    package_dir = Path(tendermill.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    return buffer.getvalue()
