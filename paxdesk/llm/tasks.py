"""Helpers for running NumPy and Arrow code on size-limited batches inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from paxdesk.sources.shipping import ship_package

BATCH_BYTES = 4 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def make_batch_udf(
    spark: SparkSession, func: Callable, result_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF from a function that maps Arrow arrays to an array or iterable with one value per row."""
    _prepare_session(spark)
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(*columns: pa.Array) -> pa.Array:
        values = func(*columns)
        result = (
            values.cast(arrow_type)
            if isinstance(values, pa.Array)
            else pa.array(list(values), arrow_type)
        )
        _release_memory()
        return result

    return F.arrow_udf(process_batch, spark_type)


def map_batches(
    df: DataFrame, func: Callable[[Iterator[pa.RecordBatch]], Iterable], schema: str
) -> DataFrame:
    """Apply ``func`` to the batches of each partition. It must yield lists of columns in ``schema`` order."""
    _prepare_session(df.sparkSession)
    spark_schema = DataType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield from pa.table(list(columns), schema=arrow_schema).to_batches()
        _release_memory()

    return df.mapInArrow(process_partition, spark_schema)


def map_groups(
    df: DataFrame, key_column: str, func: Callable[[pa.Table], Iterable], schema: str
) -> DataFrame:
    """Apply ``func`` to Arrow tables that each hold many complete groups, sorted by the bigint ``key_column``.

    This avoids the per-group call overhead of ``applyInArrow`` on millions of tiny groups. Callers must limit group size.
    """

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator:
        pending = []
        for batch in batches:
            table = pa.concat_tables([*pending, pa.Table.from_batches([batch])])
            keys = table[key_column].to_numpy()
            last_group_start = np.searchsorted(keys, keys[-1])
            if last_group_start:
                yield from func(table.slice(0, last_group_start))
            pending = [table.slice(last_group_start)]
        for table in pending:
            yield from func(table)

    return map_batches(
        df.repartition(key_column).sortWithinPartitions(key_column),
        process_partition,
        schema,
    )


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, then the end of the last run. ``values`` must not be empty."""
    return np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1], [True])))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def to_matrix(column: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Convert a column of equal-length lists or byte strings to a ``dtype`` matrix with one row per value."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if pa.types.is_list(column.type):
        return (
            column.flatten()
            .to_numpy()
            .astype(dtype, copy=False)
            .reshape(len(column), -1)
        )
    return np.frombuffer(b"".join(column.to_pylist()), dtype).reshape(len(column), -1)


def _release_memory() -> None:
    """Release unused memory to the OS. Spark keeps idle workers alive, and they would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _prepare_session(spark: SparkSession) -> None:
    """Ship this package to the executors, and cap the Arrow batch size in bytes unless a limit is already set."""
    ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, BATCH_BYTES)
