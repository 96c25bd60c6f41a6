"""Read input tables with their declared schemas."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from paxdesk.sources import files, schemas
from paxdesk.sources.versioned import VersionedTable

# A job input: either a table path or an existing DataFrame.
Source = str | DataFrame

# Spark does not create file splits much smaller than this, but text processing benefits from far smaller tasks.
_MIN_SPLIT_BYTES = 4 << 20
_TEXT_BYTES_PER_TASK = 192 << 10


def load(spark: SparkSession, source: Source, schema: str | None = None) -> DataFrame:
    """Load a versioned table or plain Parquet files, or return a DataFrame unchanged. Raise if the table is missing."""
    df = (
        source
        if isinstance(source, DataFrame)
        else load_if_present(spark, files.require_path(spark, source), schema)
    )
    if df is None:
        raise FileNotFoundError(f"Nothing has been published at {source}")
    return df


def load_if_present(
    spark: SparkSession, path: str, schema: str | None = None
) -> DataFrame | None:
    """Load the table at ``path``, or return None if it is missing or its first write was never committed."""
    if not files.exists(spark, path):
        return None
    if not files.is_file(spark, path):
        table = VersionedTable(spark, path)
        if table.exists:
            return table.read()
        if table.superseded_folders():
            return None
    return (spark.read.schema(schema) if schema else spark.read).parquet(path)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table from ``data_dir`` with its declared schema."""
    return load(spark, table_path(data_dir, name), schemas.SCHEMAS_BY_TABLE[name])


def read_table_repartitioned(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read a table with ``read_table`` and repartition it if it is a single small file."""
    return repartition_small_file(
        read_table(spark, data_dir, name), table_path(data_dir, name)
    )


def repartition_small_file(df: DataFrame, path: str) -> DataFrame:
    """Repartition ``df`` to use idle cores if its source ``path`` is a single file too small for Spark to split."""
    spark = df.sparkSession
    if not files.is_file(spark, path):
        return df
    size_bytes = files.size(spark, path)
    num_cores = spark.sparkContext.defaultParallelism
    num_tasks = min(num_cores, size_bytes // _TEXT_BYTES_PER_TASK)
    return (
        df.repartition(num_tasks)
        if num_tasks > 1 and size_bytes < num_cores * _MIN_SPLIT_BYTES
        else df
    )


def local_table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so reading it does not start a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
