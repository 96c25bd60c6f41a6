"""DataFrame helpers shared by the corpus operators."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paxdesk.sources.workspace import scratch_folder

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as Parquet in the shared scratch folder and read it back.

    The table survives executor loss, so upstream shuffle files are cleaned up immediately. Spark also knows its
    size and assumes no partitioning, which lets adaptive query execution split skewed keys in downstream joins.
    """
    spark = df.sparkSession
    path = f"{scratch_folder(spark)}/rows"
    cleanup_was_unset = spark.conf.get(_SHUFFLE_CLEANUP_SETTING, None) is None
    if cleanup_was_unset:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        df.write.parquet(path)
    finally:
        if cleanup_was_unset:
            spark.conf.unset(_SHUFFLE_CLEANUP_SETTING)
    return spark.read.schema(df.schema).parquet(path)


def utf8(column: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def digest(value: Column) -> Column:
    """Return the first 128 bits of the SHA-256 hash of a string or binary column."""
    return F.unhex(F.substring(F.sha2(value, 256), 1, 32))


def row_key(id_column: str, text_column: str) -> Column:
    """Return a non-null hash key shared only by rows with the same id and text. Nulls are treated as empty."""
    return digest(F.concat(digest(utf8(id_column)), utf8(text_column)))


def unused_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name for suffix in count() if (name := f"_work{suffix}") not in existing_names
    )


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Add the fields of ``struct_expr`` as top-level columns, replacing existing columns with the same names.

    The struct is wrapped in a generator (``explode``) so that Catalyst does not re-evaluate it for each filter on a field.
    """
    temp_column = unused_column_name(df)
    struct_df = df.withColumn(temp_column, F.explode(F.array(struct_expr)))
    return (
        struct_df.drop(*struct_df.schema[temp_column].dataType.names)
        .select("*", f"{temp_column}.*")
        .drop(temp_column)
    )


def left_join_as_struct(
    left_df: DataFrame, left_key: Column, right_df: DataFrame, right_key: str
) -> tuple[DataFrame, str]:
    """Left-join ``right_df`` to ``left_df`` as a single struct column. Return the result and that column's name."""
    key_column = unused_column_name(left_df)
    keyed_df = left_df.withColumn(key_column, left_key)
    struct_column = unused_column_name(keyed_df)
    values = F.struct(*(column for column in right_df.columns if column != right_key))
    struct_df = right_df.select(
        F.col(right_key).alias(key_column), values.alias(struct_column)
    )
    return keyed_df.join(struct_df, key_column, "left").drop(key_column), struct_column
