"""Read a directory of uploaded CSV files as text, with file metadata."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from paxdesk.functions.times import from_epoch_micros
from paxdesk.sources import files

_CSV = r"(?i)\.csv(?-i:\.gz|\.bz2)?$"
_COMPRESSED = r"\.(?:gz|bz2)$"
_LISTING = "path string, modificationTime timestamp, length bigint, content binary"

# Files up to this size are read by a single task; larger files are read line by line, in parallel if splittable.
WHOLE_FILE_BYTES = 32 << 20
_ASSUMED_COMPRESSION = 20


def list_files(
    reader: DataFrameReader | DataStreamReader, paths: str | list[str]
) -> DataFrame:
    """List files recursively, one row per file. ``content`` is read only if that column is used."""
    return (
        reader.format("binaryFile")
        .schema(_LISTING)
        .option("recursiveFileLookup", True)
        .load(paths)
    )


class CsvFolder:
    """Reader for a directory tree, a subset of its files (``only``), or a single file. A missing path is an error.

    Files are identified by their path relative to the directory. Like all Spark readers, this skips empty files and
    names that start with a dot or an underscore.
    """

    def __init__(
        self, spark: SparkSession, path: str, only: Sequence[str] | None = None
    ):
        self.spark = spark
        self.paths = [
            re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", raw_path)
            for raw_path in only or [files.require_path(spark, path)]
        ]
        uri_path = re.sub(r"^[^/]*(//[^/]*)?", "", files.qualify_path(spark, path))
        self._depth = len(re.findall("[^/]+", uri_path)) - files.is_file(spark, path)

    def holds_csv(self) -> bool:
        """Return whether any file is CSV, either uncompressed or compressed with gzip or bzip2."""
        return (
            not list_files(self.spark.read, self.paths)
            .filter(_file_name_matches(_CSV))
            .isEmpty()
        )

    def holds_parquet(self) -> bool:
        """Return whether any file is Parquet."""
        return (
            not list_files(self.spark.read, self.paths)
            .filter(_file_name_matches(r"\.parquet$"))
            .isEmpty()
        )

    def whole_files(self) -> DataFrame:
        """Return one row per small CSV file, matching the ``review_files`` schema."""
        file_contents = self.spark.read.text(
            self.paths, wholetext=True, recursiveFileLookup=True
        )
        return file_contents.filter(_file_name_matches(_CSV) & ~_is_large()).select(
            *self._file_columns(), F.col("value").alias("csv_text")
        )

    def lines_of_large_files(self) -> DataFrame:
        """Return one row per ``line`` of the large CSV files. Line order is given by ``block``, then ``line_no``."""
        return (
            self.spark.read.text(self.paths, lineSep="\n", recursiveFileLookup=True)
            .filter(_file_name_matches(_CSV) & _is_large())
            .select(
                *self._file_columns(),
                F.col("_metadata.file_block_start").alias("block"),
                F.monotonically_increasing_id().alias("line_no"),
                F.col("value").alias("line"),
            )
        )

    def other_files(self) -> DataFrame:
        """Return one row per non-CSV file."""
        return (
            list_files(self.spark.read, self.paths)
            .filter(~_file_name_matches(_CSV))
            .select(*self._file_columns())
        )

    def _file_columns(self) -> list[Column]:
        encoded_path = F.regexp_replace(
            "_metadata.file_path",
            f"^[^/]*+(?://[^/]*)?+(?:/[^/]+){{{self._depth}}}/",
            "",
        )
        relative_path = F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))
        return [
            F.shiftrightunsigned(F.xxhash64(relative_path), 1).alias("file_id"),
            relative_path.alias("file_name"),
            from_epoch_micros(F.unix_micros("_metadata.file_modification_time")).alias(
                "uploaded_at"
            ),
        ]


def _file_name_matches(pattern: str) -> Column:
    return F.col("_metadata.file_name").rlike(pattern)


def _is_large() -> Column:
    compression_ratio = F.when(
        _file_name_matches(_COMPRESSED), _ASSUMED_COMPRESSION
    ).otherwise(1)
    return F.col("_metadata.file_size") * compression_ratio > WHOLE_FILE_BYTES
