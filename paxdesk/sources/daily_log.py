"""Timestamped streaming state, stored as plain Parquet partitioned by day."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paxdesk.sources import files
from paxdesk.sources.tables import local_table


def epoch_day(timestamp: Column) -> Column:
    """Convert a timestamp to the number of days since the Unix epoch."""
    return F.unix_date(timestamp.cast("date"))


@dataclass(frozen=True)
class DailyLog:
    """An append-only log partitioned by day on the column named by ``time``. Reads scan only the selected partitions.

    Retrying an append after an interruption creates duplicates, which readers must tolerate.
    """

    spark: SparkSession
    path: str
    schema: str
    time: str

    def append(self, df: DataFrame) -> None:
        """Append ``df`` to the log, keeping only the columns in the schema."""
        column_names = [column.split()[0] for column in self.schema.split(",")]
        with_day = df.select(*column_names, epoch_day(F.col(self.time)).alias("day"))
        with_day.hint("rebalance", "day").write.parquet(
            self.path, mode="append", partitionBy="day"
        )

    def read(self, day_filter: Callable[[int], bool]) -> DataFrame:
        """Read the partitions whose ``epoch_day`` satisfies ``day_filter``."""
        partition_names = files.matching_names(self.spark, self.path, "day=*[0-9]")
        partition_paths = [
            f"{self.path}/{name}"
            for name in partition_names
            if day_filter(int(name.removeprefix("day=")))
        ]
        if not partition_paths:
            return local_table(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*partition_paths)
