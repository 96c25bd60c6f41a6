"""Read tables as streams and write each micro-batch to durable tables exactly once."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from paxdesk.operators.skew import filter_by_keys
from paxdesk.sources import files
from paxdesk.sources.tables import Source
from paxdesk.sources.versioned import VersionedTable
from paxdesk.sources.workspace import cached

# Late data is never dropped, so state never expires. RocksDB keeps it on disk and checkpoints only the changelog.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_AQE_SETTING = "spark.sql.adaptive.enabled"


@dataclass(frozen=True)
class Pace:
    """Trigger settings: run at the interval ``every`` (e.g. "1 minute") or, if unset, process available data and stop."""

    every: str | None = None
    files_per_batch: int = 10_000

    def reader(self, spark: SparkSession) -> DataStreamReader:
        """Return a stream reader limited to ``files_per_batch`` files per trigger."""
        return spark.readStream.option(
            "maxFilesPerTrigger", self.files_per_batch
        ).option("maxFileAge", "36500d")


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch. Spark may replay it after a restart, so tables record their last committed batch id."""

    rows: DataFrame
    stream_id: str
    number: int

    @property
    def receipt(self) -> dict:
        """The commit metadata that marks this batch as written to a table."""
        return {f"batch of {self.stream_id}": self.number}

    def table(self, path: str) -> VersionedTable:
        """Open the latest version of the table at ``path``."""
        return VersionedTable(self.rows.sparkSession, path)

    def is_new_to(self, table: VersionedTable) -> bool:
        """Return True if this batch has not yet been committed to ``table``."""
        return all(
            table.version.notes.get(stream_key, -1) < batch_id
            for stream_key, batch_id in self.receipt.items()
        )

    def append_to(self, path: str, df: DataFrame) -> None:
        """Append ``df`` unless this batch has already been committed to the table."""
        table = self.table(path)
        if self.is_new_to(table):
            table.append(df, self.receipt)

    def fold_into(
        self,
        path: str,
        summaries: DataFrame,
        key: Sequence[str],
        combine_fn: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Idempotently combine this batch's ``summaries`` with stored rows by key and return the rows for those keys."""
        table = self.table(path)
        if not table.exists:
            return table.merge(combine_fn(summaries), key, self.receipt)
        with cached(summaries):
            stored_summaries = filter_by_keys(table.read(), summaries, key)
            if not self.is_new_to(table):
                return stored_summaries
            return table.merge(
                combine_fn(stored_summaries.unionByName(summaries)), key, self.receipt
            )


def read_stream(
    spark: SparkSession, source: Source, schema: str, config: Pace
) -> DataFrame:
    """Read a Parquet folder or single file as a stream. A streaming DataFrame is returned unchanged."""
    if isinstance(source, DataFrame):
        return source
    if files.is_file(spark, files.require_path(spark, source)):
        # The file source accepts only directories and glob patterns.
        source = f"{source[:-1]}[{source[-1]}]"
    return config.reader(spark).schema(schema).parquet(source)


def start(
    df: DataFrame,
    write_fn: Callable[[MicroBatch], None],
    state: str,
    config: Pace,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``write_fn`` per micro-batch. Restarts resume from the checkpoint under ``state``."""
    aqe_settings = {_AQE_SETTING: df.sparkSession.conf.get(_AQE_SETTING)}

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        session = batch_df.sparkSession
        # Spark disables AQE for stateful streams, but these writes are ordinary batch queries.
        with _override_settings(session, aqe_settings):
            write_fn(
                MicroBatch(
                    batch_df,
                    session.sparkContext.getLocalProperty("sql.streaming.queryId"),
                    batch_id,
                )
            )

    trigger = (
        {"processingTime": config.every} if config.every else {"availableNow": True}
    )
    writer = (
        df.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    defaults = {
        key: value
        for key, value in STATE_SETTINGS.items()
        if df.sparkSession.conf.get(key, None) is None
    }
    with _override_settings(df.sparkSession, defaults):
        return writer.start(checkpointLocation=f"{state}/checkpoint")


@contextmanager
def _override_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
