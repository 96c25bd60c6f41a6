"""Helpers for writing a job's reports, quarantined rows and other outputs to its results folder."""

import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from paxdesk.sources import files
from paxdesk.sources.versioned import VersionedTable

QUARANTINE = "quarantine"

logger = logging.getLogger(__name__)


class Results:
    """Writer for a job's result tables and reports. Each run overwrites the output of the previous run."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a result table and return a DataFrame that reads from it."""
        return VersionedTable(self.spark, f"{self.folder}/{name}").replace(df)

    def quarantine(self, df: DataFrame, record_type: str) -> DataFrame:
        """Overwrite the quarantine table for ``record_type`` and return a DataFrame that reads from it."""
        return self.publish(f"{QUARANTINE}/{record_type}", df)

    def report(self, metrics: dict | list, name: str = "report") -> None:
        """Write metrics to a JSON file and log them."""
        files.write_json(self.spark, f"{self.folder}/{name}.json", metrics)
        logger.info("%s/%s.json: %s", self.folder, name, metrics)


class Stopwatch(dict):
    """Elapsed seconds per named phase."""

    @contextmanager
    def phase(self, name: str) -> Iterator[None]:
        """Time the block and record its duration under ``<name>_seconds``."""
        start_time = time.perf_counter()
        yield
        self[f"{name}_seconds"] = round(time.perf_counter() - start_time, 4)
