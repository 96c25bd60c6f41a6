"""Distribute this package to executors so that Python workers can import it even if it is not installed."""

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from paxdesk.sources import files
from paxdesk.sources.workspace import scratch_folder

_PACKAGE = Path(__file__).resolve().parents[1]
_ARCHIVE = "paxdesk-modules.zip"
_ship_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Distribute the package via shared storage, once per application. A zipped package is already distributed."""
    with _ship_lock:
        if not _PACKAGE.is_dir() or any(
            name.endswith(_ARCHIVE) for name in spark.sparkContext.listFiles
        ):
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
            for module in sorted(_PACKAGE.rglob("*.py")):
                archive.write(module, module.relative_to(_PACKAGE.parent))
        path = f"{scratch_folder(spark)}/{_ARCHIVE}"
        files.write_bytes(spark, path, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(path)
