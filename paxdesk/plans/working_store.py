"""A temporary ticket store that queries can modify without affecting the data directory."""

from pyspark.sql import SparkSession

from paxdesk.sources.tables import table_path
from paxdesk.sources.ticket_store import TicketStore
from paxdesk.sources.workspace import scratch_folder


def create_working_store(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    """Create a store seeded with the tickets in ``data_dir``; return its path and a directory for job results."""
    scratch_dir = scratch_folder(spark)
    TicketStore.create(
        spark, f"{scratch_dir}/store", table_path(data_dir, "support_tickets")
    )
    return f"{scratch_dir}/store", f"{scratch_dir}/results"
