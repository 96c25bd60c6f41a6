"""The durable ticket table, keyed by ``ticket_id`` and partitioned by airline.

Deleting a ticket leaves a tombstone containing only its id. Tickets and tombstones together record every id ever
issued, so a redelivered request cannot recreate a deleted ticket.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paxdesk.domain import ALL
from paxdesk.operators.skew import repartition_for_write
from paxdesk.operators.tenancy import filter_tickets_by_airline
from paxdesk.sources.schemas import STORE_COLUMNS, TICKET_STORE
from paxdesk.sources.tables import local_table
from paxdesk.sources.tenant_folders import tenant_folder
from paxdesk.sources.versioned import DELETED, VersionedTable

# The ``origin`` value for tickets that the store was initialized with.
STORED = "stored"


class TicketStore:
    """A ticket table with atomic writes. Every write except ``compact`` contains only the changed tickets."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(spark, path)
        if not self.table.exists:
            raise FileNotFoundError(f"There is no ticket store at {path}")

    @classmethod
    def create(
        cls, spark: SparkSession, path: str, tickets_path: str | None = None
    ) -> "TicketStore":
        """Create a store if none exists, either empty or backed by the Parquet table at ``tickets_path``."""
        table = VersionedTable(spark, path)
        if not table.exists and tickets_path:
            table.adopt(tickets_path, TICKET_STORE)
        elif not table.exists:
            table.replace(local_table(spark, [], TICKET_STORE))
        return cls(spark, path)

    def read(self, airline: str | None = None) -> DataFrame:
        """Return all tickets, or only those that match ``airline`` exactly."""
        partition = (
            None if airline in (None, "", ALL) else tenant_folder(F.lit(airline))
        )
        return filter_tickets_by_airline(self.table.read(partition), airline).fillna(
            {"origin": STORED}
        )

    def never_issued(self, tickets: DataFrame, candidate_filter: Column) -> DataFrame:
        """Return ``tickets`` with unused ids. ``candidate_filter`` must match every stored id that could collide."""
        issued_ids = (
            self.table.ever_written().filter(candidate_filter).select("ticket_id")
        )
        return tickets.join(issued_ids, "ticket_id", "left_anti").select(*STORE_COLUMNS)

    def add(self, tickets: DataFrame, candidate_filter: Column) -> DataFrame:
        """Append and return the tickets with unused ids (see ``never_issued``)."""
        return self.table.append(
            self.never_issued(tickets, candidate_filter).sortWithinPartitions("airline")
        )

    def update(self, tickets: DataFrame, deleted: Column | None = None) -> DataFrame:
        """Upsert ``tickets`` by id, deleting those for which ``deleted`` is true."""
        is_deleted = F.lit(False) if deleted is None else deleted
        value_columns = [
            F.when(~is_deleted, F.col(name)).alias(name)
            for name in STORE_COLUMNS
            if name != "ticket_id"
        ]
        changes = tickets.select("ticket_id", *value_columns, is_deleted.alias(DELETED))
        return self.table.merge(changes.sortWithinPartitions("airline"), ["ticket_id"])

    def delete(self, ticket_ids: DataFrame) -> None:
        """Delete the tickets listed in the ``ticket_id`` column."""
        self.table.merge(
            ticket_ids.select("ticket_id", F.lit(True).alias(DELETED)), ["ticket_id"]
        )

    def compact(self) -> DataFrame:
        """Rewrite the store partitioned by airline, with each file sorted by ticket id."""
        tombstones = (
            self.table.ever_written()
            .filter(DELETED)
            .select("ticket_id", DELETED)
            .distinct()
        )
        df = repartition_for_write(self.read(), ["airline"]).unionByName(
            tombstones, allowMissingColumns=True
        )
        return self.table.replace(df, tenant_folder("airline"), ["ticket_id"])
