"""Jobs that populate and update the ticket store.

Each job is idempotent and updates the store in a single commit, after writing its other tables.
Only changed tickets are written. The store keeps tombstones for deleted ticket IDs, so they are never recreated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paxdesk.jobs.results import Results
from paxdesk.jobs.triage import department_scorer, load_scorers, sentiment_scorer
from paxdesk.operators import commands as command_rules
from paxdesk.operators import new_tickets, queues, ticket_reports, triage
from paxdesk.operators.purges import mark_purged, purge_counts
from paxdesk.sources import schemas
from paxdesk.sources.tables import Source, load
from paxdesk.sources.ticket_store import TicketStore
from paxdesk.sources.versioned import VersionedFolder, VersionedTable
from paxdesk.sources.workspace import cached, materialize

# Preserve line breaks, quotes and surrounding whitespace. Empty strings are written as "" and nulls as empty fields.
EXPORT_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def create_store(
    spark: SparkSession, store: str, tickets: str | None = None
) -> DataFrame:
    """Create a ticket store, either empty or backed by the Parquet table ``tickets``, which is not copied."""
    return TicketStore.create(spark, store, tickets).read()


def compact_store(spark: SparkSession, store: str) -> DataFrame:
    """Compact all inserts and changes into the store's airline partitions to minimise read cost."""
    return TicketStore(spark, store).compact()


def dispatch_tickets(
    spark: SparkSession,
    requests: Source,
    store: str,
    results: str,
    all_clauses: bool = False,
    sentiment_model: str | None = None,
    routing_model: str | None = None,
) -> DataFrame:
    """Insert and return a ticket per complaint (or per clause with ``all_clauses``), skipping any already issued."""
    ticket_store = TicketStore(spark, store)
    requests_df = load(spark, requests, schemas.TRIAGE_REQUESTS)
    Results(spark, results).quarantine(triage.invalid_requests(requests_df), "requests")
    scorers = load_scorers(spark, sentiment_model, routing_model)
    tickets = new_tickets.tickets_from_reviews(
        requests_df, actionable_only=not all_clauses, scorers=scorers
    )
    return ticket_store.add(tickets, new_tickets.candidate_ticket_filter(requests_df))


def analyse_and_dispatch(
    spark: SparkSession,
    requests: Source,
    analyses: str,
    store: str,
    results: str,
    sentiment_model: str | None = None,
    routing_model: str | None = None,
) -> DataFrame:
    """Write each valid request's full analysis and insert its ``generated_tickets`` into the store.

    Tickets are read back from the table ``analyses``, so each text is triaged only once. A redelivered request
    produces the same analysis and inserts no tickets.
    """
    ticket_store = TicketStore(spark, store)
    requests_df = load(spark, requests, schemas.TRIAGE_REQUESTS)
    Results(spark, results).quarantine(triage.invalid_requests(requests_df), "requests")
    scorers = sentiment_scorer(spark, sentiment_model), department_scorer(
        spark, routing_model
    )
    analyses_df = VersionedTable(spark, analyses).replace(
        new_tickets.analyses_with_tickets(requests_df, *scorers)
    )
    ticket_store.add(
        new_tickets.tickets_from_analyses(analyses_df),
        new_tickets.candidate_ticket_filter(analyses_df),
    )
    return analyses_df


def take_in_manual_tickets(
    spark: SparkSession, forms: Source, store: str, results: str
) -> DataFrame:
    """Insert and return a ticket per complete manual request, skipping any already issued."""
    ticket_store = TicketStore(spark, store)
    forms_df = load(spark, forms, schemas.MANUAL_TICKET_REQUESTS)
    Results(spark, results).quarantine(new_tickets.incomplete_forms(forms_df), "forms")
    return ticket_store.add(
        new_tickets.tickets_from_forms(forms_df),
        new_tickets.candidate_ticket_filter(forms_df),
    )


def update_tickets(
    spark: SparkSession, commands: Source, store: str, results: str
) -> DataFrame:
    """Merge valid updates into the store and return all tickets with their update count, ``n_updates``."""
    ticket_store = TicketStore(spark, store)
    writer = Results(spark, results)
    updates = load(spark, commands, schemas.TICKET_COMMANDS).filter(
        F.col("command_type") == command_rules.UPDATE
    )
    writer.quarantine(
        command_rules.rejected_commands(updates, ticket_store.read()), "commands"
    )
    changes = writer.publish("changes", command_rules.net_updates_with_counts(updates))
    ticket_store.update(
        command_rules.apply_changes(ticket_store.read(), changes, "inner")
    )
    return (
        ticket_store.read()
        .join(changes.select("ticket_id", "n_updates"), "ticket_id", "left")
        .fillna({"n_updates": 0})
    )


def delete_tickets(
    spark: SparkSession, commands: Source, store: str, results: str
) -> DataFrame:
    """Apply the delete commands and return the remaining tickets."""
    ticket_store = TicketStore(spark, store)
    writer = Results(spark, results)
    deletes = load(spark, commands, schemas.TICKET_COMMANDS).filter(
        command_rules.is_delete()
    )
    existing_ids = ticket_store.read().select("ticket_id", F.lit(True).alias("found"))
    with cached(
        deletes.select("ticket_id").distinct().join(existing_ids, "ticket_id", "left")
    ) as target_ids:
        counts = target_ids.selectExpr(
            "count(found) AS removed", "count_if(found IS NULL) AS not_found"
        ).first()
        writer.publish(
            "not_found", target_ids.filter(F.isnull("found")).select("ticket_id")
        )
        ticket_store.delete(target_ids.filter("found"))
    writer.report(counts.asDict())
    return ticket_store.read()


def purge_tickets(
    spark: SparkSession, purges: Source, store: str, results: str
) -> DataFrame:
    """Delete the tickets that match a purge request and return the number deleted per request."""
    ticket_store = TicketStore(spark, store)
    purges_df = load(spark, purges, schemas.PURGE_REQUESTS)
    counts = Results(spark, results).publish(
        "purges", purge_counts(ticket_store.read(), purges_df)
    )
    ticket_store.delete(mark_purged(ticket_store.read(), purges_df).filter("purged"))
    return counts


def sync_store(
    spark: SparkSession, commands: Source, purges: Source, store: str, results: str
) -> DataFrame:
    """Apply all updates, deletes and purges in a single commit and return the remaining tickets."""
    ticket_store = TicketStore(spark, store)
    commands_df = load(spark, commands, schemas.TICKET_COMMANDS)
    tickets = ticket_store.read().withColumn("is_new", F.lit(False))
    return _sync_tickets(
        ticket_store,
        tickets,
        commands_df,
        command_rules.net_changes(commands_df),
        purges,
        Results(spark, results),
    )


def run_desk(
    spark: SparkSession,
    requests: Source,
    forms: Source,
    commands: Source,
    purges: Source,
    store: str,
    results: str,
) -> DataFrame:
    """Run dispatch, manual intake, updates, deletes and purges, and return the resulting workload.

    Commands skip tickets generated from this run's requests, since no operator can have seen them yet. This makes
    reruns with the same input idempotent, while later runs can still modify those tickets.
    """
    ticket_store = TicketStore(spark, store)
    writer = Results(spark, results)
    reviews = load(spark, requests, schemas.TRIAGE_REQUESTS)
    forms_df = load(spark, forms, schemas.MANUAL_TICKET_REQUESTS)
    writer.quarantine(triage.invalid_requests(reviews), "requests")
    writer.quarantine(new_tickets.incomplete_forms(forms_df), "forms")
    generated = materialize(
        new_tickets.tickets_from_reviews(reviews).union(
            new_tickets.tickets_from_forms(forms_df)
        )
    )
    candidate_filter = new_tickets.candidate_ticket_filter(
        reviews.select("received_at").union(forms_df.select("received_at"))
    )
    inserts = ticket_store.never_issued(generated, candidate_filter).withColumn(
        "is_new", F.lit(True)
    )
    tickets = (
        ticket_store.read().withColumn("is_new", F.lit(False)).unionByName(inserts)
    )

    commands_df = load(spark, commands, schemas.TICKET_COMMANDS)
    changes = command_rules.net_changes(commands_df).join(
        generated.select("ticket_id"), "ticket_id", "left_anti"
    )
    return ticket_reports.workload(
        _sync_tickets(ticket_store, tickets, commands_df, changes, purges, writer)
    )


def retriage_tickets(spark: SparkSession, store: str, results: str) -> DataFrame:
    """Apply the current routing and priority rules to open tickets; return those changed, with old and new values."""
    ticket_store = TicketStore(spark, store)
    changed = Results(spark, results).publish(
        "changes", ticket_reports.retriaged(ticket_store.read())
    )
    ticket_store.update(changed)
    return changed


def answer_commands(
    spark: SparkSession, commands: Source, tickets: Source, results: str
) -> DataFrame:
    """Write the outcome of each command and quarantine rejected commands, without modifying any tickets."""
    writer = Results(spark, results)
    evaluated = command_rules.command_outcomes(
        load(spark, commands, schemas.TICKET_COMMANDS),
        load(spark, tickets, schemas.SUPPORT_TICKETS),
    )
    outcomes = writer.publish("outcomes", evaluated)
    writer.quarantine(
        outcomes.filter(~F.col("outcome").isin(*command_rules.ACCEPTED_OUTCOMES)),
        "commands",
    )
    return outcomes


def answer_queue_filters(
    spark: SparkSession, filters: Source, tickets: Source, results: str
) -> DataFrame:
    """Write the page of matching tickets for each queue filter and quarantine rejected filters."""
    writer = Results(spark, results)
    filters_df = load(spark, filters, schemas.QUEUE_FILTERS)
    writer.quarantine(queues.rejected_filters(filters_df), "filters")
    return writer.publish(
        "pages",
        queues.queue_pages(load(spark, tickets, schemas.SUPPORT_TICKETS), filters_df),
    )


def export_tickets(
    spark: SparkSession, tickets: Source, export: str, file_format: str = "csv"
) -> DataFrame:
    """Export tickets in display format, overwriting any previous export, and return the exported rows."""
    formatted = queues.format_for_display(load(spark, tickets, schemas.SUPPORT_TICKETS))
    options = EXPORT_CSV_OPTIONS if file_format == "csv" else {}
    VersionedFolder(spark, export).publish(
        formatted.write.format(file_format).options(**options).save
    )
    return formatted


def _sync_tickets(
    ticket_store: TicketStore,
    tickets: DataFrame,
    commands: DataFrame,
    changes: DataFrame,
    purges: Source,
    writer: Results,
) -> DataFrame:
    """Apply changes and purges, reusing a single join with the store for the quarantine, counts and write."""
    flagged = mark_purged(tickets, load(writer.spark, purges, schemas.PURGE_REQUESTS))
    changed = materialize(
        command_rules.apply_changes(flagged, changes).filter(
            "is_new OR updated OR deleted OR purged"
        )
    )
    writer.quarantine(
        command_rules.rejected_commands(commands, changed.filter("updated OR deleted")),
        "commands",
    )
    is_removed = F.col("deleted") | F.col("purged")
    counts = changed.select(
        F.count_if(F.col("updated") & ~is_removed).alias("updated"),
        F.count_if("deleted").alias("deleted"),
        F.count_if(F.col("purged") & ~F.col("deleted")).alias("purged"),
    ).first()
    n_remaining = tickets.count() - counts.deleted - counts.purged
    ticket_store.update(changed, deleted=is_removed)
    writer.report({**counts.asDict(), "remaining": n_remaining})
    return ticket_store.read()
