"""Streaming jobs for live reviews. ``state`` is a per-stream folder for the checkpoint and quarantined rows.

Each output tracks its processed requests, so a request is counted once despite duplicate or late delivery, even in a
replay with a new ``state``. Per-batch results are therefore additive.
"""

from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import replace

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paxdesk.jobs.triage import load_scorers
from paxdesk.operators import monitoring, new_tickets, triage
from paxdesk.operators.skew import filter_by_keys
from paxdesk.sources import files, schemas
from paxdesk.sources.daily_log import DailyLog, epoch_day
from paxdesk.sources.tables import Source
from paxdesk.sources.ticket_store import TicketStore
from paxdesk.sources.versioned import DELETED
from paxdesk.sources.workspace import cached
from paxdesk.streaming.runner import MicroBatch, Pace, read_stream, start

_SEEN_REQUESTS_SCHEMA = "request_id bigint, received_at timestamp_ntz, batch string"


def stream_issues(
    spark: SparkSession,
    requests: Source,
    issues: str,
    state: str,
    sentiment_model: str | None = None,
    routing_model: str | None = None,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Triage incoming reviews and append their routed issues to the ``issues`` table."""
    scorers = load_scorers(spark, sentiment_model, routing_model)

    def write_batch(batch: MicroBatch) -> None:
        batch.append_to(
            f"{state}/quarantine/requests", triage.invalid_requests(batch.rows)
        )
        issues_df = triage.find_issues(
            triage.valid_deliveries(batch.rows), scorers=scorers
        )
        batch.append_to(
            issues,
            issues_df.select(
                "request_id", "airline", *triage.ISSUE_FIELDS, "received_at"
            ),
        )

    return _start_deduplicated_stream(spark, requests, write_batch, issues, state, pace)


def stream_dispatch(
    spark: SparkSession,
    requests: Source,
    store: str,
    state: str,
    sentiment_model: str | None = None,
    routing_model: str | None = None,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Add tickets for incoming complaints to the store."""
    scorers = load_scorers(spark, sentiment_model, routing_model)

    def write_batch(batch: MicroBatch) -> None:
        batch.append_to(
            f"{state}/quarantine/requests", triage.invalid_requests(batch.rows)
        )
        tickets = new_tickets.tickets_from_reviews(batch.rows, scorers=scorers)
        TicketStore(batch.rows.sparkSession, store).add(
            tickets, new_tickets.candidate_ticket_filter(batch.rows)
        )

    return _start_deduplicated_stream(spark, requests, write_batch, store, state, pace)


def stream_velocity(
    spark: SparkSession, requests: Source, counts: str, state: str, pace: Pace = Pace()
) -> StreamingQuery:
    """Maintain hourly complaint counts per airline in the ``counts`` table."""

    def write_batch(batch: MicroBatch) -> None:
        hourly_counts = monitoring.hourly_complaints(
            triage.find_issues(triage.valid_deliveries(batch.rows))
        )
        batch.fold_into(
            counts,
            hourly_counts,
            monitoring.VELOCITY_KEY,
            monitoring.combine_hourly_complaints,
        )

    return _start_deduplicated_stream(spark, requests, write_batch, counts, state, pace)


def stream_bursts(
    spark: SparkSession, requests: Source, bursts: str, state: str, pace: Pace = Pace()
) -> StreamingQuery:
    """Maintain each airline's bursts of urgent reviews in the ``bursts`` table. A late review may merge two bursts.

    Only bursts close enough in time to merge with the batch's reviews are rewritten.
    """
    key = ["airline", "first_at"]

    def write_batch(batch: MicroBatch) -> None:
        table = batch.table(bursts)
        spans = monitoring.urgent_spans(
            triage.find_issues(triage.valid_deliveries(batch.rows))
        )
        if not table.exists:
            table.merge(monitoring.combine_into_bursts(spans), key, batch.receipt)
        elif batch.is_new_to(table):
            with cached(spans), cached(
                monitoring.find_mergeable_bursts(table.read(), spans)
            ) as mergeable_bursts:
                merged_bursts = monitoring.combine_into_bursts(
                    mergeable_bursts.unionByName(spans)
                )
                tombstones = mergeable_bursts.withColumn(DELETED, F.lit(True))
                table.merge(
                    merged_bursts.unionByName(tombstones, allowMissingColumns=True),
                    key,
                    batch.receipt,
                )

    return _start_deduplicated_stream(spark, requests, write_batch, bursts, state, pace)


def _start_deduplicated_stream(
    spark: SparkSession,
    requests: Source,
    write_fn: Callable[[MicroBatch], None],
    output_path: str,
    state: str,
    pace: Pace,
) -> StreamingQuery:
    """Start a stream that calls ``write_fn`` on each batch, excluding requests already processed for ``output_path``.

    Request ids are logged alongside the output rather than in the state store: that state could never expire, and
    Spark's streaming deduplication sends all duplicates of a request to one task. Duplicates share ``received_at``, so
    a batch reads only the days its requests fall on. It ignores its own log entries, so a replay gives the same result.
    """

    def write_deduplicated_batch(batch: MicroBatch) -> None:
        session = batch.rows.sparkSession
        batch_key = f"{batch.stream_id}/{batch.number}"
        request_log = DailyLog(
            session,
            f"{output_path}/seen_requests",
            _SEEN_REQUESTS_SCHEMA,
            "received_at",
        )
        with ExitStack() as stack:
            new_requests = stack.enter_context(
                cached(triage.deduplicate_requests(batch.rows))
            )
            if files.exists(session, request_log.path):
                days = set(
                    new_requests.select(
                        F.collect_set(epoch_day(F.col("received_at")))
                    ).first()[0]
                )
                seen_requests = request_log.read(days.__contains__).filter(
                    F.col("batch") != batch_key
                )
                duplicates = filter_by_keys(seen_requests, new_requests, ["request_id"])
                new_requests = stack.enter_context(
                    cached(new_requests.join(duplicates, "request_id", "left_anti"))
                )
            write_fn(replace(batch, rows=new_requests))
            request_log.append(new_requests.withColumn("batch", F.lit(batch_key)))

    return start(
        read_stream(spark, requests, schemas.TRIAGE_REQUESTS, pace),
        write_deduplicated_batch,
        state,
        pace,
    )
