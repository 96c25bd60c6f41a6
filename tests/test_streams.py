"""Tests that streaming results match batch results regardless of input order, batching and restarts."""

from collections import Counter
from datetime import timedelta
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from paxdesk.sources import files
from paxdesk.sources.daily_log import DailyLog
from paxdesk.sources.tables import load, table_path
from paxdesk.sources.ticket_store import TicketStore
from paxdesk.sources.versioned import VersionedTable
from paxdesk.streaming import reviews, tickets, triage
from paxdesk.streaming.runner import Pace
from tests.awkward_data import START, build_edge_case_tables, write_rows
from tests.comparing import assert_same_rows, records, run_in_threads, run_reference_sql

INPUTS = {
    "stream_ticket_state": "ticket_commands",
    "stream_stalled_tickets": "ticket_commands",
    "stream_ticket_dispatch": "triage_requests",
    "stream_triage_issues": "triage_requests",
    "stream_complaint_velocity": "triage_requests",
    "stream_urgent_bursts": "triage_requests",
    "stream_review_etl": "review_files",
    "stream_sentiment_alerts": "raw_reviews",
}


class StreamFailureInjector:
    """Fail a stream once per table, right after the next write and before Spark commits the micro-batch."""

    def __init__(self):
        self.create_json = files.create_json
        self.armed: list[Path] = []
        self.struck: set[Path] = set()

    def __call__(self, spark, path: str, document: dict) -> None:
        self.create_json(spark, path, document)
        table_dir = Path(path).parent
        if table_dir not in self.struck and any(
            map(table_dir.is_relative_to, self.armed)
        ):
            self.struck.add(table_dir)
            raise InterruptedError("stopped for the test")


@pytest.fixture(scope="module")
def survived(spark, awkward_data, tmp_path_factory):
    """Run each stream on three files of randomly ordered input, injecting failures during the second.

    Return a mapping from stream name to a future holding its working directory.
    """
    root = tmp_path_factory.mktemp("streams")
    failure_injector = StreamFailureInjector()
    seed_path = table_path(awkward_data, "support_tickets")
    stream_fns = {
        "stream_ticket_state": tickets.stream_commands,
        "stream_stalled_tickets": lambda _, src, *out, pace: tickets.stream_stalls(
            spark, src, seed_path, *out, pace
        ),
        "stream_ticket_dispatch": triage.stream_dispatch,
        "stream_triage_issues": triage.stream_issues,
        "stream_complaint_velocity": triage.stream_velocity,
        "stream_urgent_bursts": triage.stream_bursts,
        "stream_review_etl": reviews.stream_uploads,
        "stream_sentiment_alerts": reviews.stream_alerts,
    }

    def run_stream(name: str) -> Path:
        stream_dir = root / name
        rows = build_edge_case_tables()[INPUTS[name]]
        Random(1).shuffle(rows)
        if name in ("stream_ticket_state", "stream_ticket_dispatch"):
            TicketStore.create(spark, f"{stream_dir}/table", seed_path)

        def run_and_count_restarts() -> int:
            paths = [f"{stream_dir}/{subdir}" for subdir in ("input", "table", "state")]
            try:
                stream_fns[name](
                    spark, *paths, pace=Pace(files_per_batch=1)
                ).awaitTermination()
            except StreamingQueryException as exc:
                assert "stopped for the test" in str(exc)
                return 1 + run_and_count_restarts()
            return 0

        write_rows(stream_dir / "input/0.parquet", INPUTS[name], rows[0::3])
        assert run_and_count_restarts() == 0
        for file_index in (1, 2):
            write_rows(
                stream_dir / f"input/{file_index}.parquet",
                INPUTS[name],
                rows[file_index::3],
            )
        failure_injector.armed.append(stream_dir)
        assert run_and_count_restarts() > 0
        return stream_dir

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(files, "create_json", failure_injector)
        return run_in_threads(run_stream, INPUTS)


@pytest.mark.parametrize("name", INPUTS)
def test_final_table_matches_batch_result(spark, survived, awkward_data, name):
    actual_df = load(spark, f"{survived[name].result()}/table")
    expected = run_reference_sql(name, awkward_data)
    if name == "stream_ticket_dispatch":
        actual_df = actual_df.filter("origin = 'review'")
    assert_same_rows(
        actual_df.withColumnRenamed("source_file_id", "file_id").select(*expected[0]),
        expected,
    )


def test_rejected_commands_and_requests_are_quarantined_exactly_once(
    spark, survived, awkward_data
):
    commands_df = load(
        spark, f"{survived['stream_ticket_state'].result()}/state/quarantine/commands"
    )
    expected_rejections = [
        {"command_id": row["command_id"], "reason": row["outcome"]}
        for row in run_reference_sql("ticket_command_outcomes", awkward_data)
        if row["outcome"] in ("bad_command", "bad_status", "unknown_ticket")
    ]
    assert_same_rows(commands_df.select("command_id", "reason"), expected_rejections)

    requests_df = load(
        spark, f"{survived['stream_triage_issues'].result()}/state/quarantine/requests"
    )
    invalid_ids = {
        request[0]
        for request in build_edge_case_tables()["triage_requests"]
        if len(request[1] or "") < 3
    }
    assert Counter(row.request_id for row in requests_df.collect()) == Counter(
        invalid_ids
    )


@pytest.mark.parametrize(
    ("name", "stream"),
    [
        ("stream_ticket_dispatch", triage.stream_dispatch),
        ("stream_complaint_velocity", triage.stream_velocity),
    ],
)
def test_replay_with_new_checkpoint_is_idempotent(
    spark, survived, tmp_path, name, stream
):
    stream_dir = survived[name].result()
    rows_before = records(load(spark, f"{stream_dir}/table"))
    stream(
        spark, f"{stream_dir}/input", f"{stream_dir}/table", str(tmp_path)
    ).awaitTermination()
    assert_same_rows(load(spark, f"{stream_dir}/table"), rows_before)


def test_stall_is_emitted_as_event_time_advances_and_retracted_by_late_event(
    spark, tmp_path, awkward_data
):
    stalled_id, *_, start, _, _ = build_edge_case_tables()["support_tickets"][0]

    def update_and_get_stalls(
        command_id: int, ticket_id: str, status: str, days: int
    ) -> list[int]:
        command = (
            command_id,
            ticket_id,
            "update",
            status,
            None,
            None,
            start + timedelta(days),
        )
        write_rows(
            tmp_path / f"input/{command_id}.parquet", "ticket_commands", [command]
        )
        inputs = f"{tmp_path}/input", table_path(awkward_data, "support_tickets")
        tickets.stream_stalls(
            spark, *inputs, f"{tmp_path}/table", f"{tmp_path}/state"
        ).awaitTermination()
        return [row.command_id for row in load(spark, f"{tmp_path}/table").collect()]

    assert update_and_get_stalls(1, stalled_id, "In Progress", days=0) == []
    assert update_and_get_stalls(2, "another ticket", "no status", days=4) == [1]
    assert update_and_get_stalls(3, stalled_id, "Resolved", days=3) == []


def test_running_stream_ingests_new_csv_files(spark, tmp_path):
    (tmp_path / "input").mkdir()
    trigger = Pace(every="1 second")
    query = reviews.stream_csv_folder(
        spark, f"{tmp_path}/input", f"{tmp_path}/table", f"{tmp_path}/state", trigger
    )
    try:
        for day in (1, 2):
            tmp_file = tmp_path / "draft"
            tmp_file.write_text(
                f'airline,airline_sentiment,negativereason,text\nA,neutral,,"Made-up\nreview {day}"\n'
            )
            (tmp_path / f"input/day {day}").mkdir()
            tmp_file.rename(tmp_path / f"input/day {day}/reviews[1].csv")
            query.processAllAvailable()
    finally:
        query.stop()
    cleaned_df = load(spark, f"{tmp_path}/table")
    assert sorted(row.clean_text for row in cleaned_df.collect()) == [
        "made-up review 1",
        "made-up review 2",
    ]


@pytest.fixture
def logged_rows_read(monkeypatch) -> list[int]:
    """Record the number of rows returned by each `DailyLog.read` call."""
    row_counts, original_read = [], DailyLog.read

    def read_and_count(log, predicate):
        df = original_read(log, predicate)
        row_counts.append(df.count())
        return df

    monkeypatch.setattr(DailyLog, "read", read_and_count)
    return row_counts


@pytest.mark.parametrize("days", [5, 50])
def test_small_request_batch_io_is_independent_of_history_size(
    spark, tmp_path, logged_rows_read, days
):
    def process_batch(name: str, hours: list[int]) -> None:
        timestamps = {hour: START + timedelta(hours=hour) for hour in hours}
        requests = [
            (hour, "Stranded again", "Nordwing", True, ts, ts)
            for hour, ts in timestamps.items()
        ]
        write_rows(tmp_path / f"input/{name}.parquet", "triage_requests", requests)
        triage.stream_bursts(
            spark, *[f"{tmp_path}/{part}" for part in ("input", "table", "state")]
        ).awaitTermination()

    process_batch("history", [24 * day for day in range(days)])
    process_batch("small", [0, 24 * (days - 1) + 1])

    table = VersionedTable(spark, f"{tmp_path}/table")
    assert logged_rows_read == [2]
    assert (
        spark.read.parquet(f"{table.path}/{table.version.parts[-1].location}").count()
        == 2
    )
    assert Counter(row.n_requests for row in table.read().collect()) == {
        1: days - 1,
        2: 1,
    }


@pytest.mark.parametrize("days", [5, 50])
def test_event_time_advance_reads_only_newly_expired_deadlines(
    spark, tmp_path, awkward_data, logged_rows_read, days
):
    def process_batch(name: str, day_range: range) -> None:
        commands = [
            (
                day,
                f"T{day}",
                "update",
                "In Progress",
                None,
                None,
                START + timedelta(day),
            )
            for day in day_range
        ]
        write_rows(tmp_path / f"input/{name}.parquet", "ticket_commands", commands)
        inputs = f"{tmp_path}/input", table_path(awkward_data, "support_tickets")
        tickets.stream_stalls(
            spark, *inputs, f"{tmp_path}/table", f"{tmp_path}/state"
        ).awaitTermination()

    process_batch("history", range(days))
    process_batch("small", range(days, days + 1))
    assert logged_rows_read == [2]
