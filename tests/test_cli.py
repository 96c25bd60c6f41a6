"""Tests for the command-line interface."""

import pytest

from paxdesk.cli import COMMANDS, build_parser, main
from paxdesk.sources.tables import load, table_path
from tests.comparing import assert_same_rows, run_reference_sql


def test_every_command_has_help(capsys):
    parser = build_parser()
    for arguments in [
        [],
        *[[command.__name__.replace("_", "-")] for command in COMMANDS],
    ]:
        with pytest.raises(SystemExit) as exc_info:
            parser.parse_args([*arguments, "--help"])
        assert exc_info.value.code == 0 and "usage: paxdesk" in capsys.readouterr().out


def test_query_writes_output_and_show_prints_it(spark, small_data, tmp_path, capsys):
    main(
        [
            "query",
            "ticket_operations_board",
            "--data",
            small_data,
            "--output",
            str(tmp_path),
        ]
    )
    main(["show", "--table", str(tmp_path), "--rows", "2"])
    assert "urgent_tickets" in capsys.readouterr().out
    assert_same_rows(
        load(spark, str(tmp_path)),
        run_reference_sql("ticket_operations_board", small_data),
    )


def test_stream_processes_all_available_input_and_stops(spark, small_data, tmp_path):
    raw_path = table_path(small_data, "raw_reviews")
    main(
        [
            "stream-alerts",
            "--raw",
            raw_path,
            "--alerts",
            f"{tmp_path}/alerts",
            "--state",
            f"{tmp_path}/state",
        ]
    )
    assert_same_rows(
        load(spark, f"{tmp_path}/alerts"),
        run_reference_sql("stream_sentiment_alerts", small_data),
    )


def test_missing_input_path_exits_with_clear_error(spark, tmp_path):
    output_args = ["--cleaned", f"{tmp_path}/cleaned", "--results", str(tmp_path)]
    with pytest.raises(SystemExit, match="Input path does not exist"):
        main(["load-reviews", "--uploads", f"{tmp_path}/nowhere", *output_args])
