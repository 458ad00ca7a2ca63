"""Tests for the jobs that publish sessions and reports, run through the Python API and the CLI."""

from __future__ import annotations

import csv
import datetime as dt

import pytest

from tests import brute_force
from tests.support import (
    parse_utc,
    get_data_dir,
    read_data_files,
    create_events_df,
    sort_rows,
    collect_sorted_rows,
)
from tierwise.cli import main
from tierwise.jobs.session_table import write_session_table
from tierwise.sources.events import RejectedInputError


def read_csv_rows(folder):
    return [
        row
        for content in read_data_files(folder).values()
        for row in list(csv.reader(content.decode().splitlines()))[1:]
    ]


def stringify_rows(rows):
    return [list(map(str, row)) for row in rows]


def test_reports_command_writes_session_daily_and_weekly_outputs(spark, tmp_path):
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    main(["generate", "--output", str(input_dir), "--rows", "2000", "--users", "6"])
    main(
        [
            "reports",
            "--input",
            str(input_dir),
            "--output",
            str(output_dir),
            "--strict",
            "--single-file",
        ]
    )

    events = [(user, parse_utc(time)) for user, time in read_csv_rows(input_dir)]
    csv_rows = read_csv_rows(output_dir / "sessionInformation")
    sessions = [
        (user, parse_utc(start), parse_utc(end), int(hours), tier)
        for user, start, end, hours, tier in csv_rows
    ]
    assert sort_rows(sessions) == brute_force.build_labelled_sessions(events)
    assert {tier for *_, tier in sessions} == {"AU", "EU", "PU", "UPU"}
    assert read_csv_rows(output_dir / "dayByDayVisualisation") == stringify_rows(
        brute_force.build_tier_report(events)
    )
    assert read_csv_rows(output_dir / "weeklyVisualisation") == stringify_rows(
        brute_force.build_tier_report(events, brute_force.week_number)
    )
    count_columns = "active_user,engaged_user,power_user,ultra_power_user"
    for folder, header in {
        "sessionInformation": "user,session_start_timestamp,session_end_timestamp,session_active_time,cohort_status",
        "dayByDayVisualisation": f"date,{count_columns}",
        "weeklyVisualisation": f"month,{count_columns}",
    }.items():
        assert [
            content.decode().splitlines()[0]
            for content in read_data_files(output_dir / folder).values()
        ] == [header]


def test_session_table_reports_null_timestamps_and_overwrites_existing_output(
    spark, tmp_path
):
    write_session_table(
        create_events_df(spark, [("old", parse_utc("09:00"))]), str(tmp_path)
    )
    events_df = create_events_df(
        spark, [("a", parse_utc("09:00")), ("a", None), (None, None)]
    )
    with pytest.raises(RejectedInputError, match="2 rows have no event_timestamp"):
        write_session_table(events_df, str(tmp_path), strict=True)
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path)), "user") == [("old",)]

    result = write_session_table(events_df, str(tmp_path))
    assert result.timeless_rows == 2 and collect_sorted_rows(result.sessions) == [
        ("a", parse_utc("09:00"), parse_utc("09:00"), 0, "AU")
    ]


def test_cli_rejects_output_path_containing_input(spark, tmp_path):
    create_events_df(spark, [("a", parse_utc("09:00"))]).write.parquet(
        f"{tmp_path}/root/log"
    )
    original_files = read_data_files(tmp_path)
    with pytest.raises(SystemExit, match="--log must not lie within --output"):
        main(
            [
                "sessions",
                "--log",
                f"{tmp_path}/root/log",
                "--output",
                f"file://{tmp_path}/root/log/../",
            ]
        )
    assert read_data_files(tmp_path) == original_files


def test_cli_runs_named_query(spark, capsys):
    main(["query", "rolling_active_users", "--data", get_data_dir("sf0.001")])
    assert "stickiness" in capsys.readouterr().out
