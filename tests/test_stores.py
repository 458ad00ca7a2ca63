"""Tests that incrementally updated tables match a full rebuild."""

from __future__ import annotations

import datetime as dt
import random
from contextlib import contextmanager
from itertools import groupby
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests import brute_force, odd_tables
from tests.support import (
    parse_utc,
    read_data_files,
    create_events_df,
    create_df,
    collect_sorted_rows,
)
from tierwise.cli import main
from tierwise.jobs.event_store import EventStore
from tierwise.jobs.retention import RetainedLog
from tierwise.jobs.user_state import UserState
from tierwise.sources.csv_events import parse_line_table
from tierwise.sources.tables import PartitionedTable, RollingTable

# With 06:00 as its first event, "a" has 4 hours on the first day and becomes engaged on the second.
EVENT_LOG = [
    ("a", parse_utc("06:00")),
    ("a", parse_utc("10:30")),
    ("a", parse_utc("2020-03-03 09:00")),
    ("a", parse_utc("2020-03-03 10:00")),
    (None, parse_utc("09:00")),
    ("bystander", parse_utc("2020-03-04 09:00")),
]
LATE_EVENTS = [("a", parse_utc("05:15")), (None, parse_utc("10:00")), ("a", None)]


def read_stored_sessions(store):
    return collect_sorted_rows(store.read().drop("date"))


def read_partition_files(table_dir, *days):
    return [read_data_files(table_dir / f"date=2020-03-{day:02}") for day in days]


def create_received_events(spark, events):
    return create_events_df(spark, [(*event, parse_utc("12:00")) for event in events])


@contextmanager
def crash_while_swapping():
    """Simulate a crash in the first partition overwrite, after deleting the old files but before writing new ones."""

    def failing_update(table, rows, rows_per_file):
        for partition in rows.select(*table.partition_columns).distinct().collect():
            for file in Path(table.path, table.folder_of(tuple(partition))).glob(
                "part-*"
            ):
                file.unlink()
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(PartitionedTable, "update", failing_update)
        yield


@pytest.mark.parametrize("order", [("log", "files", "log"), ("files", "files", "log")])
def test_event_store_merges_are_idempotent_and_order_independent(
    spark, tmp_path, order
):
    log = create_events_df(
        spark,
        [
            ("a", parse_utc("09:00:00.000400")),
            (None, parse_utc("09:00")),
            ("", parse_utc("09:00")),
            ("a", None),
        ],
    )
    lines = [
        "user,event_timestamp",
        "a,2020-03-02 09:00:00.0009",
        ",2020-03-02 09:00:00",
        "a,2020-03-03 09:00:00",
        "a",
    ]
    numbered_lines = [(1, *line) for line in enumerate(lines)]
    parsed_lines = parse_line_table(
        create_df(spark, numbered_lines, odd_tables.SCHEMAS["event_lines"])
    )
    store = EventStore(spark, str(tmp_path / "store"))
    for source in order:
        if source == "log":
            store.merge_log(log, str(tmp_path / "timeless"))
        else:
            store.merge_files(parsed_lines, str(tmp_path / "rejected"))
    assert collect_sorted_rows(store.daily_sources()) == [
        (dt.date(2020, 3, 2), 3, 1, 0, 2),
        (dt.date(2020, 3, 3), 1, 0, 1, 0),
    ]
    assert all(read_partition_files(tmp_path / "store", 2, 3))
    store.merge_log(create_events_df(spark, [("b", None)]), str(tmp_path / "timeless"))
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "timeless")).drop("load")
    ) == [("a", None), ("b", None)]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "rejected")).drop("load")
    ) == [(1, 4, "bad_shape", "a")]


def compute_expected_user_rows(events):
    rows = []
    for user, sessions in groupby(
        brute_force.build_labelled_sessions(events), key=lambda row: row[0]
    ):
        _, starts, ends, hours, tiers = zip(*sessions)
        dates = {start.date() for start in starts}
        rows.append(
            (user, starts[0], ends[-1], len(dates), len(starts), sum(hours), tiers[-1])
        )
    return rows


def test_batch_reads_only_affected_dates_and_writes_only_affected_users(
    spark, tmp_path, four_buckets
):
    log = [
        (f"user {user}", parse_utc("09:00") + dt.timedelta(day))
        for user in range(12)
        for day in range(0, 61, 10)
    ]
    batch = [
        ("user 1", parse_utc("11:00")),
        ("user 2", parse_utc("11:00") + dt.timedelta(60)),
    ]
    state = UserState(spark, str(tmp_path))
    state.load("history", create_events_df(spark, log))
    for file in tmp_path.glob("*/date=*/*/part-*"):
        if file.parts[-3] not in ("date=2020-03-02", "date=2020-05-01"):
            file.write_text(
                "Deliberately corrupted, so that opening this file fails the test."
            )
    files_before = read_data_files(tmp_path)

    state.load("batch", create_events_df(spark, batch))
    assert collect_sorted_rows(state.read()) == compute_expected_user_rows(log + batch)
    assert (
        files_before.items() <= read_data_files(tmp_path).items()
        and state.users.read().count() == 12 + 2
    )


def test_load_by_quarter_skips_loaded_quarters_without_new_rows(spark, tmp_path):
    log = [
        (user, time, parse_utc("2020-03-31 23:59:59.999999"))
        for user, time in EVENT_LOG
    ] + [(*LATE_EVENTS[0], parse_utc("2020-10-01"))]
    state = UserState(spark, str(tmp_path))
    assert state.load_by_quarter(create_events_df(spark, log)) == [
        "2020-Q1 (6 rows)",
        "2020-Q4 (1 rows)",
    ]
    assert state.load_by_quarter(
        create_events_df(spark, [*log, (*LATE_EVENTS[1], parse_utc("2020-12-31"))])
    ) == ["2020-Q4 (2 rows)"]
    assert collect_sorted_rows(state.read()) == compute_expected_user_rows(
        EVENT_LOG + LATE_EVENTS
    )


def test_partitioned_table_reads_only_requested_partitions(spark, tmp_path):
    table = PartitionedTable(
        spark, str(tmp_path / "table"), "id bigint, part int", "part"
    )
    assert table.read().isEmpty()
    table.append(spark.range(6).selectExpr("id", "int(id % 3) AS part"))
    assert collect_sorted_rows(table.read([1, 9])) == [(1, 1), (4, 1)]
    assert all("part=1" in path for path in table.read([1, 9]).inputFiles())


def test_expiry_carries_over_totals_once_and_rejects_rows_for_expired_dates(
    spark, tmp_path
):
    root = tmp_path / "root"
    log = RetainedLog(spark, str(root))
    assert log.load("first", create_received_events(spark, EVENT_LOG)) == 0
    retained_files = read_partition_files(root / "events", 3, 4)
    with crash_while_swapping():
        log.expire(dt.date(2020, 3, 3))
    log.expire(dt.date(2020, 3, 3))
    assert read_partition_files(root / "events", 3, 4) == retained_files
    assert min(collect_sorted_rows(log.events.read(), "date")) == (dt.date(2020, 3, 3),)

    batch = create_received_events(
        spark,
        [
            *LATE_EVENTS,
            ("too late", parse_utc("23:59:59.999999")),
            ("a", parse_utc("2020-03-03 00:00")),
        ],
    )
    assert [log.load("second", batch) for _ in range(2)] == [3, 0]
    main(
        [
            "retain",
            "--root",
            str(root),
            "--cutoff",
            "2020-03-01",
            "--save",
            str(tmp_path / "totals"),
        ]
    )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "totals"))) == [
        (None, 1, 1, 0, 1, 0, 1, 0, "AU"),
        ("a", 2, 1, 3, 1, 4, 3, 5, "EU"),
        ("bystander", 0, 0, 1, 0, 0, 1, 0, "AU"),
        ("too late", 0, 1, 0, 0, 0, 0, 0, None),
    ]


def test_rolling_table_retains_previous_version_for_batch_retries(spark, tmp_path):
    table = RollingTable(spark, str(tmp_path / "table"), "id bigint")
    for batch_no in (2, 2, 9, 10, 10, 10):
        table.write(
            batch_no, table.before(batch_no).union(spark.range(batch_no, batch_no + 1))
        )
    assert collect_sorted_rows(table.before(10)) == [(2,), (9,)]
    assert collect_sorted_rows(table.before(11)) == [(2,), (9,), (10,)]
