"""Tests for CSV upload ingestion, validation and synthetic event generation."""

from __future__ import annotations

import datetime as dt
import gzip
import math
from collections import Counter

import pytest

from tests.support import parse_utc, collect_sorted_rows
from tierwise.jobs.uploads import load_uploads
from tierwise.runtime import session_settings
from tierwise.sources.csv_events import valid_lines, parse_folder, validate_files
from tierwise.sources.events import RejectedInputError
from tierwise.sources.synthetic import generate_events


def write_files(folder, files):
    folder.mkdir(exist_ok=True)
    for name, text in files.items():
        (folder / name).write_bytes(
            gzip.compress(text.encode()) if name.endswith(".gz") else text.encode()
        )
    return str(folder)


def strip_directories(rows):
    return [(file_path.rsplit("/", 1)[1], *rest) for file_path, *rest in rows]


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    files = {
        "a.csv": "user,event_timestamp\n007,2020-03-02 09:00:00\n",
        "b": 'event_timestamp,page,user\r\n2020-03-02 09:00:00.123456789,"/a,b"," x,""y"" "\r\n',
        "c.csv.gz": "user,event_timestamp\n,2020-03-02 09:00:00.5",
        "d.csv": "\N{BYTE ORDER MARK}user,event_timestamp\n生徒,2020-03-02 09:00:00\n",
        "e.csv": "",
        "_SUCCESS": "not data",
    }
    assert strip_directories(
        collect_sorted_rows(
            valid_lines(parse_folder(spark, write_files(tmp_path, files)))
        )
    ) == [
        ("a.csv", 2, "007", parse_utc("09:00")),
        ("b", 2, ' x,"y" ', parse_utc("09:00:00.123456")),
        ("c.csv.gz", 2, None, parse_utc("09:00:00.5")),
        ("d.csv", 2, "生徒", parse_utc("09:00")),
    ]


def test_rejects_line_with_invalid_utf8(spark, tmp_path):
    # The Latin-1 line is synthetic test data.
    (tmp_path / "a").write_bytes(
        "user,event_timestamp\nécole,2020-03-02 09:00:00".encode("latin-1")
    )
    assert collect_sorted_rows(
        parse_folder(spark, str(tmp_path)), "line_no", "verdict"
    ) == [(1, "header"), (2, "bad_shape")]


def test_preserves_line_numbers_and_header_across_input_splits(spark, tmp_path):
    lines = [
        f"2020-03-02 09:00:00,{n}{' ' * (3000 if n % 100 == 0 else 0)}"
        for n in range(2, 600)
    ]
    input_dir = write_files(
        tmp_path,
        {name: "\n".join(["event_timestamp,user", *lines]) for name in ("a", "b")},
    )
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "1500",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        parsed_df = parse_folder(spark, input_dir)
    assert len(parsed_df.inputFiles()) > 20
    assert [
        (n, int(user))
        for n, user in collect_sorted_rows(valid_lines(parsed_df), "line_no", "user")
    ] == [(n, n) for n in range(2, 600) for _ in "ab"]


def test_every_data_line_is_loaded_or_quarantined_with_reason(spark, tmp_path):
    # The malformed lines are synthetic test data.
    header = "user,event_timestamp"
    lines = [
        header,
        "a,2020-03-02 09:00:00",
        "",
        header,
        '"a,1',
        "a,2020-04-31 09:00:00",
    ]
    input_dir = write_files(
        tmp_path / "in",
        {"a": "\n".join(lines), "b": "user,time\na,2020-03-02 09:00:00"},
    )
    events_df = load_uploads(
        spark, input_dir, str(tmp_path / "events"), str(tmp_path / "bad")
    )
    assert strip_directories(collect_sorted_rows(events_df)) == [
        ("a", 2, "a", parse_utc("09:00"))
    ]
    assert strip_directories(
        collect_sorted_rows(spark.read.parquet(str(tmp_path / "bad")))
    ) == [
        ("a", 3, "blank_line", lines[2]),
        ("a", 4, "repeated_header", lines[3]),
        ("a", 5, "bad_shape", lines[4]),
        ("a", 6, "bad_time", lines[5]),
        ("b", 2, "unreadable_file", lines[1]),
    ]


@pytest.mark.parametrize(
    ("text", "fault"),
    [
        ("user,event_timestamp\n\nuser,event_timestamp\n", None),
        ("user,event_timestamp\na,noon\n", "bad_time in line 2"),
        ("user,time\n", "bad_header in line 1"),
    ],
)
def test_strict_load_fails_exactly_when_validation_rejects_file(
    spark, tmp_path, text, fault
):
    paths = (
        write_files(tmp_path / "in", {"a": text}),
        str(tmp_path / "events"),
        str(tmp_path / "bad"),
    )
    assert collect_sorted_rows(
        validate_files(parse_folder(spark, paths[0])), "accepted"
    ) == [(fault is None,)]
    if fault is None:
        assert load_uploads(spark, *paths, strict=True).isEmpty()
    else:
        with pytest.raises(RejectedInputError, match=fault):
            load_uploads(spark, *paths, strict=True)
        assert [path.name for path in tmp_path.iterdir()] == ["in"]


def test_generated_events_depend_on_seed_but_not_partitioning(spark):
    rows = collect_sorted_rows(generate_events(spark, partitions=1))
    assert len(rows) == 999 and rows == collect_sorted_rows(
        generate_events(spark, partitions=7)
    )
    assert rows != collect_sorted_rows(generate_events(spark, seed=1))


def test_generated_users_and_timestamps_are_uniform_and_independent(spark):
    rows = collect_sorted_rows(generate_events(spark, rows=60_000))
    bucket_fns = {
        5: lambda user, ts: user,
        30: lambda user, ts: ts.date(),
        24: lambda user, ts: ts.hour,
        150: lambda user, ts: (user, ts.date()),
    }
    for num_buckets, bucket_fn in bucket_fns.items():
        counts, expected = (
            Counter(bucket_fn(*row) for row in rows),
            len(rows) / num_buckets,
        )
        assert len(counts) == num_buckets
        assert all(
            abs(count - expected) < 5 * math.sqrt(expected) for count in counts.values()
        )


def test_generated_timestamps_include_both_range_bounds(spark):
    start = parse_utc("09:00")
    end = parse_utc("09:00") + dt.timedelta(milliseconds=1)
    assert set(collect_sorted_rows(generate_events(spark, 50, 1, start, end))) == {
        ("u1", start),
        ("u1", end),
    }
