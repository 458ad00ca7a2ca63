"""Small edge-case tables for tests. All rows, including the malformed CSV lines, are synthetic."""

from __future__ import annotations

import datetime as dt
import random
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import create_arrow_table, parse_utc

SCHEMAS = {
    "user_events": "user_id string, event_timestamp timestamp, received_at timestamp",
    "event_lines": "file_id bigint, line_no bigint, line string",
    "archived_sessions": "user_id string, session_start_timestamp timestamp, session_end_timestamp timestamp, "
    "session_active_time int, cohort_status string",
    "user_accounts": "user_id string, signed_up_at timestamp, time_zone string, channel string",
    "user_links": "user_id string, linked_user_id string, linked_at timestamp",
    "erasure_requests": "request_id bigint, user_id string, requested_at timestamp",
    "tier_rules": "rule_name string, span_hours int, engaged_hours int, power_sessions int, ultra_sessions int, "
    "lookback_days int",
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint",
}

EDGE_CASE_IDS = [
    None,
    "",
    " ",
    "a",
    "A",
    "a ",
    "007",
    "7",
    "é",
    "e\u0301",
    'x,"y"',
    "#h",
    "～",
    "🦉",
    "l" * 1000,
]

_START_TIME = dt.datetime(2020, 10, 1)
_HOUR = dt.timedelta(hours=1)
_DAY = dt.timedelta(days=1)
_MS = dt.timedelta(milliseconds=1)
_MICRO = dt.timedelta(microseconds=1)


def build_tables(seed: int = 11) -> dict[str, list[tuple]]:
    """Return the rows of each table, keyed by table name."""
    rng = random.Random(seed)
    event_log = generate_event_log(rng)
    return {
        "user_events": event_log,
        "event_lines": _build_event_lines(event_log),
        "archived_sessions": _build_archived_sessions(rng),
        "user_accounts": _build_accounts(rng),
        "user_links": _build_identity_links(),
        "erasure_requests": _build_requests(event_log),
        "tier_rules": [
            ("standard", 5, 5, 40, 100, None),
            ("one day", 2, 0, 2, 3, 1),
            ("upside down", 7, 3, 9, 4, 14),
            ("endless", 100_000, -1, 20, 30, 1_000_000),
            ("no span", 0, 5, 40, 100, None),
            ("no lookback", 5, 5, 40, 100, 0),
        ],
        "events": [
            (n % 50, time, None if user is None else len(user))
            for n, (user, time, _) in enumerate(event_log)
        ],
    }


def write(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every table as Parquet. Tables missing from `tables` are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def generate_event_log(rng: random.Random) -> list[tuple]:
    """Generate four months of events clustered around session, day and late-arrival boundaries."""
    events = [
        (user, _random_time_near_hour(rng))
        for user in EDGE_CASE_IDS
        for _ in range(rng.choice([1, 8, 90]))
    ]
    events += [
        (user, time + hours * _HOUR) for user, time in events[::2] for hours in (3, 5)
    ]
    events += [
        ("ladder", _START_TIME + day * _DAY + 5 * step * _HOUR)
        for day in range(22)
        for step in range(5)
    ]
    events += [("ladder", _START_TIME + 80 * _DAY)]
    events += [
        ("shared", _START_TIME + 89 * _DAY + rng.randrange(5 * 86_400_000) * _MS)
        for _ in range(1500)
    ]
    events += [
        ("script", parse_utc("2020-12-31 23:59:20") + 1500 * step * _MS)
        for step in range(80)
    ]
    events += [
        ("script", parse_utc("2020-11-01 08:14:31") + 2000 * step * _MS)
        for step in range(31)
    ]
    events += [
        ("fortnightly", _START_TIME + 14 * n * _DAY + (n // 2) * _MS) for n in range(6)
    ]

    delays = [_MS] * 20 + [_DAY, -_DAY, _DAY + _MS, -_DAY - _MS, 9 * _DAY, 70 * _DAY]
    event_log = [
        (user, time, time + (_MS if user == "fortnightly" else rng.choice(delays)))
        for user, time in events
    ]
    event_log += event_log[::17] + [
        (user, time, received_at + 2 * _DAY)
        for user, time, received_at in event_log[::29]
    ]
    event_log += [
        (user, None, _random_time_near_hour(rng)) for user in (None, "a", "timeless")
    ]
    rng.shuffle(event_log)
    return event_log


def _random_time_near_hour(rng: random.Random) -> dt.datetime:
    hour_start = (
        _START_TIME
        + rng.randrange(120) * _DAY
        + rng.choice([0, 1, 5, 10, 19, 23]) * _HOUR
    )
    return hour_start + rng.choice([0, 0, -1, 1, 999, -1000, 1_800_000_000]) * _MICRO


def _build_event_lines(event_log: list[tuple]) -> list[tuple]:
    time = "2020-11-05 10:00:00"
    edge_case_times = [
        *(
            "2020-02-29 23:59:59.999999999",
            "2020-03-08 02:30:00",
            "1969-12-31 23:59:59.9999",
            f'"{time}.5"',
        ),
        *(
            "2021-02-29 10:00:00",
            "2020-04-31 10:00:00",
            "2020-11-05 24:00:00",
            "2020-11-05 10:00:60",
        ),
        *(
            "2020-11-5 10:00:00",
            "2020-11-05T10:00:00",
            "2020-11-05",
            "0000-01-01 00:00:00",
            "２０２０" + time[4:],
        ),
        *(
            f"{time}.",
            f"{time}.1234567890",
            f" {time}",
            f"{time} ",
            f"{time}Z",
            f"{time},",
            "",
        ),
    ]
    edge_case_users = [
        *(
            "",
            '""',
            '""""',
            " a ",
            "007",
            '"x,""y"""',
            "a\\",
            "#h",
            "🦉",
            '"' + '"",' * 5000 + '"',
        ),
        *('"open', 'in"side', '"a"b', "a\nb", '"a\rb"'),
    ]
    lines_by_file = {
        -3: [
            "user,event_timestamp",
            *(f"a,{text}" for text in edge_case_times),
            "",
            " ",
            "user,event_timestamp",
        ],
        0: [
            '"event_timestamp","user"',
            *(f"{time},{text}" for text in edge_case_users),
            "event_timestamp,user",
            time,
        ],
        1: [
            "page,user,,event_timestamp",
            f'"/a,b",a,,{time}',
            f'"/a,b",a,,{time}',
            f"/a,a,{time}",
            "",
        ],
        2: ["user,event_timestamp"],
        3: ["user,time", f"a,{time}", ""],
        4: ["user,event_timestamp,user", f"a,{time},b"],
        5: ["User,event_timestamp", f"a,{time}"],
        6: ["", "user,event_timestamp", f"a,{time}"],
        7: ["\N{BYTE ORDER MARK}user,event_timestamp", f"a,{time}"],
        8: [
            "user,event_timestamp",
            *(
                f"{user},{time}"
                for user, time, _ in event_log
                if user in ("ladder", "a", "script")
            ),
        ],
    }
    return [
        (file_id, 9000 * n - 5, line)
        for file_id, lines in lines_by_file.items()
        for n, line in enumerate(lines)
    ][::-1]


def _build_archived_sessions(rng: random.Random) -> list[tuple]:
    def maybe_null(value):
        return None if rng.random() < 0.06 else value

    rows = []
    for _ in range(500):
        start = (
            _START_TIME
            + rng.randrange(-8, 4) * _DAY
            + rng.choice([0, 2, 5, 10, 22]) * _HOUR
        )
        start += rng.choice([0, 0, 400, -1000]) * _MICRO
        end = (
            start
            + rng.choice([0, 0, 1, 4, 5, -1]) * _HOUR
            + rng.choice([0, 300, -1000]) * _MICRO
        )
        cohort_status = rng.choice(
            ["AU", "AU", "EU", "PU", "UPU", "", "au", "PU ", "NEW", "a\r\nb", '"\n"']
        )
        user = rng.choice(
            [
                *EDGE_CASE_IDS[:5],
                'x,"y"',
                "#h",
                "ladder",
                "archived only",
                "two\nlines",
                "a\rb",
                "back\\",
            ]
        )
        rows.append(
            (
                user,
                maybe_null(start),
                maybe_null(end),
                maybe_null(rng.choice([0, 1, 4, -2])),
                maybe_null(cohort_status),
            )
        )
    return (
        rows
        + rows[::20]
        + [
            (
                "a",
                parse_utc("2019-09-25 10:00"),
                parse_utc("2019-09-25 10:00"),
                2**31 - 1,
                "EU",
            )
        ]
    )


def _build_accounts(rng: random.Random) -> list[tuple]:
    time_zones = [
        "Asia/Kathmandu",
        "America/New_York",
        "Pacific/Auckland",
        "UTC",
        None,
        "",
        "Nowhere/Town",
        "+05:30",
    ]
    time_zones += [
        "asia/kolkata",
        "Europe/Berlin ",
        "Etc/GMT+12",
        "Australia/Lord_Howe",
    ]
    users = ["shared", "ladder", "script", *EDGE_CASE_IDS[1:], "never came"]
    return [
        (
            user,
            rng.choice([None, _START_TIME, _START_TIME - _MICRO]),
            time_zones[n % 12],
            rng.choice([None, "ad", "Ad "]),
        )
        for n, user in enumerate(users)
    ]


def _build_identity_links() -> list[tuple]:
    pairs = [
        ("a", "A"),
        ("A", "a"),
        ("A", "a "),
        ("a ", "a"),
        ("7", "7"),
        (None, "007"),
        (" ", None),
        (None, None),
    ]
    pairs += [("～", "🦉"), ("", "shared"), ("é", "shared"), ("ladder", "chain 0")]
    pairs += [(f"chain {n}", f"chain {n + 1}") for n in range(40)]
    return [(*pair, _START_TIME) for pair in pairs]


def _build_requests(event_log: list[tuple]) -> list[tuple]:
    _, time, received_at = next(row for row in event_log if row[0] == "script")
    requests = [
        ("script", time),
        ("script", time - _MICRO),
        ("script", received_at),
        ("shared", parse_utc("2020-12-30 13:07")),
    ]
    requests += [
        ("shared", parse_utc("2020-12-30 13:07")),
        ("ladder", parse_utc("2020-10-09 10:00")),
        ("a", _START_TIME - _DAY),
    ]
    requests += [
        (user, parse_utc("2021-06-01"))
        for user in (None, "", "stranger", "timeless", "fortnightly")
    ]
    return [(request_id, *request) for request_id, request in enumerate(requests)]
