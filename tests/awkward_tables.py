"""Small edge-case versions of all input tables, with many nulls, ties, duplicates, boundary values and malformed text.

All data, including the corrupted lines and payloads, is synthetic.
"""

import json
import random
from datetime import datetime, timedelta

from headgate.plans.defaults import CUTOFF, RUN_TIME

MICROSECOND = timedelta(microseconds=1)

# Strings that differ only in case, padding or Unicode normalization, plus two that sort differently in UTF-8 and UTF-16.
CONFUSABLE_STRINGS = [None, "", " ", "a", "A", "a ", "é", "é", "Ａ", "\U0001f600"]
EMAILS = [
    None,
    "",
    "n/a",
    "NULL",
    "@",
    "a@",
    "a@@b",
    "a b@c",
    "x@y",
    " X@Y ",
    "É@y",
    "é@y",
    "x@y\n",
]
STATUSES = ["active", "active", "inactive", "Active", "pending", "", None]
EVENT_TYPES = [
    "page_view",
    "page_view",
    "click",
    "signup",
    "purchase",
    "tap",
    "Click",
    "",
    None,
]
EDGE_CASE_TIMESTAMPS = [
    None,
    datetime(1969, 12, 31, 23, 31),
    datetime(1970, 1, 1, 0, 29, 0, 500000),
    datetime(2023, 3, 12, 2, 30),
    datetime(2023, 11, 5, 1, 30),
    datetime(2034, 1, 1),
]

CSV_LINES = [
    "c1,Ann,a@x,active,2024-01-12 04:18:36",
    'c2,"Lee, ""Al""","",  ,',
    '"c3","two\nlines","""",NULL,"2023-03-12 02:30:00"',
    ",,,,",
    "c4,\\,#, active ,2024-02-29 23:59:59",
    f'c5,"{"long, " * 3000}",a@x,active,',
    "c6,Ann,a@x,active,2023-02-29 00:00:00",
    "c7,Ann,a@x,active,2024-01-12 24:00:00",
    "c8,Ann,a@x,active,2024-1-12 04:18:36",
    "c9,Ann,a@x,active,2024-01-12 04:18:36 ",
    "c10,Ann,a@x,active",
    "c11,Ann,a@x,active,,gold",
    'c12,Ann,a@x,active,"2024-01',
    "",
    None,
]
JSON_LINES = [
    '{"customer_id":"j1","name":"","email":null,"status":"active","created_at":"2024-01-12 04:18:36"}',
    ' {"customer_id":7,"Name":"x","status":true,"email":["a"],"created_at":5} ',
    '{"n\\u0061me":"\\u30c9","a.b":1.5,"":{"email":"nested"},"tags":[]}',
    '{"customer_id":"j2","created_at":""}',
    '{"customer_id":"j3","created_at":"2024-01-12T04:18:36"}',
    "{}",
    '{"customer_id":"j4"} trailing',
    '{"customer_id":"j5"},{"customer_id":"j6"}',
    '{"customer_id":"j7"}]',
    "{'customer_id':'j8'}",
    '[{"customer_id":"j9"}]',
    '{"customer_id":"j1',
    "null",
    "",
    None,
]
PAYLOAD_TIMES = [
    "2024-02-03T10:55:29.981Z",
    "2024-02-03T23:55:29-00:30",
    "2024-02-04T01:00:00.000001+05:30",
    "2024-02-04T01:00:00+23:59",
    "2023-03-12T02:30:00Z",
    "2024-02-30T08:00:00Z",
    "2024-02-03T10:55:29",
    "2024-02-03T10:55:29.1234567Z",
    "2024-02-03 10:55:29Z",
    1706940030117,
    None,
]
METRIC_ENTRIES = [
    *["0", "10", "4", "5", "-3", "1.0", "2e1", "100000000000000000000", "1e20"],
    *['"7"', '""', "true", "null", "[1]", "{}"],
    '{"raw_value":12,"type":"int"}',
    '{"raw_value":"12","type":7}',
    '{"raw_value":false}',
    '{"raw_value":{"raw_value":1},"type":"json"}',
]
MALFORMED_JSON = [
    None,
    "",
    "[]",
    '"report"',
    '{"kind":"report","metadata":{"row_count":1}} x',
    '{"kind":"rep',
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    raw_events = _with_duplicates(rng, [_make_event(rng) for _ in range(900)])
    return {
        "customers_raw": _make_customers(rng),
        "customer_landings": _landings(rng),
        "customer_deliveries": [
            (
                rng.randrange(3, 16),
                "crm",
                RUN_TIME + rng.randrange(2) * MICROSECOND,
                rng.choice([None, 0, 1, 40, 5000]),
            )
            for _ in range(25)
        ],
        "customer_feed_lines": _make_feed_lines(),
        "clickstream_raw": raw_events,
        "clickstream_arrivals": _make_arrivals(rng, raw_events),
        "stream_records": _make_stream_records(rng),
        "run_messages": _make_run_messages(rng),
        "run_schedules": [
            _make_schedule(rng, schedule_id) for schedule_id in range(40)
        ],
    }


def _with_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    return rows + rng.choices(rows, k=len(rows) // 10)


def _jitter_timestamp(rng: random.Random, timestamp: datetime) -> datetime:
    return timestamp + rng.choice([-1, 0, 0, 1]) * MICROSECOND


def _make_customer(rng: random.Random) -> tuple:
    customer_id = rng.choice(
        ["hot", rng.choice(CONFUSABLE_STRINGS), f"c{rng.randrange(60)}"]
    )
    if rng.random() < 0.5:
        return customer_id, "Ann", f"{customer_id}@own", "active", RUN_TIME
    email = rng.choice([rng.choice(EMAILS), f"chain{rng.randrange(90)}@x"])
    created_at = rng.choice([*EDGE_CASE_TIMESTAMPS, _jitter_timestamp(rng, RUN_TIME)])
    return (
        customer_id,
        rng.choice(CONFUSABLE_STRINGS),
        email,
        rng.choice(STATUSES),
        created_at,
    )


def _make_baseline_customer(index: int, has_email: bool = True) -> tuple:
    return f"p{index}", "Bo", f"p{index}@own" if has_email else None, "active", CUTOFF


def _make_customers(rng: random.Random) -> list[tuple]:
    return _with_duplicates(rng, [_make_customer(rng) for _ in range(100)]) + [
        _make_baseline_customer(i) for i in range(890)
    ]


def _landings(rng: random.Random) -> list[tuple]:
    """Generate landing rows for a day with a DST gap, one passing and one failing full hour, and many empty hours."""
    start = datetime(2024, 3, 9, 23)
    hours = [start + timedelta(hours=hour) for hour in (0, 1, 3, 4, 8, 26, 27, 28)]
    rows = [
        (
            rng.choice(["crm", "CRM", ""]),
            _jitter_timestamp(rng, rng.choice(hours)),
            *_make_customer(rng),
        )
        for _ in range(240)
    ]
    rows += [("export", hours[2], *_make_baseline_customer(i)) for i in range(1000)]
    rows += [
        ("export", hours[5], *_make_baseline_customer(i, i % 4 > 0))
        for i in range(1000)
    ]
    rng.shuffle(rows)
    return [(row_id, rng.randrange(12), *row) for row_id, row in enumerate(rows)]


def _make_feed_lines() -> list[tuple]:
    files = [
        (
            "crm",
            "a.csv",
            "csv",
            ["customer_id,name,email,status,created_at", *CSV_LINES],
        ),
        ("app", "b.json", "json", JSON_LINES),
        ("App", "b.json", "json", JSON_LINES[:2] * 2),
        ("crm", "c.xml", "xml", CSV_LINES[:2]),
    ]
    lines = [
        (
            source,
            file_name,
            file_format,
            RUN_TIME + timedelta(minutes=40 * file_index),
            line_number,
            text,
        )
        for file_index, (source, file_name, file_format, texts) in enumerate(files)
        for line_number, text in enumerate(texts, start=1)
    ]
    return [(line_id, *line) for line_id, line in enumerate(lines)]


def _make_event(rng: random.Random) -> tuple:
    user_id = rng.choice(
        ["hot", rng.choice(CONFUSABLE_STRINGS), f"u{rng.randrange(80)}"]
    )
    day = RUN_TIME - timedelta(
        days=rng.choice([0, 1, 7, 7, 14, 21, 30, rng.randrange(32)])
    )
    timestamp = _jitter_timestamp(
        rng, day + timedelta(minutes=rng.choice([0, 0, 30, 60, -30, -47]))
    )
    return (
        rng.choice([f"e{rng.randrange(800)}"] * 5 + [None, ""]),
        user_id,
        rng.choice(EVENT_TYPES),
        rng.choice([rng.choice(CONFUSABLE_STRINGS), f"/{rng.randrange(120)}"]),
        timestamp if rng.random() < 0.93 else rng.choice(EDGE_CASE_TIMESTAMPS),
    )


def _make_schedule(rng: random.Random, schedule_id: int) -> tuple:
    chain = rng.choice(["customers", "clickstream", "Customers"])
    period = rng.choice([6, 24, 48, 0, -1, None])
    first_due, last_due = rng.choices(
        [
            *EDGE_CASE_TIMESTAMPS,
            RUN_TIME,
            RUN_TIME - MICROSECOND,
            RUN_TIME + MICROSECOND,
        ],
        k=2,
    )
    return schedule_id, rng.choice([1, 2]), chain, period, first_due, last_due


def _make_arrivals(rng: random.Random, raw_events: list[tuple]) -> list[tuple]:
    rows = []
    for i in range(240):
        arrived_at = _jitter_timestamp(
            rng, RUN_TIME + timedelta(hours=rng.choice([0.5, 1, 24]))
        )
        delay = rng.choice(
            [timedelta(), timedelta(minutes=1), timedelta(hours=1), timedelta(days=1)]
        )
        new_event = (
            f"n{i // 2}",
            f"u{rng.randrange(70, 90)}",
            *_make_event(rng)[2:4],
            _jitter_timestamp(rng, arrived_at - delay),
        )
        rows.append(
            (
                *rng.choice(
                    [new_event, new_event, _make_event(rng), rng.choice(raw_events)]
                ),
                arrived_at,
            )
        )
    return _with_duplicates(rng, rows)


def _make_stream_records(rng: random.Random) -> list[tuple]:
    offsets = [
        base + step
        for base in (-(2**16), 0, 2**16, 2**32, 2**48)
        for step in range(-12, 12)
    ]
    rows = []
    for shard in range(3):
        for offset in rng.sample(offsets, (100, 50, 1)[shard]):
            event = {
                "event_id": rng.choice(
                    [f"e{rng.randrange(30)}"] * 6 + ["", " ", None, 5]
                ),
                "user_id": rng.choice([*CONFUSABLE_STRINGS, 0]),
                rng.choice(["event_type", "Event_Type"]): rng.choice(EVENT_TYPES),
                "context": {"page_url": "/nested"},
                "event_timestamp": rng.choice(PAYLOAD_TIMES),
            }
            payload = (
                json.dumps(event) if rng.random() < 0.9 else rng.choice(MALFORMED_JSON)
            )
            rows.append(
                (shard, offset, RUN_TIME + timedelta(minutes=rng.randrange(6)), payload)
            )
    return _with_duplicates(rng, rows)


def _make_run_messages(rng: random.Random) -> list[tuple]:
    rows = []
    for message_id in range(250):
        metric_names = rng.sample(
            ["row_count", "Row_Count", "a.b", ""], rng.randrange(5)
        )
        metadata = (
            "{"
            + ",".join(
                f'"{name}":{rng.choice(METRIC_ENTRIES)}' for name in metric_names
            )
            + "}"
        )
        kind = rng.choice(["report"] * 6 + ["Report", "log"])
        body = f'{{"kind":"{kind}","metadata":{rng.choice([metadata] * 9 + ["[1]", "null"])}}}'
        recorded_at = RUN_TIME + timedelta(hours=rng.randrange(5))
        body = body if rng.random() < 0.9 else rng.choice(MALFORMED_JSON)
        rows.append(
            (
                message_id,
                rng.choice([1, 1, 2]),
                rng.randrange(25),
                rng.choice("aaA"),
                recorded_at,
                body,
            )
        )
    return _with_duplicates(rng, rows)
