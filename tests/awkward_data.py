"""A small edge-case dataset dominated by nulls, duplicates, ties and boundary values.

All names, accounts and texts, including the malformed ones, are synthetic test data.
"""

import csv
import io
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from paxdesk.domain import PRIORITIES, STATUSES
from paxdesk.lexicon import AIRLINE_LEXICON
from paxdesk.operators.uploads import REVIEW_COLUMNS
from paxdesk.sources.schemas import SCHEMAS_BY_TABLE

# This local time falls in the daylight saving gap in America/New_York.
START = datetime(2024, 3, 10, 2, 30)

AIRLINES = ["Nordwing"] * 6 + [
    "nordwing",
    "NORDWING",
    " Nordwing",
    "Aéro/Sud",
    "O'Jet&Co",
    "Unknown",
    "All",
    "",
    None,
]
ANNOTATIONS = (
    ["negative"] * 7
    + ["neutral", "positive"] * 2
    + ["Negative", "POSITIVE", "negative ", "mixed", "", None]
)
REASONS = [
    "Late",
    "Late",
    "late",
    "Bag",
    "Staff",
    "Food",
    "App",
    "Queue, Hold",
    "Émigré",
    "Seat",
    "",
    None,
]
DEPARTMENTS = [*AIRLINE_LEXICON.departments, "baggage services", "Legal"]

PHRASES = [
    *(
        "my flight was delayed 15 hours",
        "you lost my baggage",
        "RUDE staff screamed",
        "stranded, no hotel",
    ),
    *(
        "great and friendly cabin crew",
        "thanks, best trip",
        "terrible in-flight food",
        "check-in error in the app",
    ),
    *(
        "lost_and_found",
        "élost",
        "lost2",
        "pre-check-in-flight",
        "good but broken seat",
        "charged twice, worst",
    ),
    *(
        "hate hate hate it",
        "a nightmare, awful zebra été",
        "damaged bag, broken, lost",
        "delay overnight",
        "ok",
        "a b",
    ),
    *(
        "@desk",
        "@désk_7 hi",
        "https://example.test/a?b=1&amp;c",
        "www.example.test",
        "&lt;3 &amp;lt;",
        "HTTP://X.Y",
    ),
    *(
        "🙂🙂🙂",
        "延误了",
        "button",
        "it's 5-star!",
        "#fail",
        'she said "no"',
        "",
        "-",
        "...",
        "@www.x",
    ),
]
CLAUSE_SEPARATORS = [
    *(
        " ",
        " ",
        ", ",
        "; ",
        " ;",
        ". ",
        ".  ",
        ", but ",
        " , yet",
        " HOWEVER ",
        " and the ",
        " and\tyou ",
        " and ",
    ),
    *(
        "\n",
        "\n\n ",
        "\r\n",
        " \n but ",
        "\u00a0but\u00a0",
        "\u2003;",
        "\t",
        ".  while ",
        "",
    ),
]
EDGE_CASE_IDS = ["8.1E+14", " 7", "", "9223372036854775808", "007"]
TIMESTAMP_STRINGS = [
    "2024-03-09 19:30:00 -0700",
    "2024-03-01 00:10:00 +0530",
    "2024-02-30 10:00:00 +0000",
    "2024-03-01",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    "   ",
    "\t\n ",
    "\u00a0\u00a0\u00a0",
    "ab",
    "🙂🙂",
    "@only",
    "a b",
    "abc",
]


def build_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate deterministic rows for every table."""
    rng = Random(7)
    tickets = _tickets(rng)
    return {
        "raw_reviews": _with_duplicates(rng, [_random_review(rng) for _ in range(500)]),
        "review_files": [_random_review_file(rng, file_id) for file_id in range(1, 15)],
        "triage_requests": _with_duplicates(
            rng, [_random_request(rng, request_id) for request_id in range(-2, 300)]
        ),
        "manual_ticket_requests": _with_duplicates(
            rng, [_random_form(rng, request_id) for request_id in range(40)]
        ),
        "support_tickets": tickets,
        "ticket_commands": _with_duplicates(
            rng,
            [_random_command(rng, command_id, tickets) for command_id in range(450)],
        ),
        "holdout_predictions": _with_duplicates(rng, _random_predictions(rng)),
        "portal_users": [
            (f"user{i}", f"user{i}@example.test", role, airline, None)
            for i, (role, airline) in enumerate(
                [
                    ("super_admin", "Nordwing"),
                    ("airline_admin", "All"),
                    ("viewer", "Nordwing"),
                    ("SUPER_ADMIN", "all"),
                ]
                + [
                    ("airline_admin", name)
                    for name in (
                        "Nordwing",
                        "NordWing",
                        "AÉRO/SUD",
                        "Unknown",
                        "",
                        "Nobody",
                    )
                ]
            )
        ],
        "purge_requests": [
            (purge_id, airline, START + timedelta(days=days))
            for purge_id, airline, days in [
                *(
                    (9, "All", -70),
                    (8, None, -40),
                    (1, "", -40),
                    (2, "Nordwing", -40),
                    (3, "Nordwing", 0),
                ),
                *(
                    (4, "Nordwing", 0),
                    (5, "Aéro/Sud", 90),
                    (6, "Unknown", 3),
                    (7, "nobody", 9),
                    (10, "nordwing", -100),
                ),
            ]
        ],
        "queue_filters": [_random_filter(rng, filter_id) for filter_id in range(60)],
        "stop_words": [
            ("my",),
            ("The",),
            ("it's",),
            ("was",),
            ("a",),
            ("b",),
            ("awful",),
            ("back\\slash",),
            ("${x}",),
        ],
        "model_terms": [
            (
                term,
                rng.choice([0.0, 1.5, 4.0]),
                rng.uniform(-3, 3),
                rng.uniform(-3, 3),
                rng.uniform(-3, 3),
            )
            for term in [
                "",
                "ok",
                "seat",
                "good but",
                "my flight",
                "été",
                "button",
                "lost_and_found",
                "said no",
            ]
        ],
    }


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write each table to ``data_dir`` as Parquet and return the directory path."""
    for name, rows in tables.items():
        write_rows(data_dir / f"{name}.parquet", name, rows)
    return str(data_dir)


def write_rows(path: Path, table_name: str, rows: list[tuple]) -> None:
    """Write rows to a single Parquet file using the table's schema."""
    columns = (
        SCHEMAS_BY_TABLE[table_name]
        .replace("timestamp_ntz", "timestamp")
        .translate(str.maketrans("<>:", "() "))
    )
    with duckdb.connect() as conn:
        schema = (
            conn.execute(f"CREATE TABLE t ({columns})")
            .table("t")
            .to_arrow_table()
            .schema
        )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def _with_duplicates(rng: Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + rng.sample(rows, len(rows) // 8) + [rows[5]] * 30
    rng.shuffle(rows)
    return rows


def _text(rng: Random) -> str | None:
    if rng.random() < 0.1:
        return rng.choice(EDGE_CASE_TEXTS)
    n_phrases = rng.choices([1, 2, 3, 5, 400], [30, 30, 25, 14, 1])[0]
    return "".join(
        rng.choice(PHRASES) + rng.choice(CLAUSE_SEPARATORS) for _ in range(n_phrases)
    )


def _random_timestamp(rng: Random) -> datetime:
    """Return a timestamp aligned to the business rules' time thresholds, sometimes offset by one microsecond."""
    days = 3 * rng.randrange(6)
    hours = rng.choice([0, 0, 6, 12, 24])
    micros = rng.choice([0, 0, 1])
    return START + timedelta(days=days, hours=hours, microseconds=micros)


def _random_review(rng: Random) -> tuple:
    created_at = (
        None
        if rng.random() < 0.05
        else _random_timestamp(rng) + timedelta(days=rng.choice([0, 0, 0, 1, 30]))
    )
    annotation = rng.choice(ANNOTATIONS)
    confidence = rng.choice([1.0, 0.5, None])
    return (
        rng.randrange(400),
        rng.choice(AIRLINES),
        annotation,
        confidence,
        rng.choice(REASONS),
        _text(rng),
        created_at,
    )


def _random_review_file(rng: Random, file_id: int) -> tuple:
    header = [*REVIEW_COLUMNS, "channel"]
    rng.shuffle(header)
    header.remove(rng.choice(["channel"] * 6 + ["tweet_id", "tweet_created", "text"]))
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    writer = csv.writer(
        buffer, lineterminator=rng.choice(["\n", "\r\n"]), quoting=quoting
    )
    writer.writerow(header)
    for _ in range(0 if file_id == 3 else 20):
        fields = dict(zip(REVIEW_COLUMNS, _random_review(rng))) | {
            "tweet_id": rng.choice([rng.randrange(380, 420)] * 12 + EDGE_CASE_IDS),
            "airline_sentiment_confidence": rng.choice(
                ["1", "0.25", ".5", "high", "NaN", "1d", ""]
            ),
            "tweet_created": rng.choice([*TIMESTAMP_STRINGS, ""]),
        }
        record = [fields.get(name, "web") for name in header]
        writer.writerows(
            rng.choice(
                [[record]] * 10
                + [[record, record], [[], record], [record[1:]], [[*record, ""]]]
            )
        )
    text = buffer.getvalue().rstrip() if file_id % 2 else buffer.getvalue()
    return (
        file_id,
        f"upload_{file_id}.csv",
        START + timedelta(days=rng.randrange(3)),
        text,
    )


def _random_request(rng: Random, request_id: int) -> tuple:
    sent_at = _random_timestamp(rng)
    delay = rng.choice(
        [
            timedelta(0),
            timedelta(hours=1),
            timedelta(hours=1, microseconds=1),
            timedelta(minutes=-5),
        ]
    )
    return (
        request_id,
        _text(rng),
        rng.choice(AIRLINES),
        rng.choice([True, True, False, None]),
        sent_at,
        sent_at + delay,
    )


def _random_form(rng: Random, request_id: int) -> tuple:
    optional_fields = map(
        rng.choice,
        (["urgent", " High", "soon", "", None], ["NEUTRAL", "", None], AIRLINES),
    )
    return (
        request_id,
        _text(rng),
        _text(rng),
        rng.choice([*DEPARTMENTS, "", None]),
        *optional_fields,
        _random_timestamp(rng),
    )


def _tickets(rng: Random) -> list[tuple]:
    base_rows = [
        (
            rng.choice(AIRLINES),
            rng.choice(DEPARTMENTS),
            _text(rng) or "",
            _random_timestamp(rng) - timedelta(days=age),
        )
        for age in rng.choices([0, 0, 49, 80], k=110)
    ]
    created_at = START
    for _ in range(50):
        created_at += timedelta(seconds=rng.choice([0, 0, 30, 60, 60.000001]))
        base_rows.append((None, "Baggage Services", "lost luggage", created_at))
    return [
        (
            f"TKT-{i * 37 % 161:05X}",
            airline,
            department,
            rng.choice([*PRIORITIES, "urgent", None]),
            rng.choice([*STATUSES, *STATUSES, "open", None]),
            rng.choice(["negative", None]),
            description,
            description + "!",
            created_at,
            created_at + timedelta(hours=rng.choice([0, 0, -1, 24, 100.5, 168])),
            rng.choice([None, "", ' noted, "twice"\nand again ']),
        )
        for i, (airline, department, description, created_at) in enumerate(base_rows)
    ]


def _random_command(rng: Random, command_id: int, tickets: list[tuple]) -> tuple:
    is_hot_key = rng.random() < 1 / 3
    return (
        command_id,
        (
            tickets[0][0]
            if is_hot_key
            else rng.choice(
                [ticket[0] for ticket in tickets[1::2]] + ["TKT-GONE", "tkt-00025"]
            )
        ),
        (
            "update"
            if is_hot_key
            else rng.choice(["update"] * 12 + ["delete", "delete", "Delete", "close"])
        ),
        rng.choice([*STATUSES, "In Progress", "In Progress", "resolved", None]),
        rng.choice([None, None, "", f"note {command_id}"]),
        rng.choice([f"user{rng.randrange(11)}"] * 9 + [None]),
        _random_timestamp(rng),
    )


def _random_predictions(rng: Random) -> list[tuple]:
    def random_probabilities() -> dict | None:
        values = [
            rng.choice([0.0, 0.1, 0.3, 0.7, 0.95, 1.0, 1.01, -0.1, float("nan"), None])
            for _ in range(3)
        ]
        return rng.choice(
            [dict(zip(("negative", "neutral", "positive"), values))] * 9 + [None]
        )

    labels_by_run = {
        "full": [0, 0, 1, 2, 3, None],
        "Full": [0, 2],
        "single": [1],
        "unjudged": [-1, None],
    }
    return [
        (
            example_id,
            run,
            rng.choice(AIRLINES),
            rng.choice(labels),
            rng.choice(labels),
            random_probabilities(),
        )
        for run, labels in labels_by_run.items()
        for example_id in range(60)
    ]


def _random_filter(rng: Random, filter_id: int) -> tuple:
    filter_values = [
        rng.choice([None, "", "All", rng.choice(values), rng.choice(values)])
        for values in (DEPARTMENTS, STATUSES, PRIORITIES, AIRLINES)
    ]
    return filter_id, *filter_values, rng.choice([None, None, 1, 3, 500, 501, 0, -1])
