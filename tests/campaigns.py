"""Hand-built campaign test data. All customers, offers and malformed lines are synthetic."""

import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from offerlens.operators.cleaning import normalize_events

NAN = float("nan")

_TEXT = pa.string()
_INT = pa.int32()
_DOUBLE = pa.float64()
_LINES_SCHEMA = pa.schema({"line_id": pa.int64(), "file_name": _TEXT, "line": _TEXT})
_PAYLOAD_TYPE = pa.struct(
    {"offer id": _TEXT, "offer_id": _TEXT, "amount": _DOUBLE, "reward": _DOUBLE}
)
SCHEMAS = {
    "portfolio": pa.schema(
        {
            "id": _TEXT,
            "offer_type": _TEXT,
            "difficulty": _INT,
            "reward": _INT,
            "duration": _DOUBLE,
            "channels": pa.list_(_TEXT),
        }
    ),
    "member_profile": pa.schema(
        {
            "id": _TEXT,
            "gender": _TEXT,
            "age": _INT,
            "became_member_on": _INT,
            "income": _DOUBLE,
        }
    ),
    "transcript": pa.schema(
        {"person": _TEXT, "event": _TEXT, "time": _INT, "value": _PAYLOAD_TYPE}
    ),
    "portfolio_lines": _LINES_SCHEMA,
    "profile_lines": _LINES_SCHEMA,
    "transcript_lines": _LINES_SCHEMA,
}


def make_arrow_table(table_name: str, rows) -> pa.Table:
    """Build an Arrow table from tuples, using the named input table's schema."""
    schema = SCHEMAS[table_name]
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_df(spark, table_name: str, rows):
    """Build a DataFrame from tuples, using the named input table's schema."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def make_events_df(spark, rows):
    """Build a flattened events DataFrame from transcript rows."""
    return normalize_events(make_df(spark, "transcript", rows))


def write(output_dir: Path, **tables) -> str:
    """Write all six input tables to `output_dir` as Parquet. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            output_dir / f"{table_name}.parquet",
        )
    return str(output_dir)


def make_line_rows(lines, first_id: int = 1) -> list[tuple]:
    """Build raw line rows spread across three file names, serializing non-string values as JSON."""
    lines = [line if isinstance(line, str) else json.dumps(line) for line in lines]
    return [
        (first_id + 2 * index, f"day{index % 3}.json", line)
        for index, line in enumerate(lines)
    ]


def records(table_name: str, rows) -> list[dict]:
    """Convert typed table rows to dicts in the format of the table's JSON feed."""
    return make_arrow_table(table_name, rows).to_pylist()


PORTFOLIO = [
    ("o0", "discount", 12, 4, 6.0, ["mobile"]),
    ("o1", "discount", 9, 6, 2.0, ["social", "web"]),
    ("o2", "bogo", 30, 15, 8.0, ["email"]),
    ("o3", "discount", 4, 1, 9.0, ["web"]),
    ("o4", "informational", 0, 0, 1.0, ["mobile", "web"]),
    ("o5", "bogo", 6, 7, 2.5, ["social"]),
    ("o6", "bogo", 14, 8, 12.0, ["email", "mobile"]),
    ("o7", "discount", 25, 9, 14.0, ["email"]),
    ("o8", "informational", 0, 0, 1.5, ["social"]),
    ("o9", "bogo", 8, 11, 4.5, ["web"]),
]
_REWARDS = {offer[0]: float(offer[3]) for offer in PORTFOLIO}


def events(person: str, event_specs: str) -> list[tuple]:
    """Parse shorthand such as 'R o0 0; V o0 6; T 12.50 24; C o0 24' into transcript rows.

    R, V and C mean offer received, viewed and completed, and take an offer ID; T is a transaction and
    takes an amount. The last field of each event is its hour.
    """
    rows = []
    for spec in event_specs.split(";"):
        event_code, offer_or_amount, hour = spec.split()
        event_type, payload = {
            "R": ("offer received", {"offer id": offer_or_amount}),
            "V": ("offer viewed", {"offer id": offer_or_amount}),
            "C": (
                "offer completed",
                {
                    "offer_id": offer_or_amount,
                    "reward": _REWARDS.get(offer_or_amount, 1.0),
                },
            ),
        }.get(event_code) or ("transaction", {"amount": float(offer_or_amount)})
        rows.append((person, event_type, int(hour), payload))
    return rows


# One customer per attribution rule. The expected results are defined in the tests.
GOLDEN_CAMPAIGN = {
    "portfolio": PORTFOLIO,
    "member_profile": [
        ("p1", "F", 30, 20130805, 40000.0),
        ("p2", "M", 40, 20140110, 50000.0),
        ("p3", "F", 50, 20151231, 60000.0),
        ("p4", "M", 61, 20160229, 70000.0),
        ("p5", "O", 70, 20170601, 80000.0),
        ("p6", None, 118, 20180101, None),
        ("p7", "O", 80, 20180315, 90000.0),
        ("p8", None, 118, 20170720, None),
    ],
    "transcript": [
        *events("p1", "R o0 0; V o0 6; T 12.50 24; C o0 24; R o4 168; V o4 170"),
        *events(
            "p2", "R o5 0; T 8.00 12; C o5 12; V o5 18; R o3 168; T 5.25 200; C o3 200"
        ),
        *events("p3", "R o1 168; V o1 180; T 10.00 180; C o1 180; R o8 336; V o8 372"),
        *events(
            "p4",
            "R o1 0; V o1 0; T 11.00 48; C o1 48; R o9 168; V o9 174; T 10.00 276; C o9 276; R o7 408",
        ),
        *events("p5", "R o6 0; R o6 336; V o6 342; T 15.00 348; C o6 348"),
        *events("p6", "T 3.25 50"),
        *events("p7", "V o5 10; T 7.00 20; C o5 20"),
        *events("p9", "R o0 24; T 12.00 30; C o0 30"),
    ],
}

_EDGE_CASE_IDS = ["", " o0 ", "O0", 'o0;tag="é"', "line\nbreak", "x" * 1800, "retired"]
_NEW_OFFER = ("new-offer", "discount", 4, 2, 2.0, ["web"])
_DELIVERED_EVENTS = [
    *events(
        "n1",
        "R new-offer 0; V new-offer 3; T 4.10 5; C new-offer 5; R o0 168; V o0 169; C o0 170",
    ),
    *events("n2", "R retired 7; V retired 8; T 0.10 9; T 0.20 9; T 0.20 9"),
    *events("p5", "V o6 4; C o6 9"),
    *events("shared", "R o0 0; V o0 1; C o0 700"),
]

# The golden campaign plus every kind of data quality issue, and an incremental batch for all three feeds.
EDGE_CASE_CAMPAIGN = {
    "portfolio": [
        *PORTFOLIO,
        ("a-b-1.0", "bogo", 3, 3, 1.5, ["email", "email", None]),
        ("silent", "discount", 2, 1, 0.3, []),
        ("raffle", "lottery", 1, 7, 30.0, ["web"]),
    ],
    "member_profile": [
        *GOLDEN_CAMPAIGN["member_profile"],
        ("", "", 0, 0, 0.0),
        ("P1", "f", None, None, NAN),
        (' q;"1" ', "F ", 117, 20170230, 1e7),
        ("ミ", None, 19, 2017011, 12345.67),
        ("twin1", "M", 33, 20160101, 30000.0),
        ("twin2", "M", 33, 20160101, 30000.0),
        ("busy", "n.a`x", 118, -20170101, 55000.0),
    ],
    "transcript": [
        *GOLDEN_CAMPAIGN["transcript"],
        *events(
            "shared",
            "R o0 0; V o0 5; T 1.01 6; C o0 7; R o0 168; R o5 168; V o5 200; T 2.02 0",
        )
        * 12,
        *events(
            "busy",
            "R o3 0; R o3 24; V o3 30; T 9.99 31; C o3 31; R o3 500; V o3 510; C o3 520; R o3 600",
        )
        * 3,
        *events(
            "P1",
            "C a-b-1.0 35; V a-b-1.0 1; R a-b-1.0 2; R silent 3; V silent 10; C silent 11; T -4.20 11",
        ),
        *events("", "R raffle 0; V raffle 1; C raffle 2; T 0 2; V o9 719"),
        *[
            ("ミ", "offer received", 0, {"offer id": offer_id})
            for offer_id in _EDGE_CASE_IDS
        ],
        *[
            ("ミ", "offer viewed", 1, {"offer id": offer_id})
            for offer_id in _EDGE_CASE_IDS
        ],
        ("p1", "offer viewed", 400, {"offer id": "o4", "offer_id": "o8"}),
        ("p1", "offer completed", 401, {"offer id": "o4", "reward": 4.5}),
        ("p2", "offer received", 402, {"offer_id": "o8"}),
        ("p2", "offer completed", 403, {"offer_id": "o8", "reward": NAN}),
        ("p2", "offer completed", 404, {"offer_id": "retired", "reward": 2.0}),
        ("p3", "offer received", 405, None),
        ("p3", "offer completed", 406, {"reward": 3.0}),
        ("p3", "transaction", 407, None),
        ("p3", "transaction", 407, {"amount": NAN}),
        ("p6", "TRANSACTION", 408, {"amount": 6.5, "reward": 1.0}),
        ("p6", "offer received ", 409, {"offer id": "o0"}),
        ("stranger", "offer dismissed", 409, {"offer id": "o0"}),
    ],
    "portfolio_lines": make_line_rows(
        [
            *records(
                "portfolio",
                [
                    ("new-offer", "bogo", 9, 9, 9.0, []),
                    _NEW_OFFER,
                    ("o0", "bogo", 1, 1, 1.0, []),
                ],
            ),
            *records(
                "portfolio", [("retired", "informational", 0, 0, 3.0, ["web", "web"])]
            ),
            '{"id": "new-offer", "offer_type": "bogo", "difficulty": 1, "reward": 1, "duration": 1, "channels": "web"}',
            '{"id": "o1", "offer_type": "bogo", "difficulty": 1, "reward": 1, "duration": null, "channels": []}',
            " ",
        ]
    ),
    "profile_lines": make_line_rows(
        [
            *records(
                "member_profile",
                [("n1", "F", 20, 20130101, 1.0), ("n1", "X", 118, 20250101, None)],
            ),
            *records(
                "member_profile",
                [
                    GOLDEN_CAMPAIGN["member_profile"][0],
                    ("p2", "M", 41, 20140110, 50000.0),
                ],
            ),
            *[
                {"id": "n2"},
                {"id": "n2", "age": None, "note": "again"},
                {"id": "P1", "gender": "f"},
                {"id": "n3"},
            ],
            *[{"id": "n1", "age": "withheld"}, {"ID": "n4"}, '{"id": "n5"', "", "null"],
        ]
    ),
    "transcript_lines": make_line_rows(
        [
            *records("transcript", _DELIVERED_EVENTS),
            *[
                {"person": "n3", "event": "offer dismissed", "time": 3},
                {"person": "n3", "event": "transaction"},
            ],
            *[
                {
                    "person": "n3",
                    "event": "transaction",
                    "time": 3,
                    "value": {"amount": "1,50"},
                },
                "[]",
                "retry",
                "\t",
            ],
        ]
    ),
}
