"""Test strict parsing and validation of the JSON Lines feeds. The invalid lines here are synthetic."""

import json

import pytest

from offerlens.sources import json_lines
from offerlens.sources.json_lines import PORTFOLIO_FEED, PROFILE_FEED, TRANSCRIPT_FEED
from tests.campaigns import make_df, make_line_rows
from tests.compare import to_sorted_rows

EVENT = {"person": "p", "event": "transaction", "time": 7}
OFFER = {
    "id": "o",
    "offer_type": "bogo",
    "difficulty": 5,
    "reward": 5,
    "duration": 7,
    "channels": ["web"],
}
VALID_EVENT_LINE = json.dumps(EVENT)

EVENT_VALIDATION_CASES = {
    "accepted": [
        VALID_EVENT_LINE,
        f" \t{VALID_EVENT_LINE} \r",
        EVENT | {"value": None},
        EVENT | {"value": {}},
        EVENT | {"time": -(2**31), "person": ""},
        EVENT
        | {"value": {"amount": 3, "reward": 1e-7, "offer id": None, "other": [1, "x"]}},
        EVENT
        | {
            "device": {"time": "n/a", "person": 5},
            "Time": "late",
            "note": 'ミ"}],' * 5000,
        },
    ],
    "blank": ["", "  ", "\t\r", " "],
    "malformed": [
        VALID_EVENT_LINE[:-1],
        f"{VALID_EVENT_LINE} and more",
        f"{VALID_EVENT_LINE}{VALID_EVENT_LINE}",
        f"{VALID_EVENT_LINE},{VALID_EVENT_LINE}",
        f"{VALID_EVENT_LINE},",
        f"{VALID_EVENT_LINE},5]",
        f"[{VALID_EVENT_LINE}]",
        VALID_EVENT_LINE.replace('"', "'"),
        VALID_EVENT_LINE.replace("7", "NaN"),
        VALID_EVENT_LINE.replace("7", "07"),
        VALID_EVENT_LINE.replace("7", '7, "time": 8'),
        VALID_EVENT_LINE.replace("7", r'7, "\u0074ime": 8'),
        VALID_EVENT_LINE.replace("7", '7, "value": {"amount": 1, "amount": 2}'),
        *[
            "null",
            "17",
            "[]",
            '"text"',
            json.dumps(VALID_EVENT_LINE),
            "upload interrupted",
            "{",
        ],
    ],
    "missing_field": [
        {},
        EVENT | {"time": None},
        {"Person": "p", "event": "transaction", "time": 7},
        {"person": 5, "event": "transaction"},
    ],
    "wrong_type": [
        *[EVENT | {"time": time} for time in ("7", 7.0, 7.5, True, 2**31, 10**30, [7])],
        *[EVENT | {"person": person} for person in (5, True, {}, ["p"])],
        *[EVENT | {"value": value} for value in ("n/a", "{}", 3, [], False)],
        *[EVENT | {"value": value} for value in ({"amount": "3.5"}, {"reward": True})],
        *[EVENT | {"value": value} for value in ({"offer id": 5}, {"offer_id": []})],
    ],
}
OFFER_VALIDATION_CASES = {
    "accepted": [
        OFFER,
        OFFER | {"duration": 1.5, "channels": []},
        OFFER | {"value": "ignored"},
    ],
    "missing_field": [OFFER | {"channels": None}, OFFER | {"duration": None}],
    "wrong_type": [
        OFFER | {"channels": value}
        for value in ("web", ["web", 1], ["web", None], [None], [["web"]], {})
    ],
}


def parse(spark, feed, lines):
    return json_lines.parse_lines(
        make_df(spark, "transcript_lines", make_line_rows(lines)), feed
    )


@pytest.mark.parametrize(
    ("feed", "verdicts"),
    [
        (TRANSCRIPT_FEED, EVENT_VALIDATION_CASES),
        (PORTFOLIO_FEED, OFFER_VALIDATION_CASES),
    ],
)
def test_each_line_gets_expected_status_or_rejection_reason(spark, feed, verdicts):
    lines = [line for cases in verdicts.values() for line in cases]
    parsed_rows = parse(spark, feed, lines).orderBy("line_id").collect()
    actual = [
        (line, row.reason or row.status)
        for line, row in zip(lines, parsed_rows, strict=True)
    ]
    assert actual == [
        (line, expected) for expected, cases in verdicts.items() for line in cases
    ]


@pytest.mark.parametrize(
    ("feed", "record"),
    [(TRANSCRIPT_FEED, EVENT), (PORTFOLIO_FEED, OFFER), (PROFILE_FEED, {"id": "a"})],
)
def test_duplicate_unknown_keys_are_accepted_with_default_session_config(
    spark, feed, record
):
    session = spark.newSession()
    assert session.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"
    extras = [
        '"tag": 1, "tag": 2',
        '"device": {"id": 1, "id": 2, "time": 3, "time": 4}',
        '"value": {"os": 1, "os": 2}',
    ]
    parsed_df = parse(
        session,
        feed,
        [record, *(f"{json.dumps(record)[:-1]}, {extra}}}" for extra in extras)],
    )
    baseline_row, *other_rows = (
        json_lines.get_accepted_lines(parsed_df, feed).drop("line_id").collect()
    )
    assert other_rows == [baseline_row] * len(extras)


def test_parsing_preserves_values(spark):
    value = {"offer id": " é\n", "offer_id": "", "amount": 1234567.89, "reward": 2}
    parsed_df = parse(spark, TRANSCRIPT_FEED, [EVENT | {"value": value}])
    assert tuple(json_lines.get_accepted_lines(parsed_df, TRANSCRIPT_FEED).first()) == (
        1,
        *EVENT.values(),
        *value.values(),
    )


def test_latest_accepted_line_overwrites_entire_record(spark):
    parsed_df = parse(
        spark,
        PROFILE_FEED,
        [{"id": "a", "age": 30}, {"id": "a", "gender": "F"}, {"id": "a", "age": "?"}],
    )
    assert to_sorted_rows(json_lines.get_current_records(parsed_df, PROFILE_FEED)) == [
        ("a", "F", None, None, None, 3)
    ]


def test_land_feed_is_idempotent(spark, tmp_path):
    delivery_df = make_df(
        spark,
        "transcript_lines",
        make_line_rows([VALID_EVENT_LINE, VALID_EVENT_LINE, "{", ""]),
    )
    for _ in range(2):
        landed_df = json_lines.land_feed(delivery_df, TRANSCRIPT_FEED, str(tmp_path))
    assert dict(landed_df.groupBy("status").count().collect()) == {
        "accepted": 2,
        "rejected": 1,
        "blank": 1,
    }
    rejected_rows = json_lines.rejected_lines({TRANSCRIPT_FEED: landed_df}).collect()
    assert list(map(tuple, rejected_rows)) == [
        ("transcript", 5, "day2.json", "malformed", "{")
    ]


def test_line_ids_are_ordered_by_file_name_and_position_across_splits(spark, tmp_path):
    lines = [f"line {number:04d}" for number in range(900)]
    for name, file_lines in {
        "a.json": lines[:10],
        "b.json": lines[10:800],
        "c.json": lines[800:],
    }.items():
        (tmp_path / name).write_text("\n".join(file_lines) + "\n")
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1500")
    session.conf.set("spark.sql.files.openCostInBytes", "1")
    rows = json_lines.read_lines(session, str(tmp_path)).orderBy("line_id").collect()
    assert [row.line for row in rows] == lines
    assert len({row.line_id for row in rows}) == len(lines)
