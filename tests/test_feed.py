"""Tests for feed page validation and flattening. The malformed response bodies are synthetic."""

from __future__ import annotations

import json
from datetime import date

from playtrail.plans.feed import ITEM_COLUMNS, parse_feed
from playtrail.plans.feed_quality import profile_fields
from playtrail.plans.normalize import normalize
from playtrail.sources.landing import land_pages, read_pages, read_saved_responses
from tests.builders import album, artist, make_df, item, page, collect_sorted_rows, utc

PLAYED_AT = "2024-01-05T10:00:00Z"
VALID_BODY = json.dumps({"items": [item(PLAYED_AT)]})


def get_page_statuses(spark, payloads):
    pages = make_df(
        spark,
        "feed_pages",
        [page(page_id, payload) for page_id, payload in enumerate(payloads)],
    )
    return [
        status
        for _, status in collect_sorted_rows(
            parse_feed(pages).pages, "page_id", "status"
        )
    ]


def test_body_must_be_exactly_one_json_object(spark):
    bodies = [
        None,
        "",
        "null",
        "7",
        "[{}]",
        "{}{}",
        "{},{}",
        "{} x",
        "{}]}",
        '{}],"parts":[{},{}',
        VALID_BODY[:-1],
    ]
    bodies += [
        "{'items':[]}",
        '{"x":NaN}',
        '{"x":01}',
        '{"x":1,}',
        '{"x":"a\tb"}',
        '{"x":1/* note */}',
    ]
    assert get_page_statuses(spark, bodies) == ["malformed"] * len(bodies)


def test_known_fields_must_match_schema_types(spark):
    payloads = [
        '{"items":{}}',
        '{"items":""}',
        [7],
        [{"played_at": 1704448800}],
        [item(PLAYED_AT, 7)],
        [item(PLAYED_AT, name=True)],
        [item(PLAYED_AT, name={"text": "x"})],
        [item(PLAYED_AT, duration_ms="60000")],
        [item(PLAYED_AT, duration_ms=0.5)],
        [item(PLAYED_AT, duration_ms=2**63)],
        [item(PLAYED_AT, popularity=2**31)],
        [item(PLAYED_AT, popularity=False)],
        [item(PLAYED_AT, artists=artist("a1"))],
        [item(PLAYED_AT, artists=[artist("a1"), "a2"])],
        [item(PLAYED_AT, artists=[artist("a1"), artist("a2", name=[])])],
        [item(PLAYED_AT, album=album("b1", album_type=1))],
        [item(PLAYED_AT, album=album("b1", release_date=1999))],
        [item(PLAYED_AT, album=album("b1", release_date_precision=-1))],
        VALID_BODY.replace('"name": "Track t1"', r'"n\u0061me": 7'),
        VALID_BODY.replace('"name": "Track t1"', '"name"\n:\t7'),
    ]
    assert get_page_statuses(spark, payloads) == ["malformed"] * len(payloads)


def test_first_failed_validation_determines_page_status(spark):
    cases = [
        ("empty", "{}"),
        ("empty", ' {"items":null,"error":{"id":429}}\n'),
        ("empty", '{"Items":[1],"seal":{},"unreadable":1}'),
        ("malformed", [item("soon"), item(PLAYED_AT, name=7)]),
        ("bad_time", [item(PLAYED_AT, None), item("soon")]),
        ("bad_time", [None]),
        ("missing_id", [item(PLAYED_AT), {"played_at": PLAYED_AT}]),
        ("missing_id", [item(PLAYED_AT, artists=[])]),
        ("missing_id", [item(PLAYED_AT, artists=[artist(None), artist("a2")])]),
        ("missing_id", [item(PLAYED_AT, album=album(None))]),
        (
            "ok",
            [
                item(
                    PLAYED_AT,
                    "",
                    name=None,
                    artists=[artist(""), None],
                    album=album("", release_date="soon"),
                )
            ],
        ),
        ("ok", [item(PLAYED_AT, duration_ms=6e4, context={"id": 7, "name": ["x"]})]),
    ]
    assert get_page_statuses(spark, [payload for _, payload in cases]) == [
        status for status, _ in cases
    ]


def test_deduplicates_pages_and_flattens_items_with_primary_artist(spark):
    full_item = item(
        "2024-01-05T17:00:00.000001+07:00",
        name=' "É"\t🌙 ',
        artists=[artist("a2"), artist("a1"), artist("a2")],
    )
    sparse_item = {
        "played_at": PLAYED_AT,
        "track": {
            "id": "t2",
            "popularity": 1.0,
            "artists": [{"id": "a"}],
            "album": {"id": "b"},
        },
    }
    feed = parse_feed(
        make_df(spark, "feed_pages", [page(1, [full_item, sparse_item])] * 2)
    )
    assert collect_sorted_rows(feed.pages, "copies", "item_count", "body") == [
        (2, 2, None)
    ]
    assert collect_sorted_rows(
        feed.items, "item_pos", *ITEM_COLUMNS, "credited_artist_ids"
    ) == [
        (
            *(
                0,
                utc("2024-01-05T10:00:00.000001"),
                "t1",
                ' "É"\t🌙 ',
                "a2",
                "Artist a2",
            ),
            *(
                "b1",
                "Album b1",
                "album",
                date(2020, 5, 17),
                "day",
                60_000,
                50,
                ["a2", "a1"],
            ),
        ),
        (
            1,
            utc("2024-01-05T10:00"),
            "t2",
            None,
            "a",
            None,
            "b",
            None,
            None,
            None,
            None,
            None,
            1,
            ["a"],
        ),
    ]


def test_normalize_deduplicates_on_all_columns(spark):
    items = parse_feed(
        make_df(
            spark,
            "feed_pages",
            [
                page(
                    1,
                    [
                        item(PLAYED_AT),
                        item(PLAYED_AT),
                        item(PLAYED_AT, popularity=None),
                    ],
                )
            ],
        )
    ).items
    tables = normalize(items)
    assert collect_sorted_rows(tables["tracks"], "popularity", "item_count") == [
        (None, 1),
        (50, 2),
    ]
    assert collect_sorted_rows(tables["plays"]) == [
        (1, utc("2024-01-05T10:00"), "t1", 3)
    ]


def test_profile_fields_uses_last_value_of_duplicate_json_key(spark):
    bodies = [
        '{"a":1,"a":null,"A":2,"items":[{},"{\\"b\\":1}",{"b":null,"b":1}]}',
        "{}",
        '{"c":1} x',
        "[1]",
    ]
    profile = profile_fields(
        make_df(
            spark,
            "feed_pages",
            [page(page_id, body) for page_id, body in enumerate(bodies)],
        )
    )
    assert collect_sorted_rows(profile.drop("first_seen_at")) == [
        ("item", "b", 2, 1, 0, False),
        ("page", "A", 2, 1, 0, False),
        ("page", "a", 2, 1, 1, False),
        ("page", "items", 2, 1, 0, True),
    ]


def test_landed_pages_round_trip(spark, tmp_path):
    rows = [
        page(1, None),
        page(2, 'cut "off\n\\ 🌙', fetched_at=utc("2024-03-10T02:30:00.000001")),
        page(3, ""),
    ]
    land_pages(make_df(spark, "feed_pages", rows), str(tmp_path))
    assert collect_sorted_rows(read_pages(spark, str(tmp_path))) == rows


def test_saved_responses_get_page_ids_in_file_and_line_order(spark, tmp_path):
    (tmp_path / "2.json").write_text("third and longest\n")
    (tmp_path / "1.json").write_text("first\n\nsecond\n")
    pages = read_saved_responses(spark, str(tmp_path))
    assert collect_sorted_rows(pages, "page_id", "body") == [
        (1, "first"),
        (2, "second"),
        (3, "third and longest"),
    ]
