"""Synthetic edge-case tables with boundary values, ties, nulls, duplicates and deliberately malformed pages."""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta, timezone
from random import Random

from tests.builders import album, artist, item, page, utc

# Ids that differ only in case, are empty, or sort differently in UTF-8 and UTF-16.
_EDGE_CASE_IDS = ["x", "X", "", "é", "～", "\U0001d4b3"]
_EDGE_CASE_NAMES = [
    None,
    "",
    "  ",
    "Echo",
    "echo",
    " Echo ",
    "Echo\t",
    "Écho",
    "Écho",
    'a "b" \\',
    "Дом",
    "дом",
    "12",
]
_TIME_STEPS = [
    timedelta(microseconds=1),
    timedelta(seconds=15),
    timedelta(seconds=45),
    timedelta(minutes=3),
    timedelta(minutes=10),
    timedelta(minutes=30),
    timedelta(minutes=30, microseconds=1),
    timedelta(minutes=30, microseconds=-1),
    timedelta(days=1),
]
# UTC timestamps near local and UTC midnights, period and year ends, and DST transitions in New York and Berlin.
_BOUNDARY_TIMESTAMPS = [
    "2023-03-01T16:30",
    "2023-10-29T00:30",
    "2023-11-05T05:30",
    "2023-12-31T16:30",
    "2024-01-17T17:00",
    "2024-01-29T16:30",
    "2024-02-14T16:30",
    "2024-02-20T23:30",
    "2024-02-29T16:30",
    "2024-03-09T19:00",
    "2024-03-10T06:30",
    "2024-03-15T16:30",
]
_MALFORMED_BODIES = [
    None,
    "",
    "null",
    "[]",
    "[{}]",
    '"later"',
    "{}",
    "{} {}",
    '{"items":[]} and more',
    "{'items':[]}",
    '{"items":null}',
    '{"items":{}}',
    '{"items":"[{}]"}',
    '{"items":[null]}',
    '{"items":[1,{"extra":null}]}',
    '{"items":[{}]}',
    '{"Items":[1],"seal":{},"":0,"a.b":1}',
    '{"items":[{"played_at":"2024',
]
_INVALID_ITEMS = [
    item("2024-02-30T00:00:00Z"),
    item("2024-03-20 10:00:00"),
    item(None, None),
    item("2024-03-20T10:00:00Z", None),
    item("2024-03-20T10:00:00Z", artists=[]),
    item("2024-03-20T10:00:00Z", artists=[None, artist("x")]),
    item("2024-03-20T10:00:00Z", artists=[artist("x"), artist("X", name=False)]),
    item("2024-03-20T10:00:00Z", album=None),
    item("2024-03-20T10:00:00Z", album=album("x", release_date=1999)),
    item("2024-03-20T10:00:00Z", name=7),
    item("2024-03-20T10:00:00Z", duration_ms="7"),
    item("2024-03-20T10:00:00Z", duration_ms=0.5),
    item("2024-03-20T10:00:00Z", popularity=2**31),
]
_TIME_ZONES = [
    "UTC",
    "Europe/Berlin",
    "America/New_York",
    "Asia/Kathmandu",
    "europe/berlin",
    " UTC",
    "CET",
    "",
    None,
    "A/B",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every table. The last few artist, album and track ids are dangling foreign keys."""
    rng = Random(seed)
    choice = rng.choice
    artist_ids = _EDGE_CASE_IDS + [f"a{i}" for i in range(8)]
    album_ids = _EDGE_CASE_IDS + [f"b{i}" for i in range(20)]
    track_ids = _EDGE_CASE_IDS + [f"t{i}" for i in range(60)]
    release_dates = [
        None,
        date(1, 1, 1),
        date(1582, 10, 10),
        date(1999, 12, 31),
        date(2000, 1, 1),
    ]
    durations = [None, 0, 30_000, 32_000, 34_000, 36_001, 90_000, 3_000_000_000]
    plays = _plays(rng, [None, *track_ids])
    return {
        "artists": [(key, choice(_EDGE_CASE_NAMES)) for key in artist_ids[:-3]],
        "albums": [
            (
                key,
                choice(_EDGE_CASE_NAMES),
                choice([None, "album", "ALBUM"]),
                choice(release_dates),
                None,
                choice([None, *artist_ids]),
            )
            for key in album_ids[:-4]
        ],
        "tracks": [
            (
                key,
                choice(_EDGE_CASE_NAMES),
                choice([None, *album_ids, *"x" * 9]),
                choice(durations),
                choice([None, 1, 2]),
            )
            for key in track_ids[:-10]
        ],
        "plays": plays,
        "feed_pages": _generate_pages(rng, plays, track_ids, album_ids, artist_ids),
        "listeners": list(enumerate([*_TIME_ZONES, "UTC", "UTC"], start=1)),
        "report_requests": _generate_requests(rng),
        "etl_logs": _generate_audit_lines(rng),
        "refresh_logs": [("START", "opened", None, None)] * 2,
        **_generate_infrequent_polls(rng, plays, track_ids),
    }


def _generate_infrequent_polls(
    rng: Random, plays: list[tuple], track_ids: list[str]
) -> dict[str, list[tuple]]:
    """Generate pages that contain only the most recent plays, and exports that cover nearly the full history."""
    pages = []
    exports = rng.sample(plays, len(plays) - 9) + [
        (*play[:2], None) for play in plays[:30]
    ]
    for listener_id in (1, 2, 11, 12):
        timestamps = [
            utc("2024-04-03") + timedelta(minutes=7 * step) for step in range(330)
        ]
        history = [
            (listener_id, played_at, rng.choice(track_ids)) for played_at in timestamps
        ]
        exports += history + history[:5] if listener_id < 12 else []
        for start, end in (
            (10, 60),
            (59, 109),
            (109, 159),
            (170, 219),
            (230, 281),
            (165, 167),
            (300, 300),
        ):
            items = [
                item(_format_timestamp_randomly(rng, played_at), track_id)
                for _, played_at, track_id in history[start:end]
            ]
            pages.append(
                page(
                    len(pages),
                    rng.sample(items, len(items)),
                    listener_id,
                    timestamps[end],
                )
            )
        pages.append(page(len(pages), None, listener_id, timestamps[-1]))
    return {
        "rare_polls": rng.sample(pages, len(pages)) + pages[:3],
        "history_exports": exports,
    }


def _plays(rng: Random, track_ids: list[str | None]) -> list[tuple]:
    plays = {
        (8, utc("1969-12-31T16:59:59.999999")): "x",
        (9, utc("2024-04-02T00:00:00.000999")): None,
    }
    for listener_id in [1, 1, 1, *range(8)]:
        for boundary in rng.sample(_BOUNDARY_TIMESTAMPS, rng.randint(2, 9)):
            played_at = utc(boundary)
            for _ in range(rng.randint(1, 14)):
                plays[listener_id, played_at] = (
                    "x" if rng.random() < 0.3 else rng.choice(track_ids)
                )
                played_at += rng.choice(_TIME_STEPS)
    return rng.sample([(*key, track_id) for key, track_id in plays.items()], len(plays))


def _format_timestamp_randomly(rng: Random, timestamp: datetime) -> str:
    naive_iso = timestamp.replace(tzinfo=None).isoformat()
    offset_iso = timestamp.astimezone(
        timezone(timedelta(minutes=rng.choice([420, -210, -30, 1200])))
    ).isoformat()
    return rng.choice([naive_iso, f"{naive_iso}Z", offset_iso])


def _generate_pages(
    rng: Random, plays: list[tuple], track_ids: list, album_ids: list, artist_ids: list
) -> list[tuple]:
    choice = rng.choice
    release_dates = [
        None,
        "",
        "0000",
        "1999",
        "1999-02",
        "1999-02-30",
        "1999-2-3",
        "1999 or so",
        "0001-01-01",
    ]

    def generate_item(played_at: datetime) -> dict:
        guest_artists = [
            artist(choice([None, *(f"g{i}" for i in range(40))]))
            for _ in range(choice([0] * 12 + [1, 3]))
        ]
        return item(
            _format_timestamp_randomly(rng, played_at),
            choice([*track_ids, *"x" * 30]),
            name=choice(_EDGE_CASE_NAMES[:4]),
            popularity=choice([None, 1, 1, 1, 2.0]),
            duration_ms=choice([None, 1, 30_000]),
            artists=[
                artist(choice(artist_ids), name=choice(_EDGE_CASE_NAMES)),
                *guest_artists,
                *guest_artists[:1],
            ],
            album=album(
                choice(album_ids),
                name=choice(_EDGE_CASE_NAMES),
                release_date=choice(release_dates),
            ),
        )

    last_played_at = {listener_id: utc("2024-03-28") for listener_id in range(13)}
    last_played_at.update(
        sorted((listener_id, played_at) for listener_id, played_at, _ in plays)
    )
    invalid_bodies = [
        *_MALFORMED_BODIES,
        *(
            json.dumps({"items": [item(utc("2030-01-01")), invalid_item]})
            for invalid_item in _INVALID_ITEMS
        ),
    ]
    contents = rng.sample([*invalid_bodies, *[...] * 90], len(invalid_bodies) + 90)
    pages = []
    for index, content in enumerate(contents):
        listener_id = choice([1] * 6 + list(last_played_at))
        if content is ...:
            timestamps = [
                last_played_at[listener_id] + choice([-1, 0, 1]) * choice(_TIME_STEPS)
                for _ in range(rng.randint(1, 6))
            ]
            last_played_at[listener_id] = max(last_played_at[listener_id], *timestamps)
            content = [generate_item(played_at) for played_at in timestamps]
        fetched_at = choice(
            [
                last_played_at[listener_id],
                last_played_at[listener_id] + timedelta(hours=72),
                utc("2024-04-20"),
            ]
        )
        pages += [page(index**5 - 1000, content, listener_id, fetched_at)] * choice(
            [1, 1, 1, 2]
        )
    return rng.sample(pages, len(pages))


def _generate_requests(rng: Random) -> list[tuple]:
    dates = [None, date(1900, 1, 1), date(2100, 1, 1)]
    dates += [
        utc(boundary).date() + timedelta(days=offset)
        for boundary in _BOUNDARY_TIMESTAMPS
        for offset in (0, 1)
    ]
    random_requests = [
        (rng.randint(0, 11), date(2024, 3, 16), rng.choice(dates), rng.choice(dates))
        for _ in range(150)
    ]
    default_requests = [
        (listener_id, date(2024, 3, 10), None, None) for listener_id in range(11)
    ]
    return [
        (request_id, *request)
        for request_id, request in enumerate(
            random_requests + random_requests[:20] + default_requests
        )
    ]


def _generate_audit_lines(rng: Random) -> list[tuple]:
    choice, log_rows = rng.choice, []
    for listener_id in range(12):
        created_at = utc("2024-03-09T22:00")
        statuses = [
            "START",
            "START",
            "FAILURE",
            "start",
            "SKIP",
            *["SUCCESS"] * (listener_id % 3),
        ]
        for _ in range(50):
            created_at += choice(
                [timedelta(0), timedelta(0), timedelta(minutes=10), *_TIME_STEPS]
            )
            table_name = choice(["ALL", "ALL", "ALL", "all", "plays", "tracks"])
            message = choice([None, "", "a", "B"])
            log_rows += [
                (
                    listener_id,
                    table_name,
                    choice(statuses),
                    choice([0, 5]),
                    message,
                    created_at,
                )
            ] * choice([1, 1, 2])
    return rng.sample(log_rows, len(log_rows))
