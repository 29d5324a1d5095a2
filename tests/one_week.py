"""Two synthetic feed pages for one account, with six plays that can be traced by hand through all three jobs."""

from __future__ import annotations

from tests.builders import album, artist, item, page, utc

NOW = utc("2024-01-08")

_ASH = artist("a1", name="Ash")
_BIRCH = artist("a2", name="Birch")
_CEDAR = artist("a3", name="Cedar")
_TRACKS = {
    "t1": {
        "name": "Alpha",
        "duration_ms": 150_000,
        "artists": [_ASH, _BIRCH],
        "album": album("b1"),
    },
    "t2": {
        "name": "Beta",
        "duration_ms": 210_000,
        "artists": [_BIRCH],
        "album": album("b2", release_date="1999"),
    },
    "t3": {
        "name": "Gamma",
        "duration_ms": 180_000,
        "artists": [_CEDAR],
        "album": album("b1"),
    },
    "t4": {
        "name": "Alpha",
        "duration_ms": 90_000,
        "artists": [_BIRCH],
        "album": album("b3", release_date="2001-07"),
    },
}


def _make_play(
    played_at: str, track_id: str, popularity: int, **overrides: object
) -> dict:
    return item(
        played_at,
        track_id,
        **{**_TRACKS[track_id], "popularity": popularity, **overrides},
    )


# The first item falls exactly on the initial cursor, and the fourth is a duplicate of the third.
FIRST_PAGE = page(
    1,
    [
        _make_play("2024-01-05T00:00:00.000Z", "t1", 50),
        _make_play("2024-01-05T16:59:59.999Z", "t1", 50),
        _make_play("2024-01-05T17:00:00.000Z", "t2", 40),
        _make_play("2024-01-05T17:00:00.000Z", "t2", 40),
        _make_play("2024-01-07T03:00:00.000Z", "t3", 30),
    ],
)

# In order: exactly 30 minutes late, 15 minutes late, a redelivered play, a renamed track,
# and a play that falls on Monday in local time.
SECOND_PAGE = page(
    2,
    [
        _make_play("2024-01-07T02:30:00.000Z", "t2", 41),
        _make_play("2024-01-07T02:45:00.000Z", "t4", 20),
        _make_play("2024-01-07T03:00:00.000Z", "t3", 30),
        _make_play(
            "2024-01-07T10:30:00.000+07:00",
            "t2",
            45,
            name="Beta II",
            duration_ms=999_000,
        ),
        _make_play("2024-01-07T17:00:00.000Z", "t1", 55),
    ],
)
