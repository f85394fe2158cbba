"""Generate small test feeds with many nulls, ties, duplicates, boundary values and skewed keys.

All data is synthetic, including the corrupt records. Values are sampled from short lists so that
collisions that are rare in real data occur frequently.
"""

import json
import random
from datetime import datetime
from pathlib import Path

from playmart.functions.timestamps import DAY_MS, MINUTE_MS, epoch_ms
from playmart.schemas import EVENT_SCHEMA, SONG_SCHEMA, StagingSchema
from tests.building import write_feeds

HALF_HOUR_MS = 30 * MINUTE_MS
NEW_YEAR_MS = epoch_ms(datetime(2021, 1, 1))
# This local time does not exist in the test session's time zone because of the DST transition.
DST_GAP_TIMESTAMP = datetime(2021, 3, 14, 2, 30)

DELIVERY_TIMES = [
    datetime(2020, 11, 20),
    datetime(2020, 12, 31, 23, 59, 59, 999999),
    datetime(2021, 1, 1),
    datetime(2021, 1, 3),
    DST_GAP_TIMESTAMP,
]
DAYS = [
    NEW_YEAR_MS + DAY_MS * day for day in (-35, -28, -27, -7, -6, -2, -1, -1, 0, 0, 3)
]
DAYS += [-DAY_MS, epoch_ms(DST_GAP_TIMESTAMP)]
TIMES_OF_DAY = [
    0,
    0,
    1,
    100_000,
    200_000,
    HALF_HOUR_MS,
    HALF_HOUR_MS + 1,
    2 * HALF_HOUR_MS,
    3 * HALF_HOUR_MS,
    DAY_MS - 1,
]
TITLES = ["Café au lait", "Cafe\u0301  AU lait ", "Night train", "Night Train"]
TITLES += ["Nihgt train", "Solo \U0001f3b5 act", ""]
LENGTHS = [
    "200",
    "200.0004",
    "200.0005",
    "203",
    "203.000001",
    "197",
    "0",
    "-1",
    "1800",
    "9999.9999",
]
ARTISTS = ["Ann", "ann feat. Bob", " ANN ", "Bob", "Bob feat. Cy", "Cy", "Åsa", ""]
PAGES = ["NextSong"] * 6 + [
    "Home",
    "Advert",
    "Advert",
    "Upgrade",
    "Confirm Upgrade",
    "nextsong",
]
USER_AGENTS = [
    '"App/1 (Sys OS; phone)"',
    "App/2 (Sys OS)",
    " B /1 ( open",
    "bare",
    "/ ()",
    "",
]
COORDINATES = [
    ("0", "179.9999"),
    ("0", "-179.9999"),
    ("89.9", "0"),
    ("89.9", "180"),
    ("99", "0"),
    ("0.4", "180"),
]
LOG_KEYS = [
    "log_data/2020/12/a.json",
    "log_data/2020/12/late/b.json",
    "log_data/2021/01/_odd name+100%[1]*.gz",
    "log_data//../year=2021/ü:.json",
    "loose",
]
BAD_RECORDS = [
    "",
    " \t\r",
    "null",
    "[{}]",
    '{"song": "cut',
    '{"ts": 1, "ts": 2}',
    '{"year": "x", "status": 1e9}',
    "{} {}",
]


def _inject_nulls(rng: random.Random, row: dict) -> dict:
    row_with_nulls = {
        column: None if rng.random() < 0.06 else value for column, value in row.items()
    }
    return row_with_nulls | {"delivered_at": rng.choice(DELIVERY_TIMES)}


def _inject_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    duplicates = rng.sample(rows, len(rows) // 8) + [rows[0]] * (len(rows) // 2)
    return rows + [
        row | {"delivered_at": rng.choice(DELIVERY_TIMES)} for row in duplicates
    ]


def _generate_event(rng: random.Random) -> dict:
    user_id = rng.choice([7, 7, 7, -1, 2**62, *range(8)])
    return {
        "artist": rng.choice(ARTISTS + [f"Band {i}" for i in range(6)]),
        "auth": "Logged In",
        "first_name": rng.choice(["Kim", "kim", ""]),
        "gender": rng.choice("FMX"),
        "item_in_session": rng.choice([-1, 0, 1, 2, 5, 70_000, 2**31 - 2]),
        "last_name": "Lee",
        "length": rng.choice(LENGTHS),
        "level": rng.choice(["free", "free", "paid", "paid", "Paid", ""]),
        "location": rng.choice(["Here", "Here", "There", ""]),
        "method": "GET",
        "page": rng.choice(PAGES + ["Close Account"] * (user_id == 3)),
        "registration": rng.choice(DAYS) + user_id % 3 * 7 * DAY_MS,
        "session_id": rng.choice([1, 1, 2**40, *range(6)]),
        "song": rng.choice(
            [*TITLES, "Night trains", "Solo \U0001f3b6 ac", "Nothing like it"]
        ),
        "status": rng.choice([200, 200, 399, 400]),
        "ts": rng.choice(DAYS) + rng.choice(TIMES_OF_DAY),
        "user_agent": rng.choice(USER_AGENTS),
        "user_id": user_id,
    }


def _generate_song(rng: random.Random) -> dict:
    latitude, longitude = rng.choice(COORDINATES)
    artist_index = rng.randrange(14)
    return {
        "artist_id": f"AR{artist_index}",
        "artist_latitude": latitude,
        "artist_location": rng.choice(["Oslo", "Lima", ""]),
        "artist_longitude": longitude,
        "artist_name": ARTISTS[artist_index // 2 + rng.randrange(2)],
        "duration": rng.choice(LENGTHS),
        "num_songs": 1,
        "song_id": f"SO{rng.randrange(30)}",
        "title": rng.choice(TITLES),
        "year": rng.choice([0, -5, 1969, 1970, 2001]),
    }


def _generate_raw_record(rng: random.Random, row: dict, schema: StagingSchema) -> str:
    if rng.random() < 0.15:
        return rng.choice(BAD_RECORDS)
    record = {
        field.json_key or field.name: row[field.name]
        for field in schema.fields
        if rng.random() < 0.95
    }
    extras = [
        {},
        {
            "client": {"app": "Aé", "build.tag": 7, "screen": {"width": "2.5"}},
            "flags": [True],
        },
        {"client": "none", "flags": [], "bitrate": 1.5},
        {"bitrate": 128, "Year": None},
        {"gender": "é", "song_id": "S" * 19},
    ]
    return json.dumps(
        record | rng.choice(extras), separators=rng.choice([(",", ":"), (",\r", " : ")])
    )


def write(output_dir: Path, seed: int = 0) -> str:
    rng = random.Random(seed)
    events = _inject_duplicates(
        rng, [_inject_nulls(rng, _generate_event(rng)) for _ in range(900)]
    )
    songs = _inject_duplicates(
        rng, [_inject_nulls(rng, _generate_song(rng)) for _ in range(60)]
    )
    lines = [
        {
            "file_key": key,
            "line_no": line_no,
            "last_modified": modified_at,
            "line_text": _generate_raw_record(rng, row, EVENT_SCHEMA),
        }
        for key, modified_at in zip(LOG_KEYS, DELIVERY_TIMES)
        for line_no, row in enumerate(rng.sample(events, 40), 1)
    ]
    files = [
        {
            "file_key": f"song_data/{i % 3}/{i}.json",
            "body": _generate_raw_record(rng, row, SONG_SCHEMA),
        }
        for i, row in enumerate(songs)
    ]
    listing = [
        {
            "file_key": file["file_key"],
            "size_bytes": len(file["body"]) + rng.randrange(2),
        }
        for file in files[5:]
    ]
    listing += [
        {"file_key": key, "size_bytes": 2**33}
        for key in [*LOG_KEYS[1:], "log_data/x/", "Log_data/y", "/z"]
    ]
    paths_by_mapping = {
        "events": EVENT_SCHEMA.default_paths,
        "songs": SONG_SCHEMA.default_paths,
        "client": [
            "$.sessionId",
            "$.client.app",
            "$['client']['build.tag']",
            "$.client.screen.width",
            "$.flags[0]",
        ],
    }
    mappings = [
        {"mapping_name": name, "path_no": path_no, "json_path": path}
        for name, paths in paths_by_mapping.items()
        for path_no, path in enumerate(paths, 1)
    ]
    return write_feeds(
        output_dir,
        log_events=events,
        song_records=songs,
        log_lines=lines,
        song_files=files,
        object_listing=listing,
        path_mappings=mappings,
    )
