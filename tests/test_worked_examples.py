"""Test each exact report, matching query and audit on small synthetic datasets against hand-calculated results."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from playmart.functions.timestamps import DAY_MS as DAY
from playmart.functions.timestamps import HOUR_MS as HOUR
from playmart.functions.timestamps import epoch_ms
from playmart.registry import named_queries
from tests.building import collect_sorted, write_feeds

MONDAY = datetime(2020, 11, 2)
LATE_DELIVERY_TIME = datetime(2021, 1, 1)


def at(ms: int) -> datetime:
    return MONDAY + timedelta(milliseconds=ms)


def day(offset: int) -> date:
    return at(offset * DAY).date()


def make_event(
    ms: int | None, user_id: int | None = 1, page: str | None = "Home", **overrides
) -> dict:
    ts = None if ms is None else epoch_ms(at(ms))
    return {"ts": ts, "user_id": user_id, "session_id": 1, "page": page} | overrides


def make_play(
    ms: int | None,
    user_id: int | None = 1,
    song: str | None = "A",
    length: float = 100,
    **overrides,
) -> dict:
    return make_event(ms, user_id, "NextSong", song=song, length=length, **overrides)


def resent(row: dict) -> list[dict]:
    return [row, row | {"delivered_at": LATE_DELIVERY_TIME}]


def song(
    title: str,
    song_id: str | None = None,
    artist_id: str | None = "X",
    duration: float = 100,
    **overrides,
) -> dict:
    return {
        "title": title,
        "song_id": song_id or f"S{title}",
        "artist_id": artist_id,
        "duration": duration,
    } | overrides


def listed(file_key: str, size_bytes: int, ms: int = 0) -> dict:
    return {"file_key": file_key, "size_bytes": size_bytes, "last_modified": at(ms)}


def lines(file_key: str, *texts: str, ms: int = 0) -> list[dict]:
    return [
        {"file_key": file_key, "line_no": i, "line_text": text, "last_modified": at(ms)}
        for i, text in enumerate(texts, 1)
    ]


def make_case(
    expected: list[tuple], log=(), catalog=(), select=("*",), where="true", **tables
) -> dict:
    tables |= {"log_events": log, "song_records": catalog}
    return {"expected": expected, "tables": tables, "select": select, "where": where}


CASES = {
    "weekly_song_chart": make_case(
        log=[
            *resent(make_play(0)),
            make_play(1),
            make_play(2, 1, "B"),
            make_play(7 * DAY - 1, 2, "B"),
            make_play(7 * DAY),
            make_play(21 * DAY),
        ],
        catalog=[song("A"), song("B"), song("0", "SB")],
        expected=[
            (day(0), 1, "SB", "0", 2, 2, None),
            (day(0), 2, "SA", "A", 2, 1, None),
            (day(7), 1, "SA", "A", 1, 1, 2),
            (day(21), 1, "SA", "A", 1, 1, None),
        ],
    ),
    "top_artists_by_location": make_case(
        log=[
            make_play(i, 1, title, location=location)
            for i, (title, location) in enumerate(zip("ABAAB", [*"NNSS", ""]))
        ],
        catalog=[
            song("A", artist_name="Xb"),
            song("A", artist_name="Xa"),
            song("B", artist_id="Y"),
        ],
        expected=[
            ("N", 1, "X", "Xa", 1, 0.5, 2 / 3),
            ("N", 2, "Y", None, 1, 0.5, 2),
            ("S", 1, "X", "Xa", 2, 1, 4 / 3),
        ],
    ),
    "activity_cube": make_case(
        log=[
            make_play(0, level="free"),
            make_event(6 * DAY, level="free"),
            make_event(None, 2),
        ],
        catalog=[song("A")],
        where="rolled_up IN (3, 4, 7)",
        expected=[
            (3, None, None, None, 1, 0, 1, 0),
            (3, 0, None, None, 1, 0, 1, 0),
            (3, 1, None, None, 1, 1, 1, 1),
            (4, None, None, None, 1, 0, 1, 0),
            (4, None, 0, "free", 2, 1, 1, 1),
            (7, None, None, None, 3, 1, 2, 1),
        ],
    ),
    "catalog_reach_by_decade": make_case(
        log=[make_play(i, 1, title) for i, title in enumerate("AABBC")],
        catalog=[
            *(song(title, year=1999) for title in "ABCD"),
            song("A", year=2005),
            song("E", year=0),
        ],
        expected=[(None, 1, 0, 0, 0, 0), (1990, 4, 3, 5, 0.75, 2)],
    ),
    "artist_listening_share": make_case(
        log=[
            *resent(make_play(0)),
            make_play(1, 2, "B", 300),
            make_play(2, 2, "unknown"),
        ],
        catalog=[
            song("A"),
            song("A", "S2"),
            song("A", artist_id="Y"),
            song("B", artist_id="Y", duration=300),
        ],
        expected=[
            (day(-1), "X", 50, 1, 0.125, 0.25),
            (day(-1), "Y", 350, 2, 0.875, 0.75),
        ],
    ),
    "user_listening_profile": make_case(
        log=[
            *resent(make_play(0, artist="a", level="paid")),
            make_play(DAY, artist="Z"),
            make_play(3 * DAY, length=-1),
            make_event(2 * DAY),
        ],
        expected=[(1, 3, 1, 3, 199, 3, 2, "Z")],
    ),
    "song_skip_rates": make_case(
        log=[
            make_play(0),
            make_play(0, 1, "B", 90),
            make_play(49_999),
            make_play(99_999),
            make_play(100_000, session_id=2),
        ],
        expected=[(None, "A", 2, 1, 0.5), (None, "B", 1, 0, 0)],
    ),
    "active_users_rolling": make_case(
        log=[
            make_event(0),
            make_event(6 * DAY, 2),
            make_event(7 * DAY, 2),
            make_event(28 * DAY, 3),
            make_event(DAY, None),
        ],
        expected=[
            (day(0), 1, 1, 1, 1, 1),
            (day(6), 1, 2, 2, 1, 0.5),
            (day(7), 1, 1, 2, 0, 0.5),
            (day(28), 1, 1, 2, 1, 0.5),
        ],
    ),
    "retention_cohorts": make_case(
        log=[
            make_event(0, registration=epoch_ms(at(6 * DAY))),
            make_event(14 * DAY, registration=epoch_ms(at(9 * DAY))),
            make_event(-1, 2, registration=epoch_ms(MONDAY)),
            make_event(0, 3),
        ],
        expected=[(day(0), 0, 2, 1, 0.5), (day(0), 2, 2, 1, 0.5)],
    ),
    "upgrade_funnel": make_case(
        log=[
            *(make_event(0, user_id, "Advert") for user_id in (1, 2, 3)),
            *(make_event(0, 1, "Upgrade"), make_event(1500, 1, "Confirm Upgrade")),
            *(
                make_event(7 * DAY, 2, "Upgrade"),
                make_event(7 * DAY + 1, 2, "Confirm Upgrade"),
            ),
            *(make_event(-1, 3, "Upgrade"), make_event(5, 3, "Confirm Upgrade")),
        ],
        expected=[(day(0), 3, 2, 1, 1.5)],
    ),
    "paid_users_daily": make_case(
        log=[
            *(
                make_event(0, level="free"),
                make_event(3 * DAY, level="paid"),
                make_event(3 * DAY, level="free"),
            ),
            *(
                make_event(1, 2, level="paid"),
                make_event(4 * DAY, 2, level="free"),
                make_event(DAY, 3, level="Paid"),
            ),
        ],
        expected=[
            (day(0), 1, 1, 0, 0, 1),
            (day(3), 2, 0, 1, 0, 0),
            (day(4), 1, 1, 0, 1, 0),
        ],
    ),
    "session_summary": make_case(
        log=[
            make_event(0, page="Search"),
            *resent(make_play(0, item_in_session=0, artist="a")),
            make_event(DAY, page=None),
            make_event(5, None),
        ],
        expected=[
            (1, None, at(5), at(5), 1, 0, 0, 0, "Home", "Home"),
            (1, 1, at(0), at(DAY), 3, 1, 1, 100, "Search", None),
        ],
    ),
    "page_transitions": make_case(
        log=[
            *resent(make_event(0)),
            make_event(10),
            make_event(2 * HOUR),
            make_play(2 * HOUR),
            make_event(0, 2),
        ],
        expected=[
            ("Home", None, 1, 0.25, None),
            ("Home", "Home", 2, 0.5, HOUR),
            ("Home", "NextSong", 1, 0.25, 0),
            ("NextSong", None, 1, 1, None),
        ],
    ),
    "attribute_guest_events": make_case(
        log=[
            make_event(0),
            make_event(HOUR, 3),
            make_event(HOUR, 2),
            *resent(make_event(HOUR // 2, None)),
            make_event(-HOUR // 2 - 1, None),
        ],
        expected=[
            (1, at(-HOUR // 2 - 1), 1, None, None),
            (1, at(HOUR // 2), 1, 2, HOUR // 2),
        ],
    ),
    "shared_account_overlaps": make_case(
        log=[
            make_event(ms, session_id=session_id, location=location)
            for session_id, (location, *bounds_ms) in enumerate(
                [("N", 0, 10), ("S", 10, 20), ("", 15, 16), ("N", 21, 30)]
            )
            for ms in bounds_ms
        ],
        expected=[(1, 4, 3, 2, 2)],
    ),
    "platform_usage": make_case(
        log=[
            *resent(make_play(0, user_agent='"App/1 ( OS ; x)"')),
            make_event(1, 2, user_agent="App /2 (OS)", status=400),
            make_event(2),
        ],
        expected=[(None, None, 1, 0, 0, 1), ("App", "OS", 2, 1, 1, 2)],
    ),
    "error_rate_spikes": make_case(
        log=[
            *(
                make_event(i, status=status)
                for i, status in enumerate([500, 399, 200, 200])
            ),
            *(
                make_event(days * DAY + i, status=400)
                for days in (7, 15)
                for i in range(5)
            ),
        ],
        expected=[
            (day(0), 4, 1, 0.25, None, False),
            (day(7), 5, 5, 1, 0.25, True),
            (day(15), 5, 5, 1, None, False),
        ],
    ),
    "peak_concurrent_plays": make_case(
        log=[
            make_play(0, length=1),
            make_play(1000, length=0.0001),
            make_play(1000, None, length=3600),
            make_play(5, length=0),
        ],
        expected=[(at(0), 2, at(1000), 3), (at(HOUR), 1, at(HOUR), 0)],
    ),
    "song_match_rates": make_case(
        log=[
            *resent(make_play(0, length=100.0004, artist="x")),
            make_play(1, length=100.0005),
            make_play(2, 1, "B"),
            make_play(3, 1, None),
        ],
        catalog=[
            song("A", artist_name="X"),
            song("A", year=1),
            song("B"),
            song("B", artist_id=None),
        ],
        expected=[(day(0), 4, 1, 1, 1, 1, 1, 0.5)],
    ),
    "ambiguous_catalog_keys": make_case(
        log=[
            *resent(make_play(0)),
            make_event(1, song="A", length=99.9995),
            make_play(2, length=101),
        ],
        catalog=[
            song("A", "S2"),
            song("A", "S1", None, 100.0004),
            song("a", "S3"),
            song("B"),
            song("B"),
        ],
        expected=[("A", 100, 2, ["S1", "S2"], 1, 2)],
    ),
    "missing_catalog_songs": make_case(
        log=[
            make_play(9),
            *resent(make_play(1, length=7)),
            make_play(2, None, length=8),
            make_play(None, 1, "a"),
        ],
        catalog=[song("A")],
        expected=[(None, "A", 2, 1, at(2), True), (None, "a", 1, 1, None, False)],
    ),
    "match_songs_relaxed": make_case(
        log=[
            make_play(0, 1, " CAFE\u0301  bar", artist="ann"),
            make_play(1, 1, "Cafe bar", artist="ann"),
        ],
        catalog=[
            song("Café bar", f"S{i}", "X", length, artist_name="Ann")
            for i, length in enumerate([103.1, 103, 97])
        ],
        expected=[
            ("ann", " CAFE\u0301  bar", 100, "S1", 3, 2),
            ("ann", "Cafe bar", 100, None, None, 0),
        ],
    ),
    "match_titles_fuzzy": make_case(
        log=[
            make_play(0, 1, title)
            for title in (
                "NIGHT TRAIN",
                "Nihgt train",
                "Night train",
                "Nighttr",
                "Morning boat",
            )
        ],
        catalog=[song("Night train"), song("Night trains")],
        expected=[
            ("Morning boat", None, None, 0),
            ("NIGHT TRAIN", "Night train", 0, 2),
            ("Nihgt train", "Night train", 2, 1),
        ],
    ),
    "artist_identity_groups": make_case(
        catalog=[
            song(title, artist_id=artist_id, artist_name=name)
            for title, artist_id, name in zip(
                "AABCDE", "PQQRST", ["Ann feat. Bo", " ANN", "Cy", "cy", "", ""]
            )
        ],
        expected=[
            ("P", "P", 3, 3),
            ("Q", "P", 3, 3),
            ("R", "P", 3, 3),
            ("S", "S", 1, 1),
            ("T", "T", 1, 1),
        ],
    ),
    "list_source_files": make_case(
        object_listing=[
            listed("log_data/a", 1),
            listed("log_data/B", 2),
            listed("log_data/", 0),
            listed("Song_data/c", 3),
        ],
        expected=[
            ("log_data", 0, "log_data/B", 2, at(0)),
            ("log_data", 1, "log_data/a", 1, at(0)),
        ],
    ),
    "source_file_totals": make_case(
        object_listing=[
            listed("a/b/c", 1, 5),
            listed("a/d", 2, 6),
            listed("e", 4),
            listed("f/", 0, 9),
        ],
        expected=[
            ("", 0, 3, 7, 1, 4, at(6)),
            ("a/", 1, 2, 3, 1, 2, at(6)),
            ("a/b/", 2, 1, 1, 1, 1, at(5)),
        ],
    ),
    "preview_source_records": make_case(
        log_lines=[*lines("b", "x", "y"), *lines("a", "x", " \t", "z")],
        song_files=[{"file_key": "s", "body": "{\n"}, {"file_key": "r", "body": "\n"}],
        expected=[
            ("log_data", 0, "a", 1, "x"),
            ("log_data", 1, "a", 3, "z"),
            ("log_data", 2, "b", 1, "x"),
            ("song_data", 0, "s", 1, "{\n"),
        ],
    ),
    "reconcile_listing": make_case(
        object_listing=[
            listed("log_data/a", 4),
            listed("log_data/b", 0),
            listed("song_data/c", 1),
            listed("log_data/", 0),
        ],
        log_lines=[*lines("log_data/a", "é", ""), *lines("d", "x")],
        song_files=[{"file_key": "song_data/c", "body": "é"}],
        expected=[
            ("d", None, 2, "not_listed"),
            ("log_data/a", 4, 4, "ok"),
            ("log_data/b", 0, None, "not_fetched"),
            ("song_data/c", 1, 2, "size_differs"),
        ],
    ),
    "json_infer_scan": make_case(
        log_lines=lines(
            "a",
            '{"n": 1, "m": true}',
            '{"n": 5.0, "m": [1]}',
            '{"n": null}',
            '{"n": 1, "n": 2}',
        ),
        expected=[
            ("log_data", "m", "string", 2, 0, 1, 0, 0, 0, 1, 0),
            ("log_data", "n", "fraction", 3, 1, 0, 1, 1, 0, 0, 0),
        ],
    ),
    "mapping_drift": make_case(
        log_lines=lines("a", '{"ts": null}', '{"TS": 1}', "[]"),
        path_mappings=[
            {"mapping_name": "events", "path_no": 1, "json_path": "$['ts']"}
        ],
        expected=[
            ("events", day(0), "TS", "unmapped", 1, 0.5),
            ("events", day(0), "ts", "missing", 1, 0.5),
        ],
    ),
    "staging_column_profile": make_case(
        log=[{"song": "éé", "status": -1}, {"song": "", "status": 7}, {"song": ""}, {}],
        where="column_name IN ('song', 'status', 'title')",
        expected=[
            ("log_events", "song", 4, 1, 2, None, None, 4, 2, 2),
            ("log_events", "status", 4, 2, 2, -1, 7, None, None, 1),
            ("song_records", "title", 0, 0, 0, None, None, None, 0, 0),
        ],
    ),
    "distinct_events": make_case(
        log=[
            *resent({"delivered_at": MONDAY}),
            {"song": "", "delivered_at": LATE_DELIVERY_TIME},
        ],
        select=["song", "copies", "first_delivered_at"],
        expected=[(None, 2, MONDAY), ("", 1, LATE_DELIVERY_TIME)],
    ),
    "late_delivery_report": make_case(
        log=[
            *resent(make_event(5, delivered_at=at(0))),
            *[make_event(0, delivered_at=at(DAY))] * 2,
            make_event(1, delivered_at=at(DAY + 2)),
        ],
        expected=[(day(0), 3, 1, 1, DAY, DAY + 1, DAY + 1)],
    ),
    "session_item_gaps": make_case(
        log=[
            *(make_event(0, item_in_session=i) for i in (-4, 3, 3, 4, 6)),
            make_event(0, session_id=2, item_in_session=0),
        ],
        expected=[(1, 0, 2, 3), (1, 5, 5, 1)],
    ),
    "reconcile_events_to_facts": make_case(
        log=[
            *resent(make_play(0)),
            make_event(1),
            make_event(1, page="Help"),
            make_event(None),
        ],
        catalog=[song("A"), song("A"), song("A", "S2")],
        expected=[(None, 1, 1, 1, 1, 0), (day(0), 4, 3, 8, 3, 2)],
    ),
    "primary_key_audit": make_case(
        log=[
            make_event(0, level="free"),
            make_event(None, level="paid"),
            make_event(1, 2),
            make_event(2, 2),
            make_event(3, None),
        ],
        catalog=[song("A"), song("A", artist_id=None), song("B"), song("B")],
        expected=[
            ("artists", None, "null_key", 1),
            ("songs", "SA", "repeated_key", 2),
            ("times", None, "null_key", 1),
            ("users", "1", "repeated_key", 2),
        ],
    ),
    "foreign_key_audit": make_case(
        log=[
            make_play(0),
            make_play(0, 2, delivered_at=LATE_DELIVERY_TIME),
            make_event(7, 2, delivered_at=LATE_DELIVERY_TIME),
            make_event(None, None, delivered_at=LATE_DELIVERY_TIME),
        ],
        catalog=[song("A", delivered_at=LATE_DELIVERY_TIME)],
        expected=[
            ("artist_id", "X", 2),
            ("start_time", str(epoch_ms(at(7))), 1),
            ("user_id", "2", 2),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Yield a dict of futures, one per selected case. Cases run concurrently because each leaves most cores idle."""
    base_dir = tmp_path_factory.mktemp("worked")

    def run_case(name: str) -> list[tuple]:
        result_df = named_queries()[name](
            spark.newSession(), write_feeds(base_dir / name, **CASES[name]["tables"])
        )
        return collect_sorted(
            result_df.filter(CASES[name]["where"]).select(*CASES[name]["select"])
        )

    selected_items = [
        item
        for item in request.session.items
        if item.originalname == "test_worked_example"
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            item.callspec.id: pool.submit(run_case, item.callspec.id)
            for item in selected_items
        }


@pytest.mark.parametrize("name", CASES)
def test_worked_example(results, name):
    def round_numeric_values(rows: list[tuple]) -> list[list]:
        return [
            [round(float(v), 9) if isinstance(v, float | Decimal) else v for v in row]
            for row in rows
        ]

    assert round_numeric_values(results[name].result()) == round_numeric_values(
        CASES[name]["expected"]
    )


def test_load_errors_and_files_are_sorted_by_last_modified_desc(spark, tmp_path):
    modified_ms_by_key = {f"log_data/{i}.json": i * 7 % 20 for i in range(20)}
    data_dir = write_feeds(
        tmp_path,
        log_lines=[
            line
            for key, ms in modified_ms_by_key.items()
            for line in lines(key, "bad", ms=ms)
        ],
        object_listing=[listed(key, 1, ms) for key, ms in modified_ms_by_key.items()],
    )
    for name in ("load_errors", "sort_newest_first"):
        file_keys = [
            row.file_key for row in named_queries()[name](spark, data_dir).collect()
        ]
        assert file_keys == sorted(
            modified_ms_by_key, key=modified_ms_by_key.get, reverse=True
        )
