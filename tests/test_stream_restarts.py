"""A restarted stream rereads the song files only if the files or their validation rules have changed."""

import pytest

from playmart.plans import staging, star
from playmart.schemas import SONG_SCHEMA
from playmart.sources import archive
from playmart.streaming.ingest import follow_files
from tests.building import collect_sorted, write_json

SONG = {"song_id": "S", "artist_id": "A", "title": "T", "duration": 1}


def test_restart_matches_songs_without_rereading_files(
    warehouse, tmp_path, monkeypatch
):
    write_json(tmp_path / "songs/a.json", SONG)
    # Synthetic malformed file.
    write_json(tmp_path / "songs/b.json", "{")
    for ts in (1, 2):
        write_json(tmp_path / f"logs/{ts}.json", {"ts": ts, "song": "T", "length": 1})
        follow_files(
            warehouse, str(tmp_path / "logs"), str(tmp_path / "songs")
        ).awaitTermination()
        monkeypatch.setattr(
            archive,
            "read_song_files",
            lambda *_: pytest.fail("The song files were read again"),
        )
    assert collect_sorted(
        warehouse.table(star.SONGPLAYS).read().select("songplay_id", "song_id")
    ) == [(0, "S"), (1, "S")]
    assert collect_sorted(
        staging.read_latest_errors(warehouse).select("file_key", "reason")
    ) == [("b.json", "malformed_json")]


def test_catalog_is_revalidated_when_files_widths_or_paths_change(warehouse, tmp_path):
    def get_accepted_song_ids(paths=None) -> list[str]:
        songs = staging.validate_catalog(
            warehouse, str(tmp_path / "songs"), paths
        ).accepted()
        return sorted(row.song_id for row in songs.collect())

    long_id = "L" * 19
    write_json(tmp_path / "songs/a.json", SONG)
    write_json(tmp_path / "songs/b.json", SONG | {"song_id": long_id})
    assert get_accepted_song_ids() == ["S"]
    write_json(tmp_path / "songs/a.json", SONG | {"song_id": "R"})
    assert get_accepted_song_ids() == ["R"]
    warehouse.remember(staging.WIDTHS_PROPERTY, {"song_id": 19})
    assert get_accepted_song_ids() == [long_id, "R"]
    warehouse.table(staging.VALIDATED_SONGS).truncate()
    assert get_accepted_song_ids() == [long_id, "R"]
    assert get_accepted_song_ids(
        [path.replace("song_id", "title") for path in SONG_SCHEMA.default_paths]
    ) == ["T", "T"]
