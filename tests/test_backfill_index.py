"""Test that all runs of a backfill reuse the same catalog index."""

from playmart.plans import load, star
from playmart.plans.backfill import backfill
from tests.building import collect_sorted, write_json


def test_backfill_runs_do_not_rebuild_catalog_index(warehouse, tmp_path, monkeypatch):
    write_json(
        tmp_path / "songs/a.json",
        {"song_id": "S", "artist_id": "A", "title": "T", "duration": 1},
    )
    for month in (11, 12):
        write_json(
            tmp_path / f"logs/{month}/a.json", {"ts": month, "song": "T", "length": 1}
        )
    plans = []
    original_unstored_facts = load.unstored_facts

    def capture_index_plan(songplays, events, index):
        plans.append(index._jdf.queryExecution().optimizedPlan().toString())
        return original_unstored_facts(songplays, events, index)

    monkeypatch.setattr(load, "unstored_facts", capture_index_plan)
    backfill(warehouse, str(tmp_path / "logs"), str(tmp_path / "songs"))
    assert ["Aggregate" in plan for plan in plans] == [False, False]
    assert collect_sorted(warehouse.table(star.SONGPLAYS).read().select("song_id")) == [
        ("S",),
        ("S",),
    ]
