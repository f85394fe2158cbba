"""Test compression of the fact table and of the intermediate files written during ID assignment."""

import pyarrow.parquet as pq

from playmart.plans import load, star
from tests.building import collect_sorted


def get_column_chunk_metadata(df) -> list:
    footers = (pq.read_metadata(uri.removeprefix("file://")) for uri in df.inputFiles())
    return [
        footer.row_group(0).column(i)
        for footer in footers
        if footer.num_rows
        for i in range(footer.num_columns)
    ]


def test_intermediate_and_stored_facts_are_compressed(spark, warehouse):
    facts_df = spark.range(20_000).selectExpr(
        "TIMESTAMP_NTZ '2021-01-01' + id * INTERVAL '1' SECOND AS start_time",
        *(f"id % 50 AS {name}" for name in ("user_id", "session_id")),
        *(
            f"string(id % 7) AS {name}"
            for name in ("level", "song_id", "artist_id", "location", "user_agent")
        ),
    )
    numbered_df = load.append_facts(warehouse, facts_df)
    stored_df = warehouse.table(star.SONGPLAYS).read()
    assert {
        chunk.compression
        for df in (numbered_df, stored_df)
        for chunk in get_column_chunk_metadata(df)
    } == {"ZSTD"}
    position_chunks = [
        chunk
        for chunk in get_column_chunk_metadata(numbered_df)
        if chunk.path_in_schema == "_place"
    ]
    assert 0 < sum(chunk.total_compressed_size for chunk in position_chunks) < 2000
    assert collect_sorted(stored_df) == [
        (i, *fact)
        for i, fact in enumerate(collect_sorted(facts_df.select(*star.FACT_COLUMNS)))
    ]
